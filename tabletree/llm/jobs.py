"""Corpus jobs that chain several operators or save a trained model or index."""

from pyspark.sql import DataFrame

from tabletree.functions.draws import DEFAULT_SEED
from tabletree.llm import (
    language_model,
    main_text,
    neighbours,
    packing,
    quality,
    saved_models,
    toxicity,
)


def extract_documents(
    pages: DataFrame,
    template_words: int = main_text.Template.words,
    template_share: float = main_text.Template.share,
) -> DataFrame:
    """Extract the main text of each web page as a document, renaming `page_id` to `doc_id`."""
    template = main_text.Template(words=template_words, share=template_share)
    return main_text.extract_main_text(pages, template).withColumnRenamed(
        "page_id", "doc_id"
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    output: str,
    max_examples: int = toxicity.MAX_EXAMPLES,
    max_terms: int = toxicity.MAX_TERMS,
) -> None:
    """Learn toxic terms and their weights from labelled documents, and save the model."""
    model = toxicity.train_toxicity(
        docs, labels, max_examples=max_examples, max_terms=max_terms
    )
    saved_models.save_toxicity_model(docs.sparkSession, model, output)


def fit_language_model(
    docs: DataFrame, output: str, order: int = language_model.ORDER
) -> None:
    """Train and save an n-gram language model backed by a Bloom filter."""
    saved_models.save_language_model(
        docs.sparkSession, language_model.train_model(docs, order), output
    )


def index_vectors(
    vectors: DataFrame,
    output: str,
    parts: int | None = None,
    sample_rows: int = neighbours.SAMPLE_ROWS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Learn a partitioning of the embeddings, assign each vector to a partition, and save the index."""
    saved_models.save_index(
        vectors.sparkSession,
        neighbours.build_index(vectors, parts, sample_rows, seed),
        output,
    )


def ablate_policy(
    ledger: DataFrame, policy: quality.Policy = quality.CURRENT_POLICY
) -> DataFrame:
    """For each policy rule, count the documents that fail it and those that would be kept without it."""
    return quality.compute_rule_ablations(ledger, [policy])


def training_sequences(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and pack the documents, returning one row per sequence with its token ids and chunk start offsets."""
    chunks = packing.tokenize_and_chunk(docs, tokenizer, capacity, end_id)
    return packing.assemble_sequences(packing.pack_chunks(chunks, capacity))
