"""The command line for text corpora: `python -m tabletree.llm <job> --option value ...`."""

from pyspark.sql import DataFrame, SparkSession

from tabletree.commands import CommandLine
from tabletree.llm import (
    jobs,
    language_model,
    near_duplicates,
    neighbours,
    pieces,
    quality,
    repeats,
    saved_models,
    secret_scan,
    toxicity,
)

JOBS = {
    # Cleaning
    "extract": jobs.extract_documents,
    "filter": quality.keep_passing,
    "drop-copies": near_duplicates.keep_one_per_group,
    "cut-repeats": repeats.remove_repeats,
    "redact": secret_scan.redact_secrets,
    # Profiling before cleaning
    "ledger": quality.build_ledger,
    "ablate": jobs.ablate_policy,
    "find-copies": near_duplicates.similarity_groups,
    "measure-repeats": repeats.longest_repeats,
    "find-secrets": secret_scan.find_secrets,
    # Models
    "train-toxicity": jobs.fit_toxicity,
    "score-toxicity": toxicity.score_toxicity,
    "train-language": jobs.fit_language_model,
    "score-language": language_model.score_texts,
    "index": jobs.index_vectors,
    "search": neighbours.search_with_recall,
    # Tokenization
    "encode": pieces.encode_pieces,
    "pack": jobs.training_sequences,
}

_POLICIES = {policy.version: policy for policy in quality.POLICIES}
_HELP = {
    "docs": "a Parquet table of doc_id and text",
    "pages": "a Parquet table of page_id, url and html",
    "labels": "a Parquet table of doc_id and toxic",
    "vectors": "a Parquet table of vec_id and embedding",
    "queries": "a Parquet table of vec_id and embedding",
    "ledger": "the table written by the ledger job",
    "path": "where to keep the ledger",
    "policy": f"the version of the quality policy: {', '.join(_POLICIES)} (default: {quality.CURRENT_POLICY.version})",
    "output": "the folder to save to",
    "model": "the folder of a saved model, or for encode a SentencePiece file",
    "index": "the folder of a saved index",
    "tokenizer": "a tokenizer's JSON file",
    "capacity": "the most tokens in a sequence",
    "end_id": "the token that follows each document",
    "template_words": "the fewest words of a passage that counts as a host's template",
    "template_share": "the least share of a host's pages that have such a passage",
    "similarity": "the least Jaccard similarity of two linked documents",
    "window": "the fewest words of a passage that is cut",
    "rate": "the tolerated share of false findings among random-looking tokens",
    "recall": "the share of the true neighbours to reach",
    "dropout": "the share of merges to skip",
    "seed": "fixes every random draw",
}


def _load_policy(spark: SparkSession, version: str) -> quality.Policy:
    if version not in _POLICIES:
        raise ValueError(
            f"the policy must be one of {', '.join(_POLICIES)}, not {version!r}"
        )
    return _POLICIES[version]


COMMANDS = CommandLine(
    program="tabletree.llm",
    description="Jobs that prepare a text corpus on Apache Spark.",
    jobs=JOBS,
    helps=_HELP,
    loaders={
        DataFrame: lambda spark, path: spark.read.parquet(path),
        quality.Policy: _load_policy,
        toxicity.ToxicityModel: saved_models.load_toxicity_model,
        language_model.LanguageModel: saved_models.load_language_model,
        neighbours.VectorIndex: saved_models.load_index,
        pieces.PieceModel: pieces.load_piece_model,
    },
)
