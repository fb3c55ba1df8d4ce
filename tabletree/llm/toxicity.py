"""Clause-level toxicity scoring with a weighted finite-state grammar (see `abuse_grammar`).

A clause's weight is the sum of its term strengths, each multiplied by a context factor from the grammar. The log
odds of a document are a bias plus the weights of its clauses. Training selects abusive terms in any language from
labelled documents and fits their strengths using the same grammar.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, log, sqrt, xxhash64

from tabletree.llm.abuse_grammar import (
    THREAT_TERM,
    Grammar,
    find_matching_clauses,
    get_term_forms,
    tokenize,
)
from tabletree.llm.arrays import offsets_to_row_indices
from tabletree.llm.texts import (
    select_id_and_text,
    sliced_udf,
    sanitize_text,
    slice_text_batches,
)
from tabletree.llm.transducers import Transducer
from tabletree.sources.tables import materialize, ensure_min_partitions

MAX_EXAMPLES = 50_000
MAX_TERMS = 5_000

# Common English insults, which are scored even by an untrained model.
SEED_INSULTS = "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum stupid"
_SEED_STRENGTH = 5.0
_SEED_BIAS = -4.0

# Approximate number of candidate terms per example, used to correct for multiple comparisons.
_TERMS_PER_EXAMPLE = 20
_WILSON_Z = 2.0
_L2_PENALTY = 0.02
_TRAINING_STEPS = 600
_COUNTING_BYTES = 8 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """Term `strengths` in log odds, in order of precedence, and the `bias`: the log odds when no term matches."""

    strengths: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(
            [THREAT_TERM, *SEED_INSULTS.split()], _SEED_STRENGTH
        )
    )
    bias: float = _SEED_BIAS
    grammar: Grammar = Grammar()


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), abusive clause count `n_clauses` and `worst_clause` tokens.

    Each text is scored in full and independently, without a shuffle, so duplicate rows and null ids each get a result.
    A null or empty text is scored on the bias alone and has no worst clause. Ties go to the earliest clause.
    """
    schema = "score double, n_clauses long, worst_clause string"
    score_udf = sliced_udf(
        partial(_score_texts, model, model.grammar.compile()), schema
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", score_udf("text").alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: ToxicityModel = ToxicityModel(),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Extend and refit `prior` on the documents listed in `labels` (`doc_id`, `toxic` 0 or 1).

    At most `max_examples` labels are sampled by id hash, and at most `max_terms` terms are added. These limits bound
    all broadcast and collected data. Null labels are ignored, an id with conflicting labels is treated as toxic, and
    examples are deduplicated. Returns `prior` unchanged unless both classes are present.
    """
    doc_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) > 0 AS toxic"
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sample = materialize(doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples))
    labelled_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = ensure_min_partitions(
        materialize(labelled_df.select("text", "toxic").distinct())
    )
    class_sizes = dict(examples.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return prior

    terms = list(
        dict.fromkeys(
            [
                *prior.strengths,
                *_select_predictive_terms(examples, class_sizes, max_terms),
            ]
        )
    )
    schema = "toxic boolean, terms array<int>, weights array<double>"
    features_df = examples.mapInArrow(
        partial(_match_examples, terms, prior.grammar.compile()), schema
    )
    prior_strengths = np.array([prior.strengths.get(term, 0.0) for term in terms])
    training_df = (
        features_df.groupBy(features_df.columns).count().orderBy(features_df.columns)
    )
    strengths, bias = _fit_logistic_regression(
        training_df.toArrow(), prior_strengths, prior.bias
    )
    return ToxicityModel(dict(zip(terms, strengths.tolist())), bias, prior.grammar)


def _select_predictive_terms(
    examples: DataFrame, class_sizes: Mapping[bool, int], limit: int
) -> list[str]:
    """Select terms that predict toxicity and pass a log-likelihood ratio test, highest Wilson lower bound first."""
    counts = (
        examples.mapInArrow(_count_terms, "term string, n_docs long, n_toxic long")
        .groupBy("term")
        .sum()
    )
    n_docs = col("sum(n_docs)")
    n_toxic = col("sum(n_toxic)")
    z_squared = _WILSON_Z**2
    margin = _WILSON_Z * sqrt(n_toxic * (1 - n_toxic / n_docs) + z_squared / 4)
    lower_bound = (n_toxic + z_squared / 2 - margin) / (n_docs + z_squared)

    n_examples = sum(class_sizes.values())
    observed = {True: n_toxic, False: n_docs - n_toxic}
    llr = sum(
        n * log(greatest(n, lit(1)) / n_docs * n_examples / class_sizes[y])
        for y, n in observed.items()
    )
    is_mostly_toxic = lower_bound > (1 + 2 * class_sizes[True] / n_examples) / 3
    predictive_df = counts.where(
        is_mostly_toxic & (llr > math.log(_TERMS_PER_EXAMPLE * n_examples))
    )
    return [
        row.term
        for row in predictive_df.orderBy(lower_bound.desc(), "term")
        .limit(limit)
        .collect()
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _COUNTING_BYTES):
        tokens = tokenize(batch["text"])
        is_toxic = batch["toxic"].to_numpy(False)
        doc_tokens = pd.unique(
            offsets_to_row_indices(tokens.offsets).astype(np.int64) << 32 | tokens.codes
        )
        for form in get_term_forms(tokens.vocabulary):
            terms = form.dictionary_encode(null_encoding="encode")
            doc_terms = pd.unique(
                doc_tokens >> 32 << 32
                | terms.indices.to_numpy()[doc_tokens & 0xFFFFFFFF]
            )
            bincount = partial(np.bincount, minlength=len(terms.dictionary))
            codes = doc_terms & 0xFFFFFFFF
            n_docs = bincount(codes)
            n_toxic = bincount(codes[is_toxic[doc_terms >> 32]])
            counts = pa.record_batch(
                {"term": terms.dictionary, "n_docs": n_docs, "n_toxic": n_toxic}
            )
            yield counts.filter(pc.match_substring_regex(terms.dictionary, r"\pL"))


def _match_examples(
    terms: list[str], machine: Transducer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        term_weights = [Counter() for _ in range(len(batch))]
        for clause in find_matching_clauses(tokenize(batch["text"]), terms, machine):
            for term_id, weight in clause.matches:
                term_weights[clause.row][term_id] += weight
        term_ids = pa.array(
            [list(row_weights) for row_weights in term_weights], pa.list_(pa.int32())
        )
        weights = pa.array(
            [list(row_weights.values()) for row_weights in term_weights],
            pa.list_(pa.float64()),
        )
        yield pa.record_batch(
            [batch["toxic"], term_ids, weights], ["toxic", "terms", "weights"]
        )


def _fit_logistic_regression(
    examples: pa.Table, prior_strengths: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression by projected AdaGrad, with non-negative strengths regularized towards their priors."""
    terms, weights = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "weights")
    )
    rows = pc.list_parent_indices(examples["terms"]).to_numpy()
    is_toxic = examples["toxic"].to_numpy()
    counts = examples["count"].to_numpy()
    prior_params = np.append(prior_strengths, bias)
    params = prior_params.copy()
    squared_gradient_sum = np.full(len(prior_params), 1.0)
    for _ in range(_TRAINING_STEPS):
        errors = counts * (
            _sigmoid(
                np.bincount(rows, params[terms] * weights, len(counts)) + params[-1]
            )
            - is_toxic
        )
        gradient = np.append(
            np.bincount(terms, errors[rows] * weights, len(prior_strengths)),
            errors.sum(),
        )
        gradient += _L2_PENALTY * (params - prior_params)
        squared_gradient_sum += gradient**2
        params -= gradient / np.sqrt(squared_gradient_sum)
        params[:-1] = np.maximum(params[:-1], 0)
        # Cap the bias so that a text with no abusive clause is non-toxic regardless of class balance.
        params[-1] = min(params[-1], -1)
    return params[:-1], float(params[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _score_texts(
    model: ToxicityModel, machine: Transducer, texts: pa.Array
) -> pa.StructArray:
    tokens = tokenize(texts)
    strengths = list(model.strengths.values())
    log_odds = np.full(len(texts), model.bias)
    n_clauses = np.zeros(len(texts), np.int64)
    worst = {}
    for clause in find_matching_clauses(tokens, list(model.strengths), machine):
        weight = sum(strengths[term_id] * factor for term_id, factor in clause.matches)
        log_odds[clause.row] += weight
        n_clauses[clause.row] += weight > 0
        if weight > worst.get(clause.row, (0,))[0]:
            worst[clause.row] = weight, clause.tokens
    excerpts = {
        i: " ".join(tokens.vocabulary.take(tokens.codes[span]).to_pylist())
        for i, (_, span) in worst.items()
    }
    columns = [
        _sigmoid(log_odds),
        n_clauses,
        pa.array(map(excerpts.get, range(len(texts))), pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["score", "n_clauses", "worst_clause"])
