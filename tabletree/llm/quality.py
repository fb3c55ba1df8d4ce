"""Rule-based quality filtering. Metrics and rule results are computed once per document and stored in a ledger.

Each rule maps to one bit of the `failed_rules` bitmask. A policy is a mask of the rules it enforces, so evaluating a
new policy or running a rule ablation scans the small ledger instead of the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from tabletree.llm.arrays import window_coverage_mask, offsets_to_row_indices, row_sums
from tabletree.llm.texts import Words, sliced_udf, sanitize_text
from tabletree.sources.tables import (
    materialize,
    save_table,
    create_small_df,
    ensure_min_partitions,
)

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
    "n_letterless_words",
    "n_capital_words",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_broken_chars",
)

# SQL failure condition for each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "few_letters": "100 * n_letterless_words > 30 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * dup_line_chars > 40 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "n_ellipsis_lines > 2 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
}
RULE_BITS = {name: 1 << i for i, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of quality rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def failures(self) -> Column:
        """Return the bitmask of this policy's rules that a ledger row fails."""
        return col("failed_rules").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return self.failures() == 0


BASIC_POLICY = Policy("v1", ("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    "v2",
    (
        *BASIC_POLICY.rules,
        "symbols",
        "few_letters",
        "shouting",
        "word_length",
        "repeated_lines",
        "bullet_list",
        "teasers",
        "broken_encoding",
    ),
)
POLICIES = (BASIC_POLICY, CURRENT_POLICY)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Save each row's `doc_id`, `METRICS` and `failed_rules` to `path`, or materialize them if no path is given.

    Rows are evaluated independently on their full text, so duplicate rows and null ids each get an entry. Null or
    empty text has 0 for every metric and fails only `too_short`.
    """
    ledger = _with_failed_rules(
        ensure_min_partitions(docs.select("doc_id", "text")), "text"
    ).drop("text")
    return materialize(ledger) if path is None else save_table(ledger, path)


def keep_passing(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the documents that pass `policy`, with all their columns, in a single scan and without a shuffle."""
    temp_columns = [f"c{i}" for i in range(len(docs.columns))]
    evaluated_df = _with_failed_rules(
        ensure_min_partitions(docs.toDF(*temp_columns)),
        temp_columns[docs.columns.index("text")],
    )
    return evaluated_df.where(policy.keeps()).select(*temp_columns).toDF(*docs.columns)


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of dropping each `rule` from each policy `version`.

    `n_failed` counts documents that fail the rule. Of those, `n_regained` fail no other rule in the policy and would
    be added to `n_kept` if the rule were dropped. `words_regained` is their total word count.
    """
    totals_df = ledger.groupBy("failed_rules").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    # Add an all-zero row so that an empty ledger still reports zeros for every rule.
    zero_row_df = create_small_df(
        ledger.sparkSession,
        [dict.fromkeys(totals_df.columns, 0)],
        totals_df.schema.toDDL(),
    )
    ablations = [
        struct(
            lit(policy.version).alias("version"),
            lit(name).alias("rule"),
            lit(RULE_BITS[name]).cast("long").alias("bit"),
            policy.failures().alias("failures"),
        )
        for policy in policies
        for name in policy.rules
    ]
    by_rule = (
        totals_df.union(zero_row_df)
        .select("n_docs", "n_words", inline(array(*ablations)))
        .groupBy("version", "rule")
    )
    return by_rule.agg(
        expr("sum(if(failures = 0, n_docs, 0)) AS n_kept"),
        expr("sum(if(failures & bit != 0, n_docs, 0)) AS n_failed"),
        expr("sum(if(failures = bit, n_docs, 0)) AS n_regained"),
        expr("sum(if(failures = bit, n_words, 0)) AS words_regained"),
    )


def _with_failed_rules(df: DataFrame, text_column: str) -> DataFrame:
    metrics_udf = sliced_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in METRICS)
    )
    metrics_df = df.withColumn(
        "measured", metrics_udf(sanitize_text(text_column))
    ).select(*df.columns, "measured.*")
    bitmask_sql = " | ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return metrics_df.withColumn("failed_rules", expr(bitmask_sql))


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    vocab = words.vocabulary
    lengths = pc.utf8_length(words.vocabulary)
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": words.total(pc.count_substring_regex(vocab, "[#*$%&|<>]")),
        "n_repeat_words": row_sums(_repeated_trigram_mask(words), words.offsets),
        "n_letterless_words": words.total(
            pc.invert(pc.match_substring_regex(vocab, r"\pL"))
        ),
        "n_capital_words": words.total(
            pc.and_(pc.utf8_is_upper(vocab), pc.greater(lengths, 1))
        ),
        "n_broken_chars": words.total(
            pc.count_substring_regex(vocab, r"[\x00-\x1f\x7f-\x9f\x{fffd}]")
        ),
        **_compute_line_metrics(texts),
    }
    return pa.StructArray.from_arrays(
        [pa.array(metrics[name], pa.int64()) for name in METRICS], METRICS
    )


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(words.remaining() >= 3)
    group_ids = offsets_to_row_indices(words.offsets)[starts].astype(np.int64)
    for step in range(3):
        group_ids, _ = pd.factorize(
            group_ids * len(words.vocabulary) + words.codes[starts + step]
        )
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    return window_coverage_mask(starts, 3, len(words.codes))


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute line-level metrics for each text, ignoring blank lines."""
    split = pc.split_pattern(texts, "\n")
    encoded = split.flatten().dictionary_encode()
    lines = Words(
        pc.ascii_trim_whitespace(encoded.dictionary),
        encoded.indices.to_numpy(),
        split.offsets.to_numpy(),
    )
    lengths = pc.utf8_length(lines.vocabulary).to_numpy()[lines.codes]
    is_duplicate = pd.Index(
        offsets_to_row_indices(lines.offsets).astype(np.int64) << 32 | lines.codes
    ).duplicated() & (lengths > 0)
    ends_with_ellipsis = pc.or_(
        pc.ends_with(lines.vocabulary, "..."), pc.ends_with(lines.vocabulary, "…")
    )
    return {
        "n_lines": row_sums(lengths > 0, lines.offsets),
        "n_dup_lines": row_sums(is_duplicate, lines.offsets),
        "dup_line_chars": row_sums(lengths * is_duplicate, lines.offsets),
        "n_bullet_lines": lines.total(
            pc.match_substring_regex(lines.vocabulary, "^[-*•‣◦] ")
        ),
        "n_ellipsis_lines": lines.total(ends_with_ellipsis),
    }
