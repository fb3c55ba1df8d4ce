"""Deterministic sampling and row replication for scaling a dataset down or up."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, inline, lit, sequence, struct

from tabletree.functions.draws import DEFAULT_SEED, uniform

# Input size budget for an experiment's base sample, per core and per node. A machine with at most
# SMALL_MACHINE_CORES cores gets a single core's budget in total.
BYTES_PER_CORE = 250 * 1024
BYTES_PER_NODE = 10 * 1024 * 1024
SMALL_MACHINE_CORES = 2
# Default scale factors for a sweep.
DOUBLING_SCALES = (1, 2, 4, 8, 16, 32, 64)

log = logging.getLogger(__name__)


def sample_fraction(
    df: DataFrame,
    fraction: float,
    key_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
    salt: str = "sample",
) -> DataFrame:
    """Sample each row with probability `fraction`. For the same seed and salt, a smaller fraction gives a subset."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be from 0 to 1, not {fraction}")
    return df if fraction == 1 else df.filter(uniform(key_cols, salt, seed) < fraction)


def get_core_budget_bytes(n_cores: int) -> int:
    """Return the base sample budget in bytes for a single-machine experiment."""
    if n_cores < 1:
        raise ValueError(f"the number of cores must be positive, not {n_cores}")
    return BYTES_PER_CORE * (n_cores if n_cores > SMALL_MACHINE_CORES else 1)


def get_node_budget_bytes(n_nodes: int) -> int:
    """Return the base sample budget in bytes for a cluster experiment."""
    if n_nodes < 1:
        raise ValueError(f"the number of nodes must be positive, not {n_nodes}")
    return BYTES_PER_NODE * n_nodes


@dataclass(frozen=True)
class BaseSample:
    """The sampling fraction that fits a budget, and the corresponding input size in bytes."""

    n_bytes: int
    fraction: float


def size_sample_to_budget(source_bytes: int, budget_bytes: int | None) -> BaseSample:
    """Size a sample to `budget_bytes`, using the full dataset if it fits or there is no budget."""
    if budget_bytes is not None and budget_bytes < source_bytes:
        return BaseSample(budget_bytes, budget_bytes / source_bytes)
    if budget_bytes is not None and budget_bytes > source_bytes:
        log.warning(
            "the budget of %d bytes exceeds the data set's %d; using all of it",
            budget_bytes,
            source_bytes,
        )
    return BaseSample(source_bytes, 1.0)


def draw_nested_samples(
    df: DataFrame,
    samples: Mapping[int, BaseSample],
    sample_id_col: str,
    key_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw nested samples in one pass, emitting each row once per sample it is in, tagged by `sample_id_col`."""
    sample_structs = [
        struct(
            lit(sample_id).alias(sample_id_col),
            lit(sample.n_bytes).cast("long").alias("base_bytes"),
            lit(sample.fraction).alias("sample_fraction"),
        )
        for sample_id, sample in samples.items()
    ]
    exploded_df = df.withColumn("_draw", uniform(key_cols, "sample", seed)).select(
        "*", inline(array(*sample_structs))
    )
    return exploded_df.filter("_draw < sample_fraction").drop("_draw")


def validate_scale_factors(scales: Sequence[int]) -> None:
    """Raise ValueError if `scales` is empty or contains a factor below 1."""
    if not scales or min(scales) < 1:
        raise ValueError(f"scale factors must be at least 1, not {list(scales)}")


def replicate_rows(df: DataFrame, factor: int) -> DataFrame:
    """Return `factor` copies of each row with a one-based `copy_no`. Query plan size is independent of `factor`."""
    validate_scale_factors([factor])
    return df.withColumn("copy_no", explode(sequence(lit(1), lit(factor))))
