"""Deterministic, hash-based random numbers.

`rand`, `sample` and `randomSplit` depend on partitioning and row order, so results can change on a task retry or
on another cluster. Hashing the row key gives the same result everywhere.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tabletree.functions.columns import as_text, column

DEFAULT_SEED = 42


def uniform(key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts, such as split and fold, give independent values.

    A single key column uses the first 32 bits of the MD5 of "<seed>:<salt>:<key>", which is reproducible
    outside Spark. Composite keys, such as those of replicated rows, use `fast_uniform`.
    """
    if len(key_cols) != 1:
        return fast_uniform([*map(column, key_cols)], salt, seed)
    hash_input = concat_ws(":", lit(f"{seed}:{salt}"), as_text(key_cols[0]))
    return conv(substring(md5(hash_input), 1, 8), 16, 10).cast("long") / 2**32


def fast_uniform(
    key_cols: Sequence[Column], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Hash each key to a uniform value in [0, 1) with Spark's xxHash64, which is far cheaper than MD5 in `uniform`."""
    if not key_cols:
        raise ValueError(
            "a repeatable draw needs key columns; with_row_ids gives a table a key"
        )
    return shiftrightunsigned(xxhash64(lit(f"{seed}:{salt}"), *key_cols), 11) / 2**53
