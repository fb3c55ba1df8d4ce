"""Near-duplicate detection by Jaccard similarity of word shingles, using a prefix-tree join with no false negatives.

1. Count shingle frequencies across the corpus and sort each set in one global order, rarest first. Documents with
   too many unique shingles cannot reach the similarity threshold and are pruned.
2. Group documents with the same size and shared shingles into an *equivalence class*, represented by one set. This
   collapses exact duplicates, as well as copies that differ only in a serial number or a date.
3. Apply prefix filtering: similar sets share a token in their *prefixes*. Each such token has an *anchor*, the first
   class with it in its prefix. A set is replicated to the anchors of its prefix; near duplicates share the same few.
4. Hash-partition the sets at each anchor into tiles of bounded size. A task builds a trie from one tile and probes it
   with another. It returns a spanning forest of the links and a link count per set, never the individual pairs.

Shingles are compared by 56-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tabletree.llm.arrays import (
    from_binary,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_contiguous_array,
)
from tabletree.llm.blocks import Blocks
from tabletree.llm.components import connected_components
from tabletree.llm.parcels import (
    hashes_to_addresses,
    unpack_values,
    unpack_addresses,
    lookup_values,
)
from tabletree.llm.set_trie import OrderedSets
from tabletree.llm.texts import Words
from tabletree.operators.joins import broadcast_if_small, lookup_join
from tabletree.sources.tables import materialize, materialize_result

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
TILE_SETS = 1024
TILE_TOKENS = 2**18

_SET_FIELDS = pa.struct(
    {"class_key": pa.binary(), "tokens": pa.binary(), "prefix": pa.list_(pa.int64())}
)
_SET_SCHEMA = "row_no long, doc_id long, n_shingles long, n_shared long, class_key binary, tokens binary, prefix array<long>"


def similarity_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Group near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    A document's shingles are its distinct n-grams of `shingle_words` words, with A-Z lowercased. A shorter text is one
    shingle. Two documents are linked if their Jaccard similarity is at least `similarity`. `n_links` is the number of
    directly linked documents, and `component_id` is the smallest id in the document's connected component.

    Null or blank texts have no shingles and no links. Each row is a separate document, so duplicate rows link to each
    other. Rows with null ids are linked as usual but never supply a group's id. Long texts are not truncated.
    """

    def compute_groups() -> DataFrame:
        blocks = Blocks.store(docs.select("doc_id", "text"))
        groups = _find_duplicate_groups(
            blocks, shingle_words, similarity, count_links=True
        )
        return groups.select(
            "doc_id",
            "n_shingles",
            col("leader.doc_id").alias("component_id"),
            "n_links",
        )

    return materialize_result(docs.sparkSession, compute_groups)


def keep_one_per_group(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each of the `similarity_groups`.

    Link counts are not needed here, so comparisons between sets already known to be connected are skipped. This makes
    the cost of a very large group of near duplicates roughly linear in its size rather than quadratic.
    """
    blocks = Blocks.store(docs)

    def find_duplicate_rows() -> DataFrame:
        groups = _find_duplicate_groups(
            blocks, shingle_words, similarity, count_links=False
        )
        return groups.where("row_no != leader.row_no").select("row_no")

    duplicates = broadcast_if_small(
        materialize_result(docs.sparkSession, find_duplicate_rows)
    )
    return blocks.restore(blocks.rows.join(duplicates, "row_no", "anti"), col("text"))


def _find_duplicate_groups(
    blocks: Blocks, shingle_words: int, similarity: float, count_links: bool
) -> DataFrame:
    """Label each row with its group's representative (`leader`). `n_links` is complete only with `count_links`."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    counts = blocks.count_shared(
        lambda block, _: _hash_shingles(block, shingle_words)[0]
    )
    sets = materialize(
        blocks.apply(
            partial(_build_ordered_sets, shingle_words, threshold, blocks.count),
            _SET_SCHEMA,
            counts,
        )
    )
    classes = _build_equivalence_classes(sets, threshold)

    members = _explode_anchors(sets, classes)
    forest = _join_tiles(
        _assign_tiles(members, lit(True), probe_all=count_links), sets, threshold
    )
    components = connected_components(forest)
    if (
        not count_links
        and not (unresolved := _tile_unresolved_anchors(members, components)).isEmpty()
    ):
        components = connected_components(
            forest.union(_join_tiles(unresolved, sets, threshold))
        )

    degrees = forest.groupBy("node").agg(F.sum("n_links").alias("outer_links"))
    linked = classes.join(components, "node", "left").join(degrees, "node", "left")
    group_cols = {
        "component": coalesce("component", "node"),
        "n_links": expr("inner_links + zeroifnull(outer_links)"),
    }
    linked = materialize(
        linked.where("component IS NOT NULL OR inner_links > 0").withColumns(group_cols)
    )
    leaders = linked.groupBy("component").agg(F.min("earliest").alias("leader"))
    class_lookup = materialize(
        lookup_join(linked, leaders, ["component"]).select(
            "class_key", "leader", "n_links"
        )
    )
    rows = lookup_join(
        sets.select("row_no", "doc_id", "n_shingles", "class_key"),
        class_lookup,
        ["class_key"],
    )
    return rows.withColumns(
        {
            "leader": coalesce("leader", _dedup_sort_key()),
            "n_links": zeroifnull("n_links"),
        }
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_no")


def _hash_shingles(block: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, and their row offsets."""
    words = Words.of(pc.ascii_lower(to_contiguous_array(block["text"])))
    is_start = words.remaining() >= np.repeat(
        np.minimum(words.counts, length), words.counts
    )
    hashes = words.window_hashes(length)[is_start]
    rows = offsets_to_row_indices(words.offsets)[is_start]
    is_distinct = ~pd.Index(hashes + mix64(np.arange(len(block)))[rows]).duplicated()
    return hashes[is_distinct], sizes_to_offsets(
        np.bincount(rows[is_distinct], minlength=len(block))
    )


def _build_ordered_sets(
    length: int, threshold: Fraction, shards: int, block: pa.Table, counts: pa.Table
) -> pa.Table:
    """Compute each row's set size and, unless pruned, class key. Only a class's first row in the block has tokens."""
    hashes, offsets = _hash_shingles(block, length)
    frequency = lookup_values(
        hashes_to_addresses(hashes, shards),
        unpack_addresses(counts),
        unpack_values(counts, "count", np.float32),
    )
    is_shared = frequency > 0
    sizes = np.diff(offsets)
    n_shared = row_sums(is_shared, offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)

    # A token packs the log frequency into its high bits and the shingle hash into the rest, so rare tokens sort first.
    log_frequency = np.minimum(
        4 * np.log2(frequency[is_shared], dtype=np.float64) + 0.5, 127
    ).astype(np.uint64)
    tokens = (log_frequency << 56 | hashes[is_shared] >> 8).astype(np.int64)
    offsets = sizes_to_offsets(n_shared)

    records, seen_keys = [{}] * len(block), set()
    for row in np.flatnonzero((sizes > 0) & (n_shared >= min_overlap)):
        sorted_tokens = np.sort(tokens[offsets[row] : offsets[row + 1]])
        key = xxhash.xxh3_128_digest(sorted_tokens, int(sizes[row]))
        records[row] = {"class_key": key}
        if key not in seen_keys:
            seen_keys.add(key)
            records[row] |= {
                "tokens": sorted_tokens.tobytes(),
                "prefix": sorted_tokens[: len(sorted_tokens) - min_overlap[row] + 1],
            }
    columns = {
        "row_no": block["row_no"],
        "doc_id": block["doc_id"],
        "n_shingles": sizes,
        "n_shared": n_shared,
    }
    return pa.table(
        columns | dict(zip(_SET_FIELDS.names, pa.array(records, _SET_FIELDS).flatten()))
    )


def _build_equivalence_classes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each class's `earliest` row, its row number as `node`, the `copies` count and `inner_links` per copy."""
    classes = (
        sets.where("class_key IS NOT NULL")
        .groupBy("class_key", "n_shingles", "n_shared")
        .agg(F.min(_dedup_sort_key()).alias("earliest"), count("*").alias("copies"))
    )
    meets_threshold = f"n_shared * {threshold.denominator} >= (2 * n_shingles - n_shared) * {threshold.numerator}"
    return materialize(
        classes.selectExpr(
            "*",
            "earliest.row_no AS node",
            f"if({meets_threshold}, copies - 1, 0) AS inner_links",
        )
    )


def _explode_anchors(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one row per class and anchor, with the class's prefix tokens that are `owned` by that anchor."""
    class_stats = broadcast_if_small(
        classes.select("node", "n_shingles", "n_shared", "copies")
    )
    prefixes = sets.select(col("row_no").alias("node"), "prefix").where(
        "prefix IS NOT NULL"
    )
    postings = prefixes.join(class_stats, "node", "semi").select(
        "node", explode("prefix").alias("token")
    )
    anchors = postings.groupBy("token").agg(
        F.min("node").alias("anchor"), count("*").alias("n_classes")
    )
    # Materialize so that both sides of the join are plain shuffles and Spark can split a hot token's skewed partition.
    anchors = materialize(anchors.where("n_classes > 1").drop("n_classes"))
    members = (
        postings.join(anchors, "token")
        .groupBy("anchor", "node")
        .agg(collect_list("token").alias("owned"))
    )
    return materialize(members.join(class_stats, "node"))


def _count_tiles(condition: Column) -> Column:
    """Return an aggregate for the number of tiles needed by an anchor's members that match `condition`."""
    weight = greatest(col("n_shared"), lit(TILE_TOKENS // TILE_SETS))
    return least(
        count_if(condition),
        ceil(F.sum(when(condition, weight).otherwise(0)) / TILE_TOKENS),
    )


def _assign_tiles(
    members: DataFrame, is_leading: Column, probe_all: bool = True
) -> DataFrame:
    """Assign each member a `tile`, to be compared with tiles 0 through `last_partner`.

    Members matching `is_leading` go in the anchor's first tiles, which are compared with every tile. If `probe_all`
    is false, only tile 0 is.
    """
    members = members.withColumn("leads", is_leading)
    n_leading = _count_tiles(col("leads")).alias("front")
    n_trailing = _count_tiles(~col("leads")).alias("back")
    tile_counts = members.groupBy("anchor").agg(n_leading, n_trailing)
    members_with_counts = lookup_join(
        members, materialize(tile_counts.where("front > 0")), ["anchor"], "inner"
    )
    tile = expr(
        "if(leads, pmod(xxhash64(node), front), front + pmod(xxhash64(node), back))"
    )
    n_probe_tiles = col("front") if probe_all else lit(1)
    n_partners = when(tile < n_probe_tiles, col("front") + col("back")).otherwise(
        n_probe_tiles
    )
    return members_with_counts.withColumns(
        {"tile": tile, "last_partner": n_partners - 1}
    )


def _tile_unresolved_anchors(members: DataFrame, components: DataFrame) -> DataFrame:
    """Retile multi-tile anchors so that members outside the largest component are compared with all members."""
    large_anchors = (
        members.groupBy("anchor")
        .agg(_count_tiles(lit(True)).alias("tiles"))
        .where("tiles > 1")
    )
    members = lookup_join(members, large_anchors, ["anchor"], "inner").join(
        components, "node", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    largest = members.groupBy("anchor", "component").count().groupBy("anchor")
    largest = materialize(
        largest.agg(F.max(struct("count", "component"))["component"].alias("settled"))
    )
    return _assign_tiles(
        lookup_join(members, largest, ["anchor"]), col("component") != col("settled")
    )


def _join_tiles(tiled: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Run the similarity join per tile pair (cell), returning `node`, a connected `peer` and `n_links` per copy."""
    assignments = materialize(
        tiled.select(
            "anchor", "node", "tile", "last_partner", "n_shingles", "copies", "owned"
        )
    )
    tokens = sets.select(col("row_no").alias("node"), "tokens").where(
        "tokens IS NOT NULL"
    )
    members = tokens.join(broadcast_if_small(assignments), "node")
    members = members.selectExpr("*", "explode(sequence(0L, last_partner)) AS other")
    cell_key = [
        "anchor",
        least("tile", "other").alias("low"),
        greatest("tile", "other").alias("high"),
    ]
    member = struct("node", "tile", "n_shingles", "copies", "owned", "tokens").alias(
        "member"
    )
    # Cells are small but compute-heavy, so fix the partition count rather than letting Spark coalesce by size.
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = members.select(*cell_key, member).repartition(
        n_partitions, "anchor", "low", "high"
    )
    cells = partitioned.sortWithinPartitions("anchor", "low", "high").select(
        "anchor", "low", "high", "member.*"
    )
    return materialize(
        cells.mapInArrow(
            partial(_link_cells, threshold), "node long, peer long, n_links long"
        )
    )


def _link_cells(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in _iter_complete_cells(batches):
        edges = np.concatenate([_link_cell(threshold, cell) for cell in cells], axis=1)
        yield pa.record_batch(list(edges), ["node", "peer", "n_links"])


def _iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Yield lists of complete cells from sorted batches, buffering any cell that spans a batch boundary."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.stack([rows[name].to_numpy() for name in ("anchor", "low", "high")])
        starts = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist()]
        pending = [rows[starts[-1] :]]
        if len(starts) > 1:
            yield [rows[start:end] for start, end in zip(starts, starts[1:])]
    if pending:
        yield pending


def _link_cell(threshold: Fraction, cell: pa.RecordBatch) -> np.ndarray:
    nodes, tiles, copies = (
        cell[name].to_numpy() for name in ("node", "tile", "copies")
    )
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    build_rows = np.flatnonzero(tiles == low)
    probe_rows = np.flatnonzero(tiles == high)
    peers = nodes.copy()
    n_links = np.zeros(len(cell), np.int64)
    if len(build_rows) and len(probe_rows):
        sets = OrderedSets(
            *from_binary(cell["tokens"], np.int64), cell["n_shingles"].to_numpy()
        )
        is_owned = np.zeros(len(sets.vocabulary), bool)
        is_owned[
            np.searchsorted(sets.vocabulary, cell["owned"].flatten().to_numpy())
        ] = True
        for member, matches in sets.similar(
            sets.trie(build_rows.tolist()), probe_rows, threshold
        ):
            matches = matches[matches > member] if low == high else matches
            if (peers[matches] != peers[member]).any():
                merged = np.append(peers[matches], peers[member])
                peers[np.isin(peers, merged)] = merged.min()
            # A pair can appear at several anchors. Count it only at the one that owns its first common token.
            owned_matches = matches[is_owned[sets.first_common(member, matches)]]
            n_links[member] += copies[owned_matches].sum()
            n_links[owned_matches] += copies[member]
    return np.stack([nodes, peers, n_links])[:, (peers != nodes) | (n_links > 0)]
