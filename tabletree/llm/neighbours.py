"""Approximate nearest neighbour search by inner product, with learned partitions (see `router`).

Each vector is indexed in its most probable partition. A query probes its most probable partitions and ranks all their
vectors by exact inner product. The number of probes needed depends on the data, so it is tuned by measuring recall
against a brute-force search.

Each partition is split into cells of bounded size and its queries into bounded batches, so a skewed partition, such
as one that holds a heavily duplicated vector, is spread over many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    size,
    xxhash64,
)

from tabletree.functions.draws import DEFAULT_SEED
from tabletree.llm.arrays import run_offsets, to_binary, to_lists, to_contiguous_array
from tabletree.llm.router import Router, l2_normalize, partition_graph
from tabletree.llm.texts import sliced_udf
from tabletree.operators.joins import broadcast_if_small
from tabletree.sources.tables import materialize

NEIGHBOURS = 20
TARGET_RECALL = 0.95
SAMPLE_ROWS = 16_384
TRIAL_QUERIES = 500
CELL_VALUES = 2**21

_GRAPH_DEGREE = 15
_MIN_SAMPLES_PER_PARTITION = 32
_SCORES_PER_BATCH = 2**21
_RESULT_SCHEMA = "query_id long, vec_id long, score double, part int"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `rows` of `vec_id`, `embedding` and `part`, with the `router` that assigned the partitions."""

    rows: DataFrame
    router: Router

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return len(self.router.weights)


def build_index(
    vectors: DataFrame,
    parts: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = DEFAULT_SEED,
) -> VectorIndex:
    """Index every valid row of `vec_id` and `embedding`, training the router on at most `sample_rows` of them.

    By default the partition count grows with the square root of the row count, capped by what the sample supports.
    A row is invalid if its id is null, or if its vector is null, zero, not of the most common length, or contains a
    null or non-finite value. Duplicate ids keep the smallest vector. Searching an empty index returns no rows.
    """
    spark = vectors.sparkSession
    length_counts = _usable(vectors).groupBy(size("embedding").alias("length")).count()
    dimensions, n_rows = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    rows = _usable(vectors, dimensions)
    if not n_rows:
        return VectorIndex(
            rows.withColumn("part", lit(0)), Router(np.zeros((1, 1)), np.zeros(1))
        )

    sample = (
        rows.orderBy(xxhash64("vec_id", lit(seed)))
        .limit(sample_rows)
        .select("embedding")
    )
    points = np.unique(
        l2_normalize(_embeddings_to_matrix(sample.toArrow()["embedding"], dimensions)),
        axis=0,
    )
    parts = max(
        1,
        min(
            parts or math.isqrt(n_rows) // 4, len(points) // _MIN_SAMPLES_PER_PARTITION
        ),
    )
    broadcast_points = spark.sparkContext.broadcast(points)
    graph = (
        spark.range(len(points))
        .mapInArrow(
            partial(_build_knn_graph, broadcast_points), "neighbours array<int>"
        )
        .toArrow()
    )
    broadcast_points.destroy()

    neighbours = (
        to_contiguous_array(graph["neighbours"])
        .flatten()
        .to_numpy()
        .reshape(len(points), -1)
    )
    rng = np.random.default_rng(seed)
    router = Router.fit(
        points, partition_graph(points, neighbours, parts, rng)[neighbours], parts, rng
    )
    return VectorIndex(
        materialize(rows.withColumn("part", _select_partitions(router, 1)[0])), router
    )


def measure_recall_by_probes(
    index: VectorIndex,
    queries: DataFrame,
    count: int = NEIGHBOURS,
    max_queries: int = TRIAL_QUERIES,
) -> list[float]:
    """Return the recall of the true neighbours when probing the first 1, 2, ... partitions of each query.

    The ground truth is computed for a sample of at most `max_queries` queries, by brute force over the whole index.
    """
    parts = index.router.parts
    sample = (
        _usable(queries, index.dimensions)
        .orderBy(xxhash64("vec_id", lit("trial")))
        .limit(max_queries)
    )
    routed = materialize(_route_queries(index, sample, parts))
    ground_truth = _search_partitions(index, routed, count).join(
        broadcast_if_small(routed.select("query_id", "parts")), "query_id"
    )
    hits_by_probe = dict(
        ground_truth.groupBy(expr("array_position(parts, part)")).count().collect()
    )
    cumulative_hits = np.cumsum(
        [hits_by_probe.get(probes, 0) for probes in range(1, parts + 1)]
    )
    return (
        (cumulative_hits / cumulative_hits[-1]).tolist()
        if hits_by_probe
        else [1.0] * parts
    )


def search(
    index: VectorIndex, queries: DataFrame, probes: int, count: int = NEIGHBOURS
) -> DataFrame:
    """Return each query's top `count` neighbours in `probes` partitions as `query_id`, `rank`, `vec_id` and `score`.

    Queries are rows of `vec_id` and `embedding`. Invalid queries (see `build_index`) return no rows, and a query never
    matches its own id. The score is the inner product in double precision, and ties go to the smaller id. A query with
    fewer than `count` results falls back to probing all partitions.
    """
    queries = _usable(queries, index.dimensions)
    results = materialize(
        _search_partitions(
            index, materialize(_route_queries(index, queries, probes)), count
        ).drop("part")
    )
    complete_ids = results.where(col("rank") == count).select("query_id")
    incomplete_queries = queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
    if probes >= index.router.parts or incomplete_queries.isEmpty():
        return results
    return results.join(complete_ids, "query_id", "semi").union(
        search(index, incomplete_queries, index.router.parts, count)
    )


def search_with_recall(
    index: VectorIndex,
    queries: DataFrame,
    recall: float = TARGET_RECALL,
    count: int = NEIGHBOURS,
) -> DataFrame:
    """Run `search` with the fewest probes that reach `recall`, adding `probes` and `measured_recall` columns."""
    if not 0 <= recall <= 1:
        raise ValueError("the recall must be from 0 to 1")
    probes, measured = next(
        pair
        for pair in enumerate(measure_recall_by_probes(index, queries, count), 1)
        if pair[1] >= recall
    )
    results = search(index, queries, probes, count)
    return results.withColumns(
        {"probes": lit(probes), "measured_recall": lit(measured)}
    )


def _usable(vectors: DataFrame, dimensions: int | None = None) -> DataFrame:
    rows = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    # Spark orders NaN above infinity, and array_contains is null rather than false for an array that holds a null.
    max_abs = "greatest(double(array_max(embedding)), -double(array_min(embedding)))"
    has_no_null = "NOT array_contains(embedding, double('inf'))"
    is_valid = f"vec_id IS NOT NULL AND {max_abs} > 0 AND {max_abs} < double('inf') AND {has_no_null}"
    if dimensions is None:
        return rows.where(is_valid)
    valid_rows = rows.where(f"{is_valid} AND size(embedding) = {dimensions}")
    return valid_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _embeddings_to_matrix(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    return (
        to_contiguous_array(column)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _build_knn_graph(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the indices of each sample point's nearest neighbours, including the point itself."""
    points = shared.value
    degree = min(_GRAPH_DEGREE + 1, len(points))
    step = _SCORES_PER_BATCH // len(points) + 1
    for batch in batches:
        for start in range(0, len(batch), step):
            nearest = np.argpartition(
                points[batch["id"][start : start + step]] @ points.T, -degree
            )[:, -degree:]
            neighbours = to_lists(
                nearest.ravel().astype(np.int32), degree * np.arange(len(nearest) + 1)
            )
            yield pa.record_batch([neighbours], ["neighbours"])


def _select_partitions(router: Router, count: int) -> Column:
    def route(embeddings: pa.Array) -> pa.Array:
        parts = router.route(
            _embeddings_to_matrix(embeddings, len(router.weights)), count
        )
        return to_lists(parts.ravel(), parts.shape[1] * np.arange(len(parts) + 1))

    return sliced_udf(route, "array<int>")("embedding")


def _route_queries(index: VectorIndex, queries: DataFrame, probes: int) -> DataFrame:
    return queries.select(
        col("vec_id").alias("query_id"),
        "embedding",
        _select_partitions(index.router, probes).alias("parts"),
    )


def _search_partitions(index: VectorIndex, routed: DataFrame, count: int) -> DataFrame:
    """Cogroup each query batch with each cell of the partition it probes, then keep the top `count` per query."""
    query_probes = routed.select(
        "query_id", "embedding", explode("parts").alias("part")
    )
    n_splits = ceil(F.count("*") * index.dimensions / CELL_VALUES)
    cell_counts = index.rows.groupBy("part").agg(n_splits.alias("cells"))
    # Safe to broadcast: one row per partition, and there are fewer partitions than sampled rows.
    layout = broadcast(
        cell_counts.join(
            query_probes.groupBy("part").agg(n_splits.alias("batches")), "part"
        )
    )

    cell_salt = "pmod(xxhash64(vec_id), cells) AS cell"
    all_cells = "explode(sequence(0L, cells - 1)) AS cell"
    batch_salt = "pmod(xxhash64(query_id), batches) AS batch"
    all_batches = "explode(sequence(0L, batches - 1)) AS batch"
    salted_vectors = index.rows.join(layout, "part").selectExpr(
        "part", cell_salt, all_batches, "vec_id", "embedding"
    )
    salted_queries = query_probes.join(layout, "part").selectExpr(
        "part", all_cells, batch_salt, "query_id", "embedding"
    )
    cogrouped = salted_vectors.groupBy("part", "cell", "batch").cogroup(
        salted_queries.groupBy("part", "cell", "batch")
    )
    candidates = cogrouped.applyInArrow(
        lambda rows, queries: _rank_cell(rows, queries, count), _RESULT_SCHEMA
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "part"
    ).where(col("rank") <= count)


def _rank_cell(rows: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """Return the `count` highest-scoring rows for each query."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
            "part": pa.int32(),
        }
    )
    results = [schema.empty_table()]
    if not len(rows) or not len(queries):
        return results[0]
    rows, dimensions = rows.sort_by("vec_id"), len(rows["embedding"][0])
    vectors = _embeddings_to_matrix(rows["embedding"], dimensions)
    # Among duplicate vectors, only the first `count` + 1 by id can appear in any query's results.
    codes = (
        to_binary(vectors.ravel(), dimensions * np.arange(len(rows) + 1))
        .dictionary_encode()
        .indices.to_pandas()
    )
    is_candidate = codes.groupby(codes).cumcount().to_numpy() <= count
    vectors = vectors[is_candidate]
    ids = rows["vec_id"].to_numpy()[is_candidate]

    for batch in queries.to_batches(_SCORES_PER_BATCH // len(ids) + 1):
        is_self_match = batch["query_id"].to_numpy()[:, None] == ids
        query_idx, vector_idx, scores = _top_k_inner_products(
            _embeddings_to_matrix(batch["embedding"], dimensions),
            vectors,
            is_self_match,
            count,
        )
        parts = pa.repeat(rows["part"][0], len(scores))
        results.append(
            pa.table(
                [batch["query_id"].take(query_idx), ids[vector_idx], scores, parts],
                results[0].column_names,
            )
        )
    return pa.concat_tables(results)


def _top_k_inner_products(
    queries: np.ndarray, vectors: np.ndarray, excluded: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of each query's `count` largest inner products.

    Matrix multiplication may round the same pair differently between calls, so it is only used to select candidates,
    with a tolerance for that error. Scores are then recomputed in a fixed summation order so that ties are exact.
    """
    approx_scores = np.where(excluded, -np.inf, queries @ vectors.T)
    k = min(count, len(vectors))
    tolerance = 1e-10 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    query_idx, vector_idx = np.nonzero(
        (approx_scores >= (np.partition(approx_scores, -k)[:, -k] - tolerance)[:, None])
        & ~excluded
    )
    scores = np.zeros(len(query_idx))
    for query_values, vector_values in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_values[query_idx] * vector_values[vector_idx]
    order = np.lexsort((vector_idx, -scores, query_idx))
    query_offsets = run_offsets(query_idx)
    top_k = order[
        np.arange(len(order)) - np.repeat(query_offsets[:-1], np.diff(query_offsets))
        < count
    ]
    return query_idx[top_k], vector_idx[top_k], scores[top_k]
