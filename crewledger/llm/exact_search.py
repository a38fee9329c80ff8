"""Exact top-k inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards, and a task multiplies one block
by one shard. It selects each query's top ``k`` without a full sort, and the partial results are
combined with a tree merge. No step holds more than one tile or ``fan_in`` hit lists per query, and
nothing is broadcast.

Rows can be assigned to *cells*, so that a query is only compared with the candidates in its cells.
Exact search uses a single cell; an index uses many.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from crewledger.llm import corpus, ragged
from crewledger.workspace import materialize_and_count

_SCORES_PER_BATCH = 1 << 20
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class TilingConfig:
    """Target row counts per query block and candidate shard, and the tree merge fan-in."""

    block_rows: int = 16_384
    shard_rows: int = 8_192
    fan_in: int = 64

    def __post_init__(self) -> None:
        if min(self.block_rows, self.shard_rows, self.fan_in - 1) < 1:
            raise ValueError(
                "a tile needs at least one row a side, and a merge two lists"
            )


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    return forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )


def clean_vectors(df: DataFrame) -> DataFrame:
    """Drop null ids and non-finite vectors, then keep the smallest ``embedding`` per ``vec_id``."""
    return (
        df.filter(col("vec_id").isNotNull() & is_finite(col("embedding")))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert vectors to the rows of a 64-bit matrix, zero-padded or truncated to ``width``."""
    values, offsets = ragged.from_lists(vectors)
    lengths = np.diff(offsets)
    max_length = max(lengths.max(initial=1), width or 1)
    matrix = np.zeros(
        (len(lengths), max_length), np.int64 if values.dtype.kind == "i" else float
    )
    matrix[np.arange(max_length) < lengths[:, None]] = values
    return matrix[:, :width]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` scores, unranked. Ties go to the lowest index."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    mask = scores >= kth_score
    excess_ties = np.count_nonzero(mask, axis=1) - k
    for row in np.flatnonzero(excess_ties):
        mask[
            row, np.flatnonzero(scores[row] == kth_score[row])[-excess_ties[row] :]
        ] = False
    return np.flatnonzero(mask).reshape(-1, k) % scores.shape[1]


def top_k_inner_products(
    queries: np.ndarray, shard: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``shard`` row indices and scores of each query's top ``k`` inner products."""
    is_integral = queries.dtype.kind == shard.dtype.kind == "i"
    max_product = math.prod(
        np.abs(matrix.astype(float)).max() for matrix in (queries, shard)
    )
    needs_bigint = is_integral and max_product * shard.shape[1] >= _MAX_EXACT_DOUBLE_INT

    def clip_scores(scores: np.ndarray) -> np.ndarray:
        return (
            np.int64(scores.clip(-_MAX_SCORE, _MAX_SCORE)) if needs_bigint else scores
        )

    # Deduplicate first: a matrix product may round identical rows differently and break their tie.
    unique_rows, inverse = np.unique(shard, axis=0, return_inverse=True)
    dtype = object if needs_bigint else float
    queries, unique_rows = queries.astype(dtype), unique_rows.astype(dtype)
    batch_size = max(1, _SCORES_PER_BATCH // max(len(shard), k * shard.shape[1]))
    indices, scores = [], []
    for batch in np.split(queries, range(batch_size, len(queries), batch_size)):
        indices.append(
            _top_k_indices(clip_scores(batch @ unique_rows.T).take(inverse, axis=1), k)
        )
        terms = batch[:, None] * unique_rows[inverse[indices[-1]]]
        scores.append(clip_scores(terms.cumsum(axis=2)[:, :, -1].copy()))
    return np.concatenate(indices), np.concatenate(scores).astype(
        np.int64 if is_integral else float
    )


def _search_tile(list_no: int, block: pa.Table, shard: pa.Table, k: int) -> dict:
    """Find each query's top ``k + 1`` hits in a shard, then drop the self-match if present."""
    shard = shard.sort_by("vec_id")
    candidates = to_matrix(shard["embedding"])
    queries = to_matrix(block["embedding"], candidates.shape[1])
    indices, scores = top_k_inner_products(
        queries, candidates, min(k + 1, len(candidates))
    )
    ids = shard["vec_id"].to_numpy()[indices]
    not_self = ids != block["vec_id"].to_numpy()[:, None]
    hits = pa.StructArray.from_arrays(
        [0 - scores[not_self], ids[not_self]], ["loss", "vec_id"]
    )
    return {
        "query_id": block["vec_id"],
        "list_no": np.full(len(queries), list_no),
        "hits": ragged.to_lists(hits, ragged.lengths_to_offsets(not_self.sum(axis=1))),
    }


def _merge_top_k(
    hit_lists: DataFrame, max_lists: int, k: int, fan_in: int
) -> DataFrame:
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k)
    parent = floor(col("list_no") / fan_in).alias("list_no")
    merged = hit_lists.groupBy("query_id", parent).agg(top_hits.alias("hits"))
    remaining_lists = math.ceil(max_lists / fan_in)
    return (
        _merge_top_k(merged, remaining_lists, k, fan_in)
        if remaining_lists > 1
        else merged
    )


def search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    cell_sizes: Sequence[tuple[int, int]],
    k: int,
    tiling: TilingConfig,
) -> DataFrame:
    """Return each query's top ``k`` among candidates that share a ``cell`` with any of its rows.

    ``cell_sizes`` holds the query row count and candidate count for each cell.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    grids, total_shards = [], 0
    for query_count, candidate_count in cell_sizes:
        blocks = math.ceil(query_count / tiling.block_rows)
        shards = math.ceil(candidate_count / tiling.shard_rows)
        grids.append({"blocks": blocks, "shards": shards, "first": total_shards})
        total_shards += shards
    grid_schema = "array<struct<blocks long, shards long, first long>>"
    grid = get(from_json(lit(json.dumps(grids)), grid_schema), "cell")

    def hash_partition(axis: str) -> Column:
        return pmod(xxhash64("vec_id"), grid[axis])

    def replicate_across(axis: str) -> Column:
        return explode(sequence(lit(0), grid[axis] - 1))

    def group_by_tile(df: DataFrame, block: Column, shard: Column) -> GroupedData:
        return (
            df.filter((grid["blocks"] > 0) & (grid["shards"] > 0))
            .withColumn("block", block)
            .withColumn("shard", shard)
            .select("vec_id", "embedding", "block", grid["first"] + col("shard"))
            .toDF("vec_id", "embedding", "block", "list_no")
            .groupBy("list_no", "block")
        )

    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    loss_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    hit_schema = f"struct<loss {loss_type}, vec_id long>"

    def search_tile(
        key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        return pa.table(
            _search_tile(key[0].as_py(), block, shard, k) if block and shard else {}
        )

    hit_lists = (
        group_by_tile(queries, hash_partition("blocks"), replicate_across("shards"))
        .cogroup(
            group_by_tile(
                candidates, replicate_across("blocks"), hash_partition("shards")
            )
        )
        .applyInArrow(
            search_tile, f"query_id long, list_no long, hits array<{hit_schema}>"
        )
    )
    return (
        _merge_top_k(hit_lists, total_shards, k, tiling.fan_in)
        .select("query_id", posexplode("hits").alias("place", "hit"))
        .select(
            "query_id",
            (col("place") + 1).alias("rank"),
            "hit.vec_id",
            (0 - col("hit.loss")).alias("score"),
        )
    )


def top_k_with_counts(
    queries: DataFrame,
    candidates: DataFrame,
    counts: tuple[int, int],
    k: int,
    tiling: TilingConfig,
) -> DataFrame:
    """Compute ``top_k`` for two DataFrames of cleaned vectors with known row ``counts``."""
    inputs = (df.withColumn("cell", lit(0)) for df in (queries, candidates))
    return search_cells(*inputs, [counts], k, tiling)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The candidate with the
    query's own id is excluded, and ties go to the smaller id. Rows with a null id or a null or
    non-finite vector are dropped, and ids are deduplicated by keeping the smallest vector. Shorter
    vectors are zero-padded. Integer vectors get exact integer scores, clipped to the 64-bit range;
    other scores are summed sequentially in double precision.
    """
    queries, query_count = materialize_and_count(clean_vectors(queries), "queries")
    candidates, candidate_count = materialize_and_count(
        clean_vectors(candidates), "candidates"
    )
    return top_k_with_counts(
        queries, candidates, (query_count, candidate_count), k, tiling
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches for every 50th vector, quantising components in 1/256 steps."""
    vector = col("embedding")
    quantised = (
        corpus.load(spark, data_dir, "embeddings")
        .filter(is_finite(vector))
        .withColumn(
            "embedding", transform(vector, lambda x: floor(256 * x.cast("double")))
        )
    )
    return top_k(quantised.filter(col("vec_id") % 50 == 0), quantised, k=5)


EXACT_NEIGHBOURS_SQL = """
WITH quantised AS (
    SELECT vec_id, min([floor(256 * x::DOUBLE) FOR x IN embedding]) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""
