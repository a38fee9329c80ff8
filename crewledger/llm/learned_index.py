"""Approximate nearest neighbours by learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is partitioned into balanced regions, and a softmax classifier
is trained to predict the regions of a vector's neighbours. Large regions are split into cells the
same way, in parallel and each from its own sample, so the cell count scales with the table. Every
row is assigned to one cell. A query probes its most probable cells and reranks their rows exactly.
The probe count is calibrated by measuring recall against exact search over all rows and choosing
the smallest count that meets the target.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    explode,
    get,
    lit,
    pmod,
    xxhash64,
)

from crewledger import filesystem
from crewledger.llm import corpus, ragged
from crewledger.llm.exact_search import (
    TilingConfig,
    search_cells,
    top_k_with_counts,
    to_matrix,
    top_k_inner_products,
    clean_vectors,
)
from crewledger.llm.routing import Router, fit_classifier
from crewledger.operators.ordered import top_per_group
from crewledger.sources.guard import loading
from crewledger.workspace import materialize, release

GRAPH_DEGREE = 10

_SAMPLE_ROWS_PER_PART = 128
_PROBABILITIES_PER_BATCH = 1 << 21
_CLASSIFIER_SCHEMA = "region int, weights array<array<double>>"


def _filter_searchable_vectors(df: DataFrame) -> DataFrame:
    return clean_vectors(df.filter(exists("embedding", lambda x: x != 0)))


def _sample_vectors(
    vectors: DataFrame, max_rows: int, name: str
) -> tuple[DataFrame, pa.Table]:
    """Return a deterministic sample as a materialized DataFrame and an Arrow table sorted by id."""
    sample_key = pmod(xxhash64(lit(name), "vec_id"), lit(max(vectors.count(), 1)))
    sampled = (
        vectors.filter(sample_key < 2 * max_rows)
        .orderBy(sample_key, "vec_id")
        .limit(max_rows)
    )
    sample_df = materialize(sampled, name)
    return sample_df, sample_df.toArrow().sort_by("vec_id")


def _assign_cells(vectors: DataFrame, router: Router) -> DataFrame:
    """Add a ``cell`` column with each vector's assigned cell."""

    @arrow_udf("int")
    def predict_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.place(embeddings), pa.int32())

    return vectors.withColumn("cell", predict_cell("embedding"))


def _route_queries(
    queries: DataFrame,
    router: Router,
    probes: int,
    cell_sizes: np.ndarray,
    min_rows: int,
) -> DataFrame:
    """Return one row per query and probed ``cell``.

    Each query probes ``probes`` cells, or more if needed to cover ``min_rows`` rows.
    """
    step = max(1, _PROBABILITIES_PER_BATCH // len(cell_sizes))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, step)
            for batch in batches
            for i in range(0, len(batch), step)
        )
        for chunk in chunks:
            cells = router.preferences(chunk["embedding"])
            probed = cell_sizes[cells].cumsum(axis=1) - cell_sizes[cells] < min_rows
            probed[:, :probes] = True
            offsets = ragged.lengths_to_offsets(probed.sum(axis=1))
            yield chunk.append_column(
                "cell", ragged.to_lists(np.int32(cells[probed]), offsets)
            )

    schema = queries.withColumn("cell", lit(None).cast("array<int>")).schema
    return queries.mapInArrow(route_batches, schema).withColumn("cell", explode("cell"))


def _count_cell_rows(df: DataFrame, num_cells: int) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(num_cells)])


@dataclass(frozen=True)
class LearnedIndex:
    """An index of vectors with their assigned ``cell``, the router and per-cell row counts."""

    vectors: DataFrame
    router: Router
    sizes: np.ndarray
    tiling: TilingConfig

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_size: int = 1_000
    ) -> np.ndarray:
        """Measure recall against exact search at 1, 2, 3... probes on ``sample_size`` queries."""
        sample_df, sample = _sample_vectors(
            _filter_searchable_vectors(queries), sample_size, "trial-queries"
        )
        counts = (len(sample), int(self.sizes.sum()))
        ground_truth = top_k_with_counts(
            sample_df, self.vectors, counts, k, self.tiling
        )
        neighbours = (
            self.vectors.join(ground_truth, "vec_id")
            .select("query_id", "cell")
            .toArrow()
        )
        release(sample_df)
        if not neighbours:
            return np.ones(len(self.sizes))
        query_idx = np.searchsorted(
            sample["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
        )
        ranks = self.router.preferences(sample["embedding"]).argsort(axis=1)
        hits = np.bincount(
            ranks[query_idx, neighbours["cell"].to_numpy()], minlength=len(self.sizes)
        )
        return hits.cumsum() / len(neighbours)

    def probes_for(
        self, queries: DataFrame, k: int, target_recall: float = 0.96
    ) -> int:
        """Return the smallest probe count whose measured recall meets ``target_recall``."""
        return (
            int(np.searchsorted(self.recall_by_probes(queries, k), target_recall)) + 1
        )

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Search like ``exact_search.top_k``, limited to each query's top ``probes`` cells.

        Additional cells are probed if those contain too few rows to return ``k`` results.
        """
        routed = _route_queries(
            _filter_searchable_vectors(queries), self.router, probes, self.sizes, k + 1
        )
        query_counts = _count_cell_rows(routed, len(self.sizes))
        sizes = list(zip(query_counts.tolist(), self.sizes.tolist()))
        return search_cells(routed, self.vectors, sizes, k, self.tiling)

    def save(self, path: str) -> None:
        """Write the index to a new directory at ``path``. A partial write cannot be loaded."""
        spark = self.vectors.sparkSession
        path = filesystem.create_folder(spark, path)
        self.vectors.write.parquet(f"{path}/vectors")
        classifiers = [(None, self.router.regions), *self.router.divided.items()]
        rows = [(region, weights.tolist()) for region, weights in classifiers]
        spark.createDataFrame(rows, _CLASSIFIER_SCHEMA).coalesce(1).write.parquet(
            f"{path}/router"
        )


def load_index(
    spark: SparkSession, path: str, tiling: TilingConfig = TilingConfig()
) -> LearnedIndex:
    """Load a saved index. Raises ``LoadError`` if it is missing or incomplete."""
    with loading(path):
        rows = spark.read.parquet(f"{path}/router").collect()
        vectors = spark.read.parquet(f"{path}/vectors")
    classifiers = {region: np.array(weights) for region, weights in rows}
    router = Router(classifiers.pop(None), classifiers)
    return LearnedIndex(
        vectors, router, _count_cell_rows(vectors, router.offsets[-1]), tiling
    )


def _choose_partition_count(sample_size: int) -> int:
    return max(sample_size // _SAMPLE_ROWS_PER_PART, min(8, sample_size), 1)


def _fit_region_router(
    vectors: DataFrame, sample_rows: int, tiling: TilingConfig
) -> Router:
    sample_df, sample = _sample_vectors(vectors, sample_rows, "graph-sample")
    graph = top_k_with_counts(
        sample_df, sample_df, (len(sample),) * 2, GRAPH_DEGREE, tiling
    ).toArrow()
    release(sample_df)
    endpoint_ids = np.column_stack(
        [graph["query_id"].to_numpy(), graph["vec_id"].to_numpy()]
    )
    edges = np.searchsorted(sample["vec_id"].to_numpy(), endpoint_ids)
    return Router(
        fit_classifier(
            to_matrix(sample["embedding"]), edges, _choose_partition_count(len(sample))
        )
    )


def _split_regions(
    coarse_index: LearnedIndex, sample_rows: int, cell_rows: int
) -> Router:
    """Fit a cell classifier for each region larger than ``cell_rows``, one task per region."""
    region_sizes = coarse_index.sizes.tolist()
    dim = coarse_index.router.width

    def fit_region(sample: pa.Table) -> pa.Table:
        region = sample["cell"][0].as_py()
        matrix = to_matrix(sample.sort_by("vec_id")["embedding"], dim)
        nearest, _ = top_k_inner_products(
            matrix, matrix, min(GRAPH_DEGREE + 1, len(matrix))
        )
        edges = np.column_stack(
            [np.arange(len(matrix)).repeat(nearest.shape[1]), nearest.ravel()]
        )
        num_cells = min(
            math.ceil(region_sizes[region] / cell_rows),
            _choose_partition_count(len(matrix)),
        )
        weights = fit_classifier(matrix, edges[edges[:, 0] != edges[:, 1]], num_cells)
        return pa.table(
            {"region": pa.array([region], pa.int32()), "weights": [weights.tolist()]}
        )

    region_size = get(lit(region_sizes), "cell")
    sample_key = pmod(xxhash64(lit("region-sample"), "vec_id"), region_size)
    candidates = coarse_index.vectors.filter(
        (region_size > cell_rows) & (sample_key < 2 * sample_rows)
    )
    partitioned = candidates.repartition(len(region_sizes), "cell")
    samples = top_per_group(
        partitioned, ["cell"], [sample_key, col("vec_id")], sample_rows
    )
    fitted = (
        samples.groupBy("cell").applyInArrow(fit_region, _CLASSIFIER_SCHEMA).collect()
    )
    return Router(
        coarse_index.router.regions,
        {region: np.array(weights) for region, weights in fitted},
    )


def _index_vectors(
    router: Router, vectors: DataFrame, tiling: TilingConfig
) -> LearnedIndex:
    indexed = materialize(_assign_cells(vectors, router), "index")
    release(vectors)
    return LearnedIndex(
        indexed, router, _count_cell_rows(indexed, router.offsets[-1]), tiling
    )


def build_index(
    df: DataFrame,
    sample_rows: int = 16_384,
    cell_rows: int = 8_192,
    tiling: TilingConfig = TilingConfig(),
) -> LearnedIndex:
    """Build an index over ``df``, training each classifier on at most ``sample_rows`` rows.

    A classifier has one partition per 128 sampled rows, with a minimum of eight if the sample has
    that many rows. Subject to that limit, a region gets one cell per ``cell_rows`` rows. Zero
    vectors are excluded; other rows are handled as in ``exact_search.top_k``. Duplicate vectors
    can produce an oversized cell, which is then searched in multiple shards.
    """
    if min(sample_rows, cell_rows) < 1:
        raise ValueError("a sample and a cell need at least one row")
    vectors = materialize(_filter_searchable_vectors(df), "vectors")
    coarse_index = _index_vectors(
        _fit_region_router(vectors, sample_rows, tiling), vectors, tiling
    )
    if coarse_index.sizes.max() <= cell_rows:
        return coarse_index
    return _index_vectors(
        _split_regions(coarse_index, sample_rows, cell_rows),
        coarse_index.vectors,
        tiling,
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of every 20th vector by id."""
    embeddings = corpus.load(spark, data_dir, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return index.search(queries, 20, index.probes_for(queries, 20))
