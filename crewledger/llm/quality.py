"""A quality classifier that labels every line good or bad with a conditional random field.

A line's emission score depends on its own features and those of its neighbours, and the transition
score favours consecutive lines with the same label. A document's quality is the expected fraction
of its bytes in good lines. The model has a few dozen parameters, so scoring is a shuffle-free scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, inline, size, xxhash64

from crewledger.llm import chain_crf, corpus, ragged, texts
from crewledger.llm.line_features import (
    NUM_FEATURES,
    LineFeatures,
    extract_line_features,
    add_context_features,
)
from crewledger.workspace import materialize

THRESHOLD = 0.3

_L2_PENALTY = 0.1

# Maximum fraction of the sample's line budget that a single document may use.
_MAX_FRACTION = 0.1


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters: line and context feature weights, and the coupling between adjacent labels."""

    weights: np.ndarray
    coupling: float

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return the probability that each line is good, conditioned on its whole text."""
        lengths = np.diff(lines.offsets)
        emissions = (add_context_features(lines.features, lengths) * self.weights).sum(
            axis=1
        )
        return chain_crf.compute_posterior(emissions, self.coupling, lengths).good

    def score(self, text_batch: pa.Array) -> np.ndarray:
        """Return each text's mean line marginal, weighted by line size in bytes."""
        lines = extract_line_features(text_batch)
        good_bytes = ragged.segment_sums(
            self.marginals(lines) * lines.sizes, lines.offsets
        )
        return good_bytes / np.maximum(
            ragged.segment_sums(lines.sizes, lines.offsets), 1
        )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Sample labelled documents by lowest hash and return their labels, line sizes and features."""
    quality = col("quality").cast("int")
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & quality.isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg((avg(quality) >= 0.5).alias("good"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(xxhash64("doc_id", "text").alias("lot"), "good", "text")
    )

    def featurize_batch(text_batch: pa.Array) -> list[pa.Array]:
        lines = extract_line_features(text_batch)
        features = ragged.to_lists(lines.features.ravel(), lines.offsets * NUM_FEATURES)
        return [ragged.to_lists(lines.sizes, lines.offsets), features]

    schema = "sizes array<long>, features array<double>"
    num_lines = size("sizes")
    features_df = materialize(
        texts.map_texts(labelled_docs, ["lot", "good"], featurize_batch, schema)
        .filter(num_lines.between(1, _MAX_FRACTION * max_lines))
        .dropDuplicates(["lot"]),
        "quality-sample",
    )
    line_counts = (
        features_df.select("lot", num_lines).orderBy("lot").take(max_documents)
    )
    if num_docs := np.searchsorted(
        np.cumsum([count for _, count in line_counts]), max_lines, "right"
    ):
        features_df = features_df.filter(col("lot") <= line_counts[num_docs - 1].lot)
    return features_df.toArrow().sort_by("lot")


def _infer_line_labels(
    features: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, doc_labels: np.ndarray
) -> np.ndarray:
    """Propagate document labels to lines, allowing occasional good lines in bad documents.

    A per-line classifier identifies those lines. They remain labelled bad if they would bring the
    document up to the threshold, since that would contradict its label.
    """
    lengths = np.diff(offsets)
    inherited_labels = np.repeat(doc_labels, lengths)
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights, _ = chain_crf.fit(
        design_matrix, inherited_labels, np.ones(len(features), np.int64), _L2_PENALTY
    )
    predicted_good = design_matrix @ weights > 0
    below_threshold = ragged.segment_sums(
        predicted_good * sizes, offsets
    ) < THRESHOLD * ragged.segment_sums(sizes, offsets)
    return inherited_labels | (predicted_good & np.repeat(below_threshold, lengths))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_lines: int = 60_000,
) -> QualityModel:
    """Fit on a sample of at most ``max_documents`` whole documents and ``max_lines`` lines.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other values and labels
    with no matching document are ignored. Duplicate labels are resolved by majority vote, with ties
    counted as good. With no labels, the model assigns every line a probability of 0.5.
    """
    sample = _sample_labelled_documents(docs, labels, max_documents, max_lines)
    sizes, offsets = ragged.from_lists(sample["sizes"])
    features = ragged.from_lists(sample["features"])[0].reshape(-1, NUM_FEATURES)
    line_labels = _infer_line_labels(
        features, sizes, offsets, sample["good"].to_numpy()
    )
    lengths = np.diff(offsets)
    return QualityModel(
        *chain_crf.fit(
            add_context_features(features, lengths), line_labels, lengths, _L2_PENALTY
        )
    )


def score_lines(
    docs: DataFrame, model: QualityModel, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``line`` number and ``p_good`` for each line containing a word."""

    def score_batch(text_batch: pa.Array) -> list[pa.Array]:
        lines = extract_line_features(text_batch)
        line_scores = pa.StructArray.from_arrays(
            [lines.numbers, model.marginals(lines)], ["line", "p_good"]
        )
        return [ragged.to_lists(line_scores, lines.offsets)]

    scored = texts.map_texts(
        docs, keep, score_batch, "_lines array<struct<line long, p_good double>>"
    )
    return scored.select("*", inline("_lines")).drop("_lines")


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a quality ``score`` from 0 to 1 for each row.

    Null texts and texts with no words score 0. Rows are not deduplicated.
    """
    return texts.map_texts(
        docs, keep, lambda batch: [model.score(batch)], "score double"
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return texts.filter_by_text(docs, lambda batch: model.score(batch) >= threshold)


def fit_corpus_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a model on the corpus in ``data_dir``, holding out the labels of 20% of its documents."""
    labels = corpus.load(spark, data_dir, "labels").filter(~corpus.held_out(5))
    return fit_quality_model(corpus.load(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = corpus.load(spark, data_dir, "documents")
    keep = ["doc_id", corpus.held_out(5).alias("held_out")]
    scored = score_quality(docs, fit_corpus_model(spark, data_dir), keep)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
