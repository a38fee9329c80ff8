"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for up to ``max_epochs`` epochs. A document's
virtual finish time is its source's cumulative word count, including that document, divided by the
source's target. Sorting by finish time interleaves the sources so that every contiguous range has
the target proportions, and the mix is truncated at the budget. A source stops contributing once it
reaches its target, so its total is within one of its documents of that target.

Both running totals are computed in parallel over range partitions, so no source is sorted in a
single task. The source table stays in Spark, so the number of sources is unbounded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from crewledger.llm import corpus
from crewledger.llm.texts import repartition_if_small
from crewledger.operators.ordered import rank_with_running_total
from crewledger.operators.skew import salted_join
from crewledger.workspace import materialize


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``. Its DataFrames join on ``row``, the input row id."""

    inputs: DataFrame
    queued: DataFrame
    turns: DataFrame

    def rows(self) -> DataFrame:
        """Return the input rows in mix order, once for each time they were selected."""
        return self.inputs.join(self.turns, "row").orderBy("place").select("kept.*")

    def report(self, *columns: str) -> DataFrame:
        """Return each input row's ``columns``, ``size`` and word count in the mix (``taken``).

        ``source_size`` and ``target`` refer to the row's source.
        """
        selection_counts = self.turns.groupBy("row").agg(count("*").alias("times"))
        return (
            self.inputs.join(self.queued, "row")
            .join(selection_counts, "row", "left")
            .select(
                *(col("kept")[name].alias(name) for name in columns),
                "size",
                "source_size",
                "target",
                (col("size") * coalesce("times", lit(0))).alias("taken"),
            )
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = materialize(docs.groupBy("source").count(), "sources")
    ranked, _ = rank_with_running_total(
        sources, [asc_nulls_last("source")], "count", "so_far"
    )
    index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, weights))), index).alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from sources at capacity."""
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        allocated, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - allocated) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = (budget - allocated) / uncapped_weight


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ("*",),
) -> MixResult:
    """Mix whole documents up to ``budget`` words, which defaults to the total word count.

    ``docs`` has ``doc_id``, ``text`` and ``source``; its ``keep`` columns are passed through and may
    have any names. ``weights`` has ``source`` and ``weight``. Null is treated as a regular source,
    and sources without a positive weight get no budget. Duplicate rows count as separate documents.
    Texts with no words are never selected. The mix ends at the document boundary nearest the budget,
    and finish time ties are broken by ascending source. The result is deterministic for a given
    input and ``seed``.
    """
    size = col("size")
    queue_key = struct("source").alias("queue")
    word_count = coalesce(regexp_count("text", lit(corpus.WORD_PATTERN)), lit(0))
    inputs = materialize(
        repartition_if_small(docs).select(
            monotonically_increasing_id().alias("row"),
            struct(*keep).alias("kept"),
            queue_key,
            word_count.cast("long").alias("size"),
            xxhash64(lit(seed), "doc_id", "text").alias("lot"),
        ),
        "mix-inputs",
    )
    shuffled, total_words = rank_with_running_total(
        inputs.drop("kept"), [col("queue"), col("lot"), col("row")], "size", "through"
    )
    shuffled = materialize(
        shuffled.select("row", "queue", "size", "through"), "mix-queues"
    )
    budget = total_words if budget is None else budget

    sources = (
        shuffled.groupBy("queue")
        .agg(
            F.sum(size).alias("source_size"),
            F.min(col("through") - size).alias("before"),
        )
        .join(
            weights.groupBy(queue_key).agg(F.sum("weight").alias("weight")),
            "queue",
            "left",
        )
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    targets = _allocate_budget(materialize(sources, "mix-sources"), budget, max_epochs)
    queued = salted_join(shuffled, targets, "queue")

    cumulative_words = (
        col("epoch") * col("source_size") + col("through") - col("before")
    )
    candidates = (
        queued.filter((size > 0) & (col("target") > 0))
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .filter(cumulative_words - size < col("target"))
        .select(
            "row", "queue", size, (cumulative_words / col("target")).alias("finish")
        )
    )
    ranked, _ = rank_with_running_total(
        candidates, [col("finish"), col("queue")], "size", "total"
    )
    selected = ranked.filter(2 * col("total") - size <= 2 * budget).select(
        "row", "place"
    )
    return MixResult(inputs.select("row", "kept"), queued, selected)


DEFAULT_WEIGHTS = (5, 2, 1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a mix with cyclic source weights 5, 2, 1."""
    docs = corpus.load(spark, data_dir, "documents")
    weights = assign_cyclic_weights(docs, DEFAULT_WEIGHTS)
    return mix_sources(docs, weights, keep=["doc_id"]).report("doc_id")
