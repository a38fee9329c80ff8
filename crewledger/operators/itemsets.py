"""Mine frequent itemsets of bounded size and their association rules.

Spark's FPGrowth has no limit on itemset size, so a few holders with the same long item list make it
enumerate every subset of that list. This implementation extends itemsets one item at a time
(Apriori-style), using only extensions that were frequent at the previous level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_remove,
    col,
    collect_list,
    count,
    element_at,
    explode,
    posexplode,
    size,
    sort_array,
)

from crewledger import settings
from crewledger.operators.frames import union_all
from crewledger.operators.skew import lookup_join, shuffle_partitions
from crewledger.workspace import materialize_and_count


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Emit a row per item in ``rest``, appending it to ``items``; later items stay in ``rest``."""
    return prefixes.select("*", posexplode("rest").alias("at", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
        "holders",
    )


def _prune_extensions(
    prefixes: DataFrame, frequent: DataFrame, frequent_count: int
) -> DataFrame:
    """Filter ``rest`` to the items that extend ``items`` into an itemset in ``frequent``."""
    prefix = F.slice("items", 1, size("items") - 1)
    extensions = frequent.groupBy(prefix.alias("items")).agg(
        collect_list(element_at("items", -1)).alias("endings")
    )
    pruned_suffix = F.filter("rest", lambda item: array_contains("endings", item))
    joined = lookup_join(prefixes, extensions, frequent_count, "items")
    return joined.select("items", pruned_suffix.alias("rest"), "holders")


def frequent_itemsets(
    links: DataFrame, min_support_count: int, max_size: int
) -> DataFrame:
    """Find all itemsets of up to ``max_size`` items with at least ``min_support_count`` holders.

    ``links`` has one row per distinct ``holder`` and ``item``; it is read twice. The result has
    ``items``, sorted ascending, and their support count in ``holders``.
    """
    is_frequent = col("holders") >= min_support_count
    frequent_items = (
        links.groupBy("item").agg(count("*").alias("holders")).filter(is_frequent)
    )
    frequent_items, frequent_count = materialize_and_count(frequent_items, "itemsets")
    levels = [frequent_items.select(array("item").alias("items"), "holders")]
    transactions = (
        lookup_join(links, frequent_items.select("item"), frequent_count, "item")
        .groupBy("holder")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .filter(size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("holders"))
    )
    is_long = size("rest") > settings.LONG_LIST_ITEMS.value(links.sparkSession)
    transactions, long_transaction_count = materialize_and_count(
        transactions, "lists", is_long
    )
    prefixes = transactions.withColumn("items", F.slice("rest", 1, 0))
    while frequent_count and len(levels) < max_size:
        prefixes = _extend_prefixes(prefixes).filter(size("rest") > 0)
        if long_transaction_count and len(levels) == 1:
            # Distribute a long transaction's itemsets across tasks by their first item.
            prefixes = prefixes.repartition(
                shuffle_partitions(prefixes), "items", "rest"
            )
        candidates = (
            _extend_prefixes(prefixes)
            .groupBy("items")
            .agg(F.sum("holders").alias("holders"))
        )
        frequent, frequent_count = materialize_and_count(
            candidates.filter(is_frequent), "itemsets"
        )
        levels.append(frequent)
        prefixes = _prune_extensions(
            prefixes.filter(size("rest") > 1), frequent, frequent_count
        )
    return union_all(levels)


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Derive ``given`` -> ``implied`` rules with support count (``holders``) and ``confidence``."""
    antecedents = itemsets.select(
        col("items").alias("given"), col("holders").alias("given_holders")
    )
    return (
        itemsets.filter(size("items") > 1)
        .withColumn("implied", explode("items"))
        .withColumn("given", array_remove("items", col("implied")))
        .join(antecedents, "given")
        .withColumn("confidence", col("holders") / col("given_holders"))
        .filter(col("confidence") >= min_confidence)
        .select("given", "implied", "holders", "confidence")
    )
