"""Set similarity join that finds one match per holder with a Jaccard similarity of at least 0.5.

Jaccard similarity is the size of the intersection divided by the size of the union. Prefix
filtering generates candidates with no false negatives at any set size. With items sorted by
ascending frequency, the first two items that similar sets share lie in the rarer half of both, so
each pair of items from that half is a *signature*. Any further shared items must follow the
signature, which gives an upper bound, ``reach``, on the size of the other set.

Only one match is needed. The sets with a given signature become candidates in rounds of growing
size, and only unmatched sets probe them, so a large cluster of similar sets is resolved early.

The number of signatures is quadratic in set size, so only short sets inline their items in each
index entry. Long sets use a fixed-size ``sketch`` to prune dissimilar candidates, and their items
are joined back once for each remaining pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    lag,
    lead,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from crewledger.operators.frames import union_all
from crewledger.operators.skew import HotKeys, find_hot_keys, salted_join
from crewledger.workspace import materialize, materialize_and_measure, release

MIN_SIMILARITY = 0.5

# Approximate number of candidates per signature in the first round, and the multiplier per round.
_CANDIDATE_GROWTH_FACTOR = 24

# Sets with more items than this are considered long and are not inlined in the index.
_MAX_INLINE_ITEMS = 24

_SKETCH_WORDS = 8


def _filter_by_size(sets: DataFrame) -> DataFrame:
    """Keep the sets for which some other set is between half and twice as large."""
    size = col("size")
    size_window = Window.partitionBy(lit(0)).orderBy("size")
    has_peer = (
        (col("count") > 1)
        | (lag(size).over(size_window) >= MIN_SIMILARITY * size)
        | (lead(size).over(size_window) * MIN_SIMILARITY <= size)
    )
    eligible_sizes = (
        sets.groupBy(size).count().withColumn("has_peer", has_peer).filter("has_peer")
    )
    return salted_join(sets, eligible_sizes, "size", "left_semi")


def _bitmap_sketch(items: Column) -> Column:
    """Build a bitmap of 64-bit words in which each item toggles one bit.

    The Hamming distance of two sketches is a lower bound on the sets' symmetric difference size.
    """
    bit_positions = transform(
        items, lambda item: pmod(F.hash(item), lit(64 * _SKETCH_WORDS))
    )
    zero, one = (lit(value).cast("bigint") for value in (0, 1))

    def toggle_bit(bits: Column, position: Column) -> Column:
        return bits.bitwiseXOR(call_function("shiftleft", one, position % 64))

    def build_word(word_index: Column) -> Column:
        return aggregate(
            F.filter(bit_positions, lambda pos: floor(pos / 64) == word_index),
            zero,
            toggle_bit,
        )

    return transform(sequence(lit(0), lit(_SKETCH_WORDS - 1)), build_word)


def _may_match_long_set(size: Column) -> Column:
    return size > MIN_SIMILARITY * _MAX_INLINE_ITEMS


def _sort_items_by_rarity(sets: DataFrame) -> DataFrame:
    """Sort ``items`` by ascending frequency and add ``codes``, unique item ids, to short sets."""
    set_items = sets.select("set_id", "has_twin", explode("items").alias("item"))
    item_counts = (
        set_items.groupBy("item")
        .count()
        .withColumn("code", monotonically_increasing_id())
    )
    entries = sort_array(collect_list(struct("count", "item", "code")))
    size = col("size")
    return (
        salted_join(set_items, materialize(item_counts, "items"), "item")
        .groupBy("set_id", "has_twin")
        .agg(entries["item"].alias("items"), entries["code"].alias("codes"))
        .withColumn("size", F.size("items"))
        .withColumn("codes", when(size <= _MAX_INLINE_ITEMS, col("codes")))
        .withColumn(
            "sketch", when(_may_match_long_set(size), _bitmap_sketch(col("items")))
        )
    )


def _signatures(sets: DataFrame) -> DataFrame:
    """Generate a signature for each pair of items in a set's prefix.

    The null past the end of every set acts as a sentinel, so one shared item also forms a pair.
    """
    size = col("size")
    second_index = col("second")
    max_second_index = size + 1 - ceil(MIN_SIMILARITY * size).cast("int")
    max_overlap = size + 1 - second_index
    return (
        sets.withColumn("second", explode(sequence(lit(1), max_second_index)))
        .withColumn("first", explode(sequence(lit(0), second_index - 1)))
        .withColumn(
            "signature", xxhash64(get("items", "first"), get("items", second_index))
        )
        .withColumn("reach", floor(max_overlap * (1 + 1 / MIN_SIMILARITY)) - size)
        .drop("first", "second", "items")
    )


def signature_index(sets: DataFrame) -> DataFrame:
    """Build an inverted index of the signatures on which a set could match another.

    ``sets`` has a ``set_id`` per distinct ``items`` list, and ``has_twin`` flags exact duplicates.
    ``turn`` is the round in which an entry is a candidate; a signature has no candidates after its
    ``last_turn``.
    """
    entries = _signatures(
        _filter_by_size(materialize(_sort_items_by_rarity(sets), "sets"))
    )
    signature_stats = (
        entries.groupBy("signature")
        .agg(count("*"), F.min("size"), F.max("reach"))
        .toDF("signature", "crowd", "least", "most")
        .filter("crowd > 1 and least <= most")
    )
    hash_position = pmod(xxhash64("set_id", "signature"), "crowd") + 1
    round_index, last_round = (
        floor(log(float(_CANDIDATE_GROWTH_FACTOR), pos))
        for pos in (hash_position, "crowd")
    )
    return (
        salted_join(entries, signature_stats, "signature")
        .filter("least <= reach and size <= most")
        .select(
            *entries.columns, round_index.alias("turn"), last_round.alias("last_turn")
        )
    )


def candidate_pairs(
    probe_entries: DataFrame, candidate_entries: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join ``probe_entries`` to candidates (``offer_*``) that pass the size and sketch filters."""
    set_cols = ("set_id", "codes", "sketch", "size", "reach")
    candidates = candidate_entries.select(
        "signature", *(col(name).alias(f"offer_{name}") for name in set_cols)
    )
    word_indices = range(_SKETCH_WORDS)
    hamming_distance = sum(
        expr(f"bit_count(sketch[{i}] ^ offer_sketch[{i}])") for i in word_indices
    )
    combined_size = col("size") + col("offer_size")
    max_overlap = (combined_size - coalesce(hamming_distance, lit(0))) / 2
    return (
        salted_join(
            probe_entries.select("signature", *set_cols),
            candidates,
            "signature",
            hot=hot_keys,
        )
        .filter(
            "offer_set_id != set_id and offer_size <= reach and size <= offer_reach"
        )
        .filter(max_overlap * (1 + MIN_SIMILARITY) >= MIN_SIMILARITY * combined_size)
    )


def _jaccard_similarity(left_col: str, right_col: str) -> Column:
    """Return the Jaccard similarity of two array columns, or null if either is null."""
    intersection_size = array_size(array_intersect(left_col, right_col))
    return intersection_size / (
        array_size(left_col) + array_size(right_col) - intersection_size
    )


def _best_matches(candidates: DataFrame, long_sets: DataFrame) -> DataFrame:
    """Return the most similar candidate for each set, breaking ties by the largest id."""
    similarity = col("similarity")
    candidate_id = col("offer_set_id")
    # Exploding a one-element array stops the filter below from recomputing the similarity.
    similarity_expr = explode(array(_jaccard_similarity("codes", "offer_codes")))
    # A numeric max is computed without sorting, whereas a struct max would sort all the pairs.
    pruned_candidates = (
        candidates.withColumn("similarity", similarity_expr)
        .filter(similarity.isNull() | (similarity >= MIN_SIMILARITY))
        .groupBy("set_id", similarity, when(similarity.isNull(), candidate_id))
        .agg(F.max(candidate_id).alias("partner"))
        .select("set_id", "partner", "similarity")
    )
    pruned_candidates = materialize(pruned_candidates, "finalists")
    long_set_scores = (
        pruned_candidates.filter(similarity.isNull())
        .join(long_sets.toDF("partner", "partner_items"), "partner")
        .join(long_sets, "set_id")
        .select(
            "set_id",
            "partner",
            _jaccard_similarity("items", "partner_items").alias("similarity"),
        )
    )
    best_per_set = (
        pruned_candidates.unionByName(long_set_scores)
        .filter(similarity >= MIN_SIMILARITY)
        .groupBy("set_id")
        .agg(F.max(struct("similarity", "partner")).alias("match"))
    )
    matches = materialize(
        best_per_set.select("set_id", "match.partner", "match.similarity"), "matches"
    )
    release(pruned_candidates)
    return matches


def _match_distinct_sets(sets: DataFrame) -> list[DataFrame]:
    index, metrics = materialize_and_measure(
        signature_index(sets), "signatures", rows=count("*"), turns=F.max("turn") + 1
    )
    hot_keys = find_hot_keys(index, "signature", row_count=metrics["rows"])
    long_sets = sets.filter(_may_match_long_set(F.size("items"))).select(
        "set_id", "items"
    )
    long_sets = materialize(long_sets, "sets")
    unmatched = index.filter("not has_twin")
    matches = []
    for round_index in range(metrics["turns"] or 0):
        probe_entries = unmatched.filter(col("last_turn") >= round_index)
        candidates = candidate_pairs(
            probe_entries, index.filter(col("turn") == round_index), hot_keys
        )
        matches.append(_best_matches(candidates, long_sets))
        unmatched = unmatched.join(matches[-1], "set_id", "left_anti")
    release(index, long_sets)
    return matches


def _exact_match_partner(holder: Column) -> Column:
    return when(holder == col("set_id"), col("last_holder")).otherwise(col("set_id"))


def find_similar_partners(holders: DataFrame) -> DataFrame:
    """Return one ``partner`` and the exact ``similarity`` for each ``holder`` that has a match.

    ``holders`` has one row per ``holder`` with its distinct ``items`` in ascending order.
    """
    holders = materialize(holders.select("holder", "items"), "holders")
    sets = materialize(
        holders.groupBy("items")
        .agg(F.min("holder").alias("set_id"), F.max("holder").alias("last_holder"))
        .withColumn("has_twin", col("set_id") != col("last_holder")),
        "sets",
    )
    exact_matches = salted_join(holders, sets.filter("has_twin"), "items").select(
        "holder",
        _exact_match_partner(col("holder")).alias("partner"),
        lit(1.0).alias("similarity"),
    )
    return union_all(
        [
            exact_matches,
            *(
                matches.toDF(*exact_matches.columns)
                for matches in _match_distinct_sets(sets)
            ),
        ]
    )
