"""Exact co-occurrence counts for item pairs, such as the people shared by two projects or skills.

The input has one row per distinct ``holder`` and ``item``. Pair generation is quadratic in the
length of a holder's item list, so lists longer than ``settings.LONG_LIST_ITEMS`` are split into
blocks, and the block pairs (tiles) are expanded by different tasks. The lists of the few heavy
holders are never expanded: each item carries a bitmask of its heavy holders, and these generate
only the candidate pairs that can appear in the result.

Pairs have the columns ``item`` and ``other``, their holder counts ``item_size`` and
``other_size``, and ``shared``, the number of holders they have in common.
"""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    bit_count,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    getbit,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from crewledger import settings
from crewledger.operators.ordered import top_per_group
from crewledger.operators.skew import find_hot_keys, salted_join, shuffle_partitions
from crewledger.workspace import materialize

# A holder is heavy if its list is one of the four longest and spans more than 16 blocks.
_MAX_HEAVY_HOLDERS = 4
_HEAVY_HOLDER_BLOCKS = 16

# Limits for co-locating similar lists in one task: lists per MinHash bucket and items per list.
_BUCKET_LISTS = 1_000
_BUCKET_ITEMS = 64

_ITEM_COLUMNS = ("item", "item_size", "item_giants")
_OTHER_COLUMNS = ("other", "other_size", "other_giants")


def _reversed_pair() -> Column:
    return struct(
        *(
            col(old).alias(new)
            for old, new in zip(
                _OTHER_COLUMNS + _ITEM_COLUMNS, _ITEM_COLUMNS + _OTHER_COLUMNS
            )
        )
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    is_ordered = col("item") < col("other")
    ordered_cols = (
        when(is_ordered, col(name)).otherwise(col(swapped_name)).alias(name)
        for name, swapped_name in zip(
            _ITEM_COLUMNS + _OTHER_COLUMNS, _OTHER_COLUMNS + _ITEM_COLUMNS
        )
    )
    return pairs.select(*ordered_cols, "shared")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        inline(array(struct(*_ITEM_COLUMNS, *_OTHER_COLUMNS), _reversed_pair())),
        "shared",
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(pairs.drop("shared").columns).agg(
        F.sum("shared").alias("shared")
    )


def _index_items(items: DataFrame) -> DataFrame:
    """Add a surrogate id ``number`` in item order, materialized to keep the ids stable."""
    sorted_items = items.orderBy("item")
    return materialize(
        sorted_items.withColumn("number", monotonically_increasing_id()), "items"
    )


def _decode_pairs(pairs: DataFrame, indexed_items: DataFrame) -> DataFrame:
    """Replace each pair's surrogate ids with the corresponding item columns."""
    return (
        pairs.withColumnsRenamed({"item": "low", "other": "high"})
        .join(indexed_items.toDF(*_ITEM_COLUMNS, "low"), "low")
        .join(indexed_items.toDF(*_OTHER_COLUMNS, "high"), "high")
        .select(*_ITEM_COLUMNS, *_OTHER_COLUMNS, "shared")
    )


def _shared_with_heavy_holders() -> Column:
    return col("shared") + bit_count(col("item_giants").bitwiseAND(col("other_giants")))


def _finalize_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("shared", _shared_with_heavy_holders()).drop(
        "item_giants", "other_giants"
    )


def _collect_item_lists(links: DataFrame, *group_cols: Column | str) -> DataFrame:
    return links.groupBy(*group_cols).agg(
        sort_array(collect_list(struct(*_ITEM_COLUMNS))).alias("entries")
    )


def _expand_tiles(
    tiles: DataFrame, partners: Column, bucket: Column | None = None
) -> DataFrame:
    """Pair each of a tile's ``entries`` with its ``partners``. Duplicate tiles are expanded once.

    Tiles with the same non-null ``bucket`` go to one task, which pre-aggregates their common pairs.
    """
    tile_hash = F.hash(*tiles.columns)
    partition_key = tile_hash if bucket is None else coalesce(bucket, tile_hash)
    distinct_tiles = tiles.groupBy(tiles.columns).agg(count("*").alias("shared"))
    # Repartition explicitly, since a tile's size in bytes understates the cost of expanding it.
    return (
        distinct_tiles.repartition(shuffle_partitions(tiles), partition_key)
        .select("*", posexplode("entries").alias("at", "entry"))
        .select("entry.*", inline(partners).alias(*_OTHER_COLUMNS), "shared")
    )


def _minhash_bucket() -> Column:
    """Return the MinHash of a list's infrequent items, which similar lists tend to share."""
    infrequent_entries = F.filter(
        "entries", lambda entry: entry["item_size"] <= _BUCKET_LISTS
    )
    min_hash = array_min(
        transform(infrequent_entries, lambda entry: F.hash(entry["item"]))
    )
    return when(size("entries") <= _BUCKET_ITEMS, min_hash)


def _later_entries() -> Column:
    return F.slice("entries", col("at") + 2, size("entries"))


def _pairs_of_short_lists(links: DataFrame) -> DataFrame:
    item_lists = _collect_item_lists(links, "holder").filter(size("entries") > 1)
    return _expand_tiles(
        item_lists.select("entries"), _later_entries(), _minhash_bucket()
    )


def _pairs_by_blocks(links: DataFrame) -> DataFrame:
    """Generate the item pairs within and across each list's ``blocks``."""
    block = col("block")
    partner_block = col("partner")
    tiles = (
        _collect_item_lists(
            links, "holder", "blocks", pmod(xxhash64("item"), "blocks").alias("block")
        )
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy("holder", least(block, partner_block), greatest(block, partner_block))
        .agg(
            F.max(when(block <= partner_block, col("entries"))).alias("entries"),
            F.max(when(block > partner_block, col("entries"))).alias("across"),
            bool_or(block == partner_block).alias("within"),
        )
        .select("entries", "across", "within")
    )
    partners = when(col("within"), _later_entries()).otherwise(col("across"))
    return _canonicalize_pairs(_expand_tiles(tiles, partners))


@dataclasses.dataclass(frozen=True)
class Overlaps:
    """Item sizes (``items``), heavy holders (``giants``) and other holders' pairs (``counted``)."""

    items: DataFrame
    giants: Sequence
    counted: DataFrame

    def stored(self) -> "Overlaps":
        """Return a materialized copy for reuse across queries."""
        items = materialize(self.items, "items")
        pair_counts = materialize(self.counted, "pairs")
        return Overlaps(items, self.giants, pair_counts)

    def _proposed_by_giants(self, k: int) -> DataFrame:
        """Generate candidate pairs of items that share a heavy holder.

        Items with the same bitmask differ only in size, so the ``k + 1`` smallest suffice.
        """

        def explode_heavy_holders(items: DataFrame) -> DataFrame:
            exploded = items.withColumn(
                "giant", explode(lit(list(range(len(self.giants)))))
            )
            return exploded.filter(getbit("item_giants", "giant") == 1).select(
                "giant", *_ITEM_COLUMNS
            )

        smallest_first = [asc("item_size"), asc("item")]
        smallest_items = top_per_group(
            self.items, ["item_giants"], smallest_first, k + 1
        )
        candidates = explode_heavy_holders(smallest_items).toDF(
            "giant", *_OTHER_COLUMNS
        )
        pairs = salted_join(explode_heavy_holders(self.items), candidates, "giant")
        return _canonicalize_pairs(
            pairs.filter("item != other").withColumn("shared", lit(0))
        )

    def closest(
        self, k: int, order_by: Sequence[Column], of: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` neighbours of each ``item``, or only of the items in ``of``.

        ``order_by`` uses the pair columns and, all else being equal, must prefer a higher
        ``shared``, then a smaller ``other_size``, then a smaller ``other``. Only items that share a
        holder are returned, with their rank in ``place``.
        """
        pairs = self.counted
        if self.giants:
            pairs = _sum_pair_counts(pairs.unionByName(self._proposed_by_giants(k)))
        pairs = _finalize_pair_counts(_symmetrize_pairs(pairs))
        if of is not None:
            pairs = pairs.join(of.select("item").distinct(), "item", "left_semi")
        return top_per_group(pairs, ["item"], order_by, k)

    def look_up(self, pairs: DataFrame) -> DataFrame:
        """Keep rows whose ``item`` and ``other`` share a holder, and add the ``shared`` count.

        The two items of each pair must be different.
        """
        join_keys = {"low": least("item", "other"), "high": greatest("item", "other")}
        pair_counts = self.counted.select("item", "other", "shared").toDF(
            *join_keys, "shared"
        )
        # Both sides come directly from a shuffle, so adaptive execution handles skewed pairs.
        how = "left" if self.giants else "inner"
        joined = (
            pairs.withColumns(join_keys)
            .join(pair_counts, list(join_keys), how)
            .drop(*join_keys)
        )
        if not self.giants:
            return joined
        joined = joined.fillna(0, "shared")
        for item_col, size_col, bitmask_col in (_ITEM_COLUMNS, _OTHER_COLUMNS):
            joined = salted_join(
                joined,
                self.items.toDF(item_col, size_col, bitmask_col).drop(size_col),
                item_col,
            )
        return joined.select(
            *pairs.columns, _shared_with_heavy_holders().alias("shared")
        ).filter("shared > 0")


def count_overlaps(
    links: DataFrame, min_shared: int = 1, max_heavy_holders: int = _MAX_HEAVY_HOLDERS
) -> Overlaps:
    """Count the pairs that can reach ``min_shared`` holders. ``links`` should be materialized.

    Without a threshold every pair is kept, so item columns are carried through the aggregation.
    With one, items are paired by surrogate id, and names and sizes are joined back after filtering.
    """
    block_size = settings.LONG_LIST_ITEMS.value(links.sparkSession)
    block_count = ceil(count("*") / block_size).alias("blocks")
    long_lists = links.groupBy("holder").agg(block_count).filter(col("blocks") > 1)
    longest_lists = long_lists.orderBy(desc("blocks"), "holder").take(
        max_heavy_holders + 1
    )
    heavy_holders = [
        row.holder
        for row in longest_lists[:max_heavy_holders]
        if row.blocks > _HEAVY_HOLDER_BLOCKS
    ]
    holder_bits = (
        when(col("holder") == holder, 1 << i) for i, holder in enumerate(heavy_holders)
    )
    heavy_holder_bit = coalesce(*holder_bits, lit(0))

    def generate_pairs(df: DataFrame) -> DataFrame:
        if len(longest_lists) == len(heavy_holders):
            return _pairs_of_short_lists(df)
        with_block_counts = salted_join(
            df, long_lists, "holder", "left", find_hot_keys(links, "holder")
        )
        return _pairs_by_blocks(with_block_counts.fillna(1, "blocks"))

    items = (
        links.groupBy("item")
        .agg(count("*"), bit_or(heavy_holder_bit))
        .toDF(*_ITEM_COLUMNS)
    )
    items = items.filter(col("item_size") >= min_shared)
    regular_links = links.filter(heavy_holder_bit == 0)
    if min_shared <= 1:
        return Overlaps(
            items,
            heavy_holders,
            _sum_pair_counts(generate_pairs(salted_join(regular_links, items, "item"))),
        )
    indexed_items = _index_items(items)
    encoded_links = salted_join(regular_links, indexed_items, "item").drop("item")
    pairs = generate_pairs(encoded_links.withColumnRenamed("number", "item"))
    pair_counts = _sum_pair_counts(pairs.select("item", "other", "shared"))
    candidates = pair_counts.filter(col("shared") + len(heavy_holders) >= min_shared)
    return Overlaps(
        indexed_items.drop("number"),
        heavy_holders,
        _decode_pairs(candidates, indexed_items),
    )


def frequent_pairs(links: DataFrame, min_shared: int) -> DataFrame:
    """Return all pairs sharing at least ``min_shared`` holders, with ``item`` less than ``other``.

    With fewer heavy holders than ``min_shared``, every such pair appears in some expanded list.
    """
    overlaps = count_overlaps(
        links, min_shared, min(_MAX_HEAVY_HOLDERS, min_shared - 1)
    )
    return _finalize_pair_counts(overlaps.counted).filter(col("shared") >= min_shared)


def closest_items(links: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``k`` neighbours of every item in ``links``. See ``Overlaps.closest``."""
    return count_overlaps(links).closest(k, order_by)
