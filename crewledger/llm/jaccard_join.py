"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Follows Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013). Prefixes
under the rarest-first ordering form an inverted index: each shingle maps to a *bucket* of the sets
whose prefix contains it. Two members of a bucket are a candidate pair if they pass the length and
positional filters and their prefixes also overlap under every additional ordering. Only then are
their texts fetched and compared.

Only the connected components (groups) are needed, so a bucket is never expanded into all its pairs.
Identical texts are deduplicated into one set up front. Each bucket first compares its most typical
member with the others, which links a group of near-duplicates in linear time. After that, only
members outside the bucket's largest group are selected as *pivots*, more in each iteration, and
they are only compared with other groups. A bucket is finished when it has one group left, so no
link that would merge two groups is missed.
"""

import string
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    forall,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha2,
    shiftleft,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from crewledger.llm import corpus, ragged, texts
from crewledger.llm.shingles import ShingleSimilarity, fit_rarity_order
from crewledger.operators.components import connected_components
from crewledger.operators.frames import union_all
from crewledger.operators.skew import find_hot_keys, lookup_join, salted_join
from crewledger.workspace import materialize, materialize_and_count, release

_PIVOT_GROWTH = 64

# A set id's high bits hold its fraction of rare shingles, so the lowest id is the most typical set.
_FRACTION_SCALE = 255
_SERIAL_BITS = 55

_PARITY_WORDS = 4

_MEMBER_COLUMNS = ("shingle", "set", "size", "reach", "lead", "parity")


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return ragged.to_lists(
        np.concatenate(arrays), ragged.lengths_to_offsets(list(map(len, arrays)))
    )


def _compute_parity_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a bitmap signature in which each shingle flips one bit.

    The Hamming distance of two signatures is a lower bound on the number of differing shingles.
    """
    num_bits = 64 * _PARITY_WORDS
    return np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) & 1).view(
        np.int64
    )


def _build_shingle_sets(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return ``digest``, ``set`` id, ``first_doc``, ``size`` and ``prefix`` per distinct text.

    ``rare`` counts the infrequent shingles, which sort first. ``parity`` is the signature of the
    remaining, frequent shingles.
    """
    rarity_order = fit_rarity_order(docs, similarity)

    def compute_set_features(text_batch: pa.Array) -> list:
        sets = similarity.sets(text_batch)
        frequency_classes = rarity_order.classes(sets)
        prefixes = [
            shingles[
                classes.argsort(kind="stable")[: similarity.prefix_length(len(classes))]
            ]
            for shingles, classes in zip(sets, frequency_classes)
        ]
        frequent = [
            shingles[classes > 0] for shingles, classes in zip(sets, frequency_classes)
        ]
        sizes = np.array(list(map(len, sets)))
        rare_counts = sizes - list(map(len, frequent))
        return [
            sizes,
            rare_counts,
            _to_list_array(prefixes),
            _to_list_array(list(map(_compute_parity_signature, frequent))),
        ]

    schema = "size int, rare int, prefix array<long>, parity array<long>"
    features = texts.map_texts(
        docs, ["doc_id", _text_digest()], compute_set_features, schema
    )
    first_value_aggs = (first(name).alias(name) for name in ("prefix", "parity"))
    rarity_score = ceil(col("rare") / greatest("size", lit(1)) * _FRACTION_SCALE)
    return (
        features.groupBy("digest", "size", "rare")
        .agg(F.min("doc_id").alias("first_doc"), *first_value_aggs)
        .withColumn(
            "set", shiftleft(rarity_score, _SERIAL_BITS) + monotonically_increasing_id()
        )
    )


def _build_prefix_index(sets: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Build the inverted prefix index, excluding rare shingles that occur in only one set.

    If a shingle is the first one that two sets share, any further overlap must come after it. Under
    that assumption, ``reach`` is the maximum size of the other set, and ``lead`` counts the
    preceding rare shingles, which the other set cannot contain.
    """
    entries = sets.select("*", posexplode("prefix").alias("place", "shingle"))
    is_rare = col("place") < col("rare")
    columns = ("shingle", "set", "size", "place")
    shared_rare = (
        entries.filter(is_rare)
        .select(
            *columns, F.count("*").over(Window.partitionBy("shingle")).alias("holders")
        )
        .filter(col("holders") > 1)
        .select(*columns, col("place").alias("lead"))
    )
    frequent = entries.filter(~is_rare).select(
        *columns, col("rare").alias("lead"), "parity"
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    max_match_size = expr(
        f"(size - place) * {numerator + denominator}L div {numerator} - size"
    )
    return (
        union_all([shared_rare, frequent])
        .withColumn("reach", max_match_size)
        .select(*_MEMBER_COLUMNS)
    )


def _select_active_members(
    members: DataFrame, count: int, num_pivots: int
) -> DataFrame:
    """Return the members that may still link to another ``group``, with pivots flagged.

    About ``num_pivots`` are flagged per bucket. If it is 0, the pivot is the lowest set id.
    """
    group_stats = members.groupBy("shingle", "group").agg(
        F.count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    buckets = (
        group_stats.groupBy("shingle")
        .agg(
            F.min("group").alias("lowest"),
            max_by("group", "members").alias("largest"),
            (F.sum("members") - F.max("members")).alias("outside"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .filter((col("outside") > 0) & (col("least_size") <= col("most_reach")))
    )
    # Materialize so that a retried task cannot break a tie for the largest group differently.
    buckets, bucket_count = materialize_and_count(buckets, "buckets")
    hash_fraction = pmod(xxhash64("set"), lit(count + 1)) / (count + 1)
    is_sampled = (col("group") != col("largest")) & (
        hash_fraction * col("outside") < num_pivots
    )
    is_pivot = is_sampled if num_pivots else col("set") == col("lowest")
    return (
        lookup_join(members, buckets, bucket_count, "shingle")
        .filter(
            (col("least_size") <= col("reach")) & (col("size") <= col("most_reach"))
        )
        .select(*_MEMBER_COLUMNS, "group", is_pivot.alias("is_pivot"))
    )


def _generate_candidate_pairs(
    members: DataFrame, count: int, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the distinct (``pivot``, ``set``) pairs that pass the first ordering's filters."""
    pivot_struct = struct(*_MEMBER_COLUMNS[1:], "group").alias("pivot")
    pivots = members.filter("is_pivot").select("shingle", pivot_struct)
    bit_diffs = (
        expr(f"bit_count(parity[{n}] ^ pivot.parity[{n}])")
        for n in range(_PARITY_WORDS)
    )
    min_difference = expr("0L + lead + pivot.lead") + coalesce(sum(bit_diffs), lit(0))
    numerator, denominator = similarity.threshold.as_integer_ratio()
    hot_keys = find_hot_keys(members, "shingle", row_count=count)
    return (
        salted_join(members, pivots, "shingle", hot=hot_keys)
        .filter("pivot.group != group and pivot.size <= reach and size <= pivot.reach")
        .filter(
            min_difference * (denominator + numerator)
            <= expr("0L + size + pivot.size") * (denominator - numerator)
        )
        .filter("not is_pivot or pivot.set < set")
        .select(col("pivot.set").alias("pivot"), "set")
        .distinct()
    )


def _fetch_texts(
    docs: DataFrame,
    sets: DataFrame,
    pairs: DataFrame,
    similarity: ShingleSimilarity,
    num_orderings: int,
) -> DataFrame:
    """Return each paired ``set`` with its ``text`` and its additional orderings' ``prefixes``."""
    set_ids = pairs.select(explode(array("pivot", "set")).alias("set")).distinct()
    digests, count = materialize_and_count(
        set_ids.join(sets.select("digest", "set"), "set"), "sets"
    )
    matched = lookup_join(docs.select(_text_digest(), "text"), digests, count, "digest")

    def compute_prefixes(text_batch: pa.Array) -> list:
        prefixes = [
            [
                similarity.random_prefix(shingles, ordering)
                for ordering in range(1, num_orderings)
            ]
            for shingles in similarity.sets(text_batch)
        ]
        return [text_batch, prefixes]

    schema = "whole string, prefixes array<array<int>>"
    with_prefixes = texts.map_texts(
        matched.dropDuplicates(["set"]), ["set"], compute_prefixes, schema
    )
    return with_prefixes.withColumnRenamed("whole", "text")


def _links(
    pairs: DataFrame, count: int, fetched: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the pairs with similar texts and prefix overlap under every additional ordering."""
    hot_keys = {
        key: find_hot_keys(pairs, key, row_count=count) for key in ("pivot", "set")
    }

    def join_column(df: DataFrame, key: str, column: str, alias: str) -> DataFrame:
        return salted_join(
            df, fetched.select("set", column).toDF(key, alias), key, hot=hot_keys[key]
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_batches(batches):
            pivot_texts = batch["other"].dictionary_encode()
            pivot_sets = similarity.sets(pivot_texts.dictionary)
            candidates = zip(
                similarity.sets(batch["text"]), pivot_texts.indices.to_numpy()
            )
            is_match = [
                similarity.holds_for(shingles, pivot_sets[i])
                for shingles, i in candidates
            ]
            yield batch.select(["pivot", "set"]).filter(is_match)

    filtered = (
        join_column(
            join_column(pairs, "pivot", "prefixes", "theirs"), "set", "prefixes", "own"
        )
        .filter(
            forall(zip_with("own", "theirs", arrays_overlap), lambda overlaps: overlaps)
        )
        .select("pivot", "set")
    )
    with_texts = join_column(
        join_column(filtered, "set", "text", "text"), "pivot", "text", "other"
    )
    return with_texts.mapInArrow(verify_pairs, "pivot long, set long")


def _find_connected_components(
    docs: DataFrame, sets: DataFrame, similarity: ShingleSimilarity, num_orderings: int
) -> DataFrame:
    """Map each linked ``set`` to its ``group``, the lowest set id in its connected component.

    The lowest set itself has no row in the result.
    """
    index, count = materialize_and_count(
        _build_prefix_index(sets, similarity), "prefix-index"
    )
    members, count = materialize_and_count(
        _select_active_members(index.withColumn("group", col("set")), count, 0),
        "members",
    )
    release(index)
    groups = members.select("set", "group").limit(0)
    total_links = 0
    num_pivots = 1
    while count:
        pairs, pair_count = materialize_and_count(
            _generate_candidate_pairs(members, count, similarity), "pairs"
        )
        if pair_count:
            fetched = materialize(
                _fetch_texts(docs, sets, pairs, similarity, num_orderings), "texts"
            )
            links = _links(pairs, pair_count, fetched, similarity).toDF("group", "set")
            links, link_count = materialize_and_count(links, "links")
            if link_count:
                groups = connected_components(links.unionByName(groups), "set", "group")
                groups = groups.toDF("set", "group")
                total_links = total_links + link_count
            release(fetched, links)
        non_pivots = members.filter("not is_pivot").select(*_MEMBER_COLUMNS)
        regrouped = lookup_join(
            non_pivots, groups, total_links, "set", "left"
        ).withColumn("group", coalesce("group", "set"))
        previous_members = members
        num_pivots = num_pivots * _PIVOT_GROWTH
        members, count = materialize_and_count(
            _select_active_members(regrouped, count, num_pivots), "members"
        )
        release(previous_members, pairs)
    release(members)
    return groups


def _group_distinct_texts(
    docs: DataFrame, similarity: ShingleSimilarity, num_orderings: int
) -> DataFrame:
    """Return each distinct text's ``digest``, ``size`` and group representative (``leader``)."""
    if num_orderings < 1:
        raise ValueError(f"orders must be at least 1, not {num_orderings}")
    docs = docs.select("doc_id", "text")
    sets = materialize(_build_shingle_sets(docs, similarity), "shingle-sets")
    sort_key = struct(
        isnull("first_doc").alias("no_id"), col("first_doc"), col("digest")
    )
    grouped, count = materialize_and_count(
        sets.join(
            _find_connected_components(docs, sets, similarity, num_orderings),
            "set",
            "left",
        ).select(
            "digest",
            "size",
            sort_key.alias("own"),
            coalesce("group", "set").alias("group"),
        ),
        "text-groups",
    )
    release(sets)
    leaders = grouped.groupBy("group").agg(F.min("own").alias("leader"))
    hot_keys = find_hot_keys(grouped, "group", row_count=count)
    return salted_join(grouped, leaders, "group", hot=hot_keys).select(
        "digest", "size", "leader"
    )


def group_similar_documents(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    num_orderings: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    ASCII letters are lower-cased. Texts that are null or have no words are never linked. Links are
    based on text, so rows that only share an id are not grouped, and duplicate rows produce
    duplicate results. A null id is never the minimum of a group that has a non-null id. Other
    columns are ignored.
    """
    digests, count = materialize_and_count(
        docs.select("doc_id", _text_digest()), "digests"
    )
    hot_keys = find_hot_keys(digests, "digest", row_count=count)
    component = when(col("size") > 0, col("leader.first_doc")).otherwise(col("doc_id"))
    return salted_join(
        digests,
        _group_distinct_texts(docs, similarity, num_orderings),
        "digest",
        hot=hot_keys,
    ).select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        component.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    num_orderings: int = 3,
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``group_similar_documents`` group.

    Rows are returned unchanged. Rows with no words form singleton groups and are all kept.
    """
    representative_keys = (
        _group_distinct_texts(docs, similarity, num_orderings)
        .filter("size > 0 and digest = leader.digest")
        .select(struct(col("leader.first_doc").alias("doc_id"), "digest").alias("key"))
    )
    has_word = coalesce(col("text").rlike(corpus.WORD_PATTERN), lit(False))
    return (
        docs.select(
            struct("doc_id", _text_digest()).alias("key"), struct("*").alias("kept")
        )
        .groupBy("key")
        .agg(min_by("kept", to_json(col("kept").dropFields("text"))).alias("kept"))
        .join(representative_keys, "key", "left_semi")
        .select("kept.*")
        .union(docs.filter(~has_word))
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = corpus.load(spark, data_dir, "documents")
    return group_similar_documents(docs, ShingleSimilarity(4, Fraction(85, 100)))


SIMILAR_DOCUMENT_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
        '{corpus.WORD_PATTERN}'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward
    ) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id
)
SELECT doc_id, n_shingles, min(origin) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""
