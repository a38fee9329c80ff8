"""Project recommendations using item-based collaborative filtering.

The similarity of project A to project B is the fraction of A's members who are on both. A
candidate's score is the sum of the similarities from an employee's current projects. Fagin's
threshold algorithm finds the exact top k without scoring every employee-project pair: only each
project's nearest neighbours are read, and the search is deepened only for employees whose top k
could still change. Other similarities are looked up only where they could affect the ranking.
"""

import datetime
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    asc,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nth_value,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from crewledger.operators.frames import union_all
from crewledger.operators.ordered import rank_with_running_total, top_per_group
from crewledger.operators.overlap import Overlaps, count_overlaps
from crewledger.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    repartition_for_expansion,
)
from crewledger.plans.entities import team_members
from crewledger.sources.tables import load_table
from crewledger.workspace import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    release,
)

# Later assignments are held out of training so they can be used to evaluate the recommendations.
TRAINING_END = datetime.datetime(2025, 10, 1, tzinfo=datetime.UTC)

# Similarities are fixed-point integers, so scores are independent of summation order.
_VOTE_SCALE = 1_000_000_000

_NEIGHBOUR_GROWTH_FACTOR = 8

# High similarities can extend a neighbour list up to this multiple of the base depth.
_NEIGHBOUR_EXTENSION_FACTOR = 4

# Larger projects are not used as bucket keys, to avoid sending all their members to one task.
_PEOPLE_PER_BUCKET = 1_000

_BITMASK_WIDTH = 64


def _top_k_new_projects(candidates: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return each employee's top ``k`` projects by total ``score``, excluding current projects."""
    scores = (
        union_all([candidates, members.withColumn("is_own", lit(True))])
        .groupBy("holder", "item")
        .agg(F.sum("score").alias("score"), count("is_own").alias("own"))
        .filter(col("own") == 0)
        .drop("own")
    )
    return top_per_group(scores, ["holder"], [desc("score"), asc("item")], k)


def _vote_weight_per_member() -> Column:
    return ceil(_VOTE_SCALE / col("item_size"))


def _top_neighbours(
    overlaps: Overlaps, depth: int, item_filter: DataFrame | None
) -> DataFrame:
    """Return each project's neighbours (``others``), shared-member ``counts`` and ``next_count``.

    A list has ``depth`` neighbours and is extended while similarity is at least 1 / ``depth``:
    omitting such neighbours would leave many candidates unpruned. The list is replicated for every
    member, so it stores small counts and a single ``weight``.
    """
    ordering = [desc("shared"), asc("other_size"), asc("other")]
    rank = col("place")
    max_length = depth * _NEIGHBOUR_EXTENSION_FACTOR
    is_similar = col("shared") * depth >= col("item_size")
    length = count_if((rank <= depth) | (is_similar & (rank <= max_length))).cast("int")
    entries = sort_array(collect_list(struct("place", "other", "shared")))
    top_entries = F.slice("entries", 1, col("length"))
    return (
        overlaps.closest(max_length + 1, ordering, of=item_filter)
        .groupBy("item", _vote_weight_per_member().alias("weight"))
        .agg(entries.alias("entries"), length.alias("length"))
        .select(
            "item",
            "weight",
            top_entries["other"].alias("others"),
            top_entries["shared"].alias("counts"),
            coalesce(get("entries", "length")["shared"], lit(0)).alias("next_count"),
        )
    )


def _memberships_with_bitmask(employees: DataFrame) -> DataFrame:
    """Explode each employee's projects with one ``bit`` each, or all 0 if they exceed the mask."""
    bit = when(col("projects") <= _BITMASK_WIDTH, expr("shiftleft(1L, at)")).otherwise(
        0
    )
    return (
        employees.withColumn("projects", size("items"))
        .select("holder", "circle", "projects", posexplode("items").alias("at", "item"))
        .select("holder", "circle", "item", bit.alias("bit"))
    )


def _select_candidates(neighbour_lists: DataFrame, k: int) -> DataFrame:
    """Select each employee's candidates (``contenders``) from their projects' neighbour lists.

    No project outside those lists can score more than ``bound``, the sum of each list's next
    similarity. A listed project scores between ``seen`` and ``most``, and is kept if that upper
    bound reaches the ``k``-th highest partial score. ``heard`` is a bitmask of the projects already
    counted, and ``voters`` are the projects that may still contribute.
    """
    # Append each project to its own list with a null count to mark it as a current project.
    entries = arrays_zip(array_append("others", col("item")), "counts")
    similarity, next_similarity = (
        col(name) * col("weight") for name in ("shared", "next_count")
    )
    is_member = col("own_next_vote").isNotNull()
    window = Window.partitionBy("holder", "circle").orderBy(is_member, desc("seen"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kth_score = nth_value(when(~is_member, col("seen")), k).over(window)
    upper_bound = col("margin") + col("bound")
    is_candidate = ~is_member & (upper_bound >= coalesce("kth_seen", lit(0)))
    candidate = struct("other", "seen", upper_bound.alias("most"), "heard")
    may_contribute = (col("own_next_vote") > 0) | (col("bit") == 0)
    contributor = struct(col("other").alias("item"), "weight", "bit")
    member_columns = {
        "own_next_vote": next_similarity,
        "weight": col("weight"),
        "bit": col("bit"),
    }
    return (
        neighbour_lists.select("*", inline(entries).alias("other", "shared"))
        .groupBy("holder", "circle", "other")
        .agg(
            F.sum(similarity).alias("seen"),
            F.sum(similarity - next_similarity).alias("margin"),
            bit_or("bit").alias("heard"),
            *(
                F.max(when(isnull("shared"), value)).alias(name)
                for name, value in member_columns.items()
            ),
        )
        .withColumns(
            {"kth_seen": kth_score, "bound": F.sum("own_next_vote").over(window)}
        )
        .filter(is_member | is_candidate)
        .groupBy("holder", "circle", "bound")
        .agg(
            collect_list(when(is_candidate, candidate)).alias("contenders"),
            collect_list(when(may_contribute, contributor)).alias("voters"),
        )
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Set each candidate's partial ``score``, keeping ``heard`` only if an exact score is needed.

    It is not needed if the candidate's score range overlaps no other's. Without a bitmask, the
    exact score is recomputed from zero.
    """

    def score_candidate(candidate: Column) -> Column:
        def overlaps_candidate(other: Column) -> Column:
            ranges_overlap = (other["seen"] <= candidate["most"]) & (
                candidate["seen"] <= other["most"]
            )
            return ranges_overlap & (other["other"] != candidate["other"])

        needs_lookup = (candidate["seen"] < candidate["most"]) & exists(
            "contenders", overlaps_candidate
        )
        return struct(
            candidate["other"].alias("other"),
            when(needs_lookup & (candidate["heard"] == 0), 0)
            .otherwise(candidate["seen"])
            .alias("score"),
            when(needs_lookup, candidate["heard"]).alias("heard"),
        )

    entries = transform("contenders", score_candidate).alias("contenders")
    return candidates.select("holder", "bound", "voters", entries)


def _rank_candidates(
    candidate_lists: DataFrame, overlaps: Overlaps, k: int
) -> DataFrame:
    """Return each employee's top ``k`` candidates in exact order. ``score`` is a lower bound."""
    candidates = candidate_lists.select("holder", "voters", inline("contenders"))
    unscored_pairs = (
        candidates.filter(isnotnull("heard"))
        .select("holder", "other", "heard", inline("voters"))
        .filter("heard & bit = 0")
        .select("holder", "item", "other", "weight")
    )
    pair_scores = overlaps.look_up(unscored_pairs).withColumn(
        "score", col("shared") * col("weight")
    )
    scores = (
        union_all(
            df.select("holder", "other", "score") for df in (candidates, pair_scores)
        )
        .repartition("holder")
        .groupBy("holder", col("other").alias("item"))
        .agg(F.sum("score").alias("score"))
    )
    return top_per_group(scores, ["holder"], [desc("score"), asc("item")], k)


def _bucket_people(
    members: DataFrame, overlaps: Overlaps, hot_keys: HotKeys
) -> DataFrame:
    """Collect each employee's ``items`` and assign a MinHash bucket (``circle``).

    Employees on similar projects tend to share a bucket. Each bucket is scored by one task, so
    copies of a neighbour list are shuffled together and compress well.
    """
    large_projects = overlaps.items.filter(
        col("item_size") > _PEOPLE_PER_BUCKET
    ).select("item", "item_size")
    min_hash = F.min(when(isnull("item_size"), F.hash("item")))
    bucket = coalesce(when(count("*") <= _BITMASK_WIDTH, min_hash), F.hash("holder"))
    return (
        salted_join(
            members, materialize(large_projects, "items"), "item", "left", hot_keys
        )
        .groupBy("holder")
        .agg(collect_list("item").alias("items"), bucket.alias("circle"))
    )


def _recommend_by_expanding_neighbours(
    members: DataFrame, overlaps: Overlaps, depth: int, k: int
) -> Iterator[DataFrame]:
    """Yield the recommendations finalised in each pass, increasing ``depth`` for the rest."""
    hot_keys = find_hot_keys(members, "item")
    link_count = F.sum(size("items"))
    pending, metrics = materialize_and_measure(
        _bucket_people(members, overlaps, hot_keys), "asking", links=link_count
    )
    item_filter = None
    project_count = overlaps.items.count()
    while True:
        neighbour_lists = salted_join(
            _memberships_with_bitmask(pending),
            _top_neighbours(overlaps, depth, item_filter),
            "item",
            hot=hot_keys,
        )
        expanded_rows = (metrics["links"] or 0) * min(depth + 1, project_count)
        neighbour_lists = repartition_for_expansion(
            neighbour_lists, expanded_rows, "circle"
        )
        candidate_lists = materialize(
            _score_candidates(_select_candidates(neighbour_lists, k)), "contenders"
        )
        recommendations = materialize(
            _rank_candidates(candidate_lists, overlaps, k), "picks"
        )
        kth_scores = recommendations.filter(col("place") == k).select("holder", "score")
        unresolved = (
            candidate_lists.filter("bound > 0")
            .join(kth_scores, "holder", "left")
            .filter("score is null or score <= bound")
        )
        still_pending = pending.join(unresolved, "holder", "left_semi")
        pending, metrics = materialize_and_measure(
            still_pending, "asking", links=link_count
        )
        release(candidate_lists)
        yield recommendations.join(pending, "holder", "left_anti")
        if not metrics["links"]:
            return
        depth = depth * _NEIGHBOUR_GROWTH_FACTOR
        item_filter = _memberships_with_bitmask(pending)


def _score_via_teammates(
    target_members: DataFrame, members: DataFrame, overlaps: Overlaps
) -> DataFrame:
    """Compute the same scores via teammates, so a huge project list costs one ``members`` scan."""
    teammates = members.withColumnRenamed("holder", "mate")
    weights = (
        salted_join(teammates, target_members.join(overlaps.items, "item"), "item")
        .groupBy("holder", "mate")
        .agg(F.sum(_vote_weight_per_member()).alias("score"))
    )
    return salted_join(teammates, weights, "mate").drop("mate")


def _fill_with_popular(
    recommendations: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Pad recommendation lists shorter than ``k`` with the largest projects.

    For an employee on n projects, the n + ``k`` largest include ``k`` new ones, if that many exist.
    """
    incomplete = (
        union_all([recommendations.select("holder", "place"), members])
        .groupBy("holder")
        .agg(count("place").alias("picks"), count("item").alias("projects"))
        .filter(col("picks") < k)
    )
    incomplete, incomplete_count = materialize_and_count(incomplete, "lacking")
    if not incomplete_count:
        return recommendations
    project_sizes = members.groupBy("item").count()
    ranked, _ = rank_with_running_total(
        project_sizes, [desc("count"), asc("item")], "count", "so_far"
    )
    ranks = sequence(lit(1), col("projects") + k)
    required_ranks = incomplete.select("holder", explode(ranks).alias("place"))
    popular = salted_join(
        required_ranks, ranked.select("place", "item"), "place"
    ).select("holder", "item", (-col("place")).alias("score"))
    existing = recommendations.join(incomplete, "holder", "left_semi").drop("place")
    candidates = existing.unionByName(
        popular.join(existing, ["holder", "item"], "left_anti")
    )
    current_projects = salted_join(members, incomplete, "holder", "left_semi")
    return recommendations.join(incomplete, "holder", "left_anti").unionByName(
        _top_k_new_projects(candidates, current_projects, k)
    )


def recommend_projects(
    assignments: DataFrame, k: int = 5, neighbours: int = 24
) -> DataFrame:
    """Rank the top ``k`` new projects for each assigned employee, or fewer if not enough exist.

    Ties are broken by the smaller id. ``neighbours`` is the initial number of neighbours read per
    project; it affects the run time but never the result.
    """
    # Clustering by employee lets partial aggregation shrink every later shuffle on that key.
    members = team_members(assignments).toDF("holder", "item").repartition("holder")
    members = materialize(members.sortWithinPartitions("holder"), "members")
    overlaps = count_overlaps(members).stored()
    is_high_degree = col("holder").isin(overlaps.giants)
    high_degree_members = members.filter(is_high_degree)
    recommendations = list(
        _recommend_by_expanding_neighbours(
            members.filter(~is_high_degree), overlaps, neighbours, k
        )
    )
    if overlaps.giants:
        candidates = _score_via_teammates(high_degree_members, members, overlaps)
        recommendations.append(
            materialize(
                _top_k_new_projects(candidates, high_degree_members, k), "picks"
            )
        )
    return _fill_with_popular(union_all(recommendations), members, k).select(
        col("holder").alias("emp_id"), "place", col("item").alias("proj_id")
    )


def project_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five projects per employee, based on assignments before October 2025."""
    assignments = load_table(spark, data_dir, "assignments")
    return recommend_projects(
        assignments.filter(col("assigned_at") < lit(TRAINING_END))
    )
