"""Entity resolution for employees recorded under multiple ids.

Names and phone numbers are not unique, so neither identifies a person on its own. Two records form
a candidate pair if their names match (ignoring case, accents, punctuation, word order and one typo)
and they share a *match key* (the ``clue`` column), regardless of its frequency:

* ``phone``: the digits of a phone number;
* ``profile``: the hire date.

Each pair is then scored in log odds. Agreement on a rare value weighs more than on a common one,
and each disagreement lowers the score without excluding the pair. Identical rows are deduplicated
into one record, so they neither inflate value frequencies nor need pairwise comparison. A record
with multiple ids is scored against itself, even without a match key.

When a match key is too frequent to produce a match on its own, its records are also blocked by
skill, department or manager. Blocking only prunes pairs that cannot score above zero.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    log,
    md5,
    monotonically_increasing_id,
    overlay,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from crewledger.functions import people
from crewledger.operators.components import connected_components
from crewledger.operators.frames import union_with_source, filter_not_null
from crewledger.operators.skew import (
    find_hot_keys,
    salted_join,
    repartition_small_input,
)
from crewledger.sources.tables import load_table
from crewledger.workspace import materialize, materialize_and_count, release

# Prior log odds that two records are the same person when no other record has their name.
PRIOR_LOG_ODDS = -2.5

# Typo penalty, divided by the squared name length: one edit to a short name like "Al Li" usually
# makes it a different name.
TYPO_COST = 120

# (agreement, disagreement) weights per column. Hire date agreement is scored separately as a
# frequency-weighted match key.
AGREEMENT_WEIGHTS = {
    "hire_date": (0.0, -1.2),
    "dept_id": (1.5, -1.2),
    "manager_id": (2.0, -0.5),
}

# Weights for disjoint and identical skill sets, interpolated by Jaccard similarity.
SKILL_OVERLAP_WEIGHTS = (-1.2, 3.0)

# Penalty applied when each record has a phone number that the other lacks.
PHONE_CONFLICT_WEIGHT = -3.0

# Small tables are treated as samples of a population this size, so chance agreements stay rare.
MIN_POPULATION = 1_000

# Prevents floating-point error from pushing a score's upper bound below the actual score.
_ROUNDING_TOLERANCE = 1e-9

_MATCH_KEY_COLUMNS = ["evidence", "clue"]
_DETAIL_COLUMNS = ("name", "phones", "skills", *AGREEMENT_WEIGHTS)


def _fingerprint_employees(employees: DataFrame) -> DataFrame:
    """Normalize and deduplicate rows with an id and name, hashing their details as ``record``."""
    digits = array_remove(transform(people.phone_array(), people.phone_digits), "")
    normalized_cols = {
        "name": people.normalize_name(col("full_name")),
        "phones": sort_array(array_distinct(digits)),
        "skills": people.normalize_skills(
            people.parse_profile_fields("skills")["skills"]
        ),
    }
    fingerprint = unhex(md5(to_json(struct(*_DETAIL_COLUMNS))))
    return (
        repartition_small_input(
            filter_not_null(employees, "emp_id", "full_name"), "emp_id"
        )
        .withColumns(normalized_cols)
        .select("emp_id", "full_name", *_DETAIL_COLUMNS)
        .distinct()
        .withColumn("record", fingerprint)
    )


def _distinct_records(fingerprinted: DataFrame) -> DataFrame:
    """Return one row per ``record`` with its min and max id and name frequency (``namesakes``)."""
    named_rows = fingerprinted.filter(col("name") != "").drop("full_name")
    name_counts = named_rows.groupBy("name").agg(
        count_distinct("record").alias("namesakes")
    )
    # Grouping after the join reuses its partitioning by name, avoiding another shuffle.
    return (
        salted_join(named_rows, name_counts, "name")
        .groupBy("record", *_DETAIL_COLUMNS, "namesakes")
        .agg(F.min("emp_id").alias("first_id"), F.max("emp_id").alias("last_id"))
    )


def _log_other_count(count: Column) -> Column:
    return log(greatest(count - 1, lit(1)))


def _weighted_match_keys(records: DataFrame, population: int) -> DataFrame:
    """Return the match keys shared by multiple ids, each with its agreement ``weight``.

    Phone numbers on many records are shared deliberately, so their frequency penalty is doubled.
    Weights are floored at zero because a shared switchboard is not evidence against a match.
    """
    exprs = {"phone": explode("phones"), "profile": col("hire_date").cast("string")}
    id_cols = ("record", "first_id", "last_id")
    key_dfs = {
        kind: records.select(*id_cols, expr.alias("clue"))
        for kind, expr in exprs.items()
    }
    keys = materialize(
        filter_not_null(union_with_source(key_dfs, "evidence"), "clue"), "clues"
    )
    penalty = when(col("evidence") == "phone", 2).otherwise(1) * _log_other_count(
        F.count("*")
    )
    raw_weight = log(lit(max(population, MIN_POPULATION))) - penalty
    weights = (
        keys.groupBy(_MATCH_KEY_COLUMNS)
        .agg(
            greatest(raw_weight, lit(0.0)).alias("weight"),
            (F.min("first_id") != F.max("last_id")).alias("of_several"),
        )
        .filter("of_several")
    )
    return salted_join(keys, weights, _MATCH_KEY_COLUMNS).select(
        "record", *_MATCH_KEY_COLUMNS, "weight"
    )


def _composite_match_keys(match_keys: DataFrame) -> DataFrame:
    """Combine each of a record's phone numbers with its hire date, summing their weights."""
    phones = match_keys.filter("evidence = 'phone' AND weight > 0")
    hire_dates = match_keys.filter("evidence = 'profile'").select(
        "record", "clue", "weight"
    )
    return phones.join(
        hire_dates.toDF("record", "date", "date_weight"), "record"
    ).select(
        "record",
        lit("phone profile").alias("evidence"),
        concat_ws(" ", "clue", "date").alias("clue"),
        (col("weight") + col("date_weight")).alias("weight"),
    )


def _blocking_keys(records: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Return the match keys that can yield a match, each with its sub-block keys in ``parts``.

    A pair is sub-blocked by manager, falling back to department, then a shared skill, then the
    empty key if the match key alone is sufficient (``suffices``). A record is assigned to every
    sub-block whose maximum possible score is above zero. The ``lead`` row ids are only stable once
    the result is materialized.
    """
    max_score = (
        PRIOR_LOG_ODDS
        - _log_other_count(col("namesakes"))
        + col("weight")
        + _ROUNDING_TOLERANCE
    )
    is_sufficient = max_score > 0
    sub_blocks = [array(when(is_sufficient, ""))]
    blocking_fields = {
        "skills": (col("skills"), SKILL_OVERLAP_WEIGHTS[1]),
        **{
            name: (array_compact(array(name)), agree_weight)
            for name, (agree_weight, _) in AGREEMENT_WEIGHTS.items()
            if agree_weight > 0
        },
    }
    for name, (values, max_weight) in blocking_fields.items():
        has_values = size(values) > 0
        max_score += when(has_values, max_weight).otherwise(0.0)
        field_keys = transform(values, lambda value: concat_ws(" ", lit(name), value))
        sub_blocks.append(
            when(has_values & (max_score > 0), field_keys).otherwise(array())
        )
    return (
        match_keys.unionByName(_composite_match_keys(match_keys))
        .join(records, "record")
        .withColumns(
            {"suffices": is_sufficient, "parts": array_compact(concat(*sub_blocks))}
        )
        .filter(max_score > 0)
        .select(
            "record",
            "name",
            "first_id",
            "last_id",
            *_MATCH_KEY_COLUMNS,
            "weight",
            "suffices",
            "parts",
        )
        .withColumn("lead", monotonically_increasing_id())
    )


def _explode_name_variants(match_keys: DataFrame) -> DataFrame:
    """Explode each name into itself and its single-character deletion variants.

    ``spelling`` is the hash of the match key and the variant. Names that differ by one deletion,
    substitution or transposition share a variant. Deletions are only generated when the match key
    has another name of similar length. Deleting an initial also removes its space.
    """
    name = col("name")
    pos = col("cut")
    length = col("length")
    with_length = match_keys.withColumn("length", F.length(name))
    length_window = (
        Window.partitionBy(_MATCH_KEY_COLUMNS).orderBy(length).rangeBetween(-2, 2)
    )
    lengths = (
        with_length.groupBy(*_MATCH_KEY_COLUMNS, "length")
        .count()
        .select(
            *_MATCH_KEY_COLUMNS,
            "length",
            (F.sum("count").over(length_window) > 1).alias("has_peer"),
        )
    )
    variant = people.sort_words(overlay(name, lit(""), pos, 1))
    return (
        salted_join(with_length, lengths, [*_MATCH_KEY_COLUMNS, "length"])
        .withColumn(
            "cut", explode(sequence(lit(0), length * col("has_peer").cast("int")))
        )
        .withColumn(
            "spelling",
            xxhash64(*_MATCH_KEY_COLUMNS, when(pos == 0, name).otherwise(variant)),
        )
    )


def _build_blocks(blocking_keys: DataFrame) -> DataFrame:
    """Assign records to a ``block`` for each shared name variant and sub-block key.

    Sub-blocking is skipped when the match key is sufficient for all of a variant's records. Names
    produce one variant per character and few are shared, so variants are shuffled with just their
    ``lead`` id and ``suffices`` flag. The other columns are joined back for shared variants only.
    """
    variant_window = Window.partitionBy("spelling")
    shared_variants = (
        _explode_name_variants(
            blocking_keys.select("lead", "name", *_MATCH_KEY_COLUMNS, "suffices")
        )
        .select(
            "lead",
            "spelling",
            bool_and("suffices").over(variant_window).alias("is_whole"),
            F.count("*").over(variant_window).alias("holders"),
        )
        .filter("holders > 1")
    )
    sub_blocks = when(col("is_whole"), array(lit(""))).otherwise(col("parts"))
    return (
        blocking_keys.join(shared_variants, "lead")
        .withColumn("parts", sub_blocks)
        .withColumn("part", explode("parts"))
        .select(
            xxhash64("spelling", "part").alias("block"), "record", "evidence", "weight"
        )
    )


def _candidate_pairs(records: DataFrame, blocking_keys: DataFrame) -> DataFrame:
    """Return candidate (``record``, ``other``) pairs with their highest-weighted evidence.

    A record with multiple ids is also paired with itself.
    """
    blocks = materialize(_build_blocks(blocking_keys), "blocks")
    right_blocks = blocks.select("block", col("record").alias("other"))
    pairs = blocks.join(right_blocks, "block").filter("record < other").drop("block")
    fallback_rows = records.withColumns(
        {"evidence": lit("profile"), "weight": lit(0.0)}
    )
    self_pairs = (
        blocking_keys.unionByName(fallback_rows, allowMissingColumns=True)
        .filter("first_id != last_id")
        .withColumn("other", col("record"))
    )
    return (
        pairs.unionByName(self_pairs.select(pairs.columns))
        .groupBy("record", "other")
        .agg(F.max(struct("weight", "evidence")).alias("best"))
        .select(
            "record",
            "other",
            "best.weight",
            split("best.evidence", " ").alias("evidence"),
        )
    )


def _min_array_size(one: Column, other: Column) -> Column:
    return least(size(one), size(other))


def _match_log_odds(one: Column, other: Column) -> Column:
    """Return the log odds that two records are the same person, excluding the match key weight."""
    same_name = one["name"] == other["name"]
    name_count = one["namesakes"] + when(same_name, 0).otherwise(other["namesakes"])
    max_name_length = greatest(F.length(one["name"]), F.length(other["name"]))
    phones, skills = ((one[name], other[name]) for name in ("phones", "skills"))
    has_phone_conflict = size(array_intersect(*phones)) < _min_array_size(*phones)
    jaccard = try_divide(size(array_intersect(*skills)), size(array_union(*skills)))
    min_weight, max_weight = SKILL_OVERLAP_WEIGHTS
    terms = [
        when(~same_name, -TYPO_COST / F.pow(max_name_length, 2)),
        when(has_phone_conflict, PHONE_CONFLICT_WEIGHT),
        when(
            _min_array_size(*skills) > 0,
            min_weight + (max_weight - min_weight) * jaccard,
        ),
        *(
            when(one[name] == other[name], agree_weight).when(
                one[name] != other[name], penalty
            )
            for name, (agree_weight, penalty) in AGREEMENT_WEIGHTS.items()
        ),
    ]
    return (
        PRIOR_LOG_ODDS
        - _log_other_count(name_count)
        + sum(coalesce(term, lit(0.0)) for term in terms)
    )


def _find_matches(records: DataFrame, blocking_keys: DataFrame) -> DataFrame:
    """Return each matched ``record`` with its ``evidence`` and the pair's min id as ``anchor``."""
    candidates = materialize(_candidate_pairs(records, blocking_keys), "candidates")
    record_keys = candidates.select(
        explode(array("record", "other")).alias("record")
    ).distinct()
    candidate_records = materialize(
        records.join(record_keys, "record", "left_semi"), "records"
    )
    details = candidate_records.select(
        "record", struct(*_DETAIL_COLUMNS, "namesakes", "first_id")
    )
    matches = (
        candidates.join(details.toDF("record", "one"), "record")
        .join(details.toDF("other", "two"), "other")
        .filter(col("weight") + _match_log_odds(col("one"), col("two")) > 0)
        .select(
            explode(array("record", "other")).alias("record"),
            least("one.first_id", "two.first_id").alias("anchor"),
            "evidence",
        )
    )
    matches = materialize(matches, "matches")
    release(candidates, candidate_records)
    return matches


def find_duplicate_people(employees: DataFrame) -> DataFrame:
    """Return one row per ``emp_id`` for each person recorded under multiple ids.

    ``person_id`` is the smallest id in the connected component of matches, ``full_name`` is one of
    the id's matched names, and ``evidence`` lists the match key types it matched on. Identical
    rows without a match key are reported as ``profile`` matches.
    """
    fingerprinted = materialize(_fingerprint_employees(employees), "entries")
    records, population = materialize_and_count(
        _distinct_records(fingerprinted), "records"
    )
    match_keys = materialize(_weighted_match_keys(records, population), "clues")
    blocking_keys = materialize(_blocking_keys(records, match_keys), "leads")
    employee_names = fingerprinted.select("record", "emp_id", "full_name")
    matches = _find_matches(records, blocking_keys)
    matched_rows = materialize(
        salted_join(employee_names, matches, "record"), "matches"
    )
    release(fingerprinted, records, match_keys, blocking_keys, matches)

    components = connected_components(matched_rows, "emp_id", "anchor").toDF(
        "emp_id", "person_id"
    )
    roots = (
        components.select("person_id").distinct().withColumn("emp_id", col("person_id"))
    )
    return (
        matched_rows.withColumn("evidence", explode("evidence"))
        .groupBy("emp_id")
        .agg(
            F.min("full_name").alias("full_name"),
            sort_array(collect_set("evidence")).alias("evidence"),
        )
        .join(components.unionByName(roots), "emp_id")
        .select("person_id", "emp_id", "full_name", "evidence")
    )


def duplicate_person_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report people with multiple ids, tolerating typos, reordered names and shared phones."""
    return find_duplicate_people(load_table(spark, data_dir, "employees"))
