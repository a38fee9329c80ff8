"""Employee change and department history derived from the change data capture (CDC) feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    months_between,
    sequence,
    size,
    struct,
    unix_micros,
    when,
)

from crewledger import schemas
from crewledger.functions.basic import hash_if_long_text, sum_or_zero
from crewledger.functions.dates import month_start
from crewledger.operators.frames import union_all, filter_not_null
from crewledger.operators.ordered import with_previous
from crewledger.operators.skew import find_hot_keys, salted_join
from crewledger.plans.entities import distinct_employees
from crewledger.sources.tables import load_tables

# Sentinel for the unknown effective time of the employees snapshot. It is long before year 1, but
# can still be doubled or negated without overflow.
_MIN_TIMESTAMP_MICROS = -(2**61)


def is_delete() -> Column:
    """Return whether an update is a delete. Any other operation is a full-row upsert."""
    return col("op") == "delete"


def latest_updates(employee_updates: DataFrame, *columns: str) -> DataFrame:
    """Return each employee's latest update by ``changed_at`` and ``update_id``, with ``columns``.

    This is a plain aggregation, so it also works on a streaming DataFrame.
    """
    sort_key = struct("changed_at", "update_id")
    update = struct("update_id", "changed_at", is_delete().alias("deleted"), *columns)
    return (
        filter_not_null(employee_updates, "emp_id")
        .groupBy("emp_id")
        .agg(max_by(update, sort_key).alias("update"))
        .select("emp_id", "update.*")
    )


def _since_micros() -> Column:
    return coalesce(unix_micros("since"), lit(_MIN_TIMESTAMP_MICROS))


def _employee_states(employees: DataFrame, employee_updates: DataFrame) -> DataFrame:
    """Return each employee's ``state`` (``present``, ``dept_id``) per effective time ``since``."""

    def build_state(is_present: Column) -> Column:
        department = when(is_present, col("dept_id"))
        return struct(is_present.alias("present"), department.alias("dept_id"))

    initial_states = distinct_employees(employees, "dept_id").select(
        "emp_id", build_state(lit(True)).alias("state")
    )
    updated_states = (
        filter_not_null(employee_updates, "emp_id")
        .groupBy("emp_id", col("changed_at").alias("since"))
        .agg(max_by(build_state(~is_delete()), "update_id").alias("state"))
    )
    return union_all([updated_states, initial_states])


def department_periods(employees: DataFrame, employee_updates: DataFrame) -> DataFrame:
    """Return one row per continuous period an employee spent in a department (SCD Type 2).

    ``valid_from`` is inclusive, and null for a period that began before the feed. ``valid_to`` is
    exclusive, and null for the current period.
    """
    hot_keys = find_hot_keys(employee_updates, "emp_id")
    state, since = col("state"), col("since")
    states = _employee_states(employees, employee_updates)
    changes = with_previous(
        states, "emp_id", _since_micros(), state, "before", hot_keys
    ).filter(~state.eqNullSafe(col("before")))
    return (
        with_previous(changes, "emp_id", -_since_micros(), since, "valid_to", hot_keys)
        .filter("state.present")
        .select("emp_id", since.alias("valid_from"), "valid_to", "state.dept_id")
    )


def employee_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's department history as validity periods."""
    return department_periods(
        **load_tables(spark, data_dir, "employees", "employee_updates")
    )


def headcount_by_month(employees: DataFrame, employee_updates: DataFrame) -> DataFrame:
    """Compute monthly ``opening_headcount``, ``arrivals``, ``departures`` and final ``headcount``.

    A department has a row for every month in the feed's date range in which it had any employees.
    Employees who predate the feed make up the first opening headcount. A transfer counts as a
    departure from one department and an arrival in another.
    """

    def build_event(timestamp_col: str, arrivals: int, departures: int) -> Column:
        return struct(
            month_start(timestamp_col).alias("month_start"),
            lit(arrivals).alias("arrivals"),
            lit(departures).alias("departures"),
        )

    arrival = build_event("valid_from", 1, 0)
    departure = build_event("valid_to", 0, 1)
    events = when(isnull("valid_to"), array(arrival)).otherwise(
        array(arrival, departure)
    )
    month = col("month_start")
    feed = employee_updates.select(month_start("changed_at").alias("month_start"))
    first, last = (
        lit(day).cast("date") for day in feed.agg(F.min(month), F.max(month)).first()
    )

    # Forward-fill each month's headcount until the department's next month with an event.
    dept_window = Window.partitionBy("dept_id").orderBy(asc_nulls_first(month))
    fill_start = coalesce(month, first)
    fill_end = coalesce(add_months(lead(month).over(dept_window), -1), last)
    gap_months = months_between(fill_end, fill_start).cast("int")
    has_events = month.isNotNull() & (col("later") == 0)
    arrivals, departures = (
        when(has_events, col(c)).otherwise(0).alias(c)
        for c in ("arrivals", "departures")
    )
    return (
        department_periods(employees, employee_updates)
        .select("dept_id", inline(events))
        .groupBy("dept_id", month)
        .agg(
            F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
        )
        .withColumn(
            "headcount", F.sum(col("arrivals") - col("departures")).over(dept_window)
        )
        .withColumn("quiet_months", gap_months)
        .filter("quiet_months >= 0")
        .withColumn("later", explode(sequence(lit(0), "quiet_months")))
        .filter(has_events | (col("headcount") > 0))
        .select(
            "dept_id",
            add_months(fill_start, "later").alias("month_start"),
            (col("headcount") - arrivals + departures).alias("opening_headcount"),
            arrivals,
            departures,
            "headcount",
        )
    )


def department_headcount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly headcount changes per department from hires, transfers and exits."""
    return headcount_by_month(
        **load_tables(spark, data_dir, "employees", "employee_updates")
    )


def hours_by_department_as_of(
    assignments: DataFrame, employees: DataFrame, employee_updates: DataFrame
) -> DataFrame:
    """Aggregate bookings and hours by the employee's department and state as of the booking time.

    The state is ``employed``, ``left`` or ``unknown``. Bookings and states are unioned into one
    timeline per employee instead of being joined, so the cost is the sum of their row counts rather
    than the product.
    """
    bookings = (
        filter_not_null(assignments, "emp_id", "assigned_at")
        .groupBy("emp_id", col("assigned_at").alias("since"))
        .agg(count("*").alias("bookings"), F.sum("hours_per_week").alias("hours"))
    )
    timeline = union_all([bookings, _employee_states(employees, employee_updates)])
    is_booking = col("bookings").isNotNull()
    # A state sorts before bookings with the same timestamp, so it applies to them.
    sort_key = _since_micros() * 2 + is_booking.cast("int")
    emp_ids = union_all(
        table.select("emp_id") for table in (assignments, employee_updates)
    )
    hot_keys = find_hot_keys(emp_ids, "emp_id")
    is_present = col("then.present")
    staff_state = (
        when(is_present, "employed").when(~is_present, "left").otherwise("unknown")
    )
    return (
        with_previous(timeline, "emp_id", sort_key, col("state"), "then", hot_keys)
        .filter(is_booking)
        .groupBy(staff_state.alias("staff_state"), col("then.dept_id").alias("dept_id"))
        .agg(
            F.sum("bookings").alias("assignment_count"),
            sum_or_zero("hours").alias("total_hours"),
        )
    )


def effort_by_department_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each booking to the employee's department as of the booking time."""
    tables = load_tables(
        spark, data_dir, "assignments", "employees", "employee_updates"
    )
    return hours_by_department_as_of(**tables)


def change_log(employees: DataFrame, employee_updates: DataFrame) -> DataFrame:
    """Return one row per ``update_id``, with its ``effect`` and any ``changed_columns``.

    The effect is ``hired``, ``changed``, ``left`` or ``no_effect``. It is ``superseded`` if the
    employee has a greater ``update_id`` with the same ``changed_at``, and ``ignored`` if ``emp_id``
    is null. An employee's first update is compared with whichever of their snapshot rows differs in
    the fewest columns; ties go to the list of column names that sorts first.
    """
    fields = [field for field in schemas.TABLES["employees"] if field.name != "emp_id"]

    def build_version(is_present: Column) -> Column:
        values = (hash_if_long_text(field).alias(field.name) for field in fields)
        return struct(is_present.alias("present"), *values)

    def diff_columns(left: Column, right: Column) -> Column:
        names = (when(~left[f.name].eqNullSafe(right[f.name]), f.name) for f in fields)
        return when(left["present"] & right["present"], array_compact(array(*names)))

    after = col("now")
    before = col("before")
    hot = find_hot_keys(employee_updates, "emp_id")
    applied = (
        filter_not_null(employee_updates, "emp_id")
        .groupBy("emp_id", col("changed_at").alias("since"))
        .agg(
            F.max("update_id").alias("update_id"),
            max_by(build_version(~is_delete()), "update_id").alias("now"),
        )
    )
    applied = with_previous(applied, "emp_id", _since_micros(), after, "before", hot)
    snapshot = employees.select(
        "emp_id", build_version(lit(True)).alias("before")
    ).distinct()
    first_updates = applied.filter(before.isNull()).drop("before")
    matched = salted_join(
        snapshot, first_updates, "emp_id", hot=find_hot_keys(employees, "emp_id")
    )
    changed = col("changed_columns")
    outcomes = (
        applied.unionByName(matched)
        .withColumn("changed_columns", diff_columns(after, before))
        .groupBy("update_id")
        .agg(
            bool_or(after["present"]).alias("present"),
            bool_or(before["present"].eqNullSafe(True)).alias("was_present"),
            min_by(changed, when(changed.isNotNull(), struct(size(changed), changed))),
        )
        .toDF("update_id", "present", "was_present", "changed_columns")
    )
    is_present = col("present")
    was_present = col("was_present")
    effect = (
        when(isnull("emp_id"), "ignored")
        .when(is_present.isNull(), "superseded")
        .when(is_present & ~was_present, "hired")
        .when(was_present & ~is_present, "left")
        .when(size(changed) > 0, "changed")
        .otherwise("no_effect")
    )
    updates = employee_updates.select("emp_id", "changed_at", "update_id").distinct()
    return updates.join(outcomes, "update_id", "left").select(
        *updates.columns,
        effect.alias("effect"),
        coalesce(changed, array()).alias("changed_columns"),
    )


def employee_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of each update in the feed and the columns it changed."""
    return change_log(**load_tables(spark, data_dir, "employees", "employee_updates"))
