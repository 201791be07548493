"""Patch calendar: maintenance windows, rollout rings and update selection.

Monthly patching is anchored on the second Tuesday of the month. Window
specs shift that day by a signed number of days and open a window at a
given time for a given length; rings of collections get their run, available
and deadline dates from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import non_blank

WINDOW_SPEC_COLUMNS = ("CollectionID", "Patch_Bucket", "PlusDays", "StartHour", "StartMinute",
                       "HourDuration", "MinuteDuration")
MIN_WINDOW_MINUTES = 5
MAX_WINDOW_MINUTES = 24 * 60


def read_window_specs(spark: SparkSession, path: str) -> DataFrame:
    """The seven-column window spec CSV, every field trimmed and the numbers
    read as integers (null when not a number)."""
    raw = spark.read.option("header", True).csv(path)
    t = {c: F.trim(F.col(c)) for c in WINDOW_SPEC_COLUMNS}
    return raw.select(
        t["CollectionID"].alias("collection_id"), t["Patch_Bucket"].alias("name"),
        t["PlusDays"].try_cast("int").alias("plus_days"), t["StartHour"].try_cast("int").alias("start_hour"),
        t["StartMinute"].try_cast("int").alias("start_minute"),
        t["HourDuration"].try_cast("int").alias("hour_duration"),
        t["MinuteDuration"].try_cast("int").alias("minute_duration"))


def second_tuesday(month_start: Column) -> Column:
    """The second Tuesday of the month that starts on ``month_start``."""
    return F.date_add(F.next_day(F.date_sub(month_start, 1), "TUE"), 7)


def maintenance_windows(specs: DataFrame, mode: str = "next", as_of: dt.date = dt.date(2024, 3, 31),
                        fixed_date: dt.date | None = None, name_with_month: bool = False) -> DataFrame:
    """Windows from specs: start is the month's second Tuesday plus the spec's
    day offset, at its start time; length is its hours and minutes.

    Modes: 'current' (the month of ``as_of``), 'next' (the month after),
    'year' (twelve months from the month of ``as_of``), 'fixed' (the spec's
    offset from ``fixed_date``). Windows shorter than 5 minutes or longer
    than 24 hours are marked invalid rather than dropped. With
    ``name_with_month`` the name gains the month and year of the start.
    """
    month0 = F.trunc(F.lit(as_of), "month")
    if mode == "current":
        months = F.array(month0)
    elif mode == "next":
        months = F.array(F.add_months(month0, 1))
    elif mode == "year":
        months = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.add_months(month0, i))
    elif mode == "fixed":
        if fixed_date is None:
            raise ValueError("mode 'fixed' needs fixed_date")
        months = F.array(F.lit(None).cast("date"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    s = specs.select("*", F.explode(months).alias("_month"))
    anchor = F.lit(fixed_date) if mode == "fixed" else second_tuesday(F.col("_month"))
    day = F.date_add(anchor, F.col("plus_days"))
    start = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.col("start_hour"),
                                 F.col("start_minute"), F.lit(0))
    minutes = F.col("hour_duration") * 60 + F.col("minute_duration")
    name = F.concat_ws(" ", F.col("name"), F.date_format(start, "MMMM yyyy")) if name_with_month else F.col("name")
    return s.select(
        "collection_id", name.alias("name"), start.alias("start"),
        F.make_dt_interval(F.lit(0), F.col("hour_duration"), F.col("minute_duration")).alias("duration"),
        minutes.between(MIN_WINDOW_MINUTES, MAX_WINDOW_MINUTES).alias("valid"))


def replace_maintenance_windows(existing: DataFrame, generated: DataFrame) -> DataFrame:
    """Collections that have generated windows lose all their existing ones and
    get the new ones; other collections keep theirs."""
    named = generated.select(F.lower("collection_id").alias("_c")).distinct()
    kept = existing.withColumn("_c", F.lower("collection_id")).join(named, "_c", "left_anti").drop("_c")
    return kept.unionByName(generated.select(existing.columns))


def ring_schedule(rules: DataFrame, rings: DataFrame, months: int = 1,
                  as_of: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Rollout dates per rule and ring.

    ``rules`` has rule_name and collections (array, in ring order); ``rings``
    has position, ring name, available_days and required_days. Collections
    pair with rings by position. Monthly rules run two days after the second
    Tuesday; available is run plus the available days, the deadline adds the
    required days to that.
    """
    month0 = F.trunc(F.lit(as_of), "month")
    r = rules.select("rule_name", F.posexplode("collections").alias("_pos", "collection_id"))
    paired = r.join(rings.withColumnRenamed("position", "_pos"), "_pos")
    runs = paired.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.lit(months)),
                                                    lambda i: F.add_months(month0, i))).alias("_m"))
    run = F.date_add(second_tuesday(F.col("_m")), 2)
    available = F.date_add(run, F.col("available_days"))
    return runs.select("rule_name", "ring", "collection_id", run.alias("run_date"),
                       available.alias("available"), F.date_add(available, F.col("required_days")).alias("deadline"))


def rule_runs(rules: DataFrame, months: list[dt.date]) -> DataFrame:
    """Each rule's runs, one a month two days after the second Tuesday: the rule's columns
    and run_on. ``months`` are days of the months to plan."""
    month = F.explode(F.array(*[F.trunc(F.lit(m), "month") for m in months]))
    return rules.withColumn("_month", month).select(*rules.columns, F.date_add(second_tuesday(F.col("_month")), 2).alias("run_on"))


def select_updates(updates: DataFrame, rules: DataFrame, language: str = "English") -> DataFrame:
    """Updates that each rule selects: in its products and classifications, in
    one language, not superseded, and without any of its excluded terms in the title.

    ``rules`` has rule_name, products, classifications and excluded_terms, and may
    have run_on; then an update counts for the runs after its publication, and
    run_on is returned too. Text compares without case. Null lists are empty, blank
    terms exclude nothing, and an update that lacks a compared value isn't selected.
    Returns rule_name and the columns of ``updates``.
    """
    each = lambda c: F.explode(F.array_distinct(F.transform(c, F.lower)))
    runs = [c for c in ("run_on",) if c in rules.columns]
    terms = F.filter(F.coalesce("excluded_terms", F.array().cast("array<string>")), non_blank)
    cells = (rules.select("rule_name", *runs, F.transform(terms, F.lower).alias("_terms"), "classifications", each("products").alias("_product"))
             .withColumn("_class", each("classifications")))
    usable = updates.filter((F.lower("language") == language.lower()) & ~F.col("is_superseded") & F.col("title").isNotNull())
    found = usable.join(cells, (F.lower("product") == F.col("_product")) & (F.lower("classification") == F.col("_class")))
    found = found.filter(~F.exists("_terms", lambda t: F.contains(F.lower("title"), t)))
    if runs:
        found = found.filter(F.col("published_at") < F.col("run_on").cast("timestamp_ntz"))
    return found.select("rule_name", *runs, *updates.columns)


def next_opening(day: Column, plus_days: Column, hour: Column, minute: Column) -> Column:
    """When a monthly window opens first on or after a day. It opens ``plus_days`` after
    the second Tuesday of every month."""
    from_tuesday = F.date_sub(day, plus_days)
    month = F.trunc(from_tuesday, "month")
    this, following = second_tuesday(month), second_tuesday(F.add_months(month, 1))
    opens = F.date_add(F.when(this >= from_tuesday, this).otherwise(following), plus_days)
    return F.make_timestamp_ntz(F.year(opens), F.month(opens), F.dayofmonth(opens), hour, minute, F.lit(0))


def rollout_plan(runs: DataFrame, selected: DataFrame, rings: DataFrame, windows: DataFrame) -> DataFrame:
    """Every run of every rule on every rollout ring, and when it gets installed.

    ``runs`` has rule_name and run_on, ``selected`` the updates of each run with
    size_bytes, ``rings`` collection_id, available_days and required_days, and
    ``windows`` the monthly maintenance windows of collections. The plan counts a run's
    updates and bytes, makes them available and required by the ring's days, and
    installs them in the collection's first window once they are required; without
    a window install_at is null. Rings and rules are short lists, whose product
    is the plan itself.
    """
    sizes = selected.groupBy("rule_name", "run_on").agg(
        F.count("*").alias("updates"), F.sum(F.coalesce("size_bytes", F.lit(0))).alias("total_bytes"))
    available = F.date_add("run_on", F.col("available_days"))
    planned = runs.select("rule_name", "run_on").crossJoin(rings).select(
        "rule_name", "run_on", "collection_id", available.alias("available_on"),
        F.date_add(available, F.col("required_days")).alias("deadline_on"))
    opens = next_opening(F.col("deadline_on"), F.col("plus_days"), F.col("start_hour"), F.col("start_minute"))
    installs = (planned.select("deadline_on", F.lower("collection_id").alias("_collection")).distinct()
                .join(windows.withColumn("_collection", F.lower("collection_id")).drop("collection_id"), "_collection")
                .groupBy("_collection", "deadline_on").agg(F.min(opens).alias("install_at")))
    return (planned.withColumn("_collection", F.lower("collection_id"))
            .join(sizes, ["rule_name", "run_on"], "left").join(installs, ["_collection", "deadline_on"], "left")
            .select("rule_name", "run_on", "collection_id", "available_on", "deadline_on",
                    F.coalesce("updates", F.lit(0)).alias("updates"), F.coalesce("total_bytes", F.lit(0)).alias("total_bytes"),
                    "install_at"))


def ring_success_alerts(results: DataFrame, schedule: DataFrame, as_of: dt.date = dt.date(2024, 3, 31),
                        threshold: float = 0.8, grace_days: int = 7) -> DataFrame:
    """Rings whose update success is below ``threshold`` ``grace_days`` after
    their deadline: results (ring, resource_id, succeeded) against the ring
    schedule (ring, deadline)."""
    rates = results.groupBy("ring").agg(F.count(F.lit(1)).alias("devices"),
                                        F.count_if("succeeded").alias("succeeded"))
    due = schedule.filter(F.date_add("deadline", grace_days) <= F.lit(as_of)).select("ring", "deadline")
    return (due.join(rates, "ring")
            .withColumn("success_rate", F.col("succeeded") / F.col("devices"))
            .filter(F.col("success_rate") < threshold))
