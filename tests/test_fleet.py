"""Jobs over the whole fleet: patch rollout, deployment runs, reconciliation and health."""

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from fleetlens.operators import patching as pt
from fleetlens.operators import tasks
from fleetlens.plans import fleet, reports, settings


def _second_tuesday(year, month):
    days = [dt.date(year, month, d) for d in range(1, 15)]
    return [d for d in days if d.weekday() == 1][1]


def test_next_opening_is_the_first_window_on_or_after_a_day(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(0, 420, 3)]
    rows = [(d, plus) for d in days for plus in (-20, -1, 0, 3, 17, 40)]
    got = spark.createDataFrame(rows, "day date, plus int").select(
        "day", "plus", pt.next_opening(F.col("day"), F.col("plus"), F.lit(22), F.lit(30)).alias("at")).collect()
    opens = {plus: [_second_tuesday(y, m) + dt.timedelta(days=plus) for y in (2023, 2024, 2025) for m in range(1, 13)]
             for plus in {p for _, p in rows}}
    for r in got:
        first = min(o for o in opens[r.plus] if o >= r.day)
        assert r["at"] == dt.datetime(first.year, first.month, first.day, 22, 30)


def test_deployment_runs_with_late_and_repeated_steps(spark):
    at = lambda minute: dt.datetime(2024, 2, 1, 10, minute)
    # (device, package, advertisement, step, action, group, exit code, executed, received) in order of arrival
    steps = [(1, "P", "A", 2, "Apply", "OS", 5, at(2), at(2)), (1, "P", "A", 1, "Start", None, 0, at(1), at(50)),
             (1, "P", "A", 2, "Apply", "OS", 5, at(2), at(40)), (1, "P", "A", 3, None, "End", 7, at(3), at(3)),
             (1, "P", "A", 3, "Again", "End", 0, at(4), at(4)), (1, "P", "A", 9, "Done", "End", 0, at(5), at(5)),
             (1, "P", "B", 4, "Other", "End", 0, at(1), at(1)), (2, "P", "A", 1, "Start", None, 0, at(9), at(9))]
    rows = spark.createDataFrame(steps, "resource_id long, package_id string, advertisement_id string, step int, action_name string, "
                                        "group_name string, exit_code long, execution_time timestamp_ntz, received_at timestamp_ntz")
    got = sorted(tuple(r) for r in tasks.deployment_runs(rows).collect())
    assert got == [(1, "P", "A", 1, at(1), at(3), 3, 2, "Apply", "OS", 5), (1, "P", "A", 2, at(4), at(5), 2, 0, None, None, None),
                   (1, "P", "B", 1, at(1), at(1), 1, 0, None, None, None), (2, "P", "A", 1, at(9), at(9), 1, 0, None, None, None)]
    assert tasks.deployment_runs(rows.limit(0)).count() == 0


def test_rollout_writes_the_selected_updates(spark, tables_dir, scratch):
    plan = fleet.plan_patch_rollout(spark, tables_dir, scratch).collect()
    written = spark.read.parquet(f"{scratch}/selected_updates").groupBy("rule_name", "run_on").count().collect()
    counts = {(r.rule_name, r.run_on): r["count"] for r in written}
    assert counts and {(r.rule_name, r.run_on): r.updates for r in plan if r.updates} == counts


def test_reconciliation_writes_a_list_for_each_finding(spark, tables_dir, scratch):
    want = {}
    for r in fleet.reconcile_fleet(spark, tables_dir, f"{scratch}/lists").collect():
        if r.finding != "ok":
            want.setdefault(r.finding, set()).add(r.name)
    got = {}
    for path in glob.glob(f"{scratch}/lists/finding=*/*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            got.setdefault(os.path.basename(os.path.dirname(path))[8:], set()).update(r["name"] for r in csv.DictReader(file))
    assert got == want and want


def test_success_report_writes_the_devices_still_failing(spark, tables_dir, scratch):
    report = reports.deployment_success_report(spark, tables_dir, f"{scratch}/failing").collect()
    written = spark.read.parquet(f"{scratch}/failing")
    assert written.count() == written.select("resource_id", "package_id").distinct().count() == sum(r.still_failing for r in report) > 0


def test_prepared_deployments_are_written(spark, tables_dir, scratch):
    rows = settings.prepare_deployments(spark, tables_dir, scratch).collect()
    ready, problems = spark.read.parquet(f"{scratch}/ready"), spark.read.option("header", True).csv(f"{scratch}/problems")
    assert sorted(r.resource_id for r in ready.collect()) == sorted(r.resource_id for r in rows if r.problem is None)
    assert sorted((int(r.resource_id), r.problem) for r in problems.collect()) == sorted((r.resource_id, r.problem) for r in rows if r.problem)
    assert {r.problem for r in rows} >= {None, "no_sequence"}
