"""Steps whose rows outnumber devices and rules by far: they must come out right, and must be
neither shuffled nor sorted once they are made."""

import datetime as dt
import re
from contextlib import contextmanager

import pytest

from fleetlens.operators import deployments as dep
from fleetlens.plans import deployments, reports
from fleetlens.sources.schemas import schema_of


@contextmanager
def large_tables(spark, broadcast="-1"):
    """Plans as for tables that are too large to broadcast, or broadcast up to a size."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": broadcast, "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def plan_of(spark, job, tables_dir):
    with large_tables(spark):
        return job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()


def after_last_join(plan):
    """The steps above the topmost join: what happens to its rows."""
    return plan[:re.search(r"\w+Join", plan).start()]


@pytest.fixture
def selection(spark):
    def driver(ci_id, ids, date, version, inf="net.inf", category="A_B_Win10"):
        row = {"ci_id": ci_id, "inf_file": inf, "class": "Net", "provider": "V", "driver_date": dt.date(2020, 1, date),
               "version": version, "package_name": "p", "hardware_ids": ids, "categories": [category], "content_ids": [f"c{ci_id}", "c"]}
        return tuple(row.get(f.name) for f in schema_of("drivers"))

    catalogue = spark.createDataFrame([
        driver(1, ["X\\1", "x\\2"], 1, "1.9"), driver(2, ["X\\2"], 1, "1.10"), driver(3, ["X\\3"], 9, "9"),
        driver(4, ["X\\1", "X\\2"], 1, "1.10", "NET.inf"), driver(5, ["X\\1"], 1, "1", "gpu.inf"),
        driver(6, ["X\\1"], 9, "9", category="A_B_Win11")], schema_of("drivers"))
    devices = spark.createDataFrame(
        [(1, "a_b_win10", ["X\\1", "X\\2"], [("net", "v", "Net.inf", dt.date(2020, 1, 1), "1.9")]),
         (2, "A_B_Win10", ["X\\1"], [("Net", "V", "net.inf", dt.date(2020, 1, 1), "1.10")]),
         (3, "A_B_Win10", ["X\\9"], [])],
        "resource_id long, category string, hardware_ids array<string>, installed_drivers "
        "array<struct<class:string,provider:string,inf_file:string,driver_date:date,version:string>>")
    return devices, catalogue


def pairs(df):
    return sorted((r.resource_id, r.ci_id) for r in df.collect())


@pytest.fixture
def policies(spark):
    """Policy A is applied twice; B and C share an order, where the smaller value wins."""
    inventory = spark.createDataFrame([(
        1, dt.datetime(2024, 1, 1), [("a", 1), ("A", 3), ("B", 2), ("C", 2), ("local policy", 9)],
        [("hklm\\x", "S2", None), ("HKLM\\X", "s2", "1"), ("HKLM\\x", "s3", "1")])],
        "resource_id long, collected_at timestamp, applied_policies array<struct<policy_name:string,applied_order:int>>, "
        "registry array<struct<key_path:string,value_name:string,value:string>>")
    values = spark.createDataFrame(
        [("A", "HKLM\\X", "S1", "5", "DWord"), ("B", "HKLM\\X", "s1", "1", "DWord"), ("B", "HKLM\\X", "S2", "2", "DWord"),
         ("C", "HKLM\\X", "S2", "1", "DWord"), ("B", "HKLM\\X", "S3", None, "DWord"), ("C", "HKLM\\X", "S3", "1", "DWord"),
         ("Local Policy", "HKLM\\X", "S4", "1", "DWord")],
        "policy_name string, key_path string, value_name string, value string, type string")
    return inventory, values


def test_members_with_several_codes_count_once(spark, tables_dir):
    apps = spark.createDataFrame([(7, [("setup", "{a}", " {B}", None), ("setup", "{C}", "", "{A}")])],
                                 "ci_id long, deployment_types array<struct<name:string,product_code:string,"
                                 "source_update_code:string,detection_code:string>>")
    programs = spark.createDataFrame([(1, "{A}"), (1, "{b} "), (1, "{A}"), (2, "{c}"), (3, None), (4, "{d}")],
                                     "resource_id long, product_code string")
    got = dep.collection_members(apps, programs).collect()
    assert sorted(tuple(r) for r in got) == [(7, "setup", 1), (7, "setup", 2)]
    assert "Aggregate" not in after_last_join(plan_of(spark, deployments.collection_members, tables_dir))


@pytest.mark.parametrize("job", [reports.load_program_inventory, reports.software_install_counts])
def test_programs_are_dealt_out_by_device_before_they_are_grouped(spark, tables_dir, job):
    with large_tables(spark, "10m"):
        plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    above_programs = plan[:plan.index("FileScan parquet")]
    assert above_programs.rindex("Exchange hashpartitioning(resource_id") > above_programs.rindex("Aggregate(")
