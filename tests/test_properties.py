"""Properties of whole jobs: plans converge, jobs equal their parts, results do
not depend on partitioning, and plans stay inside the JVM."""

import os

import pytest

from compare import assert_same
from conftest import data_root
from fleetlens.operators import deployments as dp
from fleetlens.plans import deployments, devices, reports
from fleetlens.sources.tables import Tables


def test_applying_the_plan_leaves_an_empty_plan(spark, tables_dir):
    apps = Tables(spark, tables_dir).applications
    rules = deployments.standard_rules(spark)
    plan = dp.reconcile_plan(apps, rules).collect()
    adds = {}
    for r in plan:
        if r.action_kind == "add":
            adds.setdefault(r.ci_id, []).append(r.collection_id)
    removes = {r.assignment_id for r in plan if r.action_kind == "remove"}
    new_id = [10 ** 12]

    def apply(row):
        d = [x.asDict() for x in row.deployments if x.assignment_id not in removes]
        for c in adds.get(row.ci_id, []):
            new_id[0] += 1
            d.append({"assignment_id": new_id[0], "collection_id": c, "collection_name": c})
        out = row.asDict()
        out["deployments"] = d
        return out

    applied = spark.createDataFrame([apply(r) for r in apps.collect()], apps.schema)
    assert dp.reconcile_plan(applied, rules).count() == 0


def test_gathered_facts_equal_their_parts(spark, tables_dir):
    whole = devices.gather_device_facts(spark, tables_dir)
    parts = (devices.classify_chassis(spark, tables_dir)
             .join(devices.classify_virtual(spark, tables_dir), "resource_id")
             .join(devices.device_facts(spark, tables_dir).drop("serial", "uuid"), "resource_id")
             .join(devices.device_network(spark, tables_dir), "resource_id")
             .join(devices.device_encryption(spark, tables_dir)
                   .withColumnRenamed("method", "encryption_method")
                   .withColumnRenamed("type", "encryption_type"), "resource_id")
             .join(devices.reboot_pending(spark, tables_dir).select("resource_id", "pending"), "resource_id"))
    assert_same(whole.collect(), parts.select(whole.columns).collect(), "gather_device_facts")


@pytest.mark.parametrize("job", [reports.task_failure_counts, reports.software_install_counts,
                                 ])
def test_result_does_not_depend_on_partitioning(spark, tables_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = job(spark, tables_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = job(spark, tables_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same(a, b, job.__name__)


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.browser_inventory, reports.task_failure_detail,
                                 devices.gather_device_facts,
                                 deployments.deployment_reconcile,
                                 ])
def test_plans_have_no_python_udf_or_cartesian_product(spark, tables_dir, job):
    text = _plan_text(job(spark, tables_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert bad not in text, f"{job.__name__} plans {bad}"


def test_scans_are_pruned_and_filtered(spark, tables_dir):
    """The step scan reads only the five columns it needs and gets the filters."""
    import re

    text = _plan_text(reports.task_failure_counts(spark, tables_dir))
    scan = [ln for ln in text.splitlines() if "task_steps.parquet" in ln][0]
    assert re.search(r"FileScan parquet \[resource_id#\d+L,package_id#\d+,action_name#\d+,"
                     r"group_name#\d+,exit_code#\d+L\]", scan)
    assert "PushedFilters: [IsNotNull" in scan
