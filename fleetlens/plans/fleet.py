"""Jobs over several exports at once. Each also writes what people work from: below
``out_dir``, or, without it, below the shared folder until the application ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import fleet as fl
from fleetlens.operators import patching as pt
from fleetlens.plans import devices, drivers, policy
from fleetlens.session import cut_lineage, shared_dir
from fleetlens.sources.sinks import write_report, write_table
from fleetlens.sources.tables import Tables

PATCH_MONTHS = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]


def select_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The software updates that each of the site's update rules selects."""
    t = Tables(spark, tables_dir)
    return pt.select_updates(t.software_updates, t.site("update_rules"))


def plan_patch_rollout(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       months: list[dt.date] = PATCH_MONTHS) -> DataFrame:
    """The monthly patch plan of every rule and ring. Writes the selected updates of every
    run (``selected_updates``)."""
    t = Tables(spark, tables_dir)
    path = f"{out_dir or shared_dir(spark, 'rollout')}/selected_updates"
    runs = pt.rule_runs(t.site("update_rules"), months)
    selected = pt.select_updates(t.software_updates, runs)
    write_table(selected, path)
    written = spark.read.schema(selected.schema).parquet(path)
    return pt.rollout_plan(runs, written, t.site("rollout_rings"), t.site("window_specs"))


def reconcile_fleet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every computer with the first thing that is wrong with it. Writes one list of computers,
    in CSV with a header, for each finding (``finding=...``)."""
    t = Tables(spark, tables_dir)
    found = cut_lineage(fl.reconcile_fleet(t.devices, t.directory_objects, t.device_inventory))
    lists = found.filter("finding <> 'ok'").repartitionByRange("finding", "name").sortWithinPartitions("finding", "name")
    (lists.write.mode("overwrite").option("header", True).partitionBy("finding")
     .csv(out_dir or shared_dir(spark, "reconciled")))
    return found


def fleet_health_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many computers of each site have which problems. Writes the problems of each device
    (``problems``) and the report as CSV with a header (``report``)."""
    t = Tables(spark, tables_dir)
    checks = (devices.device_encryption, devices.reboot_pending, devices.bios_compliance,
              drivers.outdated_drivers, policy.compliance_summary)
    health = fl.device_health(t.devices, t.device_inventory, *(check(spark, tables_dir) for check in checks))
    out = out_dir or shared_dir(spark, "health")
    write_table(health, f"{out}/problems")
    report = fl.site_health(spark.read.schema(health.schema).parquet(f"{out}/problems"))
    write_report(report.orderBy(F.col("ad_site").asc_nulls_first()), f"{out}/report")
    return report
