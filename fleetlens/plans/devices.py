"""Jobs for device facts gathered from the inventory snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import devices as dv
from fleetlens.session import cut_lineage, shared_dir
from fleetlens.sources.sinks import write_table
from fleetlens.sources.tables import Tables
from fleetlens.sources.versions import read_latest, write_next


def _inv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).device_inventory


def classify_chassis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.classify_chassis(_inv(spark, tables_dir))


def classify_virtual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.classify_virtual(_inv(spark, tables_dir))


def device_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.device_facts(_inv(spark, tables_dir))


def device_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.device_network(_inv(spark, tables_dir))


def device_encryption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.device_encryption(_inv(spark, tables_dir))


def reboot_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.reboot_pending(_inv(spark, tables_dir))


def bios_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = spark.createDataFrame(list(dv.BIOS_TARGETS), "make string, model string, major int, minor int")
    return dv.bios_compliance(_inv(spark, tables_dir), targets)


def days_since_boot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.days_since_boot(_inv(spark, tables_dir))


def gather_device_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.device_properties(_inv(spark, tables_dir))


def write_device_properties(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the device property table partitioned by directory site; a rerun
    replaces the previous snapshot."""
    t = Tables(spark, tables_dir)
    props = dv.device_properties(t.device_inventory).join(
        t.devices.select("resource_id", F.coalesce("ad_site", F.lit("unknown")).alias("site")),
        "resource_id", "left")
    write_table(props.withColumn("site", F.coalesce("site", F.lit("unknown"))), out_path, ["site"])


def inventory_current_state(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the inventory's snapshots into the stored table of current states and return it.
    Loading the same or older snapshots again changes nothing. Without ``table`` the
    stored table starts empty and goes with the application."""
    path = table or shared_dir(spark, "current_state")
    return write_next(dv.merge_current_state(read_latest(spark, path), _inv(spark, tables_dir)), path)


def classify_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.classify_os(_inv(spark, tables_dir))


def conform_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared inventory class with the types it declares."""
    t = Tables(spark, tables_dir)
    return dv.conform_inventory(t.raw_inventory, t.site("inventory_classes"))


def write_inventory_classes(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write one table for each inventory class (``<class>``)."""
    conformed = cut_lineage(conform_inventory(spark, tables_dir))
    for name in conformed.columns[2:]:
        write_table(dv.class_table(conformed, name), f"{out_dir}/{name}")
