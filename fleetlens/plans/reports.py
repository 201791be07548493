"""Jobs for the software, OS, browser and task-sequence reports.

Each job reads the export tables below ``tables_dir`` and returns the report
as a DataFrame; the ``write_*`` jobs also write it where a reader wants it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import software, tasks
from fleetlens.plans import devices
from fleetlens.session import cut_lineage, shared_dir
from fleetlens.sources.sinks import write_report, write_table
from fleetlens.sources.tables import Tables


def windows10_build_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return software.windows10_build_report(t.devices, t.device_inventory, t.users)


def write_windows10_build_report(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    write_report(windows10_build_report(spark, tables_dir), out_path, "csv")


def assets_by_application(spark: SparkSession, tables_dir: str, pattern: str = "%chrome%") -> DataFrame:
    t = Tables(spark, tables_dir)
    return software.assets_by_application(t.programs, t.devices, t.users, pattern)


def assets_by_user_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return software.assets_by_user_email(t.users, t.devices)


def installed_browsers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return software.installed_browsers(t.programs, t.devices)


def browser_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return software.browser_files(t.file_inventory, t.devices, t.device_inventory)


def user_only_chrome(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    hits = software.browser_files(t.file_inventory, t.devices, t.device_inventory)
    return software.user_only_chrome(hits, t.programs)


def browser_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return software.browser_inventory(t.programs, t.file_inventory, t.devices, t.device_inventory)


def write_browser_inventory(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    write_report(browser_inventory(spark, tables_dir), out_path, "csv")


def software_install_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return software.software_install_counts(Tables(spark, tables_dir).programs)


def version_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return software.version_audit(Tables(spark, tables_dir).file_inventory)


def load_program_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    valid, _ = software.load_program_inventory(t.programs, t.devices)
    return valid


def write_program_inventory(spark: SparkSession, tables_dir: str, out_dir: str,
                            device_range: int = 10000) -> dict[str, str]:
    """Load programs: valid rows partitioned by device range, the rest to a
    quarantine table with a reason."""
    from pyspark.sql import functions as F

    t = Tables(spark, tables_dir)
    valid, quarantine = software.load_program_inventory(t.programs, t.devices)
    paths = {"programs": f"{out_dir}/programs", "quarantine": f"{out_dir}/quarantine"}
    write_table(valid.withColumn("device_range", F.floor(F.col("resource_id") / device_range)),
                paths["programs"], ["device_range"])
    write_table(quarantine, paths["quarantine"])
    return paths


def task_failure_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tasks.task_failure_detail(t.task_steps, t.devices, t.users)


def task_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tasks.task_failure_counts(t.task_steps, t.devices, t.users)


def task_status_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tasks.task_status_messages(Tables(spark, tables_dir).status_messages)


def pxe_status_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tasks.pxe_status_messages(Tables(spark, tables_dir).status_messages)


def deployment_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deployment run with its start, end and first failure."""
    return tasks.deployment_runs(Tables(spark, tables_dir).task_steps)


def deployment_success_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which hardware models fail which deployments. Writes the devices that are still failing,
    with their latest run, as a table to ``out_dir`` or a folder that goes with the application."""
    runs = cut_lineage(deployment_runs(spark, tables_dir))
    facts = devices.device_facts(spark, tables_dir)
    write_table(tasks.latest_runs(runs).filter("failed_steps > 0"), out_dir or shared_dir(spark, "still_failing"))
    return tasks.deployment_success(runs, facts)
