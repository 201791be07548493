"""Jobs for directory audits."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import directory as dr
from fleetlens.session import cut_lineage, shared_dir
from fleetlens.sources.sinks import write_report
from fleetlens.sources.tables import Tables

log = logging.getLogger(__name__)


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).directory_objects


def non_expiring_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.non_expiring_accounts(_objects(spark, tables_dir))


def spn_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.spn_accounts(_objects(spark, tables_dir))


def spn_service_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.spn_service_counts(_objects(spark, tables_dir))


def spn_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.spn_account_report(_objects(spark, tables_dir))


def write_spn_audit(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Account CSV and the per-service count CSV sorted by service."""
    objects = _objects(spark, tables_dir)
    write_report(dr.spn_account_report(objects), f"{out_dir}/accounts", "csv")
    write_report(dr.spn_service_counts(objects).coalesce(1).sortWithinPartitions("service"),
                 f"{out_dir}/services", "csv")


def recovery_key_coverage(spark: SparkSession, tables_dir: str,
                          as_of: dt.datetime = dt.datetime(2024, 3, 31), days: int = 90) -> DataFrame:
    return dr.recovery_key_coverage(_objects(spark, tables_dir), as_of, days)


def write_recovery_key_audit(spark: SparkSession, tables_dir: str, out_path: str) -> int:
    """Write the coverage CSV and log how many active computers have no key."""
    write_report(recovery_key_coverage(spark, tables_dir), out_path, "csv")
    missing = spark.read.option("header", True).csv(out_path).filter(F.col("key_id").isNull()).count()
    log.info("active computers without an escrowed recovery key: %d", missing)
    return missing


def recovery_key_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.recovery_key_owner(_objects(spark, tables_dir))


def directory_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The findings of the directory audit as six typed reports."""
    t = Tables(spark, tables_dir)
    return dr.directory_findings(t.site("audit_findings"), t.site("group_policies"))


def write_directory_findings(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write each audit report as CSV with a header (``<kind>``)."""
    found = cut_lineage(directory_findings(spark, tables_dir))
    for kind in dr.FINDING_REPORTS:
        write_report(dr.finding_report(found, kind), f"{out_dir}/{kind}")


def directory_risk_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every user account that puts the directory at risk. Writes the report as CSV with a
    header, most risks first, to a new folder or ``out_dir``."""
    risks = cut_lineage(dr.directory_risks(_objects(spark, tables_dir), directory_findings(spark, tables_dir)))
    write_report(risks.orderBy(F.desc("risks"), "dn"), out_dir or shared_dir(spark, "risks"))
    return risks
