"""Jobs for category-driven deployment: distribution, the add/remove plan,
retirement and side-by-side collection variables."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import deployments as dp
from fleetlens.sources.sinks import write_table
from fleetlens.sources.tables import Tables

log = logging.getLogger(__name__)

# The managed categories and the collection each deploys to.
STANDARD_CATEGORIES = ("Core", "Finance", "Engineering", "Design")
STANDARD_COLLECTIONS = ("PS100101", "PS100102", "PS100103", "PS100107")
STANDARD_RULES = [
    {"category": cat, "collection": coll, "approval": False, "action": "Install",
     "purpose": "Available", "notification": "DisplayAll"}
    for cat, coll in zip(STANDARD_CATEGORIES, STANDARD_COLLECTIONS)
]


def rules_document(rules: list[dict]) -> str:
    """The JSON rule document, keyed by category."""
    return json.dumps({r["category"]: {
        "Collection": r["collection"], "ApprovalRequired": r["approval"], "DeployAction": r["action"],
        "DeployPurpose": r["purpose"], "UserNotification": r["notification"]} for r in rules})


def standard_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STANDARD_RULES, dp.RULE_SCHEMA)


def category_app_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.category_app_distribution(Tables(spark, tables_dir).applications, list(STANDARD_CATEGORIES))


def collection_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.collection_deployments(Tables(spark, tables_dir).applications, list(STANDARD_COLLECTIONS))


def deployments_to_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.deployments_to_add(Tables(spark, tables_dir).applications, standard_rules(spark))


def deployments_to_remove(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.deployments_to_remove(Tables(spark, tables_dir).applications, standard_rules(spark))


def read_rules(spark: SparkSession, document: str | None = None, path: str | None = None) -> DataFrame:
    """Rules from a JSON document given as text or as a file; rules naming no
    collection are logged and left out."""
    if path is not None:
        docs = spark.read.text(path, wholetext=True).withColumnRenamed("value", "text")
    else:
        docs = spark.createDataFrame([(document or rules_document(STANDARD_RULES),)], "text string")
    rules, rejected = dp.read_deployment_rules(docs)
    for row in rejected.select("category").collect():
        log.warning("rule for category %s names no collection; ignored", row.category)
    return rules


def deployment_reconcile(spark: SparkSession, tables_dir: str, document: str | None = None) -> DataFrame:
    return dp.reconcile_plan(Tables(spark, tables_dir).applications, read_rules(spark, document))


def write_deployment_plan(spark: SparkSession, tables_dir: str, plan_path: str,
                          rules_path: str | None = None) -> dict[str, int]:
    """Write the plan table, replacing the previous plan, and log the counts."""
    plan = dp.reconcile_plan(Tables(spark, tables_dir).applications, read_rules(spark, path=rules_path))
    write_table(plan, plan_path)
    counts = {r.action_kind: r["count"] for r in
              spark.read.parquet(plan_path).groupBy("action_kind").count().collect()}
    log.info("deployment plan: %d adds, %d removes", counts.get("add", 0), counts.get("remove", 0))
    return counts


def retirement_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.retirement_plan(Tables(spark, tables_dir).applications)


def collection_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dp.collection_members(t.applications, t.programs)


def upsert_collection_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.upsert_collection_variables(Tables(spark, tables_dir).applications)


def merge_collection_variables(spark: SparkSession, tables_dir: str, out_path: str,
                               previous_path: str | None = None) -> None:
    """Merge the variables into the store: read the previous version (if any),
    update existing names, insert new ones and write the new version to
    ``out_path``. The previous version stays intact if the run fails."""
    existing = spark.read.parquet(previous_path) if previous_path else None
    merged = dp.upsert_collection_variables(Tables(spark, tables_dir).applications, existing)
    write_table(merged, out_path)
