"""Category-driven application deployment.

Applications carry categories, distribution points and deployments. A rule
per category names the collection that should receive every unexpired app of
the category. Comparing desired with actual deployments gives a plan of
deployments to add and to remove; nothing is changed on a server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import cut_lineage

RULE_SCHEMA = (
    "category STRING, collection STRING, approval BOOLEAN, action STRING, purpose STRING, "
    "notification STRING")

# The rule document: one JSON object keyed by category.
RULES_DOCUMENT_SCHEMA = (
    "MAP<STRING, STRUCT<Collection: STRING, ApprovalRequired: BOOLEAN, DeployAction: STRING, "
    "DeployPurpose: STRING, UserNotification: STRING>>"
)


def points(nal_paths: Column) -> Column:
    """Number of non-null distribution-point paths; null list gives null."""
    return F.size(F.filter(nal_paths, lambda p: p.isNotNull()))


def needs_distribution(nal_paths: Column) -> Column:
    return F.coalesce(points(nal_paths) == 0, F.lit(True))


def read_deployment_rules(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Rule documents to one row per category.

    Returns ``(rules, rejected)``: rules naming no collection are rejected with
    a reason instead of being applied.
    """
    parsed = docs.select(F.explode(F.from_json(F.col(text_col), RULES_DOCUMENT_SCHEMA))
                         .alias("category", "r"))
    rows = parsed.select(
        "category", F.col("r.Collection").alias("collection"),
        F.col("r.ApprovalRequired").alias("approval"), F.col("r.DeployAction").alias("action"),
        F.col("r.DeployPurpose").alias("purpose"), F.col("r.UserNotification").alias("notification"))
    ok = F.coalesce(F.trim("collection") != "", F.lit(False))
    return rows.filter(ok), rows.filter(~ok).withColumn("reason", F.lit("no collection"))


def category_app_distribution(apps: DataFrame, categories: list[str]) -> DataFrame:
    """Distribution points per unexpired app, collection and chosen category.

    An app gives one group per chosen category it holds and per deployment, or
    one group with null collection columns when it has no deployment. Apps with
    no distribution point drop out. Identical groups merge.
    """
    wanted = [c.lower() for c in categories]
    a = (apps.filter((F.col("is_expired") == F.lit(False)) & F.col("package_id").isNotNull())
         .withColumn("points", points(F.col("nal_paths")).cast("bigint"))
         .filter(F.col("points") > 0))
    return (
        a.select("ci_id", "display_name", "points",
                 F.explode(F.filter("categories", lambda c: F.lower(c).isin(wanted))).alias("category"),
                 F.explode_outer("deployments").alias("d"))
        .select("ci_id", "display_name", F.col("d.collection_id").alias("collection_id"),
                F.col("d.collection_name").alias("collection_name"), "category", "points")
        .distinct()
    )


def collection_deployments(apps: DataFrame, collections: list[str]) -> DataFrame:
    """Apps deployed to the given collections, one row per category or a null
    category; expired apps included."""
    wanted = [c.lower() for c in collections]
    return (
        apps.select("ci_id", "display_name", "is_expired", "categories",
                    F.explode("deployments").alias("d"))
        .filter(F.lower("d.collection_id").isin(wanted))
        .select("ci_id", "display_name", F.col("d.collection_id").alias("collection_id"),
                F.col("d.collection_name").alias("collection_name"),
                F.explode_outer("categories").alias("category"), "is_expired")
        .distinct()
    )


def _app_categories(apps: DataFrame) -> DataFrame:
    return apps.select("ci_id", "display_name", "is_expired", "nal_paths",
                       F.explode("categories").alias("app_category"))


def desired_deployments(apps: DataFrame, rules: DataFrame) -> DataFrame:
    """Each unexpired app holding a rule's category, paired with that rule's
    collection; one row per (app, collection), the smallest matching category
    and its rule's settings."""
    r = rules.select(F.lower("category").alias("_cat"), "collection", "approval", "action",
                     "purpose", "notification")
    pairs = (_app_categories(apps.filter(F.col("is_expired") == F.lit(False)))
             .join(r, F.lower("app_category") == F.col("_cat")))
    settings = F.struct(F.col("app_category").alias("category"), "collection", "approval",
                        "action", "purpose", "notification")
    return (
        pairs.groupBy("ci_id", "display_name", F.lower("collection").alias("_coll"))
        .agg(F.min(settings).alias("s"), F.first("nal_paths").alias("nal_paths"))
        .select("ci_id", "display_name", "_coll", "s.*", "nal_paths")
    )


def actual_deployments(apps: DataFrame) -> DataFrame:
    return apps.select("ci_id", "display_name", F.explode("deployments").alias("d")).select(
        "ci_id", "display_name", F.col("d.assignment_id").alias("assignment_id"),
        F.col("d.collection_id").alias("collection_id"),
        F.col("d.collection_name").alias("collection_name"),
        F.lower("d.collection_id").alias("_coll"))


def deployments_to_add(apps: DataFrame, rules: DataFrame) -> DataFrame:
    """Desired (app, collection) pairs with no deployment yet, with the rule's
    settings and whether the app still needs distributing."""
    have = actual_deployments(apps).select("ci_id", "_coll")
    return (
        desired_deployments(apps, rules)
        .join(have, ["ci_id", "_coll"], "left_anti")
        .select("ci_id", "display_name", "category", F.col("collection").alias("collection_id"),
                "approval", "action", "purpose", "notification",
                needs_distribution(F.col("nal_paths")).alias("needs_distribution"))
    )


def deployments_to_remove(apps: DataFrame, rules: DataFrame) -> DataFrame:
    """Deployments in managed collections whose app is not desired there.

    A collection's desired apps are those of every rule naming it, so two
    categories sharing a collection never remove each other's apps. Expired
    apps are never desired, so their deployments are removed.
    """
    managed = rules.select(F.lower("collection").alias("_coll")).distinct()
    desired = desired_deployments(apps, rules).select("ci_id", "_coll")
    return (
        actual_deployments(apps)
        .join(managed, "_coll", "left_semi")
        .join(desired, ["ci_id", "_coll"], "left_anti")
        .select("ci_id", "display_name", "collection_id", "assignment_id")
        .distinct()
    )


PLAN_COLUMNS = ["action_kind", "ci_id", "display_name", "collection_id", "category",
                "assignment_id", "needs_distribution"]


def reconcile_plan(apps: DataFrame, rules: DataFrame) -> DataFrame:
    """The add and remove plan in one table, tagged by ``action_kind``."""
    adds = deployments_to_add(apps, rules).select(
        F.lit("add").alias("action_kind"), "ci_id", "display_name", "collection_id", "category",
        F.lit(None).cast("bigint").alias("assignment_id"), "needs_distribution")
    removes = deployments_to_remove(apps, rules).select(
        F.lit("remove").alias("action_kind"), "ci_id", "display_name", "collection_id",
        F.lit(None).cast("string").alias("category"), "assignment_id",
        F.lit(None).cast("boolean").alias("needs_distribution"))
    return adds.unionByName(removes).select(PLAN_COLUMNS)


def retirement_plan(apps: DataFrame) -> DataFrame:
    """Deployments of retired (expired) apps to withdraw, with the first rule
    that matched: same name, library collection, or side-by-side collection."""
    d = apps.filter(F.col("is_expired") == F.lit(True)).select(
        "ci_id", "display_name", F.explode("deployments").alias("d"))
    cname = F.lower("d.collection_name")
    app = F.lower("display_name")
    rule = (
        F.when(cname == app, "same_name")
        .when(cname.startswith("software library - "), "library")
        .when(cname.startswith("[sxs ") & F.coalesce(F.instr(cname, app) > 0, F.lit(False)), "sxs")
    )
    return (
        d.select("ci_id", "display_name", F.col("d.assignment_id").alias("assignment_id"),
                 F.col("d.collection_id").alias("collection_id"),
                 F.col("d.collection_name").alias("collection_name"), rule.alias("rule"))
        .filter(F.col("rule").isNotNull())
    )


def collection_members(apps: DataFrame, programs: DataFrame) -> DataFrame:
    """Devices with any product code of an app's deployment type installed.

    The codes of each type are matched to the product codes of a device after
    trimming and upper-casing. A device that has several codes of a type counts at
    the first of them, so the matches, which grow with apps times devices, need
    not be held to find repeats. The list of codes is sent to every task.
    """
    def code(c: str) -> Column:
        return F.upper(F.trim(c))

    codes = (
        apps.select("ci_id", F.explode("deployment_types").alias("t"))
        .groupBy("ci_id", F.col("t.name").alias("deployment_type"))
        .agg(F.flatten(F.collect_list(F.array(*map(code, ("t.product_code", "t.source_update_code", "t.detection_code")))))
             .alias("_all"))
        .withColumn("_all", F.array_distinct(F.filter("_all", lambda c: c.isNotNull() & (c != ""))))
        .select("ci_id", "deployment_type", "_all", F.posexplode("_all").alias("_at", "_code"))
        .select("ci_id", "deployment_type", "_code", F.slice("_all", F.lit(1), F.col("_at")).alias("_earlier"))
    )
    # Dealt out by device first: a task gathers the programs of its own devices only.
    installed = (programs.select("resource_id", code("product_code").alias("_code")).filter(F.col("_code").isNotNull())
                 .repartition("resource_id").groupBy("resource_id").agg(F.collect_set("_code").alias("_has")))
    return (installed.withColumn("_code", F.explode("_has")).join(F.broadcast(codes), "_code")
            .filter(~F.arrays_overlap("_has", "_earlier")).select("ci_id", "deployment_type", "resource_id"))


SXS_PREFIX = "[sxs "


def collection_variables(apps: DataFrame) -> DataFrame:
    """Four variables per side-by-side app collection and app."""
    d = apps.select("ci_id", "ci_unique_id", "display_name", F.explode("deployments").alias("d")).filter(
        F.lower("d.collection_name").startswith(SXS_PREFIX))
    ci_text = F.col("ci_id").cast("string")
    return d.select(
        F.col("d.collection_id").alias("collection_id"), "ci_id",
        F.inline(F.array(
            F.struct(F.lit("ApplicationName").alias("name"), F.col("display_name").alias("value")),
            F.struct(F.lit("ApplicationID").alias("name"), ci_text.alias("value")),
            F.struct(F.lit("ApplicationUniqueID").alias("name"),
                     F.split_part("ci_unique_id", F.lit("/"), F.lit(2)).alias("value")),
            F.struct(F.concat(F.lit("SxS_"), ci_text).alias("name"), F.col("display_name").alias("value")),
        )))


def upsert_collection_variables(apps: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge the app variables into a collection-variable store.

    Existing names are updated and new ones inserted; when two apps target one
    collection the larger ``ci_id`` wins the shared names. Names match without
    case. ``existing`` has columns collection_id, name, value.
    """
    new = (collection_variables(apps)
           .groupBy(F.lower("collection_id").alias("_c"), F.lower("name").alias("_n"))
           .agg(F.max_by(F.struct("collection_id", "name", "value"), "ci_id").alias("v"))
           .select("_c", "_n", "v.*"))
    if existing is None:
        return new.select("collection_id", "name", "value")
    old = existing.select("collection_id", "name", "value",
                          F.lower("collection_id").alias("_c"), F.lower("name").alias("_n"))
    kept = old.join(new.select("_c", "_n"), ["_c", "_n"], "left_anti")
    return kept.unionByName(new).select("collection_id", "name", "value")


def application_key(ci_unique_id: Column) -> Column:
    """The folder-link key of an application: the first two '/' parts of its
    unique ID."""
    return F.concat_ws("/", F.split_part(ci_unique_id, F.lit("/"), F.lit(1)),
                       F.split_part(ci_unique_id, F.lit("/"), F.lit(2)))


def folder_paths(items: DataFrame, nodes: DataFrame) -> DataFrame:
    """Console folder path of each item, walking parents up to the root.

    ``nodes``: node_id, parent_id (0 at the root), name, is_search. ``items``:
    item_key, node_id (null when the item is in no folder). Search folders
    are not part of any path. An item in no folder gets '\\'; one below a missing
    folder, or in a ring of folders, gets null.

    Every folder first knows the way to its parent. Each round joins that way to
    the parent's own, which doubles it, so a tree of any depth takes a few
    rounds; each is written to the shared folder, which keeps the plan flat.
    """
    way = cut_lineage(nodes.filter(~F.coalesce("is_search", F.lit(False))).select(
        "node_id", F.coalesce("parent_id", F.lit(0)).alias("up"), F.concat("name", F.lit("\\")).alias("path")))
    longest, reach = way.count(), 1
    while reach <= longest and not way.filter("up != 0").isEmpty():
        above = way.select(F.col("node_id").alias("up"), F.col("up").alias("_up"), F.col("path").alias("_path"))
        way = cut_lineage(way.filter("up = 0").unionByName(way.filter("up != 0").join(above, "up").select(
            "node_id", F.col("_up").alias("up"), F.concat("_path", "path").alias("path"))), replaces=way)
        reach *= 2
    paths = way.filter("up = 0").select("node_id", "path")
    return (items.join(paths, "node_id", "left")
            .select("item_key", "node_id",
                    F.when(F.col("node_id").isNull(), F.lit("\\")).otherwise(F.col("path")).alias("path")))
