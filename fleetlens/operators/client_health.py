"""Client health: planned repairs and access checks for every device at once.

The inputs are collected tables (transfer jobs, provisioned packages,
services and their dependencies, uninstall entries, session listings, file
access entries). Each operator returns the findings or the planned actions;
it changes nothing on a device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import cut_lineage



def stuck_transfers(jobs: DataFrame) -> DataFrame:
    """Plan 'remove' for background transfer jobs in transient error and
    'resume' for suspended ones."""
    state = F.lower(F.trim("state"))
    action = F.when(state == "transienterror", "remove").when(state == "suspended", "resume")
    return jobs.withColumn("action", action).filter(F.col("action").isNotNull())


def unwanted_packages(packages: DataFrame, fragments: DataFrame) -> DataFrame:
    """Provisioned packages whose display name contains any listed fragment
    (case ignored). The fragment list is a short parameter table."""
    f = fragments.select(F.lower("fragment").alias("_frag"))
    return packages.join(f, F.lower(packages["display_name"]).contains(f["_frag"]), "left_semi")


# Access result codes.
ACCESS_OK, ACCESS_DENIED, PATH_NOT_FOUND, ELEVATION_REQUIRED = 0, 5, 3, 740
ADMINISTRATORS = "administrators"


def folder_access(requests: DataFrame, folders: DataFrame, acl: DataFrame, memberships: DataFrame) -> DataFrame:
    """Access result code per request.

    ``requests``: request_id, user, path, rights (bit mask), elevated.
    ``folders``: existing paths. ``acl``: path, principal, rights, kind
    ('allow' or 'deny'). ``memberships``: user, group.
    3 when the path is missing; 5 when a deny entry of the user or a group
    matches any requested bit; 0 when one allow entry of the user or a group
    other than Administrators holds every requested bit; 740 when only an
    Administrators entry does and the user is an unelevated member (0 if
    elevated); else 5.
    """
    r = requests.withColumn("_path", F.lower("path")).withColumn("_user", F.lower("user"))
    principals = (r.select("request_id", F.col("_user").alias("_principal"))
                  .unionByName(r.join(memberships.select(F.lower("user").alias("_user"),
                                                         F.lower("group").alias("_principal")), "_user")
                               .select("request_id", "_principal")).distinct())
    a = acl.select(F.lower("path").alias("_path"), F.lower("principal").alias("_principal"),
                   F.col("rights").alias("_rights"), F.lower("kind").alias("_kind"))
    want = F.col("rights")
    hits = (r.select("request_id", "_path", "rights").join(principals, "request_id").join(a, ["_path", "_principal"])
            .groupBy("request_id").agg(
                F.bool_or((F.col("_kind") == "deny") & (F.col("_rights").bitwiseAND(want) != 0)).alias("_deny"),
                F.bool_or((F.col("_kind") == "allow") & (F.col("_principal") != ADMINISTRATORS)
                          & (F.col("_rights").bitwiseAND(want) == want)).alias("_allow"),
                F.bool_or((F.col("_kind") == "allow") & (F.col("_principal") == ADMINISTRATORS)
                          & (F.col("_rights").bitwiseAND(want) == want)).alias("_admin")))
    exists = folders.select(F.lower("path").alias("_path")).distinct().withColumn("_exists", F.lit(True))
    admin_member = principals.filter(F.col("_principal") == ADMINISTRATORS).select("request_id").distinct() \
        .withColumn("_is_admin", F.lit(True))
    j = r.join(exists, "_path", "left").join(hits, "request_id", "left").join(admin_member, "request_id", "left")
    code = (F.when(F.col("_exists").isNull(), PATH_NOT_FOUND)
            .when(F.coalesce("_deny", F.lit(False)), ACCESS_DENIED)
            .when(F.coalesce("_allow", F.lit(False)), ACCESS_OK)
            .when(F.coalesce("_admin", F.lit(False)) & F.coalesce("_is_admin", F.lit(False)),
                  F.when(F.coalesce("elevated", F.lit(False)), ACCESS_OK).otherwise(ELEVATION_REQUIRED))
            .otherwise(ACCESS_DENIED))
    return j.select("request_id", "user", "path", "rights", code.alias("result"))


def services_to_start(services: DataFrame, dependencies: DataFrame, required: list[str]) -> DataFrame:
    """Required services and their transitive dependencies that are not running.

    ``services``: resource_id, name, state. ``dependencies``: service,
    depends_on (the same graph on every device, so the closure is bounded by
    the service catalogue, not by the fleet). The closure is built by joining
    the frontier with the dependency table once per level until no new
    service appears; the loop runs on the driver over levels, never over
    devices, and each level is written to the checkpoint folder so the next
    one does not recompute the chain of joins before it. The closure is a set
    of service names, bounded by the catalogue.
    """
    deps = cut_lineage(dependencies.select(F.lower("service").alias("_svc"),
                                           F.lower("depends_on").alias("_dep")).distinct())
    spark = services.sparkSession
    closure = cut_lineage(spark.createDataFrame([(s.lower(),) for s in required], "_svc string").distinct())
    frontier = closure
    while True:
        nxt = cut_lineage(frontier.join(deps, "_svc").select(F.col("_dep").alias("_svc"))
                          .join(closure, "_svc", "left_anti").distinct())
        if nxt.isEmpty():
            break
        closure = cut_lineage(closure.unionByName(nxt))
        frontier = nxt
    s = services.withColumn("_svc", F.lower("name"))
    return (s.join(closure, "_svc")
            .filter(F.coalesce(F.lower("state"), F.lit("")) != "running")
            .select("resource_id", "name", "state"))


def msi_install_sources(products: DataFrame, uninstall_entries: DataFrame) -> DataFrame:
    """Original install source by product code; the 32-bit registry view wins
    when both views hold the product. ``uninstall_entries``: resource_id,
    product_code, view ('32' or '64'), install_source, package_file.

    Products and entries meet in one grouping by device and code instead of a join, so tables
    that are already dealt out by device are not moved again."""
    code = F.upper(F.trim("product_code")).alias("_code")
    entry = F.struct("view", "install_source", "package_file").alias("_entry")
    both = (products.select("resource_id", code, "product_code")
            .unionByName(uninstall_entries.select("resource_id", code, entry), allowMissingColumns=True)
            .filter(F.col("resource_id").isNotNull() & F.col("_code").isNotNull()))
    preferred = F.when(F.col("_entry.view") == "32", 2).when(F.col("_entry").isNotNull(), 1)
    best = both.groupBy("resource_id", "_code").agg(F.collect_list("product_code").alias("_products"),
                                                    F.max_by("_entry", preferred).alias("b"))
    return best.filter(F.col("b").isNotNull()).select("resource_id", F.explode("_products").alias("product_code"), "b").select(
        "resource_id", "product_code", F.col("b.view").alias("view"),
        F.concat_ws("\\", F.regexp_replace("b.install_source", r"\\+$", ""), F.col("b.package_file"))
        .alias("install_path"))


SESSION_FIELDS = ("user_name", "session_name", "session_id", "state", "idle_time", "logon_time")


def read_user_sessions(listings: DataFrame) -> DataFrame:
    """Captured session listings (resource_id, text) to one row per session.

    Fields are separated by two or more spaces; the current-session marker
    '>' is stripped; a five-field line (a disconnected session has no session
    name) gets an empty session name.
    """
    lines = listings.select("resource_id", F.posexplode(F.split("text", r"\r?\n")).alias("line_no", "line"))
    body = lines.filter((F.trim("line") != "") & ~F.upper(F.trim("line")).startswith("USERNAME"))
    parts = F.split(F.regexp_replace(F.trim("line"), "^>", ""), r"\s{2,}")
    fixed = F.when(F.size(parts) == 5, F.array_insert(parts, 2, F.lit(""))).otherwise(parts)
    rows = body.select("resource_id", "line_no", fixed.alias("_f"))
    return rows.select("resource_id", "line_no", *[F.get("_f", i).alias(n) for i, n in enumerate(SESSION_FIELDS)])


def inactive_session_counts(sessions: DataFrame) -> DataFrame:
    """Sessions per device whose state is not Active."""
    return sessions.groupBy("resource_id").agg(
        F.count_if(F.coalesce(F.lower("state"), F.lit("")) != "active").alias("inactive_sessions"))
