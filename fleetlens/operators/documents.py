"""Readers for policy and configuration documents.

Each reader takes ``docs``, a DataFrame ``(path, text)`` with one whole
document per row (``spark.read.text(..., wholetext=True)`` plus the file
name), so parsing runs on the executors, in parallel across files. XML is
parsed with ``from_xml`` against an explicit schema; a document that does not
parse comes back with ``corrupt`` set instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Whole files below ``path`` as ``(path, text)`` rows."""
    r = spark.read.option("wholetext", True)
    if recursive:
        r = r.option("recursiveFileLookup", True)
    return r.text(path).select(F.input_file_name().alias("path"), F.col("value").alias("text"))


def _yes(c: Column) -> Column:
    return F.coalesce(F.lower(F.trim(c)).isin("true", "yes"), F.lit(False))


MANIFEST_SCHEMA = (
    "Application ARRAY<STRUCT<Name: STRING, Publisher: STRING, SoftwareVersion: STRING, Licensed: STRING, "
    "ManualInstallation: STRING, AppV: STRING, DeploymentType: ARRAY<STRUCT<Name: STRING, "
    "ContentLocation: STRING, InstallationProgram: STRING, UninstallProgram: STRING, "
    "InstallationBehaviorType: STRING, ScriptContent: STRING, ScriptType: STRING, "
    "MSIInstallationFileLocation: STRING>>>>, _corrupt_record STRING"
)


def read_app_manifests(docs: DataFrame) -> DataFrame:
    """One row per application and deployment type of application manifests.

    The installer is MSI when an MSI file is given, else script. 'True' or
    'Yes' in the three flags give the categories Licensed, Manual
    Installation and App-V. An application without deployment types keeps one
    row with null type columns; a manifest that does not parse gives one row
    with ``corrupt`` true.
    """
    parsed = docs.select("path", F.from_xml("text", MANIFEST_SCHEMA, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}).alias("m"))
    apps = parsed.select("path", (F.col("m").isNull() | F.col("m._corrupt_record").isNotNull()).alias("corrupt"),
                         F.explode_outer("m.Application").alias("a"))
    rows = apps.select("path", "corrupt", "a", F.explode_outer("a.DeploymentType").alias("t"))
    cats = F.array_compact(F.array(
        F.when(_yes(F.col("a.Licensed")), "Licensed"),
        F.when(_yes(F.col("a.ManualInstallation")), "Manual Installation"),
        F.when(_yes(F.col("a.AppV")), "App-V")))
    msi = F.col("t.MSIInstallationFileLocation")
    return rows.select(
        "path", "corrupt", F.col("a.Name").alias("name"), F.col("a.Publisher").alias("publisher"),
        F.col("a.SoftwareVersion").alias("version"), cats.alias("categories"),
        F.coalesce(F.col("t.Name"), msi).alias("deployment_type"),
        F.when(F.col("t").isNull(), None).when(F.trim(msi) != "", "MSI").otherwise("Script").alias("installer"),
        F.coalesce(msi, F.col("t.ContentLocation")).alias("source"),
        F.col("t.InstallationProgram").alias("install_command"),
        F.col("t.UninstallProgram").alias("uninstall_command"),
        F.col("t.InstallationBehaviorType").alias("behavior"))


def read_policy_backups(docs: DataFrame) -> DataFrame:
    """Policy backups: display name and ID, the ID being the name of the
    backup's folder (``.../{id}/bkupInfo.xml``)."""
    return docs.filter(F.lower("path").endswith("bkupinfo.xml")).select(
        F.xpath_string("text", F.lit("//GPODisplayName")).alias("display_name"),
        F.regexp_extract("path", r"[/\\]([^/\\]+)[/\\][^/\\]+$", 1).alias("backup_id"), "path")


AV_SCHEMA = (
    "_Name STRING, PolicySection ARRAY<STRUCT<_Name: STRING, _Disabled: STRING, "
    "LocalGroupPolicySettings: STRUCT<AddKey: ARRAY<STRUCT<_Name: STRING, _Disabled: STRING, "
    "AddValue: ARRAY<STRUCT<_Name: STRING, _Type: STRING, _Disabled: STRING, _VALUE: STRING>>>>>>>"
)
EXCLUSION_KINDS = ("Paths", "Extensions", "Processes")


def read_av_exclusions(docs: DataFrame) -> DataFrame:
    """Antivirus policies flattened to (policy, kind, pattern, disabled). Kind
    is the last segment of the exclusion key; an entry is disabled when it,
    its key or its section is."""
    p = docs.select("path", F.from_xml("text", AV_SCHEMA, {"mode": "PERMISSIVE"}).alias("p"))
    s = p.select("path", F.col("p._Name").alias("policy"), F.explode("p.PolicySection").alias("s"))
    k = s.select("path", "policy", "s", F.explode("s.LocalGroupPolicySettings.AddKey").alias("k"))
    v = k.select("path", "policy", "s", "k", F.explode("k.AddValue").alias("v"))
    kind = F.substring_index("k._Name", "\\", -1)
    return v.filter(F.lower(kind).isin([x.lower() for x in EXCLUSION_KINDS])).select(
        "policy", kind.alias("kind"), F.col("v._Name").alias("pattern"),
        (_yes(F.col("s._Disabled")) | _yes(F.col("k._Disabled")) | _yes(F.col("v._Disabled"))).alias("disabled"))


def xml_value(raw: Column) -> Column:
    """An attribute's value as written in XML, with its character entities decoded."""
    for name, sign in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("apos", "'"), ("amp", "&")):
        raw = F.replace(raw, F.lit(f"&{name};"), F.lit(sign))
    return raw


def read_mitigation_policies(docs: DataFrame) -> DataFrame:
    """Exploit-mitigation policies flattened to (executable, mitigation,
    attribute, value). The elements and attributes differ by executable, so
    they are read generically: every element inside an application's block,
    every attribute of it."""
    apps = docs.select("path", F.posexplode(F.regexp_extract_all(
        "text", F.lit(r'(?s)<AppConfig\s+Executable="[^"]*"\s*>.*?</AppConfig>'), 0)).alias("_app", "_block"))
    elems = apps.select(
        "path", xml_value(F.regexp_extract("_block", r'Executable="([^"]*)"', 1)).alias("executable"),
        F.explode(F.regexp_extract_all("_block", F.lit(r"<(\w+)(\s[^<>]*?)?/?>"), 0)).alias("_el"))
    elems = elems.filter(~F.col("_el").startswith("<AppConfig")).select(
        "path", "executable", F.regexp_extract("_el", r"^<(\w+)", 1).alias("mitigation"),
        F.explode(F.regexp_extract_all("_el", F.lit(r'\w+="[^"]*"'), 0)).alias("_attr"))
    return elems.select(
        "executable", "mitigation", F.regexp_extract("_attr", r'^(\w+)=', 1).alias("attribute"),
        xml_value(F.regexp_extract("_attr", r'="([^"]*)"$', 1)).alias("value"))


PROFILE_SCHEMA = (
    "displayName STRING, omaSettings ARRAY<STRUCT<`@odata.type`: STRING, displayName: STRING, "
    "description: STRING, omaUri: STRING, value STRING>>"
)


def read_profile_settings(docs: DataFrame) -> DataFrame:
    """Device configuration profiles: one row per profile and setting, with its
    position, display name, URI and value (as text)."""
    p = docs.select(F.from_json("text", PROFILE_SCHEMA).alias("p"))
    return p.select(F.col("p.displayName").alias("profile"), F.posexplode("p.omaSettings").alias("pos", "s")).select(
        "profile", (F.col("pos") + 1).alias("position"), F.col("s.displayName").alias("setting"),
        F.col("s.omaUri").alias("uri"), F.col("s.value").alias("value"),
        F.col("s.`@odata.type`").alias("value_type"))


ROLE_SCHEMA = (
    "SMS_Role ARRAY<STRUCT<_RoleName: STRING, _CopiedFromID: STRING, Operations: STRUCT<Operation: "
    "ARRAY<STRUCT<_GrantedOperations: BIGINT, _ObjectTypeID: INT>>>>>"
)


def read_role_grants(docs: DataFrame) -> DataFrame:
    """Security roles: one row per role, object type and granted permission
    bit (0-31) of the granted-operations mask."""
    r = docs.select(F.from_xml("text", ROLE_SCHEMA, {"mode": "PERMISSIVE"}).alias("r"))
    ops = r.select(F.explode("r.SMS_Role").alias("role")).select(
        F.col("role._RoleName").alias("role"), F.explode("role.Operations.Operation").alias("op"))
    bits = ops.select("role", F.col("op._ObjectTypeID").alias("object_type_id"),
                      F.col("op._GrantedOperations").alias("mask"),
                      F.explode(F.sequence(F.lit(0), F.lit(31))).alias("bit"))
    return bits.filter(F.expr("(mask >> bit) & 1") == 1).select(
        "role", "object_type_id", "bit")


def read_ini_rules(docs: DataFrame) -> DataFrame:
    """Rule files to (path, section, key, value).

    Lines are trimmed; ``[name]`` opens a section, other lines split at the
    first '='. Comment lines (';' or '#') and lines without '=' are skipped.
    Names compare without case: the first section of a name and the first key
    of a name within it win, later repeats are dropped.
    """
    lines = docs.select("path", F.posexplode(F.split("text", r"\r?\n")).alias("line_no", "_raw")).select(
        "path", "line_no", F.trim("_raw").alias("line"))
    header = F.regexp_extract("line", r"^\[(.*)\]$", 1)
    w = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    tagged = lines.withColumn("_sec", F.when(F.col("line").rlike(r"^\[.*\]$"), F.trim(header))).withColumn(
        "section", F.last("_sec", ignorenulls=True).over(w)).withColumn(
        "_sec_start", F.last(F.when(F.col("_sec").isNotNull(), F.col("line_no")), ignorenulls=True).over(w))
    kv = tagged.filter(F.col("_sec").isNull() & F.col("section").isNotNull() & F.col("line").contains("=")
                       & ~F.col("line").startswith(";") & ~F.col("line").startswith("#")).select(
        "path", "section", "_sec_start", "line_no",
        F.trim(F.substring_index("line", "=", 1)).alias("key"),
        F.trim(F.expr("substr(line, instr(line, '=') + 1)")).alias("value"))
    first_sec = (tagged.filter(F.col("_sec").isNotNull())
                 .groupBy("path", F.lower("_sec").alias("_s")).agg(F.min("line_no").alias("_sec_start")))
    kept = kv.withColumn("_s", F.lower("section")).join(first_sec, ["path", "_s", "_sec_start"])
    w2 = Window.partitionBy("path", "_s", F.lower("key")).orderBy("line_no")
    return (kept.withColumn("_rn", F.row_number().over(w2)).filter("_rn = 1")
            .select("path", "section", "key", "value", "line_no"))
