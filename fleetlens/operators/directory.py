"""Directory audits: account flags, service principal names, recovery keys.

Directory objects carry multi-valued attributes as arrays, account-control
bit flags as a long and distinguished names whose parent is found after the
first unescaped comma. Secrets are never output: recovery keys are reported
by presence and ID only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import dn_parent, filled_value, guid_text

# Account-control bits.
ACCOUNT_DISABLED = 2
PASSWORD_NEVER_EXPIRES = 65536
RECOVERY_CLASS = "msFVE-RecoveryInformation"


def has_class(name: str) -> Column:
    return F.coalesce(F.exists("object_class", lambda c: F.lower(c) == name.lower()), F.lit(False))


def is_user_account() -> Column:
    return has_class("user") & ~has_class("computer")


def bit_set(col: Column, bit: int) -> Column:
    return (col.bitwiseAND(F.lit(bit))) != 0


def non_expiring_accounts(objects: DataFrame) -> DataFrame:
    """User accounts whose password never expires; null flags fail."""
    ac = F.col("account_control")
    return objects.filter(is_user_account() & F.coalesce(bit_set(ac, PASSWORD_NEVER_EXPIRES), F.lit(False))).select(
        "dn", "name", "sam_account_name", "mail", "account_control",
        bit_set(ac, ACCOUNT_DISABLED).alias("disabled"),
        "when_created", "password_last_set", "last_logon", "object_category")


def spn_accounts(objects: DataFrame, users_only: bool = False) -> DataFrame:
    """Objects carrying service principal names, flagged as user accounts."""
    out = objects.filter(F.size("spns") > 0).select(
        "dn", "sam_account_name", is_user_account().alias("is_user"),
        F.size("spns").alias("spn_count"), "spns")
    return out.filter("is_user") if users_only else out


def spn_service_counts(objects: DataFrame) -> DataFrame:
    """Principal names per service class (the lower-cased text before the first
    '/'), sorted by service. Partial aggregation runs before the shuffle, so a
    dominant service class costs one row per partition."""
    return (
        objects.select(F.explode("spns").alias("spn"))
        .groupBy(F.lower(F.substring_index("spn", "/", 1)).alias("service"))
        .agg(F.count(F.lit(1)).alias("spns"))
        .orderBy("service")
    )


def spn_account_report(objects: DataFrame) -> DataFrame:
    """User accounts with SPNs, the names joined by ';' for a flat export."""
    return spn_accounts(objects, users_only=True).select(
        "dn", "sam_account_name", "spn_count", F.array_join("spns", ";").alias("spn_list"))


def _keys(objects: DataFrame) -> DataFrame:
    return objects.filter(has_class(RECOVERY_CLASS)).select(
        F.col("dn").alias("key_dn"), F.lower(dn_parent(F.col("dn"))).alias("_parent"),
        F.substring_index("name", "{", 1).alias("key_date"),
        F.regexp_extract("name", r"\{([^}]*)\}", 1).alias("key_id"),
        F.col("when_created").alias("key_created"))


def recovery_key_coverage(objects: DataFrame, as_of: dt.datetime = dt.datetime(2024, 3, 31),
                          days: int = 90) -> DataFrame:
    """Each active computer with its escrowed recovery keys, or one row of nulls.

    Active: a computer account, not disabled, that logged on within ``days``
    before ``as_of``.
    """
    since = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    ac = F.coalesce(F.col("account_control"), F.lit(0))
    computers = objects.filter(has_class("computer") & ~bit_set(ac, ACCOUNT_DISABLED)
                               & (F.col("last_logon") >= since)).select(
        F.col("dn").alias("computer_dn"), F.col("name").alias("computer_name"),
        (F.coalesce("has_tpm_owner", F.lit(False)) | F.coalesce("has_tpm_link", F.lit(False))).alias("tpm"),
        F.lower("dn").alias("_parent"))
    return computers.join(_keys(objects), "_parent", "left").select(
        "computer_dn", "computer_name", "tpm", "key_id", "key_date", "key_created")


def recovery_key_owner(objects: DataFrame) -> DataFrame:
    """The computer owning each recovery key, with the key ID decoded from its
    binary GUID (first three groups little-endian)."""
    keys = objects.filter(F.col("recovery_guid").isNotNull()).select(
        F.col("dn").alias("key_dn"), guid_text(F.col("recovery_guid")).alias("key_id"),
        F.substring_index("name", "{", 1).alias("key_date"),
        F.lower(dn_parent(F.col("dn"))).alias("_parent"))
    owners = objects.select(F.lower("dn").alias("_parent"), F.col("dn").alias("computer_dn"),
                            F.col("name").alias("computer_name"))
    return keys.join(owners, "_parent", "left").select(
        "key_dn", "key_id", F.substring("key_id", 1, 8).alias("key_prefix"), "key_date",
        "computer_dn", "computer_name")


# The audit reports by kind of finding: each column and the property it shows.
FINDING_REPORTS = {
    "policy_groups": {"policy_name": "GPODisplayName", "policy_id": "GPOName", "policy_type": "GPOType",
                      "group_name": "GroupName", "group_sid": "GroupSID"},
    "shares": {"server": "RemoteServerName", "share": "Name"},
    "vulnerable_systems": {"computer_name": "ComputerName", "operating_system": "OperatingSystem",
                           "service_pack": "ServicePack", "last_logon": "LastLogon", "vulnerability": "CVE"},
    "foreign_members": {"group_domain": "GroupDomain", "group_name": "GroupName", "user_domain": "UserDomain",
                        "user_name": "UserName", "user_dn": "UserDN"},
    "managed_groups": {"group_name": "GroupCN", "group_dn": "GroupDN", "manager_cn": "ManagerCN",
                       "manager_type": "ManagerType"},
    "policy_files": {"user_names": "UserNames", "new_name": "NewName", "changed": "Changed", "file": "File"},
}


def directory_findings(findings: DataFrame, policies: DataFrame) -> DataFrame:
    """Sort the exported findings of a directory audit into six typed reports.

    ``findings`` has kind and properties (name, value), ``policies`` policy_id and
    display_name. Returns kind and one struct column per kind, which its own findings
    fill, so one pass serves all reports; ``finding_report`` gives one of them.
    Missing and blank properties are null. Managed groups are kept if their manager can
    write to them; a group without a name is called by its distinguished name. Policy
    files that hold credentials tell their policy by the seventh part of the path;
    policy_name is null for policies that no longer exist. The credential itself is
    never kept, only whether there is one.
    """
    value = lambda name: filled_value(F.col("properties"), name)
    f = findings.withColumn("kind", F.lower(F.trim("kind"))).filter(F.col("kind").isin(list(FINDING_REPORTS)))
    f = f.filter((F.col("kind") != "managed_groups") | (F.lower(value("CanManagerWrite")) == "true"))
    path = F.when(F.col("kind") == "policy_files", F.split(value("File"), r"\\"))
    names = policies.groupBy(F.upper("policy_id").alias("_policy")).agg(F.min("display_name").alias("_name"))
    f = f.withColumn("_policy", F.upper(F.get(path, 6))).join(names, "_policy", "left")
    columns = {kind: {c: value(p) for c, p in parts.items()} for kind, parts in FINDING_REPORTS.items()}
    group = columns["managed_groups"]
    group["group_name"] = F.coalesce(group["group_name"], F.regexp_extract_all(group["group_dn"], F.lit(r"(?i)^CN=((?:\\.|[^,\\])*)"), 1)[0])
    columns["policy_files"] |= {"policy_id": F.col("_policy"), "policy_name": F.col("_name"),
                                "has_password": value("Passwords").isNotNull()}
    return f.select("kind", *[
        F.when(F.col("kind") == kind, F.struct(*[v.alias(c) for c, v in parts.items()])).alias(kind)
        for kind, parts in columns.items()])


def finding_report(findings: DataFrame, kind: str) -> DataFrame:
    """One of the six reports, sorted by its columns."""
    report = findings.filter(F.col("kind") == kind).select(f"{kind}.*")
    return report.orderBy(*report.columns)


def directory_risks(objects: DataFrame, findings: DataFrame) -> DataFrame:
    """User accounts that put the directory at risk, disabled ones included, with each of four
    risks: a lasting password, service principal names, groups that the account may write
    to, and policy files that hold its credentials.

    ``findings`` are the results of directory_findings. They name an account by its account
    name or common name, trimmed and without case; an account that both match counts a
    group or file once. ``risks`` says how many of the four apply.
    """
    def is_a(kind: str) -> Column:
        return F.exists("object_class", lambda c: F.lower(c) == kind)

    bit = lambda flag: F.coalesce(F.col("account_control").bitwiseAND(flag) != 0, F.lit(False))
    users = objects.filter(is_a("user") & ~is_a("computer")).select(
        "dn", "sam_account_name", bit(2).alias("disabled"), "last_logon", bit(65536).alias("never_expires"),
        (F.size("spns") > 0).alias("has_spn"),
        F.array_distinct(F.array_compact(F.transform(F.array("sam_account_name", "cn"), lambda n: F.lower(F.trim(n))))).alias("_names"))
    named = users.select("dn", F.explode("_names").alias("_name"))
    kinds = {"managed_groups": ("manager_cn", "group_dn", "writable_groups"), "policy_files": ("user_names", "file", "exposed_files")}
    for kind, (name, what, count) in kinds.items():
        found = findings.filter(F.col(kind).isNotNull()).select(
            F.lower(F.trim(f"{kind}.{name}")).alias("_name"), F.lower(f"{kind}.{what}").alias("_what")).distinct()
        users = users.join(named.join(found, "_name").groupBy("dn").agg(F.count_distinct("_what").alias(count)), "dn", "left")
        users = users.withColumn(count, F.coalesce(count, F.lit(0)))
    risks = sum((F.col(c).cast("int") for c in ("never_expires", "has_spn")), F.lit(0))
    risks = risks + (F.col("writable_groups") > 0).cast("int") + (F.col("exposed_files") > 0).cast("int")
    return users.drop("_names").withColumn("risks", risks).filter("risks > 0")
