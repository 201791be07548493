"""The whole fleet at a glance: what site, directory and inventory say of each computer,
and how healthy each site is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCOUNT_DISABLED = 2


def reconcile_fleet(devices: DataFrame, directory: DataFrame, inventory: DataFrame,
                    as_of: dt.date = dt.date(2024, 3, 31), inactive_days: int = 90) -> DataFrame:
    """Match the site's devices, the directory's computers and the inventory by name.

    Names compare trimmed and in upper case; one row per name that either side
    knows. ``finding`` is the first that applies: not_in_directory, disabled (no
    enabled entry), inactive (no logon within ``inactive_days`` of ``as_of``), unmanaged
    (not known to the site), no_inventory, else ok. Every source is reduced to one row
    per name before the join, so a name that occurs often doesn't multiply.
    """
    name = F.upper(F.trim("name")).alias("name")
    seen = inventory.groupBy("resource_id").agg(F.max("collected_at").alias("collected_at"))
    site = devices.select("resource_id", name).join(seen, "resource_id", "left").groupBy("name").agg(
        F.count("*").alias("devices"), F.max("collected_at").alias("last_inventory"))
    is_computer = F.exists("object_class", lambda c: F.lower(c) == "computer")
    enabled = F.coalesce(F.col("account_control").bitwiseAND(ACCOUNT_DISABLED) == 0, F.lit(False))
    entries = directory.filter(is_computer).select(name, enabled.alias("enabled"), "last_logon").groupBy("name").agg(
        F.count("*").alias("directory_entries"), F.bool_or("enabled").alias("enabled"), F.max("last_logon").alias("last_logon"))
    since = F.lit(as_of - dt.timedelta(days=inactive_days)).cast("timestamp_ntz")
    return site.join(entries, "name", "full").select(
        "name", F.coalesce("devices", F.lit(0)).alias("devices"),
        F.coalesce("directory_entries", F.lit(0)).alias("directory_entries"),
        F.coalesce("enabled", F.lit(False)).alias("enabled"), "last_logon", "last_inventory",
    ).withColumn("finding", F.when(F.col("directory_entries") == 0, "not_in_directory").when(~F.col("enabled"), "disabled")
                 .when(F.col("last_logon").isNull() | (F.col("last_logon") < since), "inactive")
                 .when(F.col("devices") == 0, "unmanaged").when(F.col("last_inventory").isNull(), "no_inventory")
                 .otherwise("ok"))


HEALTH_PROBLEMS = ("unencrypted", "restart_pending", "bios_behind", "drivers_behind")


def device_health(devices: DataFrame, inventory: DataFrame, encryption: DataFrame, restarts: DataFrame, bios: DataFrame,
                  outdated_drivers: DataFrame, compliance: DataFrame) -> DataFrame:
    """What is wrong with each device: its site, whether it is inventoried, one flag for each of
    HEALTH_PROBLEMS and its number of failing settings.

    The last five tables are the results of the checks of the same name: encrypted, pending
    and compliant by device, a row for each outdated driver, and failing settings by device.
    """
    def having(rows: DataFrame, flag: str) -> DataFrame:
        return rows.select("resource_id").distinct().withColumn(flag, F.lit(True))

    checks = (having(inventory, "inventoried"), having(encryption.filter("NOT encrypted"), "unencrypted"),
              having(restarts.filter("pending"), "restart_pending"), having(bios.filter("NOT compliant"), "bios_behind"),
              having(outdated_drivers, "drivers_behind"))
    out = devices.select("resource_id", "ad_site")
    for check in checks:
        out = out.join(check, "resource_id", "left")
    failing = compliance.groupBy("resource_id").agg(F.sum("failing").alias("failing_settings"))
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("inventoried", *HEALTH_PROBLEMS)]
    return out.join(failing, "resource_id", "left").select(
        "resource_id", "ad_site", *flags, F.coalesce("failing_settings", F.lit(0)).cast("long").alias("failing_settings"))


def site_health(health: DataFrame) -> DataFrame:
    """Devices of each site with each problem, and those that are inventoried without any."""
    healthy = F.col("inventoried")
    for problem in HEALTH_PROBLEMS:
        healthy = healthy & ~F.col(problem)
    return health.groupBy("ad_site").agg(
        F.count("*").alias("devices"), *[F.count_if(F.col(c)).alias(c) for c in ("inventoried", *HEALTH_PROBLEMS)],
        F.count_if(healthy).alias("healthy"), F.sum("failing_settings").alias("failing_settings"))
