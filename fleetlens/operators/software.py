"""Software and operating-system reports over the device star.

Devices, their primary users, installed programs, inventoried files and the
latest hardware/OS snapshot. Text compares without case; original spellings
are kept for output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import latest_snapshot, major_version, non_blank, version_parts

# Windows 10 build numbers and their release names; anything else is '????'.
WINDOWS10_RELEASES = {
    "10240": "1507", "10586": "1511", "14393": "1607", "15063": "1703",
    "16299": "1709", "17134": "1803", "17763": "1809", "18362": "1903",
}
UNKNOWN_RELEASE = "????"


def primary_users(users: DataFrame) -> DataFrame:
    """One user row per case-folded ``unique_user_name``: the smallest spelling
    wins when several differ only in case."""
    return (
        users.groupBy(F.lower("unique_user_name").alias("_user_key"))
        .agg(F.min_by(F.struct("unique_user_name", "full_name", "mail"),
                      F.col("unique_user_name")).alias("_u"))
        .select("_user_key", "_u.*")
    )


def with_primary_user(devices: DataFrame, users: DataFrame) -> DataFrame:
    """Devices with the columns of their top console user, null when none."""
    return (
        devices.withColumn("_user_key", F.lower("top_console_user"))
        .join(primary_users(users), "_user_key", "left")
        .drop("_user_key")
    )


def windows10_build_report(devices: DataFrame, inventory: DataFrame, users: DataFrame,
                           releases: dict[str, str] | None = None) -> DataFrame:
    """Windows 10 devices with build, release name and optional primary user."""
    releases = WINDOWS10_RELEASES if releases is None else releases
    rel_map = F.create_map(*[F.lit(x) for kv in releases.items() for x in kv])
    snap = latest_snapshot(inventory.select("resource_id", "collected_at", "os"))
    win10 = snap.filter(F.lower("os.caption").startswith("microsoft windows 10")).select(
        "resource_id", F.col("os.caption").alias("caption"),
        F.col("os.build_number").alias("build_number"))
    return (
        with_primary_user(devices.select("resource_id", "name", "top_console_user"), users)
        .join(win10, "resource_id")
        .select(
            "resource_id", "name", "caption", "build_number",
            F.coalesce(F.try_element_at(rel_map, F.col("build_number")),
                       F.lit(UNKNOWN_RELEASE)).alias("release"),
            "top_console_user", "full_name", "mail",
        )
    )


def assets_by_application(programs: DataFrame, devices: DataFrame, users: DataFrame,
                          pattern: str = "%chrome%") -> DataFrame:
    """Every program row whose name matches a LIKE pattern (case ignored), with
    its device and primary user; repeated program rows stay repeated."""
    hits = programs.filter(F.col("display_name").ilike(pattern)).select(
        "resource_id", "display_name", "publisher", "version", "install_date")
    dev = with_primary_user(devices.select("resource_id", "name", "top_console_user"), users)
    return hits.join(dev, "resource_id").select(
        "resource_id", "name", "display_name", "publisher", "version", "install_date",
        "top_console_user", "full_name", "mail")


def assets_by_user_email(users: DataFrame, devices: DataFrame) -> DataFrame:
    """For each mail address (trimmed, lower-cased), the devices whose top
    console user has it."""
    u = users.filter(F.col("mail").isNotNull()).select(
        F.lower(F.trim("mail")).alias("mail"),
        F.lower("unique_user_name").alias("_user_key"), "unique_user_name")
    d = devices.filter(F.col("top_console_user").isNotNull()).select(
        "resource_id", "name", F.lower("top_console_user").alias("_user_key"))
    return (
        u.join(d, "_user_key")
        .groupBy("mail", "resource_id")
        .agg(F.min_by("name", "unique_user_name").alias("name"),
             F.min("unique_user_name").alias("unique_user_name"))
        .select("mail", "resource_id", "name", "unique_user_name")
    )


BROWSER_COLUMNS = ["resource_id", "device_name", "browser", "version", "major_version",
                   "user_name", "file_path", "source"]


def _device_names(devices: DataFrame) -> DataFrame:
    return devices.select("resource_id", F.col("name").alias("device_name"),
                          F.col("top_console_user").alias("user_name"))


def installed_browsers(programs: DataFrame, devices: DataFrame) -> DataFrame:
    """Browsers among installed programs: Firefox by Mozilla, Safari by Apple,
    Opera by Opera, and exactly 'Google Chrome' (trailing spaces ignored)."""
    name = F.lower("display_name")
    pub = F.lower("publisher")
    keep = (
        (name.contains("firefox") & pub.contains("mozilla"))
        | (name.contains("safari") & pub.contains("apple"))
        | (name.contains("opera") & pub.contains("opera"))
        | (F.rtrim(name) == "google chrome")
    )
    browser = (
        F.when(name.contains("firefox"), "Firefox")
        .when(name.contains("chrome"), "Chrome")
        .when(name.contains("opera"), "Opera")
        .when(name.contains("safari"), "Safari")
    )
    hits = programs.filter(keep).select("resource_id", browser.alias("browser"), "version")
    return (
        hits.join(_device_names(devices), "resource_id")
        .select("resource_id", "device_name", "browser", "version",
                major_version(F.col("version")).alias("major_version"), "user_name",
                F.lit(None).cast("string").alias("file_path"), F.lit("programs").alias("source"))
        .distinct()
    )


def _file_browser() -> F.Column:
    name = F.lower("file_name")
    path = F.lower("file_path")
    ie = (name == "iexplore.exe") & path.contains("\\program files") & ~path.contains("recycle")
    chrome = (
        (name == "chrome.exe") & path.contains("\\appdata\\local\\")
        & ~path.contains("recycle") & ~path.contains("temporary internet files")
        & ~path.contains("chrome frame")
    )
    return F.when(ie, "Internet Explorer").when(chrome, "Chrome")


def browser_files(files: DataFrame, devices: DataFrame, inventory: DataFrame) -> DataFrame:
    """Internet Explorer and per-user Chrome executables from file inventory, on
    devices that are in the site and have reported inventory."""
    hits = (files.select("resource_id", "file_path", "file_version", _file_browser().alias("browser"))
            .filter(F.col("browser").isNotNull()))
    reported = inventory.select("resource_id")
    return (
        hits.join(_device_names(devices), "resource_id")
        .join(reported, "resource_id", "left_semi")
        .select("resource_id", "device_name", "browser",
                F.col("file_version").alias("version"),
                major_version(F.col("file_version")).alias("major_version"),
                "user_name", "file_path", F.lit("files").alias("source"))
        .distinct()
    )


def machine_chrome_devices(programs: DataFrame) -> DataFrame:
    """Devices with the machine-wide Chrome program."""
    return programs.filter(F.rtrim(F.lower("display_name")) == "google chrome").select("resource_id")


def user_only_chrome(file_hits: DataFrame, programs: DataFrame) -> DataFrame:
    """Per-user Chrome rows on devices NOT IN the machine-wide Chrome set.

    This is SQL ``NOT IN``: a null in the set empties the result, which a plain
    anti join would not do.
    """
    machine_wide = machine_chrome_devices(programs)
    unknown = machine_wide.filter(F.col("resource_id").isNull()).limit(1).select(F.lit(True).alias("_unknown"))
    return (
        file_hits.filter(F.col("browser") == "Chrome")
        .join(machine_wide.distinct(), "resource_id", "left_anti")
        .join(unknown, F.col("_unknown"), "left_anti")
        .distinct()
    )


def browser_inventory(programs: DataFrame, files: DataFrame, devices: DataFrame,
                      inventory: DataFrame) -> DataFrame:
    """Union all of installed browsers, Internet Explorer files and user-only
    Chrome copies; each branch is distinct on its own."""
    fh = browser_files(files, devices, inventory)
    return (
        installed_browsers(programs, devices).select(BROWSER_COLUMNS)
        .unionByName(fh.filter(F.col("browser") == "Internet Explorer").select(BROWSER_COLUMNS))
        .unionByName(user_only_chrome(fh, programs).select(BROWSER_COLUMNS))
    )


def software_install_counts(programs: DataFrame) -> DataFrame:
    """Devices and installs per program title and version.

    Titles group on the trimmed, case-folded name and show the smallest
    trimmed spelling. The distinct count is planned as a two-level aggregate,
    so a very common title is pre-aggregated on every partition first. Rows are
    dealt out by device before that, since a part of a file unpacks to far more
    of them than one task should sort.
    """
    p = programs.select("resource_id", F.trim("display_name").alias("_title"), "version").repartition("resource_id")
    return (
        p.groupBy(F.lower("_title").alias("_key"), "version")
        .agg(F.min("_title").alias("title"),
             F.count_distinct("resource_id").alias("devices"),
             F.count(F.lit(1)).alias("installs"))
        .select("title", "version", "devices", "installs")
    )


# Minimum file versions of the browser executables, by file name.
BROWSER_MINIMUMS = {"iexplore.exe": "11.0.19500", "chrome.exe": "120.0"}


def version_audit(files: DataFrame, minimums: dict[str, str] | None = None) -> DataFrame:
    """Check executable versions against minimums.

    Only as many parts as the shorter of version and minimum has are compared,
    as integers, so '5.1' passes against '5.1.9'. A part that is no integer is
    lower than any, so '11.beta' fails against '11.0' and '12.beta' passes.
    """
    minimums = BROWSER_MINIMUMS if minimums is None else minimums
    min_map = F.create_map(*[F.lit(x) for kv in minimums.items() for x in kv])
    rows = (files.filter(F.lower("file_name").isin(list(minimums)))
            .select("resource_id", "file_path", "file_name", "file_version").distinct())
    have = version_parts(F.col("file_version"))
    need = version_parts(F.col("minimum"))
    n = F.least(F.size(have), F.size(need))
    return (
        rows.withColumn("minimum", F.try_element_at(min_map, F.lower("file_name")))
        .select(
            "resource_id", "file_path", "file_name", "file_version",
            major_version(F.col("file_version")).alias("major"),
            F.slice(have, 1, 4).alias("parts"), "minimum",
            F.when(F.col("file_version").isNotNull(),
                   F.slice(have, 1, n) >= F.slice(need, 1, n)).alias("passes"),
        )
    )


PROGRAM_COLUMNS = ["resource_id", "publisher", "display_name", "version", "install_date",
                   "install_on", "product_code"]


def load_program_inventory(programs: DataFrame, devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate installed-program rows.

    Returns ``(valid, quarantine)``. Valid rows belong to a known device and
    have a non-blank name; they are distinct after trimming the name and carry
    ``install_on``, the install date parsed as yyyyMMdd (null when it does not
    parse). Quarantined rows keep their columns and a ``reason``.

    Rows are dealt out by device first, where their repeats meet: a part of a
    file unpacks to far more rows than one task should hold.
    """
    known = devices.select("resource_id", F.lit(True).alias("_known")).distinct()
    tagged = programs.repartition("resource_id").join(known, "resource_id", "left").withColumn(
        "reason",
        F.when(F.col("_known").isNull(), "unknown_device")
        .when(~non_blank(F.col("display_name")), "blank_display_name"),
    ).drop("_known")
    install_on = F.try_to_timestamp(F.col("install_date"), F.lit("yyyyMMdd")).cast("date")
    valid = (
        tagged.filter(F.col("reason").isNull())
        .select("resource_id", "publisher", F.trim("display_name").alias("display_name"),
                "version", "install_date", "product_code")
        .distinct()
        .withColumn("install_on", install_on)
        .select(PROGRAM_COLUMNS)
    )
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantine
