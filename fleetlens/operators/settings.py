"""Deployment variables and settings.

Each device's latest snapshot carries its deployment variables as a list of
``{name, value}`` entries. Names compare without case and the first entry of
a repeated name wins. All work here is array and map expressions inside the
device's own row, so nothing is shuffled beyond picking the latest snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import first_value_by_name, is_blank, latest_snapshot, non_blank

MAX_REPLACEMENTS = 100
# Setting templates used for the fleet report of expanded values.
DEFAULT_TEMPLATES = {
    "t1": "%OSDComputerName%.%JoinDomain%",
    "t2": "\\\\share\\%_SMSTSPackageID%\\%unknown%\\%",
    "t3": "%%OSDComputerName%%",
}
# Name patterns (regular expressions, unanchored, case ignored) of variables
# that a safe dump leaves out.
DENY_PATTERNS = ("_OSDOAF", "_SMSTSReserved", "_SMSTSTaskSequence")
PXE_SHARE = "SMSPXEIMAGES$"
MAX_LIST_ITEMS = 999


def variable_map(entries: Column) -> Column:
    """Map from case-folded name to value; the first entry of a name wins."""
    empty = F.create_map().cast("map<string,string>")

    def add(acc, e):
        key = F.lower(e["name"])
        return F.when(key.isNull() | F.map_contains_key(acc, key), acc).otherwise(
            F.map_concat(acc, F.create_map(key, e["value"])))

    return F.aggregate(F.coalesce(entries, F.array()), empty, add)


def substitute(template: Column, variables: Column, max_replacements: int = MAX_REPLACEMENTS) -> Column:
    """Expand ``%name%`` references.

    Each pass splits the text at '%'; the names are the pieces between two
    '%'. The first name with a non-empty value is replaced and the next pass
    starts again from the beginning, so a value can bring in new references.
    It stops when no name has a value or after ``max_replacements``; the result
    is trimmed. Once a pass finds nothing, the remaining passes only test a
    flag.
    """
    def step(acc, _):
        text = acc["t"]
        segs = F.split(text, "%", -1)
        n = F.size(segs)
        usable = F.transform(segs, lambda s, i: (i >= 1) & (i <= n - 2)
                             & F.coalesce(F.length(F.try_element_at(variables, F.lower(s))) > 0, F.lit(False)))
        p = F.array_position(usable, F.lit(True)).cast("int")
        value = F.try_element_at(variables, F.lower(F.get(segs, p - 1)))
        replaced = F.concat(F.array_join(F.slice(segs, 1, p - 1), "%"), value,
                            F.array_join(F.slice(segs, p + 1, n), "%"))
        found = F.struct(F.when(p > 0, replaced).otherwise(text).alias("t"), (p == 0).alias("done"))
        return F.when(acc["done"], acc).otherwise(found)

    start = F.struct(template.alias("t"), template.isNull().alias("done"))
    out = F.aggregate(F.sequence(F.lit(1), F.lit(max_replacements)), start, step)
    return F.trim(out["t"])


def latest_variables(inventory: DataFrame) -> DataFrame:
    """Each device's deployment variables from its latest snapshot."""
    return latest_snapshot(inventory.select("resource_id", "collected_at", "ts_variables"))


_snapshot_vars = latest_variables


def substitute_variables(inventory: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """One row per device and template with the expanded value."""
    templates = DEFAULT_TEMPLATES if templates is None else templates
    t = F.array(*[F.struct(F.lit(k).alias("template_id"), F.lit(v).alias("template"))
                  for k, v in templates.items()])
    s = _snapshot_vars(inventory).select("resource_id", variable_map(F.col("ts_variables")).alias("_vars"),
                                         F.inline(t))
    return s.select("resource_id", "template_id", substitute(F.col("template"), F.col("_vars")).alias("value"))


def _blank_to_null(c: Column) -> Column:
    return F.when(non_blank(c), c)


def derive_deployment_settings(inventory: DataFrame, devices: DataFrame) -> DataFrame:
    """Final computer name, package ID and domain or workgroup join per device.

    The requested name is passed over when blank or when it holds ':'; then the
    site's device name is used. A workgroup join wins over a domain join.
    """
    v = F.col("ts_variables")
    s = _snapshot_vars(inventory).select(
        "resource_id",
        first_value_by_name(v, "OSDComputerName").alias("_req"),
        first_value_by_name(v, "_SMSTSPackageID").alias("_pkg"),
        first_value_by_name(v, "JoinWorkgroup").alias("_wg"),
        first_value_by_name(v, "JoinDomain").alias("_dom"))
    d = devices.select("resource_id", "name")
    req = F.col("_req")
    return s.join(d, "resource_id").select(
        "resource_id",
        F.when(non_blank(req) & (F.instr(req, ":") == 0), req).otherwise(F.col("name")).alias("computer_name"),
        F.upper(_blank_to_null(F.col("_pkg"))).alias("package_id"),
        F.when(non_blank(F.col("_wg")), "workgroup").when(non_blank(F.col("_dom")), "domain").alias("join_type"),
        F.when(non_blank(F.col("_wg")), F.col("_wg")).when(non_blank(F.col("_dom")), F.col("_dom"))
        .alias("join_target"))


def renumber_variables(inventory: DataFrame, base: str = "Applications", digits: int = 3) -> DataFrame:
    """Close gaps in a numbered list: ``base`` plus exactly ``digits`` digits,
    ordered by number (then list position) and renumbered 1, 2, 3."""
    pat = "(?i)^" + base + r"\d{" + str(digits) + "}$"
    s = _snapshot_vars(inventory).select("resource_id", F.posexplode("ts_variables").alias("_pos", "v"))
    items = s.filter(F.col("v.name").rlike(pat)).select(
        "resource_id", "_pos", F.col("v.name").alias("old_name"), F.col("v.value").alias("value"),
        F.substring("v.name", len(base) + 1, digits).cast("int").alias("_num"))
    w = Window.partitionBy("resource_id").orderBy("_num", "_pos")
    fmt = "%0" + str(digits) + "d"
    return items.select("resource_id", "old_name",
                        F.concat(F.lit(base), F.format_string(fmt, F.row_number().over(w))).alias("new_name"),
                        "value")


def collect_numbered_lists(inventory: DataFrame, base: str = "Applications") -> DataFrame:
    """Ordered list from ``base001``.. (or ``base1``..), up to 999 items, stopping
    at the first missing or blank item; repeats kept once.

    Only as many positions as the device has variables (plus one) can hold an
    item before the first gap, so the walk covers that many positions and
    stops testing once it has met the gap.
    """
    b = base.lower()
    s = (_snapshot_vars(inventory)
         .select("resource_id", variable_map(F.col("ts_variables")).alias("_vars")))
    vars_ = F.col("_vars")
    upto = F.least(F.lit(MAX_LIST_ITEMS), F.size(F.map_keys(vars_)) + 1)

    def step(acc, k):
        v = F.coalesce(F.try_element_at(vars_, F.concat(F.lit(b), F.lpad(k.cast("string"), 3, "0"))),
                       F.try_element_at(vars_, F.concat(F.lit(b), k.cast("string"))))
        items = acc["items"]
        grown = F.when(F.array_contains(items, v), items).otherwise(F.array_append(items, v))
        nxt = F.when(is_blank(v) | (v == ""), F.struct(items.alias("items"), F.lit(True).alias("stop"))) \
            .otherwise(F.struct(grown.alias("items"), F.lit(False).alias("stop")))
        return F.when(acc["stop"], acc).otherwise(nxt)

    start = F.struct(F.array().cast("array<string>").alias("items"), F.lit(False).alias("stop"))
    items = F.aggregate(F.sequence(F.lit(1), upto), start, step)["items"]
    return s.select("resource_id", items.alias("items")).filter(F.size("items") > 0)


def redact_sensitive(inventory: DataFrame, patterns: tuple[str, ...] = DENY_PATTERNS) -> DataFrame:
    """Safe dump: every variable whose name matches none of the deny patterns,
    with its 1-based position in the original list."""
    s = _snapshot_vars(inventory).select("resource_id", F.posexplode("ts_variables").alias("_pos", "v"))
    deny = "(?i)(" + "|".join(patterns) + ")"
    return s.filter(~F.coalesce(F.col("v.name").rlike(deny), F.lit(False))).select(
        "resource_id", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("v.name").alias("name"), F.col("v.value").alias("value"))


def host_of(location: Column) -> Column:
    """Host of a UNC path (after '\\\\' up to '\\') or an HTTP(S) URL (after the
    scheme up to '/'), as stored."""
    unc = F.regexp_extract(location, r"^\\\\([^\\]+)", 1)
    url = F.regexp_extract(location, r"(?i)^https?://([^/]+)", 1)
    return F.when(unc != "", unc).when(url != "", url)


def content_hosts(inventory: DataFrame) -> DataFrame:
    """Host of the first content location that is not a PXE image share."""
    s = _snapshot_vars(inventory).select(
        "resource_id", first_value_by_name(F.col("ts_variables"), "ContentLocations").alias("_loc"))
    entries = F.transform(F.split("_loc", ","), lambda e: F.trim(e))
    first = F.get(F.filter(entries, lambda e: (e != "") & ~e.contains(PXE_SHARE)), 0)
    return s.select("resource_id", host_of(first).alias("host"))


# Platform checks: each platform holds when all of its conditions hold on the
# device's latest snapshot. Conditions are Spark SQL over the snapshot columns.
DEFAULT_PLATFORM_CHECKS = {
    "Windows 10 x64": ["lower(os.caption) LIKE 'microsoft windows 10%'",
                       "upper(hardware.architecture) IN ('AMD64', 'X64')"],
    "Windows 11 x64": ["try_cast(os.build_number AS INT) >= 22000",
                       "upper(hardware.architecture) IN ('AMD64', 'X64')"],
    "Windows Server": ["os.product_type IN ('2', '3')"],
    "Windows PE": ["os.is_winpe"],
}
WINPE_PLATFORM = "Windows PE"


def supported_platforms(inventory: DataFrame, checks: dict[str, list[str]] | None = None,
                        platforms: list[str] | None = None) -> DataFrame:
    """Whether each device supports each platform: every check of the platform
    holds. A platform without checks is false; a device running WinPE supports
    only 'Windows PE'. All checks are evaluated in the device's own row, so the
    division needs no shuffle."""
    checks = DEFAULT_PLATFORM_CHECKS if checks is None else checks
    platforms = list(checks) if platforms is None else platforms
    snap = latest_snapshot(inventory.select("resource_id", "collected_at", "os", "hardware"))
    winpe = F.coalesce(F.col("os.is_winpe"), F.lit(False))
    entries = []
    for name in platforms:
        conds = checks.get(name) or []
        ok = F.lit(bool(conds))
        for c in conds:
            ok = ok & F.coalesce(F.expr(c).cast("boolean"), F.lit(False))
        ok = F.when(winpe, F.lit(name == WINPE_PLATFORM)).otherwise(ok)
        entries.append(F.struct(F.lit(name).alias("platform"), ok.alias("supported")))
    return snap.select("resource_id", F.inline(F.array(*entries)))


EXPRESSION = r"#([^#]*)#"


def compile_setting(template: str) -> Column:
    """A setting value with embedded ``#expression#`` parts as one column: the
    text around them stays, each part is a Spark SQL expression over the
    device's columns."""
    import re

    pieces, last = [], 0
    for m in re.finditer(EXPRESSION, template):
        if m.start() > last:
            pieces.append(F.lit(template[last:m.start()]))
        pieces.append(F.expr(m.group(1)).cast("string"))
        last = m.end()
    if last < len(template):
        pieces.append(F.lit(template[last:]))
    return F.concat(*pieces) if pieces else F.lit("")


# Settings computed per device from its gathered facts.
DEFAULT_COMPUTED_SETTINGS = {
    "ComputerDescription": "#make# #model#",
    "MemoryGB": "#floor(memory_mib / 1024)#",
    "AssetName": "#upper(coalesce(serial, 'UNKNOWN'))#-#coalesce(architecture, 'X86')#",
    "IsLaptop": "#cast(on_battery OR is_laptop AS STRING)#",
}


def computed_settings(facts: DataFrame, settings: dict[str, str] | None = None) -> DataFrame:
    """Evaluate caller-supplied expressions embedded in setting values: one row
    per device and setting. Expressions are compiled once on the driver and
    evaluated by Spark in one projection."""
    settings = DEFAULT_COMPUTED_SETTINGS if settings is None else settings
    entries = [F.struct(F.lit(k).alias("name"), compile_setting(v).alias("value")) for k, v in settings.items()]
    return facts.select("resource_id", F.inline(F.array(*entries)))
