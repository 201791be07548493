"""Device facts from the hardware and OS inventory snapshot.

Each operator takes the inventory (``device_inventory`` rows) and works on
each device's latest snapshot. Every fact is a column expression over that
one row, so ``device_properties`` computes all of them in a single projection
with no join and no shuffle beyond picking the latest snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import dmtf_wallclock, filled_value, latest_per_key, latest_snapshot, non_blank

# Chassis type codes (SMBIOS) of each form factor; docking stations are ignored.
LAPTOP_CHASSIS = (8, 9, 10, 11, 14, 18, 30, 31, 32)
DESKTOP_CHASSIS = (3, 4, 5, 6, 7, 13, 15, 16, 35, 36)
SERVER_CHASSIS = (23, 28)
DOCK_CHASSIS = (12, 21)

# Volume encryption method codes and their names.
ENCRYPTION_METHODS = {
    0: "UNSPECIFIED", 1: "AES_128_WITH_DIFFUSER", 2: "AES_256_WITH_DIFFUSER", 3: "AES_128",
    4: "AES_256", 5: "HARDWARE_ENCRYPTION", 6: "AES_256", 7: "XTS_AES_256",
}
# Processor architecture codes that decide which OS architectures can run.
CAPABLE_ARCHITECTURES = {0: "X86", 6: "IA64", 9: "X64"}


def _chassis_codes() -> Column:
    firsts = F.transform(F.coalesce(F.col("enclosures"), F.array()),
                         lambda e: F.get(e["chassis_types"], 0))
    return F.filter(firsts, lambda c: c.isNotNull() & ~c.isin(*DOCK_CHASSIS))


def _any_in(codes: Column, values) -> Column:
    return F.coalesce(F.exists(codes, lambda c: c.isin(*values)), F.lit(False))


def chassis_columns() -> list[Column]:
    codes = _chassis_codes()
    return [
        _any_in(codes, LAPTOP_CHASSIS).alias("is_laptop"),
        _any_in(codes, DESKTOP_CHASSIS).alias("is_desktop"),
        _any_in(codes, SERVER_CHASSIS).alias("is_server"),
    ]


def hypervisor() -> Column:
    make = F.lower(F.trim("hardware.make"))
    model = F.lower(F.trim("hardware.model"))
    return (
        F.when(model == "virtual machine", "Hyper-V")
        .when(make.contains("vmware") | model.contains("vmware"), "VMware")
        .when(model == "virtualbox", "VirtualBox")
        .when(make == "xen", "Xen")
        .when(make.contains("parallels"), "Parallels")
    )


def virtual_columns() -> list[Column]:
    h = hypervisor()
    return [h.isNotNull().alias("is_vm"), h.alias("hypervisor")]


def _lookup(mapping: dict, key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, key)


FACT_NAMES = ("make", "model", "serial", "uuid", "memory_mib", "architecture",
              "capable_architecture", "on_battery")


def fact_columns() -> list[Column]:
    make = F.trim("hardware.make")
    arch = F.upper("hardware.architecture")
    batteries = F.col("battery_statuses")
    return [
        make.alias("make"),
        F.when((F.upper(make) == "LENOVO") & non_blank(F.col("hardware.product_version")),
               F.trim("hardware.product_version"))
        .otherwise(F.trim("hardware.model")).alias("model"),
        F.trim("hardware.serial").alias("serial"),
        F.trim("hardware.uuid").alias("uuid"),
        F.floor(F.col("hardware.memory_bytes") / F.lit(1048576)).cast("bigint").alias("memory_mib"),
        F.when(arch == "AMD64", "X64").otherwise(arch).alias("architecture"),
        _lookup(CAPABLE_ARCHITECTURES, F.col("hardware.cpu_architecture")).alias("capable_architecture"),
        F.coalesce(
            (F.size(batteries) > 0) & ~F.exists(batteries, lambda b: b.eqNullSafe(2)),
            F.lit(False),
        ).alias("on_battery"),
    ]


def network_columns() -> list[Column]:
    adapters = F.filter(F.coalesce(F.col("adapters"), F.array()),
                        lambda a: a["ip_enabled"].eqNullSafe(True))
    ips = F.flatten(F.transform(adapters, lambda a: F.coalesce(a["ips"], F.array().cast("array<string>"))))
    gws = F.flatten(F.transform(adapters, lambda a: F.coalesce(a["gateways"], F.array().cast("array<string>"))))
    macs = F.transform(adapters, lambda a: a["mac"])
    return [
        F.array_distinct(F.filter(ips, lambda ip: non_blank(ip) & (ip != "0.0.0.0")
                                  & ~ip.startswith("169.254"))).alias("ips"),
        F.array_distinct(F.filter(macs, non_blank)).alias("macs"),
        F.array_distinct(F.filter(gws, non_blank)).alias("gateways"),
    ]


def encryption_columns(method_name: str = "method", type_name: str = "type") -> list[Column]:
    protected = F.filter(F.coalesce(F.col("volumes"), F.array()),
                         lambda v: v["protection_status"].isNotNull() & (v["protection_status"] != 0))
    last = F.get(protected, F.size(protected) - 1)
    kind = (
        F.when(last["status_return"].isNull() | (last["status_return"] != 0), "Unknown")
        .when(last["flags"] == 1, "Used Space Only Encrypted")
        .otherwise("Full Disk Encryption")
    )
    has = F.size(protected) > 0
    return [
        has.alias("encrypted"),
        F.when(has, F.coalesce(_lookup(ENCRYPTION_METHODS, last["method"]), F.lit("N/A")))
        .otherwise("N/A").alias(method_name),
        F.when(has, kind).otherwise("N/A").alias(type_name),
    ]


REBOOT_SIGNALS = ("servicing", "update_agent", "file_renames", "client")


def reboot_columns(with_signals: bool = True) -> list[Column]:
    sig = [F.coalesce(F.col(f"reboot.{s}"), F.lit(False)) for s in REBOOT_SIGNALS]
    pending = sig[0] | sig[1] | sig[2] | sig[3]
    cols = [pending.alias("pending")]
    if with_signals:
        cols += [c.alias(s) for c, s in zip(sig, REBOOT_SIGNALS)]
    return cols


def classify_chassis(inventory: DataFrame) -> DataFrame:
    """Laptop, desktop and server flags from each enclosure's first chassis code."""
    return latest_snapshot(inventory).select("resource_id", *chassis_columns())


def classify_virtual(inventory: DataFrame) -> DataFrame:
    """Virtual machine flag and hypervisor; the first matching rule wins."""
    return latest_snapshot(inventory).select("resource_id", *virtual_columns())


def device_facts(inventory: DataFrame) -> DataFrame:
    """Normalised identifiers, model, memory, architecture and battery state."""
    return latest_snapshot(inventory).select("resource_id", *fact_columns())


def device_network(inventory: DataFrame) -> DataFrame:
    """Distinct IPs, MACs and gateways of IP-enabled adapters in first-seen order."""
    return latest_snapshot(inventory).select("resource_id", *network_columns())


def device_encryption(inventory: DataFrame) -> DataFrame:
    """Encryption state, and method and type from the last protected volume."""
    return latest_snapshot(inventory).select("resource_id", *encryption_columns())


def reboot_pending(inventory: DataFrame) -> DataFrame:
    """Whether a restart is pending, from four signals; a missing signal is false."""
    return latest_snapshot(inventory).select("resource_id", *reboot_columns())


def device_properties(inventory: DataFrame) -> DataFrame:
    """All gathered facts of each device in one row: chassis, virtualisation,
    hardware, network, encryption and reboot state."""
    keep = [c for name, c in zip(FACT_NAMES, fact_columns()) if name not in ("serial", "uuid")]
    return latest_snapshot(inventory).select(
        "resource_id", *chassis_columns(), *virtual_columns(), *keep, *network_columns(),
        *encryption_columns("encryption_method", "encryption_type"),
        *reboot_columns(with_signals=False),
    )


# BIOS targets by make and model: (make, model, major, minor).
BIOS_TARGETS = (
    ("Veltrix", "Vx 7490", 1, 18),
    ("Veltrix", "Vx 5400", 2, 3),
    ("Orinda Computing", "EliteForm 840 G5", 1, 25),
    ("LENOVO", "20L6S0AB00", 2, 0),
)


def bios_compliance(inventory: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare BIOS major and minor version with the target for the make and
    model; compliant when at or above it, null when a part is missing.

    ``targets`` has columns make, model, major, minor. It is a short rule list,
    so Spark broadcasts it from its own size estimate.
    """
    t = targets.select(F.lower(F.trim("make")).alias("_mk"), F.lower(F.trim("model")).alias("_md"),
                       F.col("major").cast("int").alias("target_major"),
                       F.col("minor").cast("int").alias("target_minor"))
    s = latest_snapshot(inventory.select("resource_id", "collected_at", "hardware")).select(
        "resource_id", F.trim("hardware.make").alias("make"), F.trim("hardware.model").alias("model"),
        F.col("hardware.bios_major").alias("bios_major"), F.col("hardware.bios_minor").alias("bios_minor"))
    maj, mnr = F.col("bios_major"), F.col("bios_minor")
    tmaj, tmnr = F.col("target_major"), F.col("target_minor")
    return (
        s.join(t, (F.lower("make") == F.col("_mk")) & (F.lower("model") == F.col("_md")))
        .select("resource_id", "make", "model", "bios_major", "bios_minor", "target_major",
                "target_minor",
                F.when(maj.isNull() | mnr.isNull(), F.lit(None).cast("boolean"))
                .otherwise((maj > tmaj) | ((maj == tmaj) & (mnr >= tmnr))).alias("compliant"))
    )


def days_since_boot(inventory: DataFrame) -> DataFrame:
    """Whole 24-hour periods from last boot to the device's own clock, both read
    as wall-clock DMTF text; the shared offset is ignored."""
    s = latest_snapshot(inventory.select("resource_id", "collected_at", "os")).select(
        "resource_id", dmtf_wallclock(F.col("os.last_boot")).alias("last_boot"),
        dmtf_wallclock(F.col("os.local_time")).alias("local_time"))
    secs = F.timestamp_diff("SECOND", F.col("last_boot"), F.col("local_time"))
    return s.withColumn("days", F.floor(secs / F.lit(86400)).cast("int"))


CURRENT_STATE_COLUMNS = ["resource_id", "collected_at", "caption", "build_number", "make", "model",
                         "adapters", "volumes", "pnp_devices", "installed_drivers"]


def snapshot_summary(inventory: DataFrame) -> DataFrame:
    """The current-state row of each snapshot: identity, OS, model and list sizes."""
    def n(c: str) -> Column:
        return F.when(F.col(c).isNull(), 0).otherwise(F.size(c)).cast("int").alias(c)
    return inventory.select(
        "resource_id", "collected_at", F.col("os.caption").alias("caption"),
        F.col("os.build_number").alias("build_number"), F.col("hardware.make").alias("make"),
        F.col("hardware.model").alias("model"),
        n("adapters"), n("volumes"), n("pnp_devices"), n("installed_drivers"))


def merge_current_state(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert snapshots into a current-state table keyed by ``resource_id``.

    A snapshot replaces the stored row only when its ``collected_at`` is later;
    on a tie the stored row stays, so merging the same input twice changes
    nothing.
    """
    new = snapshot_summary(incoming).withColumn("_stored", F.lit(0))
    if current is not None:
        new = current.select(CURRENT_STATE_COLUMNS).withColumn("_stored", F.lit(1)).unionByName(new)
    return latest_per_key(new, ["resource_id"],
                          [F.col("collected_at").desc(), F.col("_stored").desc()]).drop("_stored")


# Operating-system SKU codes (Win32_OperatingSystem.OperatingSystemSKU) and
# their edition names.
OS_SKUS = {
    1: "ULTIMATE", 2: "HOMEBASIC", 3: "HOMEBASICPREMIUM", 4: "ENTERPRISE", 5: "HOMEBASICN",
    6: "BUSINESS", 7: "SERVERSTANDARD", 8: "SERVERDATACENTER", 9: "SERVERSMALLBUSINESS",
    10: "SERVERENTERPRISE", 11: "STARTER", 12: "SERVERDATACENTERCORE", 13: "SERVERSTANDARDCORE",
    14: "SERVERENTERPRISECORE", 15: "SERVERENTERPRISEITANIUM", 16: "BUSINESSN", 17: "SERVERWEB",
    18: "SERVERCLUSTER", 19: "SERVERHOME", 20: "SERVERSTORAGEEXPRESS", 21: "SERVERSTORAGESTANDARD",
    22: "SERVERSTORAGEWORKGROUP", 23: "SERVERSTORAGEENTERPRISE", 24: "SERVERFORSMALLBUSINESS",
    25: "SERVERSMALLBUSINESSPREMIUM", 26: "HOMEPREMIUMN", 27: "ENTERPRISEN", 28: "ULTIMATEN",
    29: "SERVERWEBCORE", 30: "MEDIUMBUSINESSSERVERMANAGEMENT", 31: "MEDIUMBUSINESSSERVERSECURITY",
    32: "MEDIUMBUSINESSSERVERMESSAGING", 33: "SERVERFOUNDATION", 34: "SERVERHOMEPREMIUM",
    35: "SERVERFORSMALLBUSINESSV", 36: "STANDARDSERVERV", 37: "DATACENTERSERVERV",
    38: "ENTERPRISESERVERV", 39: "DATACENTERSERVERCOREV", 40: "STANDARDSERVERCOREV",
    41: "ENTERPRISESERVERCOREV", 42: "HYPERV", 43: "SERVERSTORAGEEXPRESSCORE",
    44: "SERVERSTORAGESTANDARDCORE", 45: "SERVERSTORAGEWORKGROUPCORE", 46: "SERVERSTORAGEENTERPRISECORE",
    47: "STARTERN", 48: "PROFESSIONAL", 49: "PROFESSIONALN", 50: "SERVERSBSOLUTION",
    51: "SERVERFORSBSOLUTIONS", 52: "STANDARDSERVERSOLUTIONS", 53: "STANDARDSERVERSOLUTIONSCORE",
    54: "SBSOLUTIONSERVEREM", 55: "SERVERFORSBSOLUTIONSEM", 56: "SERVERSOLUTIONEMBEDDED",
    57: "SERVERSOLUTIONEMBEDDEDCORE", 59: "ESSENTIALBUSINESSSERVERMGMT", 60: "ESSENTIALBUSINESSSERVERADDL",
    61: "ESSENTIALBUSINESSSERVERMGMTSVC", 62: "ESSENTIALBUSINESSSERVERADDLSVC",
    63: "SMALLBUSINESSSERVERPREMIUMCORE", 64: "CLUSTERSERVERV", 65: "EMBEDDED", 66: "STARTERE",
    67: "HOMEBASICE", 68: "HOMEPREMIUME", 69: "PROFESSIONALE", 70: "ENTERPRISEE", 71: "ULTIMATEE",
    74: "PRERELEASE", 78: "ENTERPRISEEVAL", 121: "EDUCATION", 122: "EDUCATIONN", 125: "ENTERPRISES",
    126: "ENTERPRISESN", 129: "ENTERPRISESEVAL",
}
# Product-suite bits tested in this order for systems before version 6, and
# the edition each implies.
SUITE_EDITIONS = (
    (1, "SERVERSMALLBUSINESS"), (2, "SERVERENTERPRISE"), (4, "SERVERBACKOFFICE"),
    (8, "SERVERCOMMUNICATIONSERVER"), (32, "SERVERSMALLBUSINESS"), (64, "EMBEDDED"),
    (128, "SERVERDATACENTER"), (512, "HOME"), (1024, "SERVERWEB"), (8192, "SERVERSTORAGESTANDARD"),
    (16384, "SERVERCLUSTER"),
)
# Build numbers of the systems recognised by build alone.
OS_BUILDS = {"1381": "NT", "2195": "2000", "2600": "XP", "3790": "2003"}
# Editions with the high-end features (BitLocker, several language packs);
# every server edition also counts.
HIGH_END_EDITIONS = ("ULTIMATE", "ULTIMATEE", "ULTIMATEN", "ENTERPRISE", "ENTERPRISEN", "ENTERPRISES",
                     "ENTERPRISESN", "PROFESSIONAL", "PROFESSIONALN", "EDUCATION", "EDUCATIONN",
                     "HYPERV", "PRERELEASE")
SERVER_PRODUCT_TYPES = ("servernt", "lanmannt", "2", "3")


def os_columns() -> list[Column]:
    winpe = F.coalesce(F.col("os.is_winpe"), F.lit(False))
    server = ~winpe & F.coalesce(F.lower(F.trim("os.product_type")).isin(*SERVER_PRODUCT_TYPES), F.lit(False))
    parts = F.split("os.version", r"\.")
    major = F.get(parts, 0).try_cast("int")
    minor = F.get(parts, 1).try_cast("int")
    build = F.trim("os.build_number").try_cast("int")
    by_build = _lookup(OS_BUILDS, F.trim("os.build_number"))
    family = (
        F.when(winpe, "WinPE")
        .when(by_build.isNotNull(), by_build)
        .when((major == 6) & (minor == 1), F.when(server, "2008R2").otherwise("Win7Client"))
        .when((major == 6) & (minor == 0), F.when(server, "2008").otherwise("Vista"))
        .when((major == 6) & (minor == 2), F.when(server, "2012").otherwise("Win8Client"))
        .when((major == 6) & (minor == 3), F.when(server, "2012R2").otherwise("Win8.1Client"))
        .when((major == 10) & server, F.when(build >= 26100, "2025").when(build >= 20348, "2022")
              .when(build >= 17763, "2019").otherwise("2016"))
        .when(major == 10, F.when(build >= 22000, "Win11Client").otherwise("Win10Client"))
        .otherwise("Other")
    )
    suite = F.col("os.product_suite")
    by_suite = F.when(server, "SERVERSTANDARD").otherwise("PROFESSIONAL")
    for bit, name in reversed(SUITE_EDITIONS):
        by_suite = F.when(suite.bitwiseAND(bit) != 0, name).otherwise(by_suite)
    by_sku = _lookup(OS_SKUS, F.col("os.sku"))
    edition = F.when(major < 6, F.when(suite.isNotNull(), by_suite).otherwise(by_sku)).otherwise(by_sku)
    high_end = F.coalesce(edition.isin(*HIGH_END_EDITIONS) | edition.contains("SERVER"), F.lit(False))
    return [family.alias("os_version"), server.alias("is_server_os"), edition.alias("os_sku"),
            high_end.alias("is_high_end_sku")]


def classify_os(inventory: DataFrame) -> DataFrame:
    """OS family, server flag, edition and high-end flag per device.

    The family comes from the build number for the oldest systems, else from
    version, the server flag and, from version 10, the build; else 'Other'. WinPE overrides.
    The edition comes from the SKU code, or before version 6 from the first
    product-suite bit that is set. The high-end flag marks the editions with
    BitLocker and several language packs, and every server edition.
    """
    return latest_snapshot(inventory.select("resource_id", "collected_at", "os")).select(
        "resource_id", *os_columns())


# What the units of a whole number divide it by.
UNIT_DIVISORS = {"kilobytes": 1024, "megabytes": 1024 ** 2, "gigabytes": 1024 ** 3, "seconds": 1000}
# An interval as days, hours, minutes and seconds in fixed places.
INTERVAL_PATTERN = r"^(\d{8})([01]\d|2[0-3])([0-5]\d)([0-5]\d)\.\d{6}:000$"


def typed_value(text: Column, kind: str, units: str | None) -> Column:
    """A reported value as its declared type. Whole numbers have up to twenty digits, as
    unsigned 64-bit numbers do, and are never rounded; units divide them, or write
    them as hexadecimal (0x1F) or decimal text. Intervals become text such as
    ``3 Days 04:05:06 Hours``. What can't be read is null."""
    unit = (units or "").lower()
    if unit == "datestring":
        part = lambda i: F.regexp_extract(text, INTERVAL_PATTERN, i)
        return F.when(text.rlike(INTERVAL_PATTERN), F.concat(
            part(1).try_cast("int").cast("string"), F.lit(" Days "), F.concat_ws(":", part(2), part(3), part(4)), F.lit(" Hours")))
    if kind.lower() == "boolean":
        return F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)
    if kind.lower() != "integer":
        return text
    number = F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("decimal(20,0)"))
    if unit in UNIT_DIVISORS:
        return F.call_function("div", number, F.lit(UNIT_DIVISORS[unit]).cast("decimal(20,0)"))
    if unit == "hexstring":
        return F.concat(F.lit("0x"), F.conv(number.cast("string"), 10, 16))
    return number.cast("string") if unit == "decimalstring" else number


def conform_inventory(raw: DataFrame, classes: DataFrame) -> DataFrame:
    """Give raw instances of inventory classes the types that the classes declare.

    ``raw`` has instance_id, resource_id, class_name and properties (name, value), all
    text; ``classes`` declares class_name, property, type (string, integer, boolean),
    units, is_key and reported. Keeps key and reported properties. Returns the ids and
    one struct column per class, named as the class, which its own instances fill; so
    all classes take one pass, and ``class_table`` gives the table of one. Names compare
    without case; the first value that isn't blank counts. Instances of undeclared
    classes are left out.
    """
    declared: dict[str, list] = {}
    for c in sorted(classes.collect(), key=lambda c: (c.class_name, not c.is_key, c.property)):
        if c.is_key or c.reported:
            declared.setdefault(c.class_name, []).append(
                typed_value(filled_value(F.col("properties"), c.property), c.type, c.units).alias(c.property))
    known = raw.filter(F.lower("class_name").isin([c.lower() for c in declared]))
    return known.select("instance_id", "resource_id", *[
        F.when(F.lower("class_name") == name.lower(), F.struct(*values)).alias(name) for name, values in declared.items()])


def class_table(conformed: DataFrame, class_name: str) -> DataFrame:
    """The instances of one inventory class, a column for each property."""
    return conformed.filter(F.col(class_name).isNotNull()).select("instance_id", "resource_id", f"{class_name}.*")


def device_fact_table(inventory: DataFrame) -> DataFrame:
    """Every gathered fact of each device, identifiers included, in one row:
    the input of computed settings and rule evaluation."""
    return latest_snapshot(inventory).select(
        "resource_id", *chassis_columns(), *virtual_columns(), *fact_columns(), *network_columns(),
        *encryption_columns("encryption_method", "encryption_type"), *reboot_columns(with_signals=False),
        *os_columns())
