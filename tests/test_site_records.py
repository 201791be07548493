"""Jobs over inventory classes, audit findings, driver imports and stored states."""

import csv
import glob
import os
import re
from decimal import Decimal

import pytest

from conftest import data_root
from fleetlens.operators import devices as dv
from fleetlens.operators import directory as dr
from fleetlens.plans import devices, directory
from fleetlens.sources.tables import Tables
from fleetlens.sources.versions import read_latest

NAMED = "array<struct<name:string,value:string>>"


def test_inventory_values_get_their_declared_types(spark):
    classes = spark.createDataFrame([
        ("Disk", "Id", "string", None, True, False), ("Disk", "Size", "integer", "Gigabytes", False, True),
        ("Disk", "Free", "integer", None, False, True), ("Disk", "Mark", "integer", "HexString", False, True),
        ("Disk", "Serial", "integer", "DecimalString", False, True), ("Disk", "Up", "string", "DateString", False, True),
        ("Disk", "Idle", "integer", "Seconds", False, True), ("Disk", "On", "boolean", None, False, True),
        ("Disk", "Hidden", "string", None, False, False), ("Port", "Id", "string", None, True, True)],
        "class_name string, property string, type string, units string, is_key boolean, reported boolean")
    big, edge = 2 ** 64 - 1, 5 * 1024 ** 3 - 1
    raw = spark.createDataFrame([
        (1, 7, "disk", [("ID", " a "), ("Size", str(edge)), ("free", " "), ("Free", str(big)), ("Mark", str(big)), ("Serial", "007"),
                        ("Up", "00000003040506.000000:000"), ("Idle", "1999"), ("On", "TRUE"), ("Hidden", "x"), ("Other", "y")]),
        (2, 7, "Disk", [("Size", "n/a"), ("Free", "1.5"), ("Mark", "0x1"), ("Up", "00000003990506.000000:000"), ("On", "perhaps")]),
        (3, 8, "PORT", None), (4, 8, "Unknown", [("Id", "z")])], f"instance_id long, resource_id long, class_name string, properties {NAMED}")
    out = dv.conform_inventory(raw, classes)
    got = {r.instance_id: r.asDict() for r in dv.class_table(out, "Disk").collect()}
    assert got[1] == {"instance_id": 1, "resource_id": 7, "Id": "a", "Size": 4, "Free": Decimal(big), "Mark": "0xFFFFFFFFFFFFFFFF",
                      "Serial": "7", "Up": "3 Days 04:05:06 Hours", "Idle": 1, "On": True}
    assert set(got) == {1, 2} and {v for k, v in got[2].items() if k not in ("instance_id", "resource_id")} == {None}
    assert [tuple(r) for r in dv.class_table(out, "Port").collect()] == [(3, 8, None)]
    assert out.count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inventory_classes_equal_a_plain_version(spark, folder):
    tables = os.path.join(data_root(), folder)
    t = Tables(spark, tables)
    declared = {}
    for c in t.site("inventory_classes").collect():
        if c.is_key or c.reported:
            declared.setdefault(c.class_name, []).append(c)
    divisors = {"Kilobytes": 1024, "Megabytes": 1024 ** 2, "Gigabytes": 1024 ** 3, "Seconds": 1000}

    def plain(row, c):
        texts = [p.value.strip(" ") for p in row.properties if (p.name or "").lower() == c.property.lower() and (p.value or "").strip(" ")]
        if not texts:
            return None
        if c.units == "DateString":
            m = re.fullmatch(r"(\d{8})(\d\d)(\d\d)(\d\d)\.\d{6}:000", texts[0])
            return m and f"{int(m[1])} Days {m[2]}:{m[3]}:{m[4]} Hours"
        if c.type == "boolean":
            return {"true": True, "false": False}.get(texts[0].lower())
        if c.type == "string":
            return texts[0]
        if not re.fullmatch(r"[+-]?\d+", texts[0]):
            return None
        n = int(texts[0])
        return {"HexString": f"0x{n:X}", "DecimalString": str(n)}.get(c.units, n // divisors.get(c.units, 1))

    want = {r.instance_id: (r.class_name, {c.property: plain(r, c) for c in declared[r.class_name]})
            for r in t.raw_inventory.collect() if r.class_name in declared}
    got = {r.instance_id: next((n, r[n].asDict()) for n in declared if r[n] is not None)
           for r in devices.conform_inventory(spark, tables).collect()}
    assert got == want and want


def test_audit_findings_become_six_reports(spark, scratch):
    # Made-up findings; the passwords are masked as in an export.
    policy = "\\\\corp\\SYSVOL\\corp\\Policies\\{%s}\\Machine\\Groups.xml"
    rows = [("policy_groups", [("GPODisplayName", "Base"), ("GPOName", "{A}"), ("GPOType", "T"), ("GroupName", "G"), ("GroupSID", "S-1")]),
            ("Shares ", [("remoteservername", "srv"), ("Name", None)]), ("vulnerable_systems", [("ComputerName", "b"), ("CVE", "1")]),
            ("vulnerable_systems", [("ComputerName", "a"), ("CVE", "2"), ("ServicePack", " ")]),
            ("foreign_members", [("GroupDomain", "x"), ("GroupName", "g"), ("UserName", "u"), ("UserDomain", "y"), ("UserDN", "CN=u")]),
            ("managed_groups", [("GroupDN", "CN=Site\\, North,OU=Groups"), ("ManagerCN", "m"), ("CanManagerWrite", "True")]),
            ("managed_groups", [("GroupCN", "No"), ("CanManagerWrite", "false")]), ("managed_groups", [("GroupCN", "Unknown")]),
            ("policy_files", [("UserNames", "admin"), ("Passwords", "****"), ("Changed", "2023-01-01"), ("File", policy % "a1")]),
            ("policy_files", [("UserNames", "old"), ("Passwords", None), ("File", policy % "GONE")]), ("other", None), (None, None)]
    findings = spark.createDataFrame(rows, f"kind string, properties {NAMED}")
    policies = spark.createDataFrame([("{A1}", "Workstations"), ("{A1}", "Workstations")], "policy_id string, display_name string")
    found = dr.directory_findings(findings, policies)
    report = lambda kind: [tuple(r) for r in dr.finding_report(found, kind).collect()]
    assert report("policy_groups") == [("Base", "{A}", "T", "G", "S-1")]
    assert report("shares") == [("srv", None)]
    assert report("vulnerable_systems") == [("a", None, None, None, "2"), ("b", None, None, None, "1")]
    assert report("foreign_members") == [("x", "g", "y", "u", "CN=u")]
    assert report("managed_groups") == [("Site\\, North", "CN=Site\\, North,OU=Groups", "m", None)]
    assert report("policy_files") == [("admin", None, "2023-01-01", policy % "a1", "{A1}", "Workstations", True),
                                      ("old", None, None, policy % "GONE", "{GONE}", None, False)]
    assert found.count() == 8 and "****" not in str(found.collect())


def test_audit_reports_are_written(spark, tables_dir, scratch):
    directory.write_directory_findings(spark, tables_dir, scratch)
    counts = {r.kind: r["count"] for r in directory.directory_findings(spark, tables_dir).groupBy("kind").count().collect()}
    for kind in dr.FINDING_REPORTS:
        rows = [r for path in glob.glob(f"{scratch}/{kind}/*.csv") for r in csv.DictReader(open(path, newline="", encoding="utf-8"))]
        assert len(rows) == counts[kind] > 0


def test_current_states_are_merged_and_kept(spark, tables_dir, scratch):
    inventory, table = Tables(spark, tables_dir).device_inventory, f"{scratch}/states"
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    first = devices.inventory_current_state(spark, tables_dir, table)
    once = rows(first)
    assert rows(devices.inventory_current_state(spark, tables_dir, table)) == once  # a rerun
    older = dv.merge_current_state(read_latest(spark, table), inventory.limit(200))
    assert rows(older) == once
    os.mkdir(f"{table}/v3")  # a version that was never finished
    assert rows(read_latest(spark, table)) == once
    assert rows(devices.inventory_current_state(spark, tables_dir, table)) == once and os.path.exists(f"{table}/v4/_SUCCESS")
