"""Rule operators, OS classification, inventory conforming, platforms,
computed settings and driver request documents on small hand-built rows."""

import datetime as dt

import pytest

from fleetlens.operators import devices as dv
from fleetlens.operators import settings as st
from fleetlens.sources.schemas import schema_of

CASES = [
    # operator, observed, operand, type, operands, expected
    ("Equals", "1", "1", "Int64", None, True),
    ("Equals", "01", "1", "Int64", None, True),
    ("Equals", "x", "1", "Int64", None, False),
    ("Equals", "abc", "abc\u0000", "String", None, True),
    ("Equals", "ABC", "abc", "String", None, False),
    ("NotEquals", "2", "1", "Int64", None, True),
    ("GreaterThan", "10", "9", "Int64", None, True),
    ("GreaterThan", "10", "9", "String", None, False),
    ("LessThan", "9.9", "10.0", "Version", None, True),
    ("GreaterEquals", "5", "5", "Int64", None, True),
    ("LessEquals", "6", "5", "Int64", None, False),
    ("Between", "5", None, "Int64", ["5", "7"], True),
    ("Between", "8", None, "Int64", ["5", "7"], False),
    ("BeginsWith", "Contoso Ltd", "contoso", "String", None, True),
    ("NotBeginsWith", "Contoso Ltd", "ltd", "String", None, True),
    ("EndsWith", "file.EXE", ".exe", "String", None, True),
    ("NotEndsWith", "file.exe", ".exe", "String", None, False),
    ("Contains", "a-b-c", "B", "String", None, True),
    ("NotContains", "a-b-c", "z", "String", None, True),
    ("AllOf", "a;b;c", None, "String", ["a", "c"], True),
    ("AllOf", "a;b", None, "String", ["a", "c"], False),
    ("OneOf", "b", None, "String", ["a", "b"], True),
    ("NoneOf", "x;y", None, "String", ["a", "b"], True),
    ("NoneOf", "x;a", None, "String", ["a", "b"], False),
    ("Equals", None, "1", "Int64", None, False),
    ("NotEquals", None, "1", "Int64", None, False),
]


def _inventory(spark, rows):
    """Inventory snapshots with only the given fields filled; invented for the test."""
    out = []
    for rid, fields in rows:
        r = {f.name: None for f in schema_of("device_inventory").fields}
        r.update(resource_id=rid, collected_at=dt.datetime(2024, 1, 1), **fields)
        out.append(r)
    return spark.createDataFrame(out, schema_of("device_inventory"))


def _os(**kw):
    base = dict(caption=None, build_number=None, version=None, sku=None, product_suite=None,
                product_type="1", is_winpe=False, last_boot=None, local_time=None)
    base.update(kw)
    return base


def test_classify_os(spark):
    inv = _inventory(spark, [
        (1, {"os": _os(build_number="2600", version="5.1.2600", product_suite=512)}),
        (2, {"os": _os(build_number="7601", version="6.1.7601", sku=4)}),
        (3, {"os": _os(build_number="7601", version="6.1.7601", sku=7, product_type="3")}),
        (4, {"os": _os(build_number="19045", version="10.0.19045", sku=101)}),
        (5, {"os": _os(build_number="19045", version="10.0.19045", sku=48, is_winpe=True)}),
        (6, {"os": _os(build_number="6002", version="6.0.6002", sku=2)}),
        (7, {"os": _os(build_number="22631", version="10.0.22631", sku=4)}),
        (8, {"os": _os(build_number="20348", version="10.0.20348", sku=7, product_type="3")}),
        (9, {"os": _os(build_number="1", version="4.0.1", sku=101)}),
    ])
    got = {r.resource_id: tuple(r)[1:] for r in dv.classify_os(inv).collect()}
    assert got[1] == ("XP", False, "HOME", False)
    assert got[2] == ("Win7Client", False, "ENTERPRISE", True)
    assert got[3] == ("2008R2", True, "SERVERSTANDARD", True)
    assert got[4] == ("Win10Client", False, None, False)
    assert got[7] == ("Win11Client", False, "ENTERPRISE", True)
    assert got[8] == ("2022", True, "SERVERSTANDARD", True)
    assert got[9] == ("Other", False, None, False)
    assert got[5][:2] == ("WinPE", False)
    assert got[6] == ("Vista", False, "HOMEBASIC", False)


def test_supported_platforms_division(spark):
    inv = _inventory(spark, [
        (1, {"os": _os(caption="Microsoft Windows 10 Enterprise", build_number="19045"),
             "hardware": {"architecture": "AMD64"}}),
        (2, {"os": _os(caption="Microsoft Windows 11 Pro", build_number="22631"),
             "hardware": {"architecture": "x86"}}),
        (3, {"os": _os(is_winpe=True), "hardware": {"architecture": "AMD64"}}),
    ])
    got = {(r.resource_id, r.platform): r.supported
           for r in st.supported_platforms(inv, platforms=["Windows 10 x64", "Windows 11 x64",
                                                          "Windows PE", "Unknown"]).collect()}
    assert got[(1, "Windows 10 x64")] and not got[(1, "Windows 11 x64")]
    assert not got[(2, "Windows 11 x64")]
    assert got[(3, "Windows PE")] and not got[(3, "Windows 10 x64")]
    assert not any(v for (_, p), v in got.items() if p == "Unknown")


def test_computed_settings(spark):
    facts = spark.createDataFrame([(1, "Veltrix", "Vx 7490", 16384)], "resource_id long, make string, "
                                                                       "model string, memory_mib long")
    got = {r.name: r.value for r in st.computed_settings(
        facts, {"Desc": "#make# #model#", "Mem": "#memory_mib div 1024# GB", "Plain": "x"}).collect()}
    assert got == {"Desc": "Veltrix Vx 7490", "Mem": "16 GB", "Plain": "x"}
