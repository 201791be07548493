"""Log parsing, log rendering, network lists and version checks against
plain-Python versions over the tables."""

import os

import pytest

import brute
from compare import assert_same
from conftest import data_root
from fleetlens.operators import software
from fleetlens.plans import devices, logs, reports

FOLDERS = ["sf0.01", "odd"]


def _logs(folder):
    return brute.table(os.path.join(data_root(), folder), "client_logs")


def _is_trace(name):
    n = name.lower()
    return n.endswith(".log") and not n.endswith(".legacy.log")


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_trace_logs(spark, folder):
    want = [(f["resource_id"], f["file_name"], *rec) for f in _logs(folder) if _is_trace(f["file_name"])
            for rec in brute.trace_records(f["text"])]
    got = logs.parse_trace_logs(spark, os.path.join(data_root(), folder)).collect()
    assert_same(got, want, "parse_trace_logs")


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_legacy_logs(spark, folder):
    want = [(f["resource_id"], f["file_name"], *rec) for f in _logs(folder)
            if f["file_name"].lower().endswith(".legacy.log") for rec in brute.legacy_records(f["text"])]
    got = logs.parse_legacy_logs(spark, os.path.join(data_root(), folder)).collect()
    assert_same(got, want, "parse_legacy_logs")


@pytest.mark.parametrize("folder", FOLDERS)
def test_device_network_lists_keep_first_seen_order(spark, folder):
    d = os.path.join(data_root(), folder)
    snap = brute.latest(brute.table(d, "device_inventory"))
    want = [(rid, *brute.network(r["adapters"])) for rid, r in snap.items()]
    assert_same(devices.device_network(spark, d).collect(), want, "device_network")


def _parts(v):
    out = []
    for p in v.split("."):
        try:
            out.append(int(p.strip()))
        except ValueError:
            out.append(None)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_version_audit(spark, folder):
    d = os.path.join(data_root(), folder)
    mins = {"iexplore.exe": "11.0.19500", "chrome.exe": "120.0"}
    seen = set()
    want = []
    for f in brute.table(d, "file_inventory"):
        key = (f["resource_id"], f["file_path"], f["file_name"], f["file_version"])
        if f["file_name"].lower() not in mins or key in seen:
            continue
        seen.add(key)
        v = f["file_version"]
        m = mins[f["file_name"].lower()]
        if v is None:
            want.append((*key, None, None, m, None))
            continue
        have, need = _parts(v), _parts(m)
        n = min(len(have), len(need))
        a, b = have[:n], need[:n]
        passes = [-1 if x is None else x for x in a] >= b
        want.append((*key, v.split(".")[0], have[:4], m, passes))
    got = [r for r in reports.version_audit(spark, d).collect()]
    assert_same(got, want, "version_audit")


def test_version_parts_that_are_no_integers_are_lowest(spark):
    files = spark.createDataFrame([(1, "p", "app.exe", v) for v in ("11.beta", "12.beta", "11", "11.0", "x", None)],
                                  "resource_id long, file_path string, file_name string, file_version string")
    got = {r.file_version: r.passes for r in software.version_audit(files, {"app.exe": "11.0"}).collect()}
    assert got == {"11.beta": False, "12.beta": True, "11": True, "11.0": True, "x": False, None: None}
