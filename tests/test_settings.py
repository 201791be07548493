"""Deployment-variable operators against plain-Python versions and small cases."""

import os

import pytest

import brute
from compare import assert_same
from conftest import data_root
from fleetlens.operators import settings as st
from fleetlens.plans import settings as plans

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_substitute_variables_matches_scan(spark, folder):
    d = os.path.join(data_root(), folder)
    snap = brute.latest(brute.table(d, "device_inventory"))
    want = [(rid, tid, brute.substitute(t, brute.variables(r["ts_variables"])))
            for rid, r in snap.items() for tid, t in st.DEFAULT_TEMPLATES.items()]
    assert_same(plans.substitute_variables(spark, d).collect(), want, "substitute_variables")


@pytest.mark.parametrize("folder", FOLDERS)
def test_collect_numbered_lists_matches_walk(spark, folder):
    d = os.path.join(data_root(), folder)
    snap = brute.latest(brute.table(d, "device_inventory"))
    want = []
    for rid, r in snap.items():
        items = brute.numbered_list(brute.variables(r["ts_variables"]))
        if items:
            want.append((rid, items))
    assert_same(plans.collect_numbered_lists(spark, d).collect(), want, "collect_numbered_lists")


def _inventory(spark, rows):
    """Inventory rows with only the deployment variables filled; invented for the test."""
    from fleetlens.sources.schemas import schema_of
    import datetime as dt
    full = []
    for rid, vars_ in rows:
        r = {f.name: None for f in schema_of("device_inventory").fields}
        r.update(resource_id=rid, collected_at=dt.datetime(2024, 1, 1),
                 ts_variables=[{"name": n, "value": v} for n, v in vars_])
        full.append(r)
    return spark.createDataFrame(full, schema_of("device_inventory"))


def test_substitution_rescans_and_skips_unknown(spark):
    inv = _inventory(spark, [(1, [("A", "%B%x"), ("b", "y"), ("a", "ignored"), ("Empty", "")])])
    t = {"chain": "%A%", "unknown": " %nope%-%A% ", "empty": "%Empty%", "pct": "100%", "double": "%%A%%"}
    got = {r.template_id: r.value for r in st.substitute_variables(inv, t).collect()}
    assert got == {"chain": "yx", "unknown": "%nope%-yx", "empty": "%Empty%", "pct": "100%",
                   "double": "%yx%"}


def test_self_reference_stops_after_limit(spark):
    inv = _inventory(spark, [(1, [("Loop", "%Loop%")])])
    got = st.substitute_variables(inv, {"t": "%Loop%"}).collect()
    assert got[0].value == "%Loop%"


def test_numbered_list_stops_at_gap_and_blank(spark):
    inv = _inventory(spark, [
        (1, [("Applications001", "a"), ("Applications002", "b"), ("Applications004", "d")]),
        (2, [("applications1", "x"), ("APPLICATIONS2", "x"), ("Applications3", " "), ("Applications4", "z")]),
        (3, [("Applications002", "only-two")]),
    ])
    got = {r.resource_id: r["items"] for r in st.collect_numbered_lists(inv).collect()}
    assert got == {1: ["a", "b"], 2: ["x"]}


def test_renumber_closes_gaps(spark):
    inv = _inventory(spark, [(1, [("Applications003", "c"), ("Applications001", "a"),
                                  ("Applications007", "g"), ("Applications01", "no")])])
    got = sorted((r.old_name, r.new_name, r.value) for r in st.renumber_variables(inv).collect())
    assert got == [("Applications001", "Applications001", "a"), ("Applications003", "Applications002", "c"),
                   ("Applications007", "Applications003", "g")]


def test_content_host_skips_pxe_share(spark):
    inv = _inventory(spark, [
        (1, [("ContentLocations", r"\\dp1\SMSPXEIMAGES$\Boot,\\DP2.corp\SMSPKG$\X")]),
        (2, [("ContentLocations", "https://dp3.corp/SMS_DP$/a")]),
        (3, [("ContentLocations", "")]),
        (4, []),
    ])
    got = {r.resource_id: r.host for r in st.content_hosts(inv).collect()}
    assert got == {1: "DP2.corp", 2: "dp3.corp", 3: None, 4: None}
