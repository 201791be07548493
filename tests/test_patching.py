"""Patch calendar on small made-up specs, rings and updates."""

import datetime as dt

from fleetlens.operators import patching as pt


def test_window_specs_and_second_tuesday(spark, scratch):
    path = f"{scratch}/specs.csv"
    with open(path, "w") as f:
        f.write("CollectionID,Patch_Bucket,PlusDays,StartHour,StartMinute,HourDuration,MinuteDuration\n"
                " COL1 ,MW_A, 1 ,0,0,4,0\nCOL2,MW_B,-1,23,30,0,2\nCOL3,MW_C,8,23,0,25,0\n")
    specs = pt.read_window_specs(spark, path)
    w = {r.collection_id: r for r in pt.maintenance_windows(specs, "current", dt.date(2024, 3, 5)).collect()}
    # The second Tuesday of March 2024 is the 12th.
    assert w["COL1"].start == dt.datetime(2024, 3, 13, 0, 0)
    assert w["COL2"].start == dt.datetime(2024, 3, 11, 23, 30)
    assert w["COL1"].duration == dt.timedelta(hours=4)
    assert [w[c].valid for c in ("COL1", "COL2", "COL3")] == [True, False, False]
    year = pt.maintenance_windows(specs, "year", dt.date(2024, 1, 20), name_with_month=True).collect()
    assert len(year) == 36
    starts = [r.start for r in year if r.collection_id == "COL1"]
    assert all(8 <= (s - dt.timedelta(days=1)).day <= 14 and (s - dt.timedelta(days=1)).weekday() == 1
               for s in starts)
    assert any(r.name == "MW_A January 2024" for r in year)


def test_second_tuesday_always_day_8_to_14(spark):
    from pyspark.sql import functions as F
    months = spark.range(0, 240).select(F.add_months(F.lit(dt.date(2010, 1, 1)), F.col("id").cast("int")).alias("m"))
    days = [r.d for r in months.select(pt.second_tuesday(F.col("m")).alias("d")).collect()]
    assert all(8 <= d.day <= 14 and d.weekday() == 1 for d in days)


def test_replace_windows(spark):
    cols = "collection_id string, name string"
    existing = spark.createDataFrame([("C1", "old1"), ("C1", "old2"), ("C2", "keep")], cols)
    new = spark.createDataFrame([("c1", "new")], cols)
    got = sorted(tuple(r) for r in pt.replace_maintenance_windows(existing, new).collect())
    assert got == [("C2", "keep"), ("c1", "new")]


def test_ring_schedule_and_alerts(spark):
    rules = spark.createDataFrame([("Monthly", ["COLA", "COLB"])], "rule_name string, collections array<string>")
    rings = spark.createDataFrame([(0, "Pilot", 0, 2), (1, "Broad", 3, 7)],
                                  "position int, ring string, available_days int, required_days int")
    s = {r.ring: r for r in pt.ring_schedule(rules, rings, 1, dt.date(2024, 2, 20)).collect()}
    assert s["Pilot"].run_date == dt.date(2024, 3, 14)
    assert s["Broad"].available == dt.date(2024, 3, 17) and s["Broad"].deadline == dt.date(2024, 3, 24)
    sched = spark.createDataFrame([("Pilot", dt.date(2024, 3, 16)), ("Broad", dt.date(2024, 3, 28))],
                                  "ring string, deadline date")
    results = spark.createDataFrame([("Pilot", i, i < 7) for i in range(10)] + [("Broad", 1, False)],
                                    "ring string, resource_id long, succeeded boolean")
    alerts = [r.ring for r in pt.ring_success_alerts(results, sched, dt.date(2024, 3, 31)).collect()]
    assert alerts == ["Pilot"]


def test_select_updates(spark):
    at = dt.datetime(2024, 1, 10)
    good = ("Cumulative Update for Windows 11", "Windows 11", "Security Updates", "ENGLISH", False, at)
    change = lambda i, **new: (i, *[new.get(n, v) for n, v in zip(("title", "product", "kind", "language", "old", "at"), good)])
    updates = spark.createDataFrame([
        change(1), change(2, title="Update PREVIEW"), change(3, old=True), change(4, kind="Drivers"), change(5, language="German"),
        change(6, language=None), change(7, old=None), change(8, at=dt.datetime(2024, 1, 11)), change(9, at=dt.datetime(2023, 5, 1)),
    ], "update_id int, title string, product string, classification string, language string, is_superseded boolean, published_at timestamp_ntz")
    rules = spark.createDataFrame(
        [("Monthly", ["windows 11", "Windows 11"], ["security updates"], ["preview", " ", None]), ("None", None, ["Drivers"], None),
         ("All", ["WINDOWS 11"], ["drivers", "security updates"], None)],
        "rule_name string, products array<string>, classifications array<string>, excluded_terms array<string>")
    found = lambda rules: sorted((r.rule_name, r.update_id) for r in pt.select_updates(updates, rules).collect())
    assert found(rules) == [("All", i) for i in (1, 2, 4, 8, 9)] + [("Monthly", i) for i in (1, 8, 9)]
    assert found(pt.rule_runs(rules, [dt.date(2024, 1, 31)]).filter("rule_name = 'Monthly'")) == [("Monthly", 1), ("Monthly", 9)]
