"""Folder paths, directory findings, file listings, JDBC reads and report
ordering on small made-up rows."""

import os

from fleetlens.functions.columns import order_report
from fleetlens.operators import deployments as dp
from fleetlens.sources import readers


def test_folder_paths(spark):
    nodes = spark.createDataFrame([(1, 0, "Apps", False), (2, 1, "Office", False), (3, 2, "2019", False),
                                   (4, 0, "Saved", True), (5, 4, "Inner", False)],
                                  "node_id long, parent_id long, name string, is_search boolean")
    items = spark.createDataFrame([("ScopeId_1/Application_1", 3), ("ScopeId_1/Application_2", None),
                                   ("ScopeId_1/Application_3", 5)], "item_key string, node_id long")
    got = {r.item_key: r.path for r in dp.folder_paths(items, nodes).collect()}
    assert got == {"ScopeId_1/Application_1": "Apps\\Office\\2019\\", "ScopeId_1/Application_2": "\\",
                   "ScopeId_1/Application_3": None}


def test_application_key(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("ScopeId_A/Application_B/7",)], "u string")
    assert df.select(dp.application_key(F.col("u"))).first()[0] == "ScopeId_A/Application_B"


def test_file_listing(spark, scratch):
    os.makedirs(f"{scratch}/Drivers/V/M/Win10", exist_ok=True)
    with open(f"{scratch}/Drivers/V/M/Win10/a.inf", "w") as fh:
        fh.write("x" * 10)
    with open(f"{scratch}/Drivers/V/M/Win10/pkg.hash", "w") as fh:
        fh.write("")
    rows = {r.file_name: r for r in readers.scan_file_listing(spark, f"{scratch}/Drivers").collect()}
    assert rows["a.inf"].file_size == 10 and rows["a.inf"].file_path.endswith("/Win10/")


def test_jdbc_read_is_partitioned(spark, scratch):
    url = f"jdbc:derby:{scratch}/site;create=true"
    df = spark.range(0, 1000).selectExpr("id AS resource_id", "concat('PC', id) AS name")
    df.write.format("jdbc").option("url", url).option("dbtable", "devices").mode("overwrite").save()
    back = readers.read_site_table(spark, url, "devices", "RESOURCE_ID", 0, 1000, partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == 1000


def test_order_report_total_order(spark):
    df = spark.createDataFrame([("2024/01/02", "10:00", "b"), ("2024/01/02", "10:00", "a"), ("2024/01/03", "09:00", "c")],
                               "date string, time string, user string")
    got = [r.user for r in order_report(df, [("date", "desc"), ("time", "desc")], ["user"]).collect()]
    assert got == ["c", "a", "b"]
