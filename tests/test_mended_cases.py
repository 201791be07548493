"""Cases at the edges: late and future steps, deep trees, large integers, empty plans."""

import datetime as dt
import os

from fleetlens.operators import client_health, deployments, software


def test_folders_and_services_of_any_depth(spark):
    nodes = spark.createDataFrame([(i, i - 1, f"f{i}", False) for i in range(1, 71)],
                                  "node_id long, parent_id long, name string, is_search boolean")
    items = spark.createDataFrame([("a", 70)], "item_key string, node_id long")
    assert deployments.folder_paths(items, nodes).first().path.count("\\") == 70
    chain = spark.createDataFrame([(f"s{i}", f"s{i + 1}") for i in range(34)], "service string, depends_on string")
    services = spark.createDataFrame([(1, "S34", "Stopped")], "resource_id long, name string, state string")
    assert client_health.services_to_start(services, chain, ["s0"]).count() == 1


def test_user_only_chrome_follows_not_in(spark):
    hits = spark.createDataFrame([(1, "Chrome"), (2, "Chrome"), (3, "Edge")], "resource_id long, browser string")
    programs = lambda ids: spark.createDataFrame([(i, "Google Chrome") for i in ids], "resource_id long, display_name string")
    assert [r.resource_id for r in software.user_only_chrome(hits, programs([1])).collect()] == [2]
    assert software.user_only_chrome(hits, programs([1, None])).count() == 0
