"""Client-health operators on small made-up tables."""

from fleetlens.operators import client_health as ch


def test_stuck_transfers(spark):
    jobs = spark.createDataFrame([(1, "j1", "TransientError"), (1, "j2", "Suspended"), (2, "j3", "Transferring")],
                                 "resource_id long, job_id string, state string")
    assert sorted((r.job_id, r.action) for r in ch.stuck_transfers(jobs).collect()) == [("j1", "remove"),
                                                                                          ("j2", "resume")]


def test_unwanted_packages(spark):
    pk = spark.createDataFrame([(1, "Microsoft.BingWeather_1"), (1, "Microsoft.WindowsCalculator"), (2, "X.Zune")],
                               "resource_id long, display_name string")
    fr = spark.createDataFrame([("bingweather",), ("ZUNE",)], "fragment string")
    assert sorted(r.display_name for r in ch.unwanted_packages(pk, fr).collect()) == ["Microsoft.BingWeather_1",
                                                                                       "X.Zune"]


def test_folder_access_codes(spark):
    req = spark.createDataFrame([
        (1, "ann", "D:\\Data", 3, False), (2, "bob", "D:\\Data", 3, False), (3, "ann", "D:\\None", 1, False),
        (4, "cat", "D:\\Data", 1, False), (5, "cat", "D:\\Data", 1, True), (6, "dan", "D:\\Data", 1, False)],
        "request_id long, user string, path string, rights long, elevated boolean")
    folders = spark.createDataFrame([("d:\\data",)], "path string")
    acl = spark.createDataFrame([
        ("D:\\Data", "Staff", 3, "allow"), ("D:\\Data", "bob", 2, "deny"),
        ("D:\\Data", "Administrators", 7, "allow")], "path string, principal string, rights long, kind string")
    mem = spark.createDataFrame([("ann", "Staff"), ("bob", "Staff"), ("cat", "Administrators")],
                                "user string, group string")
    got = {r.request_id: r.result for r in ch.folder_access(req, folders, acl, mem).collect()}
    assert got == {1: 0, 2: 5, 3: 3, 4: 740, 5: 0, 6: 5}


def test_services_to_start_follows_dependencies(spark):
    svc = spark.createDataFrame([(1, "CcmExec", "Stopped"), (1, "BITS", "Running"), (1, "RpcSs", "Stopped"),
                                 (1, "Other", "Stopped"), (2, "Winmgmt", "Stopped")],
                                "resource_id long, name string, state string")
    deps = spark.createDataFrame([("ccmexec", "bits"), ("bits", "rpcss"), ("winmgmt", "rpcss"), ("rpcss", "bits")],
                                 "service string, depends_on string")
    got = sorted((r.resource_id, r.name) for r in ch.services_to_start(svc, deps, ["CcmExec", "Winmgmt"]).collect())
    assert got == [(1, "CcmExec"), (1, "RpcSs"), (2, "Winmgmt")]


def test_msi_sources_prefer_32_bit_view(spark):
    products = spark.createDataFrame([(1, "{A}"), (1, "{B}")], "resource_id long, product_code string")
    entries = spark.createDataFrame([(1, "{a}", "64", "C:\\x64\\", "a.msi"), (1, "{A}", "32", "C:\\x86", "a.msi"),
                                     (1, "{B}", "64", "C:\\b\\", "b.msi")],
                                    "resource_id long, product_code string, view string, install_source string, "
                                    "package_file string")
    got = sorted((r.product_code, r.install_path) for r in ch.msi_install_sources(products, entries).collect())
    assert got == [("{A}", "C:\\x86\\a.msi"), ("{B}", "C:\\b\\b.msi")]


def test_msi_sources_of_tables_dealt_out_by_device_stay_there(spark):
    fields = "resource_id long, product_code string"
    products = spark.createDataFrame([(1, "{A}"), (1, " {a}"), (1, "{C}"), (2, "{A}"), (3, None)], fields)
    entries = spark.createDataFrame([(1, "{a}", "64", "C:\\x\\", "a.msi"), (2, "{A}", None, None, "b.msi"), (2, "{D}", "32", "C:\\d", "d.msi"),
                                     (3, None, "32", "C:\\n", "n.msi")],
                                    f"{fields}, view string, install_source string, package_file string")
    sources = ch.msi_install_sources(products.repartition("resource_id"), entries.repartition("resource_id"))
    assert sorted((r.resource_id, r.product_code, r.install_path) for r in sources.collect()) == [
        (1, " {a}", "C:\\x\\a.msi"), (1, "{A}", "C:\\x\\a.msi"), (2, "{A}", "b.msi")]
    assert sources._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert "ENSURE_REQUIREMENTS" not in sources._jdf.queryExecution().executedPlan().toString()


LISTING = (" USERNAME              SESSIONNAME        ID  STATE   IDLE TIME  LOGON TIME\r\n"
           ">ann                   console             1  Active      none   1/8/2024 9:00 AM\r\n"
           " bob                                       2  Disc          10   1/8/2024 8:00 AM\r\n")


def test_user_sessions(spark):
    docs = spark.createDataFrame([(7, LISTING)], "resource_id long, text string")
    s = ch.read_user_sessions(docs)
    rows = [(r.user_name, r.session_name, r.session_id, r.state) for r in s.orderBy("line_no").collect()]
    assert rows == [("ann", "console", "1", "Active"), ("bob", "", "2", "Disc")]
    assert [tuple(r) for r in ch.inactive_session_counts(s).collect()] == [(7, 1)]
