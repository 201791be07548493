"""Settings lookup, rule sections with hooks and task-sequence resolution on
small made-up rows."""

from fleetlens.operators import rules as rl

PROPS = "resource_id long, name string, value string"


def test_lookup_settings_and_or(spark):
    props = spark.createDataFrame([(1, "Make", "Veltrix"), (1, "Model", "Vx 7490"), (2, "Make", "veltrix"),
                                   (2, "Model", " "), (3, "Make", ""), (4, "MacAddress", "AA"),
                                   (4, "MacAddress", "BB")], PROPS)
    table = spark.createDataFrame([("Veltrix", "Vx 7490", None, "A"), ("Veltrix", "Other", None, "B"),
                                   (None, None, "BB", "C")], "make string, model string, mac string, setting string")
    params = {"Make": "make", "Model": "model", "MacAddress": "mac"}
    got_and = sorted((r.resource_id, r.setting) for r in rl.lookup_settings(props, table, params).collect())
    assert got_and == [(1, "A"), (2, "A"), (2, "B"), (4, "C")]
    got_or = sorted((r.resource_id, r.setting) for r in rl.lookup_settings(props, table, params, "OR").collect())
    assert got_or == [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (4, "C")]


def test_lookup_settings_with_two_properties_for_one_column_and_an_order(spark):
    props = spark.createDataFrame([(1, "Site", "Oslo"), (1, "Office", "oslo"), (2, "Site", "Oslo"), (2, "Office", "Bonn")], PROPS)
    table = spark.createDataFrame([("Oslo", 2, "late"), ("Oslo", 1, "early"), ("Bonn", 3, "other"), ("Oslo", 1, "early")],
                                  "place string, step int, setting string")
    look = lambda how: sorted((r.resource_id, r.position, r.setting) for r in rl.lookup_settings(
        props, table, {"Site": "place", "Office": "place"}, how, order=("step",)).collect())
    one = [(1, 1, "early"), (1, 2, "early"), (1, 3, "late")]
    assert look("AND") == one
    assert look("OR") == one + [(2, 1, "early"), (2, 2, "early"), (2, 3, "late"), (2, 4, "other")]


def test_settings_name_devices_by_any_of_several_keys(spark):
    devices = spark.createDataFrame([
        (1, [("Serial", "S1 "), ("Make", "VELTRIX"), ("Gateway", "10.0.0.1"), ("Gateway", "10.0.0.2")]),
        (2, [("Serial", "S2"), ("Make", "Orinda"), ("Gateway", None)]), (3, None)],
        "resource_id long, properties array<struct<name:string,value:string>>")
    table = spark.createDataFrame([("s1", None, None, None, "by serial"), (None, "veltrix", "10.0.0.2", 1, "by two"),
                                   (None, "veltrix", "10.9.9.9", 1, "other net"), (None, "orinda", " ", 5, "by make"),
                                   (None, None, None, 0, "nobody"), ("S2", "Veltrix", None, 0, "contradiction")],
                                  "serial string, make string, gateway string, priority int, role string")
    found = rl.settings_by_key(devices, table, {"serial": "Serial", "gateway": "Gateway", "make": "Make"}, ("priority",))
    assert sorted((r.resource_id, r.position, r.role) for r in found.collect()) == [
        (1, 1, "by two"), (1, 2, "by serial"), (2, 1, "by make")]


LINES = [
    (1, "Settings", "Priority", "DefaultGateway, Role, Make, Last"),
    (2, "DefaultGateway", "10.0.0.1", "Oslo"), (3, "Oslo", "Role1", "Second"), (4, "Oslo", "Role002", "First"),
    (5, "Oslo", "Role4", "Beyond a gap"), (6, "Oslo", "Site", "Oslo"), (7, "Oslo", "SITE", "later key"),
    (8, "First", "Colour", "red"), (9, "First", "Tools1", "a"), (10, "second", "Colour", "blue of %Site%"),
    (11, "Second", "Tools1", "b"), (12, "Second", "Tools2", "A"), (13, "Veltrix", "Subsection", "Parts-%Make%"),
    (14, "Veltrix", "Speed", "1"), (15, "Parts-Veltrix", "Speed", "2"), (16, "Parts-Veltrix", "Subsection", "Veltrix"),
    (17, "Last", "Speed", "3"), (18, "Last", "Colour", ""), (19, "Last", "Mode", "x %Missing% %Mode%"),
    (20, "Last", "Unknown", "y"), (21, "Last", "SITE", "never")]
DECLARED = [(1, "Site", False, False), (2, "Role", True, False), (3, "Colour", False, False), (4, "Tools", True, False),
            (5, "Speed", False, True), (6, "Mode", False, None)]


def _resolve(spark, devices, **hooks):
    rules = rl.settings_rules(spark.createDataFrame(LINES, "line int, section string, key string, value string"),
                              spark.createDataFrame(DECLARED, "position int, name string, is_list boolean, overwrite boolean"), **hooks)
    rows = spark.createDataFrame(devices, "resource_id long, properties array<struct<name:string,value:string>>")
    out = {}
    for r in sorted(rl.resolve_settings(rows, rules).collect()):
        out.setdefault(r.resource_id, {}).setdefault(r.name, []).append(r.value)
    return out


def test_settings_set_earlier_choose_later_sections(spark):
    got = _resolve(spark, [(1, [("defaultgateway", "10.0.0.9"), ("DefaultGateway", "10.0.0.1"), ("make", "Veltrix")]),
                           (2, [("Make", None), ("Role", "First"), ("Colour", "own")]), (3, None), (4, [])])
    # The list's order decides, not the file's: Second runs before First, and "A" is there already when "a" comes.
    assert got[1] == {"Site": ["Oslo"], "Role": ["Second", "First"], "Colour": ["blue of Oslo"], "Tools": ["b", "A"],
                      "Speed": ["3"], "Mode": ["x %Missing% %Mode%"]}
    assert got[2] == {"Site": ["never"], "Role": ["First"], "Colour": ["own"], "Tools": ["a"], "Speed": ["3"],
                      "Mode": ["x %Missing% %Mode%"]}
    assert got[3] == got[4] == {"Site": ["never"], "Speed": ["3"], "Mode": ["x %Missing% %Mode%"]}


def test_hooks_skip_sections_and_change_values(spark):
    seen = lambda section, values: section == "Last" and values.get("make") == ["Veltrix"]

    def louder(section, values):
        if "speed" in values:
            values["speed"] = [values["speed"][0] + "!"]

    got = _resolve(spark, [(1, [("Make", "Veltrix")]), (2, [("Make", "Orinda")])], before=seen, after=louder)
    # The subsection sets 2, its caller 1, and the hook runs after each.
    assert got == {1: {"Speed": ["1!"]}, 2: {"Site": ["never"], "Speed": ["3!"], "Mode": ["x %Missing% %Mode%"]}}


def test_unset_references_and_replaced_text(spark):
    values = {"a": ["%b%"], "b": ["deep", "second"], "loop": ["%loop%"]}
    assert rl.substitute_values(" %A%-%x%b%-100% ", values) == "deep-%xdeep-100%"
    assert rl.substitute_values("%loop%", values) == "%loop%"


def test_resolve_task_sequences(spark):
    named = "array<struct<name:string,value:string>>"
    devices = spark.createDataFrame([(1, "ps1 ", True), (2, "PS1", False), (3, "PS2", None), (4, "PS3", True), (5, "PS4", False), (6, "PS5", False),
                                     (7, "PS6", False), (8, "PS7", True), (9, "NOPE", True), (10, None, None)],
                                    "resource_id long, sequence_id string, is_winpe boolean")
    install, upgrade = [("Install", "installos")], [("Up", "UpgradeOS")]
    guid = lambda g: [("OSGUID", g)]
    sequences = spark.createDataFrame([
        ("PS1", "New", None, ["Install"], install, guid("{a}")), ("PS2", "Up", None, None, upgrade, guid("{B}") + [("IsOSUpgrade", "1")]),
        ("PS3", "Restore", "ClientReplace.xml", ["state restore"], None, guid("{a}")), ("PS4", "Replace", "clientreplace.XML", [], [], []),
        ("PS5", "Capture", None, [None], [("Capture User State", None)], None), ("PS6", "Custom", None, None, [("Run", "Run")], None),
        ("PS7", "Lost", None, None, install, guid("{gone}"))],
        f"sequence_id string, name string, template string, groups array<string>, steps array<struct<name:string,type:string>>, variables {named}")
    images = spark.createDataFrame([("{A}", "Ten", 1, "10.0", "x64", ".\\os\\ten.wim", " "), ("{b}", "Eleven", 2, "10.1", "x64", ".\\e.wim", "boot")],
                                   "guid string, name string, image_index int, build string, platform string, image_file string, boot_server string")
    got = {r.resource_id: (r.deployment_type, r.image_name, r.install_path)
           for r in rl.resolve_task_sequences(devices, sequences, images, "\\\\srv\\Deploy$\\").collect()}
    ten = ("Ten", "\\\\srv\\Deploy$\\os\\ten.wim")
    assert got == {1: ("NEWCOMPUTER", *ten), 2: ("REFRESH", *ten), 3: ("UPGRADE", "Eleven", "\\\\boot\\REMINST\\e.wim"),
                   4: ("StateRestore", None, None), 5: ("REPLACE", None, None), 6: ("REPLACE", None, None), 7: ("CUSTOM", None, None),
                   8: ("NEWCOMPUTER", None, None), 9: (None, None, None), 10: (None, None, None)}


def test_what_stands_in_the_way_of_a_deployment(spark):
    devices = spark.createDataFrame([(i,) for i in range(1, 7)], "resource_id long")
    names = spark.createDataFrame([(1, "A", "domain", "d"), (2, "b", None, None), (3, "B", None, None), (4, "C", None, None), (5, "D", None, None)],
                                  "resource_id long, computer_name string, join_type string, join_target string")
    sequences = spark.createDataFrame([(1, "UPGRADE", "p"), (2, None, None), (4, None, None), (5, "REFRESH", None)],
                                      "resource_id long, deployment_type string, install_path string")
    resolved = spark.createDataFrame([(1, "Role", 2, "y"), (1, "Role", 1, "x"), (1, "TimeZone", 1, "T"), (1, "Packages", 1, "p")],
                                     "resource_id long, name string, position int, value string")
    stored = spark.createDataFrame([(1, 1, "z", "U"), (1, 2, "x", None), (2, 1, " ", ""), (2, 2, None, "V")],
                                   "resource_id long, position int, role string, time_zone string")
    got = {r.resource_id: r for r in rl.prepare_deployments(devices, names, sequences, resolved, stored).collect()}
    assert {i: r.problem for i, r in got.items()} == {1: None, 2: "duplicate_name", 3: "duplicate_name", 4: "no_sequence", 5: "no_image", 6: "no_name"}
    assert (got[1].time_zone, got[1].roles, got[1].packages) == ("T", ["x", "y", "z"], ["p"])
    assert (got[2].time_zone, got[2].roles, got[2].packages) == ("V", [], [])
