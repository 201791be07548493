"""Rule-driven deployment settings.

Devices carry properties (a long table ``resource_id, name, value``; a list
property has several rows). Rule files name sections in a priority order;
each section assigns properties. Settings tables are matched to devices by
keys. Matching is a join over the whole fleet; the rules of a device run in
order within its own row, since what one sets can decide which comes next.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import filled_value, non_blank


def lookup_settings(properties: DataFrame, table: DataFrame, params: dict[str, str],
                    combine: str = "AND", order: tuple[str, ...] = ()) -> DataFrame:
    """Rows of a settings table that match each device.

    ``params`` maps a device property to a table column; several properties may
    name the same column. A scalar property matches by '=', a list property
    (several values) by 'IN'; values compare without case. Blank properties are
    skipped; with AND every non-blank parameter must match, with OR any one; a
    device with all parameters blank matches nothing. Returns the device's
    resource_id with the table's columns and, if ``order`` names columns of the
    table, each row's ``position`` among the device's rows in that order.
    """
    if combine.upper() not in ("AND", "OR"):
        raise ValueError("combine is AND or OR")
    pmap = F.create_map(*[F.lit(x) for k, v in params.items() for x in (k.lower(), v.lower())])
    dev = (properties.filter(non_blank(F.col("value")))
           .select("resource_id", F.lower("name").alias("_name"), F.lower(F.trim("value")).alias("_val"))
           .withColumn("_col", F.try_element_at(pmap, F.col("_name"))).filter(F.col("_col").isNotNull()))
    need = dev.groupBy("resource_id").agg(F.count_distinct("_name").alias("_need"))
    # A row is known by its content, which both reads of the table agree on.
    t = table.withColumn("_row", F.sha2(F.to_json(F.struct(*table.columns)), 256))
    columns = sorted({c.lower() for c in params.values()})
    cells = t.select("_row", F.explode(F.create_map(*[
        x for c in columns for x in (F.lit(c), F.lower(F.trim(F.col(c).cast("string"))))])).alias("_col", "_val")).distinct()
    hits = (dev.join(cells, ["_col", "_val"]).groupBy("resource_id", "_row")
            .agg(F.count_distinct("_name").alias("_hit")).join(need, "resource_id"))
    ok = (F.col("_hit") == F.col("_need")) if combine.upper() == "AND" else (F.col("_hit") >= 1)
    found = hits.filter(ok).join(t, "_row")
    if not order:
        return found.select("resource_id", *table.columns)
    place = F.row_number().over(Window.partitionBy("resource_id").orderBy(*order, "_row"))
    return found.select("resource_id", *table.columns, place.alias("position"))


def settings_by_key(devices: DataFrame, table: DataFrame, keys: dict[str, str], order: tuple[str, ...]) -> DataFrame:
    """Rows of a settings table that apply to each device, best first.

    A row names its devices by whichever of the key columns it fills; all of
    them must hold. ``keys`` maps those columns to device properties, the most
    selective first; a list property holds if any of its values does. Text
    compares trimmed and without case; rows that name nothing apply to no
    device. ``devices`` has resource_id and properties (name, value). Returns
    resource_id, position (by ``order``, nulls last) and the table's columns.

    Each row joins on its most selective key alone, and the others are checked
    on what that finds, so no device meets rows that have nothing in common.
    """
    def cell(key: str, value: Column) -> Column:
        return F.struct(F.lit(key).alias("key"), F.lower(F.trim(value)).alias("value"))

    named = F.array_compact(F.array(*[F.when(non_blank(F.col(c)), cell(c, F.col(c))) for c in keys]))
    held = F.array_distinct(F.flatten(F.array(*[F.transform(
        F.filter("properties", lambda p: (F.lower(p["name"]) == name.lower()) & non_blank(p["value"])),
        lambda p: cell(c, p["value"])) for c, name in keys.items()])))
    rows = table.withColumn("_named", named).filter(F.size("_named") > 0).withColumn("_cell", F.get("_named", 0))
    have = devices.select("resource_id", held.alias("_held")).select("resource_id", "_held", F.explode("_held").alias("_cell"))
    found = have.join(rows, "_cell").filter(F.forall("_named", lambda x: F.array_contains("_held", x)))
    best = [F.col(c).asc_nulls_last() for c in (*order, *(c for c in table.columns if c not in order))]
    place = F.row_number().over(Window.partitionBy("resource_id").orderBy(*best))
    return found.select("resource_id", place.alias("position"), *table.columns)


@dataclass(frozen=True)
class Property:
    """A declared property: list properties collect values, overwrite
    properties let a later rule replace an earlier value."""

    name: str
    is_list: bool = False
    overwrite: bool = False


#: A device's properties while its rules run: lower-case names, each with its values.
Values = dict[str, list[str]]
MAX_LIST_ITEMS = 100
MAX_REPLACEMENTS = 100
_REFERENCE = re.compile("%(?=([^%]*)%)")


@dataclass(frozen=True)
class SettingsRules:
    """A rule file: the keys of each section, the sections' order and the properties that
    may be set. ``before(section, values)`` runs before each section and skips it if it
    returns true; ``after(section, values)`` runs after it and may change the values."""

    sections: dict[str, dict[str, str]]
    priority: tuple[str, ...]
    properties: tuple[Property, ...]
    before: Callable[[str, Values], bool] | None = None
    after: Callable[[str, Values], None] | None = None

    def start(self, own: Iterable[tuple[str, str]]) -> Values:
        """A device's own properties; a repeated name makes a list, and so do the numbered
        variables of a list property, up to the first gap."""
        values: Values = {}
        for name, value in own:
            if name and value and value.strip():
                _append(values, name.lower(), value.strip())
        for p in self.properties:
            if p.is_list:
                for item in _numbered(p.name.lower(), lambda name: values.get(name, [""])[0]):
                    _append(values, p.name.lower(), item)
        return values

    def run(self, own: Iterable[tuple[str, str]]) -> Values:
        """The values of a device's properties after all rules."""
        values = self.start(own)
        lists = {p.name.lower() for p in self.properties if p.is_list}
        for entry in self.priority:
            found = list(values.get(entry.lower(), ()))
            if entry.lower() == "defaultgateway":
                gateways = self.sections.get("defaultgateway", {})
                names = [gateways[g.lower()] for g in found if gateways.get(g.lower())]
            else:
                names = found if found or entry.lower() in lists else [entry]
            for name in names:
                self._apply(name, values, ())
        return values

    def _apply(self, section: str, values: Values, within: tuple[str, ...]) -> None:
        keys = self.sections.get(section.lower().strip(), {})
        if section.lower() in within or (self.before and self.before(section, values)):
            return
        for link in ("subsection", "sqldefault"):
            if keys.get(link):
                self._apply(substitute_values(keys[link], values), values, (*within, section.lower()))
        if not keys.get("sqlserver") and not keys.get("webservice"):
            for p in self.properties:
                name = p.name.lower()
                if p.is_list:
                    for item in _numbered(name, lambda key: keys.get(key, "")):
                        _append(values, name, substitute_values(item, values))
                elif keys.get(name) and (p.overwrite or not values.get(name)):
                    values[name] = [substitute_values(keys[name], values)]
        if self.after:
            self.after(section, values)


def _append(values: Values, name: str, value: str) -> None:
    """Add a value to a list that lacks it, whatever its case."""
    items = values.setdefault(name, [])
    if value.lower() not in [i.lower() for i in items]:
        items.append(value)


def _numbered(name: str, look: Callable[[str], str]) -> Iterator[str]:
    """The values of name1 (or name001), name2 and so on up to the first gap."""
    for i in range(1, MAX_LIST_ITEMS + 1):
        value = look(f"{name}{i}") or look(f"{name}{i:03d}")
        if not value:
            return
        yield value


def substitute_values(text: str, values: Values) -> str:
    """Replace each %name% by the property's first value, also within what came in by a
    replacement. Unknown names stay."""
    for _ in range(MAX_REPLACEMENTS):
        known = next((m for m in _REFERENCE.finditer(text) if values.get(m[1].lower())), None)
        if known is None:
            break
        text = text[:known.start()] + values[known[1].lower()][0] + text[known.end(1) + 1:]
    return text.strip()


def settings_rules(lines: DataFrame, properties: DataFrame, **hooks: Callable) -> SettingsRules:
    """Read a rule file given as rows (line, section, key, value) and its declared
    properties (position, name, is_list, overwrite). The first key of a name counts in each
    section; the order of sections is the key Priority of the section Settings. A rule
    file is one document that people write, so the driver can hold it."""
    sections: dict[str, dict[str, str]] = {}
    for _, section, key, value in sorted(lines.select("line", "section", "key", "value").collect()):
        sections.setdefault(section.lower().strip(), {}).setdefault(key.lower().strip(), (value or "").strip())
    declared = sorted(properties.select("position", "name", "is_list", "overwrite").collect())
    priority = sections.get("settings", {}).get("priority", "").split(",")
    return SettingsRules(sections, tuple(e.strip() for e in priority if e.strip()),
                         tuple(Property(name, bool(many), bool(last)) for _, name, many, last in declared), **hooks)


def resolve_settings(devices: DataFrame, rules: SettingsRules) -> DataFrame:
    """Apply rule sections in priority order to each device's properties.

    ``devices`` has resource_id and properties, an array of (name, value). An
    entry of the priority list that names a property the device has gives the
    sections named by its values, in their order; DefaultGateway looks each
    gateway up in the section of that name; any other entry is a section itself.
    A section first runs the sections it refers to, then sets the declared
    properties: the first value stays unless the property may be overwritten,
    and lists grow. Values set earlier decide about later sections and fill
    %name% references. Sections that refer to a database or web service set
    nothing of their own.

    Returns the declared properties: resource_id, name, position (from 1, for the
    items of lists) and value. A device's rules depend on nothing but its own row, so
    the fleet's table is read once, in batches, and never shuffled or rewritten.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for device, names, values in zip(*(column.to_pylist() for column in batch.columns)):
                found = rules.run(zip(names or (), values or ()))
                rows += [(device, p.name, i, value) for p in rules.properties
                         for i, value in enumerate(found.get(p.name.lower(), ())[:None if p.is_list else 1], 1)]
            columns = zip(*rows) if rows else ((), (), (), ())
            types = (pa.int64(), pa.string(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["resource_id", "name", "position", "value"])

    part = lambda field: F.transform("properties", lambda p: p[field]).alias(field)
    return devices.select("resource_id", part("name"), part("value")).mapInArrow(
        run, "resource_id long, name string, position int, value string")


def resolve_task_sequences(devices: DataFrame, sequences: DataFrame, images: DataFrame, deploy_root: str) -> DataFrame:
    """Each device's task sequence, operating-system image and type of deployment.

    ``devices`` has resource_id, sequence_id and is_winpe; ``sequences`` sequence_id, name,
    template, groups, steps (name, type) and variables (name, value); ``images`` guid, name,
    image_index, build, platform, image_file and boot_server. Sequences without a step
    that installs or upgrades a system restore user state (StateRestore) if they have
    that group, else replace a computer (REPLACE) by their template or a capturing step,
    else they are CUSTOM. The others make a NEWCOMPUTER from the boot environment, else an
    UPGRADE if they say so, else a REFRESH. Image paths that begin with a dot lie on the
    image's boot server or, without one, on the deployment share. Devices whose sequence
    is unknown keep their row with nulls. Names compare without case.
    """
    def has(items: str, field: str | None, *names: str) -> Column:
        value = lambda x: F.lower(x[field] if field else x)
        return F.coalesce(F.exists(items, lambda x: value(x).isin([n.lower() for n in names])), F.lit(False))

    kind = (F.when(has("steps", "type", "InstallOS", "UpgradeOS"), F.when(has("variables", "name", "IsOSUpgrade"), "UPGRADE").otherwise("REFRESH"))
            .when(has("groups", None, "State Restore"), "StateRestore")
            .when(F.lower("template").eqNullSafe("clientreplace.xml") | has("steps", "name", "Capture User State"), "REPLACE")
            .otherwise("CUSTOM"))
    known = sequences.select(F.upper(F.trim("sequence_id")).alias("sequence_id"), F.col("name").alias("sequence_name"),
                             kind.alias("_kind"), F.upper(filled_value(F.col("variables"), "OSGUID")).alias("_guid"))
    file = F.coalesce("image_file", F.lit("."))
    share = F.when(non_blank(F.col("boot_server")), F.concat(F.lit("\\\\"), F.trim("boot_server"), F.lit("\\REMINST"))).otherwise(
        deploy_root.rstrip("\\"))
    path = F.when(file.startswith("."), F.concat(share, F.substring(file, 2, 1 << 30))).otherwise(file)
    systems = images.select(F.upper("guid").alias("_guid"), F.col("name").alias("image_name"), "image_index", "build", "platform",
                            path.alias("install_path"))
    installs = F.col("_kind").isin("UPGRADE", "REFRESH")
    return (devices.select("resource_id", F.upper(F.trim("sequence_id")).alias("sequence_id"), "is_winpe")
            .join(known, "sequence_id", "left").join(systems, "_guid", "left")
            .select("resource_id", "sequence_id", "sequence_name",
                    F.when(installs & F.col("is_winpe"), "NEWCOMPUTER").otherwise(F.col("_kind")).alias("deployment_type"),
                    *[F.when(installs, F.col(c)).alias(c) for c in systems.columns[1:]]))


def prepare_deployments(devices: DataFrame, names: DataFrame, sequences: DataFrame, resolved: DataFrame,
                        looked_up: DataFrame) -> DataFrame:
    """One row per device with all that its deployment needs, and ``problem``: no_name,
    duplicate_name, no_sequence or no_image, the first that applies, or null.

    ``names`` has computer_name, join_type and join_target, ``sequences`` the results of
    resolve_task_sequences, ``resolved`` those of resolve_settings and ``looked_up`` the rows
    of the settings store by position. The rules' time zone goes before the store's, and the
    store's roles are added to the rules'.
    """
    def values(name: str) -> Column:
        items = F.collect_list(F.when(F.lower("name") == name, F.struct("position", "value")))
        return F.transform(F.array_sort(items), lambda x: x["value"])

    ruled = resolved.groupBy("resource_id").agg(values("timezone").alias("_zones"), values("role").alias("_roles"),
                                                values("packages").alias("packages"))
    filled = lambda c: F.transform(F.array_sort(F.collect_list(F.when(non_blank(F.col(c)), F.struct("position", F.col(c).alias("value"))))),
                                   lambda x: x["value"])
    stored = looked_up.groupBy("resource_id").agg(filled("time_zone").alias("_stored_zones"), filled("role").alias("_stored_roles"))
    known = devices.join(names, "resource_id", "left")
    named = known.groupBy(F.lower("computer_name").alias("_name")).agg(F.count("*").alias("_same"))
    none = F.array().cast("array<string>")
    images = F.col("deployment_type").isin("NEWCOMPUTER", "REFRESH", "UPGRADE")
    problem = (F.when(F.col("computer_name").isNull(), "no_name").when(F.col("_same") > 1, "duplicate_name")
               .when(F.col("deployment_type").isNull(), "no_sequence").when(images & F.col("install_path").isNull(), "no_image"))
    return (known.withColumn("_name", F.lower("computer_name")).join(named, "_name", "left")
            .join(sequences, "resource_id", "left").join(ruled, "resource_id", "left").join(stored, "resource_id", "left")
            .select("resource_id", "computer_name", "join_type", "join_target", "deployment_type", "install_path",
                    F.coalesce(F.get("_zones", 0), F.get("_stored_zones", 0)).alias("time_zone"),
                    F.array_distinct(F.concat(F.coalesce("_roles", none), F.coalesce("_stored_roles", none))).alias("roles"),
                    F.coalesce("packages", none).alias("packages"), problem.alias("problem")))
