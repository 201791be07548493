"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ci(col: Column | str) -> Column:
    """Case-folded form of a text column, for comparisons that ignore case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def ci_eq(a: Column, b: Column) -> Column:
    return F.lower(a) == F.lower(b)


def is_blank(col: Column) -> Column:
    """Null, empty or only spaces."""
    return col.isNull() | (F.trim(col) == F.lit(""))


def non_blank(col: Column) -> Column:
    return col.isNotNull() & (F.trim(col) != F.lit(""))


def major_version(version: Column) -> Column:
    """Text before the first dot, or the whole text; null stays null."""
    return F.substring_index(version, ".", 1)


def version_parts(version: Column) -> Column:
    """Dotted version as an array of integers; a non-integer part becomes null.

    Arrays compare element by element and a shorter prefix sorts lower, so
    ``version_parts('10.0') > version_parts('9.9')``.
    """
    return F.transform(F.split(version, r"\."), lambda p: p.try_cast("bigint"))


def dn_parent(dn: Column) -> Column:
    """Distinguished name of the parent: the text after the first comma that a
    backslash does not escape."""
    return F.regexp_extract(dn, r"^(?:\\.|[^\\,])*,(.*)$", 1)


def guid_text(raw: Column) -> Column:
    """Upper-case GUID text of 16 GUID bytes: the first three groups are
    little-endian, the last two are in byte order."""
    h = F.upper(F.hex(raw))

    def byte(i: int) -> Column:
        return F.substring(h, 2 * i + 1, 2)

    return F.when(
        F.length(raw) == 16,
        F.concat(
            byte(3), byte(2), byte(1), byte(0), F.lit("-"),
            byte(5), byte(4), F.lit("-"),
            byte(7), byte(6), F.lit("-"),
            byte(8), byte(9), F.lit("-"),
            F.substring(h, 21, 12),
        ),
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order``.

    ``row_number() == 1`` lets Spark plan a partial window group limit before
    the shuffle, so each task ships at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_snapshot(inventory: DataFrame) -> DataFrame:
    """Each device's latest inventory snapshot (largest ``collected_at``).

    Rows equal in ``resource_id`` and ``collected_at`` are copies, so any one
    of them is the snapshot.
    """
    return latest_per_key(inventory, ["resource_id"], [F.col("collected_at").desc()])


def first_by_position(arr: Column, pred) -> Column:
    """First element of ``arr`` for which ``pred`` holds, else null."""
    return F.get(F.filter(arr, pred), 0)


def distinct_in_order(arr: Column) -> Column:
    """Distinct elements, the first occurrence keeping its position."""
    return F.array_distinct(arr)


def _int_part(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def wallclock(text: Column, pattern: str, order: str) -> Column:
    """Parse wall-clock text into ``TIMESTAMP_NTZ`` without any time zone.

    ``pattern`` is a regular expression with one group per field and ``order``
    names the fields in group order: ``y M d h m s`` where ``s`` may carry a
    fraction. Text that does not match, or an impossible date, gives null.
    """
    fields = order.split()
    idx = {f: i + 1 for i, f in enumerate(fields)}
    sec = F.regexp_extract(text, pattern, idx["s"]).try_cast("decimal(16,6)")
    return F.try_make_timestamp_ntz(
        _int_part(text, pattern, idx["y"]),
        _int_part(text, pattern, idx["M"]),
        _int_part(text, pattern, idx["d"]),
        _int_part(text, pattern, idx["h"]),
        _int_part(text, pattern, idx["m"]),
        sec,
    )


DMTF_PATTERN = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2}(?:\.\d{1,6})?)"


def dmtf_wallclock(text: Column) -> Column:
    """DMTF datetime text ``yyyyMMddHHmmss.ffffff±mmm`` as wall-clock time; the
    offset is ignored."""
    return wallclock(text, DMTF_PATTERN, "y M d h m s")


def first_value_by_name(entries: Column, name: str) -> Column:
    """Value of the first ``{name, value}`` entry whose name equals ``name``
    ignoring case."""
    hit = F.filter(entries, lambda e: F.lower(e["name"]) == F.lit(name.lower()))
    return F.get(hit, 0)["value"]


def filled_value(entries: Column, name: str) -> Column:
    """Trimmed value of the first ``{name, value}`` entry of that name, ignoring
    case, that isn't blank."""
    hit = F.filter(entries, lambda e: (F.lower(e["name"]) == F.lit(name.lower())) & non_blank(e["value"]))
    return F.trim(F.get(hit, 0)["value"])


def order_report(df: DataFrame, keys: list[tuple[str, str]], tie_breakers: list[str]) -> DataFrame:
    """Order a report as its last step: ``keys`` are (column, 'asc'|'desc')
    with mixed directions, then unique tie-breaker columns so the order is
    total and does not depend on partitioning."""
    order = [F.col(c).desc_nulls_last() if d.lower() == "desc" else F.col(c).asc_nulls_first() for c, d in keys]
    return df.orderBy(*order, *[F.col(c).asc() for c in tie_breakers])
