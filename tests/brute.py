"""Plain-Python versions of some operators, written from their definitions, to
check the Spark jobs row by row on small tables."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def latest(rows: list[dict]) -> dict[int, dict]:
    out: dict[int, dict] = {}
    for r in rows:
        cur = out.get(r["resource_id"])
        if cur is None or r["collected_at"] > cur["collected_at"]:
            out[r["resource_id"]] = r
    return out


def variables(entries) -> dict[str, str | None]:
    m: dict[str, str | None] = {}
    for e in entries or []:
        if e["name"] is not None and e["name"].lower() not in m:
            m[e["name"].lower()] = e["value"]
    return m


def substitute(template: str, vars_: dict[str, str | None], limit: int = 100) -> str:
    """Scan for %name%; replace a name with a non-empty value and rescan from
    the start, else resume at the closing '%'."""
    text, done, pos = template, 0, 0
    while done < limit:
        i = text.find("%", pos)
        if i < 0:
            break
        j = text.find("%", i + 1)
        if j < 0:
            break
        v = vars_.get(text[i + 1:j].lower())
        if v:
            text = text[:i] + v + text[j + 1:]
            done += 1
            pos = 0
        else:
            pos = j
    return text.strip()


def numbered_list(vars_: dict[str, str | None], base: str = "applications") -> list[str]:
    out: list[str] = []
    for k in range(1, 1000):
        v = vars_.get(f"{base}{k:03d}")
        if v is None:
            v = vars_.get(f"{base}{k}")
        if v is None or v.strip() == "":
            break
        if v not in out:
            out.append(v)
    return out


def network(adapters) -> tuple[list, list, list]:
    ips, macs, gws = [], [], []
    for a in adapters or []:
        if a["ip_enabled"] is not True:
            continue
        for ip in a["ips"] or []:
            if ip is None or ip.strip() == "" or ip == "0.0.0.0" or ip.startswith("169.254"):
                continue
            if ip not in ips:
                ips.append(ip)
        m = a["mac"]
        if m is not None and m.strip() != "" and m not in macs:
            macs.append(m)
        for g in a["gateways"] or []:
            if g is not None and g.strip() != "" and g not in gws:
                gws.append(g)
    return ips, macs, gws


TRACE = re.compile(r"<!\[LOG\[(.*?)\]LOG\]!><([^>]*)>", re.S)


def trace_records(text: str):
    for n, m in enumerate(TRACE.finditer(text), start=1):
        attrs = dict(re.findall(r'(\w+)="([^"]*)"', m.group(2)))
        ts = bias = None
        t, d = attrs.get("time"), attrs.get("date")
        tm = re.match(r"^(\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d{1,6}))?([+-]\d+)$", t or "")
        dm = re.match(r"^(\d{1,2})-(\d{1,2})-(\d{4})$", d or "")
        if tm:
            bias = int(tm.group(5))
        if tm and dm:
            try:
                frac = (tm.group(4) or "0").ljust(6, "0")
                ts = dt.datetime(int(dm.group(3)), int(dm.group(1)), int(dm.group(2)), int(tm.group(1)),
                                 int(tm.group(2)), int(tm.group(3)), int(frac))
            except ValueError:
                ts = None

        def num(x):
            return int(x) if x is not None and re.fullmatch(r"\s*[+-]?\d+\s*", x) else None

        yield (n, m.group(1), ts, bias, attrs.get("component"), attrs.get("context"),
               num(attrs.get("type")), num(attrs.get("thread")), attrs.get("file"))


LEGACY = re.compile(r"^(.*)\$\$<([^<>]*)><([^<>]*)><thread=([^<>]*)>", re.S)


def legacy_records(text: str):
    for n, line in enumerate(text.split("\r\n"), start=1):
        m = LEGACY.match(line)
        if not m:
            continue
        msg = m.group(1)
        if msg.endswith(" "):
            msg = msg[:-1]
        sev = 1
        for prefix, level in (("ERROR: ", 3), ("WARNING: ", 2), ("VERBOSE: ", 0)):
            if msg[:len(prefix)].upper() == prefix:
                sev, msg = level, msg[len(prefix):]
                break
        src = m.group(2)
        script, comp = (src.split(":", 1) + [None])[:2] if ":" in src else (src, None)
        sm = re.match(r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d{1,6}))?$", m.group(3))
        ts = None
        if sm:
            try:
                ts = dt.datetime(int(sm.group(3)), int(sm.group(1)), int(sm.group(2)), int(sm.group(4)),
                                 int(sm.group(5)), int(sm.group(6)), int((sm.group(7) or "0").ljust(6, "0")))
            except ValueError:
                ts = None
        thread = int(m.group(4)) if re.fullmatch(r"\s*[+-]?\d+\s*", m.group(4)) else None
        yield (n, msg, ts, script, comp, sev, thread)
