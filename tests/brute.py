"""Plain-Python statements of the lake's rules, used to check the Spark jobs
on small inputs. Slow and single-process on purpose: one document at a time."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

HOUR_RE = re.compile(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}| \d{2}:\d{2}:\d{2})\Z")


def parse_hour(text):
    if not isinstance(text, str) or not HOUR_RE.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("T", " ") + (":00" if len(text) == 16 else ""))
    except ValueError:
        return None


def latest_runs(docs):
    """docs: iterable of dicts with doc_id, location_id, run_date, fetched_at, payload."""
    best = {}
    for d in docs:
        if d["payload"] is None or d["payload"] == "":
            continue
        k = (d["location_id"], d["run_date"])
        if k not in best or (d["fetched_at"], d["doc_id"]) > (best[k]["fetched_at"], best[k]["doc_id"]):
            best[k] = d
    return best


def _is_number(v):
    return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))


def shape_problem(payload):
    try:
        obj = json.loads(payload)
    except (ValueError, TypeError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    h = obj.get("hourly")
    if not isinstance(h, dict):
        return "no_hourly", None
    arrs = [h.get("time"), h.get("temperature_2m"), h.get("relativehumidity_2m")]
    if any(not isinstance(a, list) for a in arrs):
        return "missing_array", None
    if any(len(a) == 0 for a in arrs):
        return "empty", None
    if len({len(a) for a in arrs}) > 1:
        return "ragged", None
    if not all(_is_number(v) for a in arrs[1:] for v in a):
        return "bad_value", None
    if any(parse_hour(t) is None for t in arrs[0]):
        return "bad_time", None
    return None, arrs


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def gate(payload):
    """(reason or None, readings as (pos, timestamp, temperature, humidity))."""
    problem, arrs = shape_problem(payload)
    if problem:
        return "shape", []
    times, temps, hums = arrs
    if any(_missing(t) or _missing(h) for t, h in zip(temps, hums)):
        return "null", []
    if any(not (0 <= h <= 100) for h in hums):
        return "humidity", []
    return None, [(i, parse_hour(t), float(v), float(h)) for i, (t, v, h) in enumerate(zip(times, temps, hums))]


def silver(docs):
    out = []
    for (loc, run), d in latest_runs(docs).items():
        reason, rows = gate(d["payload"])
        out += [(loc, run, *r) for r in rows]
    return out


def gold(silver_rows):
    groups = {}
    for loc, run, pos, ts, t, h in silver_rows:
        groups.setdefault((loc, run, ts.date()), []).append((t, h))
    return {k: (sum(t for t, _ in v) / len(v), min(t for t, _ in v), max(t for t, _ in v),
                sum(h for _, h in v) / len(v)) for k, v in groups.items()}


def hourly_first_wins(silver_rows):
    table = {}
    for loc, run, pos, ts, t, h in sorted(silver_rows, key=lambda r: (r[1], r[2])):
        table.setdefault((loc, ts), (t, h))
    return table


def daily_last_wins(gold_rows):
    table = {}
    for (loc, run, day), measures in sorted(gold_rows.items(), key=lambda kv: kv[0][1]):
        table[(loc, day)] = measures
    return table
