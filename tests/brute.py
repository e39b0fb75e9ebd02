"""Plain-Python versions of the topic jobs, used as brute-force references in tests."""

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq

BIRTH = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$")


def records(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def utf8(b):
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return None


def field(obj, name):
    if name not in obj or obj[name] is None:
        return None
    v = obj[name]
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def birth_ms(text):
    if text is None or not BIRTH.match(text):
        return None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z")
    except ValueError:
        return None
    return round(t.timestamp() * 1000)


def person(value):
    """(firstName, lastName, birth instant in ms, is_object)."""
    text = None if value is None else value.decode("utf-8", "replace")
    try:
        obj = json.loads(text) if text else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None, None, None, False)
    return (field(obj, "firstName"), field(obj, "lastName"), birth_ms(field(obj, "birthDate")), True)


def word_counts(recs):
    c = Counter()
    for r in recs:
        if r["value"] is not None:
            c.update(r["value"].decode("utf-8", "replace").split(" "))
    return c


def normalized_word_counts(recs):
    c = Counter()
    for r in recs:
        text = None if r["value"] is None else utf8(r["value"])
        if text is not None:
            c.update(w.lower() for w in re.split(r"[ \t\n\r\f\v]+", text) if w)
    return c


def high_marks(recs):
    out, best = {}, {}
    for r in sorted(recs, key=lambda r: (r["partition"], r["offset"])):
        p = r["partition"]
        out[(p, r["offset"])] = best.get(p)
        if best.get(p) is None or r["timestamp"] > best[p]:
            best[p] = r["timestamp"]
    return out


def is_late(r, marks):
    m = marks[(r["partition"], r["offset"])]
    return m is not None and r["timestamp"] < m - dt.timedelta(days=1)


def terminal_sessions(recs, gap=dt.timedelta(minutes=10)):
    """(terminal, start, end, messages, words) of every session, record by record."""
    terminals = {}
    for r in {(r["partition"], r["key"], r["value"], r["timestamp"]) for r in recs if r["key"] is not None}:
        text = None if r[2] is None else utf8(r[2])
        words = len([w for w in re.split(r"[ \t\n\r\f\v]+", text or "") if w])
        terminals.setdefault(r[1].decode("utf-8", "replace"), []).append((r[3], words))
    out = []
    for terminal, found in terminals.items():
        found.sort()
        start = 0
        for i in range(1, len(found) + 1):
            if i == len(found) or found[i][0] - found[i - 1][0] > gap:
                out.append((terminal, found[start][0], found[i - 1][0], i - start, sum(w for _, w in found[start:i])))
                start = i
    return out


def hourly_words(recs, delay=dt.timedelta(days=1)):
    """(hour start, word) to [occurrences, messages] of every closed hour, record by record."""
    marks, last = high_marks(recs), {}
    for r in recs:
        last[r["partition"]] = max(r["timestamp"], last.get(r["partition"], r["timestamp"]))
    on_time = {(r["partition"], r["key"], r["value"], r["timestamp"]) for r in recs
               if (m := marks[r["partition"], r["offset"]]) is None or r["timestamp"] >= m - delay}
    out = {}
    for _, _, value, when in on_time:
        hour = when.replace(minute=0, second=0, microsecond=0)
        if min(last.values()) < hour + dt.timedelta(hours=1) + delay:
            continue
        words = Counter(w.lower() for w in re.split(r"[ \t\n\r\f\v]+", (value and utf8(value)) or "") if w)
        for word, n in words.items():
            count = out.setdefault((hour, word), [0, 0])
            count[0] += n
            count[1] += 1
    return out
