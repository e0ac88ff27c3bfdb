"""A plain-Python statement of the load rules, used as a brute-force check.

It works on lists of dicts and is written from the rules, not from the Spark
code: exact copies count once; a key is left alone when its history has a
null-flag row or two open rows, or the snapshot has two different rows for
it; new keys go to inserts then updates, each in key order, after the
largest existing key.
"""

from __future__ import annotations

OPEN_END = "9999-12-31 23:59:59"
META = ("sk_id", "effective_date", "expiration_date", "flag")


def _freeze(v):
    if isinstance(v, list):
        return ("__list__", tuple(_freeze(x) for x in v))
    if isinstance(v, dict):
        return ("__dict__", tuple((k, _freeze(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return ("__dict__", tuple((k, _freeze(x)) for k, x in v.asDict().items()))
    return v


def freeze_row(row: dict, cols) -> tuple:
    return tuple(_freeze(row[c]) for c in cols)


def distinct(rows: list[dict], cols) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = freeze_row(r, cols)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def key_of(row: dict, keys) -> tuple:
    return tuple(row[k] for k in keys)


def sort_key(k: tuple) -> tuple:
    return tuple((x is not None, x) for x in k)


def apply(history, snapshot, keys, tracked, payload, as_of, equal=None):
    """The next history after applying ``snapshot`` at ``as_of``; also the labels."""
    cols = list(payload) + list(META)
    hist = distinct(history, cols)
    snap = distinct(snapshot, payload)
    equal = equal or (lambda a, b: all(_freeze(a[c]) == _freeze(b[c]) for c in tracked))
    by_key_snap: dict[tuple, list[dict]] = {}
    for r in snap:
        by_key_snap.setdefault(key_of(r, keys), []).append(r)
    by_key_hist: dict[tuple, list[dict]] = {}
    for r in hist:
        if r["flag"] is not False:
            by_key_hist.setdefault(key_of(r, keys), []).append(r)
    alone = set()
    for k, rows in by_key_hist.items():
        if any(r["flag"] is None for r in rows) or sum(r["flag"] is True for r in rows) > 1:
            alone.add(k)
    for k, rows in by_key_snap.items():
        if len(rows) > 1:
            alone.add(k)
    m = max((r["sk_id"] for r in hist), default=0) or 0
    out = [dict(r) for r in hist if r["flag"] is False]
    labels = {}
    inserts, updates = [], []
    for k in set(by_key_hist) | set(by_key_snap):
        if k in alone:
            labels[k] = "SKIPPED"
            out += [dict(r) for r in by_key_hist.get(k, [])]
            continue
        h = by_key_hist.get(k, [None])[0]
        s = by_key_snap.get(k, [None])[0]
        if h is not None and s is not None and equal(h, s):
            labels[k] = "NOCHANGE"
            out.append(dict(h))
        elif s is None:
            labels[k] = "DELETE"
            out.append({**h, "expiration_date": as_of, "flag": False})
        elif h is None:
            labels[k] = "INSERT"
            inserts.append(s)
        else:
            labels[k] = "UPDATE"
            out.append({**h, "expiration_date": as_of, "flag": False})
            updates.append(s)
    n = m
    for group in (inserts, updates):
        for s in sorted(group, key=lambda r: sort_key(key_of(r, keys))):
            n += 1
            out.append(
                {**{c: s[c] for c in payload}, "sk_id": n, "effective_date": as_of,
                 "expiration_date": OPEN_END, "flag": True}
            )
    return out, labels


def initial(snapshot, keys, tracked, payload, as_of):
    out, _ = apply([], snapshot, keys, tracked, payload, as_of)
    return out


def counts(labels: dict) -> dict:
    out = {a: 0 for a in ("NOCHANGE", "INSERT", "UPDATE", "DELETE", "SKIPPED")}
    for a in labels.values():
        out[a] += 1
    return out


def parse_key(text, trim=" \t"):
    if text is None:
        return None
    t = text.strip(trim)
    if 1 <= len(t) <= 18 and all("0" <= ch <= "9" for ch in t):
        return int(t)
    return None


def parse_csv_line(line: str) -> list:
    """Fields of one CSV line, split at commas with no quote open.

    A field that is one quoted text loses its quotes, and ``""`` in it is a quote; an empty unquoted
    field is None.  A last quote without a partner opens nothing.
    """
    fields, field, quoted = [], "", False
    for i, c in enumerate(line):
        if c == "," and not quoted:
            fields.append(field)
            field = ""
            continue
        if c == '"':
            quoted = not quoted and '"' in line[i + 1 :]
        field += c
    return [_without_quotes(f) for f in [*fields, field]]


def _without_quotes(field: str):
    inner = field[1:-1].replace('""', "")
    if len(field) >= 2 and field[0] == field[-1] == '"' and '"' not in inner:
        return field[1:-1].replace('""', '"')
    return field or None


def bag(rows, cols):
    """Rows as a multiset of frozen tuples (dicts or Spark rows)."""
    from collections import Counter

    return Counter(freeze_row(r if isinstance(r, dict) else r.asDict(), cols) for r in rows)
