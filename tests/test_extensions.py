"""Placeholders, wider tracking, employer spellings and the month report, against plain-Python statements of their rules."""

import unicodedata
from collections import defaultdict
from datetime import datetime

import pytest

from tests import model
from tests.test_series import HIST_COLS, PAYLOAD, _rows, staff_inputs
from versiontrail.plans import early_facts


@pytest.fixture(params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def with_placeholders(folder):
    rows, typed, loads = staff_inputs(folder)
    rows = model.distinct(rows, HIST_COLS)
    facts = defaultdict(set)
    for r in _rows(folder, "SELECT DISTINCT snap_id, emp_id FROM '{path}/assignment_snapshots.parquet'"):
        facts[r["snap_id"]].add(r["emp_id"])
    waiting = {}
    for load in loads:
        k, t = load["snap_id"], load["as_of"]
        held = {r["id"] for r in rows if r["flag"] is not False} | set(waiting)
        top = max(r["sk_id"] for r in [*rows, *waiting.values()])
        for n, i in enumerate(sorted(facts[k] - held - {None}), top + 1):
            waiting[i] = {**dict.fromkeys(PAYLOAD), "id": i, "sk_id": n, "effective_date": t, "expiration_date": model.OPEN_END, "flag": True}
        landed = defaultdict(list)
        for r in model.distinct(typed.get(k, []), PAYLOAD):
            landed[r["id"]].append(r)
        for i in [i for i in waiting if len(landed[i]) == 1]:
            rows.append({**waiting.pop(i), **landed[i][0]})
        top = max(r["sk_id"] for r in [*rows, *waiting.values()])
        before = {r["sk_id"] for r in rows}
        largest = max(before)
        rows, _ = model.apply(rows, typed.get(k, []), ["id"], ["company", "role"], PAYLOAD, t)
        rows = [r if r["sk_id"] in before else {**r, "sk_id": r["sk_id"] - largest + top} for r in rows]
    return [{**r, "inferred": False} for r in rows] + [{**r, "inferred": True} for r in waiting.values()]


def test_unknown_employees_get_placeholders(spark, folder):
    got = early_facts.early_facts_load(spark, folder).collect()
    assert model.bag(got, [*HIST_COLS, "inferred"]) == model.bag(with_placeholders(folder), [*HIST_COLS, "inferred"])
