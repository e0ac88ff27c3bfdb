"""Chains of loads on the staff, assignment and contractor tables, against the model."""

import duckdb

from tests import model
from versiontrail import session
from versiontrail.plans import assignments, contractors, staff, staff_publish
from versiontrail.plans.series import run_chain, start_chain_from_snapshot
from versiontrail.spec import DimensionSpec

HIST_COLS = ["id", "first_name", "last_name", "company", "role", "sk_id", "effective_date", "expiration_date", "flag"]
PAYLOAD = HIST_COLS[:5]


def _rows(path, sql):
    con = duckdb.connect()
    rel = con.execute(sql.format(path=path))
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def staff_inputs(folder):
    hist = _rows(folder, "SELECT * FROM '{path}/staff_history.parquet'")
    snaps = _rows(folder, "SELECT * FROM '{path}/staff_snapshots.parquet'")
    loads = _rows(folder, "SELECT snap_id, as_of FROM '{path}/snapshot_loads.parquet' ORDER BY snap_id")
    typed = {}
    for r in snaps:
        key = model.parse_key(r["id"])
        if key is not None:
            typed.setdefault(r["snap_id"], []).append({**{c: r[c] for c in PAYLOAD}, "id": key})
    return hist, typed, loads


def model_series(hist, typed, loads, upto=None):
    labels_per_load = []
    for load in loads:
        if upto is not None and load["snap_id"] > upto:
            break
        hist, labels = model.apply(hist, typed.get(load["snap_id"], []), ["id"], ["company", "role"], PAYLOAD, load["as_of"])
        labels_per_load.append((load["snap_id"], labels))
    return hist, labels_per_load


def test_series_matches_model(spark, tiny):
    hist, typed, loads = staff_inputs(tiny)
    expected, labels = model_series(hist, typed, loads)
    got = staff.apply_snapshot_series(spark, tiny).collect()
    assert model.bag(got, HIST_COLS) == model.bag(expected, HIST_COLS)
    counts = {(r["snap_id"], r["Action"]): r["n"] for r in staff.action_counts(spark, tiny).collect()}
    for k, lab in labels:
        for a, n in model.counts(lab).items():
            assert counts[(k, a)] == n


def test_series_laws_on_odd_tables(spark, odd):
    hist, typed, loads = staff_inputs(odd)
    expected, _ = model_series(hist, typed, loads)
    got = staff.apply_snapshot_series(spark, odd).collect()
    assert model.bag(got, HIST_COLS) == model.bag(expected, HIST_COLS)
    sks = [r["sk_id"] for r in got]
    assert len(sks) == len(set(sks))
    assert {r["sk_id"] for r in hist} <= set(sks)


def test_rebuild_from_snapshots_matches_model(spark, tiny):
    _, typed, loads = staff_inputs(tiny)
    expected, _ = model_series([], typed, loads)
    got = staff.history_rebuild_from_snapshots(spark, tiny).collect()
    assert model.bag(got, HIST_COLS) == model.bag(expected, HIST_COLS)
    assert sorted(r["sk_id"] for r in got) == list(range(1, len(got) + 1))


def test_company_flows_match_model(spark, tiny):
    hist, typed, loads = staff_inputs(tiny)
    expected = {}
    for load in loads:
        before = hist
        hist, labels = model.apply(hist, typed.get(load["snap_id"], []), ["id"], ["company", "role"], PAYLOAD, load["as_of"])
        open_before = {(r["id"],): r for r in model.distinct(before, HIST_COLS) if r["flag"] is True}
        snap = {(r["id"],): r for r in model.distinct(typed.get(load["snap_id"], []), PAYLOAD)}
        for key, a in labels.items():
            k = load["snap_id"]
            if a == "INSERT":
                expected.setdefault((k, snap[key]["company"]), [0, 0, 0, 0])[0] += 1
            elif a == "DELETE":
                expected.setdefault((k, open_before[key]["company"]), [0, 0, 0, 0])[1] += 1
            elif a == "UPDATE" and open_before[key]["company"] != snap[key]["company"]:
                expected.setdefault((k, snap[key]["company"]), [0, 0, 0, 0])[2] += 1
                expected.setdefault((k, open_before[key]["company"]), [0, 0, 0, 0])[3] += 1
    got = {
        (r["snap_id"], r["company"]): [r["joiners"], r["leavers"], r["moved_in"], r["moved_out"]]
        for r in staff.company_flows(spark, tiny).collect()
    }
    assert got == expected


def test_staged_and_resumed_publishes_match_the_series(spark, tiny):
    hist, typed, loads = staff_inputs(tiny)
    three, _ = model_series(hist, typed, loads, upto=3)
    every, _ = model_series(hist, typed, loads)
    two, _ = model_series(hist, typed, loads, upto=2)
    staged = staff_publish.staged_publish(spark, tiny).collect()
    assert model.bag(staged, HIST_COLS) == model.bag(three, HIST_COLS)
    resumed = staff_publish.resume_interrupted_publish(spark, tiny).collect()
    assert model.bag(resumed, HIST_COLS) == model.bag(two, HIST_COLS)
    concurrent = staff_publish.concurrent_dimension_loads(spark, tiny).collect()
    assert model.bag(concurrent, HIST_COLS) == model.bag(every, HIST_COLS)


def test_assignment_series_matches_model(spark, tiny):
    rows = _rows(tiny, "SELECT * FROM '{path}/assignment_snapshots.parquet'")
    loads = _rows(tiny, "SELECT snap_id, as_of FROM '{path}/snapshot_loads.parquet' ORDER BY snap_id")
    payload = ["emp_id", "project_code", "alloc_pct", "skills", "site", "note"]
    keys, tracked = ["emp_id", "project_code"], ["alloc_pct", "skills", "site"]
    hist = []
    for load in loads:
        snap = [{c: r[c] for c in payload} for r in rows if r["snap_id"] == load["snap_id"]]
        hist, _ = model.apply(hist, snap, keys, tracked, payload, load["as_of"])
    got = assignments.assignment_history_series(spark, tiny).collect()
    cols = payload + list(model.META)
    assert model.bag(got, cols) == model.bag(hist, cols)


def test_contractor_series_matches_model(spark, tiny):
    lines = _rows(tiny, "SELECT * FROM '{path}/contractor_lines.parquet'")
    loads = _rows(tiny, "SELECT snap_id, as_of FROM '{path}/snapshot_loads.parquet' ORDER BY snap_id")
    parsed = parse_deliveries(lines)
    hist = []
    for load in loads:
        snap = [{c: r[c] for c in PAYLOAD} for r in parsed if r["snap_id"] == load["snap_id"]]
        hist, _ = model.apply(hist, snap, ["id"], ["company", "role"], PAYLOAD, load["as_of"])
    got = contractors.contractor_load_series(spark, tiny).collect()
    assert model.bag(got, HIST_COLS) == model.bag(hist, HIST_COLS)


def parse_deliveries(lines):
    """Brute-force reading of the contractor deliveries."""
    header = "id,first_name,last_name,company,role"
    out, seen = [], {}
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 and text.startswith("\ufeff"):
            text = text[1:]
        if text == "" or (r["line_no"] == 1 and text == header):
            continue
        fields = model.parse_csv_line(text)
        key = model.parse_key(fields[0], " ") if len(fields) == 5 else None
        if key is None:
            continue
        if (r["file_name"], text) in seen:
            continue
        seen[(r["file_name"], text)] = True
        out.append({"file_name": r["file_name"], "line_no": r["line_no"], "snap_id": r["snap_id"],
                    "id": key, "first_name": fields[1], "last_name": fields[2],
                    "company": fields[3], "role": fields[4]})
    return out


def test_csv_ingest_matches_brute_force(spark, tiny, odd):
    for folder in (tiny, odd):
        lines = _rows(folder, "SELECT * FROM '{path}/contractor_lines.parquet'")
        expected = parse_deliveries(lines)
        cols = ["file_name", "line_no", "snap_id", *PAYLOAD]
        got = contractors.csv_snapshot_ingest(spark, folder).collect()
        assert model.bag(got, cols) == model.bag(expected, cols)


def test_assignment_version_lookup_matches_model(spark, tiny):
    hist, typed, loads = staff_inputs(tiny)
    final, _ = model_series(hist, typed, loads)
    assign = _rows(tiny, "SELECT DISTINCT snap_id, emp_id, project_code, "
                         "strftime(snap_time, '%Y-%m-%d %H:%M:%S') AS t FROM '{path}/assignment_snapshots.parquet'")
    versions = model.distinct(final, HIST_COLS)
    expected = []
    for a in assign:
        hits = [v["sk_id"] for v in versions
                if v["id"] == a["emp_id"] and v["effective_date"] <= a["t"] < v["expiration_date"]]
        for sk in hits or [None]:
            expected.append({"snap_id": a["snap_id"], "emp_id": a["emp_id"], "project_code": a["project_code"], "sk_id": sk})
    cols = ["snap_id", "emp_id", "project_code", "sk_id"]
    got = staff.assignment_version_lookup(spark, tiny).collect()
    assert model.bag(got, cols) == model.bag(expected, cols)


def test_csv_scan_matches_brute_force(spark, tiny, odd):
    header = "id,first_name,last_name,company,role"
    cols = ["file_name", "line_no", "snap_id", "n_fields", *PAYLOAD]
    for folder in (tiny, odd):
        expected = []
        for r in _rows(folder, "SELECT * FROM '{path}/contractor_lines.parquet'"):
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if r["line_no"] == 1 and text.startswith("\ufeff"):
                text = text[1:]
            if text == "" or (r["line_no"] == 1 and text == header):
                continue
            fields = model.parse_csv_line(text)
            expected.append(dict(zip(cols, [r["file_name"], r["line_no"], r["snap_id"], len(fields),
                                            *(fields + [None] * 5)[:5]])))
        got = contractors.csv_scan(spark, folder).collect()
        assert model.bag(got, cols) == model.bag(expected, cols)


def test_more_loads_bring_no_more_passes(spark, monkeypatch):
    """Versions that stay as they are must not be written again for every load."""
    written, path = [], session.scratch_path
    monkeypatch.setattr(session, "scratch_path", lambda *a: written.append(a) or path(*a))
    used = []
    for n in (2, 5):
        frames = [spark.createDataFrame([(1, "x"), (2, "y" * k)], "id int, company string") for k in range(n + 1)]
        chain = start_chain_from_snapshot(frames[0], DimensionSpec(tracked=("company",)), "2024-01-01 00:00:00")
        written.clear()
        run_chain(chain, [(k, f, f"2024-02-0{k} 00:00:00") for k, f in enumerate(frames[1:], 1)])
        used.append(len(written))
        assert sorted(r["sk_id"] for r in chain.history().collect()) == list(range(1, n + 3))
    assert used[0] == used[1]
