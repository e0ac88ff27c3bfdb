"""Load rules on small hand-built rows, including the awkward cases."""

import pytest

from tests import model
from versiontrail.operators.changes import detect_changes
from versiontrail.operators.history import apply_snapshot, empty_history, initial_load
from versiontrail.plans.series import run_chain, start_chain_from_snapshot
from versiontrail.spec import COMPARE_MD5, DimensionError, DimensionSpec

SPEC = DimensionSpec(keys=("id",), tracked=("company", "role"))
SNAP = "id int, name string, company string, role string"
HIST = SNAP + ", sk_id bigint, effective_date string, expiration_date string, flag boolean"
PAYLOAD = ["id", "name", "company", "role"]
T0, T1, T2 = "2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00"


def rows(df):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: (r["sk_id"] is None, r["sk_id"]))


def first(spark, data):
    return initial_load(spark.createDataFrame(data, SNAP), SPEC, T0)


def load(spark, history, data, as_of=T1, spec=SPEC):
    return apply_snapshot(history, spark.createDataFrame(data, SNAP), spec, as_of)


def test_first_load_numbers_keys_in_order(spark):
    out = rows(first(spark, [(3, "c", "x", "r"), (1, "a", "x", "r"), (2, "b", "y", "r")]))
    assert [(r["id"], r["sk_id"]) for r in out] == [(1, 1), (2, 2), (3, 3)]
    assert all(r["flag"] and r["expiration_date"] == model.OPEN_END for r in out)


def test_first_load_drops_conflicting_keys_and_copies(spark):
    out = rows(first(spark, [(1, "a", "x", "r"), (1, "a", "x", "r"), (2, "b", "y", "r"), (2, "b", "y", "s")]))
    assert [(r["id"], r["sk_id"]) for r in out] == [(1, 1)]


def test_all_four_actions_and_numbering_order(spark):
    h = first(spark, [(1, "a", "x", "r"), (2, "b", "y", "r"), (3, "c", "z", "r")])
    t = load(spark, h, [(1, "A", "x", "r"), (2, "b", "y", "NEW"), (9, "i", "w", "r")])
    out = rows(t.history())
    assert t.counts["NOCHANGE"] == 1 and t.counts["UPDATE"] == 1
    assert t.counts["DELETE"] == 1 and t.counts["INSERT"] == 1
    new = [r for r in out if r["effective_date"] == T1]
    # The insert (id 9) is numbered before the update (id 2).
    assert [(r["id"], r["sk_id"]) for r in new] == [(9, 4), (2, 5)]
    unchanged = [r for r in out if r["id"] == 1]
    assert unchanged == [{"id": 1, "name": "a", "company": "x", "role": "r", "sk_id": 1,
                          "effective_date": T0, "expiration_date": model.OPEN_END, "flag": True}]
    closed = {r["id"]: r for r in out if r["flag"] is False}
    assert closed[2]["expiration_date"] == T1 and closed[3]["expiration_date"] == T1


def test_mixed_change_keeps_old_name_on_closed_row(spark):
    h = first(spark, [(1, "old", "x", "r")])
    out = rows(load(spark, h, [(1, "new", "x", "s")]).history())
    assert [(r["name"], r["flag"]) for r in out] == [("old", False), ("new", True)]


@pytest.mark.parametrize(
    "before,after",
    [(("ab", "c"), ("a", "bc")), ((None, "x"), ("x", None)), ((None, "x"), ("", "x"))],
)
def test_exact_compare_sees_what_the_fingerprint_misses(spark, before, after):
    h = first(spark, [(1, "n", *before)])
    exact = load(spark, h, [(1, "n", *after)])
    assert exact.counts["UPDATE"] == 1
    md5 = load(spark, h, [(1, "n", *after)], spec=DimensionSpec(tracked=("company", "role"), compare=COMPARE_MD5))
    assert md5.counts["NOCHANGE"] == 1


def test_largest_key_closed_is_not_reused(spark):
    h = first(spark, [(1, "a", "x", "r"), (2, "b", "x", "r"), (3, "c", "x", "r")])
    h = load(spark, h, [(1, "a", "x", "r"), (2, "b", "x", "r")]).history()
    out = rows(load(spark, h, [(1, "a", "y", "r"), (2, "b", "x", "r")], as_of=T2).history())
    assert max(r["sk_id"] for r in out) == 4


def test_empty_history_equals_first_load(spark):
    snap = spark.createDataFrame([(2, "b", "x", "r"), (1, "a", "x", "r")], SNAP)
    empty = empty_history(snap, SPEC, PAYLOAD)
    a = rows(apply_snapshot(empty, snap, SPEC, T0).history())
    b = rows(initial_load(snap, SPEC, T0))
    assert a == b and [r["sk_id"] for r in a] == [1, 2]


def test_null_key_is_refused(spark):
    h = first(spark, [(1, "a", "x", "r")])
    with pytest.raises(DimensionError):
        load(spark, h, [(None, "a", "x", "r")])


def test_null_flag_and_double_open_keys_are_left_alone(spark):
    h = spark.createDataFrame(
        [
            (1, "a", "x", "r", 1, T0, model.OPEN_END, None),
            (2, "b", "x", "r", 2, T0, model.OPEN_END, True),
            (2, "b", "y", "r", 3, T0, model.OPEN_END, True),
            (3, "c", "x", "r", 4, T0, model.OPEN_END, True),
        ],
        HIST,
    )
    t = load(spark, h, [(1, "a", "z", "r"), (3, "c", "z", "r")])
    out = rows(t.history())
    assert t.counts["SKIPPED"] == 2 and t.counts["UPDATE"] == 1
    assert [r for r in out if r["id"] in (1, 2)] == [r.asDict() for r in h.collect() if r["id"] in (1, 2)]


def test_conflicting_snapshot_key_is_left_alone(spark):
    h = first(spark, [(1, "a", "x", "r")])
    t = load(spark, h, [(1, "a", "x", "s"), (1, "a", "x", "t")])
    assert t.counts["SKIPPED"] == 1 and t.counts["DELETE"] == 0
    assert rows(t.history()) == rows(h)


def test_backdated_load_is_refused(spark):
    h = first(spark, [(1, "a", "x", "r")])
    h = load(spark, h, [(1, "a", "y", "r")], as_of=T2).history()
    with pytest.raises(DimensionError):
        load(spark, h, [(1, "a", "z", "r")], as_of=T1)


def test_equal_load_time_is_allowed(spark):
    h = first(spark, [(1, "a", "x", "r")])
    load(spark, h, [(1, "a", "y", "r")], as_of=T0)


def test_schema_drift_is_refused(spark):
    h = first(spark, [(1, "a", "x", "r")])
    snap = spark.createDataFrame([(1, "a", "x", "r", 5)], SNAP + ", extra int")
    with pytest.raises(DimensionError, match="extra"):
        apply_snapshot(h, snap, SPEC, T1)


def test_awkward_names_are_kept(spark):
    spec = DimensionSpec(keys=("id",), tracked=("job_history",))
    snap = spark.createDataFrame([(1, "a", True)], "id int, job_history string, is_current boolean")
    h = initial_load(snap, spec, T0)
    t = apply_snapshot(h, spark.createDataFrame([(1, "b", False)], "id int, job_history string, is_current boolean"), spec, T1)
    out = t.history()
    assert out.columns[:3] == ["id", "job_history", "is_current"]
    assert sorted(r["job_history"] for r in out.collect()) == ["a", "b"]


def test_no_tracked_columns_means_no_update(spark):
    spec = DimensionSpec(keys=("id",), tracked=())
    h = initial_load(spark.createDataFrame([(1, "a", "x", "r")], SNAP), spec, T0)
    t = apply_snapshot(h, spark.createDataFrame([(1, "b", "y", "s")], SNAP), spec, T1)
    assert t.counts["UPDATE"] == 0 and t.counts["NOCHANGE"] == 1


def test_composite_key_matches_both_columns(spark):
    spec = DimensionSpec(keys=("id", "name"), tracked=("company",))
    schema = "id int, name string, company string"
    h = initial_load(spark.createDataFrame([(1, "b", "x"), (1, "a", "x"), (2, "a", "x")], schema), spec, T0)
    assert [(r["id"], r["name"], r["sk_id"]) for r in rows(h)] == [(1, "a", 1), (1, "b", 2), (2, "a", 3)]
    t = apply_snapshot(h, spark.createDataFrame([(1, "a", "y"), (1, "b", "x"), (2, "a", "x")], schema), spec, T1)
    assert t.counts["UPDATE"] == 1 and t.counts["NOCHANGE"] == 2


def test_empty_snapshot_closes_everything(spark):
    h = first(spark, [(1, "a", "x", "r"), (2, "b", "x", "r")])
    t = apply_snapshot(h, spark.createDataFrame([], SNAP), SPEC, T1)
    assert all(r["flag"] is False for r in t.history().collect())


def test_repeat_changes_nothing_and_a_b_a_makes_three_versions(spark):
    snap_a = [(1, "a", "x", "r")]
    snap_b = [(1, "a", "y", "r")]
    chain = start_chain_from_snapshot(spark.createDataFrame(snap_a, SNAP), SPEC, T0)
    run_chain(chain, [(2, spark.createDataFrame(snap_b, SNAP), T1), (3, spark.createDataFrame(snap_a, SNAP), T2)])
    out = rows(chain.history())
    assert [(r["company"], r["flag"]) for r in out] == [("x", False), ("y", False), ("x", True)]
    again = apply_snapshot(chain.history(), spark.createDataFrame(snap_a, SNAP), SPEC, "2024-04-01 00:00:00")
    assert rows(again.history()) == out


def test_detect_changes_suffixes_and_labels(spark):
    h = first(spark, [(1, "a", "x", "r"), (2, "b", "x", "r")])
    ch = detect_changes(h, spark.createDataFrame([(1, "A", "x", "r"), (3, "c", "x", "r")], SNAP), SPEC)
    assert ch.columns[0] == "id_history" and ch.columns[-1] == "Action"
    got = {(r["id_history"], r["id_current"]): r["Action"] for r in ch.collect()}
    assert got == {(1, 1): "NOCHANGE", (2, None): "DELETE", (None, 3): "INSERT"}


def test_odd_rows_match_the_model(spark):
    # Made-up rows: repeated keys, copies, nulls in tracked columns, a null flag.
    hist = [
        (1, "a", "x", None, 1, T0, model.OPEN_END, True),
        (1, "a", "x", None, 1, T0, model.OPEN_END, True),
        (2, "b", None, "r", 2, T0, T0, False),
        (2, "b", None, "r", 5, T0, model.OPEN_END, True),
        (3, "c", "x", "r", 3, T0, model.OPEN_END, None),
        (4, "d", "é", "r", 4, T0, model.OPEN_END, True),
    ]
    snap = [(1, "a2", "x", None), (2, "b", "", "r"), (2, "b", "", "r"), (3, "c", "y", "r"),
            (4, "d", "é", "r"), (6, "f", None, None), (7, "g", "x", "r"), (7, "g", "x", "q")]
    cols = ["id", "name", "company", "role", "sk_id", "effective_date", "expiration_date", "flag"]
    expected, labels = model.apply(
        [dict(zip(cols, r)) for r in hist], [dict(zip(PAYLOAD, r)) for r in snap],
        ["id"], ["company", "role"], PAYLOAD, T1,
    )
    t = apply_snapshot(spark.createDataFrame(hist, HIST), spark.createDataFrame(snap, SNAP), SPEC, T1)
    assert model.bag(t.history().collect(), cols) == model.bag(expected, cols)
    assert {a: n for a, n in t.counts.items() if a != "skipped_rows"} == model.counts(labels)


def test_conflicts_can_refuse_the_load(spark):
    spec = DimensionSpec(keys=("id",), tracked=("company", "role"), on_conflict="error")
    h = first(spark, [(1, "a", "x", "r")])
    with pytest.raises(DimensionError, match="two different rows"):
        apply_snapshot(h, spark.createDataFrame([(1, "a", "x", "s"), (1, "a", "x", "t")], SNAP), spec, T1)


def test_strict_key_parsing_job(spark, tiny):
    from versiontrail.plans import staff

    with pytest.raises(ValueError, match="invalid key value"):
        staff.cast_snapshot_keys(spark, tiny, strict=True)


def test_suffixes_are_appended_and_stripped_only_at_the_end(spark):
    from versiontrail.functions.columns import strip_suffix, with_suffix

    df = spark.createDataFrame([(1, "a")], "id int, job_history string")
    out = with_suffix(df, "_history")
    assert out.columns == ["id_history", "job_history_history"]
    assert strip_suffix(out, "_history", ["id", "job_history"]).columns == ["id", "job_history"]


def test_hot_keys_and_huge_copy_groups_match_the_model(spark):
    # Made-up skewed input: key 1 has 300 open versions (a corrupt history),
    # one history row is stored 3,000 times, and the snapshot repeats one
    # row 3,000 times; the other keys are ordinary.
    cols = ["id", "name", "company", "role", "sk_id", "effective_date", "expiration_date", "flag"]
    hist = [(1, "hot", f"c{i}", "r", i, T0, model.OPEN_END, True) for i in range(1, 301)]
    hist += [(2, "copy", "x", "r", 400, T0, model.OPEN_END, True)] * 3000
    hist += [(k, f"n{k}", "x", "r", 400 + k, T0, model.OPEN_END, True) for k in range(3, 60)]
    snap = [(1, "hot", "c1", "r")] + [(2, "copy", "y", "r")] * 3000
    snap += [(k, f"n{k}", "x" if k % 3 else "z", "r") for k in range(3, 70) if k % 7]
    expected, labels = model.apply(
        [dict(zip(cols, r)) for r in hist], [dict(zip(PAYLOAD, r)) for r in snap],
        ["id"], ["company", "role"], PAYLOAD, T1,
    )
    h = spark.createDataFrame(hist, HIST).repartition(7)
    t = apply_snapshot(h, spark.createDataFrame(snap, SNAP).repartition(5), SPEC, T1)
    assert model.bag(t.history().collect(), cols) == model.bag(expected, cols)
    assert {a: t.counts[a] for a in model.counts(labels)} == model.counts(labels)
    assert t.counts["SKIPPED"] == 1 and t.counts["skipped_rows"] == 300


def test_first_load_refuses_conflicts_and_null_keys_when_asked(spark):
    spec = DimensionSpec(keys=("id",), tracked=("company", "role"), on_conflict="error")
    with pytest.raises(DimensionError, match="two different rows"):
        initial_load(spark.createDataFrame([(1, "a", "x", "r"), (1, "a", "x", "s")], SNAP), spec, T0)
    with pytest.raises(DimensionError, match="null key"):
        initial_load(spark.createDataFrame([(None, "a", "x", "r")], SNAP), SPEC, T0)
