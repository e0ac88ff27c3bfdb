"""Properties of chains of loads over random small snapshot sequences."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import model
from versiontrail.operators.history import apply_snapshot
from versiontrail.plans.series import run_chain, start_chain_from_snapshot
from versiontrail.spec import DimensionSpec

SPEC = DimensionSpec(keys=("id",), tracked=("company", "role"))
SNAP = "id int, name string, company string, role string"
PAYLOAD = ["id", "name", "company", "role"]
COLS = PAYLOAD + list(model.META)
TIMES = ["2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00", "2024-04-01 00:00:00"]

# Small value pools so that keys repeat, values flip back and nulls appear.
row = st.tuples(
    st.integers(1, 6),
    st.sampled_from(["a", "b"]),
    st.sampled_from(["x", "y", None, ""]),
    st.sampled_from(["r", None]),
)
snapshots = st.lists(st.lists(row, max_size=7), min_size=2, max_size=4)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(snapshots)
def test_chain_properties(spark, snaps):
    frames = [spark.createDataFrame(s, SNAP).repartition(3) for s in snaps]
    chain = start_chain_from_snapshot(frames[0], SPEC, TIMES[0])
    run_chain(chain, [(k, f, TIMES[k]) for k, f in enumerate(frames[1:], 1)])
    got = [r.asDict() for r in chain.history().collect()]

    expected = []
    for k, s in enumerate(snaps):
        expected, _ = model.apply(expected, [dict(zip(PAYLOAD, r)) for r in s], ["id"], ["company", "role"], PAYLOAD, TIMES[k])
    assert model.bag(got, COLS) == model.bag(expected, COLS)

    # Keys are 1..n without gaps, and each key has at most one open version.
    assert sorted(r["sk_id"] for r in got) == list(range(1, len(got) + 1))
    open_ids = [r["id"] for r in got if r["flag"]]
    assert len(open_ids) == len(set(open_ids))
    # Periods of a key never overlap.
    by_id = {}
    for r in got:
        by_id.setdefault(r["id"], []).append((r["effective_date"], r["expiration_date"]))
    for periods in by_id.values():
        periods.sort()
        for (a0, a1), (b0, b1) in zip(periods, periods[1:]):
            assert a1 <= b0
    # Applying the last snapshot again changes nothing.
    again = apply_snapshot(chain.history(), frames[-1], SPEC, "2024-05-01 00:00:00").history()
    assert model.bag(again.collect(), COLS) == model.bag(got, COLS)
