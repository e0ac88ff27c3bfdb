"""A chain of snapshot loads.

Closed versions never change again, so a chain only carries the non-closed
rows (the active part) from load to load.  Each load's change set and the rows
it closed or opened are written, which cuts the lineage between loads
and means a load never rereads or rewrites the closed part of the history.
The history after the chain is the union of the closed parts and the last
active part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from versiontrail.functions.columns import as_of_text
from versiontrail.operators.history import (
    CLOSING,
    Transition,
    apply_snapshot,
    closed_versions,
    initial_load,
    check_as_of,
    union_all,
)
from versiontrail.operators.keys import history_bounds
from versiontrail.operators.many_loads import apply_snapshots, fits_one_pass
from versiontrail.session import materialize
from versiontrail.operators.changes import q
from versiontrail.spec import DELETE, INSERT, NOCHANGE, UPDATE, DimensionSpec


@dataclass
class Chain:
    """State of a chain of loads: closed parts, active part, key and time bounds.

    ``versions`` tells which load opened and closed what, if the newest loads went in one pass (`Loads.versions`).
    """

    spec: DimensionSpec
    columns: list[str]
    closed_parts: list[DataFrame]
    active: DataFrame
    max_sk: int
    latest_change: str | None
    loads: list[dict] = field(default_factory=list)
    versions: DataFrame | None = None

    def history(self) -> DataFrame:
        return union_all([*self.closed_parts, self.active], self.columns)


def start_chain(history: DataFrame, spec: DimensionSpec) -> Chain:
    """Begin a chain from a stored history (copies are removed once here)."""
    payload = spec.payload_of_history(history)
    columns = spec.history_columns(payload)
    max_sk, latest = history_bounds(history, spec)
    closed = closed_versions(history, spec).select(*columns).distinct()
    active = history.where(~closed_versions_condition(spec)).select(*columns).distinct()
    return Chain(spec, columns, [closed], active, max_sk, latest)


def closed_versions_condition(spec: DimensionSpec) -> Column:
    """True exactly for closed rows; null flags count as not closed."""
    return F.coalesce(~F.col(f"`{spec.flag}`"), F.lit(False))


def start_chain_from_snapshot(snapshot: DataFrame, spec: DimensionSpec, as_of) -> Chain:
    """Begin a chain with a first load of ``snapshot``."""
    observed = Observation("first")
    first = materialize(
        initial_load(snapshot, spec, as_of), observed, [F.count(F.lit(1)).alias("n")], name="first"
    )
    columns = first.columns
    n = int(observed.get["n"])
    empty = first.limit(0)
    return Chain(
        spec,
        columns,
        [empty],
        first,
        n,
        as_of_text(as_of) if n else None,
        loads=[{"as_of": as_of_text(as_of), "counts": {INSERT: n}}],
    )


def advance(
    chain: Chain,
    snapshot: DataFrame,
    as_of,
    covered: Column | None = None,
    accept: Callable[[Transition], bool] | None = None,
) -> Transition:
    """Apply one snapshot to the chain's active part and move the chain on.

    ``covered`` is a condition on key columns for deliveries that hold only some of the keys:
    where it is not true, versions stay as they are and snapshot rows are ignored.
    ``accept`` is asked before the load changes anything.  If it says no, the load is only
    listed in ``chain.loads`` as held back, with its counts.
    """
    active = chain.active
    if covered is not None:
        covered = F.coalesce(covered, F.lit(False))
        active, snapshot = active.where(covered), snapshot.where(covered)
    t = apply_snapshot(
        active,
        snapshot,
        chain.spec,
        as_of,
        dedupe_history=False,
        bounds=(chain.max_sk, chain.latest_change),
    )
    held_back = accept is not None and not accept(t)
    chain.loads.append({"as_of": t.as_of, "counts": dict(t.counts), "held_back": held_back})
    if held_back:
        return t
    # Unchanged rows are read where the change set holds them, unless rows outside the delivery are written anyway.
    after = t.state(unchanged=covered is not None)
    if covered is not None:
        after = after.unionByName(chain.active.where(~covered).withColumn(CLOSING, F.lit(False)))
    # One write holds both the rows this load closed and the new active part.
    state = materialize(after, name="chain-state", partition_by=(CLOSING,))
    chain.closed_parts.append(state.where(q(CLOSING)).drop(CLOSING))
    chain.active = state.where(~q(CLOSING)).drop(CLOSING)
    if covered is None:
        chain.active = chain.active.unionByName(t.unchanged)
    chain.max_sk = t.max_sk_after
    if any(t.counts.get(a, 0) for a in (INSERT, UPDATE, DELETE)):
        chain.latest_change = t.as_of
    return t


def closes_at_most(share: float) -> Callable[[Transition], bool]:
    """Accepts a load unless it closes more than ``share`` of the keys that were open, as an empty or truncated delivery would."""

    def accept(t: Transition) -> bool:
        n = {a: t.counts.get(a, 0) for a in (NOCHANGE, UPDATE, DELETE)}
        return n[DELETE] <= Fraction(str(share)) * sum(n.values())

    return accept


def run_chain(
    chain: Chain,
    snapshots: Iterable[tuple[object, DataFrame, object]],
    on_load: Callable[[object, Transition], None] | None = None,
) -> Chain:
    """Apply ``(label, snapshot, as_of)`` in order; ``on_load`` sees each transition.

    Without ``on_load``, all snapshots are applied in one pass where the dimension allows it.
    """
    snapshots = list(snapshots)
    if snapshots and on_load is None and fits_one_pass(chain.active, chain.spec):
        _advance_over_all(chain, [(snapshot, as_of_text(as_of)) for _, snapshot, as_of in snapshots])
        return chain
    for label, snapshot, as_of in snapshots:
        t = advance(chain, snapshot, as_of)
        if on_load is not None:
            on_load(label, t)
    return chain


def _advance_over_all(chain: Chain, snapshots: list[tuple[DataFrame, str]]) -> None:
    """Move the chain on by all snapshots at once."""
    check_as_of(snapshots[0][1], chain.latest_change)
    loads = apply_snapshots(chain.active, snapshots, chain.spec, chain.max_sk)
    for (_, as_of), counts in zip(snapshots, loads.counts):
        check_as_of(as_of, chain.latest_change)
        chain.loads.append({"as_of": as_of, "counts": counts, "held_back": False})
        chain.max_sk += counts[INSERT] + counts[UPDATE]
        if any(counts[a] for a in (INSERT, UPDATE, DELETE)):
            chain.latest_change = as_of
    chain.closed_parts.append(loads.closed)
    chain.active, chain.versions = loads.active, loads.versions
