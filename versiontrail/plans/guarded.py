"""Loads of deliveries that cannot be trusted to be whole."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from versiontrail.plans.series import Chain, advance, closes_at_most
from versiontrail.sources.files import write_table
from versiontrail.spec import DELETE, INSERT, NOCHANGE, UPDATE


def load_behind_guard(chain: Chain, snapshots: Iterable[tuple[int, DataFrame, str]], report_path: str, largest_share: float = 0.2) -> Chain:
    """Apply ``(snap_id, snapshot, as_of)`` in order, but hold back those that would close too many keys.

    A snapshot that closes more than ``largest_share`` of the open keys leaves the history and its
    numbering as they are; what really changed in it comes with the next accepted one.  The
    held-back snapshots are written to ``report_path`` with the numbers of keys per action.
    """
    accept, labels = closes_at_most(largest_share), []
    before = len(chain.loads)
    for label, snapshot, as_of in snapshots:
        advance(chain, snapshot, as_of, accept=accept)
        labels.append(label)
    actions = (NOCHANGE, INSERT, UPDATE, DELETE)
    held = [(k, l["as_of"], *[l["counts"].get(a, 0) for a in actions]) for k, l in zip(labels, chain.loads[before:]) if l["held_back"]]
    schema = "snap_id int, as_of string, unchanged bigint, inserted bigint, updated bigint, deleted bigint"
    write_table(chain.active.sparkSession.createDataFrame(held, schema), report_path)
    return chain


def load_partial(chain: Chain, deliveries: Iterable[tuple[DataFrame, Column, str]]) -> Chain:
    """Apply ``(delivery, covered, as_of)`` in order; keys for which ``covered`` is not true sent nothing and stay open."""
    for delivery, covered, as_of in deliveries:
        advance(chain, delivery, as_of, covered=covered)
    return chain
