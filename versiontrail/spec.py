"""The description of one Type 2 dimension: keys, tracked columns, metadata names.

A `DimensionSpec` is immutable and holds everything a load needs to know about
the shape of a dimension.  Every operator takes it as an argument, so the same
code maintains a staff dimension keyed on ``id`` and an assignment dimension
keyed on ``(emp_id, project_code)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Validity periods are stored as text in this form; open versions end at the
# sentinel.  Text in this form sorts in time order.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
OPEN_END = "9999-12-31 23:59:59"

# Change labels, as written to the ``Action`` column of a change set.
NOCHANGE = "NOCHANGE"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
SKIPPED = "SKIPPED"
ACTIONS = (NOCHANGE, INSERT, UPDATE, DELETE, SKIPPED)

# Suffixes of the two sides of a change set.
HISTORY_SUFFIX = "_history"
CURRENT_SUFFIX = "_current"

# Comparison modes for tracked columns.
COMPARE_EXACT = "exact"
COMPARE_MD5 = "md5"


class DimensionError(ValueError):
    """A load was refused because its inputs or configuration are unsafe."""


@dataclass(frozen=True)
class DimensionSpec:
    """Keys, tracked columns and metadata column names of a dimension.

    ``keys`` identify an entity; ``tracked`` columns create a new version when
    they change; every other snapshot column is carried along untracked.
    ``compare`` is ``"exact"`` (null-safe equality, the default) or ``"md5"``
    (a fingerprint of the tracked columns joined with no separator, nulls
    skipped; it cannot see shifted boundaries or moved nulls).  A snapshot key
    with two different rows is left alone when ``on_conflict`` is ``"skip"``
    (the default) and refuses the load when it is ``"error"``.
    """

    keys: tuple[str, ...] = ("id",)
    tracked: tuple[str, ...] = ("company", "role")
    sk: str = "sk_id"
    valid_from: str = "effective_date"
    valid_to: str = "expiration_date"
    flag: str = "flag"
    open_end: str = OPEN_END
    compare: str = COMPARE_EXACT
    on_conflict: str = "skip"
    action: str = "Action"

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", tuple(self.keys))
        object.__setattr__(self, "tracked", tuple(self.tracked))
        if not self.keys:
            raise DimensionError("a dimension needs at least one key column")
        if self.compare not in (COMPARE_EXACT, COMPARE_MD5):
            raise DimensionError(f"unknown comparison mode {self.compare!r}")
        if self.on_conflict not in ("skip", "error"):
            raise DimensionError(f"unknown conflict handling {self.on_conflict!r}")

    @property
    def metadata(self) -> tuple[str, str, str, str]:
        return (self.sk, self.valid_from, self.valid_to, self.flag)

    def history_columns(self, payload: list[str]) -> list[str]:
        """Stored column order: payload columns, then the four metadata columns."""
        return list(payload) + list(self.metadata)

    def payload_of_history(self, history: DataFrame) -> list[str]:
        meta = set(self.metadata)
        return [c for c in history.columns if c not in meta]


def spec_problems(
    snapshot_columns: list[str],
    history_columns: list[str] | None,
    spec: DimensionSpec,
) -> list[tuple[str, str]]:
    """Configuration problems as ``(item, problem)`` pairs; empty when valid.

    Payload columns are the snapshot's columns and, when a history is given,
    the history's non-metadata columns; a key or tracked column must be a
    payload column of both.
    """
    meta = set(spec.metadata)
    snap_payload = [c for c in snapshot_columns if c not in meta]
    payload_sets = [set(snap_payload)]
    if history_columns is not None:
        payload_sets.append({c for c in history_columns if c not in meta})
    problems: list[tuple[str, str]] = []
    for name in spec.keys:
        if not all(name in s for s in payload_sets):
            problems.append((name, "key_missing"))
    for name in spec.tracked:
        if not all(name in s for s in payload_sets):
            problems.append((name, "tracked_missing"))
    for name in sorted(set(spec.keys) & set(spec.tracked)):
        problems.append((name, "key_tracked"))
    clashes = {c for c in snapshot_columns if c in meta}
    if history_columns is not None:
        # A history always carries the metadata columns; only payload-side
        # duplicates of them can clash.
        clashes |= {c for c in history_columns if history_columns.count(c) > 1}
    for name in sorted(clashes):
        problems.append((name, "metadata_clash"))
    seen: set[tuple[str, str]] = set()
    unique = []
    for p in problems:
        if p not in seen:
            seen.add(p)
            unique.append(p)
    return unique


def check_spec(
    snapshot_columns: list[str], history_columns: list[str] | None, spec: DimensionSpec
) -> None:
    """Raise `DimensionError` naming every configuration problem."""
    problems = spec_problems(snapshot_columns, history_columns, spec)
    if problems:
        text = ", ".join(f"{item} ({why})" for item, why in problems)
        raise DimensionError(f"dimension configuration is invalid: {text}")


def drift(snapshot_payload: list[str], history_payload: list[str]) -> list[tuple[str, str]]:
    """Columns present on one side only, as ``(column, side)`` pairs."""
    snap, hist = set(snapshot_payload), set(history_payload)
    out = [(c, "snapshot_only") for c in snapshot_payload if c not in hist]
    out += [(c, "history_only") for c in history_payload if c not in snap]
    return out


def check_drift(snapshot_payload: list[str], history_payload: list[str]) -> None:
    """Raise `DimensionError` naming every added or removed column."""
    found = drift(snapshot_payload, history_payload)
    if found:
        text = ", ".join(f"{c} ({side})" for c, side in found)
        raise DimensionError(f"snapshot and history columns differ: {text}")
