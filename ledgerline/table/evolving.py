"""A versioned table whose columns come and go.

Consecutive versions with the same columns share one ``VersionedTable``, a part,
which stores only their changes.  When the columns change, the next part starts
with a whole extract: an added column has a value for every key then anyway, and
older versions are never rewritten.  Versions are numbered through all parts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.functions.columns import DELETE, INSERT, UPDATE, label_to_tag_py
from ledgerline.operators.diff import diff
from ledgerline.table.versioned import TableError, VersionedTable

REPORT_SCHEMA = (
    "extract_label string, accepted boolean, version bigint, added_columns array<string>, dropped_columns array<string>, "
    "rows bigint, inserted bigint, updated bigint, deleted bigint, reason string"
)


@dataclass
class StoredVersion:
    part: VersionedTable
    number: int
    """The version's number within its part."""
    commit: dict


class EvolvingTable:
    """Full extracts as versions, each with the columns it came with; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)

    def parts(self) -> list[VersionedTable]:
        found: list[VersionedTable] = []
        while part := VersionedTable.stored(self.spark, self._part_path(len(found) + 1)):
            found.append(part)
        return found

    def _part_path(self, number: int) -> str:
        return f"{self.path}/part-{number}"

    def versions(self) -> list[StoredVersion]:
        """All versions, oldest first."""
        return [StoredVersion(part, v, commit) for part in self.parts() for v, commit in sorted(part.journal().commits.items())]

    def load(self, deliveries: Sequence[tuple[DataFrame, Sequence[str]]], label_col: str = "extract_label") -> DataFrame:
        """Load extracts in order; see ``report`` for the result.

        A delivery is the rows of one or more extracts with the same columns, told
        apart by ``label_col``, and their labels in load order.  The order of columns
        makes no difference.  Extracts are rejected as ``VersionedTable.load_series``
        does, judged on the columns they have, and if they lack a key column.  Labels
        up to the last one loaded are skipped, so a stopped load can be repeated.
        """
        labels = [label for _, some in deliveries for label in some]
        tags = [label_to_tag_py(label) for label in labels]
        if len(set(tags)) < len(tags):
            raise TableError("two labels give the same tag")
        done = {v.commit["label"] for v in self.versions()}
        ahead = labels[max((k + 1 for k, label in enumerate(labels) if label in done), default=0) :]
        for rows, some in deliveries:
            pending = [label for label in some if label in ahead]
            if pending and set(self.keys) <= set(rows.columns):
                self._part_for(rows.drop(label_col).schema).load_series(rows, pending, label_col)
        return self.report(labels)

    def _part_for(self, schema: StructType) -> VersionedTable:
        """The last part if it has these columns, else a new one."""
        parts, types = self.parts(), {f.name: f.dataType.simpleString() for f in schema}
        stored = {f.name: f.dataType.simpleString() for f in parts[-1].schema} if parts else {}
        if changed := [c for c in types if stored.get(c, types[c]) != types[c]]:
            raise TableError(f"columns changed their type: {changed}")
        return parts[-1] if types == stored else VersionedTable(self.spark, self._part_path(len(parts) + 1), schema, self.keys)

    def report(self, labels: Sequence[str]) -> DataFrame:
        """One row for each label: its version, the columns that came and went with it, and its changes.

        A key counts as updated if its row differs in a column that both versions
        have, so a column that comes or goes updates nobody.  Where columns change,
        the states on both sides are compared, by one join.
        """
        rows, before = {}, None
        for version, this in enumerate(self.versions(), 1):
            counts = [this.commit[x] for x in ("inserted", "updated", "deleted")]
            old, new = set(before.part.columns) if before else set(), set(this.part.columns)
            if before and before.part is not this.part:
                counts = self._changes(before, this)
            label = this.commit["label"]
            rows[label] = (label, True, version, sorted(new - old), sorted(old - new), this.commit["total_records"], *counts, None)
            before = this
        reasons = {label: reason for part in self.parts() for label, reason in part.journal().rejects.items()}
        rejected = {x: (x, False, *[None] * 7, reasons.get(x, "no key column")) for x in labels if x not in rows}
        return self.spark.createDataFrame([(rows | rejected)[x] for x in labels], REPORT_SCHEMA)

    def _changes(self, old: StoredVersion, new: StoredVersion) -> list[int]:
        shared = [c for c in new.part.payload if c in old.part.payload]
        changed = diff(old.part.read(old.number), new.part.read(new.number), self.keys, compare=shared)
        counts = {r["cdc"]: r["count"] for r in changed.groupBy("cdc").count().collect()}
        return [counts.get(x, 0) for x in (INSERT, UPDATE, DELETE)]

    def read(self, ref: int | str | None = None) -> DataFrame:
        """The table at a version or tag, with the columns it had; the latest version without ``ref``."""
        versions = self.versions()
        if isinstance(ref, str):
            found = [v for v in versions if v.part.journal().tags.get(ref) == v.number]
        else:
            found = [v for k, v in enumerate(versions, 1) if k == (len(versions) if ref is None else ref)]
        if not found:
            raise TableError(f"unknown version or tag: {ref!r}")
        return found[0].part.read(found[0].number)
