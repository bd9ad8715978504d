"""A versioned keyed table stored as plain Parquet.

The table needs no table-format jar and no metastore.  A folder holds:

``log/_version=N/_run=R/``
    The change log: for every version, the row images it inserts and the row
    images it removes.  An update is the old image as ``DELETE`` plus the new
    image as ``INSERT``; ``_cdc`` keeps the key's change kind (I, U or D).
    Files are only ever appended; ``_run`` names the load run that wrote them.

``journal/``
    One small Parquet file per commit: the table's creation (schema and key),
    commits (version, run, counts, time), tag creations, rejected loads and
    saved checkpoints.  A reset is one more creation: what the journal holds
    before it no longer counts.  A run becomes
    visible only when its journal file lands, so files of a run that crashed
    before committing are never read, and a retry simply writes a new run.

``checkpoints/_version=N/``
    Optional saved states that let time travel start from a recent state
    instead of replaying the log from the first version.

The state at version ``v`` is, per key, the newest image up to ``v`` (ties:
``INSERT`` after ``DELETE``), kept when it is an ``INSERT``.  Only version ids,
tags and counts ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerline.functions.columns import (
    DELETE,
    FEED_DELETE,
    FEED_INSERT,
    INSERT,
    UPDATE,
    any_null,
    array_literal,
    label_to_tag_py,
    positions,
    values_differ,
    any_of,
)
from ledgerline.table.storage import path_exists, small_frame

FILES_SCHEMA = (
    "file_path string, file_format string, snapshot_id bigint, record_count bigint, file_size_in_bytes bigint, "
    "null_value_counts map<string,bigint>, lower_bounds map<string,string>, upper_bounds map<string,string>"
)

VERSIONS_AT_ONCE = 100
"""Versions that one job writes at most; each adds a few counters to its plan."""

ROWS_PER_TASK, MOST_ROWS_PER_TASK = 250_000, 1_000_000
"""Full rows that a task of a load sorts, about, so that they fit its memory however large the extracts are."""

UNSORTED_TASKS = 200
"""Rows dealt to no more tasks than this are written without being sorted first (Spark's default)."""

RESERVED_COLUMNS = ("cdc", "_change_type", "_cdc", "_version", "_run", "_change_ordinal", "_commit_snapshot_id")

JOURNAL_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("event", StringType(), False),
        StructField("snapshot_id", LongType(), True),
        StructField("parent_id", LongType(), True),
        StructField("tag", StringType(), True),
        StructField("label", StringType(), True),
        StructField("run_id", StringType(), True),
        StructField("operation", StringType(), True),
        StructField("inserted", LongType(), True),
        StructField("updated", LongType(), True),
        StructField("deleted", LongType(), True),
        StructField("added_records", LongType(), True),
        StructField("deleted_records", LongType(), True),
        StructField("total_records", LongType(), True),
        StructField("event_time", TimestampType(), True),
        StructField("reason", StringType(), True),
        StructField("log_root", StringType(), True),
        StructField("definition", StringType(), True),
    ]
)


class TableError(ValueError):
    """A request the table refuses: unknown tag, tag clash, bad version range."""


@dataclass
class LoadResult:
    label: str
    accepted: bool
    version: int | None
    rows: int | None
    inserted: int | None
    updated: int | None
    deleted: int | None
    reason: str | None = None


@dataclass
class JournalState:
    commits: dict[int, dict] = field(default_factory=dict)
    tags: dict[str, int] = field(default_factory=dict)
    tag_order: list[str] = field(default_factory=list)
    rejects: dict[str, str] = field(default_factory=dict)
    checkpoints: dict[int, str] = field(default_factory=dict)
    events: list[dict] = field(default_factory=list)
    definition: str | None = None
    expired: dict[str, int] = field(default_factory=dict)

    @property
    def last_version(self) -> int:
        return max(self.commits) if self.commits else 0

    @property
    def next_seq(self) -> int:
        return max((e["seq"] for e in self.events), default=0) + 1

    @property
    def last_time(self) -> dt.datetime | None:
        times = [e["event_time"] for e in self.events if e["event_time"] is not None]
        return max(times) if times else None

    @property
    def total_rows(self) -> int:
        return self.commits[self.last_version]["total_records"] if self.commits else 0

    def changed(self, version: int) -> bool:
        """Whether the version has change rows, and so a folder in the log."""
        return self.commits[version]["added_records"] + self.commits[version]["deleted_records"] > 0

    def runs_by_log_root(self, own_root: str) -> dict[str, dict[str, list[int]]]:
        """Committed versions per run, grouped by the log folder holding their files.

        A forked table's early versions live in the log of the table it was
        forked from; its own versions live in its own log.
        """
        roots: dict[str, dict[str, list[int]]] = {}
        for v, c in sorted(self.commits.items()):
            roots.setdefault(c["log_root"] or own_root, {}).setdefault(c["run_id"], []).append(v)
        return roots

    def pending_labels(self, labels: Sequence[str]) -> list[str]:
        """Labels still to load, in order.

        A rejected label is tried again, as its delivery may have been
        corrected, unless a later label is committed already.  Labels of expired
        versions have been loaded.
        """
        committed = {c["label"] for c in self.commits.values()} | set(self.expired)
        last = max((k for k, label in enumerate(labels) if label in committed), default=-1)
        return [label for k, label in enumerate(labels) if label not in committed and (k > last or label not in self.rejects)]

    def loaded_labels(self) -> set[str]:
        return {c["label"] for c in self.commits.values() if c["label"] is not None} | set(self.rejects)


_WRITE_LOCKS: dict[str, threading.RLock] = {}
_LOCKS_GUARD = threading.Lock()


def _write_lock(path: str) -> threading.RLock:
    """One lock per table folder: jobs running in threads of one application
    take turns writing the same table.  Writers in separate applications must
    still be kept apart by whoever schedules them."""
    with _LOCKS_GUARD:
        return _WRITE_LOCKS.setdefault(path, threading.RLock())


def _now(after: dt.datetime | None) -> dt.datetime:
    now = dt.datetime.now(dt.timezone.utc)
    if after is not None:
        if after.tzinfo is None:
            after = after.replace(tzinfo=dt.timezone.utc)
        now = max(now, after)
    return now


class VersionedTable:
    """Handle on a versioned table folder.

    ``schema`` lists the user columns, ``keys`` the business key.  The handle
    holds no data; every method reads the journal (a few rows) and builds
    lazy DataFrames over the log.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.keys = list(keys)
        clash = [c for c in self.columns if c in RESERVED_COLUMNS]
        if clash:
            raise TableError(f"user columns clash with reserved names: {clash}")
        missing = [k for k in self.keys if k not in self.columns]
        if missing:
            raise TableError(f"key columns not in schema: {missing}")
        self.payload = [c for c in self.columns if c not in self.keys]
        self.definition = json.dumps({"columns": [[f.name, f.dataType.simpleString()] for f in schema.fields], "keys": self.keys})
        self.log_path = f"{self.path}/log"
        self.journal_path = f"{self.path}/journal"
        self.checkpoint_root = f"{self.path}/checkpoints"
        self.log_schema = StructType(
            list(schema.fields)
            + [
                StructField("_change_type", StringType(), True),
                StructField("_cdc", StringType(), True),
                StructField("_version", LongType(), True),
                StructField("_run", StringType(), True),
            ]
        )

    # ------------------------------------------------------------------ setup
    @classmethod
    def stored(cls, spark: SparkSession, path: str) -> "VersionedTable | None":
        """The table at ``path`` with the schema and key it was created with; None if there is none."""
        definition = cls(spark, path, StructType(), [])._stored_journal().definition
        if definition is None:
            return None
        known = json.loads(definition)
        schema = StructType([StructField(name, DataType.fromDDL(kind)) for name, kind in known["columns"]])
        return cls(spark, path, schema, known["keys"])

    def exists(self) -> bool:
        return path_exists(self.spark, self.journal_path)

    def create(self) -> "VersionedTable":
        """Store the schema and key of a new table; check them against those of an existing one.

        A first load into an absent folder creates the table too.
        """
        with _write_lock(self.path):
            if not self.journal().events:
                self._append_journal([self._creation(1, None)])
        return self

    def reset(self) -> "VersionedTable":
        """Start a new, empty history, with this handle's schema and key; versions count from 1 again.

        No file is deleted: the journal marks where the new history starts.
        """
        with _write_lock(self.path):
            before = self._stored_journal()
            self._append_journal([self._creation(before.next_seq, before.last_time)])
        return self

    def _creation(self, seq: int, after: dt.datetime | None) -> dict:
        return {"seq": seq, "event": "create", "definition": self.definition, "event_time": _now(after)}

    # ---------------------------------------------------------------- journal
    def journal(self) -> JournalState:
        """Read the journal: a handful of rows per version, brought to the driver.

        A table that was created with other columns, types or keys is refused.
        """
        state = self._stored_journal()
        if state.definition not in (None, self.definition):
            raise TableError(f"the table at {self.path} has another schema or key: {state.definition}")
        return state

    def _stored_journal(self) -> JournalState:
        if not self.exists():
            return JournalState()
        rows = self.spark.read.schema(JOURNAL_SCHEMA).parquet(self.journal_path).collect()
        return self._journal_of([r.asDict() for r in rows])

    @staticmethod
    def _journal_of(events: list[dict]) -> JournalState:
        state = JournalState()
        for e in sorted(events, key=lambda e: e["seq"]):
            e = {f.name: e.get(f.name) for f in JOURNAL_SCHEMA.fields}
            if e["event"] == "create":
                state = JournalState(definition=e["definition"])
            state.events.append(e)
            if e["event"] == "commit":
                state.commits[e["snapshot_id"]] = e
            elif e["event"] == "tag":
                state.tags[e["tag"]] = e["snapshot_id"]
                state.tag_order.append(e["tag"])
            elif e["event"] == "reject":
                state.rejects[e["label"]] = e["reason"]
            elif e["event"] == "expire":
                state.expired[e["label"]] = e["snapshot_id"]
            elif e["event"] == "checkpoint":
                state.checkpoints[e["snapshot_id"]] = e["run_id"]
        return state

    def _append_journal(self, events: list[dict]) -> None:
        if not events:
            return
        rows = [[e.get(f.name) for f in JOURNAL_SCHEMA.fields] for e in events]
        small_frame(self.spark, rows, JOURNAL_SCHEMA).coalesce(1).write.mode("append").parquet(self.journal_path)

    def journal_frame(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], JOURNAL_SCHEMA)
        events = self.spark.read.schema(JOURNAL_SCHEMA).parquet(self.journal_path)
        start = events.where(F.col("event") == "create").agg(F.coalesce(F.max("seq"), F.lit(0)))
        return events.where(F.col("seq") >= start.scalar())

    # ------------------------------------------------------------------ loads
    def load(
        self,
        extract: DataFrame,
        label: str,
        tag: bool | str = True,
        scope: DataFrame | None = None,
        validate: bool = True,
    ) -> LoadResult:
        """Load one full extract as the next version (see ``load_series``).

        ``tag`` may name the tag; ``True`` tags the version with the label.
        """
        rows = extract.select(*self.columns).withColumn("_label", F.lit(label))

        def tag_of(name: str) -> str:
            return tag if isinstance(tag, str) else label_to_tag_py(name)

        return self.load_series(
            rows, [label], label_col="_label", tag=bool(tag), tag_of=tag_of, scope=scope, validate=validate
        )[0]

    def load_series(
        self,
        rows: DataFrame,
        labels: Sequence[str],
        label_col: str = "extract_label",
        tag: bool = True,
        tag_of: Callable[[str], str] | None = None,
        refuse: dict[str, str] | None = None,
        scope: DataFrame | None = None,
        validate: bool = True,
        checkpoint_every: int | None = None,
    ) -> list[LoadResult]:
        """Load full extracts in the order of ``labels``; one version per accepted extract.

        ``rows`` holds the lines of all extracts, told apart by ``label_col``.
        An extract is rejected, leaving table, versions and tags unchanged,
        when a row has a NULL key or one key has two different rows.  Exact
        repeated rows count once.  Accepted extracts become versions
        ``last+1, last+2, ...`` even when nothing changed, each tagged with
        its label unless ``tag=False``.

        With ``scope`` (a DataFrame of key values) only those keys may change:
        each extract then holds the new rows of the keys in scope, and keys in
        scope without a row are deleted.  Streaming loads use this to apply a
        micro-batch without rereading the whole table.

        ``checkpoint_every=K`` saves the state whenever a load crosses a
        multiple of K versions, so reads replay at most about K versions of
        log on long histories.

        ``validate=False`` skips the key checks for rows that are known to be
        keyed already (rows this library derived itself).

        ``refuse`` maps labels to a reason for rejecting them outright (for
        example a file of the label failed to parse).

        Committed labels are skipped, so re-running a stopped series resumes it
        and re-running a finished one adds nothing.  Rejected labels are checked
        again as long as no later label is committed.

        Up to ``VERSIONS_AT_ONCE`` extracts are computed together.  A first pass
        shuffles keys and row hashes only, to find the extracts to reject.  Then
        the committed row images (from the latest saved checkpoint on) and the
        new extracts are shuffled once by key: repeated rows go, and a window
        ordered by version compares each key's consecutive images.  The change
        log of all new versions is written in one append.
        """
        with _write_lock(self.path):
            return self._load_series(rows, labels, label_col, tag, tag_of, refuse, scope, validate, checkpoint_every)

    def _load_series(self, rows, labels, label_col, tag, tag_of, refuse, scope, validate, checkpoint_every):
        tag_of = tag_of or label_to_tag_py
        labels = list(labels)
        journal = self.journal()
        for pending in batched(journal.pending_labels(labels), VERSIONS_AT_ONCE):
            before = journal.last_version
            added = self._load_pending(rows, label_col, list(pending), journal, tag, tag_of, refuse or {}, scope, validate)
            journal = self._journal_of(journal.events + added)
            after = journal.last_version
            if checkpoint_every and after // checkpoint_every > before // checkpoint_every:
                self.save_checkpoint(after)
                journal = self.journal()
        return self.report(labels, journal)

    def report(self, labels: Sequence[str], journal: JournalState | None = None) -> list[LoadResult]:
        """The outcome of loading each of ``labels``, as the journal records it."""
        journal = journal or self.journal()
        by_label = {c["label"]: c for c in journal.commits.values() if c["label"] is not None}
        out = []
        for label in labels:
            if label in by_label:
                c = by_label[label]
                out.append(
                    LoadResult(label, True, c["snapshot_id"], c["total_records"], c["inserted"], c["updated"], c["deleted"])
                )
            elif label in journal.expired:
                out.append(LoadResult(label, True, journal.expired[label], None, None, None, None, "expired"))
            elif label in journal.rejects:
                out.append(LoadResult(label, False, None, None, None, None, None, journal.rejects[label]))
            else:
                out.append(LoadResult(label, False, None, None, None, None, None, "not loaded"))
        return out

    def check(self, rows: DataFrame, label_col: str = "extract_label") -> dict[str, str]:
        """Why extracts can't be loaded, by label; those that can are absent."""
        return self._check_extracts(rows.select(F.col(label_col).alias("_label"), *self.columns))[0]

    def _keys_with_hashes(self, extracts: DataFrame) -> tuple[DataFrame, Column]:
        """One row per label and key, rows without a key one by one; and whether a key's rows differ.

        Rows of a key differ if the smallest and the largest of their hashes do,
        for either of two 64-bit hashes.  Only keys and hashes are shuffled, after
        a partial aggregation, so a hot key or a large group of rows without a key
        never meets in one task.
        """
        null_key = any_null(self.keys)
        hashes = {"_a": F.xxhash64(*self.columns), "_b": F.xxhash64(F.lit(1), *self.columns)}
        hashed = extracts.select("_label", *self.keys, *[x.alias(name) for name, x in hashes.items()])
        # Rows without a key are counted one by one, but exact repeats once.
        per_key = hashed.groupBy("_label", *self.keys, F.when(null_key, F.col("_a")).alias("_row")).agg(
            *[f(x).alias(f"{name}{x}") for x in hashes for name, f in (("least", F.min), ("most", F.max))]
        )
        return per_key, ~null_key & any_of([F.col(f"least{x}") != F.col(f"most{x}") for x in hashes])

    def conflicting_keys(self, rows: DataFrame, label_col: str = "extract_label") -> DataFrame:
        """The labels and keys for which an extract has rows that differ."""
        per_key, differ = self._keys_with_hashes(rows.select(F.col(label_col).alias("_label"), *self.columns))
        return per_key.where(differ).select(F.col("_label").alias(label_col), *self.keys)

    def _check_extracts(self, extracts: DataFrame) -> tuple[dict[str, str], int]:
        """Rejection reason per label (labels absent from the result are fine), and the number of keys in all labels."""
        per_key, differ = self._keys_with_hashes(extracts)
        found = per_key.groupBy("_label").agg(
            F.count_if(any_null(self.keys)).alias("null_rows"), F.count_if(differ).alias("conflicts"), F.count("*").alias("keys")
        ).collect()
        reasons = {}
        for p in found:
            if not p["null_rows"] and not p["conflicts"]:
                continue
            parts = []
            if p["null_rows"]:
                parts.append(f"{p['null_rows']} row(s) with a NULL key")
            if p["conflicts"]:
                parts.append(f"{p['conflicts']} key(s) with conflicting rows")
            reasons[p["_label"]] = "; ".join(parts)
        return reasons, sum(p["keys"] for p in found)

    def _load_pending(
        self,
        rows: DataFrame,
        label_col: str,
        pending: list[str],
        journal: JournalState,
        tag: bool,
        tag_of: Callable[[str], str],
        refuse: dict[str, str],
        scope: DataFrame | None = None,
        validate: bool = True,
    ) -> list[dict]:
        extracts = rows.where(F.col(label_col).isin(pending)).select(F.col(label_col).alias("_label"), *self.columns)
        checkable = [label for label in pending if label not in refuse]
        reasons, n_rows = dict(refuse), None
        if checkable and validate:
            found, n_rows = self._check_extracts(extracts.where(F.col("_label").isin(checkable)))
            reasons.update(found)
        accepted = [label for label in pending if label not in reasons]
        base_v = journal.last_version
        versions = {label: base_v + i + 1 for i, label in enumerate(accepted)}
        if tag:
            named: dict[str, str] = {}
            for label in accepted:
                name = tag_of(label)
                if named.setdefault(name, label) != label:
                    raise TableError(f"labels {named[name]!r} and {label!r} both give tag {name!r}")
                if name in journal.tags and journal.tags[name] != versions[label]:
                    raise TableError(f"tag {name!r} already names version {journal.tags[name]}")
        run_id = uuid.uuid4().hex
        counts = {}
        if accepted:
            if n_rows is None and scope is None:
                n_rows = extracts.count()
            log_rows = self._version_changes(extracts, versions, base_v, scope, journal, n_rows or 0)
            counts = self._write_log(log_rows, run_id, list(versions.values()))

        events = [] if journal.events else [self._creation(1, None)]
        seq = journal.next_seq + len(events)
        when = _now(journal.last_time)
        total = journal.total_rows
        for label in pending:
            if label in reasons:
                if journal.rejects.get(label) == reasons[label]:
                    continue
                events.append(
                    {"seq": seq, "event": "reject", "label": label, "reason": reasons[label], "event_time": when}
                )
                seq += 1
                continue
            v = versions[label]
            counted = self._counted(counts.get(v, (0, 0, 0)), total)
            total = counted["total_records"]
            events.append(
                {
                    "seq": seq,
                    "event": "commit",
                    "snapshot_id": v,
                    "parent_id": v - 1 if v > 1 else None,
                    "label": label,
                    "run_id": run_id,
                    **counted,
                    "event_time": when,
                }
            )
            seq += 1
            if tag and tag_of(label) not in journal.tags:
                events.append(
                    {"seq": seq, "event": "tag", "snapshot_id": v, "tag": tag_of(label), "event_time": when}
                )
                seq += 1
        # The journal file is the commit point of the whole run.
        if events:
            self._append_journal(events)
        return events

    @staticmethod
    def _counted(changes: tuple[int, int, int], total_before: int) -> dict:
        """The journal's figures for a version that inserts, updates and deletes so many keys."""
        inserted, updated, deleted = changes
        added, removed = inserted + updated, deleted + updated
        return {
            "operation": "append" if removed == 0 else ("delete" if added == 0 else "overwrite"),
            "inserted": inserted,
            "updated": updated,
            "deleted": deleted,
            "added_records": added,
            "deleted_records": removed,
            "total_records": total_before + inserted - deleted,
        }

    def _version_changes(
        self,
        extracts: DataFrame,
        versions: dict[str, int],
        base_v: int,
        scope: DataFrame | None = None,
        journal: JournalState | None = None,
        n_rows: int = 0,
    ) -> DataFrame:
        """The change rows that turn version ``base_v`` into the first extract, that into the second, and so on.

        ``n_rows`` is the number of rows in ``extracts``, about: many rows are dealt
        to more tasks than the session's shuffles have.
        """
        last_v = max(versions.values())
        mapping = F.create_map(*[x for label, v in versions.items() for x in (F.lit(label), F.lit(v))])
        new = extracts.where(F.col("_label").isin(list(versions))).select(
            *self.columns,
            F.element_at(mapping, F.col("_label")).cast("bigint").alias("_v"),
            F.lit(1).alias("_src"),
            F.lit(FEED_INSERT).alias("_ct"),
        )
        if base_v > 0:
            # The committed images up to the base version go into the same
            # shuffle as the new rows: one window per key both finds the base
            # state (the key's last image, if it is an INSERT) and compares
            # consecutive versions, so the base state is never shuffled twice.
            history = self._images(base_v, journal, keys=scope).select(
                *self.columns,
                F.col("_version").alias("_v"),
                F.lit(0).alias("_src"),
                F.col("_change_type").alias("_ct"),
            )
            both = history.unionByName(new)
        else:
            both = new
        if scope is None and journal is not None:
            n_rows += sum(c["added_records"] + c["deleted_records"] for c in journal.commits.values())
        tasks = max(min(n_rows // ROWS_PER_TASK, UNSORTED_TASKS), n_rows // MOST_ROWS_PER_TASK)
        if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            both = both.repartition(tasks, *self.keys)
        w = Window.partitionBy(*self.keys).orderBy("_v", "_src", "_ct")
        seq = both.select(
            *self.columns,
            "_v",
            "_src",
            "_ct",
            F.lag("_v").over(w).alias("_pv"),
            F.lag("_src").over(w).alias("_psrc"),
            F.lag("_ct").over(w).alias("_pct"),
            F.lead("_v").over(w).alias("_nv"),
            F.lead("_src").over(w).alias("_nsrc"),
            F.lag(F.struct(*self.payload)).over(w).alias("_prev"),
        )
        is_new = F.col("_src") == 1
        # Rows that an extract repeats are neighbours here: only the first one
        # can insert or update, and only the last one can be followed by a gap.
        is_first = is_new & ~F.coalesce((F.col("_psrc") == 1) & (F.col("_pv") == F.col("_v")), F.lit(False))
        follows_new = (F.col("_psrc") == 1) & (F.col("_pv") == F.col("_v") - 1)
        follows_base = (
            (F.col("_psrc") == 0) & (F.col("_pct") == FEED_INSERT) & (F.col("_v") == F.lit(base_v + 1))
        )
        was_present = F.coalesce(follows_new | follows_base, F.lit(False))
        changed = any_of([values_differ(F.col(f"_prev.{c}"), F.col(c)) for c in self.payload])
        updated = is_first & was_present & changed
        inserted = is_first & ~was_present
        not_next = F.col("_nv").isNull() | (F.col("_nv") > F.col("_v") + 1)
        gone_next = is_new & not_next & (F.col("_v") < F.lit(last_v))
        # A key of the base state (its last committed image is an INSERT) that
        # has no row in the first new version is deleted there.
        last_base_image = ~is_new & (F.col("_nsrc").isNull() | (F.col("_nsrc") == 1)) & (F.col("_ct") == FEED_INSERT)
        base_gone = (
            last_base_image
            & (F.col("_nv").isNull() | (F.col("_nv") != F.lit(base_v + 1)))
            & F.lit(base_v < last_v)
        )

        def image(values: dict[str, Column], change_type: str, cdc: Column, version: Column) -> Column:
            return F.struct(
                *[values[c].alias(c) for c in self.columns],
                F.lit(change_type).alias("_change_type"),
                cdc.alias("_cdc"),
                version.alias("_version"),
            )

        current = {c: F.col(c) for c in self.columns}
        previous = {c: (F.col(c) if c in self.keys else F.col(f"_prev.{c}")) for c in self.columns}
        images = F.array(
            F.when(updated, image(previous, FEED_DELETE, F.lit(UPDATE), F.col("_v"))),
            F.when(
                updated | inserted,
                image(current, FEED_INSERT, F.when(updated, F.lit(UPDATE)).otherwise(F.lit(INSERT)), F.col("_v")),
            ),
            F.when(gone_next, image(current, FEED_DELETE, F.lit(DELETE), F.col("_v") + 1)),
            F.when(base_gone, image(current, FEED_DELETE, F.lit(DELETE), F.lit(base_v + 1).cast("bigint"))),
        )
        # Most rows of a full extract change nothing; no images are built for them.
        changing = seq.where(updated | inserted | gone_next | base_gone)
        return changing.select(F.inline(F.filter(images, lambda x: x.isNotNull())))

    def _write_log(self, log_rows: DataFrame, run_id: str, versions: Sequence[int]) -> dict[int, tuple[int, int, int]]:
        """Append a run's change rows of ``versions``; keys inserted, updated and deleted by version.

        The rows are dealt by version, so that a version gets as many files as its
        size asks for.  They are counted on their way to the files, behind the last
        shuffle, where a repeated task does not count twice.
        """
        kinds = {"i": (FEED_INSERT, INSERT), "u": (FEED_INSERT, UPDATE), "d": (FEED_DELETE, DELETE)}
        of_kind = {k: (F.col("_change_type") == change) & (F.col("_cdc") == cdc) for k, (change, cdc) in kinds.items()}
        found: dict[int, tuple[int, int, int]] = {}
        for block in batched(versions, VERSIONS_AT_ONCE):
            counts = [F.count_if((F.col("_version") == v) & is_kind).alias(f"{k}{v}") for v in block for k, is_kind in of_kind.items()]
            written = Observation()
            part = log_rows.where(F.col("_version").between(block[0], block[-1])) if len(versions) > len(block) else log_rows
            dealt = part.withColumn("_run", F.lit(run_id)).hint("rebalance", "_version")
            dealt.observe(written, *counts).write.mode("append").partitionBy("_version", "_run").parquet(self.log_path)
            seen = written.get
            found |= {v: tuple(seen.get(f"{k}{v}") or 0 for k in kinds) for v in block}
        return found

    # ------------------------------------------------------------------- tags
    def create_tag(self, name: str, version: int | None = None) -> None:
        """Name a version.  Re-creating a tag for the same version is a no-op;
        a tag that names another version is an error and changes nothing."""
        with _write_lock(self.path):
            return self._create_tag(name, version)

    def _create_tag(self, name: str, version: int | None = None) -> None:
        journal = self.journal()
        version = journal.last_version if version is None else int(version)
        if version not in journal.commits:
            raise TableError(f"unknown version {version}")
        if name in journal.tags:
            if journal.tags[name] == version:
                return
            raise TableError(f"tag {name!r} already names version {journal.tags[name]}")
        self._append_journal(
            [
                {
                    "seq": journal.next_seq,
                    "event": "tag",
                    "snapshot_id": version,
                    "tag": name,
                    "event_time": _now(journal.last_time),
                }
            ]
        )

    def backfill_tags(self, labels: Sequence[str]) -> list[tuple[int, int, str]]:
        """Give the i-th version (oldest first) the i-th label as tag.

        Fails without tagging anything when the counts differ.  Returns
        ``(seq, snapshot_id, tag)`` pairs, ``seq`` counting from 0.
        """
        with _write_lock(self.path):
            return self._backfill_tags(labels)

    def _backfill_tags(self, labels: Sequence[str]) -> list[tuple[int, int, str]]:
        journal = self.journal()
        versions = sorted(journal.commits)
        names = [label_to_tag_py(label) for label in labels]
        if len(versions) != len(names):
            raise TableError(f"{len(versions)} versions but {len(names)} labels; no tag created")
        pairs = list(zip(range(len(versions)), versions, names))
        for _, v, name in pairs:
            if name in journal.tags and journal.tags[name] != v:
                raise TableError(f"tag {name!r} already names version {journal.tags[name]}")
        seq = journal.next_seq
        when = _now(journal.last_time)
        events = []
        for _, v, name in pairs:
            if name not in journal.tags:
                events.append({"seq": seq, "event": "tag", "snapshot_id": v, "tag": name, "event_time": when})
                seq += 1
        self._append_journal(events)
        return pairs

    def resolve(self, ref: int | str, journal: JournalState | None = None) -> int:
        """Version id of a tag or version: a ``str`` is always a tag, an ``int`` a version."""
        journal = journal or self.journal()
        if isinstance(ref, str):
            if ref not in journal.tags:
                raise TableError(f"unknown tag {ref!r}")
            return journal.tags[ref]
        if isinstance(ref, bool) or not isinstance(ref, int):
            raise TableError(f"a version must be an int or a tag name, got {ref!r}")
        if ref not in journal.commits:
            raise TableError(f"unknown version {ref}")
        return ref

    # ------------------------------------------------------------------ reads
    def log(self, after: int | None = None, upto: int | None = None, journal: JournalState | None = None) -> DataFrame:
        """Committed change-log rows of versions in ``(after, upto]``.

        Only the folders of these versions are listed and read.
        """
        journal = journal or self.journal()
        return self._committed_log(journal, after, upto).drop("_run")

    def _committed_log(
        self, journal: JournalState, after: int | None = None, upto: int | None = None, file_info: bool = False
    ) -> DataFrame:
        """Committed log rows, read from every log folder the journal points at."""
        parts = []
        for root, runs in journal.runs_by_log_root(self.log_path).items():
            folders = [
                f"{root}/_version={v}/_run={run}"
                for run, versions in runs.items()
                for v in versions
                if (after is None or v > after) and (upto is None or v <= upto) and journal.changed(v)
            ]
            if not folders:
                continue
            df = self.spark.read.schema(self.log_schema).option("basePath", root).parquet(*folders)
            if file_info:
                df = df.select(
                    "*",
                    F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_size").alias("file_size_in_bytes"),
                )
            parts.append(df)
        if not parts:
            empty = self.spark.createDataFrame([], self.log_schema)
            if file_info:
                empty = empty.select("*", F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("bigint").alias("file_size_in_bytes"))
            return empty
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def fork(self, path: str, ref: int | str | None = None) -> "VersionedTable":
        """A new table at ``path`` whose history is this table's up to ``ref`` (latest by default).

        Only journal rows are written: the new table's early versions keep
        pointing at this table's log files, so nothing is copied however large
        the table is.  Later loads into the fork write to the fork's own log
        and leave this table unchanged.
        """
        with _write_lock(path.rstrip("/")):
            return self._fork(path, ref)

    def _fork(self, path: str, ref: int | str | None) -> "VersionedTable":
        journal = self.journal()
        version = journal.last_version if ref is None else self.resolve(ref, journal)
        fork = VersionedTable(self.spark, path, self.schema, self.keys)
        if fork.exists():
            return fork
        events = []
        for e in journal.events:
            if e["event"] == "commit" and e["snapshot_id"] <= version:
                events.append({**e, "log_root": e["log_root"] or self.log_path})
            elif e["event"] == "create" or (e["event"] == "tag" and e["snapshot_id"] <= version):
                events.append(dict(e))
        fork._append_journal(events)
        return fork

    def copy_without(self, path: str, keys: DataFrame) -> "VersionedTable":
        """A new table at ``path`` with this one's versions and tags, but no image of ``keys`` in any file.

        Counts in the journal are those of the rows that are left.  Saved states
        are not copied.  This table stays as it is: to erase the keys for good,
        its owner removes its folder once readers use the copy.
        """
        with _write_lock(path.rstrip("/")):
            copy = VersionedTable(self.spark, path, self.schema, self.keys)
            if copy.exists():
                raise TableError(f"there is a table at {path} already")
            journal, run_id = self.journal(), uuid.uuid4().hex
            left = self.log(journal=journal).join(keys.select(*self.keys).distinct(), self.keys, "left_anti")
            counts = copy._write_log(left.select(*self.columns, "_change_type", "_cdc", "_version"), run_id, sorted(journal.commits))
            events, total = [], 0
            for e in journal.events:
                if e["event"] == "commit":
                    counted = self._counted(counts.get(e["snapshot_id"], (0, 0, 0)), total)
                    total = counted["total_records"]
                    e = {**e, **counted, "run_id": run_id, "log_root": None}
                if e["event"] != "checkpoint":
                    events.append(e)
            copy._append_journal(events)
            return copy

    def copy_with(self, path: str, versions: Sequence[int]) -> "VersionedTable":
        """A new table at ``path`` that keeps only ``versions`` of this one, with their numbers and tags.

        The first of them inserts all its rows, each later one what differs from the
        one before it.  A row that only other versions held is in no file of the
        copy, and their tags are unknown there; their labels count as loaded.
        """
        with _write_lock(path.rstrip("/")):
            copy = VersionedTable(self.spark, path, self.schema, self.keys)
            if copy.exists():
                raise TableError(f"there is a table at {path} already")
            journal, run_id, kept = self.journal(), uuid.uuid4().hex, sorted(set(versions))
            for v in kept:
                self.resolve(v, journal)
            counts = copy._write_log(self._changes_among(kept, journal), run_id, kept)
            events, total, parent = [], 0, None
            for e in journal.events:
                if e["event"] == "commit" and e["snapshot_id"] in counts:
                    counted = self._counted(counts[e["snapshot_id"]], total)
                    total = counted["total_records"]
                    events.append({**e, **counted, "parent_id": parent, "run_id": run_id, "log_root": None})
                    parent = e["snapshot_id"]
                elif e["event"] == "commit":
                    events.append({"seq": e["seq"], "event": "expire", "label": e["label"], "snapshot_id": e["snapshot_id"], "event_time": e["event_time"]})
                elif e["event"] not in ("checkpoint", "tag") or (e["event"] == "tag" and e["snapshot_id"] in counts):
                    events.append(e)
            copy._append_journal(events)
            return copy

    def copy_with_extracts(self, path: str, extracts: DataFrame, labels: Sequence[str], label_col: str = "extract_label") -> "VersionedTable":
        """A new table at ``path`` with a version and a tag for each of ``labels``, in their order.

        Labels that this table has loaded keep their rows; the others get those of
        ``extracts``, which has one row for each label and key.  The history equals
        that of loading all extracts in order, but only the change rows of this
        table and the rows of the new extracts are read and shuffled.
        """
        with _write_lock(path.rstrip("/")):
            copy = VersionedTable(self.spark, path, self.schema, self.keys)
            if copy.exists():
                raise TableError(f"there is a table at {path} already")
            journal, run_id, tags = self.journal(), uuid.uuid4().hex, [label_to_tag_py(label) for label in labels]
            loaded = {c["label"]: v for v, c in sorted(journal.commits.items())}
            if [label for label in labels if label in loaded] != list(loaded):
                raise TableError("the labels of all versions must be among the given ones, in the same order")
            if len(set(tags)) < len(tags):
                raise TableError("two labels give the same tag")
            # Versions that stay neighbours move together: from their place in this table to the one in the copy.
            moves: list[dict] = []
            for old, new in enumerate(k for k, label in enumerate(labels) if label in loaded):
                if not moves or moves[-1]["shift"] != new - old:
                    moves.append({"since": old, "shift": new - old})
                moves[-1]["until"] = old + 1
            moved = F.transform(
                array_literal(moves, "array<struct<since:int,until:int,shift:int>>"),
                lambda x: F.struct(
                    (F.greatest("_first", x["since"]) + x["shift"]).alias("_first"), (F.least("_end", x["until"]) + x["shift"]).alias("_end")
                ),
            )
            kept = self._stretches(list(loaded.values()), journal).select(*self.columns, F.inline(F.filter(moved, lambda x: x["_first"] < x["_end"])))
            place = F.array_position(array_literal(labels, "array<string>"), F.col(label_col)).cast("int")
            new = extracts.where(F.col(label_col).isin([label for label in labels if label not in loaded]))
            lives = kept.unionByName(new.select(*self.columns, (place - 1).alias("_first"), place.alias("_end")))
            versions = range(1, len(labels) + 1)
            counts = copy._write_log(self._changes_between(lives, versions), run_id, versions)
            events, total, when = [copy._creation(1, None)], 0, _now(None)
            for v, label, tag in zip(versions, labels, tags):
                counted = self._counted(counts[v], total)
                total = counted["total_records"]
                commit = {"event": "commit", "snapshot_id": v, "parent_id": v - 1 if v > 1 else None, "label": label, "run_id": run_id, **counted}
                for e in (commit, {"event": "tag", "snapshot_id": v, "tag": tag}):
                    events.append({"seq": len(events) + 1, "event_time": when, **e})
            copy._append_journal(events)
            return copy

    def _changes_among(self, versions: Sequence[int], journal: JournalState) -> DataFrame:
        """The change rows of a history that has only ``versions``, which are sorted."""
        return self._changes_between(self._stretches(versions, journal), versions)

    def _stretches(self, versions: Sequence[int], journal: JournalState) -> DataFrame:
        """Each row image with the stretch of the sorted ``versions`` that show it: their places from ``_first`` to before ``_end``."""
        place = positions(versions, journal.last_version)
        return self.image_lifetimes(journal).select(*self.columns, place(F.col("from_version")).alias("_first"), place(F.col("to_version")).alias("_end"))

    def _changes_between(self, lives: DataFrame, versions: Sequence[int]) -> DataFrame:
        """The change rows of a history of ``versions`` whose row images are shown in the stretches ``lives``.

        Images of a key that follow one another there with the same values are one
        image.  The windows share the partitioning by key.
        """
        numbers = array_literal(versions, "array<bigint>")
        w, row = Window.partitionBy(*self.keys).orderBy("_first"), F.struct(*self.payload)
        shown = lives.where(F.col("_first") < F.col("_end")).select(
            "*",
            F.when(F.lag("_end").over(w) == F.col("_first"), F.lag(row).over(w)).alias("_old"),
            F.when(F.lead("_first").over(w) == F.col("_end"), F.lead(row).over(w)).alias("_new"),
        )
        comes = ~F.col("_old").eqNullSafe(row)
        goes = (F.col("_end") < len(versions)) & ~F.col("_new").eqNullSafe(row)

        def change(when: Column, change_type: str, other: str, alone: str, at: str) -> Column:
            kind = F.when(F.col(other).isNull(), alone).otherwise(UPDATE)
            return F.when(when, F.struct(F.lit(change_type).alias("_change_type"), kind.alias("_cdc"), F.get(numbers, F.col(at)).alias("_version")))

        changes = F.array_compact(F.array(change(comes, FEED_INSERT, "_old", INSERT, "_first"), change(goes, FEED_DELETE, "_new", DELETE, "_end")))
        return shown.select(*self.columns, F.inline(changes))

    def stored_keys(self) -> DataFrame:
        """Each key with the path of each file that holds a row of it, as often as it does.

        Covers every file in the folders of this table's log and saved states, also
        those that no version needs, and the logs that its first versions come from.
        """
        roots = {self.log_path, self.checkpoint_root, *self.journal().runs_by_log_root(self.log_path)}
        found = [self.spark.read.schema(self.schema).parquet(root) for root in sorted(roots) if path_exists(self.spark, root)]
        held = [rows.select(*self.keys, F.col("_metadata.file_path").alias("file_path")) for rows in found]
        nothing = self.spark.createDataFrame([], self.schema).select(*self.keys, F.lit("").alias("file_path"))
        return reduce(DataFrame.unionByName, held) if held else nothing

    def _images(self, version: int, journal: JournalState, keys: DataFrame | None = None) -> DataFrame:
        """Committed row images up to ``version``: the latest saved state at or
        before it (as INSERT images) plus the later log, optionally cut down to
        ``keys``."""
        saved = [v for v in journal.checkpoints if v <= version]
        if saved:
            cp = max(saved)
            base = self.spark.read.schema(self.schema).parquet(
                f"{self.checkpoint_root}/_version={cp}/_run={journal.checkpoints[cp]}"
            )
            images = base.select(
                *self.columns,
                F.lit(FEED_INSERT).alias("_change_type"),
                F.lit(INSERT).alias("_cdc"),
                F.lit(cp).cast("bigint").alias("_version"),
            ).unionByName(self.log(after=cp, upto=version, journal=journal))
        else:
            images = self.log(upto=version, journal=journal)
        if keys is not None:
            images = images.join(keys.select(*self.keys).distinct(), self.keys, "left_semi")
        return images

    def state_at(
        self, version: int, journal: JournalState | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """The table's rows as of ``version`` (an int; see ``read`` for tags).

        Per key, the newest image up to ``version`` wins and is kept when it
        is an INSERT.  Spark plans the top-1 per key as a ``WindowGroupLimit``
        that already runs before the shuffle.  With ``keys`` (a DataFrame of
        key values) only those keys are read.
        """
        journal = journal or self.journal()
        if version == 0:
            return self.spark.createDataFrame([], self.schema)
        images = self._images(version, journal, keys)
        newest = Window.partitionBy(*self.keys).orderBy(F.col("_version").desc(), F.col("_change_type").desc())
        return (
            images.withColumn("_rn", F.row_number().over(newest))
            .where((F.col("_rn") == 1) & (F.col("_change_type") == FEED_INSERT))
            .select(*self.columns)
        )

    def register(self, name: str, ref: int | str | None = None) -> DataFrame:
        """Expose the table as of a tag or version (latest by default) as a temporary view."""
        df = self.read(ref)
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def read_keys(self, keys: DataFrame, ref: int | str | None = None) -> DataFrame:
        """Rows of the given keys as of a tag or version (latest by default)."""
        journal = self.journal()
        version = journal.last_version if ref is None else self.resolve(ref, journal)
        return self.state_at(version, journal, keys=keys)

    def read(self, ref: int | str | None = None) -> DataFrame:
        """The table as of a tag (``str``) or version (``int``); latest by default."""
        journal = self.journal()
        version = journal.last_version if ref is None else self.resolve(ref, journal)
        return self.state_at(version, journal)

    def save_checkpoint(self, ref: int | str) -> str:
        """Write the state at ``ref`` as a Parquet table and record it.

        Later reads of that version or newer start from it and replay only
        the later log.  Returns the folder written.
        """
        with _write_lock(self.path):
            return self._save_checkpoint(ref)

    def _save_checkpoint(self, ref: int | str) -> str:
        journal = self.journal()
        version = self.resolve(ref, journal)
        run_id = uuid.uuid4().hex
        target = f"{self.checkpoint_root}/_version={version}/_run={run_id}"
        self.state_at(version, journal).write.mode("errorifexists").parquet(target)
        self._append_journal(
            [
                {
                    "seq": journal.next_seq,
                    "event": "checkpoint",
                    "snapshot_id": version,
                    "run_id": run_id,
                    "event_time": _now(journal.last_time),
                }
            ]
        )
        return target

    def changes(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """Change feed of versions in ``(start, end]`` (all versions by default).

        ``_change_ordinal`` counts versions from ``start`` (``version - start - 1``).
        """
        journal = self.journal()
        origin = 0 if start is None else start
        feed = self.log(after=start, upto=end, journal=journal)
        return feed.select(
            *self.columns,
            "_change_type",
            (F.col("_version") - F.lit(origin) - 1).cast("int").alias("_change_ordinal"),
            F.col("_version").alias("_commit_snapshot_id"),
            "_cdc",
        )

    def image_lifetimes(self, journal: JournalState | None = None) -> DataFrame:
        """Every row image with the versions it was current: ``[from_version, to_version)``.

        One window per key ordered by version: the row after an ``INSERT``
        image is the ``DELETE`` that ends it, if any.
        """
        journal = journal or self.journal()
        log = self.log(journal=journal)
        w = Window.partitionBy(*self.keys).orderBy("_version", "_change_type")
        return (
            log.withColumn("_next", F.lead("_version").over(w))
            .where(F.col("_change_type") == FEED_INSERT)
            .select(
                *self.columns,
                F.col("_version").alias("from_version"),
                F.col("_next").alias("to_version"),
                F.col("_cdc"),
            )
        )

    def states_at_tags(self, journal: JournalState | None = None) -> DataFrame:
        """The state at every tag in one pass, with ``tag`` and ``snapshot_id``.

        Each row image lives over ``[from_version, to_version)``.  Two lookups say
        where these versions stand among the tags, sorted by version; the tags in
        between are those that show the image.
        """
        journal = journal or self.journal()
        tags = sorted((v, t) for t, v in journal.tags.items())
        place = positions([v for v, _ in tags], journal.last_version)
        named = array_literal([{"tag": t, "snapshot_id": v} for v, t in tags], "array<struct<tag:string,snapshot_id:bigint>>")
        first = place(F.col("from_version"))
        shown = F.slice(named, first + 1, place(F.col("to_version")) - first)
        return self.image_lifetimes(journal).select(*self.columns, F.inline(shown)).select("tag", "snapshot_id", *self.columns)

    # -------------------------------------------------------------- metadata
    def history(self) -> DataFrame:
        """Versions oldest first: ``made_current_at, snapshot_id, parent_id, is_current_ancestor``."""
        j = self.journal_frame().where(F.col("event") == "commit")
        return j.select(
            F.col("snapshot_id"),
            F.col("parent_id"),
            F.lit(True).alias("is_current_ancestor"),
            F.col("event_time").alias("made_current_at"),
        )

    def snapshots(self) -> DataFrame:
        """Per version: operation and record counts (added, deleted, total) and commit time."""
        j = self.journal_frame().where(F.col("event") == "commit")
        return j.select(
            "snapshot_id",
            "parent_id",
            "operation",
            "added_records",
            "deleted_records",
            "total_records",
            F.col("event_time").alias("committed_at"),
            F.col("label"),
            "inserted",
            "updated",
            "deleted",
        )

    def tags(self) -> DataFrame:
        return self.journal_frame().where(F.col("event") == "tag").select("tag", "snapshot_id")

    def audit_log(self) -> DataFrame:
        """Commits and tag creations in order, with the latest committed version at each."""
        j = self.journal_frame().where(F.col("event").isin("commit", "tag"))
        # The journal has a handful of rows per version; one window over it is cheap.
        order = Window.orderBy("seq")
        running = order.rowsBetween(Window.unboundedPreceding, 0)
        return j.select(
            F.row_number().over(order).cast("bigint").alias("seq"),
            "event",
            F.when(F.col("event") == "tag", F.col("tag")).alias("tag"),
            F.max(F.when(F.col("event") == "commit", F.col("snapshot_id"))).over(running).alias("latest_snapshot_id"),
            "event_time",
        )

    def files(self) -> DataFrame:
        """Data files holding the current table's rows.

        Per file: path, format, the version that wrote it, its live records (rows of
        the current table), file size, per-column NULL counts over the live
        records, and lower and upper bounds (as text) over all row images in it.

        A row's newest image is found from its key and version.  What is shuffled
        besides is a number for the file and one bit for each column that is NULL.
        """
        journal = self.journal()
        if not journal.commits:
            return self.spark.createDataFrame([], FILES_SCHEMA)
        log = self._committed_log(journal, file_info=True).withColumn("_file", F.xxhash64("file_path"))
        n_words = -(-len(self.columns) // 60)
        nulls = [
            sum((F.col(c).isNull().cast("long") * (1 << k) for k, c in enumerate(self.columns[60 * w : 60 * w + 60])), F.lit(0).cast("long")).alias(f"_nulls{w}")
            for w in range(n_words)
        ]
        is_live = F.col("_change_type") == FEED_INSERT
        image = log.select(*self.keys, (F.col("_version") * 2 + is_live.cast("int")).alias("_age"), "_file", *nulls)
        words = [f"_nulls{w}" for w in range(n_words)]
        newest = image.groupBy(*self.keys).agg(F.max("_age").alias("_age"), *[F.max_by(c, "_age").alias(c) for c in ("_file", *words)])

        def is_null(k: int) -> Column:
            return F.getbit(f"_nulls{k // 60}", F.lit(k % 60)) == 1

        live = newest.where(F.col("_age") % 2 == 1).groupBy("_file").agg(
            F.count("*").alias("record_count"), *[F.count_if(is_null(k)).alias(f"_nulls_{c}") for k, c in enumerate(self.columns)]
        )
        bounds = log.groupBy("_file", "file_path", "file_size_in_bytes", "_version").agg(
            *[f(F.col(c).cast("string")).alias(f"_{name}_{c}") for c in self.columns for name, f in (("min", F.min), ("max", F.max))]
        )
        per_file = live.join(bounds, "_file")

        def as_map(prefix: str) -> Column:
            return F.create_map(*[x for c in self.columns for x in (F.lit(c), F.col(f"{prefix}{c}"))])

        return per_file.select(
            "file_path",
            F.lit("PARQUET").alias("file_format"),
            F.col("_version").alias("snapshot_id"),
            F.col("record_count").cast("bigint"),
            F.col("file_size_in_bytes").cast("bigint"),
            as_map("_nulls_").alias("null_value_counts"),
            as_map("_min_").alias("lower_bounds"),
            as_map("_max_").alias("upper_bounds"),
        )
