"""Change events applied in event-time order, compared with a plain Python replay."""

import datetime as dt
import random

import pytest

from support import rows_of
from ledgerline.operators.events import apply_events, final_state, sequence_events, skipped_events

COLS = ["k", "a"]
EVENT_SCHEMA = "change_id long, emitted_at timestamp, cdc string, k string, a string"


def replay(base, events):
    """Brute force: walk each key's events in (emitted_at, change_id) order."""
    table = dict(base)
    skipped = {}
    for cid, at, cdc, k, a in sorted(events, key=lambda e: (e[1], e[0])):
        op = (cdc or "").strip().upper()
        if op not in ("I", "U", "D"):
            skipped[cid] = "bad_cdc"
        elif k is None:
            skipped[cid] = "null_key"
        elif op == "I":
            if k in table:
                skipped[cid] = "insert_existing"
            else:
                table[k] = a
        elif k not in table:
            skipped[cid] = "missing_key"
        elif op == "U":
            table[k] = a
        else:
            del table[k]
    return sorted(table.items(), key=lambda t: t[0]), skipped


def test_late_event_takes_its_place_in_time(spark):
    t = dt.datetime(2024, 12, 1)
    base = spark.createDataFrame([("1", "old")], "k string, a string")
    events = spark.createDataFrame(
        [
            (2, t + dt.timedelta(hours=2), "U", "1", "newest"),
            (1, t + dt.timedelta(hours=1), "U", "1", "older but delivered later"),
        ],
        EVENT_SCHEMA,
    )
    assert rows_of(apply_events(base, events, ["k"], COLS)) == [("1", "newest")]


@pytest.mark.parametrize("chunk_seconds", [60, 3600])
def test_random_event_streams_match_the_replay(spark, chunk_seconds):
    rng = random.Random(7)
    t = dt.datetime(2024, 12, 1)
    for _ in range(3):
        base = {str(k): f"b{k}" for k in range(4) if rng.random() < 0.6}
        events = []
        for cid in range(40):
            events.append((
                cid,
                t + dt.timedelta(minutes=rng.randint(0, 20)),  # ties on purpose
                rng.choice(["I", "U", "D", " u", "d ", "X", None]),
                rng.choice(["0", "1", "2", "3", None]),
                rng.choice(["p", "q", None]),
            ))
        want_rows, want_skipped = replay(base, events)
        base_df = spark.createDataFrame(list(base.items()), "k string, a string")
        ev_df = spark.createDataFrame(events, EVENT_SCHEMA)
        seq = sequence_events(base_df, ev_df, ["k"], COLS, chunk_seconds=chunk_seconds)
        got_rows = rows_of(final_state(seq, ["k"], COLS).where("_present").select(*COLS))
        got_skipped = {r["_e_change_id"]: r["_skip"] for r in skipped_events(seq).collect()}
        assert got_rows == want_rows
        assert got_skipped == want_skipped
