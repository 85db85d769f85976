"""Gap-based sessions against a brute-force walk over each user's sorted events."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from reelhouse.operators.facts import sessions_by_gap

GAP = 1800
BASE = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)


def naive_utc(t: dt.datetime) -> dt.datetime:
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def brute_force(events):
    by_user = {}
    for user, t, w in events:
        by_user.setdefault(user, []).append((t, w))
    out = set()
    for user, rows in by_user.items():
        rows.sort()
        start = prev = rows[0][0]
        n, total = 0, 0
        for t, w in rows:
            if (t - prev).total_seconds() > GAP:
                out.add((user, naive_utc(start), naive_utc(prev), n, total))
                start, n, total = t, 0, 0
            n += 1
            total += w or 0
            prev = t
        out.add((user, naive_utc(start), naive_utc(prev), n, total))
    return out


def make_events(seed: int):
    rng = random.Random(seed)
    events = []
    # A busy account that never pauses longer than the gap: one session across many hours.
    t = BASE
    for _ in range(400):
        t += dt.timedelta(seconds=rng.randint(1, GAP))
        events.append(("busy", t, rng.choice([None, 5])))
    # Events exactly one gap apart stay together; one second more splits them.
    events += [("edge", BASE, 1), ("edge", BASE + dt.timedelta(seconds=GAP), 1),
               ("edge", BASE + dt.timedelta(seconds=2 * GAP + 1), 1)]
    # Equal timestamps count once each, also across an hour border.
    border = BASE + dt.timedelta(hours=5)
    events += [("dup", border - dt.timedelta(seconds=1), 2), ("dup", border, 3), ("dup", border, 3)]
    for u in range(30):
        t = BASE + dt.timedelta(minutes=rng.randint(0, 6000))
        for _ in range(rng.randint(1, 30)):
            t += dt.timedelta(seconds=rng.choice([10, 600, 1799, 1800, 1801, 7200, 90000]))
            events.append((f"u{u}", t, rng.choice([None, 0, 30, 600])))
    return events


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    events = make_events(seed)
    df = spark.createDataFrame(events, "user_id string, event_ts timestamp, watch_time_sec bigint")
    got = {(r.user_id, r.session_start, r.session_end, r.total_events, r.total_watch_time_sec)
           for r in sessions_by_gap(df, GAP).collect()}
    assert got == brute_force(events)


def test_small_slices_give_the_same_sessions(spark):
    events = make_events(3)
    df = spark.createDataFrame(events, "user_id string, event_ts timestamp, watch_time_sec bigint")
    hourly = sorted(map(tuple, sessions_by_gap(df, GAP, 3600).collect()))
    fine = sorted(map(tuple, sessions_by_gap(df, GAP, 300).collect()))
    assert hourly == fine
