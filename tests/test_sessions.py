"""Gap sessions against a brute-force Python sessionizer."""

import datetime as dt
import random

from courselake.operators import session_summaries


def brute_force(rows, gap):
    by_key = {}
    for k, t, c in rows:
        by_key.setdefault(k, []).append((t, c))
    out = set()
    for k, evs in by_key.items():
        evs.sort(key=lambda e: e[0])
        start, last, n, cs = None, None, 0, set()
        for t, c in evs:
            if last is None or (t - last).total_seconds() > gap:
                if start is not None:
                    out.add((k, start, last, n, len(cs)))
                start, n, cs = t, 0, set()
            n += 1
            if c is not None:
                cs.add(c)
            last = t
        out.add((k, start, last, n, len(cs)))
    return out


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 2, 1)
    rows = []
    for key in range(6):
        t = base
        for _ in range(rng.randint(1, 60)):
            t = t + dt.timedelta(seconds=rng.choice([0, 5, 1799, 1800, 1801, 3600, 86000, 90000]))
            rows.append((key, t, rng.choice([None, 1, 2, 3])))
    # A hot key with events every 10 minutes across several midnights: one long session.
    for i in range(500):
        rows.append((99, base + dt.timedelta(minutes=10 * i), i % 4))
    # Exactly one gap apart across midnight, and a repeated row.
    rows += [(7, dt.datetime(2026, 2, 1, 23, 45), 1), (7, dt.datetime(2026, 2, 2, 0, 15), 2), (7, dt.datetime(2026, 2, 2, 0, 15), 2)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, c long")
    got = {
        (r.k, r.session_start, r.session_end, r.n_events, r.n_distinct_c)
        for r in session_summaries(df, "k", "t", 1800, distinct=("c",)).collect()
    }
    assert got == brute_force(rows, 1800)
    assert len(got) == len(session_summaries(df, "k", "t", 1800, distinct=("c",)).collect())


def test_sessions_without_distinct_columns(spark):
    base = dt.datetime(2026, 3, 1)
    rows = [(1, base + dt.timedelta(minutes=m), None) for m in (0, 20, 50, 70, 200, 230, 231, 500)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, c long")
    a = {tuple(r) for r in session_summaries(df, "k", "t", 1800).collect()}
    assert {(r[1], r[3]) for r in a} == {(base, 4), (base + dt.timedelta(minutes=200), 3), (base + dt.timedelta(minutes=500), 1)}


def test_sessions_of_a_busy_account_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 2, 1)
    rows = []
    t = base
    # A busy shared account, and a few ordinary users.
    for _ in range(400):
        t = t + dt.timedelta(seconds=rng.choice([1, 60, 1799, 1800, 1801, 4000]))
        rows.append((4242, t, rng.choice([None, 1, 2])))
    for key in range(5):
        t = base
        for _ in range(20):
            t = t + dt.timedelta(seconds=rng.choice([30, 1801, 50000]))
            rows.append((key, t, 1))
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, c long")
    for gap in (59, 1800, 3601):
        expected = brute_force(rows, gap)
        got = session_summaries(df, "k", "t", gap, distinct=("c",)).collect()
        assert {tuple(r) for r in got} == expected
        assert len(got) == len(expected)
