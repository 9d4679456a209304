"""Sessions and lockouts against a direct ordered pass over each account."""

import datetime as dt
import random

from patientlens.operators import activity

BASE = dt.datetime(2024, 3, 1, 23, 0, 0)


def events_frame(spark, rows):
    return spark.createDataFrame(
        rows, "EventID long, UserName string, EventTime timestamp_ntz, Action string, "
              "Success boolean, Page string")


def brute_sessions(rows, gap=900):
    seen, out = {}, []
    for r in rows:
        seen[r[0]] = r
    by_user = {}
    for r in seen.values():
        by_user.setdefault(r[1], []).append(r)
    for user, evs in by_user.items():
        evs.sort(key=lambda r: (r[2], r[0]))
        start = prev = None
        count = 0
        for r in evs:
            if prev is None or (r[2] - prev).total_seconds() > gap:
                if start is not None:
                    out.append((user, start, prev, count))
                start, count = r[2], 0
            prev = r[2]
            count += 1
        out.append((user, start, prev, count))
    return sorted(out)


def brute_lockouts(rows, limit=3):
    seen = {r[0]: r for r in rows if r[3] == "login" and r[4] is not None}
    by_user, out = {}, []
    for r in seen.values():
        by_user.setdefault(r[1], []).append(r)
    for user, evs in by_user.items():
        run = 0
        for r in sorted(evs, key=lambda r: (r[2], r[0])):
            run = 0 if r[4] else run + 1
            if run >= limit:
                out.append((user, r[2], r[0]))
                break
    return sorted(out)


def test_gap_boundaries(spark):
    rows = [(1, "u", BASE, "view", True, "Overview Dashboard"),
            (2, "u", BASE + dt.timedelta(seconds=900), "view", True, None),
            (3, "u", BASE + dt.timedelta(seconds=1801), "view", True, None),
            (3, "u", BASE + dt.timedelta(seconds=1801), "view", True, None)]
    got = sorted(tuple(r) for r in activity.activity_sessions(events_frame(spark, rows)).collect())
    assert [g[3] for g in got] == [2, 1]


def test_lockout_patterns(spark):
    def attempts(user, pattern, start_id):
        return [(start_id + i, user, BASE + dt.timedelta(minutes=i), "login", ok, None)
                for i, ok in enumerate(pattern)]
    rows = (attempts("a", [False, False, True, False, False], 0)
            + attempts("b", [False, False, False, True], 100))
    got = [tuple(r) for r in activity.login_lockouts(events_frame(spark, rows)).collect()]
    assert got == [("b", BASE + dt.timedelta(minutes=2), 102)]


def test_random_activity_matches_brute_force(spark):
    rng = random.Random(11)
    rows, t = [], {}
    for i in range(3000):
        user = rng.choice(["admin", "ann", "bob", " Admin", "carl"])
        t[user] = t.get(user, BASE) + dt.timedelta(seconds=rng.choice([1, 60, 899, 900, 901, 5000, 90000]))
        when = t[user] - dt.timedelta(seconds=rng.choice([0, 0, 0, 3000]))  # some late events
        action = rng.choice(["login", "view", "filter", "export", "logout"])
        ok = rng.choice([True, False, False, None]) if action == "login" else True
        rows.append((i, user, when, action, ok, None))
    rows += rng.sample(rows, 200)  # repeated copies of events
    df = events_frame(spark, rows)
    got = sorted(tuple(r) for r in activity.activity_sessions(df).collect())
    assert got == brute_sessions(rows)
    locks = sorted(tuple(r) for r in activity.login_lockouts(df).collect())
    assert locks == brute_lockouts(rows)
    summary = {r.UserName: r for r in activity.session_summary_by_user(df).collect()}
    for user, start, end, count in brute_sessions(rows):
        assert summary[user].LongestSessionSeconds >= (end - start).total_seconds()
