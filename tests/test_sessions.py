"""Sessions and fetch latency against brute force."""

import datetime as dt
import random

from daybook.operators.sessions import user_sessions


def brute_sessions(rows, gap):
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    out = []
    for u, rs in by_user.items():
        rs.sort(key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[0]))
        sessions = []
        for i, r in enumerate(rs):
            prev = rs[i - 1][2] if i else None
            if i == 0 or (prev is not None and r[2] is not None and (r[2] - prev).total_seconds() > gap):
                sessions.append([r])
            else:
                sessions[-1].append(r)
        for k, s in enumerate(sessions):
            times = [x[2] for x in s if x[2] is not None]
            nxt = sessions[k + 1][0] if k + 1 < len(sessions) else None
            end = None
            if nxt is not None:
                end = s[-1][2]
            else:
                all_times = [x[2] for x in rs if x[2] is not None]
                end = max(all_times) if all_times else None
            out.append((u, k + 1, s[0][0], s[0][2], end, len(s)))
    return sorted(out, key=repr)


def test_sessions_match_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2021, 5, 1)
    rows = []
    for i in range(1500):
        user = "hot" if i % 2 else f"u{rnd.randint(0, 30)}"
        t = None if rnd.random() < 0.03 else base + dt.timedelta(minutes=rnd.randint(0, 3000))
        rows.append((f"e{i:05d}", user, t))
    df = spark.createDataFrame(rows, "id string, user_id string, created_at timestamp_ntz")
    got = sorted((tuple(r) for r in user_sessions(df, 1800).select(
        "user_id", "session_index", "first_event_id", "start_at", "end_at", "n_events").collect()), key=repr)
    assert got == brute_sessions(rows, 1800)
