"""Incremental relinking equals linking everything at once, for any arrival order."""

import datetime as dt
import random

from daybook.operators.chains import event_sequence
from daybook.streaming.sequence import relink


def test_relink_in_any_order_equals_full_links(spark):
    rnd = random.Random(9)
    base = dt.datetime(2021, 5, 1)
    rows = []
    for i in range(900):
        user = "hot" if i % 3 == 0 else rnd.choice([f"u{k}" for k in range(15)] + [None])
        t = None if rnd.random() < 0.03 else base + dt.timedelta(minutes=rnd.randint(0, 500))
        rows.append((f"e{rnd.randint(0, 800):04d}", user, t))
    rows += [rows[i] for i in range(0, 900, 7)]  # exact copies, like a reloaded day
    rnd.shuffle(rows)
    schema = "id string, user_id string, created_at timestamp_ntz"
    state = spark.createDataFrame([], schema + ", event_previous_id string, event_next_id string")
    for k in range(0, len(rows), 150):
        state = relink(state, spark.createDataFrame(rows[k:k + 150], schema)).checkpoint()
    got = sorted(tuple(r) for r in state.select("id", "user_id", "event_previous_id", "event_next_id").collect())
    full = event_sequence(spark.createDataFrame(rows, schema))
    assert got == sorted(tuple(r) for r in full.collect())
