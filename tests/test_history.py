"""What was known at a request, against a search of all earlier reviews. Reviews are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from revlens.operators.history import reviewer_state_at_request

START = datetime(2010, 1, 1, tzinfo=timezone.utc)


def test_state_equals_a_search(spark):
    rng = random.Random(4)
    moment = lambda: START + timedelta(hours=6 * rng.randrange(-40, 200))
    users = ["a", "b", "", "A", "quiet"]
    reviews = [(rng.choice(users[:4]), float(rng.randint(0, 5)), moment()) for _ in range(400)]
    requests = [(n, rng.choice([*users, None, " a"]), moment()) for n in range(150)] + [(7, "a", START)] * 2
    found = reviewer_state_at_request(
        spark.createDataFrame(requests, "request_id long, user_id string, requested_at timestamp").repartition(3),
        spark.createDataFrame(reviews, "user_id string, score double, loaded_at timestamp").repartition(3),
    )
    expected = []
    for request, user, asked in requests:
        known = [(score, loaded) for name, score, loaded in reviews if name == user and loaded <= asked]
        mean = sum(score for score, _ in known) / len(known) if known else None
        expected.append((request, user, asked, len(known), mean, max((loaded for _, loaded in known), default=None)))
    local = lambda value: value.astimezone(timezone.utc) if isinstance(value, datetime) else value
    rows = [tuple(map(local, row)) for row in found.collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
