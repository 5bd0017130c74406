"""A 14-review table small enough to check every result by hand.

The users, products, scores and votes are made up for the tests.
"""

from __future__ import annotations

#: user, product, score, review_time (midnight UTC), helpful votes, total votes
GOLDEN_REVIEWS = [
    ("U1", "P1", 5.0, 1231977600, 3, 4),
    ("U1", "P2", 3.0, 1243814400, 0, 0),
    ("U2", "P1", 4.0, 1232409600, 1, 3),
    ("U2", "P2", 2.0, 1267401600, 2, 2),
    ("U2", "P3", 5.0, 1278201600, 5, 3),
    ("U3", "P1", 5.0, 1262304000, 0, 2),
    ("U3", "P3", 2.0, 1296518400, 2, 3),
    ("U3", "P4", 4.0, 1304553600, 1, 1),
    ("U4", "P2", 1.0, 1344384000, 1, 2),
    ("U4", "P4", 5.0, 1347148800, 0, 1),
    ("U4", "P4", 3.0, 1349827200, 1, 4),
    ("U5", "P5", 4.0, 1230681600, 0, 0),
    ("U6", "P1", 2.0, 1299110400, 1, 1),
    ("U6", "P1", 4.0, 1301875200, 0, 0),
]

STAGED_SCHEMA = (
    "user_id string, product_id string, score double, review_time bigint, "
    "helpful_votes int, total_votes int"
)


def golden_staged(spark):
    return spark.createDataFrame(GOLDEN_REVIEWS, STAGED_SCHEMA)
