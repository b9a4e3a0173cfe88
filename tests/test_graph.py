"""Graph operators on small edge lists."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marketlens.operators.graph import top_of_neighbours
from tests.conftest import assert_same_rows, spark_rows


@pytest.mark.parametrize("crowd", [0, 30, 10**9])
def test_busy_neighbours_are_ranked_like_all_others(spark, crowd):
    draw = random.Random(5)
    edges = {(user, draw.choice([1, 2, 3, draw.randrange(40)])) for user in range(40) for _ in range(4)} | {(None, 1), (None, 7)}
    counts = {(friend, item): draw.randrange(1, 4) for friend in range(40) for item in draw.sample(range(25), 20 if friend < 4 else 3)}
    expected = []
    for user in {user for user, _ in edges}:
        score = Counter()
        for friend in [f for u, f in edges if u == user]:
            score.update({item: n for (f, item), n in counts.items() if f == friend})
        best = sorted(score.items(), key=lambda pair: (-pair[1], pair[0]))[:5]
        expected += [(user, item, n, rank) for rank, (item, n) in enumerate(best, 1)]
    pairs = spark.createDataFrame(list(edges), "user_id int, friend_id int")
    items = spark.createDataFrame([(*key, n) for key, n in counts.items()], "friend_id int, item long, n long")
    found = top_of_neighbours(pairs, items, 5, crowd)
    assert_same_rows(spark_rows(found.select("user_id", "item", "score", "rank")), expected)
