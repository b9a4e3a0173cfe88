"""The size-checked broadcast marks only sides within the bound."""

from __future__ import annotations

from marketlens.operators.joins import broadcast_if_small


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_small_side_is_broadcast(spark):
    assert _hinted(broadcast_if_small(spark.range(10), max_rows=10))


def test_large_side_is_left_to_the_planner(spark):
    assert not _hinted(broadcast_if_small(spark.range(11), max_rows=10))


def test_components_of_a_long_shuffled_path(spark):
    """A path whose ids are in random order is one component, however long it is."""
    import random

    from marketlens.operators.graph import connected_components

    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    path = spark.createDataFrame([*zip(ids, ids[1:]), (2000, 2001), (3000, 3000)], "user_id int, friend_id int")
    found = {r.vertex: r.component for r in connected_components(path).collect()}
    assert found == {**dict.fromkeys(range(1000), 0), 2000: 2000, 2001: 2000, 3000: 3000}
