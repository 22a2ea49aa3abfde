"""Watchlist inputs: a DataFrame, a list or a YAML file; exact matching; no repeated trades."""

from __future__ import annotations

from tapeline.operators.watchlist import watchlist_filter, watchlist_symbols

TRADES = [("EQ0", 1), ("eq0", 2), ("FX DESK:2", 3), ("EQ0 ", 4), ("VENUE:PAIR1", 5)]


def _trades(spark):
    return spark.createDataFrame(TRADES, "symbol string, n int")


def test_yaml_watchlist(spark, tmp_path):
    # Made-up subscription file with a repeated entry and a comment.
    path = tmp_path / "watch.yml"
    path.write_text("subscriptions:\n  - EQ0    # equity\n  - EQ0\n  - 'FX DESK:2'\n", encoding="utf-8")
    got = sorted(r.n for r in watchlist_filter(spark, _trades(spark), str(path)).collect())
    assert got == [1, 3]


def test_yaml_without_subscriptions_keeps_nothing(spark, tmp_path):
    path = tmp_path / "empty.yml"
    path.write_text("other: 1\n", encoding="utf-8")
    assert watchlist_filter(spark, _trades(spark), str(path)).count() == 0


def test_list_and_frame_watchlists(spark):
    assert watchlist_filter(spark, _trades(spark), []).count() == 0
    got = sorted(r.n for r in watchlist_filter(spark, _trades(spark), ["EQ0 ", "VENUE:PAIR1", "VENUE:PAIR1"]).collect())
    assert got == [4, 5]
    frame = spark.createDataFrame([("eq0",), (None,), ("eq0",)], "symbol string")
    assert [r.n for r in watchlist_filter(spark, _trades(spark), frame).collect()] == [2]
    assert watchlist_symbols(spark, frame).count() == 1


def test_long_watchlist_is_joined_without_broadcast(spark):
    got = watchlist_filter(spark, _trades(spark), ["EQ0", "FX DESK:2", "X"], max_broadcast_rows=2)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()
    assert sorted(r.n for r in got.collect()) == [1, 3]
