"""Streams read a table that is a folder of files as they read a single file."""

from __future__ import annotations

from tapeline.operators.watchlist import load_watchlist_yaml
from tapeline.plans.publish import tee_sink_query
from tapeline.sources.tables import load_table


def test_stream_over_a_folder_of_files(spark, tiny_dir, tmp_path):
    lines = load_table(spark, tiny_dir, "landed_frames")
    lines.repartition(3).write.parquet(str(tmp_path / "landed_frames.parquet"))
    assert tee_sink_query(spark, str(tmp_path)).count() == lines.count()


def test_watchlist_entries_stay_as_written(spark, tmp_path):
    (tmp_path / "list.yml").write_text("subscriptions:\n  - ON\n  - NO\n  - 0123\n  -\n")
    assert [r.symbol for r in load_watchlist_yaml(spark, str(tmp_path / "list.yml")).collect()] == ["ON", "NO", "0123"]
