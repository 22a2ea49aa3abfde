"""DuckDB statements of what the queries return, used to test the Spark jobs.

Each statement runs over views named after the input tables.  The routing
and validation rules are stated once, in ``sql/frame_routing.sql``, after
the text of each record (``record_text.sql``) or landed line
(``line_text.sql``); ``trade_views.sql`` adds the distinct valid and watched
trades.  Each query's own file holds the final SELECT.  Approximate queries
(quantiles, distinct-count sketches) and queries whose bytes are not fixed
(JSON spelling, console text) have no statement.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

# Query name -> the SQL file (in ``sql/``) that states its result.
STATEMENTS = {
    "route_records": "route_records",
    "decode_value": "decode_value",
    "flatten_trades": "flatten_trades",
    "validate_trades": "validate_trades",
    "millis_to_timestamp": "millis_to_timestamp",
    "project_trade_arrays": "project_trade_arrays",
    "parse_envelope": "parse_envelope",
    "expand_struct": "parse_envelope",
    "parse_trade": "parse_trade",
    "foreign_record_extract": "foreign_record_extract",
    "record_quarantine": "record_quarantine",
    "watched_trades": "watched_trades_flat",
    "trade_ingest_batch": "watched_trade_table",
    "trade_ingest_stream": "watched_trade_table",
    "trade_table_upsert": "trade_table",
    "watchlist_filter": "watchlist_filter",
    "trades_per_minute": "trades_per_minute",
    "ohlcv_bars": "ohlcv_bars",
    "live_ohlcv_bars": "ohlcv_bars",
    "filled_minute_bars": "filled_minute_bars",
    "sliding_volume": "sliding_volume",
    "symbol_activity_sessions": "symbol_activity_sessions",
    "price_jumps": "price_jumps",
    "last_trade_per_symbol": "last_trade_per_symbol",
    "live_last_trade": "last_trade_per_symbol",
    "symbol_daily_summary": "symbol_daily_summary",
    "top_symbols_by_notional": "top_symbols_by_notional",
    "backfill_overlap": "backfill_overlap",
    "condition_code_counts": "condition_code_counts",
    "late_trades": "late_trades",
    "watchlist_coverage": "watchlist_coverage",
    "unwatched_symbols": "unwatched_symbols",
    "reject_reason_counts": "reject_reason_counts",
    "route_counts": "route_counts",
    "live_route_counts": "route_counts",
    "apply_handler": "apply_handler",
    "payload_size_stats": "payload_size_stats",
    "frame_trade_histogram": "frame_trade_histogram",
    "frame_time_reversals": "frame_time_reversals",
    "duplicate_records": "duplicate_records",
    "partition_offset_ranges": "partition_offset_ranges",
    "offset_gaps": "offset_gaps",
    "timestamp_disorder": "timestamp_disorder",
    "stream_dedupe_records": "distinct_records",
    "record_archive_merge": "distinct_records",
    "topic_scan": "topic_records",
    "topic_console": "topic_records",
    "group_resume_points": "group_resume_points",
    "consumer_lag": "consumer_lag",
    "scan_from": "scan_from",
    "frame_relay": "frame_relay",
    "topic_publish": "frame_relay",
    "tee_sink": "frame_relay",
    "delivery_audit": "delivery_audit",
    "symbol_vwap_daily": "symbol_vwap_daily",
    "bar_restatements": "bar_restatements",
    "return_correlation": "return_correlation",
    "quarantine_daily_report": "quarantine_daily_report",
    "trade_field_profile": "trade_field_profile",
    "group_start_offsets": "group_start_offsets",
    "relay_repair": "relay_repair",
    "landed_route_counts": "landed_route_counts",
    "landed_frame_ingest": "landed_frame_ingest",
}

# Queries over landed lines rather than stored records.
LINE_QUERIES = {"landed_route_counts", "landed_frame_ingest"}


@cache
def _read(stem: str) -> str:
    return resources.files("tapeline.plans").joinpath("sql", f"{stem}.sql").read_text(encoding="utf-8")


def statement(query: str) -> str:
    """Full DuckDB statement for ``query``: text, routing and trade views, then the query's SELECT."""
    if query in LINE_QUERIES:
        parts = ["line_text", "frame_routing"]
    else:
        parts = ["record_text", "frame_routing", "trade_views"]
    if query == "return_correlation":
        parts.append("minute_returns")
    return "\n".join(_read(p) for p in parts) + "\n" + _read(STATEMENTS[query])


def oracle_queries() -> dict[str, str]:
    """Every query that has a statement, with its full SQL."""
    return {name: statement(name) for name in STATEMENTS}
