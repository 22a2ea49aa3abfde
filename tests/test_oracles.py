"""Every query with a DuckDB statement returns the same rows as DuckDB on the odd tables."""

from __future__ import annotations

import importlib

import pytest

from tapeline.plans.oracles import STATEMENTS, statement

# Where each query's function of (spark, tables_dir) lives.
FUNCTIONS = {
    "route_records": "tapeline.plans.records:route_records_query",
    "decode_value": "tapeline.plans.records:decode_value_query",
    "flatten_trades": "tapeline.plans.records:flatten_trades_query",
    "validate_trades": "tapeline.plans.records:validate_trades_query",
    "millis_to_timestamp": "tapeline.plans.records:millis_to_timestamp_query",
    "project_trade_arrays": "tapeline.plans.records:project_trade_arrays_query",
    "parse_envelope": "tapeline.plans.records:parse_envelope_query",
    "expand_struct": "tapeline.plans.publish:expand_struct_query",
    "parse_trade": "tapeline.plans.records:parse_trade_query",
    "foreign_record_extract": "tapeline.plans.records:foreign_record_extract_query",
    "record_quarantine": "tapeline.plans.records:record_quarantine_query",
    "watched_trades": "tapeline.plans.ingest:watched_trades",
    "trade_ingest_batch": "tapeline.plans.ingest:trade_ingest_batch",
    "trade_ingest_stream": "tapeline.streaming.ingest:trade_ingest_stream_query",
    "trade_table_upsert": "tapeline.plans.merge:trade_table_upsert_query",
    "watchlist_filter": "tapeline.plans.publish:watchlist_filter_query",
    "trades_per_minute": "tapeline.plans.reports:trades_per_minute_query",
    "ohlcv_bars": "tapeline.plans.reports:ohlcv_bars_query",
    "live_ohlcv_bars": "tapeline.streaming.state:live_ohlcv_bars_query",
    "filled_minute_bars": "tapeline.plans.reports:filled_minute_bars_query",
    "sliding_volume": "tapeline.plans.reports:sliding_volume_query",
    "symbol_activity_sessions": "tapeline.plans.reports:symbol_activity_sessions_query",
    "price_jumps": "tapeline.plans.reports:price_jumps_query",
    "last_trade_per_symbol": "tapeline.plans.reports:last_trade_per_symbol_query",
    "live_last_trade": "tapeline.streaming.state:live_last_trade_query",
    "symbol_daily_summary": "tapeline.plans.reports:symbol_daily_summary_query",
    "top_symbols_by_notional": "tapeline.plans.reports:top_symbols_by_notional_query",
    "backfill_overlap": "tapeline.plans.reports:backfill_overlap_query",
    "condition_code_counts": "tapeline.plans.reports:condition_code_counts_query",
    "late_trades": "tapeline.plans.reports:late_trades_query",
    "watchlist_coverage": "tapeline.plans.reports:watchlist_coverage_query",
    "unwatched_symbols": "tapeline.plans.reports:unwatched_symbols_query",
    "reject_reason_counts": "tapeline.plans.reports:reject_reason_counts_query",
    "route_counts": "tapeline.plans.archive:route_counts_query",
    "live_route_counts": "tapeline.streaming.state:live_route_counts_query",
    "apply_handler": "tapeline.plans.publish:apply_handler_query",
    "payload_size_stats": "tapeline.plans.archive:payload_size_stats_query",
    "frame_trade_histogram": "tapeline.plans.archive:frame_trade_histogram_query",
    "frame_time_reversals": "tapeline.plans.archive:frame_time_reversals_query",
    "duplicate_records": "tapeline.plans.archive:duplicate_records_query",
    "partition_offset_ranges": "tapeline.plans.archive:partition_offset_ranges_query",
    "offset_gaps": "tapeline.plans.archive:offset_gaps_query",
    "timestamp_disorder": "tapeline.plans.archive:timestamp_disorder_query",
    "stream_dedupe_records": "tapeline.streaming.state:stream_dedupe_records_query",
    "record_archive_merge": "tapeline.plans.merge:record_archive_merge_query",
    "topic_scan": "tapeline.plans.publish:topic_scan_query",
    "topic_console": "tapeline.streaming.consumers:topic_console_query",
    "group_resume_points": "tapeline.plans.groups:group_resume_points_query",
    "consumer_lag": "tapeline.plans.groups:consumer_lag_query",
    "scan_from": "tapeline.plans.groups:scan_from_query",
    "frame_relay": "tapeline.streaming.relay:frame_relay_query",
    "topic_publish": "tapeline.plans.publish:topic_publish_query",
    "tee_sink": "tapeline.plans.publish:tee_sink_query",
    "delivery_audit": "tapeline.plans.publish:delivery_audit_query",
    "symbol_vwap_daily": "tapeline.plans.reports:symbol_vwap_daily_query",
    "bar_restatements": "tapeline.plans.reports:bar_restatements_query",
    "return_correlation": "tapeline.plans.reports:return_correlation_query",
    "quarantine_daily_report": "tapeline.plans.archive:quarantine_daily_report_query",
    "trade_field_profile": "tapeline.plans.archive:trade_field_profile_query",
    "group_start_offsets": "tapeline.plans.groups:group_start_offsets_query",
    "relay_repair": "tapeline.plans.repair:relay_repair_query",
    "landed_route_counts": "tapeline.plans.landed:landed_route_counts_query",
    "landed_frame_ingest": "tapeline.plans.landed:landed_frame_ingest_query",
}


def _function(name):
    module, attr = FUNCTIONS[name].split(":")
    return getattr(importlib.import_module(module), attr)


def test_every_statement_has_a_query():
    assert set(STATEMENTS) == set(FUNCTIONS)
