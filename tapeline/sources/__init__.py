"""Sources: record archives, Kafka topics, landed feed lines and named tables."""

from tapeline.sources.frames import frame_scan, strip_bom
from tapeline.sources.records import read_archive, read_kafka, topic_scan
from tapeline.sources.tables import load_records, load_table, load_watchlist, table_path

__all__ = [
    "frame_scan",
    "load_records",
    "load_table",
    "load_watchlist",
    "read_archive",
    "read_kafka",
    "strip_bom",
    "table_path",
    "topic_scan",
]
