"""Options that Kafka readers and writers pass to Spark's connector, without a broker."""

from __future__ import annotations

import json

from tapeline.plans.groups import continue_group, reader_start_offsets
from tapeline.sinks.writers import write_records
from tapeline.sources.records import topic_scan
from tapeline.sources.tables import load_records, load_table


class Recorder:
    """Stands in for a session, its reader and writer: keeps the format and options it is given."""

    def __init__(self):
        self.options: dict[str, str] = {}
        self.read = self.readStream = self.write = self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self

    def save(self):
        self.saved = True

    def select(self, *columns):
        self.columns = columns
        return self


def test_topic_scan_reads_all_partitions_from_the_earliest_offset():
    session = Recorder()
    topic_scan(session, {"format": "kafka", "bootstrap_servers": "host:1", "topic": "t", "minPartitions": "9"}, streaming=True)
    assert session.options == {
        "format": "kafka", "kafka.bootstrap.servers": "host:1", "subscribe": "t", "startingOffsets": "earliest", "minPartitions": "9",
    }


def test_records_are_written_with_key_and_value_only():
    records = Recorder()
    write_records(records, {"format": "kafka", "bootstrap_servers": "host:1", "topic": "t", "kafka.acks": "all"})
    assert records.saved and records.columns == ("key", "value")
    assert records.options == {"format": "kafka", "kafka.bootstrap.servers": "host:1", "topic": "t", "kafka.acks": "all"}


def test_a_continued_group_names_every_partition_of_its_topic_alone(spark, odd_dir):
    records, commits = load_records(spark, odd_dir), load_table(spark, odd_dir, "group_offsets")
    stored = {str(r[0]) for r in records.where("topic = 'md.trades'").select("partition").distinct().collect()}
    session = Recorder()
    continue_group(session, "host:1", "md.trades", reader_start_offsets(records, commits, "ingest-spark", "md.trades"))
    starts = json.loads(session.options["startingOffsets"])
    assert set(starts) == {"md.trades"} and set(starts["md.trades"]) == stored
    session = Recorder()
    continue_group(session, "host:1", "md.trades", reader_start_offsets(records, commits, "never committed", "md.trades"))
    assert json.loads(session.options["startingOffsets"]) == {"md.trades": dict.fromkeys(stored, -2)}
