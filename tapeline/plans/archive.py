"""Archive health reports: replays, gaps, ranges, ordering, sizes and routes.

These read the record archive and aggregate per record, per partition or per
route.  Work per record identity is done with a partial aggregation on the
narrow key columns first, so payload bytes are never shuffled; per-partition
order questions use ``previous_in_order`` over offset ranges, so one busy
partition still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.payloads import field_names, utc_day
from tapeline.operators.routing import FRAME, ROUTE, TEXT, only_routes, parse_records
from tapeline.operators.sequences import previous_in_order
from tapeline.schemas import QUARANTINE_ROUTES, RECORD_ID, ROUTE_TRADE
from tapeline.sources.tables import load_records

# Offsets per ordering bucket: a bucket never holds more distinct records.
OFFSETS_PER_BUCKET = 1 << 20


def _offset_bucket() -> F.Column:
    return F.floor(F.col("offset") / OFFSETS_PER_BUCKET)


def duplicate_records(records: DataFrame) -> DataFrame:
    """Record identities stored more than once, with their number of copies."""
    counts = records.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def partition_offset_ranges(records: DataFrame) -> DataFrame:
    """Per partition: offset range, distinct records, stored rows and record time range."""
    per_record = records.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"),
    )
    return per_record.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum("rows").alias("n_rows"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Runs of offsets missing inside each partition's stored range."""
    ids = records.select(*RECORD_ID).distinct()
    with_prev = previous_in_order(
        ids,
        keys=["topic", "partition"],
        order=["offset"],
        value="offset",
        bucket=_offset_bucket(),
        out="prev_offset",
    )
    gaps = with_prev.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def timestamp_disorder(records: DataFrame) -> DataFrame:
    """Per partition, how often record time goes backwards in offset order."""
    ids = records.select(*RECORD_ID, F.unix_micros("timestamp").alias("ts_us")).distinct()
    with_prev = previous_in_order(
        ids,
        keys=["topic", "partition"],
        order=["offset"],
        value="ts_us",
        bucket=_offset_bucket(),
        out="prev_us",
    )
    back = F.col("prev_us") - F.col("ts_us")
    stats = with_prev.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(back > 0).alias("n_backsteps"),
        F.max(F.when(back > 0, back)).alias("_max_back"),
    )
    return stats.select(
        "topic",
        "partition",
        "n_records",
        "n_backsteps",
        F.coalesce("_max_back", F.lit(0).cast("long")).alias("max_backstep_us"),
    )


def routed_ids(records: DataFrame) -> DataFrame:
    """Record identity, route and value size, one row per input row."""
    return parse_records(records).select(
        *RECORD_ID, ROUTE, F.octet_length("value").cast("long").alias("size")
    )


def route_counts(records: DataFrame) -> DataFrame:
    """Per topic and route: stored rows and distinct records.

    Replayed copies share their route, so counting rows per record first and
    then records per route needs no distinct aggregation.
    """
    per_record = routed_ids(records).groupBy(*RECORD_ID, ROUTE).agg(F.count(F.lit(1)).alias("rows"))
    return per_record.groupBy("topic", ROUTE).agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_records")
    )


def payload_size_stats(records: DataFrame) -> DataFrame:
    """Payload size profile per topic and route over distinct records."""
    distinct = routed_ids(records).distinct()
    stats = distinct.groupBy("topic", ROUTE).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("size").alias("min_bytes"),
        F.max("size").alias("max_bytes"),
        F.sum("size").alias("total_bytes"),
        F.count("size").alias("_n_sized"),
    )
    avg = F.when(F.col("_n_sized") > 0, F.col("total_bytes") / F.col("_n_sized"))
    return stats.select(
        "topic", ROUTE, "n_records", "min_bytes", "max_bytes", "total_bytes", avg.alias("avg_bytes")
    )


def _trade_frames(records: DataFrame) -> DataFrame:
    return only_routes(parse_records(records), ROUTE_TRADE)


def frame_trade_histogram(records: DataFrame) -> DataFrame:
    """Number of trade frames per topic and element count."""
    sizes = _trade_frames(records).select(
        *RECORD_ID, F.size(F.col(f"{FRAME}.data")).cast("int").alias("n_elements")
    ).distinct()
    return sizes.groupBy("topic", "n_elements").agg(F.count(F.lit(1)).alias("n_frames"))


def frame_time_reversals(records: DataFrame) -> DataFrame:
    """Trade frames whose trade times run backwards between neighbouring elements.

    Computed per frame with array functions: elements with a null ``t`` are
    skipped, each neighbouring pair with a later smaller time is a reversal.
    A drop too large for a 64-bit integer counts but adds no size.
    """
    data = F.col(f"{FRAME}.data")
    times = F.filter(F.transform(data, lambda e: e["t"]), lambda t: t.isNotNull())
    m = F.greatest(F.size(times) - 1, F.lit(0))
    earlier = F.slice(times, 1, m)
    later = F.slice(times, 2, m)
    drops = F.filter(
        F.zip_with(earlier, later, lambda a, b: F.when(a > b, F.struct(F.try_subtract(a, b).alias("d")))),
        lambda x: x.isNotNull(),
    )
    frames = _trade_frames(records).select(
        *RECORD_ID,
        F.size(data).cast("int").alias("n_elements"),
        F.size(drops).cast("int").alias("n_reversals"),
        F.array_max(F.transform(drops, lambda x: x["d"])).alias("max_backstep_ms"),
    )
    return frames.where(F.col("n_reversals") > 0).distinct()


def quarantine_daily_report(records: DataFrame) -> DataFrame:
    """Per route and UTC day of record time: quarantined records and the distinct keys that sent them.

    Replayed copies count once; a null key is no key, an empty one is.
    """
    bad = only_routes(parse_records(records), *QUARANTINE_ROUTES)
    once = bad.select(*RECORD_ID, "key", utc_day("timestamp").alias("day"), ROUTE).distinct()
    return once.groupBy(ROUTE, "day").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("key").alias("n_keys")
    )


def trade_field_profile(records: DataFrame) -> DataFrame:
    """Fields that trade objects carry, known or not: how many objects have each, and when.

    Each frame is first counted by itself, so copies are removed and rows shuffled per frame and not
    per trade.
    """
    frames = only_routes(parse_records(records), ROUTE_TRADE)
    named = frames.select(*RECORD_ID, "timestamp", F.inline(F.array(F.struct(field_names(TEXT).alias("_names")))))

    def with_count(name: F.Column) -> F.Column:
        having = F.filter("_names", lambda names: F.array_contains(names, name))
        return F.struct(name.alias("field"), F.size(having).alias("n"))

    counts = F.transform(F.array_distinct(F.flatten("_names")), with_count)
    once = named.select(*RECORD_ID, "timestamp", counts.alias("_counts")).distinct()
    return once.select("timestamp", F.inline("_counts")).groupBy("field").agg(
        F.sum("n").alias("n_trades"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )


# Query entry points: each takes the folder of input tables.


def duplicate_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stored more than once, with their copies."""
    return duplicate_records(load_records(spark, tables_dir))


def partition_offset_ranges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of each archived partition."""
    return partition_offset_ranges(load_records(spark, tables_dir))


def offset_gaps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges missing inside each partition."""
    return offset_gaps(load_records(spark, tables_dir))


def timestamp_disorder_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backwards record times in offset order, per partition."""
    return timestamp_disorder(load_records(spark, tables_dir))


def route_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and records per topic and route."""
    return route_counts(load_records(spark, tables_dir))


def payload_size_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload sizes per topic and route."""
    return payload_size_stats(load_records(spark, tables_dir))


def frame_trade_histogram_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of trades per frame, per topic."""
    return frame_trade_histogram(load_records(spark, tables_dir))


def frame_time_reversals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade frames whose times run backwards."""
    return frame_time_reversals(load_records(spark, tables_dir))


def quarantine_daily_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records and their senders per route and UTC day."""
    return quarantine_daily_report(load_records(spark, tables_dir))


def trade_field_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the feed's trade objects, with the first and last record time of each."""
    return trade_field_profile(load_records(spark, tables_dir))
