"""Record-level jobs: decode, parse, route, flatten and check each archived record.

Each job here is a narrow transformation of the record archive: no shuffle
unless the job is defined over distinct records, in which case the shuffle is
on record identity after the rows have been cut down to the needed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.payloads import (
    decode_value,
    millis_to_timestamp,
    parse_bare_trade,
    string_list,
    variant_string,
)
from tapeline.operators.routing import FRAME, ROUTE, TEXT, only_routes, parse_records
from tapeline.operators.trades import flatten_trades, validate_trades
from tapeline.plans.ingest import quarantine_of
from tapeline.schemas import (
    ADHOC_FIELDS,
    RECORD_COLUMNS,
    RECORD_ID,
    ROUTE_FOREIGN,
    ROUTE_MALFORMED,
    ROUTE_TRADE,
)
from tapeline.session import join_path, new_work_dir
from tapeline.sources.tables import load_records

_TRADE_FIELDS = ["c", "p", "s", "t", "v"]
_PARSED_ROUTES = [ROUTE_TRADE, "control", ROUTE_FOREIGN, "missing_data"]


def decoded_records(records: DataFrame) -> DataFrame:
    """The seven record columns plus ``text``, the exact UTF-8 text of ``value`` or null."""
    return records.select(*RECORD_COLUMNS, decode_value(F.col("value")).alias("text"))


def envelopes(records: DataFrame) -> DataFrame:
    """Each record's payload parsed as a frame: ``frame_type``, typed ``trades``, ``corrupt_text``.

    Records routed trade, control, foreign or missing_data carry their type
    and data; malformed ones carry their text in ``corrupt_text``; empty and
    badly encoded ones have all three null.
    """
    routed = parse_records(records)
    parsed = F.col(ROUTE).isin(*_PARSED_ROUTES)
    frame = F.col(FRAME)
    trades = F.transform(
        frame["data"],
        lambda e: F.when(
            e.isNotNull(),
            F.struct(
                string_list(e["c"]).alias("c"),
                e["p"].alias("p"),
                variant_string(e["s"]).alias("s"),
                e["t"].alias("t"),
                e["v"].alias("v"),
            ),
        ),
    )
    return routed.select(
        *RECORD_ID,
        F.when(parsed, variant_string(frame["type"])).alias("frame_type"),
        F.when(parsed, trades).alias("trades"),
        F.when(F.col(ROUTE) == ROUTE_MALFORMED, F.col(TEXT)).alias("corrupt_text"),
    )


def trade_arrays(records: DataFrame) -> DataFrame:
    """One row per trade frame with each trade field as an array in frame order."""
    routed = only_routes(parse_records(records), ROUTE_TRADE)
    data = F.col(f"{FRAME}.data")
    return routed.select(
        *RECORD_ID,
        variant_string(F.col(f"{FRAME}.type")).alias("frame_type"),
        F.transform(data, lambda e: string_list(e["c"])).alias("c"),
        F.transform(data, lambda e: e["p"]).alias("p"),
        F.transform(data, lambda e: variant_string(e["s"])).alias("s"),
        F.transform(data, lambda e: e["t"]).alias("t"),
        F.transform(data, lambda e: e["v"]).alias("v"),
    )


def trade_times(records: DataFrame) -> DataFrame:
    """Each flattened trade's epoch milliseconds and exact timestamp (null when out of range)."""
    flat = flatten_trades(parse_records(records))
    return flat.select(*RECORD_ID, "pos", "t", millis_to_timestamp(F.col("t")).alias("event_time"))


def _has_any_field(text, names) -> F.Column:
    keys = F.json_object_keys(text)
    return F.coalesce(F.arrays_overlap(keys, F.array(*[F.lit(n) for n in names])), F.lit(False))


def bare_trades(records: DataFrame) -> DataFrame:
    """Bare trade objects sent without an envelope, recovered from foreign records.

    A foreign record qualifies when its JSON object has any of ``c, p, s, t,
    v`` at top level.  Fields are taken by name, no validation applied.
    """
    routed = only_routes(parse_records(records), ROUTE_FOREIGN)
    bare = routed.where(_has_any_field(F.col(TEXT), _TRADE_FIELDS)).select(
        *RECORD_ID, parse_bare_trade(F.col(TEXT)).alias("_trade")
    )
    tr = F.col("_trade")
    return bare.select(
        *RECORD_ID,
        string_list(tr["c"]).alias("conditions"),
        tr["p"].alias("price"),
        variant_string(tr["s"]).alias("symbol"),
        tr["t"].alias("t"),
        tr["v"].alias("volume"),
    )


def foreign_records(records: DataFrame) -> DataFrame:
    """Ad-hoc records sent as JSON onto the trade topic, as typed rows with their key.

    One row per distinct record routed foreign whose object has any of the
    ad-hoc fields; single-quoted records are malformed and never reach here.
    """
    schema = ", ".join(f"`{n}` string" for n in ADHOC_FIELDS)
    routed = only_routes(parse_records(records), ROUTE_FOREIGN)
    adhoc = routed.where(_has_any_field(F.col(TEXT), ADHOC_FIELDS))
    parsed = F.from_json(F.col(TEXT), f"struct<{schema}>")
    return adhoc.select(
        *RECORD_ID,
        decode_value(F.col("key")).alias("msg_key"),
        *[parsed[n].alias(n) for n in ADHOC_FIELDS],
    ).distinct()


# Query entry points: each takes the folder of input tables.


def decode_value_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the UTF-8 text of each record's value, keeping all record columns."""
    return decoded_records(load_records(spark, tables_dir))


def route_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every archived record with its route."""
    return parse_records(load_records(spark, tables_dir)).select(*RECORD_ID, ROUTE)


def parse_envelope_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each record's payload as a frame."""
    return envelopes(load_records(spark, tables_dir))


def parse_trade_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover bare trade objects from foreign records."""
    return bare_trades(load_records(spark, tables_dir))


def project_trade_arrays_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade frame with parallel field arrays."""
    return trade_arrays(load_records(spark, tables_dir))


def flatten_trades_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade element of every trade frame, before validation."""
    return flatten_trades(parse_records(load_records(spark, tables_dir)))


def validate_trades_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flattened trade with its reject reason."""
    return validate_trades(flatten_trades(parse_records(load_records(spark, tables_dir))))


def millis_to_timestamp_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flattened trade's time as an exact timestamp."""
    return trade_times(load_records(spark, tables_dir))


def foreign_record_extract_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover ad-hoc records sent as JSON onto the trade topic."""
    return foreign_records(load_records(spark, tables_dir))


def record_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records that need attention as a table and return it."""
    out = join_path(new_work_dir(spark, "record_quarantine"), "quarantine")
    quarantine_of(parse_records(load_records(spark, tables_dir))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
