"""Questions about the order of rows in time that do not put a whole key in one task.

A window ``lag`` partitioned by a key sends every row of that key to one task.
When one key holds a third of the data (a hot symbol, a busy partition) that
task would hold a third of the data.  ``previous_in_order`` splits each key
into buckets of a coarse, order-preserving value (a second of trade time, a
range of offsets), takes the lag inside each bucket, and fills the first row
of each bucket from a small per-bucket summary: the last row of the nearest
earlier bucket of the same key.  Those summaries are searched in two levels
(``value_before_bucket``), so a window over a whole key sees one row per
thousands of buckets.  ``latest_before`` looks up the last earlier event the
same way, ``time_runs`` splits rows at long pauses and ``within_periods`` finds
the rows that lie in given periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.joins import broadcast_if_small
from tapeline.session import stored

_BUCKET = "_bucket"
_IN_BUCKET = "_prev_in_bucket"
_FROM_BUCKET = "_prev_from_bucket"
_FIRST = "_first_in_bucket"
_IS_LAST = "_last_in_bucket"
_WIDE = "_wide_bucket"

# Buckets that share one summary row in the second level of a search over buckets.
WIDE_BUCKETS = 4096
MAX_BROADCAST_PERIODS = 100_000


def value_before_bucket(last: DataFrame, keys: Sequence[str], bucket: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the non-null ``value`` of the nearest earlier bucket of the same key.

    ``last`` has at most one row per key and ``bucket``, a whole number.  Buckets
    are searched within ranges of ``WIDE_BUCKETS``, then the ranges.
    """
    rows = last.withColumn(_WIDE, F.floor(F.col(bucket) / WIDE_BUCKETS))
    near = Window.partitionBy(*keys, _WIDE).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    far = Window.partitionBy(*keys).orderBy(_WIDE).rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col(value).isNotNull(), F.col(bucket))
    ranges = rows.groupBy(*keys, _WIDE).agg(F.max_by(value, known).alias("_last"))
    ranges = ranges.select(*keys, _WIDE, F.last("_last", ignorenulls=True).over(far).alias("_far"))
    found = rows.withColumn("_near", F.last(value, ignorenulls=True).over(near)).join(ranges, [*keys, _WIDE])
    return found.withColumn(out, F.coalesce("_near", "_far")).drop("_near", "_far", _WIDE)


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the row just before each row within its key.

    Rows of a key are ordered by ``order`` (ascending; the columns must make
    the order total, and nulls are not expected).  ``bucket`` must be a whole
    number that never falls in that order, e.g. ``floor(offset / 1e6)``; rows
    with equal order keys must share a bucket.  The first row of each key gets
    null.

    The rows are read twice (the lag and the per-bucket carry), so they are
    first written to the shared work folder: whatever produced them (a parse, a
    de-duplication) runs once, and a lost executor re-reads the files.
    """
    df = stored(df, "previous_in_order")
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(*order_cols)
    lagged = (
        df.withColumn(_BUCKET, bucket)
        .withColumn(_IN_BUCKET, F.lag(value).over(in_bucket))
        .withColumn(_FIRST, F.row_number().over(in_bucket) == 1)
        .withColumn(_IS_LAST, F.lead(F.lit(1)).over(in_bucket).isNull())
    )
    # The carry comes from the same windowed rows, so the data is shuffled and
    # sorted once; only the last row of each bucket goes on.
    last = lagged.where(F.col(_IS_LAST)).select(*keys, _BUCKET, F.struct(value).alias("_value"))
    carried = value_before_bucket(last, keys, _BUCKET, "_value", _FROM_BUCKET).drop("_value")
    joined = lagged.join(carried, on=[*keys, _BUCKET], how="left")
    result = joined.withColumn(
        out, F.when(F.col(_FIRST), F.col(f"{_FROM_BUCKET}.{value}")).otherwise(F.col(_IN_BUCKET))
    )
    return result.drop(_BUCKET, _IN_BUCKET, _FROM_BUCKET, _FIRST, _IS_LAST)


def latest_before(
    rows: DataFrame, events: DataFrame, time: str, value: str, out: str, bucket_ms: int = 1000
) -> DataFrame:
    """Add ``out``: ``value`` of the last event strictly before each row, null if there is none.

    ``events`` has ``time`` and ``value``, at most one row per time and no null
    values.  Times are compared by the millisecond.  Rows and events meet in
    buckets of ``bucket_ms``; only the last event of a bucket goes on to later ones.
    """
    ms = F.unix_millis(time)
    both = rows.withColumn("_row", F.lit(True)).unionByName(events.select(time, F.col(value).alias("_event")), allowMissingColumns=True)
    both = stored(both.withColumn("_ms", ms).withColumn(_BUCKET, F.floor(F.col("_ms") / bucket_ms)), "latest_before")
    last = both.groupBy(_BUCKET).agg(F.max_by("_event", F.when(F.col("_event").isNotNull(), F.col("_ms"))).alias("_last"))
    carried = value_before_bucket(last, [], _BUCKET, "_last", "_carried").drop("_last")
    earlier = Window.partitionBy(_BUCKET).orderBy("_ms").rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("_near", F.last("_event", ignorenulls=True).over(earlier)).where("_row").join(carried, _BUCKET)
    return found.select(*rows.columns, F.coalesce("_near", "_carried").alias(out))


def time_runs(rows: DataFrame, keys: Sequence[str], time: str, pause_seconds: int, **sums: Column) -> DataFrame:
    """Split the rows of each key into runs, separated by more than ``pause_seconds``.

    Columns: ``keys``, ``start`` and ``end`` (times of the first and last row), ``n``
    and a sum for each of ``sums``.  Rows are summarised first over slices of a
    minute, or of the pause if that is shorter: no gap within a slice is longer,
    so runs can only break between slices, whose number is bounded by the time span.
    """
    width = max(1, min(60, pause_seconds) * 1_000_000)
    micros = F.unix_micros(time)
    slices = rows.groupBy(*keys, (micros - F.pmod(micros, F.lit(width))).alias("_slice")).agg(
        F.min(time).alias("start"), F.max(time).alias("end"), F.count(F.lit(1)).alias("n"),
        *[F.sum(column).alias(name) for name, column in sums.items()],
    )
    order = Window.partitionBy(*keys).orderBy("_slice")
    gap = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order))
    begins = F.when(gap.isNull() | (gap > pause_seconds * 1_000_000), 1).otherwise(0)
    numbered = slices.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(order))
    runs = numbered.groupBy(*keys, "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *[F.sum(c).alias(c) for c in ("n", *sums)]
    )
    return runs.drop("_run")


def within_periods(
    rows: DataFrame, time: str, periods: DataFrame, keys: Sequence[str] = (), bin_seconds: int = 600, how: str = "inner"
) -> DataFrame:
    """Join rows to the periods of their key that hold their ``time``, both ends included.

    ``periods`` has ``keys``, ``start``, ``end`` and any further columns.  Both sides are
    dealt to bins of time, a period to every bin that it touches, so rows only
    meet periods nearby.  Few periods are broadcast.
    """
    def bin_of(column: str) -> Column:
        return F.floor(F.unix_seconds(column) / bin_seconds)

    binned = periods.withColumn("_bin", F.explode(F.sequence(bin_of("start"), bin_of("end"))))
    binned = broadcast_if_small(stored(binned, "within_periods"), MAX_BROADCAST_PERIODS)
    left = rows.withColumn("_bin", bin_of(time)).alias("rows")
    same = [F.col(f"rows.{c}") == F.col(f"periods.{c}") for c in (*keys, "_bin")]
    found = left.join(binned.alias("periods"), [*same, F.col(time).between(F.col("start"), F.col("end"))], how)
    return found.select("rows.*", *[f"periods.{c}" for c in periods.columns if c not in keys]).drop("_bin")
