"""Run one job over a folder of input tables and write its result as Parquet.

    spark-submit --py-files tapeline.zip tapeline/__main__.py ohlcv_bars --tables /data/feed --out /data/bars
    python -m tapeline ohlcv_bars --tables /data/feed --out /data/bars
    python -m tapeline list

The session comes from ``spark-submit`` (or a local one); jobs that keep
state or intermediate tables write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tapeline.plans import (
    archive, groups, ingest, landed, merge, periods, prices, publish, records, repair, replay, reports, upkeep,
    watchlist_review,
)
from tapeline.streaming import compaction, confirmation, consumers, gaps, relay, republish, state
from tapeline.streaming import ingest as stream_ingest

MODULES = [
    archive, groups, ingest, landed, merge, periods, prices, publish, records, repair, replay, reports, upkeep,
    watchlist_review,
    compaction, confirmation, consumers, gaps, relay, republish, state, stream_ingest,
]

# Job name -> function of (spark, tables_dir) returning the job's result: every ``<name>_query`` of these modules.
JOBS = {"trade_ingest_batch": ingest.trade_ingest_batch, "watched_trades": ingest.watched_trades} | {
    name.removesuffix("_query"): job for module in MODULES for name, job in vars(module).items() if name.endswith("_query")
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tapeline", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list' to print the names")
    parser.add_argument("--tables", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("--out", help="folder to write the result to (Parquet, replaced)")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out (see 'list')")
    spark = SparkSession.builder.appName(f"tapeline-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
