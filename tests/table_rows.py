"""Reading test tables without Spark."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def read_rows(tables_dir: str, name: str) -> list[dict]:
    """All rows of a table as Python dicts, read without Spark."""
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()
