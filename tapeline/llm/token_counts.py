"""Token counts of a corpus, with a cache of counts keyed by content.

The cache is a Parquet folder of ``(tokenizer, digest, n_tokens)``. A run joins the digests of its
texts to the counts already stored for the same tokenizer version, encodes each distinct text that
is missing once, appends those counts and joins the whole corpus to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.common import read_table, split_hot_keys, stored
from tapeline.session import new_work_dir

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"

#: White space with the word after it. Byte-level tokens never cross from a word into the white
#: space behind it, so the counts of these pieces add up to the count of the text.
PIECE = re.compile(r"\s*\S+|\s+")
#: White space on which regular expression libraries disagree; such texts are encoded whole.
RARE_SPACE = re.compile(r"[^\S \t\n\r]")
#: Pieces whose counts one Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000


class TokenCounter:
    """Counts tokens as the tokenizer library does, encoding each distinct word once."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(spec)
        split = rules.get("pre_tokenizer") or {}
        self.by_piece = (
            rules.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
        )
        self.special = [t["content"] for t in rules.get("added_tokens") or []]
        self.known: dict[str, int] = {}

    def encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        pieces: list[list[str] | None] = [
            PIECE.findall(t)
            if self.by_piece and not RARE_SPACE.search(t) and not any(s in t for s in self.special)
            else None
            for t in texts
        ]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        missing = list(set().union(*(p for p in pieces if p)).difference(self.known))
        self.known.update(zip(missing, self.encode(missing)))
        whole = iter(self.encode([t for t, p in zip(texts, pieces) if p is None]))
        return [next(whole) if p is None else sum(map(self.known.__getitem__, p)) for p in pieces]


@lru_cache(maxsize=2)
def _counter(spec: str) -> TokenCounter:
    return TokenCounter(spec)


def _text_runs(texts: list[str], max_chars: int = 1 << 20) -> Iterator[list[str]]:
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= max_chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library, read where the job starts;
    ``cache_dir`` is a shared folder, made when absent. A null text counts as empty, repeated rows
    each get their count, and special strings inside a text count as the library's default has it.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    version = hashlib.sha256(spec.encode()).hexdigest()[:16]
    shared = spark.sparkContext.broadcast(spec)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    keys = stored(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "token_counts")
    different = keys.groupBy("digest").agg(F.min("doc_id").alias("chosen_id"), F.count("*").alias("copies"))
    different = stored(different, "token_counts")

    def cached() -> DataFrame:
        """One count per digest; two runs at once may both have stored a text."""
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    try:
        missing = different.join(cached(), "digest", "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        missing = different
    chosen = missing.drop("copies")
    # The chosen ids are hashed in memory, so the texts are shuffled once and never sorted.
    todo = texts.join(
        chosen.hint("shuffle_hash"),
        (texts.digest == chosen.digest) & texts.doc_id.eqNullSafe(chosen.chosen_id),
        "left_semi",
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = [n for run in _text_runs(batch["text"].to_pylist()) for n in counter.count(run)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts)), batch["digest"].cast(pa.binary()), pa.array(counts, pa.int64())],
                ["tokenizer", "digest", "n_tokens"],
            )

    todo.select("digest", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    rows, counts = split_hot_keys(keys, cached(), "digest", different, F.col("doc_id"))
    return rows.join(counts, ["digest", "key_part"]).select("doc_id", "n_bytes", "n_tokens")


def token_counts_query(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``limit`` tokens.

    Starts with an empty cache of its own, so the figures are those of a first run.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, tables_dir, "documents"), file, new_work_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
