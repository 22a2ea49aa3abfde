"""Find phrases whose words occur together more often than their parts would suggest.

Every word of a text starts a suffix, cut off after the longest phrase of interest. Together the
suffixes form a tree whose node for a phrase has as many leaves below it as the phrase has
occurrences. The tree is split by its first words: prefixes that are too frequent for one task are
extended by a word, and the others are grouped so that a group's suffixes fit a memory budget. Each
group builds its subtrees on its own. The counts of the extended prefixes are known from the split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.llm.common import read_table, split_hot_keys, stored
from tapeline.llm.text import LOWER, batches, mix, prefix_hashes, span_hashes

#: Bytes between the words of a piece of text, and bytes that end a piece.
_SPACES, _ENDS = b" \t", b".,;:!?\n\v\f\r"
#: Kind of each byte: 0 in a word, 1 between words, 2 where a piece of text ends.
_KIND = bytes(1 if b in _SPACES else 2 if b in _ENDS else 0 for b in range(256))
#: Bytes of text whose words are numbered and counted together, before anything leaves a task.
_RUN_BYTES = 4 << 20


def _word_codes(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The words of runs of texts: ``words, hashes, code, piece, row``.

    ``words`` are the different words of a run and ``hashes`` their hashes; for each word in order of
    occurrence ``code`` is its index there, ``piece`` numbers the piece that holds it and ``row`` the text.
    """
    for first, last, data, offsets in batches(texts, _RUN_BYTES):
        data, at = data.tobytes(), offsets.tolist()
        spaced = b"\n".join([b"", *(data[a:b] for a, b in zip(at, at[1:])), b""]).translate(LOWER.tobytes())
        kind = np.frombuffer(spaced.translate(_KIND), np.uint8)
        in_word = kind == 0
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        at = np.concatenate(([0], np.cumsum(ends - starts)))
        letters = spaced.translate(None, _SPACES + _ENDS)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        before = np.searchsorted(starts, offsets + np.arange(len(offsets)))  # words before each text
        row = np.repeat(np.arange(first, last), np.diff(before))
        breaks = np.searchsorted(starts, np.flatnonzero(kind == 2))
        piece = np.cumsum(np.bincount(breaks, minlength=len(starts) + 1))[: len(starts)]
        yield coded.dictionary, _word_hashes(coded.dictionary), coded.indices.to_numpy().astype(np.int64), piece, row


def _word_hashes(words: pa.LargeStringArray) -> np.ndarray:
    """64-bit hash of each word."""
    if not len(words):
        return np.zeros(0, np.uint64)
    _, at, letters = words.buffers()
    at = np.frombuffer(at, np.int64)[words.offset : words.offset + len(words) + 1]
    return span_hashes(prefix_hashes(np.frombuffer(letters, np.uint8)[: at[-1]]), at[:-1], at[1:])


def _first_rows(code: np.ndarray, n: int) -> np.ndarray:
    """First row of each of the codes 0 to ``n - 1``."""
    first = np.zeros(n, np.int64)
    first[code[::-1]] = np.arange(len(code))[::-1]
    return first


def _encoded(values: np.ndarray) -> np.ndarray:
    """Number the different values from 0, in order of appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _combined(*columns: np.ndarray) -> np.ndarray:
    """One whole number for each row, equal where all the columns are."""
    code, span = np.zeros(len(columns[0]), np.int64), 1
    for column in columns:
        low = int(column.min(initial=0))
        width = int(column.max(initial=0)) - low + 1
        if span * width >= 1 << 63:
            code, column, low = _encoded(code), _encoded(column), 0
            span = width = len(code)
        code, span = code * width + (column - low), span * width
    return code


def _numbered(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, number and count of each different combination of whole-number columns."""
    code = _encoded(_combined(*columns))
    count = np.bincount(code)
    return _first_rows(code, len(count)), code, count


class Frequent:
    """Prefixes that are extended by a word: ``(lang, word, ...)`` tuples, by number of words."""

    def __init__(self) -> None:
        self.prefixes: list[set[tuple[str, ...]]] = []
        self.words: list[pa.Array] = []

    def add(self, prefixes: set[tuple[str, ...]]) -> None:
        """Add the prefixes that are a word longer than the last ones."""
        self.prefixes.append(prefixes)
        self.words.append(pa.array({word for prefix in prefixes for word in prefix[1:]}, pa.large_string()))

    def may_hold(self, words: pa.Array, length: int) -> np.ndarray:
        """Whether each word is in any prefix of ``length`` words."""
        return pc.is_in(words, self.words[length - 1]).to_numpy(zero_copy_only=False)

    def among(self, langs: pa.Array, words: pa.Array, lang: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
        """Whether each row, given as codes of its language and words, is one of the prefixes."""
        chosen = self.prefixes[len(columns) - 1]
        found = np.zeros(len(lang), bool)
        if chosen:
            maybe = np.append(self.may_hold(words, len(columns)), False)  # the last stands for no word
            rows = np.flatnonzero(np.logical_and.reduce([maybe[c] for c in columns]))
            if len(rows):
                first, code, _ = _numbered(lang[rows], *[c[rows] for c in columns])
                spelled = (values.take(pa.array(c[rows[first]])).to_pylist() for values, c in zip([langs, *[words] * len(columns)], [lang, *columns]))
                found[rows] = np.array([prefix in chosen for prefix in zip(*spelled)])[code]
        return found


class Suffixes:
    """The different suffixes of ``depth`` words in a run of texts, by language.

    Left out are those that add nothing: their first ``least`` words aren't all there or aren't a frequent
    prefix. ``columns`` holds the codes of their words, -1 where a piece ends, ``fixed`` the number of words
    by which a suffix is assigned to a group and ``count`` its occurrences.
    """

    def __init__(self, langs: pa.DictionaryArray, run: tuple, depth: int, frequent: Frequent, least: int):
        self.words, self.hashes, code, piece, row = run
        if least > 1:
            begins = frequent.may_hold(self.words, 1)
        self.langs, lang, columns = langs.dictionary, langs.indices.to_numpy()[row].astype(np.int64), [code]
        for k in range(1, depth):
            after, where = np.full(len(code), -1), np.full(len(code), -1)
            after[: max(len(code) - k, 0)], where[: max(len(code) - k, 0)] = code[k:], piece[k:]
            columns.append(np.where(where == piece, after, -1))
        if least > 1:
            lang, columns = lang[begins[code]], [c[begins[code]] for c in columns]
        some, _, count = _numbered(lang, *columns)
        lang, columns = lang[some], [c[some] for c in columns]
        fixed, extended = np.ones(len(some), np.int32), np.ones(len(some), bool)
        for k in range(1, len(frequent.prefixes) + 1):
            extended &= frequent.among(self.langs, self.words, lang, columns[:k])
            fixed += extended
        keep = np.flatnonzero((fixed >= least) & (sum((c >= 0).astype(np.int32) for c in columns) >= fixed))
        self.lang, self.columns, self.fixed, self.count = lang[keep], [c[keep] for c in columns], fixed[keep], count[keep]

    def spelled(self, columns: list[np.ndarray]) -> list[pa.Array]:
        """The words that columns of codes stand for, null for -1."""
        return [self.words.take(pa.array(c, pa.int64(), mask=c < 0)).cast(pa.string()) for c in columns]

    def groups(self, n: int) -> np.ndarray:
        """A group from 0 to ``n - 1`` for each suffix, the same for all that begin with the same fixed words."""
        group = np.zeros(len(self.fixed), np.uint64)
        for k, column in enumerate(self.columns):
            group = np.where(self.fixed > k, mix(group ^ self.hashes[column]), group)
        return (group % np.uint64(n)).astype(np.int64)


def _runs(rows: Iterator[pa.RecordBatch], depth: int, frequent: Frequent, least: int) -> Iterator[Suffixes]:
    for batch in rows:
        langs = batch["lang"].dictionary_encode()
        for run in _word_codes(batch["text"]):
            found = Suffixes(langs, run, depth, frequent, least)
            if len(found.count):
                yield found


def prefix_counts(texts: DataFrame, depth: int, frequent: Frequent) -> DataFrame:
    """``lang, w1, ..., n``: occurrences of phrases of ``depth`` words that extend a frequent prefix."""
    keys = [f"w{k + 1}" for k in range(depth)]

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _runs(rows, depth, frequent, depth):
            langs = found.langs.take(pa.array(found.lang)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([langs, *found.spelled(found.columns), pa.array(found.count)], ["lang", *keys, "n"])

    counted = texts.mapInArrow(count, f"lang string, {', '.join(f'{key} string' for key in keys)}, n bigint")
    return counted.groupBy("lang", *keys).agg(F.sum("n").alias("n"))


def suffixes_by_group(texts: DataFrame, depth: int, frequent: Frequent, groups: int) -> DataFrame:
    """All suffixes. Those of a run of texts that go to the same group share a row.

    ``suffixes`` has a line for each different suffix, as no word holds a line break, ``fixed`` the number of
    words by which it was assigned to the group and ``counts`` its occurrences.
    """

    def pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _runs(rows, depth, frequent, 1):
            group = found.groups(groups)
            first, place, count = _numbered(group, found.lang)
            order = np.lexsort((_combined(*found.columns[:2]), place))  # neighbours that share words compress well
            lines = pc.binary_join_element_wise(*found.spelled([c[order] for c in found.columns]), " ", null_handling="skip")
            ends = pa.array(np.concatenate(([0], np.cumsum(count))), pa.int32())
            numbers = (pa.ListArray.from_arrays(ends, pa.array(c[order].astype(np.int32))) for c in (found.fixed, found.count))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(group[first]), found.langs.take(pa.array(found.lang[first])).cast(pa.string()),
                    pc.binary_join(pa.ListArray.from_arrays(ends, lines), "\n"), *numbers,
                ],
                ["group", "lang", "suffixes", "fixed", "counts"],
            )

    return texts.mapInArrow(pack, "group bigint, lang string, suffixes string, fixed array<int>, counts array<int>")


def phrase_counts(
    docs: DataFrame, longest: int = 3, least_count: int = 10, budget: int = 1_000_000, most_prefixes: int = 500_000,
    least_groups: int = 512,
) -> tuple[DataFrame, DataFrame]:
    """Occurrences of the phrases of up to ``longest`` words, and the number of words, by language.

    The first table has ``lang, phrase, length, n`` for each phrase with ``least_count`` or more occurrences,
    its words joined by spaces; the second has ``lang, words``. ``docs`` has ``text`` and ``lang``, and nulls
    are an empty text and the language ``und``. A-Z count as lower case. Phrases don't cross ``.,;:!?`` or
    line breaks, and overlapping occurrences count.

    ``budget`` is the number of suffixes that a group should hold; there are ``least_groups`` or more. A prefix with more than an eighth of it is
    extended by a word. The driver and every task hold the extended prefixes, so the budget is raised where
    they could be more than ``most_prefixes`` of one length.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    frequent, extended, sizes = Frequent(), [], None
    for depth in range(1, longest):
        keys = ["lang", *[f"w{k + 1}" for k in range(depth)]]
        counts = stored(prefix_counts(texts, depth, frequent), "phrases")
        if sizes is None:
            sizes = stored(counts.groupBy("lang").agg(F.sum("n").alias("words")), "phrases")
            total = sizes.agg(F.sum("words")).first()[0] or 0
            budget = max(budget, 8 * total // most_prefixes)
        over = counts.where(F.col("n") > budget // 8)
        frequent.add({tuple(row) for row in over.select(*keys).toLocalIterator()})
        extended.append(over.select("lang", F.concat_ws(" ", *keys[1:]).alias("phrase"), F.lit(depth).alias("length"), "n"))

    def subtrees(table: pa.Table) -> pa.Table:
        """Phrases of a group with enough leaves below their nodes."""
        lines = pc.split_pattern(table["suffixes"].combine_chunks(), "\n")
        row = np.repeat(np.arange(len(table)), pc.list_value_length(lines).to_numpy())
        words = pc.split_pattern(lines.flatten(), " ")
        length, spelled = pc.list_value_length(words).to_numpy(), words.flatten().dictionary_encode()
        code, first_word = np.append(spelled.indices.to_numpy(), -1), np.cumsum(length) - length
        langs = table["lang"].combine_chunks().dictionary_encode()
        columns, found = [langs.indices.to_numpy()[row]], []
        fixed, leaves = (table[c].combine_chunks().flatten().to_numpy() for c in ("fixed", "counts"))
        for k in range(longest):
            columns.append(code[np.where(length > k, first_word + k, -1)])
            under = np.flatnonzero((fixed <= k + 1) & (length > k))
            first, node, _ = _numbered(*[c[under] for c in columns])
            n = np.bincount(node, leaves[under]).astype(np.int64)  # sums of doubles, exact below 2 ** 53
            enough = under[first[n >= least_count]]
            parts = [spelled.dictionary.take(pa.array(c[enough])) for c in columns[1:]]
            found.append(pa.table({
                "lang": langs.dictionary.take(pa.array(columns[0][enough])),
                "phrase": pc.binary_join_element_wise(*parts, " "),
                "length": pa.array(np.full(len(enough), k + 1, np.int32)),
                "n": n[n >= least_count],
            }))
        return pa.concat_tables(found)

    suffixes = suffixes_by_group(texts, longest, frequent, max(least_groups, 2 * total // budget))
    phrases = suffixes.groupBy("group").applyInArrow(subtrees, "lang string, phrase string, length int, n bigint")
    for prefixes in extended:
        phrases = phrases.union(prefixes.where(F.col("n") >= least_count))
    return stored(phrases, "phrases"), sizes


def collocations(
    docs: DataFrame, longest: int = 3, least_count: int = 10, inside_percent: int = 50, top: int = 2000, budget: int = 1_000_000
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language whose words belong together most.

    Cutting a phrase in two gives ``a * a / (l * r)`` for its occurrences ``a`` and those of its parts ``l`` and
    ``r``; ``score`` is a million times the least value of all cuts, rounded down, of equal ones the first.
    Phrases with fewer than ``least_count`` occurrences don't take part, and a phrase goes if a longer one that
    contains it has at least ``inside_percent`` of its occurrences.

    Columns: ``lang, rank, phrase, a, l, r, n, score`` with ``n`` all words of the language. Equal scores are
    ranked by ``a``, then by phrase. Nulls, case and limits of phrases are as in ``phrase_counts``; an empty
    table gives no rows, and other columns of ``docs`` play no part.
    """
    counts, sizes = phrase_counts(docs, longest, least_count, budget)
    candidates = counts.where("length > 1").withColumnRenamed("n", "a")
    words, rest = F.split("phrase", " "), F.col("length") - F.col("k")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumns({"l": F.slice(words, F.lit(1), F.col("k")), "r": F.slice(words, F.col("k") + 1, rest)})
    for side in ("l", "r"):
        part = F.struct("lang", F.array_join(side, " ").alias("phrase"))
        cuts = stored(cuts.withColumn("part", part).drop(side), "phrases")
        uses = cuts.groupBy("part").agg(F.count("*").alias("copies"))
        parts = counts.select(F.struct("lang", "phrase").alias("part"), F.col("n").alias(side))
        dealt, parts = split_hot_keys(cuts, parts, "part", uses, F.col("phrase"))
        cuts = dealt.join(parts, ["part", "key_part"]).drop("part", "key_part")
    # Exact for counts below 10 ** 16: the products have at most 38 digits.
    a, l, r = (f"CAST({c} AS DECIMAL(16, 0))" for c in "alr")
    cuts = cuts.withColumn("score", F.expr(f"({a} * {a} * 1000000BD) DIV ({l} * {r})"))
    least = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "cut.*")

    longer = candidates.where("length > 2").withColumn("k", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    longer = longer.withColumn("at", F.explode(F.sequence(F.lit(1), rest + 1)))
    inside = longer.groupBy("lang", F.array_join(F.slice(words, F.col("at"), F.col("k")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    inside = scored.select("lang", "phrase", "a").join(inside, ["lang", "phrase"]).where(100 * F.col("longer") >= inside_percent * F.col("a"))
    left = scored.join(inside.select("lang", "phrase"), ["lang", "phrase"], "left_anti")

    # A language's best phrases are among the best of its parts, so no task sorts all of them.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    left = left.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "share"], ["lang"]):
        left = left.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return left.join(sizes.withColumnRenamed("words", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
