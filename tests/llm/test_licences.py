"""The licence scan against a plain comparison of shingles, with hundreds of notices."""

from __future__ import annotations

import random
import re

from tapeline.llm.licenses import NOTICES, scan_notices


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x00-/:-`{-\x7F]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def held_notices(text: str | None, notices: dict[str, str]) -> dict[str, float]:
    own, found = shingles(text), {}
    for name, notice in notices.items():
        wanted = shingles(notice)
        if wanted and len(wanted & own) >= 0.75 * len(wanted):
            found[name] = wanted & own, len(wanted & own) / len(wanted), wanted
    best = lambda held, share: not any((len(more), other) > (len(held), share) and held <= wanted for more, other, wanted in found.values())
    return {name: share for name, (held, share, _) in found.items() if best(held, share)}


def test_three_hundred_notices(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    notices = dict(NOTICES) | {f"made up {i}": " ".join(rng.choices(vocabulary, k=rng.choice([2, 3, 5, 13, 14, 40, 150]))) for i in range(260)}
    names, texts = list(notices), [None, "", "w1 w2", " ".join(rng.choices(vocabulary, k=20_000))]
    for name in names * 2:
        words = notices[name].split()
        for _ in range(rng.choice([0, 1, len(words) // 12])):  # change, drop or add a word
            at = rng.randrange(len(words))
            words[at : at + rng.choice([0, 1])] = rng.choice([[], ["changed"]])
        around = rng.choices(vocabulary, k=rng.choice([0, 7, 60]))
        texts.append(" ".join([*around, "\n", *words, *around[::-1]]).upper())
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    table = spark.createDataFrame([*notices.items(), ("no text", None)], "name string, text string")
    found = {(r.doc_id, r.name): r.share for r in scan_notices(docs, table).collect()}
    expected = {(i, name): share for i, text in enumerate(texts) for name, share in held_notices(text, notices).items()}
    assert found == expected
    assert len({name for _, name in found}) > 250  # notices of two words are never found


def test_without_notices_or_documents(spark):
    table = spark.createDataFrame([*NOTICES.items()], "name string, text string")
    docs = spark.createDataFrame([(1, "Released under the MIT License")] * 2, "doc_id bigint, text string")
    assert scan_notices(docs, table.limit(0)).count() == 0
    assert scan_notices(docs.limit(0), table).count() == 0
    assert [tuple(r) for r in scan_notices(docs, table).collect()] == [(1, "MIT", 1.0)] * 2
