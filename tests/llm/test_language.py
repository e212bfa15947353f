"""The sample that context trees learn from, and code lengths against a plain byte-by-byte coder."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rallypoint.llm import language
from rallypoint.llm.textblocks import blocks


def test_sample_has_the_smallest_hashes(spark):
    rows = spark.range(6_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 5_990, "en").otherwise("de").alias("lang"))
    want = {}
    for r in rows.withColumn("hash", F.xxhash64("doc_id")).orderBy("hash").collect():
        want.setdefault(r.lang, []).append(r.doc_id)
    got = language.smallest_hashes(rows, 50).collect()
    assert sorted(r.doc_id for r in got if r.lang == "en") == sorted(want["en"][:50])
    assert sorted(r.doc_id for r in got if r.lang == "de") == sorted(want["de"])
    assert language.smallest_hashes(rows.where("doc_id < 0"), 50).count() == 0


def plain_bits(seen: Counter, text: bytes) -> float:
    """Bits of `text`, one byte after the other, from the counts of four neighbouring bytes."""
    data, bits = b"   " + text, 0.0
    for at in range(3, len(data)):
        for k in (3, 2, 1, 0):
            after = Counter()
            for gram, n in seen.items():
                if gram[3 - k : 3] == data[at - k : at]:
                    after[gram[3]] += n
            total = sum(after.values()) + len(after)
            if after[data[at]]:
                bits -= math.log2(after[data[at]] / total)
                break
            if total:
                bits -= math.log2(sum(n > 0 for n in after.values()) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_plain_coder():
    learned = {"de": b"   der hund und der igel   sehen den mond", "en": b"   the dog and the hedgehog   see the moon"}
    seen = {lang: Counter(t[i : i + 4] for i in range(len(t) - 3)) for lang, t in learned.items()}
    rows = [(k, int.from_bytes(gram, "big"), n) for k, lang in enumerate(seen) for gram, n in seen[lang].items()]
    trees = language.ContextTrees.build(list(seen), *(np.array(x, np.int64) for x in zip(*rows, strict=True)))
    asked = ["the hen", "der mond", "", "x", "zzz qqq", "hedgehog " * 20, "mühe", "   ", "den den the"]
    got = trees.bits(next(blocks(pa.array(asked))))
    for text, bits in zip(asked, got, strict=True):
        assert bits.tolist() == pytest.approx([plain_bits(seen[lang], text.encode()) for lang in seen], abs=1e-2), text
