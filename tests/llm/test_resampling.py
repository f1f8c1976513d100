"""Importance resampling against counts made one run of words at a time."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from narrata.llm.batches import slices
from narrata.llm.resampling import drawn_documents, resample


def buckets_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 500 for r in runs]


def expected(docs, target, percent, min_words):
    read = [(doc_id, *buckets_of(text)) for doc_id, text, _ in docs]
    raw, wanted = Counter(b for r in read for b in r[2]), Counter(b for (t,) in target for b in buckets_of(t)[1])
    S, T = raw.total() + 500, wanted.total() + 500
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * S / ((raw[b] + 1) * T))) for b in range(500)]
    rows = []
    for doc_id, n_words, found in read:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    enough = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is not None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(enough[: len(enough) * percent // 100])}
    return sorted(((*r, ranks.get(id(r))) for r in rows), key=repr)


# Made-up texts: some like the target, some not, and odd ones.
TARGET = [("the boiling point of water",), ("Which gas do plants take in?",), (None,)]
DOCS = [(i, f"{'The point of water' if i % 3 else 'Über 40 Äpfel, rot_grün'} {i % 7} again THE gas " * (1 + i % 5), "x") for i in range(60)]
DOCS += [(100, None, "x"), (101, "", "x"), (102, "...!", "x"), (None, "which gas " * 9, "x"), (7, DOCS[7][1], "x"), (103, "gas " * 30_000, "x")]


def test_same_weights_scores_and_ranks_as_counting_by_hand(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, rank string").repartition(5)
    target = spark.createDataFrame(TARGET, "text string")
    got = resample(docs, target, percent=30, buckets=500, min_words=5)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(DOCS, TARGET, 30, 5)
    drawn = drawn_documents(docs, target, percent=30, buckets=500, min_words=5)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in got.where("rank is not null").collect()}


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS[:30], "doc_id long, text string, x string")
    nothing = docs.where(F.lit(False))
    assert resample(nothing, docs).count() == 0
    assert resample(docs, nothing, min_words=1, percent=10).where("rank is not null").count() == 3


def test_slices_keep_all_texts_in_order():
    texts = ["a" * 50, None, "b", "ccc" * 40, "", "d" * 9, "é" * 30]
    parts = list(slices(pa.array(texts), 60))
    assert len(parts) > 2
    assert [t for p in parts for t in p.to_pylist()] == [t or "" for t in texts]
    assert list(slices(pa.array([], pa.string()))) == []
