"""Runs of repeated words against a search that tries every lag at every place."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from narrata.llm.periodic import collapse, collapse_runs, run_digests


def every_run(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            run = words[start : stop + period]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not shorter:
                found.append((start, len(run), period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def made_up_text(rng):
    """Words of a small or large vocabulary, with parts that repeat."""
    vocabulary, words = rng.choice([1, 2, 3, 5, 50]), []
    while len(words) < rng.randint(0, 60):
        part = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randint(1, 6))]
        words += (part * rng.choice([1, 1, 5, 8]))[: rng.randint(1, 50)]
    return words


def test_all_runs_are_found_in_many_small_texts():
    rng = random.Random(5)
    texts = [made_up_text(rng) for _ in range(2000)]
    for words, got in zip(texts, collapse(pa.array(map(" ".join, texts))).to_pylist()):
        runs = every_run(words)
        assert [(r["start"], r["length"], r["period"]) for r in got["runs"]] == runs
        assert got["collapsed"] == without_repeats(words, runs)


def test_long_texts_with_few_words_or_one():
    rng = random.Random(6)
    texts = [["a"] * 30_000, ["a", "b"] * 15_000, [rng.choice("ab") for _ in range(300)]]
    got = collapse(pa.array(map(" ".join, texts))).to_pylist()
    assert got[0]["runs"] == [{"start": 0, "length": 30_000, "period": 1}] and got[0]["collapsed"] == "a"
    assert got[1]["runs"] == [{"start": 0, "length": 30_000, "period": 2}]
    assert [tuple(r.values()) for r in got[2]["runs"]] == every_run(texts[2])


def test_odd_rows_and_digests(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "a\u00a0b " * 7, "x"), (4, "a\u00a0b " * 7, "x"), (None, "one two", None), (5, "ha " * 8 + "x y " * 4, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.n_runs): r for r in run_digests(collapse_runs(docs)).collect()}
    assert set(got) == {(1, 0), (2, 0), (3, 0), (4, 1), (None, 0), (5, 2)}
    empty = hashlib.sha256(b"").hexdigest()
    assert got[1, 0].runs_sha256 == got[1, 0].collapsed_sha256 == empty and got[1, 0].start is None
    assert (got[4, 1].length, got[4, 1].period, got[4, 1].exponent_milli) == (7, 1, 7000)  # a no-break space is part of a word
    best = got[5, 2]
    assert (best.start, best.length, best.period, best.exponent_milli) == (0, 8, 1, 8000)
    assert best.runs_sha256 == hashlib.sha256(b"0,8,1\n8,8,2\n").hexdigest()
    assert best.collapsed_sha256 == hashlib.sha256(b"ha x y").hexdigest()
    assert collapse_runs(docs.where(F.lit(False))).count() == 0
