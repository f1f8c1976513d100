"""Source targets, sequence packing and token files on small rows made up for the tests."""

import math
import os
import re
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from narrata.llm import mixing, packing
from narrata.llm.queries import vocabulary_path
from narrata.llm.token_files import document_lengths
from narrata.llm.tokens import Encoder, read_added_tokens, read_ranks

TEXTS = [None, "", "a", "one two", "x" * 50, "word " * 3000, "tab\tand\n\nlines  twice ", "'s it's", "日本 語 <|endoftext|>", "same text", "same text"]


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[n] for n in open_)
        full = [n for n in open_ if left * weight[n] / total > most * sizes[n]]
        if not full:
            return target | {n: left * weight[n] / total for n in open_}
        target |= {n: most * sizes[n] for n in full}
        left -= sum(target[n] for n in full)
        open_ -= set(full)
    return target


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 50), None if i % 9 == 8 else f"s{i % 9 * (i % 3)}", 1) for i in range(800)]
    rows += [(900, "w " * 5000, "one long", 1), (901, None, "s0", 1), (902, "", "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mix(docs, F.lit(1.0)).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    again = mixing.mix(docs.repartition(5), F.lit(1.0)).toPandas()
    assert sorted(zip(got.doc_id, got.taken)) == sorted(zip(again.doc_id, again.taken))
    assert len(got) == len(rows) and (got.taken <= 2 * got["size"]).all()
    by_source = got.groupby("source", dropna=False)
    sizes = {s if isinstance(s, str) else None: int(n) for s, n in by_source["size"].sum().items()}
    for source, target in expected_targets(sizes).items():
        own = got[got.source == source] if source else got[got.source.isna()]
        assert abs(own.target.iloc[0] - target) < 1e-6 and abs(own.taken.sum() - target) < 1
        assert (own.source_size == sizes[source]).all()


def test_every_document_is_taken_as_by_hand(spark):
    # Sizes, sources and weights differ; some weights, ids and sources are null or repeat.
    rows = [(i if i % 41 else None, "w " * (i * 7 % 23), "ab"[i % 3 == 0] if i % 10 else None, [0.1, 0.5, 1.0, None][i % 4]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight double").where("doc_id is not null")
    hashed = docs.select("*", F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 52)).alias("h")).collect()
    groups = {}
    for r in hashed:
        key = -math.log((r.h + 0.5) / (1 << 52)) / max(r.weight or 0.05, 0.05)
        groups.setdefault(r.source, []).append((key, r.doc_id, len(r.text.split())))
    want = {}
    for source, target in expected_targets({s: sum(n for *_, n in g) for s, g in groups.items()}).items():
        size = sum(n for *_, n in groups[source])
        epochs, left = int(target // size), int(target) - int(target // size) * size
        for _, doc_id, n in sorted(groups[source]):
            want[doc_id] = epochs * n + min(n, left)
            left -= min(n, left)
    assert {r.doc_id: r.taken for r in mixing.mix(docs, F.col("weight"), seed=7).collect()} == want


def test_heavier_documents_come_first(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "a" if i % 2 else "b") for i in range(4000)], "doc_id long, text string, source string")
    heavy = F.col("doc_id") % 4 < 2
    taken = mixing.mix(docs, F.when(heavy, 1.0).otherwise(0.1), weights=(1,), total_share=0.3).groupBy(heavy.alias("heavy")).agg(F.sum("taken"))
    sums = dict(taken.collect())
    assert sums[True] > 4 * sums[False]


def test_mixed_documents_hold_the_taken_words(spark):
    docs = spark.createDataFrame([(i, f"w{i} x  y\nz " * (i + 1), f"s{i % 3}", 0) for i in range(40)], "doc_id long, text string, source string, taken int")
    counts = mixing.mix(docs, F.lit(1.0)).where("taken > 0").select("doc_id", "taken").collect()
    copies = mixing.mixed_documents(docs, F.lit(1.0))
    assert copies.columns == docs.columns
    words = copies.groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))))
    assert sorted(map(tuple, words.collect())) == sorted(map(tuple, counts))
    assert mixing.mixed_documents(docs.limit(0), F.lit(1.0)).count() == 0


def test_repeated_and_unnamed_rows_are_mixed_each(spark):
    rows = [(1, "one two three", "a")] * 6 + [(None, "four five", "a")] * 3 + [(None, "six", None), (2, "seven", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    once = mixing.mixed_documents(docs, F.lit(1.0), weights=(1,), total_share=1.0, most=1.0)
    assert sorted(map(str, map(tuple, once.collect()))) == sorted(map(str, rows))


def test_documents_come_in_the_order_of_their_keys(spark):
    rows = [(i, "w " * (1 + i % 7), "a" if i % 3 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weight = F.when(F.col("doc_id") % 2 == 0, 0.9).otherwise(0.2)
    u = (F.pmod(F.xxhash64(F.lit(0), "doc_id"), F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    order = sorted(docs.select((-F.log(u) / weight).alias("key"), "doc_id", "source").collect())
    got = {r.doc_id: r for r in mixing.mix(docs, weight).collect()}
    for source in ("a", None):
        own = [got[r.doc_id] for r in order if r.source == source]
        epochs, rest = divmod(int(own[0].target), own[0].source_size)
        for r in own:
            assert r.taken == epochs * r["size"] + min(r["size"], rest)
            rest -= min(r["size"], rest)


def test_columns_of_any_name_pass_every_stage(spark):
    from narrata.llm.simhash import keep_one_of_each
    from narrata.llm.surrogates import replace_personal_data

    extra = ["_row", "_mix", "_copy", "_doc", "_attempts", "row", "doc", "size", "taken", "copy", "weight", "entity", "same", "attempt"]
    rows = [(i, f"call +44 20 7946 {1000 + i} or write to x{i}@mail.example about {i} {i * i}", "a", *[f"{c} {i}" for c in extra]) for i in range(5)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *extra])
    stages = [keep_one_of_each, lambda d: replace_personal_data(d, "key"), lambda d: mixing.mixed_documents(d, F.lit(1.0), weights=(1,), total_share=1.0)]
    for stage in stages:
        out = stage(docs)
        assert out.columns == docs.columns
        assert sorted(map(tuple, out.drop("text").collect())) == sorted(map(tuple, docs.drop("text").collect()))


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path())


def plain_ids(text):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_vocabulary_s_ids(ranks):
    encode = Encoder(ranks)
    for text in [*TEXTS, "a\x1c b", "  x", " lead", "trail ", "a \n b"]:
        for _ in range(2):  # new words, then known ones
            assert np.frombuffer(encode(text), "<u4").tolist() == plain_ids(text)


def test_added_tokens_are_packed_as_one_id(spark, ranks):
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "two  spaces <|endoftext|>\nand a line", "<|endoftext"]
    tokenizer, docs = Tokenizer.from_file(vocabulary_path()), spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.length, r.ids_crc32) for r in packing.pack(docs, ranks, added=read_added_tokens(vocabulary_path())).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert got[i] == (len(ids), zlib.crc32(ids.tobytes()))


def test_packed_pieces_round_trip(spark, ranks):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(3, "one two", 0)], "doc_id long, text string, length int")
    got = packing.pack(docs, ranks, capacity=64, end_id=2).toPandas()
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain_ids(text), 2], "<u4")
        own = got[got.doc_id == i].sort_values(["piece", "sequence_id"]).drop_duplicates("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 64).all() and own.piece.tolist() == list(range(len(own)))
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    assert (got.doc_id == 3).sum() == 2
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist() and sequence.length.sum() <= 64
    assert packing.pack(docs.limit(0), ranks).count() == 0


def test_plan_is_near_the_lower_bound():
    rng = np.random.default_rng(5)
    lengths, n = np.unique(np.minimum(1024, rng.lognormal(5.5, 1, 20_000).astype(int) + 1), return_counts=True)
    counts = dict(zip(lengths.tolist(), n.tolist()))
    plan = packing.configurations(counts, 1024)
    held = {}
    for chosen, times in plan:
        assert sum(chosen) <= 1024 and times > 0
        for length in chosen:
            held[length] = held.get(length, 0) + times
    assert held == counts
    least = counts[1024] - (-sum(k * m for k, m in counts.items() if k < 1024) // 1024)
    assert sum(times for _, times in plan) <= 1.005 * least + 2


def test_token_files_are_split_at_every_separator(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(f"tokens{uuid.uuid4().hex}"))
    files = {"a": [5, 0, 0, 7, 7, 0], "b": [1, 2, 3, 4, 5, 6, 7, 8, 9], "c": [], "d": [0], "e": [3, 0, 4]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(os.path.join(folder, name))
    want = {("a", 0, 0, 1, True), ("a", 1, 2, 0, True), ("a", 2, 3, 2, True), ("b", 0, 0, 9, False), ("d", 0, 0, 0, True), ("e", 0, 0, 1, True), ("e", 1, 2, 1, False)}
    for block in (1, 2, 4, 100):
        got = {(re.sub(".*/", "", r.path), *r[1:]) for r in document_lengths(spark, folder, end_id=0, block_tokens=block).collect()}
        assert got == want
