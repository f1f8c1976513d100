"""Fingerprints and groups against a brute-force version on small made-up texts."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from narrata.llm import simhash

SCHEMA = "doc_id long, text string, print string, component string"


def slow_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits):
    """Smallest id reachable from each id of ``prints`` (id -> fingerprint)."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_equals_the_plain_definition():
    long = " ".join(f"w{i % 37} x{i}" for i in range(900))
    for text in (None, "", " \n\t", "One", "One two", "a b c", "É Ü ß", "A  b\nC\td E", long, "same same same same"):
        assert simhash.fingerprint(text, 3) & (2**64 - 1) == slow_fingerprint(text)


def test_every_document_gets_its_group(spark):
    base = "the quick brown fox jumps over the lazy dog and runs far away from here"
    rows = [
        (5, base), (3, base.upper()), (9, base), (7, None), (8, ""), (2, "something else entirely, in other words"),
        (11, "one"), (11, "one"), (None, "a row without an id"),
    ]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    groups = {r.doc_id: r.component_id for r in got}
    assert groups[5] == groups[3] == groups[9] == 3
    assert groups[7] == groups[8] == 7 and groups[2] == 2 and groups[11] == 11
    assert {r.fingerprint for r in got if r.doc_id == 7} == {"0" * 16}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [2, 3, 7, 11]
    assert kept.where("doc_id is null").count() == 1


def test_one_row_stays_of_repeated_and_unnamed_rows(spark):
    rows = [(4, "one text, delivered again")] * 5 + [(None, "one text, delivered again")] * 3 + [(None, "and another one without an id")] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert set(map(tuple, simhash.keep_one_of_each(docs).collect())) == {rows[0], rows[-1]} and simhash.keep_one_of_each(docs).count() == 2


@pytest.mark.parametrize("max_bits", [1, 2])
def test_crowded_buckets_lose_no_link(spark, max_bits):
    # Chains, stars and far-off values; many share segments, so buckets are crowded.
    start = 0x0123456789ABCDEF
    prints = {start, start ^ 0b11, start ^ (1 << 63), start ^ (1 << 63) ^ (1 << 40), 0, 2**64 - 1, 7, 56}
    prints |= {start ^ (1 << i) for i in range(0, 40, 3)} | {(start << 1) & (2**64 - 1) ^ (1 << i) ^ (1 << j) for i in range(6) for j in range(6)}
    ids = dict(enumerate(sorted(prints)))
    signed = {i: p - 2**64 if p >= 2**63 else p for i, p in ids.items()}
    table = spark.createDataFrame([(p,) for p in signed.values()], "print long")
    links = simhash.near_links(table, max_bits)
    wrong = links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > max_bits)
    assert max_bits == 1 or wrong.isEmpty()
    groups = {r.node: r.component for r in simhash.connected_components(links).collect()}
    want = slow_groups(ids, max_bits)
    got = {i: groups.get(p, p) for i, p in signed.items()}
    for i in ids:
        for j in ids:
            assert (want[i] == want[j]) == (got[i] == got[j])


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
