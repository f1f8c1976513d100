"""SimHash near-duplicates: fingerprints of word shingles, linked at a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from narrata.llm.components import connected_components
from narrata.llm.storage import written

SEED = 42
_SHIFTS = np.arange(8, dtype=np.uint64)
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of ``text`` as a signed number.

    A-Z are lower-cased and words joined by single spaces; each shingle of
    ``shingle_words`` words (all words, if there are fewer) votes with its
    XXH64, repeats included. A text without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    h = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(SEED)), np.uint64)
    votes = np.zeros((8, 8), np.int64)
    # Eight bits at a time, each in its own byte: 255 rows can't overflow one.
    for at in range(0, len(h), 255):
        lanes = ((h[at : at + 255, None] >> _SHIFTS) & _LANES).sum(axis=0, dtype=np.uint64)
        votes += lanes.view(np.uint8).reshape(8, 8)
    bits = (2 * votes.T.ravel() > len(h)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _deletion_variants(prints: DataFrame, segments: int) -> DataFrame:
    """``signature, print``: every segment of every print with each one bit left out.

    Two segments that differ in at most one bit agree once that bit is left
    out. A signature holds the segment's other bits, its number and the bit's
    place, mixed into one number.
    """
    width = 64 // segments
    rows = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(64 - 64 % width - 1))).alias("bit"))
    return rows.selectExpr(
        f"xxhash64(bit, shiftrightunsigned(print, {width} * (bit div {width})) & {(1 << width) - 1}L"
        f" & ~shiftleft(1L, bit % {width})) as signature",
        "print",
    )


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that join all prints at ``max_bits`` or fewer differing bits.

    ``prints`` has one long column ``print`` of distinct values; ``max_bits``
    is 1 or 2. With two segments, one of them differs by at most one bit, so
    every near pair shares a signature. A signature held by two prints gives
    one pair to check. For prints in crowded buckets, pairs aren't listed:
    each is linked with all values one bit away that several of them share.
    Prints that share such a value are at most two bits apart, and at most 65
    prints can share one, so a large group costs no more than its size.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    variants = _deletion_variants(prints, segments=2)
    buckets = written(
        variants.groupBy("signature")
        .agg(F.count(F.lit(1)).alias("n"), F.min("print").alias("a"), F.max("print").alias("b"))
        .where("n > 1")
    )
    pairs = buckets.where("n = 2").where(_differing("a", "b") <= max_bits).select("a", "b").distinct()
    crowded = written(buckets.where("n > 2").select("signature"))
    members = written(variants.join(crowded, "signature", "left_semi").select("print").distinct())
    if max_bits == 1:
        around = members.selectExpr("print", "explode(transform(sequence(0, 63), i -> struct(i, print & ~shiftleft(1L, i)))) as near")
    else:
        around = members.selectExpr(
            "print", "explode(concat(array(print), transform(sequence(0, 63), i -> print ^ shiftleft(1L, i)))) as near"
        )
    shared = around.groupBy("near").agg(F.collect_list("print").alias("all")).where("size(all) > 1")
    stars = shared.selectExpr("array_min(all) as a", "explode(all) as b").where("a <> b").distinct()
    return written(pairs.union(stars))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the row's own included. Null and empty texts
    have fingerprint 0 and are linked like any other; repeated rows stay, other
    columns are ignored, a null doc_id is kept and names no group, an empty
    table gives an empty result.
    """
    prints = written(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("print")))
    distinct = written(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(distinct.select("print"), max_bits))
    grouped = distinct.join(groups, distinct.print == groups.node, "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    grouped = written(grouped)
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = written(grouped.join(smallest, "component").select("print", "component_id"))
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: of each group, one row with the smallest doc_id.

    Repeated rows and rows without a doc_id are near-duplicates like any
    others; a row with a doc_id is kept rather than one without.
    """
    # The whole row in one column, as others may have any name.
    rows = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    groups = near_duplicates(rows.select(place.alias("doc_id"), "doc.text"), shingle_words, max_bits)
    extra = groups.where("doc_id.row <> component_id.row").select("doc_id.row")
    return rows.join(written(extra), "row", "left_anti").select("doc.*")
