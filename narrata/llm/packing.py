"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from narrata.llm.storage import written
from narrata.llm.tokens import Encoder

#: Parts into which the pieces of one length are dealt for numbering.
PARTS = 256


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], capacity: int, end_id: int, added: dict[str, int] | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's tokens, cut where they exceed a sequence.

    A document's ids end with ``end_id``. All pieces but the first have
    ``capacity`` tokens.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = Encoder(ranks, added), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.doc_id.array, batch.text):
                ids = encode(text) + end
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    out.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            made = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield made.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _fullest(values: np.ndarray, lengths: np.ndarray, capacity: int) -> Counter:
    """The most valuable set of lengths that fits, by dynamic programming over the space used."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(1, capacity + 1):
        best[space] = best[space - 1]
        if n := fitting[space]:
            total = best[space - lengths[:n]] + values[:n]
            at = int(total.argmax())
            if total[at] > best[space]:
                best[space], choice[space] = total[at], at
    out, space = Counter(), capacity
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            out[int(lengths[choice[space]])] += 1
            space -= int(lengths[choice[space]])
    return out


def configurations(counts: dict[int, int], capacity: int, rounds: int = 300) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)``: which lengths share a sequence, and in how many sequences.

    The linear program asks for the fewest sequences that hold all pieces.
    Multiplicative weights solve it: a length that earlier configurations
    covered less becomes dearer, and the best-paying configuration joins.
    Nine tenths of each share are rounded down; pieces left over are packed largest
    first, each where it leaves the least space.
    """
    left = Counter({k: n for k, n in counts.items() if n})
    out = [((capacity,), left.pop(capacity))] if left.get(capacity) else []
    lengths = np.array(sorted(left), int)
    if len(lengths):
        need = np.array([left[k] for k in lengths.tolist()], float)
        least = (need @ lengths) / capacity
        covered, picked = np.zeros(len(lengths)), Counter()
        place = {k: i for i, k in enumerate(lengths.tolist())}
        # Long pieces cost a little more than their share: short ones are worth
        # keeping, as they fill the gaps that rounding leaves.
        worth = lengths * (lengths / capacity) ** 0.1
        for done in range(1, rounds + 1):
            price = worth * np.exp(5 * (done / rounds - covered / need).clip(-5, 5))
            chosen = _fullest(price, lengths, capacity)
            picked[tuple(sorted(chosen.elements()))] += 1
            for k, n in chosen.items():
                covered[place[k]] += n * least / rounds
        for chosen, n in picked.most_common():
            parts = Counter(chosen)
            times = min(int(0.9 * n * least / rounds), *(left[k] // m for k, m in parts.items()))
            if times:
                out.append((chosen, times))
                left.subtract({k: m * times for k, m in parts.items()})
    return out + _best_fit(left, capacity)


def _best_fit(left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over a histogram; equal sequences are kept as one row with a count."""
    bins: dict[tuple[int, tuple[int, ...]], int] = {}
    free: list[tuple[int, tuple[int, ...]]] = []

    def add(key: tuple[int, tuple[int, ...]], n: int) -> None:
        if key not in bins:
            insort(free, key)
        bins[key] = bins.get(key, 0) + n

    for length in sorted(left, reverse=True):
        n = left[length]
        while n > 0:
            at = bisect_left(free, (length,))
            if at == len(free):
                each = capacity // length
                if n >= each:
                    add((capacity - each * length, (length,) * each), n // each)
                    n %= each
                else:
                    add((capacity - n * length, (length,) * n), 1)
                    n = 0
                continue
            space, held = free[at]
            each = min(space // length, n)
            times = min(bins[free[at]], n // each)
            bins[free[at]] -= times
            if not bins[free[at]]:
                del bins[free.pop(at)]
            add((space - each * length, held + (length,) * each), times)
            n -= each * times
    return [(held, n) for (_, held), n in bins.items()]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Where the pieces of each length go: length, first rank, pieces a sequence, first sequence, offset."""
    rows, rank, sequence = [], Counter(), 0
    for chosen, times in plan:
        offset = 0
        for length, each in sorted(Counter(chosen).items()):
            rows.append((length, rank[length], each, sequence, offset))
            rank[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), "int64").reshape(-1, 5)


def pack(docs: DataFrame, ranks: dict[bytes, int], capacity: int = 1024, end_id: int = 2, added: dict[str, int] | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Null and empty texts are one token, ``end_id``; repeated rows are packed
    each; other columns are ignored; an empty table gives an empty result.
    ``added`` has texts that are one token each, with their ids.
    Only the histogram of lengths, at most ``capacity`` rows, reaches the driver.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece", "copy"), F.lit(PARTS)).cast("int")
    pieces = written(
        token_pieces(docs, ranks, capacity, end_id, added).withColumn("copy", F.monotonically_increasing_id()).withColumn("part", part)
    )
    sizes = written(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    slots = _slots(configurations({r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most capacity * PARTS rows.
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.withColumn("at", F.row_number().over(Window.partitionBy("length", "part").orderBy("copy"))).join(
        F.broadcast(starts), ["length", "part"]
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys = slots[:, 0] * (1 << 48) + slots[:, 1]
        slot = slots[np.searchsorted(keys, length.to_numpy() * (1 << 48) + rank.to_numpy(), side="right") - 1]
        along = rank.to_numpy() - slot[:, 1]
        return pd.DataFrame(
            {"sequence_id": slot[:, 3] + along // slot[:, 2], "offset": slot[:, 4] + along % slot[:, 2] * length.to_numpy()}
        )

    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("at") - 1))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
