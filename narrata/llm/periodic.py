"""Stretches of a text that repeat a few words over and over."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.llm.batches import slices

#: A run repeats its period this often, and has this many words, at least.
LEAST_TIMES = 4
LEAST_WORDS = 6


def surviving_segments(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the segments of ``words`` that may hold runs.

    ``words`` and ``text`` tell for every place which word it is and of which
    text. Every word of a run occurs LEAST_TIMES times in it, so a word that is
    rarer in its segment is in no run there and splits it. The parts are
    split again, as words are rarer in them, until nothing changes.
    """
    at, segment = np.arange(len(words)), text
    done = []
    while len(at):
        which, n = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)[1:]
        common = n[which] >= LEAST_TIMES
        # Segments without rare words stay as they are.
        first = np.flatnonzero(np.diff(segment, prepend=-1))
        whole = np.repeat(np.logical_and.reduceat(common, first), np.diff(first, append=len(at)))
        done.append(at[whole])
        at, segment = at[common & ~whole], segment[common & ~whole]
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)) - 1
        long = np.bincount(segment)[segment] >= LEAST_WORDS if len(at) else at
        at, segment = at[long.astype(bool)], segment[long.astype(bool)]
    at = np.sort(np.concatenate(done)) if done else at
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(text[at], prepend=-1) != 0))
    starts, ends = at[new], np.append(at[new[1:] - 1], at[-1:]) + 1
    return starts, ends


def _agreeing(x: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many places from ``at`` on, going by ``step``, hold the same word as those ``lag`` later."""
    n, size = 0, 32
    while True:
        one = x[at + n : at + n + size] if step > 0 else x[max(0, at - n - size + 1) : at - n + 1][::-1]
        other = x[at + n + lag : at + n + lag + size] if step > 0 else x[max(0, at - n - size + 1) + lag : at - n + 1 + lag][::-1]
        same = one[: len(other)] == other
        if not same.all():
            return n + int(same.argmin())
        n, size = n + len(same), 2 * size


def scan_lags(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in the segments of ``words`` from ``starts`` to ``ends``.

    In a run of period q, three neighbouring multiples of q hold the same word
    as the places q later. Only stretches around such places are compared in
    full, so all lags together look at few more places than there are words.
    """
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    if not len(starts):
        return []
    # The longest segments first, each between marks that equal nothing else.
    stops = np.cumsum(lengths + 1)
    shift = starts - (stops - lengths)
    x = np.concatenate([[-1], words[np.minimum(np.arange(stops[-1]) + 1 + np.repeat(shift, lengths + 1), len(words) - 1)]])
    x[stops] = -2 - np.arange(len(stops))
    covered = np.zeros(len(x), "int64")  # where the run that reaches furthest over a place ends
    runs = []
    for q in range(1, int(lengths[0]) // LEAST_TIMES + 1):
        least = max(LEAST_WORDS, LEAST_TIMES * q)
        fits = np.searchsorted(-lengths, -least, side="right")
        if not fits:
            break
        y = x[: stops[fits - 1] + 1 : q]
        same = y[1:] == y[:-1]
        at = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * q
        # Where a run of a smaller period spans all of this, q isn't the smallest.
        at = at[covered[at] <= at + 3 * q]
        for part in (q // 2, q // 4, q - 1):
            at = at[x[at + part] == x[at + part + q]]
        seen = 0
        for place in at.tolist():
            if place < seen:
                continue
            first = place - _agreeing(x, place, q, -1) + 1
            seen = place + _agreeing(x, place, q, 1)
            end = seen + q
            if end - first >= least and covered[first] < end:
                covered[first:end] = np.maximum(covered[first:end], end)
                segment = np.searchsorted(stops, first)
                runs.append((int(first + shift[segment]), end - first, q))
    return runs


def collapse(texts: pa.Array) -> pa.StructArray:
    """``n_words``, ``runs`` and ``collapsed`` (see ``collapse_runs``) for every text."""
    split = [t.encode().split() for t in texts.to_pylist()]
    sizes = np.array([len(s) for s in split], "int64")
    first = np.cumsum(sizes) - sizes
    coded = pa.array(list(chain.from_iterable(split)), pa.binary()).dictionary_encode().indices.to_numpy().astype("int64")
    text = np.repeat(np.arange(len(split)), sizes)
    found: list[list[dict[str, int]]] = [[] for _ in split]
    for start, length, period in sorted(scan_lags(coded, *surviving_segments(coded, text)), key=lambda r: (r[0], r[2])):
        found[text[start]].append({"start": start - int(first[text[start]]), "length": length, "period": period})
    for i, runs in enumerate(found):
        if runs:
            kept = np.ones(sizes[i], bool)
            for r in runs:
                kept[r["start"] + r["period"] : r["start"] + r["length"]] = False
            split[i] = [w for w, k in zip(split[i], kept.tolist()) if k]
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.array(found, runs_type), pa.array([b" ".join(s) for s in split], pa.string())], ["n_words", "runs", "collapsed"]
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs(doc_id, text)``.

    Words are what stands between ASCII white space. A run is a stretch of
    words that repeats its first ``period`` words at least four times, the last
    time perhaps in part, and has at least six words; ``period`` is the
    smallest possible, and no neighbouring word continues the run. ``runs``
    lists ``start`` (the first word's number, from 0), ``length`` and
    ``period`` by start, then period. ``collapsed`` has the words joined by
    single spaces, without those that a run repeats.

    Null and empty texts have no words, no runs and an empty ``collapsed``;
    repeated rows are read each; other columns are ignored.
    """

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [collapse(part) for part in slices(batch)]
            yield pa.concat_arrays(parts) if parts else collapse(pa.array([], pa.string()))

    return docs.select("doc_id", collapsed("text").alias("of")).select("doc_id", "of.*")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One short row for each of ``collapse_runs``, to compare results by.

    ``doc_id``, ``n_runs``; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of length / period) of the run that repeats
    most often, the earliest of equals, all null without runs; ``runs_sha256``
    over a line for each run; ``collapsed_sha256``.
    """

    def stronger(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = collapsed.select("*", F.reduce("runs", none, stronger).alias("best"))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
