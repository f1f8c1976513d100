"""Toxic texts found by how well their words compress with two dictionaries.

One dictionary is a list of words typical of toxic texts, the other is trained
by zstandard on ordinary text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that a dictionary match must cover; shorter runs are chance.
MIN_MATCH = 5
#: Not found in text. A window stands between two runs of it, so that its
#: compressed length isn't lost in the encoder's fixed costs.
PAD = b"\x01" * 64
#: Windows whose lengths a worker remembers before it starts anew.
MEMORY = 500_000

_SETTINGS = dict(
    window_log=17, hash_log=13, chain_log=13, search_log=6, min_match=MIN_MATCH, target_length=64,
    strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False, write_dict_id=False,
)


def windows(text: str | None) -> list[bytes]:
    """The text's windows: its words, with A-Z in lower case."""
    return (text or "").encode().lower().split()


class WindowDistance:
    """How much better the toxic dictionary compresses a window than the ordinary one.

    Gives the bytes gained, and whether the toxic dictionary holds the whole
    window, so that one reference encodes it.
    """

    def __init__(self, toxic: bytes, ordinary: bytes):
        toxic = b" " + toxic + b" "
        self.content = toxic
        self.runs = {toxic[i : i + MIN_MATCH] for i in range(len(toxic) - MIN_MATCH + 1)}
        self.toxic, self.ordinary = self._encoder(toxic), self._encoder(b" " + ordinary + b" ")
        self.known: dict[bytes, tuple[int, bool]] = {}

    @staticmethod
    def _framed(window: bytes) -> bytes:
        return PAD + b" " + window + b" " + PAD[:24]

    @staticmethod
    def _encoder(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        words = zstandard.ZstdCompressionDict(content + PAD + b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

    def __call__(self, window: bytes) -> tuple[int, bool]:
        found = self.known.get(window)
        if found is None:
            if len(self.known) >= MEMORY:
                self.known.clear()
            found = self.known[window] = self._measure(window)
        return found

    def _measure(self, window: bytes) -> tuple[int, bool]:
        spaced = b" " + window + b" "
        # Without a run in common, the toxic dictionary can't shorten it.
        if not any(spaced[i : i + MIN_MATCH] in self.runs for i in range(len(spaced) - MIN_MATCH + 1)):
            return 0, False
        toxic, ordinary = (len(e.compress(self._framed(window))) for e in (self.toxic, self.ordinary))
        return max(0, ordinary - toxic), spaced in self.content

    def features(self, text: str | None) -> list[float]:
        """The two largest gains, and how many windows gain clearly or are held whole."""
        found = [x for x in map(self, windows(text)) if x[0]]
        top = sorted((gain for gain, _ in found), reverse=True)[:2] + [0, 0]
        whole = sum(w for _, w in found)
        return [*map(float, top[:2]), float(min(whole, 2)), float(np.log1p(whole)), float(np.log1p(sum(g > 4 for g, _ in found)))]


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def score(self, distance: WindowDistance, text: str | None) -> float:
        z = self.weights[0] + float(np.dot(self.weights[1:], distance.features(text)))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _distinct_texts(rows: Iterable[tuple[str | None, int]]) -> list[tuple[list[bytes], int]]:
    """Windows and label of each text that isn't a near copy of an earlier one.

    Copies would make words of one text look typical of its label. Equal
    windows are one object, which keeps the texts small in memory.
    """
    seen: set[tuple[int, int]] = set()
    known: dict[bytes, bytes] = {}
    out = []
    for text, label in rows:
        words = [known.setdefault(w, w) for w in windows(text)]
        h = np.array([zlib.crc32(b" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2))], np.uint64)
        marks = {(k, int(((h * np.uint64(2 * k + 2654435761)) & np.uint64(0xFFFFFFFF)).min())) for k in range(4)}
        if not marks & seen:
            out.append((words, label))
        seen |= marks
    return out


def _dictionaries(texts: list[tuple[list[bytes], int]], size: int) -> tuple[bytes, bytes]:
    """Contents of the two dictionaries.

    The toxic one holds the windows typical of toxic texts, the commonest
    last, where references are shortest; the ordinary one is trained by
    zstandard on runs of ordinary text.
    """
    found: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for words, label in texts:
        found[label].update(set(words))
    share = sum(label for _, label in texts) / max(1, len(texts))
    words = len(found[0] | found[1])

    def typical_by_chance(toxic: int, ordinary: int) -> float:
        """Words of which this many texts would lean to the toxic side by chance (Chernoff's bound)."""
        n, q = toxic + ordinary, toxic / (toxic + ordinary)
        surprise = q * math.log(q / share) + ((1 - q) * math.log((1 - q) / (1 - share)) if q < 1 else 0)
        return words * math.exp(-n * surprise)

    typical = {
        w: n for w, n in found[1].items()
        if n >= 3 and n > min(5 * share, 0.8) * (n + found[0][w]) and typical_by_chance(n, found[0][w]) < 1
    }
    toxic = b" ".join(sorted(typical, key=lambda w: (typical[w], w)))[-size:]
    runs = [b" ".join(words[i : i + 16]) + b" " for words, label in texts if not label for i in range(0, len(words), 16)]
    runs = runs[:: 1 + len(runs) // 20_000]
    try:
        ordinary = zstandard.train_dictionary(size, runs).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        ordinary = b"".join(runs)[-size:]
    return toxic, ordinary


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression, the constant first."""
    x = np.column_stack([np.ones(len(labels)), features])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w)) * 0.05
    ridge[0, 0] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + ridge, x.T @ (labels - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def fit(rows: Iterable[tuple[str | None, int]], dictionary_bytes: int = 65_536, folds: int = 3) -> ToxicityModel:
    """A model from ``(text, toxic)`` rows.

    Each fold is measured with dictionaries of the other folds, so that the
    thresholds are calibrated on texts that the dictionaries haven't seen.
    """
    texts = _distinct_texts(rows)
    features, labels = [], []
    for k in range(folds):
        distance = WindowDistance(*_dictionaries([t for i, t in enumerate(texts) if i % folds != k], dictionary_bytes))
        for words, label in texts[k::folds]:
            features.append(distance.features(b" ".join(words).decode()))
            labels.append(label)
    if not labels:
        return ToxicityModel(b"", b"", (-30.0, 0, 0, 0, 0, 0))
    return ToxicityModel(*_dictionaries(texts, dictionary_bytes), _calibrate(np.array(features), np.array(labels, float)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, at_most: int) -> list[tuple[str | None, int]]:
    """About ``at_most`` rows ``(text, label)`` of documents that have a label, by a hash of doc_id.

    Leaves out rows held out for measuring: those whose crc32 of the doc_id's
    text is divisible by 5.
    """
    known = labels.where(f"{label} is not null").where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    share = min(1.0, at_most / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(1_000_000 * share)))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").collect()
    return [(r.text, int(r.label > 0)) for r in sorted(rows, key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.doc_id))]


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_column(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distance = WindowDistance(model.toxic, model.ordinary)
        for texts in batches:
            yield pd.Series([model.score(distance, t) for t in texts], dtype="float64")

    return scores(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, train_rows: int = 8_000, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    The model is fitted on at most about ``train_rows`` documents labelled in
    ``labels(doc_id, toxic)``. Null and empty texts get the score of a text
    without toxic windows; repeated rows are scored each; without labels,
    nothing is toxic; other columns are ignored.
    """
    model = fit(labelled_sample(docs, labels, "toxic", train_rows))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
