"""Document quality from attention over passages, learned from document labels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from narrata.llm.toxicity import held_out, labelled_sample

PASSAGE_BYTES = 512
SINGLE, PAIRS = 129, 127  # features of single bytes and of hashed byte pairs
#: Text scored at once, to bound a worker's memory.
CHUNK_BYTES = 2_000_000
#: Text whose features are counted at once: whole passages.
SLICE_BYTES = 512 * PASSAGE_BYTES


def encode(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every passage of every text, and each text's number of passages.

    A passage is PASSAGE_BYTES of UTF-8, the last one shorter. Features are
    square roots of the shares of its bytes (those beyond ASCII as one) and
    byte pairs (hashed). A text without bytes has one passage of zeros.
    """
    rows, counts, held, size = [], [], [], 0
    for text in texts:
        raw = (text or "").encode()
        counts.append(max(1, -(-len(raw) // PASSAGE_BYTES)))
        for start in range(0, max(1, len(raw)), SLICE_BYTES):
            held.append(raw[start : start + SLICE_BYTES])
            size += len(held[-1])
            if size >= SLICE_BYTES:
                rows.append(_features(held))
                held, size = [], 0
    rows.append(_features(held))
    return np.concatenate(rows), np.array(counts, np.int64)


def _features(raw: list[bytes]) -> np.ndarray:
    """The features of ``encode`` for runs of whole passages. Takes some 50 bytes of memory for each of theirs."""
    sizes = np.array([len(b) for b in raw], np.int64)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    data = np.frombuffer(b"".join(raw), np.uint8)
    offset = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(first, sizes) + offset // PASSAGE_BYTES
    width, total = SINGLE + PAIRS, int(counts.sum())
    single = np.bincount(passage * width + np.minimum(data, SINGLE - 1), minlength=total * width)
    pair = (data[:-1].astype(np.int64) * 31 + data[1:]) % PAIRS + SINGLE
    same = passage[:-1] == passage[1:]
    both = np.bincount(passage[:-1][same] * width + pair[same], minlength=total * width)
    x = (single + both).reshape(total, width).astype(np.float32)
    size = np.maximum(1, x[:, :SINGLE].sum(axis=1, keepdims=True))
    return np.sqrt(x / size)


@dataclass
class AttentionModel:
    """Passages are encoded, weighted by gated attention, summed and classified."""

    w: dict[str, np.ndarray]

    @staticmethod
    def fresh(width: int, hidden: int, gate: int, seed: int) -> AttentionModel:
        rng = np.random.default_rng(seed)
        shapes = {"encode": (width, hidden), "what": (hidden, gate), "gate": (hidden, gate), "pay": (gate, 1), "out": (hidden, 1)}
        w = {k: rng.normal(0, s[0] ** -0.5, s).astype(np.float32) for k, s in shapes.items()}
        return AttentionModel(w | {"bias": np.zeros(hidden, np.float32), "base": np.zeros(1, np.float32)})

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.w, np.cumsum(counts) - counts
        h = np.tanh(x @ w["encode"] + w["bias"])
        what, gate = np.tanh(h @ w["what"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        pay = ((what * gate) @ w["pay"])[:, 0]
        pay = np.exp(pay - np.repeat(np.maximum.reduceat(pay, starts), counts))
        share = pay / np.repeat(np.add.reduceat(pay, starts), counts)
        whole = np.add.reduceat(h * share[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip((whole @ w["out"])[:, 0] + w["base"], -30, 30)))
        return {"h": h, "what": what, "gate": gate, "share": share, "whole": whole, "score": score}

    def gradients(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.w, self.forward(x, counts)
        error = ((f["score"] - y) / len(y)).astype(np.float32)[:, None]
        to_whole = np.repeat(error @ w["out"].T, counts, axis=0)
        to_share = (to_whole * f["h"]).sum(axis=1)
        mean = np.add.reduceat(to_share * f["share"], np.cumsum(counts) - counts)
        to_pay = (f["share"] * (to_share - np.repeat(mean, counts)))[:, None]
        to_both = to_pay @ w["pay"].T
        to_what = to_both * f["gate"] * (1 - f["what"] ** 2)
        to_gate = to_both * f["what"] * f["gate"] * (1 - f["gate"])
        to_h = to_whole * f["share"][:, None] + to_what @ w["what"].T + to_gate @ w["gate"].T
        to_h *= 1 - f["h"] ** 2
        return {
            "encode": x.T @ to_h, "bias": to_h.sum(axis=0), "what": f["h"].T @ to_what, "gate": f["h"].T @ to_gate,
            "pay": (f["what"] * f["gate"]).T @ to_pay, "out": f["whole"].T @ error, "base": error.sum(axis=0),
        }


def fit(rows: list[tuple[str | None, int]], hidden: int = 24, gate: int = 12, steps: int = 250, rate: float = 0.02, seed: int = 1) -> AttentionModel:
    """A model from ``(text, label)`` rows, by Adam on all rows at once."""
    model = AttentionModel.fresh(SINGLE + PAIRS, hidden, gate, seed)
    if not rows:
        return model
    x, counts = encode(t for t, _ in rows)
    y = np.array([label for _, label in rows], np.float32)
    mean = {k: np.zeros_like(v) for k, v in model.w.items()}
    square = {k: np.zeros_like(v) for k, v in model.w.items()}
    for step in range(1, steps + 1):
        for k, g in model.gradients(x, counts, y).items():
            g = g + 1e-5 * model.w[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            model.w[k] = model.w[k] - (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def score_texts(model: AttentionModel, texts: list[str | None]) -> np.ndarray:
    """Scores of whole texts, encoded a bounded number of bytes at a time where texts allow."""
    out, held, size = [], [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= CHUNK_BYTES:
            out.append(model.forward(*encode(held))["score"])
            held, size = [], 0
    if held:
        out.append(model.forward(*encode(held))["score"])
    return np.concatenate(out) if out else np.zeros(0)


def score_column(text: Column, model: AttentionModel) -> Column:
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score_texts(model, texts.tolist()), dtype="float64")

    return scores(text)


def score_quality(docs: DataFrame, labels: DataFrame, train_rows: int = 3_000, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    The model is fitted on at most about ``train_rows`` documents labelled in
    ``labels(doc_id, quality)``, leaving out the held-out ones. Null and empty
    texts are scored like one empty passage; repeated rows are scored each;
    other columns are ignored; an empty table gives an empty result.
    """
    model = fit(labelled_sample(docs, labels, "quality", train_rows))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
