"""Documents drawn to resemble target texts: importance resampling over hashed n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from narrata.llm.batches import slices
from narrata.llm.storage import written
from narrata.operators.scan import ordered_index

#: What stands between words: ASCII characters other than digits and small letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words in turn: the row of every run, and its bucket.

    Words are lower-cased in A-Z. Runs are numbered by the shorter run that
    they begin with and their last word, so each distinct one is hashed once.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")  # a text's edges may be empty
    coded, rows = words.filter(real).dictionary_encode(), rows.filter(real).to_numpy()
    last = coded.indices.to_numpy()
    spellings = np.array([w.encode() for w in coded.dictionary.to_pylist()], object)
    spaced = np.array([b" " + w for w in spellings], object)
    run = last.astype("int64")
    crc = np.fromiter(map(zlib.crc32, spellings), "int64", len(spellings))
    yield rows, crc[run] % buckets
    for n in range(2, longest + 1):
        at = np.flatnonzero(rows[: 1 - n] == rows[n - 1 :])
        pairs = pa.array(run[at] * len(spaced) + last[at + n - 1]).dictionary_encode()
        begins, ends = np.divmod(pairs.dictionary.to_numpy(), max(1, len(spaced)))
        # The checksum of a run goes on from that of its beginning.
        crc = np.fromiter(map(zlib.crc32, spaced[ends], crc[begins].tolist()), "int64", len(ends))
        run = np.zeros(len(rows), "int64")
        run[at] = pairs.indices.to_numpy()
        yield rows[at], crc[run[at]] % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words in the one column of ``texts`` fall into each bucket.

    Every task adds up its own texts, so at most ``buckets`` rows leave it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "int64")
        for batch in batches:
            for part in slices(batch.column(0)):
                for _, found in hashed_features(part, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets)
    for row in texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the log-probability of a bucket is higher in the target, with one more run in each bucket."""
    buckets = len(raw)
    return np.floor(1000 * np.log((target + 1) * (raw.sum() + buckets) / ((raw + 1) * (target.sum() + buckets))))


def importance(text: Column, gains: np.ndarray, longest: int) -> Column:
    """``n_words, n_features, weight`` of a text, the weight being the sum of its runs' gains."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            totals = [np.zeros((3, 0))]
            for part in slices(batch):
                total = np.zeros((3, len(part)))
                for n, (rows, found) in enumerate(hashed_features(part, longest, len(gains))):
                    runs = np.bincount(rows, minlength=len(part))
                    total += [runs * (n == 0), runs, np.bincount(rows, gains[found], len(part))]
                totals.append(total)
            columns = np.hstack(totals).astype("int64")
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on ``doc_id`` and ``seed`` alone."""
    digits = F.substr(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), F.lit(1), F.lit(8))
    u = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(u)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, longest: int = 3, buckets: int = 10_000, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs(doc_id, text)``.

    ``target`` has a column ``text``. A document's weight tells how much
    likelier its runs of up to ``longest`` words are in the target than in
    ``docs``. Of the documents with ``min_words`` words or more, ``percent`` in
    a hundred are drawn without replacement, with odds that follow the weight:
    those with the highest ``score``, which is the weight and a random part.
    ``rank`` counts them from 1, ties by the smaller doc_id; it is null for all
    others.

    Null and empty texts have no runs and weigh 0. Repeated rows are documents
    of their own with equal scores. Without target texts, all weights tell how
    rare a document's runs are. Other columns are ignored; empty tables give an
    empty result.
    """
    gains = bucket_gains(bucket_counts(docs.select("text"), longest, buckets), bucket_counts(target.select("text"), longest, buckets))
    weighed = docs.select("doc_id", importance(F.col("text"), gains, longest).alias("of")).select("doc_id", "of.*")
    scored = written(weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)))
    enough = F.col("n_words") >= min_words
    candidates = scored.where(enough)
    n = candidates.count()
    placed = ordered_index(candidates.withColumn("place", F.struct(-F.col("score"), "doc_id")), "place", "rank", rows=n).drop("place")
    drawn = F.when(F.col("rank") < n * percent // 100, F.col("rank") + 1)
    return placed.withColumn("rank", drawn).unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose doc_id ``resample`` draws, with all their columns."""
    drawn = resample(docs, target, **options).where("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, docs.doc_id.eqNullSafe(drawn.drawn_id), "left_semi")
