"""Mixing sources to target weights by Efraimidis-Spirakis sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from narrata.llm.storage import WORD, written

#: Parts into which the documents of one source are dealt, in sampling order.
PARTS = 4096
LEAST_WEIGHT = 0.05


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in order of their code points, null last, weigh ``weights`` in
    turn. They share ``total_share`` of all words by weight; a target stops at
    ``most`` times its source's size, and the excess goes to the others by
    weight, until no target is above. That level is where the capped and open
    sources together use up the total: sources are capped in the order of
    size over weight, so running sums find it in one pass.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    shares = F.array(*map(F.lit, map(float, weights)))
    rows = sizes.withColumn("weight", F.get(shares, F.pmod(place, F.lit(len(weights))))).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everyone) * F.lit(float(total_share))
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # The words per weight if exactly the sources before this one are capped.
    rows = rows.withColumn("at", F.row_number().over(order)).withColumn("level", F.greatest((budget - capped) / open_weight, F.lit(0.0)))
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.min(F.when(fits, F.struct("at", "level"))).over(everyone)["level"]
    return rows.withColumn("level", level).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")
    )


def mix(
    docs: DataFrame, weight: Column, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs(doc_id, text, source)``.

    ``taken`` is how many words of the document the mix takes. Every complete
    epoch of a source takes all its documents once. For the rest, documents
    come in the order of -ln(u) / ``weight``, u being a hash of doc_id and
    ``seed``, until the source's target is met; the last one is taken in part.
    Null texts have no words; a null source is a source of its own; repeated
    rows are documents of their own; an empty table gives an empty result;
    other columns are ignored.
    """
    return _shares(docs, F.monotonically_increasing_id(), weight, weights, total_share, most, seed).drop("row")


def _shares(
    docs: DataFrame, row: Column, weight: Column, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """What ``mix`` returns, and ``row``, which tells the rows of ``docs`` apart."""
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    sized = written(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), weight.alias("weight"), row.alias("row"))
        .withColumn("key", -F.log(u) / F.greatest(F.coalesce("weight", F.lit(LEAST_WEIGHT)), F.lit(LEAST_WEIGHT)))
        # Rises with the key, and spreads documents of small weight too.
        .withColumn("part", F.floor(F.col("key") / (1 + F.col("key")) * PARTS).cast("int"))
        .select("doc_id", "source", "size", "key", "part", "row")
    )
    parts = written(sized.groupBy("source", "part").agg(F.sum("size").alias("words")))
    targets = written(source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total_share, most))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    starts = written(
        starts.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select("p.source", "p.part", "before", "source_size", "target")
    )
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    run = sized.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    run = run.alias("d").join(starts.alias("s"), F.expr("d.source <=> s.source and d.part = s.part"))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.floor(F.col("target")) - epochs * F.col("source_size") - F.col("before") - F.col("ahead")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return run.select("row", "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weight: Column, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: one for each time, the last in part if need be.

    A document taken in part keeps its leading words; one not taken goes.
    Repeated rows and rows without a doc_id are documents of their own.
    """
    # The whole row in one column, as others may have any name.
    rows = written(docs.select(F.struct("*").alias("doc"), weight.alias("weight"), F.monotonically_increasing_id().alias("row")))
    shares = _shares(rows.select("doc.doc_id", "doc.source", "doc.text", "weight", "row"), F.col("row"), F.col("weight"), **options)
    taken = written(shares.where("taken > 0").select("row", "size", "taken"))
    copies = rows.join(taken, "row").withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")) - 1)))
    words = F.col("taken") - F.col("copy") * F.col("size")
    found = F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(found, 1, F.greatest(words, F.lit(1)).cast("int")), "")
    text = F.when(words >= F.col("size"), F.col("doc.text")).otherwise(cut)
    return copies.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
