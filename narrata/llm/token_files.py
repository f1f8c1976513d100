"""Document lengths in flat token files without an index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from narrata.llm.storage import written

#: Tokens that a task reads at once.
BLOCK_TOKENS = 4_000_000


def _separators(blocks: Iterator[pd.DataFrame], token_type: str, end_id: int) -> Iterator[pd.DataFrame]:
    width = np.dtype(token_type).itemsize
    for batch in blocks:
        for b in batch.itertuples():
            store, path = fs.FileSystem.from_uri(b.path)
            with store.open_input_file(path) as f:
                ids = np.frombuffer(f.read_at(int(b.tokens) * width, int(b.first) * width), token_type)
            yield pd.DataFrame({"path": b.path, "block": b.block, "at": np.flatnonzero(ids == end_id) + b.first})


def document_lengths(spark: SparkSession, folder: str, end_id: int, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``path, document, start, n_tokens, ended`` for every document in the files of ``folder``.

    A file holds nothing but ids of ``token_type``, each document followed by
    ``end_id``. ``document`` counts from 0 in its file, ``start`` is its first
    token's place, ``n_tokens`` leaves the separator out. Tokens after a file's
    last separator are a last document with ``ended`` false. Empty files and
    folders give no rows; two separators in a row enclose an empty document.

    Blocks are searched on their own; a prefix scan over the blocks of a file
    then tells each where the last separator before it is. Files are read
    through pyarrow, so the folder must be in a store that it knows.
    """
    width = np.dtype(token_type).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", F.expr(f"length div {width}").alias("total")).where("total > 0")
    blocks = files.select("path", "total", F.explode(F.expr(f"sequence(0L, (total - 1) div {block_tokens})")).alias("block"))
    first = F.col("block") * block_tokens
    blocks = written(blocks.select("path", "total", "block", first.alias("first"), F.least(F.lit(block_tokens), F.col("total") - first).alias("tokens")))
    spread = blocks.repartition(max(spark.sparkContext.defaultParallelism, blocks.count() // 8), "path", "block")
    found = written(spread.mapInPandas(lambda b: _separators(b, token_type, end_id), "path string, block long, at long"))

    ends = found.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("last"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous")
    )
    order = Window.partitionBy("path", "block").orderBy("at")
    documents = found.join(ends, ["path", "block"]).select(
        "path", (F.col("documents") + F.row_number().over(order) - 1).alias("document"),
        (F.coalesce(F.lag("at").over(order), "previous") + 1).alias("start"), "at", F.lit(True).alias("ended"),
    )
    whole = found.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("last"))
    rest = files.join(whole, "path", "left").select(
        "path", F.coalesce("n", F.lit(0)).alias("document"), (F.coalesce("last", F.lit(-1)) + 1).alias("start"), F.col("total").alias("at"), F.lit(False).alias("ended")
    )
    return documents.union(rest.where("start < at")).select("path", "document", "start", (F.col("at") - F.col("start")).alias("n_tokens"), "ended")
