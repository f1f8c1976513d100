"""Intermediate tables on the shared folder, and the word rule the operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from narrata.session import checkpoint_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in a new folder under the shared checkpoint folder.

    It is computed once, survives the loss of executors, and gives later joins
    the real size of the table, so that only small ones are broadcast.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
