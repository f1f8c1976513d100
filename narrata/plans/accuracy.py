"""How often model-written SQL gives the same result as an analyst's."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, DoubleType, FloatType, IntegralType, StringType

from narrata.operators import questions as q
from narrata.plans.answers import judge_statements
from narrata.plans.jobs import silver_orders
from narrata.session import checkpoint_dir, reliable_checkpoint
from narrata.sources.inputs import read_input

#: Numbers are equal within this share of their size, if one of them is a floating-point number.
TOLERANCE = 1e-9
CELL = "struct<exact: string, number: double, inexact: boolean>"


def _cell(name: str, kind) -> Column:
    """A value by what it is compared by: its exact text, and for numbers their size."""
    value, number, inexact = F.col(name), F.lit(None), isinstance(kind, (FloatType, DoubleType))
    if isinstance(kind, (IntegralType, DecimalType)) or inexact:
        number = value.cast("double")
        text = value.cast("string")
        if isinstance(kind, DecimalType):
            text = F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)
        exact = F.concat(F.lit("number "), text)
    elif isinstance(kind, (StringType, BooleanType)):
        exact = F.concat(F.lit(f"{kind.typeName()} "), value.cast("string"))
    else:  # dates, times and nested values
        exact = F.when(value.isNotNull(), F.concat(F.lit("value "), F.to_json(F.struct(value.alias("v")))))
    return F.struct(exact.alias("exact"), number.cast("double").alias("number"), F.lit(inexact).alias("inexact")).cast(CELL)


def cells(result: DataFrame) -> DataFrame:
    """Each distinct row as its cells by position, and how often it occurs."""
    names = [f"c{i}" for i in range(len(result.columns))]
    row = F.array(*(_cell(n, f.dataType) for n, f in zip(names, result.schema)))
    return result.toDF(*names).select(row.alias("cells")).groupBy("cells").agg(F.count(F.lit(1)).alias("n"))


def differing_pairs(results: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs(one, other)`` whose results aren't the same rows equally often.

    ``results`` has ``statement_id, cells, n``. Rows that are exactly equal
    cancel out first; only what is left is compared with tolerance: numbers of
    a column whose neighbours by size are close enough count as one number.
    """
    sides = [
        pairs.join(results, pairs[side] == results.statement_id).select("one", "other", "cells", (F.col("n") * sign).alias("n"))
        for side, sign in (("one", 1), ("other", -1))
    ]
    both = sides[0].unionByName(sides[1])
    exact = F.transform("cells", lambda c: c["exact"])
    left = both.groupBy("one", "other", exact.alias("exact")).agg(F.sum("n").alias("n"), F.min("cells").alias("cells")).where("n <> 0")
    left = reliable_checkpoint(left.withColumn("row", F.monotonically_increasing_id()))

    cell = left.select("one", "other", "row", "n", F.posexplode("cells").alias("at", "cell")).select("one", "other", "row", "n", "at", "cell.*")
    column = ["one", "other", "at"]
    order = Window.partitionBy(*column).orderBy("number")
    numbers = cell.where("number is not null").groupBy(*column, "number").agg(F.max("inexact").alias("inexact"))
    gap = F.col("number") - F.lag("number").over(order)
    apart = F.coalesce(gap > TOLERANCE * F.abs("number"), F.lit(True)).cast("int")
    numbers = numbers.withColumn("apart", apart).select(
        *column, "number", F.sum("apart").over(order).alias("same"), F.max("inexact").over(Window.partitionBy(*column)).alias("tolerant")
    )
    key = F.when(F.col("tolerant"), F.concat(F.lit("about "), F.col("same").cast("string"))).otherwise(F.col("exact"))
    rows = (
        cell.join(numbers, [*column, "number"], "left")
        .groupBy("one", "other", "row", "n")
        .agg(F.sort_array(F.collect_list(F.struct("at", key.alias("key")))).alias("keys"))
    )
    return rows.groupBy("one", "other", "keys").agg(F.sum("n").alias("n")).where("n <> 0").select("one", "other").distinct()


def compare_answers(spark: SparkSession, references: DataFrame, answers: DataFrame, allowed: str) -> DataFrame:
    """``question_id, verdict`` for every row of ``references(question_id, statement)``.

    ``answers(question_id, sql, status)`` has the model's screened statement
    for each question. ``bad_reference``: the analyst's statement can't run.
    ``not_run``: the model's is missing, wasn't accepted, or can't run.
    ``match``: both give the same rows equally often, in any order and under
    any column names. Else ``mismatch``. Every distinct statement runs once.
    """
    accepted = answers.where(F.col("status") == "accepted").select("question_id", F.col("sql").alias("answer"))
    asked = reliable_checkpoint(references.select("question_id", "statement").join(accepted, "question_id", "left"))
    statements = asked.select(F.col("statement").alias("sql")).union(asked.where("answer is not null").select("answer"))
    folder = f"{checkpoint_dir(spark)}/statements-{uuid.uuid4().hex}"
    ran = judge_statements(spark, statements, allowed, folder, cells).where(F.col("verdict") == "ran").select("sql", "statement_id")
    results = spark.read.schema(f"cells array<{CELL}>, n long, statement_id string").parquet(f"{folder}/results")

    known = (
        asked.join(ran.select(F.col("sql").alias("statement"), F.col("statement_id").alias("one")), "statement", "left")
        .join(ran.select(F.col("sql").alias("answer"), F.col("statement_id").alias("other")), "answer", "left")
        .select("question_id", "one", "other")
    )
    pairs = reliable_checkpoint(known.where("one <> other").select("one", "other").distinct())
    different = differing_pairs(results, pairs).withColumn("differs", F.lit(True))
    verdict = (
        F.when(F.col("one").isNull(), "bad_reference")
        .when(F.col("other").isNull(), "not_run")
        .when(F.col("differs"), "mismatch")
        .otherwise("match")
    )
    return known.join(different, ["one", "other"], "left").select("question_id", verdict.alias("verdict"))


def answer_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per question with a hand-written statement: does the model's latest one give the same result?"""
    silver_orders(spark, folder)
    replies, targets = read_input(spark, folder, "model_replies"), read_input(spark, folder, "prompt_targets")
    latest = q.latest_reply_per_question(replies).select("reply_id")
    answers = q.screen_sql(q.extract_sql(q.extract_completion(replies)), targets).join(latest, "reply_id", "left_semi")
    allowed = q.allowed_table(targets).first()
    return compare_answers(spark, read_input(spark, folder, "reference_statements"), answers, allowed["allowed_table"] if allowed else "")
