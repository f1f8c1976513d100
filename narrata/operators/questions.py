"""Question answering over the silver table, as Spark jobs over tables of
questions and replies instead of one question at a time.

Steps: ``build_prompts`` (question -> prompt and JSON request), ``complete_prompts``
(a caller-supplied model function, run inside ``mapInPandas``),
``extract_completion`` (reply body -> text), ``extract_sql`` (text -> statement),
``screen_sql`` (cheap text screen), and ``run_screened_sql`` (plan-level checks,
then execution on Spark).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from queue import Empty, SimpleQueue
from threading import Thread

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.operators.statements import statement_uses
from narrata.functions.replies import UNICODE_SPACE, completion_content, screen_status, sql_from_text


def distinct_replies(replies: DataFrame) -> DataFrame:
    """Model replies with repeated log rows collapsed (equal reply_id = copy)."""
    return replies.dropDuplicates(["reply_id"])


# --- prompts and model calls -------------------------------------------------


def build_prompts(questions: DataFrame, targets: DataFrame) -> DataFrame:
    """One prompt and chat-completion request per answerable question.

    Each question meets the prompt settings of its channel (``front_end``); the
    settings table has one row per front end, so it is broadcast. Questions that
    are NULL or only white space get no prompt. The question text is kept
    exactly as typed.
    """
    asked = questions.where(
        F.col("question").isNotNull() & ~F.col("question").rlike(f"^{UNICODE_SPACE}*$")
    )
    joined = asked.join(F.broadcast(targets), asked["channel"] == targets["front_end"])
    prompt = F.concat_ws(
        "\n",
        F.col("role_line"),
        F.concat(F.lit("Table: "), F.col("target_table")),
        F.concat(F.lit("Columns: "), F.array_join("column_list", ", ")),
        F.concat(F.lit("Rules:\n"), F.array_join("rules", "\n")),
        F.concat(F.lit("Question: "), F.col("question")),
    )
    request = F.to_json(
        F.struct(
            F.col("model_name").alias("model"),
            F.array(F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content"))).alias(
                "messages"
            ),
            F.col("temperature"),
            F.col("max_tokens"),
        )
    )
    with_prompt = joined.select("question_id", "front_end", prompt.alias("prompt"), "model_name",
                                "temperature", "max_tokens")
    return with_prompt.select("question_id", "front_end", "prompt", request.alias("request"))


COMPLETION_SCHEMA = "question_id bigint, front_end string, request string, response string, error string, outcome string"


def complete_prompts(
    requests: DataFrame, complete: Callable[[str], str | None], concurrency: int = 8, time_limit: Column | None = None
) -> DataFrame:
    """Call ``complete(request_json) -> response_body`` once per request.

    Runs in ``mapInPandas`` so calls spread over all tasks; inside a task up to
    ``concurrency`` calls are in flight at once (model calls wait on the
    network). ``time_limit``, over the columns of ``requests``, gives each call
    its limit in seconds; null means none. A failed or hung call is kept with
    its ``error`` and ``outcome`` instead of failing the job. A retried task
    calls the model again, so callers should store this result before using it.

    A call that is over its limit can't be stopped from outside; it is left to
    a daemon thread, which keeps neither other calls nor the end of the
    process waiting.
    """

    def one(request: str, limit: float | None) -> tuple[str | None, str | None, str]:
        answers: SimpleQueue[tuple[str | None, str | None, str]] = SimpleQueue()

        def call() -> None:
            try:
                answers.put((complete(request), None, "ok"))
            except Exception as exc:  # the model's failure is data, not a job failure
                answers.put((None, f"{type(exc).__name__}: {exc}", "error"))

        if limit is None:
            call()
        else:
            Thread(target=call, daemon=True).start()
        try:
            return answers.get(timeout=limit)
        except Empty:
            return None, f"no answer within {limit:g} s", "timeout"

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                limits = [None if pd.isna(s) else float(s) for s in batch["time_limit"]]
                results = list(pool.map(one, batch["request"], limits))
                told = pd.DataFrame(results, columns=["response", "error", "outcome"], index=batch.index, dtype=object)
                yield pd.concat([batch[["question_id", "front_end", "request"]], told], axis=1)

    limit = F.lit(None) if time_limit is None else time_limit
    return requests.select("question_id", "front_end", "request", limit.cast("double").alias("time_limit")).mapInPandas(call_all, COMPLETION_SCHEMA)


# --- reply parsing and screening ---------------------------------------------


def extract_completion(replies: DataFrame) -> DataFrame:
    """First choice's message text of each distinct reply; ``''`` when absent."""
    return distinct_replies(replies).select(
        "reply_id", "question_id", "http_status", completion_content(F.col("body")).alias("content")
    )


def extract_sql(completions: DataFrame) -> DataFrame:
    """The SQL statement in each completion's text (``''`` when none)."""
    return completions.select("reply_id", "question_id", sql_from_text(F.col("content")).alias("sql"))


def allowed_table(targets: DataFrame, front_end: str = "web") -> DataFrame:
    """The single table SQL may read, from the settings of ``front_end``."""
    return targets.where(F.col("front_end") == front_end).select(
        F.col("target_table").alias("allowed_table")
    )


def screen_sql(sqls: DataFrame, targets: DataFrame, front_end: str = "web") -> DataFrame:
    """``empty`` / ``wrong_table`` / ``accepted`` per extracted statement.

    The allowed table comes from a one-row settings table (front ends are
    unique), attached by a broadcast join on ``sql`` containing it.
    """
    table = allowed_table(targets, front_end)
    named = sqls.join(F.broadcast(table), F.instr(sqls["sql"], table["allowed_table"]) > 0, "left")
    return named.select(
        "reply_id", "question_id", "sql",
        screen_status(F.col("sql"), F.col("allowed_table")).alias("status"),
    )


def latest_reply_per_question(replies: DataFrame) -> DataFrame:
    """The last attempt per question (largest attempt, then reply_id).

    A max over a struct in one grouped aggregation: partial aggregation keeps
    one candidate per task, so a question with many retries is not a hot spot.
    """
    best = distinct_replies(replies).groupBy("question_id").agg(
        F.max(
            F.struct(
                "attempt", "reply_id", "http_status",
                (F.col("body").isNotNull()).alias("has_body"),
            )
        ).alias("r")
    )
    return best.select(
        "question_id",
        F.col("r.reply_id").alias("reply_id"),
        F.col("r.attempt").alias("attempt"),
        F.col("r.http_status").alias("http_status"),
        (F.coalesce(F.col("r.http_status") == 200, F.lit(False)) & F.col("r.has_body")).alias("answered"),
    )


def utc_date(ts: str) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(cast(floor(unix_micros({ts}) / 86400000000) as int))")


def reply_outcomes_by_day(replies: DataFrame) -> DataFrame:
    """Attempts and distinct questions per UTC day and call outcome."""
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "timeout")
        .when(status == 200, "ok")
        .when(status == 429, "rate_limited")
        .otherwise("error")
    )
    return (
        distinct_replies(replies)
        .select(utc_date("requested_at").alias("day"), outcome.alias("outcome"), "question_id")
        .groupBy("day", "outcome")
        .agg(F.count(F.lit(1)).alias("attempts"), F.countDistinct("question_id").alias("questions"))
    )


def reply_latency_quantiles(replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily reply count and approximate median and 95th percentile latency (ms).

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is
    at most ``1/accuracy`` of the group size.
    """
    # Copies of a reply are identical, so filtering before de-duplicating is
    # equivalent and lets the filter reach the scan.
    ok = distinct_replies(replies.where((F.col("http_status") == 200) & F.col("received_at").isNotNull()))
    latency = (F.expr("unix_micros(received_at) - unix_micros(requested_at)") / F.lit(1000.0))
    q = F.percentile_approx(latency, [0.5, 0.95], accuracy)
    return ok.groupBy(utc_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("replies"), q.alias("q")
    ).select("day", "replies", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"))


def unanswered_questions(questions: DataFrame, replies: DataFrame, screened: DataFrame) -> DataFrame:
    """Questions with no accepted statement, with their number of replies."""
    accepted = screened.where(F.col("status") == "accepted").select("question_id").distinct()
    attempts = distinct_replies(replies).groupBy("question_id").agg(F.count(F.lit(1)).alias("attempts"))
    return (
        questions.select("question_id", "session_id", "asked_at")
        .join(accepted, "question_id", "left_anti")
        .join(attempts, "question_id", "left")
        .select("question_id", "session_id", "asked_at",
                F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
    )


def wording(question: Column) -> Column:
    """The question in lower case, each run of Unicode white space one space, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(question), f"{UNICODE_SPACE}+", " "))


def statement_cache(questions: DataFrame, replies: DataFrame, screened: DataFrame) -> DataFrame:
    """For each wording of a question, the accepted SQL that most replies gave.

    Gives ``question_norm, sql, votes, accepted_replies, asks``. Equal votes go
    to the statement with the latest reply, then to the smaller text. Every
    distinct reply is one vote, also among several attempts for one question.
    Votes are counted per wording and statement first, so a question that
    everyone asks costs a row per statement, not one per reply.
    """
    asked = questions.select("question_id", wording(F.col("question")).alias("question_norm")).where(F.col("question_norm") != "")
    accepted = screened.where(F.col("status") == "accepted").select("reply_id", "question_id", "sql")
    times = distinct_replies(replies.select("reply_id", "requested_at"))
    statements = accepted.join(times, "reply_id").join(asked, "question_id").groupBy("question_norm", "sql").agg(
        F.count(F.lit(1)).alias("votes"), F.max("requested_at").alias("latest")
    )
    # The least of these is the statement with the most votes, then the latest.
    place = F.struct((-F.col("votes")).alias("votes"), (-F.unix_micros("latest")).alias("latest"), "sql")
    best = statements.groupBy("question_norm").agg(F.min(place).alias("best"), F.sum("votes").alias("accepted_replies"))
    return best.join(asked.groupBy("question_norm").agg(F.count(F.lit(1)).alias("asks")), "question_norm").select(
        "question_norm", "best.sql", (-F.col("best.votes")).alias("votes"), "accepted_replies", "asks"
    )


def question_frequency(questions: DataFrame) -> DataFrame:
    """Most asked questions after lower-casing and collapsing Unicode white space."""
    normalized = questions.select(wording(F.col("question")).alias("question_norm"), "session_id", "asked_at").where(
        F.col("question_norm").isNotNull() & (F.col("question_norm") != "")
    )
    return normalized.groupBy("question_norm").agg(
        F.count(F.lit(1)).alias("asks"),
        F.countDistinct("session_id").alias("sessions"),
        F.min("asked_at").alias("first_asked"),
    )


# --- statement checks and execution ------------------------------------------

@dataclass(frozen=True)
class StatementCheck:
    """Outcome of checking one statement before it may run."""

    statement: str
    relations: tuple[str, ...]
    verdict: str
    reason: str | None


def _single_statement(sql: str) -> str:
    text = sql.strip()
    if text.endswith(";"):
        text = text[:-1].rstrip()
    return text


def _as_subquery(sql: str) -> str:
    """The statement as the one subquery of a SELECT. It stands on its own
    lines, so a trailing ``--`` comment ends before the closing parenthesis."""
    return f"SELECT * FROM (\n{_single_statement(sql)}\n) AS answer"


def check_statement(spark: SparkSession, sql: str, allowed: str) -> StatementCheck:
    """Parse ``sql`` with Spark's parser (nothing runs) and decide whether it may run.

    It must be one SELECT (it is wrapped as a subquery, so a second statement or
    a ``WITH ... INSERT`` fails to parse), read no relation but ``allowed``
    (compared case-insensitively, as Spark resolves names), and call no
    reflection function or script transform.
    """
    try:
        rels, refused = statement_uses(spark, _as_subquery(sql))
    except Exception as exc:
        return StatementCheck(sql, (), "refused", "does not parse as one SELECT: " + type(exc).__name__)
    allowed_names = {allowed.lower(), f"spark_catalog.{allowed.lower()}"}
    others = [r for r in rels if r.lower() not in allowed_names]
    if others:
        return StatementCheck(sql, rels, "refused", "reads other relations: " + ", ".join(others))
    if refused:
        return StatementCheck(sql, rels, "refused", "uses " + ", ".join(refused))
    return StatementCheck(sql, rels, "accepted", None)


def statement_id(sql: str) -> str:
    """Stable id of a statement text (its SHA-256 prefix)."""
    return hashlib.sha256(sql.encode("utf-8")).hexdigest()[:16]


def result_names(columns: list[str]) -> list[str]:
    """Names for result columns by position: a repeated name gets a number."""
    names: list[str] = []
    for column in columns:
        name, n = column, 1
        while name in names:
            n += 1
            name = f"{column}_{n}"
        names.append(name)
    return names


def run_statement(spark: SparkSession, sql: str) -> DataFrame:
    """Run an accepted statement; its columns are named by ``result_names``."""
    result = spark.sql(_as_subquery(sql))
    return result.toDF(*result_names(result.columns))


def as_json(result: DataFrame) -> DataFrame:
    """Each result row as JSON text, NULLs included."""
    return result.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json"))


class RefusedStatement(ValueError):
    """A generated statement that may not run, with the reason."""


def run_sql(spark: SparkSession, sql: str, allowed: str) -> DataFrame:
    """Answer one question's SQL: check it, then return its result (lazily).

    Raises ``RefusedStatement`` when the text is empty, is not one SELECT, or
    reads anything but ``allowed``.
    """
    if not sql or not sql.strip():
        raise RefusedStatement("empty statement")
    check = check_statement(spark, sql, allowed)
    if check.verdict != "accepted":
        raise RefusedStatement(check.reason)
    return spark.sql(_as_subquery(sql))
