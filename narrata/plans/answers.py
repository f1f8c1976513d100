"""Running screened model SQL on the silver table, and answering question batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata import grammar as g
from narrata.operators import questions as q
from narrata.session import checkpoint_dir
from narrata.sources.catalog import create_layers, make_folder, overwrite_table, point_table, table_folder, write_counted

# Where statement results land: one row per result row, keyed by statement.
ANSWERS_TABLE = f"{g.GOLD_DB}.sql_answers"
# Raw model responses of a batch, stored before they are used.
RESPONSES_TABLE = f"{g.GOLD_DB}.model_responses"


#: Statements checked or run before their verdicts are written, and how many of them run at once.
PAGE_STATEMENTS = 256
STATEMENTS_AT_ONCE = 4
VERDICTS = "statement_id string, sql string, verdict string, reason string, parses boolean, relations array<string>, result_rows long"


def judge_statements(
    spark: SparkSession, statements: DataFrame, allowed: str, folder: str, store: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Check every distinct ``sql`` of ``statements`` and, given ``store``, run those that may run.

    Each statement is a Spark query of its own, so the driver needs its text; it
    takes them page by page, runs a few at once, and appends the verdicts to
    ``folder/verdicts``. The rows that ``store`` makes of a result go to
    ``folder/results/statement_id=...``. The verdict is ``accepted`` (not run),
    ``ran``, ``refused`` or ``failed``; a bad statement never stops the others.
    """

    def judged(sql: str) -> tuple:
        check, sid, rows = q.check_statement(spark, sql, allowed), q.statement_id(sql), None
        verdict, reason = check.verdict, check.reason
        if store and verdict == "accepted":
            try:
                rows = write_counted(store(q.run_statement(spark, sql)), f"{folder}/results/statement_id={sid}")
                verdict = "ran"
            except Exception as exc:  # a statement that fails at run time is reported, not fatal
                verdict, reason = "failed", f"{type(exc).__name__}: {exc}"
        return sid, sql, verdict, reason, not (check.reason or "").startswith("does not parse"), list(check.relations), rows

    make_folder(spark, f"{folder}/results")
    texts = (row.sql for row in statements.select("sql").distinct().toLocalIterator())
    with ThreadPoolExecutor(STATEMENTS_AT_ONCE) as pool:
        for page in count():
            found = list(pool.map(judged, islice(texts, PAGE_STATEMENTS)))
            if page and not found:
                break
            spark.createDataFrame(found, VERDICTS).coalesce(1).write.parquet(f"{folder}/verdicts/page-{page:06d}")
    return spark.read.schema(VERDICTS).parquet(f"{folder}/verdicts/*")


def _new_folder(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark)}/statements-{uuid.uuid4().hex}"


def _accepted(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("status") == "accepted").select("reply_id", "question_id", "sql")


def run_screened(
    spark: SparkSession, screened: DataFrame, allowed: str, answers_table: str = ANSWERS_TABLE
) -> DataFrame:
    """Check and run every distinct accepted statement; one verdict per reply.

    The full results become the table ``answers_table`` (``statement_id,
    row_json``). The returned DataFrame has one row per accepted reply:
    ``reply_id, question_id, statement_id, sql, verdict, reason, result_rows``
    (verdict ``ran``, ``refused`` or ``failed``).
    """
    create_layers(spark)
    folder = f"{table_folder(spark, answers_table)}-versions/{uuid.uuid4().hex[:12]}"
    accepted = _accepted(screened)
    verdicts = judge_statements(spark, accepted, allowed, folder, q.as_json)
    point_table(spark, answers_table, f"{folder}/results", "row_json STRING, statement_id STRING", partition="statement_id")
    return accepted.join(verdicts, "sql", "left").select(
        "reply_id", "question_id", "statement_id", "sql", "verdict", "reason", "result_rows"
    )


def relation_audit(spark: SparkSession, screened: DataFrame, allowed: str) -> DataFrame:
    """Every relation each accepted statement reads, flagged when not allowed.

    One row per (accepted reply, relation); a statement Spark cannot parse as
    one SELECT gets one row with a NULL relation and ``parses`` false.
    """
    accepted = _accepted(screened)
    verdicts = judge_statements(spark, accepted, allowed, _new_folder(spark))
    audit = verdicts.select("sql", "statement_id", "parses", F.explode_outer("relations").alias("relation"))
    is_allowed = F.coalesce(F.lower("relation").isin(allowed.lower(), f"spark_catalog.{allowed.lower()}"), F.lit(False))
    return accepted.join(audit.withColumn("is_allowed", is_allowed), "sql").select(
        "reply_id", "question_id", "statement_id", "parses", "relation", "is_allowed",
        (~F.col("is_allowed")).alias("flagged"),
    )


def replies_from_completions(completions: DataFrame) -> DataFrame:
    """Completions in the shape of logged model replies (one attempt each)."""
    return completions.select(
        F.col("question_id").alias("reply_id"),
        "question_id",
        F.lit(1).alias("attempt"),
        F.when(F.col("error").isNull(), F.lit(200)).cast("int").alias("http_status"),
        F.col("response").alias("body"),
    )


def answer_batch(
    spark: SparkSession,
    questions: DataFrame,
    targets: DataFrame,
    complete: Callable[[str], str],
    front_end: str = "web",
) -> DataFrame:
    """Prompt, call the model, extract, screen and run, for a batch of questions.

    Each call may take the ``timeout_s`` of its front end. Responses are written to ``RESPONSES_TABLE`` before use, so a retried task
    or a second action does not call the model again for later steps. One row
    per question with a prompt: ``question_id, status, sql, statement_id,
    verdict, reason, result_rows``.
    """
    create_layers(spark)
    limits = targets.select("front_end", "timeout_s")  # one row per front end
    prompts = q.build_prompts(questions, targets).join(F.broadcast(limits), "front_end")
    overwrite_table(q.complete_prompts(prompts, complete, time_limit=F.col("timeout_s")), RESPONSES_TABLE)
    replies = replies_from_completions(spark.table(RESPONSES_TABLE))
    screened = q.screen_sql(q.extract_sql(q.extract_completion(replies)), targets, front_end)
    allowed = targets.where(F.col("front_end") == front_end).select("target_table").first()
    ran = run_screened(spark, screened, allowed["target_table"] if allowed else "")
    return screened.join(ran.select("reply_id", "statement_id", "verdict", "reason", "result_rows"), "reply_id", "left").select(
        "question_id", "status", "sql", "statement_id", "verdict", "reason", "result_rows"
    )
