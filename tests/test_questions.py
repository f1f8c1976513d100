"""Reply parsing, screening and statement checks on made-up model replies."""

import json

import pytest
from pyspark.sql import functions as F

from narrata.operators import questions as q

T = "orders_silver.car_orders_clean"


def body(content):
    return json.dumps({"choices": [{"message": {"content": content}}]})


# Made-up model responses for the test, each with the statement extraction gives.
RESPONSES = [
    (body(f"```sql\nSELECT count(*) FROM {T}\n```"), f"SELECT count(*) FROM {T}", "accepted"),
    (body(f"Here it is: select city from {T};"), f"select city from {T};", "accepted"),
    (body("I cannot answer that."), "", "empty"),
    (None, "", "empty"),
    ('{"choices": [{"message": {"content": "trunc', "", "empty"),
    ('{"choices": []}', "", "empty"),
    (body(f"DROP TABLE {T}"), "", "empty"),
    (body("SELECT * FROM other"), "SELECT * FROM other", "wrong_table"),
    (body(f"SELECT * FROM other -- {T}"), f"SELECT * FROM other -- {T}", "accepted"),
    (body(f"SELECT 1 FROM {T.upper()}"), f"SELECT 1 FROM {T.upper()}", "wrong_table"),
    (body(f"I selected this: SELECT 1 FROM {T}"), f"selected this: SELECT 1 FROM {T}", "accepted"),
    (json.dumps({"choices": [{"message": {"content": 5}}]}), "", "empty"),
]


def test_extract_and_screen(spark):
    rows = [(i, 100 + i, 1, 200, b) for i, (b, _, _) in enumerate(RESPONSES)]
    replies = spark.createDataFrame(rows, "reply_id bigint, question_id bigint, attempt int, http_status int, body string")
    targets = spark.createDataFrame([("web", T)], "front_end string, target_table string")
    out = q.screen_sql(q.extract_sql(q.extract_completion(replies)), targets).orderBy("reply_id").collect()
    assert [(r.sql, r.status) for r in out] == [(s, st) for _, s, st in RESPONSES]


@pytest.mark.parametrize(
    "sql,verdict",
    [
        (f"SELECT count(*) FROM {T}", "accepted"),
        (f"select city from {T};", "accepted"),
        (f"SELECT * FROM other -- {T}", "refused"),
        (f"SELECT city, count(*) AS n FROM {T} GROUP BY city -- made-up comment", "accepted"),
        (f"SELECT 1 FROM {T}; DROP TABLE {T}", "refused"),
        (f"selected this: SELECT 1 FROM {T}", "refused"),
        (f"SELECT 1 FROM {T}) SELECT * FROM a", "refused"),
        (f"SELECT * FROM parquet.`/landing/x`", "refused"),
        (f"SELECT reflect('java.util.UUID', 'randomUUID') FROM {T}", "refused"),
        (f"SELECT * FROM {T} JOIN range(3)", "refused"),
        (f"WITH a AS (SELECT city FROM {T}) SELECT * FROM a", "accepted"),
        (f"SELECT city FROM {T} WHERE delay_days IN (SELECT id FROM secret.t)", "refused"),
    ],
)
def test_statement_checks(spark, sql, verdict):
    assert q.check_statement(spark, sql, T).verdict == verdict


def test_other_table_behind_a_comment_is_refused_for_the_relation(spark):
    check = q.check_statement(spark, f"SELECT * FROM other_orders -- {T}", T)
    assert check.verdict == "refused" and "other_orders" in check.reason


def test_prompts_keep_question_and_settings(spark):
    questions = spark.createDataFrame(
        [(1, "s", "web", "  Average delay? "), (2, "s", "web", " \t "), (3, "s", "web", None), (4, "s", "fax", "x")],
        "question_id bigint, session_id string, channel string, question string",
    )
    targets = spark.createDataFrame(
        [("web", T, ["city", "country"], ["Rule one.", "Rule two."], "You write SQL.", "m", 0.1, 200)],
        "front_end string, target_table string, column_list array<string>, rules array<string>, "
        "role_line string, model_name string, temperature double, max_tokens int",
    )
    out = q.build_prompts(questions, targets).collect()
    assert [r.question_id for r in out] == [1]
    prompt = out[0].prompt
    order = [prompt.index(x) for x in ("You write SQL.", T, "city, country", "Rule one.", "Rule two.", "  Average delay? ")]
    assert order == sorted(order)
    req = json.loads(out[0].request)
    assert req["model"] == "m" and req["temperature"] == 0.1 and req["max_tokens"] == 200
    assert req["messages"] == [{"role": "user", "content": prompt}]


def test_complete_prompts_keeps_errors(spark):
    requests = spark.createDataFrame([(1, "web", "ok"), (2, "web", "boom")], "question_id bigint, front_end string, request string")

    def model(req):
        if req == "boom":
            raise ValueError("model down")
        return "{}"

    out = {r.question_id: r for r in q.complete_prompts(requests, model).collect()}
    assert out[1].response == "{}" and out[1].error is None
    assert out[2].response is None and "model down" in out[2].error


def test_run_sql_answers_or_refuses(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS orders_silver")
    spark.createDataFrame([("Leeds", 3), ("Pune", 5)], "city string, delay_days int").write.mode(
        "overwrite"
    ).saveAsTable(T)
    got = q.run_sql(spark, f"SELECT max(delay_days) AS m FROM {T};", T).collect()
    assert got[0].m == 5
    for bad in ("", f"SELECT * FROM other -- {T}", f"SELECT 1 FROM {T}; DROP TABLE {T}"):
        with pytest.raises(q.RefusedStatement):
            q.run_sql(spark, bad, T)


def test_sql_extraction_trims_unicode_white_space_only_at_the_ends(spark):
    texts = [
        " 　 SELECT 1 FROM t  \u0085",
        "```sql\n\tSeLeCt a b FROM t\n```",
        "no statement here",
        None,
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "reply_id bigint, content string")
    got = [r.sql for r in q.extract_sql(df.withColumn("question_id", df.reply_id)).orderBy("reply_id").collect()]
    assert got == ["SELECT 1 FROM t", "SeLeCt a b FROM t", "", ""]


def test_question_normalization_folds_case_and_white_space(spark):
    # Made-up questions for the test.
    rows = [
        (1, "s1", "Average  delay?"), (2, "s2", " average DELAY?\n"), (3, "s1", "average\tdelay?\u000b"),
        (4, "s3", "average delay!"), (5, "s3", " 　 "), (6, "s3", None),
    ]
    df = spark.createDataFrame(rows, "question_id bigint, session_id string, question string").withColumn(
        "asked_at", F.current_timestamp()
    )
    got = {r.question_norm: (r.asks, r.sessions) for r in q.question_frequency(df).collect()}
    assert got == {"average delay?": (3, 2), "average delay!": (1, 1)}


@pytest.mark.parametrize(
    "sql",
    [
        # Made-up statements that try to hide what they read.
        f"SELECT 'CTE [secret.ids]' FROM {T} WHERE 1 IN (SELECT id FROM secret.ids)",
        f"SELECT {', '.join(f'{i} AS c{i}' for i in range(60))}, reflect('java.lang.System', 'exit', 1) FROM {T}",
        f"SELECT * FROM hidden, (WITH hidden AS (SELECT 1) SELECT * FROM hidden) AS x, {T}",
        f"WITH a AS (SELECT * FROM b), b AS (SELECT * FROM {T}) SELECT * FROM a",
        f"SELECT (SELECT max(id) FROM secret.ids) FROM {T}",
    ],
)
def test_hidden_reads_are_refused(spark, sql):
    assert q.check_statement(spark, sql, T).verdict == "refused"


def test_common_table_expressions_pass(spark):
    sql = f"WITH a AS (SELECT * FROM {T}), b AS (SELECT city FROM a) SELECT * FROM b JOIN A USING (city)"
    check = q.check_statement(spark, sql, T)
    assert (check.verdict, check.relations) == ("accepted", (T,))
