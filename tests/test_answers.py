"""Model calls with a time limit, statement results by position, and comparing answers."""

import json
import time
from threading import Event

from pyspark.sql import functions as F

from narrata.operators import questions as q
from narrata.plans import answers
from narrata.plans.accuracy import compare_answers
from narrata.sources import catalog

# A small made-up table that statements may read.
TABLE = "orders_gold.made_up_orders"
ROWS = [(1, "Oslo", 0.1), (2, "Oslo", 0.2), (3, "Moss", None), (4, None, 0.3), (4, None, 0.3)]


def orders(spark):
    catalog.create_layers(spark)
    catalog.overwrite_table(spark.createDataFrame(ROWS, "n int, city string, x double"), TABLE)


def test_hung_and_failed_calls_end_and_lose_nothing(spark):
    def model(request):
        if request.startswith("hang"):
            Event().wait()
        if request.startswith("fail"):
            raise ConnectionError("made up")
        return None if request == "null" else f"answer to {request}"

    texts = ["a", "hang 1", "b", "fail", "null", *(f"hang {i}" for i in range(2, 20)), "c"]
    requests = spark.createDataFrame([(i, "web", t) for i, t in enumerate(texts)], "question_id long, front_end string, request string")
    start = time.time()
    got = {r.request: (r.outcome, r.response) for r in q.complete_prompts(requests, model, time_limit=F.lit(0.5)).collect()}
    assert time.time() - start < 60
    assert got["a"] == ("ok", "answer to a") and got["c"] == ("ok", "answer to c") and got["null"] == ("ok", None)
    assert got["fail"] == ("error", None)
    assert {got[t] for t in texts if t.startswith("hang")} == {("timeout", None)}
    quick = requests.where("request in ('a', 'fail')")
    assert sorted(r.outcome for r in q.complete_prompts(quick, model).collect()) == ["error", "ok"]


def test_like_named_and_odd_columns_are_kept_by_position(spark):
    orders(spark)
    sql = f"SELECT a.city, b.city, a.n AS `x``y`, count(*) FROM {TABLE} a JOIN {TABLE} b ON a.n = b.n - 2 GROUP BY ALL"
    screened = spark.createDataFrame([(1, 1, sql, "accepted")], "reply_id long, question_id long, sql string, status string")
    ran = answers.run_screened(spark, screened, TABLE).first()
    assert (ran.verdict, ran.result_rows) == ("ran", 2)
    rows = [list(json.loads(r.row_json).items()) for r in spark.table(answers.ANSWERS_TABLE).collect()]
    assert sorted(rows, key=repr) == [
        [("city", "Oslo"), ("city_2", "Moss"), ("x`y", 1), ("count(1)", 1)],
        [("city", "Oslo"), ("city_2", None), ("x`y", 2), ("count(1)", 2)],
    ]


def test_answers_match_by_rows_and_not_by_wording(spark):
    orders(spark)
    # Statement of the analyst, statement of the model, expected verdict.
    cases = [
        ("SELECT city, n FROM {t}", "SELECT city AS c, n * 1.00 FROM {t} ORDER BY n DESC", "match"),
        ("SELECT city FROM {t}", "SELECT DISTINCT city FROM {t}", "mismatch"),
        ("SELECT n, city FROM {t}", "SELECT city, n FROM {t}", "mismatch"),
        ("SELECT n FROM {t}", "SELECT n, n FROM {t}", "mismatch"),
        ("SELECT n, x FROM {t}", "SELECT n, x * (1 + 1e-12) FROM {t};", "match"),
        ("SELECT n, x FROM {t}", "SELECT n, x * (1 + 1e-6) FROM {t}", "mismatch"),
        ("SELECT x, n FROM {t}", "SELECT x * (1 + 1e-12), 5 - n FROM {t}", "mismatch"),
        ("SELECT 3000000000 + n FROM {t}", "SELECT 3000000001 + n FROM {t}", "mismatch"),
        ("SELECT 3000000000.5 FROM {t}", "SELECT 3000000000.5D FROM {t}", "match"),
        ("SELECT cast(n AS string) FROM {t}", "SELECT n FROM {t}", "mismatch"),
        ("SELECT n FROM {t} WHERE n > 9", "SELECT n FROM {t} WHERE n > 8", "match"),
        ("SELECT n FROM {t} WHERE n > 9", "SELECT n FROM {t}", "mismatch"),
        ("SELECT missing FROM {t}", "SELECT n FROM {t}", "bad_reference"),
        ("SELECT n FROM {t}", "SELECT missing FROM {t}", "not_run"),
        ("SELECT n FROM {t}", "SELECT n FROM other.orders -- {t}", "not_run"),
        ("WITH a AS (SELECT n FROM {t}) SELECT sum(n) FROM a;", "SELECT sum(n) FROM {t}", "match"),
        ("SELECT n FROM {t}", None, "not_run"),
    ]
    references = spark.createDataFrame([(i, one.format(t=TABLE)) for i, (one, _, _) in enumerate(cases)], "question_id long, statement string")
    given = [(i, other.format(t=TABLE), "accepted") for i, (_, other, _) in enumerate(cases) if other]
    given.append((16, f"SELECT n FROM {TABLE}", "wrong_table"))
    told = compare_answers(spark, references, spark.createDataFrame(given, "question_id long, sql string, status string"), TABLE)
    got = {r.question_id: r.verdict for r in told.collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(cases)}
