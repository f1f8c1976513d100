"""Quality rules for texts, ordered by what they reject for their cost."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from narrata.llm.storage import SPACES, written

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
SAMPLE_ROWS = 2_000


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW_WORDS words found twice or more in the text.

    Windows are compared by 64-bit hashes. Only texts with a repeated window
    sort them; each repeated window then adds the words that the next one
    doesn't cover.
    """

    def covered(places: Column) -> Column:
        def add(at: Column, i: Column) -> Column:
            return F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW_WORDS)))

        return F.aggregate(F.transform(places, add), F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(placed: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return (F.get(placed, i + 1)["h"] == x["h"]) | (F.coalesce(F.get(placed, i - 1)["h"] == x["h"], F.lit(False)))

        return F.sort_array(F.transform(F.filter(placed, lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["at"]))

    def of_windows(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            _bound(placed, lambda p: _bound(repeated(p), covered))
        )

    def of_hashes(hashes: Column) -> Column:
        first = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(0)))
        return _bound(F.transform(first, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW_WORDS)))), of_windows)

    return _bound(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; a null text has none of anything.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in windows of five found twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return F.struct(
        _bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
    )


@dataclass(frozen=True)
class Rule:
    """``rejects`` says whether a document with a text and its counts is unfit."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    words, chars, text = F.col("n_words"), F.col("word_chars"), F.col("text")
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > words),
        Rule("word length", (chars < 2 * words) | (chars > 20 * words)),
        Rule("repeated lines", F.col("n_dup_lines") * 3 > F.size(F.split(text, "\n"))),
        Rule("capitals", F.length(F.regexp_replace(text, r"\P{Lu}+", "")) * 2 > letters),
        Rule("few letters", letters * 2 < chars),
        Rule("exclamations", F.regexp_count(text, F.lit("!!")) * 10 > words),
    ]


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by rejected share per second, both measured on ``sample``, texts with their counts.

    The order changes how long a cascade takes and never what it decides.
    """
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.avg(F.coalesce(rule.rejects, F.lit(False)).cast("int"))).first()[0]
        worth[rule.name] = (rejected or 0.0) / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -worth[r.name])


def passes(rules: list[Rule]) -> Column:
    """Whether no rule rejects; a rule is computed only for what those before it left."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(False)).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``doc_id``, the text's counts, ``base_failed`` and ``kept`` for every row of ``docs(doc_id, text)``.

    ``base_failed``: under ten words, or over a fifth of them in repeated
    windows. ``kept``: not that, and no rule rejects. Null and empty texts have
    no words and fail; repeated rows are judged each; other columns are
    ignored; an empty table gives an empty result.
    """
    rules = default_rules() if rules is None else rules
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = plain.sample(min(1.0, SAMPLE_ROWS / max(1, plain.count())), seed=7)
    ordered = order_rules(written(_counted(sample)), rules)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return _counted(plain).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(ordered)).alias("kept"),
    )


def _counted(docs: DataFrame) -> DataFrame:
    # Without the array around it, each field read would compute all counts anew.
    found = docs.select("doc_id", "text", F.explode(F.array(text_statistics(F.col("text")))).alias("s"))
    return found.select("doc_id", "text", "s.words.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines", "s.words.n_repeat_words")
