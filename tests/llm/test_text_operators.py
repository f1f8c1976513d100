"""Quality rules, classifiers, page texts and surrogates on small rows made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter

from pyspark.sql import functions as F

from narrata.llm import attention, html, rules, surrogates, toxicity

ODD_TEXTS = [None, "", " \n ", "one", "a b c d e a b c d e", "x\nx\n\n \nx\ny", "##$ %% <b>|&", "word " * 3000, "Ünï cödé text\x0bhere", "a b c d e f\n" * 40]


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in rules.judge(docs).collect()}
    for i, text in enumerate(ODD_TEXTS):
        r = got[i]
        want = plain_statistics(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_rule_order_never_changes_the_verdict(spark):
    text = "A plain sentence with enough different words to pass every single rule there is."
    docs = spark.createDataFrame([(1, text), (2, text.upper()), (3, text.replace(" ", "%% "))], "doc_id long, text string")
    both = [rules.judge(docs, r).select("doc_id", "kept").collect() for r in (rules.default_rules(), rules.default_rules()[::-1])]
    assert both[0] == both[1] and [r.kept for r in sorted(both[0])] == [True, False, False]


def test_toxic_words_are_learned_and_found():
    # "blarg" and "snurf" stand for insults in these made-up texts.
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "river stone cloud table green letter window garden".split() for b in "ing er ly ed s".split()]
    # Texts of their own, as near copies of earlier ones are left out.
    rows = [(" ".join(rng.choices(words, k=30)) + (" blarg and snurf" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(240)]
    model = toxicity.fit(rows)
    distance = toxicity.WindowDistance(model.toxic, model.ordinary)
    assert model.score(distance, "the river blarg and snurf again") > 0.5
    for clean in (None, "", "the river and the stone", "word " * 5000):
        assert model.score(distance, clean) < 0.5


def test_classifiers_score_every_row(spark):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(9)], "doc_id long, quality int, toxic int")
    none = labels.limit(0)
    for score in (toxicity.score_toxicity, attention.score_quality):
        for known in (labels, none):
            got = score(docs, known).collect()
            assert len(got) == len(ODD_TEXTS) and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in got)
        assert score(docs.limit(0), labels).count() == 0


def held_out_counts(spark, data_dir, operator, column):
    """Held-out rows by ``(label, predicted)``."""
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = operator(docs, labels).where("held_out").join(labels.where(F.col(column).isNotNull()), "doc_id")
    return {(r[0], r[1]): r[2] for r in scored.groupBy(column, "predicted").count().collect()}


def test_quality_of_held_out_texts(spark, data_dir):
    n = held_out_counts(spark, data_dir, attention.score_quality, "quality")
    assert n[0, 0] > 0.9 * (n[0, 0] + n.get((0, 1), 0)) and n[1, 1] > 0.9 * (n[1, 1] + n.get((1, 0), 0))


def test_toxic_held_out_texts_are_found_without_many_false_alarms(spark, data_dir):
    n = held_out_counts(spark, data_dir, toxicity.score_toxicity, "toxic")
    assert n[1, 1] > 0.8 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) < 0.02 * n[0, 0]


def test_gradients_match_differences():
    model = attention.AttentionModel.fresh(attention.SINGLE + attention.PAIRS, 5, 3, seed=2)
    model.w = {k: v.astype("float64") for k, v in model.w.items()}
    x, counts = attention.encode(["some text " * 90, None, "Other!! TEXT"])
    y = attention.np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(x, counts)["score"]
        return -(y * attention.np.log(p) + (1 - y) * attention.np.log(1 - p)).mean()

    for name, g in model.gradients(x, counts, y).items():
        at = attention.np.unravel_index(abs(g).argmax(), g.shape)
        before = model.w[name][at]
        model.w[name][at] = before + 1e-5
        up = loss()
        model.w[name][at] = before - 1e-5
        assert abs((up - loss()) / 2e-5 - g[at]) < 1e-4 * max(1, abs(g[at]))
        model.w[name][at] = before


def test_main_text_of_pages(spark):
    body = "<p>A paragraph with a good number of words,\n long enough to be read &amp; kept.</p>"
    pages = {
        f"<title>T</title><nav><a>Home</a></nav><article><h1>Head</h1>{body}<p>End.</p></article><footer>&copy; x</footer>":
            "Head\n\nA paragraph with a good number of words, long enough to be read & kept.\n\nEnd.",
        f"<script>var a='</p><p>no';</script><article>{body}<div class='comments'><p>Nice one, thanks a lot for it!</p></div></article>":
            "A paragraph with a good number of words, long enough to be read & kept.",
        "<article><p>cut off <a hre": "cut off",
        "": "", None: "", "<!-- nothing": "", "<p></p>": "",
    }
    table = spark.createDataFrame([(i, None, p, "clash") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in html.extract_text(table).collect()}
    for i, want in enumerate(pages.values()):
        assert (got[i].text, got[i].n_chars) == (want, len(want))


def test_articles_survive_ordinary_markup():
    text = "A paragraph with a good number of words, long enough to be read and kept by all."
    body, tree = f"<p>{text}</p>", html.train()
    whole = {
        f'<div class="overflow-hidden"><article>{body}</article></div>',
        f'<div style="overflow:hidden" aria-hidden="false"><article>{body}</article></div>',
        f'<div class="site has-sidebar"><article>{body}</article></div>',
        f'<article><p class="notice">Please note this.</p>{body}</article>',
        f'<article><p class="notice">Please note this.{body}</article>',
        f'<article><ul><li class="ad">Buy this.</li></ul>{body}</article>',
        f'<article><ul><li class="ad">Buy this.<li>{text}</ul></article>',
        f'<article><div hidden>{body}</div><div style="display: none">{body}</div><div class="post-comments">{body}</div>{body}</article>',
    }
    for page in whole:
        assert html.main_text(page, tree) == text, page
    titled = f'<article><div class="entry-header"><h1>The title of it</h1></div>{body}</article>'
    assert html.main_text(titled, tree) == f"The title of it\n\n{text}"


def test_links_within_an_article_stay():
    text = "A paragraph with a good number of words, long enough to be read and kept by all."
    sources = "".join(f'<li><a href="/{i}">Source number {i}</a></li>' for i in range(4))
    last = 'See <a href="/more">the whole report</a>.'
    menu = '<nav><a href="/">Home</a> <a href="/a">All</a></nav><ul class="share-links"><li><a href="/s">Share</a></ul>'
    page = f"{menu}<article><h1>Title</h1><p>{text}</p><ul>{sources}</ul>{menu}<p>{last}</p></article>{menu}"
    wanted = ["Title", text, *(f"Source number {i}" for i in range(4)), "See the whole report."]
    assert html.main_text(page, html.train()) == "\n\n".join(wanted)


def test_pages_without_an_article_element():
    text = "A paragraph with a good number of words, long enough to be read and kept by all."
    links = "".join(f'<div><a href="/{i}">Page {i}</a></div>' for i in range(5))
    page = f"<body><div>{links}</div><h1>The title of it</h1><div>{text}</div><div>{text}</div><div>{links}</div></body>"
    assert html.main_text(page, html.train()) == f"The title of it\n\n{text}\n\n{text}"


# Addresses, numbers, keys and names in these texts are made up.
PRIVATE = {
    1: "Write to ann.lee7@corp.example or ANN.LEE7@corp.example, call +1 (304) 555-3522.",
    2: "Card 4943339490429605, from 81.2.69.142; password=b7db7aa4a5fcc78305",
    3: "Mrs. Jane Smith and John Brown left; later Ms Smith came back. Иван Петров too.",
    4: None, 5: "", 6: "Version 2.0.1 of 2021, page 12-14, 1,000,000 times.",
}


def test_surrogates_keep_kind_and_identity(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in PRIVATE.items()], "doc_id long, text string, entity string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k1").collect()}
    assert (got[4], got[5], got[6]) == (None, "", PRIVATE[6])
    for i, parts in {1: ["lee7", "corp", "3522"], 2: ["4943339490429605", "81.2.69.142", "b7db7aa4"], 3: ["Smith", "Jane", "Brown", "Петров"]}.items():
        assert not any(p.lower() in got[i].lower() for p in parts)
    one, two = re.findall(r"[\w.]+@example\.\w+", got[1])
    assert one.lower() == two.lower()
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", got[1]) and re.search(r"^Card \d{16}, from 10\.\d+\.\d+\.\d+; password=\w{18}$", got[2])
    surname = re.match(r"Mrs\. (\w+) (\w+) and", got[3])
    assert surname[1] in surrogates.FIRST_NAMES["female latin"] and f"Ms {surname[2]} came" in got[3]
    other = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k2").collect()}
    assert other[2] != got[2]


def test_distinct_entities_stay_distinct(spark):
    # 900 users of two characters: first stand-ins must meet.
    users = [f"{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz" for b in range(10)] + [f"{b}{a}" for a in "abcdefghijklmnopqrstuvwxyz" for b in range(10)]
    docs = spark.createDataFrame([(i, f"{u}@mail.example") for i, u in enumerate(users)], "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, "k").collect()]
    assert len(set(got)) == len(users)


def test_short_entities_have_enough_stand_ins(spark):
    # Made-up one-letter mailboxes and every number of four digits after +1.
    private = [f"{chr(97 + i % 26)}@mail{i // 26}.example" for i in range(100)] + [f"+1 {i // 100:02} {i % 100:02}" for i in range(10_000)]
    docs = spark.createDataFrame([(None if i % 2 else i, t) for i, t in enumerate(private)], "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, "k").collect()]
    assert len(set(got)) == len(private) and not set(got) & set(private)


def test_punctuation_tells_addresses_apart(spark):
    # Made-up addresses that differ in their dots and hyphens only, and one number in two formats.
    private = ["192.168.1.11", "192.168.11.1", "x@ab.example", "x@a-b.example", "x.y@ab.example", "xy@ab.example", "4943339490429605", "4943-3394-9042-9605"]
    docs = spark.createDataFrame(list(enumerate(private)), "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    assert len(set(got[:6])) == 6 and got[6] == got[7].replace("-", "")


def traced_peak(function, *args):
    """What the function returns, and the most memory it held, in bytes."""
    tracemalloc.start()
    try:
        return function(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def texts_of_few_words(*sizes):
    """Made-up texts of so many words, drawn from 300, that no text is a near copy of another."""
    rng = random.Random(5)
    words = [f"{a}{b}{i}" for a in "river stone cloud table green letter".split() for b in "ing er ly ed s".split() for i in range(10)]
    return [" ".join(rng.choices(words, k=n)) for n in sizes]


def test_encoding_takes_a_small_multiple_of_the_texts_in_memory():
    texts = texts_of_few_words(200_000, *[500] * 600)
    assert traced_peak(attention.encode, texts)[1] < 12 * sum(map(len, texts))


def test_words_of_texts_to_learn_from_take_little_memory():
    texts = texts_of_few_words(*[500] * 600)
    found, peak = traced_peak(toxicity._distinct_texts, [(t, 0) for t in texts])
    assert len(found) > 550 and peak < 3 * sum(map(len, texts))


def test_long_texts_are_encoded_like_their_passages():
    long = "".join(random.Random(6).choices("abcdefg \n", k=2 * attention.SLICE_BYTES))
    x, counts = attention.encode([None, long, "", "end"])
    passages = [long[i : i + attention.PASSAGE_BYTES] for i in range(0, len(long), attention.PASSAGE_BYTES)]
    assert counts.tolist() == [1, len(passages), 1, 1] and len(x) == len(passages) + 3
    for i in range(0, len(passages), 37):
        assert (x[1 + i] == attention.encode([passages[i]])[0][0]).all()
    assert not x[0].any() and not x[-2].any() and x[-1].any()
