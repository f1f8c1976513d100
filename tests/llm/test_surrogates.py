"""Names in running text: who is found, and who stays the same person afterwards. All names are made up."""

import re

from narrata.llm.surrogates import replace_personal_data


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in replace_personal_data(docs, key).orderBy("doc_id").collect()]


def test_later_mentions_by_one_part_are_the_same_person(spark):
    texts = [
        "Emma Smith met Ms Smith. Smith said hello to Emma, and to Smith-Jones.",
        "My name is Tuva Lindqvist. Ask Lindqvist's office, or Tuva.",
        "Will Jones asked. Will you come? I will.",
    ]
    one, two, three = replaced(spark, texts)
    first, last = re.match(r"(\w+) (\w+) met", one).groups()
    assert one == f"{first} {last} met Ms {last}. {last} said hello to {first}, and to Smith-Jones." and "Smith" not in (first, last)
    first, last = re.match(r"My name is (\w+) (\w+)\.", two).groups()
    assert two == f"My name is {first} {last}. Ask {last}'s office, or {first}."
    assert "Jones" not in three and three.endswith("asked. Will you come? I will.")  # also an ordinary word there


def test_many_names_stay_distinct_and_keep_their_parts(spark):
    firsts = ["Emma", "Emily", "Priya", "Omar", "Wei", "Karen", "Frank", "Nadia"]
    lasts = [a + b for a in ("Bar", "Lin", "Mor", "Tes", "Vol") for b in ("dal", "gren", "ski", "ton", "wick")]
    names = [(f, n) for f in firsts for n in lasts]
    got = [tuple(t.split(" ")) for t in replaced(spark, [f"{f} {n}" for f, n in names])]
    assert len(set(got)) == len(names)
    for part in (0, 1):
        assert len({(old[part], new[part]) for old, new in zip(names, got)}) == len({old[part] for old in names})


def test_recall_and_false_alarms(spark):
    """Most names in common phrases are found, unlisted first names too; other capitalised words stay."""
    people = ["Priya Sharma", "Emma Smith", "Tuva Lindqvist", "Bongani Dlamini", "Jennifer Lopez", "Eirik Solheim"]
    phrases = ["My name is {}.", "Please contact {} today.", "Yesterday {} said no.", "Dear {}, thank you.", "Mr {} is out.", "Best regards, {}", "We met {} there.", "It was {} who called."]
    texts = [p.format(n) for p in phrases for n in people]
    found = sum(n not in t for t, n in zip(replaced(spark, texts), people * len(phrases)))
    assert found >= 0.8 * len(texts), f"{found} of {len(texts)}"
    plain = ["They moved to New York in March.", "The Big Apple. Read Chapter Two.", "Version 1.2.3.4 runs at 12:30:45.", "Orders 2021-03-04 and 100 200 300.", "See the United Nations report."]
    assert replaced(spark, plain) == plain


def test_other_kinds(spark):
    texts = ["call 020 7946 0958 or (01632) 960 983", "from 2001:db8:85a3::8a2e:370:7334", "host fe80:0:0:0:1:2:3:4 up", "not 300.1.1.1"]
    got = replaced(spark, texts)
    assert re.fullmatch(r"call \d{3} \d{4} \d{4} or \(\d{5}\) \d{3} \d{3}", got[0]) and "7946" not in got[0] and "01632" not in got[0]
    assert re.fullmatch(r"from 2001:db8(:[0-9a-f]{4}){6}", got[1]) and re.fullmatch(r"host 2001:db8(:[0-9a-f]{4}){6} up", got[2])
    assert got[3] == texts[3]
