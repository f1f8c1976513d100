"""Personal data replaced by keyed stand-ins of the same kind and format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from narrata.llm.storage import written

#: First names by gender and script, known as personal names wherever a capitalised word follows.
FIRST_NAMES = {
    "female latin": "Aisha Alice Amara Amina Anna Barbara Camille Chiara Clara Elena Elizabeth Emily Emma Fatima Hannah Helen Ingrid Isabella "
    "Jane Jennifer Jessica Julia Karen Katarzyna Laila Laura Linda Lucy Maria Mary Mei Nadia Ngozi Nina Olivia Patricia Petra Priya Sakura "
    "Sarah Sofia Susan Victoria Yasmin Yuki Zainab".split(),
    "male latin": "Adam Ahmed Alexander Amit Andrew Antonio Arjun Carlos Chinedu Christopher Daniel David Diego Edward Frank George Giovanni "
    "Hans Hassan Henry Hiroshi Ibrahim Jack James John Joseph Klaus Kwame Lucas Luis Matthew Michael Mohammed Olaf Omar Paul Pedro Peter "
    "Piotr Rahul Richard Robert Stefan Thomas Wei William Yusuf".split(),
    "female cyrillic": "Анна Вера Елена Ирина Мария Наталья Ольга Светлана".split(),
    "male cyrillic": "Алексей Борис Владимир Дмитрий Иван Михаил Николай Сергей".split(),
    "female greek": "Αθηνά Γεωργία Ελένη Ειρήνη Κατερίνα Μαρία Σοφία".split(),
    "male greek": "Αλέξανδρος Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Σταύρος".split(),
}
#: Titles that announce a name, with the gender they tell.
TITLES = {"female": "Mrs Ms Miss Frau Madame Mme Señora Sra".split(), "male": "Mr Herr Monsieur Señor Sr".split(), "any": "Dr Prof".split()}
#: What else tells that two capitalised words are a name: words right before them, or right after.
BEFORE_NAMES = ["name is", "Name:", "named", "[Dd]ear", "[Cc]ontact", "[Ss]igned", "[Ss]igned by", "[Ww]ritten by", "[Rr]egards,", "Sincerely,", "I am", "I'm", "From:", "Attn:", "Author:", "[Aa]sk for"]
AFTER_NAMES = "said says wrote writes asked told replied added lives phoned emailed signed".split()
#: Syllables of name stand-ins, by script.
SYLLABLES = {
    "latin": "bar bel cor dan del fer gar hal kel lan mar mil nor pel ran ros sel tal tor ven ver wal wen zan".split(),
    "cyrillic": "бар вел гор дан ден кор лан мар мил нор пел ран рос сел тал тор".split(),
    "greek": "βαρ γελ δαν θελ καρ λαν μαρ μελ νορ παλ ραν ροσ σελ ταλ τορ φερ".split(),
}
ENDINGS = {"latin": "er", "cyrillic": "ов", "greek": "ης"}
#: Attempts that keep an entity's length; after them its format has too little room, and stand-ins grow.
SAME_LENGTH = 6

_TITLED = "|".join(t for titles in TITLES.values() for t in titles)
_KNOWN = "|".join(n for names in FIRST_NAMES.values() for n in names)
_NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_CUED = "|".join(rf"(?<={before}\s)" for before in BEFORE_NAMES)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_GROUP = "[0-9a-fA-F]{1,4}"

#: What counts as personal data, in order of precedence.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)*\.\p{L}{2,}+",
    "secret": r"(?i:(?<![a-z])(?=[apst])(?:access_?key|api_?key|passwd|password|secret|token)(?: ?[=:] ?)[\"']?)[\w/+.-]{8,}+[\"']?|(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    # Four numbers after such a word are a version or a place in a text.
    "ip": rf"(?<![\w.])(?<!(?i:version|release|build|revision|section|chapter) ){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)"
    rf"|(?<![\w:])(?:(?:{_GROUP}:){{7}}{_GROUP}|(?:{_GROUP}:){{1,6}}(?::{_GROUP}){{1,6}})(?![\w:])",
    "card": r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"
    r"|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])"
    r"|(?<![\w.-])(?:0\d{2,4}|\(0\d{2,4}\)) \d{3,4} ?\d{3,4}(?![\w-])",
    "name": rf"(?<!\w)(?=\p{{Lu}})(?:(?:{_TITLED})\.? {_NAME}(?: {_NAME})?|(?:{_KNOWN}) {_NAME}"
    rf"|(?:{_CUED}){_NAME} {_NAME}|{_NAME} {_NAME}(?= (?:{'|'.join(AFTER_NAMES)})\b))",
}
#: Any of them. Its first two conditions hold wherever one can start, and spare most places the long list.
PERSONAL = r"(?<![a-zA-Z])(?=[\w.%+(\p{Lu}-])(?:" + "|".join(f"(?:{p})" for p in KINDS.values()) + ")"


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def kind_of(entity: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def same_entity(entity: Column, kind: Column | None = None) -> Column:
    """What different spellings of one entity share, with its kind.

    Separators don't count in phone, card and account numbers, nor dots and
    spaces in names. They tell mailboxes, addresses and secrets apart, and
    secrets by case too.
    """

    def shared(k: Column) -> Column:
        value = (
            F.when(k.isin("phone", "card", "iban"), F.lower(F.regexp_replace(entity, r"[ ().-]", "")))
            .when(k == "name", F.lower(F.regexp_replace(entity, r"[ .-]", "")))
            .when(k == "secret", entity)
            .otherwise(F.lower(entity))
        )
        return F.concat(k, F.lit(" "), value)

    return _bound(kind_of(entity) if kind is None else kind, shared)


def _number(digest: Column, at: Column | int, below: int) -> Column:
    """A number below ``below`` from the digest's hexadecimal digits at a place."""
    start = (F.lit(at) if isinstance(at, int) else at) * 4 % 120 + 1
    return F.pmod(F.conv(F.substr(digest, start.cast("int"), F.lit(4)), 16, 10).cast("int"), F.lit(below))


def _pick(digest: Column, at: Column | int, values: list[str]) -> Column:
    return F.get(F.array(*map(F.lit, values)), _number(digest, at, len(values)))


def _same_format(text: Column, digest: Column) -> Column:
    """Letters become letters of the same case, digits digits; the rest stays.

    Places count letters and digits only, so that one entity in two formats
    gets the same characters.
    """

    def char(c: Column, i: Column, plain: Column) -> Column:
        at = F.length(F.regexp_replace(F.substr(text, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        return (
            F.when(c.rlike(r"\d"), _number(digest, at, 10).cast("string"))
            .when(c.rlike(r"\p{Lu}"), F.substr(F.lit(upper), _number(digest, at, 26) + 1, F.lit(1)))
            .when(c.rlike(r"\p{L}"), F.substr(F.lit(lower), _number(digest, at, 26) + 1, F.lit(1)))
            .otherwise(plain)
        )

    return F.array_join(F.transform(F.split(text, ""), lambda c, i: char(c, i, c)), "")


def name_parts(name: Column) -> Column:
    """First and last name without a title; each gets a stand-in of its own."""
    return F.split(F.regexp_replace(name, rf"^(?:{_TITLED})\.? ", ""), " ")


def _name_part(part: Column, digest: Column, attempt: Column) -> Column:
    """A listed first name becomes another of its gender and script; all else is made of syllables of its script."""
    script = F.when(part.rlike(r"^\p{IsCyrillic}"), "cyrillic").when(part.rlike(r"^\p{IsGreek}"), "greek").otherwise("latin")
    new = F.lit("")
    for s, syllables in SYLLABLES.items():
        # A syllable more with each attempt.
        chosen = F.transform(F.sequence(F.lit(1), 4 + F.least(attempt, F.lit(20))), lambda i: _pick(digest, i, syllables))
        new = F.when(script == s, F.initcap(F.concat(F.array_join(chosen, ""), F.lit(ENDINGS[s])))).otherwise(new)
    for names in FIRST_NAMES.values():
        new = F.when(part.isin(names) & (attempt <= SAME_LENGTH), _pick(digest, 0, names)).otherwise(new)
    return new


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The stand-in for ``entity``, of names for one part; another ``attempt`` gives another one.

    Mailboxes get a domain of their own, as short names have few stand-ins.
    Attempts after SAME_LENGTH give longer ones, so that some are always free.
    """

    def of(kind: Column, digest: Column) -> Column:
        lead = F.regexp_extract(entity, r"^(?i:[a-z_]+ ?[=:] ?[\"']?|AKIA|ASIA|[A-Z]{2}(?=\d{2} ?[A-Z0-9]{4}))", 0)
        country = F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .(-])", 0)
        user = F.substring_index(entity, "@", 1)
        domain = F.translate(F.substr(digest, F.lit(113), F.lit(16)), "0123456789", "ghijklmnop")
        octets = F.concat_ws(".", F.lit("10"), *(_number(digest, i, 256).cast("string") for i in range(3)))
        # Addresses that are reserved for documentation.
        groups = F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substr(digest, F.lit(4 * i + 1), F.lit(4))) for i in range(6)))
        more = F.translate(F.substr(digest, F.lit(97), F.greatest(attempt - SAME_LENGTH, F.lit(0))), "abcdef", "012345")
        stand_in = (
            F.when(kind == "email", F.concat(_same_format(user, digest), F.lit("@example."), domain, F.lit(".test")))
            .when(kind.isin("secret", "iban"), F.concat(lead, _same_format(F.substr(entity, F.length(lead) + 1), digest)))
            .when(kind == "ip", F.when((attempt > SAME_LENGTH) | entity.contains(":"), groups).otherwise(octets))
            .when(kind == "phone", F.concat(country, _same_format(F.substr(entity, F.length(country) + 1), digest)))
            .when(kind == "name", _name_part(entity, digest, attempt))
            .otherwise(_same_format(entity, digest))
        )
        return F.when(kind.isin("email", "ip", "name"), stand_in).otherwise(F.concat(stand_in, more))

    digest = F.sha2(F.concat_ws("|", F.lit(key), same_entity(entity), attempt.cast("string")), 512)
    return _bound(kind_of(entity), lambda k: _bound(digest, lambda d: of(k, d)))


def _retries(found: DataFrame, key: str) -> DataFrame:
    """``same, attempt`` for entities whose first stand-in is taken.

    ``found`` has distinct entities: ``same`` and one spelling, ``entity``. A
    stand-in is taken if an entity with a smaller ``same`` has it too, or if
    it is itself an entity of the texts. Those entities try again until all
    differ.
    """
    current = written(found.select("same", "entity", F.lit(0).alias("attempt")))
    while True:
        named = written(current.withColumn("given", same_entity(surrogate(F.col("entity"), key, F.col("attempt")), F.substring_index("same", " ", 1))))
        first = named.groupBy("given").agg(F.min(F.struct("attempt", "same")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        twice = named.join(first, "given").where("struct(attempt, same) <> first").select("same")
        real = named.join(found.select(F.col("same").alias("given")), "given", "left_semi").select("same")
        again = written(twice.union(real).distinct().withColumn("again", F.lit(1)))
        if again.isEmpty():
            return current.where("attempt > 0").select("same", "attempt")
        current = written(current.join(again, "same", "left").select("same", "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")))


def _parts(entities: Column) -> Column:
    """What gets stand-ins of its own: names by part, all else as a whole."""
    parts = F.transform(entities, lambda e: F.when(kind_of(e) == "name", name_parts(e)).otherwise(F.array(e)))
    return F.array_distinct(F.flatten(parts))


def _with_mentions(text: Column, entities: Column) -> Column:
    """PERSONAL, and the parts of the names among ``entities`` wherever they stand alone.

    Parts that the text also has in lower case are ordinary words too ("Will",
    "Rose"), and are left alone.
    """

    def alone(part: Column) -> Column:
        return (kind_of(part) == "name") & ~F.rlike(text, F.concat(F.lit(r"(?<!\w)"), F.lower(part), F.lit(r"(?!\w)")))

    names = F.filter(_parts(F.filter(entities, lambda e: kind_of(e) == "name")), alone)
    return _bound(names, lambda n: F.when(F.size(n) == 0, F.lit(PERSONAL)).otherwise(
        F.concat(F.lit(PERSONAL + r"|(?<![\w-])(?:"), F.array_join(n, "|"), F.lit(r")(?![\w-])"))
    ))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every piece of personal data in ``text`` replaced, other columns as they are.

    The same entity gets the same stand-in in all texts, different entities
    different ones, as told by ``key``. Names go by their parts: after "Emma
    Smith", a text's "Emma", "Smith" and "Ms Smith" are replaced alike. Null
    texts stay null, texts without personal data as they are; repeated rows are
    treated alike, with or without a ``doc_id``; other columns may have any name.
    """
    # The whole row in one column, as others may have any name.
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text")
    entities = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    # Tells texts apart without a doc_id too.
    rows = rows.withColumn("document", F.xxhash64("doc.doc_id", text))
    spotted = written(rows.select("document", F.explode(_parts(entities)).alias("entity")).withColumn("same", same_entity(F.col("entity"))))
    retries = written(_retries(written(spotted.groupBy("same").agg(F.min("entity").alias("entity"))), key))
    # Few documents, as first stand-ins seldom meet: mostly a broadcast table.
    known = written(
        spotted.join(retries, "same").groupBy("document").agg(
            F.map_from_entries(F.collect_set(F.struct("same", "attempt"))).alias("attempts")
        )
    )

    def rewritten(attempts: Column) -> Column:
        def stand_in(entity: Column) -> Column:
            return surrogate(entity, key, F.coalesce(F.try_element_at(attempts, same_entity(entity)), F.lit(0)))

        def whole(entity: Column) -> Column:
            title = F.regexp_extract(entity, rf"^(?:{_TITLED})\.? ", 0)
            name = F.concat(title, F.array_join(F.transform(name_parts(entity), stand_in), " "))
            return F.when(kind_of(entity) == "name", name).otherwise(stand_in(entity))

        def replaced(pattern: Column) -> Column:
            def joined(found: Column) -> Column:
                around = F.split(text, pattern, -1)
                return F.array_join(F.transform(around, lambda part, i: F.concat(part, F.coalesce(F.get(found, i), F.lit("")))), "")

            return _bound(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), whole), joined)

        return _bound(_bound(entities, lambda e: _with_mentions(text, e)), replaced)

    new = F.when(text.rlike(PERSONAL), _bound(F.col("attempts"), rewritten)).otherwise(text)
    return rows.join(known, "document", "left").select(*(new.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
