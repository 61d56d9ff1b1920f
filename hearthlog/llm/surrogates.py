"""Personal data replaced by surrogates of the same type.

Mail addresses, telephone, card and account numbers, IP addresses, credentials and
titled names each get a replacement drawn from a keyed hash of the entity. A surname
that stands beside a title is replaced throughout its document. The same
entity has the same surrogate in every document, in the entity's own layout: a
number keeps its punctuation, a card number its check digit, a name its gender and
script. All of it is Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.llm.columns import let
from hearthlog.llm.staging import staged

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAME = r"\p{Lu}[\p{L}'’-]+"
#: Particles of a surname, which aren't part of its surrogate.
_PARTICLES = "(?:(?:von|van|vom|zu|zur|de|del|della|der|den|di|da|du|la|le|el|al|bin|ten|ter) ){0,3}"
#: Titles by gender, n for those of either; the names that replace given names, by gender and script. Once they
#: are taken beside a surname, a second, spelled name is put after one of them.
TITLES = {"m": r"Mr|Herr|Monsieur|Señor|Господин", "f": r"Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа", "n": "Dr|Doctor|Prof|Professor"}
_TITLE = rf"(?:(?:{'|'.join(TITLES.values())})\b\.? ){{1,3}}"
GIVEN = {
    "m": ("Adam Bruno Daniel Emil Felix Hugo Lucas Martin Oscar Paul Simon Victor", "Антон Борис Виктор Денис Иван Максим Олег Павел"),
    "f": ("Alice Clara Diana Elena Emma Julia Laura Maria Nina Olivia Sofia Vera", "Алина Вера Дарья Елена Ирина Мария Ольга София"),
}
#: What each hexadecimal digit becomes in a spelled name, by script.
SYLLABLES = ("ba do fe gi ka lo mu ne pi ra so tu va we yo zi", "ба до фе ги ка ло му не пи ра со ту ва ве лю зи")

#: What stands before a credential.
CREDENTIAL = r"(?i:password|passwd|pwd|secret|token|api_?key)"
BEARER = "(?i:bearer) "
LABEL = rf"{CREDENTIAL}[\"']?\s?[=:]\s?[\"']?"
#: National telephone numbers: three, three and four digits; an area code with a zero
#: and groups after it; five pairs, unless they belong to a longer list.
NATIONAL = (
    r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
    r"(?<!\d\d )0[1-9](?:[ .-]\d\d){4}(?!(?:[ .-]\d\d){2})",
    r"(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{1,3}[ /.-])(?:\d\d(?:[ .-]\d\d){2,3}|\d{3}[ .-]\d{2,3}[ .-]\d\d|\d{3,4}[ .-]\d{3,4}|\d{5,8})",
    r"0[1-9][ /-](?:\d{3}[ .-]\d{2,3}[ .-]\d\d|\d{4}[ .-]\d{4}|\d{6,8})",
)
#: Repeated groups have a limit: Java's regular expressions take stack for each round.
PATTERNS = {
    "email": r"(?<!_)[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}+\.){1,20}[A-Za-z]{2,63}",
    "secret": rf"AKIA[0-9A-Z]{{16}}\b|{LABEL}[^\s\"'=]{{8,}}|{BEARER}(?=[A-Za-z._~+/-]*+\d)[A-Za-z0-9._~+/-]{{16,}}+=*",
    "account": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip6": r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\b|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}\b",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)"
             r"|\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?)(?:[ .-]?\d{2,4}){2,4}(?!\d|\.\d)"
             rf"|(?:{'|'.join(NATIONAL)})(?![/.-]?\d)|\d{{3}}-\d\d-\d{{4}}(?![/.-]?\d)",
    "ip": rf"(?<!(?i:version|release|build) ){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)",
    "name": rf"{_TITLE}(?:\p{{Lu}}\. ?){{0,3}}{_PARTICLES}{_NAME}(?: {_PARTICLES}{_NAME}){{0,2}}",
}
#: Nothing starts inside a word or number.
START = r"(?<![A-Za-z0-9.+%-])"
ANY = rf"{START}(?:{'|'.join(PATTERNS.values())})"
#: Where a card number can stand: in its usual groups, also beside other digits such as
#: an expiry date, or alone, however it is grouped. None begins with 0, as telephone
#: numbers do. The check digit decides.
CARD_START = r"(?<![A-Za-z0-9.+%]|(?<!\d)-)(?!0)"
CARDS = (
    r"\d{13,19}(?!\d)", r"\d{4}(?:[ -]?\d{4}){3}(?!\d)", r"\d{4}[ -]?\d{6}[ -]?\d{4,5}(?!\d)",
    r"\d{4}(?:[ -]?\d{4}){3}[ -]?\d{3}(?!\d)", r"(?<!\d[ -])\d(?:[ -]?\d){12,18}+(?![ -]?\d)",
)
#: What a text needs for any of them; most texts lack it, and this is quick to see.
HINT = f"[0-9@]|AKIA|{CREDENTIAL}|{'|'.join(TITLES.values())}"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _luhn(digits: Column) -> Column:
    """Sum whose last digit is 0 for a valid card number."""
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(double(c.cast("int")))),
        F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)),
    )


def _any_of(before: str, found: Column, after: str) -> Column:
    """A pattern for any of the texts in a list, or null without one."""
    return let(found, lambda f: F.when(F.size(f) > 0, F.concat(F.lit(f"{before}(?:"), F.array_join(f, "|"), F.lit(f"){after}"))))


def _pattern(text: Column) -> Column:
    """What finds the personal data of a text: ANY, after the text's own card numbers and
    the surnames that have a title somewhere in it."""
    digits = F.flatten(F.array(*(F.regexp_extract_all(text, F.lit(f"{CARD_START}(?=({card}))"), F.lit(1)) for card in CARDS)))
    cards = F.filter(F.array_distinct(digits), lambda c: _luhn(_digits(c)) % 10 == 0)
    named = F.regexp_extract_all(text, F.lit(f"{START}{PATTERNS['name']}"), F.lit(0))
    surnames = F.array_distinct(F.transform(named, lambda n: F.regexp_extract(n, f"{_NAME}$", 0)))
    first = rf"{START}(?:{PATTERNS['email']}|{PATTERNS['name']})"  # an address can begin with digits or a surname
    listed = F.concat_ws(
        "|", F.lit(first),
        F.when(text.rlike(r"\d(?:[ -]?\d){12}"), _any_of(rf"{CARD_START}(?=\d)", cards, r"(?!\d)")),
        F.when(text.rlike(_TITLE), _any_of(r"(?<![\p{L}'’-])(?=\p{Lu})", surnames, r"(?![\p{L}'’-])")), F.lit(ANY))
    return F.when(text.rlike(rf"\d(?:[ -]?\d){{12}}|{_TITLE}"), listed).otherwise(ANY)


def _kind(found: Column) -> Column:
    """Type of a match."""
    return (
        F.when(found.rlike(f"^(?:{PATTERNS['name']})$"), "name")
        .when(found.rlike(f"^(?:{PATTERNS['email']})$"), "email")
        .when(found.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"), "ip")
        .when(found.rlike(r"^[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]+$"), "ip6")
        .when(found.rlike(r"^\d[\d -]{12,}$"), "card")
        .when(found.rlike(r"^[+(\d][\d ()/.-]+$"), "phone")
        .when(found.rlike(r"^[A-Z]{2}\d\d[A-Z0-9 ]{8,}$"), "account")
        .when(found.rlike(rf"^(?!AKIA){_NAME}$"), "surname")
        .otherwise("secret")
    )


def _items(text: Column, pattern: Column) -> Column:
    """The matches in a text, in order: `title` of a name, else empty, and the `parts`
    that are replaced. A name's parts are the person with a given name, and the
    surname, so that all who share a surname still do so afterwards."""
    part = lambda found, kind, entity: F.struct(found.alias("found"), kind.alias("kind"), entity.alias("entity"))

    def name(found: Column, title: Column) -> Column:
        gender = F.when(title.rlike(rf"\b(?:{TITLES['f']})\b"), "f").when(title.rlike(rf"\b(?:{TITLES['m']})\b"), "m").otherwise("n")
        spaced = F.regexp_replace(F.substring(found, F.length(title) + 1, F.length(found)), r"\.(?=\p{L})", ". ")
        words = F.filter(F.split(spaced, " "), lambda w: w.rlike(r"^\p{Lu}"))
        person = part(F.when(F.size(words) > 1, words[0]), F.lit("given"), F.concat_ws(" ", gender, words))
        surname = F.element_at(words, -1)
        return F.filter(F.array(person, part(surname, F.lit("surname"), surname)), lambda p: p["found"].isNotNull())

    def item(found: Column, kind: Column) -> Column:
        plain = F.when(kind.isin("phone", "card"), _digits(found)).when(kind.isin("email", "ip6"), F.lower(found)).when(
            kind == "secret", F.regexp_replace(found, f"^(?:{LABEL}|{BEARER})", "")).when(kind == "account", F.replace(found, F.lit(" "), F.lit(""))).otherwise(found)
        title = F.when(kind == "name", F.regexp_extract(found, f"^{_TITLE}", 0)).otherwise("")
        return F.struct(title.alias("title"), F.when(kind == "name", name(found, title)).otherwise(F.array(part(found, kind, plain))).alias("parts"))

    return F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda f: let(_kind(f), lambda k: item(f, k)))


def entities(text: Column) -> Column:
    """The personal data in a text, in order: `found` as written, `kind`, and
    `entity`, which is the same for every way of writing it."""
    return F.when(text.rlike(HINT), F.flatten(F.transform(let(_pattern(text), lambda p: _items(text, p)), lambda item: item["parts"])))


def _laid_out(found: Column, digits: Column) -> Column:
    """Put new digits where the old ones stand."""
    place = lambda i: F.length(_digits(F.substring(found, F.lit(1), i + 1)))
    return F.array_join(F.transform(
        F.split(found, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(c)
    ), "")


def _recoded(found: Column, h: Column, kept: int, letters: str) -> Column:
    """New digits and letters where the old ones stand, after the first `kept`. `letters`
    are those that the ten digits of a hash become."""
    drawn = lambda i: F.substring(h, i % 64 + 1, F.lit(1))
    return F.array_join(F.transform(F.split(found, ""), lambda c, i: F.when((i < kept) | ~c.rlike("[A-Za-z0-9]"), c)
                                    .when(c.rlike("[0-9]"), F.translate(drawn(i), "abcdef", "012345"))
                                    .when(c.rlike("[A-Z]"), F.upper(F.translate(drawn(i), "0123456789", letters))).otherwise(F.translate(drawn(i), "0123456789", letters))), "")


def _spelled(h: Column, at: int, length: int, cyrillic: Column) -> Column:
    """A name made of the hexadecimal digits of a hash."""
    spell = lambda listed: F.initcap(F.array_join(F.transform(F.split(F.substring(h, at, length), ""), lambda c: F.element_at(
        F.array(*map(F.lit, listed.split())), (F.conv(c, 16, 10).cast("int") + 1))), ""))
    return F.when(cyrillic, spell(SYLLABLES[1])).otherwise(spell(SYLLABLES[0]))


def _given(h: Column, woman: Column, cyrillic: Column) -> Column:
    """A usual given name of a gender and script."""
    pick = lambda listed: F.element_at(F.array(*map(F.lit, listed.split())), (F.conv(F.substring(h, 1, 8), 16, 10).cast("long") % len(listed.split()) + 1).cast("int"))
    of = lambda gender: F.when(cyrillic, pick(GIVEN[gender][1])).otherwise(pick(GIVEN[gender][0]))
    return F.when(woman, of("f")).otherwise(of("m"))


def surrogate(item: Column, secret: str, attempt: Column) -> Column:
    """Replacement of an item of `entities`, as it is to be written."""
    found, kind, entity = item["found"], item["kind"], item["entity"]
    salt = F.concat(F.lit(secret), F.when(attempt > 0, attempt.cast("string")).otherwise(""), F.lit("|"))

    def written(h: Column) -> Column:
        part = lambda at: F.lpad(F.conv(F.substring(h, at, 14), 16, 10), 16, "0")
        number = F.concat(part(1), part(15))
        octet = lambda at, low, count: (F.conv(F.substring(h, at, 6), 16, 10).cast("long") % count + low).cast("string")
        letters = F.translate(F.substring(h, 1, 14), "0123456789", "ghijklmnop")
        phone = F.concat(F.substring(entity, F.lit(1), F.greatest(F.length(entity) - 10, F.lit(0))), F.substring(number, 7, 10))
        phone = F.when(F.length(entity) > 10, phone).when(entity.startswith("0"), F.concat(F.lit("0"), F.substring(number, 8, 9))).otherwise(F.substring(number, 7, 10))
        body = F.concat(F.substring(entity, 1, 1), F.substring(F.concat(F.substring(number, 4, 13), F.substring(number, 20, 13)), F.lit(1), F.length(entity) - 2))
        check = (10 - _luhn(F.concat(body, F.lit("0"))) % 10) % 10
        card = F.concat(body, check.cast("string"))
        code = F.when(entity.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(letters), F.lit("XX"))).otherwise(F.substring(F.concat(h, h), F.lit(1), F.length(entity)))
        cyrillic = found.rlike(r"\p{IsCyrillic}")
        given = _given(h, entity.startswith("f") | entity.startswith("n") & F.substring(h, 64, 1).rlike("[0-7]"), cyrillic)
        return (
            F.when(kind == "email", F.concat(letters, F.lit("@example.org")))
            .when(kind == "phone", _laid_out(found, phone))
            .when(kind == "card", _laid_out(found, card))
            .when(kind == "ip", F.concat_ws(".", octet(1, 1, 223), octet(7, 0, 256), octet(13, 0, 256), octet(19, 1, 254)))
            .when(kind == "ip6", _recoded(found, h, 0, "abcdefabcd"))
            .when(kind == "account", _recoded(found, h, 2, "ghijklmnop"))
            .when(kind == "surname", _spelled(h, 1, 7, cyrillic))
            .when(kind == "given", F.when(attempt > 0, F.concat_ws("-", given, _spelled(h, 9, 5, cyrillic))).otherwise(given))
            .otherwise(F.concat(F.regexp_extract(found, f"^(?:{LABEL}|{BEARER})", 0), code))
        )

    return let(F.sha2(F.concat(salt, kind, F.lit("|"), entity), 256), written)


def _retried(docs: DataFrame, secret: str) -> DataFrame | None:
    """(entity, attempt) of entities whose first surrogate belongs to another
    entity already; None if there are none, as is usual."""
    items = docs.select(F.explode(entities(F.col("text"))).alias("item"))
    tries = staged(items.groupBy("item.kind", "item.entity").agg(F.min("item.found").alias("found")).withColumn("attempt", F.lit(0)), "entities")
    moved = None
    while True:
        made = tries.withColumn("made", surrogate(F.struct("found", "kind", "entity"), secret, F.col("attempt")))
        person = F.concat_ws(" ", F.substring("entity", 1, 1), "made", F.substring_index("entity", " ", -1))  # given names may recur beside other surnames
        key = F.when(F.col("kind").isin("phone", "card"), _digits(F.col("made"))).when(F.col("kind") == "given", person).otherwise(F.col("made"))
        order = Window.partitionBy("kind", "key").orderBy("attempt", "entity")
        real = tries.select("kind", F.col("entity").alias("key"), F.lit(1).alias("real"))
        clash = made.withColumn("key", key).withColumn("rank", F.row_number().over(order)).join(real, ["kind", "key"], "left")
        again = clash.select("kind", "entity", "found", (F.col("attempt") + F.when((F.col("rank") > 1) | F.col("real").isNotNull(), 1).otherwise(0)).alias("attempt"))
        if clash.where("rank > 1 or real is not null").isEmpty():
            return moved
        tries = staged(again, "entities")
        moved = tries.where("attempt > 0").select("kind", "entity", "attempt")


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """The documents with surrogates in `text`; other columns stay as they are.

    Before anything is replaced, the surrogates of all distinct entities are
    compared with each other and with the entities themselves; whoever would get
    one that is taken draws again. A given name has to be free beside its surname only,
    and draws alone: the surname stays the same with any given name. `secret` keys the draw: without it, nobody can
    tell which entity a surrogate stands for. Texts without personal data, empty
    and null texts don't change. Repeated rows stay equal.
    """
    text = F.col("text")
    moved = _retried(docs, secret)
    rows, attempt = docs, lambda item: F.lit(0)
    if moved is not None:
        names = (f"_moved{i}" for i in range(len(docs.columns) + 2))
        key, tries = [n for n in names if n not in docs.columns][:2]
        hits = docs.select(F.xxhash64("text").alias(key), F.explode(entities(text)).alias("item")).select(key, "item.kind", "item.entity").distinct()
        hits = hits.join(moved, ["kind", "entity"]).groupBy(key).agg(
            F.map_from_entries(F.collect_list(F.struct(F.concat("kind", F.lit("|"), "entity"), "attempt"))).alias(tries))
        rows = docs.withColumn(key, F.xxhash64("text")).join(staged(hits, "moved"), key, "left")
        attempt = lambda item: F.coalesce(F.try_element_at(F.col(tries), F.concat(item["kind"], F.lit("|"), item["entity"])), F.lit(0))
    changed = let(_pattern(text), lambda p: F.array_join(F.zip_with(
        F.split(text, p), F.transform(_items(text, p), lambda item: F.concat(
            item["title"], F.array_join(F.transform(item["parts"], lambda part: surrogate(part, secret, attempt(part))), " "))),
        lambda before, new: F.concat(before, F.coalesce(new, F.lit(""))),
    ), ""))
    return rows.withColumn("text", F.when(text.rlike(HINT), changed).otherwise(text)).select(docs.columns)
