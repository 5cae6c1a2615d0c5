"""Personal data in texts replaced by surrogates of the same kind and format.

A surrogate follows from the entity and a secret key, so an entity gets the same one wherever
it occurs, in whatever notation: telephone, card and account numbers go by their digits, e-mail
addresses and names by their letters whatever their case. It keeps the mention's punctuation,
the check digits of card and account numbers, and a name's script and gender. Before anything is
replaced, the surrogates of all entities are compared: where two entities got the same one, two
people the same family name, or a surrogate is itself an entity of the texts, another is drawn, in
the end a longer one: few formats are so short that their surrogates run out.

People are known by a title or by a common given name before a family name. Rarer names without a
title are not found.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.rows import quoted, read, stored, unused, with_result

EMAIL = re.compile(r"(?<![\w.+-])[\w+-]+(?:\.[\w+-]+)*@(?:[\w-]+\.)+[^\W\d_]{2,}")
# Numbers that may hold a card's: beside it can stand others, such as its expiry date.
CARD = re.compile(r"(?<![\w.])\d(?:[ -]?\d){12,}")
PHONE = re.compile(
    r"(?<![\w+])(?:\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,3}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4})(?!\w)"
)
ADDRESS = re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)")
# A United States social security number; the excluded ones are never given out.
IDENTITY = re.compile(r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])")
IBAN = re.compile(r"[A-Z](?<!\w[A-Z])[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
LONG_ADDRESS = re.compile(r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){3,7}[0-9a-fA-F]{0,4}(?![\w:])")
COLONS = re.compile(r":[0-9a-fA-F]{0,4}:[0-9a-fA-F]{0,4}:")  # quickly found, and in every long address
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "г-жа"),
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин", "г-н"),
    "n": ("Dr", "Prof", "Professor", "Doctor", "доктор", "профессор"),  # of any gender
}
# What follows a title without being a name, as in "Mr President", "Miss World" and "Sr Software Engineer".
ROLES = frozenset(
    "Account Accountant Administrator Ambassador America Analyst Architect Associate Chair Chairman Chairwoman "
    "Chancellor Commissioner Congressman Consultant Data Designer Developer Director Editor Engineer Engineering "
    "Executive Finance Governor Judge Justice Manager Marketing Mayor Minister Officer President Principal Product "
    "Program Project Representative Research Sales Scientist Secretary Senator Software Speaker Specialist Staff "
    "Systems Teacher Technical Universe Vice World Президент Министр Судья".split()
)
# A title and one or two capitalised words, the last of which is the family name.
NAME = re.compile(
    r"\b(?:(?P<f>%s)|(?P<m>%s)|(?P<n>%s))\.? +(?:(?:Dr|Prof)\b\.? +)*(?P<name>[^\W\d_a-zß-ÿа-я][^\W\d_]+(?: [^\W\d_a-zß-ÿа-я][^\W\d_]+)?)"
    % tuple("|".join(map(re.escape, TITLES[g])) for g in "fmn")
)
CAPITALISED = re.compile(r"\b[^\W\d_a-zß-ÿа-я][^\W\d_]+")
# Every card, telephone number and address, but for a leading bracket or plus sign.
NUMBER_LIKE = re.compile(r"\d[\d .()-]{4,}")
GIVEN = {
    ("latin", "f"): "Anna Clara Elena Emma Eva Ida Julia Laura Lea Maria Nina Sara".split(),
    ("latin", "m"): "Adam Bruno Daniel David Felix Hugo Leo Marco Oscar Paul Simon Victor".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга София Юлия".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Иван Игорь Максим Олег Павел Роман Юрий".split(),
    ("latin", "n"): "Alex Chris Jamie Kim Noa Robin Sam Toni".split(),
    ("cyrillic", "n"): "Валя Женя Саша Шура".split(),
}
# Common given names that are hardly ever other words, besides those above.
COMMON = {
    "f": "Amanda Barbara Elizabeth Emily Jennifer Jessica Karen Linda Lisa Margaret Mary Michelle Nancy Patricia Sarah Susan",
    "m": "Andrew Anthony Brian Charles Christopher Edward George James John Joseph Kevin Michael Peter Richard Robert Thomas William",
}
GENDERS = {name: g for g, names in COMMON.items() for name in names.split()}
GENDERS |= {name: g for (_, g), names in GIVEN.items() if g != "n" for name in names}
UNTITLED = re.compile(r"\b(?P<name>(?:%s) [^\W\d_a-zß-ÿа-я][^\W\dA-Z_]+)\b" % "|".join(sorted(GENDERS)))
# Mail hosts open to everyone. Any other domain may name a person or their employer, and is replaced.
MAIL_HOSTS = frozenset("aol example gmail gmx googlemail hotmail icloud live mail outlook proton protonmail web yahoo yandex".split())
SYLLABLES = {
    "latin": "ba bel cor dan del fer gar hol kel lan len mar mel nor pol ren ros san tal ver vin wes".split(),
    "cyrillic": "бар бел вор гор дан дол зар кор лан лен мар мел нор пол рен рос сан тал".split(),
}
FAMILY_END = {("cyrillic", "f"): "ова", ("cyrillic", "m"): "ов", ("cyrillic", "n"): "енко"}

DRAWS = 5  # of one length, before surrogates get a character or syllable longer


def digits(text: str) -> str:
    return "".join(c for c in text if c.isdecimal())


def check_digit(number: str) -> str:
    """The Luhn digit that completes ``number``."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number)))
    return str(-total % 10)


def remainder(account: str) -> int:
    """What an account number leaves when divided by 97, with letters counted from 10 on."""
    return int("".join(str(int(c, 36)) for c in account)) % 97


def is_account(text: str) -> bool:
    account = text.replace(" ", "")
    return remainder(account[4:] + account[:4]) == 1


def cards(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Spans of card numbers among the numbers there: 13 to 19 digits with a fitting check digit.
    One that isn't all of the numbers has no groups of fewer than three digits, as tables do."""
    groups = [m.span() for m in re.compile(r"\d+").finditer(text, start, end)]
    found = []
    for i in range(len(groups)):
        number = ""
        for j in range(i, len(groups)):
            number += text[slice(*groups[j])]
            last = groups[j][1]
            if len(number) > 19:
                break
            whole = i == 0 and j == len(groups) - 1
            if len(number) < 13 or re.match(r"\w", text[last : last + 1]):
                continue
            if (whole or all(b - a > 2 for a, b in groups[i : j + 1])) and check_digit(number[:-1]) == number[-1]:
                # Numbers written in one piece or in fours come first, then longer ones.
                usual = i == j or all(b - a == 4 for a, b in groups[i:j])
                found.append((not usual, -len(number), i, j))
    taken: set[int] = set()
    for *_, i, j in sorted(found):
        if taken.isdisjoint(range(i, j + 1)):
            taken.update(range(i, j + 1))
            yield groups[i][0], groups[j][1]


def named(text: str) -> Iterator[tuple[int, str, str]]:
    """(start, gender, name) where a title or a common given name shows that a name follows."""
    # Patterns are slow beside plain searches, and most texts name nobody.
    untitled = UNTITLED.finditer(text) if any(name in text for name in GENDERS) else ()
    titled = NAME.finditer(text) if any(title in text for titles in TITLES.values() for title in titles) else ()
    for match in [*untitled, *titled]:
        words = match["name"].split(" ")
        if words[0] not in ROLES:
            name = words[0] if words[-1] in ROLES else match["name"]
            gender = next((g for g in "fm" if match.groupdict().get(g)), None)
            yield match.start("name"), gender or GENDERS.get(words[0], "n"), name


def people(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, entity) of each of the names :func:`named`, and of each further mention of these
    people by their full or family name. A family name alone means who bore it last."""
    titled, full, latest = {}, {}, {}
    for at, gender, written in sorted(named(text), reverse=True):
        name = written.casefold()
        *given, family = name.split(" ")
        titled[at + written.rfind(" ") + 1] = at, gender, name
        if given:
            full[name] = f"{gender} {name}"
        for key in ((gender, family), family):
            if given or key not in latest:
                latest[key] = f"{gender} {name}"
    before = None
    for match in CAPITALISED.finditer(text) if latest else ():
        start, end, family = *match.span(), match[0].casefold()
        if family in latest:
            if start in titled:
                first, gender, name = titled[start]
                entity = f"{gender} {name}" if " " in name else latest[family if gender == "n" else (gender, family)]
                latest[gender, family] = latest[family] = entity
                yield first, end, entity
            elif before and text[before.end() : start] == " " and (name := f"{before[0].casefold()} {family}") in full:
                yield before.start(), end, full[name]
            else:
                yield start, end, latest[family]
        before = match


def is_address(text: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


def candidates(text: str) -> Iterator[tuple[str, re.Match]]:
    """Each pattern's matches, tried only where a text can hold them: most text has none."""
    at = text.find("@")
    while at >= 0:
        start = at
        while start and (text[start - 1].isalnum() or text[start - 1] in "_.+-"):
            start -= 1
        if match := EMAIL.match(text, start):
            yield "email", match
        at = text.find("@", at + 1)
    for match in IBAN.finditer(text):
        start = match.start()
        while match and not is_account(match[0]):  # a capitalised word may follow the number
            match = IBAN.match(text, start, start + max(match[0].rfind(" "), 0))
        if match:
            yield "iban", match
    for match in LONG_ADDRESS.finditer(text) if COLONS.search(text) else ():
        if sum(map(bool, match[0].split(":"))) > 2 and is_address(match[0]):
            yield "ipv6", match
    for run in NUMBER_LIKE.finditer(text):
        around = max(run.start() - 1, 0), run.end() + 1
        for kind, pattern in (("card", CARD), ("phone", PHONE), ("address", ADDRESS), ("identity", IDENTITY)):
            for match in pattern.finditer(text, *around):
                yield kind, match


def mentions(text: str | None) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, entity) of each mention, in order and without overlaps."""
    found = []
    for kind, match in candidates(text or ""):
        start, end, entity = *match.span(), match[0].casefold()
        if kind == "card":
            found += [(a, b, kind, digits(text[a:b])) for a, b in cards(text, start, end)]
            continue
        elif kind == "phone":
            entity = digits(entity)[-10:]
        elif kind == "iban":
            entity = entity.replace(" ", "")
        elif kind == "ipv6":
            entity = str(ipaddress.IPv6Address(entity))
        found.append((start, end, kind, entity))
    if text:
        found += [(start, end, "name", entity) for start, end, entity in people(text)]
    found.sort(key=lambda m: (m[0], -m[1]))
    kept, last = [], 0
    for mention in found:
        if mention[0] >= last:
            kept.append(mention)
            last = mention[1]
    return kept


def choices(key: bytes, kind: str, entity: str, draw: int) -> Iterator[int]:
    """An endless stream of numbers that only the key's holder can predict."""
    block = 0
    while True:
        yield from hmac.digest(key, f"{kind}\0{entity}\0{draw}\0{block}".encode(), hashlib.sha256)
        block += 1


def surrogate(key: bytes, kind: str, entity: str, draw: int = 0) -> str:
    """The ``draw``-th surrogate of an entity, in the entity's own normal form."""
    numbers, longer = choices(key, kind, entity, draw), draw // DRAWS
    if kind == "address":
        return ".".join(str(1 + next(numbers) % 254) for _ in range(4))
    if kind == "identity":
        area, group, serial = (1 + next(numbers) % top for top in (5, 9, 9))
        return "".join([str(area), *(str(next(numbers) % 10) for _ in "ab"), f"-{group}{next(numbers) % 10}-{serial}",
                        *(str(next(numbers) % 10) for _ in "abc")])
    if kind == "ipv6":
        return re.sub("[0-9a-f]", lambda c: "%x" % (1 + next(numbers) % 15), entity)
    if kind == "name":
        gender, name = entity.split(" ", 1)
        script = "cyrillic" if re.search("[а-яё]", name) else "latin"
        given = [GIVEN[script, gender][next(numbers) % len(GIVEN[script, gender])]] if " " in name else []
        family = "".join(SYLLABLES[script][next(numbers) % len(SYLLABLES[script])] for _ in range(4 + longer))
        return f"{gender} {' '.join([*given, family + FAMILY_END.get((script, gender), "")]).casefold()}"

    def like(c: str) -> str:
        if c.isdecimal():
            return str(next(numbers) % 10)
        return chr(97 + next(numbers) % 26) if c.isalpha() else c

    if kind == "email":
        # People of one domain keep one domain, whose ending stays.
        person, at, host = entity.partition("@")
        *labels, domain, top = host.split(".")
        person += "x" * longer
        if domain not in MAIL_HOSTS:
            of_domain = choices(key, "domain", f"{domain}.{top}", 0)
            domain = "".join(chr(97 + next(of_domain) % 26) if c.isalpha() else c for c in domain)
        return "".join(map(like, person)) + at + ".".join(["".join(map(like, x)) for x in labels] + [domain, top])
    if kind == "phone":
        entity += "0" * min(longer, 10 - len(entity))
    if kind == "iban":
        account = "".join(map(like, entity[4:]))
        check = 98 - remainder(f"{account}{entity[:2]}00")
        return f"{entity[:2]}{check:02}{account}"
    made = "".join(map(like, entity))
    return entity[0] + made[1:-1] + check_digit(entity[0] + made[1:-1]) if kind == "card" else made


def written_like(mention: str, kind: str, new: str) -> str:
    """A surrogate in normal form, written the way the mention was."""
    if kind in ("card", "phone"):
        # Of a longer telephone number, what precedes the last ten digits stays.
        fresh, kept = iter(new), len(digits(mention)) - 10 if kind == "phone" else 0
        out = []
        for c in mention:
            if c.isdecimal():
                c = c if kept > 0 else next(fresh)
                kept -= 1
            out.append(c)
        return "".join([*out, *fresh])
    if kind == "iban":
        fresh = iter(new.upper())
        return "".join(c if c == " " else next(fresh) for c in mention)
    if kind == "name":
        new = new.split(" ", 1)[1].title()
        if " " not in mention:
            new = new.split(" ")[-1]
    return new.upper() if mention.isupper() else new


def replace(text: str | None, surrogates: dict[tuple[str, str], str]) -> str | None:
    out, last = [], 0
    for start, end, kind, entity in mentions(text):
        out += [text[last:start], written_like(text[start:end], kind, surrogates[kind, entity])]
        last = end
    return "".join(out) + text[last:] if out else text


def assign(entities: DataFrame, key: bytes) -> DataFrame:
    """``(kind, entity, new)`` with a surrogate for each distinct entity, all different and none
    of them an entity itself. People are told apart by their family names alone."""

    def telling(name: str) -> Column:
        return F.when(F.col("kind") == "name", F.element_at(F.split(name, " "), -1)).otherwise(F.col(name)).alias("_part")

    def draw(df: DataFrame) -> DataFrame:
        given = df.select("kind", "entity", "draw", F.struct("kind", "entity", "draw").alias("_of"))
        make = lambda: lambda of: surrogate(key, of["kind"], of["entity"], of["draw"])
        return with_result(given, "_of", "new", "string", make, ["kind", "entity", "draw"])

    drawn = stored(draw(entities.select("kind", "entity").distinct().withColumn("draw", F.lit(0))), "surrogates")
    while True:
        drawn = drawn.withColumn("_part", telling("new"))
        owners = drawn.groupBy("kind", "_part").agg(F.min("entity").alias("owner"))
        real = drawn.select("kind", telling("entity")).distinct().withColumn("real", F.lit(True))
        checked = drawn.join(owners, ["kind", "_part"]).join(real, ["kind", "_part"], "left")
        clash = F.col("real").isNotNull() | (F.col("owner") != F.col("entity"))
        checked = stored(checked.select("kind", "entity", "draw", "new", clash.alias("clash")), "surrogates")
        if checked.where("clash").isEmpty():
            return drawn.select("kind", "entity", "new")
        again = draw(checked.where("clash").withColumn("draw", F.col("draw") + 1))
        drawn = stored(checked.where("not clash").drop("clash").unionByName(again), "surrogates")


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", out: str = "n_replaced") -> DataFrame:
    """The rows with all personal data in column ``text`` replaced, and the number of mentions in
    ``out`` (an existing column of that name is replaced).

    Other text stays as it is; null and empty texts have no mentions. Repeated rows come out
    alike. Only rows with personal data are shuffled.
    """
    columns = [c for c in docs.columns if c.lower() != out.lower()]
    kind = "array<struct<kind: string, entity: string>>"
    # The texts' own columns may have any name.
    found_in, of_text, given_as, new_as = (unused(docs, c) for c in ("_mentions", "_text", "_given", "_new"))

    def make():
        return lambda value: [{"kind": k, "entity": e} for _, _, k, e in mentions(value)]

    found = with_result(docs.select(*map(quoted, columns)), text, found_in, kind, make)
    bare, named = found.where(F.size(found_in) == 0), found.where(F.size(found_in) > 0)
    # Rows are found again by their text: copies share one set of surrogates.
    of = F.xxhash64(quoted(text)).alias(of_text)
    named_entities = with_result(docs, text, found_in, kind, make, [text]).select(of, F.explode(found_in).alias("m"))
    pairs = stored(named_entities.select(of_text, "m.*").distinct(), "mentions")
    new = (
        pairs.join(assign(pairs, key), ["kind", "entity"])
        .groupBy(of_text)
        .agg(F.collect_list(F.struct("kind", "entity", "new")).alias(new_as))
    )
    joined = named.withColumn(of_text, F.xxhash64(quoted(text))).join(new, of_text)
    given = joined.select(
        *map(quoted, columns), F.size(found_in).alias(out), F.struct(F.col(quoted(text)).alias("text"), F.col(new_as).alias("new")).alias(given_as)
    )

    def rewrite():
        return lambda v: replace(v["text"], {(n["kind"], n["entity"]): n["new"] for n in v["new"]})

    replaced = with_result(given, given_as, text, "string", rewrite, [*columns, out])
    return replaced.select(*map(quoted, columns), out).unionByName(
        bare.select(*map(quoted, columns), F.lit(0).alias(out))
    )


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data.

    The key is the session's ``airtime.surrogates.key``, which production jobs set to a secret."""
    key = spark.conf.get("airtime.surrogates.key", "not secret")
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key.encode())
