"""Licences of web pages or files: their own notices, or those of the directories above.

A declared SPDX identifier counts as it stands. Otherwise the text is compared with whole licence
texts, from where one opens, then runs of its words with standard headers and notices, by the
cosine of their TF-IDF vectors. A file without a notice inherits from the nearest directory above
it that has a licence file: one named so, or the directory's own index page.
"""

from __future__ import annotations

import json
import math
import operator
import re
from collections import Counter
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.rows import quoted, read, stored
from airtime.llm.urls import host_and_path

LEAST_COSINE = 0.6

# Whole licences: SPDX identifier, file in ``licence_texts``, and the words that open the text.
# Licences of one family differ in little but the title, which their opening words hold.
TEXTS = (
    ("MIT", "MIT", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("NCSA", "NCSA", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("OFL-1.1", "OFL-1.1", "sil open font license version 1 1 26 february 2007"),
    ("BSD-2-Clause", "BSD-2-Clause", "redistribution and use in source and binary forms"),
    ("BSD-3-Clause", "BSD-3-Clause", "redistribution and use in source and binary forms"),
    ("ISC", "ISC", "permission to use copy modify and"),
    ("Unlicense", "Unlicense", "this is free and unencumbered software released into the public domain"),
    ("Apache-2.0", "Apache-2.0", "apache license version 2 0 january 2004"),
    ("MPL-1.1", "MPL-1.1", "mozilla public license version 1 1 1 definitions"),
    ("MPL-2.0", "MPL-2.0", "mozilla public license version 2 0 1 definitions"),
    ("GPL-1.0", "GPL-1.0", "gnu general public license version 1 february 1989"),
    ("GPL-2.0", "GPL-2.0", "gnu general public license version 2 june 1991"),
    ("GPL-3.0", "GPL-3.0", "gnu general public license version 3 29 june 2007"),
    ("AGPL-3.0", "GPL-3.0", "gnu affero general public license version 3 19 november 2007"),
    ("LGPL-2.0", "LGPL-2.0", "gnu library general public license version 2 june 1991"),
    ("LGPL-2.1", "LGPL-2.1", "gnu lesser general public license version 2 1 february 1999"),
    ("LGPL-3.0", "LGPL-3.0", "gnu lesser general public license version 3 29 june 2007"),
    ("GFDL-1.2", "GFDL-1.2", "gnu free documentation license version 1 2 november 2002"),
    ("GFDL-1.3", "GFDL-1.3", "gnu free documentation license version 1 3 3 november 2008"),
    ("CC0-1.0", "CC0-1.0", "statement of purpose the laws of most jurisdictions"),
    *(
        (f"CC-{kind}-4.0", "CC-BY-SA-4.0", f"creative commons {name} 4 0 international public license by exercising")
        for kind, name in (
            ("BY", "attribution"),
            ("BY-SA", "attribution sharealike"),
            ("BY-NC", "attribution noncommercial"),
            ("BY-ND", "attribution noderivatives"),
            ("BY-NC-SA", "attribution noncommercial sharealike"),
            ("BY-NC-ND", "attribution noncommercial noderivatives"),
        )
    ),
)

GNU_HEADER = (
    "under the terms of the GNU {} License as published by the Free Software Foundation; "
    "either version {} of the License, or (at your option) any later version"
)
GNU = (
    ("GPL-2.0", "General Public", "2"),
    ("GPL-3.0", "General Public", "3"),
    ("LGPL-2.1", "Lesser General Public", "2.1"),
    ("LGPL-3.0", "Lesser General Public", "3"),
    ("AGPL-3.0", "Affero General Public", "3"),
)
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
# Standard headers and notices: SPDX identifier, the words that name the licence and its version,
# all of which must be there, and the wording of licences or publishers.
NOTICES = (
    ("Apache-2.0", "apache 2 0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache", "Licensed under the Apache License"),
    ("Apache-1.1", "apache 1", "Licensed under the Apache License, Version 1.1"),
    ("MIT", "mit", "Released under the MIT License"),
    (
        "MIT",
        "permission hereby granted charge software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("BSD-2-Clause", "bsd 2 clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "bsd 3 clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "bsd", "Licensed under the BSD License"),
    (
        "BSD-3-Clause",
        "redistribution source binary permitted",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    *((i, f"gnu {name} {v}", f"Licensed under the GNU {name} License, version {v}") for i, name, v in GNU),
    *((i, f"gnu {name} {v}", GNU_HEADER.format(name, v)) for i, name, v in GNU),
    *((i, f"{i[:-4]} {v}", f"Licensed under the {i[:-4]} version {v}") for i, _, v in GNU),
    *((i, f"{i[:-4]}v{v}", f"Licensed under the {i[:-4]}v{v} License") for i, _, v in GNU),
    (
        "MPL-2.0",
        "mozilla public 2 0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("MPL-2.0", "mozilla public 2 0", "Licensed under the Mozilla Public License, version 2.0"),
    ("CC0-1.0", "cc0", "Dedicated to the public domain under CC0 1.0"),
    *(
        (f"CC-{kind}-{v}", words, notice)
        for v in ("2.0", "2.5", "3.0", "4.0")
        for kind, name in CREATIVE_COMMONS
        for words, notice in (
            (f"cc {kind} {v}", f"Licensed under CC {kind} {v}"),
            (f"commons {name} {v}", f"Licensed under a Creative Commons {name} {v} International License"),
        )
    ),
)
ABOUT_LICENCES = (
    "license", "licence", "permission is hereby", "permission to use", "redistribution and use", "public domain", "spdx",
    "under the terms of the gnu", "statement of purpose",
)
LICENCE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying|notice)([-_.][^/]*)?$|/$"
SPDX = r"(?i)SPDX-License-Identifier:\s*(\(*[\w.+-]*\w\+?\)*(?:\s+(?:AND|OR|WITH)\s+\(*[\w.+-]*\w\+?\)*)*)"
INLINE_TAG = r"(?i)</?(a|abbr|b|em|i|small|span|strong|u)\b[^>]*>"
# Where a statement ends: a blank line, or a full stop before a capital letter.
STATEMENT_END = r"\n\s*\n|[.!?]\s+(?=\p{Lu})"


def plain(text: str) -> list[str]:
    return re.sub("[^a-z0-9]+", " ", text.lower()).replace("licence", "license").split()


def normal(text: Column) -> Column:
    """The text's words in lower case with single spaces between them, as ``plain`` finds them."""
    return F.trim(F.replace(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "), F.lit("licence"), F.lit("license")))


def literal(rows: list[dict], kind: str) -> Column:
    """A constant array of structs, which Spark parses once."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{kind}>>")


def bound(value: Column, of) -> Column:
    """``of(value)``, with the value computed once."""
    return F.transform(F.array(value), of)[0]


class Weights:
    """Squares of words' inverse document frequencies in templates; unknown words are the rarest."""

    def __init__(self, templates: list[list[str]]):
        self.common = Counter(word for words in templates for word in set(words))
        self.square = lambda n: math.log(1 + len(templates) / n) ** 2
        levels = [
            {"less": self.square(1) - self.square(n), "words": sorted(w for w, times in self.common.items() if times == n)}
            for n in sorted({*self.common.values()} - {1})
        ]
        self.levels = literal(levels, "less: double, words: array<string>")

    def template(self, words: list[str]) -> dict:
        return {"words": sorted(set(words)), "weight": sum(self.square(self.common[w]) for w in set(words))}

    def of(self, words: Column) -> Column:
        """The summed squares of distinct words."""
        less = lambda total, level: total - level.less * F.size(F.array_intersect(words, level.words))
        return F.aggregate(self.levels, F.size(words) * F.lit(self.square(1)), less)

    def cosine(self, words: Column, template: Column) -> Column:
        return self.of(F.array_intersect(words, template.words)) / F.sqrt(self.of(words) * template.weight)


def whole_licence(text: Column) -> Column:
    """``(score, licence)`` of the whole licence most like the text from where one opens."""
    folder = Path(__file__).with_name("licence_texts")
    texts = {name: plain((folder / f"{name}.txt").read_text()) for _, name, _ in TEXTS}
    weights, rows = Weights([*texts.values()]), []
    for licence, name, opening in TEXTS:
        before, found, after = " ".join(texts[name]).partition(opening)
        length = len((after if found else before).split())
        rows.append({"licence": licence, "opening": opening, "length": length, **weights.template(texts[name])})
    known = literal(rows, "licence: string, opening: string, length: int, words: array<string>, weight: double")

    def scores(t: Column) -> Column:
        def score(rest: Column) -> Column:
            run = F.array_distinct(F.concat(F.split(t.opening, " "), F.slice(F.split(F.trim(rest), " "), 1, t.length)))
            return F.struct(bound(run, lambda words: weights.cosine(words, t)).alias("score"), t.licence.alias("licence"))

        return F.transform(F.slice(F.split(text, t.opening), 2, 1 << 30), score)

    alike = F.flatten(F.transform(F.filter(known, lambda t: F.contains(text, t.opening)), scores))
    return F.array_max(F.filter(alike, lambda n: n.score >= LEAST_COSINE))


def notice(statement: Column) -> Column:
    """``(named, score, licence)`` of the notice most like a run of the statement's words. More
    words in a licence's name go first: they tell it from others of its family."""
    weights = Weights([plain(wording) for *_, wording in NOTICES])
    rows = [{"licence": i, "names": plain(name), **weights.template(plain(wording))} for i, name, wording in NOTICES]
    known = literal(rows, "licence: string, names: array<string>, words: array<string>, weight: double")

    def best(n: Column, words: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.array_contains(n.words, words[i - 1]))
        size = F.size(n.words)
        lengths = F.array(*(F.ceil(size * share).cast("int") for share in (0.25, 0.5, 1, 1.25)))
        runs = F.flatten(F.transform(starts, lambda i: F.transform(lengths, lambda k: F.array_distinct(F.slice(words, i, k)))))
        complete = F.filter(runs, lambda run: F.size(F.array_except(n.names, run)) == 0)
        score = F.array_max(F.transform(complete, lambda run: weights.cosine(run, n)))
        return F.struct(F.size(n.names).alias("named"), score.alias("score"), n.licence.alias("licence"))

    def of(words: Column) -> Column:
        fitting = F.filter(known, lambda n: F.size(F.array_except(n.names, words)) == 0)
        return F.array_max(F.filter(F.transform(fitting, lambda n: best(n, words)), lambda n: n.score >= LEAST_COSINE))

    return bound(F.split(normal(statement), " "), of)


def about_licences(text: Column) -> Column:
    return reduce(operator.or_, (F.lower(text).contains(phrase) for phrase in ABOUT_LICENCES))


def own_licence(text: Column, html: bool) -> Column:
    """``(score, licence)`` of the text's own licence; null if it has none. Equal notices go to the
    later licence by name."""
    visible = text
    if html:
        visible = F.regexp_replace(F.regexp_replace(text, r"(?is)<(script|style)\b.*?</\1>", "\n\n"), INLINE_TAG, "")
        visible = F.regexp_replace(visible, r"<[^>]*>", "\n\n")
    declared = F.regexp_extract(visible, SPDX, 1)
    identifier = F.when(declared != "", F.struct(F.lit(1.0).alias("score"), declared.alias("licence")))
    statements = F.filter(F.split(visible, STATEMENT_END), about_licences)
    noticed = bound(
        F.array_max(F.transform(statements, notice)),
        lambda n: F.when(n.isNotNull(), F.struct(n.score.alias("score"), n.licence.alias("licence"))),
    )
    found = F.coalesce(identifier, bound(normal(visible), whole_licence), noticed)
    # Most texts speak of no licence at all and need no more than this test.
    return F.when(about_licences(text), found)


def find_licences(files: DataFrame, file_id: str, path: Column, text: str, html: bool = False) -> DataFrame:
    """Each file's ``licence``, the cosine ``score`` of the notice, and in ``licensed_by`` the path
    that holds it: the file's own, or the licence file it inherits from. All three are null
    for files without any, a null or empty text has no notice, and a null path inherits nothing.
    Repeated rows are judged alike and all returned. Among a directory's licence files the
    best notice counts; equal ones go to the later licence and path by name.
    """
    judged = files.select(F.col(quoted(file_id)), path.alias("path"), own_licence(F.col(quoted(text)), html).alias("own"))
    own = stored(judged, "licences")  # read three times below, and far smaller than the texts
    notice = F.struct("own.score", "own.licence", F.col("path").alias("licensed_by"))
    folder = F.regexp_extract("path", r"(?s)^.*/", 0)
    granted = (
        own.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE))
        .groupBy(folder.alias("folder"))
        .agg(F.max(notice).alias("grant"))
    )
    # Every folder under which something without a notice lies, and the nearest grant above it:
    # folders are far fewer than files, and each has few above it.
    parts = F.split("folder", "/")
    above = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")),
    )
    bare = own.where(F.col("own").isNull()).select(folder.alias("folder")).where("folder != ''").distinct()
    inherited = (
        bare.select(F.col("folder").alias("below"), F.explode(above).alias("folder"))
        .join(granted, "folder")
        .groupBy("below")
        .agg(F.max_by("grant", F.length("folder")).alias("grant"))
    )
    # Files with a notice of their own look for none: their key is null.
    key = F.when(F.col("own").isNull(), folder)
    found = own.withColumn("below", key).join(inherited, "below", "left")
    return found.select(quoted(file_id), "path", F.coalesce(F.when(F.col("own").isNotNull(), notice), "grant").alias("n")).select(
        quoted(file_id), "path", "n.licence", "n.score", "n.licensed_by"
    )


def page_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's licence, its own or that of the site folder above it."""
    host, path = host_and_path(F.col("url"))
    return find_licences(read(spark, tables_dir, "pages"), "page_id", F.concat(host, path), "html", html=True)
