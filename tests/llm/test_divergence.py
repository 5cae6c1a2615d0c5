"""Source divergence against a plain count of every term in every source."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airtime.llm import divergence as D

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
SCHEMA = "text string, lang string, source string, n int, value string"


def by_hand(docs, least, top):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in docs:
        words = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        seen[lang or ""].update({*words})
    rows = set()
    for lang, source in counts:
        kept = [t for t, n in seen[lang].items() if n >= least]
        like = {s: c for (other, s), c in counts.items() if other == lang}
        whole = sum(like.values(), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p = shares(like[source])

        def value(q, terms):
            return sum((p[t] - q[t]) * (p[t] - q[t]) // q[t] for t in terms)

        pairs = [(-value(shares(like[s]), kept), s.encode()) for s in like if s != source]
        q = shares(whole)
        terms = [(-value(q, [t]), t.encode()) for t in kept if like[source][t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            rows |= {(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return rows


# Invented texts: nulls, no terms, other scripts, repeated rows, ties, and columns named like the result's.
DOCS = [
    ("The cat, the DOG; the cat", "en", "a", 1, "x"),
    ("the cat a dog Ärger ärger", "en", "b", 1, "x"),
    ("the cat a dog Ärger ärger", "en", "b", 1, "x"),
    ("the bird\tthe cat", "en", None, 1, None),
    (None, "en", "c", None, "x"),
    ("12 -- 34", "en", "d", 1, "x"),
    ("solo", "fr", "a", 1, "x"),
    ("猫 犬 猫 cat", None, "a", 1, "x"),
    ("猫 犬 犬", None, "b", 1, "x"),
]


@pytest.mark.parametrize("least, top", [(1, 2), (2, 200), (3, 200)])
def test_divergence_equals_plain_counts(spark, least, top):
    got = D.divergence(spark.createDataFrame(DOCS, SCHEMA), least_docs=least, top_terms=top)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len({*rows}) and {*rows} == by_hand(DOCS, least, top)


def test_many_sources_and_counts_need_several_products(spark, monkeypatch):
    docs = [(" ".join(f"{chr(97 + t)} " * ((t * s) % 7) for t in range(20)), "en", f"s{s}", 1, "") for s in range(9)]
    monkeypatch.setattr(D, "GROUPS", 4)
    monkeypatch.setattr(D, "COLUMNS", 8)
    got = D.divergence(spark.createDataFrame(docs, SCHEMA))
    assert {tuple(r) for r in got.collect()} == by_hand(docs, 3, 200)


def test_an_empty_table_gives_no_rows(spark):
    assert D.divergence(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 50])
def test_long_texts_are_split_between_terms(monkeypatch, piece):
    monkeypatch.setattr(D, "PIECE", piece)
    text = "one, TWO threeéthree   four-five " * 3 + "x" * 40
    assert D.term_counts(text.encode()) == Counter(t.encode() for t in TERM.findall(text.translate(LOWER)))


def test_query_covers_every_source(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = D.source_divergence(spark, sf001)
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"),
                            ("value", "bigint"), ("rank", "int")]
    groups = docs.select(F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))).distinct()
    assert found.where("part = 'pair'").select("lang", "source").distinct().count() == groups.count()
