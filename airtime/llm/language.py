"""Language of a text, judged word by word.

A known word counts with its relative frequency in each language. An unknown word falls
back to its character n-grams: the longest ones (with the word's ends marked) of which the
model knows any, averaged. The text's language has the best mean over all words.

The model is fitted on a sample of labelled rows, stratified by language and bounded by
``SAMPLE_ROWS``, and keeps all words and n-grams of the sample. So it grows with the number of
languages, not with the table, and every task can hold it. Prediction reads whole texts.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.llm.rows import quoted, read, with_result

SAMPLE_ROWS = 2_000  # labelled rows per language, about
LONGEST = 4
UNSEEN = 7.0  # -log10 of the frequency given to what a language lacks
UNDETERMINED = "und"
REMEMBERED = 1 << 17  # unknown words remembered between texts of a task: speed only


def _letters() -> Callable[[str], list[str]]:
    """Finds words: letters, and the marks that belong to them, such as vowel signs."""

    every = [(c, unicodedata.category(c)) for c in map(chr, range(sys.maxunicode + 1))]

    def of(*kinds: str) -> list[str]:
        return [c for c, kind in every if kind.startswith(kinds)]

    def any_of(characters: list[str]) -> str:
        new = [i for i, c in enumerate(characters) if not i or ord(c) - 1 != ord(characters[i - 1])]
        runs = zip(new, [*new[1:], len(characters)])
        return "".join(f"{re.escape(characters[a])}-{re.escape(characters[b - 1])}" for a, b in runs)

    exact = re.compile(f"[{any_of(of('L'))}][{any_of(of('L', 'M'))}]*").findall
    # Python's own letters are several times faster to find. They split words at marks and take
    # fractions and the like for letters, so they serve texts without either.
    plain, unlike = re.compile(r"[^\W\d_]+").findall, frozenset(of("M", "Nl", "No"))
    return lambda text: (plain if text.isascii() or unlike.isdisjoint(text) else exact)(text)


letters = _letters()


def grams(word: str, n: int) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> pa.Table:
    """The model: ``n, gram, lang, share``, sorted by gram, where n = 0 stands for whole words and the
    share is that of all words or n-grams in the language's sample."""
    rows = labelled.select(F.col(quoted(text)).alias("text"), F.col(quoted(lang)).alias("lang")).dropna()
    sizes = rows.groupBy("lang").count().collect()
    sample = rows.sampleBy("lang", {r["lang"]: min(1.0, SAMPLE_ROWS / r["count"]) for r in sizes}, seed=7)

    def count(batches):
        words = Counter()
        for batch in batches:
            for value, language in zip(batch.column(0), batch.column(1).to_pylist()):
                words.update((language, word) for word in letters(value.as_py().lower()))
        counts = Counter()
        for (language, word), times in words.items():
            counts[language, 0, word] += times
            for n in range(1, LONGEST + 1):
                for gram in grams(word, n):
                    counts[language, n, gram] += times
        if counts:
            columns = [*zip(*counts), counts.values()]
            kinds = pa.string(), pa.int32(), pa.string(), pa.int64()
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, names=["lang", "n", "gram", "count"])

    counted = sample.mapInArrow(count, "lang string, n int, gram string, count bigint")
    total = counted.groupBy("lang", "n", "gram").agg(F.sum("count").alias("count"))
    share = F.col("count") / F.sum("count").over(Window.partitionBy("lang", "n"))
    return total.withColumn("share", share).orderBy("n", "gram", "lang").select("n", "gram", "lang", "share").toArrow()


class Identifier:
    def __init__(self, model: pa.Table):
        names = pc.unique(model["lang"]).sort()
        self.languages = names.to_pylist()
        # A gram has a row for each language that knows it: what it takes off the language's cost.
        self.language = np.array(pc.index_in(model["lang"], value_set=names), int)
        self.gain = UNSEEN - np.minimum(UNSEEN, -np.log10(model["share"].to_numpy()))
        # Where each gram's rows begin; they end at the next gram's.
        n, gram = model["n"].to_numpy(), model["gram"].combine_chunks()
        new = np.ones(len(gram), bool)
        new[1:] = (n[1:] != n[:-1]) | np.asarray(pc.not_equal(gram[1:], gram[:-1]))
        self.starts = np.append(np.flatnonzero(new), len(gram))
        self.grams: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
        for i, (size, text) in enumerate(zip(n[new].tolist(), gram.filter(pa.array(new)).to_pylist())):
            self.grams[size][text] = i
        self.unknown: dict[str, list[int]] = {}

    def found(self, word: str) -> list[int]:
        """The longest n-grams of an unknown word that the model knows."""
        if word not in self.unknown:
            if len(self.unknown) > REMEMBERED:
                self.unknown.clear()
            by_length = ([self.grams[n][g] for g in grams(word, n) if g in self.grams[n]] for n in range(LONGEST, 0, -1))
            self.unknown[word] = next(filter(None, by_length), [])
        return self.unknown[word]

    def identify(self, text: str | None) -> dict:
        words = Counter(letters((text or "").lower()))
        if not words or not self.languages:
            return {"lang": UNDETERMINED, "score": 0.0}
        at, weight, known = [], [], self.grams[0]
        for word, times in words.items():
            if word in known:
                at.append(known[word])
                weight.append(times)
            elif found := self.found(word):
                at += found
                weight += [times / len(found)] * len(found)
        # -log10 of the text's likelihood in each language, all rows of all its grams at once.
        first, end = self.starts[np.array(at, int)], self.starts[np.array(at, int) + 1]
        count = end - first
        rows = np.repeat(end - count.cumsum(), count) + np.arange(count.sum())
        gains = self.gain[rows] * np.repeat(weight, count)
        total = UNSEEN * words.total() - np.bincount(self.language[rows], gains, len(self.languages))
        best = int(total.argmin())
        return {"lang": self.languages[best], "score": float(1 / (10.0 ** (total[best] - total)).sum())}


def identify(
    docs: DataFrame, model: pa.Table, text: str = "text", out: str = "language", keep=None
) -> DataFrame:
    """Column ``out`` for each row: the text's language and the share (0 to 1) that it holds of
    all languages' likelihood. ``und`` and 0 for a null text, one without letters, and when the
    model knows no language; equal languages go by name."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    kind = "struct<lang: string, score: double>"
    return with_result(docs, text, out, kind, lambda: Identifier(held.value).identify, keep)


def held_out_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its predicted language. A quarter of the documents, by a checksum of the
    id, is held out: the model never learns from them."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.where(~held_out))
    return identify(docs, model, keep=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
