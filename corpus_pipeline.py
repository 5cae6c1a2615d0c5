"""From raw documents to token ids, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with their
columns; the last adds token ids. Between stages the documents are written and read again, so
that a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm import contamination, credentials, language, near_copies, tokens
from airtime.llm.rows import quoted, read, stored, unused

LEAST_SCORE = 0.5  # a language that holds less than half of the likelihood isn't known


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language can't be told (no text or letters, or no language ahead of all
    others together), and fills in missing language labels."""
    out = unused(docs, "language")
    judged = language.identify(docs, language.fit(docs), out=out)
    told, score = F.col(quoted(out))["lang"], F.col(quoted(out))["score"]
    kept = judged.where((told != language.UNDETERMINED) & (score >= LEAST_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", told)).select(*map(quoted, docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies. Documents without a text
    or an id have no copies and stay."""
    copies = near_copies.near_copies(docs).where("id != component").select(F.col("id").alias("doc_id"))
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(*map(quoted, docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    out = unused(docs, "leak")
    judged = contamination.find_leaks(docs, read(spark, tables_dir, "benchmark"), out=out)
    return judged.where(F.size(F.col(quoted(out))["hit"]) == 0).select(*map(quoted, docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials by a mark."""
    clean = credentials.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*map(quoted, docs.columns))


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds each text's token ids (little-endian unsigned 32-bit integers), their number, and
    whether they decode to the same text. Columns that have these names already are replaced."""
    ranks = tokens.rank_file()
    kept = [c for c in docs.columns if c.lower() not in ("ids", "n_tokens", "intact", "decoded")]
    decoded = tokens.decode(tokens.encode(docs.select(*map(quoted, kept)), ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    count = (F.octet_length("ids") / 4).cast("bigint")
    return decoded.select(*map(quoted, kept), "ids", count.alias("n_tokens"), same.alias("intact"))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
