"""Turns raw documents into the token ids of a training corpus.

Each stage takes the documents that the stage before it kept.  ``run`` applies all stages; a scheduler can also run
them one by one, with a table of documents between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.byte_bpe import encode_texts, read_ranks
from casebook.llm.decontaminate import mark_contaminated
from casebook.llm.near_duplicates import near_duplicates
from casebook.llm.quality import score_quality
from casebook.llm.queries import good_documents, vocabulary_path
from casebook.llm.repeated_lines import remove_repeated_lines
from casebook.sources import scan_table
from casebook.sources.scratch import scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects, such as junk and toxic texts."""
    scored = score_quality(docs, good_documents(scan_table(spark, sf_dir, "labels")), keep=docs.columns)
    return scored.filter("accepted").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes repeated runs of lines out of later documents; documents of which nothing is left go."""
    left = remove_repeated_lines(docs)
    left = left.filter((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 percent of its five-word shingles.

    Of rows that repeat id and text, also if the id is null, one stays.  All null and empty texts stay.
    """
    dropped = near_duplicates(docs).filter("not keeps").select("doc_key").distinct()
    empty = F.coalesce("text", F.lit("")) == ""
    kept = docs.filter(~empty).join(dropped, F.xxhash64("doc_id", "text") == F.col("doc_key"), "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).unionByName(docs.filter(empty))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in benchmark passages."""
    marked = mark_contaminated(docs, scan_table(spark, sf_dir, "benchmark"), keep=docs.columns)
    return marked.filter("not contaminated").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return encode_texts(docs, read_ranks(vocabulary_path()))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table of documents; each stage's result is written before the next starts."""
    docs = scan_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir).checkpoint()
