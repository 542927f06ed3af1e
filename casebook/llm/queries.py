"""The corpus operators applied to whole tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.byte_bpe import encode_texts, read_ranks
from casebook.llm.decontaminate import mark_contaminated
from casebook.llm.fingerprints import similar_fingerprints
from casebook.llm.infilling import fill_in_middle, restore_text
from casebook.llm.near_duplicates import near_duplicates
from casebook.llm.packing import pack_tokens
from casebook.llm.periodic import collapse_runs
from casebook.llm.pseudonyms import pseudonymize
from casebook.llm.quality import score_quality
from casebook.llm.repeated_lines import remove_repeated_lines
from casebook.llm.secrets import credential_examples, find_secrets
from casebook.llm.sharding import assign_shards
from casebook.llm.vector_search import top_inner_products
from casebook.sources import scan_table

SHARDS = 40
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The first id that the vocabulary leaves free.
END_OF_TEXT = 50256
#: Names the setting with the secret key of the pseudonyms.
PSEUDONYM_KEY = "casebook.pseudonym.key"


def vocabulary_path() -> str:
    """The rank file of the production vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of the same mixture and, up to one row, the same length."""
    dealt = assign_shards(scan_table(spark, data_dir, "documents"), SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles."""
    groups = near_duplicates(scan_table(spark, data_dir, "documents"), words_each=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others of highest inner product."""
    return top_inner_products(scan_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return remove_repeated_lines(scan_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and how much of them."""
    marked = mark_contaminated(scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), "items_sha256", "contaminated"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data, under the key in ``casebook.pseudonym.key``, which must be set."""
    return pseudonymize(scan_table(spark, data_dir, "documents"), spark.conf.get(PSEUDONYM_KEY, ""))


def good_documents(labels: DataFrame) -> DataFrame:
    """Labels as the quality classifier takes them: good documents have good quality and aren't toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, and whether it is accepted."""
    return score_quality(scan_table(spark, data_dir, "documents"), good_documents(scan_table(spark, data_dir, "labels")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of 2048 token ids."""
    return pack_tokens(scan_table(spark, data_dir, "documents"), read_ranks(vocabulary_path()), END_OF_TEXT)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in all documents."""
    docs = scan_table(spark, data_dir, "documents")
    return find_secrets(docs, credential_examples(docs))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    return encode_texts(scan_table(spark, data_dir, "documents"), read_ranks(vocabulary_path()), with_ids=False)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in 4 bits at most."""
    return similar_fingerprints(scan_table(spark, data_dir, "documents"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the one with most repetitions, and digests of all runs and of what is left."""
    found = collapse_runs(docs)
    none = F.struct(*[F.lit(None).cast("bigint").alias(c) for c in ("start", "length", "period")])
    # Runs come by start and period, so the first of equal ones stays.  Their ratios are compared exactly.
    most = F.aggregate(
        "runs", none, lambda best, run: F.when(best.period.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut into a fill-in-the-middle example, with digests of the example and of the restored text."""
    made = fill_in_middle(scan_table(spark, data_dir, "documents").select("doc_id", "text"))
    example = F.coalesce("text", F.lit(""))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(example, 256).alias("output_sha256"), F.sha2(restore_text(example, F.col("form")), 256).alias("restored_sha256"),
    )
