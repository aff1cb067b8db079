"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept, written as Parquet in between:
documents of poor quality go, one document of each near-duplicate group stays,
documents that hold benchmark items go, personal data is redacted, and the rest is
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.common import corpus_table, row_key
from citystream.llm.leaks import find_leaks
from citystream.llm.packing import pack_documents
from citystream.llm.private import redact
from citystream.llm.quality import fit_quality, quality_score
from citystream.llm.simhash import near_duplicates
from citystream.llm.tokens import tokenizer_file
from citystream.session import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more; null texts are scored as empty ones."""
    labels = corpus_table(spark, data_dir, "labels")
    return docs.filter(quality_score(docs, fit_quality(docs, labels)) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows that repeat an id count as one document, with the text that sorts first (null
    before all).  One without an id stands under a key made from its text, below all ids.
    """
    keyed = docs.withColumn("__key", row_key())
    groups = near_duplicates(keyed, id_col="__key")
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("__key"))
    one = F.min_by(F.struct(*docs.columns), F.struct("text")).alias("row")
    return keyed.join(first, "__key", "left_semi").groupBy("__key").agg(one).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_leaks(docs, corpus_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("__key")).distinct()
    return docs.withColumn("__key", row_key()).join(found, "__key", "left_anti").select(*docs.columns)


def redact_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars brought up to date."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("personal data", redact_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; tables in between go to the shared checkpoint folder."""
    docs = corpus_table(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{spark.sql('SELECT uuid()').first()[0]}"
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        docs.write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
