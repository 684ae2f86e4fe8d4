"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ekonomi.llm.decontamination import benchmark_passages
from ekonomi.llm.language import UNDETERMINED, fit_languages, identify_languages
from ekonomi.llm.near_copies import near_copies
from ekonomi.llm.packing import default_tokenizer, pack, token_pieces
from ekonomi.llm.stored import stored
from ekonomi.llm.templates import drop_recurring_lines
from ekonomi.operators.joins import broadcast_if_small

SEQUENCE_TOKENS = 2048


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in ``ids`` (column ``id``)."""
    unwanted = broadcast_if_small(stored(ids.distinct(), "unwanted"))
    return docs.join(unwanted, docs["doc_id"] == unwanted["id"], "anti")


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language; those without one on record get the one identified."""
    found = identify_languages(docs, fit_languages(docs), docs.columns).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    cleaned = drop_recurring_lines(docs)
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of near-copies, the one with the smallest id."""
    return _without(docs, near_copies(docs).where("not kept").select("id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return _without(docs, benchmark_passages(docs, benchmark).select("id"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token pieces with their place in a training sequence."""
    pieces = stored(token_pieces(docs, default_tokenizer(), SEQUENCE_TOKENS), "pieces")
    return pack(pieces, SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_boilerplate),
    ("near-copy removal", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables), "corpus")
    return docs
