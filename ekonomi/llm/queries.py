"""Corpus reports over a folder of tables: each applies one operator to a whole table.

The folder holds ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``labels`` as Parquet. Every function takes the session and the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .byte_pairs import decode_ids, default_ranks, encode_texts
from .decontamination import benchmark_passages
from .language import fit_languages, fold, identify_languages
from .near_copies import near_copies
from .packing import default_tokenizer, pack, token_pieces
from .pivots import similar_vectors
from .repeated_passages import remove_repeats
from .shards import mixture_shards
from .stored import stored
from .templates import drop_recurring_lines
from .toxicity import fit_toxicity, labelled_texts, score_toxicity
from .warc import read_archives, write_archives
from .whitening import whiten

N_SHARDS = 40
SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, tables, "documents")
    held_out = fold("doc_id", 4) == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, directly or over others."""
    found = near_copies(_table(spark, tables, "documents"), n_words=3, percent=85)
    return found.withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Documents in shards of equal row counts and equal mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return mixture_shards(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return similar_vectors(_table(spark, tables, "embeddings")).withColumnRenamed("id", "vec_id")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = _table(spark, tables, "documents")
    held_out = fold("doc_id", 5) == 0
    learning = docs.where(~held_out)
    languages = fit_languages(learning)
    labels = _table(spark, tables, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit_toxicity(labelled_texts(learning.select("doc_id", "text"), labels), languages)
    return score_toxicity(docs, model, languages).select(
        F.col("id").alias("doc_id"), fold("id", 5).eqNullSafe(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenised documents packed into sequences of 2,048 tokens."""
    pieces = token_pieces(_table(spark, tables, "documents"), default_tokenizer(), SEQUENCE_TOKENS)
    return pack(stored(pieces, "pieces"), SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages written to WARC archives and read back, with what each record turned out to be."""
    path = work_dir(spark, "archives")
    write_archives(_table(spark, tables, "pages"), path, date="2027-01-10T00:00:00Z")
    return read_archives(spark, path).select(
        F.expr("try_cast(split_part(record_id, ':', 3) as long)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(split_part(refers_to, ':', 3) as long)").alias("refers_to"), "complete",
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, with where they stand and how similar they are."""
    found = benchmark_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document once passages of 20 words that occurred before are removed."""
    found = remove_repeats(_table(spark, tables, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-pair ids of every document and the text they decode to, as lengths and digests."""
    ranks = default_ranks()
    encoded = decode_ids(encode_texts(_table(spark, tables, "documents"), ranks), ranks)
    return encoded.select(
        F.col("id").alias("doc_id"), F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding along the 16 principal components, each scaled to variance 1."""
    found = whiten(_table(spark, tables, "embeddings"))
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.expr("try_cast(deviation as long)"))
