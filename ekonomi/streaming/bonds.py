"""The current bond quotes, kept up to date as feed responses arrive.

Responses for a day can arrive in any order, and a later revision of the day
replaces the quotes of an earlier one, also those it no longer lists. Spark
keeps each day's newest revision as the state of a streaming aggregation. Every
batch hands on the days that it touched, and these days are replaced in the
table of current quotes, which is plain Parquet partitioned by month.

A batch that is replayed after a stop replaces the same days by the same
quotes. Days come from the calendar, so state and table stay small however
often a day is fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import work_dir
from ..sinks.tables import CURRENT_QUOTES, conform, create_table
from ..sources.feed import flatten_records, gate_on_securities, parse_responses
from ..sources.tables import table_path

RESPONSES = "fetch_id bigint, request_date date, fetched_at timestamp, status int, body string"


def newest_revisions(responses: DataFrame) -> DataFrame:
    """Of every day's usable fetches the one whose update stamp is the latest text.

    Equal stamps go by the time of the fetch, then by its id. A missing stamp comes first.
    """
    usable = gate_on_securities(parse_responses(responses))
    revision = F.struct(F.col("feed.meta.last_updated").alias("last_updated"), "fetched_at", "fetch_id")
    newest = F.max_by(F.struct("fetch_id", "parsed", "feed"), revision)
    return usable.groupBy("request_date").agg(newest.alias("newest")).select("request_date", "newest.*")


def replace_days(revisions: DataFrame, path: str) -> None:
    """Put the quotes of the given days' revisions in place of what the table holds for these days."""
    spark, month = revisions.sparkSession, CURRENT_QUOTES.partitioning.name
    # Kept first: the batch is computed once, and a lost executor can't take it along.
    batch = work_dir(spark, "bond_batches")
    conform(flatten_records(revisions, ["request_date", "fetch_id"]), CURRENT_QUOTES).write.parquet(batch)
    quotes = spark.read.parquet(batch)
    days = quotes.select("request_date").distinct()
    # One value for each month, so bounded by the calendar.
    months = [r[0] for r in days.select(F.trunc("request_date", "month")).distinct().collect()]
    if months:
        stored = spark.read.parquet(path).where(F.col(month).isin(months)).select(*CURRENT_QUOTES.columns)
        merged = stored.join(F.broadcast(days), "request_date", "anti").unionByName(quotes)
        merged = merged.withColumn(month, F.trunc("request_date", "month")).repartition(month)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(month).parquet(path)


def stream_current_quotes(
    spark: SparkSession, responses_path: str, table: str, checkpoint: str, files_per_batch: int = 64
) -> StreamingQuery:
    """Bring the table of current quotes up to date with all responses available now, then stop.

    ``responses_path`` is a Parquet dataset to which files with fetched
    responses are added. Started again with the same ``checkpoint``, the
    stream reads only what is new.
    """
    create_table(spark, CURRENT_QUOTES, table)
    responses = spark.readStream.schema(RESPONSES).option("maxFilesPerTrigger", files_per_batch).parquet(responses_path)
    query = (
        newest_revisions(responses)
        .writeStream.outputMode("update")
        .foreachBatch(lambda revisions, _: replace_days(revisions, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_current_quotes(spark: SparkSession, table: str) -> DataFrame:
    """The current quotes of every day."""
    return spark.read.parquet(table).select(*CURRENT_QUOTES.columns)


def stream_bond_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the whole fetch log into a new table of current quotes and read it back."""
    base = work_dir(spark, "bond_stream")
    # As a pattern, since a stream takes a plain path for a folder and the log may be one file.
    log = table_path(tables_dir, "{bond_responses}")
    stream_current_quotes(spark, log, f"{base}/quotes", f"{base}/checkpoint")
    return read_current_quotes(spark, f"{base}/quotes")
