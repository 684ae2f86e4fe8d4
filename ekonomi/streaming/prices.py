"""The price ingest as a checkpointed file stream.

Monthly price files land in a folder one at a time, in name order. Each
micro-batch takes the files that have landed (up to a limit). Rows dated on or before the start mark are
ignored; a row is late, and dropped, when its date is earlier than the
latest date seen in earlier files minus the lateness allowance; keys (date,
premise, item) are emitted once. Output is appended to a month-partitioned
price_records table.

Spark's own event-time watermark filters late rows with the watermark of
the batch before (it trails one file behind), so the allowance is applied
in a ``foreachBatch`` sink instead: the latest date seen so far is kept in a
small state table beside the checkpoint, one row per batch, and each
file's cut inside a batch also counts the files before it by name. Each batch
removes keys already stored by looking only at target partitions inside the
lateness window, appends its rows, then records its latest date. A batch
replayed after a crash finds its rows already stored and adds nothing, so a
restart from the checkpoint never emits a key twice.

Batch and stream differ on purpose: the stream keeps the first row to arrive
in its file rather than the first in file order across files, and it accepts
rows that are late but within the allowance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import utc_midnight
from ..operators.cleaning import dedup_first_by_file
from ..sinks.tables import PRICE_RECORDS, table_exists, write_table

LANDED_SCHEMA = "src_pos bigint, date date, premise_code bigint, item_code bigint, price double"
KEYS = ["date", "premise_code", "item_code"]
STATE_SCHEMA = "batch_id bigint, latest_date date"


def landed_files(
    spark: SparkSession, landing_dir: str, schema: str = LANDED_SCHEMA, files_per_batch: int = 64
) -> DataFrame:
    """Streaming rows of the landing folder, oldest files first, up to ``files_per_batch`` per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", "*.parquet")
        .parquet(landing_dir)
    )


def latest_seen(spark: SparkSession, state_path: str, batch_id: int) -> dt.date | None:
    """Latest date seen in batches before ``batch_id`` (a single aggregated value)."""
    if not table_exists(spark, state_path):
        return None
    state = spark.read.parquet(state_path).where(F.col("batch_id") < batch_id)
    return state.agg(F.max("latest_date")).first()[0]


class PriceBatchWriter:
    """foreachBatch sink applying the start mark, the lateness allowance and key dedup.

    A batch may hold several files. Each file's cut is the latest date seen in
    files before it (earlier batches, then earlier names in this batch) minus
    the allowance, so the result is the same however files are grouped into
    batches.
    """

    def __init__(self, target: str, state_path: str, start_mark: dt.date | None, lateness_days: int):
        self.target, self.state_path = target, state_path
        self.start_mark, self.lateness = start_mark, dt.timedelta(days=lateness_days)
        # Latest date after the batch that was last completed in this run; read
        # from the state table after a restart or when a batch is replayed.
        self._seen: tuple[int, dt.date | None] | None = None

    def _latest_before(self, spark: SparkSession, batch_id: int) -> dt.date | None:
        if self._seen is not None and self._seen[0] == batch_id - 1:
            return self._seen[1]
        return latest_seen(spark, self.state_path, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = self._latest_before(spark, batch_id)
        rows = batch.withColumn("_file", F.input_file_name())
        # One row per file of the batch: its latest date and its cut.
        per_file = rows.groupBy("_file").agg(F.max("date").alias("_latest"))
        before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.max("_latest").over(before)
        if seen is not None:
            earlier = F.greatest(earlier, F.lit(seen))
        cuts = per_file.select("_file", "_latest", F.date_sub(earlier, self.lateness.days).alias("_cut")).persist()
        summary = cuts.agg(
            F.max("_latest").alias("latest"), F.min("_cut").alias("floor"), F.count("_cut").alias("with_cut"), F.count("*").alias("files")
        ).first()
        kept = rows.join(F.broadcast(cuts.select("_file", "_cut")), "_file")
        if self.start_mark is not None:
            kept = kept.where(F.col("date") > F.lit(self.start_mark))
        kept = kept.where(F.col("_cut").isNull() | (F.col("date") >= F.col("_cut")))
        first = dedup_first_by_file(kept, KEYS, "_file", "src_pos", ["price"]).withColumn("day", F.col("date"))
        first = first.withColumn("date", utc_midnight("day"))
        if table_exists(spark, self.target):
            stored = spark.read.parquet(self.target)
            # A file without a cut may hold rows of any month from the start mark on.
            floor = summary["floor"] if summary["with_cut"] == summary["files"] else self.start_mark
            if floor is not None:
                stored = stored.where(F.col("month") >= F.lit(floor.replace(day=1)))
            first = first.join(stored.select(*KEYS), KEYS, "left_anti")
        write_table(first, PRICE_RECORDS, self.target, "append", "day")
        cuts.unpersist()
        latest = summary["latest"]
        if latest is not None:
            spark.createDataFrame([(batch_id, latest)], STATE_SCHEMA).write.mode("append").parquet(self.state_path)
        newest = max(d for d in (seen, latest) if d is not None) if (seen or latest) else None
        self._seen = (batch_id, newest)


def stream_prices(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    start_mark: dt.date | None,
    lateness_days: int = 31,
    files_per_batch: int = 64,
) -> StreamingQuery:
    """Process every file available now into ``target_dir``, then stop."""
    writer = PriceBatchWriter(target_dir, f"{checkpoint_dir}/latest_seen", start_mark, lateness_days)
    query = (
        landed_files(spark, landing_dir, files_per_batch=files_per_batch)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{checkpoint_dir}/offsets")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
