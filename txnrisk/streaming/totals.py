"""Per-account totals kept up to date while transfers arrive as a stream.

Transfers are read with Structured Streaming from a folder of files, oldest
first. Every row counts however late it arrives: the aggregation has no
watermark, so its state holds one row per account (kept in the state store,
partitioned by account). Each micro-batch emits the accounts whose totals
changed (``update`` mode) and upserts them into an output table.

Exactly-once: offsets and state are committed in the checkpoint folder, and
the sink writes each micro-batch into its own ``batch_id=<n>`` partition,
replacing any partial output of an earlier attempt of the same batch. A
restart replays at most the last uncommitted batch and rewrites the same
partition, so no row is lost or counted twice. Readers take the newest row of
each account (merge on read). Merging the batches now and then keeps reads from
growing with the age of the stream.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from txnrisk.operators.graph import ALERT, alert_peers, flag_peers
from txnrisk.operators.legs import to_legs
from txnrisk.sources.io import TRANSFER_COLUMNS, read_options, typed_columns, with_empty_text

c = F.col

ACCOUNT_TOTALS_SCHEMA = StructType([
    StructField("acct", StringType()), StructField("send_count", LongType()),
    StructField("recv_count", LongType()), StructField("total_send_amt", DoubleType()),
    StructField("total_recv_amt", DoubleType()), StructField("last_day", IntegerType())])
ALERT_EXPOSURE_SCHEMA = StructType([
    StructField("acct", StringType()), StructField("alert_send_count", LongType()),
    StructField("alert_recv_count", LongType()), StructField("alert_send_amt", DoubleType()),
    StructField("alert_recv_amt", DoubleType())])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.isFile(hpath)


def read_transfer_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                         files_per_batch: int | None = 1) -> DataFrame:
    """A stream of typed transfers from the files under ``path``, oldest first.

    ``path`` is normally a folder that new files land in; a single file is
    streamed by watching its folder for that file name only. A micro-batch takes
    ``files_per_batch`` files, or with None all that wait.
    """
    options = read_options(fmt)
    schema = spark.read.format(fmt).options(**options).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema).options(**options).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder
    raw = reader.load(path)
    if fmt == "csv":
        raw = with_empty_text(raw)
    return raw.select(*typed_columns(raw, TRANSFER_COLUMNS))


def account_totals_updates(transfers: DataFrame) -> DataFrame:
    """Running per-account leg counts, money totals and last active day."""
    legs = to_legs(transfers)
    return (legs.groupBy("acct")
            .agg(F.count_if(c("is_send")).alias("send_count"),
                 F.count_if(~c("is_send")).alias("recv_count"),
                 F.coalesce(F.sum(F.when(c("is_send"), c("amt"))), F.lit(0.0))
                 .alias("total_send_amt"),
                 F.coalesce(F.sum(F.when(~c("is_send"), c("amt"))), F.lit(0.0))
                 .alias("total_recv_amt"),
                 F.max("day").alias("last_day")))


def alert_exposure_updates(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Running per-account counts and money of legs whose peer is an alert account.

    The alert list is a static table joined to each micro-batch.
    """
    legs = flag_peers(to_legs(transfers), alert_peers(alerts)).where(c("peer_kind") == ALERT)
    return (legs.groupBy("acct")
            .agg(F.count_if(c("is_send")).alias("alert_send_count"),
                 F.count_if(~c("is_send")).alias("alert_recv_count"),
                 F.coalesce(F.sum(F.when(c("is_send"), c("amt"))), F.lit(0.0))
                 .alias("alert_send_amt"),
                 F.coalesce(F.sum(F.when(~c("is_send"), c("amt"))), F.lit(0.0))
                 .alias("alert_recv_amt")))


class UpsertTable:
    """A table upserted by account, one partition per micro-batch.

    Merged batches lie beside it, in ``<path>-merged``. Nothing is deleted:
    batches up to the last merge are just not read any more.
    """

    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed rows; a replay rewrites the same partition."""
        (batch.select(*[c(f.name).cast(f.dataType) for f in self.schema.fields])
         .write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}"))

    def _batches(self, spark: SparkSession) -> DataFrame:
        schema = StructType(list(self.schema.fields) + [StructField("batch_id", LongType())])
        return spark.read.schema(schema).parquet(self.path)

    def _last_merge(self, spark: SparkSession) -> tuple[int, str | None]:
        """The last batch of the newest merge, and where the merged rows are."""
        try:
            merges = spark.read.schema("batch_id long, folder string").parquet(f"{self.path}-merges")
            return tuple(merges.orderBy(F.desc("batch_id")).first() or (-1, None))
        except AnalysisException:  # nothing has been merged yet
            return -1, None

    def merge_batches(self, spark: SparkSession) -> None:
        """Write the current table once, so that reads start from there. No stream may be running."""
        last = self._batches(spark).agg(F.max("batch_id")).first()[0]
        if last is None or last <= self._last_merge(spark)[0]:
            return
        folder = f"{self.path}-merged/{uuid.uuid4().hex}"
        self.read(spark).write.parquet(folder)
        done = spark.createDataFrame([(last, folder)], "batch_id long, folder string")
        done.coalesce(1).write.mode("append").parquet(f"{self.path}-merges")

    def read(self, spark: SparkSession) -> DataFrame:
        """Current table: the newest row of each account."""
        upto, folder = self._last_merge(spark)
        rows = self._batches(spark).where(c("batch_id") > upto)
        if folder:
            merged = spark.read.schema(self.schema).parquet(folder)
            rows = rows.unionByName(merged.withColumn("batch_id", F.lit(upto)))
        value = F.struct(*[c(f.name) for f in self.schema.fields if f.name != "acct"])
        latest = rows.groupBy("acct").agg(F.max_by(value, c("batch_id")).alias("_v"))
        return latest.select("acct", "_v.*")


def run_upserts(updates: DataFrame, table: UpsertTable, checkpoint: str, *,
                available_now: bool = True, processing_time: str | None = None,
                query_name: str | None = None) -> StreamingQuery:
    """Start the stream that upserts ``updates`` into ``table``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running on ``processing_time`` triggers.
    """
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(table.write_batch))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_completion(updates: DataFrame, table: UpsertTable, checkpoint: str) -> None:
    """Process every available file, then stop; raises if the stream failed."""
    query = run_upserts(updates, table, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
