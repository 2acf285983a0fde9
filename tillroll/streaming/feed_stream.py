"""Incremental processing of the web-shop feed with Structured Streaming.

Feed files land in a folder in arrival (``delivery_id``) order and are read as a
stream with a declared schema.  Each micro-batch is handled by ``foreachBatch``:

* **Landing.**  A streaming aggregation per ``msg_id`` keeps, in the state store, the
  message's first delivery (earliest ``received_at``, then smallest ``delivery_id``)
  and the timestamps of the first and latest micro-batch that saw it.  In update mode
  a batch emits only the messages it touched, and a message is new exactly when its
  first and latest batch are this one, so a redelivery in a later batch adds nothing.
  The state holds ids and times only; the lines themselves are read from the landed
  files, limited to the ``delivery_id`` range of the batch's new messages.
* **Rejected lines.**  Messages whose line fails cleaning go to a quarantine table
  with their first failing reason.
* **Daily gold.**  Valid lines with a readable time count if their first delivery
  arrived before 00:00 on the third day after the invoice day; later ones go to a
  side table of late lines and never change a day.  The days a batch touches are
  recomputed from all counted lines of those days (an exact distinct count cannot be
  merged from daily rows) and upserted into gold, one folder per date.
* **New customers.**  A second streaming aggregation, per customer, keeps in state the
  earliest-arriving (customer, country) pair of valid lines (a tie goes to the smaller
  country) and the first and latest batch that saw the customer.  A customer first
  seen in this batch and absent from the given dimension is inserted once; the
  dimension is probed by scanning its id column against the batch's few new ids, so it
  is never shuffled.

Every table a batch writes is partitioned by the batch id and written with dynamic
partition overwrite.  A batch replayed after a failure (Spark re-runs the last uncommitted batch
with the same id, files, batch timestamp and restored state) therefore rewrites
exactly its own output: the effect on every table is exactly once.  Source progress
and the dedupe state live in the stream's checkpoint.  The state has a row per message
ever seen, so tasks keep it in RocksDB, on local disk, rather than in executor memory.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import columns as C
from tillroll.operators import cleaning, metrics
from tillroll.sources import layers

# A line is on time when its first delivery arrives before 00:00 on this day after its
# invoice day.
ALLOWED_LATENESS_DAYS = 3

# State on local disk: a batch saves only its changes, and all of an executor's stores
# share one bound of memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

STREAM_TABLES = ("messages", "rejected", "lines", "late", "gold", "new_customers")


@dataclass(frozen=True)
class FeedStreamPaths:
    """Folders of one feed stream: its checkpoint and every table it maintains, and the landed files."""

    root: str
    landing: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The feed folder as a stream, oldest files first, ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schemas.FEED)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk; what the session sets itself stays.

    A query takes these settings when it starts, and one that resumes keeps the provider
    its checkpoint was written with.
    """
    ours = {k: v for k, v in STATE_STORE.items() if spark.conf.get(k, None) is None}
    for k, v in ours.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k in ours:
            spark.conf.unset(k)


def _write_epoch(df: DataFrame, path: str, epoch: int, partition_by=("epoch",)) -> None:
    (
        df.withColumn("epoch", F.lit(epoch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def on_time(received_at: str = "received_at", ts: str = "invoice_ts", days: int = ALLOWED_LATENESS_DAYS):
    """True when the first delivery arrived before 00:00 on the ``days``-th day after the invoice day."""
    deadline = F.date_add(C.invoice_day(ts), days).cast("timestamp_ntz")
    return F.col(received_at) < deadline


_ARRIVAL_SCHEMA = "msg_id string, delivery_id bigint, received_at timestamp_ntz"
_MESSAGE_SCHEMA = _ARRIVAL_SCHEMA + ", " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in schemas.BRONZE.fields
)
_LINE_SCHEMA = (
    "msg_id string, received_at timestamp_ntz, "
    + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SILVER.fields)
)
_CUSTOMER_SCHEMA = "customer_id int, country string"


class FeedStreamJob:
    """The per-batch logic of the feed stream; ``existing_customers`` seeds the dimension."""

    def __init__(self, spark: SparkSession, paths: FeedStreamPaths, existing_customers: DataFrame | None = None):
        self.spark = spark
        self.paths = paths
        self.existing_customers = existing_customers

    def process(self, arrivals: DataFrame, epoch: int) -> None:
        """Handle one micro-batch of :func:`first_arrivals` rows."""
        spark, p = self.spark, self.paths
        fresh = arrivals.where(F.col("_first_batch") == F.col("_last_batch")).select("msg_id", "first.*")
        ids = Observation()
        fresh = fresh.observe(ids, F.min("delivery_id").alias("lo"), F.max("delivery_id").alias("hi"))
        _write_epoch(fresh, p.table("arrivals"), epoch)
        _write_epoch(self._delivered_lines(epoch, ids.get["lo"], ids.get["hi"]), p.table("messages"), epoch)
        # The landed batch is read back from its own partition: later steps reuse it
        # without recomputing, and it survives the loss of any executor.
        new = self.written("messages", _MESSAGE_SCHEMA + ", epoch bigint", f"epoch={epoch}").drop("epoch")

        rejected = new.withColumn("reason", C.reject_reason()).where(F.col("reason").isNotNull())
        _write_epoch(rejected.select("msg_id", "invoice", "quantity", "price", "reason"), p.table("rejected"), epoch)

        valid = cleaning.derive_line_columns(cleaning.keep_valid_lines(new))
        dated = valid.where(F.col("invoice_ts").isNotNull())
        late = dated.where(~on_time())
        _write_epoch(
            late.select("msg_id", C.invoice_day().alias("invoice_day"), "received_at", "line_total"),
            p.table("late"),
            epoch,
        )
        counted = dated.where(on_time()).select(*[c.split(" ")[0] for c in _LINE_SCHEMA.split(", ")])
        # Counted lines are kept by invoice month: a batch writes a few folders, and a
        # day's recompute lists only its months and skips files outside its time range.
        touched = Observation()
        _write_epoch(
            counted.observe(touched, F.collect_set(C.invoice_day()).alias("days")).withColumn("month", C.month_start()),
            p.table("lines"),
            epoch,
            partition_by=("month", "epoch"),
        )
        self._upsert_gold(epoch, touched.get["days"])

    def written(self, name: str, schema: str, *folders: str) -> DataFrame:
        """The rows in those folders of a table; ``*`` stands for any value.

        Spark lists every file below the paths it is given before it drops any by a filter,
        so a batch names its folders and doesn't slow down as the table grows.
        """
        table = self.paths.table(name)
        found = [path for folder in folders for path in layers.matching_folders(self.spark, f"{table}/{folder}")]
        if not found:  # a batch without rows leaves no folder
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", table).parquet(*found)

    def _delivered_lines(self, epoch: int, lo: int | None, hi: int | None) -> DataFrame:
        """The lines of this batch's new messages, from the landed files.

        The range of their delivery ids, ``lo`` to ``hi``, reaches the Parquet scan, and as ids
        grow with arrival, files and row groups of earlier batches are skipped.
        """
        keys = ["msg_id", "delivery_id", "received_at"]
        new = self.written("arrivals", _ARRIVAL_SCHEMA + ", epoch bigint", f"epoch={epoch}")
        landed = self.spark.read.schema(schemas.FEED).parquet(self.paths.landing)
        landed = landed.where(F.col("delivery_id").between(lo, hi)).select(*keys, F.struct(*schemas.BRONZE_COLUMNS).alias("line"))
        # One grouping finds the new deliveries' lines, null keys included, and gives one line
        # for a delivery stored twice; a join would shuffle the lines once more.
        marked = landed.unionByName(new.select(*keys, F.lit(True).alias("new")), allowMissingColumns=True)
        lines = marked.groupBy(*keys).agg(F.min("line").alias("line"), F.max("new").alias("new"))
        return lines.where(F.col("new") & F.col("line").isNotNull()).select(*keys, "line.*")

    def _counted_lines(self, *folders: str) -> DataFrame:
        return self.written("lines", _LINE_SCHEMA + ", month date, epoch bigint", *folders)

    def _upsert_gold(self, epoch: int, days: list[dt.date]) -> None:
        """Recompute and replace ``days``, the gold days this batch's counted lines touch.

        Only the folders of their months are listed, and the first and last day reach the
        Parquet scan as an ``invoice_ts`` range (files and row groups whose min/max lie
        outside it are skipped), so a batch reads the lines of its few days rather
        than of whole months.  On-time lines are at most a few days old, which keeps
        the range short.
        """
        if not days:
            return
        ts = F.col("invoice_ts")
        affected = self._counted_lines(*sorted({f"month={day:%Y-%m}-01" for day in days})).where(
            (F.col("epoch") <= epoch)
            & (ts >= F.lit(f"{min(days)} 00:00:00").cast("timestamp_ntz"))
            & (ts < F.lit(f"{max(days) + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz"))
            & C.invoice_day().isin(days)
        )
        layers.merge_gold_days(metrics.daily_sales(affected.drop("month", "epoch")), self.paths.table("gold"))

    def process_customers(self, arrivals: DataFrame, epoch: int) -> None:
        """Handle one micro-batch of :func:`customer_arrivals` rows."""
        # Used on both sides of a join: kept on disk, so the batch's state is updated once.
        fresh = (
            arrivals.where(F.col("_first_batch") == F.col("_last_batch"))
            .select("customer_id", F.col("first.country").alias("country"))
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            _write_epoch(self._unknown_customers(fresh), self.paths.table("new_customers"), epoch)
        finally:
            fresh.unpersist()

    def _unknown_customers(self, fresh: DataFrame) -> DataFrame:
        # Customers of this batch already in the given dimension: a scan of its id
        # column against the batch's new ids, which Spark broadcasts when small.
        known = (
            self.existing_customers.select(F.col("customer_id").cast("long").alias("customer_id"))
            .join(fresh.select("customer_id"), "customer_id", "left_semi")
        )
        return fresh.join(known, "customer_id", "left_anti").select(
            F.when(
                (F.col("customer_id") > 2**31 - 1) | (F.col("customer_id") < -(2**31)),
                F.raise_error(F.concat(F.lit("customer_id: out of INT range: "), F.col("customer_id").cast("string"))),
            )
            .otherwise(F.col("customer_id").cast("int"))
            .alias("customer_id"),
            "country",
        )

    def start(self, stream: DataFrame, available_now: bool = True, query_name: str | None = None) -> list:
        """Start the stream's queries; with ``available_now`` they process what has landed, then stop.

        The landing/quarantine/gold query always runs; the customer query runs when the
        job was given an existing customer dimension.  Each has its own checkpoint.
        """
        plans = [(first_arrivals(stream), self.process, self.paths.checkpoint, query_name)]
        if self.existing_customers is not None:
            name = f"{query_name}-customers" if query_name else None
            plans.append((customer_arrivals(stream), self.process_customers, self.paths.checkpoint + "_customers", name))
        queries = []
        for df, handler, checkpoint, name in plans:
            writer = df.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
            if name:
                writer = writer.queryName(name)
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
            with state_on_disk(self.spark):
                queries.append(writer.start())
        return queries

    def read(self, name: str) -> DataFrame:
        """A maintained table as it stands, without the batch-id column."""
        schema = {
            "messages": _MESSAGE_SCHEMA + ", epoch bigint",
            "rejected": "msg_id string, invoice string, quantity bigint, price double, reason string, epoch bigint",
            "late": "msg_id string, invoice_day date, received_at timestamp_ntz, line_total double, epoch bigint",
            "new_customers": _CUSTOMER_SCHEMA + ", epoch bigint",
        }
        if name == "gold":
            return layers.read_gold(self.spark, self.paths.table("gold"))
        if not layers.exists(self.spark, self.paths.table(name)):
            return self.spark.createDataFrame([], schema[name]).drop("epoch")
        return self.spark.read.schema(schema[name]).parquet(self.paths.table(name)).drop("epoch")


def _batch_time(batch_time) -> Column:
    if batch_time is None:
        return F.current_timestamp()
    if isinstance(batch_time, Column):
        return batch_time
    return F.lit(batch_time).cast("timestamp")


def first_arrivals(feed: DataFrame, batch_time=None) -> DataFrame:
    """Per message: its first delivery's time and id and the first and latest batch that saw it.

    On a stream (update mode) the state store carries these per message across
    micro-batches; ``current_timestamp()`` is the micro-batch's own timestamp, fixed
    for the batch and restored when a batch is replayed.  ``batch_time`` replaces it
    for a static DataFrame (a value, or a column holding each row's batch time).
    """
    delivery = F.struct("received_at", "delivery_id")
    # The batch time is projected first: an aggregate may not take it as an argument.
    stamped = feed.withColumn("_batch", _batch_time(batch_time))
    return stamped.groupBy("msg_id").agg(
        F.min(delivery).alias("first"), F.min("_batch").alias("_first_batch"), F.max("_batch").alias("_last_batch")
    )


def customer_arrivals(feed: DataFrame, batch_time=None) -> DataFrame:
    """Per customer: the earliest-arriving valid (customer, country) pair and the first
    and latest batch that saw the customer (see :func:`first_arrivals` for ``batch_time``).

    Redeliveries repeat their message's line with a later arrival, so the minimum over
    all deliveries is the minimum over first deliveries.
    """
    valid = feed.where(C.is_valid_line() & F.col("customer_id").isNotNull() & F.col("country").isNotNull())
    stamped = valid.withColumn("_batch", _batch_time(batch_time))
    return stamped.groupBy("customer_id").agg(
        F.min(F.struct("received_at", "country")).alias("first"),
        F.min("_batch").alias("_first_batch"),
        F.max("_batch").alias("_last_batch"),
    )


def run_to_end(job: FeedStreamJob, stream: DataFrame) -> None:
    """Process everything that has landed, in as many micro-batches as the source allows."""
    for query in job.start(stream, available_now=True):
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def run_and_stop(job: FeedStreamJob, stream: DataFrame, batches: int, timeout: float = 600.0) -> int:
    """Run until at least ``batches`` micro-batches have completed, then stop the query.

    The stop may interrupt a batch in progress; restarting from the checkpoint replays
    it.  Returns the id of the last batch completed before the stop.
    """
    queries = job.start(stream, available_now=False)
    query = queries[0]
    deadline = time.monotonic() + timeout
    done = -1
    while time.monotonic() < deadline and query.isActive:
        progress = query.lastProgress
        if progress is not None and progress["batchId"] >= batches - 1 and progress["numInputRows"] >= 0:
            done = progress["batchId"]
            break
        time.sleep(0.05)
    for q in queries:
        q.stop()
    return done
