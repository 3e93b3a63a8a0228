"""Streaming table sinks with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.operators.skew import lookup_join
from tallywharf.session import override_settings, get_shuffle_parallelism
from tallywharf.sources.table import Table

BatchWriter = Callable[[DataFrame, str], None]

# Keep unbounded state in RocksDB on the executors' disks, and checkpoint only its changelog.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# An incrementally written table is compacted when it has more live commits than this.
COMPACT_AFTER = 24

_NUM_BUCKETS = 1 << 12


def run_stream(
    stream: DataFrame,
    target: Table,
    write_batch: BatchWriter,
    interval: str | None = None,
    mode: str = "append",
    large_state: bool = False,
) -> None:
    """Run ``stream`` until it has caught up or, given a trigger ``interval`` such as ``"1 minute"``, until stopped.

    ``write_batch`` receives each micro-batch and a label. It must use that label for all its writes and write
    ``target`` last, so that replaying a batch after a restart is idempotent. The checkpoint is stored in the target's
    directory.
    """

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label in target.labels():
            # The batch is already committed, but it must still be evaluated for the streaming state to advance.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, label)

    writer = stream.writeStream.outputMode(mode).foreachBatch(write_idempotently)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    settings = {
        "spark.sql.shuffle.partitions": str(get_shuffle_parallelism(spark)),
        # Without this cap, each batch launches one task per new file just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    with override_settings(
        spark, settings | (ROCKSDB_STATE_CONFIG if large_state else {})
    ):
        query = writer.start(checkpointLocation=f"{target.path}/_checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if not target.exists():
        write_batch(spark.createDataFrame([], stream.schema), "empty")


def plan_compaction(table: Table, compact_after: int) -> int | None:
    """Return how many of the oldest live commits to exclude from compaction, or ``None`` if no compaction is due.

    Compaction is size-tiered: a commit is merged only with newer commits whose combined size is at least its own,
    falling back to the newest two. A row's commit therefore roughly doubles in size with each rewrite, and small
    batches don't trigger a full table rewrite.
    """
    if len(table.live_writes()) <= max(compact_after, 1):
        return None
    sizes = table.live_sizes()
    return next(
        (
            index
            for index, size in enumerate(sizes[:-2])
            if size <= sum(sizes[index + 1 :])
        ),
        len(sizes) - 2,
    )


class KeyedTable:
    """A merge-on-read table with upserts and deletes by key. A key may have multiple rows, and null is a valid key.

    An upsert appends only the new rows for its keys, and reads return the latest version of each key. Apart from
    occasional compaction, write cost therefore scales with the size of the change rather than the size of the table.
    """

    def __init__(
        self, table: Table, keys: Sequence[str], compact_after: int = COMPACT_AFTER
    ) -> None:
        self.table = table
        self.keys = keys
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the latest rows for each key, excluding tombstones."""
        df = (
            self._newest(self.table.read())
            if len(self.table.live_writes()) > 1
            else self.table.read()
        )
        return df.filter("NOT _deleted").drop("_version", "_deleted")

    def replace(self, df: DataFrame) -> None:
        """Create or replace the table with ``df``."""
        self.table.replace(df.selectExpr("*", "false AS _deleted", "0 AS _version"))

    def upsert(self, df: DataFrame, label: str, deleted: str | None = None) -> None:
        """Replace all rows for the keys in ``df``. ``deleted`` names a boolean column that marks rows as tombstones."""
        changes = (
            df.withColumnRenamed(deleted, "_deleted")
            if deleted
            else df.withColumn("_deleted", F.lit(False))
        )
        version = 1 + max((commit.number for commit in self.table.writes()), default=0)
        columns = [name for name in changes.columns if name != "_deleted"]
        self.table.append(
            changes.select(*columns, "_deleted", F.lit(version).alias("_version")),
            label,
        )
        num_retained = plan_compaction(self.table, self.compact_after)
        if num_retained == 0:
            self.replace(self.read())
        elif num_retained is not None:
            self.table.replace(
                self._newest(self.table.rows_after(num_retained)), kept=num_retained
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        max_versions = (
            df.filter("_version > 0")
            .groupBy(*self.keys)
            .agg(F.max("_version").alias("_newest"))
        )
        return (
            lookup_join(df, max_versions, self.keys, "left")
            .filter("_version = zeroifnull(_newest)")
            .drop("_newest")
        )


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Add ``_bucket``, a hash of ``key``, and sort by it so that bucket filters skip most Parquet pages on read."""
    bucket = F.pmod(F.hash(key), F.lit(_NUM_BUCKETS))
    # Salt with the source partition ID so that a hot key can span multiple range partitions.
    bucketed = df.withColumns({"_bucket": bucket, "_origin": F.spark_partition_id()})
    return (
        bucketed.repartitionByRange("_bucket", "_origin")
        .sortWithinPartitions("_bucket")
        .drop("_origin")
    )


def filter_by_batch_keys(
    batch: DataFrame, key: str, *tables: DataFrame
) -> list[DataFrame]:
    """Filter each table to the rows whose ``key`` is in ``batch``, scanning only the matching buckets.

    All inputs must have been written with ``cluster_by_key``.
    """
    buckets = (
        ", ".join(
            str(bucket) for (bucket,) in batch.select("_bucket").distinct().collect()
        )
        or "NULL"
    )
    keys = batch.select(key).distinct()
    return [
        lookup_join(
            df.filter(f"_bucket IN ({buckets})"), keys, [key], "left_semi"
        ).drop("_bucket")
        for df in tables
    ]
