"""Load files in size-based tiers and verify against the query history that each load used the right warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywharf.operators.skew import lookup_join
from tallywharf.scratch import materialize
from tallywharf.sources.csv_files import CsvFeed, count_records_by_file
from tallywharf.sources.table import Table
from tallywharf.sources.warehouse import read_table

# Files larger than this many bytes go to the "small" tier, all others to "xsmall". Each tier has its own warehouse.
SIZE_THRESHOLD = 10_240
TIER_WAREHOUSES = {"xsmall": "MY_XSMALL_WH", "small": "MY_SMALL_WH"}

# Matches a load statement in the query history and captures the file path.
LOAD_STATEMENT = r"copy into transactions from @landing files = \('([^']+)'\)"


def tier_for_size(size_col: str, threshold: int = SIZE_THRESHOLD) -> Column:
    """Return the tier for a file size, or null if the size is null."""
    return F.when(F.col(size_col) > threshold, "small").when(
        F.isnotnull(size_col), "xsmall"
    )


class TieredLoader:
    """Appends each of a feed's files to ``target`` atomically, never loading a file twice.

    A run first records the tier and status of every new file in the companion table ``log``, then appends the accepted
    files one tier at a time. If a run is interrupted after writing its log, the next run resumes it from that log.
    """

    def __init__(
        self, feed: CsvFeed, target: Table, threshold: int = SIZE_THRESHOLD
    ) -> None:
        self.feed = feed
        self.target = target
        self.threshold = threshold
        self.log = target.companion("log")

    def run(self) -> DataFrame:
        """Incrementally load the files that no previous run has processed.

        Returns one summary row: this run's file counts, in total and per tier, and the target's total row count.
        """
        previous_runs = self.log.labels()
        if previous_runs and (pending_tiers := self._open_tiers(previous_runs[-1])):
            pending_files = self.log.rows_of(previous_runs[-1]).filter(
                F.col("tier").isin(pending_tiers)
            )
            with self.feed.parsed(pending_files.filter("status = 'loaded'")) as parsed:
                self._append_tiers(previous_runs[-1], parsed)

        files = self.feed.stage.files()
        if previous_runs:
            files = files.join(self.log.read(), "filename", "left_anti")
        files = materialize(files, "new-files")
        run_id = f"run-{len(previous_runs) + 1}"
        with self.feed.parsed(files) as parsed:
            self.log.append(self._log_entries(files, parsed), run_id)
            self._append_tiers(run_id, parsed)
        return self._summary(run_id)

    def _log_entries(self, files: DataFrame, parsed: DataFrame) -> DataFrame:
        return files.join(count_records_by_file(parsed), "filename", "left").select(
            "filename",
            "size",
            tier_for_size("size", self.threshold).alias("tier"),
            F.expr("IF(bad_records > 0, 'rejected', 'loaded') AS status"),
            F.expr("IF(bad_records = 0, records, 0) AS rows_loaded"),
        )

    def _open_tiers(self, run_id: str) -> list[str]:
        committed_labels = self.target.labels()
        return [
            tier
            for tier in TIER_WAREHOUSES
            if f"{run_id}-{tier}" not in committed_labels
        ]

    def _append_tiers(self, run_id: str, parsed: DataFrame) -> None:
        accepted = self.log.rows_of(run_id).filter("status = 'loaded'")
        for tier in self._open_tiers(run_id):
            tier_df = lookup_join(
                parsed,
                accepted.filter(F.col("tier") == tier).select("filename"),
                ["filename"],
                "left_semi",
            )
            self.target.append(tier_df.select("row.*"), f"{run_id}-{tier}")

    def _summary(self, run_id: str) -> DataFrame:
        tier_counts = (
            F.count_if(F.col("tier") == tier).alias(f"files_via_{tier}")
            for tier in TIER_WAREHOUSES
        )
        file_counts = self.log.rows_of(run_id).agg(
            F.count("*").alias("files_processed"), *tier_counts
        )
        return file_counts.withColumn(
            "rows_in_table", self.target.read().agg(F.count("*")).scalar()
        )


def find_load_statements(
    queries: DataFrame, pattern: str = LOAD_STATEMENT
) -> DataFrame:
    """Return the statements that fully match ``pattern``, adding its first capture group as ``filename``."""
    filename = F.regexp_extract("query_text", rf"\A(?:{pattern})\z", 1)
    return queries.withColumn("filename", filename).filter("filename <> ''")


def check_load_warehouses(
    files: DataFrame, loads: DataFrame, threshold: int = SIZE_THRESHOLD
) -> DataFrame:
    """For each listed or loaded file, count its ``loads`` and the ``wrong_loads`` that ran on an unexpected warehouse.

    ``files`` must have ``filename`` and ``size`` columns. A deleted file has no expected warehouse, so its
    ``wrong_loads`` is zero.
    """
    load_counts = loads.groupBy("filename").agg(
        F.count("*").alias("loads"),
        *(
            F.count_if(F.col("warehouse_name") == name).alias(tier)
            for tier, name in TIER_WAREHOUSES.items()
        ),
    )
    tier = tier_for_size("size", threshold)
    expected_warehouse = F.coalesce(
        *(
            F.when(tier == name, warehouse)
            for name, warehouse in TIER_WAREHOUSES.items()
        )
    )
    correct_loads = F.coalesce(
        *(F.when(tier == name, F.col(name)) for name in TIER_WAREHOUSES)
    )
    return files.join(load_counts, "filename", "full").select(
        "filename",
        "size",
        expected_warehouse.alias("expected_warehouse"),
        F.zeroifnull("loads").alias("loads"),
        F.zeroifnull(F.col("loads") - correct_loads).alias("wrong_loads"),
    )


def latest_statements(queries: DataFrame, count: int = 100) -> DataFrame:
    """Return the latest ``count`` statements with a 1-based ``recency`` rank, breaking ties by ascending ``query_id``."""
    sort_order = [F.desc("start_time"), F.asc("query_id")]
    recency = (
        F.row_number().over(Window.orderBy(*sort_order)).cast("bigint").alias("recency")
    )
    latest = queries.orderBy(*sort_order).limit(count)
    return latest.select(
        recency, "query_id", "query_text", "warehouse_name", "start_time", "user_name"
    )


def verify_load_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each transaction file, and any other loaded file, used the expected warehouse for its size."""
    files = read_table(spark, data_dir, "stage_files").selectExpr(
        "file_path AS filename", "CAST(octet_length(content) AS bigint) AS size"
    )
    checked = check_load_warehouses(
        files, find_load_statements(read_table(spark, data_dir, "query_history"))
    )
    return checked.filter("loads > 0 OR startswith(filename, 'transactions/')")


def recent_query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent statements and the warehouse each ran on."""
    return latest_statements(read_table(spark, data_dir, "query_history"))
