"""Incrementally updated tables whose per-batch cost does not grow with table size."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.functions.values import truncate_to_month
from riskwatch.operators.ordering import explode_by_count
from riskwatch.schema import LOG_COLUMNS, to_ddl
from riskwatch.session import create_small_dataframe
from riskwatch.sources.storage import Location, VersionedOutput, Run

_SNAPSHOT_MARKER = "_WHOLE"


def _read_partitions(
    root: Location, folders: Iterable[Location], columns: Mapping[str, str]
) -> DataFrame:
    """Read the given partition folders, skipping missing ones, without listing any others."""
    paths = [folder.path for folder in folders if folder.exists()]
    if not paths:
        return create_small_dataframe(root.spark, [], columns)
    reader = root.spark.read.schema(to_ddl(columns)).option("basePath", root.path)
    return reader.parquet(*paths).select(*columns)


@dataclass(frozen=True)
class EventTable:
    """A plain, append-only Parquet table of timestamped events, partitioned by day or by month.

    A redelivered event is an exact duplicate, so it falls in the same partition as the original.
    An append reads only the partitions affected by its batch and inserts the missing rows. Appends
    are therefore idempotent, even after a partial write, and need no state besides the table.
    Files appear atomically and are immutable, so the table can be used as a streaming source.
    """

    root: Location
    columns: Mapping[str, str]
    id_column: str
    time_column: str
    partition_column: str
    monthly: bool = False

    def read(self) -> DataFrame:
        """Read all events, including the partition column to allow partition pruning."""
        return self._read([self.root])

    def read_days(self, days: Iterable[date | None]) -> DataFrame:
        """Read the partitions covering the given days; None selects the null partition."""
        values = {day.replace(day=1) if day and self.monthly else day for day in days}
        names = sorted(str(value or "__HIVE_DEFAULT_PARTITION__") for value in values)
        return self._read(
            self.root / f"{self.partition_column}={name}" for name in names
        )

    def read_between(self, start: date, end: date) -> DataFrame:
        """Read the partitions covering ``start`` through ``end``, inclusive."""
        return self.read_days(
            start + timedelta(offset) for offset in range((end - start).days + 1)
        )

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return the events that are not stored yet. Input ids must be unique."""
        return events.join(self._ids_near(events), self.id_column, "left_anti")

    def append_unseen(self, events: DataFrame) -> None:
        """Append the events that are not stored yet. Input ids must be unique."""
        self._write(self.unseen(events))

    def append_new(self, events: DataFrame) -> None:
        """Deduplicate events by id and append those that are not stored yet."""
        deduplicated = events.select(*self.columns).dropDuplicates([self.id_column])
        self._write(
            deduplicated.join(self._ids_near(events), self.id_column, "left_anti")
        )

    def catch_up_with(self, events: DataFrame) -> None:
        """Backfill rows until each event occurs as many times in the table as in ``events``."""
        target_counts = events.groupBy(*self.columns).agg(F.count("*").alias("_wanted"))
        missing_counts = target_counts.join(
            self._ids_near(events), self.id_column, "left"
        ).select(
            *self.columns, (F.col("_wanted") - F.zeroifnull("count")).alias("_lacking")
        )
        self._write(explode_by_count(missing_counts, "_lacking", "_copy"))

    def _partition(self) -> Column:
        partition = (
            truncate_to_month(self.time_column)
            if self.monthly
            else F.to_date(self.time_column)
        )
        return partition.alias(self.partition_column)

    def _read(self, folders: Iterable[Location]) -> DataFrame:
        return _read_partitions(
            self.root, folders, {**self.columns, self.partition_column: "date"}
        )

    def _ids_near(self, events: DataFrame) -> DataFrame:
        """Return the stored row ``count`` per id in the partitions that ``events`` fall in."""
        affected_partitions = events.select(self._partition()).distinct()
        days = (
            [day for (day,) in affected_partitions.collect()]
            if self.root.exists()
            else []
        )
        return self.read_days(days).groupBy(self.id_column).count()

    def _write(self, events: DataFrame) -> None:
        # A unique attempt id prevents committing files left behind by an interrupted write.
        options = {
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        # Rebalance so small partitions get one file and skewed ones are split across tasks.
        (
            events.select(*self.columns, self._partition())
            .hint("rebalance", self.partition_column)
            .write.options(**options)
            .partitionBy(self.partition_column)
            .parquet(self.root.path, mode="append")
        )


def get_prediction_log_table(root: Location) -> EventTable:
    """Return the 37-column prediction log table at ``root``, partitioned by day."""
    return EventTable(
        root, LOG_COLUMNS, "prediction_id", "prediction_timestamp", "prediction_date"
    )


class KeyedTable:
    """A merge-on-read table with one row per key, where micro-batches write only changed rows.

    Reads resolve each key to the latest batch that contains it. Every ``compact_every`` batches
    the table is compacted into a full snapshot, so a read never scans more batches than that.
    """

    def __init__(
        self,
        root: Location,
        columns: Mapping[str, str],
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self._output = VersionedOutput(root)
        self._compact_every = compact_every
        self._columns, self._keys = columns, list(keys)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``only``."""
        active_runs = self._live()
        versions = self._versions(active_runs)
        if only is not None:
            versions = versions.join(only, self._keys, "left_semi")
        return self._newest(versions) if len(active_runs) > 1 else versions.drop("run")

    def upsert(self, updates: DataFrame, batch_key: str) -> None:
        """Insert or replace rows, one per key, unless the batch is empty or a replay."""

        def write_batch(folder: Location) -> None:
            active_runs = self._live()
            df = updates.select(*self._columns)
            if len(active_runs) >= self._compact_every:
                new_versions = df.withColumn("run", F.lit(active_runs[0].number + 1))
                df = self._newest(self._versions(active_runs).union(new_versions))
                (folder / _SNAPSHOT_MARKER).write_lines([])
            df.write.parquet(folder.path, mode="append")

        if not updates.isEmpty():
            self._output.publish_batch(batch_key, write_batch)

    def _live(self) -> list[Run]:
        """Return the runs back to and including the latest full snapshot, newest first."""
        active_runs = []
        for run in self._output.newest_first():
            active_runs.append(run)
            if (run.folder / _SNAPSHOT_MARKER).exists():
                break
        return active_runs

    def _versions(self, runs: Sequence[Run]) -> DataFrame:
        folders = [run.folder for run in runs]
        return _read_partitions(
            self._output.root, folders, {**self._columns, "run": "int"}
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        values = F.struct(*[name for name in self._columns if name not in self._keys])
        latest = versions.groupBy(*self._keys).agg(F.max_by(values, "run").alias("row"))
        return latest.select(*self._keys, "row.*").select(*self._columns)
