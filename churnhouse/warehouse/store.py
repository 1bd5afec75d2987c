"""Warehouse storage: Parquet tables under one directory, registered in one Spark catalog database.

Plain Parquet tables have no transactions, so each table must have one writer at a time. All state is persisted in the
directory, so any session can reopen it and see the same tables.
"""

import hashlib
import logging
import secrets
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)
from pyspark.sql.types import StringType

from churnhouse.model import EXTRACT, Table
from churnhouse.operators.columns import require_columns
from churnhouse.scratch import new_scratch_path
from churnhouse.session import run_concurrently
from churnhouse.sources.filesystem import Folder

log = logging.getLogger(__name__)

_FIRST_VERSION = "v000000"
_PUBLISHED = "_PUBLISHED"
_HIGHEST_KEY = "_HIGHEST_KEY"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each write task allocates surrogate keys in blocks of 2^22, interleaved across up to 2^21 tasks. Even the largest
# writes then leave room for a thousand more below 2^53, where clients that store keys as doubles lose precision.
_BLOCK_BITS = 22
_TASK_BITS = 21


@dataclass(frozen=True)
class WriteResult:
    """Metrics for one write: the row count, the `layout` values that received rows, and the maximum surrogate key."""

    rows: int
    folders: frozenset[tuple]
    highest_key: int | None

    @property
    def partitions(self) -> frozenset[int | None]:
        """The partitions that received rows."""
        return frozenset(spec[0] for spec in self.folders)


class Warehouse:
    """Reads and writes the tables under `location`, creating each on first use."""

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        """Open or create a warehouse. If `database` is omitted, its name is derived from the location."""
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.uri
        self.database = (
            database
            or f"churn_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        self._registered: set[str] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_literal(self.location)}"
        )

    @classmethod
    def fresh(
        cls, spark: SparkSession, seed_data: Mapping[Table, DataFrame] | None = None
    ) -> "Warehouse":
        """Create a warehouse in the cluster's shared scratch directory, with writable copies of `seed_data`."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        run_concurrently(
            spark,
            *(partial(warehouse.append, *item) for item in (seed_data or {}).items()),
        )
        return warehouse

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL name of a table or view in this warehouse."""
        return f"`{self.database}`.`{name}`"

    def create(self, *tables: Table) -> None:
        """Create any missing tables and sync the catalog with their existing files."""
        for table in tables:
            if table.name not in self._registered:
                self._register(table)
                self._registered.add(table.name)

    def attach(self, name: str, path: str, schema: str) -> None:
        """Register the Parquet files at `path` as an external table, without copying them."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema}) USING parquet LOCATION {_quote_literal(path)}"
        )

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def read_view(self, name: str) -> DataFrame:
        """Read a view as a DataFrame."""
        return self.spark.sql(f"SELECT * FROM {self.qualified(name)}")

    def read(
        self,
        table: Table,
        partitions: Iterable[int | None] | None = None,
        channel: str | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered by partition values and channel."""
        self.create(table)
        df = self.spark.table(self.qualified(table.name))
        if channel is not None:
            df = df.filter(col("channel") == channel)
        if partitions is None:
            return df
        partition_values = set(partitions)
        in_partitions = col(table.partition).isin(sorted(partition_values - {None}))
        return df.filter(
            in_partitions | isnull(table.partition)
            if None in partition_values
            else in_partitions
        )

    def has_files(self, table: Table) -> bool:
        """Return whether a table may contain rows, without running a Spark job."""
        return self._folder.matches(f"{self._current_version(table)}/[^_.]*")

    def partitions(self, table: Table, channel: str | None = None) -> set[int | None]:
        """Return the table's partition values, optionally for one channel. Includes cleared partitions."""
        self.create(table)
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table.name)}"
        ).collect()
        paths = (row.partition.split("/") for row in partition_rows)
        values = (
            path[0].partition("=")[2]
            for path in paths
            if channel is None or f"channel={channel}" in path
        )
        return {None if value == _NULL_PARTITION else int(value) for value in values}

    def highest_key(self, table: Table) -> int:
        """Return the table's surrogate key high-water mark, or 0 if it has never had a positive key.

        Each write persists this value on completion, so the table is scanned only after an interrupted write.
        """
        if not self.has_files(table):
            return 0
        if high_water_mark := self._folder.read_text(f"{table.name}/{_HIGHEST_KEY}"):
            return int(high_water_mark)
        return max(self.read(table).agg(F.max(table.surrogate_key)).first()[0] or 0, 0)

    def append(
        self, table: Table, df: DataFrame, *, rebalance: bool = True
    ) -> WriteResult:
        """Append rows to a table.

        Rebalancing coalesces a small partition into one file and splits a large one across tasks. The shuffle can be
        skipped when all rows belong to one partition.
        """
        return self._write_in_place(table, df, "append", rebalance)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        also: Iterable[int | None] = (),
        *,
        channel: str = EXTRACT,
        rebalance: bool = True,
    ) -> WriteResult:
        """Overwrite the partitions present in `df`, clear any others listed in `also`, and leave the rest unchanged.

        In a table partitioned by channel, only the channels in `df` are overwritten, and only `channel` is cleared. If
        `df` has no channel column, all rows go to `channel` and the write is faster.
        """
        if table.partition is None:
            raise ValueError(f"{table.name} has no partitions.")
        result = self._write_in_place(table, df, "overwrite", rebalance, channel)
        self.clear_partitions(table, set(also) - result.partitions, channel)
        return result

    def deal_out(
        self, tables: Sequence[Table], df: DataFrame, *, replace: bool, rebalance: bool
    ) -> list[WriteResult]:
        """Write to a table group in one pass, routing each row to the table named in its `target` column.

        `df` must have the columns of all the tables. Rows are appended, or overwrite their partitions with `replace`.
        """
        self.create(*tables)
        columns = {"target": StringType()} | {
            name: dtype for table in tables for name, dtype in table.columns.items()
        }
        defaults = {
            name: value for table in tables for name, value in table.optional.items()
        }
        group = Table(
            tables[0].group, columns, optional=defaults, partition=tables[0].partition
        )
        df, channel = align_to_schema(group, df), _get_constant_channel(
            group, df, EXTRACT
        )
        if rebalance:
            df = df.hint("rebalance", "target", group.partition)
        self._registered.difference_update(table.name for table in tables)
        results = _save(
            tables,
            df,
            f"{self.location}/{group.name}",
            "overwrite" if replace else "append",
            channel,
        )
        for table, result in zip(tables, results, strict=True):
            self._show(table, result)
        return results

    def clear_partitions(
        self, table: Table, partitions: set[int | None], channel: str = EXTRACT
    ) -> None:
        """Truncate the given partitions if they exist. In a table partitioned by channel, only `channel` is cleared."""
        empty_query = f"SELECT {', '.join(['NULL'] * (len(table.columns) - len(table.layout)))} WHERE false"
        channel_spec = (channel,) if "channel" in table.layout else ()
        for partition in partitions and partitions & self.partitions(
            table, *channel_spec
        ):
            spec = (partition, *channel_spec)
            clause = _partition_clause(table, spec)
            self.spark.sql(
                f"INSERT OVERWRITE {self.qualified(table.name)} {clause} {empty_query}"
            )
            # Keep an empty directory so later sessions can distinguish a cleared partition from one never written.
            dirs = (
                f"{name}={_NULL_PARTITION if value is None else value}"
                for name, value in zip(table.layout, spec)
            )
            self._folder.make_folder("/".join([self._current_version(table), *dirs]))

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        """Atomically overwrite an entire table. `df` may be derived from the table itself.

        Rows are written to a new version directory, and the table switches to it only once the write completes, so a
        failure leaves either all old or all new rows. Earlier versions are retained for in-flight queries.
        """
        if table.group is not None:
            raise ValueError(f"{table.name} is replaced by partition.")
        self.create(table)
        latest_version = max(self._folder.glob(f"{table.name}/v*"))
        new_version = f"{table.name}/v{int(latest_version.rpartition('v')[2]) + 1:06d}"
        result = self._write(
            table, align_to_schema(table, df), new_version, "errorifexists"
        )
        self._folder.write_text(f"{new_version}/{_PUBLISHED}", "")
        if table.partition is None:
            self._point_at(table, new_version)
        else:
            # Re-register the table, because the catalog stores a separate location for every partition.
            self.drop(table)
            self.create(table)
        return result

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or `replace` a table with the schema and rows of `df`, such as a report, and read it back."""
        table = Table.like(name, df.schema)
        self.replace(table, df)
        if self.read(table).dtypes != df.dtypes:
            self.drop(table)
        return self.read(table)

    def drop(self, table: Table) -> None:
        """Drop a table from the catalog. Its files are kept, so `create` can register it again."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table.name)}")
        self._registered.discard(table.name)

    def _register(self, table: Table) -> None:
        name = self.qualified(table.name)
        version = self._current_version(table)
        columns = ", ".join(
            f"`{column}` {dtype.simpleString()}"
            for column, dtype in table.columns.items()
        )
        partition_by = (
            f"PARTITIONED BY ({', '.join(table.layout)})" if table.layout else ""
        )
        self._folder.make_folder(version)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partition_by} {self._at(version)}"
        )
        if not version.endswith(_FIRST_VERSION):
            self._point_at(table, version)
        if self.has_files(table):
            self.spark.sql(f"{'REPAIR' if table.partition else 'REFRESH'} TABLE {name}")

    def _current_version(self, table: Table) -> str:
        if table.group is not None:
            return table.folder
        markers = self._folder.glob(f"{table.name}/v*/{_PUBLISHED}")
        return (
            markers[-1].rpartition("/")[0]
            if markers
            else f"{table.name}/{_FIRST_VERSION}"
        )

    def _point_at(self, table: Table, version: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table.name)} SET {self._at(version)}"
        )

    def _at(self, version: str) -> str:
        return f"LOCATION {_quote_literal(f'{self.location}/{version}')}"

    def _write_in_place(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        rebalance: bool,
        default_channel: str = EXTRACT,
    ) -> WriteResult:
        self.create(table)
        df, channel = align_to_schema(table, df), _get_constant_channel(
            table, df, default_channel
        )
        if table.partition and rebalance:
            df = df.hint("rebalance", table.partition)
        # Invalidate the cached registration so that, if the write fails, the next access resyncs the catalog.
        self._registered.discard(table.name)
        result = self._write(table, df, self._current_version(table), mode, channel)
        self._show(table, result)
        return result

    def _show(self, table: Table, result: WriteResult) -> None:
        """Add a completed write's partitions to the catalog and refresh the table."""
        name = self.qualified(table.name)
        if result.folders:
            clauses = " ".join(
                _partition_clause(table, spec) for spec in result.folders
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(name)
        self._registered.add(table.name)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        version: str,
        mode: str,
        channel: str | None = None,
    ) -> WriteResult:
        path = f"{self.location}/{version}"
        key_col = table.surrogate_key
        if key_col is None:
            return _save([table], df, path, mode, channel)[0]
        max_key = self.highest_key(table)
        max_key_path = f"{table.name}/{_HIGHEST_KEY}"
        self._folder.write_text(max_key_path, "")
        (result,) = _save(
            [table], _fill_surrogate_keys(df, key_col, max_key + 1), path, mode, channel
        )
        self._folder.write_text(
            max_key_path, str(max(max_key, result.highest_key or 0))
        )
        return result


def align_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select and cast columns to match the table's schema exactly.

    Raises:
        MissingColumnsError: If `df` is missing a column that has no default.
    """
    input_cols = df.columns
    require_columns(input_cols, table.required, f"Data for {table.name}")
    exprs = {
        name: f"`{name}`" if name in input_cols else table.optional.get(name, "NULL")
        for name in table.columns
    }
    return df.selectExpr(
        [
            f"CAST({sql} AS {table.frame_type(name)}) AS `{name}`"
            for name, sql in exprs.items()
        ]
    )


def _get_constant_channel(table: Table, df: DataFrame, default: str) -> str | None:
    """Return the channel for all rows, or None if `df` has a channel column or the table is not partitioned by it."""
    return (
        default if "channel" in table.layout and "channel" not in df.columns else None
    )


def _fill_surrogate_keys(df: DataFrame, key_col: str, start_key: int) -> DataFrame:
    """Fill null surrogate keys at write time from disjoint per-task ranges, so retries cannot create duplicates."""
    task_id = spark_partition_id().cast("bigint")
    indexed_df = df.withColumns(
        {
            "_task": task_id,
            "_place": monotonically_increasing_id() - shiftleft(task_id, 33),
        }
    )
    block_sql = f"shiftleft(shiftright(_place, {_BLOCK_BITS}), {_TASK_BITS}) + _task"
    key_sql = f"{start_key}L + shiftleft({block_sql}, {_BLOCK_BITS}) + _place % {2**_BLOCK_BITS}"
    checked_key_sql = f"IF(_task < {2**_TASK_BITS}, {key_sql}, raise_error('Too many tasks to draw distinct keys.'))"
    return indexed_df.withColumn(
        key_col, coalesce(key_col, expr(checked_key_sql))
    ).drop("_task", "_place")


def _save(
    tables: Sequence[Table], df: DataFrame, path: str, mode: str, channel: str | None
) -> list[WriteResult]:
    """Write a table or table group and collect per-table metrics. Overwrites affect only the partitions written.

    A constant `channel` is added last, so metric collection and the partition sort use just the numeric partition key.
    """
    partition_cols = tables[0].layout
    key_col = tables[0].surrogate_key
    is_group = len(tables) > 1
    metrics = []
    for index, table in enumerate(tables):
        is_target = f"target = '{table.name}'" if is_group else "true"
        metrics.append(f"count_if({is_target}) AS rows_{index}")
        if channel:
            metrics.append(
                f"collect_set(IF({is_target}, {table.partition}, NULL)) AS partitions_{index}"
            )
            metrics.append(
                f"some({table.partition} IS NULL AND {is_target}) AS has_null_{index}"
            )
        elif partition_cols:
            metrics.append(
                f"collect_set(IF({is_target}, struct({', '.join(partition_cols)}), NULL)) AS folders_{index}"
            )
    if key_col:
        metrics.append(f"max({key_col}) AS highest_key")
    options = {
        "partitionOverwriteMode": "dynamic",
        # Give each append its own temporary directory so it cannot commit task files left by a killed job.
        "mapreduce.job.application.attempt.id": (
            secrets.randbelow(2**31) if mode == "append" else 0
        ),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    # Disable dictionary encoding for unique columns, or every file would build a dictionary only to discard it.
    options |= {
        f"parquet.enable.dictionary#{name}": False
        for name in (key_col, "row_id")
        if name
    }
    observation = Observation()
    observed_df = (df.drop("channel") if channel else df).observe(
        observation, *map(expr, metrics)
    )
    writer = (
        observed_df.withColumn("channel", lit(channel)) if channel else observed_df
    ).write.options(**options)
    writer.parquet(
        path,
        mode,
        partitionBy=["target", *partition_cols] if is_group else list(partition_cols),
    )
    stats, results = observation.get, []
    for index, table in enumerate(tables):
        if channel:
            partitions = [
                *stats[f"partitions_{index}"],
                *([None] if stats[f"has_null_{index}"] else []),
            ]
            partition_specs = frozenset((value, channel) for value in partitions)
        else:
            partition_specs = frozenset(map(tuple, stats.get(f"folders_{index}", ())))
        results.append(
            WriteResult(
                stats[f"rows_{index}"], partition_specs, stats.get("highest_key")
            )
        )
        log.info("Wrote %d rows to %s.", results[-1].rows, table.name)
    return results


def _partition_clause(table: Table, spec: tuple) -> str:
    values = ("NULL" if value is None else _quote_literal(str(value)) for value in spec)
    return f"PARTITION ({', '.join(map('{} = {}'.format, table.layout, values))})"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
