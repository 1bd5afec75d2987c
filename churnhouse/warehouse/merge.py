"""Insert-if-absent and upsert for tables that do not support `MERGE`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from churnhouse.model import Table
from churnhouse.operators.joins import union_by_name, exclude_existing_keys
from churnhouse.scratch import checkpoint
from churnhouse.warehouse.store import Warehouse, align_to_schema


def append_if_not_empty(warehouse: Warehouse, table: Table, df: DataFrame) -> int:
    """Append `df` and return its row count. Empty input adds no empty file to a table that already has files."""
    if table.partition is None and warehouse.has_files(table):
        df = checkpoint(df)
        if df.isEmpty():
            return 0
    return warehouse.append(table, df).rows


def insert_missing(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    key_cols: Sequence[str] | None = None,
) -> int:
    """Append rows whose key is not yet in the table and return the inserted count. Existing rows are never updated.

    The call is idempotent, and retrying after a partial write inserts only the remaining rows.

    Args:
        warehouse: The warehouse to write to.
        table: The target table. If it is partitioned, only files that could contain matching rows are scanned.
        df: The candidate rows, unique on `key_cols`.
        key_cols: The columns to match with null-safe equality. Defaults to the table's natural key.
    """
    key_cols = key_cols or table.natural_key
    if warehouse.has_files(table):
        df = align_to_schema(table, df)
        existing_df = (
            _read_pruned(warehouse, table, df, key_cols[0])
            if table.partition
            else warehouse.read(table)
        )
        df = exclude_existing_keys(df, existing_df, key_cols)
    return append_if_not_empty(warehouse, table, df)


def upsert(
    warehouse: Warehouse, table: Table, changes_df: DataFrame, deleted: str = "false"
) -> None:
    """Replace existing rows that match `changes_df` on the surrogate key, and insert changes with a null key.

    A change that matches the SQL predicate `deleted` only deletes its existing row. The table is replaced atomically,
    and is not rewritten when there are no changes. `changes_df` is evaluated several times, so callers should
    checkpoint it first.
    """
    if not changes_df.isEmpty():
        unchanged_df = warehouse.read(table).join(
            changes_df, table.surrogate_key, "left_anti"
        )
        warehouse.replace(
            table, union_by_name([unchanged_df, changes_df.filter(f"NOT ({deleted})")])
        )


def _read_pruned(
    warehouse: Warehouse, table: Table, df: DataFrame, column: str
) -> DataFrame:
    """Read the partitions present in `df`, filtered to its min/max range of `column` for Parquet data skipping."""
    ranges = df.groupBy(table.partition).agg(F.min(column), F.max(column)).collect()
    bounds = [bound for _, *min_max in ranges for bound in min_max if bound is not None]
    in_range = col(column).between(min(bounds, default=None), max(bounds, default=None))
    return warehouse.read(table, [partition for partition, *_ in ranges]).filter(
        in_range | isnull(column)
    )
