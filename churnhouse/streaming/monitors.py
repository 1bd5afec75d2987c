"""Reports that update incrementally as core rows arrive.

Each micro-batch writes its metrics to its own partition of a log table, which is overwritten on replay. A view over
the log provides the current report, so the cost of a batch depends only on the groups it updates. Completed batches
are periodically compacted into one, so that read performance does not degrade over time.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from churnhouse.functions.dates import is_late
from churnhouse.model import Table
from churnhouse.operators.joins import get_shuffle_partitions
from churnhouse.reports.breakdowns import with_profile
from churnhouse.reports.kpis import MONTH, aggregate_totals, with_month
from churnhouse.scratch import materialize
from churnhouse.streaming.runner import start, state_partitions
from churnhouse.warehouse.kpi_view import kpi_columns
from churnhouse.warehouse.members import extract_customer_locations
from churnhouse.warehouse.staging import clean, is_invalid
from churnhouse.warehouse.store import Warehouse

# The state stays small: fewer than 9,000 hourly windows per year, regardless of row volume.
_HOURLY_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class LiveReport:
    """A view over a log table of micro-batch outputs.

    Attributes:
        name: The view name.
        schema: The DDL schema of each batch's output.
        query: The view's SQL, with a `{log}` placeholder for the log table.
        summary: SQL that compacts `{log}` into a single equivalent batch. Defaults to `query`.
        max_batches: The number of logged batches that triggers compaction.
    """

    name: str
    schema: str
    query: str
    summary: str | None = None
    max_batches: int = 100

    @property
    def log(self) -> Table:
        """The table that stores each batch's output, partitioned by `batch_id`."""
        return Table.like(
            f"{self.name}_log",
            StructType.fromDDL(f"{self.schema}, batch_id bigint"),
            "batch_id",
        )

    def create(self, warehouse: Warehouse) -> None:
        """Create the log table if it does not exist, then create the view."""
        warehouse.create(self.log)
        warehouse.create_view(
            self.name, self.query.format(log=warehouse.qualified(self.log.name))
        )

    def publish(self, warehouse: Warehouse, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, overwriting any output from a previous attempt at the same batch."""
        if len(warehouse.partitions(self.log)) >= self.max_batches:
            self.compact(warehouse)
        warehouse.replace_partitions(
            self.log, rows.withColumn("batch_id", lit(batch_id)), rebalance=False
        )

    def compact(self, warehouse: Warehouse) -> None:
        """Compact all batches into one, except the latest, which a restart may replay. The report is unchanged.

        The log is replaced atomically. Call this only from the stream or while it is stopped.
        """
        last_id = max(warehouse.partitions(self.log), default=0)
        earlier_batches_sql = f"(SELECT * FROM {warehouse.qualified(self.log.name)} WHERE batch_id < {last_id})"
        compacted = warehouse.spark.sql(
            (self.summary or self.query).format(log=earlier_batches_sql)
        )
        rows = compacted.withColumn("batch_id", lit(last_id - 1)).unionByName(
            warehouse.read(self.log, [last_id])
        )
        warehouse.replace(self.log, rows)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the report as of the last completed batch."""
        self.create(warehouse)
        return warehouse.read_view(self.name)


def _latest_per_key_sql(key: str) -> str:
    latest_expr = f"max_by(struct(* EXCEPT ({key}, batch_id)), batch_id) AS latest"
    return f"SELECT {key}, latest.* FROM (SELECT {key}, {latest_expr} FROM {{log}} GROUP BY {key})"


STATE_KPIS = LiveReport(
    "state_kpis",
    "year int, month int, state string, churned_customers bigint, total_customers bigint, charges decimal(24,2)",
    f"SELECT year, month, state, {kpi_columns(charged='total_customers')} FROM {{log}} GROUP BY year, month, state",
    "SELECT year, month, state, sum(churned_customers) AS churned_customers, sum(total_customers) AS total_customers, "
    "sum(charges) AS charges FROM {log} GROUP BY year, month, state",
)
CUSTOMER_STATUS = LiveReport(
    "customer_status",
    "customer_id string, status string, first_load_date date, last_load_date date, last_churn_date date, "
    "monthly_charges decimal(10,2), fact_rows bigint",
    _latest_per_key_sql("customer_id"),
)
HOURLY_ARRIVALS = LiveReport(
    "hourly_arrivals",
    "window_start timestamp_ntz, arrived_rows bigint, late_rows bigint, invalid_rows bigint, oldest_load_date date",
    _latest_per_key_sql("window_start"),
)


def track_state_kpis(
    warehouse: Warehouse, core: DataFrame, location: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `STATE_KPIS`, the monthly KPIs per state. A late-arriving row updates the month of its load date.

    The totals are additive, so each batch writes only its partial aggregates and the view sums them.
    """
    states = materialize(extract_customer_locations(location, ["state"]))

    def write_batch(facts: DataFrame, batch_id: int) -> None:
        STATE_KPIS.publish(
            warehouse,
            aggregate_totals(with_profile(facts, states), [*MONTH, "state"]),
            batch_id,
        )

    STATE_KPIS.create(warehouse)
    facts = with_month(clean(core)).select(
        "row_id", "customer_id", *MONTH, "churn_flag", "monthly_charges"
    )
    return start(facts, warehouse, STATE_KPIS.name, write_batch, every)


def track_customer_status(
    warehouse: Warehouse,
    core: DataFrame,
    every: str | None = None,
    stores: int | None = None,
) -> StreamingQuery:
    """Maintain `CUSTOMER_STATUS`, which classifies each customer as `active`, `churned` or `won_back`.

    The streaming state is one row of aggregates per customer and is independent of arrival order. `stores` sets the
    number of state store partitions, which is fixed when the query first starts. It defaults to the session's shuffle
    partitions, which are sized for the data volume rather than the current number of executors.
    """
    customers = (
        clean(core)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max(struct("load_date", "row_id", "churn_flag", "monthly_charges")).alias(
                "current"
            ),
            F.min("load_date").alias("first_load_date"),
            F.max(when(col("churn_flag") == 1, col("load_date"))).alias(
                "last_churn_date"
            ),
            count("*").alias("fact_rows"),
        )
    )
    status = (
        when(col("current.churn_flag") == 1, "churned")
        .when(col("last_churn_date") < col("current.load_date"), "won_back")
        .otherwise("active")
    )
    current = customers.selectExpr(
        "*", "current.load_date AS last_load_date", "current.monthly_charges"
    )
    with state_partitions(core.sparkSession, stores or get_shuffle_partitions(core)):
        return _publish_updates(
            current.withColumn("status", status), warehouse, CUSTOMER_STATUS, every
        )


def track_arrivals(
    warehouse: Warehouse, core: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `HOURLY_ARRIVALS`: total, late and invalid row counts, with one state row per hourly window."""
    hourly_stats = core.groupBy(window("received_at", "1 hour")).agg(
        count("*").alias("arrived_rows"),
        count_if(is_late("received_at", "load_date")).alias("late_rows"),
        count_if(is_invalid()).alias("invalid_rows"),
        F.min("load_date").alias("oldest_load_date"),
    )
    hourly_stats = hourly_stats.withColumn("window_start", col("window.start"))
    with state_partitions(core.sparkSession, _HOURLY_STATE_PARTITIONS):
        return _publish_updates(hourly_stats, warehouse, HOURLY_ARRIVALS, every)


def _publish_updates(
    updates: DataFrame, warehouse: Warehouse, report: LiveReport, every: str | None
) -> StreamingQuery:
    report.create(warehouse)
    return start(
        updates,
        warehouse,
        report.name,
        partial(report.publish, warehouse),
        every,
        output_mode="update",
    )
