"""The warehouse's tables: staging, five dimensions and one fact table, plus the records of each load."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    VarcharType,
)


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of one warehouse table.

    Attributes:
        name: The table's name in the catalog.
        columns: Column types by name, in stored order.
        surrogate_key: A column that the warehouse fills, where it is null, with values above all stored ones.
        natural_key: The columns that identify a dimension member, or the source row behind a row.
        optional: Columns that written rows may lack, each with the SQL value it then gets.
        partition: The whole-number column by whose values the table can be replaced in part. If the table also has a
            `channel`, each channel's share of a partition is stored and replaced by itself.
        group: A folder that the table shares with others, so that one write can deal rows out among them.
    """

    name: str
    columns: Mapping[str, DataType]
    surrogate_key: str | None = None
    natural_key: tuple[str, ...] = ()
    optional: Mapping[str, str] = field(default_factory=dict)
    partition: str | None = None
    group: str | None = None

    @classmethod
    def like(
        cls, name: str, schema: StructType, partition: str | None = None
    ) -> "Table":
        """Define a table that holds rows of the given schema."""
        return cls(
            name,
            {column.name: column.dataType for column in schema},
            partition=partition,
        )

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that written rows must have."""
        return tuple(
            name
            for name in self.columns
            if name not in self.optional and name != self.surrogate_key
        )

    @property
    def layout(self) -> tuple[str, ...]:
        """The columns whose values name the table's subfolders. They come last in `columns`."""
        return tuple(
            name
            for name in (self.partition, "channel")
            if self.partition and name in self.columns
        )

    @property
    def folder(self) -> str:
        """Where the table lies within its warehouse."""
        return f"{self.group}/target={self.name}" if self.group else self.name

    def frame_type(self, name: str) -> str:
        """Return the type that a column has in a DataFrame, where text has no declared width."""
        declared = self.columns[name]
        return (
            "string" if isinstance(declared, VarcharType) else declared.simpleString()
        )


def _null_defaults(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "NULL")


CUSTOMER_ID = VarcharType(64)
CHURN_LABEL = VarcharType(32)
MEASURES = {
    "monthly_charges": DecimalType(10, 2),
    "total_charges": DecimalType(12, 2),
    "tenure_months": IntegerType(),
}
OBSERVATION_COLUMNS = {**MEASURES, "churn_flag": ByteType(), "churn_label": CHURN_LABEL}
CUSTOMER_ATTRIBUTES = {
    "gender": VarcharType(16),
    "senior_citizen": ByteType(),
    "partner": VarcharType(8),
    "dependents": VarcharType(8),
    "age_group": VarcharType(32),
}
VALIDITY_COLUMNS = {
    "effective_from": DateType(),
    "effective_to": DateType(),
    "is_current": ByteType(),
}
GEOGRAPHY_COLUMNS = {
    "state": VarcharType(64),
    "city": VarcharType(128),
    "zip_code": VarcharType(16),
    "county": VarcharType(128),
    "latitude": DecimalType(9, 6),
    "longitude": DecimalType(9, 6),
}
CITY_METRICS = {
    "population": IntegerType(),
    "population_density": DecimalType(12, 4),
    "median_income": DecimalType(12, 2),
    "unemployment_rate": DecimalType(5, 2),
}
SERVICES = {
    "phone_service": VarcharType(8),
    "multiple_lines": VarcharType(16),
    "internet_service": VarcharType(32),
    "online_security": VarcharType(16),
    "online_backup": VarcharType(16),
    "device_protection": VarcharType(16),
    "tech_support": VarcharType(16),
    "streaming_tv": VarcharType(16),
    "streaming_movies": VarcharType(16),
    "paperless_billing": VarcharType(16),
    "contract": VarcharType(32),
    "payment_method": VarcharType(64),
}
# The service columns that the core extract repeats in every monthly row.
PLAN_COLUMNS = ("contract", "internet_service", "payment_method")

# The ways by which rows reach the warehouse. A load never touches the rows of another channel.
EXTRACT = "extract"
WORKBOOK = "workbook"
PORTAL = "portal"
CSV = "csv"

# Where a row came from. Extracts have only `row_id`; for a sheet it is the row number within `sheet_id`. Rows that were
# staged together share a `load_id`, which their facts keep.
_LINEAGE_COLUMNS = {
    "source_name": StringType(),
    **dict.fromkeys(("load_id", "delivery_id", "sheet_id", "row_id"), LongType()),
}
_LINEAGE_DEFAULTS = {
    **_null_defaults(*_LINEAGE_COLUMNS),
    "source_name": "'core'",
    "channel": f"'{EXTRACT}'",
}
_PARTITION_COLUMNS = {"date_sk": LongType(), "channel": VarcharType(16)}
_SOURCE_ROW_KEY = ("row_id", "sheet_id", "source_name", *_PARTITION_COLUMNS)
_DIMENSION_LINEAGE_COLUMNS = {
    "source_sheet_id": LongType(),
    "source_row_id": LongType(),
}
_RAW_COLUMNS = dict.fromkeys(
    ("customer_id", *(f"raw_{name}" for name in MEASURES), "churn_label"), StringType()
)

STAGING = Table(
    "stg_churn",
    {
        **_LINEAGE_COLUMNS,
        "customer_id": CUSTOMER_ID,
        **OBSERVATION_COLUMNS,
        "notes": StringType(),
        **_PARTITION_COLUMNS,
    },
    natural_key=_SOURCE_ROW_KEY,
    optional={**_LINEAGE_DEFAULTS, "notes": "NULL"},
    partition="date_sk",
    group="intake",
)
QUARANTINE = Table(
    "stg_quarantine",
    {
        **_LINEAGE_COLUMNS,
        "load_date": DateType(),
        **_RAW_COLUMNS,
        "reasons": StringType(),
        **_PARTITION_COLUMNS,
    },
    natural_key=_SOURCE_ROW_KEY,
    optional=_LINEAGE_DEFAULTS,
    partition="date_sk",
    group="intake",
)
FILE_LEDGER = Table(
    "file_ledger",
    {
        "channel": StringType(),
        "delivery_id": LongType(),
        "sheet_id": LongType(),
        "source_name": StringType(),
        "path": StringType(),
        "outcome": StringType(),
        "error": StringType(),
        "row_count": LongType(),
        "misfit_rows": LongType(),
        "column_mapping": MapType(StringType(), StringType()),
    },
)
DELIVERY_LEDGER = Table(
    "delivery_ledger",
    {
        "entry_no": LongType(),
        "channel": StringType(),
        "delivery_id": LongType(),
        "folder": StringType(),
        "digest": StringType(),
        "sheet_id": LongType(),
        "date_sk": LongType(),
        "outcome": StringType(),
        "staged_rows": LongType(),
        "missing_sources": ArrayType(StringType()),
    },
    surrogate_key="entry_no",
)

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_sk": LongType(),
        "customer_id": CUSTOMER_ID,
        **CUSTOMER_ATTRIBUTES,
        **VALIDITY_COLUMNS,
    },
    surrogate_key="customer_sk",
    natural_key=("customer_id",),
    optional={
        **_null_defaults(*CUSTOMER_ATTRIBUTES, "effective_from", "effective_to"),
        "is_current": "1",
    },
)
CUSTOMER_HISTORY = Table(
    "dim_customer_history",
    {
        "customer_sk": LongType(),
        "customer_id": CUSTOMER_ID,
        "version_no": IntegerType(),
        **CUSTOMER_ATTRIBUTES,
        **VALIDITY_COLUMNS,
    },
    surrogate_key="customer_sk",
    natural_key=("customer_id", "version_no"),
)
# Each customer's attributes in every load that listed them, from which a late load rebuilds their versions.
DATED_PROFILES = Table(
    "customer_profiles",
    {
        "customer_id": CUSTOMER_ID,
        "effective_from": DateType(),
        **_DIMENSION_LINEAGE_COLUMNS,
        **CUSTOMER_ATTRIBUTES,
    },
    natural_key=("customer_id", "effective_from", *_DIMENSION_LINEAGE_COLUMNS),
    optional=_null_defaults("source_sheet_id"),
)
DIM_GEOGRAPHY = Table(
    "dim_geography",
    {"geo_sk": LongType(), **_DIMENSION_LINEAGE_COLUMNS, **GEOGRAPHY_COLUMNS},
    surrogate_key="geo_sk",
    natural_key=("state", "city", "zip_code"),
    optional=_null_defaults(*_DIMENSION_LINEAGE_COLUMNS),
)
DIM_POPULATION = Table(
    "dim_population",
    {
        "population_sk": LongType(),
        **_DIMENSION_LINEAGE_COLUMNS,
        "city": GEOGRAPHY_COLUMNS["city"],
        "state": GEOGRAPHY_COLUMNS["state"],
        **CITY_METRICS,
    },
    surrogate_key="population_sk",
    natural_key=("state", "city"),
    optional=_null_defaults(*_DIMENSION_LINEAGE_COLUMNS),
)
DIM_SERVICES = Table(
    "dim_services",
    {"service_sk": LongType(), **SERVICES},
    surrogate_key="service_sk",
    natural_key=tuple(SERVICES),
)
DIM_TIME = Table(
    "dim_time",
    {
        "date_sk": LongType(),
        "d_date": DateType(),
        **dict.fromkeys(("year", "quarter", "month", "day"), IntegerType()),
    },
    natural_key=("date_sk",),
)

# The fact table's foreign keys and the dimensions they reach.
FOREIGN_KEYS = {
    "customer_sk": DIM_CUSTOMER,
    "geo_sk": DIM_GEOGRAPHY,
    "population_sk": DIM_POPULATION,
    "service_sk": DIM_SERVICES,
    "date_sk": DIM_TIME,
}
_FACT_KEYS = dict.fromkeys(FOREIGN_KEYS, LongType())
FACT = Table(
    "fact_churn",
    {
        "fact_sk": LongType(),
        **_LINEAGE_COLUMNS,
        **OBSERVATION_COLUMNS,
        **_FACT_KEYS,
        **_PARTITION_COLUMNS,
    },
    surrogate_key="fact_sk",
    natural_key=_SOURCE_ROW_KEY,
    optional={
        **_LINEAGE_DEFAULTS,
        **_null_defaults("customer_sk", "geo_sk", "population_sk", "service_sk"),
    },
    partition="date_sk",
)
# Facts that were taken out on purpose, and that promotion therefore does not miss.
REMOVED_FACTS = Table(
    "removed_facts",
    {
        **dict.fromkeys(("fact_sk", "kept_sk", "load_id"), LongType()),
        **_PARTITION_COLUMNS,
    },
    natural_key=("fact_sk",),
    partition="date_sk",
)
# Each customer's last fact of each month, yyyymm. `facts_digest` tells which facts of the month it was drawn from.
SNAPSHOTS = Table(
    "customer_snapshots",
    {
        "customer_id": CUSTOMER_ID,
        "month_start": DateType(),
        "row_id": LongType(),
        **MEASURES,
        "churn_flag": ByteType(),
        **dict.fromkeys(("fact_rows", "facts_digest", "month_sk"), LongType()),
    },
    natural_key=("customer_id", "month_sk"),
    partition="month_sk",
)

STAR_TABLES = (STAGING, *FOREIGN_KEYS.values(), FACT)
