"""Impute the monthly charges that cleaning sets to zero, based on each customer's subscribed services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    lower,
    percentile_approx,
    when,
)

from churnhouse.functions.dates import month_start
from churnhouse.functions.numbers import is_non_negative
from churnhouse.functions.text import fold_case
from churnhouse.model import PLAN_COLUMNS, SERVICES
from churnhouse.models.categorical import CategoricalModel
from churnhouse.scratch import materialize
from churnhouse.warehouse.history import as_of, with_validity_periods
from churnhouse.warehouse.members import extract_customer_services
from churnhouse.warehouse.staging import clean

_ADD_ONS = tuple(name for name in SERVICES if name not in PLAN_COLUMNS)
# Minimum row count for the median to be a reliable price despite data entry errors or duplicates.
_MIN_SUPPORT_ROWS = 9


def impute_charges(core: DataFrame, services: DataFrame) -> DataFrame:
    """Return each fact's `actual` monthly charge (null if invalid) and its `predicted` charge.

    A charge is modelled as a sum of prices: one per plan column of the fact, and one per add-on service that the
    customer had as of the load date. `split` is `missing` if there is no actual charge, `test` for the latest month,
    which is held out for evaluation, and `train` otherwise.
    """
    facts = clean(core.withColumn("usable", is_non_negative(col("monthly_charges"))))
    add_ons = extract_customer_services(services, _ADD_ONS, within=["load_date"])
    add_ons = with_validity_periods(
        add_ons.withColumns({name: lower(name) for name in _ADD_ONS})
    )
    examples = materialize(
        as_of(facts, add_ons, "load_date", spread_by=["row_id"], probe=core).select(
            "row_id",
            month_start("load_date").alias("month_start"),
            when(col("usable"), col("monthly_charges")).alias("actual"),
            *(fold_case(name).alias(name) for name in PLAN_COLUMNS),
            *_ADD_ONS,
        )
    )
    is_latest_month = col("month_start") == lit(
        examples.agg(F.max("month_start")).first()[0]
    )
    examples = examples.withColumn(
        "split",
        when(isnull("actual"), "missing")
        .when(is_latest_month, "test")
        .otherwise("train"),
    )

    price_model = _fit_price_model(examples.filter("split = 'train'"))
    return examples.select(
        "row_id",
        "split",
        "actual",
        greatest(price_model.prediction(), lit(0.0)).alias("predicted"),
    )


def _fit_price_model(train_df: DataFrame) -> CategoricalModel:
    """Fit a price model to the median charge of each service combination, which is robust to data entry errors.

    Combinations with fewer than `_MIN_SUPPORT_ROWS` rows are capped at the highest median of those with enough rows.
    """
    median = percentile_approx(col("actual").cast("double"), 0.5).alias("label")
    combinations = materialize(
        train_df.groupBy(*SERVICES).agg(median, count("*").alias("weight"))
    )
    (price_cap,) = (
        combinations.filter(col("weight") >= _MIN_SUPPORT_ROWS)
        .agg(F.max("label"))
        .first()
    )
    capped = combinations.withColumn("label", least("label", lit(price_cap)))
    return CategoricalModel.fit("gaussian", capped, list(SERVICES))
