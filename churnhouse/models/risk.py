"""Logistic regression model of the probability that an active customer churns in the next loaded month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, last, last_day, nullifzero

from churnhouse.functions.ratios import band
from churnhouse.model import PLAN_COLUMNS
from churnhouse.models.categorical import CategoricalModel
from churnhouse.reports.movements import price_move
from churnhouse.reports.snapshots import customer_window, snapshots_with_neighbours
from churnhouse.warehouse.history import as_of, with_validity_periods
from churnhouse.warehouse.members import (
    extract_customer_attributes,
    extract_customer_services,
)

# Lower bounds of the tenure bands, in months. Risk falls fastest early on, so the early bands are narrow.
TENURE_EDGES = (1, 3, 6, 12, 18, 24, 36, 48, 72)

_ATTRIBUTES = ("senior_citizen", "partner")
_SERVICES = ("online_security", "tech_support")
_FEATURES = (
    *PLAN_COLUMNS,
    *_ATTRIBUTES,
    *_SERVICES,
    "tenure_band",
    "price_move",
    "churned_before",
)


def active_snapshots(
    facts: DataFrame, demographics: DataFrame, services: DataFrame
) -> DataFrame:
    """Return every active snapshot with its features and `churned_next`, the churn flag in the next loaded month.

    Features are point-in-time correct: they use only data loaded by the end of the snapshot's month. `fee` is the
    customer's last positive monthly charge, since a zero may be an invalid value replaced during cleaning.
    `months_after` counts the later loaded months.
    """
    history_window = customer_window()
    derived_columns = {
        "churned_next": col("after.churn_flag"),
        "churned_before": F.max("churn_flag").over(history_window),
        "fee": last(nullifzero("monthly_charges"), ignorenulls=True).over(
            history_window
        ),
        "price_move": price_move(col("before.monthly_charges"), col("monthly_charges")),
        "month_end": last_day("month_start"),
    }
    active = (
        snapshots_with_neighbours(
            facts, ["monthly_charges", "tenure_months", "churn_flag", *PLAN_COLUMNS]
        )
        .withColumns(derived_columns)
        .filter("churn_flag = 0")
        .select(
            "customer_id",
            "month_start",
            "months_after",
            "tenure_months",
            *PLAN_COLUMNS,
            *derived_columns,
        )
    )
    for dimension_history in (
        extract_customer_attributes(demographics, _ATTRIBUTES, within=["load_date"]),
        extract_customer_services(services, _SERVICES, within=["load_date"]),
    ):
        active = as_of(
            active, with_validity_periods(dimension_history), "month_end", spread_by=[]
        )
        active = active.drop("effective_from", "effective_to")
    return active.drop("month_end")


def train(snapshots: DataFrame) -> CategoricalModel:
    """Fit the feature effects on the log-odds of churn, using the labelled rows of `active_snapshots`."""
    labelled = _with_features(snapshots.filter("churned_next IS NOT NULL"))
    combinations = labelled.groupBy(*_FEATURES).agg(
        avg("churned_next").alias("label"), count("*").alias("weight")
    )
    # Smooth the labels away from 0 and 1 to keep the coefficients finite when only one outcome has been observed.
    smoothed = combinations.withColumn("label", expr("0.000001 + 0.999998 * label"))
    return CategoricalModel.fit("binomial", smoothed, _FEATURES)


def score(snapshots: DataFrame, model: CategoricalModel) -> DataFrame:
    """Add the `risk` of churning in the next month to `active_snapshots`."""
    return _with_features(snapshots).withColumn(
        "risk", 1 / (1 + exp(-model.prediction()))
    )


def backtest(snapshots: DataFrame, model_dir: str, months: int = 4) -> DataFrame:
    """Hold out the last `months` loaded months, save a model of the rest to a new directory, and score the holdout."""
    spark = snapshots.sparkSession
    is_holdout = col("months_after") < months
    train(snapshots.filter(~is_holdout)).save(spark, model_dir)
    scored = score(
        snapshots.filter(is_holdout), CategoricalModel.load(spark, model_dir)
    )
    return scored.select("customer_id", "month_start", "churned_next", "risk")


def _with_features(snapshots: DataFrame) -> DataFrame:
    banded = snapshots.withColumn("tenure_band", band("tenure_months", TENURE_EDGES))
    return banded.withColumns(
        {name: expr(f"lower(string({name}))") for name in _FEATURES}
    )
