"""Subscriber base forecasting with a Markov chain over contracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from churnhouse.operators.joins import lookup_join
from churnhouse.reports.snapshots import snapshots_with_neighbours
from churnhouse.scratch import checkpoint


def forecast_customer_base(facts: DataFrame, months: int = 12) -> DataFrame:
    """Return the `expected_customers` per contract, from the last loaded month to `months` ahead.

    Each month, customers stay, change contract or churn according to the historical transition probabilities, and no
    new customers are added. A contract seen only in the last month is an absorbing state. Contracts are free text
    with unbounded cardinality, so the transition matrix is kept as a sparse table.
    """
    # Wrap the contract in a struct so that a null contract is treated as a regular state.
    transition_counts = checkpoint(
        snapshots_with_neighbours(facts, ["contract", "churn_flag"])
        .filter("churn_flag = 0")
        .selectExpr(
            "struct(contract) AS state",
            "IF(after.churn_flag = 0, struct(after.contract), NULL) AS next_state",
            "next_month IS NULL AS is_latest",
        )
        .groupBy("state", "next_state", "is_latest")
        .count()
    )
    states = transition_counts.groupBy("state").agg(
        expr("double(sum(IF(is_latest, count, 0))) AS customers"),
        expr("sum(IF(is_latest, 0, count)) AS observed"),
    )
    joined = lookup_join(
        transition_counts.filter("next_state IS NOT NULL"),
        states,
        ["state"],
        spread_by=["next_state"],
    )
    # Add a self-loop to every state to carry its forecast history into the next iteration.
    transitions = checkpoint(
        joined.selectExpr(
            "state", "next_state", "count / observed AS share", "false AS carries"
        ).union(states.selectExpr("state", "state", "IF(observed = 0, 1D, 0D)", "true"))
    )

    paths = states.selectExpr("state", "array(customers) AS path")
    extended_path = expr(
        "array_append(any_value(IF(carries, path, NULL), true), sum(share * element_at(path, -1)))"
    )
    for _ in range(months):
        paths = (
            transitions.join(paths, "state")
            .groupBy("next_state")
            .agg(extended_path)
            .toDF("state", "path")
        )
    forecast = paths.selectExpr(
        "state.contract", "posexplode(path) AS (months_ahead, expected_customers)"
    )
    return forecast.select("months_ahead", "contract", "expected_customers")
