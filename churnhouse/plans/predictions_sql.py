"""DuckDB SQL equivalent of the only job in `predictions` with an exact result."""

from churnhouse.plans.shared_sql import SNAPSHOTS, build_query

FORECAST_SUBSCRIBER_BASE = build_query(
    SNAPSHOTS,
    "FROM forecast",
    active="""
        SELECT s.contract, next_month, n.churn_flag AS next_flag, n.contract AS next_contract,
               count(next_month) OVER (PARTITION BY s.contract) AS observed
        FROM snapshots s JOIN loaded USING (month_start)
        LEFT JOIN snapshots n ON n.customer_id = s.customer_id AND n.month_start = next_month
        WHERE s.churn_flag = 0""",
    transitions="""
        SELECT contract, next_contract, count(*) / observed AS share
        FROM active WHERE next_flag = 0 GROUP BY contract, next_contract, observed
        UNION ALL SELECT DISTINCT contract, contract, IF(observed = 0, 1, 0) FROM active""",
    forecast="""
        SELECT 0 AS months_ahead, contract, (count(*) FILTER (next_month IS NULL))::DOUBLE AS expected_customers
        FROM active GROUP BY contract
        UNION ALL
        SELECT months_ahead + 1, next_contract, sum(expected_customers * share)
        FROM forecast f JOIN transitions t ON t.contract IS NOT DISTINCT FROM f.contract
        WHERE months_ahead < 12 GROUP BY months_ahead, next_contract""",
)
