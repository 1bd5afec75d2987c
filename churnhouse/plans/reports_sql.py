"""DuckDB reference queries for the exact (non-approximate) jobs in `reports`."""

from churnhouse.plans.shared_sql import (
    ATTRIBUTES,
    FACTS,
    POPULATION_STATS,
    CUSTOMER_LOCATIONS,
    IS_LATE,
    KPIS,
    CUSTOMER_SERVICES,
    PLACES,
    PROFILES,
    SERVICES,
    fold_case,
    money_sum,
    percent,
    ratio,
    build_query,
)

_MONTHLY = f"SELECT year, month, {KPIS} FROM facts GROUP BY year, month"

CHURN_KPIS = build_query(FACTS, f"{_MONTHLY} ORDER BY year, month")

STORED_KPI_VIEW = f"""
    SELECT year, month, {KPIS} FROM stored_facts JOIN stored_dates USING (date_sk)
    GROUP BY year, month ORDER BY year NULLS FIRST, month NULLS FIRST"""

CHURN_TREND = build_query(
    FACTS,
    f"""
    SELECT year, month, churn_rate_pct, (churn_rate_pct - lag(churn_rate_pct) OVER recent)::DECIMAL(9,2) AS rate_change,
           {ratio("sum(churn_rate_pct) OVER recent", "count(*) OVER recent")} AS rate_mean_3
    FROM per_month WINDOW recent AS (ORDER BY year, month ROWS 2 PRECEDING)""",
    per_month=_MONTHLY,
)

REVENUE_LOST = build_query(
    FACTS,
    f"""
    SELECT year, month,
           {money_sum("monthly_charges", "churn_flag = 1")} AS monthly_lost, {money_sum("monthly_charges")} AS monthly_all,
           {percent("monthly_lost", "monthly_all")} AS monthly_lost_pct,
           {money_sum("total_charges", "churn_flag = 1")} AS lifetime_lost, {money_sum("total_charges")} AS lifetime_all,
           {percent("lifetime_lost", "lifetime_all")} AS lifetime_lost_pct
    FROM facts GROUP BY year, month""",
)

LATE_ARRIVAL_RESTATEMENT = build_query(
    FACTS,
    f"""
    SELECT year, month, count(*) FILTER (NOT {IS_LATE}) AS first_total,
           count(*) FILTER (NOT {IS_LATE} AND churn_flag = 1) AS first_churned,
           {percent("first_churned", "first_total")} AS first_rate_pct,
           count(*) AS final_total, sum(churn_flag)::BIGINT AS final_churned,
           {percent("final_churned", "final_total")} AS final_rate_pct, max(received_at) AS last_received_at
    FROM facts GROUP BY year, month""",
)

TENURE_ANALYSIS = build_query(
    FACTS,
    f"SELECT year, month, tenure_months // 12 AS tenure_band, {KPIS} FROM facts GROUP BY ALL",
)

CUSTOMER_SEGMENTS = build_query(
    FACTS | CUSTOMER_SERVICES,
    f"""
    SELECT year, month, len([edge FOR edge IN [12, 24, 48] IF edge <= tenure_months])::INT AS tenure_band,
           len([edge FOR edge IN [35, 70, 100] IF edge <= monthly_charges])::INT AS charge_band,
           ordered.contract, {KPIS}
    FROM facts LEFT JOIN ordered USING (customer_id) GROUP BY ALL""",
)

CHURN_BY_DEMOGRAPHICS = build_query(
    FACTS | PROFILES,
    f"""
    SELECT year, month, attribute_name, attribute_value, {KPIS}
    FROM described UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN ({ATTRIBUTES})) GROUP BY ALL""",
    described="""
        SELECT * REPLACE (senior_citizen::VARCHAR AS senior_citizen)
        FROM facts LEFT JOIN profiles USING (customer_id)""",
)

SERVICE_USAGE = build_query(
    FACTS | CUSTOMER_SERVICES,
    f"""
    SELECT year, month, service_name, service_value, {KPIS}, {percent("count(*)", "any_value(month_size)")} AS share_pct
    FROM described UNPIVOT INCLUDE NULLS (service_value FOR service_name IN ({SERVICES})) GROUP BY ALL""",
    described="""
        SELECT year, month, churn_flag, monthly_charges,
               count(*) OVER (PARTITION BY year, month) AS month_size, ordered.*
        FROM facts LEFT JOIN ordered USING (customer_id)""",
)

CHURN_BY_LOCATION = build_query(
    FACTS | CUSTOMER_LOCATIONS,
    f"""
    SELECT year, month, 'zip' AS geo_level, state, city, zip_code, {KPIS} FROM located GROUP BY ALL
    UNION ALL SELECT year, month, 'city', state, city, NULL, {KPIS} FROM located GROUP BY ALL
    UNION ALL SELECT year, month, 'state', state, NULL, NULL, {KPIS} FROM located GROUP BY ALL
    UNION ALL SELECT year, month, 'all', NULL, NULL, NULL, {KPIS} FROM located GROUP BY ALL""",
    located="FROM facts LEFT JOIN homes USING (customer_id)",
)

CHURN_BY_POPULATION = build_query(
    FACTS | PLACES,
    f"""
    SELECT year, month, state, city, {KPIS}, {POPULATION_STATS},
           IF(population > 0, 1000 * count(*) / population, NULL) AS customers_per_1000
    FROM facts JOIN places USING (customer_id) GROUP BY year, month, state, city, {POPULATION_STATS}""",
)

CHURN_HOTSPOTS = build_query(
    FACTS | CUSTOMER_LOCATIONS,
    f"""
    SELECT year, state,
           (row_number() OVER (PARTITION BY year, state
                               ORDER BY sum(churn_flag) / count(*) DESC, count(*) DESC, city, zip_code))::INT
           AS place_rank,
           city, zip_code, {KPIS}, {money_sum("monthly_charges", "churn_flag = 1")} AS monthly_lost
    FROM facts JOIN homes USING (customer_id) WHERE state || city || zip_code IS NOT NULL
    GROUP BY year, state, city, zip_code HAVING count(*) >= 30 QUALIFY place_rank <= 5""",
)

CHURN_DASHBOARD_CUBE = build_query(
    FACTS,
    f"""
    SELECT year, quarter, grouping(contract, internet_service, payment_method)::INT AS rolled_up,
           contract, internet_service, payment_method, {KPIS}, count(DISTINCT customer_id) AS distinct_customers
    FROM folded GROUP BY year, quarter, CUBE (contract, internet_service, payment_method)""",
    folded=f"""
        SELECT year, quarter(load_date)::INT AS quarter, customer_id, churn_flag, monthly_charges,
               {fold_case("contract")} AS contract, {fold_case("internet_service")} AS internet_service,
               {fold_case("payment_method")} AS payment_method
        FROM facts""",
)
