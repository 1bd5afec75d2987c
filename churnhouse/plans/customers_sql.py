"""DuckDB reference queries for the jobs in `customers`."""

from churnhouse.plans.shared_sql import (
    ATTRIBUTES,
    CUSTOMER_LOCATIONS,
    CUSTOMER_SERVICES,
    PLANS,
    PROFILES,
    SERVICES,
    SNAPSHOTS,
    money_sum,
    percent,
    ratio,
    same,
    build_query,
)

# Full outer join of each customer's snapshots for a loaded month (`new`) and the previous loaded month (`old`).
_CONSECUTIVE_SNAPSHOTS_SQL = """
    FROM (SELECT snapshots.* REPLACE (next_month AS month_start) FROM snapshots JOIN loaded USING (month_start)) old
    FULL JOIN snapshots new USING (customer_id, month_start)
    WHERE month_start IN (SELECT next_month FROM loaded)"""

DEDUPE_MONTHLY_SNAPSHOTS = build_query(SNAPSHOTS, "FROM snapshots")

REPLACE_CUSTOMER_MART = build_query(
    SNAPSHOTS | PROFILES | CUSTOMER_LOCATIONS | CUSTOMER_SERVICES,
    """
    SELECT lives.*, monthly_charges, tenure_months, churn_flag, latest.contract, gender, age_group, state, city,
           internet_service, payment_method
    FROM lives JOIN latest USING (customer_id) LEFT JOIN profiles USING (customer_id)
    LEFT JOIN homes USING (customer_id) LEFT JOIN ordered USING (customer_id)""",
    lives=f"""
        SELECT customer_id, min(month_start) AS first_month, max(month_start) AS last_month, count(*) AS months_seen,
               {money_sum("monthly_charges")} AS billed, sum(churn_flag)::BIGINT AS times_churned
        FROM snapshots GROUP BY customer_id""",
)

RETENTION = build_query(
    SNAPSHOTS,
    f"""
    SELECT s.month_start, next_month, count(*) FILTER (s.churn_flag = 0) AS active_customers,
           count(*) FILTER (s.churn_flag = 0 AND n.churn_flag = 0) AS retained,
           count(*) FILTER (s.churn_flag = 0 AND n.churn_flag = 1) AS churned,
           count(*) FILTER (s.churn_flag = 0 AND n.churn_flag IS NULL) AS vanished,
           {percent("retained", "active_customers")} AS retention_pct
    FROM snapshots s JOIN loaded USING (month_start)
    LEFT JOIN snapshots n ON n.customer_id = s.customer_id AND n.month_start = next_month
    WHERE next_month IS NOT NULL GROUP BY s.month_start, next_month""",
)

INCREMENTAL_RETENTION = RETENTION

REVENUE_BRIDGE = build_query(
    SNAPSHOTS,
    f"""
    SELECT month_start, {money_sum("was")} AS opening,
           {money_sum("now", "was IS NULL AND first_month = month_start")} AS acquired,
           {money_sum("now", "was IS NULL AND first_month < month_start")} AS returned,
           {money_sum("now - was", "now > was")} AS expansion, {money_sum("was - now", "now < was")} AS contraction,
           {money_sum("was", "flag_now = 1")} AS churned, {money_sum("was", "flag_now IS NULL")} AS vanished,
           {money_sum("now")} AS closing
    FROM revenues JOIN firsts USING (customer_id) GROUP BY month_start""",
    firsts="SELECT customer_id, min(month_start) AS first_month FROM snapshots GROUP BY customer_id",
    revenues=f"""
        SELECT customer_id, month_start, IF(old.churn_flag = 0, old.monthly_charges, NULL) AS was,
               IF(new.churn_flag = 0, new.monthly_charges, NULL) AS now, new.churn_flag AS flag_now {_CONSECUTIVE_SNAPSHOTS_SQL}""",
)

SNAPSHOT_CHANGE_FEED = build_query(
    SNAPSHOTS,
    f"""
    SELECT month_start, customer_id,
           CASE WHEN old.row_id IS NULL THEN 'added' WHEN new.row_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
           old.monthly_charges AS old_monthly_charges, new.monthly_charges AS new_monthly_charges,
           old.contract AS old_contract, new.contract AS new_contract,
           old.churn_flag AS old_churn_flag, new.churn_flag AS new_churn_flag
    {_CONSECUTIVE_SNAPSHOTS_SQL} AND NOT ({same("old", "new", "monthly_charges, contract, churn_flag")})""",
)

CHURN_AFTER_PRICE_CHANGE = build_query(
    SNAPSHOTS,
    f"""
    SELECT b.contract,
           CASE WHEN b.monthly_charges < a.monthly_charges THEN 'cut'
                WHEN b.monthly_charges = a.monthly_charges THEN 'same'
                WHEN b.monthly_charges <= 1.05 * a.monthly_charges THEN 'small_rise'
                ELSE 'large_rise' END AS price_move,
           count(*) AS cases, sum(c.churn_flag)::BIGINT AS churned, {percent("churned", "cases")} AS churn_rate_pct
    FROM snapshots b JOIN loaded USING (month_start)
    JOIN snapshots a ON a.customer_id = b.customer_id AND a.month_start = previous_month
    JOIN snapshots c ON c.customer_id = b.customer_id AND c.month_start = next_month
    WHERE a.churn_flag = 0 AND b.churn_flag = 0 AND a.monthly_charges > 0 AND b.monthly_charges > 0 GROUP BY 1, 2""",
)

COHORT_RETENTION = build_query(
    SNAPSHOTS,
    f"""
    SELECT cohort_month, l.month_start, date_diff('month', cohort_month, l.month_start)::INT AS months_since,
           count(*) AS cohort_size, count(*) FILTER (churn_flag = 0) AS active_customers,
           {money_sum("monthly_charges", "churn_flag = 0")} AS active_charges,
           {percent("active_customers", "cohort_size")} AS retention_pct
    FROM members m JOIN loaded l ON l.month_start >= cohort_month
    LEFT JOIN snapshots s ON s.customer_id = m.customer_id AND s.month_start = l.month_start
    GROUP BY cohort_month, l.month_start""",
    members="SELECT customer_id, min(month_start) AS cohort_month FROM snapshots GROUP BY customer_id",
)

SUBSCRIPTION_SPELLS = build_query(
    SNAPSHOTS,
    f"""
    SELECT customer_id, spell_no, min(month_start) AS first_month, max(month_start) AS last_month,
           count(*) AS snapshots,
           {money_sum("monthly_charges")} AS billed, arg_max(churn_flag, month_start) = 1 AS ended_in_churn,
           date_diff('month', lag(max(month_start)) OVER (PARTITION BY customer_id ORDER BY spell_no),
                     min(month_start))::INT AS months_away
    FROM numbered GROUP BY customer_id, spell_no""",
    marked="""
        SELECT *, lag(churn_flag, 1, 1) OVER (PARTITION BY customer_id ORDER BY month_start) AS starts
        FROM snapshots""",
    numbered="""
        SELECT *, (sum(starts) OVER (PARTITION BY customer_id ORDER BY month_start))::INT AS spell_no FROM marked""",
)

TENURE_SURVIVAL_CURVE = build_query(
    SNAPSHOTS,
    "SELECT *, product(1 - hazard) OVER (PARTITION BY contract ORDER BY tenure_months) AS survival FROM life_table",
    life_table="""
        SELECT contract, tenure_months, count(*) AS at_risk, sum(churn_flag)::BIGINT AS churned,
               churned / at_risk AS hazard
        FROM snapshots GROUP BY contract, tenure_months""",
)

CUSTOMER_VALUE_DECILES = build_query(
    SNAPSHOTS,
    f"""
    SELECT decile, count(*) AS customers, sum(churn_flag)::BIGINT AS churned, min(total_charges) AS min_value,
           max(total_charges) AS max_value, {money_sum("total_charges")} AS value_sum,
           {percent("sum(total_charges)", "SELECT sum(total_charges) FROM latest")} AS value_share_pct
    FROM ranked GROUP BY decile""",
    ranked="""
        SELECT *, (1 + 10 * (row_number() OVER (ORDER BY total_charges DESC, customer_id) - 1) // count(*) OVER ())::INT
                  AS decile
        FROM latest""",
)

SERVICE_BUNDLE_CHURN = build_query(
    SNAPSHOTS | CUSTOMER_SERVICES,
    f"""
    SELECT bundle, items, count(*) AS customers, sum(churn_flag)::BIGINT AS churned,
           {percent("churned", "customers")} AS churn_rate_pct
    FROM held WHERE items > 0 GROUP BY bundle, items""",
    holders="SELECT churn_flag, ordered.*, count(*) OVER () AS everyone FROM latest JOIN ordered USING (customer_id)",
    choices=f"FROM holders UNPIVOT (value FOR service IN ({SERVICES})) WHERE value != ''",
    held="""
        SELECT customer_id, churn_flag, NULL::VARCHAR AS bundle, 0 AS items, '' AS last_service FROM holders
        UNION ALL
        SELECT c.customer_id, c.churn_flag, concat_ws(';', bundle, service || '=' || value) AS larger,
               items + 1, service
        FROM held h JOIN choices c ON c.customer_id = h.customer_id AND service > last_service
        QUALIFY 20 * count(*) OVER (PARTITION BY larger) >= everyone""",
)

CHURN_DRIVER_STRENGTH = build_query(
    SNAPSHOTS | PROFILES | CUSTOMER_SERVICES,
    """
    SELECT feature, everyone AS customers, count(DISTINCT [category]) AS categories,
           sum(pow(observed - expected, 2) / expected) AS chi_square, sqrt(chi_square / everyone) AS cramers_v
    FROM cells GROUP BY feature, everyone""",
    described="""
        SELECT churn_flag, profiles.* REPLACE (senior_citizen::VARCHAR AS senior_citizen),
               ordered.* EXCLUDE (customer_id)
        FROM latest LEFT JOIN profiles USING (customer_id) LEFT JOIN ordered USING (customer_id)""",
    answers=f"FROM described UNPIVOT INCLUDE NULLS (category FOR feature IN ({ATTRIBUTES}, {SERVICES}))",
    flags="""
        SELECT churn_flag AS flag, count(*) AS flagged, (sum(count(*)) OVER ())::BIGINT AS everyone
        FROM latest GROUP BY churn_flag""",
    cells="""
        SELECT feature, category, everyone, count(*) FILTER (churn_flag = flag) AS observed,
               count(*) * flagged / everyone AS expected
        FROM answers, flags GROUP BY feature, category, flag, flagged, everyone""",
)

PLAN_MIGRATIONS = build_query(
    SNAPSHOTS | PLANS,
    f"""
    SELECT plan_column, a.value AS old_value, b.value AS new_value, count(*) AS moves,
           {ratio("sum(b.fee - a.fee)", "count(b.fee - a.fee)", 10)} AS avg_fee_change, count(c.row_id) AS followed,
           {percent("sum(c.churn_flag)", "followed")} AS churn_rate_pct
    FROM choices a JOIN choices b USING (customer_id, plan_column)
    JOIN loaded l ON l.month_start = b.month_start AND previous_month = a.month_start
    LEFT JOIN snapshots c ON c.customer_id = b.customer_id AND c.month_start = next_month
    WHERE a.value != b.value GROUP BY 1, 2, 3""",
    choices="""
        SELECT customer_id, month_start, nullif(monthly_charges, 0) AS fee, column_name AS plan_column,
               final_text AS value
        FROM plans JOIN snapshots USING (row_id) WHERE churn_flag = 0""",
)


def _winback_rate_sql(months: int) -> str:
    window_end = f"month_start + INTERVAL {months} MONTH"
    winback_pct = percent(f"count(*) FILTER (back_in <= {window_end})", "count(*)")
    return f"IF({window_end} <= (SELECT max(month_start) FROM loaded), {winback_pct}, NULL) AS within_{months}_pct"


WINBACK_RATES = build_query(
    SNAPSHOTS,
    f"""
    SELECT month_start, count(*) AS churned, count(back_in) AS won_back,
           {_winback_rate_sql(3)}, {_winback_rate_sql(6)}, {_winback_rate_sql(12)}
    FROM followed WHERE churn_flag = 1 GROUP BY month_start""",
    followed="""
        SELECT *, (SELECT min(month_start) FROM snapshots later
                   WHERE later.customer_id = s.customer_id AND later.month_start > s.month_start AND churn_flag = 0)
                  AS back_in
        FROM snapshots s""",
)
