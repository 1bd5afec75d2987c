"""DuckDB SQL equivalents of the jobs in `loading`, omitting generated surrogate keys, whose values are unspecified."""

from churnhouse.plans.shared_sql import (
    CONFORMED_SERVICES,
    DATES,
    FACTS,
    GEOGRAPHY,
    KPIS,
    OBSERVATION_COLUMNS,
    CUSTOMER_SERVICES,
    PLACES,
    POPULATION,
    PROFILES,
    SERVICES,
    SOURCE_ROWS,
    build_fact_ctes,
    fold_accents,
    money_sum,
    same,
    build_query,
)

_CORE_OR_FALLBACK_ROWS = "FROM core_rows UNION ALL FROM fallback_rows WHERE load_date NOT IN (SELECT load_date FROM core_rows)"
_CORE_OR_FALLBACK_FACTS = (
    SOURCE_ROWS | {"chosen": _CORE_OR_FALLBACK_ROWS} | build_fact_ctes("chosen")
)
_CHURN_AND_CHARGE_AGGS = f"sum(churn_flag)::BIGINT AS churned_rows, {money_sum('monthly_charges')} AS monthly_sum"

STAGE_CHURN = build_query(
    FACTS, f"SELECT row_id, date_sk, customer_id, {OBSERVATION_COLUMNS} FROM facts"
)

SOURCE_FALLBACK = build_query(
    _CORE_OR_FALLBACK_FACTS,
    f"SELECT source_name, row_id, date_sk, customer_id, {OBSERVATION_COLUMNS} FROM facts",
)

PROMOTE_STAR = build_query(
    FACTS | PROFILES | PLACES | CUSTOMER_SERVICES,
    f"""
    SELECT row_id, load_date AS d_date, customer_id, gender, state, city, zip_code, latitude, population,
           online_security, ordered.contract, {OBSERVATION_COLUMNS}
    FROM facts LEFT JOIN profiles USING (customer_id) LEFT JOIN places USING (customer_id)
    LEFT JOIN ordered USING (customer_id)""",
)


def _first_per_id_and_date(table: str, columns: str) -> str:
    return f"""SELECT left(customer_id, 64) AS id, load_date AS since, {columns} FROM {table}
               QUALIFY row_number() OVER (PARTITION BY id, since ORDER BY row_id) = 1"""


def _first_per_key(
    table: str, key_columns: str, order_by: str = "source_row_id"
) -> str:
    return f"FROM {table} QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY {order_by}) = 1"


def _normalized_key(columns: str, table: str | None = None) -> str:
    return f"[{', '.join(fold_accents(f'{table}.{name}' if table else name) for name in columns.split(', '))}]"


PROMOTE_STAR_AS_OF = build_query(
    FACTS | PROFILES | GEOGRAPHY | POPULATION,
    f"""
    SELECT row_id, load_date AS d_date, customer_id, gender, g.state, g.city, g.zip_code, latitude, population,
           online_security, o.contract, {OBSERVATION_COLUMNS}
    FROM facts LEFT JOIN profiles USING (customer_id)
    ASOF LEFT JOIN homes h ON h.id = customer_id AND load_date >= h.since
    ASOF LEFT JOIN orders o ON o.id = customer_id AND load_date >= o.since
    LEFT JOIN zips g ON h.id IS NOT NULL AND {same("h", "g", "state, city, zip_code")}
    LEFT JOIN towns c ON h.id IS NOT NULL AND {same("h", "c", "state, city")}""",
    homes=_first_per_id_and_date("locations", "state, city, zip_code"),
    orders=_first_per_id_and_date("services_extract", CONFORMED_SERVICES),
    zips=_first_per_key("geography", "state, city, zip_code"),
    towns=_first_per_key("cities", "state, city"),
)

_NORMALIZED_ID = fold_accents("left(customer_id, 64)")

PROMOTE_STAR_IGNORING_CASE = build_query(
    FACTS | GEOGRAPHY | POPULATION,
    f"""
    SELECT f.row_id, f.load_date AS d_date, left(p.customer_id, 64) AS customer_id, left(gender, 16) AS gender, g.state,
           g.city, g.zip_code, g.latitude, population, s.online_security, s.contract,
           f.monthly_charges, f.total_charges, f.tenure_months, churn_flag, f.churn_label
    FROM (SELECT *, {_NORMALIZED_ID} AS id FROM facts) f
    LEFT JOIN people p USING (id) LEFT JOIN profiles USING (id)
    LEFT JOIN homes h USING (id) LEFT JOIN orders o USING (id)
    LEFT JOIN zips g ON h.row_id IS NOT NULL
         AND {_normalized_key("state, city, zip_code", "h")} IS NOT DISTINCT FROM {_normalized_key("state, city, zip_code", "g")}
    LEFT JOIN towns c ON h.row_id IS NOT NULL
         AND {_normalized_key("state, city", "h")} IS NOT DISTINCT FROM {_normalized_key("state, city", "c")}
    LEFT JOIN bundles s ON o.row_id IS NOT NULL
         AND {_normalized_key(SERVICES, "o")} IS NOT DISTINCT FROM {_normalized_key(SERVICES, "s")}""",
    choices=f"SELECT row_id, customer_id, {CONFORMED_SERVICES} FROM services_extract",
    people=f"SELECT *, {_NORMALIZED_ID} AS id {_first_per_key('core_extract', 'id', 'row_id')}",
    profiles=f"SELECT *, {_NORMALIZED_ID} AS id {_first_per_key('demographics_extract', 'id', 'row_id')}",
    homes=f"SELECT *, {_NORMALIZED_ID} AS id {_first_per_key('locations', 'id', 'row_id')}",
    orders=f"SELECT *, {_NORMALIZED_ID} AS id {_first_per_key('choices', 'id', 'row_id')}",
    zips=_first_per_key(
        "locations", _normalized_key("state, city, zip_code"), "row_id"
    ),
    towns=_first_per_key("statistics", _normalized_key("state, city")),
    bundles=_first_per_key("choices", _normalized_key(SERVICES), "row_id"),
)

BACKFILL_FACT_KEYS = build_query(
    PLACES | CUSTOMER_SERVICES,
    """
    SELECT f.*, state, city, zip_code, population, internet_service, contract
    FROM stored_facts f LEFT JOIN stored_customers USING (customer_sk)
    LEFT JOIN places USING (customer_id) LEFT JOIN ordered USING (customer_id)""",
)

INCREMENTAL_MONTHLY_LOAD = build_query(
    _CORE_OR_FALLBACK_FACTS | DATES,
    f"""
    SELECT year, month, {KPIS}, count(*) FILTER (introduces_customer) AS new_customers
    FROM final_facts JOIN dates USING (date_sk) GROUP BY year, month""",
    final_facts="""
        SELECT date_sk, churn_flag, monthly_charges,
               customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stored_customers)
               AND row_number() OVER (PARTITION BY customer_id ORDER BY date_sk) = 1 AS introduces_customer
        FROM facts
        UNION ALL
        SELECT date_sk, churn_flag, monthly_charges, false FROM stored_facts ANTI JOIN facts USING (date_sk)""",
)

APPEND_MODE_PROMOTION = build_query(
    FACTS,
    f"SELECT run_year AS year, 12 AS month, {KPIS} FROM promoted GROUP BY run_year",
    promoted="""
        SELECT 2023 AS run_year, * FROM facts WHERE load_date <= DATE '2023-12-31'
        UNION ALL SELECT 2024, * FROM facts""",
)

RELOAD_ONE_DATE = build_query(
    SOURCE_ROWS
    | {
        "shared": "SELECT max(load_date) AS last_shared FROM core_rows SEMI JOIN fallback_rows USING (load_date)",
        "corrected": """
            FROM core_rows WHERE load_date IS DISTINCT FROM (FROM shared)
            UNION ALL FROM fallback_rows WHERE load_date = (FROM shared)""",
    }
    | build_fact_ctes("corrected"),
    f"""
    SELECT date_sk, count(*) AS fact_rows, {_CHURN_AND_CHARGE_AGGS}, load_date IS NOT DISTINCT FROM (FROM shared) AS reloaded
    FROM facts GROUP BY date_sk, load_date""",
)

RESUME_INTERRUPTED_PROMOTION = build_query(
    FACTS,
    f"""
    SELECT date_sk, count(*) AS fact_rows, count(*) FILTER (customer_id IS NULL) AS unkeyed_rows,
           count(DISTINCT customer_id) AS customers,
           count(DISTINCT customer_id) FILTER (customer_sk IS NULL) AS new_customers, {_CHURN_AND_CHARGE_AGGS}
    FROM facts LEFT JOIN stored_customers USING (customer_id) GROUP BY date_sk""",
)

LOAD_FACT_CHURN = build_query(
    FACTS,
    f"""
    SELECT row_id, customer_sk, NULL::BIGINT AS geo_sk, NULL::BIGINT AS population_sk, NULL::BIGINT AS service_sk,
           date_sk, {OBSERVATION_COLUMNS}
    FROM facts LEFT JOIN stored_customers USING (customer_id)""",
)

REMOVE_DUPLICATE_FACTS = f"""
    SELECT fact_sk, customer_sk, date_sk, {OBSERVATION_COLUMNS},
           IF(customer_sk IS NULL, 0, count(*) OVER copies - 1) AS removed_copies
    FROM stored_facts
    WINDOW copies AS (PARTITION BY customer_sk, date_sk, {OBSERVATION_COLUMNS})
    QUALIFY customer_sk IS NULL OR fact_sk = min(fact_sk) OVER copies"""
