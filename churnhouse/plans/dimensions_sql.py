"""DuckDB reference queries for the jobs in `dimensions`. Surrogate keys with unspecified values are omitted."""

from churnhouse.plans.shared_sql import (
    ATTRIBUTES,
    CONFORMED_ATTRIBUTES,
    CONFORMED_SERVICES,
    DATES,
    FACTS,
    GEOGRAPHY,
    CUSTOMER_SERVICES,
    PLACES,
    POPULATION,
    PROFILES,
    fold_accents,
    same,
    build_query,
)

_CUSTOMERS = PROFILES | {
    "customers": """
        SELECT *, NULL::DATE AS effective_from, NULL::DATE AS effective_to, 1::TINYINT AS is_current
        FROM (SELECT DISTINCT left(customer_id, 64) AS customer_id FROM core_extract WHERE customer_id IS NOT NULL)
        LEFT JOIN profiles USING (customer_id)""",
    "new_customers": "FROM customers ANTI JOIN stored_customers USING (customer_id)",
}
_DATED_DEMOGRAPHICS = {
    "dated": f"""
        SELECT left(customer_id, 64) AS customer_id, load_date, {CONFORMED_ATTRIBUTES}
        FROM demographics_extract WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY left(customer_id, 64), load_date ORDER BY row_id) = 1"""
}


def _scd2_versions_sql(source_table: str) -> str:
    window_clause = (
        "WINDOW by_date AS (PARTITION BY customer_id ORDER BY load_date NULLS FIRST)"
    )
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER by_date"
        for name in ATTRIBUTES.split(", ")
    )
    return f"""
        SELECT customer_id, (row_number() OVER by_date)::INT AS version_no, {ATTRIBUTES}, load_date AS effective_from,
               lead(load_date) OVER by_date AS effective_to, (effective_to IS NULL)::TINYINT AS is_current
        FROM (FROM {source_table} {window_clause} QUALIFY row_number() OVER by_date = 1 OR {has_changed}) {window_clause}"""


LOAD_DIM_CUSTOMER = build_query(_CUSTOMERS, "FROM customers")

DATABASE_ROUNDTRIP = LOAD_DIM_CUSTOMER

LOAD_DIM_SERVICES = f"""
    SELECT DISTINCT {CONFORMED_SERVICES} FROM (FROM services_extract UNION ALL BY NAME FROM core_extract)"""

LOAD_DIM_GEOGRAPHY = build_query(GEOGRAPHY, "FROM geography")

LOAD_DIM_GEOGRAPHY_FOLDED = build_query(
    GEOGRAPHY,
    """
    SELECT row_id AS source_row_id, state, city, zip_code, county, latitude, longitude, spellings
    FROM locations JOIN firsts USING (row_id)""",
    firsts=f"""
        SELECT min(row_id) AS row_id, count(DISTINCT [state, city, zip_code]) AS spellings
        FROM locations
        GROUP BY {fold_accents("state")}, {fold_accents("city")}, {fold_accents("zip_code")},
                 IF(state || city || zip_code IS NULL, ({fold_accents("county")}, latitude, longitude), NULL)""",
)

LOAD_DIM_POPULATION = build_query(POPULATION, "FROM cities")

LOAD_DIM_TIME = build_query(DATES, "FROM dates")

RESOLVE_SERVICE_KEY = build_query(CUSTOMER_SERVICES, "FROM ordered")

RESOLVE_PLACE_KEYS = build_query(PLACES, "FROM places")

MERGE_NEW_CUSTOMERS = build_query(
    _CUSTOMERS,
    """
    SELECT customer_sk AS stored_sk, * EXCLUDE (customer_sk), false AS is_new FROM stored_customers
    UNION ALL SELECT NULL, *, true FROM new_customers""",
)

ASSIGN_SURROGATE_KEYS = build_query(
    _CUSTOMERS,
    """
    SELECT customer_id,
           (SELECT coalesce(max(customer_sk), 0) FROM stored_customers) + row_number() OVER (ORDER BY customer_id)
           AS customer_sk
    FROM new_customers""",
)

MERGE_CUSTOMERS_IGNORING_CASE = build_query(
    FACTS,
    """
    SELECT coalesce(stored_id, first_id) AS customer_id, stored_sk, coalesce(fact_rows, 0) AS fact_rows,
           coalesce(spellings, 0) AS spellings
    FROM known FULL JOIN seen USING (folded)""",
    known=f"""
        SELECT {fold_accents("customer_id")} AS folded, arg_min(customer_id, customer_sk) AS stored_id,
               min(customer_sk) AS stored_sk
        FROM stored_customers GROUP BY folded""",
    seen=f"""
        SELECT {fold_accents("customer_id")} AS folded, arg_min(customer_id, row_id) AS first_id, count(*) AS fact_rows,
               count(DISTINCT customer_id) AS spellings
        FROM facts WHERE customer_id IS NOT NULL GROUP BY folded""",
)

UPSERT_CUSTOMER_ATTRIBUTES = build_query(
    _DATED_DEMOGRAPHICS,
    f"""
    SELECT customer_sk AS stored_sk, i.* EXCLUDE (load_date),
           CASE WHEN customer_sk IS NULL THEN 'inserted' WHEN {same("i", "s", ATTRIBUTES)} THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM incoming i LEFT JOIN stored_customers s USING (customer_id)
    UNION ALL
    SELECT customer_sk, customer_id, {ATTRIBUTES}, 'unchanged'
    FROM stored_customers ANTI JOIN incoming USING (customer_id)""",
    incoming="FROM dated QUALIFY load_date = max(load_date) OVER (PARTITION BY customer_id)",
)

CUSTOMER_HISTORY = build_query(_DATED_DEMOGRAPHICS, _scd2_versions_sql("dated"))

MERGE_CUSTOMER_HISTORY = build_query(
    _DATED_DEMOGRAPHICS,
    _scd2_versions_sql("timeline"),
    timeline=f"FROM dated UNION ALL SELECT customer_id, NULL, {ATTRIBUTES} FROM stored_customers",
)

MERGE_LATE_HISTORY = build_query(
    _DATED_DEMOGRAPHICS,
    """
    SELECT f.*, CASE WHEN e.customer_id IS NULL THEN 'added'
                     WHEN e.effective_to IS DISTINCT FROM f.effective_to THEN 'end_changed'
                     ELSE 'unchanged' END AS outcome
    FROM final_versions f LEFT JOIN earlier_versions e
      ON e.customer_id = f.customer_id AND e.effective_from IS NOT DISTINCT FROM f.effective_from""",
    timeline=f"FROM dated UNION ALL SELECT customer_id, NULL, {ATTRIBUTES} FROM stored_customers",
    late_dates="SELECT load_date FROM demographics_extract QUALIFY dense_rank() OVER (ORDER BY load_date) % 2 = 0",
    on_time="FROM timeline ANTI JOIN late_dates USING (load_date)",
    earlier_versions=_scd2_versions_sql("on_time"),
    final_versions=_scd2_versions_sql("timeline"),
)

FACTS_WITH_PROFILE_AS_OF = build_query(
    FACTS | _DATED_DEMOGRAPHICS,
    f"""
    SELECT row_id, load_date, f.customer_id, churn_flag, version_no, effective_from, {ATTRIBUTES}
    FROM facts f ASOF LEFT JOIN versions v ON f.customer_id = v.customer_id AND load_date >= effective_from""",
    versions=_scd2_versions_sql("dated"),
)
