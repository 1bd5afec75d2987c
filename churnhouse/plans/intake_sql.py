"""DuckDB reference queries for the portal jobs in `intake`. Workbook jobs are omitted: SQL cannot read workbooks."""

from churnhouse.plans.shared_sql import (
    ATTRIBUTES,
    CONFORMED_ATTRIBUTES,
    OBSERVATION_COLUMNS,
    SERVICE_WIDTHS,
    build_fact_ctes,
    fold_case,
    build_query,
    strip,
)

_SHEETS = {
    "headings": """
        SELECT sheet_id, source_name, unnest(headers) AS header, generate_subscripts(headers, 1)::INT AS col_no
        FROM portal_sheets""",
    "data_rows": """
        SELECT sheet_id, delivery_id, source_name, load_date, unnest(cell_rows) AS cells,
               generate_subscripts(cell_rows, 1)::INT AS row_no
        FROM portal_sheets""",
    "targets": """
        FROM (VALUES
            (['core', 'fallback', 'demographics'], 'customer_id', ['customerid', 'customer_id', 'id']),
            (['core', 'fallback'], 'monthly_charges', ['monthlycharges', 'monthly_charges']),
            (['core', 'fallback'], 'total_charges', ['totalcharges', 'total_charges']),
            (['core', 'fallback'], 'tenure_months', ['tenure', 'tenure_months', 'tenuremonths']),
            (['core', 'fallback'], 'churn_label', ['churnlabel', 'churn', 'churn_label']),
            (['demographics'], 'gender', ['gender']),
            (['demographics'], 'senior_citizen', ['seniorcitizen', 'senior_citizen']),
            (['demographics'], 'partner', ['partner']),
            (['demographics'], 'dependents', ['dependents']),
            (['demographics'], 'age_group', ['agegroup', 'age_group'])
        ) AS listed (sources, target, candidates)""",
    "matches": f"""
        SELECT s.sheet_id, target, header, col_no
        FROM portal_sheets s
        JOIN targets ON list_contains(sources, s.source_name)
        LEFT JOIN (SELECT *, replace({fold_case("header")}, ' ', '') AS name FROM headings) h
          ON h.sheet_id = s.sheet_id AND list_contains(candidates, name)
        QUALIFY row_number() OVER (
            PARTITION BY s.sheet_id, target ORDER BY list_position(candidates, name), col_no DESC) = 1""",
}


def _sheet_rows_sql(source_names: str, target_columns: str) -> str:
    pivot_exprs = ", ".join(
        f"any_value(cells[col_no]) FILTER (target = '{name}') AS {name}"
        for name in target_columns.split(", ")
    )
    return f"""
        SELECT sheet_id, delivery_id, load_date, row_no, {pivot_exprs},
               count(col_no) FILTER (target = 'churn_label') > 0 AS has_label
        FROM data_rows JOIN matches USING (sheet_id) WHERE source_name IN ({source_names})
        GROUP BY sheet_id, delivery_id, load_date, row_no HAVING count(col_no) > 0"""


RESOLVE_HEADER_ALIASES = build_query(_SHEETS, "FROM matches")

SHEET_FACTS = {
    **_SHEETS,
    "picked": _sheet_rows_sql(
        "'core', 'fallback'",
        "customer_id, monthly_charges, total_charges, tenure_months, churn_label",
    ),
    "labelled": "SELECT * REPLACE (IF(has_label, churn_label, 'Unknown') AS churn_label) FROM picked",
    **build_fact_ctes("labelled"),
}

STAGE_MIXED_LAYOUTS = build_query(
    SHEET_FACTS,
    f"SELECT sheet_id, row_no, date_sk, customer_id, {OBSERVATION_COLUMNS} FROM facts",
)

PROJECT_KNOWN_COLUMNS = build_query(
    _SHEETS,
    "SELECT sheet_id, row_no, column_name, cells[col_no] AS value FROM data_rows JOIN known USING (sheet_id)",
    known=f"""
        SELECT sheet_id, replace({fold_case("header")}, ' ', '_') AS column_name, max(col_no) AS col_no
        FROM headings
        WHERE source_name IN ('services', 'core', 'fallback') AND column_name IN {tuple(SERVICE_WIDTHS)}
           OR source_name = 'location' AND column_name IN (
                  'state', 'city', 'zip_code', 'county', 'latitude', 'longitude')
           OR source_name = 'population' AND column_name IN (
                  'city', 'state', 'population', 'population_density', 'median_income', 'unemployment_rate')
        GROUP BY ALL""",
)

CUSTOMERS_FROM_MIXED_LAYOUTS = build_query(
    _SHEETS,
    "FROM ids LEFT JOIN profiles USING (delivery_id, customer_id)",
    id_columns="SELECT sheet_id, col_no FROM matches WHERE target = 'customer_id' AND col_no IS NOT NULL",
    deliveries="""
        SELECT coalesce(min(sheet_id) FILTER (source_name = 'core' AND len(cell_rows) > 0),
                        min(sheet_id) FILTER (source_name = 'fallback')) AS main,
               min(sheet_id) FILTER (source_name = 'demographics') AS demographics
        FROM portal_sheets GROUP BY delivery_id""",
    id_sheets="SELECT IF(main IN (SELECT sheet_id FROM id_columns), main, demographics) AS sheet_id FROM deliveries",
    ids="""
        SELECT DISTINCT delivery_id, left(cells[col_no], 64) AS customer_id
        FROM data_rows JOIN id_sheets USING (sheet_id) JOIN id_columns USING (sheet_id)
        WHERE customer_id IS NOT NULL""",
    answers=_sheet_rows_sql("'demographics'", f"customer_id, {ATTRIBUTES}"),
    profiles=f"""
        SELECT delivery_id, left(customer_id, 64) AS customer_id, {CONFORMED_ATTRIBUTES} FROM answers
        QUALIFY row_number() OVER (PARTITION BY delivery_id, left(customer_id, 64) ORDER BY row_no) = 1""",
)

HEADER_DRIFT_REPORT = build_query(
    _SHEETS,
    """
    SELECT source_name, header, count(*) AS sheet_count, sum(len(cell_rows))::BIGINT AS data_rows,
           count(*) FILTER (used) AS used_sheets, min(load_date) AS first_seen, max(load_date) AS last_seen
    FROM spelled JOIN portal_sheets USING (sheet_id)
    WHERE source_name IN ('core', 'fallback', 'demographics') GROUP BY source_name, header""",
    spelled=f"""
        SELECT sheet_id, {strip("h.header")} AS header, count(target) > 0 AS used
        FROM headings h LEFT JOIN matches USING (sheet_id, col_no) WHERE h.header IS NOT NULL GROUP BY 1, 2""",
)
