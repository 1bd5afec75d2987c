"""DuckDB SQL equivalents of the jobs in `quality`."""

from churnhouse.plans.shared_sql import (
    CATEGORY_MAPPINGS,
    FACTS,
    PLANS,
    REJECTION_REASONS,
    SERVICE_WIDTHS,
    SERVICES,
    SNAPSHOTS,
    SOURCE_ROWS,
    build_fact_ctes,
    fold_accents,
    fold_case,
    number,
    percent,
    standardized,
    build_query,
    strip,
)

_IDS = {
    "ids": " UNION ALL ".join(
        f"SELECT '{name}_extract' AS table_name, customer_id FROM {name}_extract WHERE customer_id IS NOT NULL"
        for name in ("core", "demographics", "location", "services")
    )
}


def _within_one_edit(left: str, right: str) -> str:
    """Build a SQL predicate that checks whether two strings differ by at most one character edit.

    DuckDB's `levenshtein` counts bytes (up to four per character), so it is only used as a prefilter.
    """
    return f"""CASE WHEN levenshtein({left}, {right}) <= 4 THEN list_bool_or([
        {left}[:i - 1] = {right}[:i - 1]
        AND ({left}[i + 1:] = {right}[i + 1:] OR {left}[i:] = {right}[i + 1:] OR {left}[i + 1:] = {right}[i:])
        FOR i IN range(1, length({left}) + 2)]) END"""


def _audit(
    table: str, column: str, is_oversized: str, is_unparsable: str = "false"
) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS filled_values,
               count(*) FILTER ({is_oversized}) AS oversized_values,
               count({column}) FILTER ({is_unparsable}) AS unparsable_values,
               max(length({column}))::INT AS max_length
        FROM {table}"""


def _audit_text(table: str, column: str, max_length: int) -> str:
    return _audit(
        table,
        column,
        f"length({strip(column) if table == 'services_extract' else column}) > {max_length}",
    )


def _audit_number(
    table: str, column: str, scale: int, min_value: str, max_value: str
) -> str:
    is_oversized = (
        f"round({number(column)}, {scale}) NOT BETWEEN {min_value} AND {max_value}"
    )
    return _audit(table, column, is_oversized, f"{number(column)} IS NULL")


FOREIGN_KEY_CHECK = """
    SELECT fact_sk, 'customer_sk' AS key_column, customer_sk AS key_value
    FROM stored_facts ANTI JOIN stored_customers USING (customer_sk) WHERE customer_sk IS NOT NULL
    UNION ALL
    SELECT fact_sk, 'date_sk', date_sk
    FROM stored_facts ANTI JOIN stored_dates USING (date_sk) WHERE date_sk IS NOT NULL"""

QUARANTINE_INVALID_ROWS = build_query(
    REJECTION_REASONS,
    """
    SELECT row_id, load_date, customer_id, monthly_charges, total_charges, tenure_months, churn_label, reasons
    FROM reasoned WHERE reasons != ''""",
)

RECONCILE_ROW_COUNTS = build_query(
    FACTS,
    """
    SELECT date_sk, count(misfit) AS source_rows, count(*) FILTER (misfit) AS refused_rows,
           count(*) FILTER (NOT misfit) AS staged_rows, count(*) FILTER (misfit IS NOT TRUE) AS fact_rows,
           fact_rows = staged_rows AS balanced
    FROM (SELECT date_sk, misfit FROM judged UNION ALL SELECT date_sk, NULL FROM stored_facts) GROUP BY date_sk""",
)

STANDARDIZE_CATEGORIES = build_query(
    CATEGORY_MAPPINGS,
    f"""
    SELECT row_id, customer_id, {", ".join(f"{standardized(name)} AS {name}" for name in SERVICE_WIDTHS)}
    FROM services_extract""",
)

RESOLVE_CATEGORY_CHAINS = build_query(
    CATEGORY_MAPPINGS,
    """
    SELECT column_name, value, row_count, IF(endless, NULL, text) AS final_value, IF(endless, NULL, hops) AS hops,
           endless AS cyclic
    FROM observed JOIN walks USING (column_name, value)
    QUALIFY walks.hops = max(walks.hops) OVER (PARTITION BY column_name, value)""",
    observed=f"""
        SELECT column_name, {strip("raw")} AS value, count(*) AS row_count
        FROM services_extract UNPIVOT (raw FOR column_name IN ({SERVICES})) GROUP BY ALL""",
    walks=f"""
        SELECT column_name, value, value AS text, 0 AS hops, [value] AS visited, false AS endless FROM observed
        UNION ALL
        SELECT w.column_name, value, standard_text, hops + 1, list_append(visited, standard_text),
               list_contains(visited, standard_text)
        FROM walks w JOIN entries e ON e.column_name = w.column_name AND variant = {fold_case("text")}
        WHERE standard_text != text AND NOT endless""",
)

CLUSTER_CITY_SPELLINGS = build_query(
    {},
    """
    SELECT r.state, r.city, r.row_count, first(c.city ORDER BY c.row_count DESC, c.city) AS standard_city,
           count(*) AS group_size
    FROM reach r JOIN cities c ON c.state = r.state AND c.city = r.other GROUP BY r.state, r.city, r.row_count""",
    cities=f"""
        FROM (SELECT {fold_accents(strip("state"))} AS state, {fold_accents(strip("city"))} AS city,
                     count(*) AS row_count
              FROM location_extract GROUP BY 1, 2)
        WHERE state != '' AND city != ''""",
    links=f"""
        SELECT state, a.city AS one, b.city AS other
        FROM cities a JOIN cities b USING (state) WHERE {_within_one_edit("a.city", "b.city")}""",
    reach="""
        SELECT state, city, row_count, city AS other FROM cities
        UNION
        SELECT r.state, city, row_count, l.other FROM reach r JOIN links l ON l.state = r.state AND l.one = r.other""",
)

CONFORM_TYPES_AUDIT = " UNION ALL ".join(
    [
        _audit_text("location_extract", "state", 64),
        _audit_text("location_extract", "city", 128),
        _audit_text("location_extract", "zip_code", 16),
        _audit_text("location_extract", "county", 128),
        _audit_number("location_extract", "latitude", 6, "-999.999999", "999.999999"),
        _audit_number("location_extract", "longitude", 6, "-999.999999", "999.999999"),
        _audit_text("population_extract", "city", 128),
        _audit_text("population_extract", "state", 64),
        _audit_number(
            "population_extract", "population", 0, "-2147483648", "2147483647"
        ),
        _audit_number(
            "population_extract",
            "population_density",
            4,
            "-99999999.9999",
            "99999999.9999",
        ),
        _audit_number(
            "population_extract", "median_income", 2, "-9999999999.99", "9999999999.99"
        ),
        _audit_number(
            "population_extract", "unemployment_rate", 2, "-999.99", "999.99"
        ),
        *(
            _audit_text("services_extract", name, width)
            for name, width in SERVICE_WIDTHS.items()
        ),
    ]
)

PROFILE_SOURCE_COLUMNS = build_query(
    {},
    f"""
    SELECT load_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_values,
           count(*) FILTER ({strip("value")} = '') AS blank_values,
           count(*) FILTER ({strip("value")} NOT IN ('', value)) AS padded_values,
           count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
           first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
    FROM cells GROUP BY load_date, column_name""",
    cells="""
        SELECT load_date, column_name, value,
               count(value) OVER (PARTITION BY load_date, column_name, value) AS frequency
        FROM core_extract UNPIVOT INCLUDE NULLS (value FOR column_name IN (
            customer_id, monthly_charges, total_charges, tenure_months, churn_label, internet_service, contract,
            payment_method, notes))""",
)

SOURCE_COVERAGE = build_query(
    _IDS,
    """
    SELECT in_core, in_demographics, in_location, in_services, count(*) AS ids, sum(own_rows)::BIGINT AS core_rows
    FROM presence GROUP BY ALL""",
    presence="""
        SELECT bool_or(table_name = 'core_extract') AS in_core,
               bool_or(table_name = 'demographics_extract') AS in_demographics,
               bool_or(table_name = 'location_extract') AS in_location,
               bool_or(table_name = 'services_extract') AS in_services,
               count(*) FILTER (table_name = 'core_extract') AS own_rows
        FROM ids GROUP BY customer_id""",
)

HEAVY_CUSTOMER_IDS = build_query(
    _IDS,
    """
    SELECT table_name, customer_id, count(*) AS estimated_rows,
           (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS table_rows
    FROM ids GROUP BY table_name, customer_id QUALIFY estimated_rows >= 0.002 * table_rows""",
)

SUGGEST_ID_REPAIRS = build_query(
    {},
    f"""
    SELECT o.customer_id,
           first(k.customer_id ORDER BY o.text != k.text, k.own_rows DESC, k.customer_id) AS suggested_id,
           min((o.text != k.text)::INT) AS distance, count(*) AS candidates, o.own_rows AS core_rows
    FROM orphans o JOIN known k ON {_within_one_edit("o.text", "k.text")} GROUP BY o.customer_id, o.own_rows""",
    known=f"""
        SELECT customer_id, {fold_case("customer_id")} AS text, count(*) AS own_rows
        FROM services_extract WHERE text != '' GROUP BY ALL""",
    orphans=f"""
        SELECT customer_id, {fold_case("customer_id")} AS text, count(*) AS own_rows
        FROM core_extract ANTI JOIN services_extract USING (customer_id) WHERE text != '' GROUP BY ALL""",
)

SOURCE_DISAGREEMENTS = build_query(
    SOURCE_ROWS | build_fact_ctes("(FROM core_rows UNION ALL FROM fallback_rows)"),
    """
    SELECT load_date, count(*) AS fallback_customers, count(*) - count(c.row_id) AS not_in_core,
           count(*) FILTER (f.monthly_charges != c.monthly_charges) AS other_monthly_charges,
           count(*) FILTER (f.total_charges != c.total_charges) AS other_total_charges,
           count(*) FILTER (f.tenure_months != c.tenure_months) AS other_tenure_months,
           count(*) FILTER (f.churn_flag != c.churn_flag) AS other_churn_flag
    FROM (FROM final WHERE source_name = 'fallback') f
    LEFT JOIN (FROM final WHERE source_name = 'core') c USING (load_date, customer_id)
    WHERE load_date IN (SELECT load_date FROM facts WHERE source_name = 'core') GROUP BY load_date""",
    final="""
        FROM facts WHERE customer_id IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY source_name, load_date, customer_id)""",
)

LOAD_ANOMALIES = build_query(
    REJECTION_REASONS,
    """
    SELECT load_date, measure, value,
           quantile_disc(value, 0.5) OVER (
               PARTITION BY measure ORDER BY load_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS usual,
           coalesce(value > 1.5 * usual OR usual > 1.5 * value, false) AS anomalous
    FROM loads UNPIVOT (value FOR measure IN (row_count, churn_rate_pct, invalid_pct))""",
    loads=f"""
        SELECT load_date, count(*)::DECIMAL(20,2) AS row_count,
               {percent("sum(churn_flag)", "count(*)")} AS churn_rate_pct,
               {percent("count(nullif(reasons, ''))", "count(*)")} AS invalid_pct
        FROM reasoned GROUP BY load_date""",
)

SNAPSHOT_HISTORY_BREAKS = build_query(
    SNAPSHOTS,
    """
    SELECT s.customer_id, s.month_start, s.tenure_months,
           nullif(p.tenure_months, 0) + date_diff('month', p.month_start, s.month_start) AS expected_tenure,
           s.total_charges, p.total_charges AS previous_total,
           coalesce(nullif(s.tenure_months, 0) != expected_tenure, false) AS tenure_jumps,
           coalesce(nullif(s.total_charges, 0) < previous_total, false) AS total_falls
    FROM snapshots s JOIN loaded USING (month_start)
    JOIN snapshots p ON p.customer_id = s.customer_id AND p.month_start = previous_month
    WHERE p.churn_flag = 0 AND (tenure_jumps OR total_falls)""",
)

UNRECOGNIZED_PLANS = build_query(
    PLANS,
    "SELECT column_name, spelling AS value, count(*) AS row_count FROM plans WHERE final_text IS NULL GROUP BY ALL",
)
