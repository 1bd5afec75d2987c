"""Shared SQL fragments for the DuckDB reference queries, which run on views named after the input tables.

The queries are written for clarity rather than scale, and share no code with the Spark jobs they validate.
"""

Ctes = dict[str, str]

SERVICE_WIDTHS = {
    "phone_service": 8,
    "multiple_lines": 16,
    "internet_service": 32,
    "online_security": 16,
    "online_backup": 16,
    "device_protection": 16,
    "tech_support": 16,
    "streaming_tv": 16,
    "streaming_movies": 16,
    "paperless_billing": 16,
    "contract": 32,
    "payment_method": 64,
}
SERVICES = ", ".join(SERVICE_WIDTHS)
ATTRIBUTES = "gender, senior_citizen, partner, dependents, age_group"
OBSERVATION_COLUMNS = (
    "monthly_charges, total_charges, tenure_months, churn_flag, churn_label"
)
POPULATION_STATS = "population, population_density, median_income, unemployment_rate"

_SPACE = r"[\t-\r\x{85}\p{Z}]"


def build_query(ctes: Ctes, select: str, **extra_ctes: str) -> str:
    """Prefix a query with a WITH clause that defines the given CTEs."""
    return (
        "WITH RECURSIVE "
        + ",\n".join(f"{name} AS ({sql})" for name, sql in (ctes | extra_ctes).items())
        + f"\n{select}"
    )


def strip(expr: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def fold_case(expr: str) -> str:
    """Trim and lowercase."""
    return f"lower({strip(expr)})"


def fold_accents(expr: str) -> str:
    """Strip accents and lowercase."""
    return f"lower(strip_accents({expr}))"


def number(expr: str) -> str:
    """Parse a number, returning null for invalid input. Values that overflow DECIMAL(38,20) become +/-1e16."""
    trimmed = rf"regexp_replace({expr}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"
    overflow_value = f"CAST(IF({trimmed} LIKE '-%', -1e16, 1e16) AS DECIMAL(38,20))"
    return f"""CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                    THEN coalesce(TRY_CAST({trimmed} AS DECIMAL(38,20)), {overflow_value}) END"""


def clamped_decimal(expr: str, precision: int, scale: int) -> str:
    """Parse a number into a decimal, clamping it to that type's range."""
    limit = f"{'9' * (precision - scale)}.{'9' * scale}"
    value = f"round({number(expr)}, {scale})"
    return f"IF({value} IS NULL, NULL, greatest(-{limit}, least({limit}, {value})))::DECIMAL({precision},{scale})"


def ratio(numerator: str, denominator: str, precision: int = 9) -> str:
    """Divide numbers with up to two decimal places exactly, rounding half away from zero to two places."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    hundredths = (
        f"sign({dividend}) * ((200 * abs({dividend}) + {divisor}) // (2 * {divisor}))"
    )
    return f"(({hundredths})::DECIMAL(30,0) * 0.01)::DECIMAL({precision},2)"


def percent(part: str, total: str) -> str:
    """Compute a percentage rounded to two decimal places."""
    return ratio(f"100 * ({part})", total)


def money_sum(amount: str, condition: str = "true") -> str:
    """Sum an amount over the rows that match a condition, returning 0 if none match."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(24,2)"


def same(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition between two tables on the given columns."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


def parse_yes_no(expr: str) -> str:
    """Parse a yes/no demographic value as 1, 0 or null."""
    return f"""CASE WHEN lower({expr}) IN ('yes', 'y', 'true', '1') THEN 1
                    WHEN lower({expr}) IN ('no', 'n', 'false', '0') THEN 0 END"""


def standardized(column: str) -> str:
    """Look up a column's standard value in the `entries` CTE, falling back to the trimmed value."""
    lookup = f"SELECT standard_text FROM entries WHERE column_name = '{column}' AND variant = {fold_case(column)}"
    return f"coalesce(({lookup}), {strip(column)})"


def build_fact_ctes(source: str) -> Ctes:
    """Return the `parsed`, `judged` and `facts` CTEs, which clean the raw core rows of a table or CTE."""
    return {
        "parsed": f"""
            SELECT *, {number("monthly_charges")} AS monthly, {number("total_charges")} AS total,
                   {number("tenure_months")} AS tenure, strftime(load_date, '%Y%m%d')::BIGINT AS date_sk,
                   coalesce({fold_case("churn_label")} IN ('yes', 'true', 'churned', '1'), false)::TINYINT
                   AS churn_flag
            FROM {source}""",
        "judged": """
            SELECT *, coalesce(length(customer_id) > 64 OR length(churn_label) > 32 OR round(monthly, 2) >= 100000000
                               OR round(total, 2) >= 10000000000 OR tenure >= 2147483648, false) AS misfit
            FROM parsed""",
        "facts": f"""
            SELECT * REPLACE (TRY_CAST(round(greatest(monthly, 0), 2) AS DECIMAL(10,2)) AS monthly_charges,
                              TRY_CAST(round(greatest(total, 0), 2) AS DECIMAL(12,2)) AS total_charges,
                              TRY_CAST(floor(greatest(tenure, 0)) AS INT) AS tenure_months),
                   year(load_date)::INT AS year, month(load_date)::INT AS month
            FROM judged WHERE NOT misfit""",
    }


def _first_per_id(table: str, columns: str) -> str:
    return f"""SELECT left(customer_id, 64) AS customer_id, {columns} FROM {table} WHERE customer_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY left(customer_id, 64) ORDER BY row_id) = 1"""


KPIS = f"""sum(churn_flag)::BIGINT AS churned_customers, count(*) AS total_customers,
           {percent("sum(churn_flag)", "count(*)")} AS churn_rate_pct,
           {ratio("sum(monthly_charges)", "count(monthly_charges)", 10)} AS avg_monthly_charges"""
CONFORMED_ATTRIBUTES = f"""left(gender, 16) AS gender, ({parse_yes_no("senior_citizen")})::TINYINT AS senior_citizen,
                           ({parse_yes_no("partner")})::VARCHAR AS partner, ({parse_yes_no("dependents")})::VARCHAR AS dependents,
                           left(age_group, 32) AS age_group"""
CONFORMED_SERVICES = ", ".join(
    f"left({strip(name)}, {width}) AS {name}" for name, width in SERVICE_WIDTHS.items()
)
IS_LATE = "received_at >= load_date + INTERVAL 2 DAY"

SOURCE_ROWS = {
    "core_rows": """
        SELECT 'core' AS source_name, row_id, load_date, customer_id, monthly_charges, total_charges, tenure_months,
               churn_label
        FROM core_extract""",
    "fallback_rows": """
        SELECT 'fallback', row_id, load_date, id, monthlycharges, totalcharges, tenure, churn FROM fallback_extract""",
}
FACTS = build_fact_ctes("core_extract")
REJECTION_REASONS = FACTS | {"reasoned": f"""
        SELECT *, concat_ws(',', IF(coalesce({strip("customer_id")}, '') = '', 'missing_id', NULL),
            CASE WHEN monthly IS NULL THEN 'bad_monthly_charges' WHEN monthly < 0 THEN 'negative_monthly_charges' END,
            CASE WHEN total IS NULL THEN 'bad_total_charges' WHEN total < 0 THEN 'negative_total_charges' END,
            CASE WHEN tenure IS NULL THEN 'bad_tenure_months' WHEN tenure < 0 THEN 'negative_tenure_months' END,
            IF(misfit, 'misfit', NULL)) AS reasons
        FROM judged"""}
SNAPSHOTS = FACTS | {
    "snapshots": f"""
        SELECT customer_id, make_date(year, month, 1) AS month_start, row_id, monthly_charges, total_charges,
               tenure_months, churn_flag, {fold_case("contract")} AS contract,
               count(*) OVER (PARTITION BY customer_id, year, month) AS fact_rows
        FROM facts WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, year, month ORDER BY load_date DESC, row_id DESC) = 1""",
    "latest": "FROM snapshots QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY month_start DESC) = 1",
    "loaded": """
        SELECT month_start, lag(month_start) OVER (ORDER BY month_start) AS previous_month,
               lead(month_start) OVER (ORDER BY month_start) AS next_month
        FROM (SELECT DISTINCT month_start FROM snapshots)""",
}
PROFILES = {"profiles": _first_per_id("demographics_extract", CONFORMED_ATTRIBUTES)}
CUSTOMER_SERVICES = {"ordered": _first_per_id("services_extract", CONFORMED_SERVICES)}
GEOGRAPHY = {
    "locations": f"""
        SELECT row_id, load_date, customer_id, left(state, 64) AS state, left(city, 128) AS city,
               left(zip_code, 16) AS zip_code, left(county, 128) AS county, {clamped_decimal("latitude", 9, 6)} AS latitude,
               {clamped_decimal("longitude", 9, 6)} AS longitude
        FROM location_extract""",
    "geography": """
        SELECT row_id AS source_row_id, * EXCLUDE (row_id, load_date, customer_id) FROM locations
        QUALIFY row_id = IF(state || city || zip_code IS NULL,
                            min(row_id) OVER (PARTITION BY state, city, zip_code, county, latitude, longitude),
                            min(row_id) OVER (PARTITION BY state, city, zip_code))""",
}
POPULATION = {
    "statistics": f"""
        SELECT row_id AS source_row_id, left(city, 128) AS city, left(state, 64) AS state,
               IF({number("population")} IS NULL, NULL,
                  greatest(-2147483648, least(2147483647, round({number("population")}))))::INT AS population,
               {clamped_decimal("population_density", 12, 4)} AS population_density,
               {clamped_decimal("median_income", 12, 2)} AS median_income,
               {clamped_decimal("unemployment_rate", 5, 2)} AS unemployment_rate
        FROM population_extract""",
    "cities": f"""
        FROM statistics
        QUALIFY source_row_id = IF(state || city IS NULL,
                                   min(source_row_id) OVER (PARTITION BY state, city, {POPULATION_STATS}),
                                   min(source_row_id) OVER (PARTITION BY state, city))""",
}
CUSTOMER_LOCATIONS = GEOGRAPHY | {
    "homes": _first_per_id("locations", "state, city, zip_code")
}
PLACES = CUSTOMER_LOCATIONS | POPULATION
PLACES[
    "places"
] = f"""
    SELECT customer_id, g.* EXCLUDE (source_row_id), {POPULATION_STATS}
    FROM homes h
    JOIN geography g ON {same("h", "g", "state, city, zip_code")}
    LEFT JOIN cities c ON {same("h", "c", "state, city")}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY g.source_row_id, c.source_row_id) = 1"""
DATES = {
    "load_dates": "SELECT load_date AS d FROM core_extract UNION SELECT load_date FROM fallback_extract",
    "dates": """
        SELECT *, false AS is_new FROM stored_dates
        UNION ALL
        SELECT strftime(d, '%Y%m%d')::BIGINT AS new_key, d,
               year(d)::INT, quarter(d)::INT, month(d)::INT, day(d)::INT, true
        FROM load_dates WHERE new_key NOT IN (SELECT date_sk FROM stored_dates)""",
}
CATEGORY_MAPPINGS = {"entries": f"""
        SELECT column_name, {fold_case("variant_text")} AS variant, min(standard_text) AS standard_text
        FROM category_map WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""}
# Resolve each spelling to the end of its mapping chain. Chains longer than the map itself are cycles and are excluded.
PLANS = CATEGORY_MAPPINGS | {
    "walks": f"""
        SELECT column_name, {fold_case("text")} AS spelling, {strip("text")} AS reached, 0 AS hops
        FROM (FROM category_map WHERE COLUMNS(*) IS NOT NULL), unnest([variant_text, standard_text]) AS listed (text)
        UNION
        SELECT w.column_name, spelling, standard_text, hops + 1
        FROM walks w JOIN entries e ON e.column_name = w.column_name AND variant = {fold_case("reached")}
        WHERE standard_text != reached AND hops <= (SELECT count(*) FROM entries)""",
    "final_texts": f"""
        SELECT column_name, spelling, {fold_case("arg_max(reached, hops)")} AS final_text FROM walks
        GROUP BY 1, 2 HAVING max(hops) <= (SELECT count(*) FROM entries)""",
    "plans": f"""
        SELECT row_id, column_name, spelling, final_text
        FROM (SELECT row_id, column_name, {fold_case("text")} AS spelling
              FROM core_extract UNPIVOT (text FOR column_name IN (contract, internet_service, payment_method)))
        LEFT JOIN final_texts USING (column_name, spelling)""",
}
