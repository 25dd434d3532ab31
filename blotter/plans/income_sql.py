"""DuckDB reference queries for testing the income reports."""

from blotter.plans.common_sql import decimal
from blotter.plans.staging_sql import records

AMOUNT = decimal("regexp_replace(estimated_median_income, '[$,]', '', 'g')")

_MARKED_AMOUNT = decimal(
    "string_split(replace(estimated_median_income, ',', ''), '$')[2]"
)

_SIZE = "CASE WHEN isfinite(average_household_size) THEN nullif(average_household_size, 0) END"


def matched_incomes(census: str = "zip_census", income: str = "zip_income") -> str:
    """Build a subquery that joins census and income on zip code and computes income per person."""
    return f"""(
    SELECT zip_code, community, average_household_size, estimated_median_income,
           {AMOUNT} AS median_income, median_income / {_SIZE} AS income_per_person
    FROM {census} JOIN {income} USING (zip_code)
)"""


INCOME_PER_PERSON = f"""
SELECT zip_code, average_household_size, median_income, income_per_person FROM {matched_incomes()}
"""

_RAW_TABLES = [
    f"({records(name, spaced_only=True)})" for name in ("zip_census", "zip_income")
]

INCOME_PER_PERSON_FROM_CSV = f"""
SELECT zip_code, income_per_person FROM {matched_incomes(*_RAW_TABLES)}
"""

INCOME_PER_PERSON_ROUNDED = f"""
SELECT zip_code,
       round(({_MARKED_AMOUNT} / {_SIZE})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS income_per_person
FROM {matched_incomes()}
"""

ZIP_INCOME_LOOKUP = f"""
SELECT * EXCLUDE (estimated_median_income) FROM {matched_incomes()} WHERE zip_code IN (90002, 90011)
"""

TOP_INCOME_ZIPS = f"""
SELECT row_number() OVER (ORDER BY best DESC, zip_code)::INTEGER AS zip_rank, zip_code,
       best AS income_per_person
FROM (SELECT zip_code, max(income_per_person) AS best FROM {matched_incomes()} GROUP BY 1)
WHERE best IS NOT NULL ORDER BY 1 LIMIT 10
"""

INCOME_BANDS = f"""
WITH zips AS (
    SELECT total_population,
           (SELECT avg({AMOUNT}) FROM zip_income WHERE zip_code = zip_census.zip_code) / {_SIZE}
               AS per_person
    FROM zip_census
)
SELECT CASE WHEN per_person >= 60000 THEN '60k_up' WHEN per_person >= 30000 THEN '30k_to_60k'
            WHEN per_person >= 15000 THEN '15k_to_30k' WHEN per_person < 15000 THEN 'under_15k'
            ELSE 'unknown' END AS income_band,
       count(*) AS zips, coalesce(sum(total_population), 0)::BIGINT AS population,
       avg(per_person) AS mean_income_per_person
FROM zips GROUP BY 1
"""

ZIP_MATCH_AUDIT = f"""
WITH zips AS (
    SELECT zip_code, count(zip_income.zip_code) AS income_rows, count(DISTINCT {AMOUNT}) AS amounts,
           CASE WHEN count(zip_census.zip_code) = 0 THEN 'no_census'
                WHEN income_rows = 0 THEN 'no_income'
                WHEN count({_SIZE}) = 0 THEN 'bad_size'
                WHEN amounts = 0 THEN 'no_amount'
                WHEN amounts > 1 THEN 'conflict'
                WHEN income_rows > 1 THEN 'repeated' END AS problem
    FROM zip_census FULL JOIN zip_income USING (zip_code) GROUP BY 1
)
SELECT * FROM zips WHERE problem IS NOT NULL
"""
