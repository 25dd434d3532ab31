"""DuckDB reference queries for testing the method code reports."""

from blotter.plans.common_sql import CASES, CODES

_CASE_CODE_CTES = f"""baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, tokens, closed FROM {CASES} WHERE len(tokens) > 0
), holdings AS MATERIALIZED (
    SELECT basket, closed, unnest(tokens) AS code FROM baskets
)"""

MO_CODE_FREQUENCY = f"""
WITH {_CASE_CODE_CTES}
SELECT code, description, line_no IS NOT NULL AS listed, coalesce(uses, 0) AS incidents
FROM (SELECT DISTINCT ON (code) * FROM {CODES} WHERE code <> '' ORDER BY line_no)
FULL JOIN (SELECT code, count(*) AS uses FROM holdings GROUP BY 1) USING (code)
"""

MO_CODE_PAIRS = f"""
WITH {_CASE_CODE_CTES}, counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS uses FROM holdings)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS incidents,
       count(*)::DOUBLE * (SELECT count(*) FROM baskets) / a.uses / b.uses AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.code < b.code
GROUP BY a.code, b.code, a.uses, b.uses
"""

MO_CODE_FREQUENT_SETS = f"""
WITH RECURSIVE {_CASE_CODE_CTES}, held_sets AS (
    SELECT basket, '' AS codes, '' AS last_code, 0 AS set_size FROM baskets
    UNION ALL
    SELECT basket, codes || ' ' || code, code, set_size + 1
    FROM held_sets JOIN holdings USING (basket) WHERE code > last_code
    QUALIFY count(*) OVER (PARTITION BY codes, code)
            >= (SELECT greatest(10, count(*) / 200) FROM baskets)
)
SELECT substr(codes, 2) AS codes, set_size, count(*) AS incidents
FROM held_sets WHERE set_size > 0 GROUP BY 1, 2
"""

KEYWORD_CLASS_CLOSURE = f"""
WITH {_CASE_CODE_CTES}, classes(keyword_class, keywords) AS (
    VALUES ('weapon', 'weapon|gun'), ('blade', 'knife|blade'), ('entry', 'door|window'),
           ('vehicle', 'vehicle')
)
SELECT keyword_class, count(DISTINCT code) AS codes, count(DISTINCT basket) AS incidents,
       count(DISTINCT basket) FILTER (closed) / nullif(incidents, 0) AS closed_rate
FROM classes
LEFT JOIN {CODES} ON code <> '' AND regexp_matches(lower(description), keywords)
LEFT JOIN holdings USING (code)
GROUP BY 1
"""

OPEN_CASE_LEADS = f"""
WITH reports AS (
    SELECT report_no, bool_or(closed) AS closed, list_distinct(flatten(list(tokens))) AS codes
    FROM {CASES} GROUP BY 1
), held AS MATERIALIZED (
    SELECT report_no, closed, len(codes) AS size, unnest(codes) AS code
    FROM reports WHERE len(codes) >= 3
)
SELECT own.report_no, other.report_no AS lead_report_no, count(*)::INTEGER AS shared_codes,
       count(*) / (any_value(own.size + other.size) - count(*)) AS similarity
FROM held own JOIN held other USING (code) WHERE other.closed AND NOT own.closed
GROUP BY 1, 2 HAVING shared_codes >= 3 AND similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY own.report_no ORDER BY similarity DESC, lead_report_no) = 1
"""
