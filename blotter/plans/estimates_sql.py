"""DuckDB reference query for testing busiest addresses, the only estimate with exact results."""

from blotter.plans.common_sql import STORED_INCIDENTS

BUSIEST_ADDRESSES = f"""
SELECT cleaned AS address, count(*) AS incidents
FROM (SELECT trim(regexp_replace(address, ' +', ' ', 'g'), ' ') AS cleaned FROM {STORED_INCIDENTS})
WHERE cleaned <> '' GROUP BY 1 QUALIFY incidents >= sum(incidents) OVER () / 1000
"""
