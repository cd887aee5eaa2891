"""DuckDB reference queries for the business reports, run against a snapshot's tables."""

from bookhouse.ingest.duckdb_sql import JSON_RECORDS
from bookhouse.plans.duckdb_sql import MART_BOOKINGS

_DELIVERED_RECORDS = (
    f"FROM ({JSON_RECORDS}) WHERE regexp_full_match(source_file, 'file:///drop/[^/]*')"
)

DELIVERED_TYPES = f"""
    SELECT type, count(*) AS n_records,
           sum(count(*) FILTER (type = 'attraction')) OVER ()::BIGINT AS attraction_count
    FROM ({_DELIVERED_RECORDS}) GROUP BY type
"""

DELIVERED_ATTRACTIONS = (
    f"SELECT name, location FROM ({_DELIVERED_RECORDS}) WHERE type = 'attraction'"
)

MART_TOTALS_BY_LEVEL = f"""
    SELECT CASE grouping(type, location) WHEN 0 THEN 'location' WHEN 1 THEN 'type'
                ELSE 'all' END AS level,
           type, location, count(*) AS n_bookings, sum(price)::BIGINT AS total_price,
           count(rating) AS n_rated, avg(rating) AS avg_rating
    FROM ({MART_BOOKINGS}) GROUP BY ROLLUP (type, location) HAVING n_bookings > 0
"""

MOST_BOOKED_ATTRACTIONS = f"""
    SELECT location,
           row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, name)::INT AS place,
           name, count(*) AS n_bookings, avg(rating) AS avg_rating
    FROM ({MART_BOOKINGS}) WHERE type = 'attraction' AND name IS NOT NULL AND location <> 'unknown'
    GROUP BY location, name QUALIFY place <= 3
"""

PRICE_OUTLIERS = f"""
    SELECT booking_id, type, category, price, source_file,
           median(price::DOUBLE) OVER (PARTITION BY type, category) AS median_price,
           if(price > median_price, 'high', 'low') AS direction
    FROM ({MART_BOOKINGS}) WHERE price > 0
    QUALIFY price >= 10 * median_price OR 10 * price::DOUBLE <= median_price
"""
