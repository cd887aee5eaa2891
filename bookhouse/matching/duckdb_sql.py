"""Brute-force DuckDB reference SQL for the matching queries, run against a snapshot's tables."""

from bookhouse.functions.duckdb_sql import as_integer
from bookhouse.plans.duckdb_sql import MART_BOOKINGS, STAGED_BOOKINGS, clean_sql

_ROWS_WITHOUT_ID = """
    SELECT *, 'invalid' AS audit_table FROM raw_bookings_invalid WHERE booking_id IS NULL
    UNION ALL SELECT *, 'duplicates' FROM raw_bookings_duplicates WHERE booking_id IS NULL
"""

PROPOSED_IDS = f"""
    SELECT audit_table, source_file, type, location, name, price,
           ifnull(len(ids), 0) AS n_candidates, if(len(ids) = 1, ids[1], NULL) AS proposed_id
    FROM ({clean_sql(_ROWS_WITHOUT_ID, "audit_table")})
    LEFT JOIN (SELECT type, location, name, price, list(booking_id) AS ids
               FROM ({STAGED_BOOKINGS}) WHERE booking_id IS NOT NULL GROUP BY ALL)
    USING (type, location, name, price)
"""

DOUBLE_BOOKINGS = f"""
    SELECT booking_id, lag(booking_id) OVER alike AS previous_id, name, location, price,
           lag(source_file) OVER alike = source_file AS same_file
    FROM ({MART_BOOKINGS})
    WHERE booking_id IS NOT NULL AND name IS NOT NULL AND loaded_at IS NOT NULL AND price > 0
    WINDOW alike AS (
        PARTITION BY type, location, name, category, price ORDER BY loaded_at, booking_id)
    QUALIFY loaded_at <= lag(loaded_at) OVER alike + INTERVAL 24 HOUR
"""

_IDS_BY_FILE = f"""
    SELECT DISTINCT source_file AS file, {as_integer("booking_id")} AS id
    FROM raw_bookings WHERE id IS NOT NULL
"""

NEAR_DUPLICATE_FILES = f"""
    WITH sets AS (
        SELECT *, count(*) OVER (PARTITION BY file) AS n FROM ({_IDS_BY_FILE}) QUALIFY n >= 10
    )
    SELECT a.file AS file_a, b.file AS file_b, count(*) AS n_shared,
           n_shared / (a.n + b.n - n_shared) AS similarity
    FROM sets a JOIN sets b ON a.id = b.id AND a.file < b.file
    GROUP BY a.file, b.file, a.n, b.n HAVING similarity >= 0.8
"""
