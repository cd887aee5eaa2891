"""DuckDB SQL equivalents of the staging and mart queries, run against a snapshot's tables."""

from bookhouse.functions.duckdb_sql import (
    ACCEPTED_TYPES_SQL,
    VALUE_COLUMNS_SQL,
    as_double,
    as_integer,
)
from bookhouse.ingest.duckdb_sql import ROUTED_NEW_RECORDS

LATEST_FIRST = f"loaded_at DESC NULLS FIRST, source_file, {VALUE_COLUMNS_SQL}"


def clean_sql(
    raw: str = "FROM raw_bookings", extra: str = "", price_rule: str = "greatest"
) -> str:
    return f"""
        SELECT {as_integer("r.booking_id")} AS booking_id,
               lower(ifnull(r.type, 'unknown')) AS type, ifnull(r.location, 'unknown') AS location,
               name, category, {as_double("r.rating")} AS rating,
               {price_rule}({as_integer("r.price")}, 0) AS price, loaded_at, source_file, {extra}
        FROM ({raw}) r
    """


def latest_per_key_sql(source_sql: str, key: str = "booking_id") -> str:
    return f"""
        FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {LATEST_FIRST}) = 1
    """


def mart(staging_sql: str) -> str:
    return f"""
        SELECT * REPLACE (if(rating BETWEEN 0 AND 5, rating, NULL) AS rating,
                          if(price < 0, 0, price) AS price)
        FROM ({staging_sql}) WHERE type <> 'unknown'
    """


def passes_gates(staging_sql: str) -> str:
    is_valid = f"booking_id IS NOT NULL AND type IN {ACCEPTED_TYPES_SQL}"
    return f"(SELECT ifnull(bool_and({is_valid}), false) FROM ({staging_sql}))"


CLEANED_ROWS = clean_sql()
STAGED_BOOKINGS = latest_per_key_sql(CLEANED_ROWS)
MART_BOOKINGS = mart(STAGED_BOOKINGS)
MART_OF_STORED_STAGING = mart("FROM staging_snapshot")

CLEANED_ROWS_WITH_FLAGS = clean_sql(
    extra=f"""r.booking_id AS raw_id,
        CASE WHEN r.price IS NULL THEN 'missing'
             WHEN {as_integer("r.price")} IS NULL THEN 'unreadable'
             WHEN {as_integer("r.price")} < 0 THEN 'negative' ELSE 'ok' END AS price_state"""
)

SUPERSEDED_ROWS = f"""
    FROM ({clean_sql(price_rule="ifnull")})
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY {LATEST_FIRST}) > 1
"""

MART_WITHOUT_GATE_BLOCKERS = mart(
    latest_per_key_sql(
        f"FROM ({CLEANED_ROWS}) WHERE booking_id IS NOT NULL AND type IN {ACCEPTED_TYPES_SQL}"
    )
)

_MODEL_METRICS = """count(*) AS n_rows, count(DISTINCT booking_id) AS n_ids,
              ifnull(sum(price), 0)::BIGINT AS total_price"""

BUILT_MODELS = f"""
    SELECT 'stg_bookings' AS model, 'staging' AS layer, 'table' AS kind, {_MODEL_METRICS}
    FROM ({STAGED_BOOKINGS})
    UNION ALL
    SELECT 'stg_bookings_duplicates', 'staging', 'view', {_MODEL_METRICS} FROM ({SUPERSEDED_ROWS})
    UNION ALL
    SELECT 'marts_bookings', 'marts', 'table', {_MODEL_METRICS} FROM ({MART_BOOKINGS})
"""

_RAW_AFTER_LOAD = f"""
    FROM raw_bookings
    UNION ALL BY NAME
    SELECT *, 'infinity'::TIMESTAMP AS loaded_at FROM ({ROUTED_NEW_RECORDS}) WHERE route = 'valid'
"""

STAGED_AFTER_LOAD = latest_per_key_sql(clean_sql(_RAW_AFTER_LOAD))
STAGED_VALUES_AFTER_LOAD = f"SELECT * EXCLUDE (loaded_at) FROM ({STAGED_AFTER_LOAD})"

SCHEDULED_RUN_STEPS = f"""
    WITH fresh AS ({ROUTED_NEW_RECORDS}),
    run AS (
        SELECT count(*) AS n_staged, count(*) FILTER (type <> 'unknown') AS n_mart,
               count(*) - count(booking_id) AS n_tests,
               (count(*) = 0 OR count(*) FILTER (type NOT IN {ACCEPTED_TYPES_SQL}) > 0)::INT AS n_assertions
        FROM ({STAGED_AFTER_LOAD})
    )
    SELECT 1 AS step_no, 'setup' AS step, 'ok' AS status, NULL::BIGINT AS n
    UNION ALL SELECT 2, 'ingest', 'ok', count(*) FROM fresh
    UNION ALL SELECT 3, 'staging', 'ok', n_staged FROM run
    UNION ALL SELECT 4, 'model_tests', if(n_tests > 0, 'failed', 'ok'), n_tests FROM run
    UNION ALL SELECT 5, 'assertions',
                     CASE WHEN n_tests > 0 THEN 'skipped' WHEN n_assertions > 0 THEN 'failed'
                          ELSE 'ok' END,
                     if(n_tests > 0, NULL, n_assertions) FROM run
    UNION ALL SELECT 6, 'mart', if(n_tests + n_assertions > 0, 'skipped', 'ok'),
                     if(n_tests + n_assertions > 0, NULL, n_mart) FROM run
"""

# Ties are broken arbitrarily, so only these columns are deterministic.
LOAD_TIMES_BY_VENUE = """
    SELECT location, name, loaded_at,
           row_number() OVER (PARTITION BY location, name ORDER BY loaded_at DESC NULLS FIRST)
           AS row_num
    FROM raw_bookings
"""
