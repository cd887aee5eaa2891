"""DuckDB SQL equivalents of the ingestion queries, run against a snapshot's tables."""

from bookhouse.functions.duckdb_sql import (
    KNOWN_TYPES_SQL,
    RECORD_COLUMNS_SQL,
    VALUE_COLUMNS_SQL,
    as_double,
    as_integer,
)

ALL_RAW_ROWS = """
    SELECT 'valid' AS route, * FROM raw_bookings
    UNION ALL SELECT 'duplicate', * FROM raw_bookings_duplicates
    UNION ALL SELECT 'invalid', * FROM raw_bookings_invalid
"""

ROUTE_COUNTS = """
    count(*) FILTER (route = 'valid') AS n_valid,
    count(*) FILTER (route = 'duplicate') AS n_duplicates,
    count(*) FILTER (route = 'invalid') AS n_invalid
"""

RAW_LAYER_COLUMNS = """
    WITH tables(table_name, n_rows) AS (
        SELECT 'bookings', count(*) FROM raw_bookings
        UNION ALL VALUES ('bookings_duplicates', 0), ('bookings_invalid', 0)
    ),
    names(names) AS (
        SELECT ['booking_id', 'type', 'location', 'name', 'category', 'rating', 'price',
                'loaded_at', 'source_file']
    )
    SELECT table_name, names[i] AS column_name, i::INT AS position,
           if(names[i] = 'loaded_at', 'timestamp_ntz', 'string') AS data_type, n_rows
    FROM (SELECT *, (FROM names) AS names, unnest(range(1, 10)) AS i FROM tables)
    UNION ALL VALUES ('processed_files', 'filename', 1, 'string', 0)
"""

FILE_STATUSES = r"""
    SELECT path, nullif(regexp_extract(path, '\.(json|parquet)$', 1), '') AS format,
           CASE WHEN NOT regexp_full_match(path, '/drop/[^./][^/]*\.(json|parquet)') THEN 'ignored'
                WHEN path IN (SELECT filename FROM processed_files) THEN 'processed'
                ELSE 'new' END AS status,
           size_bytes
    FROM drop_files
"""

_JSON_FILES = """
    SELECT *, CASE WHEN json_type(root, '$.bookings') = 'ARRAY'
                   THEN json_extract(root, '$.bookings[*]') END AS bookings
    FROM (SELECT path, TRY_CAST(content AS JSON) AS root FROM drop_files WHERE path LIKE '%.json')
"""

JSON_RECORDS = f"""
    SELECT 'file://' || path AS source_file, (place - 1)::INT AS position,
           b ->> '$.booking_id' AS booking_id, b ->> '$.type' AS type,
           b ->> '$.location' AS location, b ->> '$.metadata.name' AS name,
           b ->> '$.metadata.category' AS category, b ->> '$.metadata.rating' AS rating,
           b ->> '$.metadata.price' AS price
    FROM (SELECT path, unnest(bookings) AS b, generate_subscripts(bookings, 1) AS place
          FROM ({_JSON_FILES}))
"""

JSON_FILE_VALIDATION = f"""
    SELECT path, CASE WHEN len(bookings) > 0 THEN 'ok' WHEN len(bookings) = 0 THEN 'empty'
                      ELSE 'broken' END AS status, len(bookings) AS n_records
    FROM ({_JSON_FILES})
"""

JSON_OBSERVED_FIELDS = f"""
    WITH sound AS (FROM ({_JSON_FILES}) WHERE bookings IS NOT NULL),
    elements AS (SELECT path, unnest(bookings) AS b FROM sound),
    objects AS (
        SELECT path, 'root' AS level, root AS o FROM sound
        UNION ALL SELECT path, 'booking', b FROM elements
        UNION ALL SELECT path, 'metadata', json_extract(b, '$.metadata') FROM elements
    ),
    members AS (
        SELECT path, level, unnest(json_keys(o)) AS member, unnest(json_type(o, '$.*')) AS kind
        FROM objects WHERE json_type(o) = 'OBJECT'
    )
    SELECT level, member,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS n_values, count(DISTINCT path) AS n_files,
           level || '.' || member IN (
               'root.bookings', 'booking.booking_id', 'booking.type', 'booking.location',
               'booking.metadata', 'metadata.name', 'metadata.category', 'metadata.rating',
               'metadata.price') AS declared
    FROM members GROUP BY ALL
"""


def _double_to_string(number: str) -> str:
    digits = rf"trim(regexp_replace(abs({number})::VARCHAR, '\.|e.*', '', 'g'), '0')"
    return f"""CASE
        WHEN isnan({number}) THEN 'NaN'
        WHEN isinf({number}) THEN if({number} > 0, 'Infinity', '-Infinity')
        WHEN {number} = 0 OR (abs({number}) >= 0.001 AND abs({number}) < 1e7) THEN {number}::VARCHAR
        ELSE if({number} < 0, '-', '') || {digits}[1] || '.' || rpad({digits}[2:],
             greatest(len({digits}) - 1, 1)::INT, '0') || 'E' || floor(log10(abs({number})))::INT
    END"""


PARQUET_RECORDS = f"""
    SELECT booking_id::VARCHAR AS booking_id, type, location, name, category,
           {_double_to_string("rating")} AS rating, {_double_to_string("price")} AS price,
           'file://' || path AS source_file
    FROM drop_parquet_rows
"""

ELIGIBLE_RECORDS = f"""
    SELECT {RECORD_COLUMNS_SQL}, source_file, path, status
    FROM (SELECT *, 'json' AS kind FROM ({JSON_RECORDS})
          UNION ALL BY NAME SELECT *, 'parquet' AS kind FROM ({PARQUET_RECORDS}))
    JOIN ({FILE_STATUSES}) ON source_file = 'file://' || path AND kind = format
    WHERE status <> 'ignored'
"""

ROUTED_ELIGIBLE_RECORDS = f"""
    SELECT CASE WHEN row_number() OVER (PARTITION BY path, booking_id ORDER BY {VALUE_COLUMNS_SQL}) > 1
                THEN 'duplicate' WHEN booking_id IS NULL THEN 'invalid' ELSE 'valid' END AS route, *
    FROM ({ELIGIBLE_RECORDS})
"""

ROUTED_NEW_RECORDS = f"""
    SELECT route, {RECORD_COLUMNS_SQL}, source_file FROM ({ROUTED_ELIGIBLE_RECORDS}) WHERE status = 'new'
"""

ROUTED_WITH_ALL_NULL_IDS_INVALID = f"""
    SELECT * REPLACE (if(booking_id IS NULL, 'invalid', route) AS route) FROM ({ROUTED_NEW_RECORDS})
"""

LOAD_REPORT = f"""
    SELECT f.path, if(v.status = 'broken', 'broken', 'loaded') AS status, {ROUTE_COUNTS}
    FROM ({FILE_STATUSES}) f
    LEFT JOIN ({JSON_FILE_VALIDATION}) v ON v.path = f.path
    LEFT JOIN ({ROUTED_NEW_RECORDS}) ON source_file = 'file://' || f.path
    WHERE f.status = 'new' GROUP BY ALL
"""

STATE_AFTER_RESTART = f"""
    SELECT path, count(*) FILTER (earlier) AS n_before, {ROUTE_COUNTS},
           count(DISTINCT booking_id) FILTER (route = 'valid') AS n_ids,
           (status = 'loaded')::BIGINT AS ledger_entries
    FROM (SELECT path, status FROM ({LOAD_REPORT}))
    LEFT JOIN (SELECT *, true AS earlier FROM ({ALL_RAW_ROWS})
               UNION ALL BY NAME {ROUTED_NEW_RECORDS}) ON source_file = 'file://' || path
    GROUP BY ALL
"""

DELIVERY_ISSUE_COUNTS = f"""
    SELECT source_file, count(*) AS n_records, count(*) - count(booking_id) AS n_null_id,
           count(booking_id) - count(DISTINCT booking_id) AS n_repeated,
           count(*) FILTER (type IS NULL OR lower(type) NOT IN {KNOWN_TYPES_SQL}) AS n_bad_type,
           count(*) - count(location) AS n_null_location,
           count(rating) - count(*) FILTER ({as_double("rating")} BETWEEN 0 AND 5) AS n_bad_rating,
           count(*) - count(*) FILTER ({as_integer("price")} >= 0) AS n_bad_price
    FROM ({ELIGIBLE_RECORDS}) WHERE status = 'new' GROUP BY source_file
"""

COUNTS_AFTER_TYPED_APPEND = """
    SELECT source_file, count(*) AS n_rows, count(*) FILTER (no_rating) AS n_null_rating,
           count(*) FILTER (no_price) AS n_null_price, count(*) FILTER (no_time) AS n_null_loaded_at
    FROM (SELECT source_file, rating IS NULL AS no_rating, price IS NULL AS no_price,
                 loaded_at IS NULL AS no_time
          FROM raw_bookings
          UNION ALL
          SELECT 'file://' || path, coalesce(isnan(rating), true), coalesce(isnan(price), true),
                 false
          FROM drop_parquet_rows)
    GROUP BY source_file
"""
