"""DuckDB SQL equivalents of the data quality and profiling queries over a snapshot's tables."""

from bookhouse.functions.duckdb_sql import (
    ACCEPTED_TYPES_SQL,
    FEED,
    KNOWN_TYPES_SQL,
    RECORD_COLUMNS_SQL,
    as_double,
    as_integer,
)
from bookhouse.plans.duckdb_sql import STAGED_BOOKINGS, clean_sql, latest_per_key_sql

NULL_VALUES = """
    SELECT column_name, if(column_name = 'rating', 'warn', 'error') AS severity,
           booking_id, source_file
    FROM (SELECT booking_id, source_file,
                 unnest(['booking_id', 'type', 'location', 'price', 'rating']) AS column_name,
                 unnest([booking_id IS NULL, type IS NULL, location IS NULL, price IS NULL,
                         rating IS NULL]) AS missing
          FROM staging_snapshot)
    WHERE missing
"""

DUPLICATE_IDS = """
    SELECT booking_id, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
           booking_id IS NOT NULL AS fails_model_test
    FROM staging_snapshot GROUP BY booking_id HAVING n_rows > 1
"""

OUT_OF_RANGE_RATINGS = """
    SELECT booking_id, rating FROM staging_snapshot
    WHERE isnan(rating) OR rating NOT BETWEEN 0 AND 5
"""

NEGATIVE_PRICES = "SELECT booking_id, price FROM staging_snapshot WHERE price < 0"

UNACCEPTED_TYPES = f"""
    SELECT type, count(*) AS n_rows FROM staging_snapshot WHERE type NOT IN {ACCEPTED_TYPES_SQL} GROUP BY type
"""

MODEL_TEST_REPORT = f"""
    WITH results(check_name, severity, failures) AS (
        SELECT unnest(['not_null_booking_id', 'not_null_type', 'not_null_location',
                       'not_null_price', 'not_null_rating']),
               unnest(['error', 'error', 'error', 'error', 'warn']),
               count(*) - unnest([count(booking_id), count(type), count(location), count(price),
                                  count(rating)])
        FROM staging_snapshot
        UNION ALL SELECT 'unique_booking_id', 'error', count(booking_id) FROM ({DUPLICATE_IDS})
        UNION ALL SELECT 'rating_range', 'warn', count(*) FROM ({OUT_OF_RANGE_RATINGS})
        UNION ALL SELECT 'negative_price', 'warn', count(*) FROM ({NEGATIVE_PRICES})
        UNION ALL SELECT 'accepted_types', 'warn', count(*) FROM ({UNACCEPTED_TYPES})
    )
    SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn'
                   ELSE 'fail' END AS status,
           bool_and(failures = 0 OR severity = 'warn') OVER () AS gate_passed
    FROM results
"""

ASSERTION_REPORT = f"""
    WITH results(check_name, failures) AS (
        SELECT 'no_duplicates', count(*) FROM ({DUPLICATE_IDS})
        UNION ALL SELECT 'no_null_booking_id', count(*) - count(booking_id) FROM staging_snapshot
        UNION ALL SELECT 'no_null_location', count(*) - count(location) FROM staging_snapshot
        UNION ALL SELECT 'valid_type_values', count(*) FROM ({UNACCEPTED_TYPES})
        UNION ALL SELECT 'price_not_negative', count(*) FROM ({NEGATIVE_PRICES})
        UNION ALL SELECT 'staging_has_data', (count(*) = 0)::BIGINT FROM staging_snapshot
    )
    SELECT *, if(failures = 0, 'pass', 'fail') AS status,
           bool_and(failures = 0) OVER () AS gate_passed
    FROM results
"""

GATE_FAILING_VALUES = f"""
    SELECT 'model_tests' AS gate, 'not_null_' || column_name AS check_name, NULL::VARCHAR AS value,
           count(*) AS n_rows
    FROM ({NULL_VALUES}) WHERE severity = 'error' GROUP BY column_name
    UNION ALL SELECT 'model_tests', 'unique_booking_id', booking_id::VARCHAR, n_rows
              FROM ({DUPLICATE_IDS}) WHERE booking_id IS NOT NULL
    UNION ALL SELECT 'assertions', 'no_duplicates', booking_id::VARCHAR, n_rows
              FROM ({DUPLICATE_IDS})
    UNION ALL SELECT 'assertions', 'no_null_' || column_name, NULL, count(*) FROM ({NULL_VALUES})
              WHERE column_name IN ('booking_id', 'location') GROUP BY column_name
    UNION ALL SELECT 'assertions', 'valid_type_values', * FROM ({UNACCEPTED_TYPES})
    UNION ALL SELECT 'assertions', 'price_not_negative', price::VARCHAR, count(*)
              FROM ({NEGATIVE_PRICES}) GROUP BY price
    UNION ALL SELECT 'assertions', 'staging_has_data', NULL, 0
              WHERE NOT EXISTS (FROM staging_snapshot)
"""

GATE_OUTCOME_PER_FEED = f"""
    SELECT feed, count(*) AS n_staged,
           count(DISTINCT type) FILTER (type NOT IN {ACCEPTED_TYPES_SQL}) AS n_unlisted_types,
           count(*) - count(*) FILTER (rating BETWEEN 0 AND 5) AS n_rating_warnings,
           CASE WHEN count(booking_id) < count(*) THEN 'failed_model_tests'
                WHEN n_unlisted_types > 0 THEN 'failed_assertions' ELSE 'passed' END AS outcome
    FROM ({latest_per_key_sql(clean_sql(extra=f"{FEED} AS feed"), "feed, booking_id")})
    GROUP BY feed
"""

GATE_FAILURE_SOURCES = f"""
    SELECT source_file, 'unreadable_id' AS cause, count(*) AS n_rows, min(booking_id) AS example
    FROM raw_bookings WHERE {as_integer("booking_id")} IS NULL GROUP BY source_file
    UNION ALL
    SELECT source_file, 'unlisted_type', count(*), min(type)
    FROM ({STAGED_BOOKINGS}) WHERE type NOT IN {ACCEPTED_TYPES_SQL} GROUP BY source_file
"""

_VALUE_COUNTS = f"""
    SELECT column_name, text, count(*) AS n_rows
    FROM raw_bookings UNPIVOT INCLUDE NULLS (text FOR column_name IN ({RECORD_COLUMNS_SQL}, source_file))
    GROUP BY ALL
"""

INTEGER_SPELLINGS = f"""
    SELECT column_name AS field, text AS raw_text, {as_integer("text")} AS value, n_rows
    FROM ({_VALUE_COUNTS}) WHERE column_name IN ('booking_id', 'price')
"""

RATING_SPELLINGS = f"""
    SELECT rating AS raw_text, {as_double("rating")} AS value,
           if(value BETWEEN 0 AND 5, value, NULL) AS mart_value, count(*) AS n_rows
    FROM raw_bookings GROUP BY rating
"""

CLEANING_RULE_IMPACT = f"""
    WITH counts AS (
        SELECT count(booking_id) - count(i) AS id_unreadable,
               count(*) FILTER (i::VARCHAR <> booking_id) AS id_respelled,
               count(*) - count(type) AS type_filled,
               count(*) FILTER (lower(type) <> type) AS type_lowered,
               count(*) - count(location) AS location_filled,
               count(rating) - count(r) AS rating_unreadable,
               count(*) FILTER (r NOT BETWEEN 0 AND 5) AS rating_out_of_range,
               count(*) - count(price) AS price_filled,
               count(price) - count(p) AS price_unreadable,
               count(*) FILTER (p < 0) AS price_negative
        FROM (SELECT *, {as_integer("booking_id")} AS i, {as_double("rating")} AS r,
                     {as_integer("price")} AS p
              FROM raw_bookings)
    )
    SELECT rule, n_rows, n_rows / nullif((SELECT count(*) FROM raw_bookings), 0) AS share
    FROM counts UNPIVOT (n_rows FOR rule IN (COLUMNS(*)))
"""

TEXT_COLUMN_PROFILE = f"""
    SELECT column_name, ifnull(sum(n_rows) FILTER (text IS NULL), 0)::BIGINT AS n_null,
           ifnull(sum(n_rows) FILTER (trim(text, ' ') = ''), 0)::BIGINT AS n_blank,
           count(text) AS n_distinct, max(length(text))::INT AS max_length,
           first(text ORDER BY n_rows DESC, text) FILTER (text IS NOT NULL) AS top_value,
           max(n_rows) FILTER (text IS NOT NULL) AS top_count
    FROM (SELECT unnest(string_split('{RECORD_COLUMNS_SQL}', ', ')) AS column_name)
    LEFT JOIN ({_VALUE_COUNTS}) USING (column_name)
    GROUP BY column_name
"""

FREQUENT_VALUES = f"""
    SELECT column_name, text AS value, n_rows AS est_rows FROM ({_VALUE_COUNTS})
    WHERE column_name IN ('booking_id', 'location', 'name', 'source_file')
      AND text IS NOT NULL AND n_rows * 200 >= (SELECT count(*) FROM raw_bookings)
"""

DAILY_FAULT_TREND = f"""
    WITH days AS (
        SELECT {FEED} AS feed, loaded_at::DATE AS load_date, count(*) AS n_rows,
               count(*) - count(*) FILTER (
                   {as_integer("booking_id")} IS NOT NULL AND lower(type) IN {KNOWN_TYPES_SQL}
                   AND location IS NOT NULL AND {as_double("rating")} BETWEEN 0 AND 5
                   AND {as_integer("price")} >= 0) AS n_faulty
        FROM raw_bookings WHERE loaded_at IS NOT NULL GROUP BY ALL
    )
    SELECT *, n_faulty / n_rows AS faulty_share,
           (SELECT sum(p.n_faulty) / sum(p.n_rows) FROM days p
            WHERE p.feed = d.feed AND d.load_date - p.load_date BETWEEN 1 AND 7) AS prior_share
    FROM days d
"""
