"""DuckDB reference SQL for the maintenance queries, run against a snapshot's tables."""

from bookhouse.functions.duckdb_sql import (
    ACCEPTED_TYPES_SQL,
    RECORD_COLUMNS_SQL,
    VALUE_COLUMNS_SQL,
)
from bookhouse.plans.duckdb_sql import (
    CLEANED_ROWS,
    MART_BOOKINGS,
    LATEST_FIRST,
    STAGED_AFTER_LOAD,
    STAGED_BOOKINGS,
    mart,
    latest_per_key_sql,
)

MERGED_STAGING = f"""
    SELECT * EXCLUDE (incoming),
           CASE WHEN NOT incoming THEN 'kept'
                WHEN bool_and(incoming) OVER (PARTITION BY booking_id) THEN 'inserted'
                ELSE 'updated' END AS action
    FROM (SELECT *, false AS incoming FROM staging_snapshot
          UNION ALL SELECT *, true FROM ({CLEANED_ROWS}))
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY {LATEST_FIRST}, incoming) = 1
"""

MART_CHANGES = f"""
    WITH earlier AS ({mart(latest_per_key_sql(f"FROM ({CLEANED_ROWS}) WHERE loaded_at < '2025-04-15'"))}),
    present AS ({MART_BOOKINGS})
    SELECT booking_id,
           if(EXISTS (FROM earlier e WHERE e.booking_id IS NOT DISTINCT FROM p.booking_id),
              'update', 'insert') AS change_type, {VALUE_COLUMNS_SQL}
    FROM (SELECT {RECORD_COLUMNS_SQL} FROM present EXCEPT SELECT {RECORD_COLUMNS_SQL} FROM earlier) p
    UNION ALL
    SELECT booking_id, 'delete', {VALUE_COLUMNS_SQL}
    FROM earlier e ANTI JOIN present p ON e.booking_id IS NOT DISTINCT FROM p.booking_id
"""

NEXT_LOAD_PREVIEW = f"""
    WITH staged AS (FROM ({STAGED_AFTER_LOAD}) WHERE isinf(loaded_at)),
    earlier AS (SELECT booking_id, ({VALUE_COLUMNS_SQL}) AS content, 1 AS listed FROM ({MART_BOOKINGS})),
    later AS (SELECT booking_id, ({VALUE_COLUMNS_SQL}) AS content, 1 AS listed FROM ({mart("FROM staged")}))
    SELECT source_file, count(*) AS n_staged,
           count(l.listed) FILTER (e.listed IS NULL) AS n_inserted,
           count(e.listed + l.listed) FILTER (e.content IS DISTINCT FROM l.content) AS n_updated,
           count(e.listed) FILTER (l.listed IS NULL) AS n_deleted,
           count(*) FILTER (s.booking_id IS NULL OR type NOT IN {ACCEPTED_TYPES_SQL}) AS n_blocking
    FROM staged s
    LEFT JOIN earlier e ON e.booking_id IS NOT DISTINCT FROM s.booking_id
    LEFT JOIN later l ON l.booking_id IS NOT DISTINCT FROM s.booking_id
    GROUP BY source_file
"""

_IN_ROLLBACK_RANGE = (
    "ifnull(loaded_at >= '2025-04-07' AND loaded_at < '2025-04-14', false)"
)

ROLLED_BACK_BOOKINGS = f"""
    SELECT s.booking_id, r.* EXCLUDE (booking_id),
           if(r.type IS NULL, 'removed', 'restored') AS action
    FROM (FROM ({STAGED_BOOKINGS}) WHERE {_IN_ROLLBACK_RANGE}) s
    LEFT JOIN ({latest_per_key_sql(f"FROM ({CLEANED_ROWS}) WHERE NOT {_IN_ROLLBACK_RANGE}")}) r
    ON r.booking_id IS NOT DISTINCT FROM s.booking_id
"""

BOOKING_VERSIONS = f"""
    WITH loads AS (
        FROM ({latest_per_key_sql(CLEANED_ROWS, "booking_id, loaded_at")})
        WHERE booking_id IS NOT NULL AND loaded_at IS NOT NULL
    ),
    openings AS (
        FROM loads
        QUALIFY lag(struct_pack({VALUE_COLUMNS_SQL})) OVER (PARTITION BY booking_id ORDER BY loaded_at)
                IS DISTINCT FROM struct_pack({VALUE_COLUMNS_SQL})
    )
    SELECT booking_id, row_number() OVER by_time AS version, {VALUE_COLUMNS_SQL}, source_file,
           loaded_at AS valid_from, lead(loaded_at) OVER by_time AS valid_to
    FROM openings WINDOW by_time AS (PARTITION BY booking_id ORDER BY loaded_at)
"""

_ROWS_AS_OF_DAY = f"""
    FROM (SELECT DISTINCT loaded_at::DATE AS as_of_date FROM raw_bookings)
    JOIN ({CLEANED_ROWS}) ON loaded_at::DATE <= as_of_date
"""

DAILY_MART_SIZE = f"""
    SELECT as_of_date, type, count(*) AS n_bookings, sum(price)::BIGINT AS total_price
    FROM ({mart(latest_per_key_sql(_ROWS_AS_OF_DAY, "as_of_date, booking_id"))}) GROUP BY ALL
"""

LATEST_VALID_VALUES = f"""
    WITH usable AS (
        SELECT booking_id, nullif(c.type, 'unknown') AS type,
               nullif(c.location, 'unknown') AS location, name, category,
               if(c.rating BETWEEN 0 AND 5, c.rating, NULL) AS rating,
               nullif(c.price, 0) AS price, place
        FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY {LATEST_FIRST}) AS place
              FROM ({CLEANED_ROWS})) c
    ),
    best AS (
        SELECT booking_id, arg_min(COLUMNS(* EXCLUDE (booking_id, place)), place),
               count(*) AS n_rows,
               arg_min(list_count([type, location, name, category, rating::VARCHAR,
                                   price::VARCHAR]), place) AS n_in_newest
        FROM usable WHERE booking_id IS NOT NULL GROUP BY booking_id
    )
    SELECT {RECORD_COLUMNS_SQL}, n_rows,
           (list_count([type, location, name, category, rating::VARCHAR, price::VARCHAR])
            - n_in_newest)::INT AS n_recovered
    FROM best
"""

DEDUPLICATED_RAW = f"""
    SELECT {RECORD_COLUMNS_SQL}, first(loaded_at ORDER BY loaded_at DESC NULLS FIRST) AS loaded_at,
           source_file, count(*) AS n_copies
    FROM raw_bookings GROUP BY ALL
"""

MART_WITH_REPAIRED_UNITS = mart(f"""
    WITH staged AS ({STAGED_BOOKINGS}),
    peers AS (
        SELECT type, category, median(price) AS usual FROM staged WHERE price > 0 GROUP BY ALL
    ),
    files AS (
        SELECT source_file, count(*) FILTER (price > 0) AS n_prices,
               count(*) FILTER (price >= 10 * usual) AS n_dear, count(rating) AS n_ratings,
               count(*) FILTER (rating > 5 AND rating <= 10) AS n_doubled,
               n_prices >= 5 AND 5 * n_dear >= 4 * n_prices AS in_cents,
               n_ratings >= 5 AND 5 * n_doubled >= 4 * n_ratings AS out_of_ten
        FROM ({CLEANED_ROWS}) r
        LEFT JOIN peers p ON p.type = r.type AND p.category IS NOT DISTINCT FROM r.category
        GROUP BY source_file
    )
    SELECT booking_id, type, location, name, category, if(out_of_ten, rating / 2, rating) AS rating,
           if(in_cents, (price::HUGEINT + 50) // 100, price)::BIGINT AS price, loaded_at,
           source_file, in_cents, out_of_ten
    FROM staged JOIN files USING (source_file)
""")
