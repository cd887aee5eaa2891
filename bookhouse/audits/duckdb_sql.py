"""DuckDB reference queries for the audits, run against a snapshot's tables."""

from bookhouse.functions.duckdb_sql import (
    FEED,
    RECORD_COLUMNS_SQL,
    VALUE_COLUMNS_SQL,
    as_integer,
)
from bookhouse.ingest.duckdb_sql import (
    ALL_RAW_ROWS,
    ELIGIBLE_RECORDS,
    FILE_STATUSES,
    ROUTE_COUNTS,
)
from bookhouse.plans.duckdb_sql import STAGED_BOOKINGS, clean_sql, latest_per_key_sql
from bookhouse.schemas import VALUE_COLUMNS

RECORDS_BY_LAYER = f"""
    SELECT source_file, {ROUTE_COUNTS},
           n_valid - count(*) FILTER (route = 'staged') AS n_superseded,
           count(*) FILTER (route = 'staged' AND type = 'unknown') AS n_excluded,
           count(*) FILTER (route = 'staged' AND type <> 'unknown') AS n_mart
    FROM (SELECT route, type, source_file FROM ({ALL_RAW_ROWS})
          UNION ALL SELECT 'staged', type, source_file FROM ({STAGED_BOOKINGS}))
    GROUP BY source_file
"""

LEDGER_RECONCILIATION = f"""
    SELECT path, count(*) FILTER (route = 'ledger') AS ledger_entries,
           count(*) - ledger_entries AS n_rows,
           count(*) FILTER (route = 'valid')
               - count(DISTINCT booking_id) FILTER (route = 'valid') AS n_surplus,
           CASE WHEN ledger_entries = 0 THEN 'unmarked' WHEN n_rows = 0 THEN 'no_rows'
                WHEN n_surplus > 0 THEN 'reloaded' WHEN ledger_entries > 1 THEN 'marked_twice'
                ELSE 'ok' END AS status
    FROM (SELECT regexp_replace(source_file, '^file://', '') AS path, route, booking_id
          FROM ({ALL_RAW_ROWS})
          UNION ALL SELECT filename, 'ledger', NULL FROM processed_files)
    GROUP BY path
"""

SOURCE_FILE_RECONCILIATION = f"""
    WITH present AS (SELECT source_file, {RECORD_COLUMNS_SQL} FROM ({ELIGIBLE_RECORDS})),
    loaded AS (SELECT source_file, {RECORD_COLUMNS_SQL} FROM ({ALL_RAW_ROWS})),
    sides AS (
        SELECT source_file, 'both' AS side FROM (FROM present INTERSECT FROM loaded)
        UNION ALL SELECT source_file, 'present' FROM (FROM present EXCEPT FROM loaded)
        UNION ALL SELECT source_file, 'loaded' FROM (FROM loaded EXCEPT FROM present)
    )
    SELECT path, count(*) FILTER (side = 'both') AS n_matching,
           count(*) FILTER (side = 'present') AS n_not_loaded,
           count(*) FILTER (side = 'loaded') AS n_gone, n_not_loaded + n_gone > 0 AS changed
    FROM ({FILE_STATUSES}) LEFT JOIN sides ON source_file = 'file://' || path
    WHERE status = 'processed' GROUP BY path
"""

_DIFFERING_FIELDS = ", ".join(
    f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in VALUE_COLUMNS
)

DUPLICATE_CONFLICTS = f"""
    SELECT source_file, booking_id, count(*) FILTER (route = 'duplicate') AS n_dropped,
           count(*) FILTER (route = 'valid') AS n_kept,
           count(*) FILTER (NOT was_kept) AS n_conflicting,
           concat_ws(',', {_DIFFERING_FIELDS}) AS differing_fields
    FROM (SELECT *, bool_or(route = 'valid') OVER (PARTITION BY source_file, {RECORD_COLUMNS_SQL}) AS was_kept
          FROM ({ALL_RAW_ROWS}) WHERE route <> 'invalid' AND booking_id IS NOT NULL)
    GROUP BY source_file, booking_id HAVING n_dropped > 0
"""

NULL_IDS_PER_FEED = f"""
    SELECT {FEED} AS feed, count(*) AS n_records,
           count(*) FILTER (booking_id IS NULL AND route = 'invalid') AS n_in_invalid,
           count(*) FILTER (booking_id IS NULL AND route = 'duplicate') AS n_in_duplicates,
           count(DISTINCT source_file) FILTER (booking_id IS NULL) AS n_files,
           (n_in_invalid + n_in_duplicates) / n_records AS null_share
    FROM ({ALL_RAW_ROWS}) GROUP BY feed
"""

ID_FORMAT_VARIANTS = f"""
    SELECT id AS booking_id, count(DISTINCT text) AS n_spellings, count(*) AS n_rows,
           min(text) AS first_spelling, max(text) AS last_spelling,
           count(DISTINCT source_file) FILTER (in_file > 1) AS n_mixed_files
    FROM (SELECT *, count(DISTINCT text) OVER (PARTITION BY id, source_file) AS in_file
          FROM (SELECT {as_integer("booking_id")} AS id, booking_id AS text, source_file
                FROM raw_bookings))
    WHERE id IS NOT NULL GROUP BY id HAVING n_spellings > 1
"""

GAPS_PER_FEED = f"""
    SELECT feed, slot + INTERVAL 30 MINUTE AS gap_start,
           lead(slot) OVER (PARTITION BY feed ORDER BY slot) AS gap_end,
           date_diff('minute', gap_start, gap_end) // 30 AS missed_runs
    FROM (SELECT DISTINCT {FEED} AS feed, time_bucket(INTERVAL 30 MINUTE, loaded_at) AS slot
          FROM raw_bookings WHERE loaded_at IS NOT NULL)
    QUALIFY missed_runs > 0
"""

EXACT_BOOKINGS_BY_DAY = f"""
    WITH ids AS (
        SELECT loaded_at::DATE AS load_date, {as_integer("booking_id")} AS id FROM raw_bookings
        WHERE load_date IS NOT NULL AND id IS NOT NULL
    ),
    first_days AS (SELECT min(load_date) AS first_day FROM ids GROUP BY id)
    SELECT load_date, count(*) AS n_rows, count(DISTINCT id) AS daily_bookings,
           (SELECT count(*) FROM first_days WHERE first_day <= load_date) AS bookings_to_date
    FROM ids GROUP BY load_date
"""

FRESHNESS_PER_FEED = rf"""
    SELECT feed, count(*) AS n_files, count(delay) AS n_timed,
           count(*) FILTER (delay > 60) AS n_late, avg(delay) AS mean_delay_minutes,
           max(delay) AS max_delay_minutes, max(loaded_at) AS last_loaded_at,
           max(max(run)) OVER () - max(run) AS runs_behind
    FROM (SELECT {FEED} AS feed, max(loaded_at) AS loaded_at,
                 floor(epoch(max(r.loaded_at)) / 1800)::BIGINT AS run,
                 regexp_extract(source_file, '(^|/)[^/_]*_(\d{{8}}T\d{{4}})[_.][^/]*$', 2) AS sent,
                 (epoch_us(min(r.loaded_at)) - epoch_us(try_strptime(sent, '%Y%m%dT%H%M'))) / 6e7
                 AS delay
          FROM raw_bookings r GROUP BY source_file)
    GROUP BY feed
"""

OVERWRITES_BETWEEN_FEEDS = f"""
    WITH sent AS (SELECT *, ({VALUE_COLUMNS_SQL}) AS content FROM ({clean_sql(extra=f"{FEED} AS feed")}))
    SELECT kept.feed, lost.feed AS overwritten_feed, count(*) AS n_bookings,
           count(*) FILTER (kept.content IS DISTINCT FROM lost.content) AS n_conflicting
    FROM ({latest_per_key_sql("FROM sent")}) kept
    JOIN ({latest_per_key_sql("FROM sent", "booking_id, feed")}) lost USING (booking_id)
    WHERE kept.feed <> lost.feed GROUP BY ALL
"""

_REBUILD_CHANGED_FIELDS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM r.{name}, '{name}', NULL)" for name in VALUE_COLUMNS
)

STAGING_REBUILD_DIFF = f"""
    WITH stored AS (SELECT *, count(*) OVER (PARTITION BY booking_id) AS n FROM staging_snapshot),
    compared AS (
        SELECT ifnull(s.booking_id, r.booking_id) AS booking_id, ifnull(n, 0) AS n_stored,
               if(n IS NULL OR r.type IS NULL, NULL, concat_ws(',', {_REBUILD_CHANGED_FIELDS}))
               AS differing_fields,
               CASE WHEN n IS NULL THEN 'missing'
                    WHEN r.type IS NULL THEN 'orphaned'
                    WHEN s.loaded_at < ifnull(r.loaded_at, 'infinity') THEN 'stale'
                    WHEN r.loaded_at < ifnull(s.loaded_at, 'infinity') THEN 'ahead'
                    WHEN differing_fields <> '' OR s.source_file IS DISTINCT FROM r.source_file
                    THEN 'edited'
                    WHEN n > 1 THEN 'repeated' END AS finding
        FROM ({latest_per_key_sql("FROM stored")}) s
        FULL JOIN ({STAGED_BOOKINGS}) r ON s.booking_id IS NOT DISTINCT FROM r.booking_id
    )
    SELECT booking_id, finding, n_stored, differing_fields FROM compared WHERE finding IS NOT NULL
"""
