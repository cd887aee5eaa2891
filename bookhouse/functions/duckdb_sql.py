"""DuckDB statements of the column functions, shared by the other ``duckdb_sql`` modules.

Those modules say in plain SQL what each query returns. The tests compare the two.
"""

_DECIMAL_PATTERN = (
    r"[\s\x0b]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0b]*"
)
_NON_FINITE_PATTERN = r"(?i)[\s\x0b]*[+-]?(nan|inf|infinity)[\s\x0b]*"

FEED = "regexp_extract(source_file, '([^/_]*)[^/]*$', 1)"
KNOWN_TYPES_SQL = "('attraction', 'flight', 'hotel', 'restaurant')"
ACCEPTED_TYPES_SQL = "('attraction', 'flight', 'hotel', 'restaurant', 'unknown')"
VALUE_COLUMNS_SQL = "type, location, name, category, rating, price"
RECORD_COLUMNS_SQL = f"booking_id, {VALUE_COLUMNS_SQL}"


def as_integer(text: str) -> str:
    value = f"TRY_CAST(TRY_CAST({text} AS DECIMAL(38, 0)) AS BIGINT)"
    return (
        f"(CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') THEN {value} END)"
    )


def as_double(text: str) -> str:
    readable = f"regexp_full_match({text}, '{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}')"
    return f"(CASE WHEN {readable} THEN TRY_CAST({text} AS DOUBLE) END)"
