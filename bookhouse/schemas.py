"""Booking schemas for each layer and the values allowed by business rules."""

VALUE_COLUMNS = ("type", "location", "name", "category", "rating", "price")
RECORD_COLUMNS = ("booking_id", *VALUE_COLUMNS)
BOOKING_COLUMNS = (*RECORD_COLUMNS, "loaded_at", "source_file")

# The raw layer stores all source values as strings so that malformed values cannot fail a load.
RAW_SCHEMA = (
    "booking_id string, type string, location string, name string, category string, "
    "rating string, price string, loaded_at timestamp_ntz, source_file string"
)

# Schema shared by staging and the mart.
TYPED_SCHEMA = (
    "booking_id bigint, type string, location string, name string, category string, "
    "rating double, price bigint, loaded_at timestamp_ntz, source_file string"
)

LEDGER_SCHEMA = "filename string"

# Schema of the load report, which has one row per file.
REPORT_SCHEMA = (
    "path string, status string, n_valid bigint, n_duplicates bigint, n_invalid bigint"
)

# Routes for ingested records and the raw table each route writes to.
VALID = "valid"
DUPLICATE = "duplicate"
INVALID = "invalid"
RAW_TABLES = {
    VALID: "bookings",
    DUPLICATE: "bookings_duplicates",
    INVALID: "bookings_invalid",
}
LEDGER_TABLE = "processed_files"

# Route for marker rows, which hold no record and only indicate that their file was readable.
RECEIPT = "receipt"

# Known booking types and the default for a missing type or location.
KNOWN_TYPES = ("attraction", "flight", "hotel", "restaurant")
UNKNOWN = "unknown"
ACCEPTED_TYPES = (*KNOWN_TYPES, UNKNOWN)

MIN_RATING, MAX_RATING = 0, 5

# Interval between scheduled loads of the drop folder.
RUN_INTERVAL_MINUTES = 30
