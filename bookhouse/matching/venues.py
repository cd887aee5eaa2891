"""Entity resolution of bookings to venues. A venue is identified by its name and location.

Names and locations are normalized to ignore case, accents, punctuation and pasted descriptions. A
rare location is merged into a frequent one that is one edit away, as is a rare name within the same
location. If the location is missing or more heavily misspelled, it may be inferred from the largest
venue with that name. Matching runs on distinct spellings, which are then joined back to bookings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    length,
    levenshtein,
    lit,
    md5,
    nullif,
    regexp_replace,
    struct,
    when,
)

from bookhouse.functions.names import normalise_text, strip_description
from bookhouse.operators.lookup import Lookup
from bookhouse.operators.spelling import with_one_edit_links
from bookhouse.schemas import UNKNOWN
from bookhouse.storage.scratch import materialize

# Venues are keyed by normalized name (form) and normalized location (place).
_VENUE_KEY = ["form", "place"]

# Typo thresholds: the minimum string length, and how many times more frequent a correction must be.
MIN_NAME_LENGTH, MIN_PLACE_LENGTH = 8, 5
TYPO_FREQUENCY_RATIO = 10

# When the venue name matches, allow one location edit per LETTERS_PER_ERROR, up to MAX_ERRORS.
LETTERS_PER_ERROR, MAX_ERRORS = 3, 3

# Infer a missing location if one venue has this share of the name's bookings with known locations.
MIN_SHARE_TO_INFER = 0.9


def resolve_venues(bookings: DataFrame) -> DataFrame:
    """Return each booking with its venue's id, name and location, and the ``match`` type.

    ``exact``: uses the venue's canonical spelling. ``variant``: uses another spelling.
    ``location_inferred``: the missing location was inferred from the name. ``unresolved``: the
    name is missing, or a missing location cannot be inferred; the venue columns are then null.
    """
    bookings = materialize(bookings.select("booking_id", "name", "location"))
    spellings = _normalize_spellings(bookings)
    venues = Lookup.stored(
        _aggregate_venues(spellings.dropna(subset="place")), _VENUE_KEY
    )
    largest_venues = Lookup.stored(_largest_venue_per_name(venues.table), ["form"])

    venue = col("venue")
    is_location_missing = col("place").isNull()
    is_dominant = col("home.n") / col("n_located") >= MIN_SHARE_TO_INFER
    use_largest_venue = when(is_location_missing, is_dominant).otherwise(
        _is_misspelled_home_location()
    )
    is_exact = expr("name = venue.venue_name AND location = venue.venue_location")
    match_type = (
        when(is_location_missing, "location_inferred")
        .when(is_exact, "exact")
        .otherwise("variant")
    )
    resolved = (
        largest_venues.join(venues.join(spellings.drop("n", "place_n"), "left"))
        .withColumn(
            "venue", when(use_largest_venue, col("home.venue")).otherwise(venue)
        )
        .where(venue.isNotNull())
        .select("name", "location", "venue.*", match_type.alias("match"))
    )
    matched = Lookup.stored(resolved, ["name", "location"]).join(bookings, "left")
    return matched.fillna({"match": "unresolved"})


def _most_frequent(*columns: str) -> Column:
    """Aggregate to a struct of ``columns`` and ``n`` from the row with the highest ``n``."""
    return F.min(struct((-col("n")).alias("rank"), *columns, "n"))


def _normalize_spellings(bookings: DataFrame) -> DataFrame:
    """Return each named ``(name, location)`` with count ``n`` and normalized ``form`` and ``place``."""
    spelling_counts = materialize(
        bookings.groupBy("name", "location")
        .agg(count("*").alias("n"))
        .withColumn("form", normalise_text(strip_description(col("name"))))
    )
    with_places = Lookup.stored(_resolve_places(spelling_counts), ["location"]).join(
        spelling_counts, "left"
    )
    with_names = with_places.dropna(subset="form")
    return materialize(
        _correct_typos(with_names, "form", MIN_NAME_LENGTH, within=["place"])
    )


def _resolve_places(spelling_counts: DataFrame) -> DataFrame:
    """Map each ``location`` to a normalized ``place``, its canonical spelling and booking count."""
    locations = materialize(
        spelling_counts.groupBy("location")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", nullif(normalise_text(col("location")), lit(UNKNOWN)))
    )
    corrected = _correct_typos(
        locations.dropna(subset="place"), "place", MIN_PLACE_LENGTH
    )
    place_stats = corrected.groupBy("place").agg(
        _most_frequent("location")["location"].alias("venue_location"),
        F.sum("n").alias("place_n"),
    )
    return Lookup.stored(place_stats, ["place"]).join(corrected.drop("n"))


def _correct_typos(
    counts: DataFrame, text_col: str, min_length: int, within: Sequence[str] = ()
) -> DataFrame:
    """Replace rare ``text_col`` values with a much more frequent value one edit away, per group."""
    keys = [text_col, *within]
    text_counts = materialize(
        counts.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"))
        .withColumn("id", md5(concat_ws("|", *keys)))
        # Digits must match so that names like "Terminal 1" and "Terminal 2" are not merged.
        .withColumn("digits", regexp_replace(text_col, r"\PN+", ""))
    )
    # No skew: strings sharing a link differ by one letter, so alphabet size bounds each partition.
    link_window = Window.partitionBy(*within, "digits", "link")
    corrections = (
        with_one_edit_links(text_counts, text_col, min_length)
        .select("id", "n", _most_frequent("id").over(link_window).alias("leader"))
        .where(col("leader.n") >= col("n") * TYPO_FREQUENCY_RATIO)
        .groupBy("id")
        .agg(F.min("leader")["id"].alias("leader"))
        .join(text_counts.select("id", text_col).toDF("leader", "corrected"), "leader")
        .join(text_counts, "id")
        .select(*keys, "corrected")
    )
    corrected = Lookup.stored(corrections, keys).join(counts, "left")
    return corrected.withColumn(text_col, coalesce("corrected", text_col)).drop(
        "corrected"
    )


def _aggregate_venues(spellings: DataFrame) -> DataFrame:
    """Return one row per venue with its booking count ``n`` and most frequent name spelling."""
    group_keys = [*_VENUE_KEY, "venue_location", "place_n"]
    venue = struct(
        md5(concat_ws("|", *_VENUE_KEY)).alias("venue_id"),
        _most_frequent("title")["title"].alias("venue_name"),
        "venue_location",
    )
    return (
        spellings.groupBy(*group_keys, strip_description(col("name")).alias("title"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*group_keys)
        .agg(venue.alias("venue"), F.sum("n").alias("n"))
        .drop("venue_location")
    )


def _largest_venue_per_name(venues: DataFrame) -> DataFrame:
    """Return each name's largest venue as ``home``, and the booking count across all its venues."""
    largest_venue = _most_frequent("place", "place_n", "venue")
    return venues.groupBy("form").agg(
        largest_venue.alias("home"), F.sum("n").alias("n_located")
    )


def _is_misspelled_home_location() -> Column:
    """Check whether ``place`` is much rarer than ``home.place`` and within a few edits of it."""
    # levenshtein returns -1 when the distance exceeds the threshold.
    edit_distance = levenshtein("place", "home.place", MAX_ERRORS)
    is_similar = edit_distance.between(1, length("home.place") / LETTERS_PER_ERROR)
    return (col("home.place_n") >= col("place_n") * TYPO_FREQUENCY_RATIO) & is_similar
