from bookhouse.matching.venues import resolve_venues
from bookhouse.storage.frames import create_small_dataframe

LONG_DESCRIPTION = " - a quiet house by the river with a view of the old town" * 50

# Synthetic venues, mapping (name, location) to booking count.
CANONICAL_VENUE_COUNTS = {
    ("Café Mölle", "Northport"): 40,
    ("Grand Inn", "Northport"): 20,
    ("Grand Inn", "Southby"): 20,
    ("Grand Inn - Airport", "Northport"): 1,
    ("Terminal Rooms 1", "Southby"): 20,
    ("Terminal Rooms 2", "Southby"): 1,
    ("Brand Inn", "Southby"): 15,
    ("Brand Inn", "Southey"): 12,
    ("Brand Inn", "Westmere"): 1,
}
CAFE = ("Café Mölle", "Northport")
EXPECTED_VENUE_MATCHES = {
    ("CAFÉ MÖLLE  ", "Northport"): (*CAFE, "variant"),
    ("Cafe\N{COMBINING ACUTE ACCENT} Molle", " northport"): (*CAFE, "variant"),
    ('"Café Mölle"\n\tannex', "Northport"): (*CAFE, "variant"),
    ("Café Mölle" + LONG_DESCRIPTION, "Nortport"): (*CAFE, "variant"),
    ("Café Mölle", "Nortpor"): (*CAFE, "variant"),
    ("Café Mölle", "Nrthprt"): (*CAFE, "variant"),
    ("Café Möle", "Northport"): (*CAFE, "variant"),
    ("Café Mölle", "unknown"): (*CAFE, "location_inferred"),
    ("café mölle", " "): (*CAFE, "location_inferred"),
    ("Grand Inn", "unknown"): (None, None, "unresolved"),
    ("Never Placed", "unknown"): (None, None, "unresolved"),
    (None, "Northport"): (None, None, "unresolved"),
    ("?!", "Northport"): (None, None, "unresolved"),
}


def test_matches_spelling_variants_without_merging_distinct_venues(spark):
    spellings = [
        spelling for spelling, n in CANONICAL_VENUE_COUNTS.items() for _ in range(n)
    ] + list(EXPECTED_VENUE_MATCHES)
    rows = [(booking_id, *spelling) for booking_id, spelling in enumerate(spellings)]
    bookings_df = create_small_dataframe(
        spark, rows, "booking_id bigint, name string, location string"
    )
    resolved_rows = resolve_venues(bookings_df).collect()
    assert len(resolved_rows) == len(rows)
    assert {row[1:3]: row[4:] for row in resolved_rows} == {
        **{venue: (*venue, "exact") for venue in CANONICAL_VENUE_COUNTS},
        **EXPECTED_VENUE_MATCHES,
    }
