"""Check queries with no exact SQL reference against invariants, error bounds and brute force."""

from collections import Counter, defaultdict

from bookhouse import Snapshot
from bookhouse.analytics.queries import approx_price_quantiles
from bookhouse.audits.duckdb_sql import EXACT_BOOKINGS_BY_DAY
from bookhouse.audits.queries import approx_distinct_bookings, audit_review_sample
from bookhouse.matching.queries import (
    linked_file_groups,
    location_spelling_groups,
    venue_matching,
)
from bookhouse.plans.duckdb_sql import (
    CLEANED_ROWS,
    LOAD_TIMES_BY_VENUE,
    MART_BOOKINGS,
    STAGED_BOOKINGS,
)
from bookhouse.plans.queries import number_rows_by_key
from tests.support import (
    assert_same_rows,
    to_multiset,
    brute_force_connected_components,
    fetch_sql_rows,
    within_one_edit,
)


def test_rows_are_numbered_newest_first_and_otherwise_unchanged(spark, snapshot_dir):
    rows = number_rows_by_key(spark, snapshot_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows], Snapshot.of(spark, snapshot_dir).bookings
    )
    assert_same_rows(
        [(row.location, row.name, row.loaded_at, row.row_num) for row in rows],
        fetch_sql_rows(snapshot_dir, LOAD_TIMES_BY_VENUE),
    )


def test_approx_distinct_bookings_are_within_five_percent(spark, snapshot_dir):
    approx_rows = sorted(approx_distinct_bookings(spark, snapshot_dir).collect())
    exact_rows = sorted(fetch_sql_rows(snapshot_dir, EXACT_BOOKINGS_BY_DAY))
    for approx, exact in zip(approx_rows, exact_rows, strict=True):
        assert approx[:2] == exact[:2]
        assert all(
            abs(a - e) <= max(2, 0.05 * e) for a, e in zip(approx[2:], exact[2:])
        )


def test_price_quantiles_are_within_one_percent_rank_error(spark, snapshot_dir):
    sql = f"SELECT type, category, list(price) FROM ({MART_BOOKINGS}) WHERE price > 0 GROUP BY ALL"
    groups = {
        (type_, category): prices
        for type_, category, prices in fetch_sql_rows(snapshot_dir, sql)
    }
    rows = approx_price_quantiles(spark, snapshot_dir).collect()
    assert_same_rows(
        [r[:3] for r in rows], [(*g, pct) for g in groups for pct in (25, 50, 90, 99)]
    )
    for type_, category, pct, n_prices, price in rows:
        prices = groups[type_, category]
        assert n_prices == len(prices) and price in prices
        assert 100 * sum(p < price for p in prices) <= (pct + 1) * n_prices
        assert 100 * sum(p <= price for p in prices) >= (pct - 1) * n_prices


def test_review_sample_draws_up_to_twenty_rows_per_stratum(spark, snapshot_dir):
    strata = defaultdict(list)
    for table in ("duplicates", "invalid"):
        for row in fetch_sql_rows(snapshot_dir, f"FROM raw_bookings_{table}"):
            strata[table, row[-1].split("/")[-1].split("_")[0]].append(row)
    sample = audit_review_sample(spark, snapshot_dir).collect()
    assert_same_rows(
        [row[:4] for row in sample],
        [
            (*key, i + 1, len(rows))
            for key, rows in strata.items()
            for i in range(len(rows[:20]))
        ],
    )
    population = to_multiset(
        (*key, *row) for key, rows in strata.items() for row in rows
    )
    assert to_multiset(row[:2] + row[4:] for row in sample) <= population


def test_file_groups_match_brute_force(spark, snapshot_dir):
    rows = fetch_sql_rows(
        snapshot_dir, f"SELECT booking_id, source_file FROM ({CLEANED_ROWS})"
    )
    file_by_booking_id = dict(rows)
    components = brute_force_connected_components(
        [file for _, file in rows],
        [(file, file_by_booking_id[id_]) for id_, file in rows if id_ is not None],
    )
    expected = [(file, min(group), len(group)) for file, group in components.items()]
    assert_same_rows(linked_file_groups(spark, snapshot_dir), expected)


def test_location_groups_match_brute_force(spark, snapshot_dir):
    locations = [
        loc
        for (loc,) in fetch_sql_rows(snapshot_dir, "SELECT location FROM raw_bookings")
    ]
    counts = Counter(loc for loc in locations if loc and loc.strip(" "))
    normalized = {loc: loc.strip(" ").lower() for loc in counts}
    edges = [
        (src, dst)
        for src, a in normalized.items()
        for dst, b in normalized.items()
        if a == b or (min(len(a), len(b)) >= 5 and within_one_edit(a, b))
    ]
    expected = [
        (
            loc,
            counts[loc],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for loc, group in brute_force_connected_components(counts, edges).items()
    ]
    assert_same_rows(location_spelling_groups(spark, snapshot_dir), expected)


def test_venue_matching_returns_one_consistent_row_per_booking(spark, snapshot_dir):
    rows = venue_matching(spark, snapshot_dir).collect()
    sql = f"SELECT booking_id, name, location FROM ({STAGED_BOOKINGS}) WHERE booking_id IS NOT NULL"
    assert_same_rows([row[:3] for row in rows], fetch_sql_rows(snapshot_dir, sql))
    assert all((row.venue_id is None) == (row.match == "unresolved") for row in rows)
    venues = {(row.venue_id, row.venue_name, row.venue_location) for row in rows}
    assert len(venues) == len({row.venue_id for row in rows})
