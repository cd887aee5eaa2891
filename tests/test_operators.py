import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from bookhouse.operators import set_similarity, skew, spelling
from bookhouse.operators.components import find_connected_components
from bookhouse.operators.first_rows import flag_first
from bookhouse.operators.key_filter import KeyFilter
from bookhouse.operators.lookup import Lookup
from bookhouse.operators.medians import exact_medians
from bookhouse.operators.ordered_groups import OrderedGroups, number_rows
from bookhouse.operators.sampling import sample_per_stratum
from bookhouse.operators.set_similarity import find_similar_sets
from bookhouse.operators.spelling import with_one_edit_links
from bookhouse.settings import MAX_BROADCAST_BYTES, session_settings
from bookhouse.storage.frames import create_small_dataframe
from tests.support import (
    assert_same_rows,
    brute_force_connected_components,
    get_physical_plan,
    count_shuffled_rows,
    within_one_edit,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have a null key and a third have key 0."""
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE id % 101 END AS key"
    return spark.range(900, numPartitions=16).selectExpr(
        "id", key_expr, "nullif(id % 7, 0) AS value"
    )


def largest_task_share(spark, build_df):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            row[-1] for row in build_df().select("*", spark_partition_id()).collect()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: flag_first(df, ["key"], "value", crowded=lit(True)),
        lambda df: number_rows(df, ["key"], "value"),
        lambda df: skew.salted_join(df, df.groupBy("key").count(), ["key"]),
    ],
    ids=["flag_first", "number_rows", "salted_join"],
)
def test_identical_hot_key_rows_are_distributed_across_tasks(spark, hot_keys, operator):
    duplicates_df = spark.range(6400, numPartitions=64).selectExpr(
        "id div 9999 key", "id div 9999 value"
    )
    assert largest_task_share(spark, lambda: operator(duplicates_df)) < 0.45


def test_salted_join_distributes_hot_key_from_single_partition(spark, hot_keys):
    first_partition_df = spark.range(12_800, numPartitions=2).where("id < 6400")
    df = first_partition_df.selectExpr("id", "id div 9999 AS key")
    counts_df = df.groupBy("key").count()
    assert (
        largest_task_share(spark, lambda: skew.salted_join(df, counts_df, ["key"]))
        < 0.3
    )


def test_hot_key_count_is_bounded(spark, hot_keys):
    df = spark.range(1000).selectExpr("if(id < 300, -1, id % 50) AS key")
    detected_keys = skew.find_hot_keys(df, ["key"])
    assert len(detected_keys.hashes) == 8
    assert df.where(detected_keys.contain(["key"])).where("key = -1").count() == 300


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot_keys, skewed, how):
    right_df = create_small_dataframe(
        spark, [(None, "a"), (None, "b"), (5, "c")], "key int, label string"
    )
    expected_df = skewed.join(right_df, skewed.key.eqNullSafe(right_df.key), how).drop(
        right_df.key
    )
    assert_same_rows(skew.salted_join(skewed, right_df, ["key"], how), expected_df)


@pytest.mark.parametrize(
    "make", [Lookup.stored, Lookup.measured], ids=["stored", "measured"]
)
@pytest.mark.parametrize(
    "length, join", [(10, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, hot_keys, skewed, make, length, join
):
    lookup_df = create_small_dataframe(
        spark, [(None, None), (5, "x" * length)], "key bigint, note string"
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES: 100}):
        matched_df = make(lookup_df, ["key"]).keep(skewed)
    assert join in get_physical_plan(matched_df)
    assert_same_rows(matched_df, skewed.where("key IS NULL OR key = 5"))


def test_flag_first_marks_exactly_one_row_per_key(skewed):
    df = skewed.drop("id")
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value DESC) = 1"
    )
    assert_same_rows(
        flag_first(df, ["key"], "value DESC", col("key").isNull()), expected_df
    )


def test_ordered_groups_match_native_window_functions(either_plan, skewed):
    order_by = [desc("id")]
    value_col = col("value")
    window = Window.partitionBy("key").orderBy(*order_by)
    # The filter empties some slices, so subsequent operations must carry values across the gaps.
    predicate = ~col("id").between(100, 700)
    groups = (
        OrderedGroups.of(skewed, ["key"], order_by)
        .with_previous("before", value_col)
        .where(predicate)
    )
    groups = (
        groups.with_next("after", value_col)
        .with_row_number("n")
        .with_running_sum("sum", "id")
    )
    expected_df = (
        skewed.withColumn("before", lag(value_col).over(window))
        .where(predicate)
        .withColumn("after", lead(value_col).over(window))
        .withColumn("n", row_number().over(window))
        .withColumn("sum", F.sum("id").over(window))
        .withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    )
    assert_same_rows(groups.with_group_sum("total", "id").rows(), expected_df)


def test_ties_are_numbered_without_gaps_or_duplicates(either_plan, skewed):
    df = skewed.drop("id")
    row_number_expr = (
        "row_number() OVER (PARTITION BY key ORDER BY value DESC NULLS FIRST)"
    )
    assert_same_rows(
        number_rows(df, ["key"], "value"), df.selectExpr("*", row_number_expr)
    )


@pytest.mark.parametrize("column", ["id", "value"])
def test_medians_are_exact(either_plan, skewed, column):
    groups = skewed.groupBy("key").agg(collect_list(column)).collect()
    expected = [(key, statistics.median(values)) for key, values in groups if values]
    assert_same_rows(exact_medians(skewed, ["key"], column), expected)


def test_stratified_sample_is_partition_independent_and_limited_before_shuffle(skewed):
    df = skewed.drop("id")
    sample_df = sample_per_stratum(df, ["key"], 5)
    assert "Partial" in get_physical_plan(sample_df).partition("WindowGroupLimit")[2]
    assert_same_rows(sample_df, sample_per_stratum(df.repartition(3), ["key"], 5))


def test_duplicate_rows_are_sampled_in_proportion_to_frequency(spark):
    # In each of 500 strata, 30 of the 40 rows are identical.
    df = spark.range(20_000).selectExpr(
        "id div 40 AS stratum", "least(id % 40, 10) AS value"
    )
    sample_counts = Counter(
        row.value for row in sample_per_stratum(df, ["stratum"], 8).collect()
    )
    assert sample_counts.total() == 4000
    assert sample_counts[10] == pytest.approx(3000, abs=100)
    assert all(
        sample_counts[value] == pytest.approx(100, abs=40) for value in range(10)
    )


def test_connected_components_handle_long_chains_hubs_and_isolated_nodes(
    spark, either_plan
):
    rng = random.Random(0)
    edges = [
        *pairwise(range(400)),
        *[(999, leaf) for leaf in range(400, 600)],
        (600, 600),
    ]
    edges += [(rng.randrange(601, 990), rng.randrange(601, 990)) for _ in range(200)]
    memberships = [(link, node) for link, edge in enumerate(edges) for node in edge]
    links_df = create_small_dataframe(spark, memberships, "link int, node bigint")
    labels = dict(
        find_connected_components(spark.range(1000).toDF("node"), links_df).collect()
    )
    components = defaultdict(set)
    for node, label in labels.items():
        components[label].add(node)
    expected = brute_force_connected_components(range(1000), edges)
    assert {node: components[label] for node, label in labels.items()} == expected


@pytest.mark.parametrize("block", [1, 2, 3, spelling.BLOCK_LENGTH])
def test_strings_share_a_link_iff_within_edit_distance_one(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_LENGTH", block)
    texts = [
        "".join(chars) for n in (1, 2, 3, 4) for chars in product("1:🌴", repeat=n)
    ]
    texts_by_link = defaultdict(set)
    for text, link in with_one_edit_links(
        create_small_dataframe(spark, zip(texts), "t string"), "t", 2
    ).collect():
        texts_by_link[link].add(text)
    linked_pairs = {
        pair
        for group in texts_by_link.values()
        for pair in combinations(sorted(group), 2)
    }
    eligible_texts = sorted(text for text in texts if len(text) >= 2)
    assert linked_pairs == {
        pair for pair in combinations(eligible_texts, 2) if within_one_edit(*pair)
    }


def test_long_strings_are_linked_without_truncation(spark):
    text = "".join(random.Random(0).choices("abcdé", k=50_000))
    variants = [text, text[:-1], text[:30_000] + "X" + text[30_000:], text[:-2] + "YY"]
    links_df = with_one_edit_links(
        create_small_dataframe(spark, enumerate(variants), "id int, t string"), "t", 5
    )
    pairs_df = links_df.groupBy("link").agg(
        F.min("id").alias("a"), F.max("id").alias("b")
    )
    assert_same_rows(
        pairs_df.where("a < b").select("a", "b").distinct(), [(0, 1), (0, 2)]
    )


def test_similar_sets_match_brute_force_jaccard(spark, either_plan):
    rng = random.Random(0)
    sets = {"tiny": {0, 1}, "tiny copy": {0, 1}}
    for cluster in range(1, 15):
        elements = range(cluster * 100, cluster * 100 + rng.randint(9, 60))
        for variant in range(6):
            sets[f"{cluster}-{variant}"] = {0, *elements[rng.choice([0, 0, 1, 3, 9]) :]}
    memberships = [
        (name, element) for name, elements in sets.items() for element in elements
    ] * 2
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(
            sorted(name for name in sets if len(sets[name]) >= 10), 2
        )
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.8
    ]
    actual_df = find_similar_sets(
        create_small_dataframe(spark, memberships, "set string, element int"), 0.8, 10
    )
    assert len(expected) > 50
    assert_same_rows(actual_df, expected)


def test_near_duplicate_sets_are_compared_using_only_their_differences(
    spark, monkeypatch
):
    compared_differences = []
    original_verify = set_similarity._verified

    def spy_on_verify(candidates_df, differences_df, threshold):
        compared_differences.extend(row.difference for row in differences_df.collect())
        return original_verify(candidates_df, differences_df, threshold)

    monkeypatch.setattr(set_similarity, "_verified", spy_on_verify)
    # Each of the 300 sets is missing a different one of the same 1,000 elements.
    memberships_df = spark.range(300_000).selectExpr(
        "id div 1000 AS set", "id % 1000 AS element"
    )
    overlap_counts_df = (
        find_similar_sets(memberships_df.where("set != element"), 0.8)
        .groupBy("n_shared")
        .count()
    )
    assert_same_rows(overlap_counts_df, [(998, 300 * 299 // 2)])
    assert sorted(compared_differences) == [[element] for element in range(300)]


@pytest.mark.parametrize("n_keys", [1000, 100_000])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_key_filter_has_no_false_negatives(spark, n_keys, key_type):
    keys_df = spark.range(n_keys).selectExpr("nullif(id, 0) AS key")
    df = spark.range(-3000, 1000).selectExpr(
        f"CAST(nullif(id, 0) AS {key_type}) AS key"
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES: 10_000}):
        candidates_df, unmatched_df = KeyFilter.of(keys_df, n_keys).split(df)
    assert unmatched_df.where("key IS NULL OR key > 0").isEmpty()
    assert_same_rows(candidates_df.union(unmatched_df), df)


def test_semi_join_above_broadcast_limit_shuffles_few_unmatched_rows(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    expected_df = df.where("value % 50 = 0")
    broadcast_limits = {
        MAX_BROADCAST_BYTES: 10_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, broadcast_limits):
        matched_df = Lookup.measured(expected_df.select("key"), ["key"]).keep(df)
        assert 1000 <= count_shuffled_rows(matched_df) < 3000
        assert_same_rows(matched_df, expected_df)
