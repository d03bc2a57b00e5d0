"""Tests comparing the skew-safe operators with brute-force results on small datasets with a hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import near_names
from salesmart.operators.baskets import Baskets
from salesmart.operators.components import group_linked_members
from salesmart.operators.groups import get_latest_per_key
from salesmart.operators.joins import lookup_join
from salesmart.operators.key_filter import build_bloom_filter, with_might_contain
from salesmart.operators.ranking import rank_rows
from salesmart.operators.series import Series
from tests.support import NO_BROADCAST, create_df, collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def largest_partition_share(df):
    sizes = Counter(collect_sorted_rows(df.select(F.spark_partition_id()))).values()
    return max(sizes) / sum(sizes)


def test_latest_per_key_breaks_ties_by_later_columns_with_nulls_lowest(spark):
    rows = [
        ("a", 1, "x"),
        ("a", None, "z"),
        ("a", 1, None),
        ("a", 1, "y"),
        (None, None, None),
    ]
    rows += [("b", 1, "～"), ("b", 1, "😀")]
    df = create_df(spark, {"key": "string", "day": "int", "name": "string"}, rows)
    latest_df = get_latest_per_key(df, ["key"], ["day", "name"])
    assert collect_sorted_rows(latest_df) == [
        (None, None, None),
        ("a", 1, "y"),
        ("b", 1, "😀"),
    ]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how, null_safe):
    keys = ["hot"] * 100 + [None] * 50 + ["hot orphan"] * 50 + ["a", "b", "c"]
    df = create_df(
        spark,
        {"key": "string", "n": "int"},
        [(key, n % 70) for n, key in enumerate(keys)],
    )
    lookup_df = create_df(
        spark,
        {"key": "string", "value": "int"},
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("z", 5)],
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how, null_safe=null_safe)
    ) == collect_sorted_rows(expected_df)


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 64_000, numPartitions=64).select(F.lit("hot").alias("key"))
    lookup_df = create_df(spark, {"key": "string", "value": "int"}, [("hot", 1)])
    assert largest_partition_share(lookup_join(df, lookup_df, ["key"])) < 0.3


@pytest.mark.parametrize("count", [0, 1])
def test_lookup_join_handles_empty_partitions(spark, count):
    df = spark.range(0, 8, numPartitions=4).filter(F.col("id") < count)
    assert lookup_join(df, spark.range(8), ["id"]).count() == count


def test_series_scans_carry_state_across_chunks(spark):
    rng = random.Random(3)
    times_by_key = {
        key: sorted(rng.sample(range(-200, 400), size))
        for key, size in (("long", 150), ("short", 1))
    }
    rows = [
        (key, time, rng.choice([None, None, rng.randrange(99)]))
        for key in times_by_key
        for time in times_by_key[key]
    ]
    expected = []
    for key, time, value in rows:
        preceding = [row[2] for row in rows if row[0] == key and row[1] < time]
        non_null = [number for number in preceding if number is not None]
        expected.append(
            (
                key,
                time,
                value,
                max(non_null, default=None),
                non_null[-1] if non_null else None,
                len(preceding) + 1,
            )
        )

    series = Series("key", "at", F.floor(F.col("at") / 7))
    df = create_df(
        spark,
        {"key": "string", "at": "int", "value": "int"},
        rng.sample(rows, len(rows)),
    )
    df = series.with_previous(
        series.with_max_before(df, "highest", F.col("value")),
        "previous",
        F.col("value"),
    )
    assert collect_sorted_rows(series.with_position(df, "position")) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_ranks_and_running_totals_span_range_partitions(spark):
    rng = random.Random(4)
    rows = [(n, rng.choice([0, 0, rng.randrange(1000)])) for n in range(500)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = accumulate(amount for _, amount in sorted_rows)
    expected = [
        (*row, position, total)
        for position, (row, total) in enumerate(
            zip(sorted_rows, running_totals), start=1
        )
    ]
    df = create_df(spark, {"id": "int", "amount": "int"}, rows)
    assert collect_sorted_rows(
        rank_rows(df, [F.desc("amount"), "id"], "position", {"so_far": "amount"})
    ) == sorted(expected)


def test_ranking_distributes_duplicate_rows_across_partitions(spark):
    ranked_df = rank_rows(
        spark.range(0, 6400, numPartitions=64).selectExpr("id DIV 6000 AS value"),
        ["value"],
        "position",
    )
    assert [position for _, position in collect_sorted_rows(ranked_df)] == list(
        range(1, 6401)
    )
    assert largest_partition_share(ranked_df) < 0.3


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        (member, f"chain {step + offset}")
        for step, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "hub") for member in range(300, 600)] * 2
    edges += [
        (rng.randrange(600, 800), f"random {rng.randrange(150)}") for _ in range(250)
    ]

    roots = {member: member for member, _ in edges}
    for _ in edges:
        min_root_by_value = defaultdict(lambda: 10**9)
        for member, value in edges:
            min_root_by_value[value] = min(min_root_by_value[value], roots[member])
        for member, value in edges:
            roots[member] = min(roots[member], min_root_by_value[value])

    components_df = group_linked_members(
        create_df(spark, {"member": "int", "value": "string"}, edges), "member"
    )
    assert collect_sorted_rows(components_df) == sorted(
        (member, root) for member, root in roots.items() if member != root
    )


def edit_distance(source, target):
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target, start=1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("masks", [256, 3])
def test_finds_all_name_pairs_within_edit_distance_one(spark, monkeypatch, masks):
    monkeypatch.setattr(near_names, "MASKS_PER_LENGTH", masks)
    rng = random.Random(6)
    names = ["".join(rng.choices("a😀", k=rng.randint(1, 9))) for _ in range(150)]
    rows = [(rng.randrange(120), rng.choice("xxy"), name) for name in names]
    expected = {}
    for (id_a, town_a, name_a), (id_b, town_b, name_b) in combinations(sorted(rows), 2):
        distance = edit_distance(name_a, name_b)
        if id_a != id_b and town_a == town_b and distance <= 1:
            expected[id_a, id_b] = min(distance, expected.get((id_a, id_b), 1))

    names_df = create_df(spark, {"id": "int", "town": "string", "name": "string"}, rows)
    pairs_df = near_names.find_similar_name_pairs(names_df, "id", "name", ["town"])
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, distance) for pair, distance in expected.items()
    )


@pytest.mark.parametrize("tile_size", [256, 3])
def test_frequent_pairs_and_itemsets_count_every_basket(spark, tile_size):
    rng = random.Random(7)
    basket_items = [
        sorted(rng.sample(range(14), size))
        for size in [13, 11, 9, 9, 7, 5, 4] + [1, 2, 3] * 8
    ]
    counts = Counter(
        itemset
        for items in basket_items
        for size in range(1, 14)
        for itemset in combinations(items, size)
    )
    frequent_itemsets = {
        items: count for items, count in counts.items() if count >= 4 and len(items) > 1
    }

    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ] * 2
    baskets = Baskets(
        create_df(spark, {"basket": "int", "item": "int"}, rows),
        "basket",
        "item",
        tile_size,
    )
    assert collect_sorted_rows(baskets.frequent_sets(4)) == sorted(
        (list(items), count) for items, count in frequent_itemsets.items()
    )
    assert collect_sorted_rows(
        baskets.frequent_pairs(4).select(
            "item_a", "item_b", "count", "count_a", "count_b"
        )
    ) == sorted(
        (*items, count, counts[items[:1]], counts[items[1:]])
        for items, count in frequent_itemsets.items()
        if len(items) == 2
    )


def test_itemset_mining_scales_to_many_frequent_pairs(spark):
    """Each of the 20,000 item triples appears in two baskets."""
    df = spark.range(120_000).selectExpr(
        "id DIV 3 AS basket", "id DIV 6 * 3 + id % 3 AS item"
    )
    itemsets_df = Baskets(df, "basket", "item").frequent_sets(2)
    assert Counter(
        collect_sorted_rows(itemsets_df.select(F.size("items"), "count"))
    ) == {(2, 2): 60_000, (3, 2): 20_000}


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    """Enumerating every pair would produce 9 * 10^10 rows."""
    large_df = spark.range(600_000).selectExpr("id % 2 AS basket", "id DIV 2 AS item")
    small_df = create_df(
        spark, {"basket": "bigint", "item": "bigint"}, [(2, 5), (2, 6), (3, 7)]
    )
    pairs_df = Baskets(large_df.union(small_df), "basket", "item").frequent_pairs(3)
    assert collect_sorted_rows(pairs_df.select("item_a", "item_b", "count")) == [
        (5, 6, 3)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).selectExpr(
        "concat('order-', id) AS key", "id < 50000 AS is_present"
    )
    bloom_filter_df = build_bloom_filter(keys_df.filter("is_present"), "key")
    result_df = with_might_contain(keys_df, "maybe", "key", bloom_filter_df)
    positive_rates = dict(
        collect_sorted_rows(
            result_df.groupBy("is_present").agg(F.avg(F.col("maybe").cast("int")))
        )
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.004
    assert bloom_filter_df.count() * 8 < 50_000 * 4
