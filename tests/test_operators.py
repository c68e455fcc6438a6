"""Test distributed operators against reference implementations and check partition balance."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby
from statistics import median
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.operators import graphs, itemsets, skew
from tallyhouse.operators.ranking import (
    Histogram,
    Ranking,
    rank_within,
    ranked_median,
    top_within,
)
from tallyhouse.operators.sampling import RowSampler
from tallyhouse.operators.sequences import repeat_rows, with_lag
from tallyhouse.operators.skew import find_hot_keys, lookup_join, tiled_join
from tests.properties import assert_equal_shares
from tests.support import in_order, get_executed_plan, rows_of


def make_skewed_df(spark, size=60_000):
    """Return a DataFrame where a third of the keys are 0 and a third are null."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(size, numPartitions=32).select("id", key.alias("key"))


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_basket_df(spark, baskets: list):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return spark.createDataFrame(rows, "basket long, item long")


def test_hot_keys_include_null(shuffling):
    df = make_skewed_df(shuffling)
    hot_df = df.filter(find_hot_keys(df, "key").match())
    assert rows_of(hot_df.select("key").distinct()) == [(None,), (0,)]


def test_hot_key_threshold_decreases_with_more_partitions(shuffling):
    df = shuffling.range(5_000_000).selectExpr(
        "id", "if(id % 10000 < 7, -1, id) AS key"
    )
    assert not find_hot_keys(df, "key")
    with mock.patch.object(skew, "shuffle_partitions", return_value=20_000):
        hot_keys = find_hot_keys(df, "key")
    ((key, num_salts),) = rows_of(
        df.filter(hot_keys.match()).select("key", hot_keys.salts(20_000)).distinct()
    )
    assert key == -1 and 128 <= num_salts <= 512


def test_aggregate_groups_matches_group_by_and_avoids_skew(shuffling):
    df = make_skewed_df(shuffling).selectExpr(
        "key", "id % 2 AS kind", "id AS low", "id AS added"
    )
    with mock.patch.object(skew, "deal", wraps=skew.deal) as repartition_spy:
        aggregations = {"low": F.min, "added": F.sum}
        hot_keys = find_hot_keys(df, "key")
        aggregated_df = skew.aggregate_groups(
            df, ["key", "kind"], aggregations, 20, hot_keys
        )
    assert rows_of(aggregated_df) == rows_of(
        df.groupBy("key", "kind").agg(F.min("low"), F.sum("added"))
    )
    assert aggregated_df.rdd.getNumPartitions() == 20
    assert (
        max(
            largest_partition_share(skew.deal(*call.args))
            for call in repartition_spy.call_args_list
        )
        < 0.2
    )


def test_repartition_distinct_deduplicates_without_skew(shuffling):
    df = make_skewed_df(shuffling).selectExpr("key", "string(key) AS text")
    with mock.patch.object(skew, "deal", wraps=skew.deal) as repartition_spy:
        distinct_df = skew.repartition_distinct(df, 20, find_hot_keys(df, "key"))
    assert rows_of(distinct_df) == rows_of(df.distinct())
    assert distinct_df.rdd.getNumPartitions() == 20
    assert (
        max(
            largest_partition_share(skew.deal(*call.args))
            for call in repartition_spy.call_args_list
        )
        < 0.2
    )


def test_tiled_join_matches_plain_join_and_handles_skew_on_both_sides(shuffling):
    left_df = make_skewed_df(shuffling, 900)
    right_df = make_skewed_df(shuffling, 600).toDF("other", "key")
    tiled_df = tiled_join(left_df, right_df, ["key"], tile_rows=20)
    plain_df = left_df.join(right_df, "key")
    assert rows_of(tiled_df) == rows_of(plain_df)
    assert largest_partition_share(tiled_df) < 0.25 < largest_partition_share(plain_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_salts_hot_keys(shuffling, how):
    df = make_skewed_df(shuffling)
    lookup_df = shuffling.range(0, 60_000, 2).selectExpr("id AS key", "-id AS value")
    salted_df = lookup_join(df, lookup_df, "key", how)
    plain_df = df.join(lookup_df, "key", how)
    assert rows_of(salted_df) == rows_of(plain_df)
    assert largest_partition_share(salted_df) < 0.25 < largest_partition_share(plain_df)


def test_salting_rejects_mismatched_join_key_types(shuffling):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            make_skewed_df(shuffling),
            shuffling.range(9).selectExpr("int(id) AS key"),
            "key",
        )


def test_lookup_join_respects_broadcast_threshold(spark, shuffling):
    def get_join_plan(session, size):
        return get_executed_plan(
            lookup_join(
                make_skewed_df(session), session.range(size).toDF("key"), "key", "left"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(spark, 100)
    assert "Broadcast" not in get_join_plan(spark, 10**9) + get_join_plan(
        shuffling, 100
    )


def test_ranking_handles_many_ties_across_range_partitions(shuffling):
    df = shuffling.range(5000).selectExpr(
        "id", "id % 3 AS value", "id % 7 - 2 AS weight"
    )
    ranking = Ranking(df, desc("value"), "id", weight="weight")
    ids = sorted(range(5000), key=lambda row_id: (-(row_id % 3), row_id))
    running_totals = list(accumulate(row_id % 7 - 2 for row_id in ids))
    ranked_df = ranking.with_running_total("so_far")
    assert rows_of(ranked_df, "position", "id", "so_far") == list(
        zip(range(1, 5001), ids, running_totals)
    )
    assert (ranking.size, ranking.total) == (5000, running_totals[-1])
    assert largest_partition_share(ranked_df) < 0.25


def test_histogram_finds_row_by_position_with_ties_and_sparse_keys(spark):
    keys = [-(2**63), *range(-5, 40), 2**20, 2**40, 2**40 + 1, 2**63 - 1]
    rows = sorted((key % 7 // 5, key) for key in keys)
    histogram = Histogram(
        spark.createDataFrame(rows, "day int, id long").coalesce(1), "day", "id"
    )
    for position in (1, 2, 17, histogram.size):
        assert histogram.at(position) == rows[position - 1]


def test_rank_within_and_ranked_median_match_reference(shuffling):
    rng = random.Random(1)
    rows = [
        (rng.choice(["big"] * 9 + ["b", "c", None]), rng.randrange(50), n)
        for n in range(2001)
    ]
    df = shuffling.createDataFrame(
        rows + [("lone", 7, -1)], "kind string, value int, id int"
    )
    ranked_df = rank_within(df, ["kind"], ["value", "id"])
    groups = [list(group) for _, group in groupby(rows_of(df), key=lambda row: row[0])]
    assert rows_of(ranked_df) == [
        (*row, rank, len(group))
        for group in groups
        for rank, row in enumerate(group, 1)
    ]
    assert rows_of(ranked_df.groupBy("kind").agg(ranked_median("value"))) == [
        (group[0][0], median(row[1] for row in group)) for group in groups
    ]


def test_top_within_limits_groups_before_shuffle(spark):
    plan = get_executed_plan(top_within(make_skewed_df(spark), ["key"], ["id"], 10))
    assert "row_number(), 10, Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_with_lag_matches_window_lag_across_blocks(shuffling, block_rows):
    df = shuffling.range(12_000).selectExpr(
        "id", "if(id % 3 < 2, id % 3, id div 30 + 2) AS key"
    )
    hot_keys = find_hot_keys(df, "key")
    assert len(hot_keys.hashes) == 2
    expected_df = df.selectExpr("*", "lag(id) OVER (PARTITION BY key ORDER BY id)")
    assert rows_of(
        with_lag(df, hot_keys, ["id"], "id", "before", block_rows)
    ) == rows_of(expected_df)


def test_repeat_rows_emits_numbered_copies(spark):
    repeated_df = repeat_rows(spark.range(-1, 12), "id", "nth", block_rows=5)
    assert rows_of(repeated_df) == [
        (count, index + 1) for count in range(12) for index in range(count)
    ]


@pytest.mark.parametrize("keys", [[3, 4, 5, 6, 7, 8], [-9, 0, 2, 50, 51, 2**62]])
def test_row_sampler_samples_rows_and_subsets_uniformly(spark, keys):
    sampler = RowSampler(
        spark.createDataFrame([(key,) for key in keys], "key long"), "key"
    )
    df = spark.range(6000).withColumn("wanted", lit(3))
    rng = DeterministicRandom(5, "test", "id")
    assert_equal_shares(
        [key for (key,) in rows_of(sampler.draw_one(df, rng), "key")], keys
    )
    samples = rows_of(sampler.draw_distinct(df, rng, "wanted", at_most=5), "id", "key")
    subsets = [
        tuple(key for _, key in group)
        for _, group in groupby(samples, lambda row: row[0])
    ]
    assert len(subsets) == 6000
    assert_equal_shares(subsets, list(combinations(keys, 3)))


@pytest.mark.parametrize(
    "max_array_items, min_baskets", [(200, 3), (4, 3), (1, 2), (3, 1)]
)
def test_frequent_sets_are_exact_for_any_large_basket_threshold(
    spark, max_array_items, min_baskets
):
    rng = random.Random(min_baskets)
    items = [None, -2, *range(14)]
    baskets = [
        rng.choices(items, k=rng.choice([1, 2, 3, 5, 12])) for _ in range(40)
    ] + [[None]]
    cleaned_baskets = [sorted(set(basket) - {None}) for basket in baskets]
    counts = Counter(
        s
        for basket in cleaned_baskets
        for size in range(5)
        for s in combinations(basket, size)
    )

    actual = itemsets.Baskets(
        make_basket_df(spark, baskets), "basket", "item", max_array_items
    )
    assert actual.count() == sum(map(bool, cleaned_baskets))
    assert rows_of(actual.item_counts()) == sorted(
        (*s, n) for s, n in counts.items() if len(s) == 1
    )
    assert sorted(map(tuple, actual.frequent_sets(min_baskets, 4).collect())) == sorted(
        (list(s), n) for s, n in counts.items() if len(s) > 1 and n >= min_baskets
    )


def test_pair_counts_avoids_pair_explosion_for_large_baskets(spark):
    # Generating all pairs for either of these two baskets would produce over a billion rows.
    large_baskets_df = spark.range(100_000).selectExpr(
        "-1 - id div 50000", "if(id < 50000, id, id - 3)"
    )
    df = make_basket_df(spark, [[1, 2], [1, 70_000], [70_000, 70_001]]).union(
        large_baskets_df
    )
    shared_pairs = [(*pair, 2) for pair in combinations([49_997, 49_998, 49_999], 2)]
    pairs_df = itemsets.Baskets(df, "basket", "item").pair_counts(2)
    assert rows_of(pairs_df) == [(1, 2, 2), *shared_pairs, (70_000, 70_001, 2)]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (-1, -1),
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert rows_of(components_df, "node", "component", "size") == [
        (-1, -1, 1),
        *((node, 0, 300) for node in range(300)),
        *((node, 1000, 2001) for node in [*range(1000, 3000), 5000]),
    ]


def test_communities_separate_loosely_connected_cliques(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges_df = spark.createDataFrame(
        edges + [(0, 10, 1), (11, 21, 1)], "a long, b long, weight long"
    )
    assert rows_of(
        graphs.communities(edges_df), "node", "community", "size"
    ) == in_order((node, clique[0], 6) for clique in cliques for node in clique)


def test_communities_converge_to_local_modularity_maximum(spark):
    rng = random.Random(5)
    edges = {
        tuple(sorted(rng.sample(range(40), 2))): rng.randint(1, 9) for _ in range(90)
    }
    total_volume = 2 * sum(edges.values())

    def compute_modularity(labels: dict) -> float:
        volumes = Counter(
            labels[node] for edge, weight in edges.items() for node in edge * weight
        )
        internal_weight = sum(
            2 * weight for (a, b), weight in edges.items() if labels[a] == labels[b]
        )
        return internal_weight / total_volume - sum(
            (volume / total_volume) ** 2 for volume in volumes.values()
        )

    edges_df = spark.createDataFrame(
        [(*e, w) for e, w in edges.items()], ["a", "b", "weight"]
    )
    assignments = dict(rows_of(graphs.communities(edges_df), "node", "community"))
    moves = [
        {node: assignments[neighbor]}
        for edge in edges
        for node, neighbor in (edge, edge[::-1])
    ]
    assert (
        max(compute_modularity(assignments | move) for move in moves)
        <= compute_modularity(assignments) + 1e-5
    )


def test_incremental_community_updates_match_full_recount(spark, monkeypatch):
    rng = random.Random(3)
    edges = {
        tuple(sorted(rng.sample(range(16), 2))): rng.randint(1, 9) for _ in range(30)
    }
    edges_df = spark.createDataFrame(
        [(*e, w) for e, w in edges.items()], ["a", "b", "weight"]
    )
    results = []
    for threshold, expect_recount in ((0, True), (1, False)):
        monkeypatch.setattr(graphs, "RECOUNT_SHARE", threshold)
        with mock.patch.object(
            graphs, "_count_ties", wraps=graphs._count_ties
        ) as recount_spy:
            results.append(rows_of(graphs.communities(edges_df)))
        assert recount_spy.called == expect_recount
    assert results[0] == results[1]
