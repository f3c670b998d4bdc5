"""Test the generic operators against brute-force results, with keys across many partitions."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.operators import checks, graphs, similarity
from swaptally.operators.intervals import count_nested
from swaptally.operators.joins import lookup_join
from swaptally.operators.ordered import SLICE, accumulate, as_of_join, slice_hot_keys
from tests.brute_force import solve_page_rank
from tests.builders import create_df, values
from tests.comparison import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    result_df = (
        lookup_join(df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.expr("sum(id * count)"))
    )
    assert len(result_df.collect()) == 40_001
    assert "skew=true" in get_physical_plan(result_df)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_slice_hot_keys_preserves_order_and_splits_duplicate_values(spark):
    df = spark.range(9000, numPartitions=18).selectExpr(
        "if(id < 8000, -1, id) AS key", "if(id % 2 = 0, 4000, id) AS value"
    )
    slices = slice_hot_keys(df, ["key"], ["value"]).groupBy(SLICE)
    stats_df = slices.agg(
        *alias_columns(low=F.min("value"), high=F.max("value"), rows=F.count("*"))
    )
    unsliced, *hot_slices = stats_df.orderBy(SLICE).collect()
    assert (unsliced[SLICE], unsliced.rows) == (None, 1000)
    assert all(
        previous.high <= current.low
        for previous, current in zip(hot_slices, hot_slices[1:])
    )
    assert sum(stats.rows for stats in hot_slices) == 8000
    assert max(stats.rows for stats in hot_slices) < 1600


def test_running_aggregates_accumulate_across_buckets(spark):
    rng = Random(1)
    rows = [
        (rng.choice("ab"), step // 7, step, *[rng.randint(-9, 9)] * 2)
        for step in range(99)
    ]
    df = create_df(
        spark, rows, "key string, bucket int, step int, total long, lowest long"
    )
    expected = []
    for key, bucket, step, _, _ in rows:
        window_values = [row[3] for row in rows if row[0] == key and row[2] <= step]
        expected.append((key, bucket, step, sum(window_values), min(window_values)))
    result_df = accumulate(
        df, ["key"], "bucket", ["step"], {"total": F.sum, "lowest": F.min}
    )
    assert_same_rows(result_df.collect(), expected)


def test_as_of_join_has_unbounded_lookback(spark):
    history_df = create_df(
        spark,
        [("a", 5, "old"), ("a", 10**6, None), ("b", 7, "b")],
        "key string, tick long, fact string",
    )
    lookups = [
        ("a", 4),
        ("a", 5),
        ("a", 5),
        ("a", 10**6 - 1),
        ("a", 10**9),
        ("c", 9),
        (None, 9),
    ]
    result_df = as_of_join(
        create_df(spark, lookups, "key string, tick long"), history_df, ["key"], "tick"
    )
    expected = [None, "old", "old", "old", None, None, None]
    assert_same_rows(
        result_df.collect(), [(*row, fact) for row, fact in zip(lookups, expected)]
    )


def test_nested_intervals_are_counted_exactly(spark):
    rng = Random(2)
    points = [-(2**63), -(2**40), *range(-6, 20), 2**40, 2**63 - 1]

    def make_intervals():
        return [(rng.choice("ab"), *sorted(rng.sample(points, 2))) for _ in range(150)]

    outer = make_intervals()
    inner = make_intervals()
    schema = "key string, start long, end long"
    result_df = count_nested(
        create_df(spark, outer, schema), create_df(spark, inner, schema), ["key"]
    )
    expected = [
        (key, start, end, sum(k == key and start < s and e < end for k, s, e in inner))
        for key, start, end in set(outer)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = Random(3).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 450))]
    edges += [(600, 601), (601, 602), (602, 600), (601, 600), (700, 700)]
    roots_df = graphs.connected_components(
        create_df(spark, edges, "source int, target int")
    )
    expected = [(node, 0) for node in range(1, 300)] + [(601, 600), (602, 600)]
    assert_same_rows(
        roots_df.collect(), expected + [(node, 400) for node in [*range(401, 450), 500]]
    )


def test_page_rank_converges_with_closed_cycle_and_dangling_nodes(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    edges = [("a", "b", 1), ("b", "a", 1), ("c", "a", 3), ("c", "d", 1)]
    scores_df = graphs.page_rank(
        create_df(spark, [(node,) for node in "abcde"], "node string"),
        create_df(spark, edges, "source string, target string, weight long"),
    )
    assert_same_rows(scores_df.collect(), solve_page_rank("abcde", edges).items())


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(Fraction(1, 2), 5), (Fraction(2, 3), 1)]
)
def test_similar_sets_of_all_sizes_are_found(spark, monkeypatch, threshold, min_size):
    monkeypatch.setattr("swaptally.operators.joins.ROWS_PER_TILE", 2)
    rng = Random(4)
    sets = []
    for size in (2, 5, 6, 8, 11, 13, 20, 38, 44, 90):
        base = rng.sample(range(3 * size), size)
        for _ in range(12):
            subset = rng.sample(base, rng.randint(size // 2, size))
            sets.append(
                {*subset, *rng.sample(range(3 * size), rng.randint(0, size // 3))}
            )
    sets += [sets[40]] * 5
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]

    pairs_df = similarity.find_similar_sets(
        create_df(spark, members * 2, "owner int, item int"), threshold, min_size
    )
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size and len(a & b) >= threshold * len(a | b)
    ]
    assert len(expected) > 40
    assert_same_rows(pairs_df.collect(), expected)


def test_generic_checks_return_violations(spark):
    df = create_df(spark, [("a",), ("a",), ("",), (None,), (None,)], "key string")
    parents_df = create_df(spark, [("",), ("z",)], "parent string")
    assert checks.find_null_rows(df, "key").count() == 2
    assert values(checks.find_duplicate_values(df, "key"), "key", "occurrences") == [
        ("a", 2)
    ]
    assert values(
        checks.find_unaccepted_values(df, "key", ["a"]), "key", "occurrences"
    ) == [("", 1)]
    assert checks.find_orphan_keys(
        df.dropna(), "key", parents_df, "parent"
    ).collect() == [("a", 2)]
