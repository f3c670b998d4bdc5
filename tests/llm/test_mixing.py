from collections import defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import cycle
from math import ceil, floor

import pytest

from swaptally.llm.mixing import MixConfig, mix_sources, plan_mix, weights_by_name
from swaptally.llm.queries import TRAINING_MIX, source_mix
from tests.builders import create_df, values
from tests.comparison import get_physical_plan, fetch_sql_records
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    collect_by_id,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.settings import spread_out


def compute_redistributed_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    word_budget, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while True:
        allocations = {
            name: word_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name], word_budget = 2 * sizes[name], word_budget - 2 * sizes[name]
            del weights[name]


def assert_valid_mixing_plan(plan, rows):
    rows_by_source = defaultdict(list)
    for doc_id, text, _, source in rows:
        assert plan[doc_id].size == len(split_words(text))
        rows_by_source[source].append(plan[doc_id])
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    for name, target in compute_redistributed_targets(sizes).items():
        source_rows, sampling_rate = rows_by_source[name], Fraction(target) / (
            sizes[name] or 1
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[name],
                pytest.approx(float(target)),
            )
            assert row.copies in (floor(sampling_rate), ceil(sampling_rate))
            assert row.taken == row.copies * row.size
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 1.1 * max(
            row.size for row in source_rows
        )


def test_sample_mix_meets_targets_without_python_udfs(spark, sample_dir):
    records = fetch_sql_records(
        sample_dir, "SELECT doc_id, text, lang, source FROM documents"
    )
    result = source_mix(spark, sample_dir)
    assert_valid_mixing_plan(
        collect_by_id(result), [tuple(record.values()) for record in records]
    )
    assert not any(node in get_physical_plan(result) for node in ("Python", "InArrow"))


def test_mix_of_skewed_and_edge_case_sources_is_independent_of_partitioning(
    spark, configure
):
    sources = [None, "", "B", "a", "é", "￿", "😀", "hot", "hot", "hot", "hot", "hot"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("word " * (i % 40) for i in range(300)),
        *["same size"] * 300,
    ]
    rows = [
        (i, text, None, source)
        for i, (text, source) in enumerate(zip(texts, cycle(sources)))
    ]
    rows.append((-1, None, None, "wordless"))
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    plan = collect_by_id(plan_mix(docs, TRAINING_MIX))
    assert_valid_mixing_plan(plan, rows)
    assert collect_by_id(plan_mix(docs, replace(TRAINING_MIX, seed=1))) != plan
    configure({"spark.sql.shuffle.partitions": "23"})
    with spread_out(spark):
        assert collect_by_id(plan_mix(docs.repartition(5), TRAINING_MIX)) == plan


def test_mix_resamples_rows_and_preserves_columns(spark):
    upsampled_rows = [
        (None, "a b", None, "small"),
        (1, "c", "xx", "small"),
        (1, "c", "xx", "small"),
    ]
    unchanged_rows = [(2, "a b c d e f g h", None, None)]
    excluded_rows = [(3, "x y z w", None, "unwanted")]
    docs = with_conflicting_columns(
        create_df(
            spark, upsampled_rows + unchanged_rows + excluded_rows, DOCUMENTS_SCHEMA
        )
    )
    mixed = mix_sources(
        docs, MixConfig(weights_by_name({"small": 9, "unwanted": 0}, others=1))
    )
    assert mixed.columns == docs.columns
    expected = with_conflicting_columns(
        create_df(spark, upsampled_rows * 2 + unchanged_rows, DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_rows(mixed) == collect_sorted_rows(expected)


def test_unreachable_volume_is_capped_at_max_copies(spark):
    plan = plan_mix(documents(spark, ["a", "b c"]), replace(TRAINING_MIX, volume=5))
    assert values(plan, "target", "copies") == [(6, 2), (6, 2)]


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), TRAINING_MIX).isEmpty()
