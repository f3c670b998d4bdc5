from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from swaptally.llm import near_duplicates, plain_sql
from swaptally.llm.minhash import MinHashConfig, densified_signatures
from swaptally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from swaptally.llm.queries import NEAR_DUPLICATE_SIMILARITY, duplicate_groups
from tests.builders import create_df, values
from tests.comparison import assert_same_rows, connect
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    documents,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)


def cluster_by_brute_force(texts, shingle_size=3, threshold_pct=85):
    def build_shingles(words):
        starts = range(max(len(words) - shingle_size + 1, 1))
        return {tuple(words[i : i + shingle_size]) for i in starts} - {()}

    shingles = [build_shingles(split_words(text, lower=True)) for text in texts]
    labels = list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), label, i == label) for i, label in enumerate(labels)]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(3)}"
    return " ".join(words)


def test_sample_groups_match_all_pairs_comparison(spark, sample_dir):
    expected = connect(sample_dir).sql(plain_sql.DUPLICATE_GROUPS).fetchall()
    assert_same_rows(duplicate_groups(spark, sample_dir).collect(), expected)


def test_handles_edge_case_texts_and_pairs_at_similarity_threshold(spark):
    words = [f"w{number}" for number in range(102)]
    at_threshold = " ".join(words[:87])
    below_threshold = " ".join(words[16:])
    texts = [
        " ".join(words),
        at_threshold,
        below_threshold,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords ",
    ]
    groups = near_duplicate_groups(documents(spark, texts), NEAR_DUPLICATE_SIMILARITY)
    assert values(groups, *groups.columns) == cluster_by_brute_force(texts)
    assert values(groups.where("doc_id < 3"), "component_id") == [(0,), (0,), (2,)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connectivity_is_preserved_when_star_graphs_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "STAR_TILE_LOAD", 1200)
    monkeypatch.setattr(near_duplicates, "LEFTOVER_TILE_LOAD", 8000)
    monkeypatch.setattr("swaptally.operators.joins.MAX_BROADCAST_BYTES", -1)
    rng = Random(3)
    base_text = generate_random_text(3, 120)
    variants = [
        apply_random_edits(base_text, rng.randrange(7), rng) for _ in range(150)
    ]
    # These are similar only to an outlying variant, not to the centre of any star graph.
    indirect_variants = [apply_random_edits(text, 2, rng) for text in variants[:60]]
    shared_prefix_texts = [
        f"{base_text} {generate_random_text(seed, 40)}" for seed in range(10, 50)
    ]
    chain = [generate_random_text(4, 120)]
    for _ in range(15):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = rng.sample(variants + indirect_variants + shared_prefix_texts + chain, 266)
    groups = near_duplicate_groups(documents(spark, texts), NEAR_DUPLICATE_SIMILARITY)
    assert values(groups, *groups.columns) == cluster_by_brute_force(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_random_text(1)
    other_text = generate_random_text(2)
    expected_rows = [
        (1, text, None, None),
        (3, other_text, "xx", "web"),
        (4, None, None, None),
    ]
    expected_rows += [
        (5, None, None, None),
        (None, text, None, None),
        (None, text, None, None),
    ]
    duplicate_rows = [
        (2, f"{text} more", "xx", "web"),
        (3, other_text, "xx", "web"),
        (2, text, None, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, duplicate_rows + expected_rows, DOCUMENTS_SCHEMA)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        with_conflicting_columns(create_df(spark, expected_rows, DOCUMENTS_SCHEMA))
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("union", [5, 40, 2000])
def test_signature_agreement_estimates_jaccard_similarity(union):
    def compute_signatures(n_words):
        texts = [
            " ".join(f"{pair}-{word}" for word in range(n_words)) for pair in range(200)
        ]
        return densified_signatures(
            MinHashConfig(shingle_words=1).shingle_sets(pa.array(texts)), 128
        )

    agreement = np.mean(compute_signatures(union) == compute_signatures(union * 4 // 5))
    assert agreement == pytest.approx(0.8, abs=0.015)


def test_lsh_band_count_bounds_false_negative_rate_at_threshold():
    for config in (MinHashConfig(), NEAR_DUPLICATE_SIMILARITY):
        band_match_prob = config.threshold**config.bins_per_band
        assert (1 - band_match_prob) ** config.bands <= 1e-6
    with pytest.raises(ValueError):
        MinHashConfig(threshold=0)
