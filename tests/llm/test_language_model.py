import math
import pickle
import tracemalloc
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from swaptally.llm import plain_sql
from swaptally.llm.half_floats import HALF, from_half, to_half
from swaptally.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from swaptally.llm.maxent import MaxEnt
from swaptally.llm.queries import language_model_scores
from swaptally.llm.ragged import RaggedArray
from tests.builders import create_df, values
from tests.comparison import assert_same_rows, connect
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
    split_words,
)

SMALL_TRAINING_CONFIG = TrainingConfig(
    coded_words=20, hash_bits=10, steps=2, tokens_per_task=5000
)


def test_sample_counts_match_sql_and_model_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    rows = language_model_scores(spark, sample_dir).collect()
    ids = [row.doc_id for row in rows]
    connection = connect(sample_dir)
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in ids]
    connection.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
    assert_same_rows(
        (row[:-1] for row in rows), connection.sql(plain_sql.UNIGRAM_SCORES).fetchall()
    )

    held_out_rows = [row for row in rows if row.held_out]
    assert all(row.score < 0 for row in rows)
    assert np.mean([row.score > row.base_score for row in held_out_rows]) > 0.85


def test_model_learns_word_order_without_held_out_leakage(spark):
    rng = Random(1)
    ordered = [f"w{number}" for number in range(12)] * 10
    shuffled = rng.sample(ordered, len(ordered))
    texts = [" ".join(ordered), *[" ".join(shuffled)] * 50, *[" ".join(ordered)] * 100]
    scores = collect_by_id(
        score_documents(
            documents(spark, texts), F.col("doc_id") <= 50, SMALL_TRAINING_CONFIG
        )
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert (
        scores[0].score > scores[0].base_score / 2
        and scores[1].score < scores[1].base_score
    )


def test_pretrained_model_scores_match_held_out_scores(spark):
    cyclic_text = " ".join([f"w{number}" for number in range(30)] * 4)
    docs = with_conflicting_columns(
        documents(spark, [cyclic_text] * 21 + ["w3 w2 w1", *EDGE_CASE_TEXTS])
    )
    is_held_out = F.col("doc_id") >= 20
    model = train_language_model(docs.where(~is_held_out), SMALL_TRAINING_CONFIG)
    actual = model.score(docs.where(is_held_out))
    expected = score_documents(docs, is_held_out, SMALL_TRAINING_CONFIG).where(
        "held_out"
    )
    baseline_columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    assert_same_rows(
        actual.select(baseline_columns).collect(),
        expected.select(baseline_columns).collect(),
    )
    assert collect_by_id(actual)[20].score == pytest.approx(
        collect_by_id(expected)[20].score, rel=0.05
    )
    assert collect_by_id(actual)[20].score > collect_by_id(actual)[20].base_score
    assert model.score(documents(spark, [])).isEmpty()


def test_edge_case_rows_are_scored_without_truncation(spark):
    rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[4], (None, "one more", None, None)]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    scored = score_documents(
        docs, F.col("doc_id") == 5, SMALL_TRAINING_CONFIG
    ).collect()
    token_counts = [(doc_id, len(split_words(text)) + 1) for doc_id, text, *_ in rows]
    assert_same_rows(((row.doc_id, row.n_tokens) for row in scored), token_counts)
    for row in scored:
        assert row.n_known == (1 if row.doc_id == 5 else row.n_tokens)
        assert row.train_tokens == sum(
            count for doc_id, count in token_counts if doc_id != 5
        )
        assert math.isfinite(row.score) and row.score < 0


def test_scores_are_zero_without_training_data(spark):
    scored = score_documents(
        documents(spark, ["a b"]), F.lit(True), SMALL_TRAINING_CONFIG
    )
    assert values(scored, "n_known", "train_tokens", "base_score", "score") == [
        (0, 0, 0, 0)
    ]
    assert score_documents(
        documents(spark, []), F.lit(False), SMALL_TRAINING_CONFIG
    ).isEmpty()


def test_next_word_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    unigram_probs = rng.dirichlet(np.ones(5000))
    model = MaxEnt.untrained(unigram_probs, hash_bits=8)
    model.weights[:] = rng.normal(size=model.weights.shape)
    context = RaggedArray.of_sizes(np.array([7, 4999, 3000]), np.array([3]))
    continuations = np.column_stack(
        [np.tile(context.values, (5000, 1)), np.arange(5000)]
    )
    gains = model.log10_gain(
        RaggedArray.of_sizes(continuations.ravel(), np.full(5000, 4))
    )
    assert unigram_probs @ 10 ** (gains - model.log10_gain(context)) == pytest.approx(
        1, abs=1e-4
    )


def test_words_outside_broadcast_vocabulary_are_used_as_context_and_target(spark):
    pairs = [f"a{number} b{number}" for number in range(30)]
    docs = documents(spark, ["a1 b1", "a2 b1", "a1 b2", *pairs * 40])
    scores = collect_by_id(
        score_documents(docs, F.col("doc_id") < 3, TrainingConfig(coded_words=1))
    )
    assert scores[0].base_score == scores[1].base_score == scores[2].base_score
    assert scores[0].score > max(scores[1].score, scores[2].score) + 0.5

    full_vocab_scores = collect_by_id(score_documents(docs, F.col("doc_id") < 3))
    assert all(
        row.score == pytest.approx(full_vocab_scores[doc_id].score)
        for doc_id, row in scores.items()
    )


def test_large_vocabulary_words_get_distinct_normalized_probabilities():
    counts = np.array([9000, 40, 2, 1])
    group_sizes = np.array([3, 500, 20_001, 70_000])
    vocab_size = group_sizes.sum()
    unigram_probs = counts / (counts @ group_sizes)
    model = MaxEnt.untrained(unigram_probs, 16, group_sizes)
    model.weights[:] = np.random.default_rng(0).normal(0, 0.3, model.weights.shape)
    gains = model.log10_gain(
        RaggedArray.of_sizes(np.arange(vocab_size), np.ones(vocab_size, int))
    )
    assert len(np.unique(gains)) > 0.99 * vocab_size
    assert np.repeat(unigram_probs, group_sizes) @ 10**gains == pytest.approx(
        1, abs=1e-4
    )


def test_hash_bits_scale_with_corpus_size_unless_configured():
    assert [TrainingConfig().hash_bits_for(4**power) for power in (8, 13, 16)] == [
        18,
        21,
        24,
    ]
    assert SMALL_TRAINING_CONFIG.hash_bits_for(4**16) == 10


def test_weight_updates_are_collected_incrementally(spark, monkeypatch):
    original_collect = RDD.collect
    original_iterator = RDD.toLocalIterator
    payload_sizes = []

    def spy_collect(rdd):
        rows = original_collect(rdd)
        payload_sizes.append(len(pickle.dumps(rows)))
        return rows

    def spy_local_iterator(rdd):
        for rows in original_iterator(rdd.glom()):
            payload_sizes.append(len(pickle.dumps(rows)))
            yield from rows

    monkeypatch.setattr(RDD, "collect", spy_collect)
    monkeypatch.setattr(RDD, "toLocalIterator", spy_local_iterator)
    model = train_language_model(
        documents(spark, ["a b c"] * 9), TrainingConfig(hash_bits=20, steps=1)
    )
    assert model.maxent.weights.any()
    assert max(payload_sizes) < model.maxent.weights.nbytes / 4


def make_untrained_model_and_batch(n_tokens):
    unigram_probs = 1 / np.arange(1, 5001)
    unigram_probs /= unigram_probs.sum()
    token_ids = np.random.default_rng(0).choice(
        len(unigram_probs), n_tokens, p=unigram_probs
    )
    batch = RaggedArray.of_sizes(token_ids, np.full(10, n_tokens // 10))
    return MaxEnt.untrained(unigram_probs, 16), batch, np.zeros(1 << 16, np.int64)


def test_chunked_gradients_limit_peak_training_memory():
    model, batch, usage_counts = make_untrained_model_and_batch(50_000)
    tracemalloc.start()
    try:
        model.learn(batch, usage_counts, 0.6)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 800 * len(batch.values)


@pytest.mark.parametrize("rows", [1, 7, 1000])
def test_chunk_size_does_not_affect_weights(monkeypatch, rows):
    def train_weights(cached_rows):
        monkeypatch.setattr("swaptally.llm.maxent._CACHED_ROWS", cached_rows)
        model, batch, usage_counts = make_untrained_model_and_batch(300)
        for _ in range(2):
            model.learn(batch, usage_counts, 0.6)
        return model.weights

    assert np.array_equal(train_weights(rows), train_weights(1 << 30))


def test_half_precision_conversion_matches_numpy():
    half_values = np.arange(1 << 16, dtype="<u2").view(HALF)
    half_values = half_values[np.isfinite(half_values)]
    assert from_half(half_values).tobytes() == half_values.astype(np.float32).tobytes()
    for dtype in (np.float32, np.float64):
        exact = np.sort(half_values.astype(dtype))
        ties = (exact[1:] + exact[:-1]) / 2
        numbers = np.concatenate(
            [exact, ties, np.nextafter(ties, 0), np.nextafter(ties, 2 * ties)]
        )
        assert np.array_equal(to_half(numbers), numbers.astype(HALF))
