import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from swaptally.llm.frequent import most_frequent
from swaptally.llm.ragged import RaggedArray, hash_words
from swaptally.llm.tasks import iter_chunks
from tests.llm.texts import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÄä \n\t\x0b\x00\x1c😀", max_size=40), max_size=8
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(["cut off", *texts], pa.string())[1:])
    words_per_text = [split_words(text, lower=True) for text in texts]
    assert hashed.sizes.tolist() == [len(words) for words in words_per_text]
    pairs = set(zip(sum(words_per_text, []), hashed.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_ragged_array_operations_respect_row_boundaries():
    ragged = RaggedArray.of_sizes(np.array([1, 2, 3, 4, 5]), np.array([0, 3, 0, 2, 0]))
    assert ragged.sums().tolist() == [0, 6, 0, 9, 0]
    assert ragged.lagged(2).tolist() == [0, 0, 1, 0, 0]
    assert ragged.where(ragged.values % 2 == 1).to_lists().to_pylist() == [
        [],
        [1, 3],
        [],
        [5],
        [],
    ]
    assert ragged.take(np.array([3, 0, 3])).to_lists().to_pylist() == [
        [4, 5],
        [],
        [4, 5],
    ]
    assert (
        RaggedArray.from_bytes(ragged.to_bytes(), np.int64).to_lists()
        == ragged.to_lists()
    )


def test_chunks_are_bounded_and_contain_each_row_once():
    texts = [None, "a" * 5000, *[""] * 20, "b" * 700]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})], "text", 1024))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= 4


def test_most_frequent_matches_full_sort(spark):
    counts_df = spark.range(500).selectExpr("id AS word", "1 + id * id % 37 AS count")
    expected = counts_df.orderBy(counts_df["count"].desc(), "word").toArrow()
    for limit in (1, 100, 1000):
        assert (
            most_frequent(counts_df, ["word"], limit).to_pylist()
            == expected[:limit].to_pylist()
        )
