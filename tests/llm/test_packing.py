import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swaptally.llm import packing
from swaptally.llm.queries import TOKENIZER_FILE, packing_plan
from swaptally.llm.tokenizing import ID_TYPE, Encoder, read_tokenizer_json
from tests.builders import create_df
from tests.comparison import fetch_sql_records
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)


def compute_reference_token_ids(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(read_tokenizer_json(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def compute_reference_chunks(rows, capacity):
    for (doc_id, *_), token_ids in zip(
        rows, compute_reference_token_ids(text for _, text, *_ in rows)
    ):
        for chunk_index, start in enumerate(range(0, len(token_ids) + 1, capacity)):
            chunk = np.array([*token_ids, 0][start : start + capacity], ID_TYPE)
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def get_sequence_lengths(chunks):
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    return list(end_offsets.values())


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in fetch_sql_records(sample_dir, "FROM documents")
    ]
    chunks = packing_plan(spark, sample_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_reference_chunks(rows, 2048)
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) <= 2048 and len(lengths) <= ceil(sum(lengths) / 2048) + 2


def test_edge_case_rows_are_preserved_with_small_shards_and_early_flushes(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_HELD_IDS", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 511,
        "a " * 512,
        *(generate_random_text(seed, seed) for seed in range(60)),
    ]
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    rows += [rows[4], (None, "no id", None, None)]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    packed = packing.pack_documents(
        docs, TOKENIZER_FILE, 0, capacity=512, documents_per_shard=20
    )
    chunks = packed.collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        compute_reference_chunks(rows, 512)
    )
    assert max(get_sequence_lengths(chunks)) <= 512

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_empty_input_returns_no_chunks(spark):
    assert packing.pack_documents(documents(spark, []), TOKENIZER_FILE, 0).isEmpty()


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_full_text_tokenization(name, by_word):
    texts = [
        *EDGE_CASE_TEXTS[:-3],
        "it 's It'S a<|endoftext|>b  12.5%",
        " lead\r\ntrail \n",
    ]
    encoder = Encoder(read_tokenizer_json(name))
    assert encoder.encodes_by_word == by_word
    for _ in range(2):
        assert encoder.encode(
            pa.array(texts)
        ).to_lists().to_pylist() == compute_reference_token_ids(texts, name)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_chunk_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    gaps = {}
    placements = packing.place_by_sum_of_squares(np.array(lengths, np.int64), 12)
    for length, sequence_id, offset in zip(lengths, *placements):
        candidates = [
            gaps | {candidate_id: gap - length}
            for candidate_id, gap in gaps.items()
            if gap >= length
        ]
        assert offset == 12 - gaps.get(sequence_id, 12) and (
            sequence_id in gaps
        ) == bool(candidates)
        gaps[sequence_id] = 12 - offset - length
        assert gaps[sequence_id] >= 0
        assert all(
            sum_of_squares(gaps) <= sum_of_squares(candidate)
            for candidate in candidates
        )
