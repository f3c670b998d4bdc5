"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). It
balances the number of open sequences across gap sizes (remaining capacity), so a piece is likely
to find a gap that fits. The algorithm is sequential, so pieces are hash-partitioned into shards
that are packed in parallel. Each shard sees the full range of lengths and wastes about one
sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.llm.ragged import RaggedArray, ragged_arange
from swaptally.llm.tasks import map_batches, map_chunks
from swaptally.llm.tokenizing import read_tokenizer_json, worker_encoder

CAPACITY = 2048

# Large enough to pack efficiently. Shards grow beyond this once there is one per shuffle partition.
DOCUMENTS_PER_SHARD = 4096

# A task packs and flushes its buffer at this many token ids, so large shards cannot exhaust memory.
MAX_HELD_IDS = 1 << 24

# Each distinct word is looked up once per chunk, so larger chunks save more lookups.
_CHUNK_BYTES = 2 << 20
_GAP_SENTINEL = 1 << 40


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = CAPACITY,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`) and pack them into sequences of up to `capacity` tokens.

    Returns the rows of `tokenize_and_split` with each piece's `sequence_id` and `offset` in that
    sequence. Null or empty text yields one piece containing only the EOS token, and text is never
    truncated. Pieces of equal length are placed in id order. Duplicate rows and rows with a null
    id are packed like any other. Other columns are ignored, and empty input gives an empty result.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(1, min(ceil(docs.count() / documents_per_shard), num_partitions))
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file, eos_token_id, capacity),
        capacity,
        num_shards,
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it only if it exceeds `capacity`.

    Each row has `doc_id`, the `piece` index, its `start` in the document, its `length`, and its
    token `ids` as little-endian uint32 values. The tokenizer file is read once and broadcast.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_file)
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> dict:
        tokens = worker_encoder(tokenizer_json.value).encode(chunk["text"])
        ids = np.insert(tokens.values, tokens.offsets[1:], eos_token_id)
        sizes = tokens.sizes + 1
        piece_counts = -(-sizes // capacity)
        row_idx = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_idx = ragged_arange(piece_counts)
        lengths = np.minimum(sizes[row_idx] - piece_idx * capacity, capacity)
        return {
            "doc_id": chunk["doc_id"].take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": RaggedArray.of_sizes(ids, lengths).to_bytes(),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_chunks(texts, tokenize_chunk, schema, chunk_bytes=_CHUNK_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int, num_shards: int) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenize_and_split`, using one shuffle."""
    max_buffered_ids = MAX_HELD_IDS

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for table in _iter_packing_batches(batches, capacity, max_buffered_ids):
            table = table.sort_by(
                [
                    ("length", "descending"),
                    ("doc_id", "ascending"),
                    ("piece", "ascending"),
                ]
            )
            sequence_ids, offsets = place_by_sum_of_squares(
                table["length"].to_numpy(), capacity
            )
            table = table.append_column("sequence_id", pa.array(next_id + sequence_ids))
            yield from table.append_column("offset", pa.array(offsets)).to_batches()
            next_id += sequence_ids.max(initial=-1) + 1

    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    # Sort in a deterministic pseudo-random order so a retried task produces the same sequences.
    sharded = pieces.repartition(num_shards, "doc_id", "piece")
    return map_batches(
        sharded.sortWithinPartitions(F.xxhash64(*pieces.columns)),
        pack_partition,
        schema,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids`, `length`, and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    output_cols = alias_columns(
        ids=ids, doc_ids="pieces.doc_id", offsets="pieces.offset"
    )
    sequences = packed.groupBy("sequence_id").agg(
        *alias_columns(pieces=pieces, length=F.sum("length"))
    )
    return sequences.select("sequence_id", "length", *output_cols)


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in input order and return the sequence id and offset of each.

    Let N(g) be the number of open sequences with gap g. Each piece is placed to minimize the sum
    of N(g)^2, with ties broken by tightest fit. Since no more pieces follow this batch, a new
    sequence is opened only if no existing one has room.
    """
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum when a gap bucket gains or loses a sequence. Full sequences are excluded.
    add_cost = np.ones(capacity, np.int64)
    remove_cost = np.full(capacity + 1, 2 * _GAP_SENTINEL)
    add_cost[0], remove_cost[capacity] = 0, _GAP_SENTINEL

    def update_costs(gap: int) -> None:
        count = len(sequences_by_gap[gap])
        add_cost[gap], remove_cost[gap] = 2 * count + 1, (
            1 - 2 * count if count else 2 * _GAP_SENTINEL
        )

    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_sequences = 0
    for index, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        if new_gap + length == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[new_gap + length].pop()
            update_costs(new_gap + length)
        if new_gap:
            sequences_by_gap[new_gap].append(sequence_id)
            update_costs(new_gap)
        sequence_ids[index], offsets[index] = sequence_id, capacity - new_gap - length
    return sequence_ids, offsets


def _iter_packing_batches(
    batches: Iterator[pa.RecordBatch], capacity: int, max_buffered_ids: int
) -> Iterator[pa.Table]:
    """Yield a shard's pieces in batches to pack together. Full-length pieces skip the buffer."""
    buffer, buffered_ids = [], 0
    for batch in batches:
        is_full = pc.equal(batch["length"], capacity)
        yield pa.table(batch.filter(is_full))
        buffer.append(batch.filter(pc.invert(is_full)))
        buffered_ids += buffer[-1]["length"].to_numpy().sum()
        if buffered_ids >= max_buffered_ids:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_ids = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
