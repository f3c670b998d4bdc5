"""Train a maximum-entropy language model on a corpus and score documents with it.

Text is tokenized into 64-bit word hashes (with A-Z lowercased), followed by an end-of-sequence
(EOS) token. All words are counted in a table that grows with the corpus, and each word's code is
its frequency rank. Frequent words are encoded by a task-local lookup and the rest by a join.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.llm.half_floats import HALF, from_half, to_half
from swaptally.llm.maxent import FEATURES, MaxEnt
from swaptally.llm.ragged import RaggedArray, lookup_indices, hash_words
from swaptally.llm.tasks import (
    iter_chunks,
    map_batches,
    map_chunks,
    with_computed_columns,
)
from swaptally.operators.joins import lookup_join
from swaptally.sources.scratch import Snapshot, materialize, store_result

_EOS_CODE = 0
_CODE_TYPE = np.dtype("<u2")
_BATCH_TOKENS = 1 << 13
_BLOCK_ROWS = 1 << 13
_FETCH_BATCH_ROWS = 1 << 17

# Allocate one weight row per token and feature up to this limit. Every task holds all weights, so
# beyond it the row count grows only with the square root of the token count.
_AMPLE_ROWS = 1 << 21
_ROWS_PER_ROOT_TOKEN = 256

# `monotonically_increasing_id` stores the row number in these low bits and the partition ID above.
_SORT_POSITION_BITS = 33

# A text has fewer than 2^30 words, so a word's position can be packed above its code in one long.
_CODE_BITS = 33

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and hyperparameters for single-epoch training.

    Documents are split into `steps` shards. In each step, tasks run gradient descent on about
    `tokens_per_task` tokens from the same initial weights, and their updates are averaged (McDonald
    et al., "Distributed Training Strategies for the Structured Perceptron", 2010). The weights take
    64 * 2^`hash_bits` bytes, with `hash_bits` derived from the token count by default. Tasks also
    receive the `coded_words` most frequent words (at most 65,535), purely as an optimization that
    lets those words skip the join.
    """

    coded_words: int = 65_535
    hash_bits: int | None = None
    steps: int = 4
    tokens_per_task: int = 4_000_000
    learning_rate: float = 0.6

    def __post_init__(self):
        if not 0 < self.coded_words <= np.iinfo(_CODE_TYPE).max:
            raise ValueError(f"{self.coded_words} words do not fit two-byte codes")

    def hash_bits_for(self, num_tokens: int) -> int:
        """Return the bit width of a weight row index for `num_tokens` training tokens."""
        if self.hash_bits is not None:
            return self.hash_bits
        capped_rows = min(len(FEATURES) * num_tokens, _AMPLE_ROWS)
        return round(log2(max(capped_rows, _ROWS_PER_ROOT_TOKEN * sqrt(num_tokens), 1)))


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent `words` and a histogram of all word counts.

    `counts` holds the distinct counts in descending order, and `sizes` the number of words with
    each. The last count is 0, for the single unknown-word token.
    """

    words: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.sizes)

    @property
    def unknown_code(self) -> int:
        return int(self.sizes.sum()) - 1

    @property
    def masses(self) -> np.ndarray:
        """The smoothed unigram probability of a word for each value in `counts`."""
        return (self.counts + 0.5) / (self.tokens + 0.5 * self.sizes.sum())


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized word counts and codes, vocabulary statistics, and weights."""

    counts: DataFrame
    vocabulary: _Vocabulary
    maxent: MaxEnt

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score `docs_df` without further training. Edge cases are handled as in `score_documents`."""

        def compute_scores() -> DataFrame:
            encoded_df = _encode(
                _with_holdout_flag(docs_df, F.lit(True)),
                self.counts,
                self.vocabulary,
                1,
            ).rows
            return _score(encoded_df, self.vocabulary, self.maxent).drop("held_out")

        return store_result(compute_scores, "scores").rows


def train_language_model(
    docs_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on all of `docs_df` as in `score_documents`, returning a model to score other corpora."""
    texts_df = _with_holdout_flag(docs_df, F.lit(False))
    counts_df = _with_codes(materialize(_count_words(texts_df), "word-counts"))
    vocabulary = _build_vocabulary(counts_df, config.coded_words)
    with _encode(texts_df, counts_df, vocabulary, config.steps) as encoded_df:
        return LanguageModel(
            counts_df, vocabulary, _train(encoded_df, vocabulary, config)
        )


def score_documents(
    docs_df: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows of `docs_df` (`doc_id`, `text`) that are not `held_out`, then score all rows.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` and `score`. Both scores are log10 probabilities of the full text: `base_score`
    under a unigram model with add-0.5 smoothing and one unknown-word token, and `score` under the
    trained model. Each text is encoded once for both training and scoring.

    Null or empty text yields only the EOS token. Duplicate rows and rows with a null ID are counted
    and scored like any other, and a null `held_out` is treated as false. Words with equal counts
    are assigned codes in hash order. Without training data, both scores are 0. Other columns are
    ignored, and empty input gives empty output.
    """
    texts_df = _with_holdout_flag(docs_df, held_out)
    with Snapshot(
        _count_words(texts_df.where("NOT held_out")), "word-counts"
    ) as sorted_counts_df:
        counts_df = _with_codes(sorted_counts_df)
        vocabulary = _build_vocabulary(counts_df, config.coded_words)
        with _encode(texts_df, counts_df, vocabulary, config.steps) as encoded_df:
            model = _train(encoded_df, vocabulary, config)
            return materialize(_score(encoded_df, vocabulary, model), "scores")


def _with_holdout_flag(docs_df: DataFrame, held_out: Column) -> DataFrame:
    columns = alias_columns(
        doc_id=F.col("doc_id").cast("long"), held_out=held_out.eqNullSafe(True)
    )
    return docs_df.select(*columns, "text")


def _tokens(texts: pa.Array) -> RaggedArray:
    words = hash_words(texts)
    return RaggedArray.of_sizes(
        np.insert(words.values, words.offsets[1:], _EOS_CODE), words.sizes + 1
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    """Return each `word`, its `count`, and `place`, a non-consecutive ID in descending count order."""

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        words, counts = np.unique(_tokens(chunk["text"]).values, return_counts=True)
        return {"word": words.view(np.int64), "count": counts}

    partial_counts_df = map_chunks(
        texts_df.select("text"),
        count_chunk,
        "word long, count long",
        chunk_bytes=8 << 20,
    )
    counts_df = partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    sorted_counts_df = counts_df.orderBy(F.desc("count"), "word")
    return sorted_counts_df.withColumn("place", F.monotonically_increasing_id())


def _with_codes(sorted_counts_df: DataFrame) -> DataFrame:
    """Convert each word's materialized `place` ID to `code`, its consecutive zero-based rank."""
    partition_id = F.shiftright("place", _SORT_POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_counts_df.groupBy(partition_id).count().collect())
    offsets, num_words = [], 0
    for i in range(max(partition_sizes, default=0) + 1):
        offsets.append(F.lit((i << _SORT_POSITION_BITS) - num_words).cast("long"))
        num_words += partition_sizes.get(i, 0)
    return sorted_counts_df.select(
        "word", "count", (F.col("place") - F.array(offsets)[partition_id]).alias("code")
    )


def _build_vocabulary(counts_df: DataFrame, coded_words: int) -> _Vocabulary:
    top_words = counts_df.where(F.col("code") < coded_words).toArrow().sort_by("code")
    histogram = sorted(
        counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    return _Vocabulary(
        top_words["word"].to_numpy().view(np.uint64), *np.array([*histogram, (0, 1)]).T
    )


def _encode(
    texts_df: DataFrame, counts_df: DataFrame, vocabulary: _Vocabulary, num_steps: int
) -> Snapshot:
    """Materialize texts as two-byte `codes`, where a sentinel refers to the next `rare_codes` entry."""

    def encode(texts: pa.Array) -> dict:
        tokens = _tokens(texts)
        codes = lookup_indices(tokens.values, vocabulary.words)
        words = tokens.holding(tokens.values.view(np.int64))
        return {
            "codes": tokens.holding(codes.astype(_CODE_TYPE)).to_bytes(),
            "rare_words": words.where(codes == len(vocabulary.words)).to_lists(),
        }

    schema = "codes binary, rare_words array<long>"
    step = F.when(
        ~F.col("held_out"), F.pmod(F.hash("doc_id", "text"), F.lit(num_steps))
    ).otherwise(-1)
    tokenized_df = with_computed_columns(
        texts_df.withColumn("step", step), "text", encode, schema, False
    )
    with Snapshot(
        tokenized_df.withColumn("row", F.monotonically_increasing_id()), "tokens"
    ) as indexed_df:
        rare_words_df = indexed_df.select(
            "row", F.posexplode("rare_words").alias("at", "word")
        )
        lookup_df = counts_df.select("word", "code").hint("shuffle_hash")
        code = F.coalesce("code", F.lit(vocabulary.unknown_code))
        # Pack position and code into a long, which is much faster to collect and sort than a struct.
        packed_code = (F.shiftleft(F.col("at").cast("long"), _CODE_BITS) + code).alias(
            "placed"
        )
        ordered_codes = F.transform(
            F.sort_array(F.collect_list("placed")),
            lambda packed: packed % (1 << _CODE_BITS),
        )
        # The join spreads each text's words across partitions, so map-side aggregation would not help.
        rare_codes_df = (
            lookup_join(rare_words_df, lookup_df, ["word"], "left")
            .select("row", packed_code)
            .repartition("row")
            .groupBy("row")
            .agg(ordered_codes.alias("rare_codes"))
        )
        encoded_df = indexed_df.drop("rare_words").join(
            rare_codes_df.hint("merge"), "row", "left"
        )
        with _shuffle_cleanup_enabled(texts_df.sparkSession):
            return Snapshot(
                encoded_df.sortWithinPartitions("step", "row"), "coded", ["step"]
            )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _decode(chunk: pa.RecordBatch, sentinel: int) -> RaggedArray:
    """Return the token codes for a chunk of encoded texts, replacing sentinels with `rare_codes`."""
    short_codes = RaggedArray.from_bytes(chunk["codes"], _CODE_TYPE)
    codes = short_codes.values.astype(np.int64)
    codes[codes == sentinel] = chunk["rare_codes"].flatten().to_numpy()
    return short_codes.holding(codes)


def _train(
    encoded_df: DataFrame, vocabulary: _Vocabulary, config: TrainingConfig
) -> MaxEnt:
    hash_bits = config.hash_bits_for(vocabulary.tokens)
    sentinel = len(vocabulary.words)
    model = MaxEnt.untrained(vocabulary.masses, hash_bits, vocabulary.sizes)
    # Weights are transferred as float16; tasks compute in float32.
    model = replace(model, weights=np.zeros(model.weights.shape, HALF))
    if not vocabulary.tokens:
        return model
    # Each task emits a full set of weights, so cap the task count at the shuffle partition count,
    # even if tasks then exceed `tokens_per_task`.
    num_partitions = int(
        encoded_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = min(
        ceil(vocabulary.tokens / config.steps / config.tokens_per_task), num_partitions
    )
    for step in range(config.steps):
        shard_df = encoded_df.where(F.col("step") == step).select("codes", "rare_codes")
        _train_step(
            model,
            shard_df,
            num_tasks,
            sentinel,
            config.learning_rate / np.sqrt(step + 1),
        )
    return model


def _train_step(
    model: MaxEnt,
    shard_df: DataFrame,
    num_tasks: int,
    sentinel: int,
    learning_rate: float,
) -> None:
    """Train on `shard_df` in parallel and apply the token-weighted mean update block by block."""
    broadcast_model = shard_df.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value.working_copy()
        usage_counts = np.zeros(len(local_model.weights), np.int64)
        num_tokens = 0
        for chunk in iter_chunks(batches, "codes", _BATCH_TOKENS * _CODE_TYPE.itemsize):
            codes = _decode(chunk, sentinel)
            local_model.learn(codes, usage_counts, learning_rate)
            num_tokens += len(codes.values)
        if num_tokens:
            for block_start in range(0, len(usage_counts), _BLOCK_ROWS):
                rows = slice(block_start, block_start + _BLOCK_ROWS)
                delta = to_half(
                    local_model.weights[rows]
                    - from_half(broadcast_model.value.weights[rows])
                )
                columns = {
                    "block": [block_start],
                    "tokens": [num_tokens],
                    "update": [delta.tobytes()],
                }
                yield pa.record_batch(columns)

    def average_updates(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, num_tokens = 0.0, 0
        for batch in iter_chunks(batches, "update"):
            updates = RaggedArray.from_bytes(batch["update"], HALF).values.reshape(
                len(batch), -1
            )
            weighted_sum += batch["tokens"].to_numpy().astype(np.float64) @ from_half(
                updates
            )
            num_tokens += batch["tokens"].to_numpy().sum()
        mean_update = to_half(weighted_sum / num_tokens)
        yield pa.record_batch(
            {"block": [key[0].as_py()], "update": [mean_update.tobytes()]}
        )

    updates_df = map_batches(
        shard_df.coalesce(num_tasks),
        train_partition,
        "block long, tokens long, update binary",
    )
    # With groupBy alone, a single task's updates would stay in one partition and be fetched at once.
    updates_df = updates_df.repartition(
        max(num_tasks, len(model.weights) // _FETCH_BATCH_ROWS), "block"
    )
    mean_updates_rdd = (
        updates_df.groupBy("block")
        .applyInArrow(average_updates, "block long, update binary")
        .rdd
    )
    for block_start, mean_update in _iter_partition_results(mean_updates_rdd):
        block_weights = model.weights[block_start : block_start + _BLOCK_ROWS].reshape(
            -1
        )
        block_weights[:] = to_half(
            from_half(block_weights) + from_half(np.frombuffer(mean_update, HALF))
        )
    # Spark would otherwise keep this step's shuffle files on disk until garbage collection.
    mean_updates_rdd.cleanShuffleDependencies(blocking=True)
    broadcast_model.destroy()


def _iter_partition_results(rdd: RDD) -> Iterator:
    """Compute all partitions in parallel, then fetch them to the driver one at a time."""
    rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rdd.count()
        yield from rdd.toLocalIterator()
    finally:
        rdd.unpersist(blocking=True)


def _score(encoded_df: DataFrame, vocabulary: _Vocabulary, model: MaxEnt) -> DataFrame:
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)
    sentinel = len(vocabulary.words)
    unknown_code = vocabulary.unknown_code
    train_tokens = vocabulary.tokens
    log_probs = np.log10(vocabulary.masses)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = None
        for chunk in iter_chunks(batches, "codes", _BATCH_TOKENS * _CODE_TYPE.itemsize):
            local_model = local_model or broadcast_model.value.working_copy()
            codes = _decode(chunk, sentinel)
            base_score = codes.holding(
                log_probs[local_model.tree.runs_of(codes.values)]
            ).sums()
            columns = {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": codes.sizes,
                "n_known": codes.holding(codes.values != unknown_code).sums(np.int64),
                "train_tokens": np.full(len(codes), train_tokens),
                "base_score": base_score,
                "score": base_score + local_model.log10_gain(codes),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return map_batches(encoded_df.drop("row", "step"), score_partition, schema)
