"""Language identification using rank-order n-gram profiles.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most
frequent character n-grams. The distance between a document and a language is the out-of-place
measure: the sum of each document n-gram's rank difference between the two profiles.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaptally.llm.ragged import GOLDEN_RATIO_64, RaggedArray, lookup_indices
from swaptally.llm.tasks import map_chunks, with_computed_columns
from swaptally.operators.ordered import top_per_key

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
DOCUMENT_NGRAMS = 300
LANGUAGE_NGRAMS = 1000
MAX_LANGUAGES = 1000

# Default threshold for callers without labels for `learn_min_scores`. Alphabetic text scores about
# 0.9 in its own language and 0.4 in another with the same alphabet. Random letters score up to 0.35.
MIN_SCORE = 0.5

# Resolution of learned thresholds, and the cost of a false negative relative to a false positive.
_SCORE_STEPS = 200
_LOSS_WEIGHT = 10

# A sort key packs the n-gram hash into these low bits and the chunk row index into the high bits.
_HASH_BITS = 44
_CHUNK_BYTES = 1 << 17
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Rank-ordered n-gram hashes for each language, sorted by language name."""

    ngrams: dict[str, np.ndarray]

    def identify(self, texts: pa.Array) -> dict:
        """Return `lang_pred` and `score` for each text."""
        distances, max_distances = self._distances(texts)
        names = pa.array([UNDETERMINED, *self.ngrams])
        best_scores = _similarity_scores(distances.min(axis=0), max_distances)
        return {"lang_pred": names.take(distances.argmin(axis=0)), "score": best_scores}

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per language and one column per text."""
        distances, max_distances = self._distances(texts)
        return _similarity_scores(distances[1:], max_distances)

    def _distances(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distances to `und` and all languages, and its maximum possible distance."""
        doc_profiles = _document_profiles(texts)
        unique_ngrams, inverse = np.unique(doc_profiles.values, return_inverse=True)
        max_distances = doc_profiles.sizes * LANGUAGE_NGRAMS
        distances = [np.where(doc_profiles.sizes > 0, max_distances + 1, 0)]
        for ngrams in self.ngrams.values():
            ranks = lookup_indices(unique_ngrams, ngrams)[inverse]
            rank_diffs = np.where(
                ranks < len(ngrams),
                abs(ranks - doc_profiles.positions),
                LANGUAGE_NGRAMS,
            )
            distances.append(doc_profiles.holding(rank_diffs).sums())
        return np.stack(distances), max_distances


def learn_profiles(labelled_df: DataFrame) -> LanguageProfiles:
    """Build an n-gram profile per `lang` from the full `text`, skipping rows where either is null.

    Ties in n-gram count are broken by hash. Only the profiles are collected to the driver. Raises
    `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        languages = chunk["lang"].dictionary_encode()
        ngrams, counts = _count_ngrams(chunk["text"], languages.indices.to_numpy())
        lang = languages.dictionary.take(ngrams.rows)
        return {"lang": lang, "ngram": ngrams.values, "count": counts}

    texts_df = labelled_df.select("lang", "text").dropna()
    counts_df = (
        map_chunks(texts_df, count_chunk, "lang string, ngram long, count long")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    ranked_df = top_per_key(
        counts_df, ["lang"], [F.desc("count"), "ngram"], LANGUAGE_NGRAMS, "rank"
    )
    ngrams_by_rank = F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"]
    profiles = ranked_df.groupBy("lang").agg(ngrams_by_rank).take(MAX_LANGUAGES + 1)
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"The column `lang` has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(
        {lang: np.array(ngrams, np.int64) for lang, ngrams in sorted(profiles)}
    )


def learn_min_scores(
    labelled_df: DataFrame, profiles: LanguageProfiles
) -> dict[str, float]:
    """Learn the score threshold that best separates each language from the others.

    Every labelled text containing a letter is scored against every profile. A text is a positive
    example for its labelled language and its nearest language. For all others it is a negative
    example, acting as a proxy for text in an unseen language.

    The threshold is the lowest one that minimizes the weighted sum of the false negative and false
    positive rates. It is at least half the median positive score, because there may be no other
    language with the same alphabet. Only score histograms are collected to the driver. Languages
    without positive examples are omitted.
    """
    names = list(profiles.ngrams)
    if not names:
        return {}
    broadcast_profiles = labelled_df.sparkSession.sparkContext.broadcast(profiles)
    shape = (len(names), 2, _SCORE_STEPS + 1)

    def count_score_bins(chunk: pa.RecordBatch) -> dict:
        scores = broadcast_profiles.value.scores(chunk["text"])
        lang_ids = np.arange(len(names))[:, None]
        is_positive = (lang_ids == lookup_indices(chunk["lang"], names)) | (
            lang_ids == scores.argmax(axis=0)
        )
        bins = np.ravel_multi_index(
            (lang_ids, is_positive, np.int64(scores * _SCORE_STEPS)), shape
        )
        unique_bins, counts = np.unique(bins[:, scores.any(axis=0)], return_counts=True)
        return {"cell": unique_bins, "count": counts}

    texts_df = labelled_df.select("lang", "text").dropna()
    partial_counts_df = map_chunks(
        texts_df, count_score_bins, "cell long, count long", chunk_bytes=_CHUNK_BYTES
    )
    histograms = np.zeros(shape, np.int64)
    for bin_index, total in (
        partial_counts_df.groupBy("cell").agg(F.sum("count")).collect()
    ):
        histograms.flat[bin_index] = total
    return {
        name: _best_threshold(pos, neg)
        for name, (neg, pos) in zip(names, histograms)
        if pos.any()
    }


def identify_languages(
    docs_df: DataFrame, profiles: LanguageProfiles, keep_text: bool = True
) -> DataFrame:
    """Add `lang_pred`, the language nearest to the full `text`, and a `score` from 0 to 1.

    The score is 1 - distance / maximum possible distance. Ties are broken by language name. Text
    that is null or has no letters gets `und` with score 0, as does all text if there are no
    profiles. Rows are processed independently, so duplicates get identical results and empty input
    gives empty output. Other columns pass through unless they share a name with an output column,
    in which case they are overwritten.
    """
    broadcast_profiles = docs_df.sparkSession.sparkContext.broadcast(profiles)

    def identify(texts: pa.Array) -> dict:
        return broadcast_profiles.value.identify(texts)

    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs_df, "text", identify, schema, keep_text, _CHUNK_BYTES
    )


def drop_unknown_languages(
    docs_df: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float | Mapping[str, float] = MIN_SCORE,
) -> DataFrame:
    """Keep rows identified as one of `languages` (default: any) with a score of at least `min_score`.

    `min_score` may be a per-language mapping, where missing languages default to `MIN_SCORE`.
    Columns are unchanged. If there are no profiles to classify with, all rows are kept.
    """
    if not profiles.ngrams:
        return docs_df
    allowed_languages = set(profiles.ngrams if languages is None else languages) - {
        UNDETERMINED
    }
    # Rename other columns by position so an existing `lang_pred` or `score` is not overwritten.
    temp_names = [
        name if name == "text" else f"_{i}" for i, name in enumerate(docs_df.columns)
    ]
    predictions_df = identify_languages(docs_df.toDF(*temp_names), profiles)
    thresholds = (
        min_score
        if isinstance(min_score, Mapping)
        else dict.fromkeys(allowed_languages, min_score)
    )
    pairs = [(name, float(thresholds.get(name, MIN_SCORE))) for name in profiles.ngrams]
    threshold = F.create_map(*(F.lit(item) for pair in pairs for item in pair))[
        F.col("lang_pred")
    ]
    is_accepted = F.col("lang_pred").isin(sorted(allowed_languages)) & (
        F.col("score") >= threshold
    )
    return predictions_df.where(is_accepted).select(temp_names).toDF(*docs_df.columns)


def _similarity_scores(distances: np.ndarray, max_distances: np.ndarray) -> np.ndarray:
    return np.maximum(max_distances - distances, 0) / np.maximum(max_distances, 1)


def _best_threshold(positives: np.ndarray, negatives: np.ndarray) -> float:
    """Choose a language's threshold from the score histograms of its positives and negatives."""
    false_neg_rate, true_neg_rate = (
        (np.cumsum(hist) - hist) / max(hist.sum(), 1) for hist in (positives, negatives)
    )
    min_bin = (np.searchsorted(np.cumsum(positives), positives.sum() / 2) + 1) // 2
    return (
        float(
            min_bin
            + np.argmin((_LOSS_WEIGHT * false_neg_rate - true_neg_rate)[min_bin:])
        )
        / _SCORE_STEPS
    )


def _normalized_code_points(texts: pa.Array) -> RaggedArray:
    """Return the code points of each text's lowercased words, with one space around each word."""
    padded = [f" {text} " for text in texts.fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lowercase_map = np.full(code_points.max() + 1, _SPACE, np.uint32)
    is_letter = np.zeros(len(lowercase_map), bool)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        is_letter[code_point] = chr(code_point).isalpha()
        if is_letter[code_point] or unicodedata.category(chr(code_point)).startswith(
            "M"
        ):
            lowercase_map[code_point] = ord(chr(code_point).lower()[0])
    chars = RaggedArray.of_sizes(
        lowercase_map[code_points], np.array([len(text) for text in padded])
    )
    has_letter = np.repeat(chars.holding(is_letter[code_points]).sums(), chars.sizes)
    return chars.where(
        has_letter & ((chars.values != _SPACE) | (chars.lagged(1) != _SPACE))
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the sorted distinct n-gram hashes and their counts for each group of texts."""
    chars = _normalized_code_points(texts)
    group_bits = np.repeat(group_ids.astype(np.uint64) << _HASH_BITS, chars.sizes)
    hashes = np.zeros(len(chars.values), np.uint64)
    keys = []
    for lag in range(MAX_NGRAM_LENGTH):
        lagged_chars = chars.lagged(lag)
        hashes += lagged_chars
        hashes *= GOLDEN_RATIO_64
        is_ngram = lagged_chars != (0 if lag else _SPACE)
        keys.append((hashes >> 64 - _HASH_BITS | group_bits)[is_ngram])
    unique_keys, counts = np.unique(
        np.concatenate(keys).view(np.int64), return_counts=True
    )
    offsets = np.searchsorted(unique_keys >> _HASH_BITS, np.arange(group_ids.max() + 2))
    return RaggedArray(unique_keys & (1 << _HASH_BITS) - 1, offsets), counts


def _document_profiles(texts: pa.Array) -> RaggedArray:
    ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((ngrams.rows << 32) - counts, kind="stable")
    return ngrams.holding(ngrams.values[order]).where(
        ngrams.positions < DOCUMENT_NGRAMS
    )
