"""License notice detection: MinHash LSH over text windows, verified by shingle containment.

Templates are grouped by length. Each group has its own sliding windows, three strides wide and one
stride apart, so every template-length passage falls within a window. If a window contains a
template, their Jaccard similarity has a known lower bound, and the group uses enough bands to miss
such a pair with probability at most `MISS_PROBABILITY`. Shingles that occur in no template are
filtered out, which preserves containment, raises the similarity, and empties nearly all windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.llm.expressions import (
    index_range,
    let,
    map_ngrams,
    or_empty,
    make_struct,
)
from swaptally.llm.license_notices import COMMON_NOTICES, LicenseTemplate
from swaptally.llm.minhash import bands_needed

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
HASHES_PER_BAND = 2
MISS_PROBABILITY = 1e-4

# Templates are broadcast to every executor, so their size is capped.
MAX_TEMPLATES = 2000
MAX_TEMPLATE_CHARS = 1_000_000

STRIDES_PER_WINDOW = 3


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_NOTICES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one row per license notice in each document of `docs` (`doc_id`, `text`).

    The output has `doc_id`, `license`, `category`, `containment` (the fraction of the template's
    shingles found in one window) and the notice's zero-based `first_word` and `last_word`. A
    document without a notice, including null or empty text, gets one row with null notice columns.
    Words are case-insensitive runs of letters and digits, and texts are never truncated.

    Only each template's best match is kept, with ties going to the earliest. Overlapping notices
    are resolved by preferring the full-text template with the highest count of matched minus
    missing shingles, then the highest containment, the longest template, and the first listed.

    Rows with the same id, including a null id, are treated as one document. Other columns are
    ignored, and empty input produces empty output.
    """
    catalog = _build_template_catalog(docs.sparkSession, templates, min_containment)
    catalog_rows = catalog.collect()
    num_bands = _bands_by_stride(catalog_rows)
    windows = docs.select(
        "doc_id", F.inline(_candidate_windows(catalog_rows))
    ).distinct()
    lsh_index = catalog.select("template", _lsh_buckets(F.col("shingles"), num_bands))
    candidates = (
        windows.select(
            "doc_id", "found", _lsh_buckets(F.col("found.shingle"), num_bands)
        )
        .join(F.broadcast(lsh_index), "bucket")
        .select("doc_id", "found", "template")
        .distinct()
    )
    matches = _verify_candidates(candidates.join(F.broadcast(catalog), "template"))
    doc_matches = (
        matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.collect_list("match").alias("matches"))
    )
    notices = doc_matches.select(
        "doc_id", F.inline_outer(_resolve_overlapping_matches("matches"))
    )
    return notices.select(
        "doc_id", "license", "category", "containment", "first_word", "last_word"
    )


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_containment: float
) -> DataFrame:
    """Compute each template's `shingles`, minimum match count (`needed`) and window `stride`."""
    total_chars = sum(len(template.text) for template in templates)
    if not 0 < len(templates) <= MAX_TEMPLATES or total_chars > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Give 1 to {MAX_TEMPLATES} templates of {MAX_TEMPLATE_CHARS} characters"
        )
    template_array = F.array(
        [
            make_struct(**{k: F.lit(v) for k, v in t._asdict().items()})
            for t in templates
        ]
    )
    templates_df = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "fields")
    )
    ngrams = let(
        _normalized_words(),
        lambda words: map_ngrams(words, SHINGLE_WORDS, lambda shingle, _: shingle),
    )
    threshold = Fraction(str(min_containment))
    shingles = F.array_distinct("run")
    log2_stride = F.ceil(
        F.log2(F.greatest(F.size("run") / (STRIDES_PER_WINDOW - 1), F.lit(1)))
    )
    derived_cols = alias_columns(
        shingles=shingles,
        needed=F.ceil(F.size(shingles) * threshold.numerator / threshold.denominator),
        stride=F.pow(2, log2_stride).cast("int"),
    )
    with_ngrams = templates_df.select("template", "fields.*").withColumn("run", ngrams)
    return with_ngrams.select("template", "license", "category", "whole", *derived_cols)


def _bands_by_stride(catalog_rows: list[Row]) -> Column:
    """Return the band count for a row's `stride`, sized for that stride's worst-case template."""
    band_counts: dict[int, int] = {}
    for entry in catalog_rows:
        if not entry.needed:
            raise ValueError(
                f"A template of {entry.license} has under {SHINGLE_WORDS} words"
            )
        max_union_size = (
            STRIDES_PER_WINDOW * entry.stride + len(entry.shingles) - entry.needed
        )
        num_bands = bands_needed(
            entry.needed / max_union_size, HASHES_PER_BAND, MISS_PROBABILITY
        )
        band_counts[entry.stride] = max(num_bands, band_counts.get(entry.stride, 0))
    return F.coalesce(
        *(F.when(F.col("stride") == stride, n) for stride, n in band_counts.items())
    )


def _candidate_windows(catalog_rows: list[Row]) -> Column:
    """Return the `stride` and `found` shingles of each `text` window that may hold a template."""
    vocabulary = sorted(
        {shingle for entry in catalog_rows for shingle in entry.shingles}
    )
    min_hits_by_stride = {
        e.stride: e.needed
        for e in sorted(catalog_rows, key=lambda entry: -entry.needed)
    }

    def match_shingle(shingle: Column, position: Column) -> Column:
        return F.when(
            shingle.isin(vocabulary), make_struct(position=position, shingle=shingle)
        )

    def build_stride_windows(hits: Column, positions: Column, stride: int) -> Column:
        def get_window_ids(position: Column) -> Column:
            last_id = F.floor(position / stride).cast("int")
            return F.sequence(
                F.greatest(last_id - (STRIDES_PER_WINDOW - 1), F.lit(0)), last_id
            )

        def build_window(window_id: Column) -> Column:
            window_hits = F.slice(
                hits, window_id * stride + 1, STRIDES_PER_WINDOW * stride
            )
            return make_struct(stride=F.lit(stride), found=F.array_compact(window_hits))

        windows = F.transform(
            F.array_distinct(F.flatten(F.transform(positions, get_window_ids))),
            build_window,
        )
        return F.filter(
            windows, lambda w: F.size(w["found"]) >= min_hits_by_stride[stride]
        )

    def build_all_windows(hits: Column) -> Column:
        return let(
            F.array_compact(hits)["position"],
            lambda positions: F.concat(
                *(
                    build_stride_windows(hits, positions, stride)
                    for stride in min_hits_by_stride
                )
            ),
        )

    return let(
        let(
            _normalized_words(),
            lambda words: map_ngrams(words, SHINGLE_WORDS, match_shingle),
        ),
        build_all_windows,
    )


def _lsh_buckets(shingles: Column, num_bands: Column) -> Column:
    """Explode to one row per band, hashing the band's MinHash values into `bucket`."""

    def compute_minhash(band: Column, hash_idx: int) -> Column:
        return F.array_min(
            F.transform(shingles, lambda x: F.xxhash64(x, band, F.lit(hash_idx)))
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            "stride", *(compute_minhash(band, i) for i in range(HASHES_PER_BAND))
        )

    return F.explode(F.transform(index_range(num_bands), hash_band)).alias("bucket")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Check containment and keep the best `match` (lowest `rank`) per document and template."""
    num_matched = F.size(F.array_intersect("shingles", "found.shingle"))
    containment = num_matched / F.size("shingles")
    matched_positions = F.filter(
        "found", lambda hit: F.array_contains("shingles", hit["shingle"])
    )["position"]
    # Containment alone is not enough: a variant with fewer clauses also matches a longer license,
    # and scores higher if name placeholders were filled in.
    evidence = F.when(F.col("whole"), 2 * num_matched - F.size("shingles")).otherwise(0)
    length = F.size("shingles")
    match = make_struct(
        rank=make_struct(
            evidence=-evidence, fit=-containment, length=-length, template="template"
        ),
        first_word=F.array_min(matched_positions),
        last_word=F.array_max(matched_positions) + (SHINGLE_WORDS - 1),
        license="license",
        category="category",
        containment=containment,
    )
    verified = candidates.where(num_matched >= F.col("needed")).withColumn(
        "match", match
    )
    return verified.groupBy("doc_id", "template").agg(F.min("match").alias("match"))


def _resolve_overlapping_matches(matches_col: str) -> Column:
    def suppresses(a: Column, b: Column) -> Column:
        is_disjoint = (a["last_word"] < b["first_word"]) | (
            b["last_word"] < a["first_word"]
        )
        return ~is_disjoint & (a["rank"] < b["rank"])

    return F.filter(
        matches_col,
        lambda match: ~F.exists(matches_col, lambda other: suppresses(other, match)),
    )


def _normalized_words() -> Column:
    return F.array_remove(F.split(F.lower(or_empty("text")), r"[^\p{L}\p{N}]+"), "")
