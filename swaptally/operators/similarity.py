"""Exact Jaccard set-similarity self-join using prefix filtering.

With all sets sorted rarest item first, two similar sets must share their first common items
within short prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). Frequent items sort last and rarely generate candidates. Small sets can consist of frequent
items only, so they must match on a combination of several prefix items, not just one (Wang et
al., "Local Similarity Search for Unstructured Text", 2016). Results are complete and uncapped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.operators.joins import lookup_join, tiled_join, union_all
from swaptally.operators.ordered import SLICE, accumulate, slice_hot_keys
from swaptally.sources.scratch import Snapshot, materialize

# Signature width (prefix items a pair must share) -> maximum size of the pair's larger set.
_MAX_SET_SIZE_BY_WIDTH = {3: 12, 2: 40}


@dataclass(frozen=True)
class _JaccardBounds:
    """Exact integer bounds on set size and overlap implied by a Jaccard threshold."""

    threshold: Fraction
    min_size: int

    def suffices(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Return whether sets with these sizes and this overlap meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * denominator >= (size_a + size_b - overlap) * numerator

    def smallest_partner(self, size: Column) -> Column:
        """Return the minimum size of a set that can be similar to a set of the given size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.greatest(F.ceil(size * numerator / denominator), F.lit(self.min_size))

    def size_classes(self) -> list[tuple[int, int, float]]:
        """Return each signature width with its minimum and maximum size for a pair's larger set."""
        min_overlap = math.ceil(
            2 * self.min_size * self.threshold / (1 + self.threshold)
        )
        classes, min_size = [], self.min_size
        for width, max_size in _MAX_SET_SIZE_BY_WIDTH.items():
            if width <= min_overlap and min_size <= max_size:
                classes.append((width, min_size, max_size))
                min_size = max_size + 1
        return [*classes, (1, min_size, math.inf)]


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all owner pairs whose item sets have a Jaccard similarity of at least `threshold`.

    `members` has `owner` and `item`; sets smaller than `min_size` are excluded. The result has
    `owner_a` < `owner_b`, `shared` and `similarity`. The search runs on deduplicated sets.
    """
    bounds = _JaccardBounds(threshold, min_size)
    with Snapshot(members.select("owner", "item").distinct(), "members") as members:
        owners = materialize(
            _fingerprint_sets(members).where(F.col("size") >= min_size), "owners"
        )
        items = (
            lookup_join(members, owners, ["owner"])
            .select("set_id", "size", "item")
            .distinct()
        )
        with Snapshot(items, "items") as items, _rank_by_rarity(items) as ranked:
            specs = bounds.size_classes()
            signatures = union_all(
                _generate_signatures(ranked, bounds, *spec) for spec in specs
            )
            with Snapshot(signatures, "signatures") as signatures:
                verified_pairs = _verify_candidates(
                    _find_candidate_pairs(signatures, bounds), ranked, bounds
                )
                set_pairs = materialize(
                    verified_pairs.unionByName(_find_duplicate_sets(owners)),
                    "set-pairs",
                )
    return _expand_to_owner_pairs(set_pairs, owners)


def _fingerprint_sets(members: DataFrame) -> DataFrame:
    """Compute each owner's `size` and `set_id`: a 128-bit digest and a bitmap of item hashes."""
    hashes = {
        f"half_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)
    }
    set_id = F.struct(
        alias_columns(
            **hashes, bits=F.expr("bit_or(shiftleft(1L, pmod(hash(item), 64)))")
        )
    )
    return members.groupBy("owner").agg(
        *alias_columns(size=F.count("*"), set_id=set_id)
    )


def _rank_by_rarity(items: DataFrame) -> Snapshot:
    item_counts = items.groupBy("item").agg(F.count("*").alias("popularity"))
    order_by = ["popularity", "item"]
    sliced = slice_hot_keys(
        lookup_join(items, item_counts, ["item"], "left"), ["set_id"], order_by
    )
    ranked = accumulate(
        sliced.withColumn("rank", F.lit(1)),
        ["set_id"],
        SLICE,
        order_by,
        {"rank": F.sum},
    )
    return Snapshot(ranked.select("set_id", "size", "item", "rank"), "ranked-items")


def _find_candidate_pairs(signatures: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Find pairs of distinct sets that share a signature and pass positional and bitmap filters."""
    larger = signatures.where("as_larger").selectExpr(
        "signature", "set_id AS set_a", "size AS size_a", "reach AS reach_a"
    )
    smaller = signatures.where("as_smaller").selectExpr(
        "signature", "set_id AS set_b", "size AS size_b", "reach AS reach_b"
    )
    # Each bit that differs between the bitmaps implies at least one item the sets do not share.
    bitmap_bound = F.expr(
        "(size_a + size_b - bit_count(set_a.bits ^ set_b.bits)) DIV 2"
    )
    max_overlap = F.least("reach_a", "reach_b", bitmap_bound)
    return (
        tiled_join(larger, smaller, "signature")
        .where("size_a > size_b OR (size_a = size_b AND set_a < set_b)")
        .where(bounds.suffices(max_overlap, F.col("size_a"), F.col("size_b")))
        .select("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )


def _generate_signatures(
    ranked: DataFrame,
    bounds: _JaccardBounds,
    width: int,
    min_size: int,
    max_size: float,
) -> DataFrame:
    """Hash each combination of `width` items that could be the first a set shares with another.

    `reach` is the maximum overlap in that case: those items plus all items ranked after them.
    """
    size, max_overlap = F.col("size"), F.col("reach")
    prefixes = (
        ranked.where(size.between(math.ceil(min_size * bounds.threshold), max_size))
        .withColumn("reach", size - F.col("rank") + width)
        .where(bounds.suffices(max_overlap, size, bounds.smallest_partner(size)))
        .select("set_id", "size", "reach", F.xxhash64("item").alias("signature"))
    )
    combinations = (
        prefixes if width == 1 else _generate_prefix_combinations(prefixes, width)
    )
    return combinations.withColumns(
        {
            "as_larger": size >= min_size,
            "as_smaller": bounds.suffices(max_overlap, size, size),
        }
    )


def _generate_prefix_combinations(prefixes: DataFrame, width: int) -> DataFrame:
    """Generate all combinations of `width` prefix items. Only used for sets of bounded size."""
    rarest_first = F.sort_array(
        F.collect_list(F.struct("reach", "signature")), asc=False
    )
    combinations = prefixes.groupBy("set_id", "size").agg(
        *alias_columns(rest=rarest_first, signature=F.lit(width))
    )
    for _ in range(width):
        combinations = combinations.selectExpr(
            "*", "posexplode(rest) AS (position, next)"
        ).selectExpr(
            "set_id",
            "size",
            "next.reach",
            "xxhash64(signature, next.signature) AS signature",
            "slice(rest, position + 2, array_size(rest)) AS rest",
        )
    return combinations.drop("rest")


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Keep similar pairs, counting overlap row by row so that no set has to fit in one task."""
    items_b = lookup_join(
        candidates, items.selectExpr("set_id AS set_b", "item"), ["set_b"]
    )
    items_a = items.selectExpr("set_id AS set_a", "item")
    return (
        lookup_join(items_b, items_a, ["set_a", "item"], "left_semi")
        .groupBy("set_a", "size_a", "set_b", "size_b")
        .agg(F.count("*").alias("shared"))
        .where(bounds.suffices(F.col("shared"), F.col("size_a"), F.col("size_b")))
        .selectExpr(
            "set_a",
            "set_b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )


def _find_duplicate_sets(owners: DataFrame) -> DataFrame:
    """Return a self-pair for each set that has multiple owners."""
    duplicates = owners.groupBy("set_id", "size").count().where("count > 1")
    return duplicates.selectExpr(
        "set_id AS set_a", "set_id AS set_b", "size AS shared", "1D AS similarity"
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs into the corresponding owner pairs."""
    owners_a = owners.selectExpr("set_id AS set_a", "owner AS first")
    owners_b = owners.selectExpr("set_id AS set_b", "owner AS second")
    pairs = tiled_join(lookup_join(set_pairs, owners_a, ["set_a"]), owners_b, "set_b")
    return pairs.where("set_a != set_b OR first < second").selectExpr(
        "least(first, second) AS owner_a",
        "greatest(first, second) AS owner_b",
        "shared",
        "similarity",
    )
