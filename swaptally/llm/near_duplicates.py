"""Near-duplicate document clustering with MinHash LSH, verified on full shingle sets.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Representatives are hashed into LSH buckets. Each bucket generates a star graph instead of all
   pairs: one candidate edge from every member to a centre. Buckets sharing a centre form one star.
3. Each star is partitioned into tiles of bounded size, where its edges are verified. A member that
   does not match the centre is compared with the whole tile, so no edge within a tile is missed.
4. If a multi-tile star still has multiple components, shared shingle counts identify the members
   that could match another component, and only those are compared across tiles.

Any two documents that share a bucket and meet the threshold therefore end up in one component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.llm.minhash import MinHashConfig
from swaptally.llm.ragged import RaggedArray, mix64
from swaptally.llm.tasks import map_chunks, with_computed_columns
from swaptally.operators.graphs import connected_components
from swaptally.operators.joins import broadcast_join_if_small, lookup_join
from swaptally.operators.ordered import top_per_key
from swaptally.sources.scratch import Snapshot, store_result

# Target shingles per star tile, and the upper limit for cross-tile comparison tiles. These affect
# only the execution plan, never the result.
STAR_TILE_LOAD = 1 << 16
LEFTOVER_TILE_LOAD = 1 << 19

# Fixed cost added to each document's shingle count, which bounds the short documents per tile.
_DOCUMENT_OVERHEAD = 256


def near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each row of `docs` (`doc_id`, `text`) to a near-duplicate group.

    The output has `doc_id`, `n_shingles`, `component_id` and `kept`. `component_id` is the smallest
    id in the connected component, and the document with that id is `kept`, so there are no ties.
    Texts are never truncated. A text that is null or has no words has no shingles and forms a
    singleton group. Rows with the same id are treated as one document and share a group. A row with
    a null id is never linked, has a null group and is kept. Other columns are ignored, and empty
    input produces empty output.
    """
    return store_result(lambda: _find_groups(docs, config), "duplicate-groups").rows


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, with all columns unchanged.

    Rows sharing a kept id are deduplicated to the one whose text sorts first. All rows with a null
    id are retained.
    """

    def find_duplicate_ids() -> DataFrame:
        groups = near_duplicate_groups(docs, config).where("doc_id IS NOT NULL")
        return groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")

    duplicate_ids = store_result(find_duplicate_ids, "dropped-ids").rows
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    unique_rows = broadcast_join_if_small(
        rows, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_rows = broadcast_join_if_small(
        rows, duplicate_ids.where("kept").select("doc_id"), ["doc_id"], "left_semi"
    )
    deduplicated = top_per_key(
        repeated_rows, ["doc_id"], [F.asc_nulls_last("row.text")], 1, "rank"
    )
    return unique_rows.unionByName(deduplicated.drop("rank")).select("row.*")


def _find_groups(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Build the `near_duplicate_groups` result, which still depends on the snapshots taken here."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = Snapshot(_compute_sketches(texts, config), "sketches").rows
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    with _build_candidate_stars(valid_sketches) as candidate_edges:
        edges = _link_exact_duplicates(valid_sketches).unionByName(
            _link_stars(texts, candidate_edges, config)
        )
        components = _merge_cross_tile_components(
            texts, candidate_edges, connected_components(edges), config
        )
    groups = _with_component(sketches.select("doc_id", "n_shingles"), components)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Replace each text with its shingle count, a 128-bit shingle set digest, and LSH buckets."""

    def sketch_batch(text_array: pa.Array) -> dict:
        sets = config.shingle_sets(text_array)
        digest_halves = np.stack(
            [sets.sums(), sets.holding(mix64(sets.values)).sums()], axis=1
        )
        return {
            "n_shingles": sets.sizes,
            "digest": RaggedArray.of_sizes(
                digest_halves.ravel(), np.full(len(sets), 2)
            ).to_bytes(),
            "buckets": config.buckets(sets).to_lists(),
        }

    schema = "n_shingles long, digest binary, buckets array<long>"
    return with_computed_columns(texts, "text", sketch_batch, schema, keep_input=False)


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link documents with identical shingle sets to the smallest id among them."""
    digest_groups = sketches.groupBy("digest").agg(
        *alias_columns(target=F.min("doc_id"), copies=F.count("*"))
    )
    members = sketches.selectExpr("digest", "doc_id AS source")
    return lookup_join(members, digest_groups.where("copies > 1"), ["digest"]).select(
        "source", "target"
    )


def _build_candidate_stars(sketches: DataFrame) -> Snapshot:
    """Build the candidate edges: `centre`, `doc_id` and the star's number of `tiles`.

    A bucket's centre is the member whose buckets have the largest total size. Such a member is
    representative of its group, so most edges pass verification and most of the group's buckets
    choose the same centre. The centre is also a member of its own star.
    """
    representatives = top_per_key(sketches, ["digest"], ["doc_id"], 1, "rank")
    doc_buckets = representatives.selectExpr(
        "explode(buckets) AS bucket", "doc_id", "n_shingles"
    )
    collisions = lookup_join(
        doc_buckets,
        doc_buckets.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
    )
    doc_collisions = collisions.groupBy("doc_id", "n_shingles").agg(
        *alias_columns(crowd=F.sum("count"), buckets=F.collect_list("bucket"))
    )
    with Snapshot(doc_collisions, "candidates") as candidates:
        members = candidates.withColumn("bucket", F.explode("buckets"))
        centre_id = F.min(F.struct(-F.col("crowd"), "doc_id"))["doc_id"]
        centres = members.groupBy("bucket").agg(centre_id.alias("centre"))
        candidate_edges = (
            lookup_join(members, centres, ["bucket"])
            .groupBy("centre", "doc_id")
            .agg(F.max("n_shingles").alias("n_shingles"))
        )
        stars = candidate_edges.groupBy("centre").agg(
            F.ceil(_estimated_workload() / STAR_TILE_LOAD).alias("tiles")
        )
        return Snapshot(lookup_join(candidate_edges, stars, ["centre"]), "stars")


def _link_stars(
    texts: DataFrame, candidate_edges: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the verified edges within each star's tiles, replicating the centre to every tile."""
    leaves = candidate_edges.where("doc_id != centre").withColumn(
        "tile", _assigned_tile_id("tiles")
    )
    centres = (
        leaves.select("centre", "tile").distinct().withColumn("doc_id", F.col("centre"))
    )
    assignments = leaves.select(centres.columns).union(centres)
    role_cols = alias_columns(
        component_id="doc_id", is_centre=F.expr("doc_id = centre"), probes=F.lit(True)
    )
    tiled_docs = broadcast_join_if_small(texts, assignments, ["doc_id"]).select(
        "centre", "tile", "text", *role_cols
    )
    return _link_within_tiles(tiled_docs, ["centre", "tile"], config)


def _merge_cross_tile_components(
    texts: DataFrame,
    candidate_edges: DataFrame,
    components: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Merge components that are connected by edges between different tiles of a star."""
    members = _with_component(
        candidate_edges.where("tiles > 1").drop("tiles"), components
    )
    stars = members.groupBy("centre").agg(
        *alias_columns(mixed=_has_multiple_components(), shortest=F.min("n_shingles"))
    )
    unresolved = lookup_join(members, stars.where("mixed").drop("mixed"), ["centre"])
    with Snapshot(unresolved, "unsettled") as unresolved:
        if unresolved.isEmpty():
            return components
        with _prune_cross_tile_candidates(texts, unresolved, config) as candidates:
            if candidates.isEmpty():
                return components
            with Snapshot(
                _plan_cross_tile_comparisons(candidates), "meetings"
            ) as comparison_plan:
                edges = _link_across_tiles(
                    broadcast_join_if_small(texts, comparison_plan, ["doc_id"]), config
                )
                return connected_components(
                    edges.union(components.select("node", "root"))
                )


def _prune_cross_tile_candidates(
    texts: DataFrame, members: DataFrame, config: MinHashConfig
) -> Snapshot:
    """Keep the members that share enough shingles with other components to possibly match one.

    This prunes the many documents that only share a passage, without any pairwise comparison.
    """
    doc_components = members.select("doc_id", "component_id").distinct()
    local_overlap_df = _count_local_shared_shingles(
        broadcast_join_if_small(texts, doc_components, ["doc_id"]), config
    )
    with Snapshot(local_overlap_df, "contested-shingles") as local_overlap:
        unresolved = local_overlap.select(
            *doc_components.columns, F.explode("undecided").alias("shingle")
        )
        locally_shared = local_overlap.select(
            F.explode("decided").alias("shingle"), F.lit(True).alias("mixed")
        )
        shared_shingles = (
            unresolved.unionByName(locally_shared, allowMissingColumns=True)
            .groupBy("shingle")
            .agg((F.bool_or("mixed") | _has_multiple_components()).alias("mixed"))
            .where("mixed")
        )
        cross_chunk_hits = lookup_join(
            unresolved, shared_shingles, ["shingle"], "left_semi"
        ).selectExpr("doc_id", "1")
        counts_by_doc = (
            local_overlap.select("doc_id", "common")
            .union(cross_chunk_hits)
            .groupBy("doc_id")
        )
        with_overlap = members.join(
            counts_by_doc.agg(F.sum("common").alias("common")), "doc_id"
        )
        min_union_size = F.expr("n_shingles + greatest(shortest - common, 0)")
        candidates = with_overlap.where(
            config.is_reached(F.col("common"), min_union_size)
        )
        return Snapshot(candidates, "linkable")


def _count_local_shared_shingles(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Count the shingles each text shares with other components in the same chunk, as `common`.

    This resolves most shingles of a large cluster before any shuffle. Shared shingles are listed
    once per chunk in `decided`, and each text's remaining shingles are listed in `undecided`.
    """

    def count_shared_shingles(chunk: pa.RecordBatch) -> dict:
        sets = config.shingle_sets(chunk["text"])
        sets = sets.holding(sets.values.view(np.int64))
        component_ids = chunk["component_id"].to_numpy()[sets.rows]
        _, first_idx, codes = np.unique(
            sets.values, return_index=True, return_inverse=True
        )
        is_shared = np.isin(
            codes, codes[component_ids != component_ids[first_idx[codes]]]
        )
        return {
            "doc_id": chunk["doc_id"],
            "component_id": chunk["component_id"],
            "common": sets.holding(is_shared).sums(np.int64),
            "decided": sets.where(
                is_shared & (first_idx[codes] == np.arange(len(codes)))
            ).to_lists(),
            "undecided": sets.where(~is_shared).to_lists(),
        }

    array_fields = "decided array<long>, undecided array<long>"
    return map_chunks(
        texts,
        count_shared_shingles,
        f"doc_id long, component_id long, common long, {array_fields}",
    )


def _plan_cross_tile_comparisons(members: DataFrame) -> DataFrame:
    """Flag each star's probe rows (`is_guest`) and size the grid comparing them with all members.

    Members of the largest component need not probe, since any edge to another component has a probe
    row at the other end. Larger tiles reduce replication, so tiles grow once the grid has one per
    shuffle partition.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    component_loads = members.groupBy("centre", "component_id").agg(
        _estimated_workload().alias("load")
    )
    largest_component = F.max(F.struct("load", "component_id"))
    total_load = F.sum("load")
    probe_load = total_load - largest_component["load"]
    balanced_load = F.greatest(
        F.sqrt(total_load / num_partitions * probe_load), F.lit(STAR_TILE_LOAD)
    )
    tile_load = F.least(balanced_load, F.lit(LEFTOVER_TILE_LOAD))
    grids = component_loads.groupBy("centre").agg(
        largest_component["component_id"].alias("largest"),
        *alias_columns(
            host_tiles=F.ceil(total_load / tile_load),
            guest_tiles=F.ceil(probe_load / tile_load),
        ),
    )
    plan = lookup_join(members, grids.where("guest_tiles > 0"), ["centre"])
    is_probe = F.expr("component_id != largest AS is_guest")
    return plan.select(
        "doc_id", "centre", "component_id", "host_tiles", "guest_tiles", is_probe
    )


def _link_across_tiles(members: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the verified edges between each star's probe rows (`is_guest`) and all its members."""

    def assign_tiles(
        rows: DataFrame, build_tile: Column, probe_tile: Column, is_probe: bool
    ) -> DataFrame:
        tile_cols = alias_columns(host_tile=build_tile, guest_tile=probe_tile)
        role_cols = alias_columns(is_centre=F.lit(False), probes=F.lit(is_probe))
        return rows.select("centre", *tile_cols, "text", "component_id", *role_cols)

    build_side = assign_tiles(
        members,
        _assigned_tile_id("host_tiles"),
        F.explode(_all_tile_ids("guest_tiles")),
        False,
    )
    probe_side = members.where("is_guest")
    probe_side = assign_tiles(
        probe_side,
        F.explode(_all_tile_ids("host_tiles")),
        _assigned_tile_id("guest_tiles"),
        True,
    )
    return _link_within_tiles(
        build_side.union(probe_side), ["centre", "host_tile", "guest_tile"], config
    )


def _link_within_tiles(
    rows: DataFrame, tile_keys: list[str], config: MinHashConfig
) -> DataFrame:
    """Compare each row flagged `probes` with its whole tile, returning at most one edge per row."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_centre", "descending")])
        has_centre = tile["is_centre"][0].as_py()
        sets = config.shingle_sets(tile["text"].combine_chunks())
        shingles, codes = np.unique(sets.values, return_inverse=True)
        sets = sets.holding(codes)
        old_labels = tile["component_id"].to_numpy()
        labels = old_labels.copy()
        for probe in np.flatnonzero(tile["probes"].to_numpy() & (sets.sizes > 0)):
            if has_centre and probe > 0 and labels[probe] == labels[0]:
                continue  # Safe to skip: rows outside the centre's component run their own probes.
            in_probe = np.zeros(len(shingles), bool)
            in_probe[sets[probe]] = True
            overlap = sets.holding(in_probe[codes]).sums(np.int64)
            matched_labels = labels[
                config.is_reached(overlap, sets.sizes + sets.sizes[probe] - overlap)
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return pa.table(
            {
                "source": old_labels[old_labels != labels],
                "target": labels[old_labels != labels],
            }
        )

    return rows.groupBy(tile_keys).applyInArrow(link_tile, "source long, target long")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = broadcast_join_if_small(
        rows, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")


def _estimated_workload() -> Column:
    return F.sum(F.col("n_shingles") + _DOCUMENT_OVERHEAD)


def _has_multiple_components() -> Column:
    return F.min("component_id") != F.max("component_id")


def _assigned_tile_id(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(tile_count_col))


def _all_tile_ids(tile_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(tile_count_col) - 1)
