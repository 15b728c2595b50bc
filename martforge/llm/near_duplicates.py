"""Near-duplicate text clustering with an LSH forest over MinHash signatures (Bawa et al., 2005).

1. Texts with identical shingle sets are deduplicated to one representative.
2. Each tree sorts the representatives by a different rotation of their signature. A region is an LSH bucket: the
   entries that share the first four values. Oversized regions are split on longer prefixes into small leaves.
3. Entries in the same leaf, and neighbours with the longest common prefix, become candidate pairs, which are
   verified against the full shingle sets.
4. Splitting separates some pairs that meet the threshold. If an oversized region still spans several connected
   components, the members that could still match are therefore compared exactly, in tiles.

A pair is missed only if it shares no region in any tree. The probability is 5 in a million at a similarity of 0.75,
and 5 in 100 million at 0.8. Entries are range-partitioned by sort order, not by region, so a region may be huge.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    octet_length,
    posexplode,
    row_number,
    shiftleft,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from martforge.llm.components import find_connected_components, find_spanning_edges
from martforge.llm.frames import unwrap_rows, wrap_rows
from martforge.llm.shingles import (
    compute_minhashes,
    compute_intersection_sizes,
    build_shingle_set,
)
from martforge.llm.tiles import compare_tiles, replicate_to_tiles
from martforge.llm.workers import flatten_bytes, lengths_to_offsets, make_text_udf
from martforge.operators.joins import lookup_join, salted_join
from martforge.sources.scratch import materialize, materialize_with_metrics

# Target number of shingles per tile block. A minimum weight per text limits a block to about BLOCK_TEXTS texts.
BLOCK_SHINGLES = 500_000
BLOCK_TEXTS = 1000

_REGION_VALUES = 4
_PATH_VALUES = 8
_SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "fingerprint": pa.binary(), "bands": pa.list_(pa.int64())}
)
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_NEIGHBOUR_SCHEMA = "id bigint, tree int, region bigint, is_crowded boolean, is_open boolean, neighbours array<bigint>"


@dataclass(frozen=True)
class LshForest:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent``. A text in oversized regions is first compared with ``crowd_probes`` of its neighbours there,
    which merges most of each region cheaply. Neither ``crowd_probes`` nor ``leaf_size`` affects the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    trees: int = 32
    leaf_size: int = 6
    crowd_probes: int = 5
    seed: int = 0

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, shingle set fingerprint, and MinHash signature in bands of four values."""
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=self.trees * _REGION_VALUES, dtype=np.uint32) | 1
        )
        shingle_sets = (
            build_shingle_set(text, self.shingle_words) for text in texts.to_pylist()
        )
        sketches = [
            (
                len(s),
                xxh3_128_digest(s),
                compute_minhashes(s, multipliers).view(np.int64),
            )
            for s in shingle_sets
        ]
        return pa.array(sketches, _SKETCH_TYPE)

    def full_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle hashes, serialized as bytes."""
        return pa.array(
            [
                build_shingle_set(text, self.shingle_words).tobytes()
                for text in texts.to_pylist()
            ],
            pa.binary(),
        )

    def is_similar(self, overlap, size, other_size):
        """Check the Jaccard threshold given the intersection and set sizes. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def group_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each integer id to a connected component of near duplicates, labelled by its smallest id.

    Returns one row per id with ``key``, ``n_shingles``, ``component_id``, ``kept`` (true for the smallest id) and
    ``n_rows``. Shingles are compared as 64-bit hashes. A text shorter than a shingle counts as one shingle; null or
    blank text has none and never matches. Rows with the same id are treated as one document and counted in
    ``n_rows``; if their texts differ, the one with the smallest hash is used. Rows with a null id are dropped.
    Empty input gives empty output, and other columns are ignored.
    """
    texts = docs.select(
        col(key).cast("long").alias("id"), col(text).alias("text")
    ).dropna(subset="id")
    sketch_udf = make_text_udf(docs.sparkSession, forest.sketch, _SKETCH_TYPE)
    sketches = materialize(
        _deduplicate_by_id(texts, sketch_udf("text")).select("id", "n_rows", "value.*"),
        "sketches",
    )
    agg_exprs = (
        F.min("id").alias("id"),
        first("bands").alias("bands"),
        count("*").alias("copies"),
    )
    representatives = materialize(
        sketches.filter(col("size") > 0).groupBy("fingerprint").agg(*agg_exprs),
        "classes",
    )

    neighbours = materialize(_find_neighbours(representatives, forest), "neighbours")
    candidates = materialize(
        _generate_candidate_pairs(neighbours, forest), "candidates"
    )
    open_members = neighbours.filter("is_open").select("region", "id")
    required_ids = (
        candidates.select(explode(array("a", "b")).alias("id"))
        .union(open_members.select("id"))
        .distinct()
    )
    shingles_udf = make_text_udf(docs.sparkSession, forest.full_sets, pa.binary())
    shingle_sets = _deduplicate_by_id(
        lookup_join(texts, required_ids, ["id"], "left_semi"), shingles_udf("text")
    )
    shingle_sets = materialize(
        shingle_sets.select("id", col("value").alias("shingles")), "sets"
    )

    components = find_connected_components(
        _verify_candidate_pairs(candidates, shingle_sets, forest)
    )
    new_edges = _find_remaining_edges(
        _find_unresolved_members(open_members, components, shingle_sets, forest),
        shingle_sets,
        forest,
    )
    new_edges, metrics = materialize_with_metrics(new_edges, "further-links")
    if metrics["rows"]:
        components = find_connected_components(new_edges.union(components))

    labelled = representatives.join(
        components, representatives["id"] == components["node"], "left"
    ).select("fingerprint", "copies", coalesce("component", "id").alias("component"))
    component = coalesce("component", "id")
    return salted_join(
        sketches, labelled, ["fingerprint"], "left", weight="copies"
    ).select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        (component == col("id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unmodified row per group from :func:`group_near_duplicates`, plus all rows with a null id."""
    groups = group_near_duplicates(docs, forest, key, text).select(
        col(key).alias("id"), "kept", "n_rows"
    )
    duplicates = groups.filter(~col("kept") | (col("n_rows") > 1))
    duplicates, metrics = materialize_with_metrics(
        duplicates, "affected", repeated=count_if("kept")
    )
    rows = wrap_rows(docs, id=col(key).cast("long"), text_hash=xxhash64(text))
    deduplicated = lookup_join(
        rows, duplicates.select("id"), ["id"], "left_anti"
    ).select("row")
    if metrics["repeated"]:
        duplicate_id_rows = lookup_join(
            rows, duplicates.filter("kept").select("id"), ["id"], "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicate_id_rows.groupBy("id").agg(min_by("row", "text_hash")).drop("id")
        )
    return unwrap_rows(deduplicated)


def _deduplicate_by_id(texts: DataFrame, value: Column) -> DataFrame:
    rows = texts.select("id", value.alias("value"), xxhash64("text").alias("text_hash"))
    return rows.groupBy("id").agg(
        min_by("value", "text_hash").alias("value"), count("*").alias("n_rows")
    )


def _find_neighbours(sketches: DataFrame, forest: LshForest) -> DataFrame:
    """Find neighbours in all trees with a single sort.

    ``path`` packs one byte from each of the eight signature values that follow the region's four.
    """
    bands, tree = col("bands"), col("tree")
    low_bytes = (
        bands[(tree + step) % forest.trees].bitwiseAND(0x00FF00FF00FF00FF)
        for step in (1, 2)
    )
    path = shiftleft(next(low_bytes), 8).bitwiseOR(next(low_bytes))
    entries = sketches.select(
        "id", bands, posexplode(bands).alias("tree", "band")
    ).select(xxhash64(tree, "band").alias("region"), path.alias("path"), "id", tree)
    return entries.orderBy("region", "path", "id").mapInArrow(
        lambda batches: (
            _assign_leaf_neighbours(batch, forest.leaf_size) for batch in batches
        ),
        _NEIGHBOUR_SCHEMA,
    )


def _assign_leaf_neighbours(entries: pa.RecordBatch, leaf_size: int) -> pa.RecordBatch:
    """Pair each sorted entry with the preceding entries in its leaf, falling back to its predecessor in the region.

    ``is_open`` flags regions for exact comparison: those that are oversized or may span a batch boundary.
    """
    regions, paths, ids = (
        entries[name].to_numpy() for name in ("region", "path", "id")
    )
    path_xor = (paths[1:] ^ paths[:-1]).view(np.uint64)
    prefix_lengths = sum(
        path_xor < 256**suffix_length for suffix_length in range(_PATH_VALUES)
    )
    prefix_lengths = np.concatenate(
        [[-1], np.where(regions[1:] == regions[:-1], prefix_lengths, -1)]
    )
    positions = np.arange(len(ids))

    def find_prefix_runs(depth: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(prefix_lengths < depth)
        sizes = np.diff(starts, append=len(ids))
        return np.repeat(starts, sizes), np.repeat(sizes, sizes)

    # Traverse bottom-up so that each entry is assigned to the largest run that fits within leaf_size.
    leaf_start = positions
    for depth in range(_PATH_VALUES, -1, -1):
        start, size = find_prefix_runs(depth)
        leaf_start = np.where(size <= leaf_size, start, leaf_start)
    is_oversized = size > leaf_size
    is_open = is_oversized | (regions == regions[0]) | (regions == regions[-1])

    neighbour_counts = np.maximum(positions - leaf_start, prefix_lengths >= 0)
    offsets = lengths_to_offsets(neighbour_counts)
    neighbour_indices = np.arange(offsets[-1]) + np.repeat(
        positions - offsets[1:], neighbour_counts
    )
    columns = {
        "id": ids,
        "tree": entries["tree"],
        "region": regions,
        "is_crowded": is_oversized,
        "is_open": is_open,
        "neighbours": pa.ListArray.from_arrays(offsets, ids[neighbour_indices]),
    }
    return pa.record_batch(columns).filter(is_open | (neighbour_counts > 0))


def _generate_candidate_pairs(neighbours: DataFrame, forest: LshForest) -> DataFrame:
    pairs = neighbours.select(
        col("id").alias("a"), explode("neighbours").alias("b"), "tree", "is_crowded"
    )
    pairs = pairs.groupBy("a", "b").agg(
        F.min("tree").alias("tree"), bool_and("is_crowded").alias("is_crowded")
    )
    probe_rank = row_number().over(
        Window.partitionBy("a", "is_crowded").orderBy("tree", "b")
    )
    candidates = pairs.withColumn("turn", probe_rank).filter(
        ~col("is_crowded") | (col("turn") <= forest.crowd_probes)
    )
    return candidates.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, shingle_sets: DataFrame, forest: LshForest
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity. Candidates per text are bounded, so neither join has a hot key."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                _unpack_shingle_sets(batch["of_a"]),
                _unpack_shingle_sets(batch["of_b"]),
                strict=True,
            )
            mask = [
                forest.is_similar(
                    len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
                )
                for a, b in pairs
            ]
            yield batch.select(["a", "b"]).filter(mask)

    paired_sets = candidates.join(shingle_sets.toDF("a", "of_a"), "a").join(
        shingle_sets.toDF("b", "of_b"), "b"
    )
    return paired_sets.mapInArrow(verify_batches, "a bigint, b bigint")


def _find_unresolved_members(
    open_members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    forest: LshForest,
) -> DataFrame:
    """Return the members of open regions that could still match another component in the same region.

    ``is_core`` marks texts with enough shared shingles to match a text of their own size, which always holds for
    the smaller text of a matching pair. Texts that share only a template are not cores, and a fully merged region
    has no other component, so both cases are pruned. ``in_main`` marks the component with the most cores in a region.
    """
    members = open_members.join(components.toDF("id", "component"), "id", "left")
    members = members.withColumn("component", coalesce("component", "id"))
    spans_components = F.min("component") < F.max("component")
    unresolved_regions = (
        members.groupBy("region")
        .agg(when(spans_components, count("*")).alias("members"))
        .dropna()
    )
    members = lookup_join(
        members, unresolved_regions, ["region"], "left_semi", weight="members"
    )
    members = members.join(
        _count_shared_shingles(
            shingle_sets.join(members.select("id").distinct(), "id")
        ),
        "id",
    )

    shared, size = col("shared"), col("size")
    members = members.withColumn("is_core", forest.is_similar(shared, size, size))
    members = materialize(
        members.filter(forest.is_similar(shared, size, shared)), "contenders"
    )
    cores = members.filter("is_core").groupBy("region", "component")
    main_components = (
        cores.agg(count("*").alias("cores"), F.min(size).alias("size"))
        .groupBy("region")
        .agg(
            F.max(struct("cores", "component"))["component"].alias("main"),
            F.min(size).alias("smallest_core"),
        )
    )
    return (
        lookup_join(members, main_components, ["region"])
        .filter(forest.is_similar(shared, size, greatest(shared, "smallest_core")))
        .withColumn("in_main", col("component") == col("main"))
    )


def _find_remaining_edges(
    members: DataFrame, shingle_sets: DataFrame, forest: LshForest
) -> DataFrame:
    """Find the remaining edges between components by exact comparison within each region.

    Cores of the main component are compared with members outside that component. The other cores are compared
    with all members except the main component's cores.
    """
    is_core = col("is_core")
    in_main = col("in_main")

    def assign_side(condition: Column, of_main: bool, is_left: bool) -> Column:
        return when(
            condition,
            struct(lit(of_main).alias("of_main"), lit(is_left).alias("is_left")),
        )

    sides = array(
        assign_side(is_core & in_main, of_main=True, is_left=True),
        assign_side(~in_main, of_main=True, is_left=False),
        assign_side(is_core & ~in_main, of_main=False, is_left=True),
        assign_side(~(is_core & in_main), of_main=False, is_left=False),
    )
    weight = greatest("size", lit(BLOCK_SHINGLES // BLOCK_TEXTS)).alias("weight")
    side_assignments = members.select(
        "region", "id", "component", weight, inline(array_compact(sides))
    )
    tiles = replicate_to_tiles(
        side_assignments, ["region", "of_main"], BLOCK_SHINGLES
    ).join(shingle_sets, "id")
    return compare_tiles(
        tiles,
        ["region", "of_main"],
        partial(_find_component_edges, forest),
        _EDGE_SCHEMA,
    )


def _count_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and count of shingles ``shared`` with any other set, an upper bound on its overlaps."""

    def unpack_hashes(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        return pa.ListArray.from_arrays(offsets // 8, data.view(np.int64))

    shingles = shingle_sets.select(
        "id",
        explode(arrow_udf(unpack_hashes, "array<bigint>")("shingles")).alias("shingle"),
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), count("*").alias("owners")
    )
    unshared_counts = doc_frequencies.filter(col("owners") == 1).groupBy("id").count()
    sizes = shingle_sets.select(
        "id", (octet_length("shingles") / 8).cast("long").alias("size")
    )
    shared = col("size") - coalesce("count", lit(0))
    return sizes.join(unshared_counts, "id", "left").select(
        "id", "size", shared.alias("shared")
    )


def _find_component_edges(
    forest: LshForest, left: pa.Table, right: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    shingle_sets = [_unpack_shingle_sets(side["shingles"]) for side in (left, right)]
    left_sizes, right_sizes = (
        np.array([len(shingles) for shingles in side]) for side in shingle_sets
    )
    adjacency = forest.is_similar(
        compute_intersection_sizes(*shingle_sets), left_sizes[:, None], right_sizes
    )
    return find_spanning_edges(adjacency, left["component"], right["component"])


def _unpack_shingle_sets(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(buffer, np.int64) for buffer in packed.to_pylist()]
