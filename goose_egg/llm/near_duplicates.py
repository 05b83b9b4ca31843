"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Compute a sketch of every text in one scan. Texts with identical shingle sets are deduplicated to one representative.
2. Split signatures into bands. The smallest document id in a shared bucket is its *hub*. Buckets with the same
   hub are merged into one *candidate group*, so duplicates that share many bands are compared only once.
3. Split candidate groups into blocks of bounded size. A task compares the full shingle sets in one block and
   returns a spanning forest. Candidate pairs are never materialized as rows.
4. A group that spans several blocks may have undetected links across blocks. Its documents are rebucketed by their
   rarest shingles (prefix filtering), which is exact and splits up large clusters and documents that share a passage.
   Buckets contained in a single component are dropped. In the rest, only the documents outside the largest
   component are compared against every block.

Bucket sizes are not capped: any two documents that share a bucket and meet the threshold end up in the same component.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_union,
    bool_and,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from goose_egg.llm.components import connected_components, union_find
from goose_egg.llm.sketches import (
    band_buckets,
    required_band_count,
    pairwise_intersection_sizes,
    shingle_sets,
    super_minhash,
)
from goose_egg.llm.text import map_texts, to_struct_array
from goose_egg.operators.key_filter import KeyBloomFilter
from goose_egg.operators.ordering import apply_global_window
from goose_egg.operators.skew import join_lookup
from goose_egg.session import scratch_table, get_shuffle_partitions

# Minimum block capacity a document uses, in shingles; longer documents use their actual size.
_SHINGLES_PER_SLOT = 2000
# Sets whose sizes differ by this factor fall into adjacent size classes.
_SIZE_CLASS_RATIO = 1.02
_SIZE_CLASS_COLUMNS = ("own_class", "partner_class")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``percent``. The number of bands, each with ``band_slots`` values, is chosen so that a pair exactly at
    the threshold is missed with probability at most ``miss_chance``. ``block_docs`` bounds the number of
    documents a task compares at a time, and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    band_slots: int = 5
    miss_chance: float = 1e-6
    block_docs: int = 256

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.band_slots, self.block_docs) < 1
        ):
            raise ValueError(
                "The similarity must be 1 to 100 percent, and all sizes at least 1."
            )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the document's connected component, and the document with that id
    is marked ``kept``. A null text or one without words has no shingles and is never linked. A row with a null
    id is never linked either; its component is null and it is not kept. Duplicate rows each produce an output row.
    Texts of any length are compared in full, and the ``percent`` threshold is inclusive.
    Other columns are ignored regardless of their names, and empty input produces empty output.
    """
    return _assign_duplicate_groups(docs, similarity).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the kept document of each group with all its columns, deduplicating rows with the same id and text.

    A row with a null id is never linked, so it is retained. Different texts with the same id are evaluated
    separately, and are not treated as duplicates of each other.
    """

    def build_dedup_key(text_hash: Column) -> Column:
        return struct(
            col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
        ).alias("identity")

    assignments = scratch_table(_assign_duplicate_groups(docs, similarity))
    is_unique_and_kept = ((F.count("*") == 1) & bool_and("kept")).alias("is_plain")
    affected_ids = scratch_table(
        assignments.groupBy("doc_id")
        .agg(is_unique_and_kept)
        .filter("NOT is_plain")
        .select("doc_id")
        .dropna()
    )
    rows = docs.select(
        col("doc_id").cast("long"),
        build_dedup_key(xxhash64("text")),
        struct("*").alias("doc"),
    )
    # Rows whose id is neither dropped nor duplicated skip the join and go straight from the scan to the output.
    needs_lookup = col("doc_id").isNull() | KeyBloomFilter(affected_ids).passes(
        rows
    ).eqNullSafe(True)
    kept_keys = (
        assignments.filter(needs_lookup)
        .filter("kept OR doc_id IS NULL")
        .select(build_dedup_key(col("text_hash")))
        .distinct()
    )
    # Each task deduplicates locally first. One shuffle and sort then serves both the global deduplication and the join.
    deduplicated = (
        rows.filter(needs_lookup)
        .dropDuplicates(["identity"])
        .join(kept_keys.hint("merge"), "identity")
    )
    return (
        rows.filter(~needs_lookup).select("doc.*").union(deduplicated.select("doc.*"))
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the output of :func:`group_near_duplicates` plus a ``text_hash`` to distinguish rows with the same id."""
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketched = texts.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _compute_sketch(similarity).alias("sketch"),
    )
    sketches = scratch_table(sketched.select("doc_id", "text_hash", "sketch.*"))
    representatives = scratch_table(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(first(name).alias(name) for name in ("n_shingles", "buckets")),
        )
    )
    bucket_entries = representatives.selectExpr(
        "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    components = _link_candidate_groups(
        _build_candidate_groups(bucket_entries, "min(doc_id) < max(doc_id)"),
        texts,
        similarity,
    )
    fingerprint_components = _with_component_id(representatives, components).select(
        "fingerprint", "component_id"
    )
    labelled = join_lookup(
        sketches.drop("buckets"), fingerprint_components, ["fingerprint"]
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    is_kept = coalesce(component_id == col("doc_id"), lit(False))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
        "text_hash",
    )


def _compute_sketch(similarity: SimilarityConfig) -> Column:
    band_slots = similarity.band_slots
    num_bands = required_band_count(
        similarity.percent / 100, band_slots, similarity.miss_chance
    )

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = shingle_sets(texts, similarity.shingle_words)
            buckets = band_buckets(
                super_minhash(sets, num_bands * band_slots), band_slots
            )
            yield to_struct_array(
                n_shingles=[len(shingles) for shingles in sets],
                fingerprint=[
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                buckets=list(buckets),
            )

    return map_texts(
        col("text"),
        sketch_batches,
        "n_shingles long, fingerprint binary, buckets array<long>",
    )


def _build_candidate_groups(
    bucket_entries: DataFrame, bucket_predicate: str
) -> DataFrame:
    """Return the entries of each ``bucket`` that satisfies the aggregate ``bucket_predicate``, deduplicated per ``hub``."""
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), expr(bucket_predicate).alias("may_link")
    )
    hubs = scratch_table(buckets.filter("may_link").select("bucket", "hub"))
    return scratch_table(
        join_lookup(bucket_entries, hubs, ["bucket"], "inner").drop("bucket").distinct()
    )


def _link_candidate_groups(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of all verified links within candidate groups."""
    # The candidate set grows with the corpus, so only its Bloom filter is applied at the scan. A hash join avoids sorting the texts.
    candidate_ids = scratch_table(members.select("doc_id").distinct())
    prefiltered = texts.filter(KeyBloomFilter(candidate_ids).passes(texts))
    texts = scratch_table(
        join_lookup(
            prefiltered, candidate_ids.hint("shuffle_hash"), ["doc_id"], "left_semi"
        ).distinct()
    )
    block_counts = members.groupBy("hub").agg(
        _block_count(F.sum(_document_load()), similarity).alias("blocks")
    )
    multi_block_groups = scratch_table(block_counts.filter("blocks > 1"))
    members = join_lookup(members, multi_block_groups, ["hub"])
    tile = array("hub", _assign_block(coalesce("blocks", lit(1))))
    tile_assignments = members.select(
        "doc_id", col("doc_id").alias("component_id"), tile.alias("tile")
    )
    components = connected_components(
        _verify_candidate_links(tile_assignments, texts, similarity)
    )
    if multi_block_groups.isEmpty():
        return components

    multi_block_docs = _with_component_id(
        members.filter("blocks > 1").select("doc_id").distinct(), components
    )
    bucket_entries = _build_prefix_filter_buckets(
        multi_block_docs.join(texts, "doc_id"), similarity
    )
    unresolved = _build_candidate_groups(
        bucket_entries,
        "min(component_id) < max(component_id) AND min(own_class) = min(partner_class)",
    )
    merges = connected_components(
        _verify_candidate_links(
            _build_cross_block_tiles(unresolved, similarity), texts, similarity
        )
    )
    remapped = join_lookup(
        components, merges.toDF("component_id", "merged_into"), ["component_id"]
    )
    return merges.union(
        remapped.select("doc_id", coalesce("merged_into", "component_id"))
    )


def _build_prefix_filter_buckets(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket documents by prefix filtering, so that any two linked documents in different components share a bucket.

    Shingles are ordered globally: those confined to one component first, then the rest by ascending frequency.
    Shingles before the first one that two documents share cannot be in their intersection. That shingle must
    therefore appear early in both, and the later it appears in one, the smaller the other must be. The bucket key
    combines that shingle with the size classes of the two documents.
    """

    def shingle_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = shingle_sets(batch, similarity.shingle_words)
            yield pa.array(
                [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
            )

    shingled = scratch_table(
        docs.withColumn(
            "shingles", map_texts(col("text"), shingle_batches, "array<long>")
        ).drop("text")
    )
    doc_shingles = shingled.selectExpr(
        "doc_id", "component_id", "bigint(size(shingles)) AS n_shingles", "shingles"
    )
    doc_shingles = doc_shingles.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    is_shared = (F.min("component_id") < F.max("component_id")).alias("is_shared")
    shared_shingles = scratch_table(
        doc_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), is_shared)
        .filter("is_shared")
    )

    size = col("n_shingles")
    percent = similarity.percent
    by_frequency_desc = Window.partitionBy("doc_id", size).orderBy(
        desc("holders"), "shingle"
    )
    ranked = join_lookup(
        doc_shingles, shared_shingles, ["shingle"], "inner"
    ).withColumn("from_here", row_number().over(by_frequency_desc))
    min_partner_size = expr(f"({percent} * n_shingles + 99) div 100")
    max_partner_size = expr(f"bigint(from_here) * {100 + percent} div {percent}") - size
    own_class, min_class, max_class = (
        floor(log(_SIZE_CLASS_RATIO, count))
        for count in (size, min_partner_size, max_partner_size)
    )
    prefixes = ranked.filter(min_partner_size <= max_partner_size)
    with_classes = prefixes.withColumn("own_class", own_class).withColumn(
        "partner_class", explode(sequence(min_class, max_class))
    )
    bucket = xxhash64(
        "shingle", least(*_SIZE_CLASS_COLUMNS), greatest(*_SIZE_CLASS_COLUMNS)
    ).alias("bucket")
    return scratch_table(
        with_classes.select(
            "doc_id", size, "component_id", *_SIZE_CLASS_COLUMNS, bucket
        )
    )


def _build_cross_block_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each block of outliers (members outside their group's largest component) with each block of partners."""
    join_keys = ["hub", *_SIZE_CLASS_COLUMNS]
    component_loads = members.groupBy("hub", "component_id").agg(
        F.sum(_document_load()).alias("room")
    )
    largest_components = component_loads.groupBy("hub").agg(
        F.max(struct("room", "component_id"))["component_id"].alias("main")
    )
    members = scratch_table(
        join_lookup(members, largest_components, ["hub"]).withColumn(
            "is_stray", expr("component_id != main")
        )
    )
    block_counts = members.groupBy(*join_keys).agg(
        _block_count(F.sum(_document_load()), similarity).alias("blocks"),
        _block_count(
            F.sum(_document_load() * col("is_stray").cast("int")), similarity
        ).alias("stray_blocks"),
    )
    partner_block_counts = block_counts.toDF(
        "hub", *reversed(_SIZE_CLASS_COLUMNS), "partner_blocks", "partner_stray_blocks"
    )
    members = join_lookup(
        members,
        scratch_table(block_counts.join(partner_block_counts, join_keys)),
        join_keys,
        "inner",
    )

    def map_blocks(count_column: str, build_tile: Callable[[Column], Column]) -> Column:
        return transform(
            array_repeat(lit(0), col(count_column).cast("int")),
            lambda _, block: build_tile(block),
        )

    block = _assign_block(col("blocks"))
    outlier_block = _assign_block(col("stray_blocks"))
    partner_tiles = map_blocks(
        "partner_stray_blocks",
        lambda other_block: array(*join_keys, block, other_block),
    )
    outlier_tiles = map_blocks(
        "partner_blocks",
        lambda other_block: array(
            "hub", *reversed(_SIZE_CLASS_COLUMNS), other_block, outlier_block
        ),
    )
    tiles = when(col("is_stray"), array_union(partner_tiles, outlier_tiles)).otherwise(
        partner_tiles
    )
    return members.select("doc_id", "component_id", explode(tiles).alias("tile"))


def _verify_candidate_links(
    tile_assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a spanning forest of the verified links within each ``tile``, using ``component_id`` as the node id."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component_id")
        ids = tile["component_id"].to_numpy()
        sets = shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = pairwise_intersection_sizes(sets)
        is_linked = (intersections > 0) & (
            100 * intersections
            >= similarity.percent * (sizes + sizes[:, None] - intersections)
        )
        roots = ids[union_find(len(ids), *np.nonzero(np.triu(is_linked, 1)))]
        return pa.table({"child": ids, "parent": roots}).filter(ids != roots)

    tile_assignments, num_tasks = _assign_balanced_tasks(
        scratch_table(tile_assignments), similarity
    )
    tiles = tile_assignments.join(texts.dropna(), "doc_id").withColumn(
        "text", make_valid_utf8("text")
    )
    return (
        tiles.repartitionById(num_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(build_spanning_forest, "child long, parent long")
    )


def _assign_balanced_tasks(
    tile_assignments: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Assign each tile to a ``task``, balancing document counts. Return the assigned rows and the number of tasks."""
    total_rows = tile_assignments.count()
    num_tasks = max(
        min(
            get_shuffle_partitions(tile_assignments.sparkSession),
            total_rows // similarity.block_docs,
        ),
        1,
    )
    if num_tasks == 1:
        return tile_assignments.withColumn("task", lit(0)), num_tasks
    cumulative_counts = apply_global_window(
        scratch_table(tile_assignments.groupBy("tile").count()),
        [xxhash64("tile")],
        lambda rows, window: window.running_sums(rows, dealt=col("count")),
    )
    tile_tasks = cumulative_counts.selectExpr(
        "tile", f"int((dealt - count div 2 - 1) * {num_tasks} div {total_rows}) AS task"
    )
    return tile_assignments.join(scratch_table(tile_tasks), "tile"), num_tasks


def _with_component_id(docs: DataFrame, components: DataFrame) -> DataFrame:
    return docs.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _document_load() -> Column:
    return greatest("n_shingles", lit(_SHINGLES_PER_SLOT))


def _block_count(total_load: Column, similarity: SimilarityConfig) -> Column:
    return ceil(total_load / (similarity.block_docs * _SHINGLES_PER_SLOT))


def _assign_block(num_blocks: Column) -> Column:
    """Hash members to blocks, salted by ``hub`` so that overlapping candidate groups connect each other's blocks."""
    return pmod(xxhash64("hub", "doc_id"), num_blocks)
