"""Hard negative mining for contrastive training: find vectors with a different label that score close to a positive.

Scores are integer inner products, so results are exact and reproducible on any machine. The corpus is hash-partitioned
by id into shards and the anchors into blocks, both of bounded size, so frequent labels and duplicated vectors cause
no skew. Each task searches one shard for one block with :mod:`~goose_egg.llm.inner_products`, and emits only its
top-k rows per anchor. The search runs once for the positives and once for the negatives that score below them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from goose_egg.llm import inner_products
from goose_egg.llm.inner_products import TopK, Vectors
from goose_egg.session import scratch_table

# Squared norms below this guarantee that no inner product overflows a long.
_MAX_SCORE = 2**63 - 2**20
# Minimum rows per shard, unless the corpus is smaller or that many rows do not fit in a task.
_MIN_SHARD_SIZE = 4096
_SEARCH_RESULT_SCHEMA = "anchor_id long, window_id long, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Parameters for hard negative mining.

    Each component ``x`` is quantized to ``floor(scale * x)``. An anchor gets its top ``positives``, and for each of them
    the top ``negatives`` that score between ``min_pct`` and ``max_pct`` percent of the positive's score. The upper
    bound excludes rows that are probably mislabelled positives.

    ``focus`` is the number of coordinates used to prune the search. A task holds about ``task_values`` vector
    components from the corpus and as many from the anchors. Neither setting affects the result.
    """

    positives: int = 5
    negatives: int = 5
    min_pct: int = 80
    max_pct: int = 100
    scale: int = 256
    focus: int = 4
    task_values: int = 4_000_000

    def __post_init__(self):
        if (
            min(
                self.positives, self.negatives, self.scale, self.focus, self.task_values
            )
            < 1
        ):
            raise ValueError("All counts and the scale must be at least 1.")
        if not 0 <= self.min_pct <= self.max_pct <= 100:
            raise ValueError(
                "The limits of a negative's score must be in order, from 0 to 100 percent."
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return training triplets for the anchor rows of ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Each triplet has ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. Positives are other rows with the anchor's label; negatives are rows with a different label.
    Rows are ranked by descending score, with ties broken by the smaller id. Score bounds are inclusive. An anchor with
    too few positives or negatives gets all that are available, and a positive that scores below 0 has no negatives.

    A row is excluded if its id, label or vector is null, if a component is null or not finite, or if its
    squared norm would overflow a long. Vectors may have any number of dimensions; shorter ones are
    zero-padded. Rows with the same id are deduplicated to the one with the smallest label and vector.
    Other columns are ignored regardless of their names, and empty input produces empty output.
    """
    corpus = _Corpus.of(embeddings, is_anchor, config)
    anchors = corpus.rows.filter("is_anchor").drop("is_anchor")
    unbounded_window = _window(lit(0), lit(-_MAX_SCORE), lit(_MAX_SCORE))
    positives = corpus.best(
        anchors.withColumn("windows", array(unbounded_window)),
        config.positives,
        same_label=True,
    )
    positives = scratch_table(
        positives.selectExpr(
            "anchor_id", "vec_id AS window_id", "score AS positive_score"
        )
    )

    one_percent = col("positive_score").cast("decimal(19, 0)") / 100
    score_window = _window(
        col("window_id"),
        ceil(one_percent * config.min_pct),
        floor(one_percent * config.max_pct),
    )
    positives_by_anchor = positives.filter("positive_score >= 0").groupBy(
        col("anchor_id").alias("vec_id")
    )
    queries = anchors.join(
        positives_by_anchor.agg(collect_list(score_window).alias("windows")), "vec_id"
    )
    return (
        corpus.best(queries, config.negatives, same_label=False)
        .join(positives, ["anchor_id", "window_id"])
        .selectExpr(
            *("anchor_id", "window_id AS positive_id", "rank", "vec_id AS negative_id"),
            *("positive_score", "score AS negative_score"),
        )
    )


@dataclass(frozen=True)
class _Corpus:
    """The materialized valid ``rows``, with the number of corpus ``shards`` and anchor ``blocks`` to partition them into."""

    rows: DataFrame
    shards: int
    blocks: int
    focus: int

    @classmethod
    def of(
        cls, embeddings: DataFrame, is_anchor: Column, config: MiningConfig
    ) -> "_Corpus":
        scaled = transform(
            "embedding", lambda component: component.cast("double") * config.scale
        )
        # A null component makes the sum null and Spark orders NaN above every number, so both fail the filter below.
        squared_norm_bound = aggregate(
            scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
        )
        labelled_vector = struct(
            "label", transform(scaled, lambda x: floor(x)).alias("vector")
        )
        valid_rows = embeddings.filter(
            col("vec_id").isNotNull()
            & col("label").isNotNull()
            & (squared_norm_bound < _MAX_SCORE)
        )
        deduplicated = valid_rows.groupBy(
            col("vec_id").cast("long").alias("vec_id")
        ).agg(
            F.min(labelled_vector).alias("version"),
            bool_or(is_anchor).alias("is_anchor"),
        )
        rows = scratch_table(deduplicated.select("vec_id", "version.*", "is_anchor"))

        row_size = size("vector") + 1
        num_rows, corpus_size, anchor_size = rows.agg(
            count("*"),
            F.sum(row_size),
            F.sum(
                when(col("is_anchor"), row_size + config.positives * config.negatives)
            ),
        ).first()
        parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
        num_shards, num_blocks = (
            math.ceil((total or 1) / config.task_values)
            for total in (corpus_size, anchor_size)
        )
        return cls(
            rows,
            max(
                num_shards, min(parallelism // num_blocks, num_rows // _MIN_SHARD_SIZE)
            ),
            num_blocks,
            config.focus,
        )

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` other rows in each of an anchor's score ``windows``, with the same or a different label."""
        focus = self.focus

        def search_tile(tile: pa.Table) -> pa.Table:
            is_query = tile["windows"].is_valid()
            return _search_shard(
                tile.filter(pc.invert(is_query)),
                tile.filter(is_query),
                k,
                same_label,
                focus,
            )

        corpus_rows = self.rows.withColumn(
            "shard", _hash_partition_id(self.shards)
        ).withColumn("block", _explode_partition_ids(self.blocks))
        query_rows = anchors.withColumn(
            "shard", _explode_partition_ids(self.shards)
        ).withColumn("block", _hash_partition_id(self.blocks))
        combined = query_rows.unionByName(corpus_rows, allowMissingColumns=True)
        tiles = combined.selectExpr(
            *anchors.columns, f"int(shard * {self.blocks} + block) AS tile"
        )
        grouped_tiles = tiles.repartitionById(
            self.shards * self.blocks, "tile"
        ).groupBy("tile")
        candidates = grouped_tiles.applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)
        by_score_desc = Window.partitionBy("anchor_id", "window_id").orderBy(
            desc("score"), "vec_id"
        )
        return candidates.withColumn("rank", row_number().over(by_score_desc)).filter(
            col("rank") <= k
        )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, same_label: bool, focus: int
) -> pa.Table:
    ids, anchor_ids = shard["vec_id"].to_numpy(), block["vec_id"].to_numpy()
    combined = pa.concat_tables([shard, block])
    labels, anchor_labels = np.split(
        combined["label"].combine_chunks().dictionary_encode().indices.to_numpy(),
        [len(ids)],
    )
    vectors, anchor_vectors = np.split(
        _pad_to_matrix(combined["vector"], pc.list_flatten(combined["vector"]), 0),
        [len(ids)],
    )
    # Keep one extra duplicate, since one of them may be the anchor itself.
    retained = inner_products.limit_duplicate_vectors(vectors, labels, ids, k + 1)
    vectors, labels, ids = vectors[retained], labels[retained], ids[retained]
    windows = pc.list_flatten(block["windows"])
    window_ids, low, high = (
        _pad_to_matrix(block["windows"], pc.struct_field(windows, field), fill_value)
        for field, fill_value in (("id", 0), ("low", 1), ("high", 0))
    )

    def is_eligible(anchor_indices: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        labels_match = anchor_labels[anchor_indices, None] == labels[row_indices]
        return (
            labels_match & (anchor_ids[anchor_indices, None] != ids[row_indices])
            if same_label
            else ~labels_match
        )

    top_k = TopK(low, high, k)
    inner_products.search(
        Vectors.of(anchor_vectors), Vectors.of(vectors), ids, top_k, is_eligible, focus
    )
    anchor_index, window_index, _ = filled_indices = np.nonzero(top_k.filled)
    return pa.table(
        {
            "anchor_id": anchor_ids[anchor_index],
            "window_id": window_ids[anchor_index, window_index],
            "vec_id": top_k.ids[filled_indices],
            "score": top_k.scores[filled_indices],
        }
    )


def _pad_to_matrix(
    lists: pa.ChunkedArray, values: pa.ChunkedArray, fill_value: int
) -> np.ndarray:
    """Arrange the flattened ``values`` of ``lists`` as matrix rows, padding shorter rows with ``fill_value``."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=1)), fill_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix


def _window(window_id: Column, low: Column, high: Column) -> Column:
    return struct(
        *(
            value.cast("long").alias(field)
            for field, value in (("id", window_id), ("low", low), ("high", high))
        )
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
