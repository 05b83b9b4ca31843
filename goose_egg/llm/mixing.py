"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source gets a word budget and is first repeated for as many full epochs as fit. The remainder is filled by
weighted sampling without replacement: each document gets an exponential random key divided by its quality, and
the source's documents are selected in key order until the budget is exhausted.

Keys are derived from a hash of the id, or of the text if the id is null, so reruns and task retries are
deterministic. Planning reads the text once to compute sizes and quality scores; later stages shuffle only a few
numbers per document. A source's plan reduces to its epoch count and cutoff key, so applying the mix takes a
second scan rather than a shuffle join on all the texts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnan,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from goose_egg.llm.expressions import null_safe_key, decode_null_safe_key
from goose_egg.llm.quality import SYMBOL_PATTERN
from goose_egg.llm.text import WORD
from goose_egg.operators.ordering import (
    make_row_numberer,
    apply_group_window,
    apply_global_window,
)
from goose_egg.operators.skew import HotKeys, join_lookup
from goose_egg.session import scratch_table, get_shuffle_partitions

_MIN_QUALITY = 1e-9
_SAMPLING_ORDER = ("key", "doc_id", "size")


def prose_quality(size: Column) -> Column:
    """Score a ``text`` of ``size`` words by markup density: 1 with no symbols, 0.5 with one per ten words."""
    return 1 / (
        1 + 10 * regexp_count("text", lit(SYMBOL_PATTERN)) / greatest(size, lit(1))
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources_df = docs.select(_source_key()).distinct()
    weight = get(
        lit([float(weight) for weight in cycle]),
        ((col("no") - 1) % len(cycle)).cast("int"),
    )
    numbered_df = apply_global_window(sources_df, ["pool"], make_row_numberer("no"))
    return numbered_df.select(
        decode_null_safe_key(col("pool")).alias("source"), weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Callable[[Column], Column] = prose_quality,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (``doc_id``, ``source``, ``text``) the mix includes.

    The budget is ``budget_share`` of the total word count, split by ``weights`` (``source``, ``weight``). Each target
    is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources.
    ``quality`` computes a document's sampling weight from its word count and may reference any of its columns.

    Each output row has ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, ``copies`` and
    the number of words ``taken``. Documents are never split, so a source ends within half a document of its target.

    Null sources are grouped as one source. Sources without a positive weight get no budget. A null or empty text has
    size 0 and is never selected. Documents with a null, NaN or non-positive quality are sampled last. Duplicate rows
    are separate documents with the same sampling key, and rows with a null id are keyed by their text. Texts are
    never truncated. Other columns are ignored regardless of their names, and empty input produces empty output.
    """
    allocated_df = _allocate_documents(
        docs.select("doc_id", *_sampling_columns(quality, seed)),
        weights,
        budget_share,
        max_epochs,
    )
    source = decode_null_safe_key(col("pool")).alias("source")
    copies = _copy_count(col("selected")).alias("copies")
    plan_df = allocated_df.select(
        "doc_id", source, "size", "source_size", "target", copies
    )
    return plan_df.withColumn("taken", col("copies") * col("size"))


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Callable[[Column], Column] = prose_quality,
    seed: int = 0,
) -> DataFrame:
    """Replicate the rows of ``docs`` according to :func:`plan_mix`, adding a 1-based ``epoch`` to each copy.

    Texts are shuffled only if the per-source cutoff table is too large to broadcast. An existing ``epoch`` column
    is overwritten and all other columns are preserved. If the cutoff falls among rows that tie on key, id and size,
    such as duplicates, they are numbered and only as many as fit the budget are selected.
    Other edge cases are handled as in :func:`plan_mix`.
    """
    allocated_df = _allocate_documents(
        docs.select("doc_id", *_sampling_columns(quality, seed)),
        weights,
        budget_share,
        max_epochs,
    )
    sort_key = struct(*_SAMPLING_ORDER)
    tie_counts_df = allocated_df.groupBy(
        "pool", "stratum", "epochs", sort_key.alias("last_taken")
    ).agg(count_if("selected").alias("taken"), count("*").alias("tied"))
    cutoff = F.max(when(col("taken") > 0, struct("last_taken", "taken", "tied"))).alias(
        "last"
    )
    cutoffs_df = scratch_table(
        tie_counts_df.groupBy("pool", "epochs")
        .agg(cutoff)
        .select("pool", "epochs", "last.*")
    )
    keyed_df = docs.select(
        struct("*").alias("doc"), "doc_id", *_sampling_columns(quality, seed)
    ).withColumn("key", _log_sampling_key())
    joined_df = join_lookup(
        keyed_df,
        cutoffs_df,
        ["pool"],
        hot=HotKeys(docs.select(_source_key()), ["pool"]),
    )
    copies = _copy_count(coalesce(sort_key <= col("last_taken"), lit(False)))
    if cutoffs_df.filter("taken < tied").isEmpty():
        return _explode_epochs(joined_df, copies)
    is_cutoff_tie = (
        (sort_key == col("last_taken")) & (col("taken") < col("tied"))
    ).eqNullSafe(True)
    tied_df = scratch_table(
        joined_df.filter(is_cutoff_tie).withColumn("version", xxhash64(to_json("doc")))
    )
    numbered_df = apply_group_window(
        tied_df, ["pool"], ["version"], make_row_numberer("place")
    )
    tied_copies_df = _explode_epochs(
        numbered_df, _copy_count(col("place") <= col("taken"))
    )
    return _explode_epochs(joined_df.filter(~is_cutoff_tie), copies).union(
        tied_copies_df
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a stored or edited ``plan``. Unlike :func:`mix_documents`, this joins all texts to the plan by id.

    An existing ``epoch`` column is overwritten. Rows with a null id are dropped, and rows that share an id
    all get the maximum ``copies`` planned for that id.
    """
    copies_df = (
        plan.filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    )
    joined_df = docs.select("doc_id", struct("*").alias("doc")).join(
        copies_df.hint("shuffle_hash"), "doc_id"
    )
    return _explode_epochs(joined_df, col("copies"))


def _source_key() -> Column:
    return null_safe_key(col("source")).alias("pool")


def _sampling_columns(quality: Callable[[Column], Column], seed: int) -> list[Column]:
    """Return the source key (``pool``), seeded hash (``lot``), ``size`` and ``quality``, counting words only once."""
    id_hash, text_hash = (xxhash64(name, lit(seed)) for name in ("doc_id", "text"))
    doc_hash = (
        when(col("doc_id").isNotNull(), id_hash).otherwise(text_hash).alias("lot")
    )
    size = zeroifnull(regexp_count("text", lit(WORD))).cast("long")
    metrics = transform(
        array(size),
        lambda words: struct(words.alias("size"), quality(words).alias("quality")),
    )
    return [_source_key(), doc_hash, inline(metrics)]


def _allocate_documents(
    metrics_df: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each document's ``key``, its source's target and full ``epochs``, and ``selected`` for one extra copy."""
    keyed_df = metrics_df.select(
        "doc_id", "pool", "size", _log_sampling_key().alias("key")
    )
    # Range-partition each source by key into strata. The largest holds about a third of an evenly sized partition.
    keyed_df = scratch_table(
        keyed_df.withColumn(
            "stratum", floor(col("key") * get_shuffle_partitions(keyed_df.sparkSession))
        )
    )

    strata_df = keyed_df.groupBy("pool", "stratum").agg(F.sum("size").alias("words"))
    targets_df = _compute_source_targets(keyed_df, weights, budget_share, max_epochs)
    strata_df = strata_df.withColumn(
        "before",
        _exclusive_running_sum("words", Window.partitionBy("pool").orderBy("stratum")),
    )
    joined_df = join_lookup(
        keyed_df,
        scratch_table(strata_df.join(targets_df, "pool")),
        ["pool", "stratum"],
        "inner",
    )

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    by_stratum = Window.partitionBy("pool", "stratum").orderBy(*_SAMPLING_ORDER)
    epochs = zeroifnull(floor(try_divide(target, source_size)))
    selected = (
        col("before") + _exclusive_running_sum("size", by_stratum) + size / 2
        <= target - epochs * source_size
    )
    return joined_df.withColumns({"epochs": epochs, "selected": selected})


def _copy_count(selected: Column) -> Column:
    return (
        when(col("size") > 0, col("epochs") + selected.cast("long"))
        .otherwise(0)
        .cast("int")
    )


def _explode_epochs(df: DataFrame, copies: Column) -> DataFrame:
    exploded_df = df.select(
        "doc", explode(when(copies > 0, sequence(lit(1), copies))).alias("epoch")
    )
    return exploded_df.select(
        col("doc").withField("epoch", col("epoch")).alias("doc")
    ).select("doc.*")


def _compute_source_targets(
    keyed_df: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute ``source_size`` and ``target`` for each source (``pool``) by water-filling.

    Each target is the source's weight times a common water level, limited to its cap. Sources reach their caps
    in ascending order of cap / weight. Treating a source as the first uncapped one gives a lower bound on the
    level. The bound is exact for one of the sources, so the level is the maximum of these bounds.
    """
    weights_df = weights.filter((col("weight") > 0) & ~isnan("weight"))
    weights_df = weights_df.groupBy(_source_key()).agg(F.max("weight").alias("weight"))
    sizes_df = keyed_df.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources_df = scratch_table(
        sizes_df.join(weights_df, "pool", "left").withColumn(
            "cap", col("source_size") * max_epochs
        )
    )
    total_words, total_weight = sources_df.agg(
        *(zeroifnull(F.sum(name)) for name in ("source_size", "weight"))
    ).first()

    cap, weight = col("cap"), col("weight")
    cumulative_df = apply_global_window(
        sources_df.dropna(subset="weight"),
        [cap / weight, "pool"],
        lambda df, window: window.running_sums(df, caps=cap, weights=weight),
    )
    words_left = total_words * budget_share - (col("caps") - cap)
    weight_left = total_weight - col("weights") + weight
    level = (
        cumulative_df.agg(F.max(words_left / greatest(weight_left, weight))).first()[0]
        or 0.0
    )
    return sources_df.select(
        "pool",
        "source_size",
        least(cap, zeroifnull(weight) * float(level)).alias("target"),
    )


def _log_sampling_key() -> Column:
    """Return the log of the sampling key, which is an exponential variate divided by the document's quality."""
    uniform = (shiftrightunsigned("lot", 12) + 0.5) / float(1 << 52)
    quality = greatest(
        nanvl(col("quality").cast("double"), lit(0.0)), lit(_MIN_QUALITY)
    )
    return log(-log(uniform)) - log(least(quality, lit(1 / _MIN_QUALITY)))


def _exclusive_running_sum(column: str, window: Window) -> Column:
    return zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
