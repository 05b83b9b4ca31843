"""Upsert fetched games into the history table. Rows are replaced per game key, not per game."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, max_by, when

from goose_egg.operators.games import normalize_first_inning
from goose_egg.operators.key_filter import KeyBloomFilter
from goose_egg.operators.skew import HOT_KEY_MIN_ROWS, PrecountedHotKeys, join_lookup
from goose_egg.schemas import GAME_COLUMNS, GAME_KEY
from goose_egg.session import fits_broadcast, scratch_table

# Row checksum, null unless the row came from a complete batch. A game key's digest is the sum over its rows.
DIGEST_COLUMN = "_digest"

# If single-row keys make up at most this fraction of a batch, join them rather than scan the batch a second time.
_SEPARATE_JOIN_FRACTION = 1 / 3


def to_history_schema(games: DataFrame) -> DataFrame:
    """Convert games to the history schema: ``fetch_id``, the game columns and ``yrfi``.

    ``fetch_id`` is null for games that did not come from a fetch. Any fetch overwrites those rows.
    """
    input_columns = games.columns
    fetch_id = (
        col("fetch_id")
        if "fetch_id" in input_columns
        else lit(None).cast("long").alias("fetch_id")
    )
    return normalize_first_inning(
        games.select(
            fetch_id, *(name for name in GAME_COLUMNS if name in input_columns)
        )
    )


def exclude_fetched_keys(
    history: DataFrame,
    fetched: DataFrame,
    *,
    distinct: bool = False,
    set_aside: bool = False,
) -> DataFrame:
    """Return the history rows whose game key is not in ``fetched``.

    The keys are read several times. Set ``distinct`` if they are already unique to avoid a shuffle on each read.
    For ``set_aside``, see :meth:`KeyBloomFilter.drop`.
    """
    keys = fetched.select(*GAME_KEY)
    return KeyBloomFilter(keys if distinct else keys.distinct()).drop(
        history, set_aside=set_aside
    )


def get_latest_fetch_ids(games: DataFrame) -> DataFrame:
    """Return a scratch table with the latest fetch id of each fetched game key, in the ``newest`` column."""
    fetched = games.filter(col("fetch_id").isNotNull())
    return scratch_table(
        fetched.groupBy(*GAME_KEY).agg(F.max("fetch_id").alias("newest"))
    )


def get_latest_fetch_rows(
    games: DataFrame, newest: DataFrame | None = None
) -> DataFrame:
    """Return the rows with the highest ``fetch_id`` per game key, or all rows of a key that was never fetched.

    Doubleheaders and duplicate rows are therefore preserved. Uses a join rather than a window so that a
    skewed key is not processed by a single task. Keys that were never fetched bypass the join.

    If the unfetched rows were already set aside for the result of :func:`get_latest_fetch_ids`, pass that result
    as ``newest`` to avoid recomputing it and filtering by it again.
    """
    fetched = games.filter(col("fetch_id").isNotNull())
    set_aside = newest is not None
    newest = newest if set_aside else get_latest_fetch_ids(games)
    latest_rows = join_lookup(fetched, newest, GAME_KEY).filter(
        col("fetch_id").eqNullSafe(col("newest"))
    )
    unfetched = exclude_fetched_keys(
        games.filter(col("fetch_id").isNull()),
        newest,
        distinct=True,
        set_aside=set_aside,
    )
    return latest_rows.select(*games.columns).unionByName(unfetched)


def with_digest(batch: DataFrame, rank: Column) -> DataFrame:
    """Add the digest column, which is null where ``rank`` is null."""
    return batch.withColumn(DIGEST_COLUMN, _single_row_digest(batch, rank))


def get_best_candidates(
    batch: DataFrame, rank: Column, *, digests: bool = True
) -> DataFrame:
    """Return each game key's highest ``rank`` (such as the fetch id) and its row count across all ranks (``_rows``).

    :func:`filter_changed_candidates` also needs the digest and count of the top-ranked rows. With ``digests=False``
    those are omitted, so only the key and rank are read and a single shuffle is enough.
    """
    if not digests:
        return _aggregate_candidates(_to_row_candidates(batch, rank))
    rank_aggs = [
        F.sum(F.hash(*batch.columns)).alias(DIGEST_COLUMN),
        count("*").alias("_rows"),
    ]
    best_aggs = [
        max_by(DIGEST_COLUMN, "_rank").alias(DIGEST_COLUMN),
        max_by("_rows", "_rank").alias("_best_rows"),
    ]
    return _aggregate_candidates(
        batch.groupBy(*GAME_KEY, rank.alias("_rank")).agg(*rank_aggs), *best_aggs
    )


def extend_candidates(
    candidates: DataFrame, rows: DataFrame, rank: Column
) -> DataFrame:
    """Update a :func:`get_best_candidates` result (without digests) with ``rows`` appended to its batch."""
    return _aggregate_candidates(candidates.unionByName(_to_row_candidates(rows, rank)))


def filter_changed_candidates(
    candidates: DataFrame, history: DataFrame, rank: Column
) -> DataFrame:
    """Keep candidates that would change the history: a new key, a higher rank, or equal rank with different rows."""
    digest = (
        col(DIGEST_COLUMN)
        if DIGEST_COLUMN in history.columns
        else lit(None).cast("long")
    )
    aggregates = [
        F.max(rank).alias("held"),
        F.sum(digest).alias("held_digest"),
        count("*").alias("held_rows"),
    ]
    existing = history.filter(rank.isNotNull()).groupBy(*GAME_KEY).agg(*aggregates)
    rows_match = f"{DIGEST_COLUMN} <=> held_digest AND _best_rows = held_rows"
    is_changed = f"held IS NULL OR _rank > held OR _rank = held AND NOT ({rows_match})"
    return (
        candidates.join(existing, GAME_KEY, "left")
        .filter(is_changed)
        .select(*candidates.columns)
    )


def filter_multi_row_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose key has multiple rows, since only those need ranking or aggregation."""
    return candidates.filter("_rows > 1")


def get_candidate_rows(
    batch: DataFrame,
    candidates: DataFrame,
    rank: Column,
    *,
    complete: bool = False,
    even: bool = False,
) -> DataFrame:
    """Return the batch rows that match ``candidates``, with their digest.

    Set ``complete`` if the candidates include every multi-row key (see :func:`filter_multi_row_candidates`).
    An unmatched row is then the only row for its key and is kept, and the candidates' row counts identify the
    hot keys. Set ``even`` to skip hot key detection when the keys are known not to be skewed.
    """
    key_counts = candidates.limit(0) if even else candidates
    how, hot_keys = (
        ("left", PrecountedHotKeys(key_counts, GAME_KEY, "_rows"))
        if complete
        else ("inner", None)
    )
    selected = join_lookup(batch, candidates, GAME_KEY, how, hot_keys).filter(
        isnull("_rows") | rank.eqNullSafe(col("_rank"))
    )
    return with_digest(selected.select(*batch.columns), rank)


def best_rows(
    batch: DataFrame, candidates: DataFrame, rank: Column, *, shared: bool = False
) -> DataFrame:
    """Return the top-ranked rows of each game key with their digest, given the batch's :func:`get_best_candidates`.

    When many keys have a single row, a second scan picks up those rows without shuffling them.
    Only multi-row candidates are required. Set ``shared`` if the input already comes from
    :func:`filter_multi_row_candidates` to avoid materializing it again.
    """
    rows, metrics = batch.dropna(subset=GAME_KEY), {}
    if not (shared or fits_broadcast(candidates)):
        has_few_singletons = (
            count_if(col("_rows") == 1) <= _SEPARATE_JOIN_FRACTION * F.sum("_rows")
        ).alias("few_alone")
        observation = Observation()
        has_no_hot_keys = (F.max("_rows") <= HOT_KEY_MIN_ROWS).alias("even")
        candidates = scratch_table(
            filter_multi_row_candidates(
                candidates.observe(observation, has_few_singletons, has_no_hot_keys)
            )
        )
        metrics = observation.get
    if metrics.get("few_alone") or fits_broadcast(candidates):
        return get_candidate_rows(
            rows, candidates, rank, complete=True, even=bool(metrics.get("even"))
        )
    might_match = KeyBloomFilter(candidates.select(*GAME_KEY)).passes(rows)
    singleton_rows = with_digest(rows.filter(~might_match.eqNullSafe(True)), rank)
    return get_candidate_rows(
        rows.filter(might_match), candidates, rank, complete=True
    ).unionByName(singleton_rows)


def upsert_games(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert complete fetches into the history. Both inputs must have the schema from :func:`to_history_schema`.

    A key's latest fetch in ``batch`` replaces all of its stored rows, unless those came from a later
    fetch. A fetch with the same id also replaces them, so reapplying a batch is idempotent.
    """
    rank = col("fetch_id")
    changed = filter_changed_candidates(get_best_candidates(batch, rank), history, rank)
    return exclude_fetched_keys(history, changed).unionByName(
        get_candidate_rows(batch, changed, rank).drop(DIGEST_COLUMN)
    )


def upsert_streamed_games(
    history: DataFrame, micro_batch: DataFrame, newest: DataFrame | None = None
) -> DataFrame:
    """Streaming variant of :func:`upsert_games`, where the rows of one fetch accumulate across micro-batches."""
    return get_latest_fetch_rows(
        history.unionByName(micro_batch, allowMissingColumns=True), newest
    )


def _to_row_candidates(batch: DataFrame, rank: Column) -> DataFrame:
    return batch.select(*GAME_KEY, rank.alias("_rank"), lit(1).alias("_rows"))


def _aggregate_candidates(candidates: DataFrame, *extra_aggs: Column) -> DataFrame:
    return candidates.groupBy(*GAME_KEY).agg(
        F.max("_rank").alias("_rank"), F.sum("_rows").alias("_rows"), *extra_aggs
    )


def _single_row_digest(batch: DataFrame, rank: Column) -> Column:
    """Return the digest that :func:`get_best_candidates` computes for a single-row key."""
    return when(rank.isNotNull(), F.hash(*batch.columns).cast("long"))
