"""Property-based tests for upserting fetched games into the history."""

from hypothesis import given, settings
from hypothesis import strategies as st

from goose_egg.operators import merge
from goose_egg.session import materialize
from tests import brute_force
from tests.support import assert_same_rows, fetched, frame, game

TEAM_STRATEGY = st.sampled_from(["Owls", "owls"])
CELL_STRATEGY = st.sampled_from(["0", "1.0", "Pending", "X", None])
GAME_STRATEGY = st.builds(
    game,
    st.integers(1, 2),
    st.sampled_from(["2025-04-30", "2025-05-01"]),
    TEAM_STRATEGY,
    TEAM_STRATEGY,
    CELL_STRATEGY,
    CELL_STRATEGY,
)
HISTORY_STRATEGY = st.lists(GAME_STRATEGY, max_size=12)
UPDATES_STRATEGY = st.lists(
    st.builds(fetched, st.integers(-1, 2), GAME_STRATEGY), min_size=4, max_size=20
)

fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def make_history_df(spark, rows):
    return merge.to_history_schema(frame(spark, "boxscore_updates", rows))


@fast_settings
@given(HISTORY_STRATEGY, UPDATES_STRATEGY)
def test_upsert_is_idempotent(spark, history, updates):
    batch = make_history_df(spark, updates)
    merged = materialize(merge.upsert_games(make_history_df(spark, history), batch))
    assert_same_rows(merged, brute_force.upsert_history(history, updates))
    assert_same_rows(merge.upsert_games(merged, batch), merged)


@fast_settings
@given(HISTORY_STRATEGY, UPDATES_STRATEGY, UPDATES_STRATEGY)
def test_incremental_upserts_match_single_batch(
    spark, history, first_batch, second_batch
):
    intermediate = materialize(
        merge.upsert_streamed_games(
            make_history_df(spark, history), make_history_df(spark, first_batch)
        )
    )
    assert_same_rows(
        merge.upsert_streamed_games(intermediate, make_history_df(spark, second_batch)),
        brute_force.upsert_history(history, first_batch + second_batch),
    )
