"""Cleanup of temporary tables in the shared scratch directory."""

import pytest

from goose_egg.session import (
    run_concurrently,
    scratch_table,
    get_shared_dir,
    temporary_tables,
)
from goose_egg.sources import files
from goose_egg.streaming.runner import run_stream


def list_scratch_tables(spark):
    return {
        name
        for name in files.list_dir(spark, get_shared_dir(spark))
        if name.startswith("table-")
    }


def test_temporary_tables_cleans_up_only_its_own_tables_even_on_error(spark):
    persistent_df = scratch_table(spark.range(3))
    tables_before = list_scratch_tables(spark)
    with temporary_tables(spark):
        outer_df = scratch_table(persistent_df)
        with pytest.raises(LookupError), temporary_tables(spark):
            scratch_table(outer_df)
            run_concurrently(spark, [lambda: scratch_table(outer_df)])
            raise LookupError
        assert len(list_scratch_tables(spark) - tables_before) == 1
        assert outer_df.count() == 3
    assert list_scratch_tables(spark) == tables_before
    assert persistent_df.count() == 3


def test_stream_keeps_output_and_cleans_up_micro_batch_scratch_tables(
    spark, warehouse, tmp_path
):
    spark.range(5).write.parquet(str(tmp_path / "landed"))
    stream = spark.readStream.schema("id long").parquet(str(tmp_path / "landed"))
    table = warehouse.table("numbers")
    tables_before = list_scratch_tables(spark)
    run_stream(
        warehouse,
        "numbers",
        stream,
        lambda df, batch: table.replace(scratch_table(df), batch),
    )
    assert list_scratch_tables(spark) == tables_before
    assert table.read().count() == 5
