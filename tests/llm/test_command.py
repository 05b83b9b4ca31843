"""Test the corpus query CLI in-process."""

import pytest

from goose_egg.llm.__main__ import main
from goose_egg.llm.queries import PSEUDONYM_KEY_SETTING
from tests.support import read_dicts


def test_query_writes_one_row_per_document(spark, sample_dir, tmp_path):
    main(["quality_verdicts", sample_dir, str(tmp_path / "verdicts.parquet")])
    assert len(read_dicts(tmp_path, "verdicts")) == len(
        read_dicts(sample_dir, "documents")
    )


def test_pseudonymization_exits_without_output_when_key_is_missing(
    spark, sample_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(["pseudonymized_texts", sample_dir, str(tmp_path / "texts.parquet")])
    assert PSEUDONYM_KEY_SETTING in capsys.readouterr().err
    assert not (tmp_path / "texts.parquet").exists()
