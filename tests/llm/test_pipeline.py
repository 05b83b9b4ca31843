"""Test that each pipeline stage processes the previous stage's output. The abusive text is synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from goose_egg.session import scratch_table, get_shared_dir
from goose_egg.sources import files
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_documents,
    make_sentence,
)
from tests.support import collect_tuples

FOOTER = "Visit our shop for more."
ITEM_TEXT = make_sentence("item", 30)
TEXTS = [
    f"{make_sentence(0, 60)}\n{FOOTER}",
    f"You are an idiot. {make_sentence(1, 60)}",
    make_sentence(1, 60),
    make_sentence(1, 59),
    FOOTER,
    f"{make_sentence(5, 200_000)} {ITEM_TEXT}\n{FOOTER}",
    None,
    "",
    make_sentence(8, 60),
]
ROWS = [
    {"doc_id": doc_id, "text": text, "source": None if doc_id == 8 else "web"}
    for doc_id, text in enumerate(TEXTS)
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.Table.from_pylist(ROWS, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(pa.table({"doc_id": [0], "toxic": [0]}), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM_TEXT]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_schema(spark, corpus_dir):
    docs = make_documents(
        spark, [*ROWS, ROWS[8], {"doc_id": None, "text": make_sentence(9, 60)}]
    )
    expected_ids = {
        "toxicity": [None, 0, 2, 3, 4, 5, 6, 7, 8, 8],
        "line_dedup": [None, 0, 2, 3, 5, 6, 7, 8, 8],
        "near_dedup": [None, 0, 2, 5, 6, 7, 8],
        "decontamination": [None, 0, 2, 6, 7, 8],
    }
    *filter_stages, (_, mix_sources) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(expected_ids)
    for name, stage in filter_stages:
        filtered_df = scratch_table(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert [
            doc_id for doc_id, in collect_tuples(filtered_df, "doc_id")
        ] == expected_ids[name]
        docs = filtered_df
    assert (collect_by_id(docs)[0]["text"], collect_by_id(docs)[0]["n_chars"]) == (
        make_sentence(0, 60),
        len(make_sentence(0, 60)),
    )
    # The 240-word budget allocates one third to "web" and two thirds to the null source.
    mixed_df = mix_sources(spark, docs, corpus_dir)
    assert collect_tuples(mixed_df, "source", "epoch") == [
        (None, 1),
        (None, 1),
        (None, 2),
        ("web", 1),
    ]


def test_dedup_keeps_one_copy_when_duplicates_are_a_third_of_the_source(
    spark, corpus_dir
):
    docs = make_documents(
        spark, [f"{make_sentence(max(i, 9), 30)}\n{FOOTER}" for i in range(30)]
    )
    for stage in (
        corpus_pipeline.drop_boilerplate_lines,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs = scratch_table(stage(spark, docs, corpus_dir))
    assert collect_tuples(docs, "doc_id", "text") == [
        (i, make_sentence(max(i, 9), 30)) for i in (0, *range(10, 30))
    ]


def test_dedup_keeps_one_of_three_near_duplicates_intact(spark, corpus_dir):
    article = "\n".join(make_sentence(f"line {i}") for i in range(20))
    texts = [
        f"{article}\nEdition {i}." if i < 3 else make_sentence(i, 30)
        for i in range(100)
    ]
    docs = make_documents(spark, [f"{text}\n{FOOTER}" for text in texts])
    for stage in (
        corpus_pipeline.drop_boilerplate_lines,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs = scratch_table(stage(spark, docs, corpus_dir))
    assert collect_tuples(docs, "doc_id", "text") == [
        (i, texts[i]) for i in (0, *range(3, 100))
    ]


def test_full_run_returns_source_mix_and_retains_only_stage_outputs(spark, corpus_dir):
    existing_entries = set(files.list_dir(spark, get_shared_dir(spark)))
    mixed_df = corpus_pipeline.run(spark, corpus_dir)
    new_entries = set(files.list_dir(spark, get_shared_dir(spark))) - existing_entries
    assert sorted(name.split("-")[0] for name in new_entries) == sorted(
        dict(corpus_pipeline.STAGES)
    )
    assert mixed_df.columns == [*DOCUMENTS_SCHEMA.names, "epoch"]
    assert collect_tuples(mixed_df, "source", "epoch") == [
        (None, 1),
        (None, 2),
        ("web", 1),
    ]


@pytest.mark.parametrize(
    "stage",
    dict(corpus_pipeline.STAGES).values(),
    ids=dict(corpus_pipeline.STAGES).keys(),
)
def test_empty_input_produces_empty_output(spark, corpus_dir, stage):
    assert scratch_table(stage(spark, make_documents(spark, []), corpus_dir)).isEmpty()
