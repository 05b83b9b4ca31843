"""Run one corpus query from the command line, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from goose_egg.llm import queries
from goose_egg.session import build_session, temporary_tables

QUERIES = (
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.secret_scan,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.cleaned_texts,
    queries.texts_without_boilerplate,
    queries.benchmark_contamination,
    queries.predicted_languages,
    queries.source_mix,
    queries.pseudonymized_texts,
    queries.main_texts,
    queries.spelling_variants,
    queries.hard_negatives,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m goose_egg.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("inputs", help="folder of the corpus tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    spark = build_session()
    if arguments.query is queries.pseudonymized_texts and not spark.conf.get(
        queries.PSEUDONYM_KEY_SETTING, None
    ):
        parser.error(
            f"set {queries.PSEUDONYM_KEY_SETTING}: anyone could undo pseudonyms made with the trial key"
        )
    with temporary_tables(spark):
        arguments.query(spark, arguments.inputs).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
