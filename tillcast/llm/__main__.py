"""Command-line entry point: ``python -m tillcast.llm REPORT DATA [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillcast.llm import queries
from tillcast.session import build_session
from tillcast.sources.files import write_table
from tillcast.sources.scratch import scratch_scope

REPORTS = (
    queries.license_scan,
    queries.toxicity,
    queries.quality_classifier,
    queries.quality_rules,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.substring_dedup,
    queries.decontamination,
    queries.sharding,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    help_lines = (
        f"  {name:23}{report.__doc__.splitlines()[0]}"
        for name, report in reports.items()
    )
    parser = argparse.ArgumentParser(
        prog="tillcast.llm",
        description="Prepare a text corpus for training language models.",
        epilog="\n".join(help_lines),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=reports, metavar="REPORT")
    parser.add_argument(
        "data", metavar="DATA", help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", help="a new Parquet folder; default: print the first rows"
    )
    args = parser.parse_args(argv)

    with scratch_scope():
        result = reports[args.report](spark or build_session(), args.data)
        if args.output:
            write_table(result, args.output)
        else:
            result.show(truncate=60)


if __name__ == "__main__":
    main()
