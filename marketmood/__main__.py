"""Command-line entry point: ``python -m marketmood all --input DIR --output DIR --as-of 2025-01-06``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from marketmood.plans.collection import convert_news_file, salvage_scored_news
from marketmood.plans.forecasting import keep_forecast_ledger
from marketmood.plans.sentiment import rescore_news_archive
from marketmood.schemas import LABELS
from marketmood.session import build_session
from marketmood.stages.collect import CollectionSettings
from marketmood.stages.forecast import NEXT_DAY, SAME_DAY
from marketmood.stages.layout import OutputLayout
from marketmood.stages.runner import STAGES, Run

PROTOCOLS = {"next-day": NEXT_DAY, "same-day": SAME_DAY}
JOBS = {
    "collect": "turn raw prices, news and labeled texts into canonical files",
    "sentiment": "train the classifier and score the collected news",
    "forecast": "tune, fit and judge the return forest",
    "all": "run those of the three stages that have not finished yet",
    "convert": "turn one large news CSV into one JSON array, in the same order",
    "ledger": "score new articles, issue forecasts and settle earlier ones",
    "rescore": "score the stored news archive again with a new classifier",
    "salvage": "save the sound articles of a damaged JSON archive of scored news",
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="marketmood",
        description="Predict stock returns from prices and news.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:<11}{help_text}" for name, help_text in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the raw sources, watchlist and word lists",
    )
    parser.add_argument(
        "--output", required=True, help="folder for collected data, models and reports"
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="stages: the day after the last bar to use",
    )
    parser.add_argument(
        "--protocol",
        choices=PROTOCOLS,
        default="next-day",
        help="which return to predict",
    )
    parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further pattern for publication times",
    )
    parser.add_argument(
        "--post-labels",
        nargs=3,
        choices=LABELS,
        default=LABELS,
        help="the labels of codes 0, 1, 2",
    )
    csv_mode = parser.add_mutually_exclusive_group()
    csv_mode.add_argument(
        "--csv-by-line",
        action="store_true",
        help="one CSV record per line; set damaged ones aside",
    )
    csv_mode.add_argument(
        "--salvage-csv",
        action="store_true",
        help="CSV records may span lines; set damaged ones aside",
    )
    parser.add_argument(
        "--mixed-headers",
        action="store_true",
        help="stages: bind each CSV file by its own header",
    )
    parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="ledger: see only earlier arrivals; give a zone",
    )
    parser.add_argument(
        "--classifier",
        help="ledger, rescore: folder of the saved classifier, if not the input folder",
    )
    args = parser.parse_args(argv)
    if args.job in (*STAGES, "all") and args.as_of is None:
        parser.error(f"{args.job} needs --as-of")
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job, creating a Spark session if none is provided."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketmood").setLevel(logging.INFO)
    spark = spark or build_session()
    io_dirs = (args.input, args.output)
    date_formats = tuple(args.date_format)
    if args.job == "convert":
        convert_news_file(spark, *io_dirs, date_formats)
    elif args.job == "ledger":
        keep_forecast_ledger(
            spark, *io_dirs, args.cutoff, args.classifier, date_formats
        )
    elif args.job == "rescore":
        rescore_news_archive(spark, *io_dirs, args.classifier)
    elif args.job == "salvage":
        salvage_scored_news(spark, *io_dirs)
    else:
        _run_job(spark, args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = CollectionSettings(
        args.as_of,
        date_formats=tuple(args.date_format),
        post_labels=tuple(args.post_labels),
        csv_by_line=args.csv_by_line,
        salvage_csv=args.salvage_csv,
        mixed_headers=args.mixed_headers,
    )
    run = Run(
        spark, args.input, OutputLayout(args.output), settings, PROTOCOLS[args.protocol]
    )
    if args.job == "all":
        run.resume()
    else:
        run.run_stage(args.job)


if __name__ == "__main__":
    main()
