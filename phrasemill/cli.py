"""Command-line interface for batch jobs, streaming jobs and built-in queries."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from phrasemill.catalog import all_queries
from phrasemill.functions.measures import MIN_POSITIVE_RATING
from phrasemill.functions.text import DEFAULT_NGRAM_SIZE, TextPreprocessor
from phrasemill.jobs.feed_tables import EngagementTable, PostTable, TopPostTable
from phrasemill.jobs.loading import load_posts, load_posts_by_header, load_reviews
from phrasemill.jobs.post_analysis import analyse_loaded_posts, analyse_posts
from phrasemill.jobs.review_analysis import analyse_reviews
from phrasemill.session import build_session
from phrasemill.similarity import MIN_COSINE, ExactSearch, SampledTermSearch
from phrasemill.sources.schemas import POST_FEED_SCHEMA, REVIEWS_SCHEMA
from phrasemill.sources.store import TableStore
from phrasemill.sources.tables import read_stop_words, stream_parquet
from phrasemill.streaming.posts import ExportIngest, TrendingPhrases, start_feed_merge
from phrasemill.streaming.reviews import DailyRatings, LivePhraseCounts

_FEED_TABLES = {
    "posts": PostTable,
    "engagement": EngagementTable,
    "top-posts": TopPostTable,
}
_STREAM_NAMES = (
    "exports",
    "daily-ratings",
    "review-phrases",
    "trending-phrases",
    *_FEED_TABLES,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.summary}")
    else:
        args.run(build_session(args.master), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="phrasemill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, uses_stop_words: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help="the folder to read")
        subparser.add_argument(
            "--output", required=name != "query", help="the folder to write to"
        )
        if uses_stop_words:
            subparser.add_argument(
                "--stop-words", help="a Parquet stop list; English by default"
            )
        return subparser

    add_command("query", _run_query).add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )
    add_command("load-reviews", _load_reviews)
    add_command("load-posts", _load_posts)

    reviews_parser = add_command(
        "analyse-reviews", _analyse_reviews, uses_stop_words=True
    )
    reviews_parser.add_argument(
        "--positive-from", type=float, default=MIN_POSITIVE_RATING
    )
    reviews_parser.add_argument(
        "--words", type=int, default=DEFAULT_NGRAM_SIZE, help="the length of a phrase"
    )

    posts_parser = add_command("analyse-posts", _analyse_posts, uses_stop_words=True)
    posts_parser.add_argument("--min-cosine", type=float, default=MIN_COSINE)
    posts_parser.add_argument(
        "--recall", type=float, default=0.99, help="the search effort; 1 is exact"
    )
    posts_parser.add_argument("--seed", type=int, default=0)
    posts_parser.add_argument(
        "--by-header", action="store_true", help="the files differ in their columns"
    )

    stream_parser = add_command("stream", _run_stream, uses_stop_words=True)
    stream_parser.add_argument("name", choices=_STREAM_NAMES)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory, and show the result or write it as Parquet."""
    result = all_queries()[args.name].run(spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _load_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate Parquet reviews and quarantine invalid records."""
    _print_tables(load_reviews(spark, args.input, args.output))


def _load_posts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV exports into a typed table and quarantine invalid records."""
    _print_tables(load_posts(spark, args.input, args.output))


def _analyse_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the reports on ratings and on the phrases of positive and negative reviews."""
    stop_words = read_stop_words(spark, args.stop_words)
    settings = (stop_words, args.positive_from, args.words)
    _print_tables(analyse_reviews(spark, args.input, args.output, *settings))


def _analyse_posts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the reports on engagement, top posts, top phrases and similar posts."""
    stop_words = read_stop_words(spark, args.stop_words)
    is_exact = args.recall == 1
    search = ExactSearch() if is_exact else SampledTermSearch(args.recall, args.seed)
    settings = (stop_words, args.min_cosine, search)
    if args.by_header:
        loaded = load_posts_by_header(spark, args.input, f"{args.output}/loaded")
        _print_tables(loaded)
        reports = analyse_loaded_posts(
            loaded.read("accepted"), args.output, *settings, "row_id"
        )
    else:
        reports = analyse_posts(spark, args.input, args.output, *settings)
    _print_tables(reports)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream files from a directory into a stored table, resuming from the last checkpoint."""
    stop_words = read_stop_words(spark, args.stop_words)
    if args.name == "exports":
        query = ExportIngest(spark, args.output).follow(args.input, args.every)
    elif args.name == "daily-ratings":
        job = DailyRatings(spark, args.output)
        query = job.follow(
            stream_parquet(spark, args.input, REVIEWS_SCHEMA), args.every
        )
    elif args.name == "review-phrases":
        job = LivePhraseCounts(
            spark, args.output, TextPreprocessor.for_reviews(stop_words)
        )
        query = job.follow(
            stream_parquet(spark, args.input, REVIEWS_SCHEMA), args.every
        )
    elif args.name == "trending-phrases":
        job = TrendingPhrases(
            spark, args.output, TextPreprocessor.for_posts(stop_words)
        )
        query = job.follow(
            stream_parquet(spark, args.input, POST_FEED_SCHEMA), args.every
        )
    else:
        table = _FEED_TABLES[args.name](spark, args.output)
        query = start_feed_merge(
            table, stream_parquet(spark, args.input, POST_FEED_SCHEMA), args.every
        )
    query.awaitTermination()


def _print_tables(store: TableStore) -> None:
    for name in store.names():
        print(f"{name}: {store.location(name)}")
