"""Queries on the CSV exports, which are stored in ``post_exports`` with one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.jobs.loading import load_posts, load_posts_by_header
from phrasemill.jobs.post_analysis import analyse_posts
from phrasemill.operators.relational import prepend_constant_column, union_all
from phrasemill.session import LISTING_DEFAULTS, temporary_defaults
from phrasemill.sources.exports import (
    parse_export_id,
    infer_types,
    read_csv,
    read_fields,
    unpack_exports,
)
from phrasemill.sources.files import list_files
from phrasemill.sources.schemas import POST_COLUMNS
from phrasemill.sources.tables import DataFolder
from phrasemill.streaming.posts import ExportIngest
from phrasemill.workspace import new_shared_path, scratch_path


def export_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the export files with the paths and sizes reported by the file system."""
    files = list_files(spark, _unpack_to_scratch(DataFolder(spark, folder)))
    return files.select(parse_export_id("path").alias("file_id"), "path", "length")


def exports_with_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Read all export records for exploration, with schema inference and no validation."""
    return read_csv(spark, _unpack_to_scratch(DataFolder(spark, folder)))


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest type of each export column, and count its values by type."""
    return infer_types(
        read_fields(spark, _unpack_to_scratch(DataFolder(spark, folder)))
    )


def posts_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports and return all records, with post columns typed if valid and null if not."""
    source_path = _unpack_to_scratch(DataFolder(spark, folder))
    store = load_posts(spark, source_path, new_shared_path(spark, "posts"))
    accepted = prepend_constant_column(store.read("accepted"), "is_valid", True)
    records = union_all(
        accepted, prepend_constant_column(store.read("quarantine"), "is_valid", False)
    )
    return records.select(
        parse_export_id("file").alias("file_id"), "is_valid", *POST_COLUMNS
    )


def posts_load_by_header(
    spark: SparkSession, folder: str, cache: bool = False
) -> DataFrame:
    """Load each export using its own header, and return ``numbered_posts`` with its row IDs."""
    source_path = _unpack_to_scratch(DataFolder(spark, folder))
    store = load_posts_by_header(
        spark, source_path, new_shared_path(spark, "numbered-posts"), cache=cache
    )
    file_id = parse_export_id("file").alias("file_id")
    return store.read("accepted").select("row_id", file_id, *POST_COLUMNS[1:])


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the exports as a stream and return the deduplicated valid records."""
    source_path = _unpack_to_scratch(DataFolder(spark, folder))
    ingest = ExportIngest(spark, new_shared_path(spark, "ingest"))
    with temporary_defaults(spark, LISTING_DEFAULTS):
        ingest.follow(source_path).awaitTermination()
    return ingest.accepted()


def post_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all post reports from the exports and return the per-author summary."""
    data = DataFolder(spark, folder)
    output_path = new_shared_path(spark, "post-analysis")
    return analyse_posts(
        spark, _unpack_to_scratch(data), output_path, data.stop_words
    ).read("authors")


def _unpack_to_scratch(data: DataFolder) -> str:
    return unpack_exports(
        data.table("post_exports"), scratch_path(data.spark, "exports")
    )
