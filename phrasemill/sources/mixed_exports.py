"""Read CSV exports whose columns and column order vary from file to file."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    col,
    get,
    isnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from phrasemill.operators.joins import join_dimension
from phrasemill.operators.ranking import number_rows
from phrasemill.sources.exports import (
    parse_export_id,
    parse_integer,
    read_split_records,
)
from phrasemill.sources.files import list_files, normalize_file_uri
from phrasemill.sources.schemas import POST_COLUMNS, POST_TYPES
from phrasemill.workspace import materialize_as_table

REQUIRED_COLUMNS = POST_COLUMNS[1:]


class MixedExports(NamedTuple):
    """The valid records, quarantined records and skipped files of an export folder."""

    accepted: DataFrame
    quarantine: DataFrame
    skipped_files: DataFrame


def read_by_header(spark: SparkSession, path: str) -> MixedExports:
    """Read each file at ``path`` once, resolving ``REQUIRED_COLUMNS`` from its own header.

    Accepted records have those columns, ``file``, an ``other_columns`` map, and a consecutive
    ``row_id`` ordered by export id, then file path, then position in the file. A file is skipped
    unless its header contains each required column exactly once.
    """
    # Files are never split, so these ids increase in record order within each file.
    position_cols = {
        "file": normalize_file_uri("file"),
        "place": monotonically_increasing_id(),
    }
    records = materialize_as_table(
        read_split_records(spark, path).withColumns(position_cols)
    )
    header_positions = records.groupBy("file").agg(F.min("place").alias("place"))
    headers = materialize_as_table(
        records.join(header_positions.select("place"), "place", "semi")
    )

    required_fields = sort_array(
        F.filter("fields", lambda name: name.isin(*REQUIRED_COLUMNS))
    )
    valid_headers = headers.where(required_fields == lit(sorted(REQUIRED_COLUMNS)))
    layouts = valid_headers.selectExpr(
        "file", "place AS header_place", "fields AS names"
    )
    layouts = layouts.withColumn("others", _extra_column_positions())
    validated = _validate_records(
        join_dimension(records, layouts, "file").where("place > header_place")
    )

    valid_records = validated.where("problem IS NULL").drop("problem", "raw_text")
    numbered = number_rows(
        valid_records, [parse_export_id("file"), "file", "place"], "row_id"
    )
    files = list_files(spark, path).select(col("path").alias("file"))
    skipped_files = files.join(valid_headers, "file", "anti").join(
        headers, "file", "left"
    )
    skip_reason = (
        when(isnull("raw_text"), "empty_file").otherwise("bad_header").alias("problem")
    )
    return MixedExports(
        numbered.select("row_id", "file", *REQUIRED_COLUMNS, "other_columns"),
        validated.where("problem IS NOT NULL").select("file", "problem", "raw_text"),
        skipped_files.select("file", skip_reason, "raw_text"),
    )


def _extra_column_positions() -> Column:
    """Return the indices of a header's extra columns, using the first occurrence of each name."""
    extra_names = array_except(array_compact("names"), lit(list(REQUIRED_COLUMNS)))
    return transform(
        extra_names, lambda name: array_position("names", name).cast("int") - 1
    )


def _validate_records(records: DataFrame) -> DataFrame:
    problem = when(size("fields") != size("names"), "wrong_field_count")
    values = []
    for name in REQUIRED_COLUMNS:
        value = field = get("fields", array_position("names", name).cast("int") - 1)
        if POST_TYPES[name] != "string":
            value = parse_integer(field, POST_TYPES[name])
            problem = problem.when(field.isNotNull() & value.isNull(), f"bad_{name}")
        values.append(value.alias(name))
    extra_entries = transform(
        "others", lambda i: struct(get("names", i), get("fields", i))
    )
    return records.select(
        "file",
        "place",
        *values,
        map_from_entries(extra_entries).alias("other_columns"),
        problem.alias("problem"),
        "raw_text",
    )
