"""Read CSV exports of posts, which have a header, doubled-quote escaping and multiline fields.

These files are not splittable, so the file is the unit of parallelism. Each is parsed as a stream
of records, regardless of size. Line endings may be LF or CRLF, even mixed within one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from phrasemill.functions.expressions import ColumnOrName, as_column, quoted_column
from phrasemill.sources.files import unpack_files
from phrasemill.sources.filesystem import HadoopPath
from phrasemill.sources.schemas import POST_COLUMNS, POST_TYPES, require_columns
from phrasemill.sources.tables import FILES_NEVER_EXPIRE

CSV_DIALECT = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_MISSHAPEN = "_misshapen"
_FILE = "_file"
_SOURCE = "_source"
_RECORD_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "columnNameOfCorruptRecord": _MISSHAPEN,
}

# Spark keeps a record's raw text only if its field count differs from the schema's.
_PLACEHOLDER_FIELDS = tuple(f"field{i}" for i in range(251))


def unpack_exports(exports: DataFrame, folder: str) -> str:
    """Write each ``(file_id, content)`` row to ``<folder>/<file_id>.csv`` and return ``folder``."""
    unpack_files(exports, format_string("%d.csv", "file_id"), col("content"), folder)
    return folder


def parse_export_id(path: ColumnOrName) -> Column:
    """Extract the id from a path ending in ``<file_id>.csv``; return null for any other path."""
    return regexp_extract(path, r"/(-?\d+)\.csv\z", 1).try_cast("long")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files in the export dialect without validation, padding short records with nulls.

    Without a schema, column names come from the header and types from ``infer_types``, so
    timestamps and booleans remain strings.
    """
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (
        parsed_schema.names
        if parsed_schema
        else spark.read.csv(path, **CSV_DIALECT).columns
    )
    df = _read_records(spark.read, path, columns).drop(_MISSHAPEN, _FILE, _SOURCE)
    if parsed_schema:
        types = {field.name: field.dataType for field in parsed_schema}
    else:
        types = dict(infer_types(df).select("column_name", "inferred_type").collect())
    return df.withColumns(
        {name: quoted_column(name).try_cast(types[name]) for name in columns}
    )


def read_fields(
    spark: SparkSession, path: str, columns: Sequence[str] = POST_COLUMNS
) -> DataFrame:
    """Read ``columns`` as strings, dropping records with the wrong field count."""
    records = _read_records(spark.read, path, columns)
    return records.where(~col(_MISSHAPEN)).drop(_MISSHAPEN, _FILE, _SOURCE)


def read_split_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records in file order, including headers, as ``file, raw_text, fields``."""
    records = _with_fields(_read_raw_records(spark.read, path, header=False))
    unquoted = records.select(_FILE, _SOURCE, transform("fields", _unquote))
    return unquoted.toDF("file", "raw_text", "fields")


def read_post_records(spark: SparkSession, path: str) -> DataFrame:
    """Read, validate and cast every record of the exports at ``path``.

    The columns are ``file``, ``is_valid``, the post columns, ``problem`` and ``raw_text``. Valid
    records populate the post columns, and invalid ones populate the last two instead. The read
    fails if a file's header does not match the post columns.
    """
    return _validate_records(_read_records(spark.read, path, POST_COLUMNS))


def read_valid_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the post columns of valid records, allowing extra columns and any column order.

    All files must have the same header. If it lacks ``post_id``, unique ids are generated.
    """
    header = (
        spark.read.csv(path, **CSV_DIALECT) if HadoopPath(spark, path).size() else None
    )
    if header is not None:
        require_columns(header, dict.fromkeys(POST_COLUMNS[1:], StringType), path)
    records = _read_records(
        spark.read, path, POST_COLUMNS if header is None else header.columns
    )
    if "post_id" not in records.columns:
        records = records.withColumn(
            "post_id", monotonically_increasing_id().cast("string")
        )
    return _validate_records(records).where("is_valid").select(*POST_COLUMNS)


def stream_post_records(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files that land in a folder, with the same output as ``read_post_records``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=FILES_NEVER_EXPIRE
    )
    return _validate_records(_read_records(reader, path, POST_COLUMNS))


def infer_value_type(value: ColumnOrName) -> Column:
    """Return the narrowest of ``INFERRED_TYPES`` that fits a string, or null for null input."""
    value = as_column(value)
    return (
        when(~value.rlike(_DECIMAL_PATTERN), "string")
        .when(parse_integer(value, "int").isNotNull(), "int")
        .when(parse_integer(value, "bigint").isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each string column, and count its values by type.

    The counts show whether a wide type is typical of the column or caused by a few outliers.
    """
    value_types = df.select(
        *(infer_value_type(quoted_column(name)).alias(name) for name in df.columns)
    )

    def profile_column(pos: int, name: str) -> Column:
        return struct(
            lit(pos).alias("pos"),
            lit(name).alias("column_name"),
            count_if(quoted_column(name).isNull()).alias("n_null"),
            *(
                count_if(quoted_column(name) == dtype).alias(f"n_{dtype}")
                for dtype in INFERRED_TYPES
            ),
        )

    profiles = array(
        *(profile_column(pos, name) for pos, name in enumerate(df.columns, start=1))
    )
    widest_first = [
        when(col(f"n_{dtype}") > 0, dtype) for dtype in reversed(INFERRED_TYPES)
    ]
    inferred_type = coalesce(*widest_first, lit("string")).alias("inferred_type")
    count_cols = ["n_null", *(f"n_{dtype}" for dtype in INFERRED_TYPES)]
    column_stats = value_types.agg(profiles.alias("profiles")).select(
        inline("profiles")
    )
    return column_stats.select("pos", "column_name", inferred_type, *count_cols)


def _read_records(
    reader: DataFrameReader | DataStreamReader, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read each record's file, raw text and fields, flagging those with the wrong field count."""
    raw_records = _read_raw_records(reader, path, header=True)

    # This read adds no rows. It makes Spark validate each header against the expected columns.
    strict_options = {
        **_RECORD_OPTIONS,
        "enforceSchema": False,
        "ignoreTrailingWhiteSpace": True,
    }
    strict_df = reader.csv(
        path, _string_schema([name.rstrip() for name in columns]), **strict_options
    )
    first_col = quoted_column(strict_df.columns[0])
    header_check = strict_df.where(length(first_col) < 0).select(
        "_metadata.file_path", first_col
    )

    records = _with_fields(raw_records.union(header_check))
    values = (_unquote(get("fields", i)).alias(name) for i, name in enumerate(columns))
    is_malformed = (size("fields") != len(columns)).alias(_MISSHAPEN)
    return records.select(_FILE, _SOURCE, is_malformed, *values)


def _read_raw_records(
    reader: DataFrameReader | DataStreamReader, path: str, header: bool
) -> DataFrame:
    """Read each record's file and raw text, skipping each file's first record if ``header``."""
    raw_df = reader.csv(
        path,
        _string_schema(_PLACEHOLDER_FIELDS),
        **_RECORD_OPTIONS | {"header": header},
    )
    raw_text = btrim(coalesce(_MISSHAPEN, _PLACEHOLDER_FIELDS[0]), lit("\r\n"))
    file = col("_metadata.file_path").alias(_FILE)
    return raw_df.select(file, raw_text.alias(_SOURCE)).where(col(_SOURCE) != "")


def _with_fields(raw_records: DataFrame) -> DataFrame:
    # Avoid ``from_csv``, which treats U+FFFF in a field as a line ending.
    fields = regexp_extract_all(concat(lit(","), _SOURCE), lit(_FIELD_PATTERN), 1)
    # Wrap in a generator so that Spark does not re-evaluate the regex for each reference.
    return raw_records.select("*", explode(array(fields)).alias("fields"))


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)


def _string_schema(columns: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in (*columns, _MISSHAPEN)]
    )


def parse_integer(value: Column, data_type: str) -> Column:
    """Parse an optionally signed integer, returning null for other text or on overflow."""
    return when(value.rlike(_INTEGER_PATTERN), value.try_cast(data_type))


def _validate_records(records: DataFrame) -> DataFrame:
    numeric_types = {
        name: dtype for name, dtype in POST_TYPES.items() if dtype != "string"
    }
    values = {name: col(name) for name in POST_COLUMNS}
    values.update(
        {name: parse_integer(col(name), dtype) for name, dtype in numeric_types.items()}
    )

    problem = when(col(_MISSHAPEN), "wrong_field_count")
    problem = problem.when(isnull("post_id"), "no_post_id")
    for name in numeric_types:
        problem = problem.when(isnotnull(name) & values[name].isNull(), f"bad_{name}")
    is_valid = isnull("problem")
    return records.withColumn("problem", problem).select(
        col(_FILE).alias("file"),
        is_valid.alias("is_valid"),
        *(when(is_valid, value).alias(name) for name, value in values.items()),
        "problem",
        when(~is_valid, col(_SOURCE)).alias("raw_text"),
    )
