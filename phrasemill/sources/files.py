"""List a folder's files as a DataFrame, and write DataFrame rows as individual files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from phrasemill.functions.expressions import ColumnOrName
from phrasemill.sources.filesystem import HadoopPath


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of each data file under ``folder`` without opening it.

    Marker and checksum files are excluded. A scan also skips empty files, so the paths come from
    Spark's file index and only the sizes from the scan.
    """
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    file_sizes = scan.select(
        normalize_file_uri("_metadata.file_path").alias("path"), "length"
    )
    # Build the DataFrame in the JVM to avoid transferring the file index to Python.
    jvm_paths = spark._jvm.scala.Predef.genericWrapArray(
        scan._jdf.inputFiles()
    ).toList()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    file_index = DataFrame(
        spark._jsparkSession.createDataset(jvm_paths, encoder).toDF(), spark
    )
    paths = file_index.select(normalize_file_uri("value").alias("path"))
    return paths.join(file_sizes, "path", "left").fillna(0, ["length"])


def unpack_files(files: DataFrame, name: Column, content: Column, folder: str) -> None:
    """Write each row's ``content`` to the file ``name`` in ``folder``, byte for byte.

    Spark's text writer would append a newline, so tasks write through Arrow's file systems.
    Each file is written to a temporary path and renamed once complete, which makes it safe both
    to retry a task and to have a stream watch the folder.
    """
    location = HadoopPath(files.sparkSession, folder)
    location.create_folder()
    uri = re.sub(r"^s3[an]:", "s3:", location.uri())

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_name, data in zip(*batch.columns):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(data.as_buffer())
                filesystem.move(temp_path, f"{root}/{file_name.as_py()}")
            yield batch.select(["name"])

    payloads = files.select(name.alias("name"), content.cast("binary").alias("data"))
    payloads.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def normalize_file_uri(path: ColumnOrName) -> Column:
    """Normalize ``file:///x`` to ``file:/x``, since Spark uses both forms."""
    return regexp_replace(path, r"\A(\w+):///", "$1:/")
