"""Streaming ingestion of many small exports does not launch one task per file."""

from phrasemill.plans.exports import stream_csv_ingest
from phrasemill.sources.schemas import POST_COLUMNS
from tests.costs import measured


def test_small_files_are_batched_into_fewer_tasks(spark, tmp_path):
    # Synthetic exports with one record each.
    n_files, header = 400, ",".join(POST_COLUMNS)
    files = [
        (file_id, f"{header}\n{file_id},a,hello,,False,1,2\n")
        for file_id in range(n_files)
    ]
    exports = spark.createDataFrame(files, "file_id long, content string")
    exports.write.parquet(str(tmp_path / "post_exports.parquet"))
    with measured(spark) as metrics:
        ingested_df = stream_csv_ingest(spark, str(tmp_path))
    assert sorted(row.post_id for row in ingested_df.collect()) == list(range(n_files))
    assert metrics["tasks"] < n_files
