"""Tests for cleanup of the intermediate tables written by loops such as block-matrix passes."""

from pathlib import Path
from urllib.parse import urlparse
from phrasemill.workspace import loop_state
from tests.compare import assert_same_rows


def test_loop_state_retains_only_latest_checkpoint(spark):
    def check_files_exist():
        return [Path(urlparse(uri).path).exists() for uri in file_uris]

    with loop_state() as checkpoint:
        df, file_uris = spark.range(3), []
        for _ in range(3):
            df = checkpoint(df.selectExpr("id + 1 AS id"))
            file_uris.append(df.inputFiles()[0])
        assert check_files_exist() == [False, False, True]
        assert_same_rows(df, [(3,), (4,), (5,)])
    assert not any(check_files_exist())
