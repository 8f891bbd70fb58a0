"""I/O tests for files, CSV exports, named tables, table stores and the checkpoint directory."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from phrasemill import workspace
from phrasemill.plans import exports as queries
from phrasemill.plans import reviews, updates
from phrasemill.plans.posts import author_posts_by_sql
from phrasemill.session import apply_defaults
from phrasemill.sources import exports, tables
from phrasemill.sources.files import list_files
from phrasemill.sources.schemas import SchemaError
from phrasemill.sources.store import (
    AppendTable,
    UpsertTable,
    TableStore,
    AggregateTable,
)
from tests import odd_tables
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import HEADER


class TestFiles:
    def test_exports_unpack_byte_for_byte(self, spark, odd, tmp_path):
        output_dir = tmp_path / "with space é"
        exports_df = tables.DataFolder(spark, odd.folder).table("post_exports")
        exports.unpack_exports(exports_df, str(output_dir))
        expected = {
            f"{row.file_id}.csv": row.content.encode() for row in exports_df.collect()
        }
        assert {
            path.name: path.read_bytes() for path in output_dir.iterdir()
        } == expected

    def test_list_files_recurses_and_skips_metadata_files(self, spark, tmp_path):
        (tmp_path / "sub folder").mkdir()
        files = {"sub folder/a%": "abc", "b": "", "_SUCCESS": "", ".c.crc": "x"}
        for name, content in files.items():
            (tmp_path / name).write_text(content)
        expected = [
            (f"file:{tmp_path}/sub%20folder/a%25", 3),
            (f"file:{tmp_path}/b", 0),
        ]
        assert_same_rows(list_files(spark, str(tmp_path)), expected)


class TestExports:
    def test_malformed_records_include_error_and_raw_text(self, spark, tmp_path):
        # These synthetic records are intentionally malformed.
        expected_errors = {
            '1,"few\nfields"': "wrong_field_count",
            ',no id," a ""b"", c\\",,False,1,2': "no_post_id",
            "x,a,b,,False,1,2": "bad_post_id",
            "4,a,b,,False,1.2K,2": "bad_retweet_count",
            "5,a,b,,False,1,4294967296": "bad_favorite_count",
            '7,a,"x","",False,"1",z': "bad_favorite_count",
            "#11,a,b,,False,1,2": "bad_post_id",
            ',"a",b,,False,1,2': "no_post_id",
            '"one field"': "wrong_field_count",
            '8,a,"' + 'long ""' * 200_000 + '",,False,1,2,3': "wrong_field_count",
        }
        (tmp_path / "1.csv").write_text("\n".join([HEADER, *expected_errors]))
        records = exports.read_post_records(spark, str(tmp_path))
        assert (
            dict(collect_rows(records.select("raw_text", "problem"))) == expected_errors
        )
        assert records.where("is_valid").count() == 0

    def test_reads_files_with_mixed_line_endings(self, spark, tmp_path):
        contents = [
            f'{HEADER}\n1,a,x,,False,1,2\r\n\r\n2,a,"x\ny",,False,3,"4"\r\n',
            f'{HEADER}\r\n3,b,x,,False,5,\n\n4,b,y,,False,7,"8"\n5,b,z,,True,9,\r\n',
        ]
        files = [
            (file_id, odd_tables.START, content)
            for file_id, content in enumerate(contents)
        ]
        data_dir = odd_tables.write_folder(tmp_path, post_exports=files)
        expected = [
            (1, "a", "x", None, "False", 1, 2),
            (2, "a", "x\ny", None, "False", 3, 4),
            (3, "b", "x", None, "False", 5, None),
            (4, "b", "y", None, "False", 7, 8),
            (5, "b", "z", None, "True", 9, None),
        ]
        assert_same_rows(
            queries.posts_csv_load(spark, data_dir).drop("file_id", "is_valid"),
            expected,
        )
        assert_same_rows(queries.stream_csv_ingest(spark, data_dir), expected)
        assert_same_rows(queries.exports_with_inferred_types(spark, data_dir), expected)
        last_column = queries.csv_type_inference(spark, data_dir).where("pos = 7")
        assert_same_rows(last_column, [(7, "favorite_count", "int", 2, 3, 0, 0, 0)])
        authors = queries.post_analysis_job(spark, data_dir).select("handle", "n_posts")
        assert_same_rows(authors, [("a", 2), ("b", 3)])

    def test_resolves_required_columns_by_name(self, spark, tmp_path):
        header = "lang,favorite_count,text,handle,is_retweet,problem,time,retweet_count"
        (tmp_path / "1.csv").write_text(
            header + "\nen,2,hi,a,False,,t,1" * 2 + "\nen,x,,,,,,"
        )
        posts = exports.read_valid_posts(spark, str(tmp_path))
        assert_same_rows(
            posts, [(post_id, "a", "hi", "t", "False", 1, 2) for post_id in (0, 1)]
        )
        (tmp_path / "1.csv").write_text("handle,text\na,hi")
        with pytest.raises(SchemaError, match="'time' is missing"):
            exports.read_valid_posts(spark, str(tmp_path))

    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    @pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    def test_csv_round_trip_preserves_arbitrary_text(
        self, spark, tmp_path, line_end, quoting
    ):
        rng = random.Random(0)
        fragments = [*'""",,\\\n \t#\'a\0\x0bé👍\uffff', "null", "\\N"]

        def random_text():
            return (
                "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 3, 5, 700])))
                or None
            )

        records = [
            (i, random_text(), random_text(), random_text(), random_text(), -i, None)
            for i in range(2000)
        ]
        with open(tmp_path / "1.csv", "w", newline="") as file:
            writer = csv.writer(file, lineterminator=line_end, quoting=quoting)
            writer.writerows([HEADER.split(","), *records])
        actual = exports.read_post_records(spark, str(tmp_path))
        assert_same_rows(actual.select(HEADER.split(",")), records)

    def test_header_mismatch_raises(self, spark, tmp_path):
        swapped_header = HEADER.replace("handle,text", "text,handle")
        (tmp_path / "1.csv").write_text(swapped_header + "\n1,,,,,,\n")
        with pytest.raises(Exception, match="(?s)1.csv.*header"):
            exports.read_post_records(spark, str(tmp_path)).collect()

    def test_infers_value_types(self, spark):
        values_by_type = {
            "int": ["-2147483648", "+7", "0000000000000000000000007"],
            "bigint": ["2147483648", "-9223372036854775808"],
            "double": ["9223372036854775808", "12.0", "1.", "-.5", "1e3", "1E-400"],
            "string": [
                "1.2K",
                "1,024",
                " 5",
                "5\n",
                ".",
                "-",
                "1e",
                "NaN",
                "1d",
                "True",
                "٣",
            ],
            None: [None],
        }
        rows = [
            (value, dtype)
            for dtype, values in values_by_type.items()
            for value in values
        ]
        values = spark.createDataFrame(rows, "value string, kind string")
        assert_same_rows(
            values.select("value", exports.infer_value_type("value")), rows
        )

    def test_read_csv_infers_schema(self, spark, tmp_path):
        content = 'n,big.id,# of,said\n1,5000000000,1,"a ""b""\nc"\n,1,2.5,True\n'
        (tmp_path / "a.csv").write_text(content)
        df = exports.read_csv(spark, str(tmp_path))
        expected_types = {
            "n": "int",
            "big.id": "bigint",
            "# of": "double",
            "said": "string",
        }
        assert dict(df.dtypes) == expected_types
        assert_same_rows(
            df, [(1, 5_000_000_000, 1.0, 'a "b"\nc'), (None, 1, 2.5, "True")]
        )


class TestTables:
    @pytest.mark.parametrize("author", ["o'quote\"", "", "big "])
    def test_any_handle_can_be_a_sql_parameter(self, spark, odd, author):
        expected = [
            (r["post_id"],) for r in odd.tables.rows("posts") if r["handle"] == author
        ]
        assert_same_rows(
            author_posts_by_sql(spark, odd.folder, author).select("post_id"), expected
        )
        assert spark.table("post_archive").count() == len(odd.tables.rows("posts"))

    def test_loads_stop_words_and_enforces_size_limit(self, spark, odd, monkeypatch):
        assert {"not", "don't", "the"} < set(tables.read_stop_words(spark))
        assert set(tables.DataFolder(spark, odd.folder).stop_words) == set(
            odd_tables.STOP_WORDS
        )
        monkeypatch.setattr(tables, "MAX_STOP_WORDS", 3)
        with pytest.raises(ValueError, match="no stop list"):
            tables.read_stop_words(spark, f"{odd.folder}/stop_words.parquet")

    def test_queries_leave_session_config_unchanged(self, spark, odd):
        session = spark.newSession()
        original_conf = session.conf.getAll
        reviews.rating_histogram(session, odd.folder).collect()
        updates.stream_daily_ratings(session, odd.folder).collect()
        workspace.materialize_as_table(session.range(3))
        assert session.conf.getAll == original_conf

    def test_explicit_config_overrides_defaults(self, spark, configure):
        configure({"spark.sql.autoBroadcastJoinThreshold": "7"})
        assert (
            apply_defaults(spark).conf.get("spark.sql.autoBroadcastJoinThreshold")
            == "7"
        )


class TestStore:
    SCHEMA = "key string, n long"
    KINDS = {
        "log": AppendTable(SCHEMA),
        "last": UpsertTable(SCHEMA, ["key"]),
        "sum": AggregateTable(SCHEMA, ["key"]),
    }

    @pytest.mark.parametrize("compact_after", [2, 99])
    def test_append_upsert_and_aggregate_tables_merge_changes(
        self, spark, tmp_path, compact_after
    ):
        store = TableStore(spark, str(tmp_path), self.KINDS, compact_after)
        assert (store.version(), store.read("sum").count()) == (-1, 0)
        batches = [[("a", 1), (None, 2), ("c", 9)], [("a", -1), ("b", 5)], [(None, 3)]]
        for batch_id, batch in enumerate(batches):
            changes = spark.createDataFrame(batch, self.SCHEMA)
            store.update(dict.fromkeys(self.KINDS, changes), f"b{batch_id}")

        reopened = TableStore(spark, str(tmp_path), self.KINDS, small_bytes=0)
        assert_same_rows(reopened.read("log"), sum(batches, []))
        assert_same_rows(
            reopened.read("last"), [("a", -1), ("b", 5), ("c", 9), (None, 3)]
        )
        assert_same_rows(reopened.read("sum"), [("b", 5), ("c", 9), (None, 5)])
        last_changed = reopened.read_for("sum", reopened.last_changes("sum"), ["key"])
        assert_same_rows(last_changed, [(None, 5)])
        assert (reopened.version(), reopened.has("b1"), reopened.has("b3")) == (
            2,
            True,
            False,
        )
        assert len(reopened.unused_paths()) == (4 if compact_after == 2 else 0)

    def test_small_changes_do_not_rewrite_a_large_table(self, spark, tmp_path):
        store = TableStore(
            spark, str(tmp_path), {"log": AppendTable("id long")}, compact_after=1
        )
        store.replace({"log": spark.range(100_000)})
        initial_location = store.location("log")
        store.update({"log": spark.range(10)})
        assert store.location("log") == initial_location
        store.update({"log": spark.range(50_000)})
        assert spark.read.parquet(store.location("log")).count() == 150_010

    def test_compaction_limits_delta_directory_count(self, spark, tmp_path):
        store = TableStore(
            spark, str(tmp_path), {"log": AppendTable("id long")}, compact_after=8
        )
        store.replace({"log": spark.range(200, 100_000)})
        for batch_id in range(200):
            store.update(
                {"log": spark.range(batch_id, batch_id + 1, 1, 1)}, f"b{batch_id}"
            )
        log_df = store.read("log")
        assert len({Path(file).parent for file in log_df.inputFiles()}) <= 8
        assert log_df.count() == log_df.distinct().count() == 100_000
        assert store.has("b3") and collect_rows(store.last_changes("log")) == [(199,)]

    def test_replace_is_atomic_and_preserves_existing_files(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("someone else's file")
        store = TableStore(spark, str(tmp_path))
        store.replace({"a": spark.range(2), "b": spark.range(3)})
        snapshot = store.read("a")
        with pytest.raises(SparkRuntimeException):
            store.replace(
                {"a": spark.range(9), "b": spark.sql("SELECT int(raise_error('stop'))")}
            )
        assert (store.read("a").count(), store.read("b").count()) == (2, 3)

        store.replace({"a": spark.range(5)})
        assert (store.names(), store.read("a").count(), snapshot.count()) == (
            ["a"],
            5,
            2,
        )
        assert spark.read.parquet(store.location("a")).count() == 5
        assert len(store.unused_paths()) == 3
        assert (tmp_path / "notes.txt").exists()

    def test_invalid_usage_raises(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="published"):
            TableStore(spark, str(tmp_path)).read("a")
        with pytest.raises(ValueError, match="Expected changes"):
            TableStore(spark, str(tmp_path), self.KINDS).update({"log": spark.range(1)})
        TableStore(spark, str(tmp_path), {"log": AppendTable("id long")}).update(
            {"log": spark.range(1)}
        )
        with pytest.raises(ValueError, match="has changes"):
            TableStore(spark, str(tmp_path)).read("log")


class TestSharedFolder:
    @staticmethod
    def session(master, conf):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs

    def test_uses_configured_checkpoint_dir(self):
        session, checkpoint_dirs = self.session(
            "yarn", {"spark.checkpoint.dir": "hdfs://shared/work"}
        )
        assert workspace.new_shared_path(session, "model").startswith(
            "hdfs://shared/work/model-"
        )
        assert checkpoint_dirs == ["hdfs://shared/work"]

    def test_cluster_requires_configured_checkpoint_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_checkpoint_dir(self.session("yarn", {})[0])

    def test_local_session_falls_back_to_local_checkpoint_dir(self):
        assert Path(
            workspace.get_checkpoint_dir(self.session("local[2]", {})[0])
        ).is_dir()
