"""Physical plans include the optimizations needed at scale, such as skew joins and pruning."""

import re

import pytest
from pyspark.sql import functions as F

from phrasemill.catalog import all_queries
from phrasemill.operators.joins import join_dimension
from phrasemill.sources.store import UpsertTable, TableStore


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, odd, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: final_plan(all_queries()[name].run(spark, odd.folder))


def test_skew_join_applies_when_table_is_joined_to_its_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    key_counts = facts.groupBy("key").count()
    assert "skew=true" in final_plan(
        join_dimension(facts, key_counts, "key").agg(F.sum("id"), F.sum("count"))
    )
    assert "skew=true" not in final_plan(
        facts.join(key_counts, "key").agg(F.sum("id"), F.sum("count"))
    )


def test_small_key_lookup_does_not_shuffle_stored_table(spark, tmp_path):
    store = TableStore(
        spark,
        str(tmp_path),
        {"t": UpsertTable("id long, n long", ["id"])},
        small_bytes=0,
    )
    store.replace({"t": spark.range(1000).selectExpr("id", "0L AS n")})
    store.update({"t": spark.range(500).selectExpr("id", "1L AS n")})
    plan = final_plan(store.read_for("t", spark.range(498, 502), ["id"]))
    plan_segments = plan.split("FileScan")[:-1]
    operators_above_scans = [
        re.findall("Exchange hash|LeftSemi", segment)[-1] for segment in plan_segments
    ]
    assert set(operators_above_scans) == {"LeftSemi"}


def test_key_lookup_prunes_partitions(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    table_specs = {"t": UpsertTable("id long, n long", ["id"])}
    TableStore(spark, str(tmp_path), table_specs).replace(
        {"t": spark.range(5000).selectExpr("id", "id AS n")}
    )

    configure(
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"}
    )
    store = TableStore(spark, str(tmp_path), table_specs, small_bytes=0)
    actual = store.read_for("t", spark.range(498, 501), ["id"])
    assert sorted(actual.collect()) == [(498, 498), (499, 499), (500, 500)]
    scan = actual._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert re.search(
        r"PartitionFilters: \[shard_of.*GreaterThanOrEqual\(id,498\)", scan.toString()
    )
    assert (
        scan.metrics().apply("numFiles").value()
        <= 3
        < 64
        <= len(store.read("t").inputFiles())
    )
