"""Tables with a folder per slot: the same folders and rows as Spark's own writer makes."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from skyloom.schemas import OBSERVATION_SCHEMA, SLOT_COLUMNS
from skyloom.session import scratch_root
from skyloom.sources import slot_files
from skyloom.sources.observation_table import read_observation_table, scan_observations, write_partitioned


def local(root):
    return root.removeprefix("file:")


def rows(spark):
    # Invented places, with characters that folder names must escape or keep.
    slots = [("2024-06-01", "são_d'or", 7), ("2024-06-01", "são_d'or", 7), ("2024-06-01", "a+b %2f=c", None),
             ("2024-6-2", "", 26), ("2024-06-02", "st._[x]{y}", 0), (None, "oslo", 3)]
    made = spark.createDataFrame(slots, "source_date STRING, city_id STRING, hour INT")
    return made.select([F.col(f.name) if f.name in SLOT_COLUMNS else F.lit("x" if f.dataType.typeName() == "string" else 1)
                        .cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])


def folders(root):
    return {os.path.relpath(at, local(root)) for at, _, names in os.walk(local(root)) if any(n.endswith(".parquet") for n in names)}


def test_folders_and_rows_are_those_of_sparks_writer(spark):
    ours, sparks = scratch_root(spark, "ours"), scratch_root(spark, "sparks")
    write_partitioned(rows(spark), ours)
    rows(spark).write.partitionBy(*SLOT_COLUMNS).parquet(sparks)
    assert folders(ours) == folders(sparks)
    want = spark.read.schema(OBSERVATION_SCHEMA).parquet(sparks).select(*OBSERVATION_SCHEMA.names)
    for root in (ours, sparks):
        got = read_observation_table(spark, root)
        assert got.schema == OBSERVATION_SCHEMA and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_only_matching_files_are_opened(spark):
    root = scratch_root(spark, "pruned")
    write_partitioned(rows(spark), root)
    for at, _, names in os.walk(local(root)):
        for name in names:
            if "city_id=oslo" in at and name.endswith(".parquet"):
                with open(f"{at}/{name}", "wb") as f:
                    f.write(b"not Parquet, so opening it would fail")
    assert scan_observations(spark, root, from_date="2024-06-01", to_date="2024-06-02", from_hour=0, to_hour=7).count() == 3


def test_a_failed_write_leaves_the_table_as_it_was(spark):
    root = scratch_root(spark, "failed")
    write_partitioned(rows(spark), root)
    before = folders(root)
    more = rows(spark).withColumn("source_date", F.lit("2024-06-09")).withColumn(
        "humidity", F.when(F.col("hour") == 0, F.raise_error(F.lit("stop")).cast("int")).otherwise(1))
    with pytest.raises(Exception, match="stop"):
        write_partitioned(more, root)
    assert folders(root) == before and not [n for n in os.listdir(local(root)) if n.startswith(slot_files.WRITING_PREFIX)]


def test_large_partitions_are_split_into_files(spark):
    root = scratch_root(spark, "split")
    slot_files.append_slot_files(spark.range(10).select("id", F.lit("d").alias("day"), F.lit(1).alias("hour")), root, ["day", "hour"], 2, 4)
    at = f"{local(root)}/day=d/hour=1"
    assert len(os.listdir(at)) == 3 and spark.read.parquet(root).agg(F.sum("id")).first()[0] == 45


def test_files_of_one_row_have_no_dictionaries(spark):
    root = scratch_root(spark, "single")
    write_partitioned(rows(spark), root)
    found = [pq.ParquetFile(f"{at}/{n}").metadata for at, _, names in os.walk(local(root)) for n in names
             if n.endswith(".parquet") and "hour=" in at]
    assert sorted(f.num_rows for f in found) == [1, 1, 1, 1, 2]
    for f in found:
        assert f.row_group(0).column(0).has_dictionary_page == (f.num_rows > 1)


def test_partition_values_need_no_pattern_for_every_row(spark):
    # The table's own folder looks like a partition too.
    root = scratch_root(spark, "mixed") + "/hour=5/source_date=2020-01-01/table"
    old, new = rows(spark).where("hour = 7"), rows(spark).where("hour is null or hour <> 7")
    write_partitioned(old, root, ("source_date",))
    write_partitioned(new, root)
    table = read_observation_table(spark, root)
    want = old.unionByName(new.withColumn("city_id", F.nullif("city_id", F.lit(""))))
    assert sorted(map(str, table.collect())) == sorted(map(str, want.collect()))
    assert "regexp" not in table._jdf.queryExecution().toString()
