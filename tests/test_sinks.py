"""Result tables: keyed batches, replaced partitions, replaced content."""

from __future__ import annotations

import os

from wxframe.plans import loads
from wxframe.sinks.files import replace_partitions, replace_table
from wxframe.sinks.keyed import add_batch, read_batches, read_newest

SCHEMA = "k string, m int, v double, t long"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_newest_row_per_key(spark, scratch):
    target = os.path.join(scratch, "keyed")
    add = lambda rows, batch=None: add_batch(spark.createDataFrame(rows, SCHEMA), target, batch)
    add([("a", 1, 1.0, 10), ("b", None, 2.0, 10)])
    for _ in range(2):  # a rerun changes nothing
        add([("a", 1, 5.0, 11), ("b", None, 6.0, 11), ("c", 3, 7.0, 11)])
        assert _rows(read_newest(spark, target, ["k", "m"])) == [("a", 1, 5.0, 11), ("b", None, 6.0, 11), ("c", 3, 7.0, 11)]


def test_order_columns_beat_the_batch(spark, scratch):
    target = os.path.join(scratch, "keyed")
    add = lambda rows, batch: add_batch(spark.createDataFrame(rows, SCHEMA), target, batch)
    newest = lambda: _rows(read_newest(spark, target, ["k"], ["t"]))
    add([("a", 1, 1.0, 20), (None, 1, 0.0, 1)], 0)
    add([("a", 1, 9.0, 10)], 1)
    assert newest() == [("a", 1, 1.0, 20), (None, 1, 0.0, 1)]
    add([("a", 1, 8.0, 20)], 2)  # a tie goes to the row that came last
    assert newest() == [("a", 1, 8.0, 20), (None, 1, 0.0, 1)]


def test_replayed_batch_replaces_itself(spark, scratch):
    target = os.path.join(scratch, "keyed")
    for batch, value in ((0, 1.0), (1, 2.0), (1, 3.0)):
        add_batch(spark.createDataFrame([("a", 1, value, batch)], SCHEMA), target, batch)
    assert _rows(read_batches(spark, target)) == [("a", 1, 1.0, 0, 0), ("a", 1, 3.0, 1, 1)]
    assert _rows(read_batches(spark, target, 0)) == [("a", 1, 1.0, 0, 0)]


def test_empty_batches_keep_the_columns(spark, scratch):
    target = os.path.join(scratch, "keyed")
    add_batch(spark.createDataFrame([], SCHEMA), target, 0)
    got = read_newest(spark, target, ["k"])
    assert got.columns == ["k", "m", "v", "t"] and got.collect() == []


def test_partition_replace_touches_only_present_partitions(spark, scratch):
    target = os.path.join(scratch, "parts")
    load = lambda rows: replace_partitions(spark.createDataFrame(rows, "year int, month int, v double"), target, "year", "month")
    load([(2000, 1, 1.0), (2000, 2, 2.0), (2001, None, 3.0)])
    for _ in range(2):
        got = load([(2000, 2, 9.0)])
        assert _rows(got) == [(2000, 1, 1.0), (2000, 2, 9.0), (2001, None, 3.0)]
    assert len(got.where("year = 2000 and month = 1").inputFiles()) >= 1
    assert os.path.isdir(os.path.join(target, "year=2001", "month=__HIVE_DEFAULT_PARTITION__"))


def test_replace_leaves_one_copy_and_other_files(spark, scratch):
    target = os.path.join(scratch, "inv")
    spark.createDataFrame([("x",)], "other string").write.parquet(f"{target}/notes")
    replace_table(spark.createDataFrame([("z", 0), ("y", 0)], "k string, n int"), target)
    for _ in range(2):
        assert _rows(replace_table(spark.createDataFrame([("a", 1)], "k string, n int"), target)) == [("a", 1)]
    assert spark.read.parquet(f"{target}/notes").count() == 1
    assert replace_table(spark.createDataFrame([], "k string, n int"), target).columns == ["k", "n"]


def test_inventory_file_loaded_twice_leaves_one_copy(spark, small_dir, scratch):
    inventory = spark.read.parquet(os.path.join(small_dir, "station_inventory.parquet"))
    csv, target = os.path.join(scratch, "csv"), os.path.join(scratch, "inventory")
    inventory.coalesce(1).write.option("header", "true").csv(csv)
    replace_table(inventory.limit(5), target)
    loads.load_inventory(spark, csv, target)
    got = loads.load_inventory(spark, csv, target)
    assert got.columns == inventory.columns and _rows(got) == _rows(inventory)
