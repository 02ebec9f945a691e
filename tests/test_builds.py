import os

import pytest

from learnmart.session import WAREHOUSE, materialize, scratch, warehouse_dir
from learnmart.sources import read_table, replace_table


def test_scratch_deletes_copies_but_not_results(spark, tmp_path):
    with scratch(spark):
        copy = materialize(spark.range(5), "copy")
        folder = copy.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
        copy.write.parquet(str(tmp_path / "kept"))
        assert os.path.isdir(folder)
    assert not os.path.isdir(folder)
    assert spark.read.parquet(str(tmp_path / "kept")).count() == 5


def test_warehouse_folder_lasts_only_if_it_is_named(spark, tmp_path):
    assert warehouse_dir(spark, "x") != warehouse_dir(spark, "x")
    spark.conf.set(WAREHOUSE, str(tmp_path))
    try:
        assert warehouse_dir(spark, "x") == warehouse_dir(spark, "x") == f"{tmp_path}/x"
    finally:
        spark.conf.unset(WAREHOUSE)


def test_running_keys_take_little_space(spark, tmp_path):
    keys = spark.range(1, 200_001, numPartitions=1)
    replace_table(keys, str(tmp_path), "keys")
    size = sum(f.stat().st_size for f in (tmp_path / "keys.parquet").glob("*.parquet"))
    assert size < 100_000  # half a byte for each key
    assert read_table(spark, str(tmp_path), "keys").agg({"id": "sum"}).first()[0] == 200_000 * 200_001 // 2
