from pyspark.sql import Window
from pyspark.sql import functions as F

from learnmart.operators import asc_nulls_first, dense_key


def test_dense_key_matches_global_row_number(spark):
    # One hot leading value (NULL) holds a third of the rows, as unmatched facts do.
    n = 3000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 50).cast("bigint").alias("k"),
        F.col("id").alias("tie"),
    ).repartition(7)
    order = asc_nulls_first("k", "tie")
    keyed = dense_key(df, order, "key")
    expected = df.withColumn("key", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    got = {(r.k, r.tie): r.key for r in keyed.collect()}
    want = {(r.k, r.tie): r.key for r in expected.collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, n + 1))


def test_dense_key_on_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "k bigint")
    assert dense_key(empty, asc_nulls_first("k"), "key").count() == 0
    one = spark.createDataFrame([(5,)], "k bigint")
    assert [r.key for r in dense_key(one, asc_nulls_first("k"), "key").collect()] == [1]


def test_dense_key_is_stable_over_shuffled_input(spark):
    # Input whose partition order comes from a shuffle: keys must depend on values only.
    df = spark.range(2000).select((F.col("id") % 97).alias("k"), F.col("id").alias("tie")).repartition(9, "tie")
    keyed = dense_key(df, asc_nulls_first("k", "tie"), "key")
    first = {(r.k, r.tie): r.key for r in keyed.collect()}
    again = {(r.k, r.tie): r.key for r in keyed.collect()}
    rebuilt = {(r.k, r.tie): r.key for r in dense_key(df, asc_nulls_first("k", "tie"), "key").collect()}
    assert first == again == rebuilt
