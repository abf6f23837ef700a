import random

import duckdb
from pyspark.sql import functions as F

from relpairs.functions.keyed import keyed_uniform, keyed_uniform_sql
from relpairs.operators.metrics import roc_auc
from relpairs.operators.numbering import numbered
from relpairs.operators.ordering import dense_index, exclusive_prefix_sum
from tests.helpers import brute_auc, keyed_u


def test_keyed_uniform_matches_md5_definition(spark):
    rows = [("1", "a"), ("10000000007", "123"), ("x", "é")]
    df = spark.createDataFrame(rows, "q string, d string")
    got = [r[0] for r in df.select(keyed_uniform("neg", "q", "d")).collect()]
    assert got == [keyed_u("neg", q, d) for q, d in rows]


def test_keyed_uniform_sql_matches_spark(spark):
    sql = keyed_uniform_sql("pool", "'12345'")
    ((expected,),) = duckdb.sql(f"SELECT {sql}").fetchall()
    assert abs(expected - keyed_u("pool", "12345")) < 1e-15


def test_keyed_uniform_does_not_depend_on_partitioning(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"))
    one = {r.k: r.u for r in df.coalesce(1).select("k", keyed_uniform("split", "k").alias("u")).collect()}
    many = {r.k: r.u for r in df.repartition(13).select("k", keyed_uniform("split", "k").alias("u")).collect()}
    assert one == many


def test_dense_index_numbers_in_string_order(spark):
    ids = [str(i) for i in range(300)]
    df = spark.createDataFrame([(i,) for i in ids], "docid string").repartition(5)
    for buckets in (1, 3, 16):
        got = {r.docid: r.slot for r in dense_index(df, "docid", "slot", buckets).collect()}
        assert got == {d: i for i, d in enumerate(sorted(ids))}


def test_exclusive_prefix_sum(spark):
    vals = [(float(i), i % 7) for i in range(200)]
    df = spark.createDataFrame(vals, "s double, v long").repartition(4)
    got = {r.s: r.below for r in exclusive_prefix_sum(df, "s", "v", "below", 6).collect()}
    running, expected = 0, {}
    for s, v in vals:
        expected[s] = running
        running += v
    assert got == expected


def test_exact_auc_matches_brute_force_with_ties(spark):
    random.seed(7)
    rows = [(float(round(random.gauss(0, 1), 1)), int(random.random() < 0.3)) for _ in range(600)]
    df = spark.createDataFrame(rows, "score double, label int")
    for partitions in ("1", "4", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        assert abs(roc_auc(df).first()[0] - brute_auc(rows)) < 1e-12
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, label int")
    assert roc_auc(df).first()[0] is None


def test_numbering_a_group_over_many_tasks(spark):
    rows = [(1, None)] * 3 + [(2, i) for i in range(500)] + [(3, 7)]
    df = spark.createDataFrame(rows, "g long, v long").repartition(7)
    found = numbered(df, "g", ["v"]).collect()
    assert sorted((r.g, r.place, r.v) for r in found if r.g == 2) == [(2, i, i) for i in range(500)]
    assert sorted((r.g, r.place) for r in found if r.g != 2) == [(1, 0), (1, 1), (1, 2), (3, 0)]
