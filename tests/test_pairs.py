import numpy as np
from pyspark.sql import functions as F

from relpairs.functions.draws import smallest_draws
from relpairs.operators import pairs as P
from relpairs.operators import sampling as S
from relpairs.plans import dataset as D
from relpairs.plans import dataset_sql as Q
from tests.helpers import keyed_u, same_rows

QRELS = "qid string, unused string, docid string, relevance int"


def test_clean_queries_keeps_smallest_non_null_text(spark):
    rows = [("1", "b"), ("1", "a"), (None, "x"), ("2", None), ("3", None), ("3", "z")]
    df = spark.createDataFrame(rows, "qid string, query string")
    got = {r.qid: r.query for r in P.clean_queries(df).collect()}
    assert got == {"1": "a", "2": None, "3": "z"}


def test_first_n_queries_sorts_ids_as_text(spark):
    df = spark.createDataFrame([("1", "a"), ("2", "b"), ("10", "c")], "qid string, query string")
    assert sorted(r.qid for r in P.first_n_queries(df, 2).collect()) == ["1", "10"]


def test_positive_pairs_take_relevance_above_zero(spark):
    rows = [("1", "0", d, r) for d, r in [("a", 2), ("b", 1), ("c", 0), ("d", -1), ("e", None)]]
    got = sorted(r.docid for r in P.positive_pairs(spark.createDataFrame(rows, QRELS)).collect())
    assert got == ["a", "b"]


def test_pool_of_only_own_positive_gives_no_negative(spark):
    pos = spark.createDataFrame([("1", "a", 1)], "qid string, docid string, label int")
    pool = spark.createDataFrame([("a", 0.0)], "docid string, u double")
    assert S.sample_negatives(pos, pool).count() == 0
    assert S.sample_negatives(pos, pool, exact_k=True).count() == 0
    assert S.sample_negatives_by_slot(pos, pool).count() == 0


def test_empty_pool_gives_no_negatives(spark):
    pos = spark.createDataFrame([("1", "a", 1)], "qid string, docid string, label int")
    pool = spark.createDataFrame([], "docid string, u double")
    assert S.sample_negatives(pos, pool).count() == 0
    assert S.sample_negatives_by_slot(pos, pool).count() == 0


def _pool(spark, ids):
    return spark.createDataFrame([(d, 0.0) for d in ids], "docid string, u double")


def test_sample_negatives_ranks_by_keyed_draw(spark):
    pool_ids = [f"p{i}" for i in range(40)]
    pos_rows = [(str(q), f"p{q}", 1) for q in range(30)]
    pos = spark.createDataFrame(pos_rows, "qid string, docid string, label int")
    got = {(r.qid, r.docid) for r in S.sample_negatives(pos, _pool(spark, pool_ids), k=3).collect()}
    expected = set()
    for q in range(30):
        ranked = sorted(pool_ids, key=lambda d: (keyed_u("neg", str(q), d), d))[:3]
        expected |= {(str(q), d) for d in ranked if d != f"p{q}"}
    assert got == expected


def test_smallest_draws_equal_keyed_hashes_of_ids_of_any_length():
    keys = ["1", "22", "é" * 30, "x" * 43, "x" * 44, "y" * 200]
    items = sorted(["", "7", "12345678", "w" * 20, "v" * 120])
    key, item, draw = smallest_draws("neg", keys, items, 2, barred=(np.array([0, 3]), np.array([1, 2])))
    got = {(keys[a], items[b]): d for a, b, d in zip(key.tolist(), item.tolist(), draw.tolist(), strict=True)}
    expected = {}
    for a, name in enumerate(keys):
        free = [other for b, other in enumerate(items) if (a, b) not in ((0, 1), (3, 2))]
        ranked = sorted((keyed_u("neg", name, other), other) for other in free)[:2]
        expected |= {(name, other): int(u * 2**32) for u, other in ranked}
    assert got == expected


def test_negatives_are_drawn_once_for_all_their_uses(spark):
    pos = spark.createDataFrame([(str(q), "p1", 1) for q in range(9)], "qid string, docid string, label int")
    negatives = S.sample_negatives(pos, _pool(spark, ["p1", "p2", "p3"]))
    assert negatives.inputFiles() and all("/negatives/" in file for file in negatives.inputFiles())


def test_chunked_pool_ranking_equals_single_array(spark):
    pool = _pool(spark, [f"p{i}" for i in range(57)])
    pos = spark.createDataFrame([(str(q), f"p{q}", 1) for q in range(25)],
                                "qid string, docid string, label int")
    whole = {tuple(r) for r in S.sample_negatives(pos, pool, k=2).collect()}
    chunked = {tuple(r) for r in S.sample_negatives(pos, pool, k=2, max_pool_per_task=10).collect()}
    assert whole == chunked
    exact = {tuple(r) for r in S.sample_negatives(pos, pool, k=2, exact_k=True).collect()}
    exact_chunked = {tuple(r) for r in S.sample_negatives(pos, pool, k=2, exact_k=True,
                                                          max_pool_per_task=10).collect()}
    assert exact == exact_chunked


def test_negative_laws(spark):
    pool = _pool(spark, [f"p{i}" for i in range(6)])
    pos_rows = [("1", "p0", 1), ("1", "p1", 1), ("1", "p2", 1), ("2", "p3", 1)]
    pos = spark.createDataFrame(pos_rows, "qid string, docid string, label int")
    positives = {(q, d) for q, d, _ in pos_rows}
    for k in (1, 2, 4):
        plain = {(r.qid, r.docid) for r in S.sample_negatives(pos, pool, k=k).collect()}
        exact = {(r.qid, r.docid) for r in S.sample_negatives(pos, pool, k=k, exact_k=True).collect()}
        slot = S.sample_negatives_by_slot(pos, pool, k=k).collect()
        assert not plain & positives and not exact & positives
        assert plain <= exact
        assert {q: sum(1 for e in exact if e[0] == q) for q in ("1", "2")} == {
            "1": min(k, 3), "2": min(k, 5)}
        assert all(sum(1 for r in slot if r.qid == q) <= k for q in ("1", "2"))
        assert not {(r.qid, r.docid) for r in slot} & positives


def test_attach_text_drops_missing_passages_and_joins_text(spark):
    pairs = spark.createDataFrame([("1", "a", 1), ("1", "zz", 0), ("2", "b", 1)],
                                  "qid string, docid string, label int")
    queries = spark.createDataFrame([("1", None), ("2", "q2")], "qid string, query string")
    passages = spark.createDataFrame([("a", "p"), ("b", None), ("b", "y"), ("b", "x")],
                                     "docid string, passage string")
    got = {(r.qid, r.docid): r.text for r in P.attach_text(pairs, queries, passages).collect()}
    assert got == {("1", "a"): "p", ("2", "b"): "q2 [SEP] x"}


def test_pair_text_of_two_nulls_is_empty(spark):
    df = spark.createDataFrame([(None, None)], "q string, p string")
    from relpairs.functions.text import pair_text
    assert df.select(pair_text(F.col("q"), F.col("p"))).first()[0] == ""


def test_pair_dataset_matches_reference_sql(spark, small_dir):
    assert same_rows(D.pair_dataset_from(spark, small_dir), Q.PAIR_DATASET_SQL, small_dir)


def test_pair_dataset_with_larger_pool_matches_sql(spark, small_dir):
    settings = D.PairSettings(pool_fraction=0.05)
    sql = Q.PAIR_DATASET_SQL.replace("< 0.001", "< 0.05")
    assert same_rows(D.pair_dataset_from(spark, small_dir, settings), sql, small_dir)


def test_capped_rows_are_rows_of_the_full_dataset(spark, small_dir):
    full = {tuple(r) for r in D.pair_dataset_from(spark, small_dir).collect()}
    capped = {tuple(r) for r in D.pair_dataset_from(
        spark, small_dir, D.PairSettings(max_queries=100)).collect()}
    pools_equal = (D.stages_from(spark, small_dir).pool.count()
                   == D.stages_from(spark, small_dir, D.PairSettings(max_queries=100)).pool.count())
    if pools_equal:
        assert capped <= full


def test_splits_are_disjoint_complete_and_grouped(spark, small_dir):
    split = D.train_test_split_job(spark, small_dir).collect()
    assert {r.split for r in split} <= {"train", "test"}
    assert len(split) == D.pair_dataset_from(spark, small_dir).count()
    grouped = D.grouped_split_by_query_job(spark, small_dir).collect()
    sides = {}
    for r in grouped:
        sides.setdefault(r.qid, set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values())


def test_samples_are_nested(spark, small_dir):
    data = D.pair_dataset_from(spark, small_dir).select("qid", "docid", "label")
    small = {tuple(r) for r in S.sample_n(data, 50).collect()}
    large = {tuple(r) for r in S.sample_n(data, 120).collect()}
    assert len(small) == 50 and small <= large
    half = {tuple(r) for r in S.bernoulli_sample(data, 0.3).collect()}
    more = {tuple(r) for r in S.bernoulli_sample(data, 0.6).collect()}
    assert half <= more
    sub = {tuple(r) for r in S.subset_by_queries(data, 20).collect()}
    sup = {tuple(r) for r in S.subset_by_queries(data, 40).collect()}
    assert sub <= sup


def test_random_top_k_matches_keyed_ranking_and_limits_map_side(spark):
    rows = [("hot", f"d{i}") for i in range(300)] + [("cold", "d1"), ("cold", "d2")]
    df = spark.createDataFrame(rows, "qid string, docid string").repartition(4)
    picked = S.random_top_k(df, k=2)
    got = {(r.qid, r.docid) for r in picked.collect()}
    expected = set()
    for q in ("hot", "cold"):
        ids = sorted((d for qq, d in rows if qq == q), key=lambda d: (keyed_u("neg", q, d), d))[:2]
        expected |= {(q, d) for d in ids}
    assert got == expected
    assert "WindowGroupLimit" in picked._jdf.queryExecution().toString()


def test_exclude_positives_dedups_and_labels_zero(spark):
    cands = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), ("2", "a")],
                                  "qid string, docid string")
    pos = spark.createDataFrame([("1", "b", 1)], "qid string, docid string, label int")
    got = sorted(tuple(r) for r in S.exclude_positives(cands, pos).collect())
    assert got == [("1", "a", 0), ("2", "a", 0)]
