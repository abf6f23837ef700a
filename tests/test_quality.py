from relpairs.operators import quality as Q
from relpairs.operators import validation as V

PAIRS = "qid string, docid string, query string, passage string, text string, label int"


def test_missingness_is_null_on_empty_input(spark):
    empty = spark.createDataFrame([], PAIRS)
    row = Q.missingness(empty).first()
    assert (row.missing_query, row.missing_passage, row.missing_label) == (None, None, None)


def test_lower_median_and_length_stats(spark):
    rows = [("1", "d", "a", "x" * n, "t", 1) for n in (1, 2, 3, 4)]
    row = Q.text_length_stats(spark.createDataFrame(rows, PAIRS)).first()
    assert row.passage_len_median == 2 and row.passage_len_max == 4
    assert row.passage_len_mean == 2.5 and row.query_len_median == 1
    empty = Q.text_length_stats(spark.createDataFrame([], PAIRS)).first()
    assert empty.query_len_median is None and empty.passage_len_max is None


def test_duplicate_keys_count_conflicts_with_null_as_value(spark):
    rows = [("1", "a"), ("1", "a"), ("2", "a"), ("2", None), ("3", "b"), (None, "z"), (None, "z")]
    df = spark.createDataFrame(rows, "qid string, query string")
    row = Q.duplicate_keys(df, ["qid"], ["query"], "queries").first()
    assert (row.repeated_keys, row.extra_rows, row.conflicting_keys) == (2, 2, 1)


def test_validate_queries_reports_first_failing_rule(spark):
    # Made-up rows covering each rule.
    rows = [(None, "x"), ("12a", "x"), ("7", None), ("8", " \t"), ("9", "a"), ("9", "b"),
            ("10", "same"), ("10", "same"), ("11", "ok"), ("123\n", "x")]
    df = spark.createDataFrame(rows, "qid string, query string")
    got = sorted((r.qid or "", r.query or "", r.reason or "") for r in V.validate_queries(df).collect())
    assert got == sorted([
        ("", "x", "null_qid"), ("12a", "x", "bad_qid"), ("7", "", "null_query"),
        ("8", " \t", "blank_query"), ("9", "a", "conflicting_qid"), ("9", "b", "conflicting_qid"),
        ("10", "same", ""), ("10", "same", ""), ("11", "ok", ""), ("123\n", "x", "bad_qid"),
    ])


def test_validate_qrels_rules(spark):
    qrels = spark.createDataFrame(
        [("1", "0", "a", 1), ("1", "0", "a", 2), ("1", "0", "b", 7), ("9", "0", "a", 1),
         ("1", "0", "zz", 1), (None, "0", "a", 1), ("1", "0", None, 1), ("1", "Q0", "c", 0),
         ("1", "0", "c", 0)],
        "qid string, unused string, docid string, relevance int")
    queries = spark.createDataFrame([("1", "q")], "qid string, query string")
    passages = spark.createDataFrame([("a", "p"), ("b", "p"), ("c", "p")], "docid string, passage string")
    got = sorted((r.qid or "", r.docid or "", r.relevance if r.relevance is not None else -9,
                  r.reason or "") for r in V.validate_qrels(qrels, queries, passages).collect())
    assert got == sorted([
        ("1", "a", 1, "conflicting_relevance"), ("1", "a", 2, "conflicting_relevance"),
        ("1", "b", 7, "bad_relevance"), ("9", "a", 1, "unknown_qid"), ("1", "zz", 1, "unknown_docid"),
        ("", "a", 1, "null_qid"), ("1", "", 1, "null_docid"), ("1", "c", 0, ""), ("1", "c", 0, ""),
    ])


def test_approximate_reports_stay_within_bounds(spark, small_dir):
    from relpairs.plans import quality as J

    exact = {}
    qrels = spark.read.parquet(f"{small_dir}/qrels.parquet")
    exact["qids"] = qrels.where("qid IS NOT NULL").select("qid").distinct().count()
    exact["docids"] = qrels.where("docid IS NOT NULL").select("docid").distinct().count()
    exact["pairs"] = qrels.where("qid IS NOT NULL AND docid IS NOT NULL").select(
        "qid", "docid").distinct().count()
    for r in J.approx_distinct_counts_job(spark, small_dir).collect():
        assert abs(r.estimate - exact[r.measure]) <= 0.05 * exact[r.measure]
    lengths = sorted(len(p) for (p,) in J.pair_dataset_from(spark, small_dir).select(
        "passage").collect() if p is not None)
    n = len(lengths)
    for r in J.approx_text_length_quantiles_job(spark, small_dir).where(
            "column_name = 'passage'").collect():
        # With ties a value covers a range of ranks; one of them must be close.
        lowest = sum(1 for v in lengths if v < r.value) + 1
        highest = sum(1 for v in lengths if v <= r.value)
        slack = max(1.0, 0.001 * n)
        assert lowest - slack <= r.q * n <= highest + slack
