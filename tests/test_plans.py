"""Physical plans stay in the JVM and never enumerate pairs."""

from relpairs.operators import metrics as MET
from relpairs.operators import quality as Q
from relpairs.operators import validation as V
from relpairs.plans import dataset as D
from relpairs.plans import features as J

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def _assert_clean(df):
    plan = _plan(df)
    for node in FORBIDDEN:
        assert node not in plan, node


def test_pair_dataset_plan(spark, small_dir):
    stages = D.stages_from(spark, small_dir)
    _assert_clean(stages.dataset)
    plan = _plan(stages.positives)
    assert "PushedFilters: [IsNotNull(relevance), GreaterThan(relevance,0)" in plan
    assert "ReadSchema: struct<qid:string,docid:string,relevance:int>" in plan


def test_slot_and_exact_negative_plans(spark, small_dir):
    _assert_clean(D.sample_negatives_by_slot_job(spark, small_dir))
    _assert_clean(D.sample_negatives_exact_k_job(spark, small_dir))


def test_report_plans(spark, small_dir):
    queries, qrels, passages = D.load_raw(spark, small_dir)
    _assert_clean(V.validate_qrels(qrels, queries, passages))
    _assert_clean(Q.duplicate_key_report(queries, passages, qrels))
    dataset = D.pair_dataset_from(spark, small_dir)
    _assert_clean(Q.quality_summary(dataset))
    scored = dataset.selectExpr("label", "CAST(length(passage) AS DOUBLE) AS score")
    _assert_clean(MET.roc_auc(scored))


def test_feature_plans(spark, small_dir):
    _assert_clean(J.tfidf_vectors_job(spark, small_dir))
