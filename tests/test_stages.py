import pytest
from pyspark.ml import PipelineModel

from relpairs.plans import experiments as E
from relpairs.plans import stages as ST
from relpairs.plans.dataset import PairSettings
from tests.helpers import keyed_u


def test_restart_skips_complete_stages_and_reruns_an_interrupted_one(spark, tmp_path, monkeypatch):
    calls = []
    run_dir = str(tmp_path / "run")

    def stage(name, rows):
        def run(spark_, data_dir, folder, settings):
            calls.append(name)
            spark_.range(rows).write.mode("overwrite").parquet(f"{folder}/{name}")
            return rows
        return run

    fake = {name: stage(name, i + 1) for i, name in enumerate(ST.STAGES)}

    def interrupted(spark_, data_dir, folder, settings):
        calls.append("models")
        spark_.range(100).write.mode("overwrite").parquet(f"{folder}/models")
        raise RuntimeError("stopped")

    monkeypatch.setattr(ST, "STAGE_RUNNERS", {**fake, "models": interrupted})
    with pytest.raises(RuntimeError):
        ST.run_stages(spark, "unused", run_dir)
    assert calls == ["pairs", "features", "models"]
    monkeypatch.setattr(ST, "STAGE_RUNNERS", fake)
    rows = ST.run_stages(spark, "unused", run_dir).collect()
    assert calls == ["pairs", "features", "models", "models", "tuning", "quality"]
    assert [(r.stage, r.output_rows) for r in rows] == [(s, i + 1) for i, s in enumerate(ST.STAGES)]
    assert spark.read.parquet(f"{run_dir}/models").count() == 3
    # A finished run is not recomputed.
    ST.run_stages(spark, "unused", run_dir)
    assert len(calls) == 6


def test_stop_after_leaves_later_stages(spark, tmp_path, monkeypatch):
    fake = {name: (lambda s, d, f, settings: 1) for name in ST.STAGES}
    monkeypatch.setattr(ST, "STAGE_RUNNERS", fake)
    rows = ST.run_stages(spark, "unused", str(tmp_path / "r"), stop_after="features").collect()
    assert [r.stage for r in rows] == ["pairs", "features"]


def test_settings_reach_their_stages(spark, small_dir, tmp_path, monkeypatch):
    settings = ST.RunSettings(
        pairs=PairSettings(max_queries=150, k=2, pool_fraction=0.1), train_ratio=0.6, num_features=1024, min_doc_freq=4,
        classifiers=("naive_bayes",), tuning_fraction=0.9, seed=7)
    out = str(tmp_path / "run")
    rows = {r.stage: r.output_rows for r in ST.run_stages(spark, small_dir, out, "models", settings).collect()}
    assert rows["models"] == 1
    assert spark.read.parquet(f"{out}/pairs/stages/clean_queries").count() == 150
    negatives = spark.read.parquet(f"{out}/pairs/pairs").where("label = 0").groupBy("qid").count()
    assert negatives.agg({"count": "max"}).first()[0] == 2
    train = spark.read.parquet(f"{out}/features/tables/split=train")
    assert train.first().features.size == 1024
    assert all(keyed_u("split", r.qid, r.docid, seed=7) < 0.6 for r in train.select("qid", "docid").collect())
    idf = PipelineModel.load(f"{out}/features/tfidf_model").stages[-1]
    assert all((weight == 0) == (count < 4) for weight, count in zip(idf.idf, idf.docFreq) if count < rows["features"])

    class Reached(Exception):
        """Ends the search before it fits anything."""

    def search(classifier, grid, rows, **_):
        raise Reached({tuple(r) for r in rows.select("qid", "docid").collect()})

    monkeypatch.setattr(E, "cross_validate", search)
    with pytest.raises(Reached) as searched:
        ST.run_stages(spark, small_dir, out, settings=settings)
    keys = [tuple(r) for r in train.select("qid", "docid").collect()]
    assert searched.value.args[0] == {key for key in keys if keyed_u("tune", *key, seed=7) < 0.9}


def test_a_run_is_not_continued_with_other_settings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ST, "STAGE_RUNNERS", {name: (lambda s, d, f, settings: settings.num_features) for name in ST.STAGES})
    out, narrow = str(tmp_path / "r"), ST.RunSettings(num_features=16)
    ST.run_stages(spark, "unused", out, "pairs", narrow)
    with pytest.raises(ST.OtherSettingsError):
        ST.run_stages(spark, "unused", out)
    assert {r.output_rows for r in ST.run_stages(spark, "unused", out, settings=narrow).collect()} == {16}
