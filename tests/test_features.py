import math

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from relpairs.operators import features as X
from relpairs.plans import features as J
from tests.helpers import bucket_of


def _tokens(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    return X.tokenize(df).first().tokens


def test_tokens_split_at_non_ascii_word_characters(spark):
    assert _tokens(spark, "Don't café_1 [SEP] naïve 3.14") == [
        "don", "t", "caf", "_1", "sep", "na", "ve", "3", "14"]
    assert _tokens(spark, "") == []
    assert _tokens(spark, "!!") == []


def test_stop_words_are_dropped_ignoring_case(spark):
    df = spark.createDataFrame([("Don't café_1 [SEP] naïve 3.14 THE a",)], "text string")
    assert X.remove_stopwords(df).first().filtered == ["caf", "_1", "sep", "na", "ve", "3", "14"]


def test_bucket_golden_values(spark):
    words = ["a", "sep", "data", "spark", "passages"]
    assert [bucket_of(w) for w in words] == [107107, 152627, 160735, 173558, 193766]
    df = spark.createDataFrame([(words,)], "filtered array<string>")
    hashed = X.hasher().transform(df)
    got = sorted(r.bucket for r in X.explode_sparse(hashed, "tf", "tf", []).collect())
    assert got == [107107, 152627, 160735, 173558, 193766]


def test_hashing_matches_murmur3_on_real_tokens(spark, small_dir):
    rows = J.remove_stopwords_job(spark, small_dir).collect()
    tf = {(r.qid, r.docid, r.bucket): r.tf for r in J.hashing_tf_job(spark, small_dir).collect()}
    expected = {}
    for r in rows:
        for token in r.filtered:
            key = (r.qid, r.docid, bucket_of(token))
            expected[key] = expected.get(key, 0.0) + 1.0
    assert tf == expected


def test_tfidf_golden_example(spark):
    docs = [(["spark", "spark", "data", "sep"],), (["spark", "sep"],), (["a", "sep"],)]
    df = spark.createDataFrame(docs, "filtered array<string>")
    hashed = HashingTF(inputCol="filtered", outputCol="tf", numFeatures=1 << 18).transform(df)
    weighted = IDF(inputCol="tf", outputCol="features", minDocFreq=2).fit(hashed).transform(hashed)
    first = X.explode_sparse(weighted.limit(1), "tf", "tf", [], extra_vector=("features", "weight"))
    got = {r.bucket: r.weight for r in first.collect()}
    assert abs(got[bucket_of("spark")] - math.log(4 / 3) * 2) < 1e-9
    assert abs(got[bucket_of("spark")] - 0.5753641449) < 1e-9
    assert got[bucket_of("data")] == 0.0 and got[bucket_of("sep")] == 0.0


def test_fit_idf_agrees_with_tfidf_weights(spark, small_dir):
    idf = {r.bucket: (r.doc_freq, r.idf) for r in J.fit_idf_job(spark, small_dir).collect()}
    rows = J.clean_text_job(spark, small_dir).count()
    for r in J.tfidf_vectors_job(spark, small_dir).limit(500).collect():
        df, weight = idf[r.bucket]
        expected = math.log((rows + 1) / (df + 1)) if df >= 2 else 0.0
        assert abs(r.weight - r.tf * expected) < 1e-9


def test_clean_text_trims_only_spaces(spark):
    df = spark.createDataFrame([("1", "d", " \tx\n ", 1), ("2", "d", None, 1), ("3", "d", "", 0)],
                               "qid string, docid string, text string, label int")
    got = {r.qid: r.text for r in X.clean_text(df).collect()}
    assert got == {"1": "\tx\n", "3": ""}


def test_written_features_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "features")
    exploded = J.featurize_pairs_job(spark, small_dir, out)
    again = J.write_and_read_features_job(spark, small_dir, str(tmp_path / "again"))
    a = sorted(tuple(r) for r in exploded.collect())
    b = sorted(tuple(r) for r in again.collect())
    assert a == b and len(a) > 0
    assert exploded.where(F.col("tf") <= 0).count() == 0
