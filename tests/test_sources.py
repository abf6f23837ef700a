import glob
import os

from relpairs.sources.sinks import export_csv, read_csv_report
from relpairs.sources.tables import read_collection_tsv, read_qrels_tsv, read_queries_tsv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_tsv_fields_rows_and_quotes(spark, tmp_path):
    path = _write(tmp_path / "q.tsv", '3\t\n\tnokey\n4\ta\tb\n6\t"whole"\n2\t"open quote\n\t\n')
    got = [tuple(r) for r in read_queries_tsv(spark, str(path)).collect()]
    assert sorted(got, key=str) == sorted(
        [("3", None), (None, "nokey"), ("4", "a"), ("6", "whole"), ("2", "open quote"), (None, None)],
        key=str)


def test_tsv_bad_relevance_reads_as_null(spark, tmp_path):
    path = _write(tmp_path / "r.tsv", "1\t0\t7\tx\n1\tQ0\t8\t2\n1\t0\t9\t99999999999\n1\t0\t5\n")
    got = sorted(tuple(r) for r in read_qrels_tsv(spark, str(path)).collect())
    assert got == [("1", "0", "5", None), ("1", "0", "7", None), ("1", "0", "9", None),
                   ("1", "Q0", "8", 2)]


def test_collection_keeps_spaces_and_case(spark, tmp_path):
    path = _write(tmp_path / "c.tsv", '1\t  Mixed Case  \n2\t"quoted "inside" text"\n')
    got = dict(tuple(r) for r in read_collection_tsv(spark, str(path)).collect())
    assert got == {"1": "  Mixed Case  ", "2": 'quoted "inside" text'}


def test_export_csv_writes_one_part_and_replaces(spark, tmp_path):
    out = str(tmp_path / "report")
    df = spark.createDataFrame([(0, 3), (1, 4)], "label int, count long").repartition(3)
    export_csv(df, out)
    export_csv(df, out)
    assert len(glob.glob(os.path.join(out, "part-*.csv"))) == 1
    back = sorted(tuple(r) for r in read_csv_report(spark, out, "label int, count long").collect())
    assert back == [(0, 3), (1, 4)]
