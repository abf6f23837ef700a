"""Reference SQL (DuckDB dialect) for the quality, integrity and validation queries."""

from relpairs.functions.keyed import keyed_uniform_sql as _u
from relpairs.plans.dataset_sql import PAIR_CTES


def _with(select: str) -> str:
    return f"WITH {PAIR_CTES}\n{select}"


PAIR_AND_SPLIT_COUNTS_SQL = _with(f"""
, s AS (SELECT CASE WHEN {_u('split', 'qid', 'docid')} < 0.8 THEN 'train' ELSE 'test' END AS split
        FROM pair_dataset)
SELECT 'pairs' AS dataset, count(*)::BIGINT AS rows FROM s
UNION ALL SELECT 'train', (count(*) FILTER (WHERE split = 'train'))::BIGINT FROM s
UNION ALL SELECT 'test', (count(*) FILTER (WHERE split = 'test'))::BIGINT FROM s""")

LABEL_COUNTS_SQL = _with("SELECT label, count(*)::BIGINT AS count FROM pair_dataset GROUP BY label")

MISSING_VALUES_SQL = _with("""
SELECT sum(CASE WHEN query IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_query,
       sum(CASE WHEN passage IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_passage,
       sum(CASE WHEN label IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_label
FROM pair_dataset""")

_LENGTH_STATS = """
       quantile_disc(length(query), 0.5)::INTEGER AS query_len_median,
       quantile_disc(length(passage), 0.5)::INTEGER AS passage_len_median,
       avg(length(query))::DOUBLE AS query_len_mean,
       avg(length(passage))::DOUBLE AS passage_len_mean,
       max(length(passage))::INTEGER AS passage_len_max"""

TEXT_LENGTH_STATS_SQL = _with(f"SELECT {_LENGTH_STATS}\nFROM pair_dataset")

QUALITY_SUMMARY_SQL = _with(f"""
SELECT sum(CASE WHEN query IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_query,
       sum(CASE WHEN passage IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_passage,
       sum(CASE WHEN label IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_label,
       (count(*) FILTER (WHERE label = 0))::BIGINT AS rows_label_0,
       (count(*) FILTER (WHERE label = 1))::BIGINT AS rows_label_1,
       {_LENGTH_STATS}
FROM pair_dataset""")

RELEVANCE_GRADES_SQL = """
SELECT relevance, count(*)::BIGINT AS rows,
       count(DISTINCT {'q': qid, 'd': docid})::BIGINT AS pairs
FROM qrels GROUP BY relevance"""

NEGATIVE_DIVERSITY_SQL = _with("""
SELECT (SELECT count(*) FROM pool)::BIGINT AS pool_size,
       (SELECT count(*) FROM pair_dataset WHERE label = 0)::BIGINT AS negatives,
       (SELECT count(DISTINCT docid) FROM pair_dataset WHERE label = 0)::BIGINT
         AS distinct_negative_passages,
       (SELECT count(DISTINCT qid) FROM pair_dataset WHERE label = 1)::BIGINT
         AS queries_with_positive,
       (SELECT count(*) FROM (SELECT qid FROM pair_dataset GROUP BY qid
                              HAVING bool_or(label = 1) AND NOT bool_or(label = 0)))::BIGINT
         AS queries_without_negative""")

SPLIT_LEAKAGE_SQL = _with(f"""
, s AS (SELECT qid, docid,
               CASE WHEN {_u('split', 'qid', 'docid')} < 0.8 THEN 'train' ELSE 'test' END AS split
        FROM pair_dataset),
q AS (SELECT qid, bool_or(split = 'train') AS tr, bool_or(split = 'test') AS te
      FROM s GROUP BY qid),
d AS (SELECT docid, bool_or(split = 'train') AND bool_or(split = 'test') AS both_sides
      FROM s GROUP BY docid)
SELECT (count(*) FILTER (WHERE tr))::BIGINT AS queries_train,
       (count(*) FILTER (WHERE te))::BIGINT AS queries_test,
       (count(*) FILTER (WHERE tr AND te))::BIGINT AS queries_both,
       (SELECT count(*) FILTER (WHERE both_sides) FROM d)::BIGINT AS passages_both
FROM q""")

_DUP = """
SELECT '{name}' AS table_name,
       (count(*) FILTER (WHERE n > 1))::BIGINT AS repeated_keys,
       coalesce(sum(n - 1), 0)::BIGINT AS extra_rows,
       (count(*) FILTER (WHERE v > 1))::BIGINT AS conflicting_keys
FROM (SELECT count(*) AS n, count(DISTINCT {payload}) AS v
      FROM {name} WHERE {present} GROUP BY {keys})"""

DUPLICATE_KEYS_SQL = "\nUNION ALL".join([
    _DUP.format(name="queries", payload="{'v': query}", present="qid IS NOT NULL", keys="qid"),
    _DUP.format(name="passages", payload="{'v': passage}", present="docid IS NOT NULL",
                keys="docid"),
    _DUP.format(name="qrels", payload="{'u': unused, 'r': relevance}",
                present="qid IS NOT NULL AND docid IS NOT NULL", keys="qid, docid"),
])

_DANGLING = """
SELECT '{check}' AS "check", count(*)::BIGINT AS rows, count(DISTINCT r.{key})::BIGINT AS distinct_ids
FROM {rows} r WHERE r.{key} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {others} o WHERE o.{key} = r.{key})"""

DANGLING_REFERENCES_SQL = "\nUNION ALL".join([
    _DANGLING.format(check="qrels_qid_not_in_queries", rows="qrels", key="qid", others="queries"),
    _DANGLING.format(check="qrels_docid_not_in_passages", rows="qrels", key="docid",
                     others="passages"),
    _DANGLING.format(check="queries_without_judgment", rows="queries", key="qid", others="qrels"),
    _DANGLING.format(check="passages_never_judged", rows="passages", key="docid", others="qrels"),
])

_TEXT_CHECK = """
WITH f AS (SELECT {key}, count(DISTINCT {{'v': {text}}}) > 1 AS conflict
           FROM {table} WHERE {key} IS NOT NULL GROUP BY {key})
SELECT t.{key}, t.{text},
       CASE WHEN t.{key} IS NULL THEN 'null_{key}'
            WHEN NOT regexp_full_match(t.{key}, '[0-9]+') THEN 'bad_{key}'
            WHEN t.{text} IS NULL THEN 'null_{text}'
            WHEN regexp_full_match(t.{text}, '[ \\t\\r\\n]*') THEN 'blank_{text}'
            WHEN f.conflict THEN 'conflicting_{key}'
       END AS reason
FROM {table} t LEFT JOIN f ON t.{key} = f.{key}"""

CHECKED_QUERIES_SQL = _TEXT_CHECK.format(key="qid", text="query", table="queries")
CHECKED_PASSAGES_SQL = _TEXT_CHECK.format(key="docid", text="passage", table="passages")

CHECKED_QRELS_SQL = """
WITH g AS (SELECT qid, docid, min(relevance) <> max(relevance) AS conflict FROM qrels
           WHERE qid IS NOT NULL AND docid IS NOT NULL AND relevance BETWEEN 0 AND 3
           GROUP BY qid, docid)
SELECT r.qid, r.unused, r.docid, r.relevance,
       CASE WHEN r.qid IS NULL THEN 'null_qid'
            WHEN r.docid IS NULL THEN 'null_docid'
            WHEN r.relevance IS NULL OR NOT (r.relevance BETWEEN 0 AND 3) THEN 'bad_relevance'
            WHEN NOT EXISTS (SELECT 1 FROM queries q WHERE q.qid = r.qid) THEN 'unknown_qid'
            WHEN NOT EXISTS (SELECT 1 FROM passages p WHERE p.docid = r.docid) THEN 'unknown_docid'
            WHEN g.conflict THEN 'conflicting_relevance'
       END AS reason
FROM qrels r LEFT JOIN g ON r.qid = g.qid AND r.docid = g.docid"""

MOST_JUDGED_QUERIES_SQL = """
SELECT qid, count(*)::BIGINT AS rows, count(DISTINCT docid)::BIGINT AS passages,
       count(*) / (SELECT count(*) FROM qrels)::DOUBLE AS share
FROM qrels WHERE qid IS NOT NULL GROUP BY qid ORDER BY rows DESC, qid LIMIT 20"""

PASSAGE_FANOUT_SQL = """
SELECT queries, count(*)::BIGINT AS passages FROM (
  SELECT docid, count(DISTINCT qid)::BIGINT AS queries FROM qrels
  WHERE docid IS NOT NULL AND qid IS NOT NULL GROUP BY docid)
GROUP BY queries"""

LABEL_NOISE_SQL = """
WITH pairs AS (
  SELECT qid, docid, count(DISTINCT relevance) > 1 AS differs FROM qrels
  WHERE qid IS NOT NULL AND docid IS NOT NULL AND relevance BETWEEN 0 AND 3
  GROUP BY qid, docid
)
SELECT qid, count(*)::BIGINT AS pairs, count(*) FILTER (differs)::BIGINT AS disagreeing_pairs,
       count(*) FILTER (differs) / count(*) AS share
FROM pairs GROUP BY qid"""
