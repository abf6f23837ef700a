"""Reference SQL (DuckDB dialect) for the pair-dataset queries.

Each constant states, over views named ``queries``, ``qrels`` and ``passages``,
what the matching job returns.  Tests run them in DuckDB and compare.  The
negative draw enumerates every (query, pool passage) pair, which is fine for a
check on small tables; the Spark job ranks inside each query row instead.
"""

from relpairs.functions.keyed import keyed_uniform_sql as _u

_POOL_FRACTION = 0.001

PAIR_CTES = f"""
clean_queries AS (
  SELECT qid, min(query) AS query FROM queries WHERE qid IS NOT NULL GROUP BY qid
),
judgments AS (
  SELECT qid, unused, docid, relevance FROM qrels
  WHERE qid IN (SELECT qid FROM clean_queries)
),
positives AS (
  SELECT DISTINCT qid, docid, 1 AS label FROM judgments WHERE relevance > 0
),
judged AS (
  SELECT DISTINCT docid FROM judgments WHERE docid IS NOT NULL
),
pool AS (
  SELECT docid, {_u('pool', 'docid')} AS u FROM judged
  WHERE {_u('pool', 'docid')} < {_POOL_FRACTION}
),
draws AS (
  SELECT q.qid, pl.docid,
         row_number() OVER (PARTITION BY q.qid
                            ORDER BY {_u('neg', 'q.qid', 'pl.docid')}, pl.docid) AS rn
  FROM (SELECT DISTINCT qid FROM positives) q CROSS JOIN pool pl
),
negatives AS (
  SELECT d.qid, d.docid, 0 AS label FROM draws d
  WHERE d.rn <= 1 AND NOT EXISTS (
    SELECT 1 FROM positives p WHERE p.qid = d.qid AND p.docid = d.docid)
),
labelled AS (
  SELECT qid, docid, label FROM positives
  UNION ALL SELECT qid, docid, label FROM negatives
),
texts AS (
  SELECT docid, min(passage) AS passage FROM passages WHERE docid IS NOT NULL GROUP BY docid
),
pair_dataset AS (
  SELECT l.qid, l.docid, c.query, t.passage,
         concat_ws(' [SEP] ', c.query, t.passage) AS text, l.label
  FROM labelled l JOIN texts t ON l.docid = t.docid JOIN clean_queries c ON l.qid = c.qid
)"""


def _with(select: str) -> str:
    return f"WITH {PAIR_CTES}\n{select}"


CLEAN_QUERIES_SQL = _with("SELECT qid, query FROM clean_queries")
FIRST_N_QUERIES_SQL = _with("SELECT qid, query FROM clean_queries ORDER BY qid LIMIT 20000")
RESTRICTED_QRELS_SQL = _with("SELECT qid, unused, docid, relevance FROM judgments")
POSITIVE_PAIRS_SQL = _with("SELECT qid, docid, label FROM positives")
JUDGED_DOCUMENTS_SQL = _with("SELECT docid FROM judged")
NEGATIVE_POOL_SQL = _with("SELECT docid, u FROM pool")
SAMPLED_NEGATIVES_SQL = _with("SELECT qid, docid, label FROM negatives")
LABELLED_PAIRS_SQL = _with("SELECT qid, docid, label FROM labelled")
PRUNED_COLLECTION_SQL = _with(
    "SELECT docid, passage FROM passages WHERE docid IN (SELECT docid FROM labelled)"
)
PAIR_DATASET_SQL = _with("SELECT qid, docid, query, passage, text, label FROM pair_dataset")

CAPPED_PAIR_DATASET_SQL = PAIR_DATASET_SQL.replace(
    "SELECT qid, min(query) AS query FROM queries WHERE qid IS NOT NULL GROUP BY qid",
    "SELECT qid, min(query) AS query FROM queries WHERE qid IS NOT NULL GROUP BY qid "
    "ORDER BY qid LIMIT 20000",
    1,
)

EXACT_K_NEGATIVES_SQL = _with(f"""
SELECT qid, docid, 0 AS label FROM (
  SELECT q.qid, pl.docid,
         row_number() OVER (PARTITION BY q.qid
                            ORDER BY {_u('neg', 'q.qid', 'pl.docid')}, pl.docid) AS rn
  FROM (SELECT DISTINCT qid FROM positives) q CROSS JOIN pool pl
  WHERE NOT EXISTS (SELECT 1 FROM positives p WHERE p.qid = q.qid AND p.docid = pl.docid)
) WHERE rn <= 1""")

SLOT_NEGATIVES_SQL = _with(f"""
, numbered AS (
  SELECT docid, row_number() OVER (ORDER BY docid) - 1 AS slot FROM pool
), sized AS (SELECT count(*) AS p FROM pool),
cand AS (
  SELECT DISTINCT q.qid, n.docid
  FROM (SELECT DISTINCT qid FROM positives) q, sized
  JOIN numbered n ON n.slot = floor(sized.p * {_u('slot', 'q.qid', "'0'")})
)
SELECT c.qid, c.docid, 0 AS label FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM positives p WHERE p.qid = c.qid AND p.docid = c.docid)""")

PAIR_HEAD_SQL = _with(
    "SELECT qid, docid, query, passage, text, label FROM pair_dataset "
    "ORDER BY qid, docid LIMIT 50000"
)
QUERY_SUBSET_SQL = _with("""
SELECT qid, docid, query, passage, text, label FROM pair_dataset
WHERE qid IN (SELECT DISTINCT qid FROM pair_dataset ORDER BY qid LIMIT 5000)""")

ROW_SPLIT_SQL = _with(f"""
SELECT qid, docid, label,
       CASE WHEN {_u('split', 'qid', 'docid')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM pair_dataset""")
QUERY_SPLIT_SQL = _with(f"""
SELECT qid, docid, label,
       CASE WHEN {_u('split', 'qid')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM pair_dataset""")
TUNING_SAMPLE_SQL = _with(f"""
SELECT qid, docid, label FROM pair_dataset
WHERE {_u('split', 'qid', 'docid')} < 0.8 AND {_u('tune', 'qid', 'docid')} < 0.5""")
KEYED_SAMPLE_SQL = _with(f"""
SELECT qid, docid, label FROM pair_dataset
ORDER BY {_u('sample', 'qid', 'docid')}, qid, docid LIMIT 20000""")
FOLDS_SQL = _with(f"""
SELECT qid, docid, label, CAST(floor(3 * {_u('fold', 'qid', 'docid')}) AS INTEGER) AS fold
FROM pair_dataset
WHERE {_u('split', 'qid', 'docid')} < 0.8 AND {_u('tune', 'qid', 'docid')} < 0.5""")


REFRESHED_PAIR_DATASET_SQL = PAIR_DATASET_SQL.replace(
    "WITH ", "WITH merged_qrels AS (" + """
  SELECT qid, NULL AS unused, docid, relevance FROM (
    SELECT coalesce(w.qid, b.qid) AS qid, coalesce(w.docid, b.docid) AS docid,
           CASE WHEN w.qid IS NOT NULL THEN w.relevance ELSE b.relevance END AS relevance
    FROM (SELECT qid, docid, max(relevance) AS relevance FROM qrels
          WHERE qid IS NOT NULL AND docid IS NOT NULL AND relevance IS NOT NULL
          GROUP BY qid, docid) b
    FULL JOIN (SELECT qid, docid, relevance FROM (
                 SELECT *, row_number() OVER (PARTITION BY qid, docid
                        ORDER BY judged_at DESC, received_at DESC, update_id DESC) AS rn
                 FROM qrel_updates) WHERE rn = 1) w
      ON b.qid = w.qid AND b.docid = w.docid)
  WHERE relevance IS NOT NULL),""", 1).replace("FROM qrels\n  WHERE qid IN", "FROM merged_qrels\n  WHERE qid IN", 1)

HARD_NEGATIVE_PAIRS_SQL = _with(f"""SELECT * FROM (
  SELECT l.qid, l.docid, c.query, t.passage, concat_ws(' [SEP] ', c.query, t.passage) AS text, l.label,
         l.label = 0 AND row_number() OVER (PARTITION BY l.qid, l.label ORDER BY {_u('hard', 'l.qid', 'l.docid')}, l.docid) = 1
           AS drawn
  FROM (
    SELECT qid, docid, label FROM positives
    UNION ALL
    SELECT qid, docid, 0 FROM judgments WHERE qid IN (SELECT qid FROM positives) AND docid IS NOT NULL
    GROUP BY qid, docid HAVING max(relevance) = 0
  ) l JOIN texts t ON l.docid = t.docid JOIN clean_queries c ON l.qid = c.qid
)""")
