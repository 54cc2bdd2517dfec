"""Reference SQL (DuckDB dialect) for the corpus profiles and the input quarantine.

Plain single-node statements of what each job of the same name returns, over
views named like the tables; tests compare them with the Spark jobs.
"""

from termscope.plans.scoring_sql import CORPUS, CURRENT, MEMBERSHIP, TERMS, WS

_BASE = "WITH" + CURRENT + "," + MEMBERSHIP + "," + CORPUS + "," + TERMS

KEYWORD_PAIR_OVERLAP = "WITH" + MEMBERSHIP + """,
sz AS (SELECT keyword, count(*) AS n FROM mem GROUP BY keyword),
pr AS (SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_shared
       FROM mem a JOIN mem b ON a.content_index = b.content_index AND a.keyword < b.keyword
       GROUP BY 1, 2)
SELECT pr.keyword_a, pr.keyword_b, pr.n_shared, sa.n AS n_a, sb.n AS n_b,
       pr.n_shared / (sa.n + sb.n - pr.n_shared) AS jaccard
FROM pr JOIN sz sa ON sa.keyword = pr.keyword_a JOIN sz sb ON sb.keyword = pr.keyword_b"""

KEYWORD_CORPUS_STATS = _BASE + """
SELECT m.keyword,
       count(DISTINCT dc.trimmed_link_id) AS n_threads,
       count(*) AS n_docs,
       count(cur.content_index) AS n_tokenized,
       coalesce(max(t.total), 0) AS total,
       coalesce(max(d.n_distinct), 0) AS n_distinct
FROM mem m
JOIN doc_content dc ON dc.content_index = m.content_index
LEFT JOIN cur ON cur.content_index = m.content_index
LEFT JOIN totals t ON t.keyword = m.keyword
LEFT JOIN (SELECT keyword, count(*) AS n_distinct FROM counts GROUP BY keyword) d ON d.keyword = m.keyword
GROUP BY m.keyword"""

LINKING_COVERAGE = "WITH" + MEMBERSHIP + """
SELECT
  (SELECT count(*) FROM keyword_index) AS index_rows,
  (SELECT count(*) FROM keyword_index WHERE link_id IN (SELECT link_id FROM link_map)) AS resolved_rows,
  (SELECT count(DISTINCT lm.trimmed_link_id) FROM keyword_index ki JOIN link_map lm ON lm.link_id = ki.link_id
   WHERE ki.keyword IS NOT NULL) AS threads,
  (SELECT count(DISTINCT content_index) FROM mem) AS linked_docs,
  (SELECT count(*) FROM doc_content WHERE content_index NOT IN (SELECT content_index FROM mem)) AS unlinked_docs,
  (SELECT count(DISTINCT content_index) FROM mem
   WHERE content_index IN (SELECT content_index FROM doc_tokens)) AS tokenized_linked_docs,
  (SELECT count(DISTINCT keyword) FROM mem) AS keywords"""

KEYWORD_OOV_RATE = _BASE + """,
vec AS (SELECT DISTINCT word FROM word_vectors WHERE embedding IS NOT NULL),
per AS (SELECT c.keyword, sum(CASE WHEN v.word IS NULL THEN c.n ELSE 0 END) AS n_oov
        FROM counts c LEFT JOIN vec v ON v.word = lower(c.token) GROUP BY c.keyword)
SELECT t.keyword, t.total, coalesce(p.n_oov, 0)::BIGINT AS n_oov,
       CASE WHEN t.total > 0 THEN coalesce(p.n_oov, 0) / t.total END AS oov_rate
FROM totals t LEFT JOIN per p ON p.keyword = t.keyword"""

INPUT_QUARANTINE = f"""
WITH ranked AS (
  SELECT content_index, clean_tokens,
         row_number() OVER (PARTITION BY content_index
                            ORDER BY written_at DESC, clean_tokens DESC NULLS LAST) AS rn
  FROM doc_tokens)
SELECT 'keyword_index' AS source, link_id AS id, 'null_keyword' AS reason FROM keyword_index WHERE keyword IS NULL
UNION ALL
SELECT 'keyword_index', link_id, 'unknown_link' FROM keyword_index ki
WHERE NOT EXISTS (SELECT 1 FROM link_map lm WHERE lm.link_id = ki.link_id)
UNION ALL
SELECT 'link_map', link_id, 'null_thread' FROM link_map WHERE trimmed_link_id IS NULL
UNION ALL
SELECT 'doc_content', content_index, 'null_thread' FROM doc_content WHERE trimmed_link_id IS NULL
UNION ALL
SELECT 'doc_content', content_index, 'blank_content' FROM doc_content
WHERE content IS NULL OR NOT regexp_matches(content, '[^{WS}]')
UNION ALL
SELECT 'doc_tokens', content_index, 'superseded' FROM ranked WHERE rn > 1
UNION ALL
SELECT 'doc_tokens', content_index, 'blank_tokens' FROM ranked
WHERE rn = 1 AND (clean_tokens IS NULL OR NOT regexp_matches(clean_tokens, '[^{WS}]'))"""

# Lengths in terms of each class's tokenized documents; p50 and p90 are the
# lengths at ranks ceil(0.5 n) and ceil(0.9 n) from the smallest.
APPROX_TOKEN_COUNT_QUANTILES = _BASE + f""",
lens AS (SELECT keyword, len_ AS len,
                row_number() OVER (PARTITION BY keyword ORDER BY len_) AS r,
                count(*) OVER (PARTITION BY keyword) AS n
         FROM (SELECT keyword,
                      coalesce(len(regexp_extract_all(coalesce(clean_tokens, ''), '[^{WS}]+')), 0) AS len_
               FROM corpus))
SELECT keyword, max(n) AS n_docs,
       min(CASE WHEN r = ceil(0.5 * n) THEN len END) AS p50,
       min(CASE WHEN r = ceil(0.9 * n) THEN len END) AS p90
FROM lens GROUP BY keyword"""
