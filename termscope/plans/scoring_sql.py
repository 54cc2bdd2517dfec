"""Reference SQL (DuckDB dialect) for the linking and scoring jobs.

Each constant states in plain SQL what the job of the same name returns, over
views named like the tables. Tests run them in DuckDB and compare with the
Spark jobs. They are straightforward single-node formulations, not the
distributed plans.
"""

# Whitespace class body, as in termscope.functions.text.WS.
WS = r"\t-\r\x1C-\x20\x85\p{Z}"

CURRENT = """
cur AS (
  SELECT content_index, clean_tokens, written_at FROM (
    SELECT content_index, clean_tokens, written_at,
           row_number() OVER (PARTITION BY content_index
                              ORDER BY written_at DESC, clean_tokens DESC NULLS LAST) AS rn
    FROM doc_tokens) WHERE rn = 1)"""

MEMBERSHIP = """
mem AS (
  SELECT DISTINCT ki.keyword, dc.content_index
  FROM keyword_index ki
  JOIN link_map lm ON lm.link_id = ki.link_id
  JOIN doc_content dc ON dc.trimmed_link_id = lm.trimmed_link_id
  WHERE ki.keyword IS NOT NULL)"""

CORPUS = """
corpus AS (
  SELECT mem.keyword, mem.content_index, cur.clean_tokens
  FROM mem JOIN cur ON cur.content_index = mem.content_index)"""

TERMS = f"""
occ AS (
  SELECT keyword, unnest(regexp_extract_all(coalesce(clean_tokens, ''), '[^{WS}]+')) AS token
  FROM corpus),
counts AS (SELECT keyword, token, count(*)::BIGINT AS n FROM occ GROUP BY keyword, token),
totals AS (
  SELECT c.keyword, coalesce(sum(o.n), 0)::BIGINT AS total
  FROM (SELECT DISTINCT keyword FROM corpus) c LEFT JOIN counts o ON o.keyword = c.keyword
  GROUP BY c.keyword),
kk AS (SELECT count(*)::BIGINT AS k FROM totals),
freq AS (SELECT token, count(*)::BIGINT AS j FROM counts GROUP BY token)"""


def _band(hi: str) -> str:
    return f"""
idf AS (
  SELECT token, j, log10(k::DOUBLE / j) AS idf FROM freq, kk
  WHERE j::DECIMAL(20,2) > 0.05 * k AND j::DECIMAL(20,2) < {hi} * k),
scores AS (
  SELECT c.keyword, c.token, c.n, t.total, i.j, c.n / t.total AS tf, i.idf,
         (c.n / t.total) * i.idf AS tfidf
  FROM counts c JOIN totals t USING (keyword) JOIN idf i USING (token))"""


BASE = "WITH" + CURRENT + "," + MEMBERSHIP + "," + CORPUS + "," + TERMS + "," + _band("0.95")
BASE80 = "WITH" + CURRENT + "," + MEMBERSHIP + "," + CORPUS + "," + TERMS + "," + _band("0.80")

TOP50 = """,
top AS (
  SELECT * FROM (
    SELECT keyword, token, tf, idf, tfidf,
           row_number() OVER (PARTITION BY keyword ORDER BY round(tfidf, 12) DESC, token ASC) AS rank
    FROM scores) WHERE rank <= 50)"""

RESOLVE_LINKS = """
SELECT ki.link_id, ki.keyword, lm.trimmed_link_id
FROM keyword_index ki JOIN link_map lm ON lm.link_id = ki.link_id"""

THREAD_KEYWORD_SETS = """
SELECT lm.trimmed_link_id, list_sort(list(DISTINCT ki.keyword)) AS keywords,
       count(DISTINCT ki.keyword)::INTEGER AS n_keywords
FROM keyword_index ki JOIN link_map lm ON lm.link_id = ki.link_id
WHERE ki.keyword IS NOT NULL AND lm.trimmed_link_id IS NOT NULL
GROUP BY lm.trimmed_link_id"""

KEYWORD_MEMBERSHIP = "WITH" + MEMBERSHIP + " SELECT keyword, content_index FROM mem"

CURRENT_DOC_TOKENS = """
SELECT content_index, clean_tokens, written_at, n_versions FROM (
  SELECT content_index, clean_tokens, written_at,
         row_number() OVER (PARTITION BY content_index
                            ORDER BY written_at DESC, clean_tokens DESC NULLS LAST) AS rn,
         count(DISTINCT (clean_tokens, written_at)) OVER (PARTITION BY content_index) AS n_versions
  FROM doc_tokens) WHERE rn = 1"""

CLASS_CORPUS = "WITH" + CURRENT + "," + MEMBERSHIP + "," + CORPUS + " SELECT * FROM corpus"

CLASS_TERM_COUNTS = BASE + " SELECT keyword, token, n FROM counts"
CLASS_TOKEN_TOTALS = BASE + " SELECT keyword, total FROM totals"
CLASS_FREQUENCY = BASE + " SELECT token, j, k FROM freq, kk"
INVERSE_CLASS_FREQUENCY = BASE + " SELECT token, j, idf FROM idf"
CLASS_TERM_FREQUENCY = BASE + """
SELECT c.keyword, c.token, c.n, t.total, c.n / t.total AS tf FROM counts c JOIN totals t USING (keyword)"""
CLASS_TFIDF_SCORES = BASE + " SELECT * FROM scores"
CLASS_TFIDF_BAND80 = BASE80 + " SELECT * FROM scores"
RANKED_SCORES = BASE + """
SELECT row_number() OVER (ORDER BY round(tfidf, 12) DESC, token ASC, keyword ASC) AS position,
       keyword, token, tfidf FROM scores"""
SCORES_PREVIEW = RANKED_SCORES.replace("SELECT row_number()", "SELECT * FROM (SELECT row_number()", 1) + \
    ") WHERE position <= 20"
SCORED_KEYWORDS = BASE + " SELECT keyword, count(*) AS n_terms FROM scores GROUP BY keyword"
KEYWORD_TOP_TERMS = BASE + TOP50 + " SELECT keyword, rank::INTEGER AS rank, token, tf, idf, tfidf FROM top"
TOP_LIST_OVERLAP = BASE + TOP50 + " SELECT token, count(*) AS n_classes FROM top GROUP BY token"
UNION_VOCABULARY = BASE + TOP50 + " SELECT DISTINCT token FROM top"
SHARED_VOCABULARY = BASE + TOP50 + """
SELECT token, count(*) AS n_classes FROM top GROUP BY token HAVING count(*) >= (SELECT max(k) FROM kk)"""
TOP_LIST_JACCARD = BASE + TOP50 + """,
sz AS (SELECT keyword, count(*) AS n FROM top GROUP BY keyword),
pr AS (SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_shared
       FROM top a JOIN top b ON a.token = b.token AND a.keyword < b.keyword
       GROUP BY a.keyword, b.keyword)
SELECT pr.keyword_a, pr.keyword_b, pr.n_shared,
       pr.n_shared / (sa.n + sb.n - pr.n_shared) AS jaccard
FROM pr JOIN sz sa ON sa.keyword = pr.keyword_a JOIN sz sb ON sb.keyword = pr.keyword_b"""
KEYWORD_TOP10_LISTS = BASE80 + """,
t10 AS (
  SELECT * FROM (
    SELECT keyword, token, tfidf,
           row_number() OVER (PARTITION BY keyword ORDER BY round(tfidf, 12) DESC, token ASC) AS rank
    FROM scores) WHERE rank <= 10)
SELECT keyword, list({'token': token, 'tfidf': tfidf} ORDER BY rank) AS terms, count(*)::INTEGER AS n_terms
FROM t10 GROUP BY keyword"""
KEYWORD_LABEL_INDEX = BASE + """
SELECT keyword, (row_number() OVER (ORDER BY keyword) - 1) AS idx FROM (SELECT DISTINCT keyword FROM scores)"""
VOCABULARY_LABEL_INDEX = BASE + """
SELECT token, (row_number() OVER (ORDER BY token) - 1) AS idx FROM (SELECT DISTINCT token FROM scores)"""
CLASS_VECTORS = BASE + """
SELECT keyword, map_from_entries(list({'k': token, 'v': tfidf})) AS vec, sqrt(sum(tfidf * tfidf)) AS norm
FROM scores GROUP BY keyword"""
LINKED_TOKEN_EXPORT = """
SELECT t.content_index, t.clean_tokens, t.written_at, d.trimmed_link_id
FROM doc_tokens t JOIN doc_content d ON d.content_index = t.content_index"""

# Distinct terms of every current token row, and the scored vocabulary.
_DOC_TERMS = f""",
vocab AS (SELECT DISTINCT token FROM scores),
dt AS (SELECT DISTINCT content_index, token FROM (
         SELECT content_index, unnest(regexp_extract_all(coalesce(clean_tokens, ''), '[^{WS}]+')) AS token
         FROM cur)),
pm AS (SELECT content_index, map_from_entries(list({{'k': token, 'v': 1.0::DOUBLE}})) AS vec,
              count(*) AS n_terms
       FROM dt JOIN vocab USING (token) GROUP BY content_index),
wv AS (SELECT c.keyword, c.content_index,
              map_from_entries(list({{'k': dt.token, 'v': s.tfidf}})) AS vec, sum(s.tfidf) AS dot
       FROM corpus c JOIN dt USING (content_index) JOIN scores s ON s.keyword = c.keyword AND s.token = dt.token
       GROUP BY c.keyword, c.content_index),
cv AS (SELECT keyword, map_from_entries(list({{'k': token, 'v': tfidf}})) AS vec,
              sqrt(sum(tfidf * tfidf)) AS norm
       FROM scores GROUP BY keyword)"""

_EMPTY_MAP = "map_from_entries([]::STRUCT(k VARCHAR, v DOUBLE)[])"

PRESENCE_VECTORS = BASE + _DOC_TERMS + f"""
SELECT c.keyword, c.content_index, coalesce(pm.vec, {_EMPTY_MAP}) AS vec
FROM corpus c LEFT JOIN pm USING (content_index)"""

WEIGHTED_DOC_VECTORS = BASE + _DOC_TERMS + f"""
SELECT c.keyword, c.content_index, coalesce(wv.vec, {_EMPTY_MAP}) AS vec
FROM corpus c LEFT JOIN wv USING (keyword, content_index)"""

CLASS_DOCUMENT_VECTOR_PAIRS = BASE + _DOC_TERMS + f"""
SELECT c.keyword, c.content_index, coalesce(cv.vec, {_EMPTY_MAP}) AS class_vec,
       coalesce(wv.vec, {_EMPTY_MAP}) AS doc_vec
FROM corpus c LEFT JOIN cv USING (keyword) LEFT JOIN wv USING (keyword, content_index)"""

DOCUMENT_KEYWORD_SIMILARITY = BASE + _DOC_TERMS + """
SELECT c.keyword, c.content_index, coalesce(pm.n_terms, 0)::BIGINT AS n_terms,
       CASE WHEN coalesce(pm.n_terms, 0) = 0 OR cv.norm IS NULL OR cv.norm = 0 THEN 0.0
            ELSE coalesce(wv.dot, 0.0) / (sqrt(pm.n_terms) * cv.norm) END AS cosine
FROM corpus c LEFT JOIN pm USING (content_index) LEFT JOIN cv USING (keyword)
LEFT JOIN wv USING (keyword, content_index)"""

NEAREST_KEYWORD = BASE + _DOC_TERMS + """,
dots AS (SELECT dt.content_index, s.keyword, sum(s.tfidf) AS dot
         FROM dt JOIN scores s USING (token) GROUP BY dt.content_index, s.keyword),
cand AS (SELECT d.content_index, d.keyword, d.dot / (sqrt(pm.n_terms) * cv.norm) AS cosine
         FROM dots d JOIN pm USING (content_index) JOIN cv USING (keyword)),
best AS (SELECT * FROM (
           SELECT *, row_number() OVER (PARTITION BY content_index
                                        ORDER BY round(cosine, 12) DESC, keyword ASC) AS rn
           FROM cand) WHERE rn = 1)
SELECT b.content_index, b.keyword, b.cosine,
       EXISTS (SELECT 1 FROM mem m WHERE m.keyword = b.keyword AND m.content_index = b.content_index) AS linked
FROM best b"""


def _raw_text_top_terms() -> str:
    from termscope.plans.annotation_sql import CHECKED
    strings = """,
strings AS (
  SELECT d.content_index, coalesce(s.clean_tokens, '') AS clean_tokens
  FROM doc_content d LEFT JOIN (
    SELECT content_index, string_agg(normal, ' ' ORDER BY sentence_id, token_pos) AS clean_tokens
    FROM clean GROUP BY content_index) s USING (content_index)),
cur AS (SELECT content_index, clean_tokens FROM strings),"""
    return (CHECKED + strings + MEMBERSHIP + "," + CORPUS + "," + TERMS + "," + _band("0.95") + TOP50
            + " SELECT keyword, rank::INTEGER AS rank, token, tf, idf, tfidf FROM top")


# Top 50 terms per keyword when every post's token string comes from annotating its text.
RAW_TEXT_TOP_TERMS = _raw_text_top_terms()
