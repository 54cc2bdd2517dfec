"""Reference SQL (DuckDB dialect) for the first annotation stages: spans, sentences, tokens.

The sentence and token patterns are those of termscope.functions.text; the
pieces they match tile the text, so offsets are running sums of piece lengths.
"""

from termscope.functions.text import SENTENCE, TOKEN, WS

DOCUMENT_SPANS = """
SELECT content_index, 0 AS begin_pos, (length(coalesce(content, '')) - 1)::INTEGER AS end_pos,
       coalesce(content, '') AS text
FROM doc_content"""

_SENTENCES = f"""
pieces AS (
  SELECT content_index, p, i,
         list_sum(list_transform(list_slice(p, 1, i - 1), lambda x: length(x))) AS start
  FROM (SELECT content_index, regexp_extract_all(coalesce(content, ''), '{SENTENCE}') AS p FROM doc_content),
       LATERAL (SELECT unnest(generate_series(1, len(p))) AS i)),
trimmed AS (
  SELECT content_index, i,
         regexp_replace(p[i], '^[{WS}]+|[{WS}]+$', '', 'g') AS sentence,
         coalesce(start, 0) + length(p[i]) - length(regexp_replace(p[i], '^[{WS}]+', '')) AS begin_pos
  FROM pieces),
sents AS (
  SELECT content_index, (row_number() OVER (PARTITION BY content_index ORDER BY i) - 1)::INTEGER AS sentence_id,
         begin_pos::INTEGER AS begin_pos, (begin_pos + length(sentence) - 1)::INTEGER AS end_pos, sentence
  FROM trimmed WHERE length(sentence) > 0)"""

SENTENCE_SPLIT = "WITH" + _SENTENCES + " SELECT * FROM sents"

TOKENIZE_SENTENCES = "WITH" + _SENTENCES + f""",
m AS (
  SELECT content_index, sentence_id, begin_pos AS sb, t, k,
         coalesce(list_sum(list_transform(list_slice(t, 1, k - 1), lambda x: length(x))), 0) AS off
  FROM (SELECT *, regexp_extract_all(sentence, '{TOKEN}') AS t FROM sents),
       LATERAL (SELECT unnest(generate_series(1, len(t))) AS k))
SELECT content_index, sentence_id, (k - 1)::INTEGER AS token_pos,
       (sb + off + length(t[k]) - length(regexp_replace(t[k], '^[{WS}]+', '')))::INTEGER AS begin_pos,
       (sb + off + length(t[k]) - 1)::INTEGER AS end_pos,
       regexp_replace(t[k], '^[{WS}]+', '') AS token
FROM m"""

# Spelling, stated by brute force: every vocabulary word at edit distance 1
# from an eligible word is a candidate; the bigram counts with the
# neighbouring tokens, then the word count, then the word decide.
CHECKED = "WITH" + _SENTENCES + f""",
m AS (
  SELECT content_index, sentence_id, begin_pos AS sb, t, k,
         coalesce(list_sum(list_transform(list_slice(t, 1, k - 1), lambda x: length(x))), 0) AS off
  FROM (SELECT *, regexp_extract_all(sentence, '{TOKEN}') AS t FROM sents),
       LATERAL (SELECT unnest(generate_series(1, len(t))) AS k)),
toks AS (
  SELECT content_index, sentence_id, (k - 1)::INTEGER AS token_pos,
         (sb + off + length(t[k]) - length(regexp_replace(t[k], '^[{WS}]+', '')))::INTEGER AS begin_pos,
         (sb + off + length(t[k]) - 1)::INTEGER AS end_pos,
         regexp_replace(t[k], '^[{WS}]+', '') AS token
  FROM m),
vocab AS (SELECT word, max(n) AS n FROM spell_vocab WHERE word IS NOT NULL GROUP BY word),
bg AS (SELECT left_word, right_word, max(n) AS n FROM word_bigrams
       WHERE left_word IS NOT NULL AND right_word IS NOT NULL GROUP BY 1, 2),
ctx AS (
  SELECT *, lower(token) AS lc,
         lower(lag(token) OVER (PARTITION BY content_index, sentence_id ORDER BY token_pos)) AS prev,
         lower(lead(token) OVER (PARTITION BY content_index, sentence_id ORDER BY token_pos)) AS nxt
  FROM toks),
todo AS (
  SELECT * FROM ctx
  WHERE regexp_full_match(token, '\\p{{L}}{{4,}}') AND lc NOT IN (SELECT word FROM vocab)),
cands AS (
  SELECT t.content_index, t.sentence_id, t.token_pos, v.word AS cand, v.n AS cand_n,
         coalesce(l.n, 0) + coalesce(r.n, 0) AS score
  FROM todo t JOIN vocab v ON levenshtein(t.lc, v.word) = 1
  LEFT JOIN bg l ON l.left_word = t.prev AND l.right_word = v.word
  LEFT JOIN bg r ON r.left_word = v.word AND r.right_word = t.nxt),
best AS (
  SELECT content_index, sentence_id, token_pos,
         arg_min(cand, (-score, -cand_n, cand)) AS cand
  FROM cands GROUP BY 1, 2, 3),
checked AS (
  SELECT c.content_index, c.sentence_id, c.token_pos, c.begin_pos, c.end_pos, c.token,
         CASE WHEN b.cand IS NULL THEN c.token
              WHEN left(c.token, 1) = upper(left(c.token, 1)) AND left(c.token, 1) <> lower(left(c.token, 1))
              THEN upper(left(b.cand, 1)) || substr(b.cand, 2)
              ELSE b.cand END AS checked
  FROM ctx c LEFT JOIN best b USING (content_index, sentence_id, token_pos)),
lem AS (SELECT form, min(lemma) AS lemma FROM lemma_forms WHERE form IS NOT NULL AND lemma IS NOT NULL GROUP BY form),
stops AS (SELECT DISTINCT word FROM stop_list WHERE word IS NOT NULL),
marked AS (
  SELECT c.*, coalesce(l.lemma, c.checked) AS lemma,
         nullif(regexp_replace(coalesce(l.lemma, c.checked), '[^\\p{{L}}+]', '', 'g'), '') AS normal
  FROM checked c LEFT JOIN lem l ON l.form = c.checked),
clean AS (SELECT * FROM marked WHERE normal IS NOT NULL AND lower(normal) NOT IN (SELECT word FROM stops))"""

_COLS = "content_index, sentence_id, token_pos, begin_pos, end_pos"

SPELL_CORRECT = CHECKED + f" SELECT {_COLS}, token, checked FROM checked"
LEMMATIZE_TOKENS = CHECKED + f" SELECT {_COLS}, token, checked, lemma FROM marked"
NORMALIZE_TOKENS = CHECKED + f" SELECT {_COLS}, token, lemma, normal FROM marked WHERE normal IS NOT NULL"
REMOVE_STOP_WORDS = CHECKED + f" SELECT {_COLS}, token, normal FROM clean"
CLEAN_TOKEN_STRINGS = CHECKED + """
SELECT d.content_index, coalesce(s.clean_tokens, '') AS clean_tokens
FROM doc_content d LEFT JOIN (
  SELECT content_index, string_agg(normal, ' ' ORDER BY sentence_id, token_pos) AS clean_tokens
  FROM clean GROUP BY content_index) s USING (content_index)"""
SPELLING_CORRECTION_REPORT = CHECKED + """
SELECT token, checked, count(*) AS n, count(DISTINCT content_index) AS n_docs
FROM checked WHERE token <> checked GROUP BY token, checked"""
