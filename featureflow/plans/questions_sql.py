"""DuckDB statements of the expected results of the question jobs that SQL states
exactly (the stop-word jobs are checked against a plain-Python model)."""

_PIECES = "SELECT id, unnest(string_split(tags, ' ')) AS tag FROM questions WHERE tags IS NOT NULL"

EXPLODE_TAGS_SQL = _PIECES

JOIN_TAGS_SQL = f"""
WITH t AS ({_PIECES})
SELECT t.id, t.tag, q.title, q.content FROM t JOIN questions q ON q.id = t.id"""

TAG_COUNTS_SQL = f"""
WITH t AS ({_PIECES})
SELECT tag, count(DISTINCT id)::BIGINT AS n_questions, count(*)::BIGINT AS n_uses FROM t WHERE tag <> '' GROUP BY tag"""

TAG_PAIRS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, id, tags FROM questions WHERE tags IS NOT NULL),
t AS (SELECT DISTINCT rid, id, unnest(string_split(tags, ' ')) AS tag FROM r),
u AS (SELECT * FROM t WHERE tag <> '')
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.id)::BIGINT AS n_questions
FROM u a JOIN u b ON a.rid = b.rid AND a.tag < b.tag GROUP BY 1, 2"""

DUPLICATE_QUESTION_IDS_SQL = """
SELECT id, count(*)::BIGINT AS n_rows, count(DISTINCT (title, content, tags))::BIGINT AS n_versions
FROM questions GROUP BY id HAVING count(*) >= 2"""

STRIP_NEWLINES_SQL = r"SELECT id, regexp_replace(content, '\r\n|\n', ' ', 'g') AS content FROM questions"

NORMALIZE_WORDS_SQL = """
SELECT id, lower(trim(regexp_replace(title, '[^A-Za-z0-9_]+', ' ', 'g'))) AS normalized FROM questions"""

TOKENIZE_SQL = r"""
SELECT id, list_filter(string_split_regex(lower(title), '[\t\n\x0B\f\r ]+'), lambda x: x <> '') AS tokens FROM questions"""

STRIP_PUNCTUATION_SQL = r"""
SELECT id, list_filter(list_transform(
    list_filter(string_split_regex(lower(title), '[\t\n\x0B\f\r ]+'), lambda x: x <> ''),
    lambda x: regexp_replace(x, '[!-/:-@\[-`{-~]', '', 'g')), lambda x: x <> '') AS tokens
FROM questions"""

STRIP_HTML_SQL = r"""
SELECT id, trim(regexp_replace(
  replace(replace(replace(replace(replace(replace(replace(replace(
    regexp_replace(content, '(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>', ' ', 'g'),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&copy;', '©'), '&middot;', '·'),
    '&amp;', '&'),
  '[\t\n\x0B\f\r ]+', ' ', 'g')) AS text
FROM questions"""

TAG_COOCCURRENCE_LIFT_SQL = f"""
WITH t AS ({_PIECES}),
u AS (SELECT * FROM t WHERE tag <> ''),
c AS (SELECT tag, count(DISTINCT id) AS n FROM u GROUP BY tag),
n AS (SELECT count(DISTINCT id) AS n FROM u),
p AS ({TAG_PAIRS_SQL})
SELECT p.tag_a, p.tag_b, p.n_questions, p.n_questions * (SELECT n FROM n)::DOUBLE / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.tag = p.tag_a JOIN c cb ON cb.tag = p.tag_b"""
