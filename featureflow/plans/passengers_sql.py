"""DuckDB statements of the expected results of the passenger jobs, over tables
registered under their own names. Tests compare each job with its SQL."""

from featureflow.presets import TITLE_GROUPS

_RATE = "floor((200.0 * count_if(survived = 1) + count(*)) / (2.0 * count(*))) / 100.0"

_TITLE = "CASE WHEN strpos(name, ',') > 0 THEN trim(regexp_extract(name, '^[^,]*,([^.,]*)', 1)) END"

_TITLE_GROUP = "CASE title " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in TITLE_GROUPS.items()) + " ELSE 0.0 END"

_AGE_BUCKET = """CASE WHEN age IS NULL OR age < 0 OR age > 150 THEN NULL
  WHEN age < 13 THEN 0.0 WHEN age < 18 THEN 1.0 WHEN age < 23 THEN 2.0 WHEN age < 29 THEN 3.0
  WHEN age < 34 THEN 4.0 WHEN age < 43 THEN 5.0 ELSE 6.0 END"""

_FARE_LOG = "CASE WHEN fare > 0 THEN round(log10(fare), 5) END"

_FARE_BUCKET = """CASE WHEN fare_log IS NULL THEN NULL WHEN fare_log < 0.9 THEN 0.0 WHEN fare_log < 1.2 THEN 1.0
  WHEN fare_log < 1.5 THEN 2.0 ELSE 3.0 END"""

VALUE_COUNTS_SQL = "SELECT embarked, count(*)::BIGINT AS n FROM passengers GROUP BY embarked"

OUTCOME_RATE_SQL = f"""
SELECT pclass, count(*)::BIGINT AS n, count_if(survived = 1)::BIGINT AS positives, {_RATE} AS rate
FROM passengers GROUP BY pclass"""

OUTCOME_RATE_MULTI_SQL = f"""
WITH long AS (
  SELECT 'pclass' AS column_name, pclass AS value, survived FROM passengers
  UNION ALL SELECT 'sex', sex, survived FROM passengers
  UNION ALL SELECT 'embarked', embarked, survived FROM passengers)
SELECT column_name, value, count(*)::BIGINT AS n, count_if(survived = 1)::BIGINT AS positives, {_RATE} AS rate
FROM long GROUP BY column_name, value"""

OUTCOME_RATE_BUCKETED_SQL = f"""
SELECT {_AGE_BUCKET} AS age_bucket, count(*)::BIGINT AS n, count_if(survived = 1)::BIGINT AS positives,
  {_RATE} AS rate
FROM passengers GROUP BY 1"""

TITLE_GROUP_PROFILE_SQL = f"""
WITH t AS (SELECT {_TITLE} AS title, survived FROM passengers)
SELECT {_TITLE_GROUP} AS title_group, count(*)::BIGINT AS n, count_if(survived = 1)::BIGINT AS positives,
  {_RATE} AS rate
FROM t GROUP BY 1"""

NONZERO_MEAN_SQL = """
SELECT round(avg(CASE WHEN age <> 0 THEN age END), 2) AS age_mean,
       round(avg(CASE WHEN fare <> 0 THEN fare END), 2) AS fare_mean
FROM passengers"""

PROJECT_FILTER_SQL = """
SELECT passenger_id, pclass AS class, sex, age FROM passengers
WHERE survived = 1 AND age IS NOT NULL AND age <> 0"""

FILL_BLANK_NUMERIC_SQL = """
SELECT passenger_id, coalesce(age, 0.0) AS age_filled, coalesce(fare, 0.0) AS fare_filled FROM passengers"""

IMPUTE_MODE_SQL = """
WITH fill AS (
  SELECT embarked FROM passengers WHERE embarked IS NOT NULL AND embarked <> ''
  GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)
SELECT passenger_id,
  CASE WHEN embarked IS NULL OR embarked = '' THEN (SELECT embarked FROM fill) ELSE embarked END AS embarked
FROM passengers"""

IMPUTE_MEAN_SQL = """
WITH m AS (SELECT round(avg(CASE WHEN fare <> 0 THEN fare END), 2) AS m FROM passengers)
SELECT passenger_id, CASE WHEN fare IS NULL OR fare = 0 THEN (SELECT m FROM m) ELSE fare END AS fare
FROM passengers_to_score"""

EXTRACT_TITLE_SQL = f"SELECT passenger_id, name, {_TITLE} AS title FROM passengers"

MAP_CATEGORIES_SQL = f"""
WITH t AS (SELECT passenger_id, {_TITLE} AS title FROM passengers)
SELECT passenger_id, title, {_TITLE_GROUP} AS title_group FROM t"""

LOG_TRANSFORM_SQL = f"SELECT passenger_id, fare, {_FARE_LOG} AS fare_log FROM passengers"

BUCKETIZE_SQL = f"SELECT passenger_id, age, {_AGE_BUCKET} AS age_bucket FROM passengers"

BUCKETIZE_LOG_SQL = f"""
WITH l AS (SELECT passenger_id, {_FARE_LOG} AS fare_log FROM passengers)
SELECT passenger_id, fare_log, {_FARE_BUCKET} AS fare_bucket FROM l"""

INDEX_CATEGORIES_SQL = """
WITH long AS (
  SELECT 'sex' AS column_name, sex AS value FROM passengers
  UNION ALL SELECT 'pclass', pclass FROM passengers
  UNION ALL SELECT 'embarked', embarked FROM passengers),
c AS (SELECT column_name, value, count(*)::BIGINT AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n,
  (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1)::DOUBLE AS idx
FROM c"""

INDEX_LABEL_SQL = """
WITH c AS (SELECT survived, count(*) AS n FROM passengers GROUP BY survived),
r AS (SELECT survived, (row_number() OVER (ORDER BY n DESC, survived::VARCHAR) - 1)::DOUBLE AS label FROM c)
SELECT p.passenger_id, p.survived, r.label FROM passengers p JOIN r USING (survived)"""

CORRELATION_SQL = """
WITH r AS (SELECT fare, pclass::DOUBLE AS c FROM passengers WHERE fare IS NOT NULL AND pclass IN ('1', '2', '3'))
SELECT count(*)::BIGINT AS n,
  CASE WHEN count(*) >= 2 AND var_samp(fare) > 0 AND var_samp(c) > 0 THEN corr(fare, c) END AS corr
FROM r"""

AREA_UNDER_ROC_SQL = """
WITH s AS (
  SELECT coalesce(fare, 0.0) AS score, count_if(survived = 1) AS pos, count_if(survived <> 1) AS neg
  FROM passengers GROUP BY 1),
c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS below FROM s)
SELECT sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) AS auc,
  sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg
FROM c"""

ASSIGN_FOLDS_SQL = """
SELECT DISTINCT passenger_id, (('0x' || substr(md5(passenger_id::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER AS fold
FROM passengers"""

_QUALITY_COLUMNS = [
    ("passenger_id", "num"), ("survived", "num"), ("pclass", "str"), ("name", "str"), ("sex", "str"),
    ("age", "num"), ("sibsp", "num"), ("parch", "num"), ("ticket", "str"), ("fare", "num"),
    ("cabin", "str"), ("embarked", "str"),
]

PASSENGER_QUALITY_REPORT_SQL = (
    "WITH rep AS (SELECT (SELECT count(*) FROM passengers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers)) AS r)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows, count_if({c} IS NULL)::BIGINT AS n_null, "
        + (f"count_if(regexp_full_match({c}, ' *'))::BIGINT" if kind == "str" else "0::BIGINT") + " AS n_blank, "
        + (f"count_if({c} = 0)::BIGINT" if kind == "num" else "0::BIGINT") + " AS n_zero, "
        + "(SELECT r FROM rep)::BIGINT AS n_repeated FROM passengers"
        for c, kind in _QUALITY_COLUMNS
    )
)

HISTOGRAM_SQL = """
WITH v AS (SELECT fare AS x FROM passengers WHERE fare IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0 AS w FROM v),
g AS (SELECT v.x, s.lo, s.w, CASE WHEN s.w > 0 THEN floor((v.x - s.lo) / s.w)::INTEGER + 1 ELSE 1 END AS b0
      FROM v, s),
f AS (SELECT CASE WHEN w <= 0 THEN 1 ELSE least(greatest(
        CASE WHEN x < lo + (b0 - 1) * w THEN b0 - 1 WHEN x >= lo + b0 * w THEN b0 + 1 ELSE b0 END, 1), 50) END AS bin
      FROM g),
c AS (SELECT bin, count(*) AS n FROM f GROUP BY bin)
SELECT b.bin::INTEGER AS bin, s.lo + (b.bin - 1) * s.w AS bin_lo, s.lo + b.bin * s.w AS bin_hi,
  coalesce(c.n, 0)::BIGINT AS n, CASE WHEN s.w > 0 THEN coalesce(c.n, 0) / (s.n * s.w) END AS density
FROM range(1, 51) b(bin) CROSS JOIN s LEFT JOIN c ON c.bin = b.bin"""

FAMILY_SIZE_PROFILE_SQL = f"""
SELECT (sibsp + parch + 1)::INTEGER AS family_size, count(*)::BIGINT AS n,
  count_if(survived = 1)::BIGINT AS positives, {_RATE} AS rate
FROM passengers GROUP BY 1"""

PASSENGER_CABIN_DECK_PROFILE_SQL = f"""
SELECT CASE WHEN trim(cabin) <> '' THEN substr(trim(cabin), 1, 1) END AS deck, count(*)::BIGINT AS n,
  count_if(survived = 1)::BIGINT AS positives, {_RATE} AS rate
FROM passengers GROUP BY 1"""

PASSENGER_TICKET_PREFIX_PROFILE_SQL = f"""
SELECT CASE WHEN strpos(ticket, ' ') > 0 THEN regexp_extract(ticket, '^(.*) [^ ]*$', 1) END AS ticket_prefix,
  count(*)::BIGINT AS n, count_if(survived = 1)::BIGINT AS positives, {_RATE} AS rate
FROM passengers GROUP BY 1"""
