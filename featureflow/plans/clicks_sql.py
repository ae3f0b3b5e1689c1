"""DuckDB statements of the expected results of the click-log jobs."""

from featureflow.presets import CLICK_CAT_COLS, CLICK_INT_COLS


def _union(cols, select):
    return "\nUNION ALL ".join(select(c) for c in cols)


_CAT_LONG = _union(CLICK_CAT_COLS, lambda c: f"SELECT '{c}' AS column_name, {c} AS value, label FROM click_log")
_INT_LONG = _union(CLICK_INT_COLS, lambda c: f"SELECT '{c}' AS column_name, {c} AS value FROM click_log")

CLICK_DAILY_CTR_SQL = """
SELECT day, count(*)::BIGINT AS impressions, count_if(label = 1)::BIGINT AS clicks,
  count_if(label = 1) / count(*) AS ctr
FROM click_log GROUP BY day"""

CLICK_CTR_BY_CATEGORY_SQL = f"""
WITH long AS ({_CAT_LONG})
SELECT column_name, value, count(*)::BIGINT AS impressions, count_if(label = 1)::BIGINT AS clicks,
  count_if(label = 1) / count(*) AS ctr
FROM long GROUP BY 1, 2"""

CLICK_TOP_CATEGORIES_SQL = f"""
WITH long AS ({_CAT_LONG}),
c AS (SELECT column_name, value, count(*)::BIGINT AS impressions, count_if(label = 1)::BIGINT AS clicks
      FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY impressions DESC, value) AS position FROM c)
SELECT column_name, position::INTEGER AS position, value, impressions, clicks, clicks / impressions AS ctr
FROM r WHERE position <= 10"""

CLICK_INDEX_CATEGORIES_SQL = f"""
WITH long AS ({_CAT_LONG}),
c AS (SELECT column_name, value, count(*)::BIGINT AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n,
  (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1)::DOUBLE AS idx
FROM c"""

CLICK_INTEGER_HISTOGRAM_SQL = f"""
WITH long AS ({_INT_LONG})
SELECT column_name, (CASE WHEN value < 0 THEN -1 ELSE floor(log2(value + 1)) END)::INTEGER AS bin,
  count(*)::BIGINT AS n
FROM long WHERE value IS NOT NULL GROUP BY 1, 2"""

CLICK_NONZERO_MEANS_SQL = _union(
    CLICK_INT_COLS,
    lambda c: f"SELECT '{c}' AS column_name, count_if({c} IS NOT NULL AND {c} <> 0)::BIGINT AS n, "
              f"round(avg(CASE WHEN {c} <> 0 THEN {c} END), 2) AS mean FROM click_log",
)

CLICK_FEATURE_PROFILE_SQL = _union(
    CLICK_INT_COLS + CLICK_CAT_COLS,
    lambda c: f"SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows, count_if({c} IS NULL)::BIGINT AS n_null, "
              f"count(DISTINCT {c})::BIGINT AS n_distinct, "
              + (f"min({c})::BIGINT AS min_value, max({c})::BIGINT AS max_value" if c in CLICK_INT_COLS
                 else "NULL::BIGINT AS min_value, NULL::BIGINT AS max_value")
              + " FROM click_log",
)

CLICK_CHI_SQUARE_SCORES_SQL = f"""
WITH long AS ({_union(CLICK_CAT_COLS, lambda c: f"SELECT {CLICK_CAT_COLS.index(c) + 1} AS pos, '{c}' AS column_name, {c} AS value, label FROM click_log")}),
cells AS (SELECT pos, column_name, value, label, count(*) AS o FROM long GROUP BY ALL),
r AS (SELECT pos, value, sum(o) AS r FROM cells GROUP BY ALL),
c AS (SELECT pos, label, sum(o) AS c FROM cells GROUP BY ALL),
n AS (SELECT pos, sum(o) AS n, count(DISTINCT label) AS labels FROM cells GROUP BY ALL),
v AS (SELECT pos, count(*) AS vals FROM r GROUP BY ALL),
vl AS (SELECT r.pos, r.value, c.label, r.r, c.c FROM r JOIN c ON r.pos = c.pos),
e AS (SELECT vl.pos, vl.r * vl.c / n.n AS expected, coalesce(cells.o, 0) AS o
      FROM vl JOIN n ON n.pos = vl.pos
      LEFT JOIN cells ON cells.pos = vl.pos AND cells.label = vl.label AND cells.value IS NOT DISTINCT FROM vl.value),
s AS (SELECT pos, sum((o - expected) * (o - expected) / expected) AS statistic FROM e GROUP BY pos)
SELECT 'c' || s.pos AS column_name, s.statistic, ((v.vals - 1) * (n.labels - 1))::BIGINT AS dof,
  (row_number() OVER (ORDER BY s.statistic DESC, s.pos))::INTEGER AS rank
FROM s JOIN v USING (pos) JOIN n USING (pos)"""

CLICK_INTEGER_CORRELATION_SQL = "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count_if({a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS n, "
    f"CASE WHEN count_if({a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 "
    f"AND var_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 THEN corr({a}, {b}) END AS corr FROM click_log"
    for i, a in enumerate(CLICK_INT_COLS) for b in CLICK_INT_COLS[i + 1:]
)

_CAT_LONG_DAY = _union(
    CLICK_CAT_COLS, lambda c: f"SELECT '{c}' AS column_name, {c} AS value, label, day FROM click_log"
)

CLICK_CATEGORY_DRIFT_SQL = f"""
WITH long AS ({_CAT_LONG_DAY}),
g AS (SELECT column_name, value,
        count_if(day <= 5) AS tr, count_if(day <= 5 AND label = 1) AS trc,
        count_if(day = 6) AS te, count_if(day = 6 AND label = 1) AS tec
      FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, tr::BIGINT AS train_impressions, trc / tr AS train_ctr,
  te::BIGINT AS test_impressions, tec / te AS test_ctr
FROM g WHERE tr > 0 AND te > 0"""

_INT_LONG_LABEL = _union(CLICK_INT_COLS, lambda c: f"SELECT '{c}' AS column_name, {c} AS value, label FROM click_log")

CLICK_INTEGER_CTR_BY_BAND_SQL = f"""
WITH long AS ({_INT_LONG_LABEL})
SELECT column_name,
  (CASE WHEN value IS NULL THEN NULL WHEN value < 0 THEN -1 ELSE floor(log2(value + 1)) END)::INTEGER AS bin,
  count(*)::BIGINT AS impressions, count_if(label = 1)::BIGINT AS clicks, count_if(label = 1) / count(*) AS ctr
FROM long GROUP BY 1, 2"""

CLICK_DAY_CATEGORY_STABILITY_SQL = f"""
WITH long AS ({_CAT_LONG_DAY}),
v AS (SELECT column_name, value, day, count(*)::BIGINT AS impressions FROM long WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT column_name, value, day, impressions,
  impressions / sum(impressions) OVER (PARTITION BY column_name, day) AS share
FROM v"""
