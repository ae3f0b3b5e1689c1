"""Click-log jobs: per-feature profiles, click-through rates, rankings,
sketches, and hashed features for click-through models.

Every per-column statistic unpivots the columns and groups (column, value)
with partial aggregation, so a value on a tenth of all rows is combined
map-side and never funnels raw rows into one task.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.operators import encode, profile, selection, stats
from featureflow.operators.terms import sparse_entries
from featureflow.presets import CLICK_CAT_COLS, CLICK_INT_COLS
from featureflow.session import read_parquet
from featureflow.sources.click_log import CLICK_SCHEMA_WITH_DAY

CLICK_HASH_FEATURES = 1 << 18


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log with the declared schema. Every click job fans each row
    out to 13 to 78 entries or trains on it, so a narrow input is spread."""
    return read_parquet(spark, f"{data_dir}/click_log.parquet", CLICK_SCHEMA_WITH_DAY)


def daily_ctr(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("day").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("label") == 1).alias("clicks")
    ).withColumn("ctr", F.col("clicks") / F.col("impressions"))


def ctr_by_category(clicks: DataFrame, cols=CLICK_CAT_COLS) -> DataFrame:
    """``column_name, value, impressions, clicks, ctr``; NULL its own value."""
    long = profile.unpivot_as_text(clicks, cols, keep=["label"])
    grouped = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("label") == 1).alias("clicks")
    )
    return grouped.withColumn("ctr", F.col("clicks") / F.col("impressions"))


def top_categories(clicks: DataFrame, n: int = 10, cols=CLICK_CAT_COLS) -> DataFrame:
    """The n most frequent non-NULL values per column. The row-number filter
    becomes a per-task group limit before the shuffle, so each task ships at
    most n candidates per column."""
    ctr = ctr_by_category(clicks, cols).where(F.col("value").isNotNull())
    order = Window.partitionBy("column_name").orderBy(F.desc("impressions"), F.asc("value"))
    ranked = ctr.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    return ranked.select("column_name", "position", "value", "impressions", "clicks", "ctr")


def feature_profile(clicks: DataFrame) -> DataFrame:
    """``column_name, n_rows, n_null, n_distinct, min_value, max_value``.

    NULL counts and integer ranges come from one global aggregate; exact
    distinct counts from one (column, value) grouping of all columns.
    """
    cols = CLICK_INT_COLS + CLICK_CAT_COLS
    entries = []
    for c in cols:
        is_int = c in CLICK_INT_COLS
        entries.append(F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(c).isNull()).alias("n_null"),
            (F.min(c) if is_int else F.lit(None)).cast("bigint").alias("min_value"),
            (F.max(c) if is_int else F.lit(None)).cast("bigint").alias("max_value"),
        ))
    basics = clicks.agg(F.array(*entries).alias("p")).select(F.inline("p"))
    values = profile.unpivot_as_text(clicks, cols).where(F.col("value").isNotNull())
    distinct = values.select("column_name", "value").distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct")
    )
    joined = basics.join(distinct, "column_name", "left")
    return joined.select("column_name", "n_rows", "n_null", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
                         "min_value", "max_value")


def integer_histogram(clicks: DataFrame) -> DataFrame:
    """``column_name, bin, n`` with bin = floor(log2(v + 1)), -1 if v < 0."""
    long = clicks.select(*CLICK_INT_COLS).unpivot([], CLICK_INT_COLS, "column_name", "value")
    long = long.where(F.col("value").isNotNull())
    return long.groupBy("column_name", stats.log2_bin(F.col("value")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )


def chi_square_scores(clicks: DataFrame) -> DataFrame:
    """Chi-square of each category column (NULL its own value) vs label."""
    table = selection.chi_square_table(clicks, CLICK_CAT_COLS, "label")
    return table.select(F.col("feature").alias("column_name"), "statistic", F.col("dof").cast("bigint"), "rank")


def hashed_features(clicks: DataFrame, num_features: int = CLICK_HASH_FEATURES) -> DataFrame:
    """Adds ``features``: a sparse vector hashing all 39 features.

    Integers are banded by floor(log2(v + 1)) and, like categories, hashed
    as ``column=value`` indicators; a missing value is its own token, so
    missing never reads as zero and outliers cannot dominate.
    """
    tokens = {}
    for c in CLICK_INT_COLS:
        tokens[f"_{c}"] = F.coalesce(stats.log2_bin(F.col(c)).cast("string"), F.lit("NA"))
    for c in CLICK_CAT_COLS:
        tokens[f"_{c}"] = F.coalesce(F.col(c), F.lit("NA"))
    hasher = FeatureHasher(inputCols=list(tokens), outputCol="features", numFeatures=num_features)
    return hasher.transform(clicks.withColumns(tokens)).drop(*tokens)


def click_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_profile(read_clicks(spark, data_dir))


def click_ctr_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr_by_category(read_clicks(spark, data_dir))


def click_daily_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_ctr(read_clicks(spark, data_dir))


def click_chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return chi_square_scores(read_clicks(spark, data_dir))


def click_integer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return integer_histogram(read_clicks(spark, data_dir))


def approx_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct(read_clicks(spark, data_dir), CLICK_CAT_COLS, rsd=0.01)


def approx_integer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_quantiles(read_clicks(spark, data_dir), CLICK_INT_COLS, [0.5, 0.9, 0.99], 10000)


def click_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per impression: label, day and the hashed feature vector's entries."""
    hashed = hashed_features(read_clicks(spark, data_dir))
    entries = sparse_entries("features")
    return hashed.select(
        "label", "day",
        F.transform(entries, lambda e: e["index"]).alias("feature_indices"),
        F.transform(entries, lambda e: e["value"]).alias("feature_values"),
    )


def click_integer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pairwise_correlation(read_clicks(spark, data_dir), CLICK_INT_COLS)


def click_index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.frequency_index(read_clicks(spark, data_dir), CLICK_CAT_COLS)


def click_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories(read_clicks(spark, data_dir))


def click_nonzero_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.nonzero_means_long(read_clicks(spark, data_dir), CLICK_INT_COLS)


def click_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """``column_name, value, train_impressions, train_ctr, test_impressions,
    test_ctr``: click-through rate of every category value on the training
    days (0 to 5) and on the test day (6), for values seen on both, to spot
    features whose meaning drifts between training and scoring. One scan,
    one grouped aggregate with conditional counts."""
    long = profile.unpivot_as_text(read_clicks(spark, data_dir), CLICK_CAT_COLS, keep=["label", "day"])
    train, test = F.col("day") <= 5, F.col("day") == 6
    grouped = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count_if(train).alias("train_impressions"), F.count_if(train & (F.col("label") == 1)).alias("train_clicks"),
        F.count_if(test).alias("test_impressions"), F.count_if(test & (F.col("label") == 1)).alias("test_clicks"),
    )
    both = grouped.where((F.col("train_impressions") > 0) & (F.col("test_impressions") > 0))
    return both.select(
        "column_name", "value", "train_impressions",
        (F.col("train_clicks") / F.col("train_impressions")).alias("train_ctr"),
        "test_impressions", (F.col("test_clicks") / F.col("test_impressions")).alias("test_ctr"),
    )


def click_integer_ctr_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """``column_name, bin, impressions, clicks, ctr`` per integer feature and
    log2 band (floor(log2(v + 1)), -1 for negatives, NULL for missing), to see
    which counts separate clicks. One scan, one grouped aggregate."""
    clicks = read_clicks(spark, data_dir).select("label", *CLICK_INT_COLS)
    long = clicks.unpivot(["label"], CLICK_INT_COLS, "column_name", "value")
    grouped = long.groupBy("column_name", stats.log2_bin(F.col("value")).alias("bin")).agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("label") == 1).alias("clicks")
    )
    return grouped.withColumn("ctr", F.col("clicks") / F.col("impressions"))


def click_day_category_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """``column_name, value, day, impressions, share``: impressions of each
    non-NULL category value per day and its share of that column's non-NULL
    impressions that day, to see which values appear or vanish over the week.
    Day totals are a 26 x days table joined back, not a window over a
    column's values."""
    long = profile.unpivot_as_text(read_clicks(spark, data_dir), CLICK_CAT_COLS, keep=["day"])
    long = long.where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value", "day").agg(F.count(F.lit(1)).alias("impressions"))
    per_day = per_value.groupBy("column_name", "day").agg(F.sum("impressions").alias("day_total"))
    joined = per_value.join(per_day, ["column_name", "day"])
    return joined.select("column_name", "value", "day", "impressions",
                         (F.col("impressions") / F.col("day_total")).alias("share"))


def click_count_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``component, variance, share, loadings``: principal components of the
    integer features, missing values filled with the mean of non-zero ones, to
    see how far the counts can be condensed."""
    clicks = read_clicks(spark, data_dir).select(*CLICK_INT_COLS)
    means = {r["column_name"]: r["mean"] or 0.0 for r in profile.nonzero_means_long(clicks, CLICK_INT_COLS).collect()}
    filled = clicks.select(*[F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c) for c in CLICK_INT_COLS])
    return spark.createDataFrame(stats.standard_components(filled, CLICK_INT_COLS),
                                 "component int, variance double, share double, loadings array<double>")
