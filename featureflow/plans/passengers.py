"""Passenger profiling and preparation jobs over the parsed passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions.names import extract_title as title_of
from featureflow.functions.names import title_group
from featureflow.functions.numeric import bucket, fill_blank, log10_rounded
from featureflow.operators import encode, impute, profile, selection, stats
from featureflow.operators.bands import outcome_bands
from featureflow.operators.features import feature_array, preparation_pipeline
from featureflow.operators.roc import area_moments, gap_error
from featureflow.plans.survival import read_passengers
from featureflow.presets import AGE_SPLITS, DEFAULT_SELECT_K, FARE_LOG_SPLITS, FEATURES


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per port value; NULL and '' are separate groups."""
    return profile.value_counts(read_passengers(spark, data_dir), "embarked")


def outcome_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival profile per passenger class."""
    return profile.outcome_rate(read_passengers(spark, data_dir), "pclass", "survived")


def outcome_rate_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival profile of class, sex and port in one result."""
    return profile.outcome_rate_multi(read_passengers(spark, data_dir), ["pclass", "sex", "embarked"], "survived")


def outcome_rate_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival profile per preset age band (NULL age its own group)."""
    return profile.outcome_rate(read_passengers(spark, data_dir), bucket("age", AGE_SPLITS), "survived",
                                name="age_bucket")


def outcome_rate_fare_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival profile per preset fare band; missing and zero fares count as
    the mean of the others, rounded half up to cents."""
    p = read_passengers(spark, data_dir)
    paid = F.col("fare").isNotNull() & (F.col("fare") != 0)
    mean = p.where(paid).agg(F.round(F.avg("fare"), 2)).first()[0]
    filled = p.withColumn("fare", F.when(paid, F.col("fare")).otherwise(F.lit(mean).cast("double")))
    filled = filled.withColumn("fare_log", log10_rounded("fare"))
    band = bucket("fare_log", FARE_LOG_SPLITS, clamp=True)
    return profile.outcome_rate(filled, band, "survived", name="fare_bucket")


def title_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival profile per title group (0.0 for other titles)."""
    return profile.outcome_rate(read_passengers(spark, data_dir), title_group(title_of("name")), "survived",
                                name="title_group")


def nonzero_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of non-zero, non-missing age and fare."""
    return profile.nonzero_means(read_passengers(spark, data_dir), ["age", "fare"])


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin density histogram of fares."""
    return profile.histogram(read_passengers(spark, data_dir), "fare", 50)


def project_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors with a known, non-zero age; class renamed."""
    p = read_passengers(spark, data_dir)
    kept = p.where((F.col("survived") == 1) & F.col("age").isNotNull() & (F.col("age") != 0))
    return kept.select("passenger_id", F.col("pclass").alias("class"), "sex", "age")


def fill_blank_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing age and fare become 0.0."""
    p = read_passengers(spark, data_dir)
    return p.select("passenger_id", fill_blank("age").alias("age_filled"), fill_blank("fare").alias("fare_filled"))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing port filled with the most frequent port."""
    p = read_passengers(spark, data_dir)
    model = impute.ModeImputer(inputCols=["embarked"]).fit(p)
    return model.transform(p).select("passenger_id", "embarked")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero or missing scoring fares replaced by the training non-zero mean."""
    model = impute.MeanImputer(inputCols=["fare"], zeroIsMissing=["true"]).fit(read_passengers(spark, data_dir))
    return model.transform(read_passengers(spark, data_dir, scoring=True)).select("passenger_id", "fare")


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of every passenger name."""
    return read_passengers(spark, data_dir).select("passenger_id", "name", title_of("name").alias("title"))


def map_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and its preset group."""
    titled = read_passengers(spark, data_dir).select("passenger_id", title_of("name").alias("title"))
    return titled.withColumn("title_group", title_group("title"))


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-10 log of fare, rounded to 5 places."""
    return read_passengers(spark, data_dir).select("passenger_id", "fare", log10_rounded("fare").alias("fare_log"))


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset age band of every passenger."""
    return read_passengers(spark, data_dir).select("passenger_id", "age", bucket("age", AGE_SPLITS).alias("age_bucket"))


def bucketize_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset band of log10(fare), clamped to the outer bands."""
    logged = read_passengers(spark, data_dir).select("passenger_id", log10_rounded("fare").alias("fare_log"))
    return logged.withColumn("fare_bucket", bucket("fare_log", FARE_LOG_SPLITS, clamp=True))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of sex, class and port values."""
    return encode.frequency_index(read_passengers(spark, data_dir), ["sex", "pclass", "embarked"])


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of the survival label on every row."""
    p = read_passengers(spark, data_dir).select("passenger_id", "survived")
    return encode.index_label(p, "survived").withColumnRenamed("label_index", "label")


def correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of fare and numeric class."""
    p = read_passengers(spark, data_dir)
    rows = p.where(F.col("fare").isNotNull() & F.col("pclass").isin("1", "2", "3"))
    return stats.pearson(rows, "fare", F.col("pclass").cast("double"))


def pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of (fare, class)."""
    p = read_passengers(spark, data_dir)
    rows = p.where(F.col("fare").isNotNull() & F.col("pclass").isin("1", "2", "3"))
    rows = rows.select("fare", F.col("pclass").cast("double").alias("class"))
    return stats.principal_components(rows, "fare", "class", ("fare_loading", "class_loading"))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of fare (NULL as 0) against survival."""
    p = read_passengers(spark, data_dir)
    return stats.area_under_roc(p, F.coalesce(F.col("fare"), F.lit(0.0)), "survived", 1)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold of each distinct passenger id."""
    ids = read_passengers(spark, data_dir).select("passenger_id").distinct()
    return ids.withColumn("fold", stats.hash_fold("passenger_id", 10))


def passenger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, blank and zero counts per column and repeated rows."""
    return profile.quality_report(read_passengers(spark, data_dir))


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_passengers(spark, data_dir)
    return preparation_pipeline().fit(p).transform(p)


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square statistic of each prepared feature against survival."""
    return selection.chi_square_table(_prepared(spark, data_dir), FEATURES, "survived")


def chi_square_select(spark: SparkSession, data_dir: str, k: int = DEFAULT_SELECT_K) -> DataFrame:
    """The k best features by chi-square, in feature order, per row."""
    prepared = _prepared(spark, data_dir)
    chosen = selection.top_k(selection.chi_square_table(prepared, FEATURES, "survived"), k, FEATURES)
    return feature_array(prepared).select(
        "passenger_id", F.array(*[F.col(c).cast("double") for c in chosen]).alias("selected")
    )


def family_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival profile per family size aboard (siblings/spouses plus
    parents/children plus the passenger), a common derived feature."""
    size = (F.col("sibsp") + F.col("parch") + 1).cast("int")
    return profile.outcome_rate(read_passengers(spark, data_dir), size, "survived", name="family_size")


def passenger_cabin_deck_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival profile per cabin deck: the first letter of the first cabin
    listed (NULL when no cabin is recorded), a feature the six model features
    leave out."""
    cabin = F.trim(F.col("cabin"))
    deck = F.when(cabin.isNotNull() & (cabin != ""), F.substring(cabin, 1, 1))
    return profile.outcome_rate(read_passengers(spark, data_dir), deck, "survived", name="deck")


def passenger_ticket_prefix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival profile per ticket prefix: the text before the last space of
    the ticket (NULL for a bare number), a passenger field the model
    discards."""
    ticket = F.col("ticket")
    prefix = F.when(F.instr(ticket, " ") > 0, F.regexp_extract(ticket, r"^(.*) [^ ]*$", 1))
    return profile.outcome_rate(read_passengers(spark, data_dir), prefix, "survived", name="ticket_prefix")


def outcome_bucket_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``column_name, bucket, lo, hi, n, positives, rate``: the age and fare
    bands, as many as the presets have, that best separate survivors from the
    others."""
    rows = read_passengers(spark, data_dir).select("age", "fare", "survived")
    found = [(c, band, lo, hi, n, positives, positives / n) for c, splits in (("age", AGE_SPLITS), ("fare", FARE_LOG_SPLITS))
             for band, lo, hi, n, positives in outcome_bands(rows, c, "survived", len(splits) - 1)]
    return spark.createDataFrame(found, "column_name string, bucket int, lo double, hi double, n long, positives long, rate double")


def roc_area_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the fare or the ticket class ranks survivors better: both areas
    under the ROC curve, their variances and covariance, and the difference in
    standard errors."""
    rows = read_passengers(spark, data_dir).select(
        "survived", F.coalesce("fare", F.lit(0.0)).alias("fare"),
        F.when(F.col("pclass") == "1", 3).when(F.col("pclass") == "2", 2).when(F.col("pclass") == "3", 1).otherwise(0).alias("class"))
    found = area_moments(rows, ["fare", "class"], "survived")
    area, covariance = found["area"], found["covariance"]
    error = gap_error(found, "fare", "class") if area["fare"] is not None else 0
    z = (area["fare"] - area["class"]) / error if error else None
    return spark.createDataFrame(
        [(found["n_pos"], found["n_neg"], area["fare"], area["class"], covariance["fare", "fare"], covariance["class", "class"],
          covariance["fare", "class"], z)],
        "n_pos long, n_neg long, auc_fare double, auc_class double, var_fare double, var_class double, covariance double, z double")
