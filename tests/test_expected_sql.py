"""Each job with an expected-result SQL statement is compared with DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from featureflow.plans import clicks, clicks_sql, passengers, passengers_sql, questions, questions_sql

CASES = {
    "value_counts": (passengers.value_counts, passengers_sql.VALUE_COUNTS_SQL),
    "outcome_rate": (passengers.outcome_rate, passengers_sql.OUTCOME_RATE_SQL),
    "outcome_rate_multi": (passengers.outcome_rate_multi, passengers_sql.OUTCOME_RATE_MULTI_SQL),
    "outcome_rate_bucketed": (passengers.outcome_rate_bucketed, passengers_sql.OUTCOME_RATE_BUCKETED_SQL),
    "title_group_profile": (passengers.title_group_profile, passengers_sql.TITLE_GROUP_PROFILE_SQL),
    "nonzero_mean": (passengers.nonzero_mean, passengers_sql.NONZERO_MEAN_SQL),
    "project_filter": (passengers.project_filter, passengers_sql.PROJECT_FILTER_SQL),
    "fill_blank_numeric": (passengers.fill_blank_numeric, passengers_sql.FILL_BLANK_NUMERIC_SQL),
    "impute_mode": (passengers.impute_mode, passengers_sql.IMPUTE_MODE_SQL),
    "impute_mean": (passengers.impute_mean, passengers_sql.IMPUTE_MEAN_SQL),
    "extract_title": (passengers.extract_title, passengers_sql.EXTRACT_TITLE_SQL),
    "map_categories": (passengers.map_categories, passengers_sql.MAP_CATEGORIES_SQL),
    "log_transform": (passengers.log_transform, passengers_sql.LOG_TRANSFORM_SQL),
    "bucketize": (passengers.bucketize, passengers_sql.BUCKETIZE_SQL),
    "bucketize_log": (passengers.bucketize_log, passengers_sql.BUCKETIZE_LOG_SQL),
    "index_categories": (passengers.index_categories, passengers_sql.INDEX_CATEGORIES_SQL),
    "index_label": (passengers.index_label, passengers_sql.INDEX_LABEL_SQL),
    "correlation": (passengers.correlation, passengers_sql.CORRELATION_SQL),
    "area_under_roc": (passengers.area_under_roc, passengers_sql.AREA_UNDER_ROC_SQL),
    "assign_folds": (passengers.assign_folds, passengers_sql.ASSIGN_FOLDS_SQL),
    "passenger_quality_report": (passengers.passenger_quality_report, passengers_sql.PASSENGER_QUALITY_REPORT_SQL),
    "histogram": (passengers.histogram, passengers_sql.HISTOGRAM_SQL),
    "explode_tags": (questions.explode_tags, questions_sql.EXPLODE_TAGS_SQL),
    "join_tags": (questions.join_tags, questions_sql.JOIN_TAGS_SQL),
    "tag_counts": (questions.tag_counts, questions_sql.TAG_COUNTS_SQL),
    "tag_pairs": (questions.tag_pairs, questions_sql.TAG_PAIRS_SQL),
    "duplicate_question_ids": (questions.duplicate_question_ids, questions_sql.DUPLICATE_QUESTION_IDS_SQL),
    "strip_newlines": (questions.strip_newlines, questions_sql.STRIP_NEWLINES_SQL),
    "normalize_words": (questions.normalize_words, questions_sql.NORMALIZE_WORDS_SQL),
    "tokenize": (questions.tokenize, questions_sql.TOKENIZE_SQL),
    "strip_punctuation": (questions.strip_punctuation, questions_sql.STRIP_PUNCTUATION_SQL),
    "strip_html": (questions.strip_html, questions_sql.STRIP_HTML_SQL),
    "click_daily_ctr": (clicks.click_daily_ctr, clicks_sql.CLICK_DAILY_CTR_SQL),
    "click_ctr_by_category": (clicks.click_ctr_by_category, clicks_sql.CLICK_CTR_BY_CATEGORY_SQL),
    "click_top_categories": (clicks.click_top_categories, clicks_sql.CLICK_TOP_CATEGORIES_SQL),
    "click_index_categories": (clicks.click_index_categories, clicks_sql.CLICK_INDEX_CATEGORIES_SQL),
    "click_integer_histogram": (clicks.click_integer_histogram, clicks_sql.CLICK_INTEGER_HISTOGRAM_SQL),
    "click_nonzero_means": (clicks.click_nonzero_means, clicks_sql.CLICK_NONZERO_MEANS_SQL),
    "click_feature_profile": (clicks.click_feature_profile, clicks_sql.CLICK_FEATURE_PROFILE_SQL),
    "click_chi_square_scores": (clicks.click_chi_square_scores, clicks_sql.CLICK_CHI_SQUARE_SCORES_SQL),
    "click_integer_correlation": (clicks.click_integer_correlation, clicks_sql.CLICK_INTEGER_CORRELATION_SQL),
    "tag_cooccurrence_lift": (questions.tag_cooccurrence_lift, questions_sql.TAG_COOCCURRENCE_LIFT_SQL),
    "click_category_drift": (clicks.click_category_drift, clicks_sql.CLICK_CATEGORY_DRIFT_SQL),
    "family_size_profile": (passengers.family_size_profile, passengers_sql.FAMILY_SIZE_PROFILE_SQL),
    "click_integer_ctr_by_band": (clicks.click_integer_ctr_by_band, clicks_sql.CLICK_INTEGER_CTR_BY_BAND_SQL),
    "passenger_cabin_deck_profile": (passengers.passenger_cabin_deck_profile,
                                     passengers_sql.PASSENGER_CABIN_DECK_PROFILE_SQL),
    "click_day_category_stability": (clicks.click_day_category_stability,
                                     clicks_sql.CLICK_DAY_CATEGORY_STABILITY_SQL),
    "passenger_ticket_prefix_profile": (passengers.passenger_ticket_prefix_profile,
                                        passengers_sql.PASSENGER_TICKET_PREFIX_PROFILE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x) for x in r))


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    got = _sorted([tuple(_norm(r[c]) for c in df.columns) for r in df.collect()])
    rel = _duck(folder).sql(sql)
    want = _sorted([tuple(_norm(v) for v in r) for r in rel.fetchall()])
    assert df.columns == list(rel.columns)
    assert got == want
