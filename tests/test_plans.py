"""Physical plan shape: no Python evaluation anywhere, no shuffle where the
work is per row, and only the needed columns read from Parquet."""

import pytest

from featureflow.operators import tags
from featureflow.plans import clicks, passengers, questions, records
from featureflow.sources import manifest


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    questions.clean_text, questions.tf_idf, questions.word_counts, questions.tag_pairs, records.tagged_corpus,
    records.manifest_ingest, passengers.outcome_rate_multi, passengers.area_under_roc, clicks.click_ctr_by_category,
    clicks.click_index_categories, clicks.click_hashed_features,
])
def test_no_python_in_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_text_cleaning_and_tag_expansion_do_not_shuffle(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/question_records.parquet")
    assert "Exchange" not in plan_of(records.tagged_corpus_from(raw))
    q = spark.read.parquet(f"{sf001}/questions.parquet")
    assert "Exchange" not in plan_of(questions.with_clean_text(q))
    assert "Exchange" not in plan_of(tags.explode_tags(q))


def test_passenger_lines_are_split_once(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/manifest_lines.parquet")
    assert plan_of(manifest.ingest(lines, labelled=True)).count("regexp_extract_all") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    df = passengers.outcome_rate(spark, sf001)
    df.collect()
    plan = plan_of(df)
    assert "ReadSchema: struct<survived:int,pclass:string>" in plan or "struct<survived:int,pclass:string>" in plan


def test_top_categories_limit_before_shuffle(spark, sf001):
    df = clicks.click_top_categories(spark, sf001)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or \
        "WindowGroupLimit" in plan_of(df)


def test_hot_value_is_combined_before_the_shuffle(spark):
    # A made-up click table where one category value holds a third of all rows.
    rows = [(i % 2, "hot" if i % 3 == 0 else f"v{i % 500}") for i in range(30000)]
    df = spark.createDataFrame(rows, "label int, c1 string")
    out = clicks.ctr_by_category(df, ["c1"])
    plan = plan_of(out)
    assert "partial_count" in plan and plan.index("partial_count") > plan.index("Exchange")
    got = {r["value"]: r["impressions"] for r in out.collect()}
    assert got["hot"] == 10000 and sum(got.values()) == 30000
