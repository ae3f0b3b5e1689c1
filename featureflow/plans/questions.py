"""Question corpus jobs: HTML and text cleaning, tag expansion and tag
statistics, word statistics, and a naive Bayes tag classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.functions import text
from featureflow.operators import bayes, tag_index, tags, terms
from featureflow.presets import HASHED_TERMS
from featureflow.session import cut_lineage, read_parquet
from featureflow.sources import question_dump

QUESTIONS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()), T.StructField("tags", T.StringType()),
])

RECORDS_SCHEMA = "record_id bigint, file_name string, record string"


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed questions with the declared schema."""
    return read_parquet(spark, f"{data_dir}/questions.parquet", QUESTIONS_SCHEMA)


def with_clean_text(questions: DataFrame) -> DataFrame:
    """Adds ``title_clean`` and ``content_clean`` (cleaned visible body)."""
    return questions.withColumns({
        "title_clean": text.clean_text("title"),
        "content_clean": text.clean_text(text.strip_html("content")),
    })


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_questions(spark, data_dir).select("id", text.strip_html("content").alias("text"))


def strip_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_questions(spark, data_dir).select("id", text.strip_newlines("content").alias("content"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_questions(spark, data_dir).select("id", text.tokens("title").alias("tokens"))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    q = read_questions(spark, data_dir)
    return q.select("id", text.strip_punctuation(text.tokens("title")).alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_questions(spark, data_dir).select("id", text.clean_words("title").alias("tokens"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_clean_text(read_questions(spark, data_dir)).select("id", "title_clean", "content_clean")


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_questions(spark, data_dir).select("id", text.normalize_words("title").alias("normalized"))


def regex_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    q = read_questions(spark, data_dir)
    return q.select("id", text.regex_tokens(text.strip_html("content")).alias("tokens"))


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.explode_tags(read_questions(spark, data_dir))


def join_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    q = read_questions(spark, data_dir)
    return tags.join_tags(tags.explode_tags(q), q.select("id", "title", "content")).select(
        "id", "tag", "title", "content"
    )


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_counts(read_questions(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_pairs(read_questions(spark, data_dir))


def duplicate_question_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.duplicate_ids(read_questions(spark, data_dir), "id", ["title", "content", "tags"])


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.word_counts(with_clean_text(read_questions(spark, data_dir)), "content_clean")


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.tf_idf(with_clean_text(read_questions(spark, data_dir)), "id", "content_clean")


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.hashed_term_counts(with_clean_text(read_questions(spark, data_dir)), "id", "content_clean",
                                    HASHED_TERMS)


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) predicting a question's first tag
    from the word counts of its cleaned title and body; trained on even ids,
    predicting odd ids. An odd id with several distinct rows gets the
    prediction of its smallest row, so each id has one answer."""
    q = read_questions(spark, data_dir).dropDuplicates()
    q = q.withColumn("first_tag", F.split("tags", " ")[0]).where(F.col("first_tag") != "")
    train = with_clean_text(q.where(F.col("id") % 2 == 0))
    test = q.where(F.col("id") % 2 != 0).groupBy("id").agg(F.min(F.struct("title", "content", "tags")).alias("row"))
    test = with_clean_text(test.select("id", "row.*"))
    words = F.concat(text.words_of("title_clean"), text.words_of("content_clean"))
    return bayes.classify(train.select("first_tag", words.alias("words")), test.select("id", words.alias("words")),
                          "first_tag", "id").withColumnRenamed("first_tag", "predicted_tag")


def tag_cooccurrence_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tag_a, tag_b, n_questions, lift``: how much more often two tags share
    a question than independence predicts, lift = n_ab * N / (n_a * n_b) with
    N the distinct ids carrying any non-empty tag. Both sides of each join
    are per-tag aggregates, so no raw rows are joined."""
    q = read_questions(spark, data_dir)
    counts = tags.tag_counts(q).select("tag", "n_questions")
    n_ids = tags.tag_pieces(q).select("id").distinct().count()
    pairs = tags.tag_pairs(q)
    a = counts.select(F.col("tag").alias("tag_a"), F.col("n_questions").alias("n_a"))
    b = counts.select(F.col("tag").alias("tag_b"), F.col("n_questions").alias("n_b"))
    joined = pairs.join(a, "tag_a").join(b, "tag_b")
    lift = F.col("n_questions") * F.lit(float(n_ids)) / (F.col("n_a") * F.col("n_b"))
    return joined.select("tag_a", "tag_b", "n_questions", lift.alias("lift"))


def question_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first_tag, n_rows, title_words_avg, content_words_avg,
    content_words_max`` over the cleaned words of each question row, per
    non-empty first tag, to see which tags carry short or long questions."""
    q = with_clean_text(read_questions(spark, data_dir)).withColumn("first_tag", F.split("tags", " ")[0])
    sized = q.where(F.col("first_tag") != "").select(
        "first_tag",
        F.size(text.words_of("title_clean")).alias("title_words"),
        F.size(text.words_of("content_clean")).alias("content_words"),
    )
    return sized.groupBy("first_tag").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("title_words").alias("title_words_avg"),
        F.avg("content_words").alias("content_words_avg"),
        F.max("content_words").cast("bigint").alias("content_words_max"),
    )


def question_answer_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tag, n_questions, n_any, n_all, share_any, share_all``: how many of a
    tag's questions mention at least one, or every one, of the tag's own words
    in their body, to judge how well text predicts tags. Distinct ids count;
    each row is looked at on its own, in place."""
    rows = read_questions(spark, data_dir).select(
        "id", text.words_of(text.clean_text(text.strip_html("content"))).alias("body"), F.array_distinct(text.split_tags("tags")).alias("tags"))
    pairs = rows.select("id", "body", F.explode("tags").alias("tag")).where("tag != ''")
    own = pairs.select("id", "tag", "body", text.clean_words(F.translate("tag", "-", " ")).alias("own"))
    mentions = own.select("id", "tag", F.arrays_overlap("own", "body").alias("some"),
                          ((F.size("own") > 0) & (F.size(F.array_except("own", "body")) == 0)).alias("every"))
    per_id = mentions.groupBy("tag", "id").agg(F.max("some").alias("some"), F.max("every").alias("every"))
    counts = per_id.groupBy("tag").agg(F.count(F.lit(1)).alias("n_questions"), F.count_if("some").alias("n_any"), F.count_if("every").alias("n_all"))
    return counts.select("*", (F.col("n_any") / F.col("n_questions")).alias("share_any"), (F.col("n_all") / F.col("n_questions")).alias("share_all"))


def suggest_question_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``record_id, id, rank, tag, score``: three tags for every question of
    the dump, learned from the tagged archive. Equal questions are looked up
    once, and so get the same tags."""
    def with_words(rows: DataFrame) -> DataFrame:
        rows = with_clean_text(rows)
        return rows.withColumn("words", F.concat(text.words_of("title_clean"), text.words_of("content_clean")))

    archive = with_words(read_questions(spark, data_dir).dropDuplicates()).select(
        "words", F.filter(F.coalesce(text.split_tags("tags"), F.array().cast("array<string>")), lambda t: t != "").alias("tags"))
    index = tag_index.fit_tag_index(archive)
    new = question_dump.ingest(read_parquet(spark, f"{data_dir}/question_records.parquet", RECORDS_SCHEMA))
    new = cut_lineage(spark, new.withColumn("question", F.sha2(F.to_json(F.struct("title", "content")), 256)))
    once = cut_lineage(spark, with_words(new.dropDuplicates(["question"])).select("question", "words"))
    return new.select("record_id", "id", "question").join(tag_index.suggest_tags(index, once, "question"), "question").drop("question")
