"""Column expressions on small invented rows, including odd ones."""

from pyspark.sql import functions as F

from featureflow.functions import csv, names, numeric, text
from featureflow.presets import AGE_SPLITS, FARE_LOG_SPLITS


def one(spark, col, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("y")).first()["y"]


def test_strip_html_example(spark):
    html = '<script>t="</p>"</script><p>a<b>b</b> &amp;lt;</p>'
    assert one(spark, text.strip_html("x"), html) == "a b &lt;"


def test_strip_html_removes_styles_comments_and_decodes(spark):
    html = "<STYLE>p{}</style><!-- c\n-->x&nbsp;&copy;&middot;&quot;&#39;\n\ty"
    assert one(spark, text.strip_html("x"), html) == "x ©·\"' y"
    assert one(spark, text.strip_html("x"), "") == ""
    assert one(spark, text.strip_html("x"), None) is None


def test_clean_text_example(spark):
    assert one(spark, text.clean_text("x"), "The X-ray, don't\nscan scan !") == "xray dont scan scan"
    assert one(spark, text.clean_text("x"), None) == ""
    assert one(spark, text.clean_text("x"), " !! ?? ") == ""


def test_clean_text_keeps_non_ascii_and_stop_word_spelling(spark):
    assert one(spark, text.clean_text("x"), "Well, I'll shell Café 37°C") == "well ill shell café 37°c"


def test_tokens_of_spaces_is_empty(spark):
    assert one(spark, text.tokens("x"), "   \t ") == []


def test_strip_newlines_keeps_lone_cr(spark):
    assert one(spark, text.strip_newlines("x"), "a\r\nb\nc\rd") == "a b c\rd"


def test_normalize_words_example(spark):
    assert one(spark, text.normalize_words("x"), "Café_1, B-c!") == "caf _1 b c"


def test_regex_tokens_example(spark):
    assert one(spark, text.regex_tokens("x"), "The X-ray, café 37°C") == ["the", "x", "ray", "café", "37", "c"]
    assert one(spark, text.regex_tokens("x"), None) == []
    assert one(spark, text.regex_tokens("x"), "5½ m² 漢字٣") == ["5", "m", "漢字٣"]


def test_term_frequencies(spark):
    tf = text.term_frequencies("x")
    got = one(spark, tf, ["b", "a", "b", "c", "a", "b"], "x array<string>")
    assert [(r["term"], r["tf"]) for r in got] == [("a", 2), ("b", 3), ("c", 1)]
    assert one(spark, tf, [], "x array<string>") == []


def test_extract_title(spark):
    t = names.extract_title("x")
    assert one(spark, t, "Roe, the Countess. of X") == "the Countess"
    assert one(spark, t, "Doe, Ann") == "Ann"
    assert one(spark, t, "No comma here") is None
    assert one(spark, t, "Doe,  Mr .  John") == "Mr"


def test_title_group(spark):
    g = names.title_group(names.extract_title("x"))
    assert one(spark, g, "Roe, the Countess. of X") == 2.0
    assert one(spark, g, "Roe, Prof. X") == 0.0
    assert one(spark, g, "Roe") == 0.0
    assert one(spark, g, "Roe, mr. X") == 0.0


def test_log10_rounded(spark):
    rows = spark.createDataFrame([(1000.0,), (0.0,), (-1.0,), (None,)], "x double")
    got = [r[0] for r in rows.select(numeric.log10_rounded("x")).collect()]
    assert got == [3.0, None, None, None]


def test_age_buckets(spark):
    rows = spark.createDataFrame([(v,) for v in [0.0, 12.99, 13.0, 43.0, 47.0, 150.0, 150.5, -1.0, None]], "x double")
    got = [r[0] for r in rows.select(numeric.bucket("x", AGE_SPLITS)).collect()]
    assert got == [0.0, 0.0, 1.0, 6.0, 6.0, 6.0, None, None, None]


def test_fare_buckets_clamp(spark):
    rows = spark.createDataFrame([(v,) for v in [-0.5, 0.0, 0.9, 1.49, 10.0, 11.0, None]], "x double")
    got = [r[0] for r in rows.select(numeric.bucket("x", FARE_LOG_SPLITS, clamp=True)).collect()]
    assert got == [0.0, 0.0, 1.0, 2.0, 3.0, 3.0, None]


def test_rate_is_half_up_on_exact_fraction(spark):
    rows = spark.createDataFrame([(57, 200), (1, 3), (0, 5), (0, 0)], "p long, n long")
    got = [r[0] for r in rows.select(numeric.rate(F.col("p"), F.col("n"))).collect()]
    assert got == [0.29, 0.33, 0.0, None]


def test_csv_fields_quoting(spark):
    f = csv.csv_fields("x")
    # Made-up records for the test.
    assert one(spark, f, '1,"Doe, Mrs. Ann (Nan"")""",,x') == ["1", 'Doe, Mrs. Ann (Nan")"', "", "x"]
    assert one(spark, f, ",a,") == ["", "a", ""]
    assert one(spark, f, '"a\nb","c"",""d"') == ["a\nb", 'c","d']
    assert one(spark, f, "") == [""]


def test_csv_fields_long_field_does_not_overflow(spark):
    big = '"' + ("x" * 200000) + '","y"'
    assert [len(v) for v in one(spark, csv.csv_fields("x"), big)] == [200000, 1]
