import re


from textwatch.functions.text import WHITESPACE, hotel_key, is_blank, ngrams, remove_stop_words, strip_ws, tokenize
from textwatch.sources.tables import read_table

PY_TOKEN = re.compile(r"(?u)\b\w\w+\b")


def test_tokens_match_python_word_pattern(spark, medium_dir):
    rows = read_table(spark, medium_dir, "reviews").where("text IS NOT NULL").select("text", tokenize("text").alias("t")).collect()
    assert rows
    for r in rows:
        assert list(r["t"]) == PY_TOKEN.findall(r["text"].lower())


def test_token_examples(spark):
    df = spark.createDataFrame([("Café a I'm x_1 42 naïve",), ("naïve",), ("",), ("  ",)], "text string")
    got = [list(r[0]) for r in df.select(tokenize("text")).collect()]
    assert got == [["café", "x_1", "42", "naïve"], ["nai", "ve"], [], []]


def test_whitespace_is_pythons_strip_set():
    every = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    assert sorted(WHITESPACE) == sorted(every)
    assert len(WHITESPACE) == 29


def test_strip_and_blank(spark):
    values = ["\t good \u3000", " ", "x ", None, "", "a b"]
    df = spark.createDataFrame([(v,) for v in values], "text string")
    got = df.select(strip_ws("text").alias("s"), is_blank("text").alias("b")).collect()
    for v, r in zip(values, got):
        assert r["s"] == (None if v is None else v.strip())
        assert r["b"] == (v is None or v.strip() == "")


def test_stop_words_and_bigrams_bridge_removed_words(spark):
    df = spark.createDataFrame([("The room was clean.",), ("Clean, clean bed! Room",), ("the a",)], "text string")
    terms = df.select(ngrams(remove_stop_words(tokenize("text"), ["the", "was"])).alias("t")).collect()
    assert [list(r["t"]) for r in terms] == [
        ["room", "clean", "room clean"],
        ["clean", "clean", "bed", "room", "clean clean", "clean bed", "bed room"],
        [],
    ]


def test_ngram_range(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "t array<string>")
    got = [list(r[0]) for r in df.select(ngrams("t", 2, 3)).collect()]
    assert got == [["a b", "b c", "a b c"], [], []]


def test_hotel_key(spark):
    df = spark.createDataFrame([("  Grand_Meridian ",), (None,)], "h string")
    assert [r[0] for r in df.select(hotel_key("h")).collect()] == ["grand-meridian", None]
