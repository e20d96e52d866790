from pyspark.sql import functions as F

from termlens.functions.text import name_pieces, split_bigram, unite_bigram, word_tokens


def tokens_of(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", word_tokens(F.col("t")).alias("w")).orderBy("i").collect()
    return [r.w for r in rows]


def test_hand_cases(spark):
    cases = {
        "I’m live at 5 p.m. with @River_DHS #StayHome": "i’m live at 5 p.m with river_dhs stayhome",
        "COVID-19 #COVIDー19 1,000 3.5": "covid 19 covid ー 19 1,000 3.5",
        "Hawaiʻi Ohio's actualización &gt;&gt;": "hawaiʻi ohio's actualización gt gt",
        "see https://t.co/AbCdEfGhIj U.S. ❤️ pre-K": "see https t.co abcdefghij u.s pre k",
    }
    got = tokens_of(spark, list(cases))
    assert [" ".join(g) for g in got] == list(cases.values())


def test_empty_inputs_give_no_tokens(spark):
    assert tokens_of(spark, ["!!!", "", None]) == [[], [], []]


def test_very_long_token(spark):
    got = tokens_of(spark, ["a1" * 20000])
    assert got == [["a1" * 20000]]


def test_words_are_lower_case_without_space(spark):
    got = tokens_of(spark, ["Mixed CASE Ünïcode\tTabs\nnew LINES  ＡＢＣ"])[0]
    assert all(w == w.lower() and not any(ch.isspace() for ch in w) and w for w in got)


def test_name_pieces(spark):
    df = spark.createDataFrame([("  J. B. Que-Tal ",), ("Nell O'Dell",), (None,)], "g string")
    got = [r.p for r in df.select(name_pieces("g").alias("p")).collect()]
    assert got[0] == ["j.", "b.", "que", "tal"]
    assert got[1] == ["nell", "o", "dell"]
    assert got[2] is None


def test_bigram_split_and_unite_round_trip(spark):
    df = spark.createDataFrame([("stay home",), ("i’m proud",)], "b string")
    w1, w2 = split_bigram("b")
    back = df.select("b", unite_bigram(w1, w2).alias("u")).collect()
    assert all(r.b == r.u for r in back)
