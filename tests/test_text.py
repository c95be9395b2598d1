import pytest
from pyspark.sql import functions as F

from termsift.functions.text import terms, tokens

# (input, standard, space_tab, space_tab_keep_backslash); None means "same as space_tab".
CASES = [
    ("Don't STOP-me_now", ["don", "stop", "me", "now"], ["don", "t", "stop", "me", "now"], None),
    ("mp3player 4K", ["mp", "player"], ["mp", "player", "k"], None),
    ("one\ntwo", ["one", "two"], ["one\ntwo"], None),
    ("end.\nNext", ["end", "next"], ["end", "\nnext"], None),
    ("left\\right", ["left", "right"], ["left", "right"], ["left\\right"]),
    ("x|y <b> ^ w", ["x|y", "<b>"], ["x|y", "<b>", "^", "w"], None),
    ("10€ §5 $cost", ["cost"], ["cost"], None),
    ("ab\xa0cd", ["ab", "cd"], ["ab\xa0cd"], None),
    ("ab\x1fcd", ["ab", "cd"], ["ab\x1fcd"], None),
    ("ab٣cd", ["ab٣cd"], ["ab", "cd"], None),
    ("Ärger ÉTÉ Straße", ["ärger", "été", "straße"], ["ärger", "été", "straße"], None),
    ("İ ok", ["ok"], ["i̇", "ok"], None),
    ("ΟΔΟΣ.ΑΒ", ["οδος", "αβ"], ["οδοσ", "αβ"], None),
    ("it’s “fine”", ["it’s", "“fine”"], ["it’s", "“fine”"], None),
    ("the AND 42", [], [], None),
    ("", [], [], None),
]
STOP = ["the", "and", "is", "a"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, text string")


@pytest.mark.parametrize("profile,idx", [("standard", 1), ("space_tab", 2), ("space_tab_keep_backslash", 3)])
def test_profiles_match_cases(texts, profile, idx):
    got = {
        r["i"]: r["t"]
        for r in texts.select("i", F.filter(tokens("text", profile), lambda t: ~t.isin(STOP)).alias("t")).collect()
    }
    for i, case in enumerate(CASES):
        want = case[idx] if case[idx] is not None else case[2]
        assert got[i] == want, (profile, case[0])


def test_terms_are_distinct_and_stop_free(spark):
    df = spark.createDataFrame([("Deep deep DEEP the sound",)], "text string")
    assert df.select(terms("text", "standard", STOP).alias("t")).first()["t"] == ["deep", "sound"]


def test_standard_terms_obey_laws(spark, data_root):
    import re

    reviews = spark.read.parquet(f"{data_root}/sf0.01/reviews.parquet")
    got = reviews.select(F.explode(terms("review_text", "standard")).alias("t")).distinct().collect()
    bad = re.compile(r"""[()\[\]{}.!?,;:+=\-_"'`~#@&*%€$§/\\0-9]""")
    for r in got:
        t = r["t"]
        assert len(t) >= 2 and not bad.search(t) and not any(ch.isspace() for ch in t)
        assert t.lower() == t or "̇" in t
