from termsift.sources.stop_list import load_stop_list, stop_list


def test_normalizes_lines(spark):
    raw = "The\n  and \nAND\n\tis\r\n\na".split("\n")
    df = spark.createDataFrame([(w,) for w in raw], "word string")
    assert sorted(r["word"] for r in load_stop_list(df).collect()) == ["a", "and", "is", "the"]


def test_small_list_is_inlined(spark):
    df = spark.createDataFrame([("The",), (" a ",)], "word string")
    sl = stop_list(df)
    assert sl.inline == ("a", "the") and sl.table is None


def test_large_list_stays_a_table(spark):
    df = spark.createDataFrame([(f"w{i}",) for i in range(20)], "word string")
    sl = stop_list(df, max_inline=5)
    assert sl.inline is None and sl.table.count() == 20


def test_table_form_gives_same_counts(spark):
    from termsift.operators import counts as C

    from .helpers import STOP, docs

    words = spark.createDataFrame([(w,) for w in STOP], "word string")
    inline = C.count_table(C.document_counts(docs(spark), stop=stop_list(words)))
    joined = C.count_table(C.document_counts(docs(spark), stop=stop_list(words, max_inline=1)))
    key = lambda r: (r["kind"], r["term"] or "", r["category"] or "", r["count"])
    assert sorted(map(key, inline.collect())) == sorted(map(key, joined.collect()))


def test_profile_is_the_same_for_both_forms_of_the_stop_list(spark, data_root, monkeypatch):
    from termsift.plans import reviews
    from termsift.sources.stop_list import StopList

    folder = f"{data_root}/sf0.001"
    inline = reviews.read_stop_list(spark, folder)
    table = spark.createDataFrame([(w,) for w in inline.inline], "word string")
    want = sorted(map(tuple, reviews.corpus_profile(spark, folder).collect()))
    monkeypatch.setattr(reviews, "read_stop_list", lambda *_: StopList(table=table))
    assert sorted(map(tuple, reviews.corpus_profile(spark, folder).collect())) == want
