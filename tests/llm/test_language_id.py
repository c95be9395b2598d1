import random

import numpy as np

from termsift.llm import language_id
from tests.llm.rows import nothing

WORDS = {
    "en": "the and of with that have this from they would there their what about which when make like time".split(),
    "de": "der die und nicht auch sich werden haben einen über können müssen für während schön zurück groß".split(),
    "fr": "les des une être avoir pour dans très même où ça déjà après élève français voilà garçon leçon".split(),
}


def sentence(lang, seed):
    rnd = random.Random(f"{lang}{seed}")
    return " ".join(rnd.choice(WORDS[lang]) for _ in range(rnd.randint(5, 60)))


def test_held_out_texts_are_recognised(spark):
    rows = [(i, sentence(lang, i), lang) for i, lang in enumerate(list(WORDS) * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df.where("doc_id < 120"), per_language=30)
    assert model.languages == ["de", "en", "fr"]
    odd = [(900, None, "en"), (901, "", "en"), (902, "12 !?", "fr"), (903, "THE AND " * 40_000, None), (904, sentence("de", 1), None), (904, sentence("de", 1), None)]
    asked = df.where("doc_id >= 120").union(spark.createDataFrame(odd, df.schema))
    got = [(r["doc_id"], r["lang_pred"], r["score"]) for r in language_id.predict(asked, model).collect()]
    assert all(0 <= s <= 1 for _, _, s in got)
    names = {i: n for i, n, _ in got}
    assert len(got) == 66 and {names[i] for i in (900, 901, 902)} == {"und"}
    assert (names[903], names[904]) == ("en", "de")
    held = [names[i] == lang for i, _, lang in rows if i >= 120]
    assert sum(held) >= 0.95 * len(held)
    assert language_id.predict(nothing(spark), model).count() == 0


def test_the_kernel_counts_shared_grams():
    a, b = language_id.presence("abcd"), language_id.presence("bcde")
    shared = len({"b", "c", "d", "bc", "cd", "bcd"})
    assert int((a & b).sum()) == shared
    got = language_id._kernel(np.stack([a]), np.stack([b]))[0, 0]
    assert abs(got - shared / 9) < 1e-6


def test_without_labels_nothing_is_predicted(spark):
    model = language_id.train(nothing(spark))
    assert language_id.classify(["some text", None], model)[0] == ["und", "und"]
