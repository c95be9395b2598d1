"""Small invented documents with the odd cases that every operator has to take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, slot string, _part int"


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice("the of and river stone walks Über naïve 12 cat. shelf, quick's blue").strip() if rnd.random() < 0.3 else "".join(rnd.choice("abcdeinorst") for _ in range(rnd.randint(2, 9))) for _ in range(words))


def documents(spark):
    """Nulls, empty and very long texts, ties, copies, a repeated row and clashing column names."""
    texts = {
        1: None, 2: "", 3: " \t\n", 4: "one", 5: "two words", 6: prose(1, 300), 7: prose(1, 300),
        8: prose(1, 300) + " extra", 9: prose(2, 30_000), 10: "x" * 5000, 11: "¡½Σας <|endoftext|> 日本",
        12: prose(3, 120) + "\n" + prose(4, 120), 13: prose(4, 120), 14: "a b c " * 200,
    }
    rows = [(i, t, None, "s", None, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA)


def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
