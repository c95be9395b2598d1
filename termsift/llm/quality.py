"""Filter documents by simple text rules and by how far they diverge from their language.

A document's histograms of character classes and of common words are compared
with those of all documents in its language by the Jensen-Shannon distance. Text
in capitals, strewn symbols, tables or one word over and over has another
histogram than prose. Everything is built from Spark's own functions. Texts are
measured once, within their rows; the language references are sums of the
measures, and documents are judged by the measures alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.tables import stored

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Bits for a word's place in its text; no text has more words than they can count.
PLACE_BITS = 28
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The ten most frequent function words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "un", "del"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "que"],
}
# Distances lie between 0 (equal) and 1 (nothing in common).
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.26


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """What stands between ASCII white space; no words for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def _kept_chars(text: Column, kept: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{kept}]+", ""))


def class_counts(words: Column) -> Column:
    """Capitals, digits, symbols, other punctuation and all other characters of the words."""

    def counts(joined: Column) -> Column:
        # Most characters are small letters; the classes are counted in what else there is.
        rest = F.regexp_replace(joined, r"\p{Ll}+", "")
        fields = bind(
            rest,
            lambda r: F.struct(
                _kept_chars(r, r"\p{Lu}").alias("capitals"),
                _kept_chars(r, r"\p{Nd}").alias("digits"),
                _kept_chars(r, SYMBOLS).alias("symbols"),
                _kept_chars(r, r"\p{P}\p{S}").alias("marks"),
            ),
        )
        return bind(
            fields,
            lambda c: F.array(
                c["capitals"], c["digits"], c["symbols"], c["marks"] - c["symbols"], F.length(joined) - c["capitals"] - c["digits"] - c["marks"]
            ).cast("array<long>"),
        )

    return bind(F.array_join(words, ""), counts)


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more, the first one included."""
    place = (1 << PLACE_BITS) - 1

    def covered(w: Column) -> Column:
        def window(i: Column) -> Column:
            return F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))

        def same_next(s: Column, same: Callable[[Column, Column], Column], at: Callable[[Column], Column]) -> Column:
            """Places of the neighbours in a sorted array that are the same."""
            pairs = F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(same(a, b), F.array(at(a), at(b))))
            return F.array_distinct(F.flatten(F.array_compact(pairs)))

        # A number holds the upper part of a window's hash and its place, and sorts fast. Windows
        # that look equal so far are compared by their full hash.
        packed = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: window(i).bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long")))
        maybe = bind(
            F.sort_array(packed),
            lambda s: same_next(s, lambda a, b: a.bitwiseXOR(b) <= place, lambda a: a.bitwiseAND(F.lit(place)).cast("int")),
        )
        full = F.sort_array(F.transform(maybe, lambda i: F.struct(window(i).alias("h"), i.alias("i"))))
        starts = bind(full, lambda s: same_next(s, lambda a, b: a["h"] == b["h"], lambda a: a["i"]))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    return bind(words, lambda w: F.when(F.size(w) > 3, covered(w)).otherwise(0))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The distance between two arrays of counts or shares, each scaled to a sum of 1."""

    def scaled(x: Column) -> Column:
        x = x.cast("array<double>")
        return bind(F.struct(x.alias("x"), F.aggregate(x, F.lit(0.0), lambda a, b: a + b).alias("sum")),
                    lambda s: F.transform(s["x"], lambda v: v / F.greatest(s["sum"], F.lit(1e-300))))

    def half(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b)) / 2).otherwise(0.0)

    terms = F.zip_with(scaled(p), scaled(q), lambda a, b: half(a, b) + half(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def word_counts(words: Column, asked: Column) -> Column:
    """How often each of the words ``asked`` occurs, and last all other words."""

    def count(w: Column) -> Column:
        # Each word gets spaces of its own, so cutting a word out shortens the text by its occurrences.
        spaced = F.concat(F.lit(" "), F.array_join(w, "  "), F.lit(" "))

        def occurrences(text: Column, a: Column) -> Column:
            cut = F.replace(text, F.concat(F.lit(" "), a, F.lit(" ")), F.lit(""))
            return ((F.octet_length(text) - F.octet_length(cut)) / (F.octet_length(a) + 2)).cast("long")

        counts = bind(spaced, lambda text: F.transform(asked, lambda a: occurrences(text, a)))
        return bind(counts, lambda n: F.concat(n, F.array(F.size(w) - _sum(n))))

    return bind(words, count)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def measure(text: Column, lang: Column, common_words: dict[str, list[str]]) -> Column:
    """A struct of what one text holds: word, line and repeat counts and both histograms."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    asked = F.array().cast("array<string>")
    for name, words in common_words.items():
        asked = F.when(lang == name, F.array(*map(F.lit, words))).otherwise(asked)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(
        split_words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            word_counts(w, asked).alias("words"),
            class_counts(w).alias("classes"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )


def judge(
    df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    common_words: dict[str, list[str]] = COMMON_WORDS,
    max_class_distance: float = MAX_CLASS_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
    drop_text: bool = False,
) -> DataFrame:
    """Adds the struct ``quality`` to every row; a column of that name is replaced.

    Its fields: ``n_words, word_chars, n_symbols, n_dup_lines`` (lines with a word
    that equal an earlier one), ``n_repeat_words, base_failed, class_distance,
    word_distance, kept``. Texts of fewer than 50 words, or with over half their
    words in repeated windows, fail the base rules and are not kept, however close
    they come to their language. A null text has no words. Rows with a null label
    are compared with each other; a language without a list of common words is
    judged by its characters alone. ``drop_text`` leaves the text column out.

    The measures are written once, with the columns of ``df``, to the session's
    shared folder. The references that reach the driver hold a few dozen numbers
    for each label; labels are language codes, a few hundred at most.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(""))
    measured = df.withColumn("quality", measure(F.col(text_col), lang, common_words))
    measured = stored(measured.drop(text_col) if drop_text else measured, "quality")

    def sums(field: str, size: int) -> Column:
        return F.array(*[F.coalesce(F.sum(F.get(F.col(f"quality.{field}"), F.lit(i))), F.lit(0)) for i in range(size)]).alias(field)

    slots = 1 + max(map(len, common_words.values()), default=0)
    references = measured.groupBy(lang.alias("lang")).agg(sums("classes", 5), sums("words", slots)).collect()

    def reference(field: str) -> Column:
        chosen = F.lit(None).cast("array<long>")
        for r in references:
            size = 5 if field == "classes" else 1 + len(common_words.get(r["lang"], []))
            chosen = F.when(lang == r["lang"], F.array(*map(F.lit, r[field][:size]))).otherwise(chosen)
        return chosen

    q = F.col("quality.measured")
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
    near = (F.col("quality.c") <= max_class_distance) & (F.col("quality.w") <= max_word_distance)
    own = F.col("quality")
    judged = F.struct(
        own.alias("measured"),
        jensen_shannon(own["classes"], reference("classes")).alias("c"),
        jensen_shannon(own["words"], reference("words")).alias("w"),
    )
    return (
        measured.withColumn("quality", judged)
        .withColumn(
            "quality",
            F.struct(
                q["n_words"].alias("n_words"),
                _sum(q["classes"]).alias("word_chars"),
                q["classes"][2].alias("n_symbols"),
                q["n_dup_lines"].alias("n_dup_lines"),
                q["n_repeat_words"].alias("n_repeat_words"),
                failed.alias("base_failed"),
                F.col("quality.c").alias("class_distance"),
                F.col("quality.w").alias("word_distance"),
                (~failed & near).alias("kept"),
            ),
        )
    )
