"""Tokenizer profiles as Spark column expressions.

A profile turns a text column into an array of tokens with built-in array
functions only (``split``, ``filter``, ``transform``), so tokenizing runs inside
the JVM next to the scan, with no Python worker involved.

Three profiles are supported:

``standard``
    Split at punctuation, ASCII digits, the backslash and all Unicode white
    space; drop pieces shorter than two code points; then lower-case each piece.
``space_tab``
    Lower-case the whole text first; split at punctuation, the backslash, space,
    tab and every Unicode decimal digit; keep pieces of any length. Newlines and
    other white space stay inside tokens.
``space_tab_keep_backslash``
    As ``space_tab``, but the backslash is not a delimiter.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions of delimiter runs. The punctuation set is the
# 29 characters ( ) [ ] { } . ! ? , ; : + = - _ " ' ` ~ # @ & * % € $ § / and
# the backslash; white space is \t to \r, \x1c to \x1f, \x85 and the Unicode
# separators (\p{Z}); "digits" are ASCII 0-9 or all Unicode decimals (\p{Nd}).
STANDARD_DELIMITERS = r"""[()\[\]{}.!?,;:+=\-_"'`~#@&*%€$§/\\0-9\t-\r\x1c-\x1f\x85\p{Z}]+"""
SPACE_TAB_DELIMITERS = r"""[()\[\]{}.!?,;:+=\-_"'`~#@&*%€$§/\\ \t\p{Nd}]+"""
SPACE_TAB_KEEP_BACKSLASH_DELIMITERS = r"""[()\[\]{}.!?,;:+=\-_"'`~#@&*%€$§/ \t\p{Nd}]+"""


@dataclass(frozen=True)
class Profile:
    """How a text becomes tokens."""

    name: str
    delimiters: str
    lower_first: bool
    min_length: int

    @property
    def token_pattern(self) -> str:
        """Runs of at least ``min_length`` non-delimiter code points."""
        body = self.delimiters[1:-2]  # the class body between "[" and "]+"
        return f"[^{body}]{{{max(self.min_length, 1)},}}"


PROFILES: dict[str, Profile] = {
    "standard": Profile("standard", STANDARD_DELIMITERS, lower_first=False, min_length=2),
    "space_tab": Profile("space_tab", SPACE_TAB_DELIMITERS, lower_first=True, min_length=1),
    "space_tab_keep_backslash": Profile(
        "space_tab_keep_backslash", SPACE_TAB_KEEP_BACKSLASH_DELIMITERS, lower_first=True, min_length=1
    ),
}


def get_profile(profile: str | Profile) -> Profile:
    if isinstance(profile, Profile):
        return profile
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown tokenizer profile {profile!r}; choose one of {sorted(PROFILES)}") from None


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column, profile: str | Profile = "standard") -> Column:
    """Lower-cased tokens of ``text`` in text order, repeats kept.

    Only built-in array and string functions are used, no lambdas, so the
    whole expression runs as generated code. Pieces are the runs of
    non-delimiters of at least the minimum length, measured in code points
    before lower-casing (a one-letter ``İ`` is dropped although its lower-case
    form has two code points). Profiles that lower-case after splitting join
    the pieces with a space, lower-case once and split again: a space is a
    delimiter of every profile, so it never occurs inside a piece and it
    separates words for context-dependent rules (a word-final sigma) exactly
    as the end of a piece does.
    """
    p = get_profile(profile)
    text = _col(text)
    if p.lower_first:
        if p.min_length <= 1:
            return F.array_remove(F.split(F.lower(text), p.delimiters), "")
        return F.regexp_extract_all(F.lower(text), F.lit(p.token_pattern), 0)
    pieces = F.regexp_extract_all(text, F.lit(p.token_pattern), 0)
    return F.array_remove(F.split(F.lower(F.array_join(pieces, " ")), " "), "")


def without_stop_words(token_array: Column, stop_words: Iterable[str] | None) -> Column:
    """Drop tokens found in ``stop_words``, keeping repeats. The list becomes a hashed ``InSet``."""
    words = sorted(set(stop_words or ()))
    if not words:
        return token_array
    return F.filter(token_array, lambda t: ~t.isin(words))


# Control characters that can join stop words into one literal; the first one
# that no word contains is used.
_SEPARATORS = ("\x01", "\x02", "\x03", "\x04")


def word_array(words: Iterable[str]) -> Column:
    """A constant array of ``words``: one string literal split by a separator
    no word contains. Catalyst folds it into a single literal array."""
    words = sorted(set(words))
    for sep in _SEPARATORS:
        if not any(sep in w for w in words):
            return F.split(F.lit(sep.join(words)), sep)
    return F.array(*[F.lit(w) for w in words])


def terms(
    text: str | Column,
    profile: str | Profile = "standard",
    stop_words: Iterable[str] | None = None,
    distinct: bool = True,
) -> Column:
    """The terms of a document: tokens without stop words, each once by default."""
    toks = tokens(text, profile)
    words = sorted(set(stop_words or ()))
    if not distinct:
        return without_stop_words(toks, words)
    if not words:
        return F.array_distinct(toks)
    # array_except keeps each element once, in first-seen order, minus the stop words.
    return F.array_except(toks, word_array(words))
