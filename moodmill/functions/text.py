"""Cleaning, tokenising and scoring of English and Chinese text, as built-in expressions."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from moodmill.functions import lexicons
from moodmill.functions.sql import (
    added,
    sql_literal,
    sql_literal_list,
    quote_identifier,
)

CHINESE_CHAR_RANGE = "一-龥"
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# Spelled out, these are one table lookup to the regex engine; ranges are tried one after another.
ALNUM_SPACE_CHARS = f"{string.ascii_letters}{string.digits} "


def has_text(column: str) -> Column:
    """Whether the text holds anything but Unicode white space; null for null."""
    return col(quote_identifier(column)).rlike(f"[^{WHITESPACE_PATTERN}]")


def has_chinese(column: str) -> Column:
    """Whether the text holds a Chinese character. Pure ASCII is ruled out without a search."""
    text = quote_identifier(column)
    return expr(
        f"octet_length({text}) > length({text}) AND {text} RLIKE '[{CHINESE_CHAR_RANGE}]'"
    )


def clean_text(column: str) -> Column:
    """Strip symbols, surplus white space, links and stretched letters, in that order.

    Symbols go first, so a link is whatever follows ``http`` or ``www`` up to the next space,
    even inside a word. Case is kept, and null becomes the empty string.
    """
    text = expr(f"coalesce({quote_identifier(column)}, '')")
    plain = _extract_and_join(text, WHITESPACE_PATTERN + CHINESE_CHAR_RANGE, "")
    spaced = trim(
        _replace_prefixed(
            _extract_and_join(plain, CHINESE_CHAR_RANGE, " "), ["  "], " *", " "
        )
    )
    unlinked = _replace_prefixed(spaced, ["http", "www"], "[^ ]+", "")
    return regexp_replace(unlinked, r"(?s)(.)\1\1++", "$1")


def _extract_and_join(text: Column, others: str, separator: str) -> Column:
    """The runs of ``PLAIN`` characters and some others, joined by the separator.

    Matching what stays spares the engine a new attempt at each of its characters.
    """
    runs = regexp_extract_all(
        text, lit(f"(?:[{ALNUM_SPACE_CHARS}]++|[{others}]++)++"), 0
    )
    return concat_ws(separator, runs)


def _replace_prefixed(
    text: Column, starts: Sequence[str], rest: str, replacement: str
) -> Column:
    """Replace any of the ``starts`` with the ``rest`` after it; other texts skip the pattern."""

    def replaced(value: Column) -> Column:
        changed = regexp_replace(value, f"(?:{'|'.join(starts)}){rest}", replacement)
        return when(reduce(or_, map(value.contains, starts)), changed).otherwise(value)

    # As the element of an array, the text is computed once however often it is used.
    return concat_ws("", transform(array(text), replaced))


def tokenize_english(
    column: str, stop_words: Sequence[str] = lexicons.ENGLISH_STOP_WORDS
) -> Column:
    """The lower-cased, space-separated words of a scrubbed text, without stop words."""
    dropped = sql_literal_list(["", *stop_words])
    return expr(
        f"filter(split(lower({quote_identifier(column)}), ' '), word -> word NOT IN ({dropped}))"
    )


def normalize_tokens(
    column: str, synonyms: Mapping[str, str] = lexicons.SYNONYMS
) -> Column:
    """Drop one-character tokens and replace synonyms by their common form."""
    tokens = f"filter({quote_identifier(column)}, token -> length(token) > 1)"
    if not synonyms:
        return expr(tokens)
    common = f"map({sql_literal_list(word for pair in synonyms.items() for word in pair)})[token]"
    return expr(
        f"transform({tokens}, token -> if(token IN ({sql_literal_list(synonyms)}), {common}, token))"
    )


def _occurrence_count_sql(column: str, keyword: str) -> str:
    text = quote_identifier(column)
    phrase = sql_literal(keyword)
    removed = f"octet_length({text}) - octet_length(replace({text}, {phrase}))"
    return f"if(contains({text}, {phrase}), int(({removed}) div octet_length({phrase})), 0)"


def count_matches_per_keyword(
    column: str, keywords: Sequence[str] = lexicons.RISK_KEYWORDS
) -> Column:
    """An array with each keyword's number of non-overlapping matches as a substring."""
    return expr(
        f"array({', '.join(_occurrence_count_sql(column, keyword) for keyword in keywords)})"
    )


def count_keyword_matches(
    column: str, keywords: Sequence[str] = lexicons.RISK_KEYWORDS
) -> Column:
    """The matches of all keywords together; keywords that overlap each other all count."""
    text = quote_identifier(column)
    counts = [
        _occurrence_count_sql(column, keyword)
        for keyword in keywords
        if keyword.isascii()
    ]
    if others := [
        _occurrence_count_sql(column, keyword)
        for keyword in keywords
        if not keyword.isascii()
    ]:
        counts.append(f"if(octet_length({text}) = length({text}), 0, {added(others)})")
    return expr(added(counts))


def filter_tokens(
    column: str, words: Sequence[str], ignore_case: bool = False
) -> Column:
    """The tokens, repeats included, that are among ``words``."""
    token = "lower(token)" if ignore_case else "token"
    return expr(
        f"filter({quote_identifier(column)}, token -> {token} IN ({sql_literal_list(words)}))"
    )


def lowercase_text(column: str) -> Column:
    """The text in lower case; empty for null."""
    return expr(f"lower(coalesce({quote_identifier(column)}, ''))")


def tokenize_lowercase(column: str) -> Column:
    """The lower-cased, space-separated words of a text; none for null or empty text."""
    return array_remove(split(lowercase_text(column), " "), "")


def build_unigrams_and_bigrams(column: str) -> Column:
    """An array of words, followed by each two adjacent words joined by a space."""
    words = quote_identifier(column)
    pairs = f"transform(slice({words}, 2, size({words})), (word, i) -> concat({words}[i], ' ', word))"
    return expr(f"concat({words}, {pairs})")


def find_first_category(
    column: str, categories: Mapping[str, Sequence[str]] = lexicons.WORD_CATEGORIES
) -> Column:
    """The category of the first word in the array that has one, else ``other``."""
    cases = " ".join(
        f"WHEN word IN ({sql_literal_list(words)}) THEN {sql_literal(name)}"
        for name, words in categories.items()
    )
    found = f"array_compact(transform({quote_identifier(column)}, word -> CASE {cases} END))"
    return expr(f"coalesce(get({found}, 0), 'other')")
