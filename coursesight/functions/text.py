"""Text cleaning and tokenising expressions.

All but ``read_list_column`` are built-in Spark expressions, so they run inside the
JVM and stay within whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

import ast
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by ``normalize_text``: Unicode letters, decimal digits,
# underscore and white space.
NON_WORD_PATTERN = r"(?U)[^\p{L}\p{Nd}_\s]"
# Characters kept by ``keep_script_chars``: Hangul syllables, ASCII letters and
# digits, comma, full stop and white space.
NON_SCRIPT_PATTERN = r"[^\x{AC00}-\x{D7A3}A-Za-z0-9,.\s]"
# A term for smoothed TF-IDF: a run of two or more word characters.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Java's white space class, used to split text into words.
WHITESPACE = r"\s+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Lower-case, then delete every character that is not a word character or space."""
    return F.regexp_replace(F.lower(col_of(c)), NON_WORD_PATTERN, "")


def keep_script_chars(c) -> Column:
    """Keep Hangul syllables, ASCII letters and digits, comma, full stop and spaces."""
    return F.regexp_replace(col_of(c), NON_SCRIPT_PATTERN, "")


def strip_commas(c) -> Column:
    return F.translate(col_of(c), ",", "")


def strip_space(c) -> Column:
    """Remove white space of any kind from both ends."""
    return F.regexp_replace(col_of(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def whitespace_words(c) -> Column:
    """Split at runs of white space, dropping empty pieces; NULL gives an empty array."""
    parts = F.split(F.coalesce(col_of(c), F.lit("")), WHITESPACE)
    return F.filter(parts, lambda w: w != "")


def lower_tokens(c) -> Column:
    """Lower-case and split at white space, dropping empty tokens."""
    return whitespace_words(F.lower(col_of(c)))


def space_tokens(c) -> Column:
    """Split on single spaces, keeping case and empty tokens; NULL gives an empty array."""
    return F.coalesce(F.split(col_of(c), " "), F.array().cast("array<string>"))


def split_list(c, sep: str = ",") -> Column:
    """Delimited text to an array: pieces trimmed, empty pieces dropped, order kept."""
    pieces = F.split(F.coalesce(col_of(c), F.lit("")), sep)
    return F.filter(F.transform(pieces, strip_space), lambda p: p != "")


def read_list_column(c) -> Column:
    """List text as Python writes it (``['a', "it's", 'b\\\\c']``) to array<string>.

    Every quote and escape of a Python string is understood.  NULL and text that is
    not a list of strings give NULL.
    """
    def string_list(text: str | None) -> list[str] | None:
        try:
            found = ast.literal_eval(text.strip())
        except (AttributeError, ValueError, SyntaxError, MemoryError, RecursionError):
            return None
        return found if isinstance(found, list) and all(isinstance(x, str) for x in found) else None

    @F.pandas_udf("array<string>")
    def read(texts: pd.Series) -> pd.Series:
        return texts.map(string_list)

    return read(col_of(c))


def parse_number(c) -> Column:
    """Rating text to a double: trimmed; '', 'N/A', NULL or non-numeric give NULL."""
    text = strip_space(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text.try_cast("double"))


def terms(c) -> Column:
    """Lower-cased runs of two or more word characters (letters, digits, underscore)."""
    return F.regexp_extract_all(F.lower(F.coalesce(col_of(c), F.lit(""))), F.lit(TERM_PATTERN), 0)


def has_letter(c) -> Column:
    return F.coalesce(col_of(c).rlike(r"\p{L}"), F.lit(False))


def letters_only(c) -> Column:
    return col_of(c).rlike(r"^\p{L}+$")


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark's own English stop-word list (181 words), read from the JVM."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(tokens) -> Column:
    """Drop tokens that are English stop words, compared case-insensitively."""
    stop = list(english_stop_words())
    return F.filter(col_of(tokens), lambda t: ~F.lower(t).isin(stop))
