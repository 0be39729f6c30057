"""Tokenizers, parsers and formatters as Spark column expressions.

Three tokenizers coexist on purpose, because the jobs that use them differ:

* ``tokens``: maximal runs of characters other than space, tab, line feed,
  carriage return and form feed.  Vertical tab, no-break space and
  ideographic space stay inside a token.  Used by word counts and bigrams.
* ``clean_token``: a raw token trimmed to the span from its first to its last
  word character, or '' (rejected) when it holds fewer than two.
* ``ascii_words``: pieces of a line split on the space character only, kept
  when made wholly of ASCII letters, digits and '_'.  Used by co-occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of characters other than space, tab, LF, CR and FF.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Word characters of the cleaning rule: Unicode letters, marks, decimal digits,
# letter numbers, connector punctuation, and the zero-width (non-)joiners.
WORD_CHAR_CLASS = r"[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]"

# From the first to the last word character, across any inner characters.
_CLEAN_PATTERN = r"(?s)" + WORD_CHAR_CLASS + r".*" + WORD_CHAR_CLASS

_ASCII_WORD = r"\A[A-Za-z0-9_]+\z"
_INT_TEXT = r"\A[+-]?[0-9]+\z"
_DOUBLE_TEXT = r"\A[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
_BLANK = r"\A[ \t]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of the raw tokens of a line, in order."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def clean_token(token: Column) -> Column:
    """The token trimmed to its first..last word character; '' when rejected."""
    return F.regexp_extract(token, _CLEAN_PATTERN, 0)


def ascii_words(line: Column | str) -> Column:
    """Space-split pieces of a line that are plain ASCII words (others dropped)."""
    return F.filter(F.split(_col(line), " ", -1), lambda t: t.rlike(_ASCII_WORD))


def parse_int(text: Column) -> Column:
    """INT when the text is an optional sign and ASCII digits fitting 32 bits, else null.

    The regex guard keeps Spark's lenient cast (which trims blanks and accepts
    other spellings) from reading values a strict integer parser refuses.
    """
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """DOUBLE for sign, digits, optional fraction and optional exponent, else null."""
    return F.when(text.rlike(_DOUBLE_TEXT), text.try_cast("double"))


def is_blank(line: Column | str) -> Column:
    """True for a line holding nothing but spaces and tabs."""
    return _col(line).rlike(_BLANK)


def format_double(value: Column) -> Column:
    """Decimal text of a double as the JVM prints it: '34.0', '0.6', '1.0E-4'."""
    return value.cast("string")


def path_segment(path: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) '/'-separated segment of a path, null if absent."""
    return F.get(F.split(_col(path), "/", -1), index)
