"""Text cleaning and tokenising column expressions (JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020 (controls and space) at either end of a field.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Every character Unicode text processing treats as white space: ASCII tab to carriage return,
# the information separators U+001C..U+001F, space, next-line U+0085, no-break space U+00A0, the
# Ogham space mark U+1680, the typographic spaces U+2000..U+200A, the line and paragraph
# separators U+2028 and U+2029, narrow no-break space U+202F, the mathematical space U+205F and
# the ideographic space U+3000. Java's plain ``\s`` covers only the ASCII ones.
WHITESPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_controls(col: Column | str) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, CR, LF, other controls) at both ends.

    ``F.trim`` removes only spaces, so tabs and carriage returns of dirty feeds would survive it.
    """
    return F.regexp_replace(_c(col), _EDGE_CONTROLS, "")


def empty_as_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def clean_text(col: Column | str) -> Column:
    """Strip edge controls and turn the empty result into null."""
    return empty_as_null(strip_controls(col))


def whitespace_tokens(col: Column | str) -> Column:
    """Lower-case and split at every single white-space character, punctuation kept.

    Empty pieces at the start or between adjacent separators are kept as empty tokens; trailing
    empty pieces are dropped (``String.split`` semantics, as the ML ``Tokenizer``). Null text gives
    null; text made only of white space gives no tokens; the empty string is one empty token.
    """
    c = F.lower(_c(col))
    trimmed_tail = F.regexp_replace(c, WHITESPACE + r"+\z", "")
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed_tail == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed_tail, WHITESPACE, -1)))


def nfkc(col: Column | str) -> Column:
    """Unicode NFKC folding (full-width and compatibility forms to plain letters).

    Spark SQL has no normaliser, so this one step runs in Python over Arrow batches.
    """

    @F.pandas_udf("string")
    def _nfkc(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))

    return _nfkc(_c(col))


def normalize_tag(col: Column | str) -> Column:
    """NFKC-fold, lower-case, collapse white-space runs to one space, trim; empty becomes null."""
    c = F.lower(nfkc(col))
    c = F.regexp_replace(c, WHITESPACE + "+", " ")
    return empty_as_null(F.regexp_replace(c, r"^ | $", ""))
