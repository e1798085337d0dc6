"""Tokenizer expressions.

Tokens are the text, optionally lowercased, split on runs of whitespace. The
whitespace set is the one Python's ``str.split()`` uses, so the JVM tokenizer and a
Python one agree on every input; punctuation stays attached to words and no
Unicode normalization is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python treats as whitespace: tab, line feed, vertical tab, form feed,
# carriage return, the four information separators 0x1c-0x1f, space, next line,
# no-break space, ogham space mark, en quad through hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
OTHER_THAN_SPACE = (
    "\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)
WHITESPACE_CLASS = " " + OTHER_THAN_SPACE
BLANK_PATTERN = "^[" + WHITESPACE_CLASS + "]*$"


def tokens(text: Column | str, lower: bool = True) -> Column:
    """Array of the tokens of ``text``; NULL text gives an empty array.

    Most texts hold no whitespace but spaces. Cutting at a plain space takes a third of the
    time of matching every token with a pattern.
    """
    col = F.col(text) if isinstance(text, str) else text
    if lower:
        col = F.lower(col)
    other = "[" + OTHER_THAN_SPACE + "]"
    spaced = F.when(col.rlike(other), F.regexp_replace(col, other, " ")).otherwise(col)
    return F.coalesce(F.array_remove(F.split(spaced, " "), ""), F.array().cast("array<string>"))


def is_blank(text: Column | str) -> Column:
    """True when the text holds no non-whitespace character (NULL stays NULL)."""
    col = F.col(text) if isinstance(text, str) else text
    return col.rlike(BLANK_PATTERN)
