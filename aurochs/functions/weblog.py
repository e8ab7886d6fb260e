"""Access-log field splitting as Column expressions.

Fields follow POSIX shell word splitting: runs separated by unquoted blanks;
double and single quotes group text and are removed; a backslash escapes the
next character outside single quotes.  Possessive quantifiers keep the regexes
linear on multi-kilobyte request paths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANK = r"[ \t\r\n]"
_PIECE = r"""[^ \t\r\n"'\\]++|\\.|"(?:[^"\\]++|\\.)*+"|'[^']*+'"""
SHELL_WORD = r"(?s)(?:" + _PIECE + r")++"
BALANCED_LINE = r"(?s)^" + _BLANK + r"*+(?:(?:" + _PIECE + r")++" + _BLANK + r"*+)*+\z"
_QUOTED_PIECE = r"""(?s)[^"'\\]++|\\.|"(?:[^"\\]++|\\.)*+"|'[^']*+'"""
PLAIN_FREE = r"""["'\\]"""
SIMPLE_DOUBLE = r'''(?s)^"[^"\\]*+"\z'''
SIMPLE_SINGLE = r"(?s)^'[^']*+'\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shell_words(line) -> Column:
    """Raw shell words of a line, quotes still in place."""
    return F.regexp_extract_all(_col(line), F.lit(SHELL_WORD), 0)


def shell_balanced(line) -> Column:
    """True when the whole line splits into shell words (no stray quote or
    trailing backslash)."""
    return _col(line).rlike(BALANCED_LINE)


def shell_unquote(word) -> Column:
    """Remove quoting from one raw shell word and resolve its escapes."""
    pieces = F.regexp_extract_all(_col(word), F.lit(_QUOTED_PIECE), 0)

    def unquote(p):
        inner = F.substring(p, F.lit(2), F.length(p) - 2)
        return (F.when(p.startswith('"'), F.regexp_replace(inner, r"(?s)\\(.)", "$1"))
                .when(p.startswith("'"), inner)
                .when(p.startswith("\\"), F.substring(p, F.lit(2), F.length(p) - 1))
                .otherwise(p))

    # Fast paths: no quoting at all, or one quoted run without escapes.
    word = _col(word)
    inner = F.substring(word, F.lit(2), F.length(word) - 2)
    plain = ~word.rlike(PLAIN_FREE)
    simple = word.rlike(SIMPLE_DOUBLE) | word.rlike(SIMPLE_SINGLE)
    return (F.when(plain, word).when(simple, inner)
            .otherwise(F.array_join(F.transform(pieces, unquote), "")))


def request_method(request) -> Column:
    """First word of the request, upper-cased."""
    return F.upper(F.substring_index(_col(request), " ", 1))


def status_class(status) -> Column:
    """``404`` -> ``400-499``; an empty status gives null."""
    c = F.substring(_col(status), 1, 1)
    return F.when(c != "", F.concat(c, F.lit("00-"), c, F.lit("99")))
