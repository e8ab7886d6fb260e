"""Tokenizers and text clean-up as Column expressions.

Five tokenizers are used by different jobs and are deliberately not
interchangeable:

* ``whitespace`` -- maximal runs of non-whitespace; case and punctuation kept.
* ``word``       -- ``[a-zA-Z][a-zA-Z0-9]*`` matches, each lower-cased.
* ``alnum``      -- the lower-cased text's ``[a-z0-9]+`` runs.
* ``clean``      -- lower-cased, ``[...]`` asides deleted, then ``[a-z]+`` runs.
* ``space``      -- split at every single space, empty pieces kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bracketed aside never crosses a line break; written as a class because
# Java's "." would also stop at a carriage return.
BRACKET_ASIDE = r"\[[^\]\n]*\]"

TOKEN_PATTERNS = {
    "whitespace": r"\S+",
    "word": r"[a-zA-Z][a-zA-Z0-9]*",
    "alnum": r"[a-z0-9]+",
    "clean": r"[a-z]+",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_asides(text) -> Column:
    """Delete every ``[...]`` span that holds no newline, inserting nothing."""
    return F.regexp_replace(_col(text), BRACKET_ASIDE, "")


def tokenize(text, style: str = "word") -> Column:
    """Split a string column into an array of tokens in text order."""
    text = _col(text)
    if style == "whitespace":
        return F.regexp_extract_all(text, F.lit(TOKEN_PATTERNS["whitespace"]), 0)
    if style == "word":
        found = F.regexp_extract_all(text, F.lit(TOKEN_PATTERNS["word"]), 0)
        return F.transform(found, lambda t: F.lower(t))
    if style == "alnum":
        return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERNS["alnum"]), 0)
    if style == "clean":
        return F.regexp_extract_all(strip_asides(F.lower(text)),
                                    F.lit(TOKEN_PATTERNS["clean"]), 0)
    if style == "space":
        return F.split(text, " ", -1)
    raise ValueError(f"unknown tokenizer style {style!r}")


def file_lines(content) -> Column:
    """Lines of a file's content: split at every ``\\n``; a carriage return
    stays in its line, nothing follows a final newline, empty content has no
    lines."""
    content = _col(content)
    parts = F.split(content, "\n", -1)
    return (F.when(content == "", F.array().cast("array<string>"))
            .when(content.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))


def clean_text(text) -> Column:
    """Lower-cased letter-only text: asides deleted, words joined by one space."""
    return F.array_join(tokenize(text, "clean"), " ")


def file_stem(path) -> Column:
    """Last ``/`` part of a path without its final ``.extension``; a name made
    only of leading dots and text (``.profile``) keeps its dot."""
    base = F.substring_index(_col(path), "/", -1)
    return F.regexp_replace(base, r"^(\.*[^.].*?)\.[^.]*$", "$1")


def title_case(text) -> Column:
    """First letter of each space-separated word upper case, the rest lower."""
    return F.initcap(_col(text))


def path_author(path) -> Column:
    """Author label: the file stem up to its first ``_``, title-cased."""
    return title_case(F.substring_index(file_stem(path), "_", 1))


def path_title(path) -> Column:
    """Title label: the file stem with ``_`` as spaces, title-cased."""
    return title_case(F.translate(file_stem(path), "_", " "))
