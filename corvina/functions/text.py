"""Column expressions for splitting, trimming and measuring text.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it runs inside whole-stage code generation on the JVM.

Splitting follows the classic JVM ``String.split`` behaviour that the corpus
jobs rely on: a leading empty piece is kept, trailing empty pieces are
dropped, an empty input gives one empty piece and an input made only of
separators gives no piece at all.  Plain ``split`` keeps trailing empties, so
the trailing separators are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not part of a word piece: the complement of the ASCII
# word class (letters, digits and underscore).  The JVM matches this class
# several times faster than the same one spelled out.
NON_WORD = "\\W"
# Characters up to U+0020 (spaces, tabs and control characters).
CONTROL_OR_SPACE = "[\\x00-\\x20]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_at_runs(text: str | Column, character: str) -> Column:
    """Split ``text`` at every run of ``character`` (a regex class).

    Unlike :func:`split_dropping_trailing`, this leaves an empty last piece where the text ends with a run.
    """
    t = _col(text)
    return F.when(t.rlike(f"\\A{character}++\\z"), F.array().cast("array<string>")).otherwise(F.split(t, f"{character}+"))


def split_dropping_trailing(text: str | Column, character: str, runs: bool = False) -> Column:
    """Split ``text`` at every ``character`` (a regex class), or at every run of them.

    Trailing separators are looked for only where a run of them begins, so
    the time stays proportional to the text's length.  Split at runs, only the
    first and the last piece can be empty, and no search for them is needed.
    """
    t = _col(text)
    if runs:
        return F.filter(split_at_runs(t, character), lambda piece, i: (i == 0) | (piece != F.lit("")))
    stripped = F.regexp_replace(t, f"(?<!{character}){character}++\\z", "")
    return (
        F.when((t != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, character))
    )


def word_pieces(text: str | Column) -> Column:
    """Lower-cased pieces of ``text`` split at runs of non-word characters.

    The split happens before lower-casing so that characters which lower-case
    into ASCII (such as the Kelvin sign) still act as separators.
    """
    return F.transform(split_dropping_trailing(text, NON_WORD, runs=True), lambda p: F.lower(p))


def space_tokens(text: str | Column) -> Column:
    """Tokens of ``text`` split on every single space (tabs are not separators)."""
    return split_dropping_trailing(text, " ")


def comma_fields(text: str | Column) -> Column:
    """Fields of ``text`` split at every comma, trailing empty fields dropped."""
    return split_dropping_trailing(text, ",")


def trim_controls(text: str | Column) -> Column:
    """Strip characters up to U+0020 from both ends, like the JVM ``trim``."""
    end = f"(?<!{CONTROL_OR_SPACE}){CONTROL_OR_SPACE}++\\z"
    return F.regexp_replace(_col(text), f"\\A{CONTROL_OR_SPACE}+|{end}", "")


def trim_spaces_tabs(text: str | Column) -> Column:
    """Strip spaces and tabs from both ends."""
    return F.regexp_replace(_col(text), "\\A[ \\t]+|(?<![ \\t])[ \\t]++\\z", "")


def utf16_length(text: str | Column) -> Column:
    """Length in UTF-16 code units, as the JVM counts string length."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def has_ascii_digit(text: str | Column) -> Column:
    return _col(text).rlike("[0-9]")


def content_lines(content: str | Column) -> Column:
    """Lines of a file: split at newlines, a final newline adding no line.

    An empty file has no lines, which the caller gets by exploding the
    empty array returned here.
    """
    c = _col(content)
    body = F.regexp_replace(c, "\\n\\z", "")
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, "\\n"))


def path_part(path: str | Column, index: int) -> Column:
    """Part of a slash-separated path; negative indexes count from the end."""
    return F.element_at(F.split(_col(path), "/"), index)
