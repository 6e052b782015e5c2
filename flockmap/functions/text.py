"""Expressions for parsing delimited text: cells, null tokens and numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in a table that is already typed.
NULL_TOKENS = ("", " ", ".", "NaN", "NaT", "nan")

# Strings treated as null in a delimited file: the above, plus the missing-value markers written by
# spreadsheets, databases and C libraries.
FILE_NULL_TOKENS = NULL_TOKENS + (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "None",
    "n/a",
    "null",
)

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# Possessive quantifiers prevent a stack overflow in the regex engine on long cells.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def null_if_token(text: Column, tokens: Sequence[str]) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return F.when(~F.array_contains(string_array(tokens), text), text)


def string_array(values: Sequence[str]) -> Column:
    """Build a string array literal in a single JVM call, regardless of its length."""
    elements = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(f"CAST(array({elements}) AS array<string>)")


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid.

    Stricter than a cast, which also accepts ``inf``, ``1d`` and hexadecimal forms.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def split_cells(line: Column, separator: str) -> Column:
    """Split a line into unquoted cells, returning null if a quote is unterminated.

    A quote opens only at the start of a cell; anywhere else it is a literal character.
    """
    sep_pattern = separator if separator in ",;\t" else f"\\x{{{ord(separator):x}}}"
    cell_pattern = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{sep_pattern}]*+'
    terminated_line = F.concat(line, F.lit(separator))
    quoted_cells = F.regexp_extract_all(
        terminated_line, F.lit(f"({cell_pattern}){sep_pattern}")
    )
    return F.when(~line.contains('"'), F.split(line, sep_pattern)).when(
        terminated_line.rlike(f"\\A(?:{cell_pattern}{sep_pattern})++\\z"),
        F.transform(quoted_cells, _unquote),
    )


def _unquote(cell: Column) -> Column:
    pattern = f'(?s)\\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
