"""Turn list-like catalog text into ``array<string>`` with built-in expressions.

Catalog columns such as ``genres`` hold Python list literals (``['Action',
'Indie']``), JSON lists, tuples, trailing commas, ``None`` items, unquoted
``[Action, Indie]``, bare labels and more. The rules, applied to the text
trimmed of outer white space:

1. null gives ``[]``;
2. a Python or JSON list or tuple literal (also a bare tuple ``'A', 'B'``)
   gives its items: ``None``/``null`` as null, numbers as their text and
   quoted text exactly (escapes decoded);
3. other text in ``[...]`` gives ``[]`` when blank inside, else the inside
   split on commas, each piece stripped of white space and then of quotes;
4. any other text gives a one-item list of the trimmed text.

Everything is a regular expression or a higher-order function, so parsing
runs inside whole-stage code generation instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers never go back, so the matcher needs no stack frame per
# character or item, and texts of any length are safe.
_SQ = r"'(?:[^'\\]++|\\.)*+'"
_DQ = r'"(?:[^"\\]++|\\.)*+"'
_NUM = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_ITEM = rf"(?:{_SQ}|{_DQ}|None|null|{_NUM})"
_ITEMS = rf"{_ITEM}\s*(?:,\s*{_ITEM}\s*)*+(?:,\s*)?"
# A list literal, a parenthesised tuple (one item needs a comma) or a bare tuple.
LIST_LITERAL = (
    rf"^(?:\[\s*(?:{_ITEMS})?\]"
    rf"|\(\s*\)"
    rf"|\(\s*{_ITEM}\s*,\s*(?:{_ITEMS})?\)"
    rf"|{_ITEM}\s*,\s*(?:{_ITEMS})?)$"
)
_TOKEN = rf"({_SQ}|{_DQ}|None|null|{_NUM})"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _decode_quoted(token: Column) -> Column:
    body = F.substring(token, 2, F.length(token) - 2)
    single = F.startswith(token, F.lit("'"))
    json_body = F.regexp_replace(body, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    json_body = F.regexp_replace(json_body, r"\\'", "'")
    json_body = F.when(single, F.regexp_replace(json_body, r'(?<!\\)"', r'\\"')).otherwise(json_body)
    decoded = F.from_json(F.concat(F.lit('["'), json_body, F.lit('"]')), "array<string>")
    return F.when(~F.contains(body, F.lit("\\")), body).otherwise(
        F.coalesce(F.element_at(decoded, 1), body)
    )


def _token_value(token: Column) -> Column:
    quoted = F.startswith(token, F.lit("'")) | F.startswith(token, F.lit('"'))
    return (
        F.when(token.isin("None", "null"), F.lit(None).cast("string"))
        .when(quoted, _decode_quoted(token))
        .otherwise(token)
    )


def _strip_piece(piece: Column) -> Column:
    return F.regexp_replace(strip_ws(piece), r"""^['"]+|['"]+$""", "")


def parse_list(c: Column | str) -> Column:
    """Parse one list-like text column into an array of labels."""
    col = F.col(c) if isinstance(c, str) else c
    s = strip_ws(col)
    literal_items = F.transform(F.regexp_extract_all(s, F.lit(_TOKEN), 1), _token_value)
    inner = F.substring(s, 2, F.length(s) - 2)
    bracketed = F.when(
        strip_ws(inner) == "", F.array().cast("array<string>")
    ).otherwise(F.transform(F.split(inner, ","), _strip_piece))
    return (
        F.when(col.isNull(), F.array().cast("array<string>"))
        .when(s.rlike(LIST_LITERAL), literal_items)
        .when(F.startswith(s, F.lit("[")) & F.endswith(s, F.lit("]")), bracketed)
        .otherwise(F.array(s))
    )


def is_plain_item(c: Column | str) -> Column:
    """True when ``parse_list`` would treat non-null text as one plain item."""
    col = F.col(c) if isinstance(c, str) else c
    s = strip_ws(col)
    return (
        col.isNotNull()
        & ~s.rlike(LIST_LITERAL)
        & ~(F.startswith(s, F.lit("[")) & F.endswith(s, F.lit("]")))
    )


def distinct_labels(arr: Column) -> Column:
    """Distinct non-null items, sorted ascending."""
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))
