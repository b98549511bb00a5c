"""Text column helpers."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip leading and trailing whitespace of any kind (``trim`` keeps tabs)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


@F.pandas_udf(T.StringType())
def composed(c: pd.Series) -> pd.Series:
    """Text with each letter and its accents as one character (Unicode NFC), where there is one."""
    return c.str.normalize("NFC")


def contains_any(c: Column | str, words: list[str], lower: bool = True) -> Column:
    """True when the text holds any of ``words``; NULL text gives NULL."""
    c = col_of(c)
    target = F.lower(c) if lower else c
    cond = None
    for w in words:
        term = target.contains(w)
        cond = term if cond is None else (cond | term)
    return cond


def matches_any(c: Column | str, patterns: list[str], lower: bool = True) -> Column:
    """True when the text matches any regex (unanchored, dot matches newline)."""
    c = col_of(c)
    target = F.lower(c) if lower else c
    joined = "|".join(f"(?:{p})" for p in patterns)
    return target.rlike("(?s)" + joined)


def concat_fields(cols: list[Column | str], sep: str = "", skip_nulls: bool = False) -> Column:
    """Join text parts: NULL if any part is NULL, or skip NULL parts."""
    parts = [col_of(c) for c in cols]
    return F.concat_ws(sep, *parts) if skip_nulls else F.concat(*_interleave(parts, sep))


def _interleave(parts: list[Column], sep: str) -> list[Column]:
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i and sep:
            out.append(F.lit(sep))
        out.append(p)
    return out


def recode(c: Column | str, mapping: dict, if_null=None, prefixes: dict | None = None) -> Column:
    """Exact value map; unknown values pass through, NULL takes ``if_null``.

    ``prefixes`` maps code prefixes to labels, tried after exact codes.
    """
    c = col_of(c)
    expr = F.when(c.isNull(), F.lit(if_null))
    for code, label in mapping.items():
        expr = expr.when(c == F.lit(code), F.lit(label))
    for prefix, label in (prefixes or {}).items():
        expr = expr.when(c.startswith(prefix), F.lit(label))
    return expr.otherwise(c)


def first_match_label(c: Column | str, rules: list[tuple[str, list[str]]], default=None,
                      lower: bool = False) -> Column:
    """Ordered substring rules; the first rule with a matching word wins."""
    c = col_of(c)
    target = F.lower(c) if lower else c
    expr = None
    for label, words in rules:
        cond = contains_any(target, words, lower=False)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def tidy_text(c: Column | str, ops: list[str]) -> Column:
    """Apply simple text operations in order: ``lower``, ``upper``, ``strip``
    (all whitespace), ``title`` (capitalise after any non-letter, as Python's
    ``str.title``) or ``length``."""
    out = col_of(c)
    for op in ops:
        if op == "lower":
            out = F.lower(out)
        elif op == "upper":
            out = F.upper(out)
        elif op == "strip":
            out = strip_ws(out)
        elif op == "title":
            parts = F.split(F.lower(out), r"(?<=[^\p{L}])|(?=[^\p{L}])")
            out = F.array_join(F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                                     F.substring(p, 2, 1 << 30))), "")
        elif op == "length":
            out = F.length(out)
        else:
            raise ValueError(f"unknown text operation {op!r}")
    return out


def rewrite_text(c: Column | str, rules: list[tuple[str, str, bool]]) -> Column:
    """Ordered replacements ``(pattern, replacement, is_regex)``; regex
    replacements may use back-references such as ``$2``."""
    out = col_of(c)
    for pattern, repl, is_regex in rules:
        out = F.regexp_replace(out, pattern if is_regex else re.escape(pattern), repl if is_regex else repl.replace("$", r"\$"))
    return out


def extract_text(c: Column | str, pattern: str) -> Column:
    """First match of a regex; NULL when there is none."""
    return F.regexp_substr(col_of(c), F.lit(pattern))


def split_zip(cols: list[Column | str], sep: str, names: list[str]) -> Column:
    """Split parallel delimited lists and pair them by position, stopping at
    the shortest list (``arrays_zip`` alone pads to the longest)."""
    arrays = [F.split(col_of(c), re.escape(sep)) for c in cols]
    shortest = F.least(*[F.size(a) for a in arrays])
    zipped = F.arrays_zip(*[a.alias(n) for a, n in zip(arrays, names)])
    return F.slice(zipped, 1, shortest)
