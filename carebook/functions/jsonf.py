"""JSON text columns, parsed strictly (single quotes, Python literals and
truncated text count as malformed)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carebook.functions.text import col_of


# Follows the text inside an array, to show that the text ended where its value did.
_END = "end of the text"


def parse(c: Column | str) -> Column:
    """VARIANT of valid JSON text; NULL for NULL or malformed text.

    Text after the first value makes it malformed, which the parser alone
    would ignore.  Where several fields come from one text, parse it in a
    projection of its own, or Spark parses it for each field."""
    v = F.try_parse_json(F.concat(F.lit("["), col_of(c), F.lit(f',"{_END}"]')))

    def only(v: Column) -> Column:
        whole = (F.try_variant_get(v, "$[1]", "string") == _END) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(v, "$[0]", "variant"))
    # The lambda's argument is computed once, however often it is used.
    return F.get(F.transform(F.array(v), only), F.lit(0))


def field(v: Column, path: str, type_: str = "string") -> Column:
    """Value at a JSON path of a parsed VARIANT, cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(v, path, type_)


def text_field(c: Column | str, path: str, type_: str = "string") -> Column:
    """Value at a JSON path of JSON text."""
    return field(parse(c), path, type_)


def first_memo(c: Column | str) -> Column:
    """First element when the text is a JSON array, else the text itself."""
    c = col_of(c)
    return F.when(c.startswith("["), F.get_json_object(c, "$[0]")).otherwise(c)


def json_size(c: Column | str) -> Column:
    """Elements of a JSON array or keys of a JSON object."""
    c = col_of(c)
    return F.coalesce(F.json_array_length(c), F.size(F.json_object_keys(c)))
