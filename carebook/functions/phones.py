"""Phone keys that identify customers across bookings and shop orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carebook import config
from carebook.functions.text import col_of, strip_ws

_REST = 1 << 30  # "to the end of the string" for substring


def phone_digits(c: Column | str) -> Column:
    """Leftmost run of nine or more digits once spaces, dots, dashes and brackets
    are removed; '' when there is none."""
    squeezed = F.regexp_replace(col_of(c), r"[\s.\-()\[\]]", "")
    return F.regexp_extract(squeezed, r"([0-9]{9,})", 1)


def calling_code(c: Column | str) -> Column:
    """Calling code of a phone number, or NULL when it holds no digit run.

    84 for at most ten digits or a leading 0, 1 for a leading 1, else the
    first two digits.
    """
    d = phone_digits(c)
    return (
        F.when(F.coalesce(d, F.lit("")) == "", F.lit(None).cast("string"))
        .when((F.length(d) <= 10) | d.startswith("0"), F.lit(config.HOME_CALLING_CODE))
        .when(d.startswith("1"), F.lit("1"))
        .otherwise(F.substring(d, 1, 2))
    )


def country_code(c: Column | str) -> Column:
    """Assigned calling code of the country a phone number belongs to.

    A number is international after a +, after 00, or with more than ten
    digits and no leading 0; its code is then the one it starts with, or NULL
    if none is assigned.  Other numbers are domestic, and text without nine
    digits in a row has no code.  No assigned code begins another, so each
    number starts with one at most.
    """
    number = F.regexp_extract(F.regexp_replace(col_of(c), r"[\s.\-()\[\]]", ""), r"(\+?[0-9]{9,})", 1)
    digits = F.regexp_replace(number, r"^\+", "")
    abroad = number.startswith("+") | digits.startswith("00") | ((F.length(digits) > 10) & ~digits.startswith("0"))
    assigned = "|".join(f"{lead}[{last.replace(' ', '')}]" for lead, last in config.CALLING_CODES.items())
    code = F.regexp_extract(F.regexp_replace(digits, "^00", ""), f"^({assigned})", 1)
    return F.when(number == "", None).when(abroad, F.when(code != "", code)).when(number.isNotNull(), F.lit(config.HOME_CALLING_CODE))


def phone_key(c: Column | str) -> Column:
    """Canonical key ``(+code)national`` of a typed phone number; NULL when none.

    The national part drops a leading 0, else a leading calling code.
    """
    d = phone_digits(c)
    code = calling_code(c)
    national = (
        F.when(d.startswith("0"), F.substring(d, 2, _REST))
        .when(d.startswith(code), _after(d, code))
        .otherwise(d)
    )
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("(+"), code, F.lit(")"), national))


def _after(d: Column, code: Column) -> Column:
    """``d`` without its first ``length(code)`` characters."""
    return F.substring(d, F.length(code) + F.lit(1), F.lit(_REST))


def feed_customer_key(billing: Column | str, shipping: Column | str,
                      last_name: Column | str, first_name: Column | str) -> Column:
    """Customer key of an order document.

    Search the serialized billing object, else the shipping object: non-digits
    become spaces and the first run of 9 to 12 digits is taken.  Short numbers
    without a leading 0 get 84 in front; a leading 0, 9 or 84 becomes (+84),
    44 becomes (+44), 19 becomes (+19).  Anything else falls back to the
    upper-cased ``last first`` name.
    """
    def first_run(obj: Column) -> Column:
        spaced = F.regexp_replace(F.to_json(obj), r"[^0-9]", " ")
        return F.regexp_extract(spaced, r"([0-9]{9,12})", 1)

    b = first_run(col_of(billing))
    s = first_run(col_of(shipping))
    raw = F.when(F.coalesce(b, F.lit("")) != "", b).when(F.coalesce(s, F.lit("")) != "", s)
    padded = F.when((F.length(raw) < 10) & ~raw.startswith("0"), F.concat(F.lit("84"), raw)).otherwise(raw)
    key = None
    for lead, repl in config.CUSTOMER_KEY_PREFIXES:
        cond = padded.rlike("^" + lead)
        value = F.regexp_replace(padded, "^" + lead, repl)
        key = F.when(cond, value) if key is None else key.when(cond, value)
    name = F.upper(strip_ws(F.concat(col_of(last_name), F.lit(" "), col_of(first_name))))
    return F.coalesce(key, name)
