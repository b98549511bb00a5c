"""Product catalogue from saved product listing pages.

Pages are rows ``(page_id, html)`` (see ``sources.tables.read_html_pages``).
A product is a card, an element of class ``product-info``, and each of its
fields is an element within it that has a class of its own.  Cards are read by
the standard library's HTML parser inside ``mapInPandas``, one Arrow batch at a
time; everything after that is native column expressions.
"""

from __future__ import annotations

import html.parser
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook import config as cfg
from carebook.functions.text import col_of

CARD_CLASS = "product-info"
FIELD_CLASSES = {"product-name": "name", "product-price": "price", "product-badge": "badge",
                 "product-form": "dosage_form", "product-ingredient": "ingredient"}
CARD_SCHEMA = "page_id string, card_no int, " + ", ".join(f"{f} string" for f in FIELD_CLASSES.values())
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _Cards(html.parser.HTMLParser):
    """Field texts of every card; a field that has no element stays None."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards: list[dict[str, str | None]] = []
        self._open: list[tuple[str, str | None]] = []

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            return
        classes = (dict(attrs).get("class") or "").split()
        role = next((FIELD_CLASSES[c] for c in classes if c in FIELD_CLASSES), None)
        if CARD_CLASS in classes:
            role = CARD_CLASS
            self.cards.append(dict.fromkeys(FIELD_CLASSES.values()))
        elif role and any(r == CARD_CLASS for _, r in self._open):
            self.cards[-1][role] = self.cards[-1][role] or ""
        self._open.append((tag, role))

    def handle_endtag(self, tag):
        at = max((i for i, (t, _) in enumerate(self._open) if t == tag), default=None)
        if at is not None:
            del self._open[at:]

    def handle_data(self, data):
        roles = [r for _, r in self._open if r]
        if CARD_CLASS in roles and roles[-1] != CARD_CLASS:
            self.cards[-1][roles[-1]] += data


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, doc in zip(batch["page_id"], batch["html"]):
            parser = _Cards()
            parser.feed(doc or "")
            parser.close()
            rows.extend((page_id, i, *card.values()) for i, card in enumerate(parser.cards))
        yield pd.DataFrame(rows, columns=["page_id", "card_no", *FIELD_CLASSES.values()])


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per product card: page, number of the card there, and its fields.

    White space is one space; a field's own label ("Thành phần:") is removed;
    an empty or missing field is NULL.
    """
    cards = pages.select(F.col("page_id").cast("string").alias("page_id"), "html").mapInPandas(_read, CARD_SCHEMA)
    tidy = {c: F.nullif(F.trim(F.regexp_replace(c, r"[\s\u00A0]+", " ")), F.lit("")) for c in FIELD_CLASSES.values()}
    cards = cards.withColumns(tidy).withColumn("price", F.regexp_replace("price", " ?/ ?", "/"))
    return cards.withColumns({c: F.regexp_replace(c, "^[^:]*: ?", "") for c in ("dosage_form", "ingredient")})


def short_names(name: Column | str, kinds: list[str]) -> Column:
    """Product name without a leading product kind and without what follows its strength."""
    lead = "|".join(re.escape(k) for k in sorted(kinds, key=len, reverse=True))
    bare = F.regexp_replace(col_of(name), f"^(?:{lead}) ", "") if kinds else col_of(name)
    return F.regexp_replace(bare, r"^(.*?\d ?(?:mg|mcg|g|ml)\b).*$", "$1")


def product_catalogue(pages: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Distinct products with name, short name and its length, badge, dosage
    form, ingredient and price, longest short name first."""
    cards = extract_cards(pages).where("name is not null")
    out = cards.withColumn("short_name", short_names("name", cfg.PRODUCT_KINDS if kinds is None else kinds))
    return out.select("name", "short_name", F.length("short_name").alias("len"), "badge", "dosage_form", "ingredient", "price") \
        .distinct().orderBy(F.col("len").desc(), "name")
