"""Licence notices in documents, by ordered signature rules.

A rule has a label, a priority, a keyword and a pattern over the text's words
joined by single spaces.  A document is looked at by a rule only if the rule's
keyword occurs in it, which one fast search over a whole slice of texts finds
out; a pattern whose matches share no keyword is registered under several.
Detections overlap: one that lies inside another of the same or a higher
priority is dropped, so "cc by nc 4 0" does not also count as "cc by".  The
four base phrases are counted apart and always keep their labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carebook.llm.text_batches import byte_table, slices, text_bytes

BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Licence families: label, names in notices, versions in use.
FAMILIES = (
    ("gpl", r"gnu gpl|gpl|gnu general public licen[cs]e|general public licen[cs]e", ("1", "2", "3")),
    ("lgpl", r"gnu lgpl|lgpl|gnu (?:lesser|library) general public licen[cs]e|(?:lesser|library) general public licen[cs]e", ("2", "2 1", "3")),
    ("agpl", r"gnu agpl|agpl|gnu affero general public licen[cs]e|affero general public licen[cs]e", ("1", "3")),
    ("gfdl", r"gfdl|gnu free documentation licen[cs]e", ("1 1", "1 2", "1 3")),
    ("apache", r"apache(?: software)?(?: licen[cs]e)?", ("1", "1 1", "2", "2 0")),
    ("mpl", r"mpl|mozilla public licen[cs]e", ("1", "1 1", "2", "2 0")),
    ("epl", r"epl|eclipse public licen[cs]e", ("1", "1 0", "2", "2 0")),
    ("eupl", r"eupl|european union public licen[cs]e", ("1 0", "1 1", "1 2")),
    ("cddl", r"cddl|common development and distribution licen[cs]e", ("1 0", "1 1")),
    ("cpl", r"common public licen[cs]e", ("0 5", "1 0")),
    ("osl", r"open software licen[cs]e", ("1 0", "2 0", "2 1", "3 0")),
    ("afl", r"academic free licen[cs]e", ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("artistic", r"artistic licen[cs]e", ("1 0", "2 0")),
    ("python", r"(?:python(?: software foundation)?|psf) licen[cs]e", ("2",)),
    ("php", r"php licen[cs]e", ("3 0", "3 01")),
    ("ms-pl", r"microsoft public licen[cs]e", ()),
    ("ms-rl", r"microsoft reciprocal licen[cs]e", ()),
    ("bsl", r"boost software licen[cs]e", ("1 0",)),
    ("busl", r"business source licen[cs]e", ("1 0", "1 1")),
    ("sspl", r"sspl|server side public licen[cs]e", ("1",)),
    ("ofl", r"sil open font licen[cs]e|open font licen[cs]e", ("1 0", "1 1")),
    ("odbl", r"odbl|open (?:data commons open )?database licen[cs]e", ("1 0",)),
    ("odc-by", r"open data commons attribution licen[cs]e", ("1 0",)),
    ("ecl", r"educational community licen[cs]e", ("1 0", "2 0")),
    ("cecill", r"cecill(?: b| c)?", ("1 0", "1 1", "2 0", "2 1")),
    ("lppl", r"latex project public licen[cs]e", ("1 0", "1 1", "1 2", "1 3")),
    ("qpl", r"q public licen[cs]e", ("1 0",)),
    ("zpl", r"zope public licen[cs]e", ("1 1", "2 0", "2 1")),
    ("ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[cs]e", ()),
    ("isc", r"isc licen[cs]e", ()),
    ("zlib", r"zlib(?: libpng)? licen[cs]e", ()),
    ("wtfpl", r"wtfpl", ("1", "2")),
    ("unlicense", r"the unlicense", ()),
    ("openssl", r"openssl licen[cs]e", ()),
    ("postgresql", r"postgresql licen[cs]e", ()),
    ("ruby", r"ruby licen[cs]e", ()),
    ("vim", r"vim licen[cs]e", ()),
    ("curl", r"curl licen[cs]e", ()),
    ("w3c", r"w3c(?: software(?: notice and)?)? licen[cs]e", ()),
    ("x11", r"x11 licen[cs]e", ()),
)
#: Creative Commons terms in notices and their labels.
CREATIVE_COMMONS = (
    ("cc-by-nc-nd", r"by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", r"by nc sa|attribution non ?commercial share ?alike"),
    ("cc-by-nc", r"by nc|attribution non ?commercial"),
    ("cc-by-nd", r"by nd|attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-sa", r"by sa|attribution share ?alike"),
    ("cc-by", r"by|attribution"),
)
#: Licence identifiers as they stand after an SPDX tag or in addresses at opensource.org, and their labels; versions are read apart.
IDENTIFIERS = {
    "mit": "mit", "mit 0": "mit-0", "isc": "isc", "0bsd": "0bsd", "bsd 2 clause": "bsd-2-clause", "bsd 3 clause": "bsd-3-clause", "unlicense": "unlicense",
    "zlib": "zlib", "x11": "x11", "curl": "curl", "ncsa": "ncsa", "postgresql": "postgresql", "openssl": "openssl", "vim": "vim", "wtfpl": "wtfpl",
    "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "gfdl": "gfdl", "mpl": "mpl", "epl": "epl", "cc0 1 0": "cc0", "bsl 1 0": "bsl-1.0",
    "ms pl": "ms-pl", "ms rl": "ms-rl", "ofl 1 1": "ofl-1.1", "artistic 2 0": "artistic-2.0",
}
#: Sentences that stand for a licence or a claim of rights: label, keyword, pattern, certainty.
SENTENCES = (
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("mit", "mit license", r"(?:under|the) (?:terms of )?(?:the )?mit license", 1.0),
    ("mit", "under mit", r"under mit", 0.9),
    ("mit", "mit licensed", r"mit licensed", 0.9),
    ("isc", "under isc", r"under isc", 0.9),
    ("gpl", "gnu org licenses gpl", r"gnu org licenses gpl", 1.0),
    ("lgpl", "gnu org licenses lgpl", r"gnu org licenses lgpl", 1.0),
    ("agpl", "gnu org licenses agpl", r"gnu org licenses agpl", 1.0),
    ("gfdl", "gnu org licenses fdl", r"gnu org licenses fdl", 1.0),
    ("apache-2.0", "apache org licenses", r"apache org licenses license 2 0", 1.0),
    ("mpl-2.0", "mozilla org", r"mozilla org (?:en us )?mpl 2 0", 1.0),
    ("cc0", "creativecommons org", r"creativecommons org publicdomain zero 1 0", 1.0),
    ("public-domain", "creativecommons org", r"creativecommons org publicdomain mark 1 0", 1.0),
    ("mit", "expat", r"expat licen[cs]e", 0.9),
    ("isc", "and or distribute", r"permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("bsd", "source and binary", r"redistribution and use in source and binary forms with or without modification", 1.0),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?", 1.0),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?", 1.0),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e", 0.9),
    ("0bsd", "0bsd", r"0bsd", 1.0),
    ("gpl", "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e", 1.0),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?", 1.0),
    ("cc0", "no rights reserved", r"no rights reserved", 0.8),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain", 0.8),
    ("public-domain", "unencumbered", r"free and unencumbered software released into the public domain", 1.0),
    ("all-rights-reserved", "rights reserved", r"all rights reserved", 0.7),
    ("some-rights-reserved", "rights reserved", r"some rights reserved", 0.5),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)", 0.8),
    ("proprietary", "without permission", r"(?:may not be|no part of this \w+ may be) (?:copied|reproduced)(?: \w+){0,8} without permission", 0.7),
    ("non-commercial", "commercial", r"(?:for )?non ?commercial use only", 0.7),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d", 0.4),
)


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: bytes
    pattern: re.Pattern
    certainty: float


def _rule(label: str, priority: int, keyword: str, pattern: str, certainty: float) -> Rule:
    return Rule(label, priority, keyword.encode(), re.compile(rf"(?<!\S)(?:{pattern})(?!\S)".encode()), certainty)


def signature_rules() -> list[Rule]:
    """All rules, highest priority first: notices with a version, identifiers, named licences, sentences."""
    rules = []
    for label, names, versions in FAMILIES:
        word = {"cecill": "cecill", "wtfpl": "wtfpl", "unlicense": "unlicense", "apache": "apache"}.get(label)
        keys = [word] if word else ["licen", *({label} if re.search(rf"\b{label}\b", names) else ())]
        for version in versions:
            number = version.replace(" ", ".")
            for key in keys:
                rules.append(_rule(f"{label}-{number}", 3, key, rf"(?:{names})(?: v| version| v ?ersion)? ?{version}(?: or (?:any )?later)?", 1.0))
            rules.append(_rule(f"{label}-{number}", 4, "spdx", rf"spdx license identifier {label.replace('-', ' ')} {version}(?: only| or later)?", 1.0))
            for site in ("opensource org", *(["gnu org"] if label in ("gpl", "lgpl", "agpl") else [])):
                rules.append(_rule(f"{label}-{number}", 4, site, rf"{site} licenses? {label.replace('-', ' ')} {version}", 1.0))
        bare = names if label != "apache" else r"apache(?: software)? licen[cs]e"
        rules += [_rule(label, 2, key, bare, 0.9) for key in keys]
    for label, terms in CREATIVE_COMMONS:
        for name in ("cc", "creative commons"):
            for version in ("1 0", "2 0", "2 5", "3 0", "4 0"):
                rules.append(_rule(f"{label}-{version.replace(' ', '.')}", 3, f"{name} ", rf"{name} (?:{terms})(?: international| licen[cs]e| unported| generic)* {version}", 1.0))
            rules.append(_rule(label, 2, f"{name} ", rf"{name} (?:{terms})", 0.9))
        for version in ("1 0", "2 0", "2 5", "3 0", "4 0"):
            rules.append(_rule(f"{label}-{version.replace(' ', '.')}", 4, "creativecommons org", rf"creativecommons org licenses (?:{terms}) {version}", 1.0))
        rules.append(_rule(label, 2, "creativecommons org", rf"creativecommons org licenses (?:{terms})", 1.0))
    for identifier, label in IDENTIFIERS.items():
        rules.append(_rule(label, 2, "spdx", rf"spdx license identifier {identifier}", 1.0))
        rules.append(_rule(label, 2, "opensource org", rf"opensource org licenses? {identifier}(?: license)?(?: php)?", 1.0))
    rules += [_rule(label, 1, keyword, pattern, certainty) for label, keyword, pattern, certainty in SENTENCES]
    return sorted(rules, key=lambda r: -r.priority)


def resolve(found: list[tuple[int, int, int, str, float]]) -> list[tuple[int, int, int, str, float]]:
    """Detections (start, end, priority, label, certainty) that lie inside no other of at least their priority."""
    kept = []
    reach = dict.fromkeys({hit[2] for hit in found}, -1)
    for hit in sorted(found, key=lambda h: (h[0], -h[1], -h[2], h[3], -h[4])):
        if reach[hit[2]] < hit[1]:
            kept.append(hit)
            reach |= {p: max(end, hit[1]) for p, end in reach.items() if p <= hit[2]}
    return sorted(kept)


#: Everything but digits, letters and non-ASCII parts words.
_WORDS = byte_table(lower=True, spaces=bytes(b for b in range(128) if not chr(b).isalnum()))
_PHRASES = [(phrase.encode(), re.compile(rf"(?<!\S)(?={phrase}(?!\S))".encode()), label) for phrase, label in BASE.items()]


def _joined(data: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Texts with single spaces between words and a line feed between texts; where each begins, and its word count."""
    mapped = _WORDS[data]
    space = mapped == 32
    starts = ends[:-1][ends[:-1] < ends[1:]]
    begins = ~space & np.concatenate(([True], space[:-1])) if len(data) else space
    begins[starts] = ~space[starts]
    keep = ~space | np.concatenate((~space[1:], [False])) if len(data) else space
    counts = np.concatenate(([0], np.cumsum(begins)))
    kept = np.concatenate(([0], np.cumsum(keep)))
    edges = kept[ends]
    text = np.insert(mapped[keep], edges[1:], 10)
    return text.tobytes(), edges + np.arange(len(edges)), counts[ends[1:]] - counts[ends[:-1]]


def _places(text: bytes, keyword: bytes) -> Iterator[int]:
    at = text.find(keyword)
    while at >= 0:
        yield at
        at = text.find(keyword, at + 1)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_keyword: dict[bytes, list[Rule]] = {}
    for rule in signature_rules():
        by_keyword.setdefault(rule.keyword, []).append(rule)
    kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("certainty", pa.float64())]))
    for batch in batches:
        for part, texts in slices(batch, "text"):
            text, edges, n_words = _joined(*text_bytes(texts))
            rules: dict[int, list[Rule]] = {}
            for keyword, own in by_keyword.items():
                places = np.fromiter(_places(text, keyword), dtype=np.int64)
                for row in np.unique(np.searchsorted(edges, places, side="right") - 1):
                    rules.setdefault(int(row), []).extend(own)
            base = [(0, None, None, "", [])] * len(part)
            for row, own in rules.items():
                words = text[edges[row] : edges[row + 1] - 1]
                spaces = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 32)
                lead = int(words[:1] == b" ")
                word = lambda at, spaces=spaces, lead=lead: int(np.searchsorted(spaces, at)) - lead
                places = [(m.start(), label) for phrase, pattern, label in _PHRASES if phrase in words for m in pattern.finditer(words)]
                found = resolve([(m.start(), m.end(), r.priority, r.label, r.certainty) for r in own for m in r.pattern.finditer(words)])
                spots = [word(at) for at, _ in places]
                base[row] = (len(spots), min(spots, default=None), max(spots, default=None), ",".join(sorted({b for _, b in places})),
                             [{"label": x[3], "first_word": word(x[0]), "last_word": word(x[1]), "certainty": x[4]} for x in found])
            columns = [pa.array([b[k] for b in base], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string(), kind))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n_words.astype(np.int64)), *columns],
                                             ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "notices"])


def licence_notices(docs: DataFrame) -> DataFrame:
    """Licence notices of each document.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns ``doc_id, n_words``, the number of base phrases ``n_base`` with the
    places ``first_word`` and ``last_word`` of the first and last (words from 0,
    null if none) and their ``base_labels``, and ``notices``, the resolved
    detections with label, place and certainty.  Null and empty texts have no
    words and no notices.  Every row is scanned, whatever its id.
    """
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
               "notices array<struct<label:string,first_word:long,last_word:long,certainty:double>>")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document of the extract under ``root``, and how certain they are."""
    return licence_notices(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).selectExpr(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
        "array_join(array_sort(array_distinct(concat(filter(split(base_labels, ','), x -> x != ''), transform(notices, x -> x.label)))), ',') labels",
        "case when n_base > 0 then 1.0D else coalesce(array_max(transform(notices, x -> x.certainty)), 0.0D) end score", "notices")
