"""Licence notices: base phrases against plain Python, rule labels, suppression."""

from __future__ import annotations

import itertools
import random
import re
import time
from collections import defaultdict

from carebook.llm.licences import BASE, document_licences, licence_notices, resolve, signature_rules

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hits = [(i, label) for phrase, label in BASE.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    spots = [i for i, _ in hits]
    return len(words), len(hits), min(spots, default=None), max(spots, default=None), ",".join(sorted({b for _, b in hits}))


def test_base_phrases_match_plain_python(spark, odd):
    texts = [None, "", "...", "MIT-License; cc by\ncc  by CC_BY", "the mit license", "gnu general public", "licenses under Apache License\x00", "cc", "by",
             "GNU General\n\nPublic License, version 3. é mit license2 ßmit license", "x " * 30000 + "Apache License"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "cc by", "y")] * 2, "doc_id long, text string, n_words string")
    docs = docs.unionByName(spark.read.parquet(f"{odd}/documents.parquet").selectExpr("doc_id + 1000 doc_id", "text", "'z' n_words"))
    want = sorted(((r.doc_id or -1, *plain(r.text)) for r in docs.collect()), key=str)
    got = sorted(((r.doc_id or -1, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licence_notices(docs).collect()), key=str)
    assert got == want
    assert licence_notices(docs.limit(0)).collect() == []


def test_rules_name_versions_and_drop_contained_detections(spark):
    texts = {1: "Licensed under CC BY-NC 4.0.", 2: "This work is licensed under the GNU General Public License, version 3.",
             3: "Permission is hereby granted, free of charge, to any person obtaining a copy", 4: "SPDX-License-Identifier: MPL 2.0",
             5: "All rights reserved.", 6: "an apache helicopter", 7: "Apache License, Version 2.0 and the GNU Lesser General Public License v2.1"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [n.label for n in r.notices] for r in licence_notices(docs).collect()}
    assert got == {1: ["cc-by-nc-4.0"], 2: ["gpl-3"], 3: ["mit"], 4: ["mpl-2.0"], 5: ["all-rights-reserved"], 6: [], 7: ["apache-2.0", "lgpl-2.1"]}
    assert len(signature_rules()) > 200
    assert resolve([(0, 9, 1, "a", 1.0), (2, 5, 2, "b", 1.0), (3, 4, 1, "c", 1.0)]) == [(0, 9, 1, "a", 1.0), (2, 5, 2, "b", 1.0)]


def matches(parsed):
    """Strings that a parsed pattern matches: every branch, and repeats at their least count and once more."""
    parts = []
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            parts.append([chr(value)])
        elif kind == "IN":
            parts.append([chr(v) if str(k) == "LITERAL" else "1" for k, v in value])
        elif kind == "BRANCH":
            parts.append([m for branch in value[1] for m in matches(branch)])
        elif kind == "SUBPATTERN":
            parts.append(matches(value[3]))
        elif kind == "MAX_REPEAT":
            least, most, inner = value
            parts.append([m * n for n in {least, min(least + 1, most)} for m in matches(inner)])
        else:
            assert kind == "ASSERT_NOT"
    return ["".join(p) for p in itertools.product(*parts)]


def test_every_match_holds_a_keyword_of_its_rule():
    keywords = defaultdict(set)
    for rule in signature_rules():
        keywords[rule.label, rule.pattern.pattern.decode()].add(rule.keyword.decode())
    missed = [(label, m) for (label, pattern), keys in keywords.items() for m in matches(re._parser.parse(pattern)) if not any(k in m for k in keys)]
    assert missed == []


def test_short_names_without_a_version(spark):
    names = ["gpl", "lgpl", "agpl", "gfdl", "mpl", "epl", "eupl", "cddl", "sspl", "odbl"]
    docs = spark.createDataFrame([(i, f"Released under the {n.upper()}.") for i, n in enumerate(names)], "doc_id long, text string")
    assert {names[r.doc_id]: [n.label for n in r.notices] for r in licence_notices(docs).collect()} == {n: [n] for n in names}


def test_identifiers_and_addresses(spark):
    texts = {"SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
             "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause", "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4.0",
             "creativecommons.org/licenses/by/": "cc-by", "http://creativecommons.org/publicdomain/zero/1.0/": "cc0",
             "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0", "https://opensource.org/licenses/MIT": "mit", "opensource.org/license/isc-license-txt": "isc",
             "https://opensource.org/licenses/GPL-3.0": "gpl-3", "<https://www.gnu.org/licenses/gpl-3.0.html>": "gpl-3", "gnu.org/licenses/lgpl.txt": "lgpl",
             "Released under MIT.": "mit", "MIT licensed": "mit", "http://mozilla.org/MPL/2.0/": "mpl-2.0", "Wir kommen mit dem Zug.": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {list(texts)[r.doc_id]: ",".join(sorted({n.label for n in r.notices})) for r in licence_notices(docs).collect()} == texts


def test_resolve_matches_comparing_all_pairs():
    rng = random.Random(5)
    for _ in range(300):
        found = [(a := rng.randrange(12), a + rng.randrange(1, 6), rng.randrange(1, 4), rng.choice("ab"), 1.0) for _ in range(rng.randrange(12))]
        kept = []
        for hit in sorted(set(found), key=lambda h: (-h[2], h[0] - h[1], h[0], h[3])):
            if not any(k[0] <= hit[0] and hit[1] <= k[1] for k in kept):
                kept.append(hit)
        assert resolve(found) == sorted(kept)


def test_long_text_with_many_notices(spark):
    text = " the mit license" * 100_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    row = licence_notices(docs).selectExpr("n_words", "n_base", "first_word", "last_word", "size(notices) n", "notices[99999].last_word last").first()
    assert tuple(row) == (300_000, 100_000, 1, 299_998, 100_000, 299_999) and time.monotonic() - start < 60


def test_labels_keep_the_base_ones(spark, small):
    rows = document_licences(spark, small).collect()
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)
    assert sum(r.n_base > 0 for r in rows) > 5
