"""Rearranged texts against a plain version built from string slices, and their exact restoration."""

from __future__ import annotations

import hashlib
import re

import pytest
from carebook.llm.fill_in_middle import fill_in_middle, restore_texts

SCHEMA = "doc_id long, text string, fim_text string, form string"


def rows():
    """Invented texts, some empty, null, without line ends, with markers, or long."""
    texts = [None, "", "\n", "one line", "a\nb\nc", "é\n\nüß\n", "with <P> inside\nx\n", "ends with <\nS>\nM>", "<\n<\nP\n>", "<S", "x<\n" * 9]
    texts += ["".join(f"line {k} of {i} é\n" for k in range(i % 23)) + "<" * (i % 3) for i in range(400)] + ["word\n" * 300_000]
    out = [(i, t, "clash", "form") for i, t in enumerate(texts)]
    return out + out[:30] + [(None, "no id\nat all\n", None, None)]


def plain_version(doc_id, text, seed, rearranged, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rearranged:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rearranged,suffix_first", [(100, 50), (60, 0)])
def test_matches_plain_version_and_restores_every_text(spark, rearranged, suffix_first):
    data = rows()
    docs = spark.createDataFrame(data, SCHEMA).repartition(3)
    got = restore_texts(fill_in_middle(docs, 11, rearranged, suffix_first)).collect()
    result = sorted(((r.doc_id, r.text, r.fim_lines, r.fim_form, r.fim_prefix, r.fim_middle, r.fim_text, r.form) for r in got), key=repr)
    want = sorted(((d[0], d[1], *plain_version(d[0], d[1], 11, rearranged, suffix_first), d[3]) for d in data), key=repr)
    assert result == want
    assert all(r.restored_text == (r.text or "") for r in got)
    assert {r.fim_form for r in got} == ({"plain", "psm", "spm"} if suffix_first else {"plain", "psm"})


def test_other_markers(spark):
    docs = spark.createDataFrame([(i, "a\nb\n#pre\n" * i) for i in range(9)], "doc_id long, text string")
    markers = ("[before]", "{after}", "|")
    got = restore_texts(fill_in_middle(docs, markers=markers), markers).collect()
    assert all(r.restored_text == r.text for r in got) and any("|" in r.fim_text for r in got)
    with pytest.raises(ValueError):
        fill_in_middle(docs, markers=("<a<", "<b", "<c"))


def test_empty_table(spark):
    assert restore_texts(fill_in_middle(spark.createDataFrame([], SCHEMA))).collect() == []
