import hashlib
import re

import pytest

from sluice.llm.infill import document_infill, restore, with_infill

UNITS = {"chars": r"(?s).", "words": r"^[ \t-\r]+|[^ \t-\r]+[ \t-\r]*", "lines": r"[^\n]*\n|[^\n]+"}


def expected(key, text, unit="chars"):
    """One text, cut by plain string work."""
    text, digest = text or "", hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall(UNITS[unit], text)
    assert "".join(units) == text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, "plain", len(units), None, None
    out, form = (f"<S>{s}<P>{p}<M>{m}", "spm") if h[3] % 100 < 20 else (f"<P>{p}<S>{s}<M>{m}", "psm")
    return out, form, len(units), len(p), len(m)


ODD = [None, "", " ", "\n", "a", "ä\n\nö ", "👩‍🚀 𝕏 é", "<P>", "x <M> y", "<", "S>", "<S", "\x00 nul", "wort " * 4000, "é" * 30_000, "\n" * 700]


@pytest.mark.parametrize("unit", sorted(UNITS))
def test_cuts_equal_plain_string_work_and_texts_come_back(spark, unit):
    rows = [(i if i % 37 else None, ODD[i % len(ODD)], "kept") for i in range(600)]
    made = with_infill(spark.createDataFrame(rows, "doc_id long, text string, form string"), unit=unit)
    got = made.select("doc_id", "text", "form", "infill.*", restore(made["infill.text"], made["infill.form"]).alias("back"))
    rows = got.collect()
    assert len(rows) == 600
    for key, text, kept, *example, back in rows:
        assert kept == "kept" and back == (text or "")
        assert tuple(example) == expected(key, text, unit)


def test_every_document(spark, sf_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    found = document_infill(spark, sf_dir).collect()
    assert len(found) == len(docs)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in found:
        out, form, n, prefix, middle = expected(r.doc_id, docs[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha(out), sha(docs[r.doc_id]))


def test_empty_table(spark):
    assert with_infill(spark.createDataFrame([], "doc_id long, text string")).collect() == []
