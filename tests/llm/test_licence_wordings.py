"""Usual licence wordings, and notices that differ in a word or two."""

from sluice.llm import licenses


def test_each_wording_is_reported_as_its_own_licence(spark):
    wanted = {
        "This project is licensed under the MIT License": "MIT (licensed)",
        "You can redistribute it. " + licenses.NOTICES["AGPL (notice)"]: "AGPL (notice)",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "LGPL (notice)",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0 (notice)",
    } | {text: name for name, text in licenses.NOTICES.items()}
    rows = list(enumerate(wanted))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, wanted[t]) for i, t in rows]
