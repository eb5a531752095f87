"""XML in and out, and rejected records returned to their brokers, on made-up records."""

import glob
import os
from sluice.sources.readers import read_source
from sluice.sources.writers import write_frame

# Made-up texts that formats tend to lose: markup, outer spaces, line ends, and "" next to null.
TEXTS = ["", " ", "  a  ", "null", "N/A", "a\r\nb\n", "\t", "<b>&amp;</b>", "]]>", "é𝕏 ", " ", "x'\"", None]


def test_xml_files_stay_small_unless_one_is_asked_for(spark, tmp_path):
    rows = spark.range(250_000).coalesce(1)
    write_frame(rows, str(tmp_path / "many"), "xml")
    write_frame(rows, str(tmp_path / "one"), "xml", single_file=True)
    assert len(glob.glob(f"{tmp_path}/many/part-*")) == 3 and len(glob.glob(f"{tmp_path}/one/part-*")) == 1
    assert read_source(spark, {"name": "x", "path": str(tmp_path / "many"), "format": "xml", "schema": "id long"}).distinct().count() == 250_000
