"""Sink behaviours on small made-up frames: partitioned reruns, save modes, CSV null handling."""

import pytest

from sluice.sources.readers import read_source
from sluice.sources.writers import SinkError, normalize_mode, write_frame


def test_partitioned_rerun_replaces_only_present_days(spark, tmp_path):
    out = str(tmp_path / "by_day")
    first = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-01-02")], "id long, d string")
    write_frame(first, out, "parquet", "overwrite", partition_by=["d"])
    again = spark.createDataFrame([(3, "2026-01-02")], "id long, d string")
    write_frame(again, out, "parquet", "overwrite", partition_by=["d"])
    got = sorted((r.id, str(r.d)) for r in spark.read.parquet(out).collect())
    assert got == [(1, "2026-01-01"), (3, "2026-01-02")]


def test_unknown_save_mode_fails_before_writing(spark, tmp_path):
    with pytest.raises(SinkError):
        write_frame(spark.range(1), str(tmp_path / "x"), "parquet", "sometimes")
    assert not (tmp_path / "x").exists()
    assert normalize_mode("ErrorIfExists") == "errorifexists"


def test_csv_keeps_null_empty_and_spaces_apart(spark, tmp_path):
    # Made-up values: null, empty, blank, padded, quoted and non-ASCII text.
    rows = [(1, None), (2, ""), (3, " "), (4, " x "), (5, 'say "hi", ok'), (6, "ÄÖ Ｆ")]
    df = spark.createDataFrame(rows, "id long, s string")
    write_frame(df, str(tmp_path / "c"), "CSV", "overwrite")
    back = read_source(spark, {"name": "c", "path": str(tmp_path / "c"), "format": "csv", "schema": df.schema})
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_nested_columns_become_json_text_in_csv(spark, tmp_path):
    df = spark.createDataFrame([(1, [("f", "r", "m")])], "id long, e array<struct<field:string,rule:string,message:string>>")
    write_frame(df, str(tmp_path / "n"), "csv", "overwrite")
    back = read_source(spark, {"name": "n", "path": str(tmp_path / "n"), "format": "csv",
                               "schema": "id long, e string"})
    assert back.first().e == '[{"field":"f","rule":"r","message":"m"}]'


def test_csv_without_schema_has_numbered_columns_unless_it_has_a_header(spark, tmp_path):
    from sluice.sources.readers import read_source

    (tmp_path / "plain.csv").write_text("M1,30\nM2,40\n")
    source = {"name": "c", "path": str(tmp_path / "plain.csv"), "format": "csv"}
    assert read_source(spark, source).columns == ["_c0", "_c1"]
    assert read_source(spark, {**source, "options": {"header": True}}).columns == ["M1", "30"]


def test_single_file_is_written_by_many_tasks(spark, tmp_path, monkeypatch):
    rows = spark.range(0, 1000, 1, 4).selectExpr("id", "if(id % 3 = 0, null, concat('é', id)) as s")

    def refuse(self, *args):
        raise AssertionError("all rows would go to one task")

    monkeypatch.setattr(type(rows), "repartition", refuse)
    out = tmp_path / "one"
    data_files = lambda: [f for f in out.iterdir() if f.name.startswith("part-")]
    read = lambda: sorted((r.id, r.s) for r in spark.read.schema(rows.schema).json(str(out)).collect())
    expected = sorted((r.id, r.s) for r in rows.collect())
    for _ in range(2):
        assert write_frame(rows, str(out), "json", "overwrite", single_file=True).rows == 1000
        assert len(data_files()) == 1 and (out / "_SUCCESS").exists() and read() == expected
    write_frame(rows, str(out), "json", "append", single_file=True)
    assert len(data_files()) == 2 and read() == sorted(expected * 2)
    monkeypatch.undo()
    with pytest.raises(Exception, match="already exists"):
        write_frame(rows, str(out), "json", "error", single_file=True)
    assert write_frame(rows.filter("id < 0"), str(out), "json", "overwrite", single_file=True).rows == 0
    assert len(data_files()) == 1 and read() == []
    assert [f.name for f in tmp_path.iterdir()] == ["one"]
