"""Jobs over the typed policy feed (``policy_submissions``).

Each job takes the folder holding the tables and returns a DataFrame; jobs
that write take an output folder (a fresh one under ``spark.checkpoint.dir``
when not given) and a run time (now when not given).
"""

from __future__ import annotations

import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.rules import Check, RuleError, bind, known_rules
from sluice.functions.stamps import format_stamp
from sluice.functions.timecols import utc_date
from sluice.operators.fields import add_fields
from sluice.operators.validate import any_failure, error_rows, split, with_outcome
from sluice.plans.flow import run_flow
from sluice.plans.shipped import AGE_RANGE_CHECKS, SHIPPED_CHECKS, SHIPPED_VALIDATIONS, STAMP_FIELDS, intake_document
from sluice.sources import fs
from sluice.sources.readers import CSV_READ_BACK, load_table
from sluice.sources.writers import normalize_mode, write_frame

KEYS = ["submission_id", "batch_id", "line_no"]
RECORD_FIELDS = KEYS + ["policy_number", "driver_age", "plate_number"]


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "policy_submissions")


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else fs.fresh_folder(spark, job)


# --- checks and the split -------------------------------------------------


def validate_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per failed shipped check, with its 0-based position in the row's list."""
    return error_rows(submissions(spark, tables_dir), SHIPPED_CHECKS, KEYS)


def validate_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records passing every shipped check, all columns, no error column."""
    return split(submissions(spark, tables_dir), SHIPPED_CHECKS)[0]


def validate_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records failing a shipped check, with their ordered error list."""
    rejected = split(submissions(spark, tables_dir), SHIPPED_CHECKS)[1]
    return rejected.select(*RECORD_FIELDS, "validation_errors")


def rule_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose driver_age fails notNull, with the reported error."""
    rows = error_rows(submissions(spark, tables_dir), [Check("driver_age", "notNull")], KEYS)
    return rows.drop("pos")


def rule_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (record, field) failing notEmpty on policy_number or plate_number."""
    df = submissions(spark, tables_dir)
    bound = bind(df, [Check("policy_number", "notEmpty"), Check("plate_number", "notEmpty")])
    empty = F.array().cast("array<struct<field:string,rule:string,message:string,is_null:boolean>>")
    parts = [
        F.when(
            b.fails,
            F.array(
                F.struct(
                    F.lit(b.check.field).alias("field"),
                    F.lit(b.check.token).alias("rule"),
                    F.lit(b.message).alias("message"),
                    F.col(b.check.field).isNull().alias("is_null"),
                )
            ),
        ).otherwise(empty)
        for b in bound
    ]
    return (
        df.filter(any_failure(bound))
        .select(*KEYS, F.explode(F.concat(*parts)).alias("e"))
        .select(*KEYS, "e.field", "e.rule", "e.message", "e.is_null")
    )


def rule_custom_param(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range rules min:18 and max:99 on driver_age; a null age passes both."""
    rows = error_rows(submissions(spark, tables_dir), AGE_RANGE_CHECKS, KEYS + ["driver_age"])
    return rows.drop("pos")


def nested_field_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose vehicle lacks a make or a year (a null vehicle fails both)."""
    checks = [Check("vehicle.make", "notNull"), Check("vehicle.year", "notNull")]
    df = submissions(spark, tables_dir)
    bound = bind(df, checks)
    failed = F.array_compact(F.array(*[F.when(b.fails, F.lit(b.check.field)) for b in bound]))
    return df.filter(any_failure(bound)).select(
        *KEYS,
        F.col("vehicle").isNull().alias("vehicle_null"),
        F.array_join(failed, ",").alias("failed_fields"),
    )


def collection_field_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose named_drivers array is null or empty (notEmpty on an array)."""
    rows = error_rows(submissions(spark, tables_dir), [Check("named_drivers", "notEmpty")], KEYS + ["named_drivers"])
    return rows.select(*KEYS, F.col("named_drivers").isNull().alias("is_null"), "rule", "message")


def catalogue_checks(spark: SparkSession, tables_dir: str, step_name: str) -> list[Check]:
    """The active catalogue rules of one step, in order.  The catalogue is a small configuration table."""
    catalogue = (
        load_table(spark, tables_dir, "validation_rules")
        .filter(F.col("active") & (F.col("step_name") == step_name))
        .orderBy("ordinal", "rule_id")
        .select("field", "rule")
        .collect()
    )
    return [Check(r.field, r.rule) for r in catalogue]


def rule_catalog_validation(spark: SparkSession, tables_dir: str, step_name: str = "policy_check") -> DataFrame:
    """Check records against the active catalogue rules of one step, one row per error.

    All rules are evaluated as one projection over the records.
    """
    return error_rows(submissions(spark, tables_dir), catalogue_checks(spark, tables_dir, step_name), KEYS)


def rule_catalog_light_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check records against the catalogue's light_check step; an unknown rule is skipped with a warning."""
    return error_rows(submissions(spark, tables_dir), catalogue_checks(spark, tables_dir, "light_check"), KEYS, strict=False)


def _resolved_column(df: DataFrame, field: str) -> str | None:
    """The schema's own spelling of ``field`` (``a.b`` reaches into struct ``a``), or None."""
    case_sensitive = df.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"
    fields, names = df.schema.fields, []
    for part in field.split("."):
        match = [f for f in fields if (f.name == part if case_sensitive else f.name.lower() == part.lower())]
        if len(match) != 1:
            return None
        names.append(match[0].name)
        fields = match[0].dataType.fields if hasattr(match[0].dataType, "fields") else []
    return ".".join(names)


def rule_catalog_audit(spark: SparkSession, tables_dir: str, step_name: str | None = None) -> DataFrame:
    """Per active catalogue rule: can it be applied to the typed feed, and how many records fail it?

    A catalogue rule with an unknown rule name (a typo such as ``notnull``), a
    field the feed lacks, or a parameter its rule cannot read is reported here
    rather than failing a run or being skipped in silence.  A rule repeating an
    earlier (field, rule) pair of its step adds no errors and is marked
    ``repeat``.  ``column_name`` is the column a field resolves to (field names
    match without regard to case unless ``spark.sql.caseSensitive`` is set).

    The catalogue is small configuration and is read on the driver; the
    failing-row counts of every applied rule of every step come from one
    aggregation over the records (partial counts in each task, no shuffle of
    rows).
    """
    rules = load_table(spark, tables_dir, "validation_rules").filter(F.col("active"))
    if step_name is not None:
        rules = rules.filter(F.col("step_name") == step_name)
    catalogue = (
        rules.select("step_name", "rule_id", "ordinal", "field", "rule").orderBy("step_name", "ordinal", "rule_id").collect()
    )
    records = submissions(spark, tables_dir)
    seen: set[tuple[str, str, str]] = set()
    described, counts = [], []
    for i, r in enumerate(catalogue):
        check = Check(r.field, r.rule)
        column = _resolved_column(records, r.field)
        fails = None
        if check.rule_name not in known_rules():
            status = "unknown rule"
        elif column is None:
            status = "unknown field"
        else:
            try:
                fails = bind(records, [check])[0].fails
                status = "repeat" if (r.step_name, r.field, r.rule) in seen else "applied"
            except RuleError:
                status = "bad parameter"
        seen.add((r.step_name, r.field, r.rule))
        described.append((i, r.step_name, int(r.rule_id), int(r.ordinal), r.field, r.rule, status, column))
        failing = F.count_if(fails) if fails is not None else F.max(F.lit(None).cast("long"))
        counts.append(failing.alias(f"rule_{i}"))
    schema = ("pos int, step_name string, rule_id bigint, ordinal int, field string, rule string, "
              "status string, column_name string")
    about = spark.createDataFrame(described, schema)
    if not counts:
        return about.drop("pos").withColumn("rows", F.lit(None).cast("long")).withColumn(
            "failing_rows", F.lit(None).cast("long"))
    totals = records.agg(F.count(F.lit(1)).alias("rows"), *counts).unpivot(
        "rows", [f"rule_{i}" for i in range(len(counts))], "rule_key", "failing_rows"
    ).select(F.substring("rule_key", 6, 12).cast("int").alias("pos"), "rows", "failing_rows")
    return about.join(totals, "pos", "left").orderBy("step_name", "ordinal", "rule_id").drop("pos")


# --- derived fields and stamps ------------------------------------------


def add_fields_job(spark: SparkSession, tables_dir: str, run_time: datetime | str | None = None) -> DataFrame:
    """Stamp ingestion_dt (appended) and notes (replaced in place) with the run time."""
    fields = [
        {"name": "ingestion_dt", "function": "current_timestamp"},
        {"name": "notes", "function": "current_timestamp"},
    ]
    return add_fields(submissions(spark, tables_dir), fields, run_time).select(*KEYS, "notes", "ingestion_dt")


def add_ingestion_timestamp(spark: SparkSession, tables_dir: str, run_time: datetime | str | None = None) -> DataFrame:
    """Both sides of one run carry one and the same ingestion_dt."""
    ok, ko = split(submissions(spark, tables_dir), SHIPPED_CHECKS)
    ok = add_fields(ok, STAMP_FIELDS, run_time).select("submission_id", F.lit("ok").alias("side"), "ingestion_dt")
    ko = add_fields(ko, STAMP_FIELDS, run_time).select("submission_id", F.lit("ko").alias("side"), "ingestion_dt")
    return ok.unionByName(ko)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` accepted and rejected records by (submission_id, batch_id, line_no).

    Each side is a top-k (``orderBy().limit()``): every task keeps its own
    best ``n`` and only those are merged, so no full sort or shuffle runs.
    """
    ok, ko = split(submissions(spark, tables_dir), SHIPPED_CHECKS)
    cols = ["submission_id", "policy_number", "driver_age", "plate_number", "batch_id", "line_no"]
    sides = [
        side.select(*cols).orderBy(*KEYS).limit(n).withColumn("side", F.lit(name))
        for name, side in (("ok", ok), ("ko", ko))
    ]
    both = sides[0].unionByName(sides[1])
    rank = F.row_number().over(Window.partitionBy("side").orderBy(*KEYS)).alias("rank")
    return both.select("side", rank, "submission_id", "policy_number", "driver_age", "plate_number")


# --- the shipped job and its counts --------------------------------------


def policy_intake_records(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    run_time: datetime | str | None = None,
    sink_format: str = "parquet",
) -> DataFrame:
    """Run the shipped check-split-stamp-write job over the typed feed.

    Accepted rows are written with every input column plus ingestion_dt,
    rejected ones also with validation_errors; the rejected output is written
    even when empty.  Returns every record with its outcome and errors.
    """
    out = _out(spark, out_dir, "policy_intake_records")
    source = f"{tables_dir.rstrip('/')}/policy_submissions.parquet"
    doc = intake_document(source, f"{out}/accepted", f"{out}/rejected", source_name="policy_records",
                          source_format="parquet", sink_format=sink_format)
    result = run_flow(spark, doc, run_time=run_time)
    stamp = format_stamp(result.run_time)
    tagged = with_outcome(result.datasets["policy_records"], SHIPPED_CHECKS)
    return tagged.select(*RECORD_FIELDS, "outcome", "validation_errors", F.lit(stamp).alias("ingestion_dt"))


def audit_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 run_time: datetime | str | None = None) -> DataFrame:
    """The row counts of one run of the shipped job, as a table.

    Source, accepted and rejected counts come from one aggregation over the
    source (only the checked columns are read); the sink counts are observed
    while the sinks write.  Source = accepted + rejected, and each sink wrote
    exactly its side.
    """
    out = _out(spark, out_dir, "audit_counts")
    source = f"{tables_dir.rstrip('/')}/policy_submissions.parquet"
    doc = intake_document(source, f"{out}/accepted", f"{out}/rejected", source_name="policy_records",
                          source_format="parquet", sink_format="parquet")
    result = run_flow(spark, doc, run_time=run_time)
    src = result.datasets["policy_records"]
    failing = any_failure(bind(src, SHIPPED_CHECKS))
    totals = src.agg(F.count(F.lit(1)).alias("n"), F.count_if(failing).alias("ko"))
    written = spark.createDataFrame(
        [("raw-ok", result.counts["raw-ok"]), ("raw-ko", result.counts["raw-ko"])],
        "stage string, row_count bigint",
    )
    stages = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("source").alias("stage"), F.col("n").alias("row_count")),
                F.struct(F.lit("validation_ok").alias("stage"), (F.col("n") - F.col("ko")).alias("row_count")),
                F.struct(F.lit("validation_ko").alias("stage"), F.col("ko").alias("row_count")),
            )
        )
    )
    return stages.unionByName(written)


def chained_validation_flow(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            run_time: datetime | str | None = None) -> DataFrame:
    """Shipped checks, then an age range check on the accepted rows, as one flow.

    Each step publishes its own accepted and rejected sets; the final accepted
    rows and both steps' rejects are written.  Returns one row per record with
    the step that rejected it and the failed rules and fields.
    """
    out = _out(spark, out_dir, "chained_validation_flow")
    source = f"{tables_dir.rstrip('/')}/policy_submissions.parquet"
    doc = {
        "dataflows": [
            {
                "name": "chained_policy_checks",
                "sources": [{"name": "policy_records", "path": source, "format": "parquet"}],
                "transformations": [
                    {"name": "step1", "type": "validate_fields",
                     "params": {"input": "policy_records", "validations": copy.deepcopy(SHIPPED_VALIDATIONS)}},
                    {"name": "step2", "type": "validate_fields",
                     "params": {"input": "step1_ok",
                                "validations": [{"field": "driver_age", "validations": ["min:18", "max:99"]}]}},
                ],
                "sinks": [
                    {"input": "step2_ok", "name": "accepted", "paths": [f"{out}/accepted"],
                     "format": "parquet", "saveMode": "overwrite"},
                    {"input": "step1_ko", "name": "step1-rejected", "paths": [f"{out}/step1_rejected"],
                     "format": "parquet", "saveMode": "overwrite"},
                    {"input": "step2_ko", "name": "step2-rejected", "paths": [f"{out}/step2_rejected"],
                     "format": "parquet", "saveMode": "overwrite"},
                ],
            }
        ]
    }
    data = run_flow(spark, doc, run_time=run_time).datasets

    def tag(df: DataFrame, stage: str) -> DataFrame:
        if "validation_errors" not in df.columns:
            return df.select("submission_id", F.lit(stage).alias("stage"),
                             F.lit("").alias("error_fields"), F.lit("").alias("error_rules"))
        errs = F.col("validation_errors")
        return df.select(
            "submission_id",
            F.lit(stage).alias("stage"),
            F.array_join(F.transform(errs, lambda e: e["field"]), ",").alias("error_fields"),
            F.array_join(F.transform(errs, lambda e: e["rule"]), ",").alias("error_rules"),
        )

    return tag(data["step1_ko"], "step1").unionByName(tag(data["step2_ko"], "step2")).unionByName(
        tag(data["step2_ok"], "accepted")
    )


# --- sinks and formats ----------------------------------------------------


def _accepted_stamped(spark: SparkSession, tables_dir: str, run_time) -> DataFrame:
    ok = split(submissions(spark, tables_dir), SHIPPED_CHECKS)[0]
    return add_fields(ok.select("submission_id", "policy_number", "driver_age", "plate_number"), STAMP_FIELDS, run_time)


def sink_jsonl(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               run_time: datetime | str | None = None) -> DataFrame:
    """Write stamped accepted records as ``*.jsonl`` part files and read them back."""
    out = _out(spark, out_dir, "sink_jsonl")
    df = _accepted_stamped(spark, tables_dir, run_time)
    write_frame(df, f"{out}/accepted", "json", "overwrite", sink_name="raw-ok")
    return spark.read.schema(df.schema).json(f"{out}/accepted")


def sink_single_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     run_time: datetime | str | None = None) -> DataFrame:
    """Write accepted records as exactly one JSON Lines file; validation and, on mounted folders, writing stay parallel."""
    out = _out(spark, out_dir, "sink_single_file")
    df = split(submissions(spark, tables_dir), SHIPPED_CHECKS)[0]
    path = f"{out}/accepted"
    write_frame(df, path, "json", "overwrite", single_file=True, sink_name="raw-ok")
    data_files = sum(1 for name, _ in fs.list_files(spark, path) if not name.startswith(("_", ".")))
    back = spark.read.schema(df.schema).json(path)
    return back.agg(F.lit(data_files).cast("bigint").alias("data_files"), F.count(F.lit(1)).alias("rows"))


def _fingerprint(df: DataFrame) -> DataFrame:
    """Order-insensitive bag fingerprint: row count and two hash sums.

    Each value is hashed together with its null flag, so null and "" differ.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(c).isNull(), F.col(c)]
    h1 = F.xxhash64(*parts).cast("decimal(38,0)")
    h2 = F.hash(*parts).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def scan_formats(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 formats: tuple[str, ...] = ("json", "parquet", "orc", "csv")) -> DataFrame:
    """Write the record fields in each format, read them back with the same types, compare as bags."""
    out = _out(spark, out_dir, "scan_formats")
    df = submissions(spark, tables_dir).select("submission_id", "policy_number", "driver_age", "plate_number")
    from sluice.sources.readers import read_source

    reference = _fingerprint(df)
    results = []
    for fmt in formats:
        name = fmt.lower()
        path = f"{out}/{name}"
        write_frame(df, path, name, "overwrite", sink_name=name)
        back = read_source(spark, {"name": name, "path": path, "format": name, "schema": df.schema,
                                   "options": CSV_READ_BACK if name == "csv" else None})
        fp = _fingerprint(back)
        same = (
            (fp["n"] == reference.select("n").scalar())
            & (fp["h1"] == reference.select("h1").scalar())
            & (fp["h2"] == reference.select("h2").scalar())
        )
        results.append(fp.select(F.lit(name).alias("format"), F.col("n").alias("rows_read"),
                                 F.coalesce(same, F.col("n") == 0).alias("identical")))
    combined = results[0]
    for r in results[1:]:
        combined = combined.unionByName(r)
    return combined


def sink_formats(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 formats: tuple[str, ...] = ("json", "parquet", "orc", "csv")) -> DataFrame:
    """Write rejected records with their error list in each format and read them back.

    CSV has flat columns only, so the list is written there as JSON text.
    """
    out = _out(spark, out_dir, "sink_formats")
    ko = split(submissions(spark, tables_dir), SHIPPED_CHECKS)[1].select("submission_id", "validation_errors")
    from sluice.sources.readers import read_source

    parts = []
    for fmt in formats:
        name = fmt.lower()
        path = f"{out}/{name}"
        write_frame(ko, path, name, "overwrite", sink_name=name)
        flat = name in ("csv", "text")
        schema = "submission_id bigint, validation_errors string" if flat else ko.schema
        back = read_source(spark, {"name": name, "path": path, "format": name, "schema": schema,
                                   "options": CSV_READ_BACK if name == "csv" else None})
        text = F.col("validation_errors") if flat else F.to_json("validation_errors")
        parts.append(back.select(F.lit(name).alias("format"), "submission_id", text.alias("errors_json")))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return combined


def sink_save_modes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    modes: tuple[str, ...] = ("overwrite", "append", "ignore", "error", "errorifexists")) -> DataFrame:
    """What a folder holds after writing slice A, then slice B, under each save mode."""
    out = _out(spark, out_dir, "sink_save_modes")
    names = [normalize_mode(m) for m in modes]  # an unknown mode fails before any write
    df = submissions(spark, tables_dir).select(*RECORD_FIELDS)
    slice_a = df.filter(F.col("batch_id") % 2 == 1)
    slice_b = df.filter(F.col("batch_id") % 2 == 0)
    parts = []
    for mode in names:
        path = f"{out}/{mode}"
        write_frame(slice_a, path, "parquet", mode, sink_name=f"{mode}-a")
        failed = False
        try:
            write_frame(slice_b, path, "parquet", mode, sink_name=f"{mode}-b")
        except Exception as exc:
            if "PATH_ALREADY_EXISTS" not in str(exc) and "already exists" not in str(exc):
                raise
            failed = True
        back = spark.read.schema(df.schema).parquet(path)
        parts.append(back.agg(F.lit(mode).alias("mode"), F.lit(failed).alias("second_failed"),
                              F.count(F.lit(1)).alias("rows_after")))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return combined


def sink_routing(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 run_time: datetime | str | None = None) -> DataFrame:
    """Route accepted rows to two paths and rejected rows to one, in sink order."""
    out = _out(spark, out_dir, "sink_routing")
    source = f"{tables_dir.rstrip('/')}/policy_submissions.parquet"
    doc = intake_document(source, "ok_main", "ko_main", source_name="policy_records",
                          source_format="parquet", sink_format="parquet")
    doc["dataflows"][0]["sinks"][0]["paths"] = ["ok_main", "ok_mirror"]
    result = run_flow(spark, doc, run_time=run_time, base_path=out)
    schema_of = {s["name"]: result.datasets[s["input"]].schema for s in doc["dataflows"][0]["sinks"]}
    parts = []
    for sink in doc["dataflows"][0]["sinks"]:
        for p in sink["paths"]:
            back = spark.read.schema(schema_of[sink["name"]]).parquet(f"{out}/{p}")
            parts.append(back.agg(F.lit(sink["name"]).alias("sink"), F.lit(p).alias("path"),
                                  F.count(F.lit(1)).alias("rows")))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return combined


def partitioned_accepted_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted records in one folder per UTC arrival day; count each day's folder.

    Overwriting replaces only the days present in the data (dynamic
    partition overwrite), so a rerun of some days leaves the others alone.
    """
    out = _out(spark, out_dir, "partitioned_accepted_by_day")
    ok = split(submissions(spark, tables_dir), SHIPPED_CHECKS)[0].withColumn("received_date", utc_date("received_at"))
    path = f"{out}/accepted"
    write_frame(ok, path, "parquet", "overwrite", partition_by=["received_date"], sink_name="by-day")
    back = spark.read.schema(ok.schema).option("basePath", path).parquet(path)
    return back.groupBy("received_date").agg(F.count(F.lit(1)).alias("rows"))
