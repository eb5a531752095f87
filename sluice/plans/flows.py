"""Audits of the stored flow documents (the ``flow_definitions`` table)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.documents import check_document
from sluice.sources.readers import load_table

# The part of the document shape that holds rule tokens.
TOKENS_SCHEMA = (
    "struct<dataflows: array<struct<name: string, transformations: array<struct<name: string, type: string,"
    " params: struct<validations: array<struct<field: string, validations: array<string>>>>>>>>>"
)


def flow_rule_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule token of every validate step, one row each, with its position in the step."""
    docs = load_table(spark, tables_dir, "flow_definitions").select(
        "flow_id", F.from_json("document", TOKENS_SCHEMA).alias("doc")
    ).filter(F.col("doc").isNotNull())
    flows = docs.select("flow_id", F.posexplode("doc.dataflows").alias("fpos", "flow"))
    steps = flows.select(
        "flow_id", F.col("flow.name").alias("dataflow_name"), "fpos",
        F.posexplode("flow.transformations").alias("spos", "step"),
    ).filter(F.col("step.type") == "validate_fields")
    entries = steps.select(
        "flow_id", "dataflow_name", "fpos", "spos", F.col("step.name").alias("step_name"),
        F.posexplode("step.params.validations").alias("vpos", "entry"),
    )
    tokens = entries.select(
        "flow_id", "dataflow_name", "fpos", "spos", "step_name", "vpos", F.col("entry.field").alias("field"),
        F.posexplode("entry.validations").alias("tpos", "token"),
    )
    from pyspark.sql import Window

    order = Window.partitionBy("flow_id", "fpos", "spos").orderBy("vpos", "tpos")
    has_param = F.instr("token", ":") > 0
    return tokens.select(
        "flow_id", "dataflow_name", "step_name", "field",
        (F.row_number().over(order) - 1).cast("int").alias("pos"),
        "token",
        F.substring_index("token", ":", 1).alias("rule_name"),
        F.when(has_param, F.expr("substr(token, instr(token, ':') + 1)")).alias("param"),
    )


def flow_document_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of every stored flow document: location and kind.

    Each document is checked by a small Python function applied per row in
    the executors (the same check a run performs before it starts).
    """
    def check(frames):
        for pdf in frames:
            rows = [
                (fid, loc, problem)
                for fid, doc in zip(pdf["flow_id"], pdf["document"])
                for loc, problem in check_document(doc)
            ]
            yield pd.DataFrame(rows, columns=["flow_id", "location", "problem"]).astype({"flow_id": "int64"})

    docs = load_table(spark, tables_dir, "flow_definitions").select("flow_id", "document")
    return docs.mapInPandas(check, "flow_id long, location string, problem string")
