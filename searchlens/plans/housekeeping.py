"""Count, copy and export stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import ingest
from searchlens.sources.formats import read_csv
from searchlens.sources.tables import Folder

AUDITED_TABLES = (
    "search_events",
    "click_events",
    "corpus_docs",
    "eval_queries",
    "qrels",
    "candidate_runs",
    "judge_pools",
    "judge_picks",
)


def table_counts(
    spark: SparkSession, source_dir: str, tables: Sequence[str] = AUDITED_TABLES
) -> DataFrame:
    """Count the rows and distinct queries in each table, to audit a load."""
    source = Folder(spark, source_dir)
    return ingest.table_counts({name: source.read(name) for name in tables})


def copy_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    table: str = "search_events",
    append: bool = False,
) -> DataFrame:
    """Copy a table to the output folder in overwrite or append mode, and return the target table."""
    target = Folder(spark, output_dir).table(table)
    target.write(
        Folder(spark, source_dir).read(table), "append" if append else "overwrite"
    )
    return target.read()


def export_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    table: str = "corpus_docs",
) -> DataFrame:
    """Export a table as CSV for a spreadsheet or dashboard, and return the data read back from the files."""
    df = Folder(spark, source_dir).read(table)
    out = Folder(spark, output_dir)
    out.export(table, df)
    return read_csv(spark, str(out.location / f"{table}.csv"), df.schema)
