"""Path-based readers and writers for Parquet, JSON Lines and delimited text."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NullType, StructType

from searchlens.sources.files import Location

# Supported source formats, mapped to their file extensions.
FILE_FORMATS = {
    "parquet": "parquet",
    "jsonl": "jsonl",
    "tsv": "tsv",
    "quoted_tsv": "tsv",
    "csv": "csv",
}

# Spark's default format truncates timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
JSON_WRITE_OPTIONS = {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# RFC 4180 quoting. Spark's defaults escape with a backslash and trim values, which changes the data.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty field is null if unquoted and '' if quoted. Spark reads both as null unless nullValue is an unused sentinel.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "nullValue": "\uffff\0",
    "mode": "FAILFAST",
}
_DELIMITED_READ_OPTIONS = {
    # Plain TSV treats quotes as literal characters and has one row per line, so files are splittable across tasks.
    "tsv": {**_CSV_DIALECT, "quote": "", "mode": "FAILFAST", "sep": "\t"},
    "quoted_tsv": {**_CSV_READ_OPTIONS, "sep": "\t"},
    "csv": _CSV_READ_OPTIONS,
}


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, numPartitions=1).drop("id")


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema.

    Unlike ``createDataFrame``, this needs no Python worker and the optimizer knows the result is empty.
    """
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return single_row_df(spark).select(*columns).limit(0)


def check_layout(target: Location, partition_by: Sequence[str] = ()) -> None:
    """Raise if ``target`` contains anything that does not look like earlier output with the same partition layout."""
    allowed_prefixes = ("_", ".", f"{partition_by[0]}=" if partition_by else "part-")
    for name in target.child_names():
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"{target} holds {name}, which this job did not write; use another output folder"
            )


def check_not_input(target: Location, rows: DataFrame) -> None:
    """Raise if ``rows`` reads from ``target``, since an overwrite would delete the input before Spark reads it."""
    if not target.exists():
        return
    target_prefix = f"{target.qualified()}/"
    for folder in {unquote(file).rpartition("/")[0] for file in rows.inputFiles()}:
        if f"{Location(target.spark, folder).qualified()}/".startswith(target_prefix):
            raise FileExistsError(
                f"{target} is an input of this job and cannot be replaced; use another output folder"
            )


def write_table(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Overwrite or append to a Parquet table, writing a ``_SUCCESS`` marker regardless of the cluster default."""
    target = Location(rows.sparkSession, path)
    check_layout(target, partition_by)
    if mode == "overwrite":
        check_not_input(target, rows)
    options |= {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    rows.write.mode(mode).options(**options).partitionBy(*partition_by).parquet(path)


def export_csv(
    rows: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    single_file: bool = False,
) -> None:
    """Write a UTF-8 CSV report with a header, preserving quotes, commas, line breaks and surrounding whitespace.

    Rows are sorted by ``order_by`` across the part files in filename order. Use ``single_file`` only for small reports.
    """
    target = Location(rows.sparkSession, path)
    check_layout(target)
    check_not_input(target, rows)
    if single_file:
        rows = rows.repartition(1)
    if order_by:
        rows = rows.orderBy(*order_by)
    rows.write.mode("overwrite").options(**_CSV_DIALECT, **_TIMESTAMP_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by ``export_csv``."""
    return (
        spark.read.schema(schema).options(**_CSV_READ_OPTIONS, lineSep="\n").csv(path)
    )


def _resolve_parquet_schema(
    spark: SparkSession, path: str, declared: StructType
) -> StructType:
    """Return the declared fields present in the files. Integers keep their stored type, as widths vary by writer."""
    file_types = {
        field.name.lower(): field.dataType for field in spark.read.parquet(path).schema
    }
    schema = StructType()
    for field in declared:
        if (dtype := file_types.get(field.name)) is None:
            continue
        if dtype != field.dataType and not isinstance(dtype, IntegralType | NullType):
            raise ValueError(
                f"{field.name} in {path} is {dtype.simpleString()}, not {field.dataType.simpleString()}"
            )
        schema.add(field.name, dtype)
    return schema


def read_source(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read the declared columns by name. ``optional`` columns absent from the entire source are omitted, not null.

    Delimited files must have a header, and empty fields are read as null. ``tsv`` has no quoting or escaping, so values
    cannot contain tabs or line breaks. ``quoted_tsv`` and ``csv`` allow them inside RFC 4180 quotes, but each file is
    read by a single task. Parquet columns must have their declared type or an integral type.
    """
    declared = StructType.fromDDL(schema)
    if file_format == "parquet":
        df = spark.read.schema(_resolve_parquet_schema(spark, path, declared)).parquet(
            path
        )
    elif file_format in _DELIMITED_READ_OPTIONS:
        reader = spark.read.options(
            **_DELIMITED_READ_OPTIONS[file_format], enforceSchema=False
        )
        header = [
            declared[field.name] if field.name in declared.names else field
            for field in reader.csv(path).schema
        ]
        df = reader.schema(StructType(header)).csv(path)
    elif file_format == "jsonl":
        df = (
            spark.read.schema(declared)
            .options(**JSON_READ_OPTIONS, mode="FAILFAST")
            .json(path)
        )
        keys = spark.read.text(path).select(F.json_object_keys("value").alias("keys"))
        optional_cols = [name for name in optional if name in declared.names]
        df = df.drop(
            *[
                name
                for name in optional_cols
                if keys.filter(F.array_contains("keys", name)).isEmpty()
            ]
        )
    else:
        raise ValueError(
            f"file format must be one of {', '.join(FILE_FORMATS)}, not {file_format!r}"
        )
    output_fields = [
        field
        for field in declared
        if field.name in df.columns or field.name not in optional
    ]
    return df.select(
        *[F.col(field.name).cast(field.dataType) for field in output_fields]
    )
