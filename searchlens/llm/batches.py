"""Arrow UDF helpers that run vectorized kernels over a text column in slices to bound task memory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchlens.llm.arrays import lengths_to_offsets

SLICE_BYTES = 2**20

# Each task holds several copies of a batch outside the JVM heap, so Spark's 64 MB default uses too much memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"

Columns = Sequence[np.ndarray | pa.Array | list]


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def build_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(arrow_type)
            if isinstance(column, pa.Array)
            else pa.array(column, arrow_type)
        )
        for column, arrow_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def make_batched_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF."""
    arrow_type = ddl_to_arrow_schema(f"result {result_type}").types[0]

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    return F.arrow_udf(apply, result_type).asNondeterministic()


def file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow filesystem and path for use inside a task."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def clean_text(column: Column | str) -> Column:
    """Sanitize text for all operators: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, row_bytes: int = 16
) -> Iterator[slice]:
    """Yield slices of at most ``max_bytes`` without splitting any text. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + np.int64(row_bytes)
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing columns of the same name and preserving all others."""
    tmp_col = f"fields_{uuid.uuid4().hex}"
    return (
        rows.withColumn(tmp_col, struct)
        .withColumns({name: F.col(tmp_col)[name] for name in field_names})
        .drop(tmp_col)
    )


def apply_text_kernel(
    rows: DataFrame,
    text: Column | str,
    kernel: Callable[[pa.Array], Columns],
    columns: str,
    **slice_options: int,
) -> DataFrame:
    """Add the ``columns`` that ``kernel`` computes from an array of texts. Only the text column is sent to Python.

    Lowers the session's Arrow batch byte limit from Spark's default unless it is already configured.
    """
    if rows.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    schema = ddl_to_arrow_schema(columns)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, **slice_options):
                yield build_record_batch(
                    kernel(texts[row_slice].cast(pa.string())), schema
                ).to_struct_array()
        # Python workers are reused across tasks and would otherwise retain the pool's unused memory.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or Spark would inline it into each filter on its result and evaluate it twice.
    kernel_udf = F.arrow_udf(apply, StructType.fromDDL(columns)).asNondeterministic()
    return with_struct_fields(rows, kernel_udf(clean_text(text)), schema.names)
