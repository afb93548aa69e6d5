"""Helpers for running vectorized Python on executors in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from cardlens.llm.documents import text_or_empty
from cardlens.sources import files
from cardlens.sources.scratch import new_path

# Approximate bytes of text per batch, small enough for the intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Zip and distribute this package's sources, once per application, so that executors can import it."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = f"{new_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def sanitize_utf8(docs_df: DataFrame, text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD, for use in Python."""
    return make_valid_utf8(text_or_empty(docs_df, text_col))


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of ``texts``, each covering at most ``target_bytes`` bytes plus one text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def map_text_batches(
    docs_df: DataFrame, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of texts in an Arrow UDF. It must return one ``return_type`` value per text."""
    ship_package_to_executors(docs_df.sparkSession)

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[batch_slice]) for batch_slice in iter_slices(texts)]
        )

    return apply_in_batches(sanitize_utf8(docs_df))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
