"""Apply Python functions to a text column in size-bounded blocks, and add the results as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from cellmart.functions import ColumnOrName

# A block may exceed this size by at most one document. Intermediate arrays use about 20 times as much memory.
BLOCK_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BlockFunction = Callable[[pa.Array], Iterable]


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``block_bytes``, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    block_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
    )
    return (texts[start:end] for start, end in pairwise([*block_starts, len(texts)]))


def map_texts(
    text: ColumnOrName, block_fn_factory: Callable[[], BlockFunction], result_type: str
) -> Column:
    """Map a text column with an Arrow UDF. Each task calls ``block_fn_factory`` once to get its per-block function.

    That function must return one result per text. It receives nulls as empty strings and invalid UTF-8 as U+FFFD.
    """
    # Unless the user has set it, cap the Arrow batch size at one block: both the JVM and Python buffer a batch.
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = block_fn_factory()
        for texts in batches:
            for block in iter_blocks(texts.fill_null("")):
                yield pa.array(list(block_fn(block)), arrow_type)

    return F.arrow_udf(process_batches, spark_type)(F.make_valid_utf8(text))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def expand_struct(struct_column: Column) -> Column:
    """Expand a struct's fields into columns. The struct is evaluated once, regardless of downstream transformations."""
    return F.inline(F.array(struct_column))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns with the same names."""
    field_names = {
        name.lower() for name in df.select(expand_struct(struct_column)).columns
    }
    passthrough_columns = (
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in field_names
    )
    return df.select(*passthrough_columns, expand_struct(struct_column))
