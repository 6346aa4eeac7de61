"""Bronze layer: unmodified source rows with ingestion lineage metadata."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.sources.csv_files import SOURCE_FILE_COLUMN

INGESTION_TIMESTAMP_COLUMN = "_ingestion_timestamp"
BATCH_ID_COLUMN = "_batch_id"
LAYER_COLUMN = "_layer"


def new_batch_id() -> str:
    """Generate an eight-character hex ID for an ingestion batch."""
    return uuid.uuid4().hex[:8]


def with_lineage(raw_df: DataFrame, batch_id: str) -> DataFrame:
    """Add the four lineage columns to rows that were read from files."""
    source_col = (
        SOURCE_FILE_COLUMN
        if SOURCE_FILE_COLUMN in raw_df.columns
        else "_metadata.file_path"
    )
    return raw_df.withColumns(
        {
            INGESTION_TIMESTAMP_COLUMN: F.current_timestamp(),
            SOURCE_FILE_COLUMN: F.col(source_col),
            BATCH_ID_COLUMN: F.lit(batch_id),
            LAYER_COLUMN: F.lit("bronze"),
        }
    )
