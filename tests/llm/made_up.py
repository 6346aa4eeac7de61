"""Synthetic data and brute-force helpers shared by the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 + 34 = 46!",
    "x",
    "ÉTÉ été \U0001f600 naïve\x00end",
    "A b\x0bC\x1cd",
]

# Output and intermediate column names used by the operators, plus two names that need escaping.
CONFLICTING_COLUMN_NAMES = """id size count group piece key value shard slot score rejected lang_pred kept component_id n_hit
matches findings blob rules copies target n_tokens license_matches document _piece _key _plan _copy _right_source a.b
c`d""".split()


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMN_NAMES``, filled with the sentinel value 'mine'."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``id_col``."""
    return {row[id_col]: row for row in df.toArrow().to_pylist()}


def random_words(rng: random.Random, count: int, vocabulary: int = 50_000) -> list[str]:
    """Sample ``count`` words with replacement from a synthetic vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
