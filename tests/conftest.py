"""Makes the shared fixtures available to every test."""

from tests.support.fixtures import data_root, exports, spark, warehouse

__all__ = ["data_root", "exports", "spark", "warehouse"]
