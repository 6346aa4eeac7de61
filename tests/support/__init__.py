"""Shared test utilities: row builders, comparison helpers and export datasets."""
