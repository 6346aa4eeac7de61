"""Batch jobs that apply transformations to warehouse tables and commit the results atomically."""
