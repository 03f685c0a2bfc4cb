"""Batch jobs: each reads a source, runs operators and commits its results atomically.

A ``source`` is a Parquet directory, a store, a JDBC URL or an open ``Tables`` instance; ``store`` is the
location of a :class:`~sprintlake.sources.store.Store`. A failed or interrupted job is safe to rerun.
"""
