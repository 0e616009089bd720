"""Structured Streaming jobs: the incremental dump loader and live aggregates.

Sources are folders of landed files (Parquet tables or gzip dumps); every job keeps its
progress in a checkpoint under the shared folder, so a restart resumes where it stopped.
"""
