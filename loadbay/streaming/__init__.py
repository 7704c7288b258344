"""Structured Streaming versions of the jobs, over Parquet sources that keep receiving new files.

Each job starts a query and returns it. Without an ``interval``, the query processes all available
data and stops. When restarted with the same checkpoint location, it resumes without losing or
duplicating rows. No watermark is set, because late-arriving rows must never be dropped.
"""
