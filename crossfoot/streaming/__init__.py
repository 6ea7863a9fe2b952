"""Structured Streaming versions of the daily checks.

Each module has a `start_...` function that takes streaming DataFrames from any source and returns the
running query, and a `stream_...` function that processes all available data in an input directory and returns
the stored result. Both resume from their checkpoint when restarted with the same output directory.

Records can arrive weeks late and must still be processed, so no job sets a watermark.
"""
