"""Structured Streaming implementations of the loads and models.

Rows can arrive months late and must not be dropped, so no watermarks are used. State therefore grows with the data and
is stored in Parquet tables or compact bitmaps rather than as individual rows in executor memory.
"""
