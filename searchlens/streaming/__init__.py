"""Streaming jobs that update tables incrementally as files arrive.

A ``*_feed`` function connects any streaming DataFrame to its sink tables and can be started with any trigger. The
matching ``stream_*`` job runs it on a source folder, processes files added since the last run, and returns the result.

Running aggregates are kept in Spark's state store, and each batch's changed rows are written to a plain Parquet table.
Records can arrive weeks late and must not be dropped, so there are no watermarks and state never expires. For unbounded
key spaces, such as searches and query texts, use the RocksDB state store, as the recommended settings do.
"""
