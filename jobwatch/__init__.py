"""jobwatch: scheduled-job failure analytics and restore planning on Spark.

The package turns a job scheduler's catalog and run history into a
de-duplicated failure log, per-job HTML alert digests and a numbered
failure report, keeps the monitor's job dimension in sync with the
catalog, and turns exported backup manifests of a server fleet into
restore commands.  Every operator is a function from DataFrames to
DataFrames built on Spark's own relational operators; reads and writes
stay at the edges (``sources``, ``plans``, ``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
