"""Job and report entry points, each a function of (spark, data_dir) that returns a DataFrame.

`data_dir` contains the Parquet tables listed in `feedlake.sources.tables.TABLE_SCHEMAS`. It is
read-only: jobs write to a new folder in the session's scratch space. The session's configuration
is never modified, but queries run faster in a session built with `feedlake.session.TUNING`.

Each query with an exact result is followed by a `*_SQL` constant with an equivalent DuckDB
reference query, written for clarity rather than scale. The tests compare the two.
"""
