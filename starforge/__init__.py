"""starforge: a Spark-native lakehouse for game events.

Landed roll events become an audited bronze table, a cleaned silver table and
a gold star schema (dimensions with surrogate keys, facts, history), kept
current by repeatable merges, and queried with Spark SQL and DataFrames.

Layout:

* ``functions``  column expressions (hashes, time parsing, name splitting, JSON)
* ``sources``    landing readers, table storage helpers, relational reads
* ``operators``  generic DataFrame operators (dedupe, merge, keys, joins,
                 dimensions, history, calendar, analytics)
* ``plans``      the layer loads of the roll domain, composed of operators
* ``streaming``  Structured Streaming ingest, decode, totals and relay
* ``jobs``       ready-made jobs that read a folder of source tables
"""

__version__ = "0.1.0"
