"""furlong: horse-racing analysis tables, delta exports and change-driven refresh on Spark.

Subpackages: `sources` (declared schemas, validated reads), `functions` (code tables and
column expressions), `operators` (race, workout, partner, marks, runner), `plans` (the
marts, named queries, table writer), `export` (digests, delta, chunks, CSV sink, state),
`streaming` (job-log change events and the refresh job).
"""

__version__ = "0.1.0"
