"""Event-time analytics for taxi-trip feeds on Spark.

The package turns a ragged, late, repeated minute-file trip feed into typed
drop-off events, places them in zones (bounding box or strict polygon
interior), counts them per tumbling window, compares each ten-minute window
with the one before it to flag doubled arrivals, and runs the keyed and word
counts of an action log and free text.  Every transformation is a plain
function ``DataFrame -> DataFrame`` built from Spark SQL expressions, joins and
aggregations, so the same code serves batch tables and Structured Streaming.

Layout:

* ``functions`` - column expressions (time parsing, CSV field splitting,
  point-in-box and point-in-polygon tests, word splitting).
* ``sources``   - readers for the feed tables and landed feed files.
* ``operators`` - the relational building blocks (typed drop-offs, zone
  assignment, window counts, window pairs and trends, lateness, quality,
  action log and word counts, count merging).
* ``sinks``     - idempotent per-window folder writers.
* ``streaming`` - Structured Streaming jobs with checkpoints and watermarks.
* ``plans``     - batch jobs over a folder of tables, one per report.
"""

__version__ = "0.1.0"
