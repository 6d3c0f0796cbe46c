"""stepframe: step-based data pipelines on Spark DataFrames.

A pipeline is a list of steps; every step is a pure ``DataFrame -> DataFrame``
function, so a whole pipeline stays one Catalyst plan.  Sub-packages:

* ``operators``  - projection, filters, joins, aggregation, reshape, ordering,
  null handling, chart tables, profiling and health checks.
* ``functions``  - column-level string, time, template and UDF helpers.
* ``sources``    - readers for Parquet/CSV/JSON/NDJSON, landing files, SQL views, JDBC.
* ``tables``     - versioned (snapshot) tables and output build modes.
* ``plans``      - step lists, disabled-step resolution, lineage, run log analysis.
* ``streaming``  - incremental ingest and run-log aggregation as streams.
* ``jobs``       - ready-made jobs over a folder of tables, one function each.
"""

__version__ = "0.1.0"
