"""meridian: workforce reporting, tabular learning and share-ledger analytics on Spark.

Every public function takes and returns Spark DataFrames (or Columns) and is
built from the DataFrame / SQL API so that Catalyst plans, prunes and pushes
down the work.  Subpackages:

* ``sources``   - table loading, JSON payload unwrapping, CSV reading, sinks
* ``functions`` - column expressions (IEEE division, goal formulas, calendar)
* ``operators`` - reusable DataFrame operators (numbering, features, fits,
                  metrics, hierarchies, sketches)
* ``plans``     - report and model pipelines, one module per domain
* ``streaming`` - Structured Streaming jobs that keep keyed tables current
"""

__version__ = "0.1.0"
