"""loadscope: Spark-native analytics over hourly electricity load readings.

Every public function takes and returns a lazy ``DataFrame`` (or builds one
from table paths), so jobs compose with ``DataFrame.transform`` and Catalyst
plans the whole chain: range filters and zone filters reach the Parquet scan,
aggregations run partial-then-final, and nothing is collected to the driver.

Packages:

* ``loadscope.sources``   -- table readers, raw CSV-line ingest, day calendar
* ``loadscope.functions`` -- column helpers: missing values, least squares, ranks
* ``loadscope.operators`` -- filters, cost, demand, duration, heat maps, quality
* ``loadscope.plans``     -- composed jobs over table folders (the dashboard)
* ``loadscope.streaming`` -- Structured Streaming versions of the upkeep jobs
"""

DEFAULT_ZONES = ("VT", "NEMA")
