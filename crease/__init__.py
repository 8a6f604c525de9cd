"""crease: Spark-native feature engineering and regression for ball-by-ball cricket data.

The package turns a ball-by-ball scoring feed, match sheets, a ground registry and stored
weather lookups into a model-ready innings feature table, then fits and evaluates a
random-forest regressor on it.  Everything is expressed with the DataFrame API so that
Catalyst plans the work and it scales out with the cluster.

Sub-packages:

* ``sources``   -- table, CSV and workbook readers and writers.
* ``functions`` -- column expressions (date parsing, weather reply decoding, ...).
* ``operators`` -- generic ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
