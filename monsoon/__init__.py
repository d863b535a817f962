"""monsoon: weather-station analytics on Apache Spark.

Daily observations from a network of weather stations, a station dimension and a small
relational side database (sales, coursework registry, storage and session inventories) are
loaded as Spark DataFrames and analysed with DataFrame transformations:

- ``monsoon.sources``   readers and writers (Parquet tables, CSV, key/value text, catalog tables)
- ``monsoon.functions`` column expressions (date text parsing, seasons, labels)
- ``monsoon.operators`` reusable DataFrame operators (dimension joins, top-k, runs of days,
  latest-revision selection, integrity checks, distributed sequence numbers)
- ``monsoon.plans``     the analyses and jobs, as functions from DataFrames to DataFrames plus
  ``run_*`` jobs that read a data directory
- ``monsoon.streaming`` Structured Streaming ingest and stateful jobs
- ``monsoon.models``    Spark ML models over the observations
"""

__version__ = "0.1.0"
