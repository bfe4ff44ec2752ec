"""cinerank: ratings ETL and collaborative filtering on Apache Spark.

The package turns raw exports and fetched pages into clean ``users``, ``movies``
and ``ratings`` tables, screens them into training interactions, trains and
tunes ALS models, and answers catalog and top-N recommendation queries.  Every
function is a DataFrame transformation or a Spark job; nothing pulls a table
through the driver.

Layout:

* ``sources``   -- readers and writers (parquet exports, JSON lines, CSV, text, JDBC)
* ``functions`` -- column expressions (HTML/JSON text extraction, links, payloads)
* ``operators`` -- DataFrame -> DataFrame building blocks (dedup, ids, screening, ...)
* ``models``    -- ALS fitting, scoring, top-N, tuning and model persistence
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
