"""postroom: a PySpark engine for validated XML message intake and table ETL.

The library is a set of plain functions over DataFrames:

* ``postroom.sources``   -- table scans, literal tables, file listings, XML file extraction
* ``postroom.functions`` -- column expressions (text normalisation, calendar helpers, XML checks)
* ``postroom.operators`` -- validation, routing, mutations, records, receipts, merges, graphs, sketches
* ``postroom.plans``     -- complete jobs and reports over the intake tables
* ``postroom.streaming`` -- Structured Streaming versions of the intake and its monitors

The caller owns the SparkSession.
"""

__version__ = "0.1.0"
