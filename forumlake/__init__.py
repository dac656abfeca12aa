"""forumlake: Spark jobs for question-and-answer site dumps.

The library turns XML dump files of many Q&A sites into site-partitioned
bronze and silver Parquet datasets, loads them into a warehouse with a
site key lookup, and reports on how questions get answered.

Layout:

- ``functions``  column expressions (date arithmetic, percentages, names)
- ``operators``  DataFrame-to-DataFrame building blocks
- ``sources``    dump lines, XML parsing, Parquet, JDBC and archive I/O
- ``plans``      reports, data-quality checks and the ETL pipelines
- ``streaming``  Structured Streaming versions of ingest and reports
"""

__version__ = "0.1.0"
