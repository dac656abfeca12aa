"""Jobs: reports, data-quality checks and ETL pipelines.

Each job has a DataFrame form, taking the input tables, and a form taking
``(spark, tables_dir)`` that reads the tables from a folder of Parquet
datasets and returns the result DataFrame.
"""
