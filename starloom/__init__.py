"""starloom: turn raw retail invoice lines into a multi-fact star schema on Spark.

The package cleans invoice-line exports, derives the date, time, country, customer and
product dimensions with reproducible dense surrogate keys, routes every line into the
sales, invoice-fee and inventory-adjustment facts, checks the warehouse's integrity rules
and loads the result into Parquet tables or a JDBC database.  Every step is a DataFrame
transformation, so Catalyst plans, prunes and distributes the work.

Layout:
  functions/  column expressions (cleaning, calendar, classification)
  operators/  DataFrame -> DataFrame building blocks (dimensions, keys, facts, checks, reports)
  sources/    reading and writing: Parquet, CSV exports, JDBC, staging
  plans/      end-to-end jobs that read input tables and produce results
  streaming/  Structured Streaming versions of the load and its reports
"""

__version__ = "0.1.0"
