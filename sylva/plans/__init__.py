"""End-to-end jobs over a folder holding the project's tables.

Each job takes a SparkSession and the folder, plus its own parameters, and
returns a DataFrame. Jobs that must leave something behind (a clean table, a
model, predictions, log rows) write it under the session's shared working
folder (``spark.checkpoint.dir``).
"""
