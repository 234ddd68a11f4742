"""Predefined queries over a directory of input tables.

Every query takes a SparkSession and that directory, and returns a DataFrame. Queries that write output
use a new directory in the shared workspace; call the underlying job to choose the output path.
Pseudonyms are salted with the session config ``spark.boletim.secret.salt``.
"""
