"""Exam results and school infrastructure analytics on Apache Spark.

``functions``  column expressions: parsing, features, pseudonyms, text normalisation
``operators``  DataFrame transformations: schema conformance, statistics, checks, models
``sources``    CSV folders, raw files and archives, Parquet tables, exports, the warehouse
``plans``      batch jobs that read, validate, write and publish
``streaming``  streaming jobs that update tables as data arrives
``queries``    built-in queries over a folder of input tables
"""

__version__ = "1.0.0"
