"""Structured Streaming jobs that update tables incrementally as data arrives.

The jobs accept arbitrarily late data, since a delivery can be corrected years later. They
therefore use no watermark, and keep their state in RocksDB unless the session configures another state store.

Each job writes its tables, lineage and checkpoint under one ``root`` and returns the started query.
Restarting with the same ``root`` after a shutdown or crash neither loses nor duplicates rows.
"""
