"""Music-store sales analytics on Spark.

Landed sales-feed snapshots and crawled release pages are cleaned and loaded
into a dimensional Parquet warehouse; from there the package computes daily
reports, leaderboards, hourly series, trend alerts and their fan-out to
subscribers, in batch or with Structured Streaming.

Layout:

* ``functions``  - column expressions (money, dates, text, HTML, e-mail rules)
* ``sources``    - reading and writing tables, feed files, archives, outbox
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - whole jobs that read a table folder and return a result
* ``streaming``  - Structured Streaming versions of ingest, alerts and reports
"""
