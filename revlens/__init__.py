"""revlens: review analytics on Spark.

Joins a review feed to a business directory and answers two questions at
cluster scale: which words dominate the positive and the negative reviews of
each cuisine, and which cuisine a review is about. Every job is a plain
DataFrame / Spark SQL / Spark ML plan; nothing runs row by row in Python.

Layout:

* ``functions``  - column expressions: token rules, rating parsing, dates, hashing.
* ``sources``    - table readers, report profiles, CSV readers.
* ``operators``  - DataFrame -> DataFrame building blocks (join, tagging, counts, ranking).
* ``plans``      - end-to-end jobs taking ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming versions of the ingest and report jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
