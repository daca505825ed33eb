"""postlake: forum-listing ETL and analytics on Apache Spark.

Captured "hot" listings of forum communities are flattened to post records,
landed as raw CSV snapshots, curated (incomplete posts dropped, scores min-max
normalized, titles lower-cased), published as Parquet, catalogued and
analysed.  Every transformation is a lazy DataFrame expression, so Catalyst
plans the scans, shuffles and joins.
"""

__version__ = "0.1.0"
