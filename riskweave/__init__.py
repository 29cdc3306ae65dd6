"""riskweave: behavioural risk analytics for a promotions-and-payments app, on Spark.

From logs of app operations and payments the library builds sessions, per-user
activity profiles and context features (how crowded the IPs, devices and
merchants a user touches are), mines risky attribute values and merchant
blacklists from labelled users, and trains boosted-tree models that give every
scored user one abuse-risk score.

Layout:
    sources    declared schemas, table readers, ingest jobs and sinks
    functions  Column-level helpers (clock parsing, brands, statistics)
    operators  DataFrame -> DataFrame building blocks
    plans      named jobs of (spark, data_dir) over the stored tables
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
