"""pulsegrid: monitoring analytics on Spark.

Operational data of a map-notes service (metric samples, alerts, job runs, raw
log lines, API security events, IP list changes, database statistics and the
monitored notes) turned into rollups, freshness and quality reports, component
health, deduplicated and routed alerts, and rate-limit and abuse findings.

Every operator is a ``DataFrame -> DataFrame`` function that takes an explicit
``as_of`` instead of reading the clock, so that a report can be recomputed for
any point in time and so that batch and streaming forms agree.
"""

__version__ = "0.1.0"
