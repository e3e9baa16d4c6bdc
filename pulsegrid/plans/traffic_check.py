"""The traffic check: validate events, tag lists, decide rate limits, detect floods and abuse, emit blocks.

The result is the block table of one check at ``as_of``: flood findings get a
15-minute block and a critical alert; so do, with a warning, addresses whose
requests were refused by the rate limits in the last minutes; abuse findings get
a block whose length grows with the IP's abuse events in the last day and a
warning.  Allow-listed IPs are exempt.  ``list_changes`` turns the blocks into
list actions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.expr import DEFAULT_AS_OF, trailing, ts_lit
from pulsegrid.operators.traffic import (
    abuse_patterns,
    apply_ip_actions,
    block_decisions,
    block_list_actions,
    detect_floods,
    ingest_security_events,
    rate_limit_decisions,
)
from pulsegrid.sources.tables import read_table
from pulsegrid.streaming.runner import shared_dir


def over_limit(requests: DataFrame, actions: DataFrame, as_of: dt.datetime, window: int = 900) -> DataFrame:
    """Addresses with requests refused by the rate limits in the window, and how many.

    A decision counts the minute before it, so only the window and that minute are read.
    """
    recent = requests.where(trailing("ts", as_of, window + 60))
    refused = rate_limit_decisions(recent, actions).where((F.col("decision") == "deny") & trailing("ts", as_of, window)).select("id")
    address = recent.select("id", F.trim("ip_address").alias("ip_address")).dropDuplicates(["id"])
    return refused.join(address, "id").groupBy("ip_address").agg(F.count("*").alias("refused"))


def traffic_check(requests: DataFrame, actions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, flood_rps: int = 100) -> DataFrame:
    valid, _ = ingest_security_events(requests)
    v = valid.select("id", "event_type", "ip_address", "endpoint", "user_agent", "http_status", "request_count", "ts")
    lists = apply_ip_actions(actions, as_of)
    live = F.col("expires_at").isNull() | (F.col("expires_at") > ts_lit(as_of))
    allowed = lists.where((F.col("list_type") == "whitelist") & live).select("ip_address")
    blocked = lists.where(F.col("list_type").isin("blacklist", "temp_block") & live).select("ip_address")
    floods = detect_floods(v, actions, as_of, rps=flood_rps).select(
        "ip_address", F.lit("flood").alias("finding"), F.lit(1).cast("long").alias("abuse_24h"), F.lit(15).alias("minutes"),
        (ts_lit(as_of) + F.expr("INTERVAL 15 MINUTES")).alias("expires_at"), F.lit("critical").alias("alert_level"))
    abuse = block_decisions(abuse_patterns(v, as_of), v, as_of).select(
        "ip_address", F.lit("abuse").alias("finding"), "abuse_24h", "minutes", "expires_at", "alert_level")
    limited = over_limit(requests, actions, as_of).select(
        "ip_address", F.lit("rate_limit").alias("finding"), F.lit(1).cast("long").alias("abuse_24h"), F.lit(15).alias("minutes"),
        (ts_lit(as_of) + F.expr("INTERVAL 15 MINUTES")).alias("expires_at"), F.lit("warning").alias("alert_level"))
    found = floods.unionByName(abuse).unionByName(limited).join(allowed, "ip_address", "left_anti")
    # An IP already blocked needs no new block.
    return found.join(blocked, "ip_address", "left_anti")


def list_changes(blocks: DataFrame, first_seq: int = 0) -> DataFrame:
    """List actions for the blocks of a check; an IP with several findings gets its longest block."""
    longest = F.max_by(F.struct("*"), F.struct("expires_at", "finding")).alias("block")
    return block_list_actions(blocks.groupBy("ip_address").agg(longest).select("block.*"), first_seq)


def traffic_protection_report(spark: SparkSession, base: str) -> DataFrame:
    """Findings of the check with their blocks; ``list_change`` is the action that applies an address's longest block."""
    shared_dir(spark)
    blocks = traffic_check(read_table(spark, base, "api_requests"), read_table(spark, base, "ip_list_actions")).checkpoint()
    changes = list_changes(blocks).select("ip_address", F.struct("action", "list_type", "reason", "ts", "expires_at", "actor").alias("list_change"))
    return blocks.join(changes, "ip_address")
