"""Alert rules over several metric series, with labels, AND and OR.

A rule is a tree of conditions, and a condition looks at the latest sample of its
metric.  Only the moments at which a condition changes matter: every condition of a
rule has one bit, a change adds or takes its value, and a running sum over the changes
is the state of the whole rule at any time.  One pass in time order therefore settles
rules over any number of series, whatever their sampling.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.expr import DEFAULT_AS_OF, MICROS, ts_lit
from pulsegrid.functions.labels import label, parse_labels
from pulsegrid.functions.ordered import previous_value, running_sum
from pulsegrid.functions.sqlref import normalise_module
from pulsegrid.operators.rules import condition_episodes
from pulsegrid.sources.tables import table_job


@dataclass(frozen=True)
class Condition:
    """The latest sample of ``metric``, with all ``labels`` (name, value), compares with ``value``; false before the first."""

    metric: str
    comparison: str
    value: float
    labels: tuple[tuple[str, str], ...] = ()

    def holds(self) -> Column:
        """Of a sample of the metric."""
        v = F.col("metric_value").cast("double")
        return {">": v > self.value, "<": v < self.value, "=": v == self.value}[self.comparison]

    def applies(self) -> Column:
        """Whether a sample belongs to the metric and has the labels."""
        return reduce(and_, [F.col("metric_name") == self.metric, *(F.coalesce(label(F.col("tags"), k) == v, F.lit(False)) for k, v in self.labels)])


@dataclass(frozen=True)
class Group:
    """Conditions or groups that must all hold, or of which any must."""

    every: bool
    parts: tuple[Condition | Group, ...]


def all_of(*parts: Condition | Group) -> Group:
    return Group(True, parts)


def any_of(*parts: Condition | Group) -> Group:
    return Group(False, parts)


@dataclass(frozen=True)
class Rule:
    """Fires once ``when`` has held for ``minutes`` without a break."""

    name: str
    minutes: int
    when: Condition | Group


RULES = (
    Rule("loads_down", 5, all_of(Condition("daemon_status", "=", 0), Condition("etl_status", "=", 0))),
    Rule("export_failed", 15, any_of(Condition("export_status", "=", 0, (("source", "daemon"),)), Condition("export_status", "=", 0, (("stage", "load"),)))),
    Rule("overload", 5, all_of(Condition("disk_usage_percent", ">", 85),
                               any_of(Condition("cpu_usage_percent", ">", 80), Condition("memory_usage_percent", ">", 85)))),
    Rule("low_quality", 10, Condition("data_quality_score", "<", 85)),
)


def _conditions(tree: Condition | Group) -> list[Condition]:
    """Distinct conditions of a tree; their places are their bits."""
    return [tree] if isinstance(tree, Condition) else list(dict.fromkeys(c for p in tree.parts for c in _conditions(p)))


def _truth(tree: Condition | Group, bits: dict[Condition, int]) -> Column:
    if isinstance(tree, Condition):
        return F.col("state").bitwiseAND(F.lit(1 << bits[tree])) != 0
    return reduce(and_ if tree.every else or_, [_truth(p, bits) for p in tree.parts])


def rule_states(samples: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``rule, minutes, ts, on``: whether each rule holds from ``ts`` on, at every change of one of its conditions.

    Samples count for any component.  Of samples at the same time the one with the greatest id
    counts, and all changes of one time take effect together.  A rule has at most 62 conditions.
    """
    known = list(dict.fromkeys(c for r in rules for c in _conditions(r.when)))
    s = samples.where(F.col("metric_name").isin(*{c.metric for c in known}) & F.col("metric_value").isNotNull() & F.col("ts").isNotNull())
    s = s.withColumn("tags", parse_labels("labels"))
    seen = F.filter(F.array(*[F.struct(F.lit(i).alias("condition"), F.when(c.applies(), c.holds()).alias("on")) for i, c in enumerate(known)]),
                    lambda x: x["on"].isNotNull())
    states = s.select("ts", "id", F.inline(seen)).groupBy("condition", "ts").agg(F.max_by("on", "id").alias("on"))
    states = previous_value(states, ["condition"], ["ts"], "on", F.to_date("ts"), "before")
    changes = states.where(F.col("on") != F.coalesce("before", F.lit(False)))
    uses = [(known.index(c), r.name, r.minutes, 1 << bit) for r in rules for bit, c in enumerate(_conditions(r.when))]
    used = F.filter(F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(u, ("of", "rule", "minutes", "value"))]) for u in uses]),
                    lambda u: u["of"] == F.col("condition"))
    changes = changes.select("ts", "on", F.inline(used)).groupBy("rule", "minutes", "ts").agg(
        F.sum(F.when(F.col("on"), F.col("value")).otherwise(-F.col("value"))).alias("change"))
    changes = running_sum(changes, ["rule", "minutes"], ["ts"], F.col("change"), F.to_date("ts"), "state")
    on = F.coalesce(*[F.when(F.col("rule") == r.name, _truth(r.when, {c: i for i, c in enumerate(_conditions(r.when))})) for r in rules])
    return changes.select("rule", "minutes", "ts", on.alias("on"))


def rule_tree_episodes(samples: DataFrame, rules: tuple[Rule, ...] = RULES, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Longest time spans in which a rule holds, up to ``as_of``: ``rule, pending_since, fired_at, ended_at``.

    ``fired_at`` is the rule's minutes after the start, null for a shorter episode; ``ended_at`` is
    null if the rule still holds.
    """
    states = rule_states(samples.where(F.col("ts") < ts_lit(as_of)), rules)
    hold = F.col("minutes").cast("long") * 60
    found = condition_episodes(states.withColumn("id", F.col("ts")), F.col("on"), hold, ("rule", "minutes"))
    due = F.timestamp_micros(F.unix_micros("pending_since") + hold * MICROS)
    fired = F.when(due <= F.coalesce("ended_at", ts_lit(as_of)), due)
    return found.select("rule", "pending_since", fired.alias("fired_at"), "ended_at")


def rule_backtest(samples: DataFrame, rules: tuple[Rule, ...] = RULES, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How often and how long each rule would have fired until ``as_of``; rules that never held have a row of zeros."""
    firing = (F.unix_micros(F.coalesce("ended_at", ts_lit(as_of))) - F.unix_micros("fired_at")) / MICROS
    found = rule_tree_episodes(samples, rules, as_of).groupBy("rule").agg(
        F.count(F.lit(1)).alias("episodes"), F.count("fired_at").alias("fired"), F.sum(firing).alias("firing_seconds"), F.max("fired_at").alias("last_fired_at"))
    names = samples.sparkSession.createDataFrame([(r.name,) for r in rules], "rule string")
    return names.join(found, "rule", "left").na.fill(0, ["episodes", "fired", "firing_seconds"])


RULE_BACKTEST_SQL = """
WITH s AS (SELECT metric_name AS m, ts, id, metric_value AS v, trim(regexp_extract(labels, '.*(^|,) *source *=([^,]*)', 2)) AS source,
                  trim(regexp_extract(labels, '.*(^|,) *stage *=([^,]*)', 2)) AS stage
           FROM metric_samples WHERE metric_value IS NOT NULL AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
c AS (SELECT 'daemon' AS c, ts, id, v = 0 AS on_ FROM s WHERE m = 'daemon_status'
      UNION ALL SELECT 'etl', ts, id, v = 0 FROM s WHERE m = 'etl_status'
      UNION ALL SELECT 'export_daemon', ts, id, v = 0 FROM s WHERE m = 'export_status' AND source = 'daemon'
      UNION ALL SELECT 'export_load', ts, id, v = 0 FROM s WHERE m = 'export_status' AND stage = 'load'
      UNION ALL SELECT 'disk', ts, id, v > 85 FROM s WHERE m = 'disk_usage_percent'
      UNION ALL SELECT 'cpu', ts, id, v > 80 FROM s WHERE m = 'cpu_usage_percent'
      UNION ALL SELECT 'memory', ts, id, v > 85 FROM s WHERE m = 'memory_usage_percent'
      UNION ALL SELECT 'quality', ts, id, v < 85 FROM s WHERE m = 'data_quality_score'),
p AS (PIVOT (SELECT c, ts, arg_max(on_, id) AS on_ FROM c GROUP BY 1, 2)
      ON c IN ('daemon', 'etl', 'export_daemon', 'export_load', 'disk', 'cpu', 'memory', 'quality') USING any_value(on_) GROUP BY ts),
f AS (SELECT ts, coalesce(last_value(COLUMNS(* EXCLUDE ts) IGNORE NULLS) OVER (ORDER BY ts), false) FROM p),
n(ts, daemon, etl, export_daemon, export_load, disk, cpu, memory, quality) AS (SELECT * FROM f),
r AS (SELECT ts, 'loads_down' AS rule, 5 AS hold, daemon AND etl AS on_ FROM n
      UNION ALL SELECT ts, 'export_failed', 15, export_daemon OR export_load FROM n
      UNION ALL SELECT ts, 'overload', 5, disk AND (cpu OR memory) FROM n
      UNION ALL SELECT ts, 'low_quality', 10, quality FROM n),
o AS (SELECT *, lag(on_, 1, false) OVER (PARTITION BY rule ORDER BY ts) AS was FROM r),
e AS (SELECT rule, on_, ts + hold * INTERVAL 1 MINUTE AS due,
             coalesce(lead(ts) OVER (PARTITION BY rule ORDER BY ts), TIMESTAMPTZ '2024-04-01 00:00:00+00') AS until FROM o WHERE on_ != was)
SELECT rule, count(*) FILTER (WHERE on_) AS episodes, count(*) FILTER (WHERE on_ AND due <= until) AS fired,
       coalesce(sum(epoch_us(until) - epoch_us(due)) FILTER (WHERE on_ AND due <= until), 0) / 1e6 AS firing_seconds,
       max(due) FILTER (WHERE on_ AND due <= until) AS last_fired_at
FROM (SELECT DISTINCT rule FROM r) LEFT JOIN e USING (rule) GROUP BY rule
"""


rule_backtest_report = table_job(rule_backtest, ["metric_samples"])


normalise_module(globals())
