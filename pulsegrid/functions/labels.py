"""Parsing of the raw ``k=v,k=v`` label text of metric samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Items are split at their first '='; keys and values are trimmed; items without
# '=' or with an empty key are dropped; a later duplicate key replaces an earlier
# one.  Folding with map_filter + map_concat never creates a duplicate key.
_LABELS_SQL = """
aggregate(
  filter(
    transform(split(coalesce({c}, ''), ','),
      x -> named_struct('k', trim(substring_index(x, '=', 1)),
                        'v', trim(substr(x, instr(x, '=') + 1)),
                        'ok', instr(x, '=') > 0)),
    e -> e.ok AND e.k != ''),
  cast(map() AS map<string,string>),
  (acc, e) -> map_concat(map_filter(acc, (k, v) -> k != e.k), map(e.k, e.v)))
"""


def parse_labels(column: str = "labels") -> Column:
    """``map<string,string>`` of the parsed labels; an empty map for null text."""
    return F.expr(_LABELS_SQL.format(c=f"`{column}`"))


def label(metadata: Column, key: str) -> Column:
    """Value of one label, null when absent."""
    return F.try_element_at(metadata, F.lit(key))
