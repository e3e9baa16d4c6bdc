"""Secrets in texts: known shapes, and tokens that look random.

Assignments to secret-like names, access keys and long hexadecimal runs are found
by pattern.  Every other long token is put to a battery of tests for the encoding
it seems to be in (digits, hexadecimal, base 32, letters, base 64):

* uniformity: the chi-squared statistic of its characters over the alphabet, against
  what ordinary words would give;
* runs: how often it changes between lower case, upper case and digits;
* serial correlation of neighbouring character codes, which is high in counters and
  keyboard rows.

In mixed-case tokens the three scores combine into one p-value, the chance that
ordinary text looks as random.  Tokens of one case are told from ordinary words by
their rare letters, by changes between letters and digits and, in hexadecimal, by the
lack of letters after f; the other scores only rule out repeats and counters.  Digits
alone look the same in numbers and keys, and are not reported.  Within a text the Benjamini-Hochberg rule decides which tokens are
reported, with p-values weighted by length: a long token has to show less.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.batches import load

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}+"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}+"
#: Share of false reports allowed among a text's random-looking tokens.
FALSE_SHARE = 0.0001
#: Chance that two letters of ordinary text are equal, and that neighbours in an ordinary token change class.
COINCIDENCE, CHANGES = 0.066, 0.2
#: Encodings: what the whole token must match, and the size of the alphabet.
ENCODINGS = [("^[0-9]+$", 10), ("^([0-9a-f]+|[0-9A-F]+)$", 16), ("^([a-z]+|[A-Z]+)$", 26), ("^[A-Z2-7]+=*$", 32), ("^([a-z0-9]+|[A-Z0-9]+)$", 36), ("^[A-Za-z]+$", 52)]

#: Percent of each letter, a to z, in ordinary text of several European languages.
LETTERS = [8.2, 1.6, 3.4, 4.3, 14.5, 1.6, 2.0, 4.2, 7.4, 0.4, 1.0, 4.4, 2.8, 8.2, 5.8, 2.3, 0.5, 6.8, 7.2, 7.5, 3.6, 1.2, 1.4, 0.3, 1.1, 0.6]
#: How rare each letter is (negative logarithm of its share), with mean and deviation in ordinary text.
RARITY = [-math.log(f / sum(LETTERS)) for f in LETTERS]
RARITY_MEAN = sum(f * x for f, x in zip(LETTERS, RARITY)) / sum(LETTERS)
RARITY_SPREAD = math.sqrt(sum(f * (x - RARITY_MEAN) ** 2 for f, x in zip(LETTERS, RARITY)) / sum(LETTERS))
#: Share of a to f among the letters of ordinary text.
HEX_SHARE = sum(LETTERS[:6]) / sum(LETTERS)


def located(text: Column, pattern: str, value: int = 0) -> Column:
    """All matches of a pattern from left to right: ``start, end`` in code points, and one group's ``value``."""
    between, whole = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value)) if value else whole
    parts = F.arrays_zip(between.alias("gap"), whole.alias("whole"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    seen = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), lambda s, p: F.struct(
        (s["at"] + F.length(p["gap"]) + F.coalesce(F.length(p["whole"]), F.lit(0))).alias("at"),
        F.when(p["whole"].isNull(), s["found"]).otherwise(F.concat(s["found"], F.array(F.struct(
            (s["at"] + F.length(p["gap"])).alias("start"), (s["at"] + F.length(p["gap"]) + F.length(p["whole"])).alias("end"), p["value"].alias("value")))))
        .alias("found")))
    return F.when(F.regexp_like(text, F.lit(pattern)), seen["found"]).otherwise(none)


def surprise(token: Column) -> Column:
    """Chance that an ordinary token of this length looks as random."""
    n = F.length(token).cast("double")
    size = F.lit(64)
    for shape, k in reversed(ENCODINGS):
        size = F.when(F.regexp_like(token, F.lit(shape)), F.lit(k)).otherwise(size)
    chars = F.split(token, "")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    chi = size * squares / n - n
    excess = (n - 1) * F.greatest(size * COINCIDENCE - 1, F.lit(0.0))
    uniform = (size - 1 + excess - chi) / F.sqrt(2.0 * (size - 1) + 4 * excess)
    kinds = F.translate(token, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-", "a" * 26 + "A" * 26 + "0" * 10 + "-----")
    changes = F.length(F.regexp_replace(kinds, r"(.)\1*", "x")) - 1
    runs = (changes - CHANGES * (n - 1)) / F.sqrt(CHANGES * (1 - CHANGES) * (n - 1))
    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, c: s + c)
    mean = total(codes) / n
    # Sums of products about the mean, from plain sums: one pass each, whatever the length.
    spread = total(F.transform(codes, lambda c: c * c)) - n * mean * mean
    products = total(F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * b))
    ends = F.element_at(codes, 1) + F.element_at(codes, -1)
    paired = products - mean * (2 * n * mean - ends) + (n - 1) * mean * mean
    serial = F.when(spread > 1e-6 * n, 1 - F.abs(paired / spread) * F.sqrt(n)).otherwise(-F.sqrt(n))
    letters = F.length(F.regexp_replace(token, "[^A-Za-z]", "")).cast("double")
    rarity = total(F.transform(F.split(F.lower(token), ""), lambda c: F.coalesce(F.get(F.lit(RARITY), F.ascii(c) - 97), F.lit(0.0))))
    rare = (rarity - RARITY_MEAN * letters) / (RARITY_SPREAD * F.sqrt(F.greatest(letters, F.lit(1.0))))
    early = F.sqrt(letters * (1 - HEX_SHARE) / HEX_SHARE)
    one_case = F.when(size == 16, (early + runs) / 2**0.5).when(letters == n, rare).otherwise((rare + runs) / 2**0.5)
    regular = ((chi - size + 1) / F.sqrt(2.0 * (size - 1)) > 5) | (serial < -3)
    score = F.when(F.regexp_like(token, F.lit("^([a-z0-9]+|[A-Z0-9]+)=*$")) & (letters > 0), F.when(regular, -8.0).otherwise(one_case)).otherwise((uniform + runs + serial) / 3**0.5)
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), score))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))  # normal tail, logistic approximation


def secret_scan(docs: DataFrame, key: str = "doc_id", text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per document: ``key, spans``, an array of ``start, rank, end, kind, value`` in order.

    ``kind`` is assign, access, hex or random, ``rank`` its place in that list.  Spans
    are in code points, end exclusive; random tokens that touch another span are left
    out.  Null and empty texts have none.
    """
    rows = docs.select(F.col(key).alias(key), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def span(s, rank, kind):
        return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value"))

    assigned = F.filter(located(F.col("text"), ASSIGN, 2), lambda s: F.length(s["value"]) >= 12)
    rows = rows.select(key, "text", F.concat(
        F.transform(assigned, lambda s: span(s, 0, "assign")),
        F.transform(located(F.col("text"), ACCESS), lambda s: span(s, 1, "access")),
        F.transform(located(F.col("text"), HEX), lambda s: span(s, 2, "hex")),
    ).alias("known"), located(F.col("text"), TOKEN).alias("tokens"))
    free = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    rows = rows.select(key, "known", free.alias("tokens"))
    total = F.aggregate("tokens", F.lit(0.0), lambda s, t: s + t["end"] - t["start"])
    scored = F.transform("tokens", lambda t: F.struct(
        (surprise(t["value"]) * total / (t["end"] - t["start"]) / F.size("tokens")).alias("p"), t["start"].alias("start"), t["end"].alias("end"), t["value"].alias("value")))
    rows = rows.select(key, "known", F.array_sort(scored).alias("tokens"))
    passing = F.transform("tokens", lambda t, i: F.when(t["p"] * F.size("tokens") <= false_share * (i + 1), i + 1).otherwise(0))
    random = F.slice("tokens", F.lit(1), F.coalesce(F.array_max(passing), F.lit(0)))
    return rows.select(key, F.array_sort(F.concat("known", F.transform(random, lambda s: span(s, 3, "random")))).alias("spans"))


def secrets_report(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts of the known kinds, a digest of their places, and all places."""
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["rank"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    found = secret_scan(load(spark, base, "documents"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(known), 256).alias("base_sha256"), places("spans").alias("spans"),
    )
