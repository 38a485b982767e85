"""URL filtering by host rules and, where none fits, by character language models.

Two variable-order Markov models, one of accepted and one of rejected URLs,
predict each character from up to two before it. They are learnt from the URLs
that a rule decides. A URL no rule fits is judged by the difference of its
log-likelihoods per character, against a threshold calibrated on decided URLs
that the models haven't seen. All of it is DataFrame expressions: the models
are one table of numbers with a fixed size, looked up by character codes.

A null URL or one without `://` has an empty host and path; the models judge it
by what characters it has, and without any it is allowed. Repeated rows are
judged each. Where the rules decide no URL of one kind, everything else is
allowed. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters the models tell apart; a digit counts as 0, any other character as the code 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_?=&%:#+"
CODES = len(ALPHABET) + 1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (host, path, verdict)
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: How strongly a longer context falls back on the shorter one.
SMOOTHING = 4.0
#: Of ten decided URLs, those that calibrate the threshold instead of training the models.
CALIBRATION_TENTHS = 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host between the first :// and the path, A-Z lower-cased, and the path up to ? or #; both empty without ://."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits the host or a parent domain and begins the path, and its verdict; else null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name, verdict = F.when(fits, rule_host + rule_path).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def character_codes(url: Column) -> Column:
    """The URL's characters as codes, after two codes that mark its start."""
    folded = F.translate(F.coalesce(url, F.lit("")), UPPER + "123456789", LOWER + "0" * 9)
    codes = F.transform(F.filter(F.split(folded, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.concat(F.array(F.lit(0), F.lit(0)), codes)


def trigram_codes(codes: Column) -> Column:
    """Each character with the two before it, as one number."""

    def numbered(codes: Column) -> Column:
        at = F.filter(F.sequence(F.lit(2), F.size(codes)), lambda i: i < F.size(codes))
        return F.transform(at, lambda i: (codes[i - 2] * CODES + codes[i - 1]) * CODES + codes[i])

    # As the element of an array the codes are computed once, not once for each character.
    return F.transform(F.array(codes), numbered)[0]


def _log_likelihoods(counts: dict[int, int]) -> list[float]:
    """log P(character | two before it) for every trigram code, each order smoothed by the one below."""
    one, two, three = [0.0] * CODES, [0.0] * CODES**2, [0.0] * CODES**3
    for code, n in counts.items():
        three[code] += n
        two[code % CODES**2] += n
        one[code % CODES] += n
    total = sum(one)
    p1 = [(n + SMOOTHING / CODES) / (total + SMOOTHING) for n in one]

    def finer(order: list[float], lower: list[float]) -> list[float]:
        out = []
        for start in range(0, len(order), CODES):
            seen = sum(order[start : start + CODES])
            out += [(order[start + c] + SMOOTHING * lower[(start + c) % len(lower)]) / (seen + SMOOTHING) for c in range(CODES)]
        return out

    return [math.log(p) for p in finer(three, finer(two, p1))]


def _threshold(scored: list[tuple[float, bool, int]]) -> float:
    """The score that best separates accepted from rejected URLs, both kinds weighing the same."""
    accepted = sum(n for _, good, n in scored if good) or 1
    rejected = sum(n for _, good, n in scored if not good) or 1
    best, limit, right = 1.0, 0.0, 1.0
    ordered = sorted(scored)
    for at, (score, good, n) in enumerate(ordered):
        right += -n / accepted if good else n / rejected
        if right > best + 1e-12 and (at + 1 == len(ordered) or ordered[at + 1][0] > score):
            best, limit = right, (score + ordered[at + 1][0]) / 2 if at + 1 < len(ordered) else score + 1e-3
    return limit


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, and score: the log-likelihood difference per character (above 0: more like accepted URLs)."""
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parsed.select("*", rule.alias("rule"), says.alias("says"), trigram_codes(character_codes(F.col("url"))).alias("codes"))
    calibrates = F.pmod(F.xxhash64("url"), F.lit(10)) < CALIBRATION_TENTHS

    decided = judged.where("says IS NOT NULL")
    counts: dict[str, dict[int, int]] = {"allow": {}, "block": {}}
    # At most one row for each trigram of the alphabet and verdict, however many URLs there are.
    for verdict, code, n in decided.where(~calibrates).select("says", F.explode("codes").alias("code")).groupBy("says", "code").count().collect():
        counts[verdict][code] = n
    if not counts["allow"] or not counts["block"]:
        return judged.select("page_id", "host", "path", "rule", F.coalesce("says", F.lit("allow")).alias("verdict"), F.lit(0.0).alias("score"))
    ratios = [round(a - b, 3) for a, b in zip(_log_likelihoods(counts["allow"]), _log_likelihoods(counts["block"]), strict=True)]
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    total = F.aggregate("codes", F.lit(0.0), lambda sum_, code: sum_ + table[code])
    scored = judged.select("page_id", "url", "host", "path", "rule", "says", F.when(F.size("codes") > 0, total / F.size("codes")).alias("score"))

    # Scores rounded to a fixed grid, so that what is collected doesn't grow with the table.
    near = F.round(F.least(F.greatest("score", F.lit(-8.0)), F.lit(8.0)), 3)
    held_out = scored.where(F.col("says").isNotNull() & calibrates & F.col("score").isNotNull()).select(near.alias("score"), (F.col("says") == "allow").alias("good"))
    limit = _threshold([tuple(r) for r in held_out.groupBy("score", "good").count().collect()])
    verdict = F.coalesce("says", F.when(F.col("score") < limit, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), F.coalesce("score", F.lit(0.0)).alias("score"))


def judge_urls_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """judge_urls over the table `pages` of a folder."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
