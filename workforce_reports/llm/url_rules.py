"""Judge URLs by pattern rules that are found through one literal token each.

A rule is a host, optionally followed by a path: ``example.net/en/`` fits that host and all its
subdomains where the path starts with ``/en/``; ``*`` in the path stands for any characters.  Every
rule is filed under its rarest whole token (the one that the fewest rules hold).  A URL looks up only
the rules filed under its own tokens, and only those run their regular expression.  The index is a
constant of the plan, so judging adds columns to each row without a shuffle or a join.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = "[A-Za-z0-9]+"
BUCKET_TYPE = "array<array<struct<token:string,pattern:string,rule:string,verdict:string>>>"


@dataclass(frozen=True)
class UrlRule:
    """``text`` as a host and path, ``verdict`` as ``allow`` or ``block``."""

    text: str
    verdict: str

    @property
    def pattern(self) -> str:
        """Regular expression over a URL's host directly followed by its path."""
        host, slash, path = self.text.partition("/")
        tail = slash + ".*".join(re.escape(part) for part in path.split("*")) if slash else "(?:/|$)"
        return rf"(?s)\A(?:[^/]*\.)?{re.escape(host)}{tail}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that stand whole in every URL the rule fits: one cut off by the rule's end or a ``*`` may go on."""
        return re.findall(rf"(?<![A-Za-z0-9*]){TOKEN}(?![A-Za-z0-9*]|\Z)", self.text if "/" in self.text else self.text + "/")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or text without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def rule_index(rules: Sequence[UrlRule]) -> list[list[dict]]:
    """Hash table of the rules: each stands in the bucket of its rarest token; token-free rules stand in all under a null token."""
    held = Counter(token for rule in rules for token in set(rule.tokens))
    buckets: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        entry = {"pattern": rule.pattern, "rule": rule.text, "verdict": rule.verdict}
        if rule.tokens:
            token = min(rule.tokens, key=lambda t: (held[t], -len(t), t))
            buckets[zlib.crc32(token.encode()) % len(buckets)].append(entry | {"token": token})
        else:
            for bucket in buckets:
                bucket.append(entry | {"token": None})
    return buckets


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the struct column ``judged``: host, path, rule and verdict of each row's URL.

    Of several fitting rules the longest decides (of equally long ones, the last in text order); where
    none fits, ``rule`` is null and ``verdict`` is ``default``.  A null URL or one without ``://`` has an
    empty host and path, so that no rule fits it.  Repeated rows are judged alike, every row and column
    stays, and an empty table gives an empty one.  An existing column named ``judged`` is replaced.
    """
    host, path = host_and_path(pages[url])
    parts = F.struct(host.alias("host"), path.alias("path"))
    if not rules:
        return pages.withColumn("judged", parts.withField("rule", F.lit(None).cast("string")).withField("verdict", F.lit(default)))
    buckets = rule_index(rules)
    index = F.from_json(F.lit(json.dumps(buckets)), BUCKET_TYPE)

    def filed_under(token: Column) -> Column:
        bucket = F.get(index, F.pmod(F.crc32(token), F.lit(len(buckets))).cast("int"))
        return F.filter(bucket, lambda r: F.coalesce(r.token == token, F.lit(True)))

    def verdict(part: Column) -> Column:
        address = F.concat(part.host, part.path)
        tokens = F.array_distinct(F.concat(F.regexp_extract_all(address, F.lit(TOKEN), F.lit(0)), F.array(F.lit(""))))
        fitting = F.filter(F.flatten(F.transform(tokens, filed_under)), lambda r: F.regexp_like(address, r.pattern))
        best = F.array_max(F.transform(fitting, lambda r: F.struct(F.length(r.rule), r.rule.alias("rule"), r.verdict.alias("verdict"))))
        return F.struct(part.host.alias("host"), part.path.alias("path"), best.rule.alias("rule"), F.coalesce(best.verdict, F.lit(default)).alias("verdict"))

    return pages.withColumn("judged", F.get(F.transform(F.array(parts), verdict), F.lit(0)))
