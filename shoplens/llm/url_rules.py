"""Allow or block web addresses by pattern rules.

A rule is a regular expression over ``host/path`` and needs at least one literal token (a run
of letters and digits) that every address it fits holds.  Rules are filed under the token
that is rarest among the addresses; an address looks up its own tokens and tries only the
rules found there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W_]+")


class Rule(NamedTuple):
    """``pattern`` must match ``host + path`` from its start; of the rules that fit, the one
    with the highest ``rank`` decides, then the one with the smaller name."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and a path prefix, such as
    ``example.com/en/``.  The longest of several decides, ahead of any word rule."""
    host, slash, path = site.partition("/")
    # A path's last token may go on in the address, so only complete tokens are filed.
    whole = TOKEN.findall(host) + [m[0] for m in TOKEN.finditer(path) if m.end() < len(path)]
    return Rule(site, verdict, rf"(?:[^/]*\.)?{re.escape(host + slash + path)}", tuple(whole), 1_000_000 + len(site))


def word_rule(words: str, verdict: str = "block") -> Rule:
    """A rule for hosts that hold these hyphenated words as a whole label."""
    return Rule(words, verdict, rf"(?:[^/]*\.)?{re.escape(words)}\.", tuple(TOKEN.findall(words)), 0)


#: Host labels typical of gambling, pill and advertising sites.
UNWANTED = tuple(word_rule(x) for x in (
    "ads-track", "ad-server", "best-casino", "casino-win", "cheap-pills", "free-bets", "online-casino",
    "online-pharmacy", "payday-loans", "xxx-videos"))


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (ASCII letters in lower case) and path of an address; both are empty for a null
    or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


class RuleIndex:
    """Rules filed under their rarest token."""

    def __init__(self, rules: Sequence[Rule], frequency: dict[str, int]) -> None:
        self.by_token = defaultdict(list)
        for rule in sorted(rules, key=lambda r: (-r.rank, r.name)):
            if not rule.tokens:
                raise ValueError(f"rule {rule.name!r} has no literal token")
            rarest = min(rule.tokens, key=lambda t: (frequency.get(t, 0), t))
            self.by_token[rarest].append((-rule.rank, rule.name, rule.verdict, re.compile(rule.pattern, re.S)))

    def judge(self, address: str) -> tuple[str, str] | None:
        """(name, verdict) of the rule that decides, if any fits."""
        found = [r for t in {*TOKEN.findall(address)} if t in self.by_token for r in self.by_token[t]]
        for _, name, verdict, pattern in sorted(found, key=lambda r: r[:2]):
            if pattern.match(address):
                return name, verdict
        return None


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url; other
    columns are ignored).  ``rule`` is null and the verdict ``default`` where no rule fits.
    Repeated rows stay repeated, and an empty table gives an empty result.

    The rules are a configuration that the caller holds in memory; their token counts are
    taken over all pages.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    wanted = {t for r in rules for t in r.tokens}

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for address in batch.column("address").to_pylist():
                seen.update(wanted.intersection(TOKEN.findall(address)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                         ["token", "n"])

    counts = (split.select(F.concat("host", "path").alias("address")).mapInArrow(tally, "token string, n bigint")
              .groupBy("token").agg(F.sum("n").alias("n")).collect())       # one row per rule token
    frequency = {r.token: r.n for r in counts}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules, frequency)
        for batch in batches:
            found = [index.judge(h + p) or (None, default) for h, p in
                     zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([f[i] for f in found], pa.string()) for i in (0, 1))],
                ["page_id", "host", "path", "rule", "verdict"])

    return split.mapInArrow(run, "page_id bigint, host string, path string, rule string, verdict string")
