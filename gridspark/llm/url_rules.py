"""URL filtering with a rule list and with association rules mined from labelled URLs.

FP-growth finds combinations of URL tokens that go along with blocked pages.  Rules that are
too rare or too uncertain, that chance may have made, or that add tokens to a rule already kept, are dropped.  The rest
are matched through an inverted index from a rule's first token to the rules.  Everything is
built-in DataFrame work; a url is judged in one projection.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCKED = "label=block"

#: Words that name what unwanted sites offer or do.  A host with one of them between dots and
#: hyphens counts as a blocked example to learn from, also where nothing is known of its pages.
SPAM_WORDS = ("adult", "ads", "bet", "bets", "betting", "casino", "gambling", "loans", "malware", "phishing",
              "pills", "porn", "spam", "viagra", "warez", "xxx")


@dataclass(frozen=True)
class ListRule:
    """Fits a host, its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


LIST_RULES = (ListRule("net", "/", "block"), ListRule("example.net", "/en/", "allow"),
              ListRule("example.com", "/de/", "block"), ListRule("org", "/fr/", "allow"))


def host_of(url: Column) -> Column:
    """From the first ``://`` to a slash, question mark, hash or the end; A-Z in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(url: Column) -> Column:
    """Distinct parts of the host and of the path, told apart by a prefix."""
    part = lambda text, marks, prefix: F.transform(
        F.filter(F.split(text, marks), lambda t: t != ""), lambda t: F.concat(F.lit(prefix), t))
    return F.array_distinct(F.concat(part(host_of(url), r"[.-]", "host="), part(path_of(url), r"[/._-]", "path=")))


def has_spam_word(url: Column) -> Column:
    """Whether the host has one of ``SPAM_WORDS`` as a whole part."""
    return F.arrays_overlap(F.split(host_of(url), r"[.-]"), F.array(*[F.lit(w) for w in SPAM_WORDS]))


def mine(labelled: DataFrame, least: int = 10, confidence: float = 0.6, certainty: float = 4.0,
         most_tokens: int = 3) -> list[tuple[str, ...]]:
    """Token combinations of which at least the share ``confidence`` is blocked.

    ``labelled`` has url and blocked (boolean; null counts as not blocked).  At least ``least`` blocked
    urls must have the combination, however many urls there are, and its blocked share must lie
    ``certainty`` standard errors above that of all urls.  Combinations that hold a smaller one are
    dropped before the rest, all of them, come to the driver; of combinations that differ only in tokens which
    always occur together, one stands for the others.
    """
    urls = labelled.select(F.monotonically_increasing_id().alias("row"), "url", tokens_of(F.col("url")).alias("tokens"),
                           F.coalesce("blocked", F.lit(False)).alias("blocked")).persist()
    total, bad = urls.agg(F.count("*"), F.count_if("blocked")).first()
    if bad < least:
        urls.unpersist()
        return []
    usual = bad / total
    sure = lambda share, n: (share >= confidence) & (share > usual) & (share - usual >= certainty * F.sqrt(usual * (1 - usual) / n))

    single = urls.select("row", "url", "blocked", F.explode("tokens").alias("token"))
    seen = single.groupBy("token").agg(F.count("*").alias("n"), F.count_if("blocked").alias("bad"),
                                       F.sum(F.xxhash64("url").cast("decimal(38,0)")).alias("urls")).where(F.col("bad") >= least)
    seen = seen.withColumn("alone", sure(F.col("bad") / F.col("n"), F.col("n"))).persist()
    # A token that is a rule by itself needs no company, and of tokens that always occur together one is enough:
    # what is left to combine stays short, however many parts a url has.
    open_ = seen.where("not alone").groupBy("n", "bad", "urls").agg(F.min("token").alias("token")).select("token")
    items = F.concat(F.collect_set("token"), F.when(F.first("blocked"), F.array(F.lit(_BLOCKED))).otherwise(F.array().cast("array<string>")))
    rows = single.join(open_, "token").groupBy("row").agg(items.alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, rows.count())), minConfidence=confidence).fit(rows)
    both = model.freqItemsets.where(F.array_contains("items", _BLOCKED)).select(
        F.array_sort(F.array_remove("items", _BLOCKED)).alias("tokens"), F.col("freq").alias("bad"))
    every = model.freqItemsets.select(F.array_sort("items").alias("tokens"), F.col("freq").alias("n"))
    joint = both.where(F.size("tokens").between(2, most_tokens)).join(every, "tokens").where(sure(F.col("bad") / F.col("n"), F.col("n"))).select("tokens")
    found = joint.unionByName(seen.where("alone").select(F.array("token").alias("tokens"))).persist()
    parts = F.aggregate("tokens", F.array(F.array().cast("array<string>")),
                        lambda done, token: F.concat(done, F.transform(done, lambda part: F.concat(part, F.array(token)))))
    smaller = found.select("tokens", F.explode(parts).alias("part")).where(F.size("part") < F.size("tokens"))
    redundant = smaller.join(found.select(F.col("tokens").alias("part")), "part", "left_semi").select("tokens")
    kept = found.join(redundant, "tokens", "left_anti").collect()
    for frame in (found, seen, urls):
        frame.unpersist()
    return sorted((tuple(row.tokens) for row in kept), key=lambda rule: (len(rule), rule))


def blocked_by(rules: Sequence[tuple[str, ...]], url: Column) -> Column:
    """Whether any mined rule has all its tokens in the url."""
    if not rules:
        return F.lit(False)
    index: dict[str, list[tuple[str, ...]]] = defaultdict(list)
    for rule in rules:
        index[rule[0]].append(rule)
    # One constant, however many rules there are: an expression for each would outgrow the plan.
    by_token = F.from_json(F.lit(json.dumps(index)), "map<string,array<array<string>>>")
    return F.exists(F.array(tokens_of(url)), lambda have: F.exists(have, lambda token: F.coalesce(F.exists(
        F.element_at(by_token, token), lambda rule: F.size(F.array_except(rule, have)) == 0), F.lit(False))))


def judge(pages: DataFrame, mined: Sequence[tuple[str, ...]], rules: Sequence[ListRule] = LIST_RULES) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, the longest list rule that fits (or null) and
    the verdict, which is that rule's or else the mined rules'.  A null url fits nothing and is allowed."""
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.when(blocked_by(mined, F.col("url")), "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return rows.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
