"""Which URLs to crawl: fixed rules first, then a character model.

Two variable-order Markov models learn the characters of accepted and of rejected
URLs. A URL that no rule covers is judged by how much likelier the accepted model
finds it, per character, against a threshold set on labelled URLs that the models
haven't seen.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.expressions import ascii_lower, brought_back, set_aside
from staylens.sources.tables import read_table

#: Host and path prefixes with their verdicts. A rule covers its host's subdomains; the longest wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Characters before the next one that the models look at, at most.
ORDER = 5
#: Labelled URLs of each verdict that the models are fitted on, at most.
MAX_EXAMPLES = 20_000
#: One labelled URL in so many sets the threshold and is not learned from.
CALIBRATION_SHARE = 5
#: Characters that a model expects to be possible, for one it has never seen.
ALPHABET = 1 << 12

_END = "\n"


class CharacterModel:
    """A Markov model of up to ORDER characters, each order smoothed by the one below it."""

    def __init__(self, texts: list[str]):
        self.counts: dict[str, int] = defaultdict(int)
        self.totals: dict[str, int] = defaultdict(int)
        self.kinds: dict[str, int] = defaultdict(int)
        for text in texts:
            padded = " " * ORDER + text + _END
            for at in range(ORDER, len(padded)):
                for start in range(at - ORDER, at + 1):
                    context, gram = padded[start:at], padded[start : at + 1]
                    self.kinds[context] += gram not in self.counts
                    self.counts[gram] += 1
                    self.totals[context] += 1

    def probability(self, gram: str) -> float:
        """Of the last character of ``gram`` after the others (Witten-Bell smoothing)."""
        chance = 1 / ALPHABET
        for start in range(len(gram) - 1, -1, -1):
            context = gram[start:-1]
            if total := self.totals.get(context):
                kinds = self.kinds[context]
                chance = (self.counts.get(gram[start:], 0) + kinds * chance) / (total + kinds)
        return chance


class UrlJudge:
    """Scores URLs by the mean log-likelihood difference of two character models."""

    def __init__(self, accepted: list[str], rejected: list[str]):
        learn = lambda urls: [u for i, u in enumerate(urls) if i % CALIBRATION_SHARE]
        check = lambda urls: [self.score(u) for i, u in enumerate(urls) if i % CALIBRATION_SHARE == 0]
        self.models = CharacterModel(learn(accepted)), CharacterModel(learn(rejected))
        self.threshold = best_threshold(check(accepted), check(rejected))

    def difference(self, gram: str) -> float:
        accepted, rejected = (model.probability(gram) for model in self.models)
        return math.log(accepted / rejected)

    def score(self, url: str, difference=None) -> float:
        padded = " " * ORDER + url + _END
        grams = (padded[at - ORDER : at + 1] for at in range(ORDER, len(padded)))
        return sum(map(difference or self.difference, grams)) / (len(url) + 1)


def best_threshold(accepted: list[float], rejected: list[float]) -> float:
    """The score from which on to accept, right for the largest mean share of both classes.

    Without scores of both classes it is 0, where both models are equally likely.
    """
    if not accepted or not rejected:
        return 0.0
    best = right = 1 / 2
    threshold = 0.0
    ranked = sorted([(s, -1 / len(accepted)) for s in accepted] + [(s, 1 / len(rejected)) for s in rejected])
    for (score, gain), (following, _) in zip(ranked, [*ranked[1:], (math.inf, 0)]):
        right += gain / 2
        if following > score and right > best:
            best, threshold = right, (score + following) / 2
    return threshold


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``address`` (what follows ``://``); all empty without ``://``."""
    begins = F.instr("url", "://")
    rest = F.when(begins > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    return (
        pages.withColumn("address", rest)
        .withColumn("host", ascii_lower(F.regexp_extract("address", r"^[^/?#]*", 0)))
        .withColumn("path", F.regexp_extract("address", r"^[^/?#]*([^?#]*)", 1))
    )


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that covers a page's host and path, or NULL."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        covers = (F.col("host") == host) | F.col("host").endswith("." + host)
        found.append(F.when(covers & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _examples(pages: DataFrame, rules: dict[str, str], verdict: str, most: int) -> list[str]:
    """Up to ``most`` different addresses that a rule gives this verdict, in an order set by their hash."""
    chosen = pages.where(F.col("rule").isin([r for r, v in rules.items() if v == verdict])).select("address").distinct()
    return [row.address for row in chosen.orderBy(F.xxhash64("address"), "address").limit(most).collect()]


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) to every page.

    The rules label the URLs that the models learn from. A page without an address
    (NULL, or no ``://``) has score NULL and is blocked. Repeated pages are judged
    alike. If the rules label no URL, every address is allowed. Very long URLs are scored
    whole. Columns of the added names are replaced.
    """
    given, pages = pages.columns, set_aside(pages, ["url"])
    pages = with_address(pages).withColumn("rule", matching_rule(rules))
    judge = UrlJudge(*(_examples(pages, rules, verdict, max_examples) for verdict in ("allow", "block")))
    shared = pages.sparkSession.sparkContext.broadcast(judge)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        difference = lru_cache(maxsize=1_000_000)(shared.value.difference)
        for addresses in batches:
            yield addresses.map(lambda a: shared.value.score(a, difference) if a else None).astype("float64")

    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_model = F.when(F.col("score") >= judge.threshold, F.lit("allow")).otherwise(F.lit("block"))
    judged = pages.withColumn("score", score("address")).withColumn("verdict", F.coalesce(by_rule, by_model))
    return brought_back(judged, given, ["url"], ["host", "path", "rule", "score", "verdict"])


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    judged = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
