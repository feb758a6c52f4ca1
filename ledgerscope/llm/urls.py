"""URL filter: allow and block rules by host and path, and boosted trees for URLs without a rule.

The trees see lexical features only: lengths, depth, digit ratio, entropy, parameter counts and how
often hosts with the same suffix are blocked.  They learn to tell the URLs that a rule
blocks from all others, so that a URL without a rule is blocked only if it is written like those.
Two models each learn from one half of the URLs and judge the other, so none judges a URL it has seen.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerscope.llm.boosting import BoostedTrees, fit_trees
from ledgerscope.llm.tables import read_table

# Verdict and rule; a rule is a host and the start of a path.
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "net/fr/")]
TRAINING_ROWS = 20_000
# Parts of the training URLs between which suffix shares are exchanged.
PARTS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL column; both empty without a ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null.

    A rule fits its host and every subdomain where the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _suffix(url: str) -> str:
    """The last two labels of a URL's host."""
    host = re.split(r"[/?#]", url.partition("://")[2], maxsplit=1)[0].lower()
    return ".".join(host.split(".")[-2:])


def lexical_features(url: str, blocked_share: float) -> list[float]:
    """Numbers that describe how a URL is written, and the blocked share of its host's suffix; a URL of no
    characters gives zeros beside that."""
    host, _, rest = url.partition("://")[2].partition("/")
    path, _, query = rest.partition("?")
    size = max(len(url), 1)
    counts = np.fromiter(Counter(url).values(), float) / size if url else np.ones(1)
    return [len(url), len(host), len(path), path.strip("/").count("/"), sum(map(str.isdigit, url)) / size,
            float(-(counts * np.log2(counts)).sum()), query.count("=") , url.count("-") , host.count("."),
            float(url.startswith("https")), blocked_share]


@dataclass
class UrlModel:
    """Boosted trees with the blocked share of each host suffix among the training URLs."""
    trees: BoostedTrees
    blocked_share: dict[str, float]
    usual_share: float


def train_url_model(urls: list[str], blocked: np.ndarray) -> UrlModel:
    """Train on labelled URLs; shares of rare suffixes are drawn towards the usual share.

    A training URL is given the share among those of other parts, since its own part knows its label.
    """
    usual, suffixes = float(blocked.mean()), [_suffix(url) for url in urls]
    part = np.array([zlib.crc32(url.encode()) % PARTS for url in urls])

    def shares(chosen: np.ndarray) -> dict[str, float]:
        seen, bad = Counter(), Counter()
        for i in np.flatnonzero(chosen):
            seen[suffixes[i]] += 1
            bad[suffixes[i]] += int(blocked[i])
        return {s: (bad[s] + 5 * usual) / (n + 5) for s, n in seen.items()}

    others = [shares(part != p) for p in range(PARTS)]
    rows = np.array([lexical_features(url, others[p].get(s, usual)) for url, s, p in zip(urls, suffixes, part)])
    return UrlModel(fit_trees(rows, blocked.astype(float)), shares(part >= 0), usual)


def block_chance(model: UrlModel | None, url: str) -> Column:
    """Probability that a URL should be blocked; 0 without a model, and for a null URL that of an empty one."""
    if model is None:
        return F.lit(0.0)

    @pandas_udf("double")
    def chance(urls: pd.Series) -> pd.Series:
        if urls.empty:
            return pd.Series([], dtype="float64")
        rows = np.array([lexical_features(u, model.blocked_share.get(_suffix(u), model.usual_share)) for u in urls.fillna("")])
        return pd.Series(model.trees.chances(rows))

    return chance(F.col(url))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, rows: int = TRAINING_ROWS) -> DataFrame:
    """Every page with host, path, the rule that decided (or null) and the verdict.

    The trees are fitted on at most ``rows`` distinct URLs, chosen by a hash of the URL.  Where the
    rules block none of a half, or all of it, URLs without a rule in the other half are allowed.
    """
    host, path = url_parts("url")
    judged = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
              .withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("half", F.pmod(F.xxhash64(F.lit("half"), "url"), F.lit(2))))
    sample = (judged.where("url is not null").select("url", "half", F.coalesce(F.col("hit.verdict") == "block", F.lit(False)).alias("blocked"))
              .distinct().orderBy(F.xxhash64("url"), "url").limit(rows).toPandas())
    models = [train_url_model(list(part["url"]), part["blocked"].to_numpy(bool)) if part["blocked"].nunique() > 1 else None
              for part in (sample[sample["half"] == 1], sample[sample["half"] == 0])]
    chance = judged.withColumn("block_chance", F.when(F.col("half") == 0, block_chance(models[0], "url")).otherwise(block_chance(models[1], "url")))
    return chance.select("page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce(
        "hit.verdict", F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow")).alias("verdict"), "block_chance")


def url_verdicts_job(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, base, "pages"))
