"""Accept or reject URLs by the likelihood ratio of two character models.

A URL that a host rule covers takes the rule's verdict.  Those URLs also train
two variable-order Markov models of characters, one for accepted and one for
rejected URLs; any other URL is judged by the difference of its log-likelihoods
per character, against a threshold calibrated on URLs kept out of training.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
ORDER = 5
MAX_TRAINING_URLS = 5_000


class CharacterModel:
    """Characters given up to ``ORDER`` earlier ones; a rare context leans on the next shorter one."""

    def __init__(self, urls: list[str]):
        self.total: dict[str, int] = defaultdict(int)
        self.kinds: dict[str, int] = defaultdict(int)
        self.count: dict[tuple[str, str], int] = defaultdict(int)
        for url in urls:
            line = "\x02" * ORDER + url + "\x03"
            for i in range(ORDER, len(line)):
                for n in range(ORDER + 1):
                    context = line[i - n:i]
                    self.kinds[context] += (context, line[i]) not in self.count
                    self.count[context, line[i]] += 1
                    self.total[context] += 1

    def probability(self, context: str, char: str) -> float:
        p = 1 / 65536
        for n in range(len(context) + 1):
            part = context[len(context) - n:]
            total = self.total.get(part)
            if not total:
                break
            kinds = self.kinds[part]
            p = (self.count.get((part, char), 0) + kinds * p) / (total + kinds)
        return p


class UrlJudge:
    """The two models and the calibrated threshold."""

    def __init__(self, accepted: list[str], rejected: list[str]):
        fit = [[u for i, u in enumerate(urls) if i % 4] for urls in (accepted, rejected)]
        self.good, self.bad = map(CharacterModel, fit)
        self.seen: dict[str, float] = {}
        self.threshold = 0.0
        held = sorted([(self.score(u), 1 / max(1, len(accepted) // 4)) for u in accepted[::4]]
                      + [(self.score(u), -1 / max(1, len(rejected) // 4)) for u in rejected[::4]])
        if accepted and rejected and held:
            # Lowest balanced error: few accepted URLs below and few rejected ones above.
            lost = best = 0.0
            for (score, weight), after in zip(held, [*held[1:], (held[-1][0], 0)]):
                lost += weight
                if lost < best and after[0] > score:
                    best, self.threshold = lost, (score + after[0]) / 2

    def score(self, url: str) -> float:
        """Log-likelihood difference per character; above 0 looks accepted."""
        line, total = "\x02" * ORDER + url + "\x03", 0.0
        for i in range(ORDER, len(line)):
            gram = line[i - ORDER:i + 1]
            if gram not in self.seen:
                if len(self.seen) > 500_000:
                    self.seen.clear()
                self.seen[gram] = (math.log(self.good.probability(gram[:-1], gram[-1]))
                                   - math.log(self.bad.probability(gram[:-1], gram[-1])))
            total += self.seen[gram]
        return total / (len(url) + 1)


def url_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (ASCII lower case) and ``path``; both empty for null and for text without ``://``."""
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    after = F.when(url.contains("://"), F.expr("substring(_url, locate('://', _url) + 3)")).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (pages.withColumn("_url", url).withColumn("_rest", after)
            .withColumn("host", F.translate(F.regexp_extract("_rest", r"^[^/?#]*", 0), upper, upper.lower()))
            .withColumn("path", F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1)).drop("_url", "_rest"))


def _rule_column(rules: dict[str, str]):
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, _, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == host) | F.col("host").endswith("." + host))
                           & F.col("path").startswith("/" + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
               max_training_urls: int = MAX_TRAINING_URLS) -> DataFrame:
    """Verdict for every URL.

    ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``; a rule
    holds for its host and all subdomains, and the longest fitting rule wins.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``url_score``, one row per input row.  A null or empty URL
    is allowed.  The models are fitted on at most ``max_training_urls`` distinct
    ruled URLs of each verdict, chosen by hash.
    """
    urls = url_parts(pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url")))
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    ruled = urls.withColumn("rule", _rule_column(rules)).withColumn("ruled", by_rule)
    known = {verdict: [r["url"] for r in ruled.where(F.col("ruled") == verdict).select("url").distinct()
                       .orderBy(F.xxhash64("url"), "url").limit(max_training_urls).collect()]
             for verdict in (ALLOW, BLOCK)}
    judge = UrlJudge(known[ALLOW], known[BLOCK])

    def score(batches):
        for batch in batches:
            marks = [judge.score(url) if url else None for url in batch.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.float64()),
                                              pa.array([m is None or m >= judge.threshold for m in marks])],
                                             names=[*batch.schema.names, "url_score", "accepted"])

    columns = ruled.select("page_id", "host", "path", "rule", "url", "ruled")
    judged = columns.mapInArrow(score, "page_id long, host string, path string, rule string, url string, ruled string, "
                                       "url_score double, accepted boolean")
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("ruled", F.when(F.col("accepted"), ALLOW).otherwise(BLOCK)).alias("verdict"), "url_score")
