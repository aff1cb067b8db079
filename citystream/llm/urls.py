"""Filtering pages by their address: host rules, then a character model for the rest.

Two variable-order Markov models, one of the addresses that the rules allow and one
of those they block, give each next character a probability from up to three
characters before it.  An address that no rule fits is allowed or blocked by the
mean difference of the two log-likelihoods per character.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.common import corpus_table
from citystream.llm.rules import threshold

#: Characters of an address that a model sees: a-z, ``0`` for any digit, ``.``, ``-``, ``/``, ``~`` for all others and ``^`` before the first.
SYMBOLS = 32
#: Characters in a gram: the next one and its context.  At most SYMBOLS ** GRAM grams exist, which bounds what is broadcast.
GRAM = 4
#: How many observations the estimate from the shorter context counts for.
PRIOR = 4.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostRule:
    """``verdict`` (allow or block) for ``host``, its subdomains and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


RULES = (
    HostRule("allow", "com"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
)


def with_rules(pages: DataFrame, rules: tuple[HostRule, ...] = RULES, url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, the longest fitting rule and its verdict, null where none fits.

    A null address, or one without ``://``, has an empty host and path.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url_col, parts, i), F.lit("")) for i in (1, 2))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        rule, verdict = (F.when(r.fits(), F.lit(x)).otherwise(old) for x, old in ((r.host + r.path, rule), (r.verdict, verdict)))
    return pages.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path}).withColumns({"rule": rule, "verdict": verdict})


def model_text() -> Column:
    """What the models read of an address, with room for the first character's context."""
    text = F.translate(F.concat("host", "path"), UPPER + "123456789", LOWER + "0" * 9)
    return F.concat(F.lit("^" * (GRAM - 1)), F.regexp_replace(text, r"(?s)[^a-z0./-]", "~"))


def grams(text: Column) -> Column:
    return F.explode(F.regexp_extract_all(text, F.lit("(?=(.{%d}))" % GRAM), F.lit(1)))


def gram_weights(addresses: DataFrame) -> DataFrame:
    """(gram, weight): log P(last character | others) among allowed less that among blocked addresses.

    ``addresses`` (text, allowed, blocked) holds how often each text is to be counted
    on either side.  Grams that neither side has seen get their weight from shorter
    contexts.
    """
    seen = addresses.select(grams(F.col("text")).alias("gram"), "allowed", "blocked").groupBy("gram").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    out = seen.select("gram")
    chance = {side: F.lit(1.0 / SYMBOLS) for side in ("allowed", "blocked")}
    for k in range(1, GRAM + 1):
        end, context = F.substring("gram", GRAM - k + 1, k), F.substring("gram", GRAM - k + 1, k - 1)
        for key, of in ((f"end{k}", end), (f"context{k}", context)):
            sums = seen.groupBy(of.alias(key)).agg(*[F.sum(side).alias(f"{key}_{side}") for side in chance])
            out = out.withColumn(key, of).join(sums, key).drop(key)
        chance = {s: (F.col(f"end{k}_{s}") + PRIOR * p) / (F.col(f"context{k}_{s}") + PRIOR) for s, p in chance.items()}
    return out.select("gram", (F.log(chance["allowed"]) - F.log(chance["blocked"])).alias("weight"))


def filter_urls(pages: DataFrame, rules: tuple[HostRule, ...] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule, verdict and the model's ratio.

    The verdict is the rule's, else the model's.  The models learn from all addresses
    that rules decide but a fifth, on which the limit between allowed and blocked is
    set.  Where rules decide nothing of one kind, there is nothing to learn and every
    other address is allowed.  Repeated rows are each judged, alike.
    """
    judged = with_rules(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")), rules).drop("url").withColumn("text", model_text())
    by_text = judged.groupBy("text").agg(*[F.count(F.when(F.col("verdict") == v, 1)).alias(n) for v, n in (("allow", "allowed"), ("block", "blocked"))])
    learnt = F.pmod(F.xxhash64("text"), F.lit(5)) > 0
    weights = gram_weights(by_text.select("text", *[F.when(learnt, F.col(n)).otherwise(0).alias(n) for n in ("allowed", "blocked")]))
    ratio = (
        by_text.select("text", "allowed", "blocked", grams(F.col("text")).alias("gram"))
        .join(F.broadcast(weights), "gram")  # at most SYMBOLS ** GRAM rows
        .groupBy("text", "allowed", "blocked")
        .agg(F.round(F.avg("weight"), 2).alias("ratio"))
    )
    held = ratio.filter(~learnt & (F.col("allowed") + F.col("blocked") > 0)).groupBy((-F.col("ratio")).alias("against")).agg(F.sum("allowed"), F.sum("blocked"))
    limit = -threshold([tuple(r) for r in held.collect()], good_lost=1.0)  # a row per hundredth
    model = F.when(F.coalesce("ratio", F.lit(0.0)) > limit, "allow").otherwise("block")
    return judged.join(ratio.select("text", "ratio"), "text", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", model).alias("verdict"), "ratio")


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    return filter_urls(corpus_table(spark, data_dir, "pages"))
