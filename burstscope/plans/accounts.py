"""Who reposts whom: the influence of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstscope.functions.text import strip_line
from burstscope.session import cut_lineage
from burstscope.sources.tables import read_lines

#: 'RT @name:' at the start of a text; a name has no white space and no colon.
REPOST = r"^RT @([^\s:]+):"


def authored_texts(lines: DataFrame) -> DataFrame:
    """``account`` (lower-cased screen name) and ``text`` of the lines that have both as strings."""
    line = F.try_parse_json(strip_line("value"))
    found = lines.select(F.inline(F.array(F.struct(line.alias("_line")))))
    for name, path in (("text", "$.text"), ("account", "$.user.screen_name")):
        part = F.try_variant_get("_line", path, "variant")
        found = found.withColumn(name, F.when(F.schema_of_variant(part) == "STRING",
                                              F.try_variant_get("_line", path, "string")))
    return found.where("text is not null and account is not null").select(F.lower("account").alias("account"), "text")


def repost_influence(reposts: DataFrame, accounts: DataFrame, passed_on: float = 0.85,
                     precision: float = 1e-8, steps: int = 8) -> DataFrame:
    """``account`` and ``influence``, which accounts pass on to those they repost and which sums to 1.

    ``reposts`` has ``giver``, ``taker`` and ``n``.  Each account starts with the
    same amount and hands ``passed_on`` of all it has to the accounts it reposts.
    What accounts without reposts would give to everybody only scales all
    results alike, so it is left to the final division.  The amounts follow the
    reposts ``steps`` at a time, until they grow by less than ``precision`` per
    account.
    """
    given = reposts.groupBy("giver").agg(F.sum("n").alias("all"))
    shares = cut_lineage(reposts.join(given, "giver").select(
        "giver", "taker", (F.lit(passed_on) * F.col("n") / F.col("all")).alias("share")))
    amounts = start = cut_lineage(accounts.select("account", F.lit(1.0).alias("amount")))
    before = n_accounts = start.count()
    while True:
        for _ in range(steps):
            handed = amounts.join(shares, F.col("account") == F.col("giver")).select(
                "taker", F.col("amount") * F.col("share"))
            amounts = start.union(handed).groupBy("account").agg(F.sum("amount").alias("amount"))
        amounts = cut_lineage(amounts)
        total = amounts.agg(F.coalesce(F.sum("amount"), F.lit(0.0))).first()[0]
        if total - before <= precision * n_accounts:
            return amounts.select("account", (F.col("amount") / total).alias("influence"))
        before = total


def account_influence(lines: DataFrame) -> DataFrame:
    """Per account of the archive, its posts, how often others reposted it, and its influence.

    Accounts are all authors and all reposted names.  Reposts of oneself don't
    count as reposts.
    """
    name = F.lower(F.regexp_extract("text", REPOST, 1))
    posts = cut_lineage(authored_texts(lines).groupBy("account", name.alias("reposted")).agg(
        F.count(F.lit(1)).alias("n")))
    reposts = posts.where("reposted <> '' and reposted <> account").select(
        F.col("account").alias("giver"), F.col("reposted").alias("taker"), "n")
    counts = posts.select("account", F.col("n").alias("posts"), F.lit(0).cast("long").alias("reposts")).union(
        posts.where("reposted <> ''").select("reposted", F.lit(0).cast("long"), F.when(
            F.col("reposted") != F.col("account"), F.col("n")).otherwise(0)))
    counts = cut_lineage(counts.groupBy("account").agg(F.sum("posts").alias("posts"), F.sum("reposts").alias("reposts")))
    return counts.join(repost_influence(reposts, counts), "account").select("account", "posts", "reposts", "influence")


# ---- jobs over a data folder -------------------------------------------------

def account_influence_job(spark, base):
    return account_influence(read_lines(spark, base))
