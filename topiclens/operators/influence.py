"""Influence of accounts: PageRank over who mentions whom.

An account passes ``DAMPING`` of its score in equal parts to the accounts it
mentions. Accounts that mention nobody would pass theirs to all accounts
alike, which only scales every score by the same factor; so the mass that
flows along mentions is added up until next to nothing flows any more, and
the sums are brought to 1 at the end. No step needs a global sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.operators.materialize import materialize

DAMPING = 0.85
TOLERANCE = 1e-8  # bound on each score's relative error
STEPS = 10  # steps planned as one job

# @ and the longest run of ASCII letters, digits and underscores after it; none right after such a character.
MENTION_PATTERN = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"


def mentions(messages: DataFrame) -> DataFrame:
    """(account, mentioned), each pair once, from messages (account, text); mentions of oneself are left out."""
    names = F.explode(F.regexp_extract_all("text", F.lit(MENTION_PATTERN), 1))
    pairs = messages.where("account IS NOT NULL").select("account", names.alias("mentioned"))
    return pairs.select("account", F.lower("mentioned").alias("mentioned")).where("account <> mentioned").distinct()


def account_influence(accounts: DataFrame, endorsements: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(account, influence): PageRank of every account of either table, summing to 1.

    ``endorsements`` has (account, mentioned), each pair once. Every step is
    a join with the endorsements and a sum per account. The sums are partial
    before the shuffle, so an account that very many mention is no hot spot,
    and adaptive execution splits one that mentions very many.
    """
    everyone = accounts.select("account").union(endorsements.select(F.col("mentioned"))).where("account IS NOT NULL").distinct()
    out = endorsements.groupBy("account").agg(F.count("*").alias("n"))
    shares = endorsements.join(out, "account").select("account", "mentioned", (F.lit(DAMPING) / F.col("n")).alias("share"))
    # an edge to itself carries over what an account has gathered so far
    stays = everyone.select("account", F.col("account").alias("mentioned"), F.lit(None).cast("double").alias("share"))
    edges = materialize(shares.union(stays), "endorsements")
    state = materialize(everyone.select("account", F.lit(1.0).alias("flowing"), F.lit(1.0).alias("gathered")), "influence")
    while True:
        # all that can still flow to an account, against the score of at least 1 that it has
        rest = (state.agg(F.sum("flowing")).first()[0] or 0) * DAMPING / (1 - DAMPING)
        if rest <= tolerance:
            break
        for _ in range(STEPS):
            flow = F.coalesce(F.col("flowing") * F.col("share"), F.lit(0.0))
            passed = edges.join(state, "account").select(
                F.col("mentioned").alias("account"), flow.alias("flowing"),
                F.when(F.col("share").isNull(), F.col("gathered")).otherwise(flow).alias("gathered"),
            )
            state = passed.groupBy("account").agg(F.sum("flowing").alias("flowing"), F.sum("gathered").alias("gathered"))
        state = materialize(state, "influence")
    total = state.agg(F.sum("gathered")).first()[0] or 1.0
    return state.select("account", (F.col("gathered") / F.lit(total)).alias("influence"))
