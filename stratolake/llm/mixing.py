"""Temperature mixing of sources.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are). The exponent is found by bisection, so that
the mixture reaches a target entropy or repeats no source too often. The
normalised weights are then token budgets: every pass over a source goes
through its blocks in a new order, and the last pass ends where the budget does.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratolake.llm.documents import text_key
from stratolake.session import shared_dir
from stratolake.sources.tables import read_table

BLOCK_DOCS = 4096


def weights(tokens: dict, exponent: float) -> dict:
    """Token shares raised to ``exponent`` and normalised; sources without tokens get none."""
    total = sum(tokens.values())
    raised = {s: (t / total) ** exponent if t else 0.0 for s, t in tokens.items()}
    norm = sum(raised.values())
    return {s: r / norm for s, r in raised.items()} if norm else raised


def entropy(shares: dict) -> float:
    return -sum(w * math.log(w) for w in shares.values() if w)


def repeats(tokens: dict, shares: dict, budget: float | None) -> float:
    """The most passes over any source; without a budget, the least-used source is passed over once."""
    passes = [shares[s] / t for s, t in tokens.items() if t]
    return max(passes, default=0.0) * (budget if budget is not None else 1 / min(passes, default=1.0))


def _least(fits: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 that fits; 1 if none does."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def find_exponent(tokens: dict, budget: float | None = None, target_entropy: float | None = None,
                  max_repeats: float | None = None) -> float:
    """The exponent nearest to 0 whose mixture has at most the target entropy and repeats."""
    exponent = 0.0
    if target_entropy is not None:
        exponent = _least(lambda x: entropy(weights(tokens, x)) <= target_entropy)
    if max_repeats is not None:
        exponent = max(exponent, _least(lambda x: repeats(tokens, weights(tokens, x), budget) <= max_repeats))
    return exponent


def mix_sources(docs: DataFrame, budget: int | None = None, target_entropy: float | None = None,
                max_repeats: float | None = 2.0, seed: int = 0) -> DataFrame:
    """(doc_id, text_key, source, tokens, pass, position) for each use of a document in the mixture.

    Needs doc_id, text and source; a token is a run of characters other than
    blanks. ``budget`` is the mixture's number of tokens; without one it is the
    smallest that uses every document at least once. A null source is a source
    like others. ``position`` from 0 to 1 says where in its source's budget a
    use begins, so ordering by it keeps the weights along the whole mixture. A
    document that begins within the budget is used whole. Texts without tokens
    are used once in each pass. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "source",
                          F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"))
    luck = F.xxhash64("doc_id", "text_key", F.lit(seed))
    counted = counted.withColumn("_row", F.monotonically_increasing_id()).withColumn("_luck", luck).checkpoint()
    sources = counted.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    held = sources.collect()
    tokens = {r["source"]: r["tokens"] for r in held}
    shares = weights(tokens, find_exponent(tokens, budget, target_entropy, max_repeats)) if held else {}
    whole = budget if budget is not None else 1 / min([shares[s] / t for s, t in tokens.items() if t], default=1.0)
    # One row for each source, as the driver holds them.
    plan = F.broadcast(spark.createDataFrame(
        [(i, r["source"], round(shares[r["source"]] * whole), r["tokens"], -(-r["rows"] // BLOCK_DOCS))
         for i, r in enumerate(held)], "_source long, _name string, budget long, size long, blocks long"))
    dealt = (counted.join(plan, F.col("source").eqNullSafe(F.col("_name")))
             .withColumn("block", F.pmod(F.xxhash64("_luck"), F.col("blocks"))))

    # One row for each block and pass; those that begin within the budget are used.
    passes = (dealt.groupBy("_source", "budget", "size", "block").agg(F.sum("tokens").alias("block_tokens"))
              .withColumn("pass", F.explode(F.expr("sequence(0L, greatest(0L, (budget - 1) div greatest(size, 1L)))"))))
    before = (Window.partitionBy("_source", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
              .rowsBetween(Window.unboundedPreceding, -1))
    used = (passes.withColumn("begins", F.col("pass") * F.col("size") + F.coalesce(F.sum("block_tokens").over(before), F.lit(0)))
            .where((F.col("begins") < F.col("budget")) | (F.col("pass") == 0)).select("_source", "block", "pass", "begins"))

    # Within a block, documents follow one another in a new order in each pass.
    ahead = (Window.partitionBy("_source", "pass", "block").orderBy(F.xxhash64("_luck", "pass"), "_row")
             .rowsBetween(Window.unboundedPreceding, -1))
    placed = (dealt.join(used, ["_source", "block"])
              .withColumn("begins", F.col("begins") + F.coalesce(F.sum("tokens").over(ahead), F.lit(0))))
    inside = (F.col("begins") < F.col("budget")) | (F.col("pass") == 0) & (F.col("tokens") == 0)
    position = F.when(F.col("budget") > 0, F.least(F.col("begins") / F.col("budget"), F.lit(1.0))).otherwise(0.0)
    return placed.where(inside).select("doc_id", "text_key", "source", "tokens", "pass", position.alias("position"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The mixture of all sources in which every document is used and none more than twice."""
    return mix_sources(read_table(spark, root, "documents")).drop("text_key")
