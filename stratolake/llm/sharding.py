"""Balanced label propagation: put linked documents into the same shard while shards stay equally large.

Documents with equal texts are linked. In each round every linked document
proposes to move to the shard with room that holds most of its group, and the
flows between shards are scaled down to what their quotas allow. Documents
without links fill the shards up at the end, so that their numbers of rows
differ by one at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm.places import numbered
from stratolake.session import shared_dir
from stratolake.sources.tables import read_table

LAW = "rows"


def quotas(rows: int, shards: int) -> np.ndarray:
    """Rows of each shard: as equal as can be, the first ones taking one more."""
    return np.array([rows // shards + (i < rows % shards) for i in range(shards)])


def allowed_flows(proposed: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Scale proposed moves (from row to column) until no shard gains more than its room."""
    flows = proposed.astype(float)
    for _ in range(200):
        into, out = flows.sum(axis=0), flows.sum(axis=1)
        scale = np.minimum(1, (np.maximum(room, 0) + out) / np.maximum(into, 1e-9))
        if (scale > 1 - 1e-6).all():
            break
        flows *= scale
    return flows


def _luck(turn: int) -> Column:
    return F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)


def _grid(rows: DataFrame, columns: list[str], shards: int) -> np.ndarray:
    counts = np.zeros((shards,) * len(columns), np.int64)
    for *at, n in rows.groupBy(*columns).count().collect():
        counts[tuple(at)] = n
    return counts


def propagate(linked: DataFrame, quota: np.ndarray, rounds: int) -> DataFrame:
    """Move rows of ``linked`` (_row, group, shard) towards the shards that hold most of their group.

    Only a matrix of moves between shards reaches the driver. A group that no
    shard has room for is spread over several.
    """
    shards = len(quota)
    for turn in range(rounds):
        room = quota - _grid(linked, ["shard"], shards)
        held = linked.groupBy("group", "shard").count()
        open_to = F.array(*[F.lit(bool(r > 0)) for r in room])[F.col("shard")]
        rank = F.struct("count", F.xxhash64("group", "shard").alias("tie"), "shard")
        # Where no shard has room, rows still change places: what leaves a shard makes room in it.
        best = held.groupBy("group").agg(F.coalesce(F.max(F.when(open_to, rank)), F.max(rank)).alias("best"))
        moves = (held.join(best, "group").where("(best.count, best.tie) > (count, xxhash64(group, shard))")
                 .select("group", "shard", F.col("best.shard").alias("to"), "count"))
        proposed = np.zeros((shards, shards), np.int64)
        for a, b, n in moves.groupBy("shard", "to").agg(F.sum("count")).collect():
            proposed[a, b] = n
        if not proposed.any():
            break
        share = allowed_flows(proposed, room) / np.maximum(proposed, 1)
        # Rows that propose no move have a null in ``to``.
        accepted = F.get(F.array(*[F.lit(float(x)) for x in share.ravel()]), F.col("shard") * shards + F.coalesce("to", "shard"))
        linked = (linked.join(moves.drop("count"), ["group", "shard"], "left")
                  .withColumn("shard", F.when(F.col("to").isNotNull() & (_luck(turn) < accepted), F.col("to")).otherwise(F.col("shard")))
                  .drop("to").checkpoint())
    return linked


def assign_shards(rows: DataFrame, group: Column, shards: int = 8, rounds: int = 6) -> DataFrame:
    """Add shard and slot to every row; rows with the same non-null ``group`` are linked.

    Shards differ by one row at most, and slots run from 0 without gaps. Keep
    ``rows`` narrow: it is stored. Repeated rows count one by one; an empty table
    gives no rows.
    """
    shared_dir(rows.sparkSession)
    payload = rows.columns
    held = (rows.select(F.struct(*payload).alias("_data"), group.alias("group"))
            .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    quota = quotas(held.count(), shards)
    # Stored, so that the join deals out both sides anew and can split a large group.
    shared = held.where("group IS NOT NULL").groupBy("group").count().where("count > 1").select("group").checkpoint()
    start = F.pmod(F.xxhash64("_row"), F.lit(shards)).cast("int").alias("shard")
    linked = propagate(held.join(shared, "group").select("_row", "group", start).checkpoint(), quota, rounds)
    linked = numbered(linked, ["shard", "group", "_row"], "_place")
    counts = _grid(linked, ["shard"], shards)
    first = np.cumsum(counts) - counts
    placed = (linked.withColumn("slot", F.col("_place") - _pick(first, F.col("shard")))
              .where(F.col("slot") < _pick(quota, F.col("shard"))).select("_row", "shard", "slot"))
    taken = np.minimum(counts, quota)
    free = np.cumsum(quota - taken)
    rest = held.join(placed, "_row", "left_anti").select("_row", F.xxhash64("_row").alias("_mixed"))
    rest = numbered(rest, ["_mixed", "_row"], "_place")
    shard = sum((F.col("_place") >= int(f)).cast("int") for f in free)
    filled = (rest.withColumn("shard", shard)
              .withColumn("slot", F.col("_place") - _pick(free - (quota - taken) - taken, F.col("shard"))))
    places = placed.unionByName(filled.select("_row", "shard", "slot"))
    return held.join(places, "_row").select("_data.*", "shard", "slot")


def _pick(values: np.ndarray, index: Column) -> Column:
    return F.array(*[F.lit(int(v)).cast("long") for v in values])[index]


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of equal numbers of rows, equal texts together where there is room.

    ``size`` is the text's UTF-8 bytes plus one; a null text has none and the
    checksum of an empty one. No shard is added under this law, so grown_shard is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.md5("text")).alias("digest"))
    placed = assign_shards(docs, F.col("digest"))
    return placed.select("doc_id", "size", "text_crc32", F.lit(LAW).alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
