"""The silver gate: accept or reject whole forecast documents.

A document is accepted only when it is well shaped, no temperature or
humidity is missing (null or NaN), and every humidity lies in [0, 100].
Temperatures are not range-checked here; the table checks catch them after
the load. The unit of rejection is one run, so one bad location never blocks
the rest: rejected runs are set aside with the first rule they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.operators.payload import seal, with_shape

# Gate rules in the order they are applied.
GATE_RULES = ["shape", "null", "humidity"]


def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def null_rows(temps: Column, hums: Column) -> Column:
    """Array positions whose temperature or humidity is null or NaN."""
    zipped = F.arrays_zip(temps.alias("v"), hums.alias("h"))
    return F.size(F.filter(zipped, lambda z: _missing(z["v"]) | _missing(z["h"]))).cast("long")


def humidity_out_of_range(hums: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Humidities not within [lo, hi]; null and NaN fail the test too."""
    return F.size(F.filter(hums, lambda h: ~F.coalesce(h.between(lo, hi), F.lit(False)))).cast("long")


def gate(runs: DataFrame) -> DataFrame:
    """Runs with their shape result, gate counts, ``reason`` and ``accepted``."""
    df = with_shape(runs)
    ok = F.col("ok")
    # As times, the hours take a third of the room that their texts take.
    df = df.withColumn("_p_times", F.when(ok, F.col("_p_times").try_cast("array<timestamp_ntz>")))
    missing = F.when(F.col("_p_plain"), 0).otherwise(null_rows(F.col("_p_temps"), F.col("_p_hums")))
    within = F.col("_p_plain") & (F.array_min("_p_hums") >= 0) & (F.array_max("_p_hums") <= 100)
    outside = F.when(within, 0).otherwise(humidity_out_of_range(F.col("_p_hums")))
    df = df.withColumn("null_rows", F.when(ok, missing)).withColumn("out_of_range", F.when(ok, outside))
    reason = (F.when(~ok, "shape")
               .when(F.col("null_rows") > 0, "null")
               .when(F.col("out_of_range") > 0, "humidity"))
    return seal(df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))


def readings(gated: DataFrame, keep: tuple[str, ...] = ("location_id", "run_date")) -> DataFrame:
    """Silver rows of accepted runs: one per array position, in document order.

    A time repeated inside a document gives two rows; ``pos`` breaks the tie.
    """
    zipped = F.arrays_zip(F.col("_p_times").alias("t"), F.col("_p_temps").alias("v"),
                          F.col("_p_hums").alias("h"))
    rows = gated.select(*keep, F.posexplode(F.when(F.col("accepted"), zipped)).alias("pos", "z"))
    return rows.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        F.col("z.t").alias("timestamp"),
        F.col("z.v").alias("temperature"), F.col("z.h").alias("humidity"),
    )


def summarised(gated: DataFrame) -> DataFrame:
    """Add ``days``: the daily summaries of an accepted document as an array of structs, null if it was rejected.

    They are computed within the row, so that a document can be summarised where it is read.
    """
    hours = F.arrays_zip(F.col("_p_times").cast("array<date>").alias("date"), F.sequence(F.lit(1), F.size("_p_times")).alias("pos"),
                         F.col("_p_temps").alias("temperature"), F.col("_p_hums").alias("humidity"))
    # In order of date each day is one slice, so no hour is looked at once for every day.
    # Sealed, so that the hours are not made anew for each day.
    held = seal(gated.withColumn("_hours", F.sort_array(F.when(F.col("accepted"), hours))))
    held = seal(held.withColumn("_dates", F.col("_hours.date")))
    starts = F.transform(F.array_distinct("_dates"), lambda day: F.array_position("_dates", day).cast("int"))
    held = seal(held.withColumn("_starts", starts))

    def until(i: Column) -> Column:
        return F.coalesce(F.get("_starts", i + 1), F.size("_dates") + 1)

    by_day = F.transform("_starts", lambda start, i: F.slice("_hours", start, until(i) - start))
    held = seal(held.withColumn("_hours", by_day).drop("_dates", "_starts"))

    def mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)

    return held.withColumn("days", F.transform("_hours", lambda own: F.struct(
        own[0]["date"].alias("date"), mean(own["temperature"]).alias("avg_temperature"),
        F.array_min(own["temperature"]).alias("min_temperature"), F.array_max(own["temperature"]).alias("max_temperature"),
        mean(own["humidity"]).alias("avg_humidity")))).drop("_hours")


def quarantined(gated: DataFrame) -> DataFrame:
    """Rejected runs with their landed document and the first rule they fail."""
    return gated.where(~F.col("accepted")).select("location_id", "run_date", "doc_id", "reason")
