"""Parse forecast documents, check their shape and flatten them into hourly rows.

A document is parsed once into a variant, by strict JSON rules except that the
bare token ``NaN`` is read as a missing number. The JSON types of its parts then
tell apart a body that is not one JSON object, a body without an ``hourly``
object, an hourly object that lacks one of its arrays, and a text value in a
numeric array (``"hot"``, ``"NaN"``).

Most documents break no rule. These are recognised by one typed read of the three
arrays (``_plain_hours``), which costs a tenth of a variant; all others go the way above.

Everything runs as JVM-side expressions; no document is exploded until it has been accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.timefmt import HOUR_PATTERN

# The token NaN where a value may stand.
_BARE_NAN = r"(?<=[\[,:\s])NaN(?=\s*[,\]}])"
_PLAIN_TIMES = r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2},)++$"
_NUMBERS = r"^ARRAY<(VOID|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))>$"

# Shape rules, in the order they are checked; the first failing one is reported.
SHAPE_RULES = ["not_json", "no_hourly", "missing_array", "empty", "ragged", "bad_value", "bad_time"]


def seal(df: DataFrame) -> DataFrame:
    """Pass every row through a Generate so later filters stay above it.

    Catalyst pushes a filter below the projections it reads and substitutes
    the projected expressions into it; for columns derived from nested
    ``from_json`` calls that re-parses each document many times. Filters are
    never pushed below a Generate's output, so sealing keeps one parse per
    document however the result is filtered.

    The columns that name a run go past it. So Spark still knows that runs lie
    together after a pick, and readings need no shuffle to be grouped by run.
    """
    past = [c for c in df.columns if c in ("location_id", "run_date")]
    sealed = F.inline(F.array(F.struct(*[F.col(c) for c in df.columns if c not in past])))
    return df.select(*past, sealed).select(*df.columns)


def _nan_to_null(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.when(~F.isnan(x), x))


def _part(path: str, kind: str = "variant") -> Column:
    return F.try_variant_get("_p_doc", path, kind)


def _plain_hours(payload: str) -> Column:
    """The three arrays of a document that breaks no shape rule and lacks no value; null for any other document.

    Strings in a numeric array, NaN and null all read as null here, so such documents count as others.
    """
    # As below, a mark after the object shows that no other text follows it.
    mark = F.xxhash64(payload)
    whole = F.concat(F.lit("["), F.col(payload), F.lit(',{"mark":'), mark.cast("string"), F.lit("}]"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    hours = "time array<string>, temperature_2m array<double>, relativehumidity_2m array<double>"
    read = F.from_json(whole, f"array<struct<hourly: struct<{hours}>, mark: bigint>>", strict)

    def judged(parts: Column) -> Column:
        own = parts[0]["hourly"]
        times, temps, hums = own["time"], own["temperature_2m"], own["relativehumidity_2m"]
        n = F.size(times)
        text = F.concat(F.array_join(times, ","), F.lit(","))
        plain = ((F.size(parts) == 2) & (parts[1]["mark"] == mark) & (n > 0) & (F.size(temps) == n) & (F.size(hums) == n)
                 & (F.size(F.array_compact(temps)) == n) & (F.size(F.array_compact(hums)) == n)
                 & (F.length(text) == n * 17) & text.rlike(_PLAIN_TIMES)
                 & (F.size(F.array_compact(times.try_cast("array<timestamp_ntz>"))) == n))
        return F.when(plain, F.struct(times.alias("times"), temps.alias("temps"), hums.alias("hums")))

    return F.transform(F.array(read), judged)[0]


def parse_objects(runs: DataFrame, payload: str = "payload", wanted: Column | None = None) -> DataFrame:
    """Add ``_p_object``, whether the payload is one complete JSON object and nothing else, and the parsed ``_p_doc``.

    The object is the first element of ``_p_doc``. Only documents that are ``wanted`` are parsed, all by default.
    """
    # The parser stops where the outer bracket closes. A mark of the payload follows it as the second
    # element, so any text after the object leaves no mark, or something else, in that place.
    mark = F.xxhash64(payload)
    text = F.when(F.contains(F.col(payload), F.lit("NaN")), F.regexp_replace(payload, _BARE_NAN, "null")).otherwise(F.col(payload))
    doc = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    df = seal(runs.withColumn("_p_doc", doc if wanted is None else F.when(wanted, doc)))
    is_object = F.col("_p_doc").isNotNull() & F.col(payload).rlike(r"^\s*\{") & _part("$[1]", "bigint").eqNullSafe(mark)
    return df.withColumn("_p_object", F.coalesce(is_object, F.lit(False)))


def answered_places(runs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, and the latitude and longitude that each document says it answers for; null unless both are numbers."""
    df = parse_objects(runs)
    number = r"^(BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
    both = F.col("_p_object")
    for name in ("latitude", "longitude"):
        both = both & F.schema_of_variant(_part(f"$[0].{name}")).rlike(number)
    return seal(df.select(*keep, *[F.when(both, _part(f"$[0].{name}", "double")).alias(name) for name in ("latitude", "longitude")]))


def parse_documents(runs: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed pieces of each document as ``_p_*`` columns.

    ``_p_object``: the payload is one complete JSON object and nothing else.
    ``_p_hourly``: ``hourly`` is an object. ``_p_n_*``: lengths of the three
    arrays, null when missing or not an array. ``_p_numbers``: the numeric arrays
    hold only numbers and nulls. ``_p_times``/``_p_temps``/``_p_hums``: the arrays.
    ``_p_plain``: the document breaks no shape rule and lacks no value.
    """
    plain = F.col("_p_plain").isNotNull()
    df = parse_objects(seal(runs.withColumn("_p_plain", _plain_hours(payload))), payload, ~plain)
    df = df.withColumn("_p_object", plain | F.col("_p_object"))
    fields = {"time": "time", "temp": "temperature_2m", "hum": "relativehumidity_2m"}
    for name, field in fields.items():
        df = df.withColumn(f"_p_kind_{name}", F.schema_of_variant(_part(f"$[0].hourly.{field}")))
    is_hourly = F.col("_p_object") & _part("$[0].hourly", "map<string, variant>").isNotNull()
    df = seal(df.withColumn("_p_hourly", plain | is_hourly))
    for name, field in fields.items():
        is_array = F.col("_p_hourly") & F.col(f"_p_kind_{name}").startswith("ARRAY<")
        kind = "array<string>" if name == "time" else "array<double>"
        own = F.col(f"_p_plain.{name}s")
        length = F.when(is_array, F.size(_part(f"$[0].hourly.{field}", "array<variant>")))
        df = (df.withColumn(f"_p_n_{name}", F.when(plain, F.size(own)).otherwise(length))
                .withColumn(f"_p_{name}s", F.when(plain, own).when(is_array, _part(f"$[0].hourly.{field}", kind))))
    numbers = [F.col(f"_p_n_{name}").isNull() | F.col(f"_p_kind_{name}").rlike(_NUMBERS) for name in ("temp", "hum")]
    df = df.withColumn("_p_numbers", plain | (numbers[0] & numbers[1])).withColumn("_p_plain", plain)
    return seal(df.drop("_p_doc", *[f"_p_kind_{name}" for name in fields]))


def _bad_time(times: Column) -> Column:
    return F.exists(times, lambda t: F.coalesce(~t.rlike(HOUR_PATTERN) | t.try_cast("timestamp_ntz").isNull(),
                                                F.lit(True)))


def shape_problem(df: DataFrame) -> Column:
    """First failing shape rule of a parsed document, or null when it is well shaped."""
    n_time, n_temp, n_hum = (F.col(f"_p_n_{name}") for name in ("time", "temp", "hum"))
    return (F.when(F.col("_p_plain"), None)
             .when(~F.col("_p_object"), "not_json")
             .when(~F.col("_p_hourly"), "no_hourly")
             .when(n_time.isNull() | n_temp.isNull() | n_hum.isNull(), "missing_array")
             .when((n_time == 0) | (n_temp == 0) | (n_hum == 0), "empty")
             .when((n_time != n_temp) | (n_time != n_hum), "ragged")
             .when(~F.col("_p_numbers"), "bad_value")
             .when(_bad_time(F.col("_p_times")), "bad_time"))


def with_shape(runs: DataFrame) -> DataFrame:
    """Parsed documents with ``problem`` (first failing shape rule) and ``ok``."""
    df = parse_documents(runs)
    return seal(df.withColumn("problem", shape_problem(df)).withColumn("ok", F.col("problem").isNull()))


def scanned(runs: DataFrame) -> DataFrame:
    """Bronze runs read with the declared schema: ``parsed`` and the three arrays.

    ``parsed`` is false when the payload is not a JSON object or a numeric
    array holds a non-number; the arrays are then null. JSON null and ``NaN``
    become null; an array missing from the document is null.
    """
    df = parse_documents(runs)
    parsed = F.col("_p_object") & F.col("_p_numbers")
    return df.select(
        "location_id", "run_date", parsed.alias("parsed"),
        F.when(parsed, F.col("_p_times")).alias("times"),
        F.when(parsed, _nan_to_null(F.col("_p_temps"))).alias("temperatures"),
        F.when(parsed, _nan_to_null(F.col("_p_hums"))).alias("humidities"),
    )


def flatten(scans: DataFrame, keep: tuple[str, ...] = ("location_id", "run_date")) -> DataFrame:
    """One row per array position of parsed documents whose three arrays are
    present and of equal length; no value or range check.

    ``pos`` is 0-based; an unparsable time gives a null timestamp.
    """
    eligible = scans.where(
        F.col("parsed") & F.col("times").isNotNull() & F.col("temperatures").isNotNull()
        & F.col("humidities").isNotNull()
        & (F.size("times") == F.size("temperatures")) & (F.size("times") == F.size("humidities")))
    zipped = F.arrays_zip(F.col("times").alias("t"), F.col("temperatures").alias("v"),
                          F.col("humidities").alias("h"))
    rows = eligible.select(*keep, F.posexplode(zipped).alias("pos", "z"))
    return rows.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        F.when(F.col("z.t").rlike(HOUR_PATTERN), F.col("z.t").try_cast("timestamp_ntz")).alias("timestamp"),
        F.col("z.v").alias("temperature"), F.col("z.h").alias("humidity"),
    )
