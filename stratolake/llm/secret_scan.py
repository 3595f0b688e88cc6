"""Secret scans over a ledger of contents.

Every version of a document is addressed by the hash of its content. The ledger
remembers which contents each rule has seen, in that version of the rule, so a
scan reads only what is new; findings are joined back to all documents that hold
the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.session import fresh_dir, shared_dir
from stratolake.sources.tables import read_table

SPANS = "array<struct<start:bigint,end:bigint>>"
RUN = 256  # matches gathered at once
LEDGER = f"blob string, rule string, version int, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters; raise ``version`` on each change."""

    name: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", "AKIA[A-Z0-9]+", 16),
    Rule("hex", "[0-9a-f]{32,}", 32),
)


def spans(text: Column, rule: Rule) -> Column:
    """Start and end of the rule's matches in code points, leftmost first and without overlaps.

    The pieces between matches and the matches themselves take turns in the
    text, so their lengths add up to the places. Spans are gathered in runs, as
    an array that grows match by match would be copied for each.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    nothing = F.array().cast(SPANS)

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["match"])
        secret = F.length(F.regexp_extract(pair["match"], rule.pattern, rule.group)) >= rule.least
        span = F.struct(begin.cast("long").alias("start"), end.cast("long").alias("end"))
        return F.struct(end.cast("long").alias("at"),
                        F.when(secret, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    pairs = F.zip_with(F.slice(between, 1, F.size(matches)), matches,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def add_run(state: Column, run: Column) -> Column:
        return F.aggregate(run, F.struct(state["at"].alias("at"), nothing.alias("found")), step, lambda own: F.struct(
            own["at"].alias("at"), F.array_append(state["runs"], own["found"]).alias("runs")))

    runs = F.transform(F.array(pairs), lambda all_pairs: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_pairs), F.lit(1)), F.lit(RUN)), lambda at: F.slice(all_pairs, at, RUN)))[0]
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPANS}>").alias("runs"))
    found = F.flatten(F.aggregate(runs, start, add_run)["runs"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def scan_new(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger folder lacks, add it there, and return the ledger's rows for these rules.

    ``versions`` has the columns blob (the content's hash) and text. The scan of
    a content and rule is stored even if it finds nothing.
    """
    spark = versions.sparkSession
    wanted = spark.createDataFrame([(r.name, r.version) for r in rules], "rule string, version int")
    known = read_ledger(spark, ledger).join(F.broadcast(wanted), ["rule", "version"])
    seen = known.groupBy("blob").agg(F.collect_set("rule").alias("_seen"))
    complete = seen.where(F.size("_seen") == len(rules))
    if not complete.isEmpty():
        # If few contents are new, Spark broadcasts their hashes and leaves all other texts where they are.
        versions = versions.join(versions.select("blob").distinct().join(complete, "blob", "left_anti"), "blob", "left_semi")
    contents = versions.groupBy("blob").agg(F.first("text").alias("text"))
    new = contents.join(seen, "blob", "left").where(F.coalesce(F.size("_seen"), F.lit(0)) < len(rules))
    unseen = [F.when(~F.coalesce(F.array_contains("_seen", r.name), F.lit(False)), F.struct(
        F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), spans(F.col("text"), r).alias("spans"))) for r in rules]
    found = new.select("blob", F.explode(F.array_compact(F.array(*unseen))).alias("_f")).select("blob", "_f.*")
    found.write.mode("append").parquet(ledger)
    return read_ledger(spark, ledger).join(F.broadcast(wanted), ["rule", "version"])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The rows stored in a ledger folder; none if the folder does not exist yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, found) of every row of docs(doc_id, text): the rules' spans as kind, start and end, in that order.

    Null texts are empty. Repeated rows give a row each; an empty table gives none.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    versions = docs.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])
    rows = scan_new(versions.select("blob", "text"), ledger, rules).dropDuplicates(["blob", "rule"])
    placed = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), order[F.col("rule")].alias("place"),
                                                     s["end"].alias("end"), F.col("rule").alias("kind")))
    by_blob = rows.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list(placed))).alias("found"))
    return versions.select("doc_id", "blob").join(by_blob, "blob").select("doc_id", "found")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and their spans with a digest."""
    found = find_secrets(read_table(spark, root, "documents"), fresh_dir(spark, "secret-ledger"))
    joined = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.name))).cast("long").alias(f"n_{r.name}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"))
