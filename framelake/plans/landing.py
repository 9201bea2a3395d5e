"""The JSON landing zone: strict ingestion, duplicate files, reconciliation
with the log, and batch runs that append to one JSON Lines dataset.

The members of landed lines are parsed into Spark's variant type, which
keeps each member's JSON type (integer, decimal, double, string, null), so
"id is a 64-bit integer" and "message is a string" are checked exactly and
on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.operators import decoding
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import distinct_positions
from framelake.sources import tables, workspace
from framelake.sources.tables import POSITION

# Variant types a JSON integer within the signed 64-bit range parses to.
INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
JSON_WHITESPACE = "^[ \\t\\r\\n]+"
LANDED_LINE = "array<struct<id: variant, message: variant, mark: string>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Each landed line checked against (id long, message string).

    ``error`` is 'not_json' (not exactly one JSON object), 'bad_id' (member
    "id" missing, null, a string, fractional, exponent or out of range),
    'bad_message' (member "message" missing, null or not a string), or null.
    """
    line = F.col("line")
    # The parser stops at the end of the first value, so the line is followed by
    # its own hash, which it cannot contain.  Only if the hash is read as the
    # second of two elements is the line exactly one value.
    mark = F.md5(line.cast("binary"))
    wrapped = F.from_json(F.concat(F.lit("["), line, F.lit(',{"mark":"'), mark, F.lit('"}]')), LANDED_LINE, STRICT_JSON)
    is_object = (F.size(wrapped) == 2) & (F.try_element_at(wrapped, F.lit(2))["mark"] == mark) & F.regexp_replace(line, JSON_WHITESPACE, "").startswith("{")
    parsed = lines.withColumn("_doc", F.when(is_object, F.try_element_at(wrapped, F.lit(1))))
    doc = F.col("_doc")
    id_type = F.schema_of_variant(doc["id"])
    message_type = F.schema_of_variant(doc["message"])
    error = (
        F.when(doc.isNull(), F.lit("not_json"))
        .when(~F.coalesce(id_type.isin(*INTEGER_VARIANT_TYPES), F.lit(False)), F.lit("bad_id"))
        .when(~F.coalesce(message_type == "STRING", F.lit(False)), F.lit("bad_message"))
    )
    checked = parsed.withColumn("error", error)
    ok = F.col("error").isNull()
    return checked.select(
        "file_path",
        "line_no",
        F.when(ok, F.try_variant_get(doc["id"], "$", "bigint")).alias("id"),
        F.when(ok, F.try_variant_get(doc["message"], "$", "string")).alias("message"),
        "error",
    )


def ingest_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[str, str]:
    """Write valid landed records as a typed table and bad lines to a
    quarantine; returns both folders."""
    run = out_dir or workspace.new_run_dir(spark, "landing-ingest")
    checked = parse_landed_lines(tables.read_table(spark, data_dir, "json_landing")).persist()
    good, bad = workspace.sub(run, "records"), workspace.sub(run, "quarantine")
    checked.where(F.col("error").isNull()).select("file_path", "line_no", "id", "message").write.parquet(good)
    checked.where(F.col("error").isNotNull()).select("file_path", "line_no", "error").write.parquet(bad)
    checked.unpersist()
    return good, bad


def json_landing_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Read landed JSON lines against the typed schema (id long, message
    string), store valid records as a table and bad lines with a reason;
    returns both together."""
    good, bad = ingest_landing(spark, data_dir, run_dir)
    both = spark.read.parquet(good).unionByName(spark.read.parquet(bad), allowMissingColumns=True)
    return both.select("file_path", "line_no", "id", "message", "error")


def folder_of(path):
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files that repeat another file of the same folder line for line.

    Files are grouped by (folder, line count, two order-aware content
    hashes); each candidate is then compared line by line with the group's
    smallest path, so a hash collision can never report a false duplicate.
    """
    per_line = lines.select(
        "file_path",
        folder_of(F.col("file_path")).alias("folder"),
        "line_no",
        "line",
        F.xxhash64("line_no", "line").alias("_h1"),
        F.hash("line_no", "line").cast("bigint").alias("_h2"),
    )
    files = per_line.groupBy("file_path", "folder").agg(
        F.count("*").alias("n_lines"),
        F.bit_xor("_h1").alias("_h1"),
        F.sum("_h2").alias("_h2"),
    )
    group = Window.partitionBy("folder", "n_lines", "_h1", "_h2")
    files = files.withColumn("kept_file_path", F.min("file_path").over(group))
    candidates = files.where(F.col("file_path") != F.col("kept_file_path"))
    mine = per_line.select("file_path", "line_no", "line").join(
        candidates.select("file_path", "kept_file_path", "n_lines"), "file_path"
    )
    # Only files some candidate repeats are needed on the kept side.
    kept_files = candidates.select(F.col("kept_file_path").alias("file_path")).distinct()
    kept = per_line.join(kept_files, "file_path", "left_semi").select(
        F.col("file_path").alias("kept_file_path"), "line_no", F.col("line").alias("kept_line")
    )
    paired = mine.join(kept, ["kept_file_path", "line_no"], "left")
    same = paired.groupBy("file_path", "kept_file_path", "n_lines").agg(
        F.count(F.when(F.col("line") == F.col("kept_line"), 1)).alias("_equal")
    )
    return same.where(F.col("_equal") == F.col("n_lines")).select(
        "file_path", folder_of(F.col("file_path")).alias("folder"), "kept_file_path", "n_lines"
    )


def json_landing_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON files repeating another file of the same batch folder
    line for line, with the file that is kept."""
    return duplicate_files(tables.read_table(spark, data_dir, "json_landing"))


def merged_lines(lines: DataFrame) -> DataFrame:
    """Every line with its place in the one file that replaces its folder's
    files, those that repeat another one left out.

    Files follow each other by path.  Only (file, line count) rows are ordered
    within a folder; lines are numbered within their own file.
    """
    kept = lines.join(duplicate_files(lines).select("file_path"), "file_path", "left_anti")
    counts = kept.groupBy("file_path").agg(F.count("*").alias("n")).withColumn("folder", folder_of(F.col("file_path")))
    before = Window.partitionBy("folder").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file_path", "folder", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("file_path").orderBy("line_no"))
    return kept.withColumn("place", place).join(starts, "file_path").select(
        "folder", (F.col("start") + F.col("place")).alias("line_no"), "line",
        F.col("file_path").alias("source_path"), F.col("line_no").alias("source_line_no"),
    )


def compact_json_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the small landed JSON files of each batch folder into one file,
    leaving out files that a re-run wrote twice.

    The new files lie under ``files``, one folder per old one; the returned
    table, kept under ``lines``, tells where each of their lines came from."""
    run = out_dir or workspace.new_run_dir(spark, "json-compact")
    index = workspace.sub(run, "lines")
    placed = merged_lines(tables.read_table(spark, data_dir, "json_landing"))
    placed.repartition("folder").sortWithinPartitions("folder", "line_no").write.parquet(index)
    merged = spark.read.schema(placed.schema).parquet(index)
    ordered = merged.repartition("folder").sortWithinPartitions("folder", "line_no")
    ordered.select("folder", "line").write.partitionBy("folder").text(workspace.sub(run, "files"))
    return merged


def landing_counts(lines: DataFrame, env: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """Per id: valid landed records (duplicate files removed) against log
    positions that decode into the typed reader."""
    dupes = duplicate_files(lines).select("file_path")
    landed_lines = lines.join(dupes, "file_path", "left_anti")
    landed = (
        parse_landed_lines(landed_lines)
        .where(F.col("error").isNull())
        .groupBy("id")
        .agg(F.count("*").alias("landed"))
    )
    dec = decoding.decode(env, catalog, 2)
    rows = dec.df.where(dec.ok).select(*POSITION, dec.field("id").alias("id"))
    logged = distinct_positions(rows, "id").groupBy("id").agg(F.count("*").alias("logged"))
    both = landed.join(logged, "id", "full_outer")
    landed_n = F.coalesce("landed", F.lit(0)).cast("bigint")
    logged_n = F.coalesce("logged", F.lit(0)).cast("bigint")
    return both.select("id", landed_n.alias("landed"), logged_n.alias("logged"), (landed_n - logged_n).alias("diff"))


def landing_vs_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per id the landed JSON records against the decodable log
    records, to find loss or double landing."""
    from framelake.plans.decode_jobs import load_catalog

    return landing_counts(
        tables.read_table(spark, data_dir, "json_landing"), tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir)
    )


# ---------------------------------------------------------------------------
# Batch runs appending to one JSON Lines dataset.

TYPED_JSON_SCHEMA = "id bigint, message string"


def append_run(env_slice: DataFrame, catalog: SchemaCatalog, dataset: str, quarantine: str, name: str) -> None:
    """Decode one delivered slice and append its records to ``dataset``;
    earlier files are never rewritten.  Undecodable rows are appended to
    ``quarantine`` with their error name.

    ``name`` is the slice's own: repeating a run that failed, at whatever
    point, or one that did not, adds nothing twice."""
    dec = decoding.decode(env_slice, catalog, 2)
    decoded = dec.df.where(F.col("value").isNotNull()).select(
        *POSITION, dec.field("id").alias("id"), dec.field("message").alias("message"), dec.error.alias("error")
    ).persist()
    good = decoded.where(F.col("error").isNull()).select("id", "message")
    bad = decoded.where(F.col("error").isNotNull()).select(*POSITION, "error")
    workspace.land_once(decoded.sparkSession, lambda path: good.write.mode("overwrite").json(path), dataset, name)
    workspace.land_once(decoded.sparkSession, lambda path: bad.write.mode("overwrite").parquet(path), quarantine, name)
    decoded.unpersist()


def offset_slices(env: DataFrame, runs: int) -> list[DataFrame]:
    """Split the log into ``runs`` consecutive, disjoint offset ranges per
    (topic, partition), as successive batch reads of a topic would deliver.

    The ranges are plain bounds, which reach the scan: a slice reads only the row groups that hold it."""
    ends = env.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    slices = []
    for r in range(runs):
        inside = F.lit(False)
        for x in ends:
            low, high = (x["low"] + (x["high"] + 1 - x["low"]) * k // runs for k in (r, r + 1))
            inside = inside | ((F.col("topic") == x["topic"]) & (F.col("partition") == x["partition"]) & (F.col("offset") >= low) & (F.col("offset") < high))
        slices.append(env.where(inside))
    return slices


def append_json_batches(spark: SparkSession, data_dir: str, runs: int = 2, out_dir: str | None = None) -> DataFrame:
    """Decode the log in consecutive batch runs, each appending its records
    to one growing JSON Lines dataset; returns the whole dataset."""
    from framelake.plans.decode_jobs import load_catalog

    run = out_dir or workspace.new_run_dir(spark, "json-append")
    dataset, quarantine = workspace.sub(run, "records"), workspace.sub(run, "quarantine")
    catalog = load_catalog(spark, data_dir)
    for k, part in enumerate(offset_slices(tables.read_envelopes(spark, data_dir), runs)):
        append_run(part, catalog, dataset, quarantine, f"run-{k}")
    return spark.read.schema(TYPED_JSON_SCHEMA).json(dataset)


# The same results stated as DuckDB SQL (tables registered as views under their names).

JSON_LANDING_DUPLICATE_FILES_SQL = """
WITH f AS (
  SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, list(line ORDER BY line_no) AS content,
         count(*) AS n
  FROM json_landing GROUP BY file_path
)
SELECT a.file_path, a.folder, min(b.file_path) AS kept_file_path, a.n AS n_lines
FROM f a JOIN f b ON a.folder = b.folder AND a.content = b.content AND b.file_path < a.file_path
GROUP BY a.file_path, a.folder, a.n
"""
