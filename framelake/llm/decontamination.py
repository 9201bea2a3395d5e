"""Benchmark decontamination with a positional inverted index.

The index stores where each word of the test items stands in the training
documents.  A phrase is found by intersecting offset-adjusted lists: a document
word at p that equals item word j points to the item starting at p - j, and
an occurrence is a run of consecutive item words that point to the same start.
Only starts to which the rarest words of some window point are looked at
further, so the long lists of common words are read for few starts.

All of it is DataFrame code that Spark runs without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.llm.store import save
from framelake.sources.tables import read_table

#: Consecutive item words that make a match.
WINDOW = 13
#: How many of a window's words, the rarest, must point to a start before the others are looked up.
RAREST = 3
#: A document is contaminated if at least one in this many of its words is hit.
HIT_SHARE = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS), "")


def item_words(items: DataFrame) -> DataFrame:
    """(item_id, item_words, place, word): every word of every item.  Repeated items count once."""
    words = items.select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("words")).distinct()
    return words.select("item_id", F.size("words").alias("item_words"), F.posexplode("words").alias("place", "word"))


def build_index(docs: DataFrame, vocabulary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(terms, postings) of the words of ``vocabulary`` in ``docs``.

    terms: (term, word).  postings: (term, doc_id, position).  Term 0 is the
    empty word, an end mark that stands once in each document with a doc_id, at
    the position that is its number of words.
    """
    marked = vocabulary.select("word").where("word != ''").distinct()
    # Numbered by hash, so that no task has to see all words.
    terms = save(marked.select(F.xxhash64("word").alias("term"), "word").unionByName(docs.sparkSession.range(1).select(F.col("id").alias("term"), F.lit("").alias("word"))), "terms")
    words = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.posexplode(F.array_append(words_of(F.col("text")), F.lit(""))).alias("position", "word"))
    return terms, save(words.join(terms, "word").select("term", "doc_id", "position"), "postings")


def phrase_matches(terms: DataFrame, postings: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, item_id, position): document words in an occurrence of ``window`` consecutive words of an item.

    ``items`` comes from :func:`item_words`.  Of an item with fewer words, all
    must occur.
    """
    counts = postings.where("term != 0").groupBy("term").agg(F.count(F.lit(1)).alias("listed"))
    known = save(items.join(terms, "word").join(counts, "term", "left").select("item_id", "item_words", "place", "term", F.coalesce("listed", F.lit(0)).alias("listed")), "item-terms")

    needed = F.least(F.lit(window), F.col("item_words"))
    starts = known.select("item_id", "place", "term", "listed", needed.alias("needed"), F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - needed + 1), F.least(F.col("place"), F.col("item_words") - needed))).alias("start"))
    of_window = Window.partitionBy("item_id", "start")
    rank = F.row_number().over(of_window.orderBy("listed", "place"))
    rarest = starts.withColumn("least", F.min("listed").over(of_window)).withColumn("rank", rank).where((F.col("least") > 0) & (F.col("rank") <= RAREST))
    seeds = save(rarest.select("item_id", "place", "term", F.least("needed", F.lit(RAREST)).alias("seeds")).distinct(), "seeds")

    start = (F.col("position") - F.col("place")).alias("start")
    pointed = postings.join(seeds, "term").groupBy("doc_id", "item_id", start).agg(F.count(F.lit(1)).alias("n"), F.max("seeds").alias("seeds")).where("n >= seeds")
    expected = pointed.select("doc_id", "item_id", "start").join(known, "item_id").withColumn("position", F.col("start") + F.col("place"))
    found = expected.join(postings, ["doc_id", "term", "position"])
    line = Window.partitionBy("doc_id", "item_id", "start")
    # A row that comes twice has each place twice, which must neither part a run nor lengthen it.
    runs = found.withColumn("run", F.col("place") - F.dense_rank().over(line.orderBy("place")))
    run = line.partitionBy("doc_id", "item_id", "start", "run")
    long = runs.withColumn("length", F.max("place").over(run) - F.min("place").over(run) + 1).where(F.col("length") >= needed)
    return long.select("doc_id", "item_id", "position").distinct()


def near_matches(terms: DataFrame, postings: DataFrame, items: DataFrame, distance: int) -> DataFrame:
    """(doc_id, item_id, position): places of an item's rarest word with all its other words, in any order, at most ``distance`` words away."""
    listed = postings.groupBy("term").agg(F.count(F.lit(1)).alias("listed"))
    wanted = items.join(terms, "word", "left").join(listed, "term", "left").groupBy("item_id", "term").agg(F.max(F.coalesce("listed", F.lit(0))).alias("listed"))
    wanted = wanted.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy("listed", "term"))).withColumn("words", F.count(F.lit(1)).over(Window.partitionBy("item_id")))
    rarest = wanted.where("rank = 1").join(postings, "term").select("item_id", "words", "doc_id", F.col("position").alias("at"))
    others = wanted.where("rank > 1").select("item_id", "term")
    close = rarest.join(others, "item_id", "left").join(postings, ["doc_id", "term"], "left").where(F.col("term").isNull() | (F.abs(F.col("position") - F.col("at")) <= distance))
    met = close.groupBy("doc_id", "item_id", "at", "words").agg(F.count_distinct("term").alias("met")).where("met = words - 1")
    return met.select("doc_id", "item_id", F.col("at").alias("position"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for each doc_id of ``docs``.

    Without items nothing is hit.  Items without words never match, and rows
    without a doc_id are left out.
    """
    words = save(item_words(items), "item-words")
    terms, postings = build_index(docs, words)
    matches = phrase_matches(terms, postings, words)
    hits = matches.groupBy("doc_id", "position").agg(F.collect_set("item_id").alias("items"))
    hits = hits.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    sizes = postings.where("term = 0").groupBy("doc_id").agg(F.max("position").cast("bigint").alias("n_words"))
    joined = sizes.join(hits, "doc_id", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("bigint")).withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
