"""Finding benchmark passages in training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.llm.joins import if_small, is_small
from spatula.session import shared_dir, table

WINDOW_WORDS = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text as written: runs of digits, letters and all non-ASCII characters."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def plain(found: Column) -> Column:
    """Words with A-Z lower-cased and all else as it is, the form in which they are compared."""
    return F.transform(found, lambda word: F.translate(word, CAPITALS, SMALL))


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Each different run of `size` words in the items, with the ids of the items that hold it.

    An item of fewer words is one window; an item without words has none.
    """
    count = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(count - size + 1, F.lit(1)))
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), plain(words(F.col("text"))).alias("words"))
        .where(count > 0)
        .select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, size))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Which words of each document lie in a passage that a benchmark item also holds.

    Returns one row per row of `docs`: doc_id, n_words, n_hit (words inside any
    occurrence of an item's window), n_items (items with an occurring window),
    items_sha256 (of their sorted ids, comma-joined), contaminated (n_hit > 0), items
    (those ids) and text_hash, which tells rows with the same doc_id apart.

    A document holds a window only if it holds the window's rarest word, so that word is
    the only one joined.  Item words are counted over all documents to find it.  The
    word's place in the window gives the one place where the window can start; it must
    fit between the document's ends, and the words there are then compared exactly.
    The join lower-cases all letters, which is cheap and finds no fewer places.

    Places are compared where the text is read, so that only what is found there has to
    be shuffled, not the texts.  That needs the windows on every executor; if they are
    too many, places are looked up first and then brought together with the texts.

    Null or empty text has no words and no hits; null item ids are left out of the ids
    but their windows still hit; rows equal in doc_id and text get equal results.

    The result is checkpointed: a filter on it would otherwise move into the comparison,
    which would then split the whole text again for every place.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.select("key", words(F.col("text")).alias("words"))
    windows = item_windows(items, size)
    vocabulary = windows.select(F.explode("window").alias("word")).select(F.lower("word").alias("word")).distinct()
    counts = rows.select(F.explode_outer("words").alias("word")).select(F.lower("word").alias("word")).join(if_small(vocabulary), "word").groupBy("word").count().checkpoint()
    rarest = (
        windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
        .withColumn("word", F.lower("word"))
        .join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("rare"), F.first("items").alias("items"))
        .where("rare.count > 0")
        .groupBy("rare.word")
        .agg(F.collect_list(F.struct("window", "items", F.col("rare.offset").alias("offset"))).alias("windows"))
    )
    lookup = lambda side, kept: (
        rows.select("key", *kept, F.posexplode_outer("words").alias("at", "word"))
        .withColumn("word", F.lower("word"))
        .join(side, "word")
        .select("key", *kept, "at", F.explode("windows").alias("w"))
        .select("key", *kept, (F.col("at") - F.col("w.offset") + 1).alias("start"), "w.window", "w.items")
        .where("start >= 1")
    )
    if is_small(rarest):
        places = lookup(F.broadcast(rarest), ["words"])
    else:
        grouped = lookup(rarest, []).groupBy("key").agg(F.collect_set(F.struct("start", "window", "items")).alias("places"))
        places = docs.join(grouped, "key").select("key", words(F.col("text")).alias("words"), "places").select("key", "words", F.inline("places"))
    # Words hold no blanks, so joined words are equal only if all words are.
    here = F.array_join(F.slice("words", F.greatest("start", F.lit(1)), F.size("window")), " ")
    held = (
        places.where(F.translate(here, CAPITALS, SMALL) == F.array_join("window", " "))
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", F.size("window").alias("size"), "items")).alias("held"))
    )
    covered = F.flatten(F.transform("held", lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1)))
    ids = F.sort_array(F.array_distinct(F.flatten(F.transform("held", lambda p: p["items"]))))
    return (
        rows.select("key", F.size("words").alias("n_words"))
        .join(held, "key", "left")
        .withColumn("held", F.coalesce("held", F.array()))
        .select("key", "n_words", F.size(F.array_distinct(covered)).alias("n_hit"), ids.alias("items"))
        .select(
            "key.doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            F.col("n_hit").cast("long").alias("n_hit"),
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            "items",
            "key.text_hash",
        )
        .checkpoint()
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of the whole `benchmark` table in the whole `documents` table."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("items", "text_hash")
