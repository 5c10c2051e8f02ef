"""From raw documents to token shards: five stages, each written and read back before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.llm import decontaminate, language, mixing, similar, tokens
from spatula.session import new_run_dir, table

SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    Without any labelled document no language can be told, and every text with a letter stays.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(language.has_letter("text"))
    return docs.where(language.predictor(spark, model)("text")["score"] > 0)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.

    Rows are told apart by their place in the files of `docs`, so that those without an
    id or with the same one count as well; they are kept only if no other row has a smaller id.
    """
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_metadata.file_path", "_metadata.row_index")
    groups = similar.similar_documents(docs.select(place.alias("doc_id"), "text"), SIMILAR_PERCENT, SHINGLE_WORDS)
    dropped = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("row_place"))
    return docs.withColumn("row_place", place).join(dropped, "row_place", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.contamination(docs, table(spark, folder, "benchmark")).where("contaminated")
    found = found.select(F.struct("doc_id", "text_hash").alias("row_key")).distinct()
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return docs.withColumn("row_key", key).join(found, "row_key", "left_anti").select(docs.columns)


def mix_in_reading_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in the order of training."""
    return mixing.reading_order(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token shards in the order in which `docs` is stored, which is that of training, and list the documents in them."""
    return tokens.stored_tokens(docs, order=["_metadata.file_name", "_metadata.row_index"])


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("mixing", mix_in_reading_order),
    ("tokens", store_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    path = new_run_dir(spark, "corpus")
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
