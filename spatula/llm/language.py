"""Language identification by known words first, and character n-grams for words never seen."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spatula.session import share_with_workers, table

TRAINING_DOCUMENTS = 20_000
"""About how many labelled documents, at most, the word counts are taken from."""
WORDS_PER_LANGUAGE = 20_000
"""How many of the commonest words of a language the model keeps."""
LONGEST_GRAM = 4
UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
"""Runs of letters, and of numeric signs such as fractions and Roman numbers, which `count_words` takes out."""
REMEMBERED_WORDS = 50_000


def count_words(texts: Iterator[str | None]) -> Counter:
    """How often each word, a run of letters in lower case, occurs."""
    counts: Counter = Counter()
    for text in texts:
        counts.update(map(itemgetter(0), WORD.finditer((text or "").lower())))
    for word in [word for word in counts if not word.isalpha()]:
        n = counts.pop(word)
        for part in "".join(x if x.isalpha() else " " for x in word).split():
            counts[part] += n
    return counts


class LanguageModel:
    """Log frequencies of words and of their character n-grams in each language.

    A known word scores by its frequency per language.  An unseen word scores by the
    mean of its known n-grams of the longest length that has any, from LONGEST_GRAM
    characters down to one; without any it says nothing.
    """

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        grams: list[dict[str, dict[str, int]]] = [{x: defaultdict(int) for x in counts} for _ in range(LONGEST_GRAM)]
        for language, words in counts.items():
            for word, n in words.items():
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in cut(word, size):
                        grams[size - 1][language][gram] += n
        tables = [self.log_shares(x) for x in (counts, *reversed(grams))]
        self.rows, first = [], 0
        for row_of, scores in tables:
            self.rows.append({key: first + row for key, row in row_of.items()})
            first += len(scores)
        self.scores = np.concatenate([*(scores for _, scores in tables), np.zeros((1, len(counts)), np.float32)])

    def log_shares(self, counts: dict[str, dict[str, int]]) -> tuple[dict[str, int], np.ndarray]:
        """A row for each key and a column for each language; a key unknown to one counts as half an occurrence there."""
        known = sorted(set().union(*counts.values()))
        shares = np.array([[counts[x].get(key, 0.5) for x in self.languages] for key in known], np.float32)
        totals = np.array([sum(counts[x].values()) + 1 for x in self.languages], np.float32)
        return {key: row for row, key in enumerate(known)}, np.log(shares.reshape(len(known), len(counts)) / totals)

    def rows_of(self, word: str) -> list[int]:
        """The rows of `scores` whose mean is the word's score; the last row is for a word that says nothing."""
        words, *grams = self.rows
        if word in words:
            return [words[word]]
        for size, row_of in zip(range(LONGEST_GRAM, 0, -1), grams, strict=True):
            if rows := [row_of[gram] for gram in cut(word, size) if gram in row_of]:
                return rows
        return [len(self.scores) - 1]

    def score_words(self, words: list[str]) -> np.ndarray:
        """A row of scores for each word."""
        rows = [self.rows_of(word) for word in words]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        flat = np.fromiter(chain.from_iterable(rows), np.int64, sizes.sum())
        return np.add.reduceat(self.scores[flat], np.cumsum(sizes) - sizes) / sizes[:, None].astype(np.float32)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """The likeliest language of each text and its share among all languages, at the mean score per word."""
        remembered: dict[str, int] = {}
        scores = np.empty((0, len(self.languages)), np.float32)
        found = []
        for text in texts:
            counts = count_words([text])
            if not counts or not self.languages:
                found.append((UNDETERMINED, 0.0))
                continue
            if len(remembered) > REMEMBERED_WORDS:
                remembered.clear()
            new = [word for word in counts if word not in remembered]
            if new:
                first = len(remembered)
                remembered.update(zip(new, range(first, first + len(new)), strict=True))
                if len(scores) < len(remembered):
                    scores = np.concatenate([scores[:first], np.empty((2 * len(remembered), len(self.languages)), np.float32)])
                scores[first : len(remembered)] = self.score_words(new)
            n = np.fromiter(counts.values(), np.float32, len(counts))
            mean = n @ scores[np.fromiter(map(remembered.__getitem__, counts), np.int64, len(counts))] / n.sum()
            share = np.exp(mean - mean.max())
            best = int(share.argmax())
            found.append((self.languages[best], float(share[best] / share.sum())))
        return pd.DataFrame(found, columns=["lang_pred", "score"])


def cut(word: str, size: int) -> list[str]:
    """The n-grams of a word with its ends marked."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[k : k + size] for k in range(len(marked) - size + 1)]


def train(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, words: int = WORDS_PER_LANGUAGE) -> LanguageModel:
    """Learn from `text` and `lang` of `docs`; rows without either teach nothing.

    Words are counted on the executors.  If more than `documents` rows have a label, a
    share of them chosen by doc_id is used, so that the model keeps its size.
    """
    share_with_workers()
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    total = labelled.select("lang").count()
    if total > documents:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 62)) < (documents << 62) // total)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for language, rows in frame.groupby("lang"):
                if counts := count_words(rows["text"]):
                    yield pd.DataFrame({"lang": language, "word": list(counts), "n": list(counts.values())})

    counts = labelled.select("lang", "text").mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    model: dict[str, dict[str, int]] = defaultdict(dict)
    for language, word, n in counts.withColumn("rank", rank).where(F.col("rank") <= words).select("lang", "word", "n").toLocalIterator():
        model[language][word] = n
    return LanguageModel(model)


def predictor(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function from text to struct<lang_pred: string, score: double>."""
    share_with_workers()
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return predict


def has_letter(text: Column | str) -> Column:
    """Whether a text has a word that a language could be told from; null has none."""
    share_with_workers()

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, x or "")) for x in texts], dtype=bool)

    return found(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with `lang_pred` and `score` (0 to 1) from the text alone; columns of those names are replaced.

    Null text and text without a letter get `und` and score 0, as does every text if the
    model saw no labelled row.
    """
    found = predictor(docs.sparkSession, model)("text")
    names = [name for name in docs.columns if name not in ("lang_pred", "score")]
    both = docs.select(F.struct(*names).alias("row"), found.alias("found"))
    return both.select("row.*", "found.lang_pred", "found.score")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, for measuring accuracy: a fifth of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of `documents`, learnt from the rows that are not held out."""
    docs = table(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
