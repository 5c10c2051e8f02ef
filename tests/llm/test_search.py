"""Ranked search against scores worked out document by document on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spatula.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up(count=400):
    """Invented words of very different frequency, with ties, copies, and null, empty and very long texts."""
    rnd = random.Random(8)
    words = [f"w{k}" for k in range(300)] + ["Élan", "ÄRGER", "x_y"]
    weights = [1 / (k + 1) for k in range(len(words))]
    text = lambda n: " ".join(rnd.choices(words, weights, k=n)).replace("w1 ", "W1, ")
    docs = [(k * 3, text(rnd.choice([1, 5, 20, 200]))) for k in range(count)]
    docs += [(5001, None), (5002, ""), (5003, "--- \n"), (5004, docs[7][1]), (5005, docs[7][1]), (5006, "w5 " * 300_000)]
    items = [(k, text(12)) for k in range(12)] + [(50, None), (51, ""), (52, "never seen"), (3, docs[7][1]), (None, "w40 w40 w41")]
    return docs, items


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, best):
    found = [(key, Counter(terms(text))) for key, text in docs]
    count, total = sum(1 for _, x in found if x), sum(sum(x.values()) for _, x in found)
    holders = Counter(term for _, x in found for term in x)
    out = Counter()
    for item, text in items:
        scores = []
        for key, own in found:
            spread = 50 + 50 * sum(own.values()) * count // total
            score = 0
            for term in set(terms(text)) & set(own):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders[term] + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 20 * spread))
            if score > 0:
                scores.append((-score, key))
        out.update((item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:best], 1))
    return out


@pytest.mark.parametrize(("shard_bytes", "query_bytes"), [(16 << 20, 4 << 20), (3000, 400)])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard_bytes, query_bytes):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    docs, items = made_up()
    table = spark.createDataFrame([(*x, 1, "a") for x in docs], "doc_id long, text string, term int, score string").repartition(2)
    asked = spark.createDataFrame([(*x, 1) for x in items], "item_id int, text string, number int")
    assert Counter(map(tuple, lexical_search.search(table, asked, 10).collect())) == expected(docs, items, 10)


def test_lists_that_are_not_essential_are_read_in_part():
    class Watched(lexical_search.TermList):
        read_blocks = 0

        def read(self, blocks):
            Watched.read_blocks += len(blocks)
            return super().read(blocks)

    def term_list(docs, impacts, weight):
        docs, impacts = np.array(docs), np.array(impacts, np.uint32)
        starts = np.arange(0, len(docs), lexical_search.BLOCK)
        gaps = np.diff(docs, prepend=0)
        gaps[starts] = 0
        return Watched(weight, len(docs), int(impacts.max()), docs[starts].astype(np.uint16), np.maximum.reduceat(impacts, starts), gaps.astype(np.uint16), impacts)

    rare = term_list([10, 20, 9000], [900, 800, 700], 100)
    common = term_list(range(10_000), [5] * 10_000, 1)
    found, scores = lexical_search.best_in_shard([common, rare], 10_000, 2)
    assert dict(zip(found.tolist(), scores.tolist(), strict=True)) == {10: 90_005, 20: 80_005}
    assert Watched.read_blocks == 2


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.search(none, asked).count() == 0
    assert lexical_search.search(asked.withColumnRenamed("item_id", "doc_id"), asked.limit(0)).count() == 0
    lost = spark.createDataFrame([(None, "word one"), (2, "word two three"), (9, "no")], "doc_id long, text string")
    assert [(x.rank, x.doc_id) for x in lexical_search.search(lost, asked).orderBy("rank").collect()] == [(1, None), (2, 2)]


def test_the_least_of_the_best_is_sought_only_when_it_can_end_the_search(monkeypatch):
    documents, sought, partition = 200, [], np.partition
    monkeypatch.setattr(lexical_search.np, "partition", lambda *a: sought.append(1) or partition(*a))
    found, at = np.arange(documents), np.arange(0, documents, lexical_search.BLOCK)
    gaps = np.where(found % lexical_search.BLOCK == 0, 0, 1)
    lists = [lexical_search.TermList(1, documents, 10, at, np.full(len(at), 10), gaps, np.where(found % 7 == k, 10, 1)) for k in range(4)]
    places, scores = lexical_search.best_in_shard(lists, documents, 3)
    assert dict(zip(places.tolist(), scores.tolist(), strict=True)) == {k: 13 if k % 7 < 4 else 4 for k in places.tolist()}
    assert {k for k in range(documents) if k % 7 < 4} <= set(places.tolist())
    assert len(sought) == 2


def test_terms_are_listed_with_their_documents_and_counts():
    terms, lengths = np.array([9, 2**64 - 1, 9, 5, 9, 5], np.uint64), np.array([3, 0, 3])
    corpus = lexical_search.Corpus(2, 6)
    rows = lexical_search.shard_lists(4, terms, lengths, np.array([10, 11, 12]), corpus).to_pylist()
    assert [(x["term"], x["size"]) for x in rows] == [(5, 1), (9, 2), (-1, 1), (None, 3)]
    expected = corpus.impacts(np.array([2, 1]), np.array([3, 3])).tolist()
    assert np.frombuffer(rows[1]["impacts"], np.uint32).tolist() == expected and np.frombuffer(rows[1]["gaps"], np.uint16).tolist() == [0, 2]
    empty = lexical_search.shard_lists(4, terms[:0], np.array([0]), np.array([10]), corpus)
    assert [x["size"] for x in empty.to_pylist()] == [1]
