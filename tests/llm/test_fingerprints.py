"""Fingerprints against cosines worked out in plain Python, and the radius search against all pairs."""

import math
import random
from collections import Counter

import pyarrow as pa

from spatula.llm import fingerprints


def cosine(a, b):
    """The cosine of two texts' pairs of neighbouring words, each weighing 1 plus the logarithm of its count."""
    weights = [{term: 1 + math.log(n) for term, n in Counter(zip(t.split(), t.split()[1:], strict=False)).items()} for t in (a, b)]
    dot = sum(w * weights[1].get(term, 0) for term, w in weights[0].items())
    return dot / math.prod(math.sqrt(sum(w * w for w in side.values())) for side in weights)


def test_likeness_follows_the_cosine():
    rnd = random.Random(3)
    pairs = []
    for k in range(200):
        words = [f"w{rnd.randrange(400)}" for _ in range(300)]
        cut = 3 * k // 2
        pairs.append((" ".join(words), " ".join(words[:cut] + [f"v{rnd.randrange(400)}" for _ in range(300 - cut)])))
    first, second = (fingerprints.fingerprints(pa.array(side)) for side in zip(*pairs, strict=True))
    errors = [abs(x - cosine(*pair)) for x, pair in zip(fingerprints.likeness(first, second), pairs, strict=True)]
    assert sum(errors) / len(errors) < 0.12 and max(errors) < 0.5


def test_near_fingerprints_are_counted_once_each(spark, monkeypatch):
    rnd = random.Random(8)
    numbers = [rnd.getrandbits(128) for _ in range(40)]
    for _ in range(400):
        changed = rnd.choice(numbers[:8])
        for bit in rnd.sample(range(128), rnd.randint(0, 4)):
            changed ^= 1 << bit
        numbers.append(changed)
    rows = [(k, f"{x:032x}") for k, x in enumerate(numbers)] + [(-1, None)]
    distinct = set(numbers)
    expected = {k: sum(0 < (x ^ y).bit_count() <= 3 for y in distinct) for k, x in enumerate(numbers)} | {-1: 0}
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    for limit in (fingerprints.HOT_ROWS, 7):
        monkeypatch.setattr(fingerprints, "HOT_ROWS", limit)
        found = fingerprints.count_near(prints).collect()
        assert len(found) == len(rows) and {x.doc_id: x.n_near for x in found} == expected
    assert max(expected.values()) > 10
    assert fingerprints.count_near(prints.limit(0)).count() == 0
