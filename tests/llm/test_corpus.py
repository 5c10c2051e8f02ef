"""Corpus operators against plain Python on small made-up documents, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spatula.llm import decontaminate, fingerprints, language, mixing, repeats, resampling, sharding, similar, tokens, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, block string"
LOWER = str.maketrans(decontaminate.CAPITALS, decontaminate.SMALL)


def made_up(count=60, seed=4):
    """Texts in two invented languages with edited copies, a shared passage, and null, empty and repeated texts."""
    rnd = random.Random(seed)
    vocabulary = {"aa": ["lo", "mira", "tan", "sol", "é"], "bb": ["krug", "wet", "zorn", "Ulm", "pix"]}
    word = lambda lang: "".join(rnd.choices(vocabulary[lang], k=rnd.randint(1, 3)))
    passage = " ".join(word("aa") for _ in range(60))
    rows = []
    for k in range(count):
        lang = rnd.choice(["aa", "bb"])
        text = [word(lang) for _ in range(rnd.choice([1, 3, 9, 13, 40, 150]))]
        if k % 3 == 0 and rows:
            text, lang = rows[-1][1].split(" "), rows[-1][2]
            text[rnd.randrange(len(text))] = "Changed,"
        rows.append((k * 7, " ".join(text + ([passage] if k % 5 == 0 and lang == "aa" else [])), lang, rnd.choice(["s1", "s2", None])))
    rows += [(1001, None, "aa", "s1"), (1002, "", None, "s2"), (1003, " \n", "bb", None), (1004, rows[3][1], "aa", "s1"), (1005, "a" * 2000, None, "s1")]
    return [(*x, 0, "x", "y", "z") for x in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


def components(rows, percent):
    word = re.compile("[^\x20\x09-\x0d]+")
    sets = {}
    for key, text, *_ in rows:
        found = word.findall((text or "").translate(LOWER))
        sets[key] = {tuple(found[k : k + 4]) for k in range(max(1, len(found) - 3))} if found else set()
    root = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {key: (len(sets[key]), root[key]) for key in sets}


def test_similar_documents_equal_all_pairs(docs):
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in similar.similar_documents(docs).collect()}
    assert found == components(made_up(), 85)
    assert len({c for _, c in found.values()}) < len(found)


@pytest.mark.parametrize("few_windows", [True, False])
def test_contamination_equals_a_search_of_every_window(spark, docs, monkeypatch, few_windows):
    monkeypatch.setattr(decontaminate, "is_small", lambda side: few_windows)
    rows = made_up()
    items = [(1, " ".join(rows[0][1].split(" ")[-20:]).upper()), (2, rows[1][1]), (3, None), (4, "not there at all"), (None, "--")]
    found = {x.doc_id: x for x in decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda text: word.findall((text or "").translate(LOWER))
    for key, text, *_ in rows:
        own, hit, ids = split(text), set(), set()
        for item, passage in items:
            want = split(passage)
            for k in range(max(1, len(want) - 9) if want else 0):
                window = want[k : k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(str(item))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert (found[key].n_words, found[key].n_hit, found[key].items_sha256) == (len(own), len(hit), digest)


def test_texts_are_not_shuffled_to_find_contamination(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c"), (None, "a b c"), (None, "d"), (None, "d"), (2, None), (2, "")], "doc_id long, text string")
    stored, checkpoint = [], type(docs).checkpoint
    monkeypatch.setattr(type(docs), "checkpoint", lambda frame: stored.append(frame) or checkpoint(frame))
    found = decontaminate.contamination(docs, spark.createDataFrame([(7, "B c"), (None, "b C")], "item_id long, text string"))
    assert sorted((x.doc_id or 0, x.n_words, x.n_hit, x.items) for x in found.collect()) == [(0, 1, 0, []), (0, 1, 0, []), (0, 3, 2, ["7"]), (1, 3, 2, ["7"]), (2, 0, 0, []), (2, 0, 0, [])]
    join = stored[-1]._jdf.queryExecution().optimizedPlan()
    while join.nodeName() != "Join":
        join = join.children().head()
    names = [join.output().apply(k).name() for k in range(join.output().size())]
    assert names == ["key", "n_words", "key", "held"]


def test_repeats_equal_a_count_of_every_string(docs):
    texts = {key: (text or "").encode() for key, text, *_ in made_up()}
    counts = defaultdict(int)
    for text in texts.values():
        for k in range(len(text) - 399):
            counts[text[k : k + 400]] += 1
    found = {x.doc_id: x for x in repeats.remove_repeats(docs).collect()}
    for key, text in texts.items():
        gone = set()
        for k in range(len(text) - 399):
            if counts[text[k : k + 400]] > 1:
                gone.update(range(k, k + 400))
        assert bytes(found[key].kept) == bytes(x for k, x in enumerate(text) if k not in gone)
        assert found[key].n_spans == sum(k - 1 not in gone for k in gone)
    assert sum(x.n_removed for x in found.values()) > 2000


def test_token_shards_hold_what_the_tokenizer_gives(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    tokens.write_tokens(docs, path, str(tmp_path / "shards"))
    found = tokens.read_tokens(spark, str(tmp_path / "shards")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for (_, text, *_), row in zip(sorted(made_up()), found, strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32, bytes(row.ids)) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4


def test_grammar_can_be_read_from_any_position():
    ids = np.random.default_rng(1).choice([5, 6, 7, 70_000], 5_000, p=[0.5, 0.3, 0.1, 0.1]).astype(np.uint32)
    first, rules, lengths, symbols = tokens.compress(ids)
    assert len(symbols) < len(ids) / 2
    for a, b in ((0, 5_000), (17, 18), (1_234, 4_321)):
        assert (tokens.expand(first, rules, lengths, symbols.astype(np.int64), a, b) == ids[a:b]).all()


def test_grammar_leaves_no_frequent_pair():
    passage = np.random.default_rng(2).integers(0, 50_000, 700)
    for ids in (np.tile(passage, 100), np.full(20_001, 7), np.append(passage, np.tile([3, 4, 3], 5_000))):
        first, rules, lengths, symbols = tokens.compress(ids.astype(np.uint32))
        pairs = np.stack([symbols[:-1], symbols[1:]])
        assert np.unique(pairs, axis=1, return_counts=True)[1].max() < tokens.LEAST_REPEATS and lengths.max() > 500
        assert (tokens.expand(first, rules, lengths, symbols.astype(np.int64)) == ids).all()


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(made_up())
    by_source = defaultdict(list)
    for x in rows:
        assert x.taken == x.size * len(x.positions) <= 3 * x.size and all(0 <= t <= 1 for t in x.positions)
        by_source[x.target].append(x)
    assert abs(sum(by_source) - sum(x.size for x in rows)) < 1e-6
    for target, own in by_source.items():
        assert abs(sum(x.taken for x in own) - target) <= max(x.size for x in own)


def test_targets_equal_sharing_the_excess_until_no_source_is_above_its_limit(spark):
    rnd = np.random.default_rng(3)
    for n in (1, 2, 5, 40):
        sizes = {f"s{k:02}": int(x) for k, x in enumerate(10 ** rnd.uniform(0, 6, n))}
        weights = {name: 1 + k % 3 for k, name in enumerate(sorted(sizes))}
        want, rest, left = {}, set(sizes), float(sum(sizes.values()))
        while rest:
            share = {x: left * weights[x] / sum(weights[y] for y in rest) for x in rest}
            full = {x for x in rest if share[x] > 3 * sizes[x]}
            want |= {x: 3.0 * sizes[x] for x in full} if full else share
            left -= sum(3.0 * sizes[x] for x in full)
            rest = rest - full if full else set()
        found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {x.source: x.target for x in found} == pytest.approx(want)


def test_a_share_of_the_training_reads_that_share_of_the_words(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('w ', 10) as text", "if(id % 2 = 0, 'a', 'b') as source")
    found = np.sort([t for x in mixing.mix_sources(docs).collect() for t in x.positions])
    assert np.abs(found - np.linspace(0, 1, len(found))).max() < 0.005


def test_sources_follow_their_weights_over_the_training(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('w ', 10) as text", "if(id % 2 = 0, 'a', 'b') as source")
    schedules = [((0, 1), (1, 1)), ((0, 0), (0.5, 0), (0.5, 2), (1, 2))]
    order = [x.source for x in mixing.reading_order(docs, schedules=schedules).collect()]
    early, late = order[: len(order) // 4 - 10], order[len(order) // 4 + 10 :]
    assert abs(len(order) - 4000) < 5 and set(early) == {"a"} and abs(np.mean([x == "b" for x in late]) - 2 / 3) < 0.01
    assert abs(np.mean([x == "b" for x in late[:600]]) - 2 / 3) < 0.01


def test_the_mix_reads_each_source_as_planned(spark, tmp_path):
    rows = [(k % 300, "w " * 10, "a" if k < 300 else "b") for k in range(330)] + [(None, "v " * 10, "c")] * 40 + [(7, None, "c"), (7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    plan = mixing.planned_rows(docs).groupBy("source").agg({"taken": "sum"}).collect()
    words = Counter(x.source for x in mixing.reading_order(docs).collect())
    assert {x[0]: x[1] // 10 for x in plan if x[1]} == words and words["b"] == 90
    key = lambda x: (x.doc_id is None, x.doc_id, x.size, x.target, x.taken, x.positions)
    found = mixing.mixed_documents(spark, str(tmp_path)).collect()
    assert sorted(map(key, found), key=str) == sorted(map(key, mixing.mix_sources(docs).collect()), key=str)


def test_the_written_mix_holds_each_reading_in_order(spark, docs, tmp_path):
    mixing.write_mix(docs, str(tmp_path / "mix"))
    files = sorted((tmp_path / "mix" / "mixed=true").glob("*.parquet"))
    stored = [x for file in files for x in spark.read.parquet(str(file)).coalesce(1).collect()]
    assert [x.position for x in stored] == sorted(t for x in mixing.mix_sources(docs).collect() for t in x.positions)
    texts = {x[0]: x[1] for x in made_up()}
    assert all(x.row.text == texts[x.doc_id] for x in stored)
    left_out = [x.doc_id for x in spark.read.parquet(str(tmp_path / "mix" / "mixed=false")).collect()]
    assert sorted({x.doc_id for x in stored}) + sorted(left_out) == sorted(texts, key=lambda x: (x in left_out, x))


def test_resharding_fills_capacities_and_moves_least(spark, docs):
    assert sum(n for old, new, n in sharding.transfers({0: 10, 1: 2}, {0: 4, 1: 4, 2: 4}) if old != new) == 6
    placed = sharding.reshard(sharding.sized(docs).selectExpr("*", "cast(doc_id % 3 as int) as old_shard"), 4).collect()
    slots = defaultdict(list)
    for x in placed:
        slots[x.shard].append(x.slot)
    assert len(placed) == len(made_up()) and all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_fingerprints_and_radius(spark, docs):
    found = {x.doc_id: x for x in fingerprints.edited_fingerprints(docs).collect()}
    order = sorted(((key, text or "") for key, text, *_ in made_up()), reverse=True)
    for (key, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        third = len(text) // 3
        assert found[key].edited_sha256 == hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest()
    assert found[21].fingerprint == found[1004].fingerprint
    prints = sorted({x.fingerprint for x in found.values()})
    close = {(a, b) for a in prints for b in prints if a < b and (int(a, 16) ^ int(b, 16)).bit_count() <= 6}
    near = spark.createDataFrame([(f"{1 << k:032x}",) for k in range(5)] + [(x,) for x in prints], "fingerprint string")
    pairs = {(x.a, x.b) for x in fingerprints.within_radius(near, 6).collect()}
    assert close <= pairs and len(pairs) >= 10


def test_language_of_unseen_documents(spark, docs):
    model = language.train(docs)
    asked = spark.createDataFrame([(x[1], x[2]) for x in made_up(seed=9) if x[2] and x[1] and x[1].strip()], "text string, lang string")
    rows = language.identify_languages(asked, model).collect()
    assert sum(x.lang == x.lang_pred for x in rows) > 0.9 * len(rows)
    odd = language.identify_languages(spark.createDataFrame([(None,), ("12 !",)], "text string"), model)
    assert {(x.lang_pred, x.score) for x in odd.collect()} == {("und", 0.0)}


def test_resampling_prefers_the_target(docs):
    rows = {x.doc_id: x.selected for x in resampling.resample(docs, docs.where("lang = 'aa'"), 0.4).collect()}
    share = lambda lang: np.mean([rows[x[0]] for x in made_up() if x[2] == lang and len(x[1] or "") > 60])
    assert sum(rows.values()) == round(0.4 * len(rows)) and share("aa") > share("bb") + 0.3


def test_lists_are_read_as_of_the_fetch(spark):
    entries = spark.createDataFrame([("Bad.org", 10, True), ("bad.org", 20, False), ("a.ok.net", 5, True), (None, 1, True)], "domain string, changed_at long, listed boolean")
    asked = [(1, "http://x.BAD.org/p", 10), (2, "https://bad.org:8/", 20), (3, "http://notbad.org", 15), (4, "http://u@a.ok.net?q", 99), (5, None, 12), (6, "bad.org", 12), (7, "http://bad.org", None)]
    found = url_filter.judge_captures(spark.createDataFrame(asked, "page_id long, url string, fetched_at long"), entries)
    assert {x.page_id: x.listed_domain for x in found.collect()} == {1: "bad.org", 2: None, 3: None, 4: "a.ok.net", 5: None, 6: None, 7: None}


def test_empty_tables(spark, docs, tmp_path):
    empty, items = docs.where("false"), spark.createDataFrame([], "item_id long, text string")
    model = language.train(empty)
    tokens.write_tokens(empty, os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE), str(tmp_path / "none"))
    results = [
        similar.similar_documents(empty), decontaminate.contamination(empty, items), repeats.remove_repeats(empty), mixing.mix_sources(empty), mixing.reading_order(empty),
        sharding.reshard(sharding.sized(empty).selectExpr("*", "0 as old_shard")), fingerprints.edited_fingerprints(empty), language.identify_languages(empty, model),
        resampling.resample(empty, empty), tokens.read_tokens(spark, str(tmp_path / "none")),
    ]
    assert [x.count() for x in results] == [0] * len(results)
    assert decontaminate.contamination(docs, items).where("contaminated").count() == 0


def test_different_texts_with_one_hash_survive(spark, monkeypatch):
    """Hashes made equal for the test; a planted passage is still found where texts can be told apart."""
    rnd = random.Random(3)
    passage, *texts = (" ".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=300)) for _ in range(5))
    rows = [(1, texts[0]), (2, texts[1]), (3, texts[2] + passage), (4, passage + texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {x.doc_id: x.n_removed for x in repeats.remove_repeats(docs).collect()}
    assert found == {1: 0, 2: 0, 3: len(passage), 4: len(passage)}
    monkeypatch.setattr(repeats, "text_hash", lambda text: repeats.F.length(text).cast("long"))
    found = {x.doc_id: bytes(x.kept).decode() for x in repeats.remove_repeats(docs).collect()}
    assert found == dict(rows)


def test_numeric_signs_are_no_letters(spark):
    rows = [(1, "ein Haus", "de", 0), (2, "a house", "en", 0), (3, "½ ² Ⅷ ٣ 12", None, 5), (4, None, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found int")
    got = {x.doc_id: (x.lang_pred, x.found) for x in language.identify_languages(docs, language.train(docs)).collect()}
    assert got == {1: ("de", 0), 2: ("en", 0), 3: ("und", 5), 4: ("und", 6)}
