"""Stages of the corpus pipeline on small made-up tables, each read from files as in a run."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture
def stored(spark, tmp_path):
    def store(rows, schema=SCHEMA, name="documents"):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return spark.read.parquet(str(tmp_path / f"{name}.parquet"))

    return store


def prose(start, count):
    return [f"w{k}" for k in range(start, start + count)]


def test_copies_with_a_replaced_block_are_near_duplicates(spark, stored):
    text = prose(0, 1_000)
    rows = [(1, text), (2, text[:400] + prose(5_000, 90) + text[490:]), (3, text[:400] + prose(6_000, 150) + text[550:])]
    docs = stored([(key, " ".join(words), "aa", "s") for key, words in rows])
    assert {x.doc_id for x in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()} == {1, 3}


def test_tokens_keep_the_order_of_training(spark, stored, tmp_path):
    docs = stored([(k, " ".join(prose(k, 20 + k % 7)), "aa", f"s{k % 3}") for k in range(90)])
    corpus_pipeline.mix_in_reading_order(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    order = [x.doc_id for part in sorted((tmp_path / "mixed").glob("*.parquet")) for x in spark.read.parquet(str(part)).coalesce(1).collect()]
    found = [x.doc_id for x in corpus_pipeline.store_tokens(spark, mixed, "").orderBy("start").collect()]
    assert found == order != sorted(order)


@pytest.mark.parametrize("label", [None, "aa", "und"])
def test_only_texts_without_a_letter_have_no_language(spark, stored, label):
    docs = stored([(1, "lo mira tan", label, "s"), (2, "12 !", label, "s"), (3, None, label, "s"), (4, "\u00e9", None, "s"), (5, "", None, "s")])
    assert {x.doc_id for x in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_one_row_of_each_group_stays_whatever_its_id(spark, stored):
    texts = [" ".join(prose(1_000 * k, 30)) for k in range(4)]
    rows = [(None, texts[0]), (None, texts[0]), (5, texts[1]), (5, texts[1]), (None, texts[1]), (5, texts[2]), (7, texts[3]), (None, texts[3]), (None, None), (None, None)]
    found = corpus_pipeline.keep_one_of_similar(spark, stored([(*x, "aa", "s") for x in rows]), "").collect()
    assert sorted((x.doc_id or 0, x.text or "") for x in found) == sorted([(0, texts[0]), (5, texts[1]), (5, texts[2]), (7, texts[3]), (0, ""), (0, "")])


def test_contaminated_rows_go_whatever_their_id(spark, stored, tmp_path):
    item, clean = " ".join(prose(0, 12)), " ".join(prose(100, 12))
    stored([(1, item)], "item_id long, text string", "benchmark")
    docs = stored([(*x, "aa", "s") for x in [(None, item), (None, clean), (3, item), (3, clean), (4, None)]])
    found = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted((x.doc_id or 0, x.text or "") for x in found) == [(0, clean), (3, clean), (4, "")]
