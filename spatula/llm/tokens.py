"""Token ids of whole texts, stored in grammar-compressed shards that can be read from any position."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spatula.llm.text import byte_chunks, run_hashes
from spatula.session import new_run_dir, share_with_workers, table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
REMEMBERED_PIECES = 1_000_000
BLOCK_TOKENS = 1 << 20
CHUNK = 1 << 19
SHARD_BYTES = 32 << 20
PAIRS_PER_ROUND = 2_048
LEAST_REPEATS = 32
PAIR_SLOTS = 16
"""Pairs are counted in a table of two to this power slots."""

OPENS_PIECE = np.zeros(256, bool)
OPENS_PIECE[0x21:0x7F] = OPENS_PIECE[0xC3:0xCA] = True
"""First bytes of characters that are surely no white space: a space before one starts a new piece."""
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
ENDS_WORD = ~LETTER
ENDS_WORD[0x80:] = False
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = True

BLOCK_SCHEMA = "shard int, block int, tokens long, doc_ids array<{id}>, doc_tokens array<long>, first_rule long, rules binary, lengths binary, symbols binary"


class Encoder:
    """A byte-level BPE tokenizer that encodes each different piece of text once.

    Such a vocabulary never merges across a space that a visible character follows, from
    an ASCII letter to another ASCII character, or past a single line break between
    visible characters.  Texts are cut there, pieces are told apart by 64-bit hashes, and
    only pieces not seen before go to the tokenizer, in one string with a special token
    between them.  No piece can hold a special token, since these are cut after their
    last letter; a text that spells one out is encoded as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [x.content.encode() for x in special.values()]
        self.between, self.between_id = self.special[0], next(iter(special))
        self.forget()

    def forget(self) -> None:
        """Start with no known pieces: sorted hashes, and where in `ids` the ids of each piece lie."""
        self.hashes = np.empty(0, np.uint64)
        self.first, self.size = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Encode new pieces and remember them under their hashes, which are sorted."""
        joined = self.between.join([*pieces, b""]).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ids == self.between_id)
        first = np.append(0, ends[:-1] + 1)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, first + len(self.ids))
        self.size = np.insert(self.size, at, ends - first)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them for the whole text."""
        if not len(data):
            return [np.empty(0, np.uint32)] * (len(starts) - 1)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 0x20) & OPENS_PIECE[data[1:]]
        cut[1:-1] |= LETTER[data[:-1]] & ENDS_WORD[data[1:]]
        cut[2:-1] |= VISIBLE[data[:-2]] & (data[1:-1] == 0x0A) & OPENS_PIECE[data[2:]]
        cut[starts] = True
        begins = np.flatnonzero(cut[:-1])
        hashes, where, which = np.unique(run_hashes(data, begins), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_PIECES:
            self.forget()
        raw, ends = data.tobytes(), np.append(begins[1:], len(data))
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            self.learn(hashes[new], [raw[a:b] for a, b in zip(begins[where[new]].tolist(), ends[where[new]].tolist(), strict=True)])
        piece = np.searchsorted(self.hashes, hashes)[which]
        size = self.size[piece]
        done = np.cumsum(size)
        ids = self.ids[np.repeat(self.first[piece] - done + size, size) + np.arange(done[-1])]
        texts = np.split(ids, np.append(0, done)[np.searchsorted(begins, starts[1:-1])])
        if any(x in raw for x in self.special):
            for k, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                if any(x in raw[a:b] for x in self.special):
                    texts[k] = np.array(self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids, np.uint32)
        return texts


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later tasks find the pieces of earlier ones.

    Every core has a task of its own, so the tokenizer starts no further threads.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def gather(flat: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Join the runs `which` of `flat`, whose runs have these lengths."""
    size = lengths[which]
    shift = (np.cumsum(lengths) - lengths)[which] - (np.cumsum(size) - size)
    return flat[np.repeat(shift, size) + np.arange(size.sum())]


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: replace frequent pairs of ids by new ids until no pair occurs LEAST_REPEATS times.

    Returns the first new id, the rules (a pair for each new id), how many ids each new
    one stands for, and the remaining symbols.  Each round replaces its most frequent
    pairs at once; of two that overlap the more frequent one wins.  A pair that is rare
    once stays rare, so later rounds count only frequent pairs and those with a new id.
    """
    symbols = ids.astype(np.uint32)
    first = new = int(ids.max(initial=0)) + 1
    rules = [np.empty((0, 2), np.int64)]
    open_pairs = np.ones(len(symbols), bool)
    while True:
        where = np.flatnonzero(open_pairs[:-1])
        pairs = (symbols[where].astype(np.uint64) << np.uint64(32)) | symbols[where + 1]
        slot = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_SLOTS)).astype(np.int64)
        maybe = np.bincount(slot, minlength=1 << PAIR_SLOTS)[slot] >= LEAST_REPEATS
        where = where[maybe]
        found, which, counts = np.unique(pairs[maybe], return_inverse=True, return_counts=True)
        best = np.argsort(-counts, kind="stable")[:PAIRS_PER_ROUND]
        best = best[counts[best] >= LEAST_REPEATS]
        if not len(best):
            break
        order = np.full(len(found), len(best), np.int32)
        order[best] = np.arange(len(best))
        rank = np.full(len(symbols) + 1, len(best), np.int32)
        rank[where + 1] = order[which]
        at = where[(order[which] < len(best)) & (rank[where + 1] <= rank[where]) & (rank[where + 1] <= rank[where + 2])]
        runs = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
        open_pairs[:] = False
        open_pairs[where[counts[which] >= LEAST_REPEATS]] = True
        symbols[at] = new + rank[at + 1]
        open_pairs[at] = open_pairs[np.maximum(at - 1, 0)] = True
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, open_pairs = symbols[kept], open_pairs[kept]
        rules.append(np.stack([found[best] >> np.uint64(32), found[best] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.int64))
        new += len(best)
    pairs = np.concatenate(rules)
    lengths = [1] * len(pairs)
    for k, (a, b) in enumerate(pairs.tolist()):
        lengths[k] = (lengths[a - first] if a >= first else 1) + (lengths[b - first] if b >= first else 1)
    return first, pairs, np.array(lengths, np.int64), symbols


def expand(first: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from `start` to `stop`, expanding only the symbols that cover them."""
    size = np.ones(len(symbols), np.int64)
    size[symbols >= first] = lengths[symbols[symbols >= first] - first]
    ends = np.cumsum(size)
    stop = int(ends[-1] if len(ends) else 0) if stop is None else stop
    a, b = np.searchsorted(ends, [start, stop - 1], "right")
    full: list[list[int]] = []
    for left, right in rules.tolist():
        full.append((full[left - first] if left >= first else [left]) + (full[right - first] if right >= first else [right]))
    flat = np.concatenate([np.arange(first, dtype=np.uint32), np.fromiter(chain.from_iterable(full), np.uint32, lengths.sum())])
    ids = gather(flat, np.concatenate([np.ones(first, np.int64), lengths]), symbols[a : b + 1])
    skipped = int(ends[a - 1]) if a else 0
    return ids[start - skipped : stop - skipped]


def symbol_type(first: int, rules: np.ndarray) -> str:
    """Symbols are little-endian unsigned integers of 16 bits if all ids and rules fit, else of 32."""
    return "<u2" if first + len(rules) <= 1 << 16 else "<u4"


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID, order: Sequence[str] = ("doc_id",)) -> None:
    """Encode whole texts and write their ids to token shards at `path`, in ascending order of the columns `order`.

    Every text, null counting as empty, is followed by `end_id`.  Rows that are equal in
    `order` are ordered by a hash of the text; nulls come first.  A shard is one Parquet file of blocks, one
    per row, of about BLOCK_TOKENS ids in whole documents: the documents' ids and token
    counts, and the ids as a Re-Pair grammar (rules, their expansion lengths, symbols;
    see `symbol_type`).  Blocks can be decoded on their own and from any position.
    """
    share_with_workers()
    shards = int(docs.select(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES + 1
    schema = BLOCK_SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, block = encoder(tokenizer_file).encode, TaskContext.get().partitionId(), 0
        names, texts, total = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            first, rules, lengths, symbols = compress(ids)
            columns = [shard, block, len(ids), names, [len(x) for x in texts], first, rules.astype("<u4").tobytes(), lengths.astype("<u4").tobytes(), symbols.astype(symbol_type(first, rules)).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(columns, kinds, strict=True)], [x.split(" ")[0] for x in schema.split(", ")])

        for batch in batches:
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(batch["doc_id"].type), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            for at, data, starts in byte_chunks(batch["text"], CHUNK):
                for name, ids in zip(batch["doc_id"].slice(at, len(starts) - 1).to_pylist(), encode(data, starts), strict=True):
                    names.append(name)
                    texts.append(np.append(ids, np.uint32(end_id)))
                    total += len(texts[-1])
                    if total >= BLOCK_TOKENS:
                        yield row()
                        names, texts, total, block = [], [], 0, block + 1
        if texts:
            yield row()

    keys = {f"key_{k}": column for k, column in enumerate([*map(F.col, order), F.xxhash64("text")])}
    ordered = docs.select("doc_id", "text", *(column.alias(key) for key, column in keys.items())).repartitionByRange(shards, *keys).sortWithinPartitions(*keys)
    ordered.select("doc_id", "text").mapInArrow(run, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of token shards: doc_id, start (ids before it in all shards), n_tokens, ids_crc32 and ids.

    ids_crc32 is the checksum of the ids as little-endian unsigned 32-bit integers, and
    `ids` holds those bytes; without `with_ids` that column is left out.
    """
    share_with_workers()
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("tokens").alias("all"))
    shards = shards.select("shard", (F.sum("all").over(Window.orderBy("shard")) - F.col("all")).alias("shard_start"))
    within = F.sum("tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("tokens")
    places = blocks.select("shard", "block", within.alias("block_start")).join(shards, "shard")
    places = places.select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                read = lambda name: batch[name][k].as_py()
                rules = np.frombuffer(read("rules"), "<u4").astype(np.int64).reshape(-1, 2)
                lengths = np.frombuffer(read("lengths"), "<u4").astype(np.int64)
                symbols = np.frombuffer(read("symbols"), symbol_type(read("first_rule"), rules)).astype(np.int64)
                ids = expand(read("first_rule"), rules, lengths, symbols).astype("<u4")
                counts = batch["doc_tokens"][k].values.to_numpy()
                ends = np.cumsum(counts)
                texts = [ids[a:b].tobytes() for a, b in zip(ends - counts, ends, strict=True)]
                checks = pa.array([zlib.crc32(x) for x in texts], pa.int64())
                columns = {"doc_id": batch["doc_ids"][k].values, "start": read("start") + ends - counts, "n_tokens": counts, "ids_crc32": checks}
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(texts, pa.binary())} if with_ids else {}))

    doc_id = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.join(places, ["shard", "block"]).mapInArrow(run, f"doc_id {doc_id}, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)


def tokenize_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all of `documents` as token shards to a new run folder and describe what the files hold."""
    return stored_tokens(table(spark, folder, "documents"), tokenizer_file)


def stored_tokens(docs: DataFrame, tokenizer_file: str | None = None, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """`docs` written as token shards to a new run folder and described from the files; the tokenizer's folder is in TOKENIZER_DIR."""
    path = new_run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path, order=order)
    return read_tokens(docs.sparkSession, path, with_ids=False)
