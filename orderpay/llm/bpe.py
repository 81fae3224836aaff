"""Byte-level BPE encoding by a global shuffle of distinct words, and decoding.

The corpus is cut into blocks of documents.  A block keeps each document as
positions in the block's list of distinct words.  Words are shuffled by hash,
so that all blocks' copies of a word meet in one task, which encodes it once.
The ids go back to the blocks, where documents are put together by position.
Rows carry many words each, so far less is shuffled than one row per word.

Token ids are held as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# The Unicode white space that the pattern's \s stands for.
SPACES = ("\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b)))
          + "\u2028\u2029\u202f\u205f\u3000")
_SPACED_WORD = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
_PLAIN = tuple(s + " " for s in SPACES if s.isascii())
_OTHER = tuple(s + " " for s in SPACES if not s.isascii())

BLOCK_WORDS, BLOCK_DISTINCT = 1_500_000, 200_000
SHARD_BYTES = 16 << 20
SEPARATOR = b"\xff"  # no UTF-8 text contains this byte


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The rank file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@cache
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def load_encoder(path: str) -> Callable[[str], list[int]]:
    """The function from a text to its ids, without special tokens."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(path),
                             special_tokens={}).encode_ordinary


def spaced_words(text: str) -> list[str]:
    """Cut ``text`` before white space that follows something else.

    No match of the split pattern runs across such a cut, so the parts can be
    encoded one by one.  Most texts hold single spaces only, which is the fast way.
    """
    if "\0" in text or any(s in text for s in _PLAIN) or (
            not text.isascii() and any(s in text for s in _OTHER)):
        return _SPACED_WORD.findall(text)
    # A space at the start has nothing before it to be cut from.
    return text.replace(" ", "\0 ").removeprefix("\0").split("\0") if text else []


class _Codes(dict):
    """Numbers words in the order in which they first come up."""

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        return code


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed by byte plane, as the upper bytes are mostly zero."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _split_blocks(shards: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per block one row with its documents (shard -1) and one per word shard with its words.

    The ``n``-th word of shard ``s`` has the code ``n * shards + s``.  Words keep
    the order in which they came up, so frequent ones have small codes.
    """
    def block_rows(block: int, ids: list, coded: list[np.ndarray], words: _Codes) -> pd.DataFrame:
        members: list[list[bytes]] = [[] for _ in range(shards)]
        codes = np.empty(len(words), np.int32)
        for i, word in enumerate(words):
            spelled = word.encode()
            shard = zlib.crc32(spelled) % shards
            codes[i] = len(members[shard]) * shards + shard
            members[shard].append(spelled)
        there = [s for s in range(shards) if members[s]]
        name = blake2b(f"{block}:".encode() + SEPARATOR.join(map(str.encode, words)), digest_size=8)
        block = int.from_bytes(name.digest(), "little", signed=True)
        return pd.DataFrame({
            "block": block, "shard": [-1, *there],
            "ids": [ids, *[None] * len(there)],
            "counts": [[len(c) for c in coded], *[None] * len(there)],
            "body": [_pack(codes[np.concatenate(coded)]),
                     *(zlib.compress(SEPARATOR.join(members[s]), 1) for s in there)],
        })

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        ids, coded, words, total = [], [], _Codes(), 0
        for batch in batches:
            for id, text in zip(batch["id"], batch["text"], strict=True):
                parts = spaced_words(text or "")
                ids.append(id)
                coded.append(np.fromiter(map(words.__getitem__, parts), np.int32, len(parts)))
                total += len(parts)
                if total > BLOCK_WORDS or len(words) > BLOCK_DISTINCT or len(ids) >= 100_000:
                    yield block_rows(number, ids, coded, words)
                    number += 1
                    ids, coded, words, total = [], [], _Codes(), 0
        if ids:
            yield block_rows(number, ids, coded, words)

    return split


def _encode_words(path: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Replace the words of each row, which come sorted by shard, with the lengths and the ids."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to_ids = load_encoder(path)
        known: dict[bytes, list[int]] = {}
        current = None
        for batch in batches:
            for block, shard, body in batch.itertuples(index=False):
                if shard != current:
                    current, known = shard, {}
                found = []
                for word in zlib.decompress(body).split(SEPARATOR):
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = to_ids(word.decode())
                    found.append(ids)
                lengths = np.fromiter(map(len, found), "<u4", len(found))
                flat = np.fromiter((i for ids in found for i in ids), "<u4", int(lengths.sum()))
                head = np.array([len(found)], "<u4")
                yield pd.DataFrame({"block": [block], "shard": [shard], "body": [
                    _pack(np.concatenate([head, lengths, flat]))]})

    return encode


def _lookup(parts: list[tuple[int, np.ndarray]], shards: int) -> tuple[np.ndarray, ...]:
    """By code, the length and start of each word's ids; and the ids of all words."""
    most = max((int(p[0]) for _, p in parts), default=0)
    lengths, starts = np.zeros((2, most * shards), np.int32)
    ids, end = [np.empty(0, "<u4")], 0
    for shard, part in parts:
        size = part[1:part[0] + 1]
        ids.append(part[part[0] + 1:])
        lengths[shard::shards][:len(size)] = size
        starts[shard::shards][:len(size)] = end + np.cumsum(size) - size
        end += len(ids[-1])
    return lengths, starts, np.concatenate(ids)


def _reassemble(shards: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Documents of each block from its rows, which come sorted by block and shard."""
    def documents(docs: tuple, parts: list[tuple[int, np.ndarray]]) -> Iterator[pd.DataFrame]:
        lengths, starts, flat = _lookup(parts, shards)
        ids, counts, codes = docs
        ends = np.cumsum(counts)
        for first in range(0, len(ids), 500):
            packed = []
            for n, end in zip(counts[first:first + 500], ends[first:first + 500], strict=True):
                own = codes[end - n:end]
                size = lengths[own]
                if not size.all():
                    raise ValueError("the documents came in another order when read again; "
                                     "write them to a table first")
                ahead = np.cumsum(size)
                total = int(ahead[-1]) if n else 0
                packed.append(flat[np.repeat(starts[own] - ahead + size, size)
                                   + np.arange(total)].tobytes())
            yield pd.DataFrame({"id": ids[first:first + 500], "token_ids": packed})

    def reassemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, docs, parts = None, None, []
        for batch in batches:
            for block, shard, ids, counts, body in batch.itertuples(index=False):
                if block != current:
                    if docs:
                        yield from documents(docs, parts)
                    current, docs, parts = block, None, []
                if shard < 0:
                    docs = (list(ids), np.asarray(counts, np.int64), _unpack(body))
                else:
                    parts.append((shard, _unpack(body)))
        if docs:
            yield from documents(docs, parts)

    return reassemble


def word_shards(docs: DataFrame, text: str) -> int:
    """One word shard for each ``SHARD_BYTES`` of text, and for each shuffle partition at least.

    So however many of the words are distinct, those of a shard fit in a task.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, -(-size // SHARD_BYTES))


def encode(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
           tokenizer_dir: str | None = None) -> DataFrame:
    """``id`` and ``token_ids`` (binary) of each row, without special tokens.

    A null text counts as empty and has no ids.  Ids may be null or repeat;
    each input row gives one output row.  Other columns are left out.

    ``docs`` is read three times, for its size, for the words and for the documents, and
    must give its rows in the same order, as a table does.  A block is named by
    its words, so a different order fails the job and never mixes texts up.
    """
    path = ranks_path(tokenizer_dir)
    kind = docs.schema[id].dataType
    shards = word_shards(docs, text)
    schema = StructType.fromDDL("block long, shard int, ids array<long>, counts array<int>, "
                                "body binary")
    schema.fields[2] = StructField("ids", ArrayType(kind))
    blocks = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).mapInPandas(
        _split_blocks(shards), schema)
    encoded = (
        blocks.where("shard >= 0").select("block", "shard", "body")
        .repartition(shards, "shard").sortWithinPartitions("shard")
        .mapInPandas(_encode_words(path), "block long, shard int, body binary")
    )
    result = StructType([StructField("id", kind), *StructType.fromDDL("token_ids binary")])
    return (
        blocks.where("shard < 0").unionByName(encoded, allowMissingColumns=True)
        .repartition("block").sortWithinPartitions("block", "shard")
        .mapInPandas(_reassemble(shards), result)
        .select(F.col("id").alias(id), "token_ids")
    )


def decode(encoded: DataFrame, *, token_ids: str = "token_ids", name: str = "decoded",
           tokenizer_dir: str | None = None) -> DataFrame:
    """Add the binary column ``name``: the bytes that the ids in ``token_ids`` stand for.

    The ids are joined with the table of token bytes, which is as small as the
    vocabulary, so every task holds it.  Null stays null; an id outside the
    vocabulary fails the job.
    """
    path = ranks_path(tokenizer_dir)

    @F.pandas_udf("binary")
    def to_bytes(column: pd.Series) -> pd.Series:
        token = {rank: spelled for spelled, rank in _ranks(path).items()}
        return column.map(lambda ids: None if ids is None else b"".join(
            map(token.__getitem__, np.frombuffer(ids, "<u4").tolist())))

    return encoded.withColumn(name, to_bytes(F.col(token_ids)))
