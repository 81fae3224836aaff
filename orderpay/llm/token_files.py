"""Token ids as ORC files, sorted by document id.

The files hold one row per document: its id, its place among the tokens of its
file, and its ids as an integer array, which ORC stores run-length encoded.
Row indexes and Bloom filters on the document id let a reader that wants a few
documents skip stripes and row groups by their metadata; a reader that wants all
reads the stripes in parallel.  A small table beside them holds one row per
file: its documents, its tokens and the tokens before it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
END = 1
KNOWN_WORDS = 800_000
MARKS = tuple(".,;:!?")
LATIN_END = "\u0250"
# The model knows bytes by signs: a visible Latin-1 character by itself, and the
# others, in order, by the characters from 256 on.
HIDDEN_BYTES = {byte: 256 + n for n, byte in enumerate(
    [*range(0x21), *range(0x7f, 0xa1), 0xad])}
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
}


class _Words(dict):
    """The ids of each word, encoded when it first comes up.

    Most words are Latin letters, which need only lower case before the model;
    a letter and a mark after it never share a token.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._model = self._tokenizer.model

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        if lower.isalpha() and max(word) < LATIN_END:
            if lower != word:
                ids = self[lower]
            else:
                signs = word.encode().decode("latin-1").translate(HIDDEN_BYTES)
                ids = self._pack([token.id for token in self._model.tokenize(signs)])
        elif word[-1:] in MARKS and word[-2:-1].isascii() and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self._pack(self._tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return array("i", ids).tobytes()


@cache
def _words(path: str) -> _Words:
    """One table for all tasks of a Python worker."""
    return _Words(path)


def _encode(path: str, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """White space separates words and has no ids, so a text's ids are those of its words."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, place, words = TaskContext.get().partitionId(), 0, _words(path)
        last = np.array([end], np.int32).tobytes()
        for batch in batches:
            packed = []
            for text in batch.column(1):
                if len(words) > KNOWN_WORDS:
                    words.clear()
                packed.append(b"".join(map(words.__getitem__, (text.as_py() or "").replace(
                    "\n", " ").split(" "))) + last)
            sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
            bounds = np.r_[0, np.cumsum(sizes)]
            ids = pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(packed), file, np.int32)),
                 pa.array(bounds[:-1] + place), ids], ["id", "file", "place", "token_ids"])
            place += int(bounds[-1])

    return encode


def write_tokens(docs: DataFrame, path: str, *, id: str = "doc_id", text: str = "text",
                 tokenizer_file: str | None = None, end: int = END) -> None:
    """Write the token ids of every document to the new folder ``path``, in ascending id order.

    Each document ends with the id ``end``, so null and empty texts have just that.
    Ids may be null (first of all) or repeat; rows with the same id come in the order of a hash of
    their text.  ``tokenizer_file`` is of a tokenizer that ignores case and white space, by
    default the word tokenizer in the folder that TOKENIZER_DIR names.  Other columns are left out.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    schema = StructType([StructField("id", docs.schema[id].dataType),
                         *StructType.fromDDL("file int, place long, token_ids array<int>")])
    order = ["id", F.xxhash64("text")]
    (
        docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_encode(file, end), schema)
        .write.options(**ORC_OPTIONS).orc(f"{path}/tokens")
    )
    size = F.size("token_ids")
    files = docs.sparkSession.read.schema(schema).orc(f"{path}/tokens").groupBy("file").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.count(F.lit(1)).alias("documents"), F.sum(size).alias("tokens"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).coalesce(1).write.orc(
        f"{path}/files")


def read_tokens(spark: SparkSession, path: str, *, id: str = "doc_id") -> DataFrame:
    """``id``, ``start`` (tokens of all documents before it) and ``token_ids`` of each document.

    A filter on the id reaches the files, where it skips what cannot hold the id.
    """
    tokens, files = (spark.read.orc(f"{path}/{name}") for name in ("tokens", "files"))
    return tokens.join(files.select("file", "start"), "file").select(
        F.col("id").alias(id), (F.col("start") + F.col("place")).alias("start"), "token_ids")
