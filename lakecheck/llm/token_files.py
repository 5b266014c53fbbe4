"""Token ids of whole texts in compressed binary shards, in the order of doc_id.

Documents are dealt out by ranges of doc_id and sorted there. Each task encodes its range and
writes shards of bounded size; the names of the finished ones form a manifest, written by Spark, so
a task that ran twice leaves a file that nothing refers to and no gap. Reading runs one task or
more over the shards of the manifest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.llm.id_grammar import Shard, compress
from lakecheck.llm.texts import new_shared_folder, open_for_reading, open_for_writing, read_table, row_slices, spread_files, utf8
from lakecheck.llm.word_transducer import WordTransducer

MANIFEST = "range int, shard int, path string, n_documents long, n_ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
NO_KEY = np.iinfo(np.int64).min

#: How byte-level tokenizers cut a text before they merge bytes, and what they treat in context.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WIDE_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: itself where it prints, else one from 256 on.

    Without line breaks, which separate words and pieces here.
    """
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: b for b in prints} | {b: 256 + k for k, b in enumerate(others) if b not in b"\r\n"}


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str):
    """(tokenizer, transducer) of a byte-level tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    import regex
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(tokenizer_json)
    if tokenizer.normalizer is not None or not isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
        raise ValueError("token files need a byte-level tokenizer without normalisation")
    pieces, letters, merge = regex.compile(PIECES), _byte_letters(), tokenizer.model.tokenize
    special = "|".join(regex.escape(x.content) for x in tokenizer.get_added_tokens_decoder().values())
    in_context = regex.compile(f"{WIDE_SPACE}|{special}" if special else WIDE_SPACE)

    def emit(words: list[str]) -> list[list[int] | None]:
        plain = [k for k, word in enumerate(words) if not word.isspace() and (word.isascii() and "<" not in word or not in_context.search(word))]
        ids: list[list[int] | None] = [None] * len(words)
        # One pass over all words: \r, which no such word has, stands between them, and \n between their pieces.
        found = "\n".join(pieces.findall("\r".join([words[k] for k in plain])))
        now, at = [], iter(plain)
        for piece in found.encode().decode("latin-1").translate(letters).split("\n"):
            if piece == "\r":
                ids[next(at)], now = now, []
            else:
                now += [t.id for t in merge(piece)]
        if plain:
            ids[next(at)] = now
        for k, word in enumerate(words):
            if word.isspace() and not in_context.search(word):
                ids[k] = tokenizer.encode(word, add_special_tokens=False).ids
        return ids

    return tokenizer, WordTransducer(emit)


def encode_texts(encoder, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, each with ``end_id`` after it, and how many each has."""
    tokenizer, transducer = encoder
    data, offsets = utf8(column)
    starts, counts, ids = [np.empty(0, np.int64)], [np.empty(0, np.int32)], [np.empty(0, np.uint32)]
    for start, count, first in transducer.blocks(data, offsets):
        starts.append(start)
        counts.append(count)
        ids.append(transducer.tokens(count, first))
    count, ids = np.concatenate(counts), np.concatenate(ids)
    word = np.searchsorted(np.concatenate(starts), offsets)
    before = np.concatenate([[0], np.cumsum(np.maximum(count, 0))])[word]
    odd = np.unique(np.searchsorted(word, np.flatnonzero(count < 0), "right") - 1)
    if len(odd):
        parts = np.split(ids, before[1:-1])
        for row in odd.tolist():
            parts[row] = np.array(tokenizer.encode(column[row].as_py(), add_special_tokens=False).ids, np.uint32)
        ids, before = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
    return np.insert(ids, before[1:], np.uint32(end_id)), np.diff(before) + 1


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int, shard_bytes: int = 8 << 20) -> DataFrame:
    """Writes the shards of ``documents`` below ``folder`` and returns their manifest.

    ``tokenizer`` is the path of a byte-level tokenizers JSON file. A shard holds texts of about
    ``shard_bytes``, or one longer text. Null texts are empty ones; a null doc_id comes first;
    repeated rows are written as often as they occur; an empty table gives an empty manifest.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, shard = _encoder(definition.value), TaskContext.get(), 0
        vocabulary = encoder[0].get_vocab_size()
        for batch in batches:
            keys = batch.column(0).fill_null(int(NO_KEY)).to_numpy(zero_copy_only=False)
            for a, b in row_slices(utf8(batch.column(1))[1], shard_bytes):
                ids, sizes = encode_texts(encoder, batch.column(1)[a:b], end_id)
                path = f"{folder}/{task.partitionId():06d}-{shard:06d}-{task.taskAttemptId()}.ids"
                with open_for_writing(path) as out:
                    out.write(compress(keys[a:b], ids, sizes, max(vocabulary, end_id + 1)).to_bytes())
                yield pa.RecordBatch.from_pylist([{"range": task.partitionId(), "shard": shard, "path": path, "n_documents": b - a, "n_ids": len(ids)}], schema=pa.schema([("range", pa.int32()), ("shard", pa.int32()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_ids", pa.int64())]))
                shard += 1

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """For every document of the shards: its ids' place among all ids, their number and their checksum."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start in zip(frame["path"], frame["start"]):
                with open_for_reading(path) as file:
                    shard = Shard.from_bytes(file.read())
                expansions = shard.expansions()
                texts = [shard.decode(k, expansions) for k in range(len(shard.keys))]
                sizes = np.array([len(x) for x in texts], np.int64)
                yield pd.DataFrame({"doc_id": pd.array(shard.keys, "Int64").copy(), "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes, "ids_crc32": [zlib.crc32(x.astype("<u4")) for x in texts]}).assign(doc_id=lambda d: d["doc_id"].mask(d["doc_id"] == NO_KEY))

    before = Window.orderBy("range", "shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    placed = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return spread_files(placed).mapInPandas(read, DOCUMENTS)


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encodes ``documents``, writes the shards to the shared folder, and reads them back."""
    return token_file_index(read_table(spark, base_dir, "documents"))


def token_file_index(documents: DataFrame) -> DataFrame:
    """The documents as read back from their token files, which are written to the shared folder."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_shared_folder(documents.sparkSession, "token-files")
    return read_token_files(write_token_files(documents, tokenizer, folder, end_id=2))
