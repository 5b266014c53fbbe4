"""Token counts of whole texts, for length limits and budgets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.texts import read_table, utf8
from lakecheck.llm.word_transducer import WordTransducer

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


@lru_cache(maxsize=2)
def _transducer(tokenizer_json: str) -> WordTransducer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    return WordTransducer(lambda words: [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def text_token_counts(transducer: WordTransducer, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of tokens of each text of a UTF-8 buffer."""
    starts, counts = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
    for start, count, _ in transducer.blocks(data, offsets):
        starts.append(start)
        counts.append(count)
    before = np.cumsum(np.concatenate(counts), dtype=np.int64)[np.searchsorted(np.concatenate(starts), offsets)]
    return np.diff(before)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """doc_id, bytes, tokens, and whether there are more than ``limit`` tokens, for every document.

    ``tokenizer`` is the path of a tokenizers JSON file that drops white space and splits at it.
    Texts are read whole. A null or empty text has 0 tokens; repeated rows stay repeated; a null
    doc_id stays null; an empty table gives an empty result; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(definition.value)
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            n = text_token_counts(transducer, data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(n), pa.array(n > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, SCHEMA)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of ``documents`` by the lower-casing word tokenizer in the folder TOKENIZER_DIR."""
    return count_tokens(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
