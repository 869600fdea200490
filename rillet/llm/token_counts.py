"""Token counts of documents by a published tokenizer.

Arrow functions get batches balanced by bytes and return lengths only.  Texts are split
at white space, where no token can span: a text's count is the sum of its pieces'.  A piece
that occurs again in a batch, and most words do, is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrow_text import pieces
from rillet.llm.tables import read

#: White space that every supported tokenizer of lower-cased words drops; no token holds or crosses it.
SAFE_BOUNDARY = "[ \t\n\r]+"


def piece_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function that gives the number of tokens of each text, without special begin or end tokens."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(e) for e in model.encode_batch_fast(texts, add_special_tokens=False)]


def _counts(texts: pa.Array, count: Callable[[list[str]], list[int]], splits: bool) -> np.ndarray:
    """Tokens of each text of a batch."""
    if not splits:
        return np.array(count(texts.to_pylist()), np.int64)
    words = pc.split_pattern_regex(texts, SAFE_BOUNDARY)
    coded = words.flatten().dictionary_encode()
    each = np.array(count(coded.dictionary.to_pylist()), np.int64)
    sums = np.concatenate([[0], np.cumsum(each[coded.indices.to_numpy(zero_copy_only=False)])]) if len(each) else np.zeros(1, np.int64)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, splits: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``tokenizer`` is the path of a .json or .model file that all executors can read.
    Set ``splits`` to False for tokenizers whose tokens hold white space: texts are then
    encoded whole.  Null text counts as empty, with 0 tokens.  Null or repeated ids
    give a row each; other columns are ignored; empty input gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = piece_counter(tokenizer)
        for batch in pieces(batches, most=16 << 20):
            texts = batch.column("text")
            tokens = _counts(texts, count, splits)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens)],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the lower-case word tokenizer in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read(spark, data_dir, "documents"), path)
