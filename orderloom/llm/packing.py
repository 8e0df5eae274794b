"""Sequence packing by online sum-of-squares bin packing (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006)."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.frames import Batches, map_batches
from orderloom.llm.tokens import TOKEN_ID_DTYPE, Encoder

MAX_SEQUENCE_LENGTH = 4096
# A partition of any size leaves a few hundred sequences partly filled, so small ones are coalesced up to this size.
MIN_STREAM_BYTES = 16 * 2**20

_PIECES_SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
_INFINITE_COST = 2**30


class SumOfSquaresPacker:
    """Online bin packer that minimises the sum, over fill levels, of the squared number of partly filled bins.

    This keeps a wide range of remaining capacities available, so most chunks soon fill a bin exactly.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._opened = 0
        self._windows: dict[int, list[int]] = defaultdict(list)
        # Change in the sum of squares when a bin leaves or enters each fill level. Empty and full bins are excluded.
        self._leaving = np.array([0] + [_INFINITE_COST] * capacity, np.int32)
        self._entering = np.array([1] * capacity + [0], np.int32)

    def place(self, size: int) -> tuple[int, int]:
        """Assign a chunk to a bin and return the zero-based bin id and offset. Ties go to the highest fill level."""
        max_level = self._capacity - size
        level = max_level - int(
            (self._leaving[: max_level + 1] + self._entering[size:])[::-1].argmin()
        )
        if level:
            bin_id = self._windows[level].pop()
            self._recount(level)
        else:
            bin_id, self._opened = self._opened, self._opened + 1
        if level < max_level:
            self._windows[level + size].append(bin_id)
            self._recount(level + size)
        return bin_id, level

    def _recount(self, level: int) -> None:
        count = len(self._windows[level])
        self._leaving[level] = 1 - 2 * count if count else _INFINITE_COST
        self._entering[level] = 1 + 2 * count


def pack_documents(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` tokens, returning one row per chunk.

    Each document is encoded (see :class:`Encoder`) and terminated with ``end_id``, so a null or empty text yields only
    that id. A document is split only if it exceeds the capacity, into full sequences and a remainder. Each chunk has
    its ``doc_id``, its ``start`` within the document's ``doc_tokens`` tokens, its ``length``, its ``token_ids`` as
    little-endian unsigned 32-bit integers, and its ``sequence_id`` and ``offset``. Chunks are contiguous within a
    sequence. Duplicate rows and null ids are packed like any others.

    Requires no shuffle: each task tokenizes and packs its own partition in id order, so a retried task produces the
    same sequences. The upper 32 bits of ``sequence_id`` hold the partition id.
    """
    schema = StructType.fromDDL(_PIECES_SCHEMA)
    arrow_type = pa.struct(to_arrow_schema(schema))
    eos_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize

    def pack_partition(batches: Batches) -> Batches:
        encoder = None
        packer = SumOfSquaresPacker(capacity)
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json, by_word)
            base_sequence_id = batch["stream"][0].as_py() << 32
            chunks = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                encoder.encode(batch["text"]).to_pylist(),
                strict=True,
            ):
                ids += eos_bytes
                num_tokens = len(ids) // itemsize
                for start in range(0, num_tokens, capacity):
                    length = min(capacity, num_tokens - start)
                    bin_id, offset = packer.place(length)
                    chunk_tokens = ids[start * itemsize : (start + length) * itemsize]
                    chunks.append(
                        (
                            doc_id,
                            start,
                            length,
                            chunk_tokens,
                            num_tokens,
                            base_sequence_id + bin_id,
                            offset,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(chunks, arrow_type))

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    sorted_texts = texts.coalesce(
        _estimate_stream_count(documents)
    ).sortWithinPartitions("doc_id", "text")
    return map_batches(
        sorted_texts.withColumn("stream", spark_partition_id()), pack_partition, schema
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return each sequence's ``token_ids``, padded to ``capacity``, with its chunks' ``doc_ids`` and ``lengths``."""
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    ).alias("parts")
    concatenated = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    ).alias("token_ids")
    sequences = chunks.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        padded,
        expr("parts.doc_id AS doc_ids"),
        expr("parts.length AS lengths"),
    )


def _estimate_stream_count(documents: DataFrame) -> int:
    """Derive a partition count from the optimizer's size estimate. Without an estimate, nothing gets coalesced."""
    size_bytes = int(
        str(documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return max(
        1, math.ceil(min(size_bytes, 2**30 * MIN_STREAM_BYTES) / MIN_STREAM_BYTES)
    )
