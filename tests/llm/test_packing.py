import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import tokens
from orderloom.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from orderloom.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan


def read_tokenizer_json(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, TOKEN_ID_DTYPE).tolist()


@settings(deadline=None)
@given(st.lists(st.integers(1, 10), max_size=60))
def test_each_placement_minimizes_sum_of_squares(sizes):
    packer = SumOfSquaresPacker(10)
    bin_loads = Counter()

    def compute_sum_of_squares(bin_id, size):
        load_counts = Counter((bin_loads + Counter({bin_id: size})).values())
        return sum(count**2 for load, count in load_counts.items() if load < 10)

    for size in sizes:
        min_cost = min(
            compute_sum_of_squares(bin_id, size)
            for bin_id in range(len(bin_loads) + 1)
            if bin_loads[bin_id] + size <= 10
        )
        bin_id, offset = packer.place(size)
        assert (
            offset == bin_loads[bin_id] <= 10 - size
            and compute_sum_of_squares(bin_id, size) == min_cost
        )
        bin_loads[bin_id] += size


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    rng = random.Random(0)
    tokenizer_json = read_tokenizer_json("word_bpe_49k.json")
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85\xa0̸́Σİe1.!'",
        "'s",
        "'LL",
        "It",
        "<|endoftext|>",
        "😀",
        "한",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(2000)),
    ]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, by_word=True)
    for batch in (texts[:2], texts[:20], texts[:20], texts):
        actual = encoder.encode(pa.array(batch, pa.string())).to_pylist()
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert list(map(ids_of, actual)) == expected


def test_tokens_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    tokenizer_json = read_tokenizer_json("byte_bpe_50k.json")
    rows = [
        *enumerate(
            generate_text(rng, rng.choice([3, 10, 30, 500])) for _ in range(200)
        ),
        *make_edge_case_rows(1000),
    ]
    chunks_df = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows)),
        tokenizer_json,
        end_id=50256,
        capacity=64,
    )
    assert "Exchange" not in get_final_plan(chunks_df)

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 50256])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, len(token_ids), token_ids[start : start + 64])
        for doc_id, token_ids in tokenized_docs
        for start in range(0, len(token_ids), 64)
    ]
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, pad_id=7, capacity=64).collect()
    }
    actual, chunk_lengths = [], defaultdict(list)
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(chunk_lengths[chunk.sequence_id])
        chunk_lengths[chunk.sequence_id].append(chunk.length)
        token_ids = ids_of(sequences[chunk.sequence_id].token_ids)[
            chunk.offset : chunk.offset + chunk.length
        ]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, token_ids))
    assert_same_rows(actual, expected)
    for sequence_id, row in sequences.items():
        assert row.lengths == chunk_lengths[sequence_id]
        assert ids_of(row.token_ids)[sum(row.lengths) :] == [7] * (
            64 - sum(row.lengths)
        )
