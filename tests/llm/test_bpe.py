import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridrisk.llm import bpe, queries
from gridrisk.llm.batches import BATCH_BYTES
from gridrisk.session import create_literal_df
from tests.llm.support import collect_by_id, make_documents, generate_text
from tests.support import collect_records

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0    　\0aZ9.é中🙂", "'s", "'ll", "  "]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_ranks()


@pytest.fixture(scope="module")
def other_encoder(folder):
    lines = map(bytes.split, (folder / bpe.DEFAULT_RANKS).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_tiktoken_and_round_trips(vocabulary, other_encoder, texts):
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(other_encoder, texts))
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_offsets_match_reference_tokenizer_on_full_text(spark, folder, vocabulary):
    texts = ["Grüße aus 東京 🙂!", "", "  two  spaces\n\nand 𝔘nicode", "🙂"]
    reference_tokenizer = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    rows = collect_by_id(
        bpe.encode(
            make_documents(spark, texts), vocabulary, ["starts", "ends", "n_split"]
        )
    )
    for doc_id, text in enumerate(texts):
        starts = rows[doc_id]["starts"]
        ends = rows[doc_id]["ends"]
        assert list(zip(starts, ends)) == reference_tokenizer.encode(text).offsets
        assert rows[doc_id]["n_split"] == sum(map(int.__lt__, starts[1:], ends))


def test_edge_case_rows(spark, vocabulary, other_encoder):
    long_text = f"{generate_text(0, 500)} é\xa0 \n" * 2000
    texts = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (3, "<|endoftext|>"),
        (None, "x"),
        (4, long_text),
    ]
    assert len(long_text) > 4 * BATCH_BYTES
    rows = collect_records(
        bpe.encode(make_documents(spark, texts), vocabulary, ["ids", "lossless"])
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row["lossless"] and row["ids"] == other_encoder(
            dict(texts)[row["doc_id"]] or ""
        )
    assert bpe.encode(make_documents(spark, []), vocabulary).count() == 0


def test_decode_reassembles_split_characters_and_replaces_truncated_ones(
    spark, vocabulary, other_encoder
):
    ids = other_encoder("a𝔘")
    input_rows = [
        (0, ids),
        (1, ids[:-1]),
        (2, None),
        (3, []),
        (4, [ids[0], None, -7, 10**6]),
    ]
    tokens_df = create_literal_df(spark, input_rows, "doc_id bigint, ids array<int>")
    rows = collect_by_id(bpe.decode(tokens_df, vocabulary))
    assert [rows[doc_id]["text"] for doc_id in range(5)] == ["a𝔘", "a�", "", "", "a���"]
    assert "a𝔘".encode().startswith(rows[1]["decoded"]) and len(rows[1]["decoded"]) > 1


def test_token_digests_match_reference(spark, small_data, other_encoder):
    rows = collect_by_id(queries.token_digests(spark, small_data))
    docs = collect_by_id(spark.read.parquet(f"{small_data}/documents.parquet"))
    assert rows.keys() == docs.keys()
    for doc_id, row in rows.items():
        ids = other_encoder(docs[doc_id]["text"])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(docs[doc_id]["text"].encode()).hexdigest()
        )
