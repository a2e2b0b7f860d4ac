import numpy as np
import pytest

from gridrisk.llm.token_counts import compute_document_lengths
from tests.support import values

SEPARATOR_TOKEN_ID = 0x0707

TOKENS_BY_FILE = {
    "random.bin": np.random.default_rng(0)
    .choice([SEPARATOR_TOKEN_ID, 5, 6, 7, 0x0700, 9], 500)
    .tolist(),
    "one long.bin": [1] * 300 + [SEPARATOR_TOKEN_ID],
    "unterminated.bin": [1, SEPARATOR_TOKEN_ID, 2, 2, 2],
    "no-separator.bin": [3] * 40,
    "only-separators.bin": [SEPARATOR_TOKEN_ID] * 20,
    "nothing.bin": [],
}


def reference_document_lengths():
    for file_name, tokens in TOKENS_BY_FILE.items():
        doc_index = start = 0
        for offset, token in enumerate(tokens):
            if token == SEPARATOR_TOKEN_ID:
                yield file_name, doc_index, start, offset - start, True
                doc_index, start = doc_index + 1, offset + 1
        if start < len(tokens):
            yield file_name, doc_index, start, len(tokens) - start, False


def write_token_files(output_dir, token_type):
    for file_name, tokens in TOKENS_BY_FILE.items():
        (output_dir / file_name).write_bytes(
            np.array(tokens, token_type).tobytes() + b"\x07"
        )


def collect_with_file_names(lengths_df):
    return [(path.rpartition("/")[2], *rest) for path, *rest in values(lengths_df)]


@pytest.mark.parametrize(
    "token_type, block_tokens", [("<u2", 1), (">u4", 7), ("<u2", 1 << 21)]
)
def test_merges_documents_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    write_token_files(tmp_path, token_type)
    lengths_df = compute_document_lengths(
        spark, str(tmp_path), SEPARATOR_TOKEN_ID, token_type, block_tokens
    )
    assert collect_with_file_names(lengths_df) == sorted(reference_document_lengths())


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    write_token_files(tmp_path, "<u2")
    mount_key = "fs.viewfs.mounttable.tokens.link./files"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    lengths_df = compute_document_lengths(
        spark, "viewfs://tokens/files", SEPARATOR_TOKEN_ID, block_tokens=16
    )
    assert collect_with_file_names(lengths_df) == sorted(reference_document_lengths())


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        compute_document_lengths(spark, str(tmp_path), SEPARATOR_TOKEN_ID).count() == 0
    )
