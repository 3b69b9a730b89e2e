"""Tests for tokenization: parity with the reference tokenizer and Arrow file round trips."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barledger.llm import token_files, tokens
from barledger.llm.queries import default_tokenizer, read_table, round_trip_tokens
from barledger.llm.token_files import (
    TokenShard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from barledger.llm.tokens import ID_TYPE, Encoder, with_token_ids
from tests.llm.prose import table, with_conflicting_columns

WHITESPACE_CHARS = [char for char in map(chr, range(0x3001)) if char.isspace()]
FRAGMENTS = [*"  \na'7!.éà語🙂", "The", "'s", "<|endoftext|>"]


def ids_of(data):
    return np.frombuffer(data, ID_TYPE).tolist()


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_tokenizer(), 0)


@settings(max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS * 4 + WHITESPACE_CHARS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert list(map(ids_of, encoder(pa.array(texts)).to_pylist())) == list(
        map(plain_ids, texts)
    )


def test_cache_pressure_does_not_change_token_ids(writer, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SLOT_BITS", 3)
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 5000)
    encoder = Encoder(default_tokenizer(), 0)
    for text in (writer.text(50) for _ in range(20)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_normalizing_tokenizer_receives_unsplit_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two  WORDS\nand more", ""]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoded = Encoder(path, 9)(pa.array(texts)).to_pylist()
    assert list(map(ids_of, encoded)) == [[*encoding.ids, 9] for encoding in expected]


def test_replaces_invalid_utf8_bytes(spark, plain_ids):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert ids_of(with_token_ids(docs, default_tokenizer()).first().ids) == plain_ids(
        "a\ufffdb"
    )


@pytest.mark.parametrize("length, end_id", [(1, 0), (64, 70_000)])
def test_token_files_round_trip(
    spark, tmp_path, writer, plain_ids, monkeypatch, length, end_id
):
    monkeypatch.setattr(token_files, "BATCH_TOKENS", 256)
    rows = [(n, writer.text(n % 90)) for n in range(200, 0, -1)]
    rows += [(-3, None), (50, writer.text(150_000)), (None, "no id"), rows[0]]
    docs = with_conflicting_columns(table(spark, rows), "shard", "ids")
    path = str(tmp_path / "a b%20c")
    write_token_files(
        docs, path, default_tokenizer(), sequence_length=length, end_id=end_id
    )

    actual = read_token_files(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
    ]
    assert [row.start for row in actual[1:]] == list(
        accumulate(len(r.ids) // 4 for r in actual[:-1])
    )
    assert sorted((str(row.doc_id), ids_of(row.ids)) for row in actual) == sorted(
        (str(n), [*plain_ids(text)[:-1], end_id]) for n, text in rows
    )


def test_shard_supports_zero_copy_random_access(
    spark, tmp_path, writer, plain_ids, monkeypatch
):
    monkeypatch.setattr(token_files, "BATCH_TOKENS", 128)
    text, path = writer.text(500), str(tmp_path)
    write_token_files(
        table(spark, [(1, text)]), path, default_tokenizer(), sequence_length=32
    )
    (tmp_path / "shards" / "000000-left-by-a-lost-executor.arrow").write_bytes(
        b"cut off"
    )
    (entry,) = read_manifest(spark, path).collect()
    shard = TokenShard(entry.file)
    expected = plain_ids(text)

    allocated = pa.total_allocated_bytes()
    ids, mask = shard[9]
    assert pa.total_allocated_bytes() == allocated and not ids.flags.owndata
    assert ids.tolist() == expected[288:320] and mask.true_count == 32
    assert len(shard) == entry.n_sequences
    assert 32 * (len(shard) - 1) + shard[-1][1].true_count == len(expected)
    assert read_token_files(spark, path).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), path, default_tokenizer())


def test_empty_table(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), default_tokenizer())
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_tokenizer(spark, data_root, plain_ids):
    dataset_dir = str(data_root / "sf0.001")
    start = 0
    expected = []
    for row in read_table(spark, dataset_dir, "documents").orderBy("doc_id").collect():
        ids = np.array(plain_ids(row.text), ID_TYPE)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(round_trip_tokens(spark, dataset_dir).collect()) == expected
