import os
import shutil
from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenbook.llm import addressable_codes as codes
from evenbook.llm import queries, tokenizing
from evenbook.llm.token_store import Segment, write_token_store
from tests import support
from tests.llm.corpus import make_docs_df, read_documents, with_clashing_columns


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder() -> tokenizing.WordEncoder:
    return tokenizing.WordEncoder(Tokenizer.from_file(get_tokenizer_path()).to_str())


@given(st.integers(1, 3_000), st.integers(0, 32))
def test_codes_round_trip_with_sequential_and_random_access(size, bits):
    rng = np.random.default_rng(size)
    values = (rng.integers(0, 2**bits, size) >> rng.integers(0, 20, size)).astype(
        np.uint32
    )
    levels = codes.encode(values)
    positions = rng.permutation(size)
    assert np.array_equal(codes.decode(levels, size), values)
    assert np.array_equal(
        codes.decode_at_positions(levels, positions), values[positions]
    )


def test_serialized_segment_round_trips_and_is_smaller_than_raw_ids():
    token_ids = (49_000 - np.random.default_rng(1).zipf(1.3, 200_000) % 49_000).astype(
        np.uint32
    )
    serialized = Segment.of(
        pa.array([5, None]), np.array([0, 7, len(token_ids)]), token_ids
    ).to_bytes()
    segment = Segment.from_bytes(serialized)
    assert len(serialized) < 0.8 * 2 * len(
        token_ids
    ) and segment.doc_ids.to_pylist() == [5, None]
    assert np.array_equal(segment.all_ids(), token_ids)
    with pytest.raises(ValueError):
        Segment.from_bytes(serialized[8:])


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aAΣİ's.1 \n\x0b\x1c\x85 ́"), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    expected = [encode_text(word_encoder.tokenizer, text) for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
        assert word_encoder.encode(pa.array(texts)).to_pylist() == expected


def test_store_contains_every_document_in_order(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoded = [
        (doc_id, [*encode_text(tokenizer, text), 1])
        for doc_id, text, *_ in read_documents(corpus_dir)
    ]
    stored_rows = queries.stored_tokens(spark, corpus_dir).orderBy("start").collect()
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in stored_rows
    ) == Counter(
        (doc_id, len(token_ids), crc32(np.array(token_ids, "<u4")))
        for doc_id, token_ids in encoded
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert stored_rows == sorted(
        stored_rows, key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )


def test_token_lookup_spans_files_and_ignores_failed_attempt_output(
    spark, small_dir, tmp_path
):
    rows = sorted(read_documents(small_dir))[:60]
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    docs_df = with_clashing_columns(make_docs_df(spark, rows[::-1]))
    store_dir = tmp_path / "a store"
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = write_token_store(
            docs_df, str(store_dir), tokenizer_path, 50_256, segment_bytes=5_000
        )
    data_files = list((store_dir / "data").iterdir())
    assert 1 < len(data_files) < store.index().count()
    shutil.copy(data_files[0], store_dir / "data" / "000000-lost.dac")

    tokenizer = Tokenizer.from_file(tokenizer_path)
    token_stream = [
        token
        for _, text, *_ in rows
        for token in [*encode_text(tokenizer, text), 50_256]
    ]
    positions_df = spark.range(-7, len(token_stream) + 7, 7).toDF("position")
    assert dict(store.tokens_at(positions_df).collect()) == dict(
        list(enumerate(token_stream))[::7]
    )
    assert store.documents().count() == 60


def test_rejects_existing_directory_and_incompatible_tokenizer(spark, tmp_path):
    docs_df = make_docs_df(spark, [])
    byte_bpe_path = get_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), get_tokenizer_path(), 1)
    with pytest.raises(ValueError, match="white space"):
        write_token_store(docs_df, f"{tmp_path}/a", byte_bpe_path, 1, by_word=True)


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = write_token_store(
        make_docs_df(spark, []), f"{tmp_path}/a", get_tokenizer_path(), 1
    )
    assert store.documents().count() == 0
