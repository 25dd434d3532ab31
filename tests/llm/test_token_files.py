"""Tests that IDs read from token files exactly match the tokenizer's output on the full texts."""

import random
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm import encoding, text_batches
from blotter.llm.bit_packing import required_bit_width, pack, packed_size_bytes, unpack
from blotter.llm.encoding import Encoder
from blotter.llm.jobs import token_checksums
from blotter.llm.token_files import TokenReader, read_token_files, write_token_files
from blotter.llm.training import resolve_tokenizer_file
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_documents_df,
    read_rows,
    text,
    add_conflicting_columns,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

# All whitespace characters, plus fragments that exercise whitespace boundaries in each pre-tokenizer regex branch.
WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u180e",
    "\u200b",
]
FRAGMENTS = [
    *" \n" * 12,
    *"abZ.,'1éß語—\x00",
    "'s",
    "'ll",
    "...",
    " the",
    "<|endoftext|>",
    *WHITESPACE_CHARS,
]


def reference_token_ids(texts, tokenizer_name=BYTE_LEVEL_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(doc_text or "", add_special_tokens=False).ids, 0]
        for doc_text in texts
    ]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(resolve_tokenizer_file(BYTE_LEVEL_TOKENIZER))


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_little_endian_integer(bits):
    values = [
        0,
        2**bits - 1,
        *(random.Random(seed).getrandbits(bits) for seed in range(19)),
    ]
    packed_int = sum(value << bits * i for i, value in enumerate(values))
    packed_bytes = pack(np.array(values), bits).tobytes()
    assert packed_bytes == packed_int.to_bytes(
        packed_size_bytes(len(values), bits), "little"
    )
    assert unpack(packed_bytes, bits).tolist() == [*values, 0, 0, 0]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([2**bits]), bits)


def test_required_bit_width_is_minimal():
    assert [required_bit_width(n) for n in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), min_size=0).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    token_ids, lengths = encoder.encode(pa.array(texts, pa.string()), 0)
    expected_ids = [
        encoder.tokenizer.encode(doc_text or "", add_special_tokens=False).ids
        for doc_text in texts
    ]
    assert token_ids.tolist() == [
        token_id for doc_tokens in expected_ids for token_id in (*doc_tokens, 0)
    ]
    assert lengths.tolist() == [len(doc_tokens) + 1 for doc_tokens in expected_ids]


def test_words_are_reencoded_after_cache_eviction(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 200)
    texts = [text(seed, 40, vocabulary=90) for seed in range(20)]
    token_ids = [
        encoder.encode(pa.array([doc_text]), 0)[0].tolist() for doc_text in texts
    ]
    assert token_ids == reference_token_ids(texts)


def test_other_tokenizers_fall_back_to_full_text_encoding():
    texts = ["Two  Words, here.", None, "é\n"]
    token_ids, _ = Encoder(resolve_tokenizer_file("word_bpe_49k.json")).encode(
        pa.array(texts), 0
    )
    assert token_ids.tolist() == list(
        chain(*reference_token_ids(texts, "word_bpe_49k.json"))
    )


@pytest.mark.usefixtures("many_tasks")
def test_round_trip_and_random_access_across_blocks_and_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_batches, "SLICE_BYTES", 300)
    rows = [
        (None, "first <|endoftext|>"),
        (-5, text(0, 100_000)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [(n // 2, text(n // 2, n // 2 % 17)) for n in range(20, 300)]
    docs_df = spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), TEXT_SCHEMA
    )
    output_dir = tmp_path / "token files"
    write_token_files(add_conflicting_columns(docs_df, "tie"), str(output_dir))
    assert len(list((output_dir / "ids").iterdir())) > 1
    # Simulate the orphaned partial file a task leaves behind when its executor is lost.
    (output_dir / "ids" / "000000-abandoned.bin").write_bytes(b"half a block")

    token_ids = reference_token_ids(doc_text for _, doc_text in rows)
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, offset, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for (doc_id, _), offset, doc_tokens in zip(rows, offsets, token_ids)
    ]
    assert_rows_equal(read_token_files(spark, str(output_dir)), expected)

    reader = TokenReader(output_dir)
    all_tokens = list(chain(*token_ids))
    rng = random.Random(1)
    assert reader.read(0, len(reader)).tolist() == all_tokens
    for offset in rng.sample(range(len(all_tokens) - 8000, len(all_tokens) - 500), 50):
        count = rng.randrange(500)
        assert (
            reader.read(offset, count).tolist() == all_tokens[offset : offset + count]
        )
    with pytest.raises(IndexError):
        reader.read(len(reader), 1)


@pytest.mark.usefixtures("many_tasks")
def test_heavily_duplicated_row_is_spread_across_files(spark, tmp_path):
    docs_df = spark.range(4000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'same' AS text"
    )
    write_token_files(docs_df, str(tmp_path))
    file_sizes = [path.stat().st_size for path in (tmp_path / "ids").iterdir()]
    assert max(file_sizes) < sum(file_sizes) / 2
    reader = TokenReader(tmp_path)
    assert (
        reader.read(0, len(reader)).tolist() == reference_token_ids(["same"])[0] * 4000
    )


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert len(TokenReader(tmp_path)) == 0
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, ["late"]), str(tmp_path))


def test_sample_corpus_uses_two_bytes_per_token(spark, corpus, tmp_path):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(corpus, "documents")
    )
    token_ids = reference_token_ids(doc_text for _, doc_text in rows)
    expected = [
        (doc_id, offset, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for (doc_id, _), offset, doc_tokens in zip(
            rows, accumulate(map(len, token_ids), initial=0), token_ids
        )
    ]
    assert_rows_equal(token_checksums(spark, corpus, str(tmp_path)), expected)
    bytes_written = sum(path.stat().st_size for path in (tmp_path / "ids").iterdir())
    assert bytes_written == pytest.approx(2 * sum(map(len, token_ids)), abs=200)
