"""Round-trip tests for patched frame-of-reference (PFOR) blocks and token files."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from lensmill.llm.corpus import vocabulary_path
from lensmill.llm.pfor import BLOCK_SIZE, PackedInts
from lensmill.llm.queries import token_file_contents
from lensmill.llm.token_files import (
    Segment,
    read_manifest,
    read_token_files,
    write_token_files,
)
from lensmill.llm.tokens import (
    PlainWordEncoder,
    WordTokenCache,
    TextEncoder,
    text_encoder,
)
from tests.llm.texts import make_docs_df, edge_case_rows, random_text
from tests.support import collect_sorted

TOKEN_ID_LISTS = st.lists(
    st.integers(1000, 1015) | st.sampled_from([0, 70_000, 2**32 - 1]),
    max_size=3 * BLOCK_SIZE + 5,
)
FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    " ",
    "́",
    "e",
    "'s",
    "ΑΣ",
    "İ",
    "<|endoftext|>",
    "4",
    "!",
    "😀",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def expected_rows(tokenizer, rows) -> list[tuple]:
    """Return the id, start offset, token count and token bytes for each document."""
    rows = sorted({row for row in rows if row[0] is not None})
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (row[0], start, len(tokens), np.array(tokens, "<u4").tobytes())
        for row, start, tokens in zip(rows, starts, ids)
    ]


@settings(deadline=None)
@given(
    TOKEN_ID_LISTS,
    st.integers(1, 4),
    st.sampled_from([1, 50, 95, 100]),
    st.integers(0, 500),
    st.integers(0, 900),
)
def test_packed_ints_round_trip_for_any_range(values, repeats, percentile, start, stop):
    values = values * repeats
    packed = PackedInts.from_bytes(
        PackedInts.encode(np.array(values, np.uint32), percentile).to_bytes()
    )
    assert (
        packed.decode().tolist() == values
        and packed.decode(start, stop).tolist() == values[start:stop]
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = np.concatenate(
        (40_000 + np.arange(BLOCK_SIZE) % 8, np.full(BLOCK_SIZE, 7))
    ).astype(np.uint32)
    values[[5, 99]] = 49_000
    packed = PackedInts.encode(values)
    assert (packed.minima.tolist(), packed.plane_starts.tolist()) == (
        [40_000, 7],
        [0, 3, 3],
    )
    assert (packed.exception_places.tolist(), packed.exception_highs.tolist()) == (
        [5, 99],
        [9_000 >> 3] * 2,
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, tokenizer_file, texts):
    encoder = text_encoder(tokenizer_file)
    column = pa.array(texts, pa.string())
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = encoder.encode(column)
    assert (
        encoder.by_word
        and [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        == expected
    )
    assert encoder.count(column).tolist() == list(map(len, expected))


@settings(deadline=None)
@given(st.lists(st.from_regex(r"[A-Za-zª-ÿ]{1,12}[.,;:!?']{0,2}", fullmatch=True)))
def test_plain_accented_and_punctuated_words_match_tokenizer_ids(
    tokenizer, tokenizer_file, words
):
    ids, _ = text_encoder(tokenizer_file).encode(pa.array([" ".join(words)]))
    assert (
        ids.tolist() == tokenizer.encode(" ".join(words), add_special_tokens=False).ids
    )


def test_plain_word_fast_path_is_disabled_for_incompatible_tokenizers(tokenizer_file):
    default, custom_normalizer, whitespace_split, extended_vocab = (
        Tokenizer.from_file(tokenizer_file) for _ in range(4)
    )
    custom_normalizer.normalizer = normalizers.Replace("ss", "ß")
    whitespace_split.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    extended_vocab.add_tokens(["lensmill"])
    assert PlainWordEncoder.of(default) is not None
    assert [
        PlainWordEncoder.of(variant)
        for variant in (custom_normalizer, whitespace_split, extended_vocab)
    ] == [None] * 3


def test_cache_stays_correct_with_collisions_and_at_capacity():
    cache = WordTokenCache(slot_bits=5, max_bytes=400)
    miss_counts = []

    def fake_encode(words: pa.Array) -> pa.Array:
        miss_counts.append(len(words))
        return pa.array([word * 2 for word in words.to_pylist()], pa.binary())

    for size in (10, 10, 0, 200, 200):
        words = [b"w%d" % i for i in range(size)]
        assert cache.spellings(
            pa.array(words, pa.binary()), fake_encode
        ).to_pylist() == [word * 2 for word in words]
    assert miss_counts[0] == 10 and miss_counts[1] < 5 and miss_counts[4] > 150


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = vocabulary_path("byte_bpe_50k.json")
    text = "two  words\n"
    ids, _ = TextEncoder(path).encode(pa.array([text, None]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_token_files_store_documents_sorted_by_id(
    wide_spark, tmp_path, tokenizer, tokenizer_file
):
    rows = (
        [(doc_id, random_text(doc_id, doc_id % 50)) for doc_id in range(300, 10, -1)]
        + edge_case_rows()
        + [(-4, "first")]
    )
    output_dir = tmp_path / "with space é"
    write_token_files(
        make_docs_df(wide_spark, rows),
        str(output_dir),
        tokenizer_file,
        1,
        segment_text_bytes=2_000,
    )
    assert collect_sorted(
        read_token_files(wide_spark, str(output_dir))
    ) == expected_rows(tokenizer, rows)

    manifest = (
        read_manifest(wide_spark, str(output_dir)).orderBy("file", "position").collect()
    )
    segments = [
        Segment.from_bytes((output_dir / row.file).read_bytes()[row.position :])
        for row in manifest
    ]
    assert np.concatenate([segment.doc_ids for segment in segments]).tolist() == [
        -4,
        *range(1, 7),
        *range(11, 301),
    ]
    assert (
        len(manifest)
        > len({row.file for row in manifest})
        == len(list((output_dir / "data").iterdir()))
        > 4
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_docs_df(wide_spark, []), str(output_dir), tokenizer_file, 1
        )


def test_corrupt_segment_is_rejected():
    tokens = PackedInts.encode(np.arange(9, dtype=np.uint32))
    content = bytearray(Segment(np.array([1]), np.array([0, 9]), tokens).to_bytes())
    # Flip one bit to simulate corruption.
    content[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Segment.from_bytes(bytes(content))


def test_empty_input_writes_empty_dataset(spark, tmp_path, tokenizer_file):
    write_token_files(make_docs_df(spark, []), f"{tmp_path}/tokens", tokenizer_file, 1)
    assert collect_sorted(read_token_files(spark, f"{tmp_path}/tokens")) == []


def test_query_matches_reference_on_generated_documents(
    spark, generated_dir, documents, tokenizer
):
    expected = expected_rows(
        tokenizer, collect_sorted(documents.select("doc_id", "text"))
    )
    assert collect_sorted(token_file_contents(spark, generated_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
