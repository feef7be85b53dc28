"""Test token files against the reference tokenizer's output for each full text."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from airward.llm.token_files import read_tokens, get_tokenizer_path, write_tokens
from airward.llm.tokenizing import CachedPieceEncoder, encoder_for
from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_text,
    with_extra_columns,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *"   \n\t'.1é\x85\xa0\u2003\u3000\x1c\x00<語",
    "s",
    "re",
    "the",
    "<|endoftext|>",
    "\N{LUNGS}",
]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(get_tokenizer_path(BYTE_LEVEL)).read_text(encoding="utf-8")
    assert isinstance(encoder_for(tokenizer_json), CachedPieceEncoder)
    return Tokenizer.from_str(tokenizer_json), CachedPieceEncoder(
        tokenizer_json, memory_bytes=3000
    )


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=8,
    )
)
@settings(database=None, deadline=None, max_examples=600)
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    tokenizer, cached_encoder = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert cached_encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(
    ("name", "end_id", "id_type"), [(BYTE_LEVEL, 0, "<u2"), (WORD_LEVEL, 70_000, "<u4")]
)
def test_shards_contain_all_token_ids_in_document_order(
    spark, tmp_path, name, end_id, id_type
):
    rng = random.Random(1)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randrange(50)) for _ in range(80)]
        + [generate_text(rng, 30_000)]
    )
    doc_ids = rng.sample(range(-50, 1000), len(texts))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    sorted_texts = [text or "" for _, text in sorted(zip(doc_ids, texts))]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for text in sorted_texts
    ]

    docs = with_extra_columns(make_corpus(spark, texts, doc_ids), "start", "shard")
    shards = collect_sorted_by_id(
        write_tokens(
            docs, tmp_path.as_uri(), get_tokenizer_path(name), end_id, shards=3
        ),
        "base",
    )
    (tmp_path / "shard-000001-abandoned.bin").write_bytes(b"left by a lost task")
    shard_arrays = [
        np.memmap(tmp_path / f"{shard['name']}.bin", id_type, "r") for shard in shards
    ]
    assert len(shard_arrays) == 3
    assert np.concatenate(shard_arrays).tolist() == [
        token for token_ids in expected for token in token_ids
    ]
    assert collect_sorted_by_id(read_tokens(spark, str(tmp_path))) == [
        dict(
            doc_id=doc_id,
            start=start,
            n_tokens=len(token_ids),
            ids_crc32=zlib.crc32(np.array(token_ids, "<u4")),
            ids=token_ids,
        )
        for doc_id, start, token_ids in zip(
            sorted(doc_ids), accumulate(map(len, expected), initial=0), expected
        )
    ]


def test_writes_all_rows_and_detects_truncated_file(spark, tmp_path):
    write_tokens(
        make_corpus(spark, ["a b", "c", "a b"], [4, None, 4]),
        str(tmp_path),
        get_tokenizer_path(BYTE_LEVEL),
        0,
    )
    assert values(read_tokens(spark, str(tmp_path)), "doc_id", "start") == [
        (None, 0),
        (4, 2),
        (4, 5),
    ]
    next(tmp_path.glob("*.bin")).write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="not the size"):
        read_tokens(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_tokens(
            make_corpus(spark, []), str(tmp_path), get_tokenizer_path(BYTE_LEVEL), 0
        ).count()
        == 0
    )
    assert read_tokens(spark, str(tmp_path)).count() == 0
