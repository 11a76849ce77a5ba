"""Validate token files against the tokenizer and bit packing against Python integer arithmetic."""

import io
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm import encoding
from ordermill.llm.arrays import lengths_to_offsets
from ordermill.llm.packed_shards import Shard, required_bits, pack, unpack, write_shard
from ordermill.llm.token_files import read_manifest, read_tokens, write_tokens
from tests.llm.corpora import TextGenerator, documents, edge_case_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,!a1é東😀\x00",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def byte_level():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request, byte_level):
    return encoding.Encoder(
        byte_level.with_name(request.param).read_text(encoding="utf-8")
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
@example(texts=["a\n\n<|endoftext|>\n\nb\n\n", "c"])
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=2
    )
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "MEMORY_BYTES", 2000)
    for text in map(TextGenerator().text, [300] * 5):
        ids, _ = encoder.encode(pa.array([text]), end_id=2)
        assert (
            ids[:-1].tolist()
            == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_contiguously_lsb_first(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 130), 2**bits - 1)
    packed = pack(ids, bits)
    assert len(packed) == 192 * bits // 8
    assert int.from_bytes(packed, "little") == sum(
        int(x) << bits * n for n, x in enumerate(ids)
    )
    assert unpack(packed, bits)[: len(ids)].tolist() == ids.tolist()
    assert (required_bits(2**bits - 1), required_bits(2**bits)) == (bits, bits + 1)
    with pytest.raises(ValueError, match="does not fit"):
        pack(ids + 1, bits)


def test_shard_supports_random_access():
    ids = np.arange(300) * 7 % 2**11
    file = io.BytesIO()
    blocks = [
        (pa.array([5, None]), ids[:70], lengths_to_offsets([1, 69])),
        (pa.array([8]), ids[70:], lengths_to_offsets([230])),
    ]
    assert write_shard(file, blocks, 11) == (3, 300)
    shard = Shard(file)
    assert shard.doc_ids.to_pylist() == [5, None, 8]
    assert shard.document(1).tolist() == ids[1:70].tolist()
    for start, stop in [(0, 0), (0, 300), (63, 65), (69, 71), (134, 263), (299, 300)]:
        assert shard.tokens(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        shard.tokens(0, 301)
    with pytest.raises(ValueError, match="not a complete shard"):
        Shard(io.BytesIO(file.getvalue()[:-1]))


def test_corpus_round_trips_in_doc_id_order(at_scale, byte_level, tmp_path):
    generator = TextGenerator(7)
    folder = tmp_path / "token files"
    rows = [(n * 37 % 101, generator.text(n)) for n in range(101)] + edge_case_rows()
    write_tokens(documents(at_scale, rows), str(folder), str(byte_level), end_id=2)
    (folder / "shards" / "000001-lost-attempt.bin").write_bytes(b"half a shard")

    token_rows = read_tokens(at_scale, str(folder)).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in token_rows]
    assert [row.doc_id for row in token_rows] == sorted(
        n for n, _ in rows if n is not None
    ) + [None] * 2
    assert [row.start for row in token_rows] == lengths_to_offsets(list(map(len, ids)))[
        :-1
    ].tolist()
    tokenizer = Tokenizer.from_file(str(byte_level))
    assert sorted(
        (str(row.doc_id), token_ids) for row, token_ids in zip(token_rows, ids)
    ) == sorted(
        (str(n), [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for n, text in rows
    )
    manifest = read_manifest(at_scale, str(folder)).collect()
    assert len(manifest) > 1
    with open(folder / "shards" / manifest[0].file, "rb") as file:
        assert (Shard(file).bits, Shard(file).document(3).tolist()) == (16, ids[3])


def test_write_tokens_accepts_empty_corpus_and_rejects_overwrite(
    spark, byte_level, tmp_path
):
    write_tokens(documents(spark, []), str(tmp_path), str(byte_level), end_id=2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_tokens(
            documents(spark, [(1, "a")]), str(tmp_path), str(byte_level), end_id=2
        )
