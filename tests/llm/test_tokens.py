"""Encoding, packing and token files against the tokenizer. The texts are made up for the tests."""

import os
import tempfile
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.llm.chunked_bpe import ChunkEncoder, decode_documents, encode_documents
from tallyframe.llm.encoder import encoder, tokenizer_json
from tallyframe.llm.packing import pack
from tallyframe.llm.token_files import pack_blocks, read_tokens, unpack_blocks, write_tokens

WORDS = ["hello", "World's", "naïve", "12,5%", "...", "<|endoftext|>", "é", "漢字", "İ", "Σ", "\x85", "\xa0", "don't", "'", "re"]
TEXTS = [None, "", "Hello hello", "a b " * 3000, "x" * 3000, "漢字 and latin", " ".join(WORDS), " ".join(WORDS)]


def plain():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


def documents(spark):
    return spark.createDataFrame([(i * 3 % len(TEXTS), t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(WORDS), st.text(max_size=8)), max_size=40), st.sampled_from(["", " ", "\n"]))
def test_encoders_agree_with_the_tokenizer(parts, space):
    text = space.join(parts).encode("utf-8", "ignore").decode()
    words = encoder(tokenizer_json())
    expected = ids_of(plain_tokenizer, text).tobytes()
    assert words.encode(text) == expected
    assert ChunkEncoder(words).encode(text) == expected


plain_tokenizer = plain()


def test_shared_passages_are_encoded_once():
    passage = " ".join(f"word{i} of passage" for i in range(2000))
    chunks = ChunkEncoder(encoder(tokenizer_json()))
    for text in (passage, "another start " + passage, passage[17:] + " and end"):
        assert chunks.encode(text) == ids_of(plain_tokenizer, text).tobytes()
    assert chunks.reused > 20


def test_documents_encode_and_decode(spark):
    encoded = encode_documents(documents(spark))
    texts = {r.id: r.text for r in decode_documents(encoded).collect()}
    for i, text in enumerate(TEXTS):
        assert texts[i * 3 % len(TEXTS)] == plain_tokenizer.decode(ids_of(plain_tokenizer, text).tolist(), skip_special_tokens=False)


def test_packed_documents_hold_all_ids(spark):
    pieces = pack(documents(spark)).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in pieces if r.id == i * 3 % len(TEXTS)), key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == np.append(ids_of(plain_tokenizer, text), 0).astype("<u4").tobytes()
        assert all(zlib.crc32(r.ids) == r.ids_crc32 and r.length == len(r.ids) // 4 <= 2048 for r in own)
    assert pack(documents(spark).limit(0)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=20), st.integers(0, 3000), st.integers(0, 60000))
def test_blocks_come_back(large, n, most):
    ids = np.concatenate([np.random.default_rng(n).integers(0, most + 1, n), np.array(large, np.int64)]).astype(np.uint32)
    assert (unpack_blocks(pack_blocks(ids), len(ids)) == ids).all()


def test_token_files_come_back_in_order(spark):
    path = tempfile.mkdtemp(prefix="tokens-") + "/new"
    write_tokens(documents(spark), path)
    start = 0
    for row in sorted(read_tokens(spark, path).collect(), key=lambda r: r.id):
        text = next(t for i, t in enumerate(TEXTS) if i * 3 % len(TEXTS) == row.id)
        assert row.token_ids == np.append(ids_of(plain_tokenizer, text), 1).astype("<u4").tobytes()
        assert (row.start, row.n_tokens) == (start, len(row.token_ids) // 4)
        start += row.n_tokens
    write_tokens(documents(spark).limit(0), path + "-empty")
    assert read_tokens(spark, path + "-empty").count() == 0
