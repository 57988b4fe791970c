"""Encoding equals the reference implementation of the same ranks; decoding gives the text back."""

import os
import random
import tracemalloc

import pytest
import tiktoken

from funnelscope.llm import byte_bpe, jobs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", "a", "  a ", "don't we'll I'M", "<|endoftext|>", "a" * 5000, "é" * 70, "\x1c a\x1f", "日本語 123４５", "🙂👩‍👧 ok", "x\n\n\n  y\t", "ab" * 40]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_reference_on_random_texts(ranks, reference):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choice("ab cd'\n\t\x0béß漢!?123") for _ in range(draw.randint(1, 90))) for _ in range(500)]
    encoder = byte_bpe.BytePairEncoder(ranks)
    for text, ids in zip(texts, encoder.encode_batch(texts), strict=True):
        assert ids == reference.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_both_ways_of_merging_agree(ranks):
    encoder = byte_bpe.BytePairEncoder(ranks)
    pieces = [b"thonestlying", b"aaaaaaaaaaaaaaa", b"\xff\x00\x80", b"zz", b"unbelievableness"]
    assert encoder.merge_short(pieces, 16) == [tuple(encoder.merge_long(p)) for p in pieces]


def test_remembered_pieces_take_little_room(ranks):
    draw = random.Random(5)
    encoder = byte_bpe.BytePairEncoder(ranks)
    text = " ".join("".join(draw.choices("abcdefghijklmnop", k=10)) for _ in range(50_000))
    tracemalloc.start()
    encoder.encode_batch([text])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 250 * 50_000


def test_every_row_gets_its_ids(spark, ranks, reference):
    rows = [(1, "one two", 7), (1, "one two", 7), (2, None, 7), (None, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    found = {(r["doc_id"], tuple(r["ids"]), bytes(r["decoded"])) for r in byte_bpe.tokenize(docs, ranks).collect()}
    assert found == {(1, tuple(reference.encode_ordinary("one two")), b"one two"), (2, (), b""), (None, (), b"")}
    assert byte_bpe.tokenize(docs, ranks).count() == 4
    assert byte_bpe.tokenize(docs.limit(0), ranks).count() == 0
