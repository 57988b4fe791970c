"""Piece encoding equals the sentencepiece library's, and decoding gives the text back."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelscope.llm import jobs, piece_bpe

MODEL = piece_bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_FILE))
ENCODER = piece_bpe.PieceEncoder(MODEL)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("▁ab the\n\t\x00　é漢字<0xA>s/😀́1.,'»”"), max_size=60) | st.text(max_size=60))
def test_ids_are_those_of_the_library(text):
    assert ENCODER.encode_batch([text]) == [ENCODER.library.encode(text)]


def test_without_a_safe_cut_the_whole_text_is_one_agenda():
    whole = piece_bpe.PieceEncoder(MODEL)
    whole.kinds = np.ones_like(whole.kinds)  # all characters are of one kind
    texts = ["It's the end, isn't it?  (yes)", "a▁b c", ""]
    assert whole.encode_batch(texts) == ENCODER.encode_batch(texts)


def test_new_short_words_are_merged_side_by_side(monkeypatch):
    encoder = piece_bpe.PieceEncoder(MODEL)
    monkeypatch.setattr(encoder, "merge", lambda part: 1 / 0)  # one by one
    text = "unbelievable strengthening of thshreen and ouquech, isn't it"
    assert encoder.encode_batch([text]) == [encoder.library.encode(text)]


def test_a_word_is_looked_up_once_for_all_texts_of_a_batch():
    class Counted(dict):
        looked_up = 0

        def get(self, part):
            self.looked_up += 1
            return super().get(part)

        def __getitem__(self, part):
            self.looked_up += 1
            return super().__getitem__(part)

    encoder = piece_bpe.PieceEncoder(MODEL)
    encoder._known = Counted()
    texts = ["one two, " * 500, "two one, " * 500, ""]
    assert encoder.encode_batch(texts) == encoder.library.encode(texts)
    assert 0 < encoder._known.looked_up < 20


def test_table(spark):
    long = "ab" * 50_000 + " " + "word " * 50_000
    texts = ["", None, "a b", "a b", "  two  spaces ", "漢字 и ещё", long]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = {r.doc_id: r for r in piece_bpe.tokenize(docs, MODEL).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].ids == ENCODER.library.encode(text or "")
        assert rows[i].decoded == (text or "")
    assert piece_bpe.tokenize(docs.limit(0), MODEL).collect() == []


def test_job_returns_digests(spark, odd_dir):
    found = jobs.document_pieces(spark, odd_dir)
    assert found.columns[:4] == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for row in jobs.documents(spark, odd_dir).collect():
        ids = ENCODER.library.encode(row.text or "")
        want.append((row.doc_id, len(ids), digest(",".join(map(str, ids))), digest(ENCODER.library.decode(ids))))
    assert sorted(map(tuple, found.collect())) == sorted(want)
