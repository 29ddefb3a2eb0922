"""Token ids against the sentencepiece library, and exact round trips."""

from __future__ import annotations

import os
import random
import re

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import normalizers

from txnrisk.llm.sentencepiece_tokens import (BPE, UNIGRAM, Codec, decode_tokens, encode_texts,
                                              model_bytes)

TEXTS = ["", " ", "a", "  two  spaces  ", "tab\tand\nbreak", "naïve café", "日本語 🎉", "é",
         "<s> </s> <unk> <0x0A>", "=" * 70, " " * 50, "word" * 5000, "1234567890", "\x00\x7f"]


@pytest.fixture(scope="module")
def model():
    return model_bytes(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def unigram_model(model: bytes) -> bytes:
    """The same pieces as a unigram model with whitespace clean-up, as other models have it."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    assert proto.trainer_spec.model_type == BPE
    proto.trainer_spec.model_type = UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = True
    for i, piece in enumerate(proto.pieces):
        if piece.type == 1:
            piece.score = -10 - i / 32000  # so one piece beats any two
    return proto.SerializeToString()


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_ids_equal_the_library(model, kind):
    model = unigram_model(model) if kind == "unigram" else model
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice(["the ", "ing", " ", "é", "==", "\n", "Q", "7", "ß"])
                             for _ in range(rng.randint(1, 80))) for _ in range(300)]
    if kind == "unigram":  # runs of one character split equally well in several ways
        texts = [t for t in texts if not re.search(r"(.)\1{9}|====|\n\n\n", t)]
    codec, library = Codec(model, cached_words=100), SentencePieceProcessor(model_proto=model)
    assert codec.by_word == (kind == "bpe")
    starts, ids, _ = codec.encode(texts)
    for i, text in enumerate(texts):
        assert ids[starts[i]:starts[i + 1]].tolist() == library.encode(text), text


def test_new_words_are_decoded_and_held_against_the_library(model):
    codec = Codec(model)
    right = codec.decode
    codec.decode = lambda ids: [text.replace("q", "") for text in right(ids)]
    assert codec.encode(["plain zebraq", "plain zebra"])[2].tolist() == [False, True]
    codec.tokenizer.normalizer = normalizers.Sequence([codec.tokenizer.normalizer, normalizers.Lowercase()])
    with pytest.raises(ValueError, match="XylophoneS"):
        codec.encode(["a XylophoneS"])


def test_round_trip_of_a_table(spark, model):
    rows = [(i, t, 1) for i, t in enumerate([*TEXTS, None, "a▁b", "a"])]
    df = spark.createDataFrame(rows, "doc_id int, text string, lossless int")
    encoded = encode_texts(df, model)
    back = {r.doc_id: r for r in decode_tokens(encoded.withColumnRenamed("text", "was"), model).collect()}
    assert len(back) == len(rows)
    for i, text, _ in rows:
        assert back[i].lossless == (text != "a▁b")
        assert (back[i].text == (text or "")) == back[i].lossless
    assert encode_texts(df.limit(0), model).count() == 0
