"""SentencePiece encoding and decoding on the multithreaded tokenizers backend.

The model file is parsed and its parts are rebuilt: normaliser, metaspace
marker, piece scores (unigram) or the merges they imply (BPE), and byte
fallback. Ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from txnrisk.llm.common import read_table, steps, utf8

MARK = "▁"  # stands for a space inside pieces
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4
PLAIN = re.compile(f" [^ {MARK}]+").fullmatch  # a word after one space, whose ids show where it starts
CACHED_WORDS = 200_000
JOINED_WORDS, BATCH_TEXTS = 100, 50  # new words in one text, and such texts encoded at once
THREADS = 2  # of each Python worker; every one needs memory of its own
# Texts beside the model's own pieces on which both libraries must agree.
PROBES = ["", " ", "  two  spaces ", "line\nbreak\ttab", "\u65e5\u672c \U0001f389", "<s> a </s>", "e\u0301 \u00e9"]


def _merges(pieces: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that form another piece, best score first, then the longest left part."""
    found = [(-score, piece[:cut], piece[cut:]) for piece, score in pieces.items()
             for cut in range(1, len(piece)) if piece[:cut] in pieces and piece[cut:] in pieces]
    found.sort(key=lambda x: (x[0], -len(x[1])))
    return [(left, right) for _, left, right in found]


def build_tokenizer(model: bytes) -> Tokenizer:
    """Rebuild a SentencePiece unigram or BPE model from its serialised protobuf."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules, kind = proto.normalizer_spec, proto.trainer_spec.model_type
    if not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("models without a leading space marker are not supported")
    if any(p.type == USER_DEFINED for p in proto.pieces):
        raise ValueError("models with user-defined symbols are not supported")
    unknown = next(p.piece for p in proto.pieces if p.type == UNKNOWN)
    fallback = proto.trainer_spec.byte_fallback
    if kind == BPE:
        normal = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        tokenizer = Tokenizer(models.BPE({p.piece: i for i, p in enumerate(proto.pieces)},
                                         _merges(normal), unk_token=unknown, fuse_unk=True,
                                         byte_fallback=fallback))
    elif kind == UNIGRAM:
        # Control and byte pieces never match their own names in a text.
        never = min(p.score for p in proto.pieces) - 1000
        tokenizer = Tokenizer(models.Unigram(
            [(p.piece, p.score if p.type == NORMAL else never) for p in proto.pieces],
            unk_id=next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN),
            byte_fallback=fallback))
    else:
        raise ValueError("only unigram and BPE models are supported")

    chain = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        chain += [normalizers.Replace(Regex(r"\A +| +\z"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    chain += [normalizers.Prepend(MARK)] if rules.add_dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*chain, normalizers.Replace(" ", MARK)])
    if words_stand_alone(proto):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex(f"{MARK}+[^{MARK}]*|[^{MARK}]+"), "isolated")
    tokenizer.decoder = decoders.Sequence([
        decoders.ByteFallback(), decoders.Fuse(), decoders.Replace(MARK, " "),
        *([decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else [])])
    return tokenizer


def words_stand_alone(proto) -> bool:
    """Whether no piece reaches over the start of a word, so that each word has its own ids."""
    return not any(MARK in p.piece.lstrip(MARK) for p in proto.pieces)


class Codec:
    """Encodes and decodes batches of texts with one model.

    Where the model allows it, each distinct word is encoded, held against the
    sentencepiece library and decoded again only once while it stays in the cache.
    With ``checked``, so is every piece of the model at the start.
    """

    def __init__(self, model: bytes, cached_words: int = CACHED_WORDS, checked: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.tokenizer, self.cached_words = build_tokenizer(model), cached_words
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.space = self.tokenizer.token_to_id(MARK)
        self.by_word = self.space is not None and words_stand_alone(proto) \
            and not (rules.precompiled_charsmap or rules.remove_extra_whitespaces)
        self.opening = np.array([p.piece.startswith(MARK) for p in proto.pieces])
        self.library = SentencePieceProcessor(model_proto=model)
        self.words: dict[str, int] = {}  # numbers of the cached words, in order
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)
        self.lossy, self.uses = np.empty(0, bool), np.empty(0, np.int64)
        if checked:
            self._check_parity([p.piece.replace(MARK, " ") for p in proto.pieces] + PROBES)

    def _check_parity(self, texts: list[str]) -> None:
        """Fail unless both libraries give the same ids for every piece and the probes."""
        starts, ids, _ = self.encode(texts)
        for i, expected in enumerate(self.library.encode(texts)):
            if ids[starts[i]:starts[i + 1]].tolist() != expected:
                raise ValueError(f"this model is encoded differently by sentencepiece: {texts[i]!r}")

    def encode(self, texts: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each text's ids start, all ids, and whether they decode to the text again."""
        if not self.by_word:
            texts = texts if isinstance(texts, list) else texts.to_pylist()
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            same = [a == b for a, b in zip(self.decode(found), texts)]
            starts = np.append(0, np.cumsum([len(x) for x in found], dtype=np.int64))
            return starts, np.fromiter(chain.from_iterable(found), np.int32), np.array(same, bool)
        words, first = self._split(pa.array(texts, pa.large_string()))
        distinct = words.dictionary_encode()
        numbers = self._numbers(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
        size = np.diff(self.starts)[numbers]
        ends = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(self.starts[numbers] - ends[:-1], size) + np.arange(ends[-1])]
        lost = np.append(0, np.cumsum(self.lossy[numbers]))
        return ends[first], ids, np.diff(lost[first]) == 0

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, each with the spaces before it, and where every text's words start."""
        longer = pa.compute.binary_join_element_wise(pa.scalar(self.prefix, texts.type), texts, pa.scalar("", texts.type))
        data, starts = utf8(pa.compute.if_else(pa.compute.equal(texts, ""), texts, longer))
        begins = np.append(data == ord(" "), True)
        begins[1:] &= data != ord(" ")
        begins[starts] = True
        places = np.flatnonzero(begins)
        return (pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data)),
                np.searchsorted(places, starts))

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Places of distinct words in the cache; new ones are encoded first."""
        new = [word for word in words if word not in self.words]
        if len(self.words) + len(new) > self.cached_words:
            self._forget_rare()
            new = [word for word in words if word not in self.words]
        plain = [word for word in new if PLAIN(word)]
        groups = [plain[at:at + JOINED_WORDS] for at in range(0, len(plain), JOINED_WORDS)]
        groups += [[word] for word in new if not PLAIN(word)]
        for at in range(0, len(groups), BATCH_TEXTS):
            self._learn(groups[at:at + BATCH_TEXTS])
        numbers = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        self.uses[numbers] += 1
        return numbers

    def _forget_rare(self) -> None:
        """Keep the words that came up in several batches, or none if they fill half of the cache."""
        kept = np.flatnonzero(self.uses > 1)
        kept = kept[:0] if 2 * len(kept) > self.cached_words else kept
        names = list(self.words)
        size = np.diff(self.starts)[kept]
        starts = np.append(0, np.cumsum(size))
        self.ids = self.ids[np.repeat(self.starts[kept] - starts[:-1], size) + np.arange(starts[-1])]
        self.words = {names[i]: n for n, i in enumerate(kept)}
        self.starts, self.lossy, self.uses = starts, self.lossy[kept], np.zeros(len(kept), np.int64)

    def _learn(self, groups: list[list[str]]) -> None:
        """Add new words to the cache. Words of a group are handled as one text, since each has its own ids."""
        texts = ["".join(words)[len(self.prefix):] for words in groups]
        # A lone space is all prefix, for which the libraries have no ids, but stands between words.
        found = [e.ids if text else [self.space] for text, e in
                 zip(texts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))]
        sizes, lossy = [], []
        for words, text, ids, expected, back in zip(groups, texts, found, self.library.encode(texts), self.decode(found)):
            if text and ids != expected:
                raise ValueError(f"this model is encoded differently by sentencepiece: {text!r}")
            opening = np.flatnonzero(self.opening[ids]) if len(words) > 1 else np.zeros(1, np.int64)
            size = np.diff(np.append(opening, len(ids)))
            sizes.append(size)
            if back == text or len(words) == 1:
                lossy.append(np.full(len(words), back != text))
            else:
                own = self.decode([x.tolist() for x in np.split(ids, opening[1:])])
                lossy.append(np.array([a != word[len(self.prefix):] for a, word in zip(own, words)]))
        size = np.concatenate(sizes)
        names = list(chain.from_iterable(groups))
        if len(size) != len(names):
            raise ValueError("this model has ids that reach over the start of a word")
        self.words.update(zip(names, range(len(self.words), len(self.words) + len(names))))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(size))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32))
        self.lossy = np.append(self.lossy, np.concatenate(lossy))
        self.uses = np.append(self.uses, np.zeros(len(names), np.int64))

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The texts behind lists of ids."""
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``lossless`` (the ids decode to exactly this text) to every row.

    Null and empty texts have no ids and are lossless. Columns of these names
    are replaced. The model, a few megabytes at most, travels with the tasks.
    It is checked against the sentencepiece library before they start.
    """
    Codec(model)
    kept = df.drop("token_ids", "lossless")
    schema = T.StructType([*kept.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("lossless", T.BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model, checked=False)
        for batch in steps(batches, text):
            starts, ids, same = codec.encode(batch.column(text).fill_null(""))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids)),
                 pa.array(same)], [*batch.schema.names, "token_ids", "lossless"])

    return kept.mapInArrow(encode, schema)


def decode_tokens(df: DataFrame, model: bytes, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Add the ``text`` behind each list of ids (null for null), replacing a column of that name."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(model, checked=False)
        for lists in batches:
            texts = codec.decode([x or [] for x in lists.to_pylist()])
            yield pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return df.withColumn(text, decode(ids))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, with their number and whether they give the text back."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(documents, model_bytes()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "lossless", "token_ids")
