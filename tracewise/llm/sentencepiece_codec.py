"""SentencePiece encoding and decoding with the tokenizers library.

The model file's protobuf is read directly, and its pieces, scores, byte pieces
and white-space rules are rebuilt as a tokenizers model.  No piece of the usual
vocabularies continues over a space, so a text is the sequence of its
space-led words, and each distinct word is encoded once per worker, in batches
that the library spreads over threads.  Every word encoded is compared with the
sentencepiece library's own result.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.tables import column
from tracewise.llm.word_table import joined_texts, numbered, together

#: SentencePiece's mark for a space.
MARK = "▁"
SPACE = 32
#: Put before a word so that the reference library adds no space to it; no piece holds this character with others.
STEM = "\x02"
#: Words remembered by a worker, and the longest word that is remembered.
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 64
#: Documents whose new words are encoded in one batch.
DOCUMENTS_AT_ONCE = 500

# Piece types and model types of the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message; numbers of fixed width come as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, data[at:at + size]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file holds, as far as encoding needs it."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    charsmap: bytes = b""
    add_prefix: bool = True
    trim_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                model.pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                model.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                rules = dict(_fields(value))
                model.charsmap = rules.get(2, b"")
                model.add_prefix, model.trim_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return model

    def of_type(self, *types: int) -> list[int]:
        return [i for i, (_, _, kind) in enumerate(self.pieces) if kind in types]


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs that may be joined, the best-scored result first."""
    known = {text for text, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
    ranked = sorted((i for i in model.of_type(NORMAL) if len(model.pieces[i][0]) > 1), key=lambda i: -model.pieces[i][1])
    return [(text[:cut], text[cut:]) for text in (model.pieces[i][0] for i in ranked)
            for cut in range(1, len(text)) if text[:cut] in known and text[cut:] in known]


class PieceCodec:
    """Encodes and decodes texts as the SentencePiece model in ``data`` does."""

    def __init__(self, data: bytes, remembered: int = REMEMBERED_WORDS) -> None:
        import sentencepiece
        from tokenizers import Tokenizer, decoders, models, normalizers

        self.model = PieceModel.parse(data)
        unknown = self.model.of_type(UNKNOWN)[0]
        as_bytes = len(self.model.of_type(BYTE)) == 256
        if self.model.kind == BPE:
            vocabulary = {text: i for i, (text, _, _) in enumerate(self.model.pieces)}
            library = models.BPE(vocabulary, _merges(self.model), unk_token=self.model.pieces[unknown][0], fuse_unk=True, byte_fallback=as_bytes)
        elif self.model.kind == UNIGRAM:
            library = models.Unigram([(text, score) for text, score, _ in self.model.pieces], unknown, as_bytes)
        else:
            raise ValueError("only unigram and BPE models can be rebuilt")
        if hasattr(library, "_resize_cache"):  # words come once, so the library's own memory only costs time
            library._resize_cache(0)
        self.tokenizer = Tokenizer(library)
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.charsmap = normalizers.Precompiled(self.model.charsmap) if self.model.charsmap else None
        self.cuts = self._cuts(as_bytes)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.spelled = [_spelling(text, kind) for text, _, kind in self.model.pieces]
        self.known: dict[bytes, bytes] = {}
        self.remembered = remembered
        self.differing: set[bytes] = set()

    def _cuts(self, as_bytes: bool) -> np.ndarray:
        """Where no piece can reach over: a table of a byte and the next one.

        Such places split a text into words that are encoded on their own.  Without
        byte pieces, unknown characters in a row share one id, so only a space cuts.
        """
        cuts = np.ones((256, 256), bool)
        for text, _, kind in self.model.pieces:
            if kind in (NORMAL, USER_DEFINED):
                letters = np.frombuffer(text.replace(MARK, " ").encode(), np.uint8)
                cuts[letters[:-1], letters[1:]] = False
        cuts[:, 0x80:0xC0] = False  # the further bytes of a character
        if self.model.trim_spaces:  # the reference library would trim a lone space
            cuts[SPACE] = False
        if not as_bytes or self.model.of_type(USER_DEFINED):
            cuts[:, np.arange(256) != SPACE] = False
        return cuts

    def normalised(self, text: str) -> bytes:
        """The text as the pieces see it: mapped characters, a space in front, and spaces also where the mark stands."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.trim_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        return ((" " if self.model.add_prefix and text else "") + text.replace(MARK, " ")).encode()

    def _learn(self, words: list[bytes]) -> None:
        """Encode words not met before, and hold each against the reference library."""
        spelled = [w.decode("utf-8", "replace") for w in words]
        stem = len(self.reference.encode(STEM))
        expected = self.reference.encode([STEM + w for w in spelled], num_threads=1)
        found = self.tokenizer.encode_batch_fast([w.replace(" ", MARK) for w in spelled], add_special_tokens=False)
        for word, encoding, reference in zip(words, found, expected):
            ids = encoding.ids
            if ids != reference[stem:]:
                self.differing.add(word)
            self.known[word] = np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """Ids of every text as little-endian 32-bit integers, and whether they equal the reference library's."""
        if len(self.known) > self.remembered:
            self.known.clear()
        letters, texts_at = joined_texts([self.normalised(t) for t in texts])
        starts = np.zeros(len(letters) + 1, bool)
        starts[texts_at] = True
        starts[1:-1] |= self.cuts[letters[:-1], letters[1:]]
        starts = starts[:-1]
        numbers, words = numbered(letters, np.flatnonzero(starts))
        new = [w for w in words if w not in self.known]
        self._learn(new)
        bounds = np.append(0, np.cumsum(starts))[texts_at]
        ids = together([self.known[w] for w in words], numbers, bounds)
        other = np.array([w in self.differing for w in words], bool)[numbers] if self.differing else np.zeros(len(numbers), bool)
        same = np.diff(np.append(0, np.cumsum(other))[bounds]) == 0
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
        return ids, same.tolist()

    def decode(self, ids: np.ndarray) -> str:
        """Text of an id sequence, without the space that encoding puts in front."""
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.model.add_prefix else text


def _spelling(text: str, kind: int) -> bytes:
    """What an id stands for in a decoded text."""
    if kind == BYTE:
        return bytes([int(text[3:5], 16)])
    return {CONTROL: b"", UNKNOWN: " \u2047 ".encode()}.get(kind, text.replace(MARK, " ").encode())


@lru_cache(maxsize=2)
def _codec(data: bytes, threads: int) -> PieceCodec:
    """One codec per worker process; the library reads its thread settings at its first use."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    return PieceCodec(data)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                     threads: int = 2) -> DataFrame:
    """Piece ids of every document, and the proof that they are right.

    Returns one row per document: ``doc_id``, ``n_tokens``, ``token_ids``, ``parity``
    (the ids equal those of the sentencepiece library) and ``round_trip`` (decoding
    the ids gives the text back; a model that maps characters or trims spaces
    gives back the mapped text, and this is then false).

    ``model_path`` is read where the job starts and need not exist elsewhere.
    Null and empty texts have no ids.  Repeated rows are encoded each; an empty
    table gives no rows.
    """
    with open(model_path, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(data.value, threads)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                texts = part.column(1).to_pylist()
                ids, same = codec.encode(texts)
                flat = np.frombuffer(b"".join(ids), "<i4")
                ends = np.cumsum([0] + [len(i) // 4 for i in ids])
                back = [codec.decode(flat[a:b]) == t for a, b, t in zip(ends, ends[1:], texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                     pa.array(same), pa.array(back)], names=["doc_id", "n_tokens", "token_ids", "parity", "round_trip"])

    texts = docs.select(column(id_col).alias("doc_id"), F.coalesce(column(text_col).cast("string"), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {id_type}, n_tokens long, token_ids array<int>, parity boolean, round_trip boolean")
