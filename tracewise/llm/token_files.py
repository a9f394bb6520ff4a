"""Token ids of a corpus as flat binary files for memory-mapped reading.

The folder holds one set of files per partition, partitions and documents in
ascending order of document id:

* ``*.tokens``: the ids of all documents in a row, little-endian unsigned
  integers of 16 bits if the vocabulary fits, else of 32;
* ``*.offsets``: 64-bit positions in that file, one more than documents;
* ``*.documents``: the documents' 64-bit ids.

The table in ``manifest`` names the files and gives every partition's base: the
number of tokens before it, which is the prefix sum of the partitions' counts.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_letters, ascii_uppercase, digits, punctuation, whitespace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tracewise.llm.tables import column, text_bytes
from tracewise.llm.word_table import byte_letters, joined_texts, numbered, together

#: Words remembered by a worker, and the longest word that is remembered.
REMEMBERED_WORDS = 1_500_000
REMEMBERED_LENGTH = 64
#: New words that are encoded as one text, and bytes of documents that are encoded together.
WORDS_TOGETHER = 500
BYTES_AT_ONCE = 4_000_000
#: Letters whose words need no normalising: small Latin letters, accented ones included.
SMALL_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
SMALL_WORD = re.compile(f"[{SMALL_LETTERS}]+")
#: What a byte is: a letter or digit, a sign that is always cut off those, white space, or (0) anything else.
LETTER, SIGN, SPACE = 1, 2, 4
#: Stands in the files for a document without an id.
NO_ID = -(1 << 63)
MANIFEST = "part int, name string, documents long, tokens long, width int"


class TextEncoder:
    """Encodes texts with a tokenizers-library file.

    Where the tokenizer treats words on their own, texts are cut into words and
    signs, and each distinct one is encoded once, together with the other new ones.
    """

    def __init__(self, definition: bytes, remembered: int = REMEMBERED_WORDS) -> None:
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        one, both = self._encode(["a", "b"]), self._encode(["a b", "\ta \r\n b\x0b\x0c"])
        self.by_word = both == [b"".join(one)] * 2
        normalise, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lower = normalise is not None and normalise.normalize_str(ascii_uppercase) == ascii_uppercase.lower()
        self.kinds = np.zeros(256, np.uint8)
        self.kinds[list((ascii_letters + digits).encode())] = LETTER
        self.kinds[list(whitespace.encode())] = SPACE
        self.kinds[[ord(p) for p in punctuation if p != "'" and cut is not None  # an apostrophe may belong to an ending
                    and all(len(cut.pre_tokenize_str(x + p + x)) == 3 for x in "a1")]] = SIGN
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = {b: c for b, c in byte_letters().items() if b != 32}
        self.plain = self._plain_tokenizer()
        self.known: dict[bytes, bytes] = {}
        self.remembered = remembered

    def _plain_tokenizer(self) -> Tokenizer | None:
        """The bare model, which is faster for words of small letters, if each such word surely is one word to the tokenizer too.

        Its last token then carries the model's word ending, which tells where words end.
        """
        ending = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not (self.by_word and self.lower and ending):
            return None
        if hasattr(self.tokenizer.model, "_resize_cache"):  # words come once, so the library's own memory only costs time
            self.tokenizer.model._resize_cache(0)
        plain = Tokenizer(self.tokenizer.model)
        plain.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        names = self.tokenizer.get_vocab()
        self.last = np.zeros(max(names.values()) + 1, bool)
        self.last[[i for name, i in names.items() if name.endswith(ending)]] = True
        self.width = self.kind.itemsize
        probe = [SMALL_LETTERS[i:] + SMALL_LETTERS[:i] for i in range(len(SMALL_LETTERS))] + list(SMALL_LETTERS) + ["don", "ing"]
        return plain if self._encode_plain(probe, plain) == self._encode(probe) else None

    def _encode_plain(self, words: list[str], plain: Tokenizer) -> list[bytes]:
        """Ids of words of small letters, many words being encoded as one text."""
        found = []
        groups = [words[i:i + WORDS_TOGETHER] for i in range(0, len(words), WORDS_TOGETHER)]
        spelled = [" ".join(g).encode().decode("latin-1").translate(self.letters) for g in groups]
        for group, encoding in zip(groups, plain.encode_batch_fast(spelled, add_special_tokens=False)):
            ids = np.array(encoding.ids, self.kind)
            ends = ((np.flatnonzero(self.last[ids]) + 1) * self.width).tolist()
            packed = ids.tobytes()
            found += [packed[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(group) else self._encode(group)
        return found

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words not met before."""
        spelled = [w.decode("utf-8", "replace") for w in words]
        simple = [bool(self.plain and SMALL_WORD.fullmatch(w)) for w in spelled]
        for wanted, encode in ((True, lambda some: self._encode_plain(some, self.plain)), (False, self._encode)):
            own = [i for i, s in enumerate(simple) if s is wanted]
            if own:  # without a plain tokenizer no word is simple
                self.known.update(zip([words[i] for i in own], encode([spelled[i] for i in own])))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The packed ids of every UTF-8 text."""
        whole = [i for i, t in enumerate(texts) if not self.by_word or any(s in t.lower() for s in self.special)]
        found = dict(zip(whole, self._encode([texts[i].decode("utf-8", "replace") for i in whole])))
        if len(self.known) > self.remembered:
            self.known.clear()
        letters, texts_at = joined_texts([b"" if i in found else t.lower() + b" " if self.lower else t + b" " for i, t in enumerate(texts)])
        kind = self.kinds[letters]
        written = kind != SPACE
        new = np.ones(len(letters), bool)  # a word starts after a space, and where letters or digits meet signs
        new[1:] = ~written[:-1] | ((kind[1:] ^ kind[:-1]) == (LETTER ^ SIGN))
        starts = written & new
        at = np.cumsum(written) - 1  # places without the spaces
        numbers, words = numbered(letters[written], at[starts])
        fresh = [w for w in words if w not in self.known]
        self._learn(fresh)
        bounds = np.append(0, np.cumsum(starts))[texts_at]
        ids = together([self.known[w] for w in words], numbers, bounds)
        for word in fresh:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
        return [found.get(i, own) for i, own in enumerate(ids)]


def _portions(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, about ``BYTES_AT_ONCE`` at a time."""
    portion, size = [], 0
    for text in texts:
        portion.append(text.as_py())
        size += len(portion[-1])
        if size > BYTES_AT_ONCE:
            yield portion
            portion, size = [], 0
    yield portion


@lru_cache(maxsize=2)
def _encoder(definition: bytes) -> TextEncoder:
    return TextEncoder(definition)


def _mounted(folder: str) -> str:
    """The folder as a path that every machine can open."""
    parsed = urlparse(folder)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"token files are memory-mapped and need a mounted shared folder, not {folder}")
    return parsed.path


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every document, append ``end_id`` and write the files into the new folder ``folder``.

    ``folder`` must be on storage that all executors mount.  A null text is empty
    and has the end id alone; a document without an id comes first; repeated rows
    are written each; an empty table gives a manifest without rows.  A task that
    runs again writes files of its own, and the manifest names those of the
    attempt that succeeded.
    """
    path = _mounted(folder)
    os.makedirs(path)
    with open(tokenizer_path, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = np.array([end_id], encoder.kind).tobytes()
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        tokens = documents = 0
        with (open(f"{path}/{name}.tokens", "wb") as ids, open(f"{path}/{name}.offsets", "wb") as offsets,
              open(f"{path}/{name}.documents", "wb") as numbers):
            offsets.write(np.array([0], "<i8").tobytes())
            for batch in batches:
                numbers.write(np.array(batch.column(0).fill_null(NO_ID), "<i8").tobytes())
                for portion in _portions(batch.column(1)):
                    for found in encoder.encode(portion):
                        ids.write(found + end)
                        tokens += len(found) // encoder.kind.itemsize + 1
                        offsets.write(tokens.to_bytes(8, "little"))
                documents += batch.num_rows
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "documents": documents, "tokens": tokens, "width": encoder.kind.itemsize}],
                                         pa.schema([("part", pa.int32()), ("name", pa.string()), ("documents", pa.int64()),
                                                    ("tokens", pa.int64()), ("width", pa.int32())]))

    texts = docs.select(column(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    parts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, MANIFEST)
    rows = sorted((r for r in parts.collect() if r["documents"]), key=lambda r: r["part"])  # one row per partition
    bases = np.cumsum([0] + [r["tokens"] for r in rows]).tolist()
    manifest = docs.sparkSession.createDataFrame([(*r, base) for r, base in zip(rows, bases)], f"{MANIFEST}, base long")
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")


def token_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (tokens before the document), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) of every document."""
    path = _mounted(folder)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                tokens = np.memmap(f"{path}/{part['name']}.tokens", f"<u{part['width']}", "r")
                offsets = np.memmap(f"{path}/{part['name']}.offsets", "<i8", "r")
                numbers = np.memmap(f"{path}/{part['name']}.documents", "<i8", "r")
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(numbers), mask=numbers == NO_ID), pa.array(offsets[:-1] + part["base"]), pa.array(np.diff(offsets)),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    spread = manifest.repartition(max(1, manifest.count()), F.col("part"))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
