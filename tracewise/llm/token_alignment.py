"""How the tokens of two tokenizers line up, over a whole corpus.

Texts are grouped by their full wording first, so each distinct text is tokenized
and aligned once and its token pairs count as often as documents hold it.  Byte
offsets where a token of both tokenizers ends cut a text into groups; every token of
one side is linked with every token of the other side in its group.

Both tokenizers treat a word that follows a single space on its own, so a worker
aligns each distinct word once and remembers it.  The corpus-wide counts of the most
frequent pairs are sent to every executor in a table of fixed size; the other pairs
of a text are looked up by a join.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.tables import checkpointed, column
from tracewise.llm.word_table import byte_letters, joined_texts, numbered, together

#: Words remembered by a worker, and the longest word that is remembered.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 64
#: Pairs whose counts are sent to every executor (13 bytes each).
FREQUENT_PAIRS = 1_000_000
#: The words of byte-level tokenizers: endings after an apostrophe, letters, digits or signs with a space before them, white space.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: New words that are encoded as one text.
WORDS_TOGETHER = 500
#: Letters of text that are tokenized together, and links that a task counts at once.
LETTERS_AT_ONCE = 2_000_000
LINKS_AT_ONCE = 4_000_000

#: Bytes that may follow a single space where a text is cut there: all but white space and first bytes of wider white space.
_WORD_START = np.ones(256, bool)
_WORD_START[[*b" \t\n\v\f\r", *range(28, 32), 0xC2, 0xE1, 0xE2, 0xE3]] = False


def _merges(definition: bytes) -> list[list[str]]:
    """The merges of a tokenizers-library file, first to last."""
    return [m.split(" ") if isinstance(m, str) else m for m in json.loads(definition)["model"]["merges"]]


def _stands_alone(word: bytes) -> bool:
    """Whether white space at the word's edges could run into its neighbour's."""
    return not _WORD_START[(word + b" ")[1]] or word[-1] <= 32 or word[-1] >= 128


class Alignment(NamedTuple):
    """How texts look under both tokenizers; ``links`` holds 64-bit pair codes, ``groups`` the ids in writing."""

    counts: np.ndarray  # three columns: tokens of A, tokens of B, groups
    links: list[bytes]
    groups: list[bytes]


def groups_of(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ends, first tokens of A, first tokens of B) of the groups between common ends; both lists end with the total."""
    ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return (ends, np.append(0, np.searchsorted(a_ends, ends) + 1), np.append(0, np.searchsorted(b_ends, ends) + 1))


class PairAligner:
    """Aligns texts under a byte-level tokenizer file (A) and a SentencePiece model (B)."""

    def __init__(self, definition: bytes, model: bytes, remembered: int = REMEMBERED_WORDS) -> None:
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        file = Tokenizer.from_buffer(definition)
        letters = {c: b for b, c in byte_letters().items()}
        names = [file.id_to_token(i) for i in range(file.get_vocab_size())]
        special = file.get_added_tokens_decoder().keys()
        self.a_bytes = [b"" if i in special else bytes(map(letters.get, name)) for i, name in enumerate(names)]
        ranks = {name: i for i, name in enumerate(self.a_bytes) if name}
        merged = [ranks[bytes(map(letters.get, "".join(pair)))] for pair in _merges(definition)]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        self.a = tiktoken.Encoding("A", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        self.factor = len(pieces)
        #: Each id as it is written at the start of a group, at the start of B's side, and elsewhere.
        self.written = pa.array([f"{sign}{i}".encode() for sign in ";|," for i in range(max(len(names), len(pieces)))])
        #: What a word gives; (-1, -1, -1) if its tokens do not spell it.
        self.known: dict[bytes, tuple[tuple[int, int, int], bytes, bytes]] = {}
        self.remembered = remembered

    def _learn(self, words: list[bytes]) -> None:
        """Align words that begin with a space, all of them in one go."""
        if not words:
            return
        words = sorted(words, key=_stands_alone)  # the others are encoded as one text
        alone = sum(map(_stands_alone, words))
        joined = [b"".join(words[:len(words) - alone][i:i + WORDS_TOGETHER]) for i in range(0, len(words) - alone, WORDS_TOGETHER)]
        found_a = [self.a.encode_ordinary(w.decode()) for w in joined + words[len(words) - alone:]]
        found_b = self.b.encode([w[1:].decode() for w in words], num_threads=1)
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (found_a, found_b))

        sizes, b_at = np.array(list(map(len, words)), np.int64), np.cumsum([0, *map(len, found_b)])
        b_lengths = np.diff(np.append(0, np.cumsum(self.b_sizes[b]))[b_at])
        if (b_lengths != sizes).any() or b"".join([self.b_bytes[i] for i in b.tolist()]) != b"".join(words):
            right = [b"".join([self.b_bytes[i] for i in ids]) == w for w, ids in zip(words, found_b)]
            self.known.update((w, ((-1, -1, -1), b"", b"")) for w, ok in zip(words, right) if not ok)
            return self._learn([w for w, ok in zip(words, right) if ok])
        ends, a_at, b_at = groups_of(a, np.cumsum(self.a_sizes[a]), b, np.cumsum(self.b_sizes[b]))
        n_a, n_b = np.diff(a_at), np.diff(b_at)

        group_of_a = np.repeat(np.arange(len(ends)), n_a)
        partners = n_b[group_of_a]  # every token of A meets all of B's in its group, in order
        within = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        codes = np.repeat(a, partners) * self.factor + b[np.repeat(b_at[group_of_a], partners) + within]

        size, order = len(self.written) // 3, np.empty(len(a) + len(b), np.int64)
        a_sign, b_sign = np.full(len(a), 2), np.full(len(b), 2)
        a_sign[a_at[:-1]], b_sign[b_at[:-1]] = 0, 1
        order[np.arange(len(a)) + b_at[group_of_a]] = a + a_sign * size
        order[np.arange(len(b)) + np.repeat(a_at[1:], n_b)] = b + b_sign * size

        word_ends = np.searchsorted(ends, np.cumsum(sizes)) + 1
        groups_at = np.append(0, word_ends)
        links_at = np.append(0, np.cumsum(n_a * n_b))[groups_at] * 8
        packed, written = codes.astype("<i8").tobytes(), self.written.take(pa.array(order))
        text_at = np.frombuffer(written.buffers()[1], "<i4")[(a_at + b_at)[groups_at]]
        text = written.buffers()[2].to_pybytes()
        counts = np.stack([np.diff(a_at[groups_at]), np.diff(b_at[groups_at]), np.diff(groups_at)], 1).tolist()
        self.known.update((w, (c, packed[p:q], text[r:s])) for w, c, p, q, r, s in
                          zip(words, counts, links_at.tolist(), links_at[1:].tolist(), text_at.tolist(), text_at[1:].tolist()))

    def align(self, texts: list[bytes]) -> Alignment:
        """The alignment of every UTF-8 text with a space in front; nothing for an empty text or one whose tokens do not spell it."""
        if len(self.known) > self.remembered:
            self.known.clear()
        letters, texts_at = joined_texts([b" " + t if t else t for t in texts])
        starts = np.zeros(len(letters) + 1, bool)
        starts[texts_at] = True
        starts[1:-2] |= (letters[1:-1] == 32) & (letters[:-2] != 32) & _WORD_START[letters[2:]]
        starts = starts[:-1]
        numbers, words = numbered(letters, np.flatnonzero(starts))
        new = [w for w in words if w not in self.known]
        self._learn(new)
        bounds = np.append(0, np.cumsum(starts))[texts_at]
        values = [self.known[w] for w in words]
        counts = np.array([v[0] for v in values], np.int64).reshape(-1, 3)[numbers]
        wrong = np.diff(np.append(0, np.cumsum(counts[:, 0] < 0))[bounds]) > 0
        sums = np.diff(np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(counts, 0)])[bounds], axis=0)
        sums[wrong] = 0
        links, groups = (together([v[i] for v in values], numbers, bounds) for i in (1, 2))
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
        return Alignment(sums, [b"" if w else x for w, x in zip(wrong, links)], [b"" if w else x[1:] for w, x in zip(wrong, groups)])


@lru_cache(maxsize=1)
def _aligner(definition: bytes, model: bytes) -> PairAligner:
    return PairAligner(definition, model)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``LETTERS_AT_ONCE`` bytes of text."""
    start = size = 0
    for i, text in enumerate(batch.column("text")):
        size += text.as_buffer().size
        if size > LETTERS_AT_ONCE or i == batch.num_rows - 1:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, n): in how many documents of the task each pair is linked; a pair may come several times."""
    pairs, times, size = [], [], 0

    def summed() -> pa.RecordBatch:
        codes, at = np.unique(np.concatenate(pairs), return_inverse=True)
        n = np.bincount(at, np.concatenate(times), len(codes)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], names=["pair", "n"])

    for batch in batches:
        for links, copies in zip(batch.column(0), batch.column(1).to_pylist()):
            codes = np.unique(np.frombuffer(links.as_buffer(), "<i8"))
            pairs.append(codes)
            times.append(np.full(len(codes), copies))
            size += len(codes)
            if size > LINKS_AT_ONCE:
                yield summed()
                pairs, times, size = [], [], 0
    if size:
        yield summed()


def _frequent(pairs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(codes, counts, whether best, least count) of all pairs from some count on, at most ``most`` of them."""
    size = F.floor(F.log2("count")).cast("int")
    least, room = 64, most
    for row in sorted(pairs.groupBy(size.alias("size")).count().collect(), reverse=True):  # at most 64 rows
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    table = pairs.filter(F.col("count") >= F.lit(2.0 ** least)).toPandas().sort_values("pair")
    return table["pair"].to_numpy(np.int64), table["count"].to_numpy(np.int64), table["best"].to_numpy(bool), room


def aligned_tokens(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                   frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How every document's tokens of two tokenizers line up.

    A is the byte-level tokenizer file ``tokenizer_path``, applied to a space and
    the text; B is the SentencePiece model ``model_path``, which adds that space
    itself.  Special tokens in a text are plain text.  Returns one row per document:
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (linked token
    pairs), ``n_best`` (links whose pair stands in as many documents as any pair
    of the same A id), ``count_sum`` (over links, the documents that hold the pair)
    and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, or one that either side's tokens do not spell (the mark
    U+2581 stands for a space), has zeros and an empty hash.  Repeated rows and
    ids count as documents of their own.  Very long texts are cut at single spaces
    and need memory for their own tokens only.  An empty table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_path, "rb") as definition, open(model_path, "rb") as model:
        files = context.broadcast((definition.read(), model.read()))

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for part in (p for batch in batches for p in _portions(batch)):
            counts, links, groups = aligner.align(part.column("text").to_pylist())
            digests = [sha256(g).hexdigest() if g else "" for g in groups]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("copies"), *(pa.array(counts[:, i]) for i in range(3)),
                 pa.array(digests), pa.array(links, pa.binary())],
                names=["key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    text = F.coalesce(column(text_col).cast("string"), F.lit(""))
    key = F.unhex(F.sha2("text", 256)).alias("key")
    distinct = docs.select(text.alias("text")).groupBy("text").agg(F.count("*").alias("copies")).select("text", "copies", key)
    measured = checkpointed(distinct.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        aligned, "key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"))

    factor = len_of_pieces(files.value[1])
    counts = checkpointed(measured.select("links", "copies").mapInArrow(_count_pairs, "pair long, n long")
                          .groupBy("pair").agg(F.sum("n").alias("count")))
    first = F.floor(F.col("pair") / F.lit(factor))
    highest = counts.groupBy(first.alias("first")).agg(F.max("count").alias("highest"))
    pairs = checkpointed(counts.join(highest, first == F.col("first")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    codes, times, best, room = _frequent(pairs, frequent_pairs)
    table = context.broadcast((codes, times, best))

    def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, times, best = table.value
        for batch in batches:
            sums, bests, rest = [], [], []
            for links in batch.column("links"):
                own = np.frombuffer(links.as_buffer(), "<i8")
                at = np.minimum(np.searchsorted(codes, own), len(codes) - 1) if len(codes) else np.zeros(len(own), np.int64)
                hit = codes[at] == own if len(codes) else np.zeros(len(own), bool)
                sums.append(int(times[at[hit]].sum()))
                bests.append(int(best[at[hit]].sum()))
                rest.append(own[~hit])
            ends = np.cumsum([0] + [len(r) for r in rest])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(bests, pa.int64()), pa.array(sums, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rest)))], names=["key", "n_best", "count_sum", "rest"])

    scored = measured.select("key", "links").mapInArrow(looked_up, "key binary, n_best long, count_sum long, rest array<long>")
    if room < 0:  # some pairs are too rare for the table
        scored = checkpointed(scored)
        rare = (scored.select("key", F.explode("rest").alias("pair")).groupBy("key", "pair").agg(F.count("*").alias("n"))
                .join(pairs, "pair").select("key", F.when(F.col("best"), F.col("n")).otherwise(0).alias("n_best"), (F.col("n") * F.col("count")).alias("count_sum")))
        scored = scored.drop("rest").union(rare).groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    sizes = measured.select(F.col("key").alias("of"), "n_a", "n_b", "n_groups", F.expr("cast(octet_length(links) / 8 as long)").alias("n_links"), "groups_sha256")
    results = checkpointed(sizes.join(scored.drop("rest"), F.col("of") == F.col("key")).drop("key"))
    ids = docs.select(column(id_col).alias("doc_id"), text.alias("text")).select("doc_id", key)
    return ids.join(results, F.col("key") == F.col("of")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def len_of_pieces(model: bytes) -> int:
    """Size of a SentencePiece model's vocabulary."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
