"""Secrets in documents: known patterns, and formats learned from what they match.

The values that the patterns find are labelled credentials.  For each kind they
form a prefix tree, and states whose continuations are statistically alike are
merged until a small probabilistic automaton is left (the ALERGIA method).  Every
other long token of the corpus is then scored: it is a secret if an automaton
finds it as likely as the credentials it was learned from, and more likely than
ordinary tokens are.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from math import log, sqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.tables import checkpointed, column

#: Kinds of span in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "format")
#: Credentials of each kind, and ordinary tokens, that the automata are learned from, and their longest length.
MAX_EXAMPLES = 500
MAX_EXAMPLE_LENGTH = 256
#: Fewest credentials of a kind from which a format is learned.
MIN_EXAMPLES = 10

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Letters that a token can hold.
_LETTERS = 67


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of the known patterns: assigned values of 12 and more
    characters, access keys of 18 and more, and runs of 16 and more hexadecimal digits."""
    found = [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def other_tokens(text: str, spans: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Long tokens that overlap none of ``spans``, which are sorted by start."""
    found, at, reach = [], 0, 0
    for m in _TOKEN.finditer(text):
        while at < len(spans) and spans[at][1] < m.end():
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= m.start():
            found.append(("token", *m.span(), m[0]))
    return found


class Automaton:
    """Deterministic probabilistic automaton learned from strings by merging prefix-tree states.

    Two states are alike if, for every letter and for stopping, their shares differ
    by less than the Hoeffding bound at level ``alpha``, and so do the states that
    follow.
    """

    def __init__(self, strings: Iterable[str], alpha: float = 0.05) -> None:
        self.visits, self.stops = [0], [0]
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[Counter[str]] = [Counter()]
        self.bound = sqrt(0.5 * log(2 / alpha))
        for string in strings:
            at = 0
            self.visits[0] += 1
            for letter in string:
                self.uses[at][letter] += 1
                if letter not in self.next[at]:
                    self.next[at][letter] = len(self.visits)
                    self.visits.append(0)
                    self.stops.append(0)
                    self.next.append({})
                    self.uses.append(Counter())
                at = self.next[at][letter]
                self.visits[at] += 1
            self.stops[at] += 1
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            allowed = self.bound * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.stops[a] / n - self.stops[b] / m) > allowed:
                return False
            for letter in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a][letter] / n - self.uses[b][letter] / m) > allowed:
                    return False
            pairs += [(self.next[a][x], self.next[b][x]) for x in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, kept: int, tree: int) -> None:
        """Add the counts of a subtree to the states that it now runs through."""
        pairs = [(kept, tree)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.stops[a] += self.stops[b]
            self.uses[a].update(self.uses[b])
            for letter, below in self.next[b].items():
                if letter in self.next[a]:
                    pairs.append((self.next[a][letter], below))
                else:
                    self.next[a][letter] = below

    def _merge_states(self) -> None:
        final = [0]
        while True:
            known = set(final)
            edge = [(state, letter, after) for state in final for letter, after in self.next[state].items() if after not in known]
            if not edge:
                break
            state, letter, after = max(edge, key=lambda e: (self.visits[e[2]], -e[2]))
            for kept in final:
                if self._alike(kept, after):
                    self.next[state][letter] = kept
                    self._fold(kept, after)
                    break
            else:
                final.append(after)
        number = {state: i for i, state in enumerate(final)}
        self.visits, self.stops = [self.visits[s] for s in final], [self.stops[s] for s in final]
        self.uses = [self.uses[s] for s in final]
        self.next = [{x: number[t] for x, t in self.next[s].items()} for s in final]

    def score(self, string: str) -> float:
        """Mean log-likelihood of a letter; a letter not seen in a state is rare and stays there."""
        at, total = 0, 0.0
        for letter in string:
            going = self.visits[at] - self.stops[at]
            total += log((self.uses[at][letter] + 0.1) / (going + 0.1 * _LETTERS))
            at = self.next[at].get(letter, at)
        return total / max(1, len(string))


def learn_formats(found: DataFrame, max_examples: int = MAX_EXAMPLES) -> dict[str, tuple[Automaton, float]]:
    """An automaton for every kind in ``found(kind, text)`` with enough distinct examples.

    The number beside it is the score that all but one in a hundred examples reach.
    The examples are those with the smallest hashes.
    """
    def fit(examples: pd.DataFrame) -> pd.DataFrame:
        strings = sorted(examples["text"])
        automaton = Automaton(strings)
        least = float(pd.Series([automaton.score(s) for s in strings]).quantile(0.01))
        return pd.DataFrame({"kind": examples["kind"].iloc[:1], "automaton": [pickle.dumps((automaton, least))]})

    examples = None
    for kind in ("assign", "access", "hex", "token"):
        some = (found.filter((F.col("kind") == kind) & (F.length("text") <= MAX_EXAMPLE_LENGTH)).select("kind", "text").distinct()
                .orderBy(F.xxhash64("text"), "text").limit(max_examples))
        examples = some if examples is None else examples.union(some)
    enough = checkpointed(examples)
    kinds = [r["kind"] for r in enough.groupBy("kind").count().filter(F.col("count") >= MIN_EXAMPLES).collect()]
    fitted = enough.filter(F.col("kind").isin(kinds)).groupBy("kind").applyInPandas(fit, "kind string, automaton binary")
    return {r["kind"]: pickle.loads(bytes(r["automaton"])) for r in fitted.collect()}


def _joined(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Secrets of every document, with offsets in code points, end exclusive.

    Returns one row per document: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` of the pattern spans written as ``kind:start:end`` and joined by
    commas, and ``spans``: the same text with the learned ``format`` spans added.

    Null and empty texts hold none.  Without enough credentials to learn from, only
    the patterns count.  Repeated rows give repeated rows; an empty table gives none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())])

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                spans = base_spans(text)
                rows.append([dict(zip(("kind", "start", "end", "text"), s)) for s in spans + other_tokens(text, spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], names=["doc_id", "found"])

    texts = docs.select(column(id_col).alias("doc_id"), F.coalesce(column(text_col).cast("string"), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = checkpointed(texts.mapInArrow(look, f"doc_id {id_type}, found array<struct<kind: string, start: int, end: int, text: string>>"))
    formats = learn_formats(found.select(F.explode("found").alias("f")).select("f.kind", "f.text"), max_examples)
    ordinary = formats.pop("token", None)
    sent = docs.sparkSession.sparkContext.broadcast((list(formats.values()), ordinary and ordinary[0]))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, usual = sent.value

        def secret(token: str) -> bool:
            usual_score = usual.score(token) if usual else float("-inf")
            return any((score := automaton.score(token)) >= least and score > usual_score for automaton, least in learned)

        for batch in batches:
            rows = []
            for doc_id, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                base = [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] != "token"]
                more = [("format", s["start"], s["end"]) for s in spans if s["kind"] == "token" and secret(s["text"])]
                counts = Counter(kind for kind, _, _ in base)
                rows.append({"doc_id": doc_id, "n_assign": counts["assign"], "n_access": counts["access"], "n_hex": counts["hex"],
                             "base_sha256": sha256(_joined(base).encode()).hexdigest(), "spans": _joined(base + more)})
            kinds = [("doc_id", batch.schema.field(0).type), *((n, pa.int64()) for n in ("n_assign", "n_access", "n_hex")),
                     ("base_sha256", pa.string()), ("spans", pa.string())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    return found.mapInArrow(judge, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
