"""Similar vectors, spelling variants and token alignment, against plain Python on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tracewise.llm.embedding_dedup import similar_vectors
from tracewise.llm.spelling import spelling_variants
from tracewise.llm.token_alignment import aligned_tokens


def roots(nodes, links) -> dict:
    """Smallest member of every node's component, by repeated relabelling."""
    label, changed = {n: n for n in nodes}, True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("part_rows", [1500, 20])
def test_similar_vectors(spark, part_rows):
    """Also when every cell is split into many parts."""
    rng = np.random.default_rng(1)
    rows = []
    for base in rng.normal(size=(12, 16)):
        rows += [((base + rng.normal(size=16) * 0.14) * rng.uniform(0.1, 9), int(rng.integers(2))) for _ in range(25)]
    rows = [(v.tolist(), label) for v, label in rows] + [(rows[0][0].tolist(), rows[0][1])] * 30
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([None] + [1.0] * 15, 1), ([float("nan")] * 16, 1), ([float("inf")] * 16, 1), (rows[0][0], None), ([1.0], 0)]
    unit = {}
    for i, (v, label) in enumerate(rows):
        x = np.array(v if v else [0.0], float)
        if label is not None and np.isfinite(x).all() and x.any():
            unit[i] = np.pad(x / np.linalg.norm(x), (0, 16 - len(x)))
    links = [(a, b) for a, b in combinations(unit, 2) if rows[a][1] == rows[b][1] and unit[a] @ unit[b] >= 0.98]
    count, root = Counter(i for link in links for i in link), roots(range(len(rows)), links)
    frame = spark.createDataFrame([(i, v, label, "x") for i, (v, label) in enumerate(rows)], "vec_id long, embedding array<double>, label int, node string")
    got = similar_vectors(frame.repartition(4), part_rows=part_rows)
    assert len(links) > 500 and len(set(root.values())) > 30
    assert sorted(map(tuple, got.collect())) == [(i, count[i], root[i], root[i] == i) for i in range(len(rows))]
    assert similar_vectors(frame.limit(0)).count() == 0


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("one_in", [0, 7])
def test_spelling_variants(spark, one_in):
    """Invented words and their misspellings."""
    rng = random.Random(2)
    base = ["".join(rng.choices("abcé", k=rng.choice([5, 6, 7, 9]))) for _ in range(60)] + ["aaaaaaa", "x" * 3000]
    words = []
    for word in base:
        words += [word] * rng.choice([5, 6, 40, 300])
        for _ in range(4):
            at = rng.randrange(len(word))
            words += [word[:at] + rng.choice(["", "a", "Z"]) + word[at + rng.choice([0, 1]):]] * rng.choice([1, 5, 8])
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 40]) for i in range(0, len(words), 40)] + [None, "", "1234567 ×÷"]
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            code = zlib.crc32(f"{i}:{run}".encode())
            counts[run[:code % len(run)] + run[code % len(run) + 1:] if one_in and code % one_in == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, some in close.items():
        best = min(some, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    expected = set()
    for w in counts:
        last = w
        while form[last]:
            last = form[last]
        expected.add((w, form[w], last, counts[w], len(close[w]), counts.get(form[w])))
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = spelling_variants(frame.repartition(3), one_in=one_in).collect()
    assert len(got) == len(expected) > 50 and {tuple(r) for r in got} == expected
    assert sum(f is not None for f in form.values()) > 10
    assert spelling_variants(frame.limit(0)).count() == 0


@pytest.mark.parametrize("frequent_pairs", [1_000_000, 30, 0])
def test_aligned_tokens(spark, frequent_pairs):
    """Also when most pair counts are looked up by a join."""
    rng = random.Random(3)
    signs = ["walk", "Stone", "é", "'", "'s", ",", ".", "1", "23", " ", "  ", "\t", "\n", "\x01", "🎉", "<s>", "<|endoftext|>", "　", "\xa0"]
    texts = ["".join(rng.choices(signs, k=12)) for _ in range(80)] + ["the river  walks by night"] * 20 + [None, "", " ", "a ▁b", "rain" * 2000]
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def aligned(text):
        if not text:
            return [], [], []
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        x = [bytes(spelled[c] for c in first.id_to_token(i)) for i in a]
        y = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(x) == b"".join(y) == (" " + text).encode():
            return [], [], []
        ends = [np.cumsum([len(t) for t in tokens]).tolist() for tokens in (x, y)]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, own) if start < e <= end] for ids, own in zip((a, b), ends)])
            start = end
        return a, b, groups

    found = [aligned(t) for t in texts]
    links = [[(i, j) for x, y in groups for i in x for j in y] for _, _, groups in found]
    count = Counter(pair for some in links for pair in set(some))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    expected = []
    for i, ((a, b, groups), some) in enumerate(zip(found, links)):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        expected.append((i, len(a), len(b), len(groups), len(some), sum(count[p] == highest[p[0]] for p in some), sum(count[p] for p in some),
                         sha256(text.encode()).hexdigest() if text else ""))
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = aligned_tokens(frame.repartition(4), *paths, frequent_pairs=frequent_pairs)
    assert sorted(map(tuple, got.collect())) == expected
    assert aligned_tokens(frame.limit(0), *paths).count() == 0
