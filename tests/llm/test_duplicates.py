"""Exact, near and line duplicates against plain Python on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tracewise.llm.components import connected_components
from tracewise.llm.exact_dedup import exact_duplicates
from tracewise.llm.line_dedup import comparable, jaccard, similar_lines
from tracewise.llm.simhash import fingerprint, near_duplicates

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu", "Re") for b in ("nd", "st", "ér") for c in ("a", "o", "en", "is")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def roots(nodes, links) -> dict:
    """Smallest member of every node's component, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def documents(spark, rows, extra=""):
    return spark.createDataFrame(rows, f"doc_id long, text string{extra}")


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 620)]
    edges += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)]
    edges += [(5, 5), (7, -3), (7, -3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(6)).collect()}
    expected = roots({n for e in edges for n in e}, edges)
    assert got == {n: r for n, r in expected.items() if any(n in e and e[0] != e[1] for e in edges)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_when_tasks_forget_after_every_edge(spark):
    """Each child's parents are then united by joins alone."""
    rng = random.Random(8)
    edges = [(900, 1), (900, 2), (900, 3), (901, 3), (901, 4)] + [(rng.randrange(1000, 1060), rng.randrange(1000, 1060)) for _ in range(50)]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        found = connected_components(spark.createDataFrame(edges, "a long, b long").coalesce(1), nodes_in_memory=1).collect()
    finally:
        spark.conf.set(name, before)
    linked = [e for e in edges if e[0] != e[1]]
    assert sorted(map(tuple, found)) == sorted(roots({n for e in linked for n in e}, linked).items())


def expected_exact(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), i))
    return {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}


@pytest.mark.parametrize("max_filter_bits", [64, 1 << 20])
def test_exact_duplicates(spark, max_filter_bits):
    """Also with a filter so small that it lets every row through."""
    rng = random.Random(1)
    texts = [None, "", " \n", "a b", "ab ", "a b", "é\tx", "éx", "x" * 50_000] + [prose(rng, 5) for _ in range(60)]
    rows = list(enumerate(texts + rng.choices(texts, k=60) + ["hot one"] * 80 + ["hot  one"]))
    rng.shuffle(rows)
    frame = documents(spark, [(i, t, "z") for i, t in rows], ", keep_id string").repartition(5)
    got = exact_duplicates(frame, max_filter_bits=max_filter_bits)
    assert {tuple(r) for r in got.collect()} == expected_exact(rows)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert exact_duplicates(frame.limit(0)).count() == 0


def plain_fingerprint(text: str) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_every_shingle():
    rng = random.Random(2)
    for text in ["", " \t", "One", "one two", "A b C", "a b c d e", prose(rng, 700), "la " * 600]:
        assert fingerprint(text.encode(), 3) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits, segments", [(3, 2), (3, 4), (2, 1), (4, 2)])
def test_near_duplicates(spark, max_bits, segments):
    rng = random.Random(4)
    rows = []
    for base in range(25):
        words = prose(rng, 150).split()
        for _ in range(6):
            rows.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    rows = list(enumerate(rows + [None, "", "one", "one"]))
    rng.shuffle(rows)
    marks = {i: plain_fingerprint(t or "") for i, t in rows}
    links = [(a, b) for a, b in combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= max_bits]
    expected = roots(marks, links)
    assert len(set(expected.values())) < len(set(marks.values()))
    got = near_duplicates(documents(spark, rows), max_bits=max_bits, segments=segments).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {(i, f"{m:016x}", expected[i]) for i, m in marks.items()}
    assert len(got) == len(rows)


@pytest.mark.parametrize("length", [5, 8])
def test_similar_lines(spark, length):
    rng = random.Random(5)
    lines = []
    for _ in range(30):
        line = list(prose(rng, 25))
        for _ in range(4):
            lines.append("".join(line))
            for _ in range(2):
                line[rng.randrange(len(line))] = "#"
    lines += ["Short", "short ", "sh", "", "  ", "a" * 40_000] + ["hot line of the page"] * 50
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 7]) for i in range(0, len(lines), 7)] + [None, ""]
    rows = list(enumerate(texts))
    got = similar_lines(documents(spark, rows).repartition(4), shingle_letters=length).collect()
    places = {(i, n): comparable(s) for i, t in rows for n, s in enumerate((t or "").split("\n")) if comparable(s)}
    distinct = sorted(set(places.values()))
    group = roots(distinct, [(a, b) for a, b in combinations(distinct, 2) if jaccard(a, b, length) >= 0.8])
    first = {}
    for place in sorted(places):
        first.setdefault(group[places[place]], place)
    assert {(r["doc_id"], r["line_no"]) for r in got} == set(places)
    assert {(r["doc_id"], r["line_no"]) for r in got if r["kept"]} == set(first.values())
    assert len({r["component_id"] for r in got}) == len(first) < len(distinct)
    assert similar_lines(documents(spark, [])).count() == 0


def test_lines_with_a_small_edit_link(spark):
    """One changed letter in a short line, one changed word in a long one."""
    short = "the harbour office opens at seven and closes before nightfall"
    long = ("every visitor signs the book at the gate, leaves large bags with the porter, and walks "
            "up the gravel path to the old house behind the orchard wall")
    lines = [short, short.replace("seven", "sever"), long, long.replace("porter", "warden"), "an unrelated line about copper kettles and tin spoons"]
    got = similar_lines(documents(spark, list(enumerate(lines)))).collect()
    groups = {r["doc_id"]: r["component_id"] for r in got}
    assert groups[0] == groups[1] and groups[2] == groups[3] and len(set(groups.values())) == 3


def test_lines_left_out_by_the_first_comparison_still_link(spark):
    """A chain of small changes: the ends are unlike, the neighbours alike."""
    rng = random.Random(6)
    letters = [rng.choice("abcdefghijklmnop") for _ in range(400)]
    chain = []
    for step in range(12):
        chain.append("".join(letters))
        letters[30 * step:30 * step + 25] = [rng.choice("qrstuvwxyz") for _ in range(25)]
    assert all(jaccard(a, b, 8) >= 0.8 for a, b in zip(chain, chain[1:])) and jaccard(chain[0], chain[-1], 8) < 0.3
    got = similar_lines(documents(spark, list(enumerate(chain))), shingle_letters=8, bands=40, rows=2).collect()
    assert {r["component_id"] for r in got} == {min(r["line_id"] for r in got)} and sum(r["kept"] for r in got) == 1


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "x y z"), (None, "x y z"), (3, "x y z"), (3, "x y z"), (9, "other")]
    exact = exact_duplicates(documents(spark, rows)).collect()
    assert len(exact) == 5 and {r["keep_id"] for r in exact if r["group_size"] == 4} == {3}
    near = near_duplicates(documents(spark, rows)).collect()
    assert len(near) == 5 and {r["component_id"] for r in near} == {3, 9}
    assert np.array([r["doc_id"] is None for r in similar_lines(documents(spark, rows)).collect()]).sum() == 2
