"""Searching, scoring and encoding texts, against plain Python on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracewise.llm import quality, toxicity, url_filter
from tracewise.llm.decontamination import benchmark_overlap
from tracewise.llm.secret_scan import Automaton, secrets
from tracewise.llm.sentencepiece_codec import PieceCodec, encode_documents
from tracewise.llm.token_files import TextEncoder, token_file_summary, write_token_files

WORDS = "the of la und rain stone walk Blue käse 7 river über night from".split()
ODD_TEXTS = [None, "", " ", "a", "  two  spaces \n\t", "▁mark <s> </s> <|endoftext|> (<|endoftext|>)", "日本語 🎉🎉 e\u0301", "It's, \"fine\"!!'s 3,000", "x" * 3000]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "-a"]) for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("most", [2_000_000, 40])
def test_benchmark_overlap(spark, most):
    """Also when the benchmark is searched for in several passes."""
    rng = random.Random(1)
    items = [(i, prose(rng, n)) for i, n in enumerate([40, 13, 20, 5, 1, 60])] + [(7, None), (8, "..."), (None, "lonely item"), (1, "other words here")]
    texts = ODD_TEXTS + [prose(rng, 60) for _ in range(10)]
    texts += [prose(rng, 30) + " " + (t or "")[10:] + " " + prose(rng, 30) for _, t in items] + [items[0][1].upper(), items[0][1].upper()]
    patterns = {}
    for item, text in items:
        w = words(text)
        for at in range(max(1, len(w) - 12)) if w else ():
            patterns.setdefault(tuple(w[at:at + 13]), set()).add("null" if item is None else str(item))
    expected = set()
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for pattern, owners in patterns.items():
            for at in range(len(w) - len(pattern) + 1):
                if tuple(w[at:at + len(pattern)]) == pattern:
                    hit.update(range(at, at + len(pattern)))
                    found |= owners
        digest = sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.add((i, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = benchmark_overlap(documents(spark, texts), benchmark, max_pattern_words=most).collect()
    assert len(got) == len(texts) and {tuple(r) for r in got} == expected
    assert benchmark_overlap(documents(spark, texts), benchmark.limit(0)).filter("n_hit > 0 or contaminated").count() == 0


def test_piece_ids_equal_the_reference_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ODD_TEXTS + [prose(random.Random(2), 200)]
    got = {r["doc_id"]: r for r in encode_documents(documents(spark, texts), path).collect()}
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        assert got[i]["token_ids"] == reference.encode(text or "") and got[i]["n_tokens"] == len(got[i]["token_ids"])
        assert got[i]["parity"] and (got[i]["round_trip"] or "▁" in text)


@pytest.mark.parametrize("remembered", [3, 100_000])
def test_encoders_that_forget_words(remembered):
    """Ids stay right when the word memory is emptied between portions; the texts are random signs made up for the test."""
    rng = random.Random(12)
    signs = ["a", "B", "é", "'", "'s", ",", ".", "1", "23", " ", "\t", "\x01", "🎉", "\u0301", "<|endoftext|>", "don", "(", "=", "\u0338", "_", "İ"]
    texts = ["".join(rng.choices(signs, k=12)) for _ in range(3000)] + [prose(rng, 30) for _ in range(50)]
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        codec = PieceCodec(file.read(), remembered)
    with open(os.path.join(folder, "word_bpe_49k.json"), "rb") as file:
        encoder = TextEncoder(file.read(), remembered)
    for start in range(0, len(texts), 500):
        part = texts[start:start + 500]
        ids, same = codec.encode(part)
        assert all(same) and [np.frombuffer(i, "<i4").tolist() for i in ids] == codec.reference.encode(part)
        packed = [np.array(e.ids, encoder.kind).tobytes() for e in encoder.tokenizer.encode_batch(part, add_special_tokens=False)]
        assert encoder.encode([t.encode() for t in part]) == packed


def test_unigram_model_file():
    """A small unigram model written here field by field, with byte pieces."""
    def number(field, value):
        return bytes([field << 3, value])

    def part(field, data):
        return bytes([field << 3 | 2]) + (bytes([len(data)]) if len(data) < 128 else bytes([len(data) & 127 | 128, len(data) >> 7])) + data

    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    pieces += [("▁", -3.0, 1), ("a", -2.5, 1), ("b", -2.6, 1), ("ab", -3.1, 1), ("▁ab", -3.3, 1), ("ba", -4.2, 1)]
    data = b"".join(part(1, part(1, t.encode()) + bytes([2 << 3 | 5]) + np.float32(s).tobytes() + number(3, k)) for t, s, k in pieces)
    data += part(2, number(3, 1) + bytes([0x98, 2, 1])) + part(3, part(1, b"identity") + number(3, 1) + number(4, 1))
    codec = PieceCodec(data)
    texts = ["ab ba  aab ", "é ab", "", "abab"]
    ids, same = codec.encode(texts)
    assert [np.frombuffer(i, "<i4").tolist() for i in ids] == codec.reference.encode(texts) and all(same)
    assert codec.decode(np.frombuffer(ids[1], "<i4")) == "é ab"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files(spark, name, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ODD_TEXTS + [prose(random.Random(i), 40) for i in range(30)]
    write_token_files(documents(spark, texts), path, f"{tmp_path}/files", end_id=1)
    got = [tuple(r) for r in token_file_summary(spark, f"{tmp_path}/files").orderBy("doc_id").collect()]
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected
    write_token_files(documents(spark, texts).limit(0), path, f"{tmp_path}/none", end_id=1)
    assert token_file_summary(spark, f"{tmp_path}/none").count() == 0


def test_secrets(spark):
    """All credentials here are random letters made up for the test."""
    rng = random.Random(3)
    code = lambda letters, n: "".join(rng.choices(letters, k=n))
    texts = [f"é Token = \"{code('0123456789abcdef', 40)}\" " + prose(rng, 20) for _ in range(60)]
    texts += ["password: token: abcdefghijklmnop", "api_key=short AKIA1234", f"x AKIA{code('ABCDEF0123456789', 16)}", "", None,
              "alone " + code("0123456789abcdef", 15), "an ordinarylongword and 192.168.100.200"]
    got = {r["doc_id"]: r for r in secrets(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert got[0]["spans"] == "assign:2:51,hex:11:51" and (got[0]["n_assign"], got[0]["n_hex"]) == (1, 1)
    assert got[0]["base_sha256"] == sha256(b"assign:2:51,hex:11:51").hexdigest()
    assert [got[i]["spans"] for i in (60, 61, 63, 64, 66)] == [""] * 5
    assert got[62]["spans"] == "access:2:22" and got[65]["spans"] == "format:6:21"
    learned = Automaton([f"KEY-{code('0123456789', 12)}" for _ in range(200)])
    assert learned.score("KEY-123456789012") > learned.score("123456789012-KEY") and len(learned.visits) < 12


def test_url_verdicts(spark):
    """The last host is misspelled, so no listed word marks it; among enough accepted URLs it stands out."""
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x#y", "https://example.net/de/", "http://net", "http://x.org/fr/", "http://fooorg/fr/a://b/"]
    rng = random.Random(4)
    urls += [f"http://{rng.choice(WORDS)}{i}.com/page/{i}" for i in range(1500)]
    urls += [f"http://casino-{rng.choice(['win', 'top'])}{i % 7}.com/play/{i}" for i in range(100)] + ["http://best-cassino-win.com/play/4"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(frame, rules).collect()}
    shown = [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(7)]
    assert shown[:6] == [("", "", None, "allow"), ("", "", None, "allow"), ("a.example.net", "/en/1", "example.net/en/", "allow"),
                         ("example.net", "/de/", "net/", "block"), ("net", "", None, shown[4][3]), ("x.org", "/fr/", "org/fr/", "allow")]
    assert shown[6][:3] == ("fooorg", "/fr/a://b/", None)
    assert np.mean([got[i]["verdict"] == "allow" for i in range(7, 1507)]) > 0.95
    assert all(got[i]["verdict"] == "block" for i in range(1507, len(urls)))


def test_url_scores_equal_plain_counts(spark):
    """Made-up hosts and paths of random letters: nearly every context is a new one."""
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz0123456789é"
    texts = ["".join(rng.choices(letters, k=rng.choice([1, 3, 60]))) for _ in range(400)] + ["same.org/page"] * 20
    rows = [(f"{'casino.' if i % 3 == 0 else ''}{t}/{t[::-1]}") for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(i, "http://" + t) for i, t in enumerate(rows)], "page_id long, url string").repartition(3)
    got = {r["page_id"]: r["score"] for r in url_filter.judge_urls(frame, []).collect()}
    held = {r["t"] for r in spark.createDataFrame([(t,) for t in set(rows)], "t string")
            .filter(F.pmod(F.xxhash64(F.col("t").cast("binary")), F.lit(5)) == 0).collect()}
    joint, context = Counter(), Counter()
    places = {t: [(b"\xff" * 5 + t.encode())[at:at + 6] for at in range(len(t.encode()))] for t in set(rows)}
    for t in rows:
        for run in places[t] if t not in held else ():
            for start in range(6):
                joint[t.startswith("casino."), run[start:]] += 1
                context[t.startswith("casino."), run[start:-1]] += 1

    def likelihood(t, rejected):
        total = 0.0
        for run in places[t]:
            chance = 1 / 256
            for start in range(5, -1, -1):
                chance = (joint[rejected, run[start:]] + 4 * chance) / (context[rejected, run[start:-1]] + 4)
            total += math.log(chance)
        return total / len(places[t])

    assert len(got) == len(rows)
    assert all(math.isclose(got[i], likelihood(t, False) - likelihood(t, True), abs_tol=1e-9) for i, t in enumerate(rows))


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(5)
    scores, opens = rng.normal(size=9), np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], bool)
    moves, first = rng.normal(size=(2, 2)), rng.normal(size=2)
    total, toxic = 0.0, np.zeros(9)
    for code in range(512):
        tags = [code >> i & 1 for i in range(9)]
        weight = np.exp(sum(s * t for s, t in zip(scores, tags)) + sum(first[t] if o else moves[tags[i - 1], t] for i, (t, o) in enumerate(zip(tags, opens))))
        total += weight
        toxic += weight * np.array(tags)
    assert np.allclose(toxicity.marginals(scores, opens, moves, first)[0], toxic / total)


@pytest.mark.parametrize("module, train, score", [(toxicity, "train_toxicity", "toxicity_scores"), (quality, "train_quality", "quality_scores")])
def test_classifiers_on_held_out_rows(spark, module, train, score):
    """Bad documents hold invented insults, or shout in a row."""
    rng = random.Random(6)
    texts, labels = [None, "", "one"], []
    for i in range(3, 400):
        bad = i % 3 == 0
        text = prose(rng, 60)
        if bad and module is toxicity:
            text += " you " + " ".join(rng.choices(["blorgface", "snurkhead", "grumpf"], k=4)) + " " + prose(rng, 10)
        elif bad:
            text = " ".join(w.upper() + "!!" for w in text.split())
        texts.append(text)
        labels.append((i, int(bad) if module is toxicity else int(not bad)))
    docs = documents(spark, texts)
    name = "toxic" if module is toxicity else "quality"
    known = spark.createDataFrame([*labels[:250], (2, None), (99999, 1)], f"doc_id long, {name} int")
    got = {r["doc_id"]: r["score"] for r in getattr(module, score)(docs, getattr(module, train)(docs, known)).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.7) == y for i, y in labels[250:]]) > 0.95
    alike = getattr(module, score)(docs, getattr(module, train)(docs, known.filter(F.col(name) == 1)))
    assert alike.select("score").distinct().count() == 1
