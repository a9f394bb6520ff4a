"""Each stage of the corpus pipeline on odd rows: ids missing or repeated, texts empty, names that clash."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from tracewise.llm.exact_dedup import exact_duplicates

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "re") for b in ("nd", "st", "pp", "v") for c in ("a", "o", "en", "is", "ul")]
#: Columns whose names operators use for results of their own.
EXTRA = ("label", "score", "component_id", "keep_id", "contaminated", "id")


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, rows):
    """Documents of (doc_id, text), with clashing columns that hold the row's number."""
    return spark.createDataFrame([(i, t, *[n] * len(EXTRA)) for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, " + ", ".join(f"{c} int" for c in EXTRA)).repartition(3)


def kept(stage, spark, rows, root="") -> list[int]:
    """Numbers of the rows that a stage keeps; it must leave the columns as they are."""
    docs = documents(spark, rows)
    result = stage(spark, docs, str(root))
    assert result.columns == docs.columns
    found = result.collect()
    assert all(rows[r["label"]] == (r["doc_id"], r["text"]) for r in found)
    return sorted(r["label"] for r in found)


def test_toxic_rows_go_one_by_one(spark, tmp_path):
    """The insults are made up for the test."""
    insults = ["zgrumpf", "vollknox", "drekkwit"]
    toxic = lambda seed: " ".join(f"{w} {insults[i % 3]}" if i % 6 == 0 else w for i, w in enumerate(prose(seed).split()))
    rows = [(i, toxic(i) if i % 3 == 0 else prose(i)) for i in range(240)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, toxic(900)), (None, prose(901)), (1, toxic(902)), (None, None), (7, "")]
    stay = kept(pipeline.drop_toxic, spark, rows + odd, tmp_path)
    assert stay == [i for i in range(240) if i % 3] + [241, 243, 244]
    assert kept(pipeline.drop_toxic, spark, [], tmp_path) == []


def test_one_of_each_group_of_exact_copies_stays(spark):
    rows = [(5, "x  y"), (4, "x y"), (None, "x  y"), (5, "x  y"), (None, "own"), (None, "own"), (4, "other"), (9, None), (8, ""), (3, " ")]
    stay = kept(pipeline.drop_exact_duplicates, spark, rows)
    assert len(stay) == 4 and set(stay) - {0, 3, 4, 5} == {6, 9}
    assert len({0, 3} & set(stay)) == len({4, 5} & set(stay)) == 1
    assert kept(pipeline.drop_exact_duplicates, spark, []) == []


def test_one_of_each_group_of_near_copies_stays(spark):
    text = prose(1, 400)
    rows = [(8, text), (None, text), (8, text), (2, text), (2, prose(2)), (None, prose(3)), (None, prose(3)), (6, None), (5, "")]
    stay = kept(pipeline.drop_near_duplicates, spark, rows)
    assert len(stay) == 4 and {3, 4, 8} < set(stay) and len({5, 6} & set(stay)) == 1
    assert kept(pipeline.drop_near_duplicates, spark, []) == []


def test_contaminated_rows_go_one_by_one(spark, tmp_path):
    item = prose(50, 30)
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{prose(1)} {item}"), (3, item), (3, prose(4)), (None, prose(5)), (None, None), (6, "")]
    assert kept(pipeline.drop_contaminated, spark, rows, tmp_path) == [2, 3, 4, 5]
    assert kept(pipeline.drop_contaminated, spark, [], tmp_path) == []


def test_every_row_is_encoded(spark):
    rows = [(None, "one two"), (3, "one two"), (3, ""), (None, None)]
    found = pipeline.encode_pieces(spark, documents(spark, rows), "").collect()
    assert Counter((r["doc_id"], r["n_tokens"] > 0) for r in found) == Counter([(None, True), (3, True), (3, False), (None, False)])
    assert pipeline.encode_pieces(spark, documents(spark, []), "").count() == 0


@pytest.mark.parametrize("ids", [["b", "a", None], [(2, "x"), (1, "y"), (1, "x")]])
def test_exact_duplicates_take_ids_of_any_type(spark, ids):
    kind = "string" if "a" in ids else "struct<n: int, s: string>"
    docs = spark.createDataFrame([(i, "same") for i in ids], f"doc_id {kind}, text string")
    assert {r["keep_id"] for r in exact_duplicates(docs).collect()} == {"a" if "a" in ids else (1, "x")}
