"""Groups of spelling variants, by an index of grams of variable length.

A gram starts at every letter of a word and grows until it is rare enough, or as long
as a gram may be.  The dictionary of grams worth growing comes from counts over all
words.  An edit changes only the grams that hold the edited letter, so for every
word the most grams that one edit can touch are known.  Two words one edit apart
share all others; so they share one of each word's rarest grams, one more than an
edit can touch.  Merging the lists of those grams gives the candidates, and
their edit distance decides.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.tables import checkpointed, column

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_SMALL = {c: c + 32 for c in range(65, 91)}
#: Distinct words a task counts before it hands on its counts.
WORDS_AT_ONCE = 500_000
#: Shortest gram, and the largest number of grams of one length that may grow.
SHORTEST_GRAM = 2
GROWING_GRAMS = 100_000
#: Ends a word, so that its last letter starts a gram too.
END = "$"


def slip(word: str, place: str, one_in: int) -> str:
    """The word, or without one letter where the CRC-32 of ``place:word`` is a multiple of ``one_in``."""
    code = zlib.crc32(f"{place}:{word}".encode())
    return word if code % one_in else word[:(at := code % len(word))] + word[at + 1:]


def word_counts(docs: DataFrame, id_col: str, text_col: str, least_letters: int, least_count: int, one_in: int) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for place, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for word, n in Counter(_RUN.findall(text.as_py().translate(_SMALL))).items():
                    counts[slip(word, place, one_in) if one_in else word] += n
                if len(counts) > WORDS_AT_ONCE:
                    yield counted(counts)
                    counts = Counter()
        yield counted(counts)

    def counted(counts: Counter[str]) -> pa.RecordBatch:
        kept = {w: n for w, n in counts.items() if len(w) >= least_letters}
        return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

    texts = docs.select(F.coalesce(column(id_col).cast("string"), F.lit("")), F.coalesce(column(text_col).cast("string"), F.lit("")))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def growing_grams(words: DataFrame, longest: int, most: int = GROWING_GRAMS) -> set[str]:
    """The grams that are too frequent to stand alone: at most ``most`` of each length below ``longest``.

    A gram is in if its count over all words is above the number of letters divided
    by ``most``, which bounds how many there can be.
    """
    total = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    grams = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(SHORTEST_GRAM), F.lit(longest - 1)), lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length("word") + 2 - size)), lambda at: F.substring(F.concat("word", F.lit(END)), at, size)))))
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return {r["gram"] for r in counts.filter(F.col("count") > max(20, total // most)).select("gram").toLocalIterator()}


def grams_of(word: str, growing: set[str], longest: int) -> list[str]:
    """The gram that starts at each letter; a gram's decision to grow looks at no letter outside it."""
    word, found = word + END, []
    for start in range(len(word) - 1):
        end = start + SHORTEST_GRAM
        while end - start < longest and end < len(word) and word[start:end] in growing:
            end += 1
        found.append(word[start:end])
    return found


def most_touched(grams: list[str]) -> int:
    """The largest number of grams that hold one and the same letter."""
    return max(sum(start + len(grams[start]) > at for start in range(max(0, at - max(map(len, grams)) + 1), at + 1)) for at in range(len(grams)))


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = 6, least_count: int = 5,
                      times_more: int = 5, longest_gram: int = 5, one_in: int = 0) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of Latin letters, A-Z in lower case, of at least ``least_letters``
    letters and ``least_count`` occurrences (``n``).  Two words are near if one letter
    inserted, deleted or replaced turns one into the other; ``n_near`` counts them.
    A word's form is its most frequent near word (of equally frequent ones the first
    by code points) if that is at least ``times_more`` times as frequent, else null.
    ``root`` follows forms to the last.

    ``one_in`` above zero first drops a letter from about one word in so many, as a
    typist would; documents without an id then count as having an empty one.
    Null and empty texts have no words, repeated rows count each, a very long run of
    letters is one word, and an empty table gives no rows.
    """
    if not SHORTEST_GRAM < longest_gram < least_letters:
        raise ValueError("grams must be shorter than the shortest word, else one edit can touch them all")
    words = checkpointed(word_counts(docs, id_col, text_col, least_letters, least_count, one_in))
    growing = words.sparkSession.sparkContext.broadcast(growing_grams(words, longest_gram))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, touched = [], []
            for word in batch.column(0).to_pylist():
                grams, seen = grams_of(word, growing.value, longest_gram), Counter()
                touched.append(most_touched(grams))
                for i, gram in enumerate(grams):  # a gram's second occurrence is a gram of its own
                    seen[gram] += 1
                    grams[i] = f"{gram}{seen[gram]}"
                cells.append(grams)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.string())), pa.array(touched, pa.int32())],
                                             names=["word", "n", "grams", "touched"])

    listed = checkpointed(words.mapInArrow(cut, "word string, n long, grams array<string>, touched int")
                          .select("word", "n", "touched", F.explode("grams").alias("gram")))
    sizes = listed.groupBy("gram").agg(F.count("*").alias("size")).withColumnRenamed("gram", "of")
    ranked = (listed.join(sizes, F.col("gram") == F.col("of")).groupBy("word", "n", "touched")
              .agg(F.array_sort(F.collect_list(F.struct("size", "gram"))).alias("grams")))
    rarest = checkpointed(ranked.select("word", "n", F.explode(F.slice("grams", 1, F.col("touched") + 1)).alias("g"))
                          .select("word", "n", F.col("g.gram").alias("gram")))
    other = rarest.select(F.col("gram").alias("other_gram"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = ((F.col("word") < F.col("other")) & (F.abs(F.char_length("word") - F.char_length("other")) <= 1)
            & (F.levenshtein("word", "other", 1) == 1))
    pairs = checkpointed(rarest.join(other, (F.col("gram") == F.col("other_gram")) & near).select("word", "n", "other", "other_n").distinct())
    both = pairs.union(pairs.select("other", "other_n", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    best = best.select(F.col("word").alias("of"), "n_near", F.col("best.other").alias("form"), (-F.col("best.less")).alias("form_n"))
    frequent = F.col("form_n") >= times_more * F.col("n")
    formed = checkpointed(words.join(best, F.col("word") == F.col("of"), "left").select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n")))

    roots = formed.filter("form is not null").select(F.col("word").alias("from"), F.col("form").alias("root"))
    while True:  # each step doubles how far a root has been followed; forms grow more frequent, so there are no circles
        roots = checkpointed(roots)
        further = roots.select(F.col("from").alias("via"), F.col("root").alias("further"))
        joined = checkpointed(roots.join(further, F.col("root") == F.col("via"), "left"))
        roots = joined.select("from", F.coalesce("further", "root").alias("root"))
        if joined.filter("via is not null").isEmpty():
            break
    return formed.join(roots, F.col("word") == F.col("from"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
