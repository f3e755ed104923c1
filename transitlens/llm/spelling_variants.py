"""Group words that are spelled almost alike with the more frequent form they stand for.

Words are paths in a forward trie and, read from their ends, in a reversed one.
A word less one letter, or split in two, is a pair of nodes: one for what stands
before, one for what stands after. Two words that differ by one replaced,
inserted or deleted letter share such a pair, so joining equal pairs finds all of
them and nothing else. Node numbers are 64-bit digests of the letters on the
path: tasks agree on them without a shared dictionary, and even a very long word
takes no more than two rows a letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.lineage import checkpointed
from transitlens.llm.texthash import mix, multipliers

MIN_LETTERS = 6
MIN_COUNT = 5
#: How many times as frequent as a word its form is, at least.
FORM_RATIO = 5
LETTERS = "A-Za-zÀ-ÿ"
_STEP = multipliers(2, 12)
#: Kinds of pairs: a whole word split in two, and a word less its letter, where that letter repeats the one before or not.
SPLIT, REPEATED, SKIPPED = 0, 1, 2


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, n)`` of all runs of ``min_letters`` or more letters up to U+00FF; only A-Z are lower-cased."""
    runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0):
                found.update(runs.findall((text.as_py() or "").encode().lower().decode()))
            columns = [pa.array(list(found.keys()), pa.string()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def trie_nodes(letters: np.ndarray) -> np.ndarray:
    """Numbers of the nodes on a word's path, from the root (0) to the whole word."""
    place = np.cumprod(np.full(len(letters), _STEP[0]), dtype=np.uint64)
    return np.append(np.uint64(0), mix(np.cumsum(mix(letters.astype(np.uint64)) * place, dtype=np.uint64)))


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of trie nodes of every word, less each of its letters and split at each place."""
    for batch in batches:
        before, after, kind, length = [], [], [], []
        for word in batch.column(0):
            letters = np.frombuffer(word.as_py().encode("utf-32-le"), np.uint32)
            prefix, suffix = trie_nodes(letters), trie_nodes(letters[::-1])[::-1]
            before += [prefix[:-1], prefix]
            after += [suffix[1:], suffix]
            repeats = np.append(False, letters[1:] == letters[:-1])
            kind += [np.where(repeats, REPEATED, SKIPPED), np.full(len(prefix), SPLIT)]
            length.append(2 * len(letters) + 1)
        if length:
            row = pa.array(np.repeat(np.arange(len(length)), length))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(before).view(np.int64)), pa.array(np.concatenate(after).view(np.int64)),
                    pa.array(np.concatenate(kind), pa.int32()), batch.column(1).take(row), batch.column(2).take(row),
                ],
                ["before", "after", "kind", "number", "n"],
            )


def near_words(words: DataFrame) -> DataFrame:
    """``(number, n_near, best)`` of the words that have a near one.

    ``words`` has ``word``, ``number`` (unique, ascending in the order of words) and
    ``n``. ``best`` is the near word with the largest ``n``, the first of equals.
    """
    pairs = words.select("word", "number", "n").mapInArrow(_node_pairs, "before long, after long, kind int, number long, n long")
    # Words that share a pair differ in one letter at most, so a group is no larger than the alphabet and one.
    member = F.struct("n", (-F.col("number")).alias("order"), "kind")
    groups = pairs.groupBy("before", "after").agg(F.collect_list(member).alias("members")).where("size(members) > 1")

    def near(own, other):
        """Without one of several equal letters a word is the same whichever goes; the first one counts."""
        kinds = own["kind"] + other["kind"]
        return (own["order"] != other["order"]) & ((kinds == SKIPPED) & (own["kind"] != other["kind"]) | (own["kind"] * other["kind"] > 0))

    found = groups.select(F.explode("members").alias("own"), "members").select(
        (-F.col("own.order")).alias("number"), F.filter("members", lambda m: near(F.col("own"), m)).alias("near")
    )
    return found.where("size(near) > 0").groupBy("number").agg(
        F.sum(F.size("near")).alias("n_near"), F.max(F.array_max("near")).alias("best")
    )


def _roots(links: DataFrame) -> DataFrame:
    """``(number, form, root)``: the last word reached from each by following forms."""
    roots = checkpointed(links.withColumn("root", F.col("form")))
    while True:
        further = roots.select(F.col("number").alias("root"), F.col("root").alias("next"))
        # Each round doubles the steps taken; counts grow at every step, so there are few.
        roots = checkpointed(
            roots.join(further, "root", "left").select(
                "number", "form", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            )
        )
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """Words of ``min_count`` or more occurrences with the form and root they vary.

    Returns ``word``, ``form`` (its most frequent near word, if that is
    ``FORM_RATIO`` times as frequent, else NULL), ``root`` (the last form reached by
    following forms, the word itself without any), ``n``, ``n_near`` and ``form_n``.
    Near words differ by one replaced, inserted or deleted letter; of equally
    frequent ones the first in code-point order is taken. NULL and empty texts have
    no words. Repeated rows count each time.
    """
    # Numbered in sorted order, and stored so that a number can't change when a task runs again.
    words = checkpointed(
        count_words(docs, text_col).where(F.col("n") >= min_count).orderBy("word").withColumn("number", F.monotonically_increasing_id())
    )
    near = checkpointed(words.join(near_words(words), "number", "left").select("number", "word", "n", "n_near", "best"))
    roots = _roots(
        near.where(F.col("best.n") >= FORM_RATIO * F.col("n")).select("number", (-F.col("best.order")).alias("form"))
    )
    forms = near.select(F.col("number").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    ends = near.select(F.col("number").alias("root"), F.col("word").alias("root_word"))
    named = roots.join(forms, "form").join(ends, "root").select("number", "form_word", "form_n", "root_word")
    return near.join(named, "number", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n",
    )
