"""Spelling variants: words one letter apart, and the common form behind each.

One inserted, deleted or replaced letter changes the letter counts of a
word by at most two in total.  Words of one length therefore hang in a k-d
tree over their letter counts.  A word looks for its variants in the trees
of its own length and of the lengths beside it, where only the boxes close
enough to its counts are opened; what is found there is compared letter by
letter.

The upper part of each tree is grown from a bounded sample of the words
and deals all words out to tasks, box by box.  Each task grows the lower
part over the words it holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.texts import stored

LETTER = r"[A-Za-z\u00C0-\u00FF]"
#: Letters are counted by code point modulo this, which keeps those of ``LETTER`` apart.
BINS = 160
#: Words that one task searches at once, and words in a lowest box there.
BOX_WORDS, LEAF_WORDS = 1 << 14, 64
#: Words that the upper part of the trees is grown from.
SAMPLE_WORDS = 1 << 16
#: Different words that a task counts before it hands them on.
TASK_WORDS = 1 << 20
#: Pairs of words compared at once.
PAIRS = 1 << 20

FAR = 1 << 60

#: A node is (letter, cut, low, high): words with at most ``cut`` of that letter are below ``low``.
#: A leaf is the row numbers of its words.
Tree = tuple | np.ndarray


def letters_of(words: Sequence[str]) -> np.ndarray:
    """Code points of equally long ``words``, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word holds each letter."""
    rows = np.arange(len(letters))[:, None] * BINS
    return np.bincount((rows + letters % BINS).ravel(), minlength=len(letters) * BINS).reshape(-1, BINS)


def grown(counts: np.ndarray, most: int, rows: np.ndarray | None = None) -> Tree:
    """A k-d tree over ``counts`` whose leaves hold at most ``most`` rows, or rows with equal counts."""
    rows = np.arange(len(counts)) if rows is None else rows
    own = counts[rows]
    letter = int(own.var(axis=0).argmax())
    at = own[:, letter]
    if len(rows) <= most or at.min() == at.max():
        return rows
    cut = min(int(np.median(at)), int(at.max()) - 1)
    return letter, cut, grown(counts, most, rows[at <= cut]), grown(counts, most, rows[at > cut])


def within(tree: Tree, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each leaf with the rows of ``counts`` that reach its box with that many ``more`` and ``fewer`` letters."""
    none = np.zeros(len(counts), np.int64)
    open_nodes = [(tree, {}, np.arange(len(counts)), none, none)]
    while open_nodes:
        node, box, rows, up, down = open_nodes.pop()
        if isinstance(node, np.ndarray):
            yield node, rows
            continue
        letter, cut, below, above = node
        at = counts[rows, letter]
        low, high = box.get(letter, (0, FAR))
        # Only the distance along this letter changes: down to ``cut`` on one side, up past it on the other.
        fall = down + np.maximum(at - cut, 0) - np.maximum(at - high, 0)
        rise = up + np.maximum(cut + 1 - at, 0) - np.maximum(low - at, 0)
        near = fall <= fewer
        if near.any():
            open_nodes.append((below, box | {letter: (low, cut)}, rows[near], up[near], fall[near]))
        near = rise <= more
        if near.any():
            open_nodes.append((above, box | {letter: (cut + 1, high)}, rows[near], rise[near], down[near]))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words in equal rows differ by one replaced letter or, if ``long`` has one more, by that letter."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def changes(length: int, other: int) -> tuple[int, int]:
    """How many letters a word of ``length`` gains and loses by the edit that gives it the length ``other``."""
    return int(other >= length), int(other <= length)


def near_pairs(tree: Tree, known: np.ndarray, counts: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``asked`` and of ``known`` that are one edit apart; ``tree`` and ``counts`` belong to ``known``."""
    asked_counts = letter_counts(asked)
    reach = changes(asked.shape[1], known.shape[1])
    # One edit changes a count by one at most, so that the squared distance equals the number of changes.
    # |a|^2 + |b|^2 - 2ab is one product of matrices; single precision holds it exactly for words below 2,000 letters.
    used = np.flatnonzero(counts.any(axis=0))
    kind = np.float32 if known.shape[1] < 2000 else np.float64
    theirs = np.column_stack([asked_counts[:, used], (asked_counts**2).sum(axis=1), np.ones(len(asked))]).astype(kind)
    own = np.column_stack([-2 * counts[:, used], np.ones(len(known)), (counts**2).sum(axis=1)]).astype(kind)
    for leaf, rows in within(tree, asked_counts, *reach):
        for part in np.array_split(rows, 1 + len(rows) * len(leaf) // PAIRS):
            i, j = np.nonzero(theirs[part] @ own[leaf].T <= sum(reach))
            i, j = part[i], leaf[j]
            pair = (asked[i], known[j]) if asked.shape[1] <= known.shape[1] else (known[j], asked[i])
            same = one_edit(*pair)
            yield i[same], j[same]


def variants_in(residents: pd.DataFrame, askers: pd.DataFrame) -> pd.DataFrame:
    """For each asking word with variants among ``residents``: their number and the most frequent one."""
    out = [pd.DataFrame({"word": [], "n_near": [], "form": [], "form_n": []})]
    if len(residents) and len(askers):
        residents = residents.sort_values(["n", "word"], ascending=[False, True])
        known = letters_of(residents["word"])
        counts = letter_counts(known)
        tree = grown(counts, LEAF_WORDS)
        for _, own in askers.groupby(["letters", np.arange(len(askers)) // BOX_WORDS]):
            found, first = np.zeros(len(own), np.int64), np.full(len(own), len(known))
            for i, j in near_pairs(tree, known, counts, letters_of(own["word"])):
                np.add.at(found, i, 1)
                np.minimum.at(first, i, j)
            some = found > 0
            best = residents.iloc[first[some]]
            columns = {"word": own["word"].array[some], "n_near": found[some], "form": best["word"].array, "form_n": best["n"].array}
            out.append(pd.DataFrame(columns))
    return pd.concat(out[1:] or out)


def upper_trees(words: DataFrame) -> dict[int, Tree]:
    """By word length, a tree whose leaves stand for about ``BOX_WORDS`` of all ``words`` each."""
    sizes = {r["letters"]: r["count"] for r in words.groupBy("letters").count().collect()}
    total = sum(sizes.values())
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(max(1, -(-total // SAMPLE_WORDS)))) == 0).toPandas()
    most = max(1, BOX_WORDS * len(sample) // max(1, total))
    whole = {letters: np.array([0]) for letters in sizes}
    return whole | {int(letters): grown(letter_counts(letters_of(own["word"])), most) for letters, own in sample.groupby("letters")}


def dealt(words: DataFrame, trees: dict[int, Tree], asking: bool) -> DataFrame:
    """``words`` with ``tree`` and ``box``: their own box or, if ``asking``, each box that may hold variants of theirs."""

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for letters, own in frame.groupby("letters"):
                counts = letter_counts(letters_of(own["word"]))
                for other in (letters - 1, letters, letters + 1) if asking else (letters,):
                    if other in trees:
                        for leaf, rows in within(trees[other], counts, *(changes(letters, other) if asking else (0, 0))):
                            yield own.iloc[rows].assign(tree=other, box=int(leaf[0]))

    return words.mapInPandas(deal, "word string, letters int, n bigint, tree int, box int")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): the end of the chain of forms, in rounds that double the steps taken."""
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if links.where("next is not null").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 6) -> DataFrame:
    """(word, n) for every unbroken run of Latin letters in the texts, A-Z in lower case.

    Runs shorter than ``least_letters`` are left out.  Null and empty texts
    have none; a text of any length is read whole.
    """
    run = re.compile(f"{LETTER}{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for part in batch.column(0):
                # For bytes, lower() touches ASCII letters only.
                counts.update(run.findall((part.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(counts) >= TASK_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    parts = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(words: DataFrame, ratio: int = 5, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Every word with the common form that it is a variant of.

    ``words`` has a row (word, n) for each word and its count.  Null and
    shorter or rarer words are left out; counts of repeated rows add up,
    other columns are ignored, and an empty table gives an empty result.
    Columns: word, form, root, n, n_near, form_n.  ``n_near`` counts the
    words one edit away.  ``form`` is the most frequent of these (ties: the
    first by code point) if it is at least ``ratio`` times as frequent, and
    ``form_n`` its count; else both are null.  ``root`` is the end of the
    chain of forms, or the word itself.  A task holds about ``BOX_WORDS``
    words to search; only words made of the same letters cannot be parted.
    """
    counted = words.groupBy("word").agg(F.sum("n").alias("n")).select("word", F.length("word").alias("letters"), "n")
    counted = stored(counted.where((F.col("letters") >= least_letters) & (F.col("n") >= least_count)), "spelling-words")
    trees = upper_trees(counted)
    box = ["tree", "box"]
    found = (
        dealt(counted, trees, False)
        .groupBy(*box)
        .cogroup(dealt(counted, trees, True).groupBy(*box))
        .applyInPandas(variants_in, "word string, n_near bigint, form string, form_n bigint")
    )
    most = F.struct((-F.col("form_n")).alias("less"), "form")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(most).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    near = stored(
        counted.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    ends = roots(near.where("form is not null"))
    return near.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
