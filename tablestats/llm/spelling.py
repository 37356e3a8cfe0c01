"""Grouping spelling variants: words that one inserted, deleted or replaced character turns into each other.

Words are compared with a sorted list.  Words that follow one another share a prefix, so the rows of
the edit matrix for that prefix are computed once for all of them, and when a prefix is more than one
edit away, everything under it is skipped.  With one edit allowed, a row is three cells wide.

Two words one edit apart share their first or their second half.  Only words that share a half meet in a
task, where the list holds what the half leaves over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.sources.workspace import saved_table

#: Words on either side of one comparison task, on average.
TASK_WORDS = 40_000
#: Words that look through a list at the same time.
_TOGETHER = 4096


def laid_out(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all words in a row, and where each word starts and how long it is."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer(("".join(words) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.cumsum(sizes) - sizes, sizes


def shared_prefixes(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """How many characters each word shares with the one before it; -1 for the first word of a group."""
    shared = np.zeros(len(sizes), np.int64)
    at = np.flatnonzero(np.append(False, group[1:] == group[:-1]))
    shared[np.append(True, group[1:] != group[:-1])[: len(sizes)]] = -1
    depth = 0
    while len(at):
        at = at[(sizes[at] > depth) & (sizes[at - 1] > depth)]
        at = at[codes[starts[at] + depth] == codes[starts[at - 1] + depth]]
        depth += 1
        shared[at] = depth
    return shared


def one_edit_apart(asking: list[str], asking_group: np.ndarray, listed: list[str], listed_group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of all pairs of an asking and a listed word of the same group that are one edit apart.

    ``listed`` is sorted by group and word and holds no word of a group twice.

    The state is one row for each asking word and prefix within reach: the range of listed words with that
    prefix, and the distances from the prefix to the parts of the asking word that are one shorter, as long and
    one longer.
    """
    (codes, starts, sizes), (own, own_starts, own_sizes) = laid_out(listed), laid_out(asking)
    shared = shared_prefixes(codes, starts, sizes, listed_group)
    branches: list[np.ndarray] = []  # by depth: where a prefix of one more character begins
    longer = np.arange(len(listed))
    for first in range(0, len(asking), _TOGETHER):
        word = np.arange(first, min(first + _TOGETHER, len(asking)))
        low, high = (np.searchsorted(listed_group, asking_group[word], side) for side in ("left", "right"))
        cells = np.tile(np.array([[2], [0], [1]], np.int8), len(word))
        depth, some = 0, low < high
        word, low, high, cells = word[some], low[some], high[some], cells[:, some]
        while len(word):
            cell = own_sizes[word] - depth + 1
            ends = np.flatnonzero((sizes[low] == depth) & (cell >= 0) & (cell <= 2))
            ends = ends[cells[cell[ends], ends] == 1]
            yield word[ends], low[ends]
            if len(branches) == depth:
                longer = longer[sizes[longer] > depth]
                branches.append(longer[shared[longer] <= depth])
            begins = branches[depth]
            a, b = np.searchsorted(begins, low), np.searchsorted(begins, high)
            many = b - a
            parent = np.repeat(np.arange(len(word)), many)
            child = np.arange(len(parent)) - np.repeat(np.cumsum(many) - many - a, many)
            word, low, high = word[parent], begins[child], np.minimum(np.append(begins, len(listed))[child + 1], high[parent])
            short, even, long = cells[:, parent]
            letter = codes[starts[low] + depth]
            off = []
            for place in (depth - 1, depth, depth + 1):
                inside = (place >= 0) & (place < own_sizes[word])
                off.append(~inside | (own[np.where(inside, own_starts[word] + place, 0)] != letter))
            new_short = np.minimum(short + off[0], even + 1)
            new_even = np.minimum(np.minimum(even + off[1], long + 1), new_short + 1)
            new_long = np.minimum(long + off[2], new_even + 1)
            cells = np.minimum(np.stack([new_short, new_even, new_long]), 2).astype(np.int8)
            near = cells.min(axis=0) < 2
            word, low, high, cells, depth = word[near], low[near], high[near], cells[:, near], depth + 1


def _compare(task: pd.DataFrame) -> pd.DataFrame:
    """For ``applyInPandas``: how many near words each asking word has here, and the most frequent of them."""
    task = task.sort_values("word", ignore_index=True)
    words, ending, least = task["word"].tolist(), task["ending"].tolist(), task["least"].tolist()
    half = [m // 2 for m in least]
    keys = [f"{m} {e} {w[len(w) - h:] if e else w[:h]}" for w, e, m, h in zip(words, ending, least, half)]
    rests = [w[: len(w) - h][::-1] if e else w[h:] for w, e, h in zip(words, ending, half)]
    group = pd.factorize(np.array(keys, object))[0]
    start = pd.factorize(np.array([w[:h] for w, h in zip(words, half)], object))[0]
    extra = np.fromiter(map(len, words), np.int64, len(words)) > task["least"].to_numpy()
    asks, lists = np.flatnonzero(task["asks"]), np.flatnonzero(task["listed"])
    lists = np.array(sorted(lists.tolist(), key=lambda i: (group[i], rests[i])), np.int64)
    pairs = [(asks[a], lists[b]) for a, b in one_edit_apart([rests[i] for i in asks], group[asks], [rests[i] for i in lists], group[lists])] if len(lists) else []
    a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
    # Two longer words meet among words of their own length, and words with the same start among those.
    own = ~(extra[a] & extra[b]) & ~(task["ending"].to_numpy(bool)[a] & (start[a] == start[b]))
    a, b = a[own], b[own]
    n = task["n"].to_numpy()
    order = np.lexsort((b, -n[b], a))  # rows are in the order of their words
    a, b = a[order], b[order]
    first = np.flatnonzero(np.append(True, a[1:] != a[:-1])[: len(a)])
    return pd.DataFrame({"word": task["word"].to_numpy()[a[first]], "near": np.diff(np.append(first, len(a))), "best_n": n[b[first]], "best": task["word"].to_numpy()[b[first]]})


def nearest_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, best_n, best`` of each word in ``word, n`` that has near words.

    ``best`` is the near word with the largest ``n``, of equal ones the smallest.  Words are distinct.

    A word joins four groups: by its first and its second half, and each for partners as long or longer, and for
    shorter ones.  Small groups share tasks.  A group of more than ``TASK_WORDS`` is cut into slices, and every two
    slices are one task.
    """
    size = F.length("word")
    places = F.explode(F.array(*[F.struct(F.lit(ending).alias("ending"), (size - less).alias("least")) for ending in (False, True) for less in (0, 1)]))
    half = F.floor(F.col("p.least") / 2).cast("int")
    key = F.xxhash64("p.ending", "p.least", F.when(F.col("p.ending"), F.substring("word", size - half + 1, half)).otherwise(F.substring("word", F.lit(1), half)))
    placed = counts.withColumn("p", places).select("word", "n", "p.*", key.alias("group"))
    large = saved_table(placed.groupBy("group").count().filter(F.col("count") > TASK_WORDS), "large-groups")
    tasks = 1 + 4 * counts.count() // TASK_WORDS
    slices = F.coalesce(F.ceil(F.col("count") / TASK_WORDS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("word"), slices).cast("int")
    cell = lambda i, j, asks, listed: F.struct(i.alias("i"), j.alias("j"), asks.alias("asks"), listed.alias("listed"))
    others = F.sequence(F.lit(0), F.col("slices") - 1)
    asked = F.transform(others, lambda t: cell(F.col("slice"), t, F.lit(True), t == F.col("slice")))
    listed = F.transform(F.filter(others, lambda t: t != F.col("slice")), lambda t: cell(t, F.col("slice"), F.lit(False), F.lit(True)))
    dealt = placed.join(large, "group", "left").withColumns({"slices": slices, "slice": own, "task": F.when(F.col("count").isNull(), F.pmod("group", F.lit(tasks))).otherwise(F.col("group"))})
    dealt = dealt.withColumn("cell", F.explode(F.concat(asked, listed))).select("task", "cell.*", "word", "n", "ending", "least")
    found = dealt.groupBy("task", "i", "j").applyInPandas(_compare, "word string, near bigint, best_n bigint, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("b")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best).select("word", "n_near", (-F.col("b.less")).alias("best_n"), "b.best")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where following forms from word to word ends.

    Every round doubles the steps taken, until nothing changes.  Forms must not lead back to a word.
    """
    steps = saved_table(forms.select("word", F.col("form").alias("root")), "roots")
    moved = steps.limit(1).count()
    while moved:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved_table(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved, steps = step.filter("moved").limit(1).count(), step.select("word", "root")
    return steps


def group_spellings(words: DataFrame, word: str = "word", shortest: int = 5, rarest: int = 3, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each distinct word.

    ``words`` has a row for each occurrence.  Words of fewer than ``shortest`` characters or ``rarest``
    occurrences ``n`` are left out, as are NULLs.  Two words are near if one inserted, deleted or replaced
    character turns one into the other; ``n_near`` counts a word's near words.  ``form`` is the one with most
    occurrences, of equal ones the smallest, if it has at least ``times`` as many as the word itself; else it is
    NULL.  ``root`` is the word at the end when forms are followed from word to word, the word itself if
    it has no form.  ``form_n`` belongs to ``form``.  ``times`` must be above 1, or forms could lead in a circle.
    """
    seen = words.select(F.col(f"`{word}`").alias("word")).filter(F.length("word") >= shortest)
    counts = saved_table(seen.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= rarest), "words")
    near = counts.join(nearest_words(counts), "word", "left").withColumn("frequent", F.col("best_n") >= F.lit(times) * F.col("n"))
    known = saved_table(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("frequent"), F.col("best")).alias("form"),
                                    F.when(F.col("frequent"), F.col("best_n")).alias("form_n")), "near-words")
    roots = last_forms(known.filter("form is not null"))
    return known.join(roots, "word", "left").select(F.col("word").alias(word), "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
