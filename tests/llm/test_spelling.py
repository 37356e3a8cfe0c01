import random
from collections import Counter

import pytest

from tablestats.llm import spelling
from tablestats.llm.spelling import group_spellings


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(words, shortest=5, rarest=3, times=2):
    counts = {w: n for w, n in Counter(w for w in words if w is not None and len(w) >= shortest).items() if n >= rarest}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= times * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("task, together", [(40_000, 4096), (7, 5)])
@pytest.mark.parametrize("letters, lengths", [("ab", (5, 9)), ("abé\U0001f600", (5, 7)), ("abcdefgh", (1, 8))])
def test_groups_equal_brute_force(spark, monkeypatch, task, together, letters, lengths):
    monkeypatch.setattr(spelling, "TASK_WORDS", task)
    monkeypatch.setattr(spelling, "_TOGETHER", together)
    rng = random.Random(letters)
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(*lengths))) for _ in range(120)]
    words = [w for w in made for _ in range(int(rng.paretovariate(0.7)) % 60 + 1)]
    words += [None, "", "a"] * 5 + ["aaaaa" * 900] * 9 + ["aaaaa" * 900 + "a"] * 3
    got = group_spellings(spark.createDataFrame([(w,) for w in words], "word string").repartition(3)).collect()
    assert {tuple(r) for r in got} == brute(words) and len(got) == len({r.word for r in got})


def test_forms_are_followed_to_the_last(spark):
    """Made-up misspellings, each of the one before."""
    chain = ["colour", "colouur", "colouurr", "coluuurr", "oluuurr"]
    words = [w for i, w in enumerate(chain) for _ in range(3 * 2 ** (len(chain) - i))]
    got = {r.word: r.root for r in group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == dict.fromkeys(chain, "colour")


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string, n int")).count() == 0
