"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from parcelspark.llm.spellings import group_spellings


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spellings_by_force(texts, least_letters=7, least_count=2, times=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(word.translate(lower) for text in texts if text for word in re.findall("[A-Za-zÀ-ÿ]+", text))
    counts = {word: n for word, n in counts.items() if len(word) >= least_letters and n >= least_count}
    found = {}
    for word, n in counts.items():
        others = sorted((other for other in counts if near(word, other)), key=lambda other: (-counts[other], other))
        form = others[0] if others and counts[others[0]] >= times * n else None
        found[word] = (n, len(others), form, counts.get(form))
    for word, values in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        yield (word, root, *values)


@pytest.mark.parametrize("letters, together", [("ab", 50), ("aéÀZ", 2_000)])
def test_spellings_equal_all_pairs(spark, letters, together):
    choose = random.Random(together)
    # Made-up words of few letters, so that many are near to each other; a third begins alike.
    words = ["".join(choose.choices(letters, k=choose.randint(5, 10))) for _ in range(300)]
    words += ["aaaaaaaaaa" + "".join(choose.choices(letters, k=choose.randint(5, 9))) for _ in range(150)] + ["a" * 3_000, "a" * 3_001]
    texts = [None, "", "7 . --"] + [" ".join(word for word in words for _ in range(choose.choice([1, 1, 2, 30, 700]))) for _ in range(3)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "n int, text string, word string")
    found = {tuple(r) for r in group_spellings(docs, together=together).collect()}
    assert found == set(spellings_by_force(texts))


def test_forms_lead_to_the_root(spark):
    text = " ".join(["weather"] * 400 + ["weathr"] * 3 + ["Wheather"] * 30 + ["wheatherr"] * 2 + ["climate"] * 2)
    found = {r.word: r for r in group_spellings(spark.createDataFrame([(text,)], "text string"), least_letters=6).collect()}
    assert found["wheatherr"].form == "wheather" and found["wheatherr"].root == "weather"
    assert found["weathr"].root == "weather" and found["weather"].n_near == 2
    assert found["climate"].form is None and found["climate"].root == "climate"
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0
