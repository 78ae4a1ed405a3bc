"""Spelling groups against a comparison of every two words."""

import random
from itertools import combinations

from accrual.llm import spelling
from accrual.llm.spelling import count_words, group_spellings, words_of


def one_apart(a, b):
    """Whether some insertion or replacement of one letter in the shorter word gives the longer."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:at] + b[at + 1:] == a for at in range(len(b)))


def expected(counts, ratio):
    near = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {word: min(others, key=lambda o: (-counts[o], o)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= ratio * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word)))
            for word, n in counts.items()}


def test_groups_equal_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    stems = ["".join(draw.choices("abcnoé", k=draw.randrange(1, 9))) for _ in range(60)]
    made = {word[:at] + draw.choice(["", "a", "é", "n"]) + word[at + draw.randrange(2):]
            for word in stems for at in range(len(word))} | set(stems) | {"", "banana", "nabana"}
    counts = {word: draw.choice([1, 2, 5, 10, 26, 130, 700]) for word in made}
    words = spark.createDataFrame(list(counts.items()), "word string, n int")
    for size in (50_000, 40, 1):  # whole trie, some levels, all levels cut
        monkeypatch.setattr(spelling, "SUBTREE_WORDS", size)
        found = [tuple(row) for row in group_spellings(words, 5).collect()]
        assert len(found) == len(counts) and set(found) == expected(counts, 5)


def test_words_are_whole_runs_of_letters(spark):
    rows = [(1, "The Réunion_RÉUNION tomorrow2tomorrow\nabcde"), (2, None), (3, ""), (3, "TOMORROW " * 3)]
    found = words_of(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.word for r in found.collect()) == ["rÉunion", "réunion"] + ["tomorrow"] * 5
    assert [tuple(r) for r in count_words(found).collect()] == [("tomorrow", 5)]


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
