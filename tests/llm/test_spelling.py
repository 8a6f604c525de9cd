"""Near words and their forms against comparing every two words."""

import random
from collections import Counter

import pytest
from crease.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(seed, letters="abcdefgh", size=(5, 9)):
    """Made-up words, each with a few misspelt ones."""
    r = random.Random(seed)
    words = set()
    for _ in range(60):
        word = "".join(r.choices(letters, k=r.randint(*size)))
        words.add(word)
        for _ in range(4):
            i = r.randrange(len(word))
            words.add(r.choice([word[:i] + word[i + 1 :], word[:i] + r.choice(letters) + word[i + r.randint(0, 1) :]]))
    return sorted(words)


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "aé\U0001f600"])
def test_sorted_list_finds_all_pairs(letters):
    words = made_up_words(1, letters, (1, 7))
    found = list(spelling.one_edit_apart(words))
    assert found == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if near(words[i], words[j])]


@pytest.mark.parametrize("longest", [spelling.LONGEST, 3])
def test_groups(spark, monkeypatch, longest):
    monkeypatch.setattr(spelling, "LONGEST", longest)
    r = random.Random(2)
    counts = {w: r.choice([1, 4, 5, 6, 25, 30, 150, 750]) for w in made_up_words(3)} | {"prefixed" + a + b: 5 for a in "abcdefgh" for b in "abcdefgh"}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 2)] * 9
    found = {x.word: x for x in spelling.spelling_groups(spark.createDataFrame(rows, "word string, form int")).collect()}
    kept = {w: n for w, n in Counter(w for w, _ in rows if w).items() if n >= 5 and len(w) >= 6}
    assert set(found) == set(kept)
    forms = {}
    for word, n in kept.items():
        others = sorted((w for w in kept if near(w, word)), key=lambda w: (-kept[w], w))
        forms[word] = others[0] if others and kept[others[0]] >= 5 * n else None
        row = found[word]
        assert (row.n, row.n_near, row.form, row.form_n) == (n, len(others), forms[word], kept.get(forms[word]))
    for word in kept:
        last = word
        while forms[last]:
            last = forms[last]
        assert found[word].root == last
    assert any(forms[f] for f in forms.values() if f)  # forms of forms


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "The ÉCOLE's Über-ground, 3rd"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.words_in(docs).collect()] == ["the", "École", "s", "Über", "ground", "rd"]


def test_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "word string")).collect() == []
