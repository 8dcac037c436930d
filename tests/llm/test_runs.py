"""Repeating stretches of words against a search over all periods, on rows made up for these tests."""

import random
from hashlib import sha256

from salesmarts.llm import runs


def plain_runs(words):
    """Every maximal stretch with its smallest period, found by trying each period at each place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(rng):
    words = []
    while len(words) < 40:
        unit = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 6))
        words += (unit * rng.randint(1, 7))[: rng.randint(1, 30)]
    return words


def test_runs_match_a_search_over_all_periods():
    rng = random.Random(12)
    for _ in range(1500):
        words = random_words(rng)
        found = plain_runs(words)
        assert runs.find_runs(words) == sorted(runs.loops(words), key=lambda run: (run[0], run[2])) == found
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        assert runs.without_repeats(words, found) == [w for i, w in enumerate(words) if i not in gone]


def test_report(spark):
    texts = [None, "", " \n", "no loop here", "a " * 30_000, "x y is one word " * 5, "go on\tgo on go on\r\ngo on and on " + "so " * 6, "a b c " * 4 + "a b c " * 3]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "ha " * 7, "")], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in runs.run_report(docs.repartition(3)).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    nothing = (0, None, None, None, None, digest(""))
    assert [tuple(found[i])[1:] for i in range(4)] == [(*nothing, digest(t)) for t in ("", "", "", "no loop here")]
    assert tuple(found[4]) == (4, 1, 0, 30_000, 1, 30_000_000, digest("0,30000,1\n"), digest("a"))
    assert tuple(found[5]) == (5, 1, 0, 20, 4, 5000, digest("0,20,4\n"), digest("x y is one word"))
    assert tuple(found[6]) == (6, 2, 0, 8, 2, 4000, digest("0,8,2\n10,6,1\n"), digest("go on and on so"))
    assert tuple(found[7])[1:6] == (1, 0, 21, 3, 7000) and tuple(found[None])[1:4] == (1, 0, 7)
    assert runs.run_report(docs.limit(0)).count() == 0
