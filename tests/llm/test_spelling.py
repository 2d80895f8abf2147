"""Spelling variants against a comparison of every pair of words."""

import itertools
import re
import zlib
from collections import Counter

import numpy as np

from circadia.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def grouped(counts):
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (counts[word], len(near[word]), form[word], counts.get(form[word]), root)
    return rows


def collected(frame):
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in frame.collect()}


def test_groups_match_brute_force(spark):
    """Made-up words over few letters, so that many share letters without being near."""
    rng = np.random.default_rng(11)
    words = {"aaaaaaa", "aaaaaaaa", "abababab", "babababa", "ÿéèêàçù", "ÿéèêàç÷", "z" * 5000, "z" * 5001}
    for _ in range(60):
        word = "".join(rng.choice(list("abcé"), int(rng.integers(8, 13))))
        words.add(word)
        for _ in range(5):
            at, letter = int(rng.integers(0, len(word))), str(rng.choice(list("abcé")))
            word = [word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]][int(rng.integers(0, 3))]
            if len(word) >= 7:
                words.add(word)
    counts = {w: int(10 ** rng.integers(0, 5) * rng.integers(2, 4)) for w in sorted(words)}
    got = collected(spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long")))
    assert got == grouped(counts)
    assert any(r[2] and r[2] != r[4] for r in got.values()), "no chain of forms was tested"


def test_words_of_documents(spark):
    texts = ["Overlapping overlapping, OVERLAPPING", "ÀÉÎÕÜÝÞ ÀÉÎÕÜÝÞ àéîõüýþ", "sixlet sixlet sevenly sevenly", "", None, "overlapping" * 400] * 25
    rows = [(k, t, 3) for k, t in enumerate(texts)] + [(None, "withoutid withoutid", 3)]
    want = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if doc_id is not None and h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            want[run] += 1
    got = spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string, word int"), 31).collect()
    assert {r["word"]: r["n"] for r in got} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}


def test_no_words_give_no_rows(spark):
    assert spelling.variant_groups(spark.createDataFrame([], "word string, n long")).count() == 0
