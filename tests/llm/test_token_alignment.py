"""Tokenizer alignment against a plain walk over each text's token ends."""

import hashlib
import os
from collections import Counter

import numpy as np

from circadia.llm import token_alignment as ta

SCHEMA = "doc_id long, text string, row string, pairs int"


def test_lockstep_finds_every_common_end():
    rng = np.random.default_rng(3)
    for size in (0, 1, 5, 300, 5000):
        a, b = (np.unique(np.append(rng.integers(1, 4 * size + 2, size), 4 * size + 2)) for _ in "ab")
        at_a, at_b = ta.common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
    assert len(ta.common_ends(np.empty(0, dtype=int), np.array([3]))[0]) == 0


def expected(texts, folder):
    """Rows of (n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), one text and token at a time."""
    a, b = ta.byte_level_vocabulary(f"{folder}/{ta.BYTE_LEVEL}"), ta.piece_vocabulary(f"{folder}/{ta.PIECES}")
    found, counts = [], Counter()
    for text in texts:
        ids = a.encode([text or ""])[0], b.encode([text or ""])[0]
        spelt = [[v.tokens[i] for i in seq] for v, seq in zip((a, b), ids)]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelt):
            found.append((0, 0, [], ""))
            continue
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelt]
        links, groups, from_a, from_b = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            to_a, to_b = ends[0].index(end) + 1, ends[1].index(end) + 1
            links.append((ids[0][to_a - 1], ids[1][to_b - 1]))
            groups.append(",".join(map(str, ids[0][from_a:to_a])) + "|" + ",".join(map(str, ids[1][from_b:to_b])))
            from_a, from_b = to_a, to_b
        counts.update(links)
        found.append((len(ids[0]), len(ids[1]), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {}
    for (_, second), n in counts.items():
        most[second] = max(n, most.get(second, 0))
    return [(na, nb, len(ls), len(ls), sum(counts[p] == most[p[1]] for p in ls), sum(counts[p] for p in ls), sha) for na, nb, ls, sha in found]


def test_alignment_matches_a_plain_walk(spark, monkeypatch):
    texts = [
        None, "", " ", "a", "Plain words, plainly aligned.", "Plain words, plainly aligned.", "  two  blanks\n\nand\tlines ", "naïve café — 東京 🙂 ¤",
        "<|endoftext|> and </s> are plain text", "a piece mark ▁ can't be given back", "0123456789" * 40, "x" * 3000, "the cat sat " * 3000, "nul \x00 byte",
        " \n" * 2_000 + "end",
    ]
    rows = spark.createDataFrame([(k % 12, t, "x", 1) for k, t in enumerate(texts)] + [(None, "no id", "x", 1)], SCHEMA)
    want = sorted(expected([*texts, "no id"], os.environ["TOKENIZER_DIR"]))
    got = sorted(tuple(r)[1:4] + (r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"]) for r in ta.compare_tokenizers(rows).collect())
    assert got == want
    # With no pair frequent enough to be sent to every task, all are joined by the shuffle.
    monkeypatch.setattr(ta, "FREQUENT", 1)
    assert sorted(tuple(r)[1:] for r in ta.compare_tokenizers(rows).collect()) == got


def test_both_byte_level_encoders_agree(monkeypatch):
    texts = ["It's 12 o'clock,  isn't it?\n\n\tYes ", "çà et là… 漢字かな 🙂🙂", "a\u200bb \x1c\x85 c", "#" * 900 + " " * 900, "<|endoftext|>"]
    vocabulary = ta.byte_level_vocabulary(f"{os.environ['TOKENIZER_DIR']}/{ta.BYTE_LEVEL}")
    fast = vocabulary.encode(texts)
    monkeypatch.setattr(ta, "LONG_BLANKS", ta.re.compile(""))
    assert vocabulary.encode(texts) == fast


def test_no_rows_give_no_rows(spark):
    assert ta.compare_tokenizers(spark.createDataFrame([], SCHEMA)).count() == 0
