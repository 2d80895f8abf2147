"""Counts of the quality rules against plain Python, and the verdict on texts it has not seen."""

import re
from collections import Counter

import numpy as np

from circadia.llm import quality_rules

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    times, covered, seen, repeated = Counter(windows), set(), set(), 0
    for k, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(k, k + 8))
    for line in (text or "").split("\n"):
        if line.strip(" \t\n\x0b\f\r"):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered), failed


def test_counts_match_plain_python(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", " \n\t\x0b\f\r ", "a", "a b c d e f g h", "a a a a a a a a a", "x\r\nx\r\n\r\n\r\nx", "#*$%&|<> é é 🙂", "$" * 5000, "w " * 60_000]
    texts += [" ".join(rng.choice(list("abc"), n)) + "\n" + " ".join(rng.choice(list("abcdefgh"), 3 * n)) for n in range(5, 60, 3)]
    rows = spark.createDataFrame([(k, t, "x", 9) for k, t in enumerate(texts)], "doc_id long, text string, h string, n_words int")
    got = {r["doc_id"]: tuple(r[c] for c in COUNTS) for r in quality_rules.with_counts(rows).collect()}
    assert got == {k: counted(t) for k, t in enumerate(texts)}


def test_wording_unlike_trusted_text_is_dropped(spark):
    """Made-up prose and made-up junk; only a third of the prose is trusted, and every document is judged."""
    rng = np.random.default_rng(4)
    common, odd = [f"word{k}" for k in range(300)], [f"deal{k}!!" for k in range(300)]
    rows = [(k, " ".join(rng.choice(odd if k % 4 == 0 else common, 80))) for k in range(400)]
    docs = spark.createDataFrame([*rows, (None, rows[1][1]), (900, None), (901, "")], "doc_id long, text string")
    trusted = spark.createDataFrame([(k,) for k in range(400) if k % 4 and k % 3 == 0] + [(None,)], "doc_id long")
    got = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs, trusted).collect()}
    assert got == {k: k % 4 != 0 for k in range(400)} | {None: True, 900: False, 901: False}
    # Without trusted text the plain rules decide.
    assert quality_rules.judge(docs, trusted.limit(0)).where("kept").count() == 401
    assert quality_rules.judge(docs.limit(0), trusted).count() == 0


def shuffled_bytes(plan):
    """Bytes that a finished plan wrote to shuffles."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return shuffled_bytes(plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan())
    written = plan.metrics().apply("shuffleBytesWritten").value() if name == "Exchange" else 0
    return written + sum(shuffled_bytes(plan.children().apply(k)) for k in range(plan.children().size()))


def test_learning_moves_only_trusted_texts(spark, monkeypatch):
    """Made-up texts of random letters, a fiftieth of them trusted, with a list of trusted ids too long to broadcast."""
    rng = np.random.default_rng(6)
    rows = [(k % 990, "".join(rng.choice(list("abcdefgh "), 2000))) for k in range(1000)] + [(None, "a b"), (991, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    trusted = spark.createDataFrame([(k,) for k in [*range(0, 990, 50), 0, 991, 5000, None]], "doc_id int")
    ran, collect = [], type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda frame: ran.append(frame) or collect(frame))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        quality_rules.fit_trusted_ratio(docs, trusted)
        moved = sum(shuffled_bytes(frame._jdf.queryExecution().executedPlan()) for frame in ran)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert 20_000 < moved < 600_000  # with every text it would be about 1,660,000


def test_trusted_texts_are_found_once_each(spark):
    docs = spark.createDataFrame([(k % 990, str(k)) for k in range(1000)] + [(None, "a"), (991, None)], "doc_id long, text string")
    trusted = spark.createDataFrame([(k,) for k in [*range(0, 990, 5), 0, 991, 5000, None]], "doc_id int")
    got = [(r["doc_id"], r["text"]) for r in quality_rules.trusted_texts(docs, trusted).collect()]
    assert sorted(got, key=str) == sorted([(k % 990, str(k)) for k in range(1000) if k % 990 % 5 == 0] + [(991, None)], key=str)
