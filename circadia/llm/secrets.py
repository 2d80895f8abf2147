"""Secrets in text: fixed patterns, and a small character network for what they miss.

The patterns' findings always stay. Every other token that mixes letters and digits is a candidate. A
convolutional network reads each one from end to end, in overlapping windows with their surroundings, and
those with a window above a threshold are added. The threshold is the highest that still finds RECALL of the
labelled secrets held back from training.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.llm.tables import text_table

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINT = re.compile("passw|secret|token|api", re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
LETTER, DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")

#: Characters of a window, those before the part it judges, and between the starts of two windows.
WINDOW, BEFORE, STEP = 96, 24, 36
WIDTH, FILTERS = 5, 24
#: Windows that the network reads at once.
BATCH = 512
RECALL = 0.98
#: Pieces of corpus text that surround the labelled findings, and characters of each.
FIT_PIECES, FIT_CHARACTERS = 600, 200
_CHARACTERS = string.ascii_letters + string.digits + string.punctuation + " \n"
_CODES = np.full(129, len(_CHARACTERS) + 1, dtype=np.uint8)
_CODES[[ord(c) for c in _CHARACTERS]] = np.arange(1, len(_CHARACTERS) + 1)


def base_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KINDS, end) of all pattern matches that are long enough."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if ASSIGN_HINT.search(text) else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Places of the long tokens with letters and digits, or of what the findings in ``taken`` leave of them."""
    found, at = [], 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(taken) and taken[at][2] <= start:
            at += 1
        inner = at
        while inner < len(taken) and taken[inner][0] < end:
            found.append((start, taken[inner][0]))
            start = max(start, taken[inner][2])
            inner += 1
        found.append((start, end))
    return [(a, b) for a, b in found if b - a >= SHORTEST and LETTER.search(text, a, b) and DIGIT.search(text, a, b)]


def windows(text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character codes of all windows over the spans (0 outside the text), which of them a window judges, and its span's number."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.concatenate([np.zeros(BEFORE, np.uint8), _CODES[np.minimum(points, 128)], np.zeros(WINDOW, np.uint8)])
    starts = [np.arange(a, max(a + 1, b - WINDOW + BEFORE + STEP), STEP) for a, b in spans]
    owner = np.repeat(np.arange(len(spans)), [len(s) for s in starts])
    start, end = np.concatenate(starts), np.array([b for _, b in spans])[owner]
    at = np.arange(WINDOW)
    return np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[start], (at >= BEFORE) & (at - BEFORE < (end - start)[:, None]), owner


@dataclass
class CharacterNetwork:
    """One convolution, the highest response inside and outside the candidate, and a logistic output."""

    kernel: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    threshold: float = 0.5
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def new(cls, rng: np.random.Generator) -> CharacterNetwork:
        return cls(rng.normal(0, 0.1, (WIDTH, len(_CHARACTERS) + 2, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, 2 * FILTERS + 1))

    def forward(self, codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places = WINDOW - WIDTH + 1
        response = self.shift + sum(self.kernel[k][codes[:, k : k + places]] for k in range(WIDTH))
        response = np.maximum(response, 0)
        own = inside[:, WIDTH // 2 : WIDTH // 2 + places, None]
        masked = np.concatenate([np.where(own, response, 0), np.where(own, 0, response)], axis=2)
        peak = masked.argmax(axis=1)
        pooled = np.take_along_axis(masked, peak[:, None], axis=1)[:, 0]
        return np.column_stack([pooled, np.ones(len(codes))]) @ self.output, pooled, peak

    def probability(self, codes: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.forward(codes, inside)[0] + self.offset, -30, 30)))

    def secrets(self, asked: Iterable[tuple[int, str, list[tuple[int, int]]]]) -> set[tuple[int, int, int]]:
        """(text number, start, end) of the spans with a window above the threshold, of (text number, text, spans)."""
        hits: set[tuple[int, int, int]] = set()
        held: list[tuple] = []

        def read() -> None:
            codes, inside = (np.concatenate([h[k] for h in held]) for k in (0, 1))
            places = [place for *_, own in held for place in own]
            for at in range(0, len(codes), BATCH):
                over = self.probability(codes[at : at + BATCH], inside[at : at + BATCH]) >= self.threshold
                hits.update(places[at + k] for k in np.flatnonzero(over))
            held.clear()

        for number, text, spans in asked:
            if spans:
                codes, inside, owner = windows(text, spans)
                held.append((codes, inside, [(number, *spans[k]) for k in owner]))
            if sum(len(h[0]) for h in held) >= BATCH:
                read()
        if held:
            read()
        return hits

    def train(self, codes: np.ndarray, inside: np.ndarray, labels: np.ndarray, rng: np.random.Generator, steps: int = 400, batch: int = 128) -> None:
        """Adam on the logistic loss."""
        weights = [self.kernel, self.shift, self.output]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), batch)
            x, y = codes[rows], labels[rows]
            logit, pooled, peak = self.forward(x, inside[rows])
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) / batch
            back = error[:, None] * self.output[:-1] * (pooled > 0)
            kernel, shift = np.zeros_like(self.kernel), back[:, :FILTERS].sum(0) + back[:, FILTERS:].sum(0)
            filters = np.tile(np.arange(FILTERS), 2)
            for k in range(WIDTH):
                np.add.at(kernel[k], (np.take_along_axis(x, peak + k, axis=1), filters), back)
            gradients = [kernel, shift, np.append(error @ pooled, error.sum())]
            for w, g, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def labelled_findings(pieces: list[str], rng: np.random.Generator, count: int = 4000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Made-up secrets and harmless tokens of many forms, set in pieces of corpus text, with labels.

    A third of them stand somewhere in a long path. Each gives one window, for a secret the one that shows most of it.
    """
    draw = lambda letters, low, high: "".join(rng.choice(list(letters), rng.integers(low, high + 1)))
    letters, lower = string.ascii_letters + string.digits, string.ascii_lowercase
    secret = (
        lambda: draw(letters + "+/", 20, 64),
        lambda: rng.choice(["sk_live_", "ghp_", "xoxb-", "glpat-", "pk_test_"]) + draw(letters, 20, 40),
        lambda: "eyJ" + draw(letters + "_-", 30, 60),
        lambda: draw("0123456789ABCDEF", 24, 64),
    )
    word = lambda: draw(lower, 3, 8)
    harmless = (
        lambda: "-".join([word(), word(), word(), draw(string.digits, 1, 4)]),
        lambda: "/".join([word(), word(), word() + draw(string.digits, 1, 2), word()]),
        lambda: "_".join([word(), word(), word(), draw(string.digits, 1, 3)]),
        lambda: f"20{draw(string.digits, 2, 2)}-0{rng.integers(1, 10)}-1{rng.integers(0, 10)}T{draw(string.digits, 6, 6)}Z",
        lambda: (word() + word() + word() + word())[:30] + draw(string.digits, 1, 2),
    )
    near = ("token: ", "password=", "Authorization: Bearer ", "key = ", "secret ", "credentials ", "", "", "", "")
    far = ("see ", "page ", "file ", "id ", "version ", "", "", "", "", "")
    codes, inside, labels = [], [], []
    for k in range(count):
        real = k % 2 == 0
        value = str((secret if real else harmless)[rng.integers(0, 4 if real else 5)]())
        value = value if len(value) >= SHORTEST else value + "0" * (SHORTEST - len(value))
        folders = ["".join(str(harmless[rng.integers(0, 5)]()) + rng.choice(["/", "/", "=", "-"]) for _ in range(rng.integers(0, 8))) if k % 3 == 0 else "" for _ in range(2)]
        piece = pieces[rng.integers(0, len(pieces))] if pieces else ""
        cut = rng.integers(0, len(piece) + 1)
        head = piece[:cut] + " " + str(rng.choice(near if real else far))
        start = len(head) + len(folders[0])
        tail = "/" + folders[1] if folders[1] else ""
        c, i, _ = windows(f"{head}{folders[0]}{value}{tail} {piece[cut:]}", [(len(head), start + len(value) + len(tail))])
        first = len(head) + STEP * np.arange(len(c))
        shown = np.minimum(first + WINDOW - BEFORE, start + len(value)) - np.maximum(first, start)
        pick = int(shown.argmax()) if real else rng.integers(0, len(c))
        codes.append(c[pick]), inside.append(i[pick]), labels.append(real)
    return np.stack(codes), np.stack(inside), np.array(labels, dtype=float)


def fit_network(docs: DataFrame, seed: int = 1) -> CharacterNetwork:
    """Train on labelled findings set in a seeded sample of FIT_PIECES pieces of text."""
    order = F.xxhash64(F.lit(seed), "text")
    start = (F.pmod(order, F.greatest(F.length("text") - FIT_CHARACTERS, F.lit(1))) + 1).cast("int")
    sample = docs.where("length(text) > 0").select(order.alias("o"), F.substring("text", start, F.lit(FIT_CHARACTERS)).alias("piece"))
    rng = np.random.default_rng(seed)
    codes, inside, labels = labelled_findings([r["piece"] for r in sample.orderBy("o", "piece").limit(FIT_PIECES).collect()], rng)
    network, cut = CharacterNetwork.new(rng), len(codes) * 3 // 4
    network.train(codes[:cut], inside[:cut], labels[:cut], rng)
    logit, truth = network.forward(codes[cut:], inside[cut:])[0], labels[cut:]
    for _ in range(200):  # calibrate the logits on the held-back findings
        error = 1 / (1 + np.exp(-np.clip(network.slope * logit + network.offset, -30, 30))) - truth
        network.slope -= 0.1 * float((error * logit).mean()) / max(1.0, float((logit**2).mean()))
        network.offset -= 0.1 * float(error.mean())
    network.threshold = float(np.quantile(network.probability(codes[cut:], inside[cut:])[truth == 1], 1 - RECALL))
    return network


def find_secrets(docs: DataFrame, network: CharacterNetwork) -> DataFrame:
    """(doc_id, spans) for every row, spans an array of (kind, start, end) in code points, by start and kind.

    Whole texts are searched, in time that grows with their length. A token in which the network finds a secret
    is one span, however long it is. Missing and empty texts have no spans.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [text if isinstance(text, str) else "" for text in frame["text"]]
            found = [base_findings(text) for text in texts]
            for k, a, b in network.secrets((k, text, candidates(text, taken)) for k, (text, taken) in enumerate(zip(texts, found))):
                found[k].append((a, 3, b))
            spans = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in sorted(f)] for f in found]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": spans})

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, spans array<struct<kind string, start int, end int>>")


def documents_with_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' findings, and all places."""
    docs = text_table(spark, tables, "documents")
    found = find_secrets(docs, fit_network(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), count("model"))
