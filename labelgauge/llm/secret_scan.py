"""Find secrets in whole texts: assigned passwords and tokens, access keys, long hex strings.

Rules find the known forms.  A character convolutional network then reads
every further candidate, a run of at least sixteen key characters that mixes
letters and digits, together with the text around it: windows that overlap cover
the run and what follows it, and the highest score counts.  It is trained on up to
``LABELLED`` snippets of the corpus with the rules' findings as labels, and on
key-like and harmless strings written into them.  Part of the findings is held
back: the threshold is the highest one that still finds the share ``RECALL`` of
the secrets held back, and the precision it gives there is logged.

Defined results: a NULL or empty text has no spans; rows without an id or with
a repeated one are searched like any other.
"""

from __future__ import annotations

import logging
import random
import re
import string
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgauge.llm.spans import Span, count_of, find_spans, listed, merge, snippets
from labelgauge.sources.tables import read_table

log = logging.getLogger(__name__)

KINDS = ("assign", "access", "hex", "learned")
LABELLED = 1500
RECALL = 0.98
#: Characters read before and after the start of a window, and from one window to the next.
BEFORE, AFTER, STEP = 24, 40, 20
FILTERS, REACH, EPOCHS = 24, 5, 12

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_MAY_HOLD = r"(?i)passw|secret|token|api_?key|AKIA|[a-z0-9+/_=-]{16}"


def by_rule(text: str) -> list[Span]:
    """Spans of the three known forms."""
    found = [Span("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span("access", *m.span(), True) for m in _ACCESS.finditer(text)]
    return found + [Span("hex", *m.span(), True) for m in _HEX.finditer(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of key characters with at least two letters and two digits."""
    return [
        m.span()
        for m in _CANDIDATE.finditer(text)
        if len(re.findall("[0-9]", m[0])) > 1 and len(re.findall("[A-Za-z]", m[0])) > 1
    ]


def may_hold(texts: pa.Array) -> pa.Array:
    """Whether a text can hold a ruled span or a candidate."""
    return pc.match_substring_regex(texts, _MAY_HOLD)


def encode(text: str, start: int) -> np.ndarray:
    """Character codes around ``start``; 0 outside the text, 1 for all but ASCII."""
    part = text[max(0, start - BEFORE) : start + AFTER]
    codes = np.zeros(BEFORE + AFTER, np.int64)
    at = max(0, BEFORE - start)
    codes[at : at + len(part)] = [ord(c) if 1 < ord(c) < 128 else 1 for c in part]
    return codes


def windows(places: list[tuple[str, int, int]]) -> Iterator[tuple[int, np.ndarray]]:
    """Number of the candidate and character codes, for windows over each candidate and the text after it."""
    for number, (text, start, end) in enumerate(places):
        for at in range(start, max(end, start + 1), STEP):
            yield number, encode(text, at)


class Network(NamedTuple):
    """One convolution over embedded characters, its maximum over all places, a logistic output."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray

    @classmethod
    def new(cls, width: int = 8) -> Network:
        rng = np.random.default_rng(3)
        return cls(
            rng.standard_normal((128, width)) * 0.5,
            rng.standard_normal((REACH * width, FILTERS)) / np.sqrt(REACH * width),
            np.zeros(FILTERS),
            np.zeros(FILTERS + 1),
        )

    def _pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places = np.lib.stride_tricks.sliding_window_view(codes, REACH, axis=1)
        x = self.embed[places].reshape(*places.shape[:2], -1)
        values = x @ self.filters + self.bias
        best = values.argmax(1)
        top = np.take_along_axis(values, best[:, None], 1)[:, 0]
        return places, best, np.maximum(top, 0)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Log odds that each candidate is a secret."""
        return self._pooled(codes)[2] @ self.out[:-1] + self.out[-1]

    def highest(self, places: list[tuple[str, int, int]]) -> np.ndarray:
        """The best score among the windows of each candidate, given as text, start and end."""
        best, every = np.full(len(places), -np.inf), windows(places)
        while part := list(islice(every, 1024)):
            numbers, codes = zip(*part)
            np.maximum.at(best, list(numbers), self.scores(np.array(codes)))
        return best

    def step(self, codes: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One gradient step on the logistic loss, in place."""
        places, best, pooled = self._pooled(codes)
        error = (1 / (1 + np.exp(-(pooled @ self.out[:-1] + self.out[-1]))) - labels) / len(codes)
        d_pooled = error[:, None] * self.out[:-1] * (pooled > 0)
        chosen = np.take_along_axis(places, best[:, :, None], 1)
        x = self.embed[chosen].reshape(len(codes), FILTERS, -1)
        d_x = d_pooled[:, :, None] * self.filters.T
        np.subtract.at(self.embed, chosen, rate * d_x.reshape(*chosen.shape, -1))
        self.filters[...] -= rate * np.einsum("nfk,nf->kf", x, d_pooled)
        self.bias[...] -= rate * d_pooled.sum(0)
        self.out[...] -= rate * np.append(pooled.T @ error, error.sum())


def threshold_for(scores: np.ndarray, secret: np.ndarray) -> tuple[float, float]:
    """The highest threshold below the scores of the share ``RECALL`` of secrets, and its precision."""
    least = np.quantile(scores[secret], 1 - RECALL, method="lower")
    threshold = float(np.nextafter(least, -np.inf))
    return threshold, float(secret[scores > threshold].mean())


def _example(rng: random.Random) -> tuple[str, int]:
    """A made-up string for training: a key of random characters, or an ordinary name or number."""
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    word = lambda: pick("etaoinshrdlucm", rng.randint(3, 8))
    if rng.random() < 0.5:
        letters = rng.choice([string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/_-"])
        return rng.choice(["", "", "sk_", "ghp_", "key-"]) + pick(letters, rng.randint(18, 44)), 1
    harmless = [
        f"{word()}-{word()}-{word()}-{rng.randint(10, 99999)}",
        f"{word()}/{word()}/{word()}/{rng.randint(1990, 2030)}",
        f"{word()}_{word()}_{rng.randint(10, 99)}_{word()}_{word()}",
        f"{rng.randint(1990, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}-00-00Z-{word()}",
        f"{word()}{word()}{word()}{rng.randint(10, 999)}",
    ]
    return rng.choice(harmless), 0


def train(texts: list[str]) -> tuple[Network, float]:
    """The network, and the score above which a candidate counts as a secret."""
    rng = random.Random(17)
    places, labels = [], []
    for text in texts or ["a text without any secret in it"]:
        for span in by_rule(text):
            places.append((text, span.start, span.end))
            labels.append(1)
        for _ in range(2):
            new, label = _example(rng)
            cut = rng.randint(0, min(len(text), 40))
            places.append((f"{text[:cut]} {new} {text[cut:]}", cut + 1, cut + 1 + len(new)))
            labels.append(label)
    x, y = np.array([encode(text, start) for text, start, _ in places]), np.array(labels, float)
    held = np.arange(len(x)) % 4 == 3
    network, order = Network.new(), np.random.default_rng(5)
    for epoch in range(EPOCHS):
        rows = order.permutation(np.flatnonzero(~held))
        for at in range(0, len(rows), 32):
            part = rows[at : at + 32]
            network.step(x[part], y[part], 0.5 * (1 - epoch / EPOCHS))
    if not (held & (y == 1)).any():
        return network, 0.0
    scores = network.highest([place for place, h in zip(places, held) if h])
    threshold, precision = threshold_for(scores, y[held] == 1)
    log.info("learned secrets: precision %.3f on %d strings held back", precision, len(scores))
    return network, threshold


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start, end, and whether a rule found it."""
    known = r"(?i:passw(or)?d|secret|token|api_?key)|AKIA|[0-9a-f]{24}"
    network, threshold = train(snippets(docs, known, LABELLED))

    def find(texts: list[str]) -> list[list[Span]]:
        places = [(i, *place) for i, text in enumerate(texts) for place in candidates(text)]
        learned: list[list[Span]] = [[] for _ in texts]
        scores = network.highest([(texts[i], start, end) for i, start, end in places])
        for (i, start, end), score in zip(places, scores):
            if score > threshold:
                learned[i].append(Span("learned", start, end, False))
        return [merge(by_rule(text), more, KINDS) for text, more in zip(texts, learned)]

    return find_spans(docs, may_hold, find)


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the ruled spans, all spans."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_of("spans", kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed("spans", by_rule=True), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
