"""Find personal data in whole texts: e-mail and IP addresses, card and phone numbers.

Rules find what is written in full.  A character-level bidirectional LSTM with
CRF transitions adds what only looks like it: numbers in national or spaced
forms, card numbers with a wrong digit, addresses that spell out the at sign.
It is trained on up to ``LABELLED`` snippets of the corpus, labelled by the
rules, into which such variants are written as well.

All kinds hold a digit or an at sign, written or spelt, so the model reads every
stretch of text around one, in overlapping windows.  A character's scores come
from the window in whose middle it lies; the best tag path is then found over
the whole stretch, so no window decides alone.

Defined results: a NULL or empty text has no spans; rows without an id or with
a repeated one are searched like any other.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgauge.llm.sequence_tagger import SequenceTagger, encode
from labelgauge.llm.spans import Span, count_of, find_spans, listed, merge, snippets
from labelgauge.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELLED = 1500
WINDOW = 64
EPOCHS = 6

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELT_AT = r"[\[(] ?at ?[\])]"
#: Where the model looks: around digits and at signs.
_MARK = re.compile(rf"[0-9@]|{_SPELT_AT}")


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """The check sum of card numbers."""
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Each at sign with all that may stand before it; so a long run is read once."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(Span("email", start, end, True))
        else:
            end = max(end, at)
        at = text.find("@", at + 1)
    return found


def by_rule(text: str) -> list[Span]:
    """Spans that the patterns and checks of the four kinds find."""
    found = _emails(text)
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) < 4 and int(p) <= 255 for p in parts):
            found.append(Span("ip", *m.span(), True))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *m.span(), True))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append(Span("phone", *m.span(), True))
    return found


def _variant(rng: random.Random) -> tuple[str, str | None]:
    """A kind written in a form that the rules miss, or a number that is none of them."""
    d = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 8)))
    return rng.choice(
        [
            (f"({d(3)}) {d(3)}-{d(4)}", "phone"),
            (f"{d(3)}-{d(3)}-{d(4)}", "phone"),
            (f"{word()}{rng.choice([' (at) ', '[at]', ' [at] '])}{word()}.com", "email"),
            (d(16), "card"),
            (f"{d(4)} {d(4)} {d(4)} {d(4)}", "card"),
            (d(rng.randint(1, 8)), None),
            (f"{rng.randint(1900, 2100)}-{d(2)}-{d(2)}", None),
            (f"{d(rng.randint(1, 4))}.{d(2)}", None),
            (f"{d(1)}.{d(1)}.{d(1)}", None),
            ("".join(rng.choice("0123456789abcdef") for _ in range(32)), None),
        ]
    )


def train(texts: list[str]) -> SequenceTagger:
    """A tagger for the snippets ``texts``; a tag says outside, or the begin or inside of a kind."""
    rng = random.Random(13)
    windows, tags = [], []
    for text in texts + [t for t in texts or ["a text without any number at all in it"]]:
        spans = by_rule(text)
        if len(windows) >= len(texts):
            cut = rng.randint(0, min(len(text), 30))
            new, kind = _variant(rng)
            text = f"{text[:cut]} {new} {text[cut:]}"
            spans = [s for s in by_rule(text) if s.start > cut + len(new) or s.end <= cut]
            spans += [Span(kind, cut + 1, cut + 1 + len(new), False)] if kind else []
        window, tag = np.zeros(WINDOW, np.int64), np.zeros(WINDOW, np.int64)
        start = rng.randint(0, max(0, min(len(text) - WINDOW, 20)))
        part = encode(text[start : start + WINDOW])
        window[: len(part)] = part
        for s in spans:
            kind = 2 * KINDS.index(s.kind)
            tag[max(0, s.start - start) : max(0, s.end - start)] = kind + 2
            if 0 <= s.start - start < WINDOW:
                tag[s.start - start] = kind + 1
        windows.append(window)
        tags.append(tag)
    tagger = SequenceTagger(2 * len(KINDS) + 1)
    tagger.train(np.array(windows), np.array(tags), EPOCHS)
    return tagger


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text within half a window of a digit or an at sign."""
    found: list[tuple[int, int]] = []
    for m in _MARK.finditer(text):
        start, end = max(0, m.start() - WINDOW // 2), min(len(text), m.end() + WINDOW // 2)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def _complete(kind: str, text: str) -> bool:
    """Whether a tagged part can be a whole item of its kind."""
    n = len(_digits(text))
    if kind == "email":
        return "." in text and bool(re.search(rf"@|{_SPELT_AT}", text))
    return {"ip": n >= 4 and text.count(".") == 3, "card": 14 <= n <= 19, "phone": 10 <= n <= 15}[kind]


def learned(tagger: SequenceTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    found: list[list[Span]] = [[] for _ in texts]
    places = [(i, *part) for i, text in enumerate(texts) for part in _stretches(text)]
    step = WINDOW // 2
    for at in range(0, len(places), 256):
        group, windows = places[at : at + 256], []
        for i, start, end in group:
            codes = encode(texts[i][start:end])
            padded = np.zeros((-(-len(codes) // step) + 1) * step, np.int64)
            padded[: len(codes)] = codes
            windows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step])
        joined = np.concatenate(windows)
        scores = np.concatenate([tagger.scores(joined[k : k + 1024]) for k in range(0, len(joined), 1024)])
        used = 0
        for (i, start, end), own in zip(group, windows):
            part = scores[used : used + len(own)]
            used += len(own)
            middle = part[:, step // 2 : step // 2 + step].reshape(-1, part.shape[2])
            whole = np.concatenate([part[0, : step // 2], middle, part[-1, step // 2 + step :]])
            tags = tagger.decode(whole[: end - start])
            borders = np.flatnonzero(np.diff(np.append(0, (tags + 1) // 2)) | (tags % 2 == 1))
            for a, b in zip(borders, np.append(borders[1:], len(tags))):
                if tags[a]:
                    kind = KINDS[(tags[a] - 1) // 2]
                    text = texts[i][start + a : start + b]
                    a, b = a + len(text) - len(text.lstrip()), b - len(text) + len(text.rstrip())
                    if _complete(kind, text):
                        found[i].append(Span(kind, int(start + a), int(start + b), False))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start, end, and whether a rule found it."""
    tagger = train(snippets(docs, "[0-9@]", LABELLED))

    def find(texts: list[str]) -> list[list[Span]]:
        return [merge(by_rule(t), more, KINDS) for t, more in zip(texts, learned(tagger, texts))]

    def may_hold(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, _MARK.pattern)

    return find_spans(docs, may_hold, find)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the ruled spans, all spans."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_of("spans", kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed("spans", by_rule=True), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
