"""Personal data in texts: fixed patterns, and a conditional random field over word shapes for what they miss.

The field labels words that hold a digit or an @ sign; every other word lies outside
personal data, so each run of such words is decoded on its own, with the same result as
for the whole text. It is trained from the small labelled table `personal_examples.txt`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never has to give back characters, so the possessive forms find the same as greedy ones, in linear time.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]\S*")
_EDGE = ".,;:!?\"'|*#$%&<>[]{}="
_LABELS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))
_SPANS = "array<struct<kind: string, start: int, end: int, learnt: boolean>>"


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of e-mail and IP addresses, card and phone numbers that fixed patterns find."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", at + 1)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_byte, m.group().split(".")))]
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((kind, *m.span()))
    return found


def marked_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of neighbouring words that hold a digit or an @ sign, without the marks around them."""
    run: list[tuple[int, int]] = []
    before = 0
    for m in _MARK.finditer(text):
        start, end = m.span()
        while start > before and not text[start - 1].isspace():
            start -= 1
        if run and not text[before:start].isspace():
            yield run
            run = []
        before = end
        while text[start] in _EDGE:
            start += 1
        while text[end - 1] in _EDGE:
            end -= 1
        run.append((start, end) if start < end else m.span())
    if run:
        yield run


def _shape(word: str) -> str:
    word = re.sub(r"[0-9]+", lambda m: f"9{min(len(m.group()), 20)}_", word[:200])
    return re.sub(r"[^\W\d_]+", "a", word)


def run_features(text: str, run: list[tuple[int, int]]) -> list[list[str]]:
    """What the field sees of each word of a run: shapes of it and its neighbours, its digits, and the words around the run."""
    shapes = ["<", *(_shape(text[a:b]) for a, b in run), ">"]
    left = (text[max(0, run[0][0] - 24) : run[0][0]].lower().split() or [""])[-1].strip(_EDGE)
    right = (text[run[-1][1] : run[-1][1] + 24].lower().split() or [""])[0].strip(_EDGE)
    found = []
    for i, (a, b) in enumerate(run, 1):
        digits = re.sub("[^0-9]", "", text[a:b])
        long = 13 <= len(digits) <= 19
        found.append([
            "shape " + shapes[i], "form " + re.sub("[0-9]+_", "9", shapes[i]), "before " + shapes[i - 1], "after " + shapes[i + 1],
            f"digits {min(len(digits), 20)}", f"card {long and passes_luhn(digits)}", f"at {'@' in text[a:b]}", f"words {min(len(run), 6)}",
            "left " + left if i == 1 else "in", "right " + right if i == len(run) else "in",
        ])
    return found


def labelled_examples(copies: int = 6, seed: int = 7) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Texts with the spans of personal data in them, from the table's lines with random digits."""
    rng = np.random.default_rng(seed)
    lines = (Path(__file__).parent / "personal_examples.txt").read_text("utf-8").splitlines()
    for line in (x for x in lines if x and not x.startswith("#")):
        for _ in range(copies):
            text, spans = "", []
            for i, part in enumerate(re.split(r"\[(\w+:[^\]]+)\]", line)):
                kind, _, body = part.partition(":") if i % 2 else ("", "", part)
                filled = re.sub("9", lambda m: str(rng.integers(10)), body)
                while kind in ("card", "other") and passes_luhn(re.sub("[^0-9]", "", filled)) != (kind == "card"):
                    filled = filled[:-1] + str((int(filled[-1]) + 1) % 10)
                if kind in KINDS:
                    spans.append((kind, len(text), len(text) + len(filled)))
                text += filled
            yield text, spans


class ShapeField:
    """A linear-chain conditional random field: a weight per feature and label, and one per pair of neighbouring labels."""

    def __init__(self, examples: list[tuple[list[list[str]], list[int]]], rounds: int = 150, penalty: float = 0.02):
        self.index = {f: i for i, f in enumerate(dict.fromkeys(f for words, _ in examples for word in words for f in word))}
        size = len(_LABELS)
        self.words, self.pairs = np.zeros((len(self.index) + 1, size)), np.zeros((size + 1, size))
        # Inside labels follow the same kind only; the last row stands for the start of a run.
        self.allowed = np.array([[b[0] != "I" or a[2:] == b[2:] for b in _LABELS] for a in (*_LABELS, "O")])
        self._fit(examples, rounds, penalty)

    def _numbers(self, runs: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of all runs, padded to one length, and each run's length."""
        sizes, width = np.array([len(r) for r in runs]), len(runs[0][0])
        numbers = np.full((len(runs), sizes.max(), width), len(self.index))
        for i, run in enumerate(runs):
            numbers[i, : len(run)] = [[self.index.get(f, len(self.index)) for f in word] for word in run]
        return numbers, sizes

    def _fit(self, examples: list[tuple[list[list[str]], list[int]]], rounds: int, penalty: float) -> None:
        numbers, sizes = self._numbers([words for words, _ in examples])
        n, length, _ = numbers.shape
        truth, start = np.zeros((n, length), int), len(_LABELS)
        for i, (_, labels) in enumerate(examples):
            truth[i, : len(labels)] = labels
        real = np.arange(length) < sizes[:, None]
        moments = [np.zeros_like(self.words), np.zeros_like(self.pairs)]
        for step in range(rounds):
            score = np.exp(self.words[numbers].sum(2))
            move = np.exp(self.pairs) * self.allowed
            ahead, back = np.zeros((length, n, start)), np.ones((length, n, start))
            for t in range(length):
                reached = score[:, t] * (ahead[t - 1] @ move[:-1] if t else move[-1])
                ahead[t] = reached / reached.sum(1, keepdims=True)
            for t in range(length - 2, -1, -1):
                rest = (score[:, t + 1] * back[t + 1]) @ move[:-1].T
                back[t] = np.where(real[:, t + 1, None], rest / rest.sum(1, keepdims=True), 1)
            share = ahead * back
            share = (share / share.sum(2, keepdims=True)).transpose(1, 0, 2)
            off = (np.eye(start)[truth] - share) * real[:, :, None]
            slope, turn = np.zeros_like(self.words), np.zeros_like(self.pairs)
            np.add.at(slope, numbers, off[:, :, None, :])
            turn[-1] = off[:, 0].sum(0)
            for t in range(1, length):
                both = ahead[t - 1][:, :, None] * move[:-1] * (score[:, t] * back[t])[:, None, :]
                both /= both.sum((1, 2), keepdims=True)
                turn[:-1] -= both[real[:, t]].sum(0)
                np.add.at(turn, (truth[real[:, t], t - 1], truth[real[:, t], t]), 1)
            for weights, gradient, moment in zip((self.words, self.pairs), (slope, turn), moments):
                gradient -= penalty * weights
                moment += gradient**2
                weights += 0.3 * gradient / np.sqrt(moment + 1e-8)
            self.words[-1] = 0

    def decode(self, runs: list[list[list[str]]]) -> list[np.ndarray]:
        """The likeliest labels of each run, by Viterbi over all runs at once, longest first."""
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        sizes = np.array([len(runs[i]) for i in order])
        first = np.cumsum(sizes) - sizes
        flat = [[self.index.get(f, len(self.index)) for f in word] for i in order for word in runs[i]]
        score = self.words[np.array(flat)].sum(1)
        move = np.where(self.allowed, self.pairs, -np.inf)
        came = np.zeros(score.shape, np.int8)
        best = np.zeros((len(runs), len(_LABELS)))
        for t in range(sizes[0]):
            n = np.searchsorted(-sizes, -t, side="left")  # runs that have a word t
            if not t:
                best[:n] = move[-1] + score[first]
                continue
            paths = best[:n, :, None] + move[:-1]
            came[first[:n] + t] = paths.argmax(1)
            best[:n] = paths.max(1) + score[first[:n] + t]
        labels, current = np.zeros(len(score), np.int8), best.argmax(1)
        for t in range(sizes[0] - 1, -1, -1):
            n = np.searchsorted(-sizes, -t, side="left")
            labels[first[:n] + t] = current[:n]
            current[:n] = came[first[:n] + t, current[:n]]
        found = dict(zip(order, np.split(labels, first[1:])))
        return [found[i] for i in range(len(runs))]


@lru_cache
def trained_field() -> ShapeField:
    """The field fitted to the labelled table. It takes a few seconds, once for each process."""
    examples = []
    for text, spans in labelled_examples():
        for run in marked_runs(text):
            labels = []
            for start, end in run:
                kind, begin = next(((k, a) for k, a, b in spans if start < b and end > a), ("", 0))
                labels.append(_LABELS.index(f"{'B' if start <= begin else 'I'}-{kind}") if kind else 0)
            examples.append((run_features(text, run), labels))
    return ShapeField(examples)


def _learnt_spans(field: ShapeField, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    runs = [(i, run) for i, text in enumerate(texts) for run in marked_runs(text)]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    if not runs:
        return found
    for (i, run), labels in zip(runs, field.decode([run_features(texts[i], run) for i, run in runs])):
        for (start, end), label in zip(run, labels.tolist()):
            if label % 2:
                found[i].append((KINDS[label // 2], start, end))
            elif label:
                found[i][-1] = (*found[i][-1][:2], end)
    return found


def personal_spans(field: ShapeField, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
    """(kind, start, end, learnt) in each text by kind and start: those of the patterns, and those of the field that touch none."""
    found = []
    for text, more in zip(texts, _learnt_spans(field, texts)):
        fixed = pattern_spans(text)
        taken = np.array(sorted((a, b) for _, a, b in fixed)).reshape(-1, 2)
        reach = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]
        spans = [(*span, False) for span in fixed]
        for kind, start, end in more:
            i = np.searchsorted(taken[:, 0], end) - 1  # of those that begin before its end, does one reach into it?
            if i < 0 or reach[i] <= start:
                spans.append((kind, start, end, True))
        found.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return found


def personal_data(docs: DataFrame) -> DataFrame:
    """Add to each row of `docs` (text, ...) the places of personal data in it as `personal`.

    Each is a struct of kind (email, ip, card or phone), start, end (in characters, end
    exclusive) and whether it was `learnt` or follows a fixed pattern, in order of kind and
    start. Null and empty texts hold none. A column of `docs` with that name is replaced.
    """
    field = docs.sparkSession.sparkContext.broadcast(trained_field())

    @F.pandas_udf(_SPANS)
    def find(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "learnt")
        return pd.Series([[dict(zip(names, s)) for s in spans] for spans in personal_spans(field.value, [t or "" for t in texts])], dtype=object)

    return docs.withColumn("personal", find("text"))
