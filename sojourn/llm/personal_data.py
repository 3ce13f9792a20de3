"""Personal data in texts: fixed patterns, and a character tagger that generalises them.

The tagger is a bidirectional LSTM over character classes with a CRF on top, trained in numpy from
labelled spans. Texts are read in overlapping windows around digits and at signs, without which none
of the kinds can occur. Each character takes its scores from the window in which it lies most
centrally, and one decoding over the joined windows gives the spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents whose labelled spans train the tagger at most.
TRAINING_DOCUMENTS = 1500
#: Characters around digits and at signs that each of those documents gives at most.
TRAINING_CHARACTERS = 2000
WINDOW = 64
STRIDE = 32
HIDDEN = 16
STEPS = 160

_PATTERNS = (
    re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"),
    re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
)
_HINT = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[0-9]")
_TAGS = 2 * len(KINDS) + 1  # none, then the first and the further characters of each kind

_CLASS = np.full(128, 1, dtype=np.int64)
_CLASS[97:123] = 2
_CLASS[65:91] = 3
_CLASS[48:58] = 4
for _number, _sign in enumerate(" \n@.+-()_%,:", start=5):
    _CLASS[ord(_sign)] = _number
_CLASSES = 17


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _valid(kind: str, match: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in match.split("."))
    digits = "".join(_DIGITS.findall(match))
    return 9 <= len(digits) <= 15 if kind == "phone" else 12 <= len(digits) <= 19 and _luhn(digits)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all matches of the patterns, by start and then kind."""
    if not _HINT.search(text):
        return []
    return sorted(
        (match.start(), number, match.end())
        for number, (kind, pattern) in enumerate(zip(KINDS, _PATTERNS))
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _valid(kind, match[0])
    )


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.where(points < 128, _CLASS[np.minimum(points, 127)], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Weights of the network; windows are arrays (count, WINDOW) of character classes."""

    def __init__(self, seed: int = 3) -> None:
        draw = np.random.default_rng(seed)
        shapes = {"out": (2 * HIDDEN, _TAGS), "bias": (_TAGS,), "moves": (_TAGS, _TAGS)}
        for side in "fb":
            shapes |= {f"{side}_in": (_CLASSES, 4 * HIDDEN), f"{side}_own": (HIDDEN, 4 * HIDDEN)}
        self.weights = {k: draw.normal(0, 0.2, shape) for k, shape in shapes.items()}
        for side in "fb":
            self.weights[f"{side}_in"][:, HIDDEN : 2 * HIDDEN] += 1  # remember at first

    def _run(self, codes: np.ndarray, side: str, kept: list | None) -> np.ndarray:
        inputs, own = self.weights[f"{side}_in"], self.weights[f"{side}_own"]
        state = cell = np.zeros((len(codes), HIDDEN))
        states = np.empty((*codes.shape, HIDDEN))
        places = range(codes.shape[1]) if side == "f" else range(codes.shape[1] - 1, -1, -1)
        for place in places:
            gates = inputs[codes[:, place]] + state @ own
            opened = _sigmoid(gates[:, : 3 * HIDDEN])
            write, keep, show = np.split(opened, 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before, previous = cell, state
            cell = keep * cell + write * new
            shown = np.tanh(cell)
            state = show * shown
            states[:, place] = state
            if kept is not None:
                kept.append((place, previous, before, write, keep, show, new, shown))
        return states

    def scores(self, codes: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Scores of the tags of each character."""
        runs = [self._run(codes, s, None if kept is None else kept.setdefault(s, [])) for s in "fb"]
        states = np.concatenate(runs, axis=2)
        if kept is not None:
            kept["states"] = states
        return states @ self.weights["out"] + self.weights["bias"]

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of tags under the CRF."""
        kept: dict = {}
        scores, moves = self.scores(codes, kept), self.weights["moves"]
        count, width = codes.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, width):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        for t in range(width - 2, -1, -1):
            behind[:, t] = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1], 1)
        error = np.exp(ahead + behind - total[:, None, None])
        rows = np.arange(count)[:, None]
        error[rows, np.arange(width), tags] -= 1
        pairs = np.exp(
            ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None] - total[:, None, None, None]
        ).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        error /= count
        result = {
            "moves": pairs / count,
            "bias": error.sum(axis=(0, 1)),
            "out": np.einsum("nth,ntk->hk", kept["states"], error),
        }
        down = error @ self.weights["out"].T
        for side, part in (("f", down[:, :, :HIDDEN]), ("b", down[:, :, HIDDEN:])):
            own = self.weights[f"{side}_own"]
            d_in, d_own = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(own)
            d_state = d_cell = np.zeros((count, HIDDEN))
            for place, previous, before, write, keep, show, new, shown in reversed(kept[side]):
                d_state = d_state + part[:, place]
                d_cell = d_cell + d_state * show * (1 - shown**2)
                d_gates = np.concatenate(
                    (d_cell * new * write * (1 - write), d_cell * before * keep * (1 - keep),
                     d_state * shown * show * (1 - show), d_cell * write * (1 - new**2)), axis=1,
                )
                d_own += previous.T @ d_gates
                np.add.at(d_in, codes[:, place], d_gates)
                d_state, d_cell = d_gates @ own.T, d_cell * keep
            result |= {f"{side}_in": d_in, f"{side}_own": d_own}
        return result

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = STEPS) -> None:
        draw = np.random.default_rng(4)
        mean = {k: np.zeros_like(x) for k, x in self.weights.items()}
        square = {k: np.zeros_like(x) for k, x in self.weights.items()}
        for step in range(1, steps + 1):
            batch = draw.integers(0, len(codes), 64)
            for name, slope in self.gradients(codes[batch], tags[batch]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                rate = 0.03 * (1 - step / (steps + 1)) + 0.001
                self.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (
                    np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8
                )

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags of one stretch of characters."""
        moves, best = self.weights["moves"], scores[0]
        back = np.empty(scores.shape, dtype=np.int64)
        for place in range(1, len(scores)):
            options = best[:, None] + moves
            back[place] = options.argmax(axis=0)
            best = options.max(axis=0) + scores[place]
        tags = np.empty(len(scores), dtype=np.int64)
        tags[-1] = best.argmax()
        for place in range(len(scores) - 1, 0, -1):
            tags[place - 1] = back[place, tags[place]]
        return tags


def _stretches(text: str, codes: np.ndarray) -> list[tuple[int, int]]:
    """Maximal stretches in which no digit or at sign is over half a window from the next one."""
    hints = np.array([m.start() for m in _HINT.finditer(text)])
    if not len(hints):
        return []
    breaks = np.flatnonzero(np.diff(hints) > WINDOW)
    first = np.concatenate((hints[:1], hints[breaks + 1]))
    last = np.concatenate((hints[breaks], hints[-1:]))
    return [(max(0, a - STRIDE), min(len(codes), b + STRIDE)) for a, b in zip(first, last)]


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """(start, number of the kind, end) of the spans that the tagger finds in each text."""
    windows, places = [], []
    for number, text in enumerate(texts):
        codes = _codes(text)
        for low, high in _stretches(text, codes):
            padded = np.concatenate((codes[low:high], np.full(WINDOW, 6)))
            starts = range(0, max(high - low - STRIDE, 1), STRIDE)
            windows += [padded[s : s + WINDOW] for s in starts]
            places.append((number, low, high, len(starts)))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not windows:
        return found
    stacked = np.stack(windows)
    scores = np.concatenate(
        [tagger.scores(stacked[i : i + 2048]) for i in range(0, len(stacked), 2048)]
    )
    at = 0
    for number, low, high, count in places:
        # A window decides about its middle half; the outer ones also about their outer quarter.
        quarter = STRIDE // 2
        parts = [scores[at, :quarter], *(scores[at + i, quarter : 3 * quarter] for i in range(count)),
                 scores[at + count - 1, 3 * quarter :]]
        at += count
        tags = tagger.decode(np.concatenate(parts)[: high - low])
        kinds = (tags + 1) // 2
        begins = (kinds > 0) & ((tags % 2 == 1) | (np.diff(kinds, prepend=0) != 0))
        for start in np.flatnonzero(begins):
            end = start + 1
            while end < len(tags) and kinds[end] == kinds[start] and not begins[end]:
                end += 1
            found[number].append((low + int(start), int(kinds[start]) - 1, low + int(end)))
    return found


def training_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags of windows around digits and at signs, from the patterns' spans."""
    codes, tags = [], []
    for text in texts:
        own = np.concatenate((_codes(text), np.full(WINDOW, 6)))
        marks = np.zeros(len(own), dtype=np.int64)
        for start, kind, end in known_spans(text):
            if not marks[start:end].any():
                marks[start] = 2 * kind + 1
                marks[start + 1 : end] = 2 * kind + 2
        for low, high in _stretches(text, own[: len(text)]):
            for start in range(low, max(high - STRIDE, low + 1), STRIDE):
                codes.append(own[start : start + WINDOW])
                tags.append(marks[start : start + WINDOW])
    shape = (-1, WINDOW)
    return np.array(codes, dtype=np.int64).reshape(shape), np.array(tags, dtype=np.int64).reshape(shape)


def train_tagger(
    docs: DataFrame, documents: int = TRAINING_DOCUMENTS, characters: int = TRAINING_CHARACTERS
) -> Tagger | None:
    """A tagger trained on at most `documents` texts that hold a digit or at sign; None without any.

    The texts are chosen by a hash of their content, and of each only the stretches around such
    characters, `characters` in all at most, reach the driver. Finding spans reads whole texts.
    """
    near = F.regexp_extract_all("text", F.lit(r"(?s).{0,40}[0-9@].{0,40}"), F.lit(0))
    rows = (
        docs.where(F.col("text").rlike("[0-9@]"))
        .select(F.substring(F.array_join(near, "\n"), 1, characters).alias("part"))
        .orderBy(F.xxhash64("part"), "part").limit(documents).collect()
    )
    codes, tags = training_windows([row["part"] for row in rows])
    if not len(codes):
        return None
    tagger = Tagger()
    tagger.train(codes, tags)
    return tagger


def apart(
    spans: list[tuple[int, int, int]], known: list[tuple[int, int, int]]
) -> list[tuple[int, int, int]]:
    """The spans that overlap none of the known ones, which are sorted by start."""
    starts = [start for start, _, _ in known]
    reach = list(accumulate((end for _, _, end in known), max, initial=-1))
    return [x for x in spans if reach[bisect_left(starts, x[2])] <= x[0]]


_SPANS = "doc_id long, spans array<struct<start:int,end:int,kind:string,source:string>>"


def _find(tagger) -> Callable:
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                      ("source", pa.string())])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [x or "" for x in part["text"].to_pylist()]
                added = tagged_spans(tagger.value, texts) if tagger.value else [[]] * len(texts)
                rows = []
                for text, more in zip(texts, added):
                    known = known_spans(text)
                    spans = [(*x, "pattern") for x in known]
                    spans += [(*x, "tagger") for x in apart(more, known)]
                    rows.append([{"start": a, "end": b, "kind": KINDS[k], "source": source}
                                 for a, k, b, source in sorted(spans)])
                yield pa.record_batch(
                    [part["doc_id"].cast(pa.int64()), pa.array(rows, pa.list_(kind))],
                    names=["doc_id", "spans"],
                )

    return emit


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """(doc_id, spans) for every row of docs(doc_id, text).

    spans lists (start, end, kind, source) by start and then kind; places count code points and ends
    are exclusive. Matches of the patterns have source `pattern`; spans of the tagger that overlap
    none of them follow with source `tagger`. Null and empty texts have no spans. Repeated rows are
    each returned; further columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(tagger)
    return docs.select("doc_id", "text").mapInArrow(_find(known), _SPANS)
