"""Token counts of the sections of documents, from one encoding of the whole text.

Encoding sections one by one gives other tokens than training will see. Here a document is encoded
once; the byte spans of its tokens are joined with the spans of its sections, and a token that
crosses a boundary is allocated by a rule: to the section with its first byte (`first`) or to the one
that holds most of it, the earlier of two equal ones (`most`).
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokens were split before merging.
SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the number of bytes of each of its tokens."""
    tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
    for token, rank in tokens.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={}), sizes


def allocate(ends: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; ends of all tokens, starts of all sections, both in bytes."""
    begins = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    section = np.searchsorted(starts, begins, "right") - 1
    if rule == "most":
        last = np.searchsorted(starts, ends - 1, "right") - 1
        bounds = np.append(starts, ends[-1] if len(ends) else 0)
        for token in np.flatnonzero(last > section):
            held = range(section[token], last[token] + 1)
            section[token] = max(
                held, key=lambda s: (min(bounds[s + 1], ends[token]) - max(bounds[s], begins[token]),
                                     -s)
            )
    return np.bincount(section, minlength=len(starts))


_COUNTS = "doc_id long, section int, start long, length long, n_tokens long"


def _count(ranks, rule: str) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, sizes = encoding(ranks.value)
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for row, text in enumerate(batch["text"]):
                text = text.as_py()
                if not text:
                    continue
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                starts = np.concatenate(([0], np.flatnonzero(data[:-1] == 10) + 1))
                ends = np.cumsum(sizes[codec.encode_to_numpy(text, disallowed_special=())])
                for column, values in zip(columns, (
                    np.full(len(starts), row), np.arange(len(starts)), starts,
                    np.diff(starts, append=len(data)), allocate(ends, starts, rule),
                )):
                    column.append(values)
            if columns[0]:
                row, section, start, length, tokens = map(np.concatenate, columns)
                yield pa.record_batch(
                    [batch["doc_id"].cast(pa.int64()).take(pa.array(row)),
                     pa.array(section, pa.int32()), pa.array(start), pa.array(length),
                     pa.array(tokens)],
                    names=["doc_id", "section", "start", "length", "n_tokens"],
                )

    return emit


def section_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None, rule: str = "first"
) -> DataFrame:
    """(doc_id, section, start, length, n_tokens) for every line of docs(doc_id, text).

    A section is a line with its line feed; start and length are in bytes of UTF-8. The counts of a
    document's sections add up to the tokens of its whole text. Null and empty texts have no
    sections; repeated rows are counted each; further columns are ignored. The rank file is read
    from tokenizer_dir, by default the folder in the environment variable TOKENIZER_DIR.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule {rule!r}")
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(_count(ranks, rule), _COUNTS)
