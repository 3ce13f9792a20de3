"""Secrets in texts: known forms by pattern, and random strings by character statistics.

Two Markov models over characters, one of random strings and one of ordinary identifiers, are
counted from labelled samples. A long run of key characters is a secret when the first model explains
it much better than the second. Everything is a column expression, so scans stay map-only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern and the shortest value that counts, in the order in which equal starts are listed.
RULES = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
RUN = r"([A-Za-z0-9+/_=-]{16,})"
MIN_LOG_ODDS = math.log(1000)

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Columns in passing, under names that tables do not use.
_KNOWN, _RUNS = "__known_secrets", "__key_runs"
_BLOCK = 256
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often and deep in other functions it is used."""
    return F.transform(F.array(value), use)[0]


def _in_blocks(values: Column) -> Column:
    """An array cut into arrays of _BLOCK elements."""
    return _once(values, lambda values: F.transform(
        F.filter(F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK)), lambda x: x <= F.size(values)),
        lambda first: F.slice(values, first, _BLOCK)))


def _matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All matches with their places in code points; value is the pattern's group."""
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1)),
        lambda whole, value: F.struct(F.length(whole).alias("size"), value.alias("value")),
    )
    steps = F.zip_with(
        F.slice(between, 1, F.size(between) - 1), pairs,
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")),
    )
    # Matches are placed within blocks first, so that no array is copied once for every match.
    blocks = F.transform(_in_blocks(steps), lambda block: F.aggregate(
        block, F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")),
        lambda done, step: F.struct(
            (done.at + step.gap + step.hit.size).alias("at"),
            F.concat(done.spans, F.array(F.struct(
                (done.at + step.gap).alias("start"), F.lit(rank).alias("rank"),
                (done.at + step.gap + step.hit.size).alias("end"), F.lit(kind).alias("kind"),
                step.hit.value.alias("value"),
            ))).alias("spans"),
        ),
    ))
    starts = lambda blocks: F.aggregate(
        blocks, F.array(F.lit(0)),
        lambda done, block: F.concat(done, F.array(F.element_at(done, -1) + block.at)),
    )
    placed = _once(blocks, lambda blocks: F.flatten(F.zip_with(
        blocks, F.slice(starts(blocks), 1, F.size(blocks)),
        lambda block, at: F.transform(block.spans, lambda x: F.struct(
            (at + x.start).alias("start"), x["rank"].alias("rank"), (at + x.end).alias("end"),
            x.kind.alias("kind"), x.value.alias("value"))),
    )))
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(_SPAN))


def _at_least(length: int) -> Callable[[Column], Column]:
    return lambda span: F.length(span.value) >= length


def _scanned(docs: DataFrame) -> DataFrame:
    """docs with the spans of RULES, sorted, and with all long runs of key characters."""
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(
        *(
            F.filter(_matches(text, pattern, kind, rank), _at_least(least))
            for rank, (kind, pattern, least) in enumerate(RULES)
        )
    )
    return docs.withColumn(_KNOWN, F.array_sort(known)).withColumn(
        _RUNS, _matches(text, RUN, "random", len(RULES))
    )


def _apart(runs: Column, known: Column, apart: bool) -> Column:
    """The runs that overlap none of the known spans, or else those that overlap some."""
    # Spans are sorted by start; of their blocks, only those that reach a run are looked at closely.
    blocks = F.transform(_in_blocks(known), lambda block: F.struct(
        block[0].start.alias("start"), F.array_max(F.transform(block, lambda x: x.end)).alias("end"),
        block.alias("spans")))
    meet = lambda x, y: (x.start < y.end) & (y.start < x.end)
    return _once(blocks, lambda blocks: F.filter(runs, lambda run: F.exists(
        blocks, lambda block: meet(block, run) & F.exists(block.spans, lambda x: meet(x, run))
    ) != F.lit(apart)))


def labelled_runs(docs: DataFrame) -> DataFrame:
    """Samples (value, is_secret): every long run, labelled by whether a known form covers it."""
    scanned = _scanned(docs.select("text"))
    labelled = [
        F.transform(_apart(F.col(_RUNS), F.col(_KNOWN), not secret), lambda run: F.struct(
            run.value.alias("value"), F.lit(secret).alias("is_secret")))
        for secret in (True, False)
    ]
    return scanned.select(F.explode(F.concat(*labelled)).alias("run")).select("run.*")


def _pair(value: str, place: str) -> str:
    """SQL for the number of the transition between the characters at place - 1 and place."""
    code = "instr('{}', substring({}, {}, 1))"
    before, after = (code.format(_ALPHABET, value, p) for p in (f"{place} - 1", place))
    return f"({before} * {len(_ALPHABET) + 1} + {after})"


def train_log_odds(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random string to identifier, of each character transition.

    samples(value, is_secret) are counted on the executors; at most one row per label and transition
    of the fixed alphabet comes back. Unseen transitions count half, so without samples every string
    is as likely under both models.
    """
    codes = len(_ALPHABET) + 1
    counted = (
        samples.where("length(value) > 1 and is_secret is not null")
        .select("is_secret", F.expr(
            f"explode(transform(sequence(2, length(value)), i -> {_pair('value', 'i')}))"
        ).alias("pair"))
        .groupBy("is_secret", "pair")
        .count()
        .collect()
    )
    logs = []
    for label in (True, False):
        counts = [0.5] * codes**2
        for row in counted:
            if row["is_secret"] == label:
                counts[row["pair"]] += row["count"]
        totals = [sum(counts[i * codes : (i + 1) * codes]) for i in range(codes)]
        logs.append([math.log(n / totals[i // codes]) for i, n in enumerate(counts)])
    return [a - b for a, b in zip(*logs)]


def with_secrets(
    docs: DataFrame, log_odds: list[float], min_log_odds: float = MIN_LOG_ODDS
) -> DataFrame:
    """docs with `secrets`: array of (start, rank, end, kind, value), by start and then kind.

    Places count code points and ends are exclusive. Spans of the known kinds are always kept;
    kind `random` adds runs that overlap none of them. A null or empty text has none. A column
    secrets that docs has already is replaced.
    """
    table = ",".join(f"{x:.4f}" for x in log_odds)
    score = (
        f"aggregate(sequence(2, length(x.value)), 0D, (s, i) -> s + element_at("
        f"cast(split('{table}', ',') as array<double>), {_pair('x.value', 'i')} + 1))"
    )
    likely = F.expr(f"filter({_RUNS}, x -> {score} >= {min_log_odds})")
    added = _apart(likely, F.col(_KNOWN), True)
    return (
        _scanned(docs)
        .withColumn("secrets", F.array_sort(F.concat(_KNOWN, added)))
        .drop(_KNOWN, _RUNS)
    )


def redacted(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """text with every span of secrets replaced; overlapping spans become one mask."""
    done = F.aggregate(
        secrets,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.when(
            x.start >= s.at,
            F.struct(x.end.alias("at"),
                     F.concat(s.out, F.substring(text, s.at + 1, x.start - s.at), F.lit(mask))
                     .alias("out")),
        ).otherwise(F.struct(F.greatest(s.at, x.end).alias("at"), s.out.alias("out"))),
    )
    tail = F.concat(done.out, F.substring(text, done.at + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, tail).otherwise(text)
