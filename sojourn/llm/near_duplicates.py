"""Exact Jaccard similarity join of documents on word shingles.

Two documents link when their sets of distinct shingles have a Jaccard similarity of at least
`percent` / 100. The search partitions the universe of shingles: within a band of set sizes, hashing
deals each shingle to one of a few segments, so that two similar sets, which differ in few shingles,
must agree on some segment, or all but one shingle of it. Those agreements are the join keys. How
many segments a band has, and which of them also index their one-deletion neighbourhoods, is chosen
by cost; so is which segments of a set are searched, as a set needs only its rarest ones. Every
candidate pair is then verified on the full sets, unless their parities show that it cannot link: of
a fixed number of cells that shingles fall into, each set knows which hold an odd number of its own.
Two sets differ by at least one shingle for each cell in which they disagree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm.components import connected_components
from sojourn.llm.memory import releasing
from sojourn.llm.repeats import BITS, LOG2_BITS, bit_of, bit_rows, look_up, occurrence_maps
from sojourn.llm.stored import discard, store
from sojourn.llm.words import find_words, mix, text_slices

SHINGLE_WORDS = 5
PERCENT = 80

# A set with a partner has at least `percent` of its shingles elsewhere in the corpus, which screens
# most sets out. Small sets are judged by all their shingles, others by a sample of _SAMPLE to twice as
# many; the allowance for the sample is such that a set with a partner fails by a chance below 1e-9.
_SAMPLE = 32
_SAMPLE_ALLOWANCE = math.log(1e9) / 2

# What a false candidate costs in join keys, in choosing the segments of a band.
_CANDIDATE_COST = 40.0
_BANDS = 96

# 64-bit words with the parities of a set's cells.
_PARITY_WORDS = 8
# Sets of more than _LARGE shingles fill so few cells; they have these words of finer cells as well.
_LARGE = 512
_FINE_WORDS = 64


@cache
def _bands(percent: int) -> np.ndarray:
    """First set size of each band; partners lie in the same or in neighbouring bands."""
    edges = [1]
    while len(edges) < _BANDS:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges, dtype=np.float64).clip(max=2**62).astype(np.int64)


@cache
def _allocation(percent: int) -> np.ndarray:
    """Per band: needed weight, segments, and how many of those index one-deletion neighbourhoods.

    A linked pair whose smaller set lies in the band differs in fewer shingles than the needed
    weight. An exact segment weighs 1, as it differs by at least one shingle when its key does; a
    segment with its one-deletion neighbourhood weighs 2. Spare exact segments make up for segments
    that are empty in a set.
    """
    rows = []
    for edge in _bands(percent)[1:]:
        largest = min(int(edge) - 1, 1 << 40)
        needed = largest * (100 - percent) // percent + 1
        best = None
        for deletions in range(min((needed + 1) // 2, 12) + 1):
            exact = max(needed - 2 * deletions, 0)
            if exact:
                exact += math.ceil(0.08 * needed) + 2
            filled = largest / (exact + deletions)
            keys = exact + deletions * (filled + 1)
            false = exact * math.exp(-filled) + deletions * math.exp(1 - filled)
            cost = keys + _CANDIDATE_COST * false
            if best is None or cost < best[0]:
                best = (cost, needed, exact + deletions, deletions)
        rows.append(best[1:])
    return np.array(rows, dtype=np.int64)


def _shingle_sets(
    batch: pa.RecordBatch, size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, sorted distinct shingles, set offsets) for slices of a batch of texts."""
    for row, data, offsets in text_slices(batch["text"]):
        words = find_words(data, offsets, fold_case=True)
        begin, shingles = words.shingles(size)
        text = np.searchsorted(words.first, begin, "right") - 1
        counts = np.diff(words.first)
        for short in np.flatnonzero((counts > 0) & (counts < size)):
            # With fewer words than a shingle takes, the whole sequence is the only element.
            own = words.hashes[words.first[short] : words.first[short + 1]]
            whole = np.uint64(len(own))
            for value in own:
                whole = mix(np.array([whole ^ value]))[0]
            text, shingles = np.append(text, short), np.append(shingles, whole)
        order = np.lexsort((shingles, text))
        text, shingles = text[order], shingles[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
        text, shingles = text[new], shingles[new]
        yield row, shingles, np.searchsorted(text, np.arange(len(offsets)))


def _sampled(shingles: np.ndarray, count: np.ndarray, percent: int = 100) -> np.ndarray:
    """Which shingles are in the sample of their set, or of a partner that is as small as percent allows."""
    smallest = np.maximum(count * percent // 100, 1)
    one_in = 1 << np.log2(np.maximum(smallest / _SAMPLE, 1)).astype(np.int64)
    return shingles & np.repeat(one_in - 1, count).astype(np.uint64) == 0


def _map_size(documents: int) -> int:
    """log2 of the bits that keep chance hits rare among so many samples; at most 128 MB of them."""
    return min(max(LOG2_BITS + 1, (1000 * documents).bit_length()), 30)


def _sampled_bits(size: int, percent: int, log2_bits: int) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from bit_rows(
            bit_of(shingles[_sampled(shingles, np.diff(offsets), percent)], log2_bits)
            for batch in batches
            for _, shingles, offsets in _shingle_sets(batch, size)
        )

    return emit


def _parities(shingles: np.ndarray, count: np.ndarray, words: int = _PARITY_WORDS) -> np.ndarray:
    """Parities of sets that follow each other with `count` shingles each, so many words per set."""
    cells = 64 * words
    cell = (mix(shingles) >> np.uint64(32)) % np.uint64(cells)
    place = np.repeat(np.arange(len(count)), count) * cells + cell.astype(np.int64)
    odd = np.bincount(place, minlength=len(count) * cells) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


_SETS = (
    "doc_id long, n_shingles long, set_id long, own long, parities array<long>, "
    "fine_parities array<long>, shingles array<long>"
)
_SETS_COLUMNS = [column.split()[0] for column in _SETS.split(", ")]


def _sets(size: int, percent: int, log2_bits: int, repeated) -> Callable:
    """Each document's set, with the number of its sampled shingles that no other document has.

    The shingles themselves follow only where the screen lets the set pass.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, offsets in _shingle_sets(batch, size):
                count = np.diff(offsets)
                sampled = _sampled(shingles, count)
                seen = np.zeros(len(shingles), dtype=np.int64)
                seen[sampled] = look_up(repeated.value, bit_of(shingles[sampled], log2_bits))
                sums = [np.concatenate(([0], np.cumsum(x))) for x in (sampled, seen)]
                of_set, elsewhere = (x[offsets[1:]] - x[offsets[:-1]] for x in sums)
                allowance = np.where(
                    count < 2 * _SAMPLE, 0, np.sqrt(_SAMPLE_ALLOWANCE * np.maximum(of_set, 1))
                )
                passes = (count > 0) & (elsewhere >= percent / 100 * of_set - allowance - 1e-9)
                total = np.zeros(len(shingles) + 1, dtype=np.uint64)
                np.cumsum(mix(shingles), out=total[1:])
                identity = mix(total[offsets[1:]] - total[offsets[:-1]] + count.astype(np.uint64))
                kept = np.where(passes, count, 0)
                passing = shingles[np.repeat(passes, count)]
                words = np.concatenate(([0], np.cumsum(passes) * _PARITY_WORDS))
                large = passes & (count > _LARGE)
                fine = _parities(shingles[np.repeat(large, count)], count[large], _FINE_WORDS)
                fine_words = np.concatenate(([0], np.cumsum(large) * _FINE_WORDS))
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(row, len(count)).cast(pa.int64()),
                        pa.array(count, pa.int64()),
                        pa.array(identity.view(np.int64), mask=count == 0),
                        pa.array(of_set - elsewhere),
                        pa.ListArray.from_arrays(
                            pa.array(words, pa.int32()), pa.array(_parities(passing, count[passes]))
                        ),
                        pa.ListArray.from_arrays(pa.array(fine_words, pa.int32()), pa.array(fine)),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate(([0], np.cumsum(kept))), pa.int32()),
                            pa.array(passing.view(np.int64)),
                        ),
                    ],
                    names=_SETS_COLUMNS,
                )

    return emit


_KEYS = "key long, set_id long, spare int, weight int"


def _scheme_keys(
    shingles: np.ndarray, owner: np.ndarray, scheme: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keys of sets in one scheme each: (key, set, spare weight of the set, weight of the key).

    owner numbers the set of each shingle, in order; scheme has the band of each set.
    """
    needed, segments, deletions = table[scheme].T
    salted = mix(shingles ^ mix(scheme.astype(np.uint64) + np.uint64(1))[owner])
    segment = (salted >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)
    first = np.concatenate(([0], np.cumsum(segments)))
    place = first[owner] + segment.astype(np.int64)
    order = np.argsort(place, kind="stable")
    place, salted = place[order], salted[order]
    begin = np.flatnonzero(np.diff(place, prepend=-1))
    filled = np.diff(begin, append=len(place))
    sums = np.add.reduceat(salted, begin)
    used = place[begin]
    of_set = np.searchsorted(first, used, "right") - 1
    number = used - first[of_set]
    deleting = number < deletions[of_set]
    tag = mix((scheme[of_set].astype(np.uint64) << np.uint64(44)) + number.astype(np.uint64))
    weight = np.where(deleting & (filled > 1), 2, 1)
    spare = np.bincount(of_set, weights=weight, minlength=len(scheme)).astype(np.int64) - needed
    # A segment with its neighbourhood has several keys, which are all searched: weight 0.
    keys = [mix(sums + tag)]
    sets = [of_set]
    weights = [np.where(deleting, 0, 1)]
    near = np.repeat(deleting & (filled > 1), filled)
    whole = np.repeat(np.arange(len(begin)), filled)[near]
    keys.append(mix(sums[whole] - salted[near] + tag[whole]))
    sets.append(of_set[whole])
    weights.append(np.zeros(len(whole), dtype=np.int64))
    # Sets with too many empty segments find each other by those.
    for low in np.flatnonzero(spare < 0):
        count = np.zeros(segments[low], dtype=np.int64)
        own = of_set == low
        count[number[own]] = filled[own]
        empty = np.flatnonzero(count <= (np.arange(segments[low]) < deletions[low]))
        tags = mix((np.uint64(scheme[low]) << np.uint64(44)) + empty.astype(np.uint64))
        keys.append(mix(tags))
        sets.append(np.full(len(empty), low))
        weights.append(np.zeros(len(empty), dtype=np.int64))
    sets = np.concatenate(sets)
    return np.concatenate(keys), sets, np.maximum(spare, 0)[sets], np.concatenate(weights)


def _segment_keys(percent: int) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        edges, table = _bands(percent), _allocation(percent)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                shingles = part["shingles"].flatten().to_numpy().view(np.uint64)
                size = part["n_shingles"].to_numpy()
                ids = part["set_id"].to_numpy()
                band = np.searchsorted(edges, size, "right") - 1
                for scheme in (band, band - 1):
                    # Where the needed weight is 1, partners are equal sets, which share their id.
                    chosen = (scheme >= 0) & (table[scheme, 0] > 1)
                    if not chosen.any():
                        continue
                    owner = np.repeat(np.cumsum(chosen) - 1, size)[np.repeat(chosen, size)]
                    keys, sets, spare, weight = _scheme_keys(
                        shingles[np.repeat(chosen, size)], owner, scheme[chosen], table
                    )
                    yield keys, ids[chosen][sets], spare, weight

    return emit


def _key_bits(percent: int, log2_bits: int) -> Callable:
    emit = _segment_keys(percent)
    return lambda batches: bit_rows(bit_of(keys, log2_bits) for keys, *_ in emit(batches))


def _shared_keys(percent: int, log2_bits: int, repeated) -> Callable:
    """The keys that more than one set may have."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets, spare, weight in _segment_keys(percent)(batches):
            shared = look_up(repeated.value, bit_of(keys, log2_bits))
            yield pa.record_batch(
                {
                    "key": keys[shared].view(np.int64),
                    "set_id": sets[shared],
                    "spare": spare[shared].astype(np.int32),
                    "weight": weight[shared].astype(np.int32),
                }
            )

    return emit


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """pairs(a, b, ...) of set ids with the number of shingles they share and both sizes."""
    left, right = (
        sets.select(
            F.col("set_id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
            F.col("shingles").alias(f"shingles_{x}"),
        )
        for x in "ab"
    )
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select(
            *pairs.columns, "n_a", "n_b",
            F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long").alias("shared"),
        )
    )


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sets a and b are near enough by size, by shingles of their own and by parities."""
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    most = (100 - percent) * (size_a + size_b)
    disagreeing = sum(
        F.bit_count(F.col(f"{a}.parities")[i].bitwiseXOR(F.col(f"{b}.parities")[i]))
        for i in range(_PARITY_WORDS)
    )
    return (
        (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
        & ((100 + percent) * (F.col(f"{a}.own") + F.col(f"{b}.own")) <= most)
        & ((100 + percent) * disagreeing <= most)
    )


def _may_link_finely(a: str, b: str, percent: int) -> Column:
    """Whether sets a and b are near enough by their finer cells; true unless both have them."""
    differences = F.zip_with(
        f"{a}.fine_parities", f"{b}.fine_parities", lambda x, y: F.bit_count(x.bitwiseXOR(y))
    )
    disagreeing = F.aggregate(differences, F.lit(0), lambda total, n: total + n)
    most = (100 - percent) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))
    return F.coalesce((100 + percent) * disagreeing <= most, F.lit(True))


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs(a, b, ...) of set ids without those that cannot link."""
    facts = F.struct("n_shingles", "own", "parities", "fine_parities")
    left, right = (sets.select(F.col("set_id").alias(x), facts.alias(f"of_{x}")) for x in "ab")
    return (
        pairs.join(left, "a").join(right, "b")
        .where(_may_link("of_a", "of_b", percent) & _may_link_finely("of_a", "of_b", percent))
        .select(pairs.columns)
    )


def _similar(percent: int) -> Column:
    return 100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))


def _set_links(sets: DataFrame, percent: int, log2_bits: int) -> DataFrame:
    """Links between different sets, enough of them to connect all that are connected."""
    bits = sets.mapInArrow(releasing(_key_bits(percent, log2_bits)), BITS)
    seen = sets.sparkSession.sparkContext.broadcast(occurrence_maps(bits, log2_bits, ("often",))[0])
    keys = sets.mapInArrow(releasing(_shared_keys(percent, log2_bits, seen)), _KEYS)
    repeated = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    found = keys.join(repeated, ["key"])
    # The commonest keys of a set are not searched, as far as its spare weight allows.
    skipped = F.sum("weight").over(
        Window.partitionBy("set_id", "spare").orderBy(F.desc("members"), "key")
    )
    # The set that shares most keys with others is the centre of its keys: of many edited copies of
    # one text that is the text itself, which connects them all.
    found = store(
        found.withColumn("shared_keys", F.sum("members").over(Window.partitionBy("set_id")))
        .withColumn("searched", (F.col("weight") == 0) | (skipped > F.col("spare"))),
        "keys",
    )
    seen.unpersist()
    live = found.groupBy("key").agg(
        F.max(F.struct(F.col("shared_keys").alias("standing"), F.col("set_id").alias("centre")))
        .alias("best"),
        F.max("searched").alias("any"),
    )
    members = store(
        found.join(live.where("any").select("key", "best.*"), "key")
        .select("key", "set_id", "centre", "standing", "searched"),
        "members",
    )
    discard(found)
    star = members.where("set_id != centre").select(
        F.col("centre").alias("a"), F.col("set_id").alias("b"), "standing"
    )
    spokes = store(_verified(_possible(star.distinct(), sets, percent), sets), "spokes")
    similar = spokes.where(_similar(percent))
    links = similar.select("a", "b")
    # Sets that link with the same centre are connected and need no further comparison.
    roots = similar.groupBy(F.col("b").alias("node")).agg(F.max_by("a", F.struct("standing", "a"))
                                                          .alias("root"))

    # Members of a key that the centre did not connect may still be similar to each other.
    placed = (
        members.join(roots, members.set_id == roots.node, "left")
        .withColumn("root", F.coalesce("root", "set_id"))
        .select("key", "set_id", "centre", "searched", "root")
    )
    several = placed.groupBy("key").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members")
    )
    open_members = store(
        placed.join(several.where("low != high and members > 2").select("key"), "key")
        .where("set_id != centre")
        .join(sets.select("set_id", "n_shingles", "own", "parities"), "set_id")
        .where((100 + percent) * F.col("own") <= (100 - percent) * 3 * F.col("n_shingles")),
        "open",
    )
    discard(members)
    x, y = open_members.alias("x"), open_members.alias("y")
    rest = (
        x.join(
            y,
            (F.col("x.key") == F.col("y.key"))
            & (F.col("x.set_id") < F.col("y.set_id"))
            & (F.col("x.root") != F.col("y.root"))
            & (F.col("x.searched") | F.col("y.searched"))
            & _may_link("x", "y", percent),
        )
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
        .distinct()
    )
    links = store(
        links.union(_verified(_possible(rest, sets, percent), sets).where(_similar(percent)).select("a", "b")), "set-links"
    )
    discard(spokes, open_members)
    return links


def near_duplicate_groups(
    docs: DataFrame,
    size: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    log2_bits: int | None = None,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs(doc_id, text).

    n_shingles is the number of distinct shingles of `size` words, A to Z lower-cased; a text with
    fewer words has one, its whole sequence. component_id is the smallest doc_id reachable over
    links. Null texts and texts without words have no shingles and link with nothing. Rows that
    repeat a doc_id are each returned and grouped by their own text; a null doc_id counts only
    where its whole group has no other. Further columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    log2_bits = log2_bits or _map_size(texts.count())
    bits = texts.mapInArrow(releasing(_sampled_bits(size, percent, log2_bits)), BITS)
    repeated = spark.sparkContext.broadcast(occurrence_maps(bits, log2_bits, ("often",))[0])
    found = texts.mapInArrow(releasing(_sets(size, percent, log2_bits, repeated)), _SETS)
    by_doc = store(found, "shingle-sets")
    repeated.unpersist()
    sets = store(
        by_doc.where(F.size("shingles") > 0)
        .select("set_id", "n_shingles", "own", "parities", "fine_parities", "shingles")
        .dropDuplicates(["set_id"]),
        "distinct-sets",
    )
    owners = store(by_doc.select("doc_id", "n_shingles", "set_id"), "owners")
    discard(by_doc)
    links = _set_links(sets, percent, log2_bits)
    discard(sets)
    roots = connected_components(links)
    rooted = (
        owners.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")).where("root is not null")
    return rooted.join(least, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"),
    )


def keep_first(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of docs for each group of near duplicates, that with the smallest doc_id.

    Documents without words stay, as does every row without doc_id. Of rows that repeat a doc_id one
    is kept.
    """
    groups = store(near_duplicate_groups(docs, size, percent), "groups")
    later = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    again = kept.join(repeated, "doc_id", "left_semi").select(docs.columns)
    return once.union(again.dropDuplicates(["doc_id"]))
