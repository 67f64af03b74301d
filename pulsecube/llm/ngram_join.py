"""Near-duplicate documents: an exact Jaccard join on word n-grams by vertical partitioning.

A document is the set of its distinct runs of five words; with fewer words
the whole sequence is its one n-gram. Two documents are linked if the sets
share at least 80% of their union.

All n-grams get one global order, rare ones first. By that order

* linked documents must share one of their first n-grams, which finds the
  candidates, and
* every set is cut into fragments at the same places. Fragments meet only
  fragments of the same range; their partial overlaps are summed per pair.

Before that, a few parity bits per set rule out pairs that are surely too
different, so that only sets likely to be linked are cut and shuffled.

Copies with equal sets count as one node. Among the documents that share a
first n-gram, all are compared with a few leaders first, and those still apart
with some more. Then all candidates that this leaves in different components
are compared with each other, so a
large group of near copies costs a few comparisons per member, and no link
between components is missed.

Null texts and texts without words have no n-grams and are linked with
nothing. Rows with a null id take part; they never name a component unless
all its ids are null. The order only decides how fast the join is: its
frequencies come from a table of fixed size that counts all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pulsecube.llm.components import components
from pulsecube.llm.staging import frugal, staged, table
from pulsecube.llm.words import joined_word_hashes, run_hashes, spread, text_blocks

WORDS = 5
COUNTERS = 1 << 20
COUNTER_SLICES = 16
ADDED_AT_ONCE = 64
FRAGMENTS = 4
LEADERS = (8, 64)
MEMBERS_AT_ONCE = 4096
NODE_BITS = 1 << 26
TEXTS_AT_ONCE = 1024
LEAST_PARITIES = 512

_SEPARATORS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_OTHER_START = np.uint64(0xD6E8FEB86659FD93)


class NgramSets(NamedTuple):
    """The n-gram sets of some texts: sorted distinct 64-bit hashes, set after set, with where each begins and ends."""

    grams: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def keys(self) -> np.ndarray:
        """One number per set that is equal for equal sets, 0 for empty ones."""
        sums = np.zeros(len(self.grams) + 1, np.uint64)
        np.cumsum(spread(self.grams + _OTHER_START), out=sums[1:])
        return (sums[self.bounds[1:]] - sums[self.bounds[:-1]]).view(np.int64)

    @property
    def parities(self) -> pa.ListArray:
        """Per set bits in 64-bit numbers: whether an odd number of its n-grams falls on each place.

        There is a power of two of places, at least two per n-gram, so that a
        larger set's bits can be folded to a smaller one's.
        """
        places = np.maximum(LEAST_PARITIES, 2 ** np.ceil(np.log2(np.maximum(2 * self.sizes, 1))).astype(np.int64))
        ends = np.concatenate([[0], np.cumsum(places)])
        at = (self.grams & np.repeat(places - 1, self.sizes).astype(np.uint64)).astype(np.int64)
        odd = np.bincount(at + np.repeat(ends[:-1], self.sizes), minlength=ends[-1]).astype(np.uint8) & 1
        bits = np.packbits(odd, bitorder="little").view(np.int64)
        return pa.ListArray.from_arrays(pa.array(ends // 64, pa.int32()), pa.array(bits))


def ngram_sets(texts: pa.StringArray, words: int = WORDS) -> NgramSets:
    """The n-gram sets of whole texts."""
    each, bounds = joined_word_hashes(texts, _SEPARATORS)
    runs, parts = run_hashes(each, words), []
    for start, end in pairwise(bounds.tolist()):
        few = 0 < end - start < words
        part = run_hashes(each[start:end], end - start) if few else runs[start:max(start, end - words + 1)]
        part.sort()
        parts.append(part)
    grams, ends = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
    first = np.ones(len(grams) + 1, bool)
    first[1:-1] = grams[1:] != grams[:-1]
    first[ends] = True
    return NgramSets(grams[first[:-1]], np.concatenate([[0], np.cumsum(first[:-1])])[ends])


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``TEXTS_AT_ONCE`` rows."""
    return (batch.slice(start, TEXTS_AT_ONCE) for batch in frugal(batches) for start in range(0, len(batch), TEXTS_AT_ONCE))


def _described(docs: DataFrame) -> DataFrame:
    """A row per document (doc_id, n, node) and rows with counts of how many sets hold an n-gram."""
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "n int, node long, parities array<long>, slice int, task int, counts binary").fields])
    arrow = to_arrow_schema(schema)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen, task = np.zeros(COUNTERS, np.uint32), set(), TaskContext.get().partitionId()
        for part in _slices(batches):
            found = [ngram_sets(texts) for texts in text_blocks(part.column("text"))]
            for sets in found:
                slots = (sets.grams & np.uint64(COUNTERS - 1)).astype(np.int64)
                for node, (start, end) in zip(sets.keys.tolist(), pairwise(sets.bounds.tolist())):
                    if node not in seen:
                        seen.add(node)
                        counts[slots[start:end]] += 1
            nothing = [pa.nulls(len(part), field.type) for field in arrow][4:]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.concatenate([sets.sizes for sets in found]), pa.int32()),
                pa.array(np.concatenate([sets.keys for sets in found])),
                pa.concat_arrays([sets.parities for sets in found]).cast(arrow.field("parities").type),
                *nothing], schema=arrow)
        for at, part in enumerate(np.split(counts, COUNTER_SLICES)):
            if part.any():
                yield pa.RecordBatch.from_pylist([{"slice": at, "task": task, "counts": part.tobytes()}], schema=arrow)

    return staged(docs.select("doc_id", "text").mapInArrow(describe, schema), "ngram-sets")


class GlobalOrder:
    """The order of all n-grams: by how many sets hold one (a class per fraction of a doubling), then by hash."""

    def __init__(self, counts: np.ndarray):
        self.classes = (4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)
        share = np.cumsum(np.bincount(self.classes, counts, 256)) / max(1, counts.sum())
        cuts = np.arange(1, FRAGMENTS) / FRAGMENTS
        places = np.interp(cuts, np.concatenate([[0], share]), np.arange(257))
        self.cuts = (np.minimum(places, 255) * 2.0**55).astype(np.int64)

    def ranks(self, sets: NgramSets) -> np.ndarray:
        """Places of the sets' n-grams in the global order, sorted within each set."""
        classes = self.classes[sets.grams & np.uint64(COUNTERS - 1)].astype(np.int64)
        places = classes << 55 | (sets.grams >> np.uint64(9)).astype(np.int64)
        for start, end in pairwise(sets.bounds.tolist()):
            places[start:end].sort()
        return places


def _added(parts: DataFrame) -> DataFrame:
    """The sum of each slice's counts (slice, task, counts), taken over at most ``ADDED_AT_ONCE`` parts at a time."""
    width = COUNTERS // COUNTER_SLICES

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(width, np.uint64)
        for part in parts["counts"]:
            total += np.frombuffer(part, np.uint32 if len(part) == 4 * width else np.uint64)
        return pd.DataFrame({"slice": [key[0]], "task": [key[1]], "counts": [total.tobytes()]})

    last = parts.agg(F.max("task")).first()[0] or 0
    while True:
        group = F.floor(F.col("task") / ADDED_AT_ONCE).cast("int").alias("task")
        parts = parts.groupBy("slice", group).applyInPandas(add, "slice int, task int, counts binary")
        last //= ADDED_AT_ONCE
        if not last:
            return parts


def _global_order(described: DataFrame) -> GlobalOrder:
    counts = np.zeros((COUNTER_SLICES, COUNTERS // COUNTER_SLICES), np.uint64)
    for row in _added(described.where("slice is not null").select("slice", "task", "counts")).toLocalIterator():
        counts[row["slice"]] = np.frombuffer(row["counts"], np.uint64)
    return GlobalOrder(counts.ravel())


def _first_ngrams(docs: DataFrame, order) -> DataFrame:
    """The n-grams of each set of which linked sets must share one, with their place in the set."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0}
        for part in _slices(batches):
            grams, nodes, sizes = [np.empty(0, np.int64)], [], []
            for texts in text_blocks(part.column("text")):
                sets = ngram_sets(texts)
                ranks = order.value.ranks(sets)
                for node, (start, end) in zip(sets.keys.tolist(), pairwise(sets.bounds.tolist())):
                    if node not in seen:
                        seen.add(node)
                        grams.append(ranks[start:end + 1 - -(-4 * (end - start) // 5)])
                        nodes.append(node)
                        sizes.append(end - start)
            lengths = np.array([len(g) for g in grams[1:]], np.int64)
            places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(grams)), pa.array(np.repeat(np.array(nodes, np.int64), lengths)),
                pa.array(np.repeat(np.array(sizes, np.int32), lengths)), pa.array(places.astype(np.int32)),
            ], names=["gram", "node", "n", "place"])

    return docs.select("text").mapInArrow(emit, "gram long, node long, n int, place int")


def _candidate_lists(first: DataFrame) -> DataFrame:
    """Sets that share a first n-gram: list (its key), members, node, n and place.

    Near copies share many n-grams, each with the same sets. Such n-grams make
    one list, in which a set has its earliest place. Lists are the same if
    number, smallest, largest and two sums of 36-bit hashes of their sets are.
    """
    sharing, mixed = Window.partitionBy("gram"), F.xxhash64("node")
    return staged(
        first.select(
            "node", "n", "place",
            F.struct(
                F.count(F.lit(1)).over(sharing).alias("members"), F.min("node").over(sharing).alias("low"),
                F.max("node").over(sharing).alias("high"),
                F.sum(F.shiftrightunsigned(mixed, 28)).over(sharing).alias("upper"),
                F.sum(mixed.bitwiseAND((1 << 36) - 1)).over(sharing).alias("lower"),
            ).alias("list"))
        .where("list.low <> list.high")
        .groupBy("list", "node").agg(F.min("n").alias("n"), F.min("place").alias("place"))
        .select(F.xxhash64("list").alias("key"), "list.members", F.struct("node", "n", "place").alias("a")),
        "ngram-lists")


def _may_link() -> Column:
    """Whether sets a and b can reach the threshold if their first common n-gram is at these places."""
    most = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    return 9 * most >= 4 * (F.col("a.n") + F.col("b.n"))


def _pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"),
        (F.col("a.n") + F.col("b.n")).alias("sizes"),
    ).distinct()


def _rooted(lists: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The lists that still span components: key, members, a, its root and the list's most common root."""
    root = F.col("a.node") if roots is None else F.coalesce("root", "a.node")
    rows = lists if roots is None else lists.join(roots, F.col("a.node") == F.col("node"), "left")
    rows = rows.select("key", "members", "a", root.alias("root"))
    spans = (
        rows.groupBy("key", "root").agg(F.count(F.lit(1)).alias("sets"))
        .groupBy("key").agg(F.max(F.struct("sets", "root")).alias("most"), F.count(F.lit(1)).alias("roots"))
        .where("roots > 1").select("key", F.col("most.root").alias("main"))
    )
    return staged(rows.join(spans, "key"), "ngram-rooted")


def _with_leaders(rooted: DataFrame, leaders: int, turn: int) -> DataFrame:
    """Sets outside the main component of the longest list they are in, paired with some members of it.

    A set with few rarer n-grams before the shared one differs little from the
    others, so those lead first. Later turns try others by chance.
    """
    longest = (
        rooted.where("root <> main").groupBy("a.node").agg(F.max(F.struct("members", "key", "a")).alias("of"))
        .select("of.key", "of.a")
    )
    chance = F.xxhash64("a.node", F.lit(turn))
    order = Window.partitionBy("key").orderBy(F.col("root") != F.col("main"), *([chance] if turn else ["a.place", chance]))
    leading = rooted.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= leaders)
    return _pairs(
        longest.join(leading.select("key", F.col("a").alias("b")), "key")
        .where(F.col("a.node") != F.col("b.node")).where(_may_link()))


def _all_apart(rooted: DataFrame) -> DataFrame:
    """Every pair of a list in different components that can still reach the threshold.

    The smaller set of such a pair has the common n-gram within its first
    ninth, and the sizes differ by at most a quarter. So only early members
    look for partners, and only in their own and the next band of sizes. Long
    lists are dealt over several keys.
    """
    band = F.floor(F.log("a.n") / math.log(1.25) + 1e-9).cast("int")
    deals = F.ceil(F.col("members") / MEMBERS_AT_ONCE).cast("int")
    smaller = rooted.where(9 * F.col("a.place") <= F.col("a.n")).select(
        "key", "a", "root", F.explode(F.array(band, band + 1)).alias("band"), deals.alias("deals")
    ).select("key", "band", F.explode(F.sequence(F.lit(0), F.col("deals") - 1)).alias("deal"), "a", F.col("root").alias("root_a"))
    larger = rooted.select(
        "key", band.alias("band"), F.pmod(F.xxhash64("a.node"), deals).cast("int").alias("deal"),
        F.col("a").alias("b"), F.col("root").alias("root_b"))
    return _pairs(
        smaller.join(larger, ["key", "band", "deal"]).where("root_a <> root_b and a.n <= b.n").where(_may_link()))


def _possible(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs that can reach the threshold by the parities of their sets.

    Where the parities of two sets differ, at least one n-gram is in one set
    only. Linked sets have at most a ninth of their n-grams in one set only,
    and sizes so close that their numbers of places differ by a factor of two at most.
    """
    sets = described.where("n > 0").select("node", "parities").dropDuplicates(["node"])
    places = F.least(F.size("of_a"), F.size("of_b"))

    def folded(bits: str) -> Column:
        rest = F.slice(bits, places + 1, places)
        return F.when(F.size(bits) > places, F.zip_with(F.slice(bits, F.lit(1), places), rest, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(bits))

    differing = F.aggregate(
        F.zip_with(folded("of_a"), folded("of_b"), lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits)
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("parities").alias("of_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("parities").alias("of_b")), "b")
        .where((F.greatest(F.size("of_a"), F.size("of_b")) > 2 * places) | (9 * differing <= F.col("sizes")))
        .select("a", "b", "sizes")
    )


def _fragments(pairs: DataFrame, docs: DataFrame, order) -> DataFrame:
    """The fragments of all sets in ``pairs``: node, fragment and grams.

    A bitmap of fixed size keeps most other sets from being cut.
    """
    node = F.explode(F.array("a", "b"))
    slot = F.pmod("node", F.lit(NODE_BITS))
    bits = np.zeros((NODE_BITS >> 15, 4096), np.uint8)
    marked = pairs.select(node.alias("node")).groupBy(F.shiftright(slot, 15).alias("at")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(32767)).alias("bits"))
    for row in marked.toLocalIterator():
        bits[row["at"]] = np.frombuffer(row["bits"], np.uint8)
    marks = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0}
        for part in _slices(batches):
            nodes, fragments, grams = [], [], [np.empty(0, np.int64)]
            for texts in text_blocks(part.column("text")):
                sets = ngram_sets(texts)
                at = sets.keys % NODE_BITS
                marked = marks.value[at >> 3] >> (at & 7) & 1
                if not marked.any():
                    continue
                ranks = order.value.ranks(sets)
                for at in np.flatnonzero(marked).tolist():
                    if (node := int(sets.keys[at])) not in seen:
                        seen.add(node)
                        own = ranks[sets.bounds[at]:sets.bounds[at + 1]]
                        for fragment, piece in enumerate(np.split(own, np.searchsorted(own, order.value.cuts))):
                            if len(piece):
                                nodes.append(node)
                                fragments.append(fragment)
                                grams.append(piece)
            ends = np.cumsum([len(piece) for piece in grams])
            yield pa.RecordBatch.from_arrays([
                pa.array(nodes, pa.int64()), pa.array(fragments, pa.int32()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(grams)))],
                names=["node", "fragment", "grams"])

    return (
        docs.select("text").mapInArrow(cut, "node long, fragment int, grams array<long>")
        .dropDuplicates(["node", "fragment"])
    )


def _links(pairs: DataFrame, docs: DataFrame, order) -> DataFrame:
    """The pairs that reach the threshold, by overlaps counted per fragment and summed.

    Pairs are repeated per fragment, so that both joins use the one shuffle of
    the fragments by set and fragment.
    """
    fragments = _fragments(pairs, docs, order)
    left = fragments.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("of_a"))
    right = fragments.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("of_b"))
    overlaps = (
        pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
        .join(left, ["a", "fragment"]).join(right, ["b", "fragment"])
        .select("a", "b", "sizes", F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
        .groupBy("a", "b", "sizes").agg(F.sum("shared").alias("shared"))
    )
    return staged(overlaps.where(9 * F.col("shared") >= 4 * F.col("sizes")).select("a", "b"), "ngram-links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id reachable by links) and set_key."""
    described = _described(docs)
    sets = described.where("slice is null").select("doc_id", "n", "node")
    order = docs.sparkSession.sparkContext.broadcast(_global_order(described))

    lists = _candidate_lists(_first_ngrams(docs, order))
    links, roots = None, None
    for turn, leaders in enumerate(LEADERS):
        pairs = staged(_possible(_with_leaders(_rooted(lists, roots), leaders, turn), described), "ngram-pairs")
        found = _links(pairs, docs, order)
        links = found if links is None else links.union(found)
        roots = components(links)
    rest = staged(_possible(_all_apart(_rooted(lists, roots)), described), "ngram-pairs")
    roots = components(links.union(_links(rest, docs, order)))

    grouped = sets.where("n > 0").join(roots, "node", "left").select(
        "doc_id", "n", "node", F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = sets.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"), "node")
    return (
        grouped.join(smallest, "root").select("doc_id", "n", "component_id", "node").union(alone)
        .select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id", F.col("node").alias("set_key"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near duplicates, with all their columns.

    The one with the smallest id stays. Documents without words all stay.
    """
    @F.pandas_udf("long")
    def key(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in frugal(columns):
            blocks = text_blocks(pa.array(texts, pa.string()))
            yield pd.Series(np.concatenate([np.empty(0, np.int64), *(ngram_sets(block).keys for block in blocks)]))

    first = (
        near_duplicates(docs).where("n_shingles > 0 and doc_id <=> component_id")
        .groupBy("component_id").agg(F.min("set_key").alias("set_key"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key("text").alias("key"))
    kept = rows.where("key <> 0").join(
        first, F.col("row.doc_id").eqNullSafe(F.col("component_id")) & (F.col("key") == F.col("set_key")), "left_semi")
    once = kept.withColumn("id", F.col("row.doc_id")).dropDuplicates(["id", "key"])
    return once.select("row.*").union(rows.where("key = 0").select("row.*"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(table(spark, folder, "documents"))
