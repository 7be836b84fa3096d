"""Joining documents whose word n-grams overlap, by an R-tree over count vectors.

Each document is a set of hashed n-grams. Hashing the n-grams into groups gives a point of group
counts, and the overlap of two documents is at most the sum of the smaller count in each group. An
R-tree keeps the largest counts below every node, so one such sum rules out a whole branch; pairs
that survive are compared exactly.

A single tree cannot hold a large corpus, so documents are first dealt to small sets that no link leaves.
Where the wanted similarity is high, every set of n-grams is cut into more parts than linked sets can differ in
n-grams. One part is then the same in both, and documents meet at equal parts. Documents that only share a passage have
none. At lower similarities such parts would hold next to nothing, so documents meet at single n-grams instead:
with all n-grams in one order, linked documents share one among the first few of each. N-grams found in several
documents, such as those of quoted passages, come last. Either way the meetings decide the work, never the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.components import connected
from linkrank.llm.shared import by_sorting, stored, text_or_empty
from linkrank.llm.words import FOLDED_CODES, IN_WORD, chunks, hashes, mix, runs, windows

WORDS = 5
PERCENT = 80
LEAST_GROUPS, MOST_GROUPS = 64, 4096  # dimensions of a point
FANOUT = 16  # children of a tree node
SLICE = 1_000_000  # n-grams of candidates searched in one task, twice
POINTS = 4096  # points searched in one task, twice
MOST_COMMON = 1 << 20  # common n-grams sent to every task: 8 MB at most
FULL_PART = 6  # n-grams that an average part must hold for documents to meet at equal parts
SALTS = 64  # parts of the documents that meet at one common n-gram
SIGNED = (
    "id bigint, size bigint, size_range int, set_sum bigint, set_check bigint, counts binary, "
    "first array<bigint>, common int"
)


def ngram_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its n-grams; a shorter text is one n-gram."""
    for texts in chunks(column):
        starts, ends = runs(IN_WORD[texts.data], texts.edges)
        word = hashes(texts.data, FOLDED_CODES, starts, ends)
        grams = windows(word, words)
        for low, high in pairwise(np.searchsorted(starts, texts.edges)):
            if high - low >= words:
                found = np.sort(grams[low : high - words + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif high > low:
                yield hashes(word, None, np.array([low]), np.array([high]))
            else:
                yield np.zeros(0, np.uint64)


def size_range(size: int, percent: int) -> int:
    """Number of a range of set sizes; linked sets lie in the same range or in neighbouring ones."""
    number, start = 0, 1
    while (start := start * 100 // percent + 1) <= size:
        number += 1
    return number


def first_ngrams(grams: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, int]:
    """The n-grams at which a set meets every set linked to it, and how many of them are ``common``.

    Both arrays are sorted. Common n-grams follow all others, so they are at the end, if any.
    """
    count = len(grams) - -(-percent * len(grams) // 100) + 1
    if not len(common):
        return grams[:count], 0
    known = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams
    rare = grams[~known][:count]
    rest = grams[known][: count - len(rare)]
    return np.concatenate([rare, rest]), len(rest)


def meets_at_parts(percent: int) -> bool:
    """Whether the parts of a set that is cut up for this similarity hold enough n-grams on average."""
    return percent * percent * (100 + percent) >= FULL_PART * 20_000 * (100 - percent)


def parts(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set; a set linked to it has at least one of them too.

    Linked sets lie in the same range of sizes or in neighbouring ones, so each set is cut up twice: for it and the
    range below, and for it and the range above. The largest size of the two ranges gives the number of parts.
    """
    start, after = 1, 100 // percent + 1
    while after <= len(grams):
        start, after = after, after * 100 // percent + 1
    found = []
    for top in {after - 1 if start > 1 else 0, after * 100 // percent} - {0}:
        count = 2 * top * (100 - percent) // (100 + percent) + 1
        number = np.arange(count, dtype=np.uint64)
        held = np.zeros(count, np.uint64)
        np.add.at(held, ((grams >> np.uint64(32)).astype(np.uint32) % np.uint32(count)), grams)
        found.append(mix(held + mix(number + (np.uint64(top) << np.uint64(32)))))
    return np.concatenate(found) if len(grams) else grams


def enough(common: np.ndarray | int, left: int, right: np.ndarray | int, percent: int):
    """Whether sets of these sizes with so much in common have the wanted Jaccard similarity."""
    return common * (100 + percent) >= percent * (left + right)


def group_counts(grams: np.ndarray) -> np.ndarray:
    """The point of a set: how many of its n-grams fall into each group.

    Longer sets have more groups, as the bound only tells sets apart while the counts are small.
    """
    bits = (len(grams) // 2).bit_length() - 1
    groups = min(MOST_GROUPS, max(LEAST_GROUPS, 1 << max(0, bits)))
    group = (grams >> np.uint64(65 - groups.bit_length())).astype(np.int64)
    return np.bincount(group, minlength=groups).astype("<i4")


def same_groups(points: list[np.ndarray]) -> np.ndarray:
    """Points as one matrix; neighbouring groups are added up to the fewest that any point has."""
    fewest = min(map(len, points))
    return np.array([point.reshape(fewest, -1).sum(axis=1) for point in points])


class CountTree:
    """R-tree over group counts; every level packs FANOUT neighbours of the level below."""

    def __init__(self, counts: np.ndarray):
        self.levels = [(counts, counts.sum(axis=1))]
        while len(self.levels[-1][0]) > FANOUT:
            tops, least = self.levels[-1]
            cuts = np.arange(0, len(tops), FANOUT)
            self.levels.append((np.maximum.reduceat(tops, cuts), np.minimum.reduceat(least, cuts)))

    def search(self, point: int, percent: int) -> np.ndarray:
        """Points after ``point`` whose overlap bound allows the similarity."""
        counts, size = self.levels[0][0][point], self.levels[0][1][point]
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            tops, least = self.levels[depth]
            nodes = nodes[(nodes + 1) * FANOUT**depth > point + 1]
            nodes = nodes[enough(size, size, least[nodes], percent)]
            bound = np.minimum(tops[nodes], counts).sum(axis=1)
            nodes = nodes[enough(bound, size, least[nodes], percent)]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return nodes


def linked(counts: np.ndarray, percent: int, sets: list[np.ndarray] | None = None) -> np.ndarray:
    """For each point, the first one it is connected to; points should be ordered by size.

    Pairs that the tree lets pass are compared exactly when the ``sets`` are given.
    """
    tree = CountTree(counts)
    label = np.arange(len(counts))
    for point in range(len(counts)):
        others = tree.search(point, percent)
        while len(others := others[label[others] != label[point]]):  # connected ones change nothing
            other, others = others[0], others[1:]
            if sets:
                common = len(np.intersect1d(sets[point], sets[other], assume_unique=True))
                if not enough(common, len(sets[point]), len(sets[other]), percent):
                    continue
            low, high = sorted((label[point], label[other]))
            label[label == high] = low
    return label


def _common_ngrams(rows: DataFrame, words: int, percent: int) -> np.ndarray:
    """Sorted hashes of the n-grams at which most documents would meet, at most MOST_COMMON."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [first_ngrams(grams, percent, grams[:0])[0] for grams in ngram_sets(batch.column("text"), words)]
            grams = np.concatenate(found or [np.zeros(0, np.uint64)])
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64))], ["gram"])

    counted = rows.select("text").mapInArrow(first, "gram bigint").groupBy("gram").agg(F.count("*").alias("documents"))
    counted = stored(counted.filter("documents > 1"), "met-ngrams")
    # Fewer than MOST_COMMON n-grams can each have more than this share of the total.
    least = (counted.agg(F.sum("documents")).first()[0] or 0) // MOST_COMMON + 1
    common = counted.filter(F.col("documents") > least).select("gram").toArrow()
    return np.sort(common.column("gram").to_numpy().view(np.uint64))


def join_similar(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles and component_id.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word n-grams,
    with A-Z in lower case, is at least ``percent`` in a hundred. component_id is the smallest id
    that links lead to. Documents without words are linked with nothing, as are rows without an
    id, whose component is null. Rows that share an id share their links.
    """

    rows = docs.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), text_or_empty(text_column).alias("text"))
    by_parts = meets_at_parts(percent)
    common = docs.sparkSession.sparkContext.broadcast(None if by_parts else _common_ngrams(rows, words, percent))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Equal sets in one task stand for each other, so only the first that has an id is dealt out.
        seen = set()
        for batch in batches:
            sizes, ranges, sums, checks, counts, firsts, known = [], [], [], [], [], [], []
            has_id = batch.column("id").is_valid().to_pylist()
            for usable, grams in zip(has_id, ngram_sets(batch.column("text"), words), strict=True):
                sizes.append(len(grams))
                ranges.append(size_range(len(grams), percent))
                counts.append(group_counts(grams).tobytes())
                sums.append(np.add.reduce(grams))
                checks.append(np.add.reduce(grams * (grams >> np.uint64(32))))
                key = (int(sums[-1]), int(checks[-1]))
                new = grams if key not in seen else grams[:0]
                first, last = (parts(new, percent), 0) if by_parts else first_ngrams(new, percent, common.value)
                firsts.append(first)
                known.append(last)
                if usable:
                    seen.add(key)
            edges = np.concatenate([[0], np.cumsum([len(first) for first in firsts])]).astype(np.int32)
            values = np.concatenate(firsts or [np.zeros(0, np.uint64)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(ranges, pa.int32()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(checks, np.uint64).view(np.int64)),
                    pa.array(counts, pa.binary()),
                    pa.ListArray.from_arrays(edges, values.view(np.int64)),
                    pa.array(known, pa.int32()),
                ],
                ["id", "size", "size_range", "set_sum", "set_check", "counts", "first", "common"],
            )

    signed = stored(rows.mapInArrow(sign, SIGNED), "ngram-sets")

    # Whether their n-grams were dealt out or not, equal sets are linked to the smallest id.
    same = ["size", "set_sum", "set_check"]
    usable = signed.filter("size > 0 AND id IS NOT NULL").select("id", *same)
    repeated = stored(
        usable.groupBy(*same).agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last"),
        "equal-sets",
    )
    equal = usable.join(repeated, same).select("id", F.col("first").alias("other"))

    candidates = stored(connected(_meetings(signed), "id", "other"), "candidates")
    if not by_parts:
        candidates = _split_by_points(signed, candidates, percent)
    similar = _search(rows, signed, candidates, words, percent)
    components = stored(connected(similar.union(equal), "id", "other"), "ngram-components")
    return signed.join(components, "id", "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _meetings(signed: DataFrame) -> DataFrame:
    """Links (id, other) that connect all documents with one of their first n-grams in common.

    Many documents can meet at a common n-gram, so they do it in SALTS parts, whose smallest ids
    then meet each other.
    """
    is_common = F.col("at") >= F.size("first") - F.col("common")
    members = (
        signed.filter("id IS NOT NULL")
        .select("id", "first", "common", F.posexplode("first").alias("at", "gram"))
        .select("id", "gram", F.when(is_common, F.pmod(F.xxhash64("id"), F.lit(SALTS))).alias("part"))
    )
    heads = members.filter("part IS NOT NULL").groupBy("gram", "part").agg(F.min("id").alias("id"))

    def to_smallest(frame: DataFrame, *keys: str) -> DataFrame:
        upto = Window.partitionBy(*keys).orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
        return frame.select("id", F.min("id").over(upto).alias("other"))

    return to_smallest(members, "gram", "part").union(to_smallest(heads, "gram"))


def _in_slices(frame: DataFrame, group: list[str], slices: Column) -> DataFrame:
    """Copies of each row for every ``pair`` of slices of its group that its own slice is in."""
    numbers = frame.groupBy(*group).agg(slices.cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")
    pair = F.transform(
        F.sequence(F.lit(0), F.col("slices") - 1),
        lambda other: F.struct(F.least("slice", other).alias("left"), F.greatest("slice", other).alias("right")),
    )
    return frame.join(numbers, group).withColumn("slice", own).withColumn("pair", F.explode(pair)).drop("slices", "slice")


def _split_by_points(signed: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Cut large sets of candidates down to those that the count bound still connects.

    Documents that share a common passage can join into one large set. Their points are small, so
    they are searched without the texts, per range of sizes, before any text is read.
    """
    points = candidates.join(signed.select("id", "size", "size_range", "counts"), "id")
    totals = stored(points.groupBy("component").agg(F.sum("size").alias("total")).filter(F.col("total") > SLICE), "large-sets")
    large = points.join(totals, "component", "left_semi").withColumn(
        "size_range", F.explode(F.array("size_range", F.col("size_range") + 1))
    )

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        counts = same_groups([np.frombuffer(point, "<i4") for point in frame["counts"]])
        order = np.argsort(counts.sum(axis=1), kind="stable")
        ids = frame["id"].to_numpy()[order]
        return pd.DataFrame({"id": ids, "other": ids[linked(counts[order], percent)]})

    near = (
        _in_slices(large, ["component", "size_range"], F.ceil(F.count("*") / POINTS))
        .groupBy("component", "size_range", "pair")
        .applyInPandas(search, "id bigint, other bigint")
    )
    return stored(
        candidates.join(totals, "component", "left_anti").select("id", "component").union(connected(near, "id", "other")),
        "near-candidates",
    )


def _search(rows: DataFrame, signed: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links, as (id, other), that connect what is linked within each set of candidates.

    A set beyond SLICE n-grams is cut into slices. Each is searched on its own, together with the set's first
    document, through which most copies of one text are connected already. What is then not connected to the
    largest group of its set is searched against all slices. So the work grows with the size of a set, and no task
    holds more than two slices.
    """

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        sets = list(ngram_sets(pa.array(frame["text"], pa.string()), words))
        order = np.argsort([len(grams) for grams in sets], kind="stable")
        ids = frame["id"].to_numpy()[order]
        sets = [sets[i] for i in order]
        counts = same_groups([group_counts(grams) for grams in sets])
        links = pd.DataFrame({"id": ids, "other": ids[linked(counts, percent, sets)]})
        return links[links["id"] != links["other"]]

    def searched(dealt: DataFrame) -> DataFrame:
        found = (
            rows.join(by_sorting(stored(dealt, "candidate-slices")), "id")
            .select("id", "text", "component", "task")
            .groupBy("component", "task")
            .applyInPandas(search, "id bigint, other bigint")
        )
        return stored(found, "exact-links")

    def slices(size: str) -> Column:
        return F.ceil(F.sum(size) / SLICE).cast("int")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    # An id on several rows stands for all their texts.
    sizes = signed.filter("id IS NOT NULL").groupBy("id").agg(F.sum("size").alias("size"))
    sized = stored(candidates.join(sizes, "id"), "candidate-sizes")
    sets = stored(sized.groupBy("component").agg(slices("size").alias("slices"), F.min("id").alias("head")), "candidate-sets")
    in_slices = sized.join(sets, "component")
    task = F.when(F.col("id") == F.col("head"), F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(F.array(own("slices")))
    links = searched(in_slices.select("id", "component", F.explode(task).alias("task")))

    large = in_slices.filter("slices > 1")
    if large.isEmpty():
        return links
    groups = stored(
        large.join(connected(links, "id", "other").withColumnRenamed("component", "linked"), "id", "left").select(
            "id", "component", "size", "slices", F.coalesce("linked", "id").alias("linked")
        ),
        "linked-groups",
    )
    totals = groups.groupBy("component", "linked").agg(F.sum("size").alias("total"))
    largest = totals.groupBy("component").agg(F.max_by("linked", F.struct("total", "linked")).alias("largest"))
    groups = groups.join(stored(largest, "largest-groups"), "component")
    loose = groups.filter("linked != largest")
    rest = stored(loose.groupBy("component").agg(slices("size").alias("loose_slices")), "loose-slices")
    # Task (i, j) holds slice i of what is loose and slice j of the whole set.
    against = groups.join(rest, "component").select(
        "id", "component", F.explode(F.sequence(F.lit(0), F.col("loose_slices") - 1)).alias("i"), own("slices").alias("j")
    )
    spread = loose.join(rest, "component").select(
        "id", "component", own("loose_slices").alias("i"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("j")
    )
    dealt = against.union(spread).distinct().select("id", "component", (F.col("i").cast("bigint") * (1 << 32) + F.col("j")).alias("task"))
    return links.union(searched(dealt))
