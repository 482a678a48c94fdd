"""Near-duplicate texts: all pairs whose word shingles are similar enough, as components.

1. Every text gets a bottom-k sketch: the smallest hashes of its shingles. Texts with equal
   shingle sets form a class, and the rest works on one member of each.
2. Inverted lists of the retained values bring together texts whose sketches overlap. A text
   enters only the lists of its rarest values, as many as it takes for two similar texts to
   meet; so passages that many texts share don't bring those together. Texts that meet,
   directly or through others, are a family.
3. A family too large for one task, such as pages of one template, is split again by inverted
   lists of full shingle sets, which tell similar texts from texts that share a frame.
4. Within a family, the texts that share one of their rarest shingles are compared: first by a
   sketch of their union, then by their full shingle sets.
5. The components of these links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.words import mix, run_hashes, utf8_texts, word_hashes
from tidemark.session import shared_root

SHINGLE_WORDS = 5
RETAINED = 48
# Of 48 retained values, similar texts (0.85) differ in 7 on average and, but for about one
# pair in 100,000 at the threshold, in at most 20; so they share one of their 21 rarest.
RAREST = 21
# Values of the sketches by which two texts of a family are compared first. They rule out a
# pair only if its estimate is over five standard deviations too low.
UNION_SKETCH = 128


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, A-Z in lower case.

    A text with fewer words than a shingle has one, of all its words; one without words none.
    """
    words = word_hashes(text or b"", fold_case=True)
    return np.unique(run_hashes(words, max(1, min(SHINGLE_WORDS, len(words)))))


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text) for text in utf8_texts(batch["text"])]
        a, b = (np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64)
                for salt in (1, 2))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
             pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
             _long_lists([s[:RETAINED] for s in sets])],
            names=["doc_id", "n_shingles", "a", "b", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = _long_lists([shingles(text) for text in utf8_texts(batch["text"])])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["family"], sets], names=["doc_id", "family", "shingles"])


def families(texts: DataFrame) -> DataFrame:
    """``node, component`` of the texts that share one of their rarest values.

    ``texts`` has ``doc_id, size, values, listed, needed``: a text enters the lists of its
    ``listed`` rarest values and is looked up in those of its ``needed`` rarest. Values of one
    text alone count, but need no list.
    """
    values = texts.select("doc_id", (F.col("needed") - F.size("values")).alias("spare"),
                          (F.col("needed") - F.col("listed")).alias("unlisted"),
                          F.explode("values").alias("value"))
    shared = values.groupBy("value").count().filter("count > 1")
    met = (values.join(shared, "value").groupBy("doc_id", "spare", "unlisted")
           .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("met")))
    keys = met.withColumn("n", (F.col("spare") + F.size("met")).cast("int")).filter("n > 0").select(
        "doc_id", (F.col("n") - F.col("unlisted")).alias("listed"),
        F.posexplode(F.slice("met", F.lit(1), F.col("n"))).alias("place", "key")).select(
        "doc_id", "key.value", (F.col("place") < F.col("listed")).alias("listed")).checkpoint()
    first = keys.filter("listed").groupBy("value").agg(F.min("doc_id").alias("b"))
    return connected_components(keys.join(first, "value").select(F.col("doc_id").alias("a"), "b"))


def _with_parts(family: DataFrame, texts: DataFrame, task_shingles: int) -> DataFrame:
    """``doc_id, family, parts``: the members and how many tasks their family fills."""
    family = family.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    parts = family.join(texts.select("doc_id", "size"), "doc_id").groupBy("family").agg(
        F.ceil(F.sum("size") / task_shingles).cast("int").alias("parts"))
    return family.join(parts, "family").select("doc_id", "family", "parts").checkpoint()


def similar_pairs(ids: np.ndarray, sets: list[np.ndarray], percent: int,
                  group: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs with ``100 * intersection >= percent * union`` that connect all such pairs.

    Texts with the same ``group`` are known to be connected. A set of n values enters the lists
    of its rarest ones, and is compared with the sets up to its size that it finds in some more
    of them. With d = 100 - percent, a similar set of the same size or larger lacks at most
    n * d / (200 - d) of its values, and a smaller one n * d / 100; so similar sets always meet.
    Lists whose texts are all connected with it by now are passed over.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, values, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarest = np.lexsort((counts[values], owner))
    place = np.arange(len(values)) - (ends - sizes)[owner]
    looked_up = (place < sizes[owner] * (100 - percent) // 100 + 1) & (counts[values[rarest]] > 1)
    rarest, place = rarest[looked_up], place[looked_up]
    listed = place < sizes[owner[rarest]] * (100 - percent) // (100 + percent) + 1
    if not listed.any():
        return []
    numbers, lists = np.unique(values[rarest], return_inverse=True)
    members = owner[rarest][listed][np.argsort(lists[listed], kind="stable")]
    list_ends = np.cumsum(np.bincount(lists[listed], minlength=len(numbers)))
    list_starts = np.concatenate([[0], list_ends[:-1]])
    own_lists = np.split(lists, np.searchsorted(owner[rarest], np.arange(1, len(sets))))
    group = np.arange(len(sets)) if group is None else np.unique(group, return_inverse=True)[1]

    # Values are numbered in order of hash, so the first of each set are its sketch.
    width = min(UNION_SKETCH, sizes.max())
    sketch = np.full((len(sets), width), len(counts))
    kept = np.minimum(sizes, width)
    column = np.arange(width) < kept[:, None]
    sketch[column] = values[((ends - sizes)[:, None] + np.arange(width))[column]]
    top = np.where(sizes > width, sketch[:, -1], len(counts) - 1)
    marked = np.zeros(len(counts) + 1, bool)

    def may_be_similar(i: int, others: np.ndarray) -> np.ndarray:
        marked[sketch[i, :kept[i]]] = True
        theirs = sketch[others]
        both = marked[theirs].sum(axis=1)
        marked[sketch[i, :kept[i]]] = False
        union = (theirs <= top[i]).sum(axis=1) + np.searchsorted(
            sketch[i, :kept[i]], top[others], side="right") - both
        return others[both / union >= percent / 100 - 2 / np.sqrt(union)]

    def overlap(i: int, others: np.ndarray) -> np.ndarray:
        marked[values[ends[i] - sizes[i]:ends[i]]] = True
        theirs = marked[np.concatenate([values[ends[j] - sizes[j]:ends[j]] for j in others])]
        marked[values[ends[i] - sizes[i]:ends[i]]] = False
        return np.add.reduceat(theirs, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)

    def only_groups() -> np.ndarray:
        """Per list the group of all its texts, -1 for several groups, -2 for no texts."""
        only, filled = np.full(len(numbers), -2), list_ends > list_starts
        low, high = (pick.reduceat(group[members], list_starts[filled]) for pick in (np.minimum, np.maximum))
        only[filled] = np.where(low == high, low, -1)
        return only

    links, only, read = [], only_groups(), 0
    for i, own in enumerate(own_lists):
        own = own[(only[own] != group[i]) & (only[own] != -2)]
        if not len(own):
            continue
        others = np.concatenate([members[list_starts[v]:list_ends[v]] for v in own])
        read += len(others)
        others = np.unique(others[(group[others] != group[i]) & (
            (sizes[others] < sizes[i]) | (sizes[others] == sizes[i]) & (others < i))])
        others = others[100 * sizes[others] >= percent * sizes[i]]
        if len(others):
            others = may_be_similar(i, others)
        if len(others):
            both = overlap(i, others)
            others = others[100 * both >= percent * (sizes[i] + sizes[others] - both)]
        if len(others):
            joined, first = np.unique(group[others], return_index=True)
            links += [(ids[i], ids[j]) for j in others[first]]
            group[np.isin(group, joined)] = group[i]
        if read > len(members):
            only, read = only_groups(), 0
    return links


def _links(dealt: DataFrame, task: list[str], percent: int) -> DataFrame:
    """Links ``a, b`` within each task of ``dealt``: ``doc_id, shingles, known`` and ``task``."""
    def compare(table: pa.Table) -> pa.Table:
        own = table["shingles"].combine_chunks()
        flat, offsets = own.flatten().to_numpy().view(np.uint64), np.cumsum(
            [0, *own.value_lengths().to_pylist()])
        links = similar_pairs(table["doc_id"].to_numpy(), [flat[s:e] for s, e in zip(offsets[:-1], offsets[1:])],
                              percent, table["known"].to_numpy())
        a, b = zip(*links) if links else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.select("doc_id", "shingles", "known", *task).groupBy(*task).applyInArrow(compare, "a long, b long")


def _links_of_large_families(sets: DataFrame, percent: int, task_shingles: int) -> DataFrame:
    """Links within families that outgrow a task, given as ``doc_id, shingles``.

    They are first split by their full sets. What is still too large is mostly one group of
    similar texts. So each part is compared in a task of its own, together with some texts that
    go to all parts and connect them. After that, only texts outside the family's largest
    group are compared across parts: with each other, and with that group.
    """
    texts = sets.select("doc_id", F.size("shingles").alias("size"), F.col("shingles").alias("values"),
                        *(F.floor(F.size("shingles") * (100 - percent) / whole + 1).alias(name)
                          for name, whole in (("listed", 100 + percent), ("needed", 100))))
    sets = sets.select("doc_id", "shingles").join(
        _with_parts(families(texts), texts, task_shingles), "doc_id").checkpoint()

    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    to_all = F.pmod(F.xxhash64("doc_id", F.lit(1)), 4 * F.col("parts")) == 0
    own = sets.withColumn("known", F.col("doc_id")).withColumn("part", F.explode(
        F.when(to_all, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part))))
    found = _links(own, ["family", "part"], percent).checkpoint()

    grouped = sets.filter("parts > 1").join(
        connected_components(found).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "known", F.coalesce("component", "doc_id")).drop("component").checkpoint()
    groups = grouped.groupBy("family", "known").agg(F.sum(F.size("shingles")).alias("size"))
    halves = groups.groupBy("family").agg(
        F.max_by("known", F.struct("size", "known")).alias("largest"),
        F.ceil(2 * F.max("size") / task_shingles).cast("int").alias("inner"),
        F.ceil(2 * (F.sum("size") - F.max("size")) / task_shingles).cast("int").alias("outer"))
    # Parts 0 to outer - 1 hold the texts outside the largest group, the others that group.
    inside = F.col("known") == F.col("largest")
    across = grouped.join(halves.filter("outer > 0"), "family").withColumn(
        "part", F.when(inside, F.col("outer") + F.pmod(F.xxhash64("doc_id"), F.col("inner")))
        .otherwise(F.pmod(F.xxhash64("doc_id"), F.col("outer"))).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("outer") - 1 + F.when(inside, 0).otherwise(F.col("inner")))))
    across = across.withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other"))
    return found.union(_links(across, ["family", "i", "j"], percent))


def near_duplicates(docs: DataFrame, percent: int = 85, task_shingles: int = 1_000_000) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked when their shingle sets have ``100 * intersection >= percent *
    union``. ``component_id`` is the smallest id that a document reaches over links, its own
    included, and the document with that id is kept. Null texts and texts without words are
    linked with nothing. Ids are meant to be unique: rows that repeat one share a component
    if their texts are equal. Rows without an id are kept on their own, without a component.
    Only ``doc_id`` and ``text`` are read.

    A task compares texts with about ``task_shingles`` shingles; larger families are split.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = docs.mapInArrow(
        _sketches, "doc_id long, n_shingles long, a long, b long, sketch array<long>").checkpoint()
    known = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"))
    firsts = known.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    # A similar text has at most this many shingles more than a set that is retained whole, so
    # its sketch misses no more of them, be it that it lacks them or that they are cut off.
    needed = F.when(F.col("n_shingles") > RETAINED, RAREST).otherwise(
        F.floor(F.col("n_shingles") * (100 - percent) / percent) + 1)
    texts = firsts.select("doc_id", F.col("n_shingles").alias("size"), F.col("sketch").alias("values"),
                          needed.alias("listed"), needed.alias("needed"))
    members = _with_parts(families(texts), texts, task_shingles)

    def full_sets(chosen: DataFrame) -> DataFrame:
        return docs.join(chosen.select("doc_id", "family").hint("shuffle_hash"), "doc_id").mapInArrow(
            _full_sets, "doc_id long, family long, shingles array<long>")

    links = _links(full_sets(members.filter("parts = 1")).withColumn("known", F.col("doc_id")),
                   ["family"], percent)
    large = members.filter("parts > 1")
    if not large.isEmpty():
        links = links.union(_links_of_large_families(full_sets(large).checkpoint(), percent, task_shingles))
    linked = connected_components(links).withColumnRenamed("node", "first_id")
    by_class = classes.join(linked, "first_id", "left").select(
        "a", "b", F.coalesce("component", "first_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "a", "b").join(by_class, ["a", "b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).withColumn(
        "kept", F.expr("doc_id <=> component_id"))
