"""Passages that several documents share, found by MinHash banding of paragraphs.

Documents are cut into short paragraphs where the words themselves say so: after every word whose
hash is the smallest within a few words on both sides. A passage is therefore cut alike wherever it
stands, also in the middle of a line. Paragraphs meet where one of their MinHashes is equal, exact
Jaccard similarity of their word shingles decides, and components of similar paragraphs are the
clusters. Neighbouring repeated paragraphs of a document make one passage, which then grows word by
word on both sides as far as another document with the same paragraph goes on alike, past a few
changed words too, or until it meets the document's next repeated paragraph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from cardaudit.llm.candidate_groups import in_blocks
from cardaudit.llm.components import connected_components
from cardaudit.llm.storage import free_disk, lasting_files, passing_files, stored
from cardaudit.llm.words import mix, rows_of, slices, words

_REACH = 5  # words on each side among which a paragraph's last word has the smallest hash
_CONTEXT = 12  # words beyond repeated paragraphs that are compared first; each further round takes twice as many
_CHANGED = 3  # words in a row that may differ within a passage
_BLOCK = 2048  # paragraphs of one band that a task compares at a time


def bands_for(similarity: float, recall: float) -> int:
    """Bands of one MinHash each with which similar sets meet at least as often as ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def _cuts(value: np.ndarray, row: np.ndarray) -> np.ndarray:
    """First words of the paragraphs."""
    n = len(value)
    least = np.ones(n, dtype=bool)
    for k in range(1, min(_REACH, n - 1) + 1):
        least[k:] &= value[k:] < value[:-k]
        least[:-k] &= value[:-k] <= value[k:]
    begins = np.zeros(n, dtype=bool)
    begins[0] = True
    begins[1:] = least[:-1] | (row[1:] != row[:-1])
    return np.flatnonzero(begins)


def _paragraphs(k: int, bands: int):
    seeds = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                ids = batch.column(0).slice(first, last - first)
                found = words(batch.column(1).slice(first, last - first), lower=True)
                if not len(found.row):
                    continue
                begins = _cuts(found.hash, found.row)
                size = np.diff(np.append(begins, len(found.row)))
                begins, size = begins[size >= k], size[size >= k]
                if not len(begins):
                    continue
                # Shingles of all paragraphs end to end, none across a paragraph's end.
                number = size - k + 1
                ends = np.cumsum(number)
                at = np.repeat(begins - (ends - number), number) + np.arange(ends[-1])
                shingle = np.zeros(len(at), np.uint64)
                for i in range(k):
                    shingle = mix(shingle + found.hash[at + i] + np.uint64(i + 1))
                starts = ends - number
                whole = mix(np.bitwise_xor.reduceat(shingle, starts) ^ np.add.reduceat(shingle, starts))
                least = [np.minimum.reduceat(mix(shingle ^ seed), starts) for seed in seeds]
                least = np.stack([mix(value ^ seed) for value, seed in zip(least, seeds)], axis=1)
                # Copies of a paragraph need no bands of their own.
                new = np.zeros(len(begins), bool)
                new[np.unique(whole, return_index=True)[1]] = True
                row = found.row[begins]
                opening = np.searchsorted(found.row, row)
                offsets = pa.array(np.append(starts, len(shingle)), pa.int32())
                every = pa.array(np.concatenate([[0], np.cumsum(new)]) * bands, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(row)), pa.array(begins - opening), pa.array(size),
                        pa.array(whole.view(np.int64)),
                        pa.ListArray.from_arrays(every, pa.array(least[new].ravel().view(np.int64))),
                        pa.ListArray.from_arrays(offsets, pa.array((shingle >> np.uint64(32)).astype(np.uint32).view(np.int32))),
                    ],
                    names=["id", "first_word", "n_words", "paragraph", "bands", "shingles"],
                )

    return cut


def _contexts(k: int, nearest: int, farthest: int):
    """Shingles around repeated paragraphs, with keys that only members of one cluster share.

    ``step`` is the distance from the paragraph of the farthest word in the shingle. Where the edge itself
    cannot grow that far, the shingle only shows what its document has there, and has no place and step 0.
    """
    steps = np.arange(max(nearest, 1), farthest + 1)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                part = batch.slice(first, last - first)
                found = words(part.column(1), lower=True)
                shingle = np.zeros(max(len(found.hash) - k + 1, 0), np.uint64)
                if not len(shingle):
                    continue
                for i in range(k):
                    shingle = mix(shingle + found.hash[i : i + len(shingle)] + np.uint64(i + 1))
                bounds = rows_of(found.row, len(part))
                row = np.repeat(np.arange(len(part)), part.column(2).value_lengths().to_numpy())
                edges = part.column(2).flatten()
                cluster, at, after, room = (
                    pc.struct_field(edges, name).to_numpy(zero_copy_only=False) for name in ("cluster", "at", "after", "room")
                )
                begin = np.where(after[:, None], at[:, None] + steps - k, at[:, None] - steps)
                edge, step = np.nonzero((begin >= 0) & (begin + k <= np.diff(bounds)[row][:, None]))
                side = mix(cluster.view(np.uint64) + after.astype(np.uint64))
                key = mix(shingle[bounds[row[edge]] + begin[edge, step]] ^ side[edge])
                grows = steps[step] <= room[edge]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64)), part.column(0).take(pa.array(row[edge])), pa.array(at[edge] * grows),
                        pa.array(after[edge] & grows), pa.array((steps[step] * grows).astype(np.int32)),
                    ],
                    names=["key", "id", "at", "after", "step"],
                )

    return near


def _growth(rows: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """How many words beyond the edge ``at`` of its repeated paragraphs a document shares.

    An edge has room up to the document's next repeated paragraph. Further rounds go on only with edges that
    agree up to the end of the words compared so far, and with what stands beside the same paragraph elsewhere.
    """
    edges = places.select(
        "id", "cluster",
        F.inline(F.expr(
            "array(named_struct('at', first_word, 'after', false, 'room', before), "
            "named_struct('at', first_word + n_words, 'after', true, 'room', behind))"
        )),
    ).withColumn("grown", F.lit(0))
    kind = rows.schema["id"].dataType.simpleString()
    open_edges, done, compared, width = edges.where("room > 0"), [], 0, _CONTEXT
    same = Window.partitionBy("key")
    while True:
        # Where a cluster's paragraphs all have repeated neighbours, nothing can grow.
        sides = open_edges.select("cluster", "after").distinct()
        around = edges.join(sides, ["cluster", "after"], "left_semi")
        around = around.groupBy("id").agg(F.collect_list(F.struct("cluster", "at", "after", "room")).alias("edges"))
        near = rows.join(around, "id").select("id", "text", "edges").mapInArrow(
            _contexts(k, compared - k - _CHANGED, compared + width),
            f"key long, id {kind}, at long, after boolean, step int",
        )
        # A window shuffles the shingles once; finding shared keys first and joining them would do so twice.
        shared = near.withColumn("low", F.min("id").over(same)).withColumn("high", F.max("id").over(same))
        steps = shared.where("step > 0 and low <> high").groupBy("id", "at", "after")
        steps = steps.agg(F.sort_array(F.collect_set("step")).alias("steps"))
        reach = f"aggregate(steps, grown, (reach, step) -> if(step - {k} <= reach + {_CHANGED}, greatest(step, reach), reach))"
        grown = stored(
            open_edges.join(steps, ["id", "at", "after"]).withColumn("grown", F.expr(reach)).select(open_edges.columns),
            "growth",
        )
        free_disk(grown)
        done.append(grown)
        compared += width
        width *= 2
        open_edges = grown.where(f"grown < room and grown >= {compared - k - _CHANGED}")
        if open_edges.isEmpty():
            break
    every = reduce(DataFrame.union, done)
    return every.groupBy("id", "at", "after").agg(F.max("grown").alias("grown"))


def _repeated_paragraphs(rows: DataFrame, shingle_words: int, similarity: float, recall: float) -> DataFrame:
    """Where paragraphs stand that another document has too, and how far the next ones are."""
    kind, bands = rows.schema["id"].dataType.simpleString(), bands_for(similarity, recall)
    paragraphs = stored(
        rows.where("id is not null").mapInArrow(
            _paragraphs(shingle_words, bands),
            f"id {kind}, first_word long, n_words long, paragraph long, bands array<long>, shingles array<int>",
        ),
        "paragraphs",
    )
    clusters = _clusters(paragraphs, similarity)
    places = (
        paragraphs.select("id", "first_word", "n_words", "paragraph")
        .join(clusters.withColumnRenamed("node", "paragraph"), "paragraph", "left")
        .select("id", "first_word", "n_words", F.coalesce("component", "paragraph").alias("cluster"))
    )
    shared = places.groupBy("cluster").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    shared = shared.where("first_id <> last_id").select("cluster", "first_id")
    order = Window.partitionBy("id").orderBy("first_word")
    end = F.expr("first_word + n_words")
    no_neighbour = F.lit(2**62)
    places = (
        places.join(shared, "cluster")
        .withColumn("before", F.coalesce(F.col("first_word") - F.lag(end).over(order), no_neighbour))
        .withColumn("behind", F.coalesce(F.lead("first_word").over(order) - end, no_neighbour))
    )
    with lasting_files():
        return stored(places, "repeated-paragraphs")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
    similarity: float = 0.8, recall: float = 0.99, least_words: int = 20,
) -> DataFrame:
    """One row for each passage of a document that another document has too.

    ``first_word`` and ``n_words`` say where it stands, ``first_id`` is the smallest id of a document
    with its first repeated paragraph and ``removable`` tells whether that is another document.
    Passages of fewer than ``least_words`` words are left out, and so are texts without words and
    rows without an id.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    with passing_files(docs.sparkSession):  # paragraphs and bands take more room than the texts
        places = _repeated_paragraphs(rows, shingle_words, similarity, recall)
    free_disk(places)
    order = Window.partitionBy("id").orderBy("first_word")
    end = F.expr("first_word + n_words")
    runs = (
        places.withColumn("run", F.sum((F.col("before") > 0).cast("int")).over(order))
        .groupBy("id", "run")
        .agg(F.min("first_word").alias("low"), F.max(end).alias("high"), F.min_by("first_id", "first_word").alias("first_id"))
    )
    growth = stored(_growth(rows, places, shingle_words), "growth")
    before = growth.where("not after").select("id", F.col("at").alias("low"), F.col("grown").alias("before"))
    behind = growth.where("after").select("id", F.col("at").alias("high"), F.col("grown").alias("behind"))
    grown = runs.join(before, ["id", "low"], "left").join(behind, ["id", "high"], "left").select(
        "id", "first_id", (F.col("low") - F.coalesce("before", F.lit(0))).alias("low"),
        (F.col("high") + F.coalesce("behind", F.lit(0))).alias("high"),
    )
    # Passages that have grown together, up to a few changed words, are one.
    order = Window.partitionBy("id").orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        grown.withColumn("opens", F.coalesce(F.col("low") > reached + _CHANGED, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("opens").over(order))
        .groupBy("id", "passage")
        .agg(
            F.min("low").alias("first_word"), (F.max("high") - F.min("low")).alias("n_words"),
            F.min_by("first_id", "low").alias("first_id"),
        )
        .where(F.col("n_words") >= least_words)
        .select(
            F.col("id").alias(id_col), "first_word", "n_words", "first_id",
            (F.col("id") != F.col("first_id")).alias("removable"),
        )
    )


def _clusters(paragraphs: DataFrame, similarity: float) -> DataFrame:
    """``(node, component)`` of the paragraphs that similar ones with a MinHash in common connect."""
    band = Window.partitionBy("key")
    members = stored(
        paragraphs.select(F.explode("bands").alias("key"), F.col("paragraph").alias("node"))
        .withColumn("low", F.min("node").over(band)).withColumn("high", F.max("node").over(band))
        .where("low < high").distinct(),
        "band-members",
    )
    used = members.select(F.col("node").alias("paragraph")).distinct()
    texts = paragraphs.select("paragraph", "shingles").join(used, "paragraph", "left_semi").dropDuplicates(["paragraph"])
    texts = stored(texts, "paragraph-shingles")

    # Most bands hold copies of one passage, which the smallest and the largest of them connect.
    free_disk(texts)
    links = stored(_linked_to_ends(members, texts, similarity), "paragraph-links")
    free_disk(links)
    parts = connected_components(links, "a", "b")
    apart = (
        members.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
        .withColumn("n", F.count("*").over(band))
        .withColumn("least", F.min("part").over(band)).withColumn("most", F.max("part").over(band))
        .where("n > 3 and least < most").select("key", "node", "part")
    )
    apart = stored(apart, "bands-in-parts")
    rest = (
        in_blocks(apart.select("key", "node"), _BLOCK)
        .join(apart.select("node", "part").distinct(), "node")
        .join(texts.withColumnRenamed("paragraph", "node"), "node")
        .groupBy("key", "low", "high").applyInArrow(_joining_links(similarity), "a long, b long")
    )
    rest = stored(rest.distinct(), "paragraph-links")
    return parts if rest.isEmpty() else connected_components(links.union(rest), "a", "b")


def _linked_to_ends(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs of a band's paragraphs and its smallest or largest one."""
    pairs = members.select("node", F.explode(F.array("low", "high")).alias("end")).where("node <> end")
    pairs = pairs.select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct()
    both = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "other"), "b")
    common = F.size(F.array_intersect("one", "other"))
    return both.where(common >= similarity * F.size(F.array_union("one", "other"))).select("a", "b")


def _joining_links(similarity: float):
    """Similar pairs that connect a group's parts, as few as are needed."""

    def joining(group: pa.Table) -> pa.Table:
        node, n = group["node"].to_numpy(), len(group)
        part = np.unique(group["part"].to_numpy(), return_inverse=True)[1]
        sets = group["shingles"].combine_chunks()
        owner = np.repeat(np.arange(n), sets.value_lengths().to_numpy())
        value = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
        value, owner = np.divmod(np.unique(value * n + owner), n)
        size = np.bincount(owner, minlength=n)
        holders = np.split(owner, np.flatnonzero(np.diff(value)) + 1)
        own = np.split(value[np.argsort(owner, kind="stable")], np.cumsum(size)[:-1])
        a, b = [], []
        for i in range(n):
            if (part == part[i]).all():
                break
            common = np.bincount(np.concatenate([holders[v] for v in own[i]]), minlength=n)
            near = common >= similarity * (size + size[i] - common)
            found = np.flatnonzero(near & (part != part[i]))
            reached, first = np.unique(part[found], return_index=True)
            a.extend([node[i]] * len(first))
            b.extend(node[found[first]])
            part[np.isin(part, reached)] = part[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return joining
