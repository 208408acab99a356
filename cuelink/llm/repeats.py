"""Long passages that also stand earlier in the corpus, whatever index finds them.

A passage of ``length`` units (words or bytes) is known by its anchors: the
runs of ``gram`` units whose hash is the least of all runs in some passage.
Equal passages have equal anchors at equal places, so only anchors found twice
need a closer look.  The text around an anchor, as far as passages over it can
reach, is its cut, known by a hash.  If all cuts of an anchor are equal, the
first of them holds the first place of every passage in the others.  Different
cuts can share a passage only if they agree in half of its other units before
the anchor or after it; a cut that agrees with no other one in either is
settled by its own copies alike.  One copy of each remaining cut is taken from
the texts; the cuts of an anchor go to one shard, whose index says which
passages are equal.  An anchor with more text than a shard holds is spread over
several; the first places that their indexes find are then compared by a
fingerprint of the passage.  A unit is removed when a passage over it has an
earlier first place than its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuelink.llm.texts import keyed, raw_texts, same_row, span_hashes, text_slices, window_hashes, written


@dataclass(frozen=True)
class Passages:
    """What counts as a passage: its length, the anchors' length, and how texts become units.

    ``classes`` gets the joined units of a shard and the places where passages
    may start, and returns a number for each that only equal passages share.
    A shard is closed once it holds more than ``shard_units``.
    """

    length: int
    gram: int
    units: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    classes: Callable[[np.ndarray, np.ndarray], np.ndarray]
    within_document: bool
    shard_units: int = 1 << 20


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(units: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the anchors of one text; none if it is shorter than a passage."""
    if len(units) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = window_hashes(units.astype(np.uint64) + np.uint64(1), gram)
    width = length - gram + 1
    least = _slide(runs, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), width, np.maximum) == runs)
    return chosen, runs[chosen]


def _anchor_table(docs: DataFrame, p: Passages) -> DataFrame:
    """(doc_id, text_key, anchor, cut_key, sides, start, size) of every anchor and the cut around it.

    ``sides`` holds two short hashes, of what comes before and after the anchor as far as half of a
    passage's other units; 0 where the text ends before that.
    """
    half = (p.length - p.gram + 1) // 2

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            units, bounds = p.units(raw_texts(batch))
            found = [anchors(units[a:b], p.length, p.gram) for a, b in zip(bounds[:-1], bounds[1:])]
            text = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            low, high = np.asarray(bounds[:-1])[text], np.asarray(bounds[1:])[text]
            at = np.concatenate([f[0] for f in found]) + low
            start, end = np.maximum(low, at + p.gram - p.length), np.minimum(high, at + p.length)
            before = np.where(at - half >= low, span_hashes(units, np.maximum(low, at - half), at), 0) >> np.uint64(32)
            after = at + p.gram
            after = np.where(after + half <= high, span_hashes(units, after, np.minimum(high, after + half)), 0) >> np.uint64(32)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                pa.array(np.concatenate([f[1] for f in found]).view(np.int64)),
                pa.array(span_hashes(units, start, end).view(np.int64)), pa.array((before << np.uint64(32) | after).view(np.int64)),
                pa.array((start - low).astype(np.int32)), pa.array((end - start).astype(np.int32)),
            ], ["doc_id", "text_key", "anchor", "cut_key", "sides", "start", "size"])

    return _ordered(docs).mapInArrow(
        read, "doc_id bigint, text_key bigint, anchor bigint, cut_key bigint, sides bigint, start int, size int")


def _ordered(docs: DataFrame) -> DataFrame:
    """Rows with a null id come after all others."""
    return keyed(docs).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)))


def _cuts(docs: DataFrame, wanted: DataFrame, p: Passages) -> DataFrame:
    """(anchor, cut, cut_key, doc_id, start, spread, part): the units of each wanted cut."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            units, bounds = p.units(raw_texts(batch))
            lists = batch.column("cuts")
            rows = pa.array(np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()))
            own = lists.flatten()
            start, size = own.field("start").to_numpy(), own.field("size").to_numpy()
            begin = np.asarray(bounds[:-1])[rows.to_numpy()] + start
            cuts = pa.array([units[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + size).tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([
                own.field("anchor"), cuts, own.field("cut_key"), batch.column("doc_id").take(rows),
                own.field("start"), own.field("spread"), own.field("part"),
            ], ["anchor", "cut", "cut_key", "doc_id", "start", "spread", "part"])

    by_text = wanted.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("anchor", "cut_key", "start", "size", "spread", "part")).alias("cuts"))
    texts = _ordered(docs)
    return texts.join(by_text, same_row(texts, by_text)).select(texts["doc_id"], "text", "cuts").mapInArrow(
        cut, "anchor bigint, cut binary, cut_key bigint, doc_id bigint, start int, spread boolean, part bigint")


def _different_cuts(cuts: DataFrame) -> DataFrame:
    """(anchor, cut_key, doc_id, start, text_key, size, close): the first place of each different cut.

    ``close`` tells whether another cut of the anchor has the same side; cuts that are neither close nor repeated are left out.
    """
    one = written(cuts.groupBy("anchor", "cut_key").agg(
        F.min(F.struct("doc_id", "start", "text_key", "size", "sides")).alias("f"), F.count(F.lit(1)).alias("n")
    ).select("anchor", "cut_key", "f.*", "n"))
    before, after = F.shiftrightunsigned("sides", 32), F.col("sides").bitwiseAND((1 << 32) - 1)
    sides = one.select("anchor", "cut_key", F.explode(F.array(
        F.when(before != 0, F.xxhash64("anchor", before)), F.when(after != 0, F.xxhash64("anchor", -after)))).alias("side")).where("side is not null")
    shared = sides.groupBy("side").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("side")
    close = sides.join(shared, "side").select("anchor", "cut_key").distinct().withColumn("close", F.lit(True))
    return written(one.join(close, ["anchor", "cut_key"], "left").where("close or n > 1").select(
        "anchor", "cut_key", "doc_id", "start", "text_key", "size", F.coalesce("close", F.lit(False)).alias("close")))


def _first_places(docs: DataFrame, cuts: DataFrame, p: Passages) -> DataFrame:
    """(anchor, cut_key, runs): for the passages of a cut, by their start in it, the first place of an equal one.

    A run holds passages at neighbouring starts whose first places are neighbours too.
    A cut of an anchor that is spread over shards may have several rows, and
    of the first places they give for a passage the least is the true one.
    """
    kind = p.units([b""])[0].dtype

    def index(rows: list[tuple]) -> pa.RecordBatch:
        texts = [np.frombuffer(r[1], kind) for r in rows]
        sizes = np.array([len(t) for t in texts])
        begin = np.cumsum(sizes) - sizes
        n_passages = np.maximum(0, sizes - p.length + 1)
        which = np.repeat(np.arange(len(rows)), n_passages)
        inner = np.arange(len(which)) - np.repeat(np.cumsum(n_passages) - n_passages, n_passages)
        joined = np.concatenate(texts)
        # Each passage is looked up under its least run alone, not under every anchor inside it.
        least = _slide(window_hashes(joined.astype(np.uint64) + np.uint64(1), p.gram), p.length - p.gram + 1, np.minimum)
        own = np.flatnonzero(least[begin[which] + inner].view(np.int64) == np.array([r[0] for r in rows], np.int64)[which])
        which, inner = which[own], inner[own]
        number = p.classes(joined, begin[which] + inner)
        doc = np.array([r[3] for r in rows], np.int64)[which]
        start = np.array([r[4] for r in rows], np.int64)[which] + inner
        order = np.lexsort((start, doc, number))
        first = np.flatnonzero(np.diff(number[order], prepend=-1))
        owner = np.empty(len(which), np.int64)
        owner[order] = np.repeat(order[first], np.diff(first, append=len(order)))
        first_doc, first_start = doc[owner], start[owner]
        new = np.flatnonzero(
            (np.diff(which, prepend=-1) != 0) | (np.diff(inner, prepend=-2) != 1) | (np.diff(first_doc, prepend=-1) != 0) | (np.diff(first_start, prepend=-2) != 1)
        )
        last = np.append(new[1:], len(which)) - 1
        runs: list[list] = [[] for _ in rows]
        for w, a, b, d, s in zip(*(x.tolist() for x in (which[new], inner[new], inner[last], first_doc[new], first_start[new]))):
            runs[w].append({"low": a, "high": b, "doc": d, "at": s})
        # Passages without an equal one in an earlier document of this shard may have one in another shard.
        unsure: list[list] = [[] for _ in rows]
        spread = np.array([r[5] for r in rows], bool)
        for k in np.flatnonzero(spread[which] & (first_doc == doc)).tolist():
            w, i = int(which[k]), int(inner[k])
            mark = hashlib.blake2b(texts[w][i : i + p.length].tobytes(), digest_size=16).digest()
            unsure[w].append({"low": i, "mark": mark, "doc": int(first_doc[k]), "at": int(first_start[k])})
        return pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64()),
            pa.array(runs, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32()), ("doc", pa.int64()), ("at", pa.int32())]))),
            pa.array(unsure, pa.list_(pa.struct([("low", pa.int32()), ("mark", pa.binary()), ("doc", pa.int64()), ("at", pa.int32())]))),
        ], ["anchor", "cut_key", "runs", "unsure"])

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (row[0], row[2]) == (held[-1][0], held[-1][2]):
                    continue  # from a repeated row
                if size > p.shard_units and (row[5] or row[0] != held[-1][0]):
                    yield index(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[1]) // kind.itemsize
        if held:
            yield index(held)

    different = _different_cuts(cuts)
    one = different.where("close")
    run = F.struct(F.lit(0).alias("low"), (F.col("size") - p.length).alias("high"), F.col("doc_id").alias("doc"), F.col("start").alias("at"))
    alone = different.where("not close").select("anchor", "cut_key", F.array(run).alias("runs"))
    # At most one row for every full shard of text.
    large = written(one.groupBy("anchor").agg(F.sum("size").alias("size")).where(F.col("size") > p.shard_units).select(
        "anchor", F.ceil(F.col("size") / p.shard_units).alias("parts")))
    one = one.join(F.broadcast(large), "anchor", "left").select(
        "anchor", "cut_key", "doc_id", "start", "text_key", "size", F.col("parts").isNotNull().alias("spread"),
        F.coalesce(F.pmod("cut_key", "parts"), F.lit(0)).alias("part"))
    # An explicit number keeps small partitions apart: the search costs far more than its input's size suggests.
    tasks = int(cuts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = _cuts(docs, one, p).repartition(tasks, "anchor", "part").sortWithinPartitions("anchor", "part", "cut_key").drop("part").mapInArrow(
        shards, "anchor bigint, cut_key bigint, runs array<struct<low:int,high:int,doc:bigint,at:int>>, "
        "unsure array<struct<low:int,mark:binary,doc:bigint,at:int>>")
    if not large.take(1):
        return found.drop("unsure").unionByName(alone)
    found = written(found)
    unsure = found.select("anchor", "cut_key", F.explode("unsure").alias("u")).select("anchor", "cut_key", "u.*")
    first = unsure.groupBy("anchor", "mark").agg(F.min(F.struct("doc", "at")).alias("f"), F.max(F.struct("doc", "at")).alias("l"))
    first = first.where(F.col("f") != F.col("l")).select("anchor", "mark", "f")
    moved = unsure.join(first, ["anchor", "mark"]).where(F.struct("doc", "at") != F.col("f"))
    return found.drop("unsure").unionByName(alone).unionByName(moved.groupBy("anchor", "cut_key").agg(
        F.collect_list(F.struct("low", F.col("low").alias("high"), "f.doc", "f.at")).alias("runs")))


def repeated_spans(docs: DataFrame, p: Passages) -> DataFrame:
    """(doc_id, text_key, lows, highs): the spans of units under passages that have an earlier equal one."""
    place = F.struct("doc_id", "start")
    found = written(_anchor_table(docs, p))
    twice = written(found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("first"), (F.min("cut_key") != F.max("cut_key")).alias("varied")
    ).where("n > 1").select("anchor", "first", "varied"))
    found = written(found.join(twice, "anchor"))
    earlier = F.col("first") < place if p.within_document else F.col("first.doc_id") < F.col("doc_id")
    whole = found.where(~F.col("varied") & earlier).select(
        "doc_id", "text_key", F.col("start").alias("low"), (F.col("start") + F.col("size")).alias("high"))

    cuts = found.where("varied").drop("first", "varied")
    runs = cuts.join(_first_places(docs, cuts, p), ["anchor", "cut_key"]).select("doc_id", "text_key", "start", F.explode("runs").alias("r"))
    earlier = F.col("r.doc") < F.col("doc_id")
    if p.within_document:
        earlier = earlier | ((F.col("r.doc") == F.col("doc_id")) & (F.col("r.at") < F.col("start") + F.col("r.low")))
    spans = runs.where(earlier).select(
        "doc_id", "text_key", (F.col("start") + F.col("r.low")).alias("low"), (F.col("start") + F.col("r.high") + p.length).alias("high"))
    return spans.unionByName(whole).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("low", "high")).alias("s")).select(
        "doc_id", "text_key", F.col("s.low").alias("lows"), F.col("s.high").alias("highs"))


def with_spans(docs: DataFrame, p: Passages) -> DataFrame:
    """(doc_id, text, lows, highs) of every row; the lists are null where nothing repeats."""
    texts, spans = _ordered(docs), repeated_spans(docs, p)
    return texts.join(spans, same_row(texts, spans), "left").select(
        F.when(texts["doc_id"] != (1 << 63) - 1, texts["doc_id"]).alias("doc_id"), "text", "lows", "highs")


def removed_flags(size: int, lows: list[int] | None, highs: list[int] | None) -> np.ndarray:
    """Which of a text's units lie in one of the spans."""
    change = np.zeros(size + 1, np.int32)
    if lows:
        np.add.at(change, lows, 1)
        np.add.at(change, highs, -1)
    return np.cumsum(change[:-1]) > 0


def suffix_order(units: np.ndarray, depth: int, packed: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(order, group, width): suffixes by their first ``depth`` units at least.

    ``group`` numbers the suffixes, in order, by their first ``width`` units,
    as known before the last doubling.  The first ``packed`` units are compared
    as one number.

    Positions past the end count as less than any unit.
    """
    n = len(units)
    first = units.astype(np.uint64) + np.uint64(1)
    if packed > 1:
        padded = np.concatenate([first, np.zeros(packed - 1, np.uint64)])
        first = np.zeros(n, np.uint64)
        for k in range(packed):
            first = first << np.uint64(64 // packed) | padded[k : k + n]
    order = np.argsort(first, kind="stable")
    new = np.ones(n, bool)  # where a suffix differs from the one before it
    new[1:] = first[order[1:]] != first[order[:-1]]
    rank = np.zeros(2 * max(depth, packed) + n, np.int64)  # 0 past the end
    rank[order] = 1 + np.maximum.accumulate(np.where(new, np.arange(n), 0))
    width = packed
    while width < depth:
        if 2 * width >= depth:
            group = np.empty(n, np.int64)
            group[order] = np.cumsum(new) - 1
        # A suffix that differs from both neighbours has its final place.
        several = np.flatnonzero(~(new & np.append(new[1:], True)))
        suffixes = order[several]
        key = rank[suffixes] << 32 | rank[suffixes + width]
        by = np.argsort(key, kind="stable")
        order[several], key = suffixes[by], key[by]
        new[several[1:]] = key[1:] != key[:-1]
        rank[order[several]] = 1 + np.maximum.accumulate(np.where(new[several], several, 0))
        width *= 2
    return order, group, width // 2
