"""Words that are one letter away from a far more frequent word, grouped under it.

The vocabulary is a minimised acceptor.  Composed with a transducer that makes
exactly one edit, and with the acceptor again, it accepts the pairs of words
that one inserted, deleted or replaced letter tells apart.  The edit lies in
the first or in the second half of a word, so such words share the other half:
each shared half is an initial state of the composition, and Spark deals the
words to tasks by it.  Words are read backwards where the second half is shared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuelink.llm.texts import mixed, stored

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10  # how much more frequent a word's form must be
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FIRST_HEAD = 0x110000  # above every code point


def vocabulary(docs: DataFrame) -> DataFrame:
    """(word, n): runs of at least seven Latin letters, A-Z in lower case, that occur twice or more."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{MIN_LENGTH},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).select(F.translate("run", _UPPER, _LOWER).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


def _expand(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(i, first[i] + 0), (i, first[i] + 1) ... up to count[i] entries for every i."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - (np.cumsum(count) - count)[owner] + first[owner]


class Acceptor:
    """The minimised automaton of sorted distinct sequences; a path's skips add up to its sequence's place.

    States are numbered; the arcs of state s are ``first[s]`` up to
    ``first[s] + arcs[s]``, by label.
    """

    def __init__(self, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depths: np.ndarray):
        n = len(sizes)
        node = np.zeros(n, np.int64)  # each sequence's node at the current depth
        same = np.arange(n) > 0  # equals the sequence before it up to there
        initial = np.zeros(n, np.int64)
        parent, label, place, levels = [np.array([-1])], [np.array([0])], [np.array([0])], [0, 1]
        final = []
        for depth in range(int(sizes.max(initial=0))):
            initial[depths == depth] = node[depths == depth]
            final.append(node[sizes == depth])
            live = np.flatnonzero(sizes > depth)
            here = letters[starts[live] + depth]
            before = live - 1
            same[live] &= (sizes[before] > depth) & (letters[np.minimum(starts[before] + depth, len(letters) - 1)] == here)
            new = ~same[live]
            parent.append(node[live[new]])
            label.append(here[new])
            place.append(live[new])
            node[live] = levels[-1] - 1 + np.cumsum(new)
            levels.append(levels[-1] + int(new.sum()))
        final.append(node[sizes == sizes.max(initial=0)])
        parent, label, place = (np.concatenate(a).astype(np.int64) for a in (parent, label, place))
        ends = np.zeros(len(parent), bool)
        ends[np.concatenate(final)] = True

        # Nodes with the same continuations are one state.
        language = ends.astype(np.uint64)
        for a, b in zip(levels[-2:0:-1], levels[:1:-1]):
            language[a:b] = mixed(language[a:b] + np.uint64(1))
            np.add.at(language, parent[a:b], mixed(language[a:b] ^ mixed(label[a:b].astype(np.uint64) + np.uint64(2))))
        language[0] = mixed(language[:1] + np.uint64(1))[0]
        _, sample, state = np.unique(language, return_index=True, return_inverse=True)
        chosen = np.zeros(len(parent), bool)
        chosen[sample] = True
        arcs = np.flatnonzero(chosen[parent] & (parent >= 0))
        arcs = arcs[np.lexsort((label[arcs], state[parent[arcs]]))]
        self.final = ends[sample]
        self.label, self.to = label[arcs], state[arcs]
        self.skip = place[arcs] - place[parent[arcs]]
        self.arcs = np.bincount(state[parent[arcs]], minlength=len(sample))
        self.first = np.cumsum(self.arcs) - self.arcs
        self._width = int(label.max(initial=0)) + 1
        self._keys = state[parent[arcs]] * self._width + self.label
        nodes = np.unique(initial)
        self.initial, self.place = state[nodes], place[nodes]

    def arc(self, states: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arcs of ``states`` by ``labels``, and which of them exist."""
        keys = states * self._width + labels
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return at, self._keys[at] == keys


def one_edit_pairs(a: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of sequences that leave one initial state and differ by exactly one edit.

    Walks the composition of acceptor, one-edit transducer and acceptor, all
    initial states side by side.  Before the edit both copies are in one state.
    """
    found = [np.zeros((2, 0), np.int64)]
    state, place = a.initial, a.place
    s = t = x = y = state[:0]  # after the edit: the states and places of both copies
    while len(state) or len(s):
        pair, arc = _expand(a.first[s], a.arcs[s])
        other, exists = a.arc(t[pair], a.label[arc])
        pair, arc, other = pair[exists], arc[exists], other[exists]
        s, t, x, y = a.to[arc], a.to[other], x[pair] + a.skip[arc], y[pair] + a.skip[other]

        of, arc = _expand(a.first[state], a.arcs[state])
        to, at = a.to[arc], place[of] + a.skip[arc]
        # The edit inserts the arc's letter, or replaces it by that of a later arc.
        left, right = _expand(np.arange(len(arc)) + 1, (a.first + a.arcs)[state[of]] - arc - 1)
        s, t = np.concatenate([s, to, to[left]]), np.concatenate([t, state[of], to[right]])
        x, y = np.concatenate([x, at, at[left]]), np.concatenate([y, place[of], at[right]])
        both = a.final[s] & a.final[t]
        found.append(np.stack([x[both], y[both]]))
        state, place = to, at
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    return pairs[0], pairs[1]


def _shard_pairs(shard: pa.Table) -> pa.RecordBatch:
    """The near pairs among the words of whole groups, sorted by (backwards, shared, word)."""
    words = shard.column("word").combine_chunks()
    backwards, shared = (shard.column(c).to_numpy().astype(np.int64) for c in ("backwards", "shared"))
    head = np.cumsum(np.diff(backwards, prepend=-1).astype(bool) | np.diff(shared, prepend=-1).astype(bool)) + _FIRST_HEAD
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
    # One leading symbol keeps the words of different kinds of groups apart.
    starts = np.cumsum(sizes + 1) - sizes - 1
    letters = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
    letters[starts] = head
    inside = np.ones(len(letters), bool)
    inside[starts] = False
    letters[inside] = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    x, y = one_edit_pairs(Acceptor(letters, starts, sizes + 1, shared + 1))

    # Each pair counts in one group only: that of half the shorter word, and
    # the backward one only if the first halves differ.
    least = np.minimum(sizes[x], sizes[y])
    half = np.where(backwards[x] == 1, least - least // 2, least // 2)
    keep = np.flatnonzero(shared[x] == half)
    x, y, half = x[keep], y[keep], (least // 2)[keep]
    unsure = np.flatnonzero((backwards[x] == 1) & (sizes[x] != sizes[y]))
    keep = np.ones(len(x), bool)
    for i, one, other, k in zip(unsure.tolist(), words.take(x[unsure]).to_pylist(), words.take(y[unsure]).to_pylist(), half[unsure].tolist()):
        keep[i] = one[-k:] != other[-k:]
    x, y = x[keep], y[keep]
    forward = pc.if_else(pa.array(backwards == 1), pc.utf8_reverse(words), words)
    n = shard.column("n").combine_chunks()
    return pa.RecordBatch.from_arrays([forward.take(x), n.take(x), forward.take(y), n.take(y)], ["a", "a_n", "b", "b_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): every pair of ``words`` (distinct word, n) that differs by one code point, once."""
    size = F.char_length("word")
    # A word meets words of its own length or longer in its half, and shorter ones in theirs.
    halves = F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2)))
    ends = F.array_distinct(F.array(size - F.floor(size / 2), size - 1 - F.floor((size - 1) / 2)))
    dealt = words.select("word", "n", F.explode(halves).alias("shared"), F.lit(0).alias("backwards")).union(
        words.select(F.reverse("word"), "n", F.explode(ends).alias("shared"), F.lit(1))
    ).withColumn("shared", F.col("shared").cast("int"))
    dealt = dealt.withColumn("half", F.substring("word", F.lit(1), F.col("shared")))

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            # Whole groups go on; the last one may continue in the next batch.
            keys = [batch.column(c) for c in ("backwards", "shared", "half")]
            last = np.ones(batch.num_rows, bool)
            for key in keys:
                last &= pc.equal(key, key[batch.num_rows - 1]).to_numpy(zero_copy_only=False)
            cut = int(np.argmax(last))
            if kept and cut == 0 and _same_group(kept[-1], batch):
                kept.append(batch)
                continue
            yield _shard_pairs(pa.Table.from_batches([*kept, batch.slice(0, cut)]))
            kept = [batch.slice(cut)]
        if kept:
            yield _shard_pairs(pa.Table.from_batches(kept))

    ordered = dealt.repartition("backwards", "shared", "half").sortWithinPartitions("backwards", "shared", "word")
    return ordered.mapInArrow(pairs, "a string, a_n bigint, b string, b_n bigint")


def _same_group(one: pa.RecordBatch, other: pa.RecordBatch) -> bool:
    return all(one.column(c)[-1:] == other.column(c)[:1] for c in ("backwards", "shared", "half"))


def _roots(links: DataFrame) -> DataFrame:
    """(word, root) from (word, form): forms grow tenfold at each step, so a few doublings reach every root."""
    roots = stored(links.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = step.drop("moved")
        if not step.where("moved").take(1):
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts' vocabulary.

    Words are runs of at least seven Latin letters that occur twice or more,
    over all rows, repeated ones included; null and empty texts have none.  A word's
    form is the most frequent word one inserted, deleted or replaced letter
    away (the least of several), if at least ten times as frequent.  Following
    forms leads to the root; a word without a form is its own.
    """
    words = stored(vocabulary(docs))
    pairs = near_words(words)
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    best = pairs.select(F.inline(both)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    known = stored(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
    ))
    roots = _roots(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
