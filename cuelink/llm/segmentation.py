"""Sampled subword segmentations, and their decoding.

A SentencePiece vocabulary gives the pieces; a piece of rank r has a weight of
1 / (r + 10).  All ways to cut a text into pieces form a lattice, and each has
a probability in proportion to the product of its weights.  Every text gets
its ``k`` segmentations of highest Gumbel-perturbed log-probability, which is
a sample without replacement.  The search is best-first: the best segmentation
of the whole lattice is drawn from its root; what remains is the set of
branches that leave it, each bounded by a perturbed maximum of its own, and
the branch with the highest bound is opened next.  Random numbers come from
the row's id and text, so a row is always cut alike.

Pieces stay within a unit: a word with its leading space, a space, or a line
end.  Words over 64 characters are cut into units of 64.  Characters without a
piece are spelled as byte pieces, so decoding restores every text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuelink.llm.texts import keyed, mixed, raw_texts, text_slices

SPACE = "▁"
OWN_SPACE = "\udc81"  # stands for the space mark where the text itself holds it
UNITS = re.compile(f"{SPACE}?[^{SPACE}\n]{{1,64}}|{SPACE}|\n")
MAX_EDGES = 2_000_000  # lattice edges kept for reuse, about 50 MB
LETTER_BITS = 21
TILT = 30.0  # per character; cancels out, keeps products within floating range


class Vocabulary:
    """The pieces of a SentencePiece model file."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        size = loaded.get_piece_size()
        # The trie of all pieces: (state, letter) keys in order, the state each
        # leads to, and per state the piece that ends there and its weight.
        moves: dict[tuple[int, int], int] = {}
        ends: dict[int, tuple[int, float]] = {}
        for i in range(size):
            piece = loaded.id_to_piece(i)
            if loaded.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif loaded.is_control(i) or loaded.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                state = 0
                for letter in piece:
                    state = moves.setdefault((state, ord(letter)), len(moves) + 1)
                ends[state] = (i, TILT ** len(piece) / (i + 10))
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        self.rare = TILT / (size * 10)
        self.keys = np.array([state << LETTER_BITS | letter for state, letter in moves], np.int64)
        order = np.argsort(self.keys)
        self.keys, self.next = self.keys[order], np.array(list(moves.values()), np.int64)[order]
        self.piece_at = np.full(len(moves) + 1, -1, np.int64)
        self.weight_at = np.zeros(len(moves) + 1)
        for state, (i, weight) in ends.items():
            self.piece_at[state], self.weight_at[state] = i, weight

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a segmentation; the space put before every text is taken off again."""
        table = self.bytes_of
        return b"".join([table[i] for i in ids])[1:].decode()


def _uniform(counters: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit counters."""
    return ((mixed(mixed(counters)) >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


class Lattices:
    """The lattices of units seen so far, as arrays of edges ordered by their start node.

    An edge holds its share of its node's probability mass: the mass of all
    ways to go on over it, divided by that of all ways from the node.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.start: dict[str, int] = {}
        self.upto, self.share = np.zeros(0), np.zeros(0)
        self.target, self.piece = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.is_end, self.longest = np.zeros(0, bool), np.zeros(0, np.int32)

    def add(self, units: list[str]) -> None:
        """Build the lattices of new, distinct units."""
        if not units:
            return
        letters = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.array([len(u) for u in units])
        after = np.repeat(np.cumsum(sizes), sizes)
        start, length, piece, weight = self._edges(letters, after)
        # A unit of n letters has n + 1 nodes.
        shift = np.repeat(np.arange(len(units)), sizes)
        node = start + shift[start]
        mass = np.zeros(len(letters) + len(units))
        mass[np.cumsum(sizes + 1) - 1] = 1.0
        first = np.flatnonzero(np.diff(start, prepend=-1))
        share = self._masses(mass, node, node + length, weight, after[start] - start)
        passed = np.cumsum(share)
        passed -= np.repeat(passed[first] - share[first], np.diff(first, append=len(start)))
        passed[np.append(first[1:], len(start)) - 1] = 1.0
        base = len(self.is_end)
        self.start.update(zip(units, (base + np.cumsum(sizes + 1) - sizes - 1).tolist()))
        longest = np.zeros(len(mass), np.int32)
        longest[node[first]] = len(self.upto) + first
        self.longest = np.append(self.longest, longest)
        self.upto = np.append(self.upto, base + node + passed)
        self.share = np.append(self.share, share)
        self.target = np.append(self.target, (base + node + length).astype(np.int32))
        self.piece = np.append(self.piece, piece.astype(np.int32))
        is_end = np.zeros(len(mass), bool)
        is_end[np.cumsum(sizes + 1) - 1] = True
        self.is_end = np.append(self.is_end, is_end)

    def _edges(self, letters: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
        """(start, length, piece, weight) of every piece in the units, by start, longest first; a letter without one gets a spelled edge."""
        v = self.vocabulary
        at, state = np.arange(len(letters)), np.zeros(len(letters), np.int64)
        found, depth = [], 0
        while len(at):
            key = state << LETTER_BITS | letters[at + depth]
            move = np.minimum(np.searchsorted(v.keys, key), len(v.keys) - 1)
            hit = v.keys[move] == key
            at, state, depth = at[hit], v.next[move[hit]], depth + 1
            whole = v.piece_at[state] >= 0
            found.append((at[whole], np.full(whole.sum(), depth), v.piece_at[state[whole]], v.weight_at[state[whole]]))
            if depth == 1:
                bare = np.ones(len(letters), bool)
                bare[at[whole]] = False
                bare = np.flatnonzero(bare)
                found.append((bare, np.ones(len(bare), np.int64), -1 - letters[bare], np.full(len(bare), v.rare)))
            inside = at + depth < after[at]
            at, state = at[inside], state[inside]
        start, length, piece, weight = (np.concatenate(c) for c in zip(*found[::-1]))
        order = np.argsort(start, kind="stable")
        return start[order], length[order], piece[order], weight[order]

    @staticmethod
    def _masses(mass: np.ndarray, node: np.ndarray, target: np.ndarray, weight: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Each edge's share of its node's mass, from the units' last letters backwards."""
        order = np.argsort(left.astype(np.int16), kind="stable")
        bounds = np.searchsorted(left[order], np.arange(1, left.max() + 2))
        share = np.empty(len(node))
        for low, high in zip(bounds[:-1], bounds[1:]):
            edges = order[low:high]
            here = node[edges]
            ways = weight[edges] * mass[target[edges]]
            begin = np.flatnonzero(np.diff(here, prepend=-1))
            mass[here[begin]] = np.add.reduceat(ways, begin)
            share[edges] = ways / mass[here]
        return share

    def walk(self, starts: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One random path from each start node: all edges in order, and where each path begins."""
        active, node = np.arange(len(starts)), starts.copy()
        steps, lengths = [], np.zeros(len(starts), np.int64)
        while len(active):
            draw = _uniform(seeds[active] + np.uint64(len(steps)))
            edge = self.longest[node].astype(np.int64)
            other = np.flatnonzero(draw >= self.share[edge])
            edge[other] = np.searchsorted(self.upto, node[other] + draw[other], "right")
            steps.append((active, edge))
            lengths[active] += 1
            node = self.target[edge]
            going = ~self.is_end[node]
            active, node = active[going], node[going]
        begin = np.concatenate([[0], np.cumsum(lengths)])
        out = np.empty(begin[-1], np.int64)
        for k, (which, edge) in enumerate(steps):
            out[begin[which] + k] = edge
        return out, begin

    def bounds(self, path: np.ndarray, since: int, top: float, seed: int) -> np.ndarray:
        """For every step of a path from ``since`` on the perturbed maximum of the branches that leave it there."""
        share = self.share[path]
        before = np.cumsum(np.log(share))
        before = np.concatenate([[0.0], before[:-1]])
        with np.errstate(divide="ignore"):
            rest = before + np.log(np.maximum(0.0, 1 - share))
        noise = -np.log(-np.log(_uniform(np.uint64(seed) + np.arange(len(path), dtype=np.uint64))))
        out = -np.logaddexp(-top, -(rest + noise))
        out[:since] = -np.inf
        return out


def _top_k(lattices: Lattices, rounds: list, first: int, last: int, seed: int, k: int) -> list[tuple]:
    """The k best (path, log-probability, log of its inclusion probability) of a text with units first to last."""

    def fresh(r: int, unit: int) -> np.ndarray:
        edges, begin = rounds[r]
        return edges[begin[unit] : begin[last]]

    def noise(n: int) -> np.ndarray:
        return _uniform(np.uint64(seed) + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x51ED27))

    draws = noise(64 * (k + 1))
    top = float(-np.log(-np.log(draws[0])))
    paths = [fresh(0, first)]
    open_branches = [lattices.bounds(paths[0], 0, top, seed ^ 1)]
    again: list[tuple[float, int, int, list[int]]] = []  # what is left of branches opened before
    used: dict[tuple[int, int], list[int]] = {}
    limit = -np.inf
    for r in range(1, k + 1):
        best = [(b.max(), j, int(b.argmax())) for j, b in enumerate(open_branches) if len(b)]
        best += [(g, j, t) for g, j, t, _ in again]
        limit, j, t = max(best, default=(-np.inf, 0, 0))
        if r == k or limit == -np.inf:
            break
        again = [x for x in again if (x[1], x[2]) != (j, t)]
        open_branches[j][t] = -np.inf
        path = paths[j]
        taken = used.setdefault((j, t), [int(path[t])])
        node = int(np.ceil(lattices.upto[path[t]])) - 1
        low, high = np.searchsorted(lattices.upto, [node, node + 1], "right")
        others = np.array([e for e in range(low, high) if e not in taken])
        weight = np.cumsum(lattices.share[others])
        edge = int(others[min(np.searchsorted(weight, draws[64 * r] * weight[-1]), len(others) - 1)])
        taken.append(edge)
        before = float(np.log(lattices.share[path[:t]]).sum())
        left = float(weight[-1] - lattices.share[edge])
        if len(others) > 1 and left > 0:
            g = before + np.log(left) - np.log(-np.log(draws[64 * r + 1]))
            again.append((float(-np.logaddexp(-limit, -g)), j, t, taken))
        unit = first + int(lattices.is_end[lattices.target[path[:t]]].sum())
        pieces = [edge]
        while not lattices.is_end[lattices.target[pieces[-1]]]:
            u = mixed(np.array([seed + 977 * r + len(pieces)], np.uint64))
            pieces.append(int(np.searchsorted(lattices.upto, lattices.target[pieces[-1]] + _uniform(u)[0], "right")))
        paths.append(np.concatenate([path[:t], pieces, fresh(r, unit + 1)]))
        open_branches.append(lattices.bounds(paths[-1], t + 1, limit, seed ^ (r + 1)))
    out = []
    for path in paths:
        log_p = float(np.log(lattices.share[path]).sum())
        gap = log_p - limit
        included = 0.0 if limit == -np.inf else gap if gap < -30 else float(np.log(-np.expm1(-np.exp(min(gap, 700.0)))))
        out.append((path, log_p, included))
    return out


def _pieces(lattices: Lattices, path: np.ndarray) -> np.ndarray:
    """Piece ids of a path; a character without a piece becomes the pieces of its bytes."""
    ids = lattices.piece[path]
    spelled = np.flatnonzero(ids < 0)
    if len(spelled):
        by_byte = lattices.vocabulary.byte_ids
        parts, done = [], 0
        for at in spelled.tolist():
            letter = chr(-1 - int(ids[at]))
            letter = SPACE if letter == OWN_SPACE else letter
            parts += [ids[done:at], [by_byte[b] for b in letter.encode()]]
            done = at + 1
        ids = np.concatenate([*parts, ids[done:]])
    return ids.astype(np.int32)


def sample_segmentations(docs: DataFrame, model: bytes, k: int = 2) -> DataFrame:
    """(doc_id, sample, ids, log_prob, log_inclusion, restored): up to ``k`` rows per document.

    Samples are numbered from 1 in falling order of their perturbed
    log-probability and all differ; a text with fewer than ``k`` segmentations
    gives them all.  A null or empty text has one, without pieces.
    ``restored`` tells whether the pieces decode to the text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(Vocabulary(sent.value))
        decode = lattices.vocabulary.decode
        for batch in text_slices(batches, limit=1 << 20):
            if len(lattices.upto) > MAX_EDGES:
                lattices.clear()
            texts = [t.decode() for t in raw_texts(batch)]
            units, bounds = [], [0]
            for text in texts:
                marked = (SPACE + text.replace(SPACE, OWN_SPACE).replace(" ", SPACE)) if text else ""
                units += UNITS.findall(marked)
                bounds.append(len(units))
            known = lattices.start
            lattices.add([u for u in dict.fromkeys(units) if u not in known])
            ids = batch.column("doc_id").to_pylist()
            seeds = mixed(np.array([(i or 0) & (1 << 64) - 1 for i in ids], np.uint64) ^ batch.column("text_key").to_numpy().view(np.uint64))
            nodes = np.array([known[u] for u in units], np.int64)
            by_unit = np.repeat(seeds, np.diff(bounds)) + np.arange(len(nodes), dtype=np.uint64) * np.uint64(1 << 20)
            by_unit -= np.repeat(np.array(bounds[:-1], np.uint64), np.diff(bounds)) * np.uint64(1 << 20)
            rounds = [lattices.walk(nodes, mixed(by_unit + np.uint64(r << 10))) for r in range(k)]
            rows: tuple[list, ...] = ([], [], [], [], [], [])
            for n, text in enumerate(texts):
                if text:
                    best = _top_k(lattices, rounds, bounds[n], bounds[n + 1], int(seeds[n] >> np.uint64(2)), k)
                else:
                    best = [(nodes[:0], 0.0, 0.0)]
                for s, (path, log_p, included) in enumerate(best):
                    pieces = _pieces(lattices, path)
                    for column, value in zip(rows, (ids[n], s + 1, pieces, log_p, included, decode(pieces.tolist()) == text)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([
                pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int32()), _lists(rows[2]),
                pa.array(rows[3], pa.float64()), pa.array(rows[4], pa.float64()), pa.array(rows[5], pa.bool_()),
            ], ["doc_id", "sample", "ids", "log_prob", "log_inclusion", "restored"])

    return keyed(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        segment, "doc_id bigint, sample int, ids array<int>, log_prob double, log_inclusion double, restored boolean"
    )


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))
