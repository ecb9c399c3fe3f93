"""Distinct sampled segmentations of a text into SentencePiece pieces.

All ways to cut a text into pieces of a vocabulary form a lattice, and the pieces' log
probabilities give every segmentation its own.  Sampling without replacement perturbs these
with Gumbel noise and keeps the largest: a best-first search follows the segmentation with
the highest perturbed value and leaves behind, at every piece of it, the unexplored branch
with that branch's own highest value.  The next segmentation starts from the best branch.

Pieces never join characters across a space, so words have lattices of their own and each
different word's is built once.  The noise depends on the row's key and the seed only.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knitgraph.llm.common import kept_by_worker

_SPACE = "▁"
_UNUSED = -1e8  # longer pieces with lower scores are never produced by the model
_SLICE_CHARS = 1 << 20
_SLOT_BITS = 19
_SCHEMA = "id {kind}, sample int, pieces array<int>, log_probability double, log_inclusion double, restored boolean"


def piece_model_file(name: str = "piece_bpe_32k.model") -> str:
    """A SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that look random and depend on 64-bit ``keys`` only."""
    x = keys * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52


class PieceTrie:
    """The vocabulary as a trie in hash tables, for looking up many steps at once.

    The model ranks its pieces by how early they were merged; the probability of a piece
    falls with its rank, as word frequencies do.  ``sharpness`` is the power it is raised to.
    """

    def __init__(self, model_path: str, sharpness: float = 1.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        nodes: dict[tuple[int, str], int] = {}
        ends: dict[int, tuple[int, float]] = {}
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(model.get_piece_size()):
            piece, score = model.id_to_piece(i), model.get_score(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i)) and (score > _UNUSED or len(piece) == 1):
                node = 0
                for char in piece:
                    node = nodes.setdefault((node, char), len(nodes) + 1)
                ends[node] = i, -sharpness * np.log(10.0 - max(score, -model.get_piece_size()))
        keys = np.array([(node << 21) | ord(char) for node, char in nodes], np.int64)
        children = np.array(list(nodes.values()), np.int64)
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        while len(keys):  # each table takes the keys that found their place in the one before taken
            table, child = np.full(1 << _SLOT_BITS, -1), np.zeros(1 << _SLOT_BITS, np.int64)
            slots = self._slots(keys, len(self.tables))
            table[slots], child[slots] = keys, children
            self.tables.append((table, child))
            left = table[slots] != keys
            keys, children = keys[left], children[left]
        self.piece = np.full(len(nodes) + 1, -1, np.int32)
        self.weight = np.full(len(nodes) + 1, -np.inf)
        for node, (i, weight) in ends.items():
            self.piece[node], self.weight[node] = i, weight

    @staticmethod
    def _slots(keys: np.ndarray, table: int) -> np.ndarray:
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * table)
        return ((keys.astype(np.uint64) * factor) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def step(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The node that each character leads to from each node; 0 where there is none."""
        keys = (nodes << 21) | chars
        out = np.zeros(len(keys), np.int64)
        for n, (table, child) in enumerate(self.tables):
            slots = self._slots(keys, n)
            out += np.where(table[slots] == keys, child[slots], 0)
        return out


class WordLattices:
    """Lattices of different words, one after the other, as a list of edges.

    A place is a character of a word or the end of one.  The edges from a place stand next to
    each other, long ones first; ``edges_of`` says where they begin.  ``chance`` is an edge's
    probability given its start, over all ways to finish the word.  A character that is no piece
    is an edge with the id ``-1 - character`` and is written as bytes later.
    """

    def __init__(self, trie: PieceTrie, words: list[str]):
        lengths = np.array([len(w) for w in words])
        by_length = np.argsort(-lengths, kind="stable")
        text = "\0".join([words[i] for i in by_length]) + "\0"
        chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        lengths = lengths[by_length]
        ends = np.cumsum(lengths + 1) - 1
        self.first = np.empty(len(words), np.int64)
        self.first[by_length] = ends - lengths
        inside = np.ones(len(chars), bool)
        inside[ends] = False
        self.at_end = ~inside

        found, number = [], np.zeros(len(chars), np.int64)
        at, node, size = np.flatnonzero(inside), np.zeros(inside.sum(), np.int64), 0
        while len(at):
            node = trie.step(node, chars[at + size])
            at, node = at[node > 0], node[node > 0]
            size += 1
            whole = trie.piece[node] >= 0
            start, piece, weight = at[whole], trie.piece[node[whole]], trie.weight[node[whole]]
            if size == 1:
                alone = inside.copy()
                alone[start] = False
                alone = np.flatnonzero(alone)
                code = chars[alone]
                found.append((alone, size, np.where(code < 128, trie.byte_ids[code & 127], -1 - code), np.full(len(alone), -12.0)))
                number[alone] += 1
            found.append((start, size, piece, weight))
            number[start] += 1
            more = inside[at + size]
            at, node = at[more], node[more]
        self.edges_of = np.concatenate([[0], np.cumsum(number)])
        edges, free = self.edges_of[-1], self.edges_of[:-1].copy()
        self.start, self.stop, self.piece = np.empty(edges, np.int32), np.empty(edges, np.int32), np.empty(edges, np.int32)
        self.log_chance = np.empty(edges)
        for start, size, piece, weight in reversed(found):
            edge = free[start]
            free[start] += 1
            self.start[edge], self.stop[edge], self.piece[edge], self.log_chance[edge] = start, start + size, piece, weight

        # Sum over all ways to finish each word, from its end backwards.  Long words come
        # first, so the words that have a place ``left`` characters before their end do too.
        total = np.zeros(len(chars))
        for left in range(1, lengths.max() + 1):
            here = ends[:np.searchsorted(-lengths, -left, "right")] - left
            many = number[here]
            groups = np.cumsum(many) - many
            edge = np.arange(many.sum()) + np.repeat(self.edges_of[here] - groups, many)
            ways = self.log_chance[edge] + total[self.stop[edge]]
            top = np.maximum.reduceat(ways, groups)
            sums = top + np.log(np.add.reduceat(np.exp(ways - np.repeat(top, many)), groups))
            self.log_chance[edge] = np.minimum(ways - np.repeat(sums, many), 0.0)
            total[here] = sums
        self.chance = np.exp(self.log_chance)
        # The chances of a place's edges summed up, plus the place.
        sums = np.cumsum(self.chance)
        self.up_to = sums - np.repeat(np.concatenate([[0.0], sums])[self.edges_of[:-1]], number) + self.start
        last = self.edges_of[1:][number > 0] - 1
        self.up_to[last] = self.start[last] + 1.0

    def pick(self, place: int, dice: float, without: list[int] = ()) -> int:
        """An edge from ``place`` by its chance, leaving out the edges ``without``; -1 if none is left."""
        first, end = self.edges_of[place:place + 2]
        chances = self.chance[first:end].copy()
        chances[[edge - first for edge in without]] = 0.0
        sums = chances.cumsum()
        return -1 if sums[-1] <= 0 else int(first + np.searchsorted(sums, dice * sums[-1], "right"))

    def sample(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One random path through the lattice of each of ``words``: all edges, and their number per word."""
        active, at, taken = np.arange(len(words)), self.first[words], []
        counts = np.zeros(len(words), np.int64)
        while len(active):
            dice = at + np.minimum(_uniform(keys[active] + np.uint64(len(taken))), 1 - 1e-9)
            edge = self.edges_of[at]
            later = np.flatnonzero(self.up_to[edge] <= dice)
            while len(later):  # the first edges from a place are the likely ones
                edge[later] += 1
                later = later[self.up_to[edge[later]] <= dice[later]]
            taken.append((active, edge))
            counts[active] += 1
            at = self.stop[edge]
            go = ~self.at_end[at]
            active, at = active[go], at[go]
        path, offset = np.empty(counts.sum(), np.int32), np.cumsum(counts) - counts
        for step, (who, edge) in enumerate(taken):
            path[offset[who] + step] = edge
        return path, counts


def _branch_values(log_chance: np.ndarray, rest: np.ndarray, prefix: float, bound: float, dice: np.ndarray) -> np.ndarray:
    """Highest perturbed value of the branches left behind at each piece of a path: a Gumbel
    variable at the branches' log mass ``rest``, not above the path's own value ``bound``."""
    place = prefix + np.cumsum(log_chance) - log_chance + rest
    return place - np.log(np.exp(np.minimum(place - bound, 700)) - np.log(dice))


def distinct_paths(lattices: WordLattices, draws: list[tuple[np.ndarray, np.ndarray]], key: int,
                   k: int) -> tuple[list[np.ndarray], list[float], float]:
    """The ``k`` paths through a text with the highest perturbed log probability.

    ``draws`` are ``k`` independent paths (edges, edges per word) that supply the random
    choices beyond the point where a new path leaves an old one.  Returns the paths, their log
    probabilities and the next highest perturbed value, the threshold of the sample.
    """
    rng = np.random.Generator(np.random.PCG64(key))
    found, queue = [], []

    def follow(path: np.ndarray, own_from: int, value: float) -> None:
        log_chance = lattices.log_chance[path]
        with np.errstate(divide="ignore"):
            rest = np.log(np.maximum(0.0, 1 - lattices.chance[path]))
            rest[rest < -34] = -np.inf  # what rounding leaves of a certain piece
            values = _branch_values(log_chance[own_from:], rest[own_from:], log_chance[:own_from].sum(), value,
                                    rng.random(len(path) - own_from) + 1e-300)
        found.append((path, float(log_chance.sum())))
        queue.append((path, own_from, values, {}))

    follow(draws[0][0], 0, rng.gumbel())
    while True:
        highest = [q[2].max(initial=-np.inf) for q in queue]
        value = max(highest)
        if len(found) == k or value == -np.inf:
            return [p for p, _ in found], [w for _, w in found], float(value)
        path, own_from, values, used = queue[highest.index(value)]
        at = own_from + int(values.argmax())
        place = int(lattices.start[path[at]])
        tried = used.setdefault(at, [int(path[at])])
        word = [lattices.pick(place, rng.random(), tried)]
        if word[0] < 0:
            values[at - own_from] = -np.inf
            continue
        tried.append(word[0])
        left = 1 - lattices.chance[tried].sum()
        values[at - own_from] = -np.inf if left < 1e-15 else _branch_values(
            np.zeros(1), np.array([np.log(left)]), lattices.log_chance[path[:at]].sum(), value, rng.random(1) + 1e-300)[0]
        while not lattices.at_end[lattices.stop[word[-1]]]:
            word.append(lattices.pick(lattices.stop[word[-1]], rng.random()))
        done = int(lattices.at_end[lattices.stop[path[:at]]].sum()) + 1
        edges, counts = draws[len(found)]
        follow(np.concatenate([path[:at], word, edges[counts[:done].sum():]]), at + 1, value)


def _piece_ids(lattices: WordLattices, trie: PieceTrie, path: np.ndarray) -> np.ndarray:
    ids = lattices.piece[path]
    rare = np.flatnonzero(ids < 0)
    if not len(rare):
        return ids
    parts, last = [], 0
    for at in rare.tolist():
        parts += [ids[last:at], trie.byte_ids[list(chr(-1 - ids[at]).encode("utf-8", "replace"))]]
        last = at + 1
    return np.concatenate([*parts, ids[last:]])


def _segment(trie: PieceTrie, keys: list, texts: pa.StringArray, k: int, seed: int) -> Iterator[tuple]:
    """``(row, sample, pieces, log probability, log inclusion)`` of some texts."""
    split = pc.split_pattern(texts, " ")
    sizes = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    words = split.flatten().dictionary_encode()
    flat, index = words.indices.to_numpy().astype(np.int64), words.dictionary.to_pylist()
    empty = pc.fill_null(pc.equal(texts, ""), False).to_numpy(zero_copy_only=False)
    flat = flat[~np.repeat(empty, sizes)]  # splitting gives an empty text one empty word
    sizes[empty] = 0
    lattices = WordLattices(trie, [_SPACE + w for w in index]) if index else None
    row_keys = np.array([xxhash.xxh64_intdigest(str(key), seed) for key in keys], np.uint64)
    within = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    draws = []
    for j in range(k if index else 0):
        dice = np.repeat(row_keys, sizes) + ((within * k + j) << 20).astype(np.uint64)
        edges, counts = lattices.sample(flat, dice)
        draws.append((edges, counts, np.concatenate([[0], np.cumsum(counts)])))
    ends = np.cumsum(sizes)
    for row, (a, b) in enumerate(zip(ends - sizes, ends, strict=True)):
        if a == b:
            yield row, 1, np.zeros(0, np.int32), 0.0, 0.0
            continue
        own = [(edges[at[a]:at[b]], counts[a:b]) for edges, counts, at in draws]
        paths, weights, threshold = distinct_paths(lattices, own, int(row_keys[row]), k)
        for sample, (path, weight) in enumerate(zip(paths, weights, strict=True), 1):
            above = weight - threshold
            inclusion = above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 700.0)))))
            yield row, sample, _piece_ids(lattices, trie, path), weight, inclusion


def sample_segmentations(docs: DataFrame, model_path: str, k: int = 2, sharpness: float = 1.0, seed: int = 17,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, sample, pieces, log_probability, log_inclusion, restored``: up to ``k`` distinct segmentations.

    ``sample`` counts from 1 in the order of the perturbed values.  ``log_inclusion`` is the
    log of the probability that a segmentation is among those kept, given the sample's
    threshold; dividing by it weighs estimates over the samples without bias.  Texts with
    fewer ways to be cut give fewer rows, all with inclusion 1; a NULL or empty text has one
    segmentation without pieces.  Equal rows get equal samples.
    Every segmentation is decoded at once, and ``restored`` tells whether that gave the text back.
    """
    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = kept_by_worker(("pieces", model_path, sharpness), lambda: PieceTrie(model_path, sharpness))
        spell = _decoder(model_path)
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            sizes, at = pc.fill_null(pc.utf8_length(texts), 0).to_pylist(), 0
            while at < len(sizes):
                to, chars = at, 0
                while to < len(sizes) and (to == at or chars + sizes[to] <= _SLICE_CHARS):
                    chars, to = chars + sizes[to], to + 1
                part = keys.slice(at, to - at)
                rows, samples, pieces, weights, inclusions = zip(
                    *_segment(trie, part.to_pylist(), texts.slice(at, to - at), k, seed), strict=True)
                source = [(text or "").encode("utf-8", "replace") for text in texts.slice(at, to - at).to_pylist()]
                restored = [spell(p) == source[row] for row, p in zip(rows, pieces, strict=True)]
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.take(pa.array(rows)), pa.array(samples, pa.int32()),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(pieces))),
                     pa.array(weights), pa.array(inclusions), pa.array(restored)],
                    ["id", "sample", "pieces", "log_probability", "log_inclusion", "restored"])
                at = to

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(segment, _SCHEMA.format(kind=kind)).withColumnRenamed("id", id_col)


def _spellings(model_path: str) -> list[bytes]:
    """The bytes that each piece stands for."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
            else model.id_to_piece(i).replace(_SPACE, " ").encode() for i in range(model.get_piece_size())]


def _decoder(model_path: str) -> Callable[[np.ndarray], bytes]:
    """Spells pieces out, without the space before the first."""
    spelled = kept_by_worker(("spellings", model_path), lambda: _spellings(model_path)).__getitem__
    return lambda ids: b"".join(map(spelled, ids.tolist()))[1:]


def decode_pieces(pieces: DataFrame, model_path: str, pieces_col: str = "pieces") -> DataFrame:
    """``pieces`` with a column ``text``: what any of a text's segmentations spells.

    The space before the first piece isn't part of the text.  No pieces spell an empty text.
    """
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spell = _decoder(model_path)
        for ids in batches:
            yield pd.Series([spell(i).decode("utf-8", "replace") for i in ids], dtype=object)

    return pieces.withColumn("text", decode(pieces_col))
