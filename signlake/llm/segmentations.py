"""Sample distinct SentencePiece segmentations of a text, and decode them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signlake.llm.common import Numbering, in_blocks, number_words, ragged, sums
from signlake.llm.unigram import UNIT, Automaton, Lattice, Vocabulary, lattices, load_vocabulary, spelt_lengths

#: Branches whose share of the probability is below e to this power are never the next best in practice.
LEAST_LOG_SHARE = -60.0
#: Words that a task remembers before it starts anew; some 900 bytes each.
MOST_WORDS = 200_000
_STEP, _WORD, _ROUND = (np.uint64(x) for x in (0xD1342543DE82EF95, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))


def uniforms(keys: np.ndarray) -> np.ndarray:
    """A number in (0, 1) for each 64-bit key (the splitmix64 generator)."""
    z = keys + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53 + 2.0 ** -54


class Growing:
    """An array that values are put at the end of."""

    def __init__(self, kind):
        self.data, self.size = np.empty(1 << 16, kind), 0

    def add(self, values: np.ndarray) -> np.ndarray:
        """Put the values at the end; returns all so far."""
        size = self.size + len(values)
        if size > len(self.data):
            larger = np.empty(max(size, 2 * self.size), self.data.dtype)
            larger[:self.size] = self.data[:self.size]
            self.data = larger
        self.data[self.size:size] = values
        self.size = size
        return self.data[:size]


class Sampler:
    """The words' lattices with the probability of each piece given where it ends.

    Walking a word from its end to its start by these probabilities draws a
    segmentation in proportion to exp(sharpness * score). Words are added as
    they are met; edges and positions are numbered on."""

    def __init__(self, vocabulary: Vocabulary, sharpness: float = 1.0):
        self.vocabulary, self.sharpness, self.automaton = vocabulary, sharpness, Automaton(vocabulary)
        self._kept = {"start": Growing(np.int32), "end": Growing(np.int32), "piece": Growing(np.int32), "log_p": Growing(np.float64),
                      "up_to": Growing(np.float32), "first": Growing(np.int32), "word_start": Growing(bool), "word_end": Growing(np.int32)}
        self.forget()

    def forget(self) -> None:
        self.numbers, self.spelling = Numbering(), []
        for name, kept in self._kept.items():
            kept.size = 0  # its memory is used again
            setattr(self, name, kept.data[:0])
        self._add(first=np.zeros(1, np.int32))

    def _add(self, **values: np.ndarray) -> None:
        for name, more in values.items():
            setattr(self, name, self._kept[name].add(more))

    def number(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of each text in turn, and how many words each text has; new words are added."""
        known = len(self.numbers)
        numbers, counts = number_words(texts, self.vocabulary.words, self.numbers)
        for lattice in lattices(self.vocabulary, self.automaton, list(islice(self.numbers, known, None))):
            self._learn(lattice)
        return numbers, counts

    def _learn(self, lattice: Lattice) -> None:
        weight = lattice.score * (self.sharpness / UNIT)
        mass, log_p = np.zeros(lattice.size), np.zeros(len(weight))
        for edges, heads in lattice.levels():
            reached = mass[lattice.start[edges]] + weight[edges]
            sizes = np.diff(heads, append=len(reached))
            top = np.maximum.reduceat(reached, heads)
            total = top + np.log(np.add.reduceat(np.exp(reached - np.repeat(top, sizes)), heads))
            mass[lattice.end[edges[heads]]] = total
            log_p[edges] = reached - np.repeat(total, sizes)
        last = np.cumsum(np.bincount(lattice.end, minlength=lattice.size))
        first = np.concatenate(([0], last[:-1]))
        # Each piece's probability added to those before it; the last has infinity.
        total = np.concatenate(([0.0], np.cumsum(np.exp(log_p))))
        up_to = total[1:] - total[first[lattice.end]]
        up_to[last[lattice.end] - 1] = np.inf
        starts = np.zeros(lattice.size, bool)
        starts[lattice.word_start] = True
        positions, edges = self._kept["word_start"].size, self._kept["start"].size
        size = len(self.vocabulary.pieces)
        piece = np.where(lattice.piece < size, lattice.piece, lattice.piece + len(self.spelling))
        self.spelling += lattice.spelling
        self._add(start=lattice.start + positions, end=lattice.end + positions, piece=piece, log_p=log_p, up_to=up_to,
                  first=last + edges, word_start=starts, word_end=lattice.word_end + positions)

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges from each node back to its word's start, and how many there are for each."""
        who, taken, counts = np.flatnonzero(~self.word_start[nodes]), [], np.zeros(len(nodes), np.int64)
        node, keys = nodes[who], keys[who]
        while len(who):
            edge, at = self.first[node], uniforms(keys)
            late = np.flatnonzero(at > self.up_to[edge])
            while len(late):  # few pieces end at a position
                edge[late] += 1
                late = late[at[late] > self.up_to[edge[late]]]
            taken.append((who, edge))
            counts[who] += 1
            node = self.start[edge]
            on = ~self.word_start[node]
            who, node, keys = who[on], node[on], keys[on] + _STEP
        flat, offsets = np.empty(counts.sum(), np.int64), np.cumsum(counts) - counts
        for step, (who, edge) in enumerate(taken):
            flat[offsets[who] + step] = edge
        return flat, counts


class _Path:
    """One segmentation of every text of a block: its edges, how many each word has, and open branches.

    A branch at a step stands for all segmentations that agree up to the step
    and differ there; ``keys`` holds the largest Gumbel-perturbed log-probability
    among them."""

    def __init__(self, sampler: Sampler, edges, per_word, words_before, top, noise, fixed=None, shared=None):
        self.edges, self.per_word, self.top = edges, per_word, top
        self.word_first = np.concatenate(([0], np.cumsum(per_word)))
        self.first = self.word_first[words_before]
        self.total = np.concatenate(([0.0], np.cumsum(sampler.log_p[edges])))
        self.log_prob = self.total[self.first[1:]] - self.total[self.first[:-1]]
        sizes = np.diff(self.first)
        before = self.total[:-1] - np.repeat(self.total[self.first[:-1]], sizes)
        # Log-probabilities only fall along a text, so what is left is its head.
        near = np.flatnonzero(before > LEAST_LOG_SHARE)
        text = np.repeat(np.arange(len(sizes)), sizes)[near]
        self.head = np.searchsorted(text, np.arange(len(sizes) + 1))
        others = -np.expm1(sampler.log_p[edges[near]])  # of the pieces that end at the same position
        node = sampler.end[edges[near]]
        open_ = sampler.first[node + 1] - sampler.first[node] > 1
        self.fixed = fixed or {}
        for d, (step, gone) in self.fixed.items():
            at = self.head[d] + step
            if at < self.head[d + 1]:
                rest = [e for e in range(sampler.first[node[at]], sampler.first[node[at] + 1]) if e not in gone]
                others[at], open_[at] = np.exp(sampler.log_p[rest]).sum(), len(rest) > 0
                open_[self.head[d]:at] = False  # these branches are the other path's
        with np.errstate(divide="ignore"):
            share = np.where(open_, before[near] + np.log(np.maximum(others, 1e-300)), -np.inf)
            exponential = np.log(-np.log(uniforms(noise[text] + (near - self.first[text]).astype(np.uint64) * _STEP)))
        self.keys = np.where(open_, share - np.logaddexp(np.where(open_, share, 0) - top[text], exponential), -np.inf)


def sample_segmentations(sampler: Sampler, numbers: np.ndarray, counts: np.ndarray, seeds: np.ndarray, samples: int):
    """Draw up to ``samples`` distinct segmentations of each text, without replacement.

    This is the Gumbel-top-k trick as a best-first search: every segmentation's
    log-probability has Gumbel noise, and the ``samples`` largest are wanted. The
    noise is drawn for whole branches, as the largest in each, and a branch is
    opened only when it is the best one left. ``numbers`` are the texts' words
    in turn, ``counts`` how many each has.

    Returns a list of paths and, per text, the key of the best segmentation not
    drawn (minus infinity if there is none)."""
    before = np.concatenate(([0], np.cumsum(counts)))
    ends = sampler.word_end[numbers]
    word = np.arange(len(numbers)) - np.repeat(before[:-1], counts)
    salts = np.repeat(seeds, counts) + word.astype(np.uint64) * _WORD
    edges, per_word = sampler.walk(ends, salts)
    top = -np.log(-np.log(uniforms(seeds ^ _ROUND)))
    paths = [_Path(sampler, edges, per_word, before, top, seeds * _WORD + _ROUND)]
    for number in range(1, samples + 1):
        best = np.full((len(paths), len(counts)), -np.inf)
        for row, path in zip(best, paths):
            some = np.flatnonzero(np.diff(path.head))
            if len(some):
                row[some] = np.maximum.reduceat(path.keys, path.head[some])
        threshold = best.max(axis=0, initial=-np.inf)
        if number == samples or not np.isfinite(threshold).any():
            return paths, threshold
        chosen, salt = best.argmax(axis=0), np.uint64(number * int(_ROUND) & (1 << 64) - 1)
        which, heads, fixed = np.flatnonzero(np.isfinite(threshold)).tolist(), [], {}
        draws = uniforms(~seeds ^ salt)
        nodes, keys = [], []
        for d in which:
            path = paths[chosen[d]]
            at = path.head[d] + int(path.keys[path.head[d]:path.head[d + 1]].argmax())
            path.keys[at] = -np.inf
            step = at - path.head[d]
            edge = path.edges[path.first[d] + step]
            gone = path.fixed[d][1] if d in path.fixed and path.fixed[d][0] == step else [edge]
            node = sampler.end[edge]
            rest = [e for e in range(sampler.first[node], sampler.first[node + 1]) if e not in gone]
            reach = np.cumsum(np.exp(sampler.log_p[rest] - sampler.log_p[rest].max()))
            edge = rest[min(int(np.searchsorted(reach, draws[d] * reach[-1])), len(rest) - 1)]
            fixed[d] = (step, [*gone, edge])
            at = int(np.searchsorted(path.word_first, path.first[d] + step, side="right")) - 1
            heads.append((path, step, edge, at))
            nodes += [sampler.start[edge:edge + 1], ends[at + 1:before[d + 1]]]
            keys.append(salts[at:before[d + 1]] + salt)
        tails, tail_counts = sampler.walk(np.concatenate(nodes), np.concatenate(keys))
        tail_ends, per_word, parts, at = np.cumsum(tail_counts), np.zeros(len(numbers), np.int64), [], 0
        for d, (path, step, edge, w) in zip(which, heads):
            more = before[d + 1] - w
            first, last = tail_ends[at] - tail_counts[at], tail_ends[at + more - 1]
            per_word[before[d]:w] = path.per_word[before[d]:w]
            per_word[w:before[d + 1]] = tail_counts[at:at + more]
            per_word[w] += path.first[d] + step - path.word_first[w] + 1
            parts += [path.edges[path.first[d]:path.first[d] + step], [edge], tails[first:last]]
            at += more
        paths.append(_Path(sampler, np.concatenate(parts).astype(np.int64), per_word, before, threshold,
                           seeds * _WORD + salt, fixed))


def piece_ids(sampler: Sampler, path: _Path) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of every text in reading order, and how many each text has."""
    backwards = np.repeat(path.word_first[1:] + path.word_first[:-1] - 1, path.per_word) - np.arange(len(path.edges))
    pieces = sampler.piece[path.edges[backwards]]
    texts, size = np.diff(path.first), len(sampler.vocabulary.pieces)
    several = np.flatnonzero(pieces >= size)
    if not len(several):
        return pieces, texts
    lengths = spelt_lengths(pieces, size, sampler.spelling)
    spelt = np.repeat(pieces, lengths)
    spelt[ragged((np.cumsum(lengths) - lengths)[several], lengths[several])] = np.concatenate(
        [sampler.spelling[p] for p in (pieces[several] - size).tolist()])
    return spelt, sums(lengths, texts)


def spell(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode many texts at once: their UTF-8 bytes in turn, and how many each has.

    The space put before a text's first piece is left out again."""
    lengths = vocabulary.surface_lengths[ids]
    sizes = sums(lengths, counts)
    spelt = vocabulary.surface_bytes[ragged(vocabulary.surface_starts[ids], lengths)]
    some = sizes > 0
    return np.delete(spelt, (np.cumsum(sizes) - sizes)[some]), sizes - some


def agree(left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Whether the runs of bytes on either side are the same, run by run."""
    same = left_sizes == right_sizes
    a, b = left[np.repeat(same, left_sizes)], right[np.repeat(same, right_sizes)]
    same[same] = sums(a != b, left_sizes[same]) == 0
    return same


def encode_samples(docs: DataFrame, vocabulary_path: str, samples: int = 2, sharpness: float = 1.0, seed: int = 1,
                   by_rank: bool = True, id_col: str = "doc_id", text_col: str = "text",
                   block_chars: int = 1_000_000, most_words: int = MOST_WORDS) -> DataFrame:
    """Encode every whole text in up to ``samples`` distinct ways, for subword regularisation.

    Segmentations are drawn without replacement, each text's whole lattice
    being the sample space, in proportion to exp(sharpness * score). The noise
    follows from ``seed`` and the row's id and text, so a task that runs again
    gives the same rows. Smaller ``block_chars`` and ``most_words`` (the words that
    a task remembers) take less memory and somewhat more time.

    Returns doc_id, sample (from 0, in the order drawn), token_ids, log_prob,
    log_inclusion (logarithm of the chance to be among the samples, given the
    best one left out; 0 if all segmentations are there) and decodes (whether
    the pieces spell the text again; not so for texts that contain U+2581,
    which reads as a space). Null and empty texts have one sample without pieces."""
    vocabulary = load_vocabulary(vocabulary_path, by_rank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(vocabulary, sharpness)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            all_seeds = batch.column("seed").to_numpy().view(np.uint64)
            for a, b in in_blocks(texts, block_chars):
                if len(sampler.numbers) > most_words:
                    sampler.forget()
                numbers, counts = sampler.number(texts[a:b])
                plain = [t.encode() for t in texts[a:b]]
                plain_sizes = np.fromiter(map(len, plain), np.int64, len(plain))
                plain = np.frombuffer(b"".join(plain), np.uint8)
                paths, threshold = sample_segmentations(sampler, numbers, counts, all_seeds[a:b], samples)
                for k, path in enumerate(paths):
                    ids, sizes = piece_ids(sampler, path)
                    there = np.flatnonzero((sizes > 0) | (k == 0))
                    offsets = np.concatenate(([0], np.cumsum(sizes)))
                    same = agree(plain, plain_sizes, *spell(vocabulary, ids, sizes))[there]
                    with np.errstate(over="ignore"):
                        gap = path.log_prob - threshold
                        inclusion = np.where(gap < -30, gap, np.log(-np.expm1(-np.exp(np.maximum(gap, -30)))))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id")[a:b].take(pa.array(there)), pa.array(np.full(len(there), k, np.int32)),
                         pa.ListArray.from_arrays(pa.array(offsets[np.append(there, len(sizes))].astype(np.int32)), pa.array(ids.astype(np.int32))),
                         pa.array(path.log_prob[there]), pa.array(inclusion[there]), pa.array(same)],
                        ["doc_id", "sample", "token_ids", "log_prob", "log_inclusion", "decodes"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.lit(seed), id_col, text_col).alias("seed"))
    return rows.mapInArrow(run, "doc_id long, sample int, token_ids array<int>, log_prob double, "
                                "log_inclusion double, decodes boolean")
