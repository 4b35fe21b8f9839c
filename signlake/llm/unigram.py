"""Unigram vocabularies and the lattices of their pieces over a batch of words."""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
import sentencepiece

#: Scores are whole numbers of 2**-24, the precision of the model's own 32-bit
#: scores, so that sums are exact in any order and only real ties are ties.
UNIT = 1 << 24
#: Words whose lattices are made at once; larger arrays fall out of the processor's cache.
WORDS_AT_ONCE = 10_000
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = np.float32(10)
SPACE = "▁"


@dataclass
class Vocabulary:
    """Pieces by id (None for control pieces), scores in units, and the ids of the 256 byte pieces."""

    pieces: list[str | None]
    scores: np.ndarray
    byte_ids: np.ndarray

    def __post_init__(self):
        # Where no piece has a space after another character, words can be parsed one by one.
        self.by_word = not any(p and SPACE in p.lstrip(SPACE) for p in self.pieces)
        self.lengths = np.array([len(p or "") for p in self.pieces])
        self.unknown_score = round(UNIT * float(np.float32(self.scores.min() / UNIT) - UNKNOWN_PENALTY))
        self.surfaces = [(p or "").replace(SPACE, " ").encode() for p in self.pieces]
        for value, piece in enumerate(self.byte_ids.tolist()):
            self.surfaces[piece] = bytes([value])
        self.surface_lengths = np.fromiter(map(len, self.surfaces), np.int64, len(self.surfaces))
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.surface_bytes = np.frombuffer(b"".join(self.surfaces), np.uint8)


    def words(self, text: str) -> list[str]:
        """Parts of the text that no piece crosses; each has one space before it that is left out."""
        if not text:
            return []
        if not self.by_word:
            return [text]
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [x[1:] for x in re.findall(" +[^ ]*", " " + text)]
        return text.split(" ")

    def decode(self, ids) -> str:
        """The text that the pieces spell, without the space put before it."""
        return b"".join(map(self.surfaces.__getitem__, ids)).decode(errors="replace")[1:]


def load_vocabulary(path: str, by_rank: bool = True) -> Vocabulary:
    """Read a SentencePiece model with byte pieces as a unigram vocabulary.

    A BPE model stores merge ranks, not log-probabilities; ``by_rank`` then
    scores the piece of rank r as -ln(r + 2), the law by which piece
    frequencies fall. Pass False for a unigram model to use its own scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, scores, byte_ids = [], np.zeros(len(model), np.int64), np.zeros(256, np.int64)
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        normal = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        pieces.append(piece if normal else None)
        if normal:
            score = model.get_score(i)
            scores[i] = round(UNIT * float(np.float32(-np.log(2 - score) if by_rank else score)))
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
    return Vocabulary(pieces, scores, byte_ids)


class Automaton:
    """Finds pieces by the Aho-Corasick method, many strips of the text at once.

    A state is the longest start of a piece that the text read so far ends
    with. ``step`` holds the next state for each character that longer pieces
    have; any other character leads back to the first state. Pieces of one
    character are looked up by themselves."""

    def __init__(self, vocabulary: Vocabulary):
        longer = {p: i for i, p in enumerate(vocabulary.pieces) if p and len(p) > 1}
        self.single = np.full(sys.maxunicode + 1, -1, np.int32)
        for i, piece in enumerate(vocabulary.pieces):
            if piece and len(piece) == 1:
                self.single[ord(piece)] = i
        starts = sorted({p[:n] for p in longer for n in range(1, len(p) + 1)}, key=len)
        state = {"": 0} | {start: i for i, start in enumerate(starts, 1)}
        letters = {c: i for i, c in enumerate(sorted(set().union(*longer)), 1)}
        self.letter = np.zeros(sys.maxunicode + 1, np.int32)
        self.letter[[ord(c) for c in letters]] = list(letters.values())

        depth = np.array([0, *map(len, starts)])
        parent = np.array([0, *(state[start[:-1]] for start in starts)])
        last = np.array([0, *(letters[start[-1]] for start in starts)])
        piece = np.array([-1, *(longer.get(start, -1) for start in starts)], np.int32)
        self.deepest = int(depth.max())
        self.step = np.zeros((len(state), len(letters) + 1), np.int32)
        shorter = np.zeros(len(state), np.int32)  # the state without as few first characters as possible
        #: The nearest state, itself or a shorter one, that is a piece; and the same after that one.
        self.match, self.next_match, self.piece = np.zeros(len(state), np.int32), np.zeros(len(state), np.int32), piece
        for level in range(1, self.deepest + 1):
            new = np.flatnonzero(depth == level)
            if level > 1:
                shorter[new] = self.step[shorter[parent[new]], last[new]]
            self.step[parent[new], last[new]] = new
            self.next_match[new] = self.match[shorter[new]]
            self.match[new] = np.where(piece[new] >= 0, new, self.next_match[new])
            self.step[new] = self.step[shorter[new]]

    def _states(self, letters: np.ndarray) -> np.ndarray:
        """The state after each character. Each strip begins early enough to forget what stood before."""
        width = max(self.deepest, int(len(letters) ** 0.5))
        strips = -(-len(letters) // width)
        padded = np.zeros(self.deepest + strips * width, np.int32)
        padded[self.deepest:self.deepest + len(letters)] = letters
        columns = np.lib.stride_tricks.sliding_window_view(padded, self.deepest + width)[::width].T.copy()
        state, states = np.zeros(strips, np.int32), np.empty((width, strips), np.int32)
        for k, column in enumerate(columns):
            state = self.step[state, column]
            if k >= self.deepest:
                states[k - self.deepest] = state
        return states.T.ravel()[:len(letters)]

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each match ends and its piece; of those with one end, the longest comes first."""
        characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        at = self.match[self._states(self.letter[characters])] if len(characters) else np.empty(0, np.int32)
        where, ends, pieces = np.flatnonzero(at), [], []
        at = at[where]
        while len(where):
            ends.append(where)
            pieces.append(self.piece[at])
            at = self.next_match[at]
            where, at = where[at > 0], at[at > 0]
        alone = self.single[characters]
        where = np.flatnonzero(alone >= 0)
        return np.concatenate((*ends, where)) + 1, np.concatenate((*pieces, alone[where]))


def lattices(vocabulary: Vocabulary, matches: Automaton, words: list[str]):
    """The lattices of a list of words, some words at a time."""
    for start in range(0, len(words), WORDS_AT_ONCE):
        yield Lattice(vocabulary, matches, words[start:start + WORDS_AT_ONCE])


def spelt_lengths(pieces: np.ndarray, vocabulary_size: int, spelling: list[np.ndarray]) -> np.ndarray:
    """How many pieces each edge stands for."""
    lengths = np.ones(len(pieces), np.int64)
    several = np.flatnonzero(pieces >= vocabulary_size)
    lengths[several] = [len(spelling[i]) for i in (pieces[several] - vocabulary_size).tolist()]
    return lengths


class Lattice:
    """All pieces that match in a list of words, as edges between positions.

    The words lie one after the other in one string. Edges are sorted by their
    end; ``levels`` lists them by their end's distance from the word's start,
    so that dynamic programs run over all words at once."""

    def __init__(self, vocabulary: Vocabulary, matches: Automaton, words: list[str]):
        text = "\0".join([SPACE + w.replace(" ", SPACE) for w in words])
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.word_end = np.cumsum(lengths + 1) - 1
        self.word_start = self.word_end - lengths
        end, piece = matches(text)
        size = vocabulary.lengths[piece]
        known = np.zeros(len(text) + 1, bool)
        known[end[size == 1]] = True
        known[0] = True
        known[self.word_start] = True  # what stands between two words
        unknown = np.flatnonzero(~known)
        # An unknown character is one edge: its byte's piece, or for several
        # bytes a number past the vocabulary, whose pieces are in ``spelling``.
        self.spelling, spelt = [], []
        for i in unknown.tolist():
            ids = vocabulary.byte_ids[list(text[i - 1].encode())]
            spelt.append(int(ids[0]) if len(ids) == 1 else len(vocabulary.pieces) + len(self.spelling))
            if len(ids) > 1:
                self.spelling.append(ids)
        end = np.concatenate((end, unknown))
        order = np.argsort(end, kind="stable")
        self.end = end[order]
        self.piece = np.concatenate((piece, np.array(spelt, np.int64)))[order]
        self.start = self.end - np.concatenate((size, np.ones(len(unknown), np.int64)))[order]
        self.score = np.concatenate((vocabulary.scores[piece], np.full(len(unknown), vocabulary.unknown_score)))[order]
        self.pieces = spelt_lengths(self.piece, len(vocabulary.pieces), self.spelling)
        self.size = len(text) + 1
        self.base = np.repeat(self.word_start, lengths + 1)[:self.size]

    def levels(self):
        """(edges, first edge of each end) for each distance from the words' start, nearest first."""
        depth = self.end - self.base[self.end - 1]
        if len(depth) and depth.max() < 1 << 15:
            depth = depth.astype(np.int16)  # sorted in one pass
        order = np.argsort(depth, kind="stable")
        bounds = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            edges = order[a:b]
            yield edges, np.flatnonzero(np.diff(self.end[edges], prepend=-1))

    def best(self) -> np.ndarray:
        """Score and number of pieces of each word's best segmentation, a row each.

        Of equally good ways to reach a position, the one whose last piece
        begins first wins, as in the SentencePiece library."""
        score, count = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        for edges, heads in self.levels():
            end = self.end[edges]
            reached = score[self.start[edges]] + self.score[edges]
            best = np.flatnonzero(reached == np.repeat(np.maximum.reduceat(reached, heads), np.diff(heads, append=len(reached))))
            won = best[np.diff(end[best], prepend=-1) != 0]  # edges with one end are sorted by their start
            score[end[won]] = reached[won]
            count[end[won]] = count[self.start[edges[won]]] + self.pieces[edges[won]]
        return np.stack((score[self.word_end], count[self.word_end]), axis=1)
