"""A subword vocabulary as a unigram model: hashed pieces, and sums or maxima over all segmentations.

A word is written as the word mark followed by its characters, and is cut into
pieces of the vocabulary.  A character that no piece covers is spelled by a
fallback piece, one for each length in UTF-8 bytes, shared by all such characters.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WORD_MARK = "▁"
MATRIX_CELLS = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: log of the number of characters with 1, 2, 3 and 4 UTF-8 bytes, over which a fallback piece is spread.
_CLASS_SIZE = np.log([128.0, 1920.0, 63488.0, 1048576.0])


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hash of every row's first d characters, for d from 0 to the row's width."""
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for d in range(codes.shape[1]):
        out[:, d + 1] = out[:, d] * _BASE + mixed[:, d]
    return out


def _matrix(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, padded with zeros to the longest, and the lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max())
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width), lengths


def matrices(words: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Sorted words in runs whose padded matrix stays small; very long words come apart from the others."""
    longest = sorted(words, key=len)
    groups, start = [], 0
    for width in (12, 24, 96, None):
        end = start
        while end < len(longest) and (width is None or len(longest[end]) <= width):
            end += 1
        groups.append(sorted(longest[start:end]))
        start = end
    for group in groups:
        step = max(1, MATRIX_CELLS // max(map(len, group), default=1))
        for i in range(0, len(group), step):
            yield (run := group[i : i + step]), *_matrix(run)


@dataclass
class Vocabulary:
    """``log_p`` holds a natural log probability for each piece, then the four fallback pieces, then the end of a text."""

    pieces: list[str]
    log_p: np.ndarray

    def __post_init__(self) -> None:
        self.width = max(map(len, self.pieces))
        self.tables = []
        for k in range(1, self.width + 1):
            ids = np.array([i for i, p in enumerate(self.pieces) if len(p) == k], np.int64)
            hashes = _prefix_hashes(_matrix([self.pieces[i] for i in ids])[0])[:, k] if len(ids) else np.zeros(0, np.uint64)
            order = np.argsort(hashes)
            self.tables.append((hashes[order], ids[order]))
        self.powers = np.array([pow(int(_BASE), k, 1 << 64) for k in range(self.width + 1)], np.uint64)

    def __getstate__(self) -> tuple:
        return self.pieces, self.log_p

    def __setstate__(self, state: tuple) -> None:
        self.pieces, self.log_p = state
        self.__post_init__()

    @property
    def end(self) -> int:
        return len(self.pieces) + 4

    def find(self, hashes: np.ndarray, rows: np.ndarray, end: int, k: int, codes: np.ndarray) -> np.ndarray:
        """The piece made of the k characters before ``end`` in each of the rows, or -1."""
        table, ids = self.tables[k - 1]
        if len(table):
            wanted = hashes[rows, end] - hashes[rows, end - k] * self.powers[k]
            at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
            found = np.where(table[at] == wanted, ids[at], -1)
        else:
            found = np.full(len(rows), -1)
        if k == 1:
            last = codes[rows, end - 1]
            size = (last > 0x7F).astype(np.int64) + (last > 0x7FF) + (last > 0xFFFF)
            found = np.where(found < 0, len(self.pieces) + size, found)
        return found

    def weights(self) -> np.ndarray:
        """Log probability of a piece where it stands for one character string; the last entry, for index -1, is impossible."""
        out = np.append(self.log_p, -np.inf)
        out[len(self.pieces) : self.end] -= _CLASS_SIZE
        return out


def load_vocabulary(path: str) -> Vocabulary:
    """The pieces of a sentencepiece model, weighted by its own scores.

    A model of merges scores a piece with its negated merge rank, which is no
    log probability; the rank gives one by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) and model.get_score(i) > -1e8]
    ranks = np.array([-model.get_score(i) for i in ids])
    log_p = -np.log(np.append(ranks, np.full(5, ranks.max())) + 1)
    return Vocabulary([model.id_to_piece(i) for i in ids], log_p - np.logaddexp.reduce(log_p))


class Lattice:
    """All segmentations of a few words: the piece, if any, between each two positions."""

    def __init__(self, vocabulary: Vocabulary, codes: np.ndarray, lengths: np.ndarray) -> None:
        self.lengths, self.weights = lengths, vocabulary.weights()
        hashes = _prefix_hashes(codes)
        self.steps = []
        for end in range(1, codes.shape[1] + 1):
            rows = np.flatnonzero(lengths >= end)
            for k in range(1, min(end, vocabulary.width) + 1):
                ids = vocabulary.find(hashes, rows, end, k, codes)
                hit = ids >= 0
                if hit.any():
                    self.steps.append((end - k, end, rows[hit], ids[hit]))
        self.alpha = np.full((codes.shape[0], codes.shape[1] + 1), -np.inf)
        self.alpha[:, 0] = 0
        for start, end, rows, ids in self.steps:
            self.alpha[rows, end] = np.logaddexp(self.alpha[rows, end], self.alpha[rows, start] + self.weights[ids])

    def log_probability(self) -> np.ndarray:
        return self.alpha[np.arange(len(self.lengths)), self.lengths]

    def expected_pieces(self, size: int) -> np.ndarray:
        """How often each piece is used over all segmentations of the words."""
        beta = np.full(self.alpha.shape, -np.inf)
        beta[np.arange(len(self.lengths)), self.lengths] = 0
        total, out = self.log_probability(), np.zeros(size)
        for start, end, rows, ids in reversed(self.steps):
            after = self.weights[ids] + beta[rows, end]
            beta[rows, start] = np.logaddexp(beta[rows, start], after)
            out += np.bincount(ids, np.exp(self.alpha[rows, start] + after - total[rows]), size)
        return out


def trie_token_counts(vocabulary: Vocabulary, words: list[str]) -> dict[str, int]:
    """Pieces in the likeliest segmentation of each distinct word.

    Sorted words form a trie: the prefix of length d of a word is a node of its
    own only where the word before doesn't share it.  The forward recursion
    visits each node once, level by level, and a word's count is read at its end.
    """
    weights, out = vocabulary.weights(), {}
    for run, codes, lengths in matrices(words):
        n, width = codes.shape
        hashes = _prefix_hashes(codes)
        shared = np.zeros(n, np.int64)
        same = np.cumprod(codes[1:] == codes[:-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
        shared[1:] = np.minimum(same, np.minimum(lengths[1:], lengths[:-1]))
        owner = np.zeros((width + 1, n), np.int32)  # the word that holds the node of each word's prefix
        best, tokens = np.full((width + 1, n), -np.inf), np.zeros((width + 1, n), np.int32)
        best[0] = 0
        for d in range(1, width + 1):
            owner[d] = np.maximum.accumulate(np.where(shared < d, np.arange(n), 0))
            nodes = np.flatnonzero((shared < d) & (lengths >= d))
            score, count = np.full(len(nodes), -np.inf), np.zeros(len(nodes), np.int32)
            for k in range(1, min(d, vocabulary.width) + 1):
                ids = vocabulary.find(hashes, nodes, d, k, codes)
                before = owner[d - k][nodes]
                reached = best[d - k][before] + weights[ids]
                better = reached > score
                score[better] = reached[better]
                pieces = np.where(ids >= len(vocabulary.pieces), ids - len(vocabulary.pieces) + 1, 1)
                count[better] = (tokens[d - k][before] + pieces)[better]
            best[d][nodes], tokens[d][nodes] = score, count
        out.update(zip(run, tokens[lengths, np.arange(n)].tolist()))
    return out
