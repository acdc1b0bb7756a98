"""Words as lattices of subword pieces, scored for many words at once."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

GROUP_BYTES = 65_536  # bytes of words that one numpy step handles
LONG_WORD = 4_096     # words of more bytes, such as encoded data, are read in parts of this size
RADIX = np.uint64(0x100000001B3)
WORD_END = "</w>"


def read_pieces(path: str) -> list[tuple[bytes, bool]]:
    """The pieces of a tokenizer file in the order of their ids, and whether each one ends a word."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    plain = ByteLevel(add_prefix_space=False, use_regex=False)
    byte_of = {chr(b): b for b in range(33, 127)}
    for code in range(0x80, 0x800):  # two-byte characters show what the alphabet writes for the other bytes
        shown = plain.pre_tokenize_str(chr(code))[0][0]
        byte_of |= dict(zip(shown, chr(code).encode(), strict=True))
    pieces = []
    for piece in sorted(vocabulary, key=vocabulary.get):
        text = piece.removesuffix(WORD_END)
        if all(c in byte_of for c in text) and text:
            pieces.append((bytes(byte_of[c] for c in text), piece != text))
    known = set(pieces)
    return pieces + [(bytes([b]), ends) for b in range(256) for ends in (False, True) if (bytes([b]), ends) not in known]


class PieceLattice:
    """All ways to cut words into pieces, where exactly the last piece ends the word."""

    def __init__(self, pieces: list[tuple[bytes, bool]]) -> None:
        self.size = len(pieces)
        texts = sorted({text for text, _ in pieces})
        self.longest = max(map(len, texts))
        keys = np.array([self._key(text) for text in texts], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        row = {texts[i]: k for k, i in enumerate(order)}
        self.piece = np.full((2, len(texts) + 1), self.size, dtype=np.int64)  # [ends a word, text]; last: no such piece
        for number, (text, ends) in enumerate(pieces):
            self.piece[int(ends), row[text]] = number

    @staticmethod
    def _key(text: bytes) -> int:
        key = 0
        for byte in text:
            key = (key * int(RADIX) + byte + 1) % (1 << 64)
        return key

    def _parts(self, word: bytes, scores: np.ndarray, backwards: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Parts of one long word: the first start, and per start and piece length the piece and its score."""
        letters = np.frombuffer(word, np.uint8)[:, None]
        starts = range(0, len(word), LONG_WORD)
        for first in reversed(starts) if backwards else starts:
            size = min(LONG_WORD, len(word) - first)
            pieces = np.full((size, self.longest), self.size, dtype=np.int64)
            window = letters[first:first + size + self.longest - 1]
            for length, edge in enumerate(self._edges(window, ends=first + len(window) == len(word)), 1):
                pieces[:min(size, len(edge)), length - 1] = edge[:size, 0]
            yield first, pieces, scores[pieces]

    def _reached(self, word: bytes, scores: np.ndarray) -> np.ndarray:
        """Log probability of all ways to reach each position of a long word."""
        reached, lengths = np.zeros(len(word) + 1), np.arange(self.longest)
        arriving = np.full((self.longest + 1, self.longest), -np.inf)  # by end, in turn, and piece length
        for first, _, gains in self._parts(word, scores):
            for start, gain in enumerate(gains, first):
                arriving[(start + 1 + lengths) % len(arriving), lengths] = reached[start] + gain
                reached[start + 1] = self._sum(arriving[(start + 1) % len(arriving)])
        return reached

    def _add_long(self, word: bytes, weight: float, scores: np.ndarray, counts: np.ndarray) -> None:
        """Add the expected uses of each piece in a long word to ``counts``."""
        before, after = self._reached(word, scores), np.full(len(word) + 1 + self.longest, -np.inf)
        after[len(word)] = 0
        for first, pieces, gains in self._parts(word, scores, backwards=True):
            for i in range(len(pieces) - 1, -1, -1):
                start = first + i
                gains[i] += after[start + 1:start + 1 + self.longest]
                after[start] = self._sum(gains[i])
                gains[i] += before[start] - before[-1]
            counts += np.bincount(pieces.ravel(), np.exp(gains.ravel()) * weight, self.size + 1)

    @staticmethod
    def _groups(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of equally long words, and their bytes with one word per column; empty and long words are skipped."""
        lengths = np.fromiter((len(word) if len(word) <= LONG_WORD else 0 for word in words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        ranked = lengths[order]
        start = int(np.searchsorted(ranked, 0, side="right"))
        while start < len(words):
            length = int(ranked[start])
            end = min(int(np.searchsorted(ranked, length, side="right")), start + max(1, GROUP_BYTES // length))
            chosen = order[start:end]
            yield chosen, np.frombuffer(b"".join([words[i] for i in chosen]), np.uint8).reshape(-1, length).T
            start = end

    def _edges(self, letters: np.ndarray, ends: bool = True) -> list[np.ndarray]:
        """For each piece length, the piece at each start; where the word ends here, those that reach the end are word ends."""
        edges, key = [], np.zeros(letters.shape, dtype=np.uint64)
        for length in range(1, min(self.longest, len(letters)) + 1):
            key = key[:len(letters) - length + 1] * RADIX + letters[length - 1:] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            at = np.where(self.keys[at] == key, at, len(self.keys))
            piece = self.piece[0][at]
            if ends:
                piece[-1] = self.piece[1][at[-1]]
            edges.append(piece)
        return edges

    @staticmethod
    def _sum(terms: list[np.ndarray]) -> np.ndarray:
        """Log of the sum of exponentials."""
        stacked = np.stack(terms)
        top = np.maximum(stacked.max(axis=0), -1e300)
        return top + np.log(np.maximum(np.exp(stacked - top).sum(axis=0), 1e-300))

    def _forward(self, edges: list[np.ndarray], scores: np.ndarray, length: int) -> list[np.ndarray]:
        """Log probability of all ways to reach each position."""
        reached = [np.zeros(edges[0].shape[1])]
        for end in range(1, length + 1):
            reached.append(self._sum([reached[end - k] + scores[edges[k - 1][end - k]] for k in range(1, min(end, self.longest) + 1)]))
        return reached

    def log_probabilities(self, words: list[bytes], scores: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability over all its segmentations."""
        padded, found = np.r_[scores, -np.inf], np.zeros(len(words))
        for chosen, letters in self._groups(words):
            found[chosen] = self._forward(self._edges(letters), padded, len(letters))[-1]
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                found[i] = self._reached(word, padded)[-1]
        return found

    def expected_counts(self, words: list[bytes], weights: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations by their probability."""
        padded, counts = np.r_[scores, -np.inf], np.zeros(self.size + 1)
        for chosen, letters in self._groups(words):
            length = len(letters)
            edges = self._edges(letters)
            before = self._forward(edges, padded, length)
            after, used, shares = [np.zeros(len(chosen))], [], []
            for start in range(length - 1, -1, -1):
                pieces = [edges[k][start] for k in range(min(length - start, self.longest))]
                terms = [padded[piece] + rest for piece, rest in zip(pieces, after, strict=False)]
                used += pieces
                shares += [np.exp(before[start] + term - before[-1]) * weights[chosen] for term in terms]
                after.insert(0, self._sum(terms))
            counts += np.bincount(np.concatenate(used), weights=np.concatenate(shares), minlength=self.size + 1)
        for word, weight in zip(words, weights, strict=True):
            if len(word) > LONG_WORD:
                self._add_long(word, weight, padded, counts)
        return counts[:-1]
