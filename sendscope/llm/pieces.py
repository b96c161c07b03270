"""A fixed subword vocabulary and the lattice of all possible word segmentations."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from sendscope.llm.arrays import sizes_to_offsets, run_start_mask, chunk_slices

DEFAULT_MODEL = "piece_bpe_32k.model"
# The symbol that represents a space in SentencePiece vocabularies.
SPACE_MARK = "▁"
MAX_BATCH_TEXT_BYTES = 2**24


@dataclass(frozen=True)
class PieceVocabulary:
    """The pieces of a SentencePiece model that can match text, with their scores."""

    model: bytes
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_fallback: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceVocabulary":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` under ``$TOKENIZER_DIR``."""
        model = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        pieces = tuple(processor.id_to_piece(normal_ids))
        scores = tuple(processor.get_score(normal_ids))
        return cls(model, pieces, scores, any(map(processor.is_byte, ids)))

    @property
    def unknown(self) -> int:
        """The piece id used for out-of-vocabulary characters."""
        return len(self.pieces)


@dataclass(frozen=True)
class LatticeLevel:
    """The edges that end at one character offset, across all segments at least that long.

    Edge ``i`` is labelled ``pieces[i]`` and runs from node ``starts[i]`` to node ``ends[rows[i]]``.
    A node's incoming edges are contiguous, start at its offset in ``firsts`` and are ordered from
    the longest piece to the shortest.
    """

    ends: np.ndarray
    firsts: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    pieces: np.ndarray


@dataclass(frozen=True)
class Lattice:
    """A lattice over a batch of words, with a node before each word and after each character.

    Every path passes through any node that no piece spans. Words are split at these nodes into
    *segments*, which all start from node 0, so even text without spaces has short segments.
    """

    code_points: np.ndarray
    # Per node: the id of the piece of each length that ends there, longest first, or -1 if none.
    matches: np.ndarray
    # Per segment: its last node, its length in characters and the index of its word.
    last_nodes: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    def levels(self, backwards: bool = False) -> Iterator[LatticeLevel]:
        """Yield each level across all segments, so dynamic programming is vectorised per level."""
        order = np.argsort(self.lengths)
        lengths = self.lengths[order]
        first_nodes = (self.last_nodes - self.lengths)[order]
        depths = range(1, lengths.max(initial=0) + 1)
        for depth in reversed(depths) if backwards else depths:
            ends = first_nodes[np.searchsorted(lengths, depth) :] + depth
            matches = self.matches[ends]
            rows, columns = np.nonzero(matches >= 0)
            piece_lengths = matches.shape[1] - columns
            starts = (ends[rows] - piece_lengths) * (piece_lengths < depth)
            yield LatticeLevel(
                ends,
                np.flatnonzero(run_start_mask(rows)),
                rows,
                starts,
                matches[rows, columns],
            )

    def totals(self, node_values: np.ndarray) -> np.ndarray:
        """Sum the values at each segment's last node, grouped by word."""
        return np.add.reduceat(
            node_values[self.last_nodes], np.flatnonzero(run_start_mask(self.words))
        )


class PieceMatcher:
    """An Aho-Corasick automaton that finds every occurrence of every piece in one pass."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._unknown = vocabulary.unknown
        self._fuses_unknown = not vocabulary.byte_fallback
        self._lengths = np.array([len(piece) for piece in vocabulary.pieces])
        alphabet = set("".join(vocabulary.pieces))
        self._gap = next(
            char for char in map(chr, range(1, 0xD800)) if char not in alphabet
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(vocabulary.pieces):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def lattices(
        self, words: list[str], target_nodes: int = 2**17
    ) -> Iterator[tuple[slice, Lattice]]:
        """Yield slices of ``words`` with their lattices, each of about ``target_nodes`` nodes."""
        for word_slice in chunk_slices(
            sizes_to_offsets(len(word) + 1 for word in words), target_nodes
        ):
            yield word_slice, self._lattice(words[word_slice])

    def _lattice(self, words: list[str]) -> Lattice:
        text = self._gap + self._gap.join(words)
        flat_matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(text)), np.int32
        )
        ends, piece_ids = flat_matches.reshape(-1, 2).T
        matches = np.full((len(text), self._lengths.max()), -1, np.int32)
        matches[:, -1] = self._unknown
        matches[ends, -self._lengths[piece_ids]] = piece_ids
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        is_separator = np.zeros(len(text), bool)
        is_separator[sizes_to_offsets(len(word) + 1 for word in words)[:-1]] = True

        start_counts = np.bincount(
            ends - self._lengths[piece_ids] + 1, minlength=len(text)
        )
        is_spanned = (
            np.cumsum(start_counts - np.bincount(ends, minlength=len(text))) > 0
        )
        # A tokenizer may merge consecutive unknown characters, so keep them in one segment.
        is_unknown = (matches[:, -1] == self._unknown) & ~is_separator
        is_spanned[:-1] |= is_unknown[:-1] & is_unknown[1:] & self._fuses_unknown
        boundaries = np.flatnonzero(~is_spanned)
        is_segment_end = ~is_separator[boundaries[1:]]
        last_nodes = boundaries[1:][is_segment_end]
        lengths = np.diff(boundaries)[is_segment_end]
        return Lattice(
            code_points,
            matches,
            last_nodes,
            lengths,
            np.cumsum(is_separator)[last_nodes] - 1,
        )


@dataclass(frozen=True)
class WordBags:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed once."""

    words: list[str]
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[list[str]]) -> "WordBags":
        word_arrays = [pa.array(words, pa.large_string()) for words in texts]
        encoded = pa.concat_arrays(word_arrays).dictionary_encode()
        codes = encoded.indices.to_numpy()
        return cls(
            encoded.dictionary.to_pylist(),
            codes,
            sizes_to_offsets(map(len, word_arrays)),
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the values of the words in each text."""
        totals = np.zeros(len(self.bounds) - 1, word_values.dtype)
        non_empty = np.flatnonzero(np.diff(self.bounds))
        totals[non_empty] = np.add.reduceat(
            word_values[self.codes], self.bounds[non_empty]
        )
        return totals
