"""MinHash signatures of word shingles, with candidate pruning and exact Jaccard verification.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian locality sensitive
hashing for fast similarity search" (2012).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, batched, chain, groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash

from sendscope.llm.arrays import sizes_to_offsets, run_start_mask, split_text_batches

SKETCH_SCHEMA = "size long, digest binary, bands array<long>, signature binary"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512
_MAX_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class MinHash:
    """Detect near-duplicates: texts whose shingle Jaccard similarity is at least ``percent``.

    With the defaults, a pair exactly at the threshold shares no band with probability 2.3e-6, and
    is pruned with probability at most ``miss_probability``. Both fall quickly above the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_hashes: int = 5
    batch_hashes: int = 30
    miss_probability: float = 1e-6
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's word shingles.

        Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is one shingle.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes[:-1] * _ODD_MULTIPLIER + word_hashes[offset:]
        hashes = np.sort(hashes)
        return hashes[run_start_mask(hashes)]

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with the columns in ``SKETCH_SCHEMA``.

        The signature stores one byte of each minimum hash. Byte collisions can let extra pairs
        through pruning, but never cause false negatives.
        """
        rng = np.random.default_rng(self.seed)
        permutations = rng.integers(2**32, size=self.hashes, dtype=np.uint32) | 1
        coeffs = rng.integers(
            2**64, size=(self.bands, self.band_hashes), dtype=np.uint64
        )
        for batch in split_text_batches(batches, _MAX_BATCH_BYTES):
            sizes, digests = [], []
            minhashes = np.full((len(batch), self.hashes), 2**32 - 1, np.uint32)
            for text, row_minhashes in zip(batch["text"].to_pylist(), minhashes):
                hashes = self.shingle_hashes(text)
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes))
                odd_hashes = (hashes >> 32).astype(np.uint32)[:, None] | 1
                for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                    permuted = (
                        odd_hashes[start : start + _SHINGLE_BATCH_SIZE] * permutations
                    )
                    np.minimum(row_minhashes, permuted.min(axis=0), out=row_minhashes)
            buckets = (
                (minhashes.reshape(-1, *coeffs.shape) * coeffs)
                .sum(axis=2)
                .view(np.int64)
            )
            sketches = {
                "size": sizes,
                "digest": digests,
                "bands": list(buckets),
                "signature": [
                    row.tobytes() for row in (minhashes >> 1).astype(np.uint8)
                ],
            }
            keys = batch.drop_columns("text")
            yield pa.record_batch(dict(zip(keys.column_names, keys.columns)) | sketches)

    def list_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with ``shingles``, an array of its shingle hashes."""
        for batch in split_text_batches(batches, _MAX_BATCH_BYTES):
            hashes = [
                self.shingle_hashes(text).view(np.int64)
                for text in batch["text"].to_pylist()
            ]
            shingles = pa.ListArray.from_arrays(
                sizes_to_offsets(map(len, hashes)), np.concatenate(hashes)
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    def fewest_matches(self, num_hashes: int) -> int:
        """Return the minimum matches a pair needs among ``num_hashes`` hashes to avoid pruning.

        Under a uniform prior and given m matches in n, the posterior probability of similarity >= t
        is P(Binomial(n + 1, t) <= m). A pair exactly at t has that few matches at most 1 / (1 - t)
        times as often, and each batch can cause a false negative; the bound corrects for both.
        """
        t, trials = self.percent / 100, num_hashes + 1
        bound = (
            self.miss_probability * (1 - t) / math.ceil(self.hashes / self.batch_hashes)
        )
        binomial = np.ones(1)
        for _ in range(trials):
            binomial = np.convolve(binomial, [1 - t, t])
        return sum(posterior < bound for posterior in accumulate(binomial.tolist()))

    @cached_property
    def _checkpoints(self) -> list[tuple[slice, int]]:
        """The slice for each batch of hashes, with the cumulative matches required after it."""
        bounds = [*range(0, self.hashes, self.batch_hashes), self.hashes]
        return [
            (slice(start, end), self.fewest_matches(end))
            for start, end in pairwise(bounds)
        ]

    def survivors(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the indices of the ``candidates`` that pass pruning, by descending match count."""
        indices = np.arange(len(candidates))
        matches = np.zeros(len(candidates), np.int64)
        for hash_slice, min_matches in self._checkpoints:
            if not len(indices):
                break
            matches += (candidates[indices, hash_slice] == signature[hash_slice]).sum(
                axis=1
            )
            indices = indices[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return indices[np.argsort(-matches)]

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two full, sorted shingle hash sets meet the exact Jaccard threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )

    def link_tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield enough edges (``a``, ``b``) between roots to connect each tile's near-duplicates.

        Rows must be sorted by the tile key, ``leader`` and ``part``. Each row holds a node's
        current component ``root``, its sketch and its ``shingles``.
        """
        rows = chain.from_iterable(map(_iter_tile_rows, batches))
        tiles = (
            zip(*(row[1:] for row in group))
            for _, group in groupby(rows, itemgetter(0))
        )
        for edges in batched(
            chain.from_iterable(starmap(self._link_tile, tiles)), 10_000
        ):
            yield pa.record_batch(list(np.array(edges).T), ["a", "b"])

    def _link_tile(
        self, roots: Sequence, bands: Sequence, signatures: Sequence, shingles: Sequence
    ) -> Iterator[tuple[int, int]]:
        """Link each node to earlier near-duplicates in other components that share an LSH band."""
        labels = np.array(roots)
        bands = np.stack(bands)
        signatures = np.stack(signatures)
        for i in range(1, len(labels)):
            unconnected = np.flatnonzero(labels[:i] != labels[i])
            candidates = unconnected[(bands[unconnected] == bands[i]).any(axis=1)]
            for j in candidates[self.survivors(signatures[i], signatures[candidates])]:
                if labels[j] != labels[i] and self.are_alike(shingles[i], shingles[j]):
                    low, high = sorted((labels[i], labels[j]))
                    labels[labels == high] = low
        return (
            (root, low) for root, low in set(zip(roots, labels.tolist())) if root != low
        )


def _iter_tile_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(
        zip(batch["leader"].to_pylist(), batch["part"].to_pylist()),
        batch["root"].to_pylist(),
        (bands.values.to_numpy() for bands in batch["bands"]),
        (
            np.frombuffer(signature, np.uint8)
            for signature in batch["signature"].to_pylist()
        ),
        (shingles.values.to_numpy().view(np.uint64) for shingles in batch["shingles"]),
    )
