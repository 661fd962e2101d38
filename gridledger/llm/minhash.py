"""b-bit MinHash sketches of word shingles (Li and König, "b-Bit minwise hashing", 2010).

A text's shingles are hashed with 256 hash functions. The MinHash values are grouped into LSH band
keys, on which similar texts collide. Only the two lowest bits of each value are then stored, packed
into 64 bytes, and Jaccard similarity is estimated from the mismatches between two such signatures.

That estimate cannot reliably distinguish 70% from 80%. A longer parity sketch can: it stores one
bit per bin, the parity of the bin's shingle count (Mitzenmacher, Pagh and Pham, "Efficient
estimation for high similarities using odd sketches", 2014). Shared shingles cancel out, so the
Hamming distance of two sketches is a close lower bound on the size of the symmetric difference.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.tasks import hash_all, map_rows, map_texts

NUM_HASHES = 256
BITS_PER_HASH = 2
# A signature stores the MinHash values as bit planes, lowest bit first, in 64-bit words.
WORDS_PER_PLANE = NUM_HASHES // 64
# Probability that the stored bits of two different MinHash values match by chance.
COLLISION_PROBABILITY = 2.0**-BITS_PER_HASH
# Maximum probability that a pair exactly at the threshold shares no band (a false negative).
MISS_RATE = 1e-5
# A pair is pruned only if its estimate is this many standard errors below the threshold.
MARGIN = 5
SHINGLE_BATCH_SIZE = 512
# Parity sketch size is a power of two: at least this many bits per shingle, within these limits.
PARITY_BITS, PARITY_LIMITS = 4, (64, 1 << 18)
# Parity sketch pairs are compared in batches that fit in the CPU cache.
PARITY_BATCH_BYTES = 1 << 17

_ODD_MULTIPLIERS = hash_all(str(i).encode() for i in range(NUM_HASHES)) | np.uint64(1)
_PERMUTATIONS = _ODD_MULTIPLIERS.astype(np.uint32)


class SimilarityConfig(NamedTuple):
    """Texts match if the Jaccard similarity of their ``words``-word shingles is >= ``percent``."""

    words: int = 5
    percent: int = 80

    def allows(self, difference_size, total_size):
        """Return whether two sets match, given their symmetric difference size and summed sizes."""
        return 100 * (total_size - difference_size) >= self.percent * (
            total_size + difference_size
        )

    @property
    def band_size(self) -> int:
        """The largest band size that satisfies ``MISS_RATE``, which minimizes candidate pairs."""
        threshold = self.percent / 100
        valid_sizes = [
            n
            for n in range(1, 33)
            if (1 - threshold**n) ** (NUM_HASHES // n) <= MISS_RATE
        ]
        return max(valid_sizes, default=1)

    @property
    def least_estimate(self) -> float:
        match_rate = (
            COLLISION_PROBABILITY + (1 - COLLISION_PROBABILITY) * self.percent / 100
        )
        return correct_for_collisions(
            match_rate - MARGIN * math.sqrt(match_rate * (1 - match_rate) / NUM_HASHES)
        )


def correct_for_collisions(match_rate):
    """Convert a MinHash match rate to Jaccard similarity, correcting for chance collisions."""
    return (match_rate - COLLISION_PROBABILITY) / (1 - COLLISION_PROBABILITY)


def split_words(text: str | None) -> list[bytes]:
    """Split on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def build_shingle_sets(
    texts: Sequence[str | None], shingle_size: int
) -> list[np.ndarray]:
    """Return each text's distinct shingles, dictionary-encoded as collision-free ids from 0."""
    vocabulary = defaultdict(count(1).__next__)
    shingle_sets = []
    for words in map(split_words, texts):
        # Word id 0 is reserved for padding texts shorter than one shingle.
        word_ids = np.zeros(max(len(words), shingle_size), np.uint32)
        word_ids[: len(words)] = np.fromiter(
            map(vocabulary.__getitem__, words), np.uint32
        )
        windows = sliding_window_view(word_ids, shingle_size)[: len(words)]
        buffers = [None, pa.py_buffer(windows.tobytes())]
        shingle_type = pa.binary(shingle_size * word_ids.itemsize)
        shingle_sets.append(
            pa.Array.from_buffers(shingle_type, len(windows), buffers).unique()
        )
    shingle_ids = (
        pa.concat_arrays(shingle_sets)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.intp)
    )
    return np.split(
        shingle_ids, np.cumsum([len(shingles) for shingles in shingle_sets])[:-1]
    )


def hashed_shingles(text: Column | str, shingle_size: int) -> Column:
    """Return the 64-bit hashes of a full text's distinct shingles."""

    def hash_shingles(value: str) -> np.ndarray:
        return _compute_shingle_hashes(split_words(value), shingle_size).view(np.int64)

    return map_texts(text, lambda: hash_shingles, "array<long>")


def sketch_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each ``(id, text)`` row to ``id, words, size, digest, signature, parity, bands``.

    ``size`` is the number of distinct 64-bit shingle hashes, and equal shingle sets have the same
    128-bit ``digest``. A text with no words has size 0 and nulls in the remaining columns.
    """
    band_size = config.band_size
    num_banded_hashes = NUM_HASHES - NUM_HASHES % band_size

    def sketch_rows(rows):
        for doc_id, text in rows:
            if not (words := split_words(text)):
                yield doc_id, 0, 0, None, None, None, None
                continue
            shingles = _compute_shingle_hashes(words, config.words)
            mixed_hashes = _mix_bits(shingles)
            minhashes = _compute_minhashes(mixed_hashes)
            planes = (
                minhashes >> np.arange(BITS_PER_HASH, dtype=np.uint64)[:, None]
            ) & np.uint64(1)
            signature = np.packbits(planes.astype(np.uint8)).view(np.int64)
            bands = (
                (minhashes * _ODD_MULTIPLIERS)[:num_banded_hashes]
                .reshape(-1, band_size)
                .sum(axis=1)
                .view(np.int64)
            )
            digest = xxhash.xxh3_128_digest(shingles)
            yield doc_id, len(words), len(shingles), digest, signature, _compute_parity(
                mixed_hashes
            ), bands

    schema = """id long, words long, size long, digest binary,
        signature array<long>, parity binary, bands array<long>"""
    return map_rows(docs.select("id", "text"), sketch_rows, schema)


def estimate_jaccard(left_col: str, right_col: str) -> Column:
    """Estimate Jaccard similarity from two signature columns."""

    def build_mismatch_count_sql(word_index: int) -> str:
        indices = range(word_index, BITS_PER_HASH * WORDS_PER_PLANE, WORDS_PER_PLANE)
        return f"bit_count({' | '.join(f'({left_col}[{n}] ^ {right_col}[{n}])' for n in indices)})"

    return correct_for_collisions(
        1
        - F.expr(" + ".join(map(build_mismatch_count_sql, range(WORDS_PER_PLANE))))
        / NUM_HASHES
    )


def estimate_pairwise_jaccard(
    left_signatures: np.ndarray, right_signatures: np.ndarray
) -> np.ndarray:
    """Compute :func:`estimate_jaccard` for every pair of rows from two signature arrays."""
    left, right = (
        side.view(np.uint64).T.copy() for side in (left_signatures, right_signatures)
    )
    mismatches = np.zeros((len(left_signatures), len(right_signatures)), np.uint16)
    for word_index in range(WORDS_PER_PLANE):
        word_slice = slice(word_index, None, WORDS_PER_PLANE)
        plane_diffs = map(np.bitwise_xor.outer, left[word_slice], right[word_slice])
        mismatches += np.bitwise_count(reduce(np.bitwise_or, plane_diffs))
    return correct_for_collisions(1 - mismatches / NUM_HASHES)


def symmetric_difference_lower_bounds(
    parities: Sequence[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on symmetric difference size for each index pair into ``parities``."""
    sketches = [np.frombuffer(parity, np.uint64) for parity in parities]
    widths = np.array([len(sketch) for sketch in sketches])
    shared_widths = np.minimum(widths[left], widths[right])
    lower_bounds = np.zeros(len(left), int)
    for width in np.flatnonzero(np.bincount(shared_widths)).tolist():
        # XOR-folding a sketch is equivalent to building it with fewer bins.
        folded = np.zeros((len(sketches), width), np.uint64)
        for i in np.flatnonzero(widths >= width):
            np.bitwise_xor.reduce(sketches[i].reshape(-1, width), out=folded[i])
        pairs = np.flatnonzero(shared_widths == width)
        batch_size = PARITY_BATCH_BYTES // (8 * width)
        for batch in np.split(pairs, range(batch_size, len(pairs), batch_size)):
            diff_bits = folded.take(left[batch], axis=0) ^ folded.take(
                right[batch], axis=0
            )
            lower_bounds[batch] = np.bitwise_count(diff_bits).sum(
                axis=1, dtype=np.uint32
            )
    return lower_bounds


def _compute_parity(shingles: np.ndarray) -> bytes:
    min_bins, max_bins = PARITY_LIMITS
    num_bins = min(
        max(1 << (PARITY_BITS * len(shingles) - 1).bit_length(), min_bins), max_bins
    )
    counts = np.bincount(
        (shingles >> np.uint64(32)).view(np.int64) & num_bins - 1, minlength=num_bins
    )
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects all output bits."""
    for multiplier in _ODD_MULTIPLIERS[:2]:
        values = (values ^ (values >> np.uint64(32))) * multiplier
    return values ^ (values >> np.uint64(32))


def _compute_shingle_hashes(words: Sequence[bytes], shingle_size: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. Text shorter than ``shingle_size`` is one shingle."""
    hashes = word_hashes = hash_all(words)
    for offset in range(1, min(shingle_size, len(words))):
        hashes = hashes[:-1] * _ODD_MULTIPLIERS[0] + word_hashes[offset:]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    """Return MinHash values, bit-mixed because a product's low bits depend on few input bits."""
    hashes = shingles.astype(np.uint32)[:, None]
    minhashes = np.full(NUM_HASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        permuted = hashes[start : start + SHINGLE_BATCH_SIZE] * _PERMUTATIONS
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    return _mix_bits(minhashes.astype(np.uint64))
