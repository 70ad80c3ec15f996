"""Sets of word shingles and their SuperMinHash signatures (Ertl, 2017)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import lengths_to_bounds, concat_ranges, slice_by_bytes
from tallyhouse.llm.words import HASH_MULTIPLIER, extend_hashes, mix64, split

_FRACTION_BITS = np.uint64(40)
_UNSET = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """Shingle hashes for a batch. The set for text ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``, sorted ascending."""

    hashes: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's distinct shingles of ``shingle_size`` words as 64-bit hashes.

    A shorter text produces a single shingle, or none if it has no words.
    """
    chunks = [
        _shingle_slice(texts[rows], shingle_size) for rows in slice_by_bytes(texts)
    ]
    return ShingleSets(
        np.concatenate([chunk.hashes for chunk in chunks]),
        lengths_to_bounds(np.concatenate([chunk.sizes() for chunk in chunks])),
    )


def _shingle_slice(texts: pa.Array, shingle_size: int) -> ShingleSets:
    words = split(texts)
    counts = np.maximum(words.counts() - shingle_size + 1, words.counts() > 0)
    # Zero-pad the end of each text so that a short text still fills one shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_size - 1), 0)
    shingle_starts = concat_ranges(
        words.bounds[:-1] + np.arange(len(texts)) * (shingle_size - 1), counts
    )
    hashes = padded[shingle_starts]
    for offset in range(1, shingle_size):
        hashes = extend_hashes(hashes, padded[shingle_starts + offset])
    bounds = lengths_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[bounds[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[is_first_occurrence], lengths_to_bounds(is_first_occurrence)[bounds]
    )


def super_minhash(sets: ShingleSets, num_slots: int, seed: int = 0) -> np.ndarray:
    """Compute a signature of ``num_slots`` values for each set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.
    Each element permutes the slots with a Fisher-Yates shuffle and generates the value ``j`` plus a
    fraction for the slot of rank ``j``; each slot keeps its minimum. An element therefore supplies
    the minimum for few slots, which roughly halves the variance of plain MinHash for small sets.
    Rank ``j`` is processed for all elements at once, and a set stops early once all of its slots
    are filled, since later values can only be larger.
    """
    signatures = np.full((len(sets.bounds) - 1, num_slots), _UNSET)
    set_indices = np.repeat(np.arange(len(signatures)), sets.sizes())
    rng_states = sets.hashes ^ np.uint64(seed)
    permutations = perm_offsets = None
    for rank in range(num_slots):
        rng_states += HASH_MULTIPLIER
        random_bits = mix64(rng_states)
        slot_indices = rank + (
            (random_bits >> _FRACTION_BITS).view(np.int64) * (num_slots - rank)
            >> (64 - int(_FRACTION_BITS))
        )
        if rank:
            swap_indices = perm_offsets + slot_indices
            slot_indices = permutations[swap_indices]
            permutations[swap_indices] = permutations[perm_offsets + rank]
        candidate_values = (
            random_bits & np.uint64(2 ** int(_FRACTION_BITS) - 1)
            | np.uint64(rank) << _FRACTION_BITS
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * num_slots + slot_indices,
            candidate_values,
        )

        is_active = (signatures == _UNSET).any(axis=1)[set_indices]
        set_indices = set_indices[is_active]
        rng_states = rng_states[is_active]
        if not len(set_indices):
            break
        if rank:
            perm_offsets = perm_offsets[is_active]
        else:
            # Large sets finish in the first round, so their permutations never need to be allocated.
            perm_offsets = np.arange(len(set_indices)) * num_slots
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)),
                len(set_indices),
            )
            permutations[perm_offsets + slot_indices[is_active]] = 0
    return signatures
