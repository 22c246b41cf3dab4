"""Set operations on trigrams (substrings of three code points), vectorized over batches of texts with NumPy.

Each trigram packs losslessly into one integer, which is many times faster than extracting substrings in SQL. A batch's
trigram sets are stored in one sorted array, with the text index in the high bits and a trigram id in the low 32 bits.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from plantstack.functions.columns import ColumnOrName

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trigrams are counted by hash bucket, which keeps the frequency table at a fixed size.
_N_HASH_BUCKETS = 2**18

_CHUNK_BYTES = 2**18
_CHUNK_PAIRS = 2**16


def _extract_trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and packed code of every trigram, including duplicates."""
    texts = [text or "" for text in texts]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    text_ids = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64))
    same_text = text_ids[:-2] == text_ids[2:]
    return (
        text_ids[:-2][same_text],
        (code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:])[same_text],
    )


def _hash_to_bucket(codes: np.ndarray, n_buckets: int = _N_HASH_BUCKETS) -> np.ndarray:
    """Assign buckets by multiplicative hashing, which also spreads out similar codes such as those of digits."""
    return (
        codes.astype(np.uint64)
        * np.uint64(0x9E3779B97F4A7C15)
        // np.uint64(2**64 // n_buckets)
    ).astype(np.int64)


def _sorted_distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def _iter_chunks(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Split a batch into chunks of about `_CHUNK_BYTES`, as intermediate arrays are dozens of times the text size."""
    n_bytes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() for column in columns
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(n_bytes) // _CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *boundaries, len(n_bytes)]):
        yield [column[start:end] for column in columns]


def _compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    n = len(left)
    text_ids, codes = _extract_trigrams(left.to_pylist() + right.to_pylist())
    entries = _sorted_distinct(text_ids << 32 | pd.factorize(codes)[0])
    sizes = np.bincount(entries >> 32, minlength=2 * n).reshape(2, n)
    union_sizes = np.bincount(_sorted_distinct(entries % (n << 32)) >> 32, minlength=n)
    return pa.array(
        (sizes.sum(axis=0) - union_sizes) / np.maximum(union_sizes, 1),
        mask=sizes.min(axis=0) == 0,
    )


def _compute_signatures(
    texts: pa.Array, log_frequencies: np.ndarray, prefix_fraction: float, n_extra: int
) -> pa.Array:
    text_ids, codes = _extract_trigrams(texts.to_pylist())
    trigram_ids, unique_codes = pd.factorize(codes)
    frequency_order = np.lexsort(
        (unique_codes, log_frequencies[_hash_to_bucket(unique_codes)])
    )
    entries = _sorted_distinct(
        text_ids << 32 | np.argsort(frequency_order)[trigram_ids]
    )
    text_ids = entries >> 32
    codes = unique_codes[frequency_order][entries % 2**32]

    sizes = np.bincount(text_ids, minlength=len(texts))
    masks = np.zeros((2, len(texts)), np.int64)
    bits = _hash_to_bucket(codes, 128)
    np.bitwise_or.at(masks, (bits // 64, text_ids), 1 << bits % 64)

    ranks = np.arange(len(text_ids)) - (np.cumsum(sizes) - sizes)[text_ids]
    in_prefix = ranks < (sizes * prefix_fraction).astype(np.int64)[text_ids] + n_extra
    offsets = np.searchsorted(text_ids[in_prefix], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    prefixes = pa.ListArray.from_arrays(offsets, codes[in_prefix])
    return pa.StructArray.from_arrays(
        [sizes.astype(np.int32), *masks, prefixes], ["size", "low", "high", "rarest"]
    )


def _popcount(words: np.ndarray) -> np.ndarray:
    words = words.view(np.uint64)
    words = words - (words >> 1 & 0x5555555555555555)
    words = (words & 0x3333333333333333) + (words >> 2 & 0x3333333333333333)
    return (
        (words + (words >> 4) & 0x0F0F0F0F0F0F0F0F) * 0x0101010101010101 >> 56
    ).view(np.int64)


def find_similar_pairs(
    texts: pa.Array, groups: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Match each of the first `len(thresholds)` texts to the remaining texts in its group that meet its threshold.

    Yields chunks of left indices, right indices and Jaccard similarities, which are always above 0. All pairs for a
    given left text are in the same chunk.
    """
    text_ids, codes = _extract_trigrams(texts.to_pylist())
    masks = np.zeros((2, len(texts)), np.int64)
    bits = _hash_to_bucket(codes, 128)
    np.bitwise_or.at(masks, (bits // 64, text_ids), 1 << bits % 64)

    # Assign a separate token id to each (group, trigram) pair, in order of ascending frequency.
    tokens = pd.factorize(
        pd.factorize(groups)[0][text_ids] << 32 | pd.factorize(codes)[0]
    )[0]
    entries = _sorted_distinct(
        text_ids << 32 | np.argsort(np.argsort(np.bincount(tokens)))[tokens]
    )
    text_ids, tokens = entries >> 32, entries % 2**32
    sizes = np.bincount(text_ids, minlength=len(texts))
    suffix_sizes = np.cumsum(sizes)[text_ids] - np.arange(len(text_ids))
    suffix_fractions = suffix_sizes / sizes[text_ids]

    # Prune candidates with prefix, positional and bitmap filters: from the first shared trigram on, both texts must
    # have enough trigrams left to reach the threshold, and their bit masks must not differ too much.
    n_left_entries = np.searchsorted(text_ids, len(thresholds))
    keys = 2 * tokens - suffix_fractions
    index = n_left_entries + np.argsort(keys[n_left_entries:])
    probes = np.flatnonzero(
        suffix_fractions[:n_left_entries] >= thresholds[text_ids[:n_left_entries]]
    )
    starts = np.searchsorted(keys[index], 2 * tokens[probes] - 1)
    counts = (
        np.searchsorted(
            keys[index], 2 * tokens[probes] - thresholds[text_ids[probes]], "right"
        )
        - starts
    )
    pair_offsets = (np.cumsum(counts) - counts)[
        np.searchsorted(text_ids[probes], text_ids[probes])
    ]
    boundaries = np.flatnonzero(np.diff(pair_offsets // _CHUNK_PAIRS)) + 1
    indexed_text_ids = text_ids[index]
    max_diff_ratio = (1 - thresholds) / (1 + thresholds)
    for probe, start, count in zip(
        *(np.split(values, boundaries) for values in (probes, starts, counts))
    ):
        hits = np.repeat(start - np.cumsum(count) + count, count) + np.arange(
            count.sum()
        )
        a, b = np.repeat(text_ids[probe], count), indexed_text_ids[hits]
        candidates = np.flatnonzero(
            sum(_popcount(m[a] ^ m[b]) for m in masks)
            <= max_diff_ratio[a] * (sizes[a] + sizes[b])
        )
        max_overlap = np.minimum(
            np.repeat(suffix_sizes[probe], count)[candidates],
            suffix_sizes[index[hits[candidates]]],
        )
        a, b = a[candidates], b[candidates]
        pairs = _sorted_distinct(
            (a << 32 | b)[
                max_overlap >= thresholds[a] * (sizes[a] + sizes[b] - max_overlap)
            ]
        )
        if len(pairs):
            a, b = pairs >> 32, pairs % 2**32
            similarity = np.concatenate(
                [
                    _compute_similarities(*chunk)
                    for chunk in _iter_chunks(texts.take(a), texts.take(b))
                ]
            )
            is_match = similarity >= thresholds[a]
            yield a[is_match], b[is_match], similarity[is_match]


def trigram_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two texts' trigram sets, or null if either set is empty."""

    @arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_similarities(*chunk) for chunk in _iter_chunks(left, right)]
        )

    return similarity(left, right)


def trigram_log_frequencies(texts_df: DataFrame) -> np.ndarray:
    """Return log-scaled trigram frequencies for a single-column DataFrame, as one byte per hash bucket."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_HASH_BUCKETS, np.int64)
        for batch in batches:
            for [chunk] in _iter_chunks(batch[0]):
                counts += np.bincount(
                    _hash_to_bucket(_extract_trigrams(chunk.to_pylist())[1]),
                    minlength=_N_HASH_BUCKETS,
                )
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    bucket_counts = (
        texts_df.mapInArrow(count_trigrams, "slot bigint, n bigint")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    log_frequencies = np.zeros(_N_HASH_BUCKETS, np.uint8)
    log_frequencies[bucket_counts[0].to_numpy()] = 4 * np.log2(
        bucket_counts[1].to_numpy()
    )
    return log_frequencies


def trigram_signature(
    text: ColumnOrName,
    log_frequencies: np.ndarray,
    prefix_fraction: float,
    n_extra: int,
) -> Column:
    """Return a struct of the distinct trigram count (`size`), a 128-bit mask (`low`, `high`) and a prefix (`rarest`).

    The prefix holds the codes of the rarest `prefix_fraction` of the text's trigrams plus `n_extra` more, using the
    same global ordering for all texts.
    """

    @arrow_udf("size int, low bigint, high bigint, rarest array<bigint>")
    def signature(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_signatures(chunk, log_frequencies, prefix_fraction, n_extra)
                for [chunk] in _iter_chunks(texts)
            ]
        )

    return signature(text)
