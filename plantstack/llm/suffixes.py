"""Exact substring deduplication using a sparse suffix array that is range-partitioned across the cluster.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022): a byte is removed if it lies
in a window of `min_bytes` that also occurs elsewhere.

1. Suffixes are sampled only at anchors, the minimizers of each window (Roberts et al., 2004). Identical windows have
   an anchor at the same offset, and therefore two suffixes with the same leading bytes (the anchor key, stored as
   `lead`). No repeat is missed.
2. Suffixes with a unique key are dropped. The rest are extracted with the context `after` and `before` the key.
3. Suffixes are range-partitioned into buckets, each sorted with multikey quicksort. Two suffixes with the same key
   mark a repeat if their match, extended in both directions, covers a window. This compares actual bytes, not hashes.
4. Suffixes that share a key with the first or last row of their bucket may have matches in another bucket. They are
   truncated to the part that could match there and sorted again by the opposite context. Few remain after a few
   passes, even for a passage that occurs in most documents, and a final pass repartitions those by key.

Word-level windows use the same steps, on texts in which each word is replaced by a 48-bit hash.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    first,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from plantstack.llm import batches as arrays
from plantstack.llm.corpus import (
    Materializer,
    materialize,
    text_digest,
    text_or_empty,
    unpack_row,
    pack_row,
    workspace,
)
from plantstack.llm.multikey import ByteStrings
from plantstack.operators.lookups import join_lookup, skew_join

MIN_BYTES = 400
MIN_WORDS = 51
BUCKET_ROWS = 16_000

# A record is either a suffix whose key (`lead`) begins at `start` or, if `lead` is null, a repeated span [start, stop).
# `before` is stored reversed, so it reads backwards from the key.
_SUFFIX_RECORD_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "lead": pa.binary(),
        "after": pa.binary(),
        "before": pa.binary(),
    }
)
_ROWS_PER_BATCH = 4096
_CONTEXT_CACHE_SIZE = 30_000
_WORD_HASH_BYTES = 6

# Matches an incomplete UTF-8 sequence at either end of a byte string decoded as Latin-1.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|([\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


def _hash_words(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows with at least `min_words` words, replacing `text` with its concatenated word hashes."""
    for batch in arrays.slice_batches(batches):
        data, text_offsets = arrays.concat_text_bytes(batch["text"])
        starts, lengths = arrays.word_spans(data)
        hashes = (
            arrays.hash_segments(data, starts, lengths)
            .view(np.uint8)
            .reshape(-1, 8)[:, :_WORD_HASH_BYTES]
        )
        offsets = np.searchsorted(starts, text_offsets)
        texts = pa.array(
            [hashes[start:stop].tobytes() for start, stop in pairwise(offsets)],
            pa.large_binary(),
        )
        columns = dict(zip(batch.schema.names, batch.columns), text=texts)
        yield pa.record_batch(columns).filter(np.diff(offsets) >= min_words)


@dataclass(frozen=True)
class _RepeatThreshold:
    """Minimum length of a repeated passage, in bytes or, if `in_words` is set, in words."""

    length: int
    in_words: bool = False

    @property
    def unit_bytes(self) -> int:
        return _WORD_HASH_BYTES if self.in_words else 1

    @property
    def n_bytes(self) -> int:
        return self.length * self.unit_bytes

    def encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return the batches with `text` encoded as `unit_bytes` bytes per unit (byte or word)."""
        return _hash_words(batches, self.length) if self.in_words else batches


def _anchor_key_bytes(min_bytes: int) -> int:
    return (min_bytes + 3) // 4


def _sliding_extremum(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding-window minimum or maximum over `width` values in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def _prune_periodic_anchors(
    positions: np.ndarray, data: np.ndarray, text_offsets: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Drop most anchors in the interior of long periodic runs, which would otherwise have an anchor in every period.

    No repeat is lost: every window of a run also occurs at its start, and the remaining anchors match each other
    and so cover the run.
    """
    gaps = np.diff(positions)
    gap_counts = np.bincount(gaps[gaps <= min_bytes // 8])
    for period in np.flatnonzero(
        gap_counts * np.arange(len(gap_counts)) > max(3 * min_bytes, len(data) // 100)
    ):
        is_periodic = np.pad(data[period:] == data[:-period], (0, period))
        is_periodic[text_offsets[1:] - 1] = False
        runs = np.flatnonzero(np.diff(is_periodic, prepend=False)).reshape(-1, 2)
        keep_mask = np.ones(len(positions), bool)
        for start, stop in runs[runs[:, 1] - runs[:, 0] > 3 * min_bytes]:
            # Prune each run only once, at its shortest period.
            pattern = data[start : start + period].tobytes()
            if (2 * pattern).find(pattern, 1) == period:
                interior = slice(
                    *np.searchsorted(
                        positions, [start + min_bytes + period, stop - min_bytes]
                    )
                )
                keep_mask[interior] = (
                    positions[interior] // period % (min_bytes // 2 // period) == 0
                )
        positions = positions[keep_mask]
    return positions


def _select_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the minimizer positions (`starts`) and key hashes (`leads`) for texts of at least `min_bytes`."""
    key_bytes = _anchor_key_bytes(min_bytes)
    keys_per_window = min_bytes - key_bytes + 1
    for batch in arrays.slice_batches(batches):
        data, text_offsets = arrays.concat_text_bytes(batch["text"])
        key_prefixes = arrays.sliding_uint64_view(data) << np.uint64(
            64 - 8 * min(key_bytes, 8)
        )
        hashes = (key_prefixes * np.uint64(0x9E3779B97F4A7C15) >> 32).astype(np.uint32)
        window_minima = np.pad(
            _sliding_extremum(np.minimum, hashes, keys_per_window), keys_per_window - 1
        )
        positions = np.flatnonzero(
            hashes == _sliding_extremum(np.maximum, window_minima, keys_per_window)
        )
        positions = positions[
            positions + key_bytes
            < text_offsets[np.searchsorted(text_offsets[:-1], positions, "right")]
        ]
        positions = _prune_periodic_anchors(positions, data, text_offsets, min_bytes)

        offsets = np.searchsorted(positions, text_offsets)
        starts = positions - np.repeat(text_offsets[:-1], np.diff(offsets))
        key_hashes = arrays.hash_segments(
            data, positions, np.full(len(positions), key_bytes)
        ).view(np.int64)
        list_cols = {
            "starts": arrays.list_array(offsets, starts),
            "leads": arrays.list_array(offsets, key_hashes),
        }
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "n_bytes": np.diff(text_offsets) - 1,
                **list_cols,
            }
        )


def _to_record_batches(records: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    records = iter(records)
    while rows := list(islice(records, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=_SUFFIX_RECORD_SCHEMA)


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[tuple]:
    """Yield the suffixes at `starts`. One this task has already emitted twice is a known repeat and becomes a span."""
    key_bytes = _anchor_key_bytes(min_bytes)
    emit_counts = Counter()
    for batch in arrays.slice_batches(batches):
        for digest, text, starts in zip(
            *(batch[name].to_pylist() for name in ("digest", "text", "starts"))
        ):
            for start in starts:
                span_start = max(start + key_bytes - min_bytes, 0)
                span_stop = min(start + min_bytes, len(text))
                context = (
                    text[start : start + key_bytes],
                    text[start + key_bytes : span_stop],
                    text[span_start:start][::-1],
                )
                if emit_counts[context] == 2:
                    yield digest, span_start, span_stop, None, None, None
                    continue
                if len(emit_counts) >= _CONTEXT_CACHE_SIZE:
                    emit_counts.clear()
                emit_counts[context] += 1
                yield digest, start, None, *context


def _repeat_extents(
    primary_lcp: np.ndarray, secondary: ByteStrings, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's repeat length on both sides of its key, or -1 if no window around the key repeats.

    The primary context is the side the suffixes are sorted by, and `secondary` is the opposite side. `primary_lcp` is
    the longest common prefix (LCP) of adjacent suffixes, excluding the key, and is negative where keys differ. Suffixes
    that share `depth` such bytes form an LCP interval, in which the best match on the secondary side is a neighbour in
    secondary sort order.
    """
    secondary_rank = np.argsort(secondary.sorted_order())
    primary_extent, secondary_extent = np.full((2, len(secondary_rank)), -1)
    for depth in np.unique(primary_lcp[primary_lcp >= 0]):
        interval_ids = arrays.lengths_to_offsets(primary_lcp < depth)
        branches_at_depth = (
            np.bincount(
                interval_ids[1:][primary_lcp == depth], minlength=interval_ids[-1] + 1
            )
            > 0
        )
        members = np.flatnonzero(branches_at_depth[interval_ids])
        members = members[
            np.argsort(
                interval_ids[members] * len(interval_ids) + secondary_rank[members]
            )
        ]
        left, right = members[:-1], members[1:]
        secondary_lcp = secondary.common_prefix(left, right)
        is_repeat = (interval_ids[left] == interval_ids[right]) & (
            depth + secondary_lcp >= min_match
        )
        for indices in (left[is_repeat], right[is_repeat]):
            primary_extent[indices] = depth
            secondary_extent[indices] = np.maximum(
                secondary_extent[indices], secondary_lcp[is_repeat]
            )
    return primary_extent, secondary_extent


def _compare_bucket(
    batches: Iterator[pa.RecordBatch],
    min_bytes: int,
    forwards: bool,
    is_last: bool = False,
) -> Iterator[tuple]:
    """Sort a bucket by key and primary context, then yield its repeated spans and the suffixes for the next pass."""
    bucket = pa.Table.from_batches(
        (batch.cast(_SUFFIX_RECORD_SCHEMA) for batch in batches), _SUFFIX_RECORD_SCHEMA
    )
    if not bucket.num_rows:
        return
    key_bytes = _anchor_key_bytes(min_bytes)
    direction = slice(None, None, 1 if forwards else -1)
    primary_col, secondary_col = ("after", "before")[direction]
    sort_keys = ByteStrings(
        [
            key + primary
            for key, primary in zip(
                bucket["lead"].to_pylist(), bucket[primary_col].to_pylist()
            )
        ]
    )
    order = sort_keys.sorted_order()
    primary_lcp = sort_keys.common_prefix(order[:-1], order[1:]) - key_bytes
    bucket = bucket.take(order)
    secondary = ByteStrings(bucket[secondary_col].to_pylist())

    digests = bucket["digest"].to_pylist()
    starts = bucket["start"].to_pylist()
    after_extents, before_extents = (
        extent.tolist()
        for extent in _repeat_extents(primary_lcp, secondary, min_bytes - key_bytes)[
            direction
        ]
    )
    for digest, start, n_after, n_before in zip(
        digests, starts, after_extents, before_extents
    ):
        if n_after >= 0:
            yield digest, start - n_before, start + key_bytes + n_after, None, None, None
    if is_last:
        return

    # A suffix's LCP with any suffix in another bucket is bounded by its LCP with this bucket's first or last suffix.
    first_length, last_length = sort_keys.lengths[order[[0, -1]]] - key_bytes
    lcp_with_first = np.minimum.accumulate(np.r_[first_length, primary_lcp])
    lcp_with_last = np.minimum.accumulate(np.r_[primary_lcp, last_length][::-1])[::-1]
    boundary_lcp = np.maximum(lcp_with_first, lcp_with_last)
    seen_contexts = set()
    for row in np.flatnonzero(
        (boundary_lcp >= 0)
        & (key_bytes + boundary_lcp + secondary.lengths >= min_bytes)
    ).tolist():
        key, primary_bytes, secondary_bytes = (
            bucket[name][row].as_py() for name in ("lead", primary_col, secondary_col)
        )
        context = key, *(primary_bytes[: boundary_lcp[row]], secondary_bytes)[direction]
        if context not in seen_contexts:
            seen_contexts.add(context)
            yield digests[row], starts[row], None, *context


def _find_repeated_spans(
    texts: DataFrame,
    threshold: _RepeatThreshold,
    bucket_rows: int,
    materializer: Materializer,
) -> DataFrame:
    """Return possibly overlapping [start, stop) spans covering all repeats around the `starts` of distinct texts."""

    def run_pass(
        df: DataFrame, pass_fn: Callable[..., Iterator[tuple]], **options: bool
    ) -> DataFrame:
        schema = from_arrow_schema(_SUFFIX_RECORD_SCHEMA)
        return materializer(
            df.mapInArrow(
                lambda batches: _to_record_batches(
                    pass_fn(batches, threshold.n_bytes, **options)
                ),
                schema,
            )
        ).rows

    results = [
        run_pass(
            texts,
            lambda batches, min_bytes: _extract_suffixes(
                threshold.encoded(batches), min_bytes
            ),
        )
    ]
    suffixes = results[-1].where("lead IS NOT NULL")
    suffix_counts, forwards = [suffixes.count()], True
    while True:
        n_buckets = max(
            math.ceil(suffix_counts[-1] / bucket_rows),
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        context_cols = ["after", "before"] if forwards else ["before", "after"]
        buckets = suffixes.repartitionByRange(
            n_buckets, "lead", *context_cols, "digest", "start"
        )
        results.append(run_pass(buckets, _compare_bucket, forwards=forwards))
        suffixes = results[-1].where("lead IS NOT NULL")
        forwards = not forwards
        suffix_counts.append(suffixes.count())
        if suffix_counts[-1] <= bucket_rows:
            break
        # Every bucket boundary carries suffixes into the next pass. Once those dominate, only fewer buckets help.
        if len(suffix_counts) > 2 and 2 * suffix_counts[-1] > suffix_counts[-3]:
            bucket_rows *= 2
    results.append(
        run_pass(
            suffixes.repartition("lead"),
            _compare_bucket,
            forwards=forwards,
            is_last=True,
        )
    )
    return (
        reduce(DataFrame.union, results)
        .where("lead IS NULL")
        .select("digest", "start", "stop")
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into a sorted `spans` array."""
    text_window = Window.partitionBy("digest").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening",
            when(col("start") > coalesce(prev_max_stop, lit(-1)), col("start")),
        )
        .withColumn("start", F.max("opening").over(text_window))
        .groupBy("digest", "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def _spans_by_text(
    docs: DataFrame,
    threshold: _RepeatThreshold,
    bucket_rows: int,
    materializer: Materializer,
) -> DataFrame:
    """Return the `digest`, `spans` and number of `copies` of each distinct text that contains a repeat."""
    texts = docs.where(octet_length("text") >= threshold.length).select(
        text_digest(), col("text").cast("binary")
    )
    schema = "digest binary, n_bytes bigint, starts array<bigint>, leads array<bigint>"
    anchors_by_text = materializer(
        texts.mapInArrow(
            lambda batches: _select_anchors(
                threshold.encoded(batches), threshold.n_bytes
            ),
            schema,
        )
        .groupBy("digest", "n_bytes")
        .agg(
            count("*").alias("copies"),
            first(struct("starts", "leads")).alias("anchors"),
        )
        .select("digest", "n_bytes", "copies", "anchors.*")
    ).rows
    anchors = anchors_by_text.selectExpr(
        "digest", "copies", "inline(arrays_zip(starts, leads)) AS (start, lead)"
    )
    duplicate_keys = materializer(
        anchors.groupBy("lead")
        .agg(count("*").alias("n_anchors"))
        .where("n_anchors > 1")
    )
    candidates = skew_join(anchors, duplicate_keys, ["lead"], "n_anchors").groupBy(
        "digest", "copies"
    )
    candidates = materializer(
        candidates.agg(sort_array(collect_list("start")).alias("starts"))
    )
    candidate_texts = skew_join(texts, candidates, ["digest"], "copies").dropDuplicates(
        ["digest"]
    )

    exact_duplicates = anchors_by_text.where("copies > 1").selectExpr(
        "digest", "0L AS start", "n_bytes AS stop"
    )
    spans = _find_repeated_spans(
        candidate_texts, threshold, bucket_rows, materializer
    ).union(exact_duplicates)
    # A match may extend into the hash of a different word, so round spans inwards to whole units.
    unit = threshold.unit_bytes
    spans = spans.selectExpr(
        "digest",
        f"(start + {unit - 1}) div {unit} AS start",
        f"stop div {unit} AS stop",
    )
    return _merged(spans).join(anchors_by_text.select("digest", "copies"), "digest")


def _with_spans(
    docs: DataFrame, thresholds: dict[str, _RepeatThreshold], bucket_rows: int
) -> DataFrame:
    """Return each document as a `row` struct, with one column of spans per named threshold."""
    if min(bucket_rows, *(threshold.length for threshold in thresholds.values())) < 1:
        raise ValueError("min_bytes, min_words and bucket_rows must be positive")
    span_tables = []
    for name, threshold in thresholds.items():
        with workspace(docs.sparkSession) as materializer:
            span_tables.append(
                materialize(
                    _spans_by_text(
                        docs, threshold, bucket_rows, materializer
                    ).withColumnRenamed("spans", name)
                )
            )
    spans = reduce(
        lambda left, right: materialize(
            left.rows.join(right.rows, ["digest", "copies"], "full")
        ),
        span_tables,
    )
    rows = join_lookup(
        docs.select(pack_row(), text_digest()), spans, ["digest"], "copies", "left"
    )
    return rows.withColumns({name: coalesce(name, array()) for name in thresholds})


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_rows: int = BUCKET_ROWS,
    min_words: int | None = None,
) -> DataFrame:
    """Add a `spans` column with the maximal [start, stop) UTF-8 byte ranges covered by repeated windows.

    A window of `min_bytes` is repeated if it also occurs at any other position, in the same or another document,
    including overlapping positions. All occurrences are marked, including the first. `bucket_rows` is the target number
    of suffixes sorted per task, each smaller than twice `min_bytes`; it does not affect the result.

    If `min_words` is set, also add `word_spans`: the equivalent for windows of that many words, in word offsets.
    Words are delimited by ASCII whitespace, whose type and amount are ignored.

    Returns one row per input row; ids are not used. Null, empty and short texts have no spans. Duplicate rows count as
    repeats, so they are fully covered if long enough. Existing columns with the same name as an added column are
    overwritten.
    """
    thresholds = {"spans": _RepeatThreshold(min_bytes)}
    if min_words is not None:
        thresholds["word_spans"] = _RepeatThreshold(min_words, in_words=True)
    return unpack_row(_with_spans(docs, thresholds, bucket_rows), *thresholds)


def _split_outside_spans(text: Column, spans: Column) -> Column:
    """Return the segments of `text` outside `spans`, as strings that may begin or end mid-character."""
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(octet_length(text)))

    def slice_segments(data: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
        )

    return transform(array(text.cast("binary")), slice_segments)[0]


def bytes_outside_spans() -> Column:
    """Concatenate the bytes outside the spans of a `find_repeats` row. The result may not be valid UTF-8."""
    return concat_ws("", _split_outside_spans(text_or_empty(), col("spans"))).cast(
        "binary"
    )


def _trim_partial_utf8(piece: Column) -> Column:
    """Strip incomplete UTF-8 characters from both ends of a segment returned by `_split_outside_spans`."""
    trimmed = regexp_replace(
        decode(piece.cast("binary"), "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
    )
    return coalesce(
        try_validate_utf8(piece),
        make_valid_utf8(encode(trimmed, "ISO-8859-1").cast("string")),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, along with any character split by a span boundary.

    Texts without spans (including nulls) and all other columns are unchanged.
    """
    text, spans = col("row.text"), col("spans")
    segments = transform(_split_outside_spans(text, spans), _trim_partial_utf8)
    deduplicated_text = when(size(spans) == 0, text).otherwise(concat_ws("", segments))
    rows = _with_spans(docs, {"spans": _RepeatThreshold(min_bytes)}, bucket_rows)
    return unpack_row(
        rows.select(col("row").withField("text", deduplicated_text).alias("row"))
    )
