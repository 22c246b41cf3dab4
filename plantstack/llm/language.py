"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, struct, when

from plantstack.functions.columns import typed_literal
from plantstack.llm.batches import lengths_to_offsets, slice_batches
from plantstack.llm.corpus import text_or_empty, unpack_row, pack_row

UNDETERMINED = "und"

# Upper bound on buckets x languages, which limits what is collected and broadcast to 32 MiB of weights.
MAX_WEIGHTS = 2**23

# Sanity limit: several times the number of languages in the world.
_MAX_LANGUAGES = 2**15

# Characters x languages scored per window.
_WINDOW_CELLS = 2**18


class LanguageModel(NamedTuple):
    """Naive Bayes parameters. `log_likelihoods` has shape (buckets, languages); the bucket count is a power of two."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_n: int


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _code_points(texts: pa.Array, max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased texts, and the start offset of each text.

    Each text is left-padded with spaces so that no n-gram spans two texts.
    """
    padding = " " * max_n
    padded = [padding + text.lower() for text in texts.to_pylist()]
    code_points = np.frombuffer("".join([*padded, padding]).encode("utf-32-le"), "<u4")
    return np.maximum(code_points, ord(" ")), lengths_to_offsets(
        np.array([len(text) for text in padded], np.int64)
    )


def _ngram_buckets(
    code_points: np.ndarray, max_n: int, n_buckets: int
) -> Iterator[np.ndarray]:
    """For each n from 1 to `max_n`, yield the hash bucket of the n-gram at every position except the last `max_n`."""
    hashes = np.full(len(code_points) - max_n, 0x811C9DC5, np.uint32)
    for offset in range(max_n):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[offset : offset + len(hashes)]
        ) * np.uint32(0x9E3779B1)
        yield (hashes >> (33 - n_buckets.bit_length())).astype(np.intp)


def _count_ngrams(
    examples: DataFrame, n_languages: int, max_n: int, n_buckets: int
) -> np.ndarray:
    """Return n-gram counts of shape (buckets, languages). Each task computes partial counts, which Spark sums."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_languages, n_buckets), np.int64)
        for batch in slice_batches(batches):
            for language in pc.unique(batch["language"]):
                code_points, _ = _code_points(
                    batch["text"].filter(pc.equal(batch["language"], language)), max_n
                )
                for buckets in _ngram_buckets(code_points, max_n, n_buckets):
                    np.add.at(counts[language.as_py()], buckets, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    totals = (
        examples.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(n_languages * n_buckets)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(n_languages, n_buckets).T


def train_language_model(
    docs: DataFrame, max_n: int = 5, hash_bits: int = 18, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the 1- to `max_n`-character n-grams of the full `text` of every row with a letter and a `lang`.

    All languages are included; if there are very many, `hash_bits` is reduced to stay within `MAX_WEIGHTS`. Duplicate
    rows are counted each time. With no training examples, the model has no languages.
    """
    examples = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", _valid_text()
    )
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has over {_MAX_LANGUAGES} values, which cannot all be languages"
        )
    n_buckets = 2 ** min(
        hash_bits, (MAX_WEIGHTS // max(len(doc_counts), 1)).bit_length() - 1
    )

    language_index = typed_literal(
        {language: idx for idx, language in enumerate(doc_counts)}, "map<string,int>"
    )
    indexed = examples.select(language_index[col("lang")].alias("language"), "text")
    counts = _count_ngrams(indexed, len(doc_counts), max_n, n_buckets)
    for blank_bucket in _ngram_buckets(
        np.full(max_n + 1, ord(" "), np.uint32), max_n, n_buckets
    ):
        counts[blank_bucket] = 0
    # Blank and unseen n-grams carry no signal. Smoothing would bias them toward the language with the least data.
    is_seen = counts.any(axis=1, keepdims=True)
    log_likelihoods = is_seen * np.log(
        (counts + smoothing) / (counts.sum(axis=0) + smoothing * is_seen.sum())
    )
    log_priors = np.log(
        np.array(list(doc_counts.values()), float) / max(sum(doc_counts.values()), 1)
    )
    return LanguageModel(
        list(doc_counts),
        log_priors,
        np.ascontiguousarray(log_likelihoods, np.float32),
        max_n,
    )


def _compute_posteriors(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the probability of each language for each text, summing n-gram weights one window at a time."""
    code_points, starts = _code_points(texts, model.max_n)
    scores = np.tile(model.log_priors, (len(texts), 1))
    window_size = _WINDOW_CELLS // len(model.languages)
    for offset in range(0, starts[-1], window_size):
        window = code_points[offset : offset + window_size + model.max_n]
        ngrams = _ngram_buckets(window, model.max_n, len(model.log_likelihoods))
        weights = sum(model.log_likelihoods.take(buckets, axis=0) for buckets in ngrams)
        in_window = slice(
            np.searchsorted(starts, offset, "right") - 1,
            np.searchsorted(starts, offset + len(weights)),
        )
        scores[in_window] += np.add.reduceat(
            weights, np.maximum(starts[in_window] - offset, 0), dtype=np.float64
        )
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _to_predictions(
    languages: Sequence[str], scores: Sequence[float]
) -> pa.StructArray:
    columns = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its probability `score`, without a shuffle.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model has no languages.
    Ties go to the first language in code point order. Only `text` is used; existing `lang_pred` and `score` columns
    are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model = LanguageModel(*broadcast_model.value)
        languages = []
        scores = []
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            posteriors = _compute_posteriors(batch["text"], model)
            languages += [model.languages[idx] for idx in posteriors.argmax(axis=1)]
            scores += posteriors.max(axis=1).round(9).tolist()
        return _to_predictions(languages, scores)

    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.languages:
        prediction = when(_has_letter(), predict(_valid_text())).otherwise(prediction)
    predicted = docs.select(pack_row(), prediction.alias("prediction")).select(
        "row", "prediction.*"
    )
    return unpack_row(predicted, "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return, unchanged, the documents that `identify_language` assigns a language with at least `min_score`."""
    identified = identify_language(docs.select(pack_row(), "text"), model)
    return unpack_row(
        identified.filter(
            (col("score") >= min_score) & (col("lang_pred") != UNDETERMINED)
        )
    )
