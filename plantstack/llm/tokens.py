"""Tokenize documents in `doc_id` order."""

import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from plantstack.llm import batches as arrays
from plantstack.llm import ordering
from plantstack.llm.corpus import text_or_empty

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Cache capacity per Python worker, in words (must be a power of two) and in token ids: 32 MiB each.
_WORD_CACHE_SIZE = 2**21
_ID_CACHE_SIZE = 2**23

# There are no combining characters below this code point.
_LATIN_END = 0x250

_SAMPLE_TEXT = " Two  words,\tthen\r\nmore: it's 12.5 Größe \n"


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@dataclass(frozen=True)
class TokenizerConfig:
    """Path to a Hugging Face `tokenizers` file, and the EOS token id appended to every document.

    `word_by_word` is for tokenizers that split on whitespace and discard it. Each word can then be tokenized
    independently, so each distinct word only needs encoding once. Disable it for any other tokenizer.
    """

    path: str = field(default_factory=default_tokenizer_file)
    end_id: int = 2
    word_by_word: bool = True

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        sample = pa.array([_SAMPLE_TEXT])
        if self.word_by_word and _CachedWordEncoder(tokenizer).encode(
            sample
        ) != _encode_texts(tokenizer, sample):
            raise ValueError(
                f"{self.path} doesn't drop white space; pass word_by_word=False"
            )
        return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> list[bytes]:
    return [
        np.array(_encode_text(tokenizer, text), TOKEN_ID_DTYPE).tobytes()
        for text in texts.to_pylist()
    ]


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize `text`, returning the pre-tokens passed to the tokenizer's model."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return (
        [token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        if tokenizer.pre_tokenizer
        else [text]
    )


def _build_latin_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the code point of each Latin letter that does not split a word to the normalized form the model receives."""
    if not all(
        re.fullmatch("<.*>", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}
    probes = {
        code: _pre_tokenize(tokenizer, f"a{chr(code)}a")
        for code in range(_LATIN_END)
        if chr(code).isalpha()
    }
    return {
        code: parts[0][1:-1]
        for code, parts in probes.items()
        if len(parts) == 1 and re.fullmatch("a.+a", parts[0])
    }


class _CachedWordEncoder:
    """Encode texts word by word, caching the token ids of recent words in bounded arrays.

    `known` is a direct-mapped cache indexed by a word's 64-bit hash. Each entry holds the hash, and the offset and
    length of the word's token ids in `pool`.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.spelling = _build_latin_letter_map(tokenizer)
        self.letters = frozenset(map(chr, self.spelling))
        punctuation = [
            ord(char)
            for char in ".,;:!?"
            if _pre_tokenize(tokenizer, "a" + char) == ["a", char]
        ]
        self.is_stop = np.isin(np.arange(256), punctuation)
        self.is_letter = np.isin(
            np.arange(256), [code for code in self.spelling if code < 128]
        )
        self.known = np.zeros(
            _WORD_CACHE_SIZE,
            [("hash", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self.pool = array("I")

    def _word_spans(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word offsets and lengths. A trailing punctuation mark after a letter is split into its own word."""
        starts, lengths = arrays.word_spans(data)
        last_positions = starts + lengths - 1
        punctuated = np.flatnonzero(
            self.is_stop[data[last_positions]]
            & self.is_letter[data[last_positions - 1]]
        )
        lengths[punctuated] -= 1
        return np.insert(starts, punctuated + 1, last_positions[punctuated]), np.insert(
            lengths, punctuated + 1, 1
        )

    def _word_ids(self, word: str) -> list[int]:
        """Encode one word. Most uncached words are letters only and go directly to the model at a third of the cost."""
        if self.letters.issuperset(word):
            return [
                token.id for token in self.model.tokenize(word.translate(self.spelling))
            ]
        return _encode_text(self.tokenizer, word)

    def _learn(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Encode and cache the given distinct words, and return their new cache entries."""
        pool_offsets = [len(self.pool)]
        for start, stop in zip(starts.tolist(), (starts + lengths).tolist()):
            self.pool.fromlist(
                self._word_ids(data[start:stop].decode(errors="replace"))
            )
            pool_offsets.append(len(self.pool))
        entries = np.rec.fromarrays(
            [hashes, pool_offsets[:-1], np.diff(pool_offsets)], self.known.dtype
        )
        self.known[hashes % _WORD_CACHE_SIZE] = entries
        return entries

    def encode(self, texts: pa.Array) -> list[bytes]:
        if len(self.pool) > _ID_CACHE_SIZE:
            self.known[:], self.pool = 0, array("I")
        data, text_offsets = arrays.concat_text_bytes(texts)
        starts, lengths = self._word_spans(data)
        hashes = arrays.hash_segments(data, starts, lengths)
        entries = self.known.take((hashes & (_WORD_CACHE_SIZE - 1)).view(np.int64))
        cache_misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        new_words = cache_misses[first_indices]
        entries[cache_misses] = self._learn(
            data.tobytes(), starts[new_words], lengths[new_words], hashes[new_words]
        )[inverse]

        offsets = arrays.lengths_to_offsets(entries["length"])
        pool_indices = np.repeat(
            entries["start"] - offsets[:-1], entries["length"]
        ) + np.arange(offsets[-1])
        ids = np.frombuffer(self.pool, TOKEN_ID_DTYPE).take(pool_indices)
        return [
            ids[start:stop].tobytes()
            for start, stop in pairwise(offsets[np.searchsorted(starts, text_offsets)])
        ]


EncodedBatches = Iterator[tuple[pa.RecordBatch, list[bytes]]]


def map_encoded(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    map_fn: Callable[[EncodedBatches], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Tokenize each document without truncation and apply `map_fn` to each id range to produce rows of `schema`.

    `map_fn` receives one range in `doc_id` order: batches of `range_no` and `doc_id`, each paired with its documents'
    token ids as `TOKEN_ID_DTYPE` bytes, including the EOS token. Null texts are treated as empty. Texts are shuffled
    once, before tokenization.
    """
    # Workers reuse a broadcast value across tasks, so the word cache stored in it is reused too.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer_config.load()}
    )
    eos_bytes = np.array(tokenizer_config.end_id, TOKEN_ID_DTYPE).tobytes()
    word_by_word = tokenizer_config.word_by_word

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> EncodedBatches:
        tokenizer = worker_state.value["tokenizer"]
        if "encode" not in worker_state.value:
            cached_encode = _CachedWordEncoder(tokenizer).encode
            worker_state.value["encode"] = (
                cached_encode if word_by_word else partial(_encode_texts, tokenizer)
            )
        for batch in arrays.slice_batches(batches):
            yield batch.drop_columns("text"), [
                ids + eos_bytes for ids in worker_state.value["encode"](batch["text"])
            ]

    texts = ordering.with_id_range(
        docs.select("doc_id", text_or_empty()), tie=xxhash64("text")
    )
    sorted_texts = ordering.repartition_by_id_range(texts).sortWithinPartitions(
        *ordering.ID_SORT_KEYS
    )
    columns = ["range_no", col("doc_id").cast("bigint"), "text"]
    return sorted_texts.select(*columns).mapInArrow(
        lambda batches: map_fn(encode_batches(batches)), schema
    )
