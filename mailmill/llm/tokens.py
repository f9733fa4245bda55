"""Encode full texts into token ids and offsets using a `tokenizers` file."""

import json
import os
from array import array
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mailmill.llm.arrays import binary_array, bounds, flatten_bytes
from mailmill.sources.filesystem import SharedPath

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")

# Words are deduplicated per chunk before lookup, so encoding uses larger chunks than other operators.
ENCODING_BYTES = 4 << 20

_CACHE_BYTES = 80 << 20
_CACHE_PARTS = 128
_WORDS_PER_CALL = 1024
_PUNCTUATION = b".,;:!?#$%&*)"
# The second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_BYTES = b"\xc2\x9a\xa0\x80\x81"


class Encoded(NamedTuple):
    """Token ids for a batch of texts, where text i has `ids[bounds[i]:bounds[i + 1]]`.

    `starts` and `ends` are character offsets into the concatenated texts.
    """

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def ended_by(self, end_id: int) -> "Encoded":
        return Encoded(
            np.insert(self.ids, self.bounds[1:], end_id),
            self.bounds + np.arange(len(self.bounds)),
        )


class Encoder:
    """Caching encoder that matches the tokenizer's full-text output, without special tokens, truncation or padding.

    A byte-level tokenizer never merges across word boundaries, so texts are split at those boundaries
    and each distinct word is tokenised once and cached, which is several times faster.
    Other tokenizers receive the texts unsplit.
    """

    def __init__(self, definition: str, with_offsets: bool = False):
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _words_are_independent(json.loads(definition))
        self._with_offsets = with_offsets
        self._known = pa.table(
            {name: pa.array([], pa.large_binary()) for name in ("word", "tokens")}
        )

    def encode(self, texts: pa.Array) -> Encoded:
        data, text_bounds = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).dictionary_encode()
        packed, offsets = flatten_bytes(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        tokens = packed.view(TOKEN_DTYPE).reshape(-1, 3 if self._with_offsets else 1)
        offsets = offsets // (TOKEN_DTYPE.itemsize * tokens.shape[1])
        encoded = Encoded(
            tokens[:, 0], offsets[np.searchsorted(boundaries, text_bounds)]
        )
        if not self._with_offsets:
            return encoded
        segment_starts = np.repeat(
            character_offsets(data, boundaries[:-1]), np.diff(offsets)
        )
        return encoded._replace(
            starts=segment_starts + tokens[:, 1], ends=segment_starts + tokens[:, 2]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed tokens for an array of distinct words, tokenising only the cache misses."""
        # Hash the small input and probe it with the much larger cache to avoid building a large hash table.
        match_indices = pc.index_in(self._known["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        misses = words.filter(is_miss)
        new_entries = pa.table({"word": misses, "tokens": self._tokenise(misses)})
        tokens = pa.concat_tables(
            [self._known.filter(match_indices.is_valid()), new_entries]
        )["tokens"].combine_chunks()
        self._known = pa.concat_tables([self._known, new_entries])
        if (
            self._known.nbytes > _CACHE_BYTES
            or self._known["word"].num_chunks > _CACHE_PARTS
        ):
            # Frequent words tend to appear early, so evict the newest entries first.
            n_retained = (
                len(self._known)
                * _CACHE_BYTES
                // max(2 * self._known.nbytes, _CACHE_BYTES)
            )
            self._known = self._known.take(np.arange(n_retained))
        return tokens.take(
            np.argsort(np.concatenate((hit_indices, np.flatnonzero(is_miss))))
        )

    def _tokenise(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as bytes, each id followed by its start and end if offsets are enabled."""
        encode = (
            self._tokenizer.encode_batch
            if self._with_offsets
            else self._tokenizer.encode_batch_fast
        )
        values, sizes = array("I"), []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in encode(batch, add_special_tokens=False):
                word_values = encoding.ids
                if self._with_offsets:
                    word_values = [
                        value
                        for token, span in zip(word_values, encoding.offsets)
                        for value in (token, *span)
                    ]
                values.fromlist(word_values)
                sizes.append(len(word_values))
        return binary_array(
            np.array(values, TOKEN_DTYPE), bounds(sizes) * TOKEN_DTYPE.itemsize
        )


def character_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 `data` to character offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )


def broadcast_encoder(
    spark: SparkSession, path: str | None = None, with_offsets: bool = False
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer file and return a getter that lazily builds one `Encoder` per worker.

    `path` is a local file or a URI that Spark can read. It defaults to `byte_bpe_50k.json` in the directory
    set by the TOKENIZER_DIR environment variable. Executors don't need a local copy of the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    uri = (
        path
        if "://" in path or path.startswith("file:")
        else f"file://{os.path.abspath(path)}"
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": SharedPath(spark, uri).require().read_text()}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                broadcast.value["definition"], with_offsets
            )
        return broadcast.value["encoder"]

    return get_encoder


def _words_are_independent(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not (
            definition.get("normalizer")
            or definition.get("post_processor")
            or definition["model"].get("dropout")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            set(token["content"].encode()) & set(b" \n" + _PUNCTUATION)
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that no token can span.

    These fall before a space that follows a word, around a single newline, and between a letter and punctuation.
    """

    def match_bytes(values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(byte in values for byte in range(256))), bool
        )

    raw = data.tobytes()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_ascii = (data > 0x20) & (data < 0x7F)
    is_visible = is_ascii.copy()
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible[1:] |= (data[1:] >= 0x80) & ~match_bytes(_MULTIBYTE_SPACE_BYTES)[:-1]
    # Lead byte 0xC3 covers the Latin-1 letters, plus the multiplication (U+00D7) and division (U+00F7) signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_boundary[1:-1] = (
        is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
        | is_letter[:-1] & match_bytes(_PUNCTUATION)[1:]
    )
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == 0x0A) & is_ascii[2:]
    return is_boundary
