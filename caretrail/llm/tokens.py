"""Tokenize documents on executors, for token shards and sequence packing."""

import os
import struct
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# Each Python worker caches token ids for the first words it sees, with no eviction. An entry takes about 40 bytes.
MAX_CACHED_WORDS = 1_500_000

# Texts are encoded in chunks of roughly this many bytes.
STEP_BYTES = 4 * 2**20

# Latin letters with optional trailing punctuation. Case and punctuation variants of a word share one cache entry.
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]?$"
_TRAILING_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = " The cat's  TWO\tnaïve Écoles,\r\n\nsat à día 42 times... (x_y) <|endoftext|> done? \x0b\x0cYes! "


def make_document_encoder(
    spark: SparkSession, tokenizer_path: str | None = None, end_id: int = END_ID
) -> Callable[[pa.StringArray], Iterator[bytes]]:
    """Return an executor-side encoder yielding each text's token ids plus ``end_id`` as little-endian uint32.

    The tokenizer file, by default the one in ``TOKENIZER_DIR``, is loaded on the driver and broadcast.
    No special tokens are added, and null text is treated as empty.

    Repeated words account for most of the tokenization cost. If the tokenizer ignores whitespace
    and case, so that words can be encoded independently, each distinct word is encoded once per
    worker and cached. Otherwise the encoder falls back to tokenizing whole texts.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = pa.array([_PROBE_TEXT])
    use_cache = _encode_by_word(tokenizer, {}, probe) == _encode_whole(tokenizer, probe)
    end_bytes = struct.pack("<I", end_id)
    # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(texts: pa.StringArray) -> Iterator[bytes]:
        local_tokenizer, cache = broadcast_state.value
        texts = texts.fill_null("")
        chunk_indices = pc.binary_length(texts).to_numpy().cumsum() // STEP_BYTES
        for start, count in zip(
            *np.unique(chunk_indices, return_index=True, return_counts=True)[1:]
        ):
            chunk = texts.slice(start, count)
            encoded = (
                _encode_by_word(local_tokenizer, cache, chunk)
                if use_cache
                else _encode_whole(local_tokenizer, chunk)
            )
            yield from (ids.as_py() + end_bytes for ids in encoded)

    return encode


def _encode_whole(tokenizer: Tokenizer, texts: pa.StringArray) -> pa.BinaryArray:
    encoded = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    )
    return pa.array(
        [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded], pa.binary()
    )


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict, texts: pa.StringArray
) -> pa.BinaryArray:
    """Encode each distinct surface form as a lowercase word (possibly empty) plus a fully tokenized remainder."""
    split = pc.ascii_split_whitespace(texts)
    occurrences = split.flatten().dictionary_encode()
    surface_forms = occurrences.dictionary
    is_plain = pc.match_substring_regex(surface_forms, _PLAIN_WORD)
    letters = pc.ascii_rtrim(surface_forms, _TRAILING_PUNCTUATION)
    punctuation = pc.if_else(
        pc.equal(letters, surface_forms), "", pc.utf8_slice_codeunits(surface_forms, -1)
    )
    words = pc.if_else(is_plain, pc.utf8_lower(letters), "").dictionary_encode()
    remainders = pc.if_else(is_plain, punctuation, surface_forms).dictionary_encode()
    ids = pc.binary_join_element_wise(
        _encode_cached(
            words, cache.setdefault("words", {}), partial(_encode_plain, tokenizer)
        ),
        _encode_cached(
            remainders, cache.setdefault("rests", {}), partial(_encode_whole, tokenizer)
        ),
        b"",
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(split.offsets, ids.take(occurrences.indices)), b""
    )


def _encode_plain(tokenizer: Tokenizer, words: pa.StringArray) -> pa.BinaryArray:
    """Encode lowercase words directly: they need no normalization, and ASCII words need no pre-tokenization."""
    tokenize = tokenizer.model.tokenize
    pre_tokenizer = tokenizer.pre_tokenizer
    encoded = []
    for word in words.to_numpy(zero_copy_only=False):
        piece = (
            word
            if word.isascii() or not pre_tokenizer
            else pre_tokenizer.pre_tokenize_str(word)[0][0]
        )
        ids = [token.id for token in tokenize(piece)]
        encoded.append(struct.pack(f"<{len(ids)}I", *ids))
    return pa.array(encoded, pa.binary())


def _encode_cached(
    strings: pa.DictionaryArray, cache: dict, encode: Callable[[pa.Array], pa.Array]
) -> pa.BinaryArray:
    """Return each string's token ids, encoding only cache misses and adding them to ``cache`` until it is full."""
    cached_strings = pa.chunked_array(cache.setdefault("strings", [pa.array([""])]))
    cached_ids = pa.chunked_array(cache.setdefault("ids", [pa.array([b""])]))
    dictionary_indices = pc.index_in(cached_strings, strings.dictionary)
    hit_indices = dictionary_indices.drop_null().to_numpy()
    is_miss = np.ones(len(strings.dictionary), bool)
    is_miss[hit_indices] = False
    new_strings = strings.dictionary.filter(is_miss)
    new_ids = encode(new_strings)
    if len(new_strings) and len(cached_strings) < MAX_CACHED_WORDS:
        cache["strings"].append(new_strings)
        cache["ids"].append(new_ids)

    all_ids = pa.concat_arrays(
        [*cached_ids.filter(dictionary_indices.is_valid()).chunks, new_ids]
    )
    return all_ids.take(
        np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
    ).take(strings.indices)
