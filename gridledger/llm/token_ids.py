"""Encode batches of texts to token ids, packed as little-endian unsigned 32-bit integers.

When the tokenizer allows it, texts are split into words and reassembled in Arrow, and only words
missing from the task's cache are passed to the tokenizer.
"""

import json
import re
import string
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Maps a large_string array without nulls to a large_binary array of the same length.
Encoder = Callable[[pa.Array], pa.Array]

# Every lookup rehashes the cached words, so a much larger cache would cancel out the savings.
BATCH_WORD_CACHE_SIZE = 60_000
# Splitting uses many times the memory of the input, so batches are encoded in chunks of this size.
BYTES_AT_ONCE = 2 << 20

_PLAIN_WORD = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[[:punct:]]*)$"

# Config of a tokenizer that lowercases, drops whitespace, and splits off digits and punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# An added token with punctuation before a letter or digit cannot occur within a plain word.
_NEVER_PLAIN = re.compile(f"[{re.escape(string.punctuation)}][A-Za-z0-9]")


def encode_batch(encode: Encoder, texts: pa.Array) -> Iterator[bytes]:
    """Yield the packed token ids of each text without truncation. Nulls yield empty bytes."""
    chunk_size = len(texts) * BYTES_AT_ONCE // max(texts.nbytes, 1) + 1
    for start in range(0, len(texts), chunk_size):
        chunk = texts[start : start + chunk_size].cast(pa.large_string())
        yield from encode(chunk.fill_null("")).to_pylist()
        pa.default_memory_pool().release_unused()


def make_encoder(
    tokenizer_json: str, cache_size: int = BATCH_WORD_CACHE_SIZE
) -> Encoder:
    """Build an encoder using the fastest of three strategies that the tokenizer supports.

    If the tokenizer splits text into words, each word is encoded separately and cached. Plain words
    also go directly to the BPE model, unless an added token could occur inside one. Any other
    tokenizer encodes whole texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    to_byte_level = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def tokenize_stem(stem: str) -> list[int]:
        return [
            token.id
            for token in tokenize(stem if stem.isascii() else to_byte_level(stem)[0][0])
        ]

    encode_texts = _make_per_text_encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )
    encode_words = _make_cached_encoder(encode_texts, cache_size)
    encode_stems = _make_cached_encoder(
        _make_per_text_encoder(tokenize_stem), cache_size
    )

    def encode_words_fast(words: pa.Array) -> pa.Array:
        stems, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        stem_ids = encode_stems(pc.utf8_lower(stems.fill_null("")))
        remainder_ids = encode_words(pc.coalesce(punctuation, words))
        return pc.binary_join_element_wise(
            stem_ids, remainder_ids, pa.scalar(b"", stem_ids.type)
        )

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not _splits_into_words(tokenizer) or any(
        token.split() != [token] for token in added_tokens
    ):
        return encode_texts
    return _make_per_word_encoder(
        encode_words_fast
        if all(map(_NEVER_PLAIN.search, added_tokens))
        else encode_words
    )


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    normalizer, pre_tokenizer = (
        json.loads(step.__getstate__()) if step else {}
        for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)
    )
    return (
        normalizer.get("normalizers") == _WORD_NORMALIZERS
        and pre_tokenizer.get("pretokenizers") == _WORD_SPLITTERS
        and not getattr(tokenizer.model, "dropout", None)
    )


def _make_per_text_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    def encode_texts(texts: pa.Array) -> pa.Array:
        ids = [array("I", encode(text)).tobytes() for text in texts.to_pylist()]
        return pa.array(ids, pa.large_binary())

    return encode_texts


def _make_per_word_encoder(encode: Encoder) -> Encoder:
    def encode_texts(texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = encode(words.dictionary).take(words.indices)
        ids_per_text = pa.ListArray.from_arrays(word_lists.offsets, ids)
        return pc.binary_join(ids_per_text, pa.scalar(b"", ids.type))

    return encode_texts


def _make_cached_encoder(encode: Encoder, limit: int) -> Encoder:
    """Cache the ids of the first ``limit`` distinct words, since common words appear early."""
    cached_words, cached_ids = pa.array([], pa.large_string()), pa.array(
        [], pa.large_binary()
    )

    def encode_cached(words: pa.Array) -> pa.Array:
        nonlocal cached_words, cached_ids
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        dict_encoded = pa.concat_arrays([cached_words, words]).dictionary_encode()
        lookup_table = pa.concat_arrays(
            [cached_ids, encode(dict_encoded.dictionary[len(cached_words) :])]
        )
        word_ids = lookup_table.take(dict_encoded.indices[len(cached_words) :])
        cached_words, cached_ids = dict_encoded.dictionary[:limit], lookup_table[:limit]
        return word_ids

    return encode_cached
