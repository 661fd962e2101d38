import os
import random
import string
from array import array
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from gridledger.llm import token_ids
from gridledger.llm.token_ids import encode_batch, make_encoder

# Fragments that are randomly concatenated to build synthetic fuzz inputs.
TEXT_FRAGMENTS = [
    *string.punctuation,
    *string.whitespace,
    *"ÀÖ×Þßÿµªİ\x00\x1c\x85\xa0\u0301\u2003電7😀",
    *[
        "the ",
        "The",
        "RIVER",
        "größe, ",
        "'s",
        "'LL",
        "ΟΔΟΣ",
        "<|endoftext|>",
        " ",
        " ",
    ],
]


@pytest.mark.parametrize("cached_words", [0, 25, 100_000])
def test_ids_match_tokenizer_for_any_cache_size(cached_words, monkeypatch):
    monkeypatch.setattr(token_ids, "BYTES_AT_ONCE", 5_000)
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        "utf-8"
    )
    tokenizer = Tokenizer.from_str(definition)
    encode = make_encoder(definition, cached_words)
    assert token_ids._splits_into_words(tokenizer)
    rng = random.Random(cached_words)
    for size in 400, 0, 1, 400:
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=n % 60)) or None for n in range(size)
        ]
        actual = encode_batch(encode, pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [array("I", ids).tolist() for ids in actual] == expected


@pytest.mark.parametrize(
    "alter",
    [
        lambda tokenizer: tokenizer.add_tokens(["gridledger"]),
        lambda tokenizer: tokenizer.add_tokens(["the river"]),
        lambda tokenizer: tokenizer.add_special_tokens(["er!"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("river", "sea")
        ),
        lambda tokenizer: setattr(tokenizer, "pre_tokenizer", None),
    ],
)
def test_skips_fast_paths_incompatible_with_tokenizer_definition(alter):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    alter(tokenizer)
    texts = ["the gridledger", "By the river! The  River, Gridledgers."]
    actual = encode_batch(make_encoder(tokenizer.to_str()), pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [array("I", ids).tolist() for ids in actual] == expected
