"""Byte-level BPE tokenizers, and the places where a text can be cut without changing its tokens.

Such a tokenizer splits a text into pre-tokens and encodes each by itself. Its pattern depends on
the Unicode version, in which Java, Python and the tokenizer differ. So texts are cut here only
where all versions agree: before white space, and between a long-established letter and
punctuation. Most pieces are then one pre-token, and the tokenizer splits the others further.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from blocklens.functions.sql import Sql, literal

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Unicode's white space, and the letters of the Latin, basic Greek and basic Cyrillic scripts.
_SPACE = r"\x20\x09-\x0D\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
_LETTER = r"a-zA-Z\xC0-\xD6\xD8-\xF6\xF8-\u024F\u03A3-\u03F5\u0400-\u0481"
_PRE_TOKEN_PATTERN = (
    rf" ?[{_LETTER}]++(?=[ .,;:!?])|[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+"
)

_WORDS_PER_CALL = 4096


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """The tokenizer in a local JSON file, by default the 50k one in `$TOKENIZER_DIR`.

    Truncation and padding are turned off. A tokenizer that cannot work word by word is refused.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    definition = file.read_text(encoding="utf-8") if file.suffix == ".json" else "{}"
    if not _supports_per_word_encoding(json.loads(definition)):
        raise ValueError(f"{file.name} is not a plain byte-level BPE tokenizer")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_tokenize(text: Sql) -> Sql:
    """Pieces that add up to the text, and whose tokens add up to its tokens. Null has none."""
    return f"regexp_extract_all(nvl({text}, ''), {literal(_PRE_TOKEN_PATTERN)}, 0)"


def encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> pa.ListArray:
    """The ids of each word. The task has one core, so the tokenizer is kept from taking more."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    ids = [pa.array([], pa.list_(pa.int32()))]
    for first in range(0, len(words), _WORDS_PER_CALL):
        some = words[first : first + _WORDS_PER_CALL]
        encodings = tokenizer.encode_batch_fast(some, add_special_tokens=False)
        ids.append(pa.array([encoding.ids for encoding in encodings], ids[0].type))
    return pa.concat_arrays(ids)


def _supports_per_word_encoding(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    never_cut = re.compile(rf"[^{_LETTER}{_SPACE}][^{_SPACE}]*")
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not definition["normalizer"]
        and not definition["model"].get("dropout")
        and all(
            never_cut.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
