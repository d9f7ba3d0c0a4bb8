"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import pyarrow as pa
from pyspark.sql import SparkSession

MAX_CACHED_WORDS = 1_500_000
_BEFORE_STOP = re.compile(rb"(?<=[a-z])(?=[.,]\s)")
_known: dict[int, WordIds] = {}


def default_tokenizer() -> str:
    """The lower-casing word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Spelling(dict):
    """How the tokenizer spells each letter, by code point, for ``str.translate``."""

    def __missing__(self, letter: int) -> str:
        self[letter] = spelled = self.splitter.pre_tokenize_str(chr(letter))[0][0]
        return spelled


class WordIds(dict):
    """Ids of words, as little-endian unsigned 32-bit integers. A word is encoded when first asked
    for; the cache is bounded and starts afresh when full."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.spelling = Spelling()
        self.spelling.splitter = self.tokenizer.pre_tokenizer

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        text = word.decode()
        if text.isalpha() and text.islower() and is_normalized("NFC", text):
            # Small letters only: the normaliser and the splitter leave the word whole.
            ids = array("I", [token.id for token in self.model.tokenize(text.translate(self.spelling))]).tobytes()
        else:
            ids = self.encode(text)
        self[word] = ids
        return ids

    def text(self, text: bytes) -> bytes:
        """Ids of a text, word by word. A stop at a word's end, a token of its own, is cut off, for
        words without it repeat more. Special tokens are spelled in one case only."""
        words = _BEFORE_STOP.sub(b" ", text if b"<|" in text else text.lower()).split()
        return b"".join(map(self.__getitem__, words))


def text_encoder(spark: SparkSession, tokenizer: str, by_word: bool = True) -> Callable[[pa.Array], Iterator[bytes]]:
    """A function for tasks that turns a text column into ids, one text at a time.

    Each text becomes its ids as little-endian unsigned 32-bit integers, without special tokens
    added; null counts as empty. The file is read once, here, and broadcast.

    ``by_word`` is for tokenizers that lower-case, drop white space and split words from
    punctuation: the ids of a text are then those of its words in a row, which are mostly known
    already. Turn it off for others, such as those that encode spaces.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(column: pa.Array) -> Iterator[bytes]:
        key = hash(definition.value)
        if key not in _known:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _known[key] = WordIds(definition.value)
        known = _known[key]
        for text in column.cast(pa.large_binary()).fill_null(b"").to_pylist():
            yield known.text(text) if by_word else known.encode(text.decode())

    return encode
