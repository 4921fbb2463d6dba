"""Token ids of whole texts, with the words seen before looked up in a cache.

The tokenizer files used here split at white space before anything else, so a
text's ids are the ids of its words one after the other. Encoding each
distinct word once and joining the results is several times faster than
encoding whole texts and gives the same ids.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

from tokenizers import Tokenizer

from tradelens.llm.texts import word_lists

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
PUNCTUATION = punctuation.encode()
# Byte-level vocabularies write a byte without a printable Latin-1 character as one from 256 on.
UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(UNPRINTABLE)}


def default_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def ends_in_letter(word: bytes) -> bool:
    """Whether a UTF-8 word ends in a letter, in lower case too (a dotted capital I does not), or in an ASCII digit."""
    return word[-1:].isalnum() or (not word.isascii() and word.decode()[-1].lower().isalpha())


class WordIds(dict):
    """Ids of the words met so far, as little-endian unsigned 32-bit integers.

    A word is looked up among the recent words, then among those of the
    generation before (``older``), and is encoded only if it is in neither.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            stem = word.rstrip(PUNCTUATION)
            if len(stem) < len(word) and b"<|" not in word and ends_in_letter(stem):
                # A letter or digit and the punctuation after it are separate tokens,
                # unless they belong to a special token.
                ids = self[stem] + self[word[len(stem) :]]
            else:
                ids = array("I", self.encode_word(word)).tobytes()
        self[word] = ids
        return ids

    def encode_word(self, word: bytes) -> list[int]:
        text = word.decode()
        if text.isalpha() and text.islower() and is_normalized("NFC", text):
            # Normalising and splitting leave such a word whole: only its bytes
            # need spelling out before the merges.
            if not text.isascii():
                text = word.decode("latin-1").translate(BYTE_LETTERS)
            return [t.id for t in self.merge(text)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file that drops white space and ignores case.

    The cache has two generations of about ``max_words`` words each. When the
    recent one is full it becomes the older one, from which words still in use
    are taken over, so its memory stays bounded whatever the corpus.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.recent = WordIds(self.tokenizer)

    def encode(self, raw: bytes | None) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers (null: none)."""
        if not raw:
            return b""
        if b"<|" not in raw:  # else it may hold a special token, which is matched with its case
            raw = raw.lower()
        parts = []
        for words in word_lists(raw):
            if len(self.recent) > self.max_words:
                self.recent.older = {}
                older, self.recent = self.recent, WordIds(self.tokenizer)
                self.recent.older = older
            parts.append(b"".join(map(self.recent.__getitem__, words)))
        return b"".join(parts)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)
