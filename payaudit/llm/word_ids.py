"""Token ids by the tokenizers library, with repeated words encoded once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer


# The tokenizer's model reads bytes as visible characters: printable ones stand for themselves, the others for U+0100 onwards.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _PRINTABLE]
_VISIBLE = {b: 256 + n for n, b in enumerate(_HIDDEN)}
# All marks but apostrophes, which start endings such as 's, and those of special tokens.
_MARKS = b'!"#$%&()*+,-./:;=?@[\\]^_`{}~'


class WordIds(dict):
    """Token ids of words, as bytes of little-endian unsigned integers of type `dtype`.

    Works for tokenizers whose tokens never span ASCII white space and whose normalizer lower-cases,
    so that a text's ids are those of its words in turn. A missing word is encoded when first asked
    for. At `most_words` words the table starts anew, which bounds its memory.
    """

    def __init__(self, tokenizer_file: str, most_words: int = 400_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.most_words = most_words

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_MARKS)
        if len(stem) < len(word) and stem[-1:].isalpha():
            found = self[stem] + self[word[len(stem):]]  # marks after a letter are split from it
        elif (text := word.decode().lower()).isalpha() and max(text) < "\u0250":  # Latin letters need no splitting
            visible = text.encode().decode("latin-1").translate(_VISIBLE)
            found = self.packed([t.id for t in self.tokenizer.model.tokenize(visible)])
        else:
            found = self.packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        if len(self) >= self.most_words:
            self.clear()
        self[word] = found
        return found

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for NULL or empty text."""
        data = (text or "").encode()
        if b"<|" not in data:  # lower-casing could turn other text into a special token
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordIds:
    """One table per tokenizer and Python worker, kept between tasks."""
    return WordIds(tokenizer_file)
