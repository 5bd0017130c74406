"""Token ids of texts by a tokenizer file, fast on natural text."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids one process remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, filled when asked.

    Capital letters and a mark after a word are taken off first, so that rare
    words need one entry for all their forms.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        stem = word[:-1]
        # A capital may become a letter and a combining mark, which joins the mark after it.
        if word[-1:] in ".,;:!?" and stem.isalpha() and (stem.isascii() or stem.lower().isalpha()):
            frequent = stem in self
            ids = self[stem] + self[word[-1]]
            if frequent:
                self[word] = ids
            return ids
        if word.isascii() and (small := word.lower()) != word:
            return self[small]
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    Right for tokenizers that ignore case and whose tokens never span white
    space or join letters with marks. Gives the ids that the unchanged tokenizer
    gives for the whole text; a text that holds a special token's string, whose id
    then stands for it, goes through the tokenizer as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.encode_special_tokens = True
        self.ids = WordIds(self.tokenizer)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.special):
            self.tokenizer.encode_special_tokens = False
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.tokenizer.encode_special_tokens = True
            return np.array(ids, "<u4").tobytes()
        ids = self.ids
        if text.isascii() or is_latin(text):
            text = text.lower()
        return b"".join([ids[word] for word in text.replace("\n", " ").split(" ")])


def is_latin(text: str) -> bool:
    """Whether all characters are in Latin-1, where small letters do not depend on context."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per process."""
    return WordEncoder(path)
