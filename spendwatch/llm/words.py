"""Encoding with a tokenizer file word by word, so that a process encodes each word once."""

from __future__ import annotations

import os
import re
from functools import cache

#: White space as tokenizers' split patterns see it, as the inside of a character class.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SPACED = re.compile(f"[{SPACE}] ")
LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
PLAIN = re.compile(f"([{LATIN}]+)([.,;:!?]*)")
#: A comma or full stop that another mark precedes, with which it may form one word. In lower case, U+0130 ends in a mark.
JOINED_MARK = re.compile(r"[.,] (?<=(?:[^\w\s]|[_\u0130])[.,] )")


def load_tokenizer(path: str):
    """The tokenizer of a file, without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_characters() -> dict[int, str]:
    """The character that byte-level tokenizers write for each byte: printable Latin-1 ones stand for
    themselves, the others, in order, are the characters from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class WordEncoder(dict):
    """Encodes texts as the tokenizer does, looking known words up; maps a word to its packed ids.

    A text is cut where white space begins after another character. Tokenizers
    that split texts into words before merging never merge across such a place,
    so the words' ids in a row are the text's. The first ``words`` distinct words
    are remembered, also from one task to the next of a worker.

    With a tokenizer that drops white space, lower-cases and ends a word where its
    letters end (``folding``, found by trial), texts are cut at every space and
    before commas and full stops, and words of Latin letters go straight to the
    merging step, which is three times as fast as the whole tokenizer.

    Ids are packed as little-endian unsigned integers of ``width`` bytes: two where
    the vocabulary allows, else four.
    """

    def __init__(self, path: str, words: int = 400_000):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self.merge = self.tokenizer.model.tokenize
        self.words = words
        last = max(self.tokenizer.get_vocab().values())
        self.width = 2 if last < 1 << 16 else 4
        self.packed = [i.to_bytes(self.width, "little") for i in range(last + 1)]
        self.characters = byte_characters()
        trial = ["Ab", " aB", "Été", " Straße", "nÃo", "a "]
        self.folding = ([self._letters(w.strip().lower()) for w in trial] == [self._whole(w) for w in trial]
                        and self._whole("ab, é. 1, a") == self._whole("ab , é . 1 , a"))

    def _letters(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.characters)
        packed = self.packed
        return b"".join([packed[t.id] for t in self.merge(word)])

    def _whole(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def pack(self, ids: list[int]) -> bytes:
        return b"".join(map(self.packed.__getitem__, ids))

    def __missing__(self, word: str) -> bytes:
        if self.folding and word.isascii() and word.isalpha():
            core = word.lower()
            ids = self[core] if core != word else self._letters(word)
        elif self.folding and (plain := PLAIN.fullmatch(word)):
            core, marks = plain.groups()
            core = core.lower()
            ids = self[core] if core != word else self._letters(word)
            ids += self[marks] if marks else b""
        else:
            ids = self._whole(word)
        if len(self) < self.words:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        if self.folding:
            text = text.replace("\n", " ")
            if not JOINED_MARK.search(text):
                text = text.replace(", ", " , ").replace(". ", " . ")
            parts = text.split(" ")
        elif SPACED.search(text):
            parts = WORDS.findall(text)
        else:
            head, *rest = text.split(" ")
            parts = [head, *map(" ".__add__, rest)]
        return b"".join(map(self.__getitem__, parts))


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process for a tokenizer file."""
    return WordEncoder(path)
