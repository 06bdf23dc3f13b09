"""Token ids of whole texts with a public tokenizer file.

Tokenizers whose words end in a marker (``</w>``) encode each word on its own
and drop white space. For those, a task remembers the ids of words it has met
lately, which gives the same ids as encoding the text in one piece and costs a
small part of the time. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct

import numpy as np

WORD_FILE = "word_bpe_49k.json"
# Held twice at most: the latest words, and those before them.
REMEMBERED_WORDS = 150_000
# Latin letters that are their own lower case and need no Unicode composition.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")
# A full stop or comma alone between a letter and white space is a token of its own.
_STOP = re.compile("[.,](?<=[a-zß-öø-ÿ][.,])(?=[ \n]|$)")


def word_tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_FILE)


class _WordIds(dict):
    """Ids of single words as little-endian unsigned 32-bit integers, found at first use.

    When ``REMEMBERED_WORDS`` are held they become the earlier ones, from which a
    word returns when it is used again. So frequent words stay, and the many that
    occur once take little memory.
    """

    def __init__(self, tokenizer) -> None:
        from tokenizers import pre_tokenizers

        self.tokenizer, self.model, self.earlier = tokenizer, tokenizer.model, {}
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def __missing__(self, word: str) -> bytes:
        found = self.earlier.get(word)
        if found is None:
            ids = self._ids(word)
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED_WORDS:
            self.earlier = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found

    def _ids(self, word: str) -> list[int]:
        if not word:
            return []
        if _PLAIN.fullmatch(word):
            return [t.id for t in self.model.tokenize(word.translate(self.letters))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids


class Encoder:
    """``encode(text)`` gives the ids of a whole text as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        parts = json.dumps([settings["normalizer"], settings["pre_tokenizer"]])
        by_word = (settings["model"].get("end_of_word_suffix") == "</w>"
                   and "Lowercase" in parts and "ByteLevel" in parts and "Removed" in parts)
        self.words = _WordIds(self.tokenizer) if by_word else None

    def encode(self, text: str) -> bytes:
        if self.words is None:
            return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        try:
            text.encode("latin-1")
            text = _STOP.sub(r" \g<0>", text.lower())
        except UnicodeEncodeError:
            pass  # other scripts: words are looked up as they are written
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file."""
    return Encoder(path)
