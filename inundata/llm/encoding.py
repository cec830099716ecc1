"""Token ids of whole texts, with a memory of the words already encoded."""

from __future__ import annotations

import os
from functools import lru_cache, partial
from struct import pack


def tokenizer_path(folder: str | None, name: str) -> str:
    """Path of a tokenizer file; the folder defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: What a word takes in the memory beside its characters and ids: a string, a bytes object and a dictionary entry.
ENTRY_BYTES = 180


class TextEncoder:
    """Encodes texts to unsigned 32-bit little-endian ids, as bytes.

    Words seen before are looked up instead of encoded again. Their memory takes about ``max_bytes`` at most,
    in two halves: when the newer one is full, it becomes the older one, and words still in use move on from there.
    The results equal those of encoding the whole text, for every tokenizer whose pre-tokenizer starts a new
    piece at a single space.
    """

    def __init__(self, path: str, max_bytes: int = 96 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._encode = partial(Tokenizer.from_file(path).encode_batch_fast, add_special_tokens=False)
        self._max_bytes = max_bytes
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._bytes = 0

    def encode(self, text: str) -> bytes:
        words = text.split(" ")
        words[0] = " " + words[0]  # the text's first word has no space before it, and so its own ids
        if new := set(words).difference(self._known):
            bare = [word.removeprefix(" ") for word in new]
            if not all(bare) or any(word[0].isspace() or word[-1].isspace() for word in bare):
                return _packed(self._encode([text])[0].ids)  # runs of white space are encoded together
            self._learn(new, words)
        return b"".join(map(self._known.__getitem__, words))

    def _learn(self, new: set[str], words: list[str]) -> None:
        if self._bytes > self._max_bytes // 2:
            self._older, self._known, self._bytes = self._known, {}, 0
            new = set(words)
        unknown = new.difference(self._older)
        for word in new - unknown:
            self._keep(word, self._older[word])
        if unknown:
            parts = [word[1:] if word[0] == " " else " " + word for word in unknown]
            for word, found in zip(unknown, self._encode(parts), strict=True):
                self._keep(word, _packed(found.ids))

    def _keep(self, word: str, ids: bytes) -> None:
        self._known[word] = ids
        self._bytes += len(word) + len(ids) + ENTRY_BYTES


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This process's encoder of a tokenizer file; later tasks in the same worker find its words known."""
    return TextEncoder(path)
