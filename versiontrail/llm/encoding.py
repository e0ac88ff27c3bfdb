"""Exact token ids of texts at the speed of a word lookup.

A tokenizer that drops white space never lets a token cross a blank, so a text's
ids are the ids of its words in a row.  Natural text repeats its words, and looking
a word up is about ten times as fast as encoding it again.  Tokenizers that keep
white space are asked for the whole text at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Ids are handed around as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

#: The split of tokenizers known to drop white space and to lower-case words.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: A task remembers so many words.
KEPT_WORDS = 200_000

def tokenizer_json(file: str | None = None, folder: str | None = None) -> str:
    """The tokenizer's JSON: ``file`` inside ``folder`` (default: the TOKENIZER_DIR variable)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, file or "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def share_tokenizer(spark: SparkSession, file: str | None = None, folder: str | None = None) -> Broadcast:
    """Send the tokenizer (a few MB whatever the corpus) to the executors."""
    return spark.sparkContext.broadcast(tokenizer_json(file, folder))


_loaded: dict[int, "TextEncoder"] = {}


@contextmanager
def encoder_of(shared: Broadcast) -> Iterator["TextEncoder"]:
    """An encoder for one task.

    The tokenizer stays loaded for the worker's next task.  The words that the encoder has met go with the
    task, so that the memory is free for whatever runs next.
    """
    text = shared.value
    key = hash(text)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = TextEncoder(text)
    try:
        yield _loaded[key]
    finally:
        _loaded[key].words.trim(0)


class TextEncoder:
    """``encode(text)`` gives the ids that the tokenizers library gives, as bytes."""

    def __init__(self, spec: str, max_words: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        self.joins_with_blanks = parts.get("decoder") is None
        self.by_word = _drops_white_space(parts)
        self.words = _WordIds(self.tokenizer, max_words)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.pieces = [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word:
            return _whole(self.tokenizer, text)
        self.words.trim()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: bytes) -> str:
        """As the tokenizer's ``decode(ids, skip_special_tokens=False)``."""
        numbers = np.frombuffer(ids, ID_TYPE).tolist()
        if self.joins_with_blanks:
            return " ".join(map(self.pieces.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


def _whole(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()


def _drops_white_space(parts: dict) -> bool:
    steps = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
    normal = (parts.get("normalizer") or {}).get("normalizers", [])
    return (
        [s["type"] for s in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": WORD_SPLIT}
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not steps[1]["add_prefix_space"]
        and [n["type"] for n in normal] == ["NFC", "Replace", "Lowercase"]
        and not any(c.isspace() for t in parts.get("added_tokens", []) for c in t["content"])
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts.get("added_tokens", []))
    )


class _WordIds(dict):
    """Ids of words, found on first use.

    Words of Latin-1 letters, with a few signs after them or not, need no
    normalising beyond lower case and go straight to the merge table; every other
    word takes the tokenizer's full path.
    """

    SIGNS = ".,;:!?#$%&*"  # a run of these after a letter is a token sequence of its own
    LONGEST = 40  # longer ones are rarely met again and would fill the memory

    def __init__(self, tokenizer: Tokenizer, most: int):
        super().__init__({"": b""})
        self.tokenizer, self.model, self.most = tokenizer, tokenizer.model, most
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.signs = {"": b""}
        shown = iter(range(256, 512))  # byte-level tokenizers write unprintable bytes as letters from U+0100
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        letters = [chr(b) if b in printable else chr(next(shown)) for b in range(256)]
        self.letters = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0x80, 0x100)}

    def trim(self, most: int | None = None) -> None:
        """Forget all words if there are more than ``most``, or than are kept at all."""
        if len(self) > (self.most if most is None else most):
            self.clear()
            self[""] = b""

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(self.SIGNS)
        sign = word[len(stem) :]
        if stem.isalpha() and len(sign) < 4 and (stem.isascii() or max(stem) <= "\xff"):
            low = stem.lower()
            if low != word:
                met = low in self
                if sign not in self.signs:
                    self.signs[sign] = _whole(self.tokenizer, sign)
                ids = self[low] + self.signs[sign]
                if not met:  # most words met once are never met again in another form
                    return ids
            else:
                shown = low if low.isascii() else low.translate(self.letters)
                ids = b"".join([self.packed[t.id] for t in self.model.tokenize(shown)])
        else:
            ids = _whole(self.tokenizer, word)
        if len(word) <= self.LONGEST:
            self[word] = ids
        return ids
