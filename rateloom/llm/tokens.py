"""Token ids of whole texts under vocabulary files of the tokenizers library.

Encoders return ids as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain, filterfalse
from struct import pack

import numpy as np
import regex

# Entries a worker remembers of each age; the older ones are then forgotten.
REMEMBERED_PIECES = 600_000
TEXTS = 256  # texts cut at once


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value.

    Visible Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in ascending order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def whole_text_tokenizer(path: str):
    """The tokenizers library's own coder of a file, which neither cuts nor pads."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ByteEncoder:
    """Ids under a byte-level vocabulary that numbers its tokens by merge rank."""

    # contractions, words, numbers and marks with the space before them, white space
    # the pattern looks back over white space, for which the coder has a limited stack
    LONG_SPACE = re.compile(r"\s{5000}")
    WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.size = len(ranks) + len(special)
        self.path = path
        self.coder = tiktoken.Encoding(path, pat_str=self.WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if self.LONG_SPACE.search(text):
                ids = self.library.encode(text, add_special_tokens=False).ids
                yield pack(f"<{len(ids)}I", *ids)
            else:
                yield self.coder.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    @cached_property
    def library(self):
        """The slower coder of the tokenizers library, for the texts that need it."""
        return whole_text_tokenizer(self.path)


class WordEncoder:
    """Ids under a vocabulary that drops white space and marks word ends.

    No token crosses white space, and most of a corpus is made of words seen
    before, so their ids are remembered. The library spends most of its time
    on a new word before it looks at the vocabulary: it composes, lower-cases
    and cuts. For pieces of Latin letters and visible marks, which are always
    composed, strings do that for many at once, and the library's model gets
    words that are ready.
    """

    # neither white space nor combining marks, nor the "<" that begins a special token
    LATIN = re.compile("[!-;=-~\u00a1-\u02ff]+")
    STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = whole_text_tokenizer(path)
        self.size = self.tokenizer.get_vocab_size()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        characters, end = byte_characters(), spec["model"].get("end_of_word_suffix")
        steps = [*((spec["normalizer"] or {}).get("normalizers", [])), *((spec["pre_tokenizer"] or {}).get("pretokenizers", []))]
        # a file with other rules, or without a token for some last byte of a word, is left to the library
        self.by_words = bool(end) and [s["type"] for s in steps] == self.STEPS and all(
            c in spec["model"]["vocab"] and c + end in spec["model"]["vocab"] for c in characters) and all(
            t["content"].startswith("<") for t in spec["added_tokens"])
        if self.by_words:
            self.words = regex.compile(steps[3]["pattern"]["Regex"])
            self.characters = {b: c for b, c in enumerate(characters) if b != ord(" ")}
            self.model = Tokenizer(self.tokenizer.model)
            self.model.pre_tokenizer = CharDelimiterSplit(" ")
            self.ends = np.zeros(max(spec["model"]["vocab"].values()) + 1, bool)
            self.ends[[i for t, i in spec["model"]["vocab"].items() if t.endswith(end)]] = True

    def _learn(self, pieces: set[str]) -> None:
        latin, new = [], []
        for piece in pieces:
            found = self.older.get(piece)
            if found is not None:
                self.known[piece] = found
            elif self.by_words and self.LATIN.fullmatch(piece):
                latin.append(piece)
            else:
                new.append(piece)
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            ids = found.ids
            self.known[piece] = pack(f"<{len(ids)}I", *ids)
        if latin:
            self._learn_latin(latin)

    def _learn_latin(self, pieces: list[str]) -> None:
        # a space after each word
        lines = self.words.sub(r"\g<0> ", "\n".join(pieces).lower()).split("\n")
        ready = ["".join(lines[i:i + TEXTS])[:-1].encode().decode("latin-1").translate(self.characters)
                 for i in range(0, len(lines), TEXTS)]
        ids = np.concatenate([np.array(found.ids, "<u4") for found in self.model.encode_batch_fast(ready, add_special_tokens=False)])
        ends = np.append(0, np.flatnonzero(self.ends[ids]) + 1)
        cuts = (4 * ends[np.cumsum([0, *(line.count(" ") for line in lines)])]).tolist()
        packed = ids.tobytes()
        self.known.update(zip(pieces, [packed[a:b] for a, b in zip(cuts, cuts[1:])]))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), TEXTS):
            pieces = [t.replace("\n", " ").split(" ") for t in texts[at:at + TEXTS]]
            if len(self.known) > REMEMBERED_PIECES:
                self.known, self.older = {}, self.known
            self._learn(set(filterfalse(self.known.__contains__, chain.from_iterable(pieces))))
            for some in pieces:
                yield b"".join(map(self.known.__getitem__, some))


@lru_cache(maxsize=1)
def encoder(kind: type, path: str):
    """The encoder of a file; a worker keeps it, and what it remembers, between tasks."""
    return kind(path)
