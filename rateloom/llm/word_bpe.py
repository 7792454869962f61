"""Byte-pair encoding and decoding of whole texts under a word vocabulary.

The vocabulary file is one of the tokenizers library: text is composed
(NFC) and lower-cased, white space only separates, words end in a marker.
Each short word is a contiguous array of part boundaries with the merge rank
of every adjacent pair beside it. The smallest rank is found by scanning,
its boundary is deleted and the two neighbouring ranks are refreshed. Scanning
takes time with the square of the length, so that words of over 200 bytes keep
their ranks in a heap instead.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Sequence
from tokenizers.pre_tokenizers import Split

from rateloom.llm.tokens import REMEMBERED_PIECES, byte_characters

NO_MERGE = 1 << 60
SHORT_WORD = 200
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.vocab | self.special).items()}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        # How newer characters compose and which are letters depends on the Unicode
        # version: beyond the Latin blocks the library's own rules decide.
        self.normalizer = Sequence([NFC(), Lowercase()])
        self.splitter = Split(Regex(pattern), "removed", invert=True)
        self.characters = byte_characters()
        self.known: dict[str, tuple[bytes, str]] = {}
        self.known_words: dict[str, list[int]] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word by repeated merging of its lowest-ranked pair."""
        parts = [self.characters[b] for b in word.encode()]
        parts[-1] += self.end
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == NO_MERGE:
                break
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_MERGE)
        vocab = self.vocab
        return [vocab[p] for p in parts if p in vocab]

    def _merge_long(self, parts: list[str]) -> list[int]:
        """The same ids for a long word; merged parts are emptied, and their neighbours linked."""
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(self.ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapify(heap)
        while heap:
            found, i = heappop(heap)
            j = after[i]
            if j == n or self.ranks.get((parts[i], parts[j])) != found:
                continue  # one of the two has been merged since
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n:
                    again = self.ranks.get((parts[left], parts[after[left]]))
                    if again is not None:
                        heappush(heap, (again, left))
        return [self.vocab[p] for p in parts if p in self.vocab]

    def _plain(self, piece: str) -> list[int]:
        if piece.isascii() or max(piece) < "\u0370":
            words = self.words.findall(unicodedata.normalize("NFC", piece).lower())
        else:
            words = [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(piece))]
        ids: list[int] = []
        for word in words:
            found = self.known_words.get(word)
            if found is None:
                found = self.merge(word)
                if len(self.known_words) < REMEMBERED_PIECES:
                    self.known_words[word] = found
            ids += found
        return ids

    def _piece(self, piece: str) -> tuple[bytes, str]:
        """Packed ids and decoded text of a piece without white space around it."""
        if self.cut_special and "<" in piece:
            ids = []
            for part in self.cut_special.split(piece):
                ids += [self.special[part]] if part in self.special else self._plain(part)
        else:
            ids = self._plain(piece)
        return np.array(ids, "<u4").tobytes(), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces, as the library does without a decoder."""
        return " ".join([self.names[i] for i in ids if i in self.names])

    def encode_text(self, text: str) -> tuple[bytes, str]:
        """Packed ids of a whole text, and the text they decode to."""
        known = self.known
        if len(known) > REMEMBERED_PIECES:
            known.clear()
            self.known_words.clear()
        found = []
        for piece in text.replace("\n", " ").split(" "):
            if piece:
                hit = known.get(piece)
                if hit is None:
                    hit = known[piece] = self._piece(piece)
                found.append(hit)
        return b"".join([f[0] for f in found]), " ".join([f[1] for f in found if f[0]])


@lru_cache(maxsize=1)
def word_bpe(path: str) -> WordBpe:
    """The coder of a file; a worker keeps it, and what it remembers, between tasks."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and has no tokens. Repeated rows give repeated
    results. ``vocabulary`` is a file every worker can read. Returns
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``; ids are hashed as
    little-endian unsigned 32-bit integers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_bpe(vocabulary)
        for batch in batches:
            counts, ids, texts = [], [], []
            for text in batch.column("text").to_pylist():
                packed, decoded = coder.encode_text(text or "")
                counts.append(len(packed) // 4)
                ids.append(hashlib.sha256(packed).hexdigest())
                texts.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(encode, RESULT)
