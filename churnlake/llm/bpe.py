"""Byte-level BPE encoding and decoding of whole texts.

Pieces of text between two spaces repeat, so each task encodes every distinct
piece once. The merges of a pre-token are driven by a segment tree over its
adjacent pairs: a leaf holds the pair's merge rank and place, the root therefore
holds the leftmost pair of lowest rank. A merge changes three leaves and their
paths to the root. Trees of many pre-tokens are worked on side by side in numpy.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from churnlake.llm.texts import column, map_blocks, with_columns

#: The pre-token pattern that byte-level BPE files of this family assume.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: A space inside a run of white space: cutting there would split a pre-token.
INNER_SPACE = regex.compile(r"\s (?:\s|$)")
CACHED_PIECES = 600_000
#: Text taken at a time. Its pieces, ids and decoded copy are in memory together.
BLOCK_BYTES = 1_000_000
NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file (JSON of the tokenizers library)."""

    def __init__(self, definition: dict):
        model, letters = definition["model"], byte_letters()
        vocab = model["vocab"]
        self.bytes_of = {str(i): bytes(letters[c] for c in piece) for piece, i in vocab.items()}
        added = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.bytes_of |= {str(i): content.encode() for content, i in added.items()}
        self.added = {content: str(i) for content, i in added.items()}
        longest = sorted(added, key=len, reverse=True)
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, longest)) + ")") if added else None
        self.byte_id = np.zeros(256, np.int32)
        for letter, b in letters.items():
            self.byte_id[b] = vocab[letter]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = np.append(keys[order], NO_PAIR), np.append(order, 0)
        self.merged = pairs[:, 2].astype(np.int32)
        #: Ids of pieces and of pre-tokens; most pieces are one pre-token.
        self.known: dict[str, str] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, or NO_PAIR."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.searchsorted(self.pair_keys, keys)
        known = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[at], NO_PAIR)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word after all merges."""
        out: list[list[int]] = [[]] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for width in np.unique(widths).tolist():
            of_width = np.flatnonzero(widths == width)
            rows = max(1, 500_000 // width)
            for k in range(0, len(of_width), rows):
                which = of_width[k : k + rows].tolist()
                for i, ids in zip(which, self._merge_rows([words[i] for i in which], width)):
                    out[i] = ids
        return out

    def _merge_rows(self, words: list[bytes], width: int) -> list[list[int]]:
        m = len(words)
        padded = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(m, width)
        sizes = np.fromiter(map(len, words), np.int64, m)
        # The last column, and every place past a word's end, holds -1: no symbol.
        symbols = np.full((m, width + 1), -1, np.int32)
        symbols[:, :width] = np.where(np.arange(width) < sizes[:, None], self.byte_id[padded], -1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (m, 1))
        before = np.tile(np.arange(-1, width), (m, 1))

        def leaf(left, right, place):
            rank = self.ranks(left, right)
            return np.where(rank == NO_PAIR, NO_PAIR, rank * width + place)

        tree = np.full((m, 2 * width), NO_PAIR)
        tree[:, width:] = leaf(symbols[:, :-1], symbols[:, 1:], np.arange(width))
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        row = np.arange(m)
        while True:
            row = row[tree[row, 1] != NO_PAIR]
            if not len(row):
                break
            rank, i = np.divmod(tree[row, 1], width)
            j = after[row, i]
            k, h = after[row, j], before[row, i]
            new = self.merged[rank]
            symbols[row, i], symbols[row, j] = new, -1
            after[row, i] = k
            before[row, k] = i
            tree[row, width + i] = leaf(new, symbols[row, k], i)
            tree[row, width + j] = NO_PAIR
            inner = h >= 0
            tree[row[inner], width + h[inner]] = leaf(symbols[row[inner], h[inner]], new[inner], h[inner])
            rows = np.concatenate([row, row, row[inner]])
            node = np.concatenate([i, j, h[inner]]) + width
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        return [ids[ids >= 0].tolist() for ids in symbols]

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces that were not seen before."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        cut = {p: PRE_TOKENS.findall(p) for p in pieces if p not in self.known}
        new = list({w for words in cut.values() for w in words if w not in self.known})
        for w, ids in zip(new, self.merge([w.encode() for w in new])):
            self.known[w] = ",".join(map(str, ids))
        for p, words in cut.items():
            if len(words) > 1:
                self.known[p] = ",".join([self.known[w] for w in words])

    def _cut(self, text: str) -> list[str]:
        """Pieces whose pre-tokens, one after the other, are those of the text."""
        if not text:
            return []
        if INNER_SPACE.search(text):
            return PRE_TOKENS.findall(text)
        first, *rest = text.split(" ")
        return [p for p in (first, *[" " + p for p in rest]) if p]

    def encode(self, texts: list[str | None]) -> list[str]:
        """Token ids of each whole text, in decimal and joined by commas."""
        cut = []
        for text in texts:
            parts = [text or ""]
            if self.added_pattern and any(a in parts[0] for a in self.added):
                parts = self.added_pattern.split(parts[0])
            cut.append([([], self.added[p]) if p in self.added else (self._cut(p), "") for p in parts])
        self._learn({p for parts in cut for pieces, _ in parts for p in pieces})
        known = self.known.__getitem__
        return [",".join([s for pieces, added in parts for s in (*map(known, pieces), added) if s]) for parts in cut]

    def decode(self, ids: str) -> str:
        """The text that comma-joined ids stand for; broken UTF-8 becomes replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.split(","))).decode(errors="replace") if ids else ""


@lru_cache(maxsize=2)
def _load(path: str) -> ByteBpe:
    with open(path, encoding="utf-8") as f:
        return ByteBpe(json.load(f))


def forget() -> None:
    """Drop the vocabularies and pieces that this process has in memory."""
    _load.cache_clear()


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (the text those ids give back).

    Texts are encoded whole. A NULL or empty text has no ids and decodes to the
    empty text. Strings of added tokens in a text become those tokens. Other
    columns pass through; columns named like the two new ones are replaced.
    ``vocabulary`` is a path that every executor can read.
    """
    path = vocabulary or default_vocabulary()
    kept, schema = with_columns(docs, "token_ids array<int>, decoded string")

    def per_block(block):
        coder = _load(path)
        ids = coder.encode(column(block, text))
        own = {name: block.column(name) for name in block.schema.names}
        return own | {
            "token_ids": [np.fromstring(x, np.int32, sep=",") for x in ids],
            "decoded": [coder.decode(x) for x in ids],
        }

    return map_blocks(kept, per_block, schema, text, BLOCK_BYTES, clear=forget)

