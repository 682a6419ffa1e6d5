"""Token counts under a unigram model, from a trie of distinct pre-tokens.

A unigram tokenizer splits a pre-token into the pieces of highest total log
probability. Its forward pass gives every prefix of a pre-token the score of the
best split of that prefix. Pre-tokens with a common prefix share these scores, so
the passes run over a trie: each node is scored once, and the node where a
pre-token ends tells its number of tokens.
"""

from __future__ import annotations

import base64
import math
import os
from functools import lru_cache

from pyspark.sql import DataFrame

from churnlake.llm.texts import column_bytes, map_blocks, with_columns

#: Nodes after which a task starts a new trie; bounds memory, not the result.
TRIE_NODES = 2_000_000
#: Costs are whole numbers of this many parts, so that equal splits tie exactly.
SCALE = 1_000_000
#: A forward score holds the cost in its high bits and the number of tokens in
#: the low ones: of equally good splits the one with fewer tokens is smaller.
TOKENS = 1 << 40
NO_PIECE = TOKENS**3


def zipf_costs(path: str) -> dict[bytes, int]:
    """Cost (scaled negative log probability) of each piece of a vocabulary file.

    The file lists base64 pieces and ranks. No counts come with it, so the
    probability of rank r follows Zipf's law: proportional to 1 / (r + 1).
    Pieces with white space after their first byte never occur in a pre-token.
    """
    with open(path, "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {p: round(SCALE * (math.log(r + 1) + total)) for p, r in ranks.items() if p[1:].split() in ([], [p[1:]])}


class ScoredTrie(dict):
    """Number of tokens by pre-token; looking up an unseen one inserts it."""

    def __init__(self, costs: dict[bytes, int]):
        # Ends of pieces are listed too, so that a search for the last piece of a
        # prefix, from short to long, stops at the first text no piece ends with.
        self.costs = {p[k:]: NO_PIECE for p in costs for k in range(1, len(p))}
        self.costs |= {p: cost * TOKENS + 1 for p, cost in costs.items()}
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.children: dict[int, int] = {}
        self.scores = [0]

    def __missing__(self, word: bytes) -> int:
        token, find, scores, children = b" " + word, self.costs.get, self.scores, self.children
        node, path = 0, [0]
        for end, byte in enumerate(token, 1):
            step = node << 8 | byte
            node = children.get(step)
            if node is None:
                node = children[step] = len(scores)
                start = end - 1
                best = path[start] + find(token[start:end])
                while start and (cost := find(token[start - 1 : end])):
                    start -= 1
                    if path[start] + cost < best:
                        best = path[start] + cost
                scores.append(best)
            path.append(scores[node])
        self[word] = count = path[-1] % TOKENS
        return count


@lru_cache(maxsize=2)
def _trie(path: str) -> ScoredTrie:
    return ScoredTrie(zipf_costs(path))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def count_tokens(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` of each whole text to its row.

    Words are runs without ASCII white space. Each is a pre-token with one space
    before it, however much white space the text has there. A NULL, empty or
    blank text has none. Existing columns of those two names are replaced.
    ``vocabulary`` is a path that every executor can read.
    """
    path = vocabulary or default_vocabulary()
    kept, schema = with_columns(docs, "n_words bigint, n_tokens bigint")

    def per_block(block):
        trie = _trie(path)
        if len(trie.scores) > TRIE_NODES:
            trie.reset()
        words = [(t or b"").split() for t in column_bytes(block, text)]
        own = {name: block.column(name) for name in block.schema.names}
        return own | {
            "n_words": list(map(len, words)),
            "n_tokens": [sum(map(trie.__getitem__, w)) for w in words],
        }

    return map_blocks(kept, per_block, schema, text)
