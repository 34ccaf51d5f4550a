"""Token counts that follow edits without encoding a document anew.

A document's words are cut into blocks, each with the white space after it. A segment tree holds the
characters and tokens below every node. An edit encodes the blocks it touches, and the next one where
their last word now runs on, and then updates the sums on the way to the root. What it inserts is cut
into blocks, too; if they are more than those touched, the tree gets new leaves without encoding others.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.hashing import WHITE_SPACE, hash_words, text_slices
from areastats.llm.scratch import rest
from areastats.llm.tokens import encoder

BLOCK_WORDS = 32
TREE = "struct<chars: array<int>, tokens: array<int>>"
_SPACES = " \t\n\v\f\r"
_BLOCK = re.compile(rf"[{_SPACES}]*+(?:[^{_SPACES}]++[{_SPACES}]*+){{1,{BLOCK_WORDS}}}|[{_SPACES}]+")


def add_count_trees(docs: DataFrame, tokenizer: str, text_column: str = "text", tree_column: str = "tree") -> DataFrame:
    """Add the count tree of every text. Node 1 is the root; node n has the children 2n and 2n + 1.

    A null or empty text has a tree of one empty leaf."""
    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        trees = []
        for _, _, data, bounds in text_slices(texts):
            trees += _trees(data, bounds, tokenizer)
        return pa.array(trees, pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]))

    return docs.withColumn(tree_column, build(F.col(text_column).cast("string")))


def apply_edits(docs: DataFrame, tokenizer: str, text_column: str = "text", tree_column: str = "tree",
                edits_column: str = "edits") -> DataFrame:
    """Apply each row's `edits`, an array of (start, removed, inserted), to its count tree.

    Positions count characters, from 0, in the text as the edits before left it; those past the end
    mean the end. Adds `n_tokens_before`, `n_tokens`, `n_chars`, `reencoded_chars` (what had to be
    encoded) and `new_tree`, replacing columns of these names. A null edit, position or insertion
    changes nothing by itself; a null text counts as empty."""
    @F.pandas_udf(f"n_tokens_before long, n_tokens long, n_chars long, reencoded_chars long, new_tree {TREE}")
    def edit(texts: pd.Series, chars: pd.Series, tokens: pd.Series, edits: pd.Series) -> pd.DataFrame:
        rows = [EditedText(t or "", np.array(c), np.array(n)) for t, c, n in zip(texts, chars, tokens, strict=True)]
        before = [int(r.tokens[1]) for r in rows]
        edits = [[] if e is None else list(e) for e in edits]
        for k in range(max(map(len, edits), default=0)):
            changed = [(r, *r.replace(e[k])) for r, e in zip(rows, edits, strict=True) if len(e) > k and e[k] is not None]
            counts = iter(_count_tokens([block for *_, blocks in changed for block in blocks], tokenizer))
            for row, first, last, blocks in changed:
                row.set_leaves(first, last, [len(b) for b in blocks], [next(counts) for _ in blocks])
        return pd.DataFrame({
            "n_tokens_before": before, "n_tokens": [int(r.tokens[1]) for r in rows], "n_chars": [int(r.chars[1]) for r in rows],
            "reencoded_chars": [r.reencoded for r in rows],
            "new_tree": [{"chars": r.chars, "tokens": r.tokens} for r in rows]})

    made = edit(F.col(text_column).cast("string"), F.col(tree_column)["chars"], F.col(tree_column)["tokens"], F.col(edits_column))
    names = ("n_tokens_before", "n_tokens", "n_chars", "reencoded_chars", "new_tree")
    own = rest(docs.columns, ["edited"])
    return docs.withColumn(own, made).withColumns({n: F.col(own)[n] for n in names}).drop(own)


class EditedText:
    """A text with its count tree while edits are applied."""

    def __init__(self, text: str, chars: np.ndarray, tokens: np.ndarray):
        self.text, self.chars, self.tokens, self.reencoded = text, chars, tokens, 0

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last filled one, and the characters before it."""
        node, before, half = 1, 0, len(self.chars) // 2
        while node < half:
            node *= 2
            if position >= before + self.chars[node] and self.chars[node + 1]:
                before += int(self.chars[node])
                node += 1
        return node, before

    def set_leaves(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        """Put new blocks in place of the leaves from `first` to `last`."""
        self.reencoded += sum(chars)
        spare = last + 1 - first - len(chars)
        if spare < 0:
            half = len(self.chars) // 2
            filled = np.flatnonzero(self.chars[half:]) + half
            before, after = filled[filled < first], filled[filled > last]
            self.chars, self.tokens = (_sums(np.concatenate((tree[before], new, tree[after])))
                                       for tree, new in ((self.chars, chars), (self.tokens, tokens)))
            return
        for leaf, n_chars, n_tokens in zip(range(first, last + 1), chars + [0] * spare, tokens + [0] * spare, strict=True):
            grown, more, node = n_chars - self.chars[leaf], n_tokens - self.tokens[leaf], leaf
            while node:
                self.chars[node] += grown
                self.tokens[node] += more
                node //= 2

    def replace(self, edit: dict) -> tuple[int, int, list[str]]:
        """Change the text; returns the first and last leaf touched, and the blocks that take their place."""
        start = min(max(0, edit["start"] or 0), len(self.text))
        end = min(start + max(0, edit["removed"] or 0), len(self.text))
        leaf, low = self.leaf_at(start)
        last, high = self.leaf_at(end)
        high += int(self.chars[last])
        region = self.text[low:start] + (edit["inserted"] or "") + self.text[end:high]
        while high < len(self.text) and not region.endswith(tuple(_SPACES)):
            last, _ = self.leaf_at(high)
            region += self.text[high : high + int(self.chars[last])]
            high += int(self.chars[last])
        self.text = self.text[:low] + region + self.text[high:]
        return leaf, last, _BLOCK.findall(region) or [region]


def _count_tokens(texts: list[str], tokenizer: str) -> list[int]:
    counts = []
    for _, _, data, bounds in text_slices(pa.array(texts, pa.string())):
        counts += np.diff(encoder(tokenizer).encode(data, bounds)[1]).tolist()
    return counts


def _trees(data: np.ndarray, bounds: np.ndarray, tokenizer: str) -> list[dict]:
    words = hash_words(data, bounds, WHITE_SPACE)
    number = np.arange(len(words.starts)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
    inner = words.starts[(number % BLOCK_WORDS == 0) & (number > 0)]
    blocks = np.sort(np.concatenate((bounds, inner)), kind="stable")
    tokens = np.diff(encoder(tokenizer).encode(data, blocks)[1])
    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = np.diff(letters[blocks])
    first = np.concatenate(([0], np.cumsum(1 + np.bincount(np.searchsorted(bounds, inner, "right") - 1, minlength=len(bounds) - 1))))
    return [{"chars": _sums(chars[a:b]), "tokens": _sums(tokens[a:b])} for a, b in zip(first[:-1], first[1:], strict=True)]


def _sums(leaves: np.ndarray) -> np.ndarray:
    """All nodes of the tree over `leaves`, padded with zeros to a power of two."""
    size = 1 << (len(leaves) - 1).bit_length()
    tree = np.zeros(2 * size, np.int32)
    tree[size : size + len(leaves)] = leaves
    while size > 1:
        size //= 2
        tree[size : 2 * size] = tree[2 * size : 4 * size].reshape(-1, 2).sum(axis=1)
    return tree
