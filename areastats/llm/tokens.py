"""Token ids of whole texts, with every distinct word encoded once per worker."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np

from areastats.llm.hashing import hash_words

KEPT_WORDS = 1 << 20
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN = ~_LETTER
_SIGN[128:] = False
# Byte-level vocabularies write a byte as the sign of the same number, or from 256 on where that one is blank.
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_encoders: dict[str, TokenEncoder] = {}


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoder(path: str) -> TokenEncoder:
    """This worker's encoder for a tokenizer file; it lives on between tasks."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    return _encoders[path]


class TokenEncoder:
    """Encodes texts with a `tokenizers` file, without special tokens around them.

    A tokenizer that ignores case and white space and never joins letters with signs gives a text the
    ids of its pieces in a row. Then each distinct piece is encoded once and its ids are copied from
    there on, which is many times faster than encoding every text. For any other tokenizer, and for
    texts that spell out a special token, whole texts are encoded."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.by_piece = self._ids(["It's HERE,\n 12b"]) == [sum(self._ids(["it", "'s", "here", ",", "12", "b"]), [])]
        probe = ["straße", "naïve", "слово", "thequick"]
        self.by_model = [self._letters(w) for w in probe] == self._ids(probe)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> list[int]:
        """Ids of a word of lower-case letters, straight from the tokenizer's model."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _piece_ids(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece. Plain words need none of the steps that come before the model."""
        if not self.by_model:
            return self._ids(pieces)
        odd = [i for i, p in enumerate(pieces) if not (p.isalpha() and (p.isascii() or max(p) < "\u0250"))]
        others = iter(self._ids([pieces[i] for i in odd]))
        odd = set(odd)
        return [next(others) if i in odd else self._letters(p.lower()) for i, p in enumerate(pieces)]

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, bounds: np.ndarray, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the UTF-8 texts `data[bounds[i]:bounds[i + 1]]` in a row, and each text's bounds in them.

        `end_id` is put after every text."""
        raw = data.tobytes()
        if not self.by_piece or any(s in raw for s in self.special):
            lists = self._ids([raw[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
            lengths = np.array([len(x) for x in lists], np.int64)
            ids = np.fromiter(chain.from_iterable(lists), np.uint32, lengths.sum())
            at = np.concatenate(([0], np.cumsum(lengths)))
        else:
            ids, at = self._encode_pieces(data, bounds, raw)
        if end_id is not None:
            ids = np.insert(ids, at[1:], np.uint32(end_id))
            at = at + np.arange(len(at))
        return ids, at

    def _encode_pieces(self, data: np.ndarray, bounds: np.ndarray, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        cuts = np.zeros(len(data), bool)
        letter, sign = _LETTER[data], _SIGN[data]
        cuts[1:] = (letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:] & (data[:-1] != ord("'")))
        pieces = hash_words(data, bounds, cuts=cuts)
        keys, where, which = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        entry = self._entries(keys)
        new = entry < 0
        if new.any():
            if len(self.keys) > KEPT_WORDS:
                self._forget()
                new[:] = True
            starts, ends = pieces.starts[where[new]].tolist(), pieces.ends[where[new]].tolist()
            self._learn(keys[new], [raw[a:b].decode() for a, b in zip(starts, ends, strict=True)])
            entry = self._entries(keys)
        length = self.length[entry][which]
        after = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.repeat(self.first[entry][which] - after[:-1], length) + np.arange(after[-1])]
        return ids, after[pieces.bounds]

    def _entries(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is kept, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        lists = self._piece_ids(pieces)
        length = np.array([len(x) for x in lists], np.int64)
        first = len(self.ids) + np.concatenate(([0], np.cumsum(length)))[:-1]
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(lists), np.uint32, length.sum())))
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.first = np.insert(self.first, at, first)
        self.length = np.insert(self.length, at, length)
