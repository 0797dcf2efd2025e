"""Token ids of whole texts, found once per distinct piece of text.

A word tokenizer cuts text into pieces and then splits each by itself.  Tasks
find the pieces with a few numpy passes, ask the library for the ids of those
they haven't met, and put the ids of all texts together from there.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

from splitstat.llm.text import SPACE, ranges, span_hashes, spans, utf8

#: How word tokenizers of this family cut text.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: A worker forgets its pieces when it knows more than this.
KNOWN_PIECES = 2_000_000

# Kinds of bytes: 0 within characters beyond ASCII, 1 letters, 2 digits, 3 others.
_KIND = np.full(256, 3, np.uint8)
_KIND[128:] = 0
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[48:58] = 2


def checked(model: str) -> str:
    """The tokenizer file's text, if its rule for cutting text is the known one."""
    steps = (json.loads(model)["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if steps[0].get("pattern", {}).get("Regex") != PIECES:
        raise ValueError("the tokenizer cuts text by another rule than this module")
    return model


class Encoder:
    """Ids by the ``tokenizers`` library, without the special tokens that it adds
    around a text.  Special strings inside a text are found as by default."""

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.own = Tokenizer.from_str(checked(model))
        self.special = [t.content.encode() for t in self.own.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # Hashes in order, and which entry of ``ends`` each has.
        self.known, self.which = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.ends = np.zeros(1 << 16, np.uint32), np.zeros(1, np.int64)

    def _pieces(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of pieces that the library may encode one by one.

        They are cut at white space and, between ASCII characters, around digits
        and where letters end or begin; an apostrophe stays with the letters
        behind it, and a special string stays whole.
        """
        kind = _KIND[data]
        a, b = kind[:-1], kind[1:]
        cut = (a > 0) & (b > 0) & ((a != b) | (a == 2)) & ~((data[:-1] == 0x27) & (b == 1))
        text, inside = data.tobytes(), []
        for special in self.special:
            at = text.find(special)
            while at >= 0:
                cut[at : at + len(special) - 1] = False
                inside.append(at)
                at = text.find(special, at + len(special))
        starts, ends = spans(~SPACE[data], np.concatenate([rows, np.flatnonzero(cut) + 1]))
        hashes = span_hashes(data, starts, ends)
        # Upper and lower case have one hash; only special strings tell them apart.
        hashes[np.searchsorted(starts, np.array(inside, np.int64), "right") - 1] ^= np.uint64(1)
        return starts, ends, hashes

    def _learn(self, pieces: list[str]) -> None:
        found = [e.ids for e in self.own.encode_batch_fast(pieces, add_special_tokens=False)]
        ends = self.ends[-1] + np.cumsum([len(ids) for ids in found])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), ends[-1]), np.uint32)])
        self.ids[self.ends[-1] : ends[-1]] = [i for ids in found for i in ids]
        self.ends = np.concatenate([self.ends, ends])

    def _entries(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``hashes`` are, or belong, among the known ones, and which are known."""
        at = np.searchsorted(self.known, hashes)
        return at, np.append(self.known, np.uint64(0))[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, one after another, and the n + 1 offsets of the
        rows among them.  A null row has none."""
        data, rows = utf8(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
        starts, ends, hashes = self._pieces(data, rows)
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at, met = self._entries(distinct)
        new = first[~met]
        if len(new):
            entries = np.arange(len(new), dtype=np.int32) + np.int32(len(self.ends) - 1)
            for k in range(0, len(new), 10_000):
                self._learn([data[starts[i] : ends[i]].tobytes().decode() for i in new[k : k + 10_000]])
            self.known, self.which = np.insert(self.known, at[~met], distinct[~met]), np.insert(self.which, at[~met], entries)
            at = self._entries(distinct)[0]
        own = self.which[at][which]
        begin, lengths = self.ends[own], self.ends[own + 1] - self.ends[own]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ranges(begin, lengths)], totals[np.searchsorted(starts, rows)]


_encoders: dict[str, Encoder] = {}


def encoder(model: str) -> Encoder:
    """The worker's own encoder, which keeps its pieces from task to task."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = Encoder(model)
    return _encoders[model]
