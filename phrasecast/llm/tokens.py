"""Token ids of whole texts by a tokenizer file, fast on real corpora.

The tokenizers used here never join a space with what stands before it, nor a word
with the punctuation behind it, so a text falls apart there.  The parts repeat all
over a corpus: each batch is cut with numpy, Arrow finds its distinct parts, and only
parts that a worker has not met reach the library.  Strings of added tokens, such as
the end of a text, stay within one part.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from phrasecast.llm.words import buffers, pieces

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Bytes of text that are cut into parts at a time.
PIECE_BYTES = 1 << 22
#: Longest part whose ids a worker keeps, in bytes.
LONGEST_KEPT = 64

# Last bytes of the white space characters beyond ASCII in UTF-8, after the first
# byte 0xC2 (two bytes) and after 0xE1, 0xE2 or 0xE3 (three bytes).
_SPACE_ENDS = np.zeros(256, bool)
_SPACE_ENDS[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True

# Punctuation before which a word ends.
STOPS = ",.;:!?)"
_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in STOPS]] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True

# A word of Latin letters that all change case one by one, and how byte-level
# vocabularies spell its bytes that are no printable Latin-1 characters: as the
# characters from 256 on, in byte order.
WORD = re.compile("[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]+")
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
SPELLING = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))
SPACE = chr(SPELLING[0x20])


def default_tokenizer(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cuts(data: np.ndarray) -> np.ndarray:
    """Marks where a text may be cut: at a space behind another character, at a stop
    behind a letter, and behind a lone line break.  Where that is hard to tell, a place
    may be left out, as a longer part has the same ids."""
    found = np.zeros(len(data) + 1, bool)
    if len(data) < 3:
        return found
    at = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20)) + 1
    wide = np.flatnonzero(_SPACE_ENDS[data[at - 1]])
    if len(wide):
        before = at[wide]
        three = data[np.maximum(before - 3, 0)]
        at = np.delete(at, wide[(data[before - 2] == 0xC2) | (three >= 0xE1) & (three <= 0xE3)])
    found[at] = True
    at = np.flatnonzero(_STOPS[data[1:]]) + 1
    last, lead = data[at - 1], data[at - 2]
    found[at[_LETTERS[last] | (lead == 0xC3) & (at > 1) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)]] = True
    at = np.flatnonzero(data[1:-1] == 0x0A) + 1
    last, after = data[at - 1], data[at + 1]
    found[at[(last > 0x20) & (last < 0x80) & (after > 0x20) & ((after < 0x80) | (after == 0xC3))] + 1] = True
    return found


class TextEncoder:
    """Ids as the library gives them without the special tokens that it puts around
    a text.  A worker keeps the ids of up to twice ``keep`` parts; of a full store, those
    met again stay."""

    def __init__(self, path: str, keep: int = 200_000):
        self._library = Tokenizer.from_file(path)
        added = "".join(t.content for t in self._library.get_added_tokens_decoder().values())
        if set(added) & {*STOPS, " ", "\n"}:
            raise ValueError(f"added tokens of {path} hold spaces or punctuation")
        self._model, self._folds = self._library.model, self._library.normalizer is not None
        self._keep, self._known, self._older = keep, {}, {}

    def _ids(self, part: bytes) -> bytes:
        """Ids of a part that is not in the newer store."""
        ids = self._older.get(part)
        if ids is None:
            space, word = (" ", part[1:]) if part[:1] == b" " else ("", part)
            if len(word) < LONGEST_KEPT and (word.isalpha() or WORD.fullmatch(word.decode())):
                if self._folds:  # white space is dropped, too
                    space, word = "", word.lower() if word.isascii() else word.decode().lower().encode()
                spelled = word.decode("latin-1")
                if not word.isascii():
                    spelled = spelled.translate(SPELLING)
                ids = array("I", [t.id for t in self._model.tokenize(space and SPACE + spelled or spelled)])
            else:
                ids = array("I", self._library.encode(part.decode(), add_special_tokens=False).ids)
            ids = ids.tobytes()
        if len(part) <= LONGEST_KEPT:
            if len(self._known) >= self._keep:
                self._older, self._known = self._known, {}
            self._known[part] = ids
        return ids

    def _piece(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        first = cuts(data)
        first[offsets] = True  # the end of the data, too
        edge = np.flatnonzero(first)
        parts = pa.Array.from_buffers(pa.large_binary(), len(edge) - 1,
                                      [None, pa.py_buffer(edge), pa.py_buffer(data)]).dictionary_encode()
        _, at, content = parts.dictionary.buffers()
        at, content = np.frombuffer(at, np.int64, len(parts.dictionary) + 1).tolist(), content.to_pybytes()
        found = []
        for part in [content[a:b] for a, b in zip(at, at[1:])]:  # much faster than to_pylist
            ids = self._known.get(part)
            found.append(self._ids(part) if ids is None else ids)
        size = np.fromiter(map(len, found), np.int64, len(found)) >> 2
        ids, start = np.frombuffer(b"".join(found), np.uint32), np.cumsum(size) - size
        code = parts.indices.to_numpy()
        size, start = size[code], start[code]
        end = np.cumsum(size)
        ids = ids[np.repeat(start - end + size, size) + np.arange(end[-1] if len(end) else 0)]
        border = np.append(0, end)[np.searchsorted(edge, offsets)]
        for a, b in zip(border[:-1].tolist(), border[1:].tolist()):
            yield ids[a:b]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The uint32 ids of each text of a column in turn; a null text has none."""
        data, offsets = buffers(texts)
        for a, b in pieces(offsets, PIECE_BYTES):
            yield from self._piece(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
