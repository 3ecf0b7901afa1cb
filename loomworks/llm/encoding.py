"""Token ids of whole texts, by a public tokenizer file and the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words whose ids a worker remembers, about 200 bytes each.
REMEMBERED_WORDS = 700_000

# Simple words: letters that are written alike in every normal form, then marks that no tokenizer joins to them.
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
SIMPLE = re.compile(f"([{LETTERS}]+)([{re.escape(MARKS)}]*)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as the tokenizer does, but each distinct word only once.

    The tokenizers in use always split where white space follows a visible character. So a text
    is cut before each space or line break, and its ids are those of the pieces in order. A text
    with several white-space characters in a row is encoded in one go instead. Strings of special
    tokens within a text count as ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._letters = self._letter_forms()
        self._known: dict[str, bytes | None] = {}
        self._marks: dict[str, bytes] = {"": b""}

    def _split(self, text: str) -> list[str]:
        """The strings that the tokenizer's model is given for a text."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _letter_forms(self) -> dict[int, str] | None:
        """What the model is given for each letter of a simple word, and for the space before it.

        None if the tokenizer doesn't keep such words whole, or doesn't part them from the marks behind.
        """
        start, *more = self._split(" a")
        forms = {ord(x): self._split(f" a{x}") for x in LETTERS}
        parted = all(self._split(f" a{mark}")[:1] == [start] for mark in MARKS)
        if more or not parted or any(len(x) != 1 or not x[0].startswith(start) for x in forms.values()):
            return None
        return {letter: x[0][len(start) :] for letter, x in forms.items()} | {ord(" "): start[:-1]}

    def _plain(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _by_model(self, piece: str) -> bytes:
        return array("I", [token.id for token in self._model.tokenize(piece)]).tobytes()

    def _learn(self, pieces: list[str]) -> list[bytes | None]:
        """Ids of pieces that followed a space (or begin with their line break); None: not safe.

        Simple words are remembered without the marks behind them.
        """
        known, marks_known = self._known, self._marks
        fresh: dict[str, bytes | None] = {}
        order, found = [], []
        for piece in pieces:
            simple = SIMPLE.fullmatch(piece) if self._letters else None
            if not simple:
                order.append(piece)
                found.append(None)
                continue
            # The model alone takes a third of the time, since it needn't look for places to split.
            word, marks = simple.groups()
            ids = known.get(word) or fresh.get(word)
            if ids is None:
                ids = fresh[word] = self._by_model(f" {word}".translate(self._letters))
            if marks not in marks_known:
                marks_known[marks] = b"".join(map(self._by_model, self._split(f"a{marks}")[1:]))
            found.append(ids + marks_known[marks])
        coded = self._tokenizer.encode_batch_fast(
            [piece if piece[:1] == "\n" else f" {piece}" for piece in order], add_special_tokens=False
        )
        others = {
            piece: array("I", ids.ids).tobytes() if piece and not piece[-1].isspace() else None
            for piece, ids in zip(order, coded)
        }
        fresh |= others
        if len(known) + len(fresh) <= REMEMBERED_WORDS:
            known.update(fresh)
        return [others[piece] if ids is None else ids for piece, ids in zip(pieces, found)]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        # The piece in front has no space before it; a line break in front stands for itself.
        column = pc.replace_substring(pa.array([text or "" for text in texts], pa.large_string()), "\n", " \n")
        cut = pc.split_pattern(column, " ")
        words = cut.flatten().dictionary_encode()
        pieces = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = [self._known.get(piece, b"") for piece in pieces]
        # Every piece that may be joined to others has ids, so empty ones aren't known yet.
        fresh = [at for at, ids in enumerate(found) if ids == b""]
        for at, ids in zip(fresh, self._learn([pieces[at] for at in fresh])):
            found[at] = ids
        ids = pa.array(found, pa.large_binary()).take(words.indices)
        unsafe = np.concatenate([[0], np.cumsum(ids.is_null().to_numpy(zero_copy_only=False))])
        _, ends, data = ids.buffers()
        data, ends = memoryview(data or b""), np.frombuffer(ends, np.int64)
        out = []
        begins = cut.offsets.to_numpy()
        for text, begin, end in zip(texts, begins[:-1].tolist(), begins[1:].tolist()):
            if not text:
                out.append(b"")
                continue
            head = pieces[words.indices[begin].as_py()]
            rest = begin + 1
            if rest < end and (not head or head[-1].isspace() or unsafe[end] > unsafe[rest]):
                out.append(self._plain(text))
            else:
                out.append(self._plain(head) + data[ends[rest] : ends[end]])
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; its memory of words outlives a task."""
    return Encoder(path)
