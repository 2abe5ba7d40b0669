"""Token ids of whole texts, with each distinct word tokenized only once in a while."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Words whose ids are remembered, and bytes of text that are split into words at a time; both bound memory.
REMEMBERED, STRETCH = 1_000_000, 2_000_000

#: Small Latin letters, of which most words are made.
SMALL = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN = re.compile(f"[{SMALL}]+")

#: Which bytes are ASCII letters, which end one of the other small letters (after 0xC3), and which are marks.
LETTER, ACCENTED, MARK = (np.isin(np.arange(256), list(of)) for of in (
    (SMALL[:26] + SMALL[:26].upper()).encode(), {c.encode()[1] for c in SMALL[26:]}, b".,;:!?"))


class WordTokenizer:
    """Encodes texts by a tokenizer that drops white space, so that a text's ids are those of its words in turn.

    The blank and the line feed part words here; other white space is left to the tokenizer. Where the tokenizer
    ignores case, or never joins a mark to the letter before it, words that differ only in this are one.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        same = lambda a, b: self.tokenizer.encode(a).ids == self.tokenizer.encode(b).ids
        self.ignores_case = same("Abc DÉ", "abc dé")
        self.parts_marks = all(same(f"ab{m}", f"ab {m}") and same(f"É{m}b", f"É {m}b") for m in ".,;:!?")
        before = self.tokenizer.pre_tokenizer
        self.spelling = str.maketrans({c: before.pre_tokenize_str(c)[0][0] if before else c for c in SMALL})
        self.plain_words = all(self._plain_ids(w) == self.tokenizer.encode(w).ids for w in ("a", "the", "tokens", "où", SMALL))
        self.blanks = bytes.maketrans(b"\n", b" ")
        self.folded = self.blanks.lower() if self.ignores_case else self.blanks
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int32)

    def _places(self, words: np.ndarray) -> np.ndarray:
        """Where the ids of distinct words are, new words included."""
        if len(self.place) > REMEMBERED:
            self._forget()
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            places[missing] = np.arange(len(missing)) + len(self.place)
            new = words[missing].tolist()
            self.place.update(zip(new, places[missing].tolist()))
            ids, ends = self._encode_words([w.lstrip(" ") for w in new])
            self.ends = np.concatenate([self.ends, np.array(ends, np.int32) + self.ends[-1]])
            self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        return places

    def _plain_ids(self, word: str) -> list[int]:
        """Ids of a word of small Latin letters, which needs none of the steps before the tokenizer's model."""
        return [t.id for t in self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.spelling))]

    def _encode_words(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Ids of all words, and where those of each word end."""
        if self.ignores_case:
            words = [s if PLAIN.fullmatch(s := w.lower()) else w for w in words]
        plain = [self.plain_words and PLAIN.fullmatch(w) is not None for w in words]
        rest = self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False)
        others = iter(rest)
        ids: list[int] = []
        ends: list[int] = []
        for w, p in zip(words, plain):
            ids += self._plain_ids(w) if p else next(others).ids
            ends.append(len(ids))
        return ids, ends

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        parts: list[list[np.ndarray]] = [[] for _ in texts]
        for owners, pieces in self._stretches(texts):
            words, first = self._words(pieces)
            at = self._places(words.dictionary.to_numpy(zero_copy_only=False))[words.indices.to_numpy()]
            found = pa.ListArray.from_arrays(pa.array(self.ends), pa.array(self.ids)).take(pa.array(at))
            ends = found.offsets.to_numpy()[first[1:-1]]
            for k, part in zip(owners, np.split(found.flatten().to_numpy(), ends)):
                parts[k].append(part)
        return [p[0] if len(p) == 1 else np.concatenate(p) for p in parts]

    def _stretches(self, texts: list[str]) -> Iterator[tuple[list[int], list[bytes]]]:
        """Numbers of texts and their UTF-8 bytes, about STRETCH at a time; every text has a piece."""
        owners: list[int] = []
        pieces: list[bytes] = []
        size = 0
        for k, text in enumerate(texts):
            whole, at = text.encode(), 0
            while True:
                end = len(whole)
                if end - at > STRETCH:  # a long text is cut before a blank
                    blank = whole.find(b" ", at + STRETCH)
                    end = blank if blank > 0 else end
                owners.append(k)
                pieces.append(whole[at:end])
                size += end - at
                if size >= STRETCH:
                    yield owners, pieces
                    owners, pieces, size = [], [], 0
                at = end
                if at >= len(whole):
                    break
        if pieces:
            yield owners, pieces

    def _words(self, pieces: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All words, each with the blank before it, and the number of each piece's first word (and of all at the end)."""
        bounds = np.cumsum([0, *map(len, pieces)])
        # A special token may hold any mark and does not ignore case; an accent of its own may join a small letter only.
        exact = [b"<" in p or b"\xcc" in p for p in pieces]
        data = b"".join([p.translate(self.blanks if e else self.folded) for p, e in zip(pieces, exact)])
        text = np.frombuffer(data, np.uint8)
        starts = np.zeros(len(text) + 1, bool)
        if self.parts_marks:
            letter = LETTER[text]
            letter[1:] |= ACCENTED[text[1:]] & (text[:-1] == 0xC3)
            starts[1:-1] = letter[:-1] & MARK[text[1:]]
            for k in np.flatnonzero(exact):
                starts[bounds[k] : bounds[k + 1]] = False
        starts[:-1] |= text == ord(" ")
        starts[bounds] = True
        at = np.flatnonzero(starts).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
        return words.dictionary_encode(), np.searchsorted(at, bounds)
