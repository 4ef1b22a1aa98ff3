"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-pair merges never cross the boundary between two words, nor that between a
Latin letter or digit and the ASCII punctuation after it, so a text's ids are its
parts' ids in order. Other letters can be normalised to end in a combining mark,
which joins the punctuation; their words are encoded whole. Corpora repeat their
words, so the ids of a word are kept as bytes in a bounded dictionary. A batch of
texts is split, coded and put together again as Arrow arrays; Python only sees each
distinct word.

A call of the tokenizer costs more than a word, so new words are encoded many to a
line. Vocabularies mark where words start or end, which tells their ids apart.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORDS_AT_ONCE = 4096  # the tokenizer returns far more than the ids of each
WORDS_A_LINE = 64
WORD_LISTS = pa.large_list(pa.large_string())

# A space that another white space or the end of the text follows belongs to
# the white space before it; only other spaces start a new word. So it is with
# line feeds, which stay at the start of their word.
_ODD_SPACE = re.compile(r" (?!\S)").search
_WORD_START = re.compile(r" (?=\S)")
_LINE_START = re.compile(r"\n(?=\S)").sub
_SPACE = re.compile(" ")
_SPACED_WORD = re.compile(r"[ \n]\S+").fullmatch
_LETTERS = re.compile(r"[^\W\d_]+").fullmatch
_LATIN_END = frozenset(string.ascii_letters + string.digits + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha()))


class WordEncoder:
    """Encodes texts with a tokenizer file; ids are little-endian unsigned 32-bit.

    ``spaced`` tokenizers keep a word's leading space inside its first token.
    With ``plain_specials`` the text of a special token is ordinary text, so
    that its id never comes from a document.
    """

    def __init__(self, path: str, plain_specials: bool = False, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark uses the cores
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_specials
        self._specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Cut off a word's end, these never cut a special token.
        self._tails = "".join(set(string.punctuation) - {s[-1:] for s in self._specials})
        self._spaced = bool(self.ids_of(" a") != self.ids_of("a"))
        self._feeds_start_words = self._spaced and self.ids_of("a.\nA") == self.ids_of("a.") + self.ids_of("\nA")
        self._feeds_are_spaces = not self._spaced and self.ids_of("a\na") == self.ids_of("a a")
        vocabulary = self._tokenizer.get_vocab()
        self._marks = np.zeros(max(vocabulary.values()) + 1, bool)
        # Byte-level spellings of a space and a line feed, or the end of a word.
        marked = (i for t, i in vocabulary.items() if (t[:1] in ("Ġ", "Ċ") if self._spaced else t.endswith("</w>")))
        self._marks[list(marked)] = True
        self._max_words = max_words
        self._known: dict[str, bytes] = {}
        self._letters = 0  # in the words that are kept

    def ids_of(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_lines(self, words: list[str]) -> list[bytes] | None:
        """The ids of each word, or None if the marks do not tell the words apart."""
        lines = [("" if self._spaced else " ").join(some) for some in batched(words, WORDS_A_LINE)]
        found = self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        marks = np.flatnonzero(self._marks[ids])
        if len(marks) != len(words):
            return None
        cuts = [*(4 * marks).tolist(), 4 * len(ids)] if self._spaced else [0, *(4 * marks + 4).tolist()]
        data = ids.tobytes()
        return [data[a:b] for a, b in pairwise(cuts)]

    def _learn(self, words: list[str]) -> None:
        fits = _SPACED_WORD if self._spaced else _LETTERS
        alone: list[str] = []
        together: list[str] = []
        for w in words:
            (together if fits(w) else alone).append(w)
        for some in batched(together, WORDS_AT_ONCE):
            found = self._encode_lines(list(some))
            if found is None:
                alone += some
            else:
                self._known.update(zip(some, found))
        for some in batched(alone, WORDS_AT_ONCE):
            encoded = self._tokenizer.encode_batch_fast(list(some), add_special_tokens=False)
            self._known.update((w, array("I", e.ids).tobytes()) for w, e in zip(some, encoded))

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self._known) > self._max_words or self._letters > 32 * self._max_words:
            self._known, self._letters = {}, 0
        known = self._known
        new = [w for w in words if w not in known]
        stems = [s if (s := w.rstrip(self._tails))[-1:] in _LATIN_END else w for w in new]
        tails = [w[len(s) :] for w, s in zip(new, stems)]
        self._learn([w for w in {*stems, *tails} if w not in known])
        known.update((w, known[s] + known[t]) for w, s, t in zip(new, stems, tails) if t)
        self._letters += sum(map(len, new))
        return [known[w] for w in words]

    def _has_special(self, text: str) -> bool:
        return any(s in text for s in self._specials)

    def _words(self, texts: list[str]) -> pa.Array:
        """Each text's words, without the single space before every word but the first."""
        if not any(self._has_special(t) or (self._spaced and _ODD_SPACE(t)) for t in texts):
            if self._feeds_start_words:
                texts = [_LINE_START(" \n", t) for t in texts]
            elif self._feeds_are_spaces:
                texts = [t.replace("\n", " ") for t in texts]
            return pc.split_pattern(pa.array(texts, pa.large_string()), " ").cast(WORD_LISTS)
        split = _WORD_START.split if self._spaced else _SPACE.split
        return pa.array([[t] if self._has_special(t) else split(t) for t in texts], WORD_LISTS)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if not texts:
            return []
        parts = self._words([t or "" for t in texts])
        bounds = parts.offsets.to_numpy()
        coded = parts.values.dictionary_encode()
        spellings, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        if self._spaced:  # a text's first word has no space before it and is another word
            codes[bounds[:-1]] += len(spellings)
            spellings = [w if w[:1] == "\n" else " " + w for w in spellings] + spellings
        used = np.bincount(codes, minlength=len(spellings)) > 0
        ids = pa.array(self._look_up(list(compress(spellings, used))), pa.large_binary())
        joined = ids.take(pa.array((np.cumsum(used) - 1)[codes]))
        _, ends, data = joined.buffers()
        cuts = np.frombuffer(ends, np.int64)[bounds].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in pairwise(cuts)]


@lru_cache(maxsize=4)
def encoder(path: str, plain_specials: bool = False, max_words: int = 1_000_000) -> WordEncoder:
    """One encoder per worker process; reused workers keep their words (about 300 bytes each)."""
    return WordEncoder(path, plain_specials, max_words)
