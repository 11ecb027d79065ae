"""Token ids of many texts at once.

Byte-pair tokenizers treat each word by itself, and most words of a corpus repeat.  The
encoder therefore runs the tokenizer once per distinct word and puts the ids of each
text together from those, which gives the same ids as encoding the whole text.  Where the
tokenizer parts a word from the punctuation after it, so does the encoder, as fewer words
are distinct then.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space other than the space itself.
_BREAK = (r"[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
          r"\x{202f}\x{205f}\x{3000}]")
# White space next to a space.  A tokenizer may join such a run, so these texts are
# encoded whole.
_SPACE_RUN = rf" (?:[ \x{{1c}}-\x{{1f}}]|{_BREAK})|(?:[\x{{1c}}-\x{{1f}}]|{_BREAK}) "
_ID = np.dtype("<u4")

# Stands between the pieces of a text; texts that hold it are encoded whole.
_CUT = "\x00"
# Words end before these: punctuation after a letter, and line breaks and the like.
_WORD_END = rf"(\pL)([.,;:!?])|({_BREAK}+)"


def _gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = ends[-1] if len(ends) else 0
    return pool[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class TextEncoder:
    """Encodes texts with one tokenizer file, without adding special tokens.

    ``remembered`` bounds how many distinct words keep their ids between calls.  They are kept
    in a few flat arrays, as a Python object for each would take many times the memory.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # Special tokens split a text before anything else looks at it, so one of them
        # can keep words apart while a single call encodes many.
        plain = [(i, t.content) for i, t in self._tokenizer.get_added_tokens_decoder().items()
                 if t.special and not (t.lstrip or t.rstrip or t.single_word)]
        self._separator_id, self._separator = max(plain, default=(None, None))
        parts = self._tokenizer.pre_tokenizer and self._tokenizer.pre_tokenizer.pre_tokenize_str("a.\nb")
        self._parts_words = bool(parts) and {(0, 1), (1, 2)} <= {place for _, place in parts}
        self._remembered = remembered
        self._known = pa.array([], pa.large_string())
        self._known_ids, self._known_lengths = np.empty(0, _ID), np.empty(0, np.int32)

    def _ids(self, text: str) -> np.ndarray:
        """The ids alone; leaving out where each one lies in the text takes half the time."""
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, _ID)

    def _tokenize(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``pieces`` one after another, and how many each piece has."""
        ids, lengths = [np.empty(0, _ID)], [np.empty(0, np.int32)]
        for i in range(0, len(pieces), 10_000):
            waiting = []
            for piece in [*pieces[i:i + 10_000].to_pylist(), None]:
                alone = piece is None or self._separator is None or len(piece) > 1000 or self._separator in piece
                if not alone:
                    waiting.append(piece)
                    continue
                if waiting:
                    found = self._ids(self._separator.join(waiting))
                    borders = np.flatnonzero(found == self._separator_id)
                    lengths.append(np.diff(borders, prepend=-1, append=len(found)) - 1)
                    ids.append(np.delete(found, borders))
                    waiting = []
                if piece is not None:
                    ids.append(self._ids(piece))
                    lengths.append(np.array([len(ids[-1])]))
        return np.concatenate(ids), np.concatenate(lengths).astype(np.int32)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where the ids of each piece start in it and how many they are."""
        coded = pieces.dictionary_encode()
        place = np.full(len(coded.dictionary), -1)
        # Looking the known words up among the few new ones is faster than the reverse.
        found = pc.index_in(self._known, value_set=coded.dictionary)
        at = np.flatnonzero(np.asarray(found.is_valid()))
        place[np.asarray(found.drop_null())] = at
        missing = place < 0
        new = coded.dictionary.filter(pa.array(missing))
        place[missing] = len(self._known) + np.arange(len(new))
        place = place[np.asarray(coded.indices)]

        new_ids, new_lengths = self._tokenize(new)
        pool = np.concatenate([self._known_ids, new_ids])
        lengths = np.concatenate([self._known_lengths, new_lengths])
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        if len(self._known) < self._remembered:
            short = np.array(pc.less_equal(pc.utf8_length(new), 40))
            kept = np.flatnonzero(short)
            self._known_ids = np.concatenate([self._known_ids, new_ids[np.repeat(short, new_lengths)]])
            self._known_lengths = np.concatenate([self._known_lengths, new_lengths[kept]])
            self._known = pa.concat_arrays([self._known, new.take(pa.array(kept))])
        return pool, starts[place], lengths[place]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after another, and how many each text has.

        NULL counts as an empty text.  ``end_id`` is appended to every text if given.
        """
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        count = len(texts)
        if not count:
            return np.empty(0, _ID), np.empty(0, np.int64)
        whole = pc.match_substring_regex(texts, f"{_SPACE_RUN}|\\x00")
        cut = pc.replace_substring(pc.if_else(whole, "", texts), " ", f"{_CUT} ")
        if self._parts_words:
            cut = pc.replace_substring_regex(cut, _WORD_END, rf"\1{_CUT}\2\3")
        split = pc.split_pattern(cut, _CUT)
        offsets = np.asarray(split.offsets) - split.offsets[0].as_py()
        pieces = split.flatten()
        if pc.any(whole).as_py():
            alone = np.zeros(len(pieces), bool)
            alone[offsets[:-1][np.asarray(whole)]] = True
            pieces = pc.replace_with_mask(pieces, pa.array(alone), texts.filter(whole))

        pool, starts, taken = self._encode_pieces(pieces)
        ids = _gather(pool, starts, taken)
        borders = np.append(0, np.cumsum(taken, dtype=np.int64))[offsets]
        sizes = np.diff(borders)
        if end_id is not None:
            ids = np.insert(ids, borders[1:], end_id)
            sizes = sizes + 1
        return ids, sizes


@lru_cache(maxsize=4)
def encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this process for a tokenizer file, which must exist on every executor."""
    return TextEncoder(tokenizer_file)
