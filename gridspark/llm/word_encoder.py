"""Token ids of whole texts from a tokenizers file, encoding each distinct word once.

In the tokenizers served here (byte-level BPE that splits letters, digits, marks and
white space first) no token reaches across a space, so a text's ids are those of its
words in order.  A batch of texts is cut into words with Arrow, its distinct words are
encoded, and the ids are put together with NumPy.
"""

from __future__ import annotations

import gc
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Words remembered per worker, some 150 MB; a full memory starts afresh, which costs time only.
REMEMBERED = 700_000
#: ASCII marks other than the apostrophe, which may stay with the letters after it.
_MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
_LATIN = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
_LETTERS = re.compile(f" ?[A-Za-z{_LATIN}]+")
_CUT = "\x01"
#: Texts in which a run of white space may be one token are encoded as a whole.
_RUNS = f"  ([\\s\\pZ\\x{{1c}}-\\x{{1f}}\\x{{85}}]|\\z)|{_CUT}"


class WordEncoder:
    _runs = _RUNS

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.size = self._tokenizer.get_vocab_size()
        self._merge = self._tokenizer.model.tokenize
        alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._symbols = {ord(c): alphabet.pre_tokenize_str(c)[0][0] for c in " " + _LATIN}
        self._known: dict[str, array] = {}
        self._spaces_count = self._whole(" a") != self._whole("a")
        self._lower = self._whole("A") == self._whole("a")
        self._line_end = self._whole("\n")

    def _whole(self, text: str) -> array:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> array:
        """Ids of a word with the space before it."""
        found = self._known.get(word)
        if found is not None:
            return found
        if _LETTERS.fullmatch(word):  # never split before the merges
            if self._lower and word != (lower := word.lower()):
                return self._word(lower)
            symbols = word.replace(" ", "Ġ") if word.isascii() else word.translate(self._symbols)
            found = array("I", [t.id for t in self._merge(symbols)])
        elif "\n" in word and all(lines := word.split("\n")) and lines[0] != " ":
            found = self._word(lines[0])
            for line in lines[1:]:
                found = found + self._line_end + self._word(line)
            return found
        elif (letters := word.rstrip(_MARKS)) != word and _LETTERS.fullmatch(letters):
            return self._word(letters) + self._word(word[len(letters):])
        else:
            found = self._whole(word)
        if len(self._known) >= REMEMBERED:
            self._known.clear()
        self._known[word] = found
        return found

    def _words(self, words: list[str]) -> list[array]:
        return [self._word(w) for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and where each text begins (with the end, one more).

        Null texts have no ids, like empty ones.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = np.array([], dtype=int)
        cut = texts
        if self._spaces_count:
            odd = np.flatnonzero(pc.match_substring_regex(texts, self._runs).to_numpy(zero_copy_only=False))
            cut = pc.replace_substring(texts, " ", _CUT + " ")
        words = pc.split_pattern(cut, _CUT if self._spaces_count else " ")
        bounds = words.offsets.to_numpy()
        found = words.flatten().dictionary_encode()
        collecting = gc.isenabled()
        gc.disable()  # many small objects and no cycles: the collector would run again and again for nothing
        try:
            ids = self._words(found.dictionary.to_pylist())
        finally:
            if collecting:
                gc.enable()
        codes = found.indices.to_numpy().copy()
        if len(odd):
            whole = [array("I", e.ids) for e in self._tokenizer.encode_batch_fast(
                [texts[int(i)].as_py() for i in odd], add_special_tokens=False)]
            keep = np.ones(len(codes), dtype=bool)
            for place, i in enumerate(odd):
                keep[bounds[i] + 1:bounds[i + 1]] = False
                codes[bounds[i]] = len(ids) + place
            bounds = np.r_[0, np.cumsum(keep)][bounds]
            codes, ids = codes[keep], ids + whole
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
        ends = np.r_[0, np.cumsum(sizes[codes])]
        shift = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        taken = np.repeat(shift, sizes[codes]) + np.arange(ends[-1])
        return flat[taken], ends[bounds]
