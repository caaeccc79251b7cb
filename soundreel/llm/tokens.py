"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from soundreel.llm.words import gather, split_words

#: Words whose ids a Python worker keeps between batches (about 200 bytes each).
KEPT_WORDS = 1_000_000
_LATIN_END = 0x250
_encoders: dict[str, "TextEncoder"] = {}


class TextEncoder:
    """Encodes batches of texts, each distinct word once for as long as it is kept."""

    def __init__(self, definition: str):
        # One thread for each task: Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._letters = self._letter_table()
        self._is_plain = re.compile(f" ?[{''.join(map(chr, self._letters))}]+").fullmatch if self._letters else lambda word: None
        self._ids: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> "TextEncoder":
        """The encoder of this Python worker for a tokenizer definition."""
        if definition not in _encoders:
            _encoders[definition] = cls(definition)
        return _encoders[definition]

    def _letter_table(self) -> dict[int, str]:
        """What the model sees of each Latin letter, if the tokenizer drops white space.

        Such a tokenizer passes a run of letters to its model letter by letter, so a
        plain word can skip the normalizer and the splitter, which take longer than the
        model itself. Empty for tokenizers that keep white space.
        """
        same = lambda a, b: self._tokenizer.encode(a).ids == self._tokenizer.encode(b).ids
        if not (self._tokenizer.normalizer and self._tokenizer.pre_tokenizer and same(" a b", "ab") is False and same(" a", "a")):
            return {}
        table = {}
        for code in range(65, _LATIN_END):
            if chr(code).isalpha():
                pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(self._tokenizer.normalizer.normalize_str(chr(code)))
                if len(pieces) == 1:
                    table[code] = pieces[0][0]
        table.pop(0x130, None)  # its lower case is a letter and a mark
        return table

    def _encode_words(self, words: list[str]) -> None:
        kept, tokenize = self._ids, self._model.tokenize
        plain = list(filter(self._is_plain, words))
        seen = "\n".join(plain).translate(self._letters | {32: ""}).split("\n")
        for word, letters in zip(plain, seen):
            kept[word] = array("I", [t.id for t in tokenize(letters)]).tobytes()
        other = [w for w in words if w not in kept]
        for i in range(0, len(other), 50_000):
            part = other[i : i + 50_000]
            for word, encoding in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                kept[word] = array("I", encoding.ids).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, ``end_id`` after each text, and where each text ends."""
        words, codes, ends = split_words(texts)
        if len(self._ids) + len(words) > KEPT_WORDS:
            self._ids = {}
        kept = self._ids
        self._encode_words([w for w in words if w not in kept])
        runs = [kept[w] for w in words]
        lengths = np.fromiter(map(len, runs), np.int64, len(runs)) // 4
        ids, word_ends = gather(np.frombuffer(b"".join(runs), np.uint32), lengths, codes)
        text_ends = np.concatenate([[0], word_ends])[ends] if len(ends) else ends
        return np.insert(ids, text_ends, np.uint32(end_id)), text_ends + np.arange(1, len(ends) + 1)


def default_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The tokenizer file's text, read where the job starts and shipped with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
