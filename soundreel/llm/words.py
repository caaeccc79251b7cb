"""Text batches as dictionaries of distinct words plus one code for each occurrence.

Tokenizing and feature hashing cost far more for a word than looking a word up, and a
batch of documents repeats most of its words. So each batch is cut into words over its
raw UTF-8 buffer and coded against the batch's distinct words; the costly step then
runs once for each distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ALNUM = np.zeros(256, bool)
_ALNUM[[c for c in range(128) if chr(c).isalnum()]] = True
# The bar stays with its word, so that special tokens such as <|endoftext|> are never cut.
_MARK = np.zeros(256, bool)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "|"]] = True


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position may be white space outside ASCII."""
    one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    return ((two == 0xC2) & ((one == 0x85) | (one == 0xA0))) | (
        (three >= 0xE1) & (three <= 0xE3) & np.isin(two, (0x80, 0x81, 0x9A))
    )


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts into words; ``words[codes[ends[i-1]:ends[i]]]`` joined gives text i.

    A word is a space with the characters after it, up to the next space, or the
    punctuation after a letter or digit. Nulls count as empty texts. Every cut is a
    boundary for tokenizers that split text into runs of letters, digits, marks and
    white space, whether or not they keep a leading space: encoding each word alone
    gives the ids of the whole text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    if not len(data):
        return [], np.empty(0, np.int32), np.zeros(len(texts), np.int64)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((data[1:] == 32) & (data[:-1] > 32)) | (_MARK[data[1:]] & _ALNUM[data[:-1]])
    wide = np.flatnonzero(cut[1:-1] & (data[:-1] >= 0x80)) + 1
    cut[wide[_after_wide_space(data, wide)]] = False
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    coded = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), np.asarray(coded.indices), np.searchsorted(cuts, bounds[1:])


def text_parts(batch: pa.RecordBatch, texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Consecutive rows of a batch with about ``most_bytes`` of text; a longer text is one part.

    Working memory is many times the text's size, so tasks work on one part after the other.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most_bytes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start), texts.slice(start, end - start)


def gather(values: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs of ``values`` that ``codes`` name; also the end of each run.

    Run c holds ``lengths[c]`` values, the runs lie one after the other in ``values``.
    """
    starts = np.cumsum(lengths) - lengths
    each = lengths[codes]
    ends = np.cumsum(each)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts[codes] - (ends - each), each)], ends
