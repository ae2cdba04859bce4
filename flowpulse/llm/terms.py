"""The words of many texts as small whole numbers, with the words themselves kept exactly."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Terms(NamedTuple):
    """Word ``i`` belongs to text ``owner[i]`` and is ``words[code[i]]``; ``words`` holds each word once, as bytes."""

    owner: np.ndarray
    code: np.ndarray
    words: pa.Array


def encode_terms(data: np.ndarray, at: np.ndarray, letters: np.ndarray) -> Terms:
    """The longest runs of bytes that ``letters`` (256 booleans) allows, in texts that lie in ``data`` one after another.

    Text ``t`` lies at ``at[t]`` to ``at[t + 1]``; no word crosses from one text to the next.
    """
    inked = np.zeros(len(data) + 2, bool)  # a gap before and after
    inked[1:-1] = letters[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[at] = True
    start = np.flatnonzero(inked[1:] & (edges | ~inked[:-1]))
    end = np.flatnonzero(inked[:-1] & (edges | ~inked[1:]))
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[inked[1:-1]])]).dictionary_encode()
    owner = np.repeat(np.arange(len(at) - 1), np.diff(np.searchsorted(start, at)))
    return Terms(owner, words.indices.to_numpy().astype(np.int64), words.dictionary)
