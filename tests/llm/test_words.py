"""Words and shingles against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowpulse.llm import words as w
from flowpulse.llm.tables import small_batches, utf8

ALPHABET = "ab \n\té "


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=25)), max_size=6), st.integers(1, 4))
def test_words_and_shingles(texts, size):
    data, at = utf8(pa.array(texts, pa.string()))
    found = w.split_words(data, at)
    plain = [re.findall(rb"[^\x20\x09-\x0d]+", (t or "").encode()) for t in texts]
    assert [bytes(data[a:b]) for a, b in zip(found.start, found.end)] == [x for t in plain for x in t]
    assert np.diff(found.first).tolist() == [len(t) for t in plain]
    hashes, where = w.shingles(found, size, short=True)
    want = [tuple(t[i:i + size]) for t in plain for i in range(max(len(t) - size + 1, min(len(t), 1)))]
    assert len({*zip(hashes.tolist(), want)}) == len({*hashes.tolist()}) == len({*want}) and len(want) == len(where)


def test_batches_hold_all_rows_and_little_text():
    batch = pa.RecordBatch.from_arrays([pa.array(["ab", None, "c" * 50, "", "d"])], ["text"])
    cut = list(small_batches(iter([batch, batch.slice(5)]), most=10))
    assert pa.Table.from_batches(cut).to_pydict() == batch.to_pydict() and len(cut) == 3
