import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from voltloom.llm import arrays, phrase_index, shingles

LONGS = st.integers(-(2**63), 2**63 - 1)


def flatten_rows(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    return values, arrays.lengths_to_offsets(np.array([len(row) for row in rows]))


def unflatten_rows(values, offsets):
    return [values[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(LONGS)))
def test_varint_encoding_round_trips(rows):
    assert (
        unflatten_rows(
            *arrays.decode_varints(arrays.encode_varints(*flatten_rows(rows))[1:])
        )
        == rows[1:]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(LONGS, min_size=1).map(sorted)))
def test_delta_encoding_round_trips(rows):
    assert (
        unflatten_rows(*arrays.delta_decode(arrays.delta_encode(*flatten_rows(rows))))
        == rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aZ9 \t\n\x0b\x1f_-[éÉ\xa0語😀")),
    st.sampled_from([shingles.WORD_PATTERN, phrase_index.TERM_PATTERN]),
)
def test_split_words_matches_regex(texts, pattern):
    words, offsets = arrays.split_words(
        pa.array(texts, pa.string()), arrays.build_translation_table(pattern)
    )

    lowercased = (text.encode().lower().decode() for text in texts)
    expected = [
        [word.encode() for word in re.findall(pattern, text)] for text in lowercased
    ]
    assert unflatten_rows(words, offsets) == expected


def test_slice_by_size_respects_limits_without_splitting_rows():
    slices = arrays.slice_by_size(
        np.array([4, 4, 30, 0, 0, 0, 0, 9]), limit=10, max_rows=3
    )

    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]
