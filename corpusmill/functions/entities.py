"""HTML entity decoding, the one piece of text work Spark has no built-in for.

The module is pickled by value into the Python workers, so executors need no
installed copy of this library to run it.
"""

from __future__ import annotations

import html
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

#: Texts that are Python strings at once.
SLICE_TEXTS = 500


def unescape_texts(values: pa.Array) -> pa.Array:
    """``html.unescape`` over a batch of strings; nulls stay null. Only texts with an ``&`` become Python strings, a slice at a time."""
    parts = []
    for at in range(0, len(values), SLICE_TEXTS):
        some = values[at : at + SLICE_TEXTS]
        marked = pc.fill_null(pc.match_substring(some, "&"), False)
        decoded = pa.array([html.unescape(v) for v in some.filter(marked).to_pylist()], some.type)
        parts.append(pc.replace_with_mask(some, marked, decoded))
    return pa.concat_arrays(parts) if parts else values


cloudpickle.register_pickle_by_value(sys.modules[__name__])
