"""Token counts and packing against the tokenizer library itself."""

from __future__ import annotations

import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpusmill.llm.packing import pack, vector_best_fit
from corpusmill.llm.token_counts import count_tokens
from tests.llm.rows import documents


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def real(spark, sf):
    return spark.read.parquet(f"{sf}/documents.parquet")


def test_counts_are_the_library_s(spark, real):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for docs in (documents(spark), real):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        got = count_tokens(docs, path("byte_bpe_50k.json"), limit=100).collect()
        assert len(got) == len(texts)
        for r in got:
            n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
            assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(texts[r.doc_id].encode()), n > 100), texts[r.doc_id][:80]


@pytest.mark.parametrize("max_tokens", [16, 4096])
def test_pieces_hold_the_library_s_ids_and_fill_sequences_without_gaps(spark, real, max_tokens):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    for docs in (documents(spark), real):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        ids = {d: [*library.encode(t, add_special_tokens=False).ids, 1] for d, t in texts.items()}
        rows = pack(docs, path("word_bpe_49k.json"), max_tokens, max_tokens, max_tokens**2).collect()
        sequences = defaultdict(list)
        for r in rows:
            part = ids[r.doc_id][r.start : r.start + r.length]
            assert r.start == r.piece * max_tokens and len(part) == r.length
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            sequences[r.sequence_id].append((r.offset, r.length))
        assert sum(r.length for r in rows) == sum(map(len, ids.values()))
        for parts in sequences.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= max_tokens
        if docs is real and max_tokens == 4096:
            assert len(sequences) <= 1.01 * sum(map(len, ids.values())) / max_tokens + 1


def test_every_capacity_holds():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 100, 500)
    bins, offsets = vector_best_fit(lengths, np.array([100.0, 3.0, 6000.0]), np.array([1.0, 0.1, 0.1]))
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and ((own**2).sum() <= 6000 or len(own) == 1)


def test_no_documents(spark):
    none = documents(spark, [])
    assert pack(none, path("word_bpe_49k.json")).count() == count_tokens(none, path("byte_bpe_50k.json")).count() == 0
