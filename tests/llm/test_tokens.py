"""Encoding, packing and token files against the plain library and brute force."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changeyard.llm import packing, simple8b, token_files
from changeyard.llm.tokens import TextEncoder

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
plain, fast = Tokenizer.from_file(PATH), TextEncoder(PATH)

# Texts made up for the tests.
TEXTS = ["one two  three", " lead", "trail ", "", None, "a\n b \n\n c", "x<|endoftext|> y <|endoftext|>", "naïve café",
         "it's  they'll 'd", "  no break  space", "word " * 3000, "汉字 и кирилл 12 345", " ", "\n"]


def ids_of(text):
    return plain.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab'sXé1.,- \n\t ́汉\x1c<|>")), max_size=40)))
def test_encoder_equals_library(texts):
    assert [e.tolist() for e in fast.encode(texts)] == [ids_of(t) for t in texts]


def test_encoder_on_odd_texts():
    assert [e.tolist() for e in fast.encode(TEXTS)] == [ids_of(t) for t in TEXTS]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=900))
def test_simple8b_round_trip(values):
    values = np.array(values, np.uint64)
    assert (simple8b.decode(*simple8b.encode(values), len(values)) == values).all()


def table(spark, texts):
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, start string")


def test_packing_keeps_every_token_once(spark):
    docs = table(spark, TEXTS)
    rows = packing.pack(packing.token_pieces(docs, PATH, 0, 64, keep_ids=True), 64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert 0 < r.length <= 64 and r.ids_crc32 == zlib.crc32(r.ids)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    for i, text in enumerate(TEXTS[1:], 1):
        whole = b"".join(bytes(r.ids) for r in sorted(by_doc[i if i != 3 else None], key=lambda r: r.start))
        assert np.frombuffer(whole, "<u4").tolist() == [*ids_of(text), 0]
    assert len(by_doc[0]) == 2
    tokens = sum(r.length for r in rows)
    assert len(by_sequence) <= -(-tokens // 64) + 1


@pytest.mark.parametrize("capacity,n", [(100, 3000), (2048, 4000)])
def test_packing_is_close_to_full(capacity, n):
    lengths = np.random.default_rng(1).integers(1, capacity * 2 // 3, n)
    sequence, _ = packing.best_two_fit(lengths, capacity)
    used = np.bincount(sequence, lengths)
    assert used.max() <= capacity and len(used) <= np.ceil(lengths.sum() / capacity) * 1.005 + 1


def test_empty_tables(spark, tmp_path):
    docs = table(spark, TEXTS).limit(0)
    assert packing.pack(packing.token_pieces(docs, PATH, 0)).collect() == []
    assert token_files.read_token_files(token_files.write_token_files(docs, str(tmp_path), PATH, 2)).collect() == []


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_DOCUMENTS", 4)
    files = token_files.write_token_files(table(spark, TEXTS), f"file://{tmp_path}", PATH, 2)
    assert files.count() > 1
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [0, 0, *(i for i in range(1, len(TEXTS)) if i != 3), None]
    at = 0
    for r in rows:
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == [*ids_of(TEXTS[3 if r.doc_id is None else r.doc_id]), 2]
        at += r.n_tokens


def test_texts_are_encoded_in_large_runs(monkeypatch):
    """Many short documents go together; long ones are kept apart."""
    monkeypatch.setattr(token_files, "ENCODED_BYTES", 1000)
    batch = pa.RecordBatch.from_pylist([{"text": t} for t in [None, *["a"] * 900, "b" * 3000, "c", ""]])
    runs = list(token_files.text_runs(batch))
    assert [r.num_rows for r in runs] == [902, 2] and pa.Table.from_batches(runs).to_pylist() == batch.to_pylist()
    assert list(token_files.text_runs(batch.slice(0, 0))) == []


def test_a_word_is_asked_for_once_whatever_ends_it(monkeypatch):
    """Punctuation after a word does not make it a new one; inside an added token it stays where it is."""
    encoder, asked = TextEncoder(PATH), []
    look_up = encoder._look_up
    monkeypatch.setattr(encoder, "_look_up", lambda pieces: asked.extend(pieces) or look_up(pieces))
    # Made up for the test.
    texts = ["so quillet, quillet. quillet?! (quillet) quillet's", "a quillet; <|endoftext|>. é... ... 12% 汉字. it's' ' x\x1c. .",
             "so\nso quillet.\nquillet\n\n\nso, a\t\nso a\r\nso\n. .\n.\n<|endoftext|>\nso",
             "a \nso"]
    for _ in range(2):
        assert [e.tolist() for e in encoder.encode(texts)] == [ids_of(t) for t in texts]
    assert asked.count("quillet") == 1 and not {"quillet,", "quillet.", "quillet?!", "quillet;"} & set(asked)
