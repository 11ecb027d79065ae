"""Token ids: encoding by words, files and packing give back exactly what went in."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mercato.llm import packing, token_files
from mercato.llm.encoding import TextEncoder

ODD = ["", None, " a", "a ", "a  b", "a   b", " ", "  ", "a\n b", "a \nb", "x <|endoftext|> y", "it's  he'll",
       "a b  c", "A\tB c\x1c d", "ΑΣ ΑΣΑ é", "😀 ok 12 3,4", "long" * 5000, "Some words. Some words."]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_tokenizer(name):
    tokenizer, encoder = Tokenizer.from_file(_file(name)), TextEncoder(_file(name), remembered=20)
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array(ODD), end_id=2)
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        assert [p.tolist() for p in parts] == [
            [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in ODD]


# Made up for the test: punctuation in and after words.
PUNCTUATED = ["a,b.\nC", "x.,!y z...", "one.\nTwo,three;\nFour", "nul \x00 a.b", "e\u0301. ü: 3,4.5", "don't. 'll.s",
              "\n", "\na.", "ab\n\ncd?\r\nEf", "日本.語,한국", "a.\u0338 b;\u0301"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_apart_from_punctuation(name, monkeypatch):
    tokenizer, encoder = Tokenizer.from_file(_file(name)), TextEncoder(_file(name))
    ids, sizes = encoder.encode(pa.array(PUNCTUATED))
    assert [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in PUNCTUATED]
    seen = []
    monkeypatch.setattr(encoder, "_ids", lambda text, ids=encoder._ids: seen.append(text) or ids(text))
    encoder.encode(pa.array([" word other . , ;"]))
    encoder.encode(pa.array([" word, other. word; other, word."]))
    assert len("".join(seen[1:])) < 20


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("count", [0, 1, 7, token_files.BLOCK_IDS, token_files.BLOCK_IDS + 3])
def test_planes_round_trip(count, bits):
    ids = np.random.default_rng(count).integers(0, 1 << 32, count, dtype=np.uint64).astype("<u4")
    assert (token_files.expand_ids(*token_files.compress_ids(ids, bits), count) == ids).all()


def test_token_files_round_trip(spark, scratch_dir):
    docs = spark.createDataFrame([(5 * i % 18, t) for i, t in enumerate(ODD)], "doc_id bigint, text string")
    token_files.write_tokens(docs, f"{scratch_dir}/tokens", _file("byte_bpe_50k.json"), 2)
    tokenizer, start = Tokenizer.from_file(_file("byte_bpe_50k.json")), 0
    rows = sorted(token_files.read_tokens(spark, f"{scratch_dir}/tokens").collect())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert [r.doc_id for r in rows] == sorted(texts)
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_packing_holds_every_id_once_without_padding():
    rng = random.Random(1)
    for sizes in ([], [0, 0], [5], [4096], [10_000, 3], [rng.randrange(1, 9000) for _ in range(300)]):
        seen = {d: [] for d in range(len(sizes))}
        for pieces in packing.pack(sizes, 4096):
            total = sum(length for _, _, length in pieces)
            assert total <= 4096 and total.bit_count() == 1
            for document, start, length in pieces:
                seen[document] += range(start, start + length)
        assert all(sorted(ids) == list(range(sizes[d])) for d, ids in seen.items())


def test_packed_documents(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)) + [(0, "")], "doc_id bigint, text string")
    rows = packing.pack_documents(docs, _file("word_bpe_49k.json"), 2, capacity=64).collect()
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in [*ODD, ""])
    assert sum(r.length for r in rows) == total
    for row in rows:
        ids = [*tokenizer.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids[row.start:row.start + row.length]
    assert packing.pack_documents(docs.limit(0), _file("word_bpe_49k.json")).count() == 0


def test_packing_encodes_a_large_group_in_small_parts(monkeypatch):
    encoder, seen = TextEncoder(_file("word_bpe_49k.json")), []

    class Recorder:
        def encode(self, texts, end_id=None):
            seen.append(texts.nbytes)
            return encoder.encode(texts, end_id)

    monkeypatch.setattr(packing, "encoder", lambda _: Recorder())
    texts = [f"text {i} " + "some words of it " * 500 for i in range(1500)]
    group = pa.record_batch({"doc_id": pa.array(range(1500)), "text": texts})
    out = pa.Table.from_batches(packing._group_packer("", 2, 4096)((pa.scalar(3),), iter([group])))
    assert len(seen) > 4 and max(seen) < 3 << 20 < group.nbytes
    assert sum(out["length"].to_pylist()) == sum(encoder.encode(group.column("text"), 2)[1])


def test_packing_lets_go_of_the_ids_of_a_finished_group():
    group = pa.record_batch({"doc_id": pa.array(range(300)), "text": ["some words of it " * 500] * 300})
    run = packing._group_packer(_file("word_bpe_49k.json"), 2, 4096)
    held = []
    tracemalloc.start()
    try:
        for _ in range(4):
            size = sum(sum(part["length"].to_pylist()) for part in run((pa.scalar(0),), iter([group])))
            held.append(tracemalloc.get_traced_memory()[0])
    finally:
        tracemalloc.stop()
    assert held[-1] - held[0] < 4 * size
