"""Token ids, packed sequences and token files against whole-text encoding."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quorum.llm import huffman, packing, token_files, token_ids

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts with odd spacing, marks, control strings and letters of several scripts.
TEXTS = [
    None, "", " ", "\n", "a", " a", "a ", "a  b", "a \n b", "one two, three. four!", "line.\nNext line\n\n last",
    "don't we'll  I'M", "<|endoftext|> a <|startoftext|>b", "École ÑANDÚ straße İI ΣΑΣ", "x　y  z", "a\x1c b",
    "é é ́", "12 3.5 [x] (y) {z} a,b", "日本語 テスト", "(word) word, Word WORD ?word",
    "Größe\nÜber, a ## b*** <x|y> \n#c d\n$e f-g_h i\"j `k ~\n\nE", "long word " * 9000,
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    whole = Tokenizer.from_file(os.path.join(FOLDER, request.param))
    return token_ids.TokenIds(os.path.join(FOLDER, request.param)), whole


def test_pieces_give_the_ids_of_the_whole_text(encoders, monkeypatch):
    pieces, whole = encoders
    monkeypatch.setattr(token_ids, "CACHED_PIECES", 10)
    for text in TEXTS * 2:
        got = np.frombuffer(pieces.encode(text), "<u4").tolist()
        assert got == whole.encode(text or "", add_special_tokens=False).ids, text


def test_marks_and_new_lines_need_no_whole_tokenizer(encoders, monkeypatch):
    pieces, whole = encoders
    monkeypatch.setattr(pieces, "_ids", None)
    text = "Größe ab### (c) d.\nÜber <e>, f***\n$g"
    assert np.frombuffer(pieces.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def documents(spark):
    rows = [(i * 7 % 23, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)


def ids_of(name, end):
    whole = Tokenizer.from_file(os.path.join(FOLDER, name))
    return {i * 7 % 23: [*whole.encode(t or "", add_special_tokens=False).ids, end] for i, t in enumerate(TEXTS)} | {
        None: [*whole.encode("no id", add_special_tokens=False).ids, end]
    }


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_ROWS", 3)
    rows = packing.pack_documents(documents(spark), os.path.join(FOLDER, "word_bpe_49k.json"), capacity=64).collect()
    expected = {
        (doc_id, n): (at, len(ids[at : at + 64]), crc(ids[at : at + 64]))
        for doc_id, ids in ids_of("word_bpe_49k.json", 1).items()
        for n, at in enumerate(range(0, len(ids), 64))
    }
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    assert len(rows) == len(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in rows)
    assert len(sequences) <= -(-total // 64) + 1


@pytest.mark.parametrize("seed", range(4))
def test_plan_holds_every_piece_in_few_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(6, 1 + seed / 3, 20_000).astype(int) + 1, 4096)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    held, sequences = {}, 0
    for n, filled in packing.plan_sequences(counts):
        assert sum(length * times for length, times in filled) <= 4096
        sequences += n
        for length, times in filled:
            held[length] = held.get(length, 0) + n * times
    assert held == counts
    assert sequences <= 1.002 * lengths.sum() / 4096 + 2


@pytest.mark.parametrize("counts", [{1: 5}, {4096: 3}, {3000: 7}, {2048: 5, 2049: 4}, {}])
def test_plan_of_a_few_lengths(counts):
    runs = packing.plan_sequences(counts)
    assert sum(n * t * length for n, filled in runs for length, t in filled) == sum(k * v for k, v in counts.items())


def test_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 1000)
    files = token_files.write_token_files(documents(spark), str(tmp_path), os.path.join(FOLDER, "byte_bpe_50k.json"))
    rows = sorted(token_files.read_documents(files).collect(), key=lambda r: r.start)
    expected = ids_of("byte_bpe_50k.json", 2)
    assert [r.doc_id for r in rows] == [None, *sorted(d for d in expected if d is not None)]
    start = 0
    for r in rows:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(expected[r.doc_id]), crc(expected[r.doc_id]))
        start += r.n_tokens


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    tokenizer = os.path.join(FOLDER, "byte_bpe_50k.json")
    assert packing.pack_documents(empty, tokenizer).count() == 0
    assert token_files.read_documents(token_files.write_token_files(empty, str(tmp_path), tokenizer)).count() == 0


@pytest.mark.parametrize("n, kinds, limit", [(0, 1, 18), (1, 1, 18), (2, 1, 18), (700, 2, 18), (5000, 300, 9), (9000, 600, 4), (256, 9, 18)])
def test_huffman_round_trip(n, kinds, limit):
    ids = np.minimum(np.random.default_rng(n).zipf(1.2, n) - 1, kinds - 1)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=kinds), limit)
    table, bits = huffman.decoding_table(lengths)
    assert bits <= max(limit, 10)
    data, checkpoints = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
    assert (huffman.decode(data, checkpoints, n, table, bits) == ids).all()
