"""Encoding, packing, token files and token counts: exact against the tokenizers library."""

import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loomworks.llm.encoding import LETTERS, MARKS, Encoder, tokenizer_path
from loomworks.llm.files import write_file
from loomworks.llm.packing import best_fit, cut_documents, fewest_sequences, pack_pieces, sequences
from loomworks.llm.token_codec import compress, decompress
from loomworks.llm.token_counts import count_tokens
from loomworks.llm.token_files import read_token_files, write_token_files
from tests.llm.rows import ODD_TEXTS, documents, prose

TEXTS = ODD_TEXTS + [prose(n, n) for n in (5, 400, 2000)] + ["a <|endoftext|> b", "it's  odd \n x", "end "]


def plain_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_word_by_word_gives_the_same_ids(name):
    got = Encoder(tokenizer_path(name)).encode_all(TEXTS)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [plain_ids(name)(text) for text in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_simple_words_with_marks_get_the_same_ids(name):
    letters = "aZ" + LETTERS[::5]
    words = [letters[i % 20 : i % 20 + i % 7 + 1] + MARKS[i % 29 : i % 29 + i % 4] for i in range(900)]
    # Not simple: apostrophes, digits, letters of other scripts, and a letter with its accent behind.
    texts = [" ".join(["x", *words[i : i + 30], "it's", "a1.", "Σας", "e\u0301a!"]) for i in range(0, 900, 30)]
    encoder = Encoder(tokenizer_path(name))
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(texts)] == [plain_ids(name)(text) for text in texts]


@given(st.lists(st.integers(0, 65535) | st.integers(0, 3), max_size=300))
@settings(max_examples=40, deadline=None)
def test_compressed_ids_come_back(ids):
    assert decompress(compress(np.array(ids, np.int64), block=16)).tolist() == ids


def test_blocks_are_read_alone_and_damage_is_found():
    ids = np.arange(1000) % 77
    content = compress(ids, block=100)
    assert decompress(content, 2, 4).tolist() == ids[200:400].tolist()
    with pytest.raises(ValueError, match="block 9 is damaged"):
        decompress(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(ValueError):
        compress(np.array([65536]))


def test_compressed_ids_take_little_more_than_their_entropy():
    shares = 1 / np.arange(1, 2001)
    shares /= shares.sum()
    ids = np.random.default_rng(1).choice(2000, 200_000, p=shares)
    content = compress(ids * 20)
    assert (decompress(content) == ids * 20).all()
    assert len(content) < 1.1 * len(ids) * -(shares * np.log2(shares)).sum() / 8


def test_damage_to_what_all_blocks_share_is_found():
    content = bytearray(compress(np.arange(1000) % 77))
    content[60] ^= 1
    with pytest.raises(ValueError, match="the model is damaged"):
        decompress(bytes(content))


def test_token_files_hold_all_documents_in_order(spark, scratch):
    files = write_token_files(documents(spark, TEXTS).repartition(3), f"{scratch}/tokens", tokenizer_path("word_bpe_49k.json"), 2)
    rows = sorted(read_token_files(files).collect())
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = np.array([*plain_ids("word_bpe_49k.json")(text), 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        assert bytes(row.ids) == ids.tobytes()
        start += len(ids)


def test_packing_keeps_every_token_and_fills_sequences(spark):
    pieces = cut_documents(documents(spark, TEXTS), tokenizer_path("byte_bpe_50k.json"), length=256)
    packed = pack_pieces(pieces, 256)
    placed = {}
    for r in packed.collect():
        placed.setdefault(r.doc_id, []).append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for doc, text in enumerate(TEXTS):
        own = sorted(placed[doc])
        assert sum((ids for _, _, ids in own), []) == [*plain_ids("byte_bpe_50k.json")(text), 0]
        assert all(len(ids) == 256 for _, _, ids in own[1:])
    whole = [len(r.ids) // 4 for r in sequences(packed).collect()]
    assert max(whole) <= 256
    assert len(whole) == math.ceil(sum(whole) / 256)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
@settings(max_examples=100, deadline=None)
def test_best_fit_stays_between_the_bound_and_its_guarantee(lengths):
    sizes = np.array(lengths)
    sequence, offset, _ = best_fit(sizes, 20)
    used = int(sequence.max()) + 1
    bound = fewest_sequences(np.bincount(sizes, minlength=21))
    assert math.ceil(sizes.sum() / 20) <= bound <= used <= 11 / 9 * bound + 1
    for number in range(used):
        inside = sorted(zip(offset[sequence == number], sizes[sequence == number]))
        assert [at for at, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))]


@pytest.mark.parametrize("block", [2, 6, 1 << 20])
def test_documents_are_counted_across_blocks(spark, scratch, block):
    folder = f"{scratch}/flat-{block}"
    counts = {"a": [3, 0, 7, 1], "b": [0], "c": [], "d": [2, 5]}
    for name, sizes in counts.items():
        ids = [i for n in sizes for i in [*range(n), 99]]
        # The last document of d lacks its end.
        write_file(f"{folder}/{name}", np.array(ids[:-1] if name == "d" else ids, "<u2").tobytes())
    files = spark.createDataFrame([(f"{folder}/{name}",) for name in "aabcd"] + [(None,)], "path string")
    got = {}
    for r in sorted(count_tokens(files, 99, block_bytes=block).collect()):
        got.setdefault(r.path[-1], []).append(r.n_tokens)
    assert got == {name: sizes for name, sizes in counts.items() if sizes}


def test_packing_of_nameless_pieces_with_a_clashing_column(spark, monkeypatch):
    monkeypatch.setattr("loomworks.llm.packing.PART", 40)
    rows = [(None, 0, n % 90 + 1, "clash", {"a": 1}) for n in range(300)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, part string, more map<string,int>")
    packed = pack_pieces(pieces, 100).collect()
    assert sorted(r.length for r in packed) == sorted(r[2] for r in rows) and {r.part for r in packed} == {"clash"}
    filled = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 100
