"""Token files: exact round trips, and ids equal to those of the tokenizer, on texts made up for the tests."""

import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from qcgate.llm import token_files
from qcgate.llm.id_coder import decode_ids, encode_ids

ODD = [None, "", " \n", "don't STOP\x0b1234\x0c5 <|endoftext|>", "x" * 5000 + " end", "ΣΑΣ ὈΔΥΣΣΕΎΣ é ́z à\xa0b", "a b " * 3000]


def test_blocks_give_back_their_ids():
    draw = np.random.default_rng(1)
    cases = [[], [5], [0, 0, 0, 2**31 - 1, 7], draw.integers(0, 50_000, 9000), draw.zipf(1.3, 20_000) % 50_000, np.zeros(3000, int)]
    blocks = [encode_ids(np.array(ids, np.int64), block=1000) for ids in cases]
    assert all((decode_ids(b) == ids).all() for b, ids in zip(blocks, cases, strict=True))
    assert (decode_ids([blocks[4][3], blocks[3][8]]) == np.concatenate([cases[4][3000:4000], cases[3][8000:]])).all()
    assert sum(len(b[2]) for b in blocks[4]) < 1.6 * len(cases[4])


def test_damage_is_noticed():
    (n, crc, data), *_ = encode_ids(np.arange(500))
    with pytest.raises(ValueError):
        decode_ids([(n, crc, data[:-3] + b"\0" + data[-2:])])


@pytest.mark.parametrize("by_word", [True, False])
def test_documents_come_back_in_order(spark, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(10 - i, text, 1) for i, text in enumerate(ODD)] + [(None, "no id", 1), (4, "a b", 1)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    settings = token_files.TokenSettings(by_word=by_word, chunk_ids=3000)
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start int"), path, folder, settings)
    found = token_files.read_token_files(spark, folder, token_files._digest, "doc_id long, start long, n_tokens long, ids_crc32 long").collect()
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, folder)
    assert token_files.read_token_files(spark, folder, token_files._digest, "doc_id long, start long, n_tokens long, ids_crc32 long").count() == 0
