import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlens.llm.token_store import from_planes, joined_crc32, read_tokens, to_planes, write_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("bits", [False, True])
def test_planes_give_back_the_ids(bits):
    for n in (1, 7, 1000):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert from_planes(to_planes(ids, bits), n, bits).tolist() == ids.tolist()


def test_checksums_of_parts_join():
    a, b = b"some bytes", b"and others" * 99
    assert joined_crc32(zlib.crc32(a), zlib.crc32(b), len(b)) == zlib.crc32(a + b)


@pytest.mark.parametrize("block_ids", [4, 50, 1 << 16])
def test_store_matches_the_tokenizer(spark, rows, tmp_path, block_ids):
    random.seed(3)
    texts = {i: " ".join(random.choices(["one", "two,", "  ", "ünd\nso", "<|endoftext|>", "x" * 90], k=i))
             for i in range(25)}
    texts |= {40: None, 41: "", 42: " lead", 43: "\n", 44: "a   b\r\n c　d"}
    write_tokens(rows(texts.items()), str(tmp_path / "store"), TOKENIZER, block_ids=block_ids)
    found = {r["id"]: (r["start"], r["n"], r["crc"]) for r in read_tokens(spark, str(tmp_path / "store")).collect()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for doc, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[doc] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(found) == len(texts)


def test_empty_table(spark, rows, tmp_path):
    write_tokens(rows([]), str(tmp_path / "store"), TOKENIZER)
    assert read_tokens(spark, str(tmp_path / "store")).count() == 0
