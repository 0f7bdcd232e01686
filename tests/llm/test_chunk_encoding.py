import os
import random
import string

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlens.llm.chunk_encoding import chunks, encode_documents
from reviewlens.llm.encoding import PieceEncoder, pieces

FOLDER = os.environ["TOKENIZER_DIR"]


def made_up_texts():
    random.seed(5)
    words = ["one", "Two,", "it's", "", "ünd\nso", "<|endoftext|>", "x" * 900, "é́", "́a", "42nd.", "\t", "ΑΣ", "(b)."]
    texts = {i: " ".join(random.choices(words, k=random.choice([3, 40, 700]))) for i in range(60)}
    return texts | {90: None, 91: "", 92: " ", 93: "no" * 4000, 94: texts[7], 95: "new start " + texts[7], 96: "a\r\n\r\n b"}


def test_chunks_make_up_the_text_and_realign():
    text = " ".join(str(k * k) for k in range(5000))
    found = chunks(text)
    assert "".join(found) == text and len(found) > 10
    assert set(chunks("moved " + text)[2:]) <= set(found)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_text_match_the_tokenizer(spark, rows, name):
    texts = made_up_texts()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    found = encode_documents(rows(texts.items()), os.path.join(FOLDER, name)).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for row in found:
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_letter_before_full_stops_and_commas(name):
    path = os.path.join(FOLDER, name)
    texts = [f"a{c}, {c}." for c in map(chr, range(0x110000)) if c.isalpha()]
    expected = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    known, cut = PieceEncoder(path), [pieces(text) for text in texts]
    known.learn(cut)
    wrong = [text for text, own, e in zip(texts, cut, expected)
             if np.frombuffer(known.encoded(own), "<u4").tolist() != e.ids]
    assert not wrong


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_whole_texts_match_the_tokenizer_while_pieces_are_forgotten(name):
    path = os.path.join(FOLDER, name)
    marks = [f"Word{a}{b} it's{a}{b}\nword's{b}" for a in string.punctuation for b in ["", *string.punctuation]]
    texts = [text or "" for text in made_up_texts().values()] + marks + ["a\x1eb \x1f c", "one\x1f", "Été\n\nß! ", "\n", "<|endoftext|>! a|>"]
    expected = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    known = PieceEncoder(path, remembered=200)
    found = [ids for at in range(0, len(texts), 50) for ids in known.encoded_texts(texts[at:at + 50])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in expected]


def test_a_word_is_encoded_once_for_all_marks_after_it(monkeypatch):
    known, asked = PieceEncoder(os.path.join(FOLDER, "byte_bpe_50k.json")), []
    encode = known._encode
    monkeypatch.setattr(known, "_encode", lambda some: (asked.extend(some), encode(some)))
    known.learn([["word!", "word?", "word;", "word)."]])
    assert asked.count("word") == 1 and not {"word!", "word?", "word;", "word)."} & set(asked)
