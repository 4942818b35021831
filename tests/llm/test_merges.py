"""Encoding and decoding against the tokenizers library.  All texts are made up."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from chargewell.llm.merges import Codec, encoded_documents
from chargewell.llm.queries import tokenizer_file

ODD = [None, "", "   ", "one", "one", "x" * 50_000, "é " * 3000, "a\t b\n\n  c ", "İß 中文 🙂", "a b <|endoftext|> c", "\x00\x01 \x85\u3000",
       "it<|startoftext|>s  <|endoftext|>", "</w> <w>", "we'll, WE'LL 'tis", "e\u0301 \u0301e", "ª²½ 12,5", "word " * 20_000]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_random_texts(file):
    chance, path = random.Random(1), tokenizer_file(file)
    texts = ["".join(chance.choices("abcdeéüßthinger's .,!12中", k=chance.randrange(150))) for _ in range(3000)]
    texts += ["".join(chr(chance.choice([chance.randrange(32, 127), chance.randrange(0xA0, 0x3000)])) for _ in range(50)) for _ in range(500)]
    own, library = Codec(path), Tokenizer.from_file(path)
    for text in texts + [t or "" for t in ODD]:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_documents_encode_and_decode_as_the_library_does(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i % 9, t, "clash") for i, t in enumerate(ODD)] + [(None, "no id", "clash")], "doc_id long, text string, ids string")
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in [*ODD, "no id"]]
    want = [(d, i, library.decode(i, skip_special_tokens=False)) for d, i in zip([*(i % 9 for i in range(len(ODD))), None], ids)]
    assert sorted((tuple(r) for r in encoded_documents(docs, path).collect()), key=repr) == sorted(want, key=repr)
    assert encoded_documents(docs.limit(0), path).count() == 0
