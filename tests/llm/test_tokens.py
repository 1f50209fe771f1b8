"""Where packing says that pieces lie, against plain tokenizing. Texts are made up."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from fleetwise.llm import packing


def test_pieces_have_the_tokens_of_plain_tokenizing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    chance = random.Random(4)
    words = ["the", "Straße", "x=1;", "<|endoftext|>", "a<|endoftext|>b", "\n\n", "\t", "今天", "id0", "  ", "\x00", "é́"]
    texts = [" ".join(chance.choices(words, k=chance.choice([1, 5, 60, 4000]))) for _ in range(60)] + [None, "", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain, pieces, places = Tokenizer.from_str(tokenizer), defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, tokenizer).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for i, r in enumerate(sorted(pieces[doc], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (i, at)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048


def test_common_words_are_tokenized_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    monkeypatch.setattr(packing, "CACHED_WORDS", 20)
    given, encode = [], encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda texts: given.extend(texts) or encode(texts))
    for i in range(30):
        text = f"a common word rare{i} again{i}"
        assert encoder([text]) == encode([text])
        assert len(encoder.known) <= 20
    assert sum(text.count("common") for text in given) == 1
    assert len("".join(given)) < 30 * len(" rare00 again00 a") + len(" common word")
