"""BPE and token files against the tokenizers library; exact round trips."""

import hashlib
import os
import random
import uuid
import zlib

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import bpe, token_files


def test_ids_and_texts_equal_the_library(tokenizers, odd_rows):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), bpe.codec(bpe.tokenizer_json(path))
    rng = random.Random(2)
    texts = [t or "" for _, t, _ in odd_rows] + ["aaaa aaa aa" * 9, "<|endoftext|>x<|endoftext|> ", "\r\n\r\n  I'LL don't"]
    texts += ["".join(rng.choice(["a", "b", " ", "  ", "\n", "'s", "é", "日本", "½", "\x1f", "​", "\u0085", "!", "İ"])
                      for _ in range(50)) for _ in range(300)]
    ids, sizes = own.encode(texts)
    want = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want
    assert own.decode(ids, sizes) == [library.decode(x, skip_special_tokens=False) for x in want]


def test_round_trip_digests(tokenizers, odd_docs, odd_rows, no_docs):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()
    want = []
    for i, text, _ in odd_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), digest(",".join(map(str, ids))), digest(text or "")))
    assert sorted(map(tuple, bpe.round_trip(odd_docs, path).collect()), key=str) == sorted(want, key=str)
    assert bpe.round_trip(no_docs, path).count() == bpe.token_ids(no_docs, path).count() == 0
    some = bpe.token_ids(odd_docs, path).filter("doc_id = 203").first()
    assert some.token_ids == library.encode("a").ids


def test_files_give_back_every_document(tokenizers, odd_docs, odd_rows, no_docs):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write(odd_docs, uuid.uuid4().hex, path, end=2, length=64)
    want, start, every = [], 0, []
    for i, text, _ in sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start, every = start + len(ids), every + ids
    got = sorted(map(tuple, token_files.read_documents(files).collect()), key=lambda r: r[1])
    assert got == want
    first = files.orderBy("part").first()
    ids, mask = token_files.sequence(token_files.open_file(first.ids), 3)
    assert ids[mask].tolist() == every[3 * 64:4 * 64][:mask.sum()] and len(ids) == 64
    assert token_files.read_documents(token_files.write(no_docs, uuid.uuid4().hex, path, end=2)).count() == 0


def test_long_unbroken_words_equal_the_library(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library, codec, rng = Tokenizer.from_file(path), bpe.codec(bpe.tokenizer_json(path)), random.Random(5)
    parts = [list("abcdefghijklmnopqrstuvwxyz"), ["a", "a", "b"], ["the", "ing", "tion", "er", "s"], list("éüaa日本")]
    texts = ["".join(rng.choice(p) for _ in range(n)) for p in parts for n in (999, 1001, 30_000)]
    texts += ["a" * 5001, "x " + "=" * 4097 + "-" * 3000 + " y", "\n" * 3000, "0" * 1500]
    ids, sizes = codec.encode(texts)
    assert ids.tolist() == [i for t in texts for i in library.encode(t, add_special_tokens=False).ids]
    assert codec.decode(ids, sizes) == texts
