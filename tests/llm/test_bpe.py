import os
import random

import numpy as np
from tokenizers import Tokenizer

from storehouse.llm.bpe import Codec, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "aa", " ", "  ", "\n", "the", "<|endoftext|>", "'s", "'re", "é", "日本", "12", "!", "\t", " ", "\x1c", "\x85",
         "tion", "😀", "<|", "|>", "​", "½", "ERE"]


def test_equals_the_tokenizers_library():
    library = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        codec = Codec(file.read())
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randrange(15)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_long_pieces_are_not_remembered():
    library = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        codec = Codec(file.read())
    for i in range(50):
        text = "ab" * (1000 + i) + " short " + "xyz" * (1000 + i)
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert codec.piece.cache_info().currsize + codec.word.cache_info().currsize < 10


def test_columns_and_odd_rows(spark):
    long = "aaaa" * 100_000 + "\n" + "the end. " * 50_000
    rows = [(1, "Hello there", 0), (1, "Hello there", 0), (2, None, 1), (None, "", 2), (3, long, 3)]
    got = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), PATH)
    assert got.columns == ["doc_id", "text", "n_tokens", "token_ids", "decoded"]
    for row in got.collect():
        assert row.decoded == (row.text or "")
        assert row.n_tokens * 4 == len(row.token_ids)
    assert encode_texts(got.limit(0), PATH).count() == 0
