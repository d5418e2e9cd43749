import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import packing
from tests.llm.rows import ODD_TEXTS, documents, sentence

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# The same vocabulary in the format of another library.
EXPECTED = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
EXPECTED.encode_special_tokens = True


def whole(text):
    return EXPECTED.encode(text, add_special_tokens=False).ids


def test_ids_equal_those_of_another_library():
    rng = random.Random(3)
    bits = ["a", "Be", "'s", "'", " ", " ", "  ", "\n", "\t", "\r\n", "1", "22", "é", " ", "　", "...", "<|endoftext|>", "\0", "日本", "\x1c", "\x85"]
    tokenizer = packing.ByteTokenizer(TOKENIZER)
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 12)))
        assert tokenizer.encode(text).tolist() == whole(text), repr(text)
    for gap in (" " * 1001, "\n" * 1500, " \u3000" * 700, " " * 999, " " * 1000):
        for text in (gap, f"a{gap}", f"{gap}b", f"a{gap}b\n{gap}.{gap}"):
            assert tokenizer.encode(text).tolist() == whole(text), repr(text)
    assert len(tokenizer.encode("x" + " " * 2_000_000 + "y")) > 2


def test_every_id_lies_in_one_power_of_two_piece(spark):
    texts = [*ODD_TEXTS, sentence(2, 1500)]
    rows = packing.pack_documents(documents(spark, texts, length="string", start="int"), TOKENIZER).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.concatenate([r.input_ids for r in own]).tolist() == [*whole(text or ""), 0]
        assert all(r.length == len(r.input_ids) <= 1024 and r.length & (r.length - 1) == 0 for r in own)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()


def test_control_tokens_get_their_own_ids_if_asked_for(spark):
    default = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|>", "end  <|endoftext|><|endoftext|>\n\nx <|end", None]
    packed = packing.pack_documents(documents(spark, texts), TOKENIZER, control={"<|endoftext|>": 50256})
    for i, text in enumerate(texts):
        own = packed.filter(f"doc_id = {i}").orderBy("start").collect()
        assert np.concatenate([r.input_ids for r in own]).tolist() == [*default.encode(text or "", add_special_tokens=False).ids, 0]


def test_empty_table_and_bad_length(spark):
    assert packing.pack_documents(documents(spark, []), TOKENIZER).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(documents(spark, []), TOKENIZER, max_length=1000)
