"""Token ids put together from words are those of the whole text; the texts are made up for the test."""
import numpy as np

from shopfloor.llm.packing import WordIds, default_tokenizer

TEXTS = ["Plain words, then more.\n\nDon't stop... (really)! it's we'll", "", "  ", "abc$$$ x_y a1b2 \t tab\tend ",
         "café café naïve,ok 中文 a̸≮b", "one\ntwo three$ one"]


def test_ids_of_words_make_up_those_of_the_text():
    encoder = WordIds(default_tokenizer())
    for _ in range(2):  # new words, then known ones
        for text, ids in zip(TEXTS, encoder.encode([t.encode() for t in TEXTS])):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert b"abc" in encoder.known and b"abc$$$" not in encoder.known
