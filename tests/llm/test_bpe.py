import json
import os
import random
import time
import unicodedata

import numpy as np
import regex
from tokenizers import Tokenizer

from footfall.llm.bpe import Codec, encode_and_decode
from tests.llm.plain import documents

PARTS = ["The ", "running", "'s", "'LL ", "don't", "\n\t ", "\x85", " ", "é", "é", "ΑΣ ", "ΣΑΣ", "İ", "ß", "日本語", "१२३", "42", "!!!", "<|endoftext|>",
         "<|startoftext|>", "<|END", "|>", "😀👩‍👩‍👧", "\u0000", "\u001c", "​", "ﬁ", "²", "_", "a" * 70, "-=" * 50, "antidisestablishmentarianism", " "]


def test_same_ids_and_text_as_the_library(spark):
    dice = random.Random(1)
    texts = [None, "", " ", *PARTS, "ab" * 5000, "?" * 3001] + ["".join(dice.choices(PARTS, k=dice.randint(1, 25))) for _ in range(300)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    got = encode_and_decode(documents(spark, texts)).orderBy("row.doc_id").select("ids", "decoded").collect()
    for text, (ids, decoded) in zip(texts, got, strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(ids), "<u4").tolist() == want, text
        assert decoded == library.decode(want, skip_special_tokens=False), text


def test_letters_and_numbers_of_any_age_split_as_in_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    with open(path, encoding="utf-8") as file:
        own = Codec(json.load(file))
    points = [c for c in map(chr, range(0x110000)) if regex.match(r"[\p{L}\p{N}]", c)]
    rare = [c for c in points if unicodedata.category(c) == "Cn"]
    for c in rare + points[::50]:
        text = f"a{c}{c}1"
        assert np.frombuffer(own.encode(text)[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, hex(ord(c))


def test_looking_for_rare_letters_costs_less_than_splitting():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        own = Codec(json.load(file))
    text = "straße über die brücke, 日本語 " * 5000

    def seconds(split):
        taken = []
        for _ in range(5):
            start = time.process_time()
            split(text)
            taken.append(time.process_time() - start)
        return min(taken)

    assert seconds(own.split) < 3 * seconds(own.pattern.findall)


def test_no_documents_and_clashing_columns(spark):
    assert encode_and_decode(documents(spark, [])).count() == 0
    docs = documents(spark, ["a b"]).selectExpr("*", "1 as ids", "2 as decoded", "3 as row")
    assert encode_and_decode(docs).select("row.ids", "row.row", "decoded").first() == (1, 3, "a</w> b</w>")
