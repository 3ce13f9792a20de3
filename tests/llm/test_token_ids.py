"""Token ids of invented texts with marks that combine with letters before them."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from sojourn.llm.word_tokens import WordEncoder


def test_ids_equal_those_of_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    whole, draw = Tokenizer.from_str(definition), random.Random(1)
    encoder = WordEncoder(definition)
    signs = "TtAaßéÉΣσİ \n.!1̧̈́Å각ﬁ"
    for _ in range(20_000):
        text = "".join(draw.choices(signs, k=draw.randrange(12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(
            text, add_special_tokens=False).ids, ascii(text)
