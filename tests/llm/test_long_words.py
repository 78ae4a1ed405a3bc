"""Runs of characters without a space, made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest

from accrual.llm.pieces import load_vocabulary

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a vocabulary file")
@pytest.mark.parametrize("spaces", [1, 2])
def test_memory_grows_with_the_length_of_a_word(spaces):
    import sentencepiece

    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    run = "".join(random.Random(1).choices(letters, k=200_000))
    vocabulary = load_vocabulary(MODEL)
    tracemalloc.start()
    [(_, packed)] = vocabulary.encode_sorted([" " * spaces + run])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 200_000_000
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert np.frombuffer(packed, dtype=np.int32).tolist() == library.encode(" " * (spaces - 1) + run)
