"""Token counts against the vocabulary's own library, on texts made up for the test."""

import os
import random

import sentencepiece

from accrual.llm.token_counts import count_tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = [None, "", " ", "  ", "a  b ", "\n\n", "\t x\r\n", "<s> </s><unk> <0x0A>", "▁a ▁▁b", "naïve Ünï².", "5²., ×÷",
       "日本語 テスト。", "🙂🙃 a🙂b", "don't;x=1,234.5", "\x00\x01", "é", " a　b", "A" * 3000]


def texts():
    draw = random.Random(4)
    signs = "aeiounstrlEA  .,;²×éß1\n▁(\"'-=本🙂"
    return ODD + ["".join(draw.choices(signs, k=draw.randrange(1, 60))) for _ in range(400)] + [
        "the running words, " * 70_000]


def test_counts_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [(k, text, "x") for k, text in enumerate(texts())]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, n_tokens string")
    found = count_tokens(docs, MODEL)
    assert found.columns == ["doc_id", "text", "n_tokens"] and found.count() == len(rows) + 5
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {
        k: len(library.encode(text)) if text else 0 for k, text, _ in rows}
    assert count_tokens(docs.limit(0), MODEL).count() == 0
