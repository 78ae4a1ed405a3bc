"""Token counts of whole texts under a merge (BPE) vocabulary.

Most words of a text are pieces of the vocabulary. Once per vocabulary, every
piece is encoded alone, which proves the ones that always stay a single token;
in the texts such words are counted by looking them up. Only the other words
are merged, each distinct one once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from accrual.llm.pieces import REMEMBERED_CHARACTERS, REMEMBERED_WORDS, chunks

# Words end where letters meet other characters, or only before spaces. A vocabulary
# takes the first pattern that splits none of its pieces: nothing merges across such a cut.
LETTERS = "A-Za-zÀ-ɏ"
PATTERNS = [rf" *[{LETTERS}]+| *[^ {LETTERS}]+| +", r" +[^ ]*|[^ ]+"]
# Longer texts are split into words a part at a time; parts end before a space after another character.
PART = 1_000_000
PART_END = re.compile(r"[^ ](?= )")


class Counter:
    """Counts tokens as the vocabulary's library does, without begin or end tokens."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.model.vocab_size())
        pieces = [self.model.id_to_piece(i).replace("▁", " ") for i in every
                  if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        if any("\n" in piece and piece != "\n" for piece in pieces):
            raise ValueError("words can't be encoded one by one: a piece holds a line feed")
        whole = (re.compile(pattern) for pattern in PATTERNS)
        self.words = next(words for words in whole if all(words.fullmatch(piece) for piece in pieces))
        self.alone = {piece: 1 for piece, size in zip(pieces, self.merged(pieces)) if size == 1}
        self.known = dict(self.alone)
        self.characters = 0

    def merged(self, words: list[str]) -> Iterator[int]:
        """Number of tokens of every word, by merging.

        The library puts a space before each text. A line feed after it, which
        merges with nothing, keeps that space away from the word.
        """
        before = len(self.model.encode("\n"))
        for at in range(0, len(words), 10_000):
            yield from (len(ids) - before for ids in self.model.encode(
                ["\n" + word for word in words[at:at + 10_000]], num_threads=1))

    def parts(self, text: str) -> Iterator[list[str]]:
        text, start = " " + text.replace("▁", " "), 0
        while len(text) - start > PART and (cut := PART_END.search(text, start + PART)):
            yield self.words.findall(text, start, cut.end())
            start = cut.end()
        yield self.words.findall(text, start)

    def count(self, text: str | None) -> int:
        return sum(map(self.count_words, self.parts(text))) if text else 0

    def count_words(self, words: list[str]) -> int:
        new = [word for word in set(words) if word not in self.known]
        if new:
            self.characters += sum(map(len, new))
            if len(self.known) > REMEMBERED_WORDS or self.characters > REMEMBERED_CHARACTERS:
                self.known, self.characters = dict(self.alone), 0
                new = [word for word in set(words) if word not in self.known]
            self.known.update(zip(new, self.merged(new)))
        return sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def counter(model: bytes) -> Counter:
    """The counter of a vocabulary, proven once in every Python process."""
    return Counter(model)


def count_batches(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that adds ``n_tokens`` to batches with a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(model)
        for rows in (part for batch in batches for part in chunks(batch)):
            counts = [tokens.count(text.as_py()) for text in rows.column("text")]
            yield rows.append_column("n_tokens", pa.array(counts, pa.int64()))

    return count


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """Add ``n_tokens`` to documents, replacing a column of that name.

    ``docs`` needs ``text``. ``model`` is the path of a SentencePiece file on
    Spark's driver. A null or empty text has no tokens. Names of special tokens
    inside a text are ordinary text. Repeated rows each get their count.
    """
    with open(model, "rb") as file:
        content = file.read()
    docs = docs.drop("n_tokens")
    return docs.mapInArrow(count_batches(content), T.StructType(list(docs.schema.fields)).add(
        "n_tokens", T.LongType()))
