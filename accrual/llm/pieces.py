"""SentencePiece encoding and decoding of whole texts.

Words never share a piece, so each distinct word is encoded once. The distinct
words of a batch are sorted, which lays them out as the depth-first walk of
their trie: a word keeps the forward states of the prefix that it shares with
the word before it and adds only the states of its remaining characters.

The forward pass is a Viterbi search. In a unigram vocabulary the state after
a character holds the best total score. In a merge (BPE) vocabulary a step from
one piece to the next has weight 0 if merging would leave the two side by side
and minus infinity otherwise, so the one path left is what merging produces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word with the spaces before it. A space marks where a word starts.
WORD = re.compile(" +[^ ]*|[^ ]+")
# The same where no piece holds a line break, so that words end there too.
WORD_OF_LINE = re.compile(r" +[^ \n]*|[^ \n]+|\n+")
# Bytes of text whose words are held at a time; words whose pieces are remembered, and their characters.
CHUNK_BYTES = 1_000_000
REMEMBERED_WORDS = 120_000
REMEMBERED_CHARACTERS = 6_000_000


@dataclass
class Vocabulary:
    """Pieces with spaces for the marks, their ids and scores, and the bytes of every id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    texts: list[bytes]
    merges: bool
    # Where the last merge that forms a piece joins its two parts.
    joints: dict[str, int] = field(default_factory=dict)
    # Lengths of the pieces that end in two given characters.
    lengths: dict[str, list[int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.unknown = min(self.scores.values(), default=0.0) - 10.0
        self.beside: dict[tuple[str, str], bool] = {}
        self.packed = {piece: array("i", [i]).tobytes() for piece, i in self.ids.items()}
        self.word = WORD if any("\n" in piece for piece in self.ids) else WORD_OF_LINE
        if self.merges and not self.joints:
            for piece in self.ids:
                parts, joint = self.merge(piece)
                if len(parts) == 1 and len(piece) > 1:
                    self.joints[piece] = joint
        for piece in self.joints if self.merges else self.ids:
            ending = self.lengths.setdefault(piece[-2:], [])
            if len(piece) > 1 and len(piece) not in ending:
                ending.append(len(piece))

    def merge(self, word: str) -> tuple[list[str], int]:
        """Pieces after merging the best-scored neighbours, leftmost first, and the last joint."""
        parts, joint = dict(enumerate(word)), 0  # by where they start
        before = list(range(-1, len(word)))  # where the piece that ends here starts
        due: list[tuple[float, int, int, int]] = []

        def consider(left: int) -> None:
            right = left + len(parts[left])
            if right < len(word) and parts[left] + parts[right] in self.scores:
                heappush(due, (-self.scores[parts[left] + parts[right]], left, right, right + len(parts[right])))

        for left in range(len(word)):
            consider(left)
        while due:
            _, left, right, end = heappop(due)
            if len(parts.get(left, "")) != right - left or len(parts.get(right, "")) != end - right:
                continue  # one of the two was merged meanwhile
            joint = right - left
            parts[left] += parts.pop(right)
            before[end] = left
            consider(left)
            if left:
                consider(before[left])
        return list(parts.values()), joint

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces side by side.

        Goes back in time: as long as both pieces stood at the boundary, no
        merge across it may have been due before the next merge on either side.
        """
        left_until = right_until = float("inf")
        while True:
            across = self.scores.get(left + right)
            if across is not None and -across < left_until and -across <= right_until:
                return False
            left_since = -self.scores[left] if len(left) > 1 else -1.0
            right_since = -self.scores[right] if len(right) > 1 else -1.0
            if left_since < 0 and right_since < 0:
                return True
            if left_since > right_since:
                left, left_until = left[self.joints[left]:], left_since
            else:
                right, right_until = right[:self.joints[right]], right_since

    def can_follow(self, left: str, right: str) -> bool:
        pair = (left, right)
        known = self.beside.get(pair)
        if known is None:
            if len(self.beside) > REMEMBERED_WORDS:
                self.beside.clear()
            known = self.beside[pair] = self.stay_apart(left, right)
        return known

    def encode_sorted(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its piece ids, packed as 32-bit numbers. ``words`` must be sorted."""
        before, lasts, totals = "", [""], [0.0]
        for word in words:
            if self.merges and word.startswith("  "):  # runs of spaces merge at equal scores
                yield word, b"".join(map(self.pack, self.merge(word)[0]))
                continue
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del lasts[shared + 1:], totals[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                piece, total = self.last_piece(word, end, lasts, totals)
                lasts.append(piece)
                totals.append(total)
            before, path, end = word, [], len(word)
            while end:
                path.append(self.packed.get(lasts[end]) or self.pack(lasts[end]))
                end -= len(lasts[end])
            yield word, b"".join(reversed(path))

    def pack(self, piece: str) -> bytes:
        """The id of a piece, or those of the bytes of a character that has none."""
        return self.packed.get(piece) or array("i", [self.byte_ids[b] for b in piece.encode()]).tobytes()

    def last_piece(self, word: str, end: int, lasts: list[str],
                   totals: list[float]) -> tuple[str, float]:
        """Last piece of word[:end] on the best path, and the path's score.

        ``lasts`` and ``totals`` hold the same for every shorter prefix.
        """
        lengths = self.lengths.get(word[max(0, end - 2):end], ())
        if self.merges:
            for length in lengths:
                if length <= end:
                    piece = word[end - length:end]
                    if piece in self.joints and (length == end or self.can_follow(lasts[end - length], piece)):
                        return piece, 0.0
            return word[end - 1], 0.0
        best, most = word[end - 1], totals[end - 1] + self.scores.get(word[end - 1], self.unknown)
        for length in lengths:
            piece = word[max(0, end - length):end]
            if length <= end and piece in self.scores and totals[end - length] + self.scores[piece] > most:
                best, most = piece, totals[end - length] + self.scores[piece]
        return best, most


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``.model`` file. It must have byte pieces, so that any text can be encoded."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.vocab_size())
    names = [model.id_to_piece(i) for i in every]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no pieces for single bytes")
    texts = [b"" if i in special else names[i].replace("▁", " ").encode() for i in every]
    for byte, i in enumerate(byte_ids):
        texts[i] = bytes([byte])
    plain = {names[i].replace("▁", " "): i for i in every if i not in special}
    scores = {piece: model.get_score(i) for piece, i in plain.items()}
    # Merge vocabularies score a piece by minus its rank, unigram ones by log probability.
    merges = all(float(score).is_integer() for score in scores.values())
    return Vocabulary(plain, scores, byte_ids, texts, merges)


def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in order, a bounded size of texts at a time (or one longer text)."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def encode_batches(vocabulary: Vocabulary, columns: list[str],
                   verify: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that adds piece ids to batches with a text and these other columns."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}  # ids as 32-bit numbers, which take little room
        for rows in (part for batch in batches for part in chunks(batch)):
            texts = rows.column("text").to_pylist()
            split = [vocabulary.word.findall(" " + text) if text else [] for text in texts]
            if len(known) > REMEMBERED_WORDS or sum(map(len, known)) > REMEMBERED_CHARACTERS:
                known.clear()
            new = set().union(*split).difference(known)
            known.update(vocabulary.encode_sorted(sorted(new)))
            packed = [b"".join([known[word] for word in words]) for words in split]
            counts = np.array([len(ids) // 4 for ids in packed], dtype=np.int32)
            missing = pc.is_null(rows.column("text"))
            found = {name: rows.column(name) for name in columns}
            found["token_ids"] = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
                pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)), mask=missing)
            found["n_tokens"] = pc.if_else(missing, None, pa.array(counts))
            if verify:
                found["exact"] = pa.array([
                    decode(vocabulary.texts, memoryview(ids).cast("i")) == (text or "")
                    for ids, text in zip(packed, texts)], pa.bool_())
            yield pa.RecordBatch.from_pydict(found)

    return encode


def decode(texts: list[bytes], ids: Iterable[int]) -> str:
    """The text of piece ids, without the space that encoding puts first."""
    return b"".join([texts[i] for i in ids]).decode("utf-8", "replace")[1:]


def decode_column(vocabulary: Vocabulary, ids: Column) -> Column:
    """The text of a column of piece ids; null stays null."""
    texts = vocabulary.texts

    @F.pandas_udf("string")
    def decode_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if ids is None else decode(texts, ids.tolist())
                             for ids in batch], dtype=object)

    return decode_all(ids)


def encode_texts(docs: DataFrame, model: str, verify: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to documents, replacing columns of those names.

    ``docs`` needs ``text``. ``model`` is the path of a SentencePiece file on
    the driver. Every text decodes to exactly itself; characters outside the
    vocabulary, the mark character included, become byte pieces. A null text
    has null ids and count. With ``verify`` the ids are decoded again, and
    ``exact`` tells whether that gave the text.
    """
    docs = docs.drop("token_ids", "n_tokens", *["exact"] * verify)
    schema = T.StructType(list(docs.schema.fields)).add(
        "token_ids", T.ArrayType(T.IntegerType())).add("n_tokens", T.IntegerType())
    if verify:
        schema.add("exact", T.BooleanType())
    return docs.mapInArrow(encode_batches(load_vocabulary(model), docs.columns, verify), schema)


def decode_texts(tokens: DataFrame, model: str) -> DataFrame:
    """Add ``text``, decoded from ``token_ids``, replacing a column of that name."""
    return tokens.withColumn("text", decode_column(load_vocabulary(model), F.col("token_ids")))
