"""SentencePiece BPE encoding and decoding with a prefix table.

A text's encoding is found without merging its characters one pair at a time.
For every prefix of a chunk, the table holds the one piece that its encoding
ends with: among the pieces that an automaton finds ending there, the one that
may stand after the last piece of the prefix before it. The ids are then read
off backwards from the end. Whether one piece may stand after another depends on
these two alone: it may unless a merge across their border would come first.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenwatch.llm.batches import small_batches

SPACE = "▁"  # stands for a space inside pieces
LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
# Parts of a text over whose ends no piece reaches: up to the last letter of a run, or to the end of a word or line.
# They have real spaces, with which Python keeps most of them at one byte a character.
CHUNKS = re.compile(f" *[^ \n{LETTER}]*[{LETTER}]+| *[^ \n{LETTER}]+| +|\n")
CACHED_CHUNKS = 400_000
CACHED_PAIRS = 500_000
MODEL_FILE = "piece_bpe_32k.model"


class PieceCoder:
    """Encodes and decodes with the pieces of a SentencePiece BPE model file.

    The model must not normalise texts, must keep white space at the start of
    pieces and letters at their end; characters that it lacks become byte pieces.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.texts = [b"" if model.is_control(i) else
                      bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
                      model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.texts[model.unk_id()] = " ⁇ ".encode()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        normal = [i for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in normal}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.scores = {i: model.get_score(i) for i in normal}
        over = re.compile(f"[^{SPACE}]{SPACE}|\n|[{LETTER}][^{LETTER}]")
        if any(map(over.search, self.ids)) or len(self.bytes) < 256:
            raise ValueError(f"{model_file}: needs byte pieces, and pieces that stay within words")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.unknown = re.compile("[^" + re.escape("".join(p for p in self.ids if len(p) == 1)) + "]")
        self.edges: tuple[dict[int, list[tuple[float, str]]], ...] = ({}, {})
        self.pairs: dict[tuple[int, int], bool] = {}
        self.chunks: dict[str, bytes] = {}
        self.older_chunks: dict[str, bytes] = {}

    def merged(self, text: str) -> tuple[list[int], tuple[int, int] | None]:
        """Pieces of a text of known characters by merging the best pair again and
        again, the leftmost of equals; and the pair that was merged last."""
        at = {k: self.ids[c] for k, c in enumerate(text)}
        after, before = {k: k + 1 for k in at}, {k: k - 1 for k in at}
        waiting: list[tuple[float, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left in at and right in at:
                joined = self.ids.get(self.pieces[at[left]] + self.pieces[at[right]])
                if joined is not None:
                    heapq.heappush(waiting, (-self.scores[joined], left, right, at[left], at[right]))

        for k in range(len(text) - 1):
            offer(k, k + 1)
        last = None
        while waiting:
            _, left, right, a, b = heapq.heappop(waiting)
            if at.get(left) == a and at.get(right) == b and after[left] == right:
                last = (a, b)
                at[left] = self.ids[self.pieces[a] + self.pieces[b]]
                del at[right]
                after[left] = after[right]
                before[after[right]] = left
                offer(before[left], left)
                offer(left, after[left])
        return list(at.values()), last

    def edge(self, piece: int, side: int) -> list[tuple[float, str]]:
        """What stands at the left (0) or right (1) end of a piece while it is being
        merged, from its single character to itself: (rank of that merge, text)."""
        known = self.edges[side].get(piece)
        if known is None:
            _, parts = self.merged(self.pieces[piece])
            known = (self.edge(parts[side], side) if parts else []) + [(-self.scores[piece], self.pieces[piece])]
            self.edges[side][piece] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``: at no time while the two are being
        merged is a merge over their border due before the next one within them."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        a, b, i, j, fit = self.edge(left, 1), self.edge(right, 0), 0, 0, True
        while fit:
            next_a = a[i + 1][0] if i + 1 < len(a) else math.inf
            next_b = b[j + 1][0] if j + 1 < len(b) else math.inf
            over = self.ids.get(a[i][1] + b[j][1])
            if over is not None and (rank := -self.scores[over]) < next_a and rank <= next_b:
                fit = False  # of equal merges, the leftmost comes first
            elif next_a == next_b == math.inf:
                break
            elif next_a <= next_b:
                i += 1
            else:
                j += 1
        self.pairs[left, right] = fit
        return fit

    def known_part(self, text: str) -> list[int]:
        """Ids of a text of known characters, by the prefix table."""
        if SPACE * 2 in text:  # runs of spaces have pieces of equal rank, whose merges depend on their place
            return self.merged(text)[0]
        ends = [-1] * (len(text) + 1)
        pairs, fits = self.pairs.get, self.fits
        for end, (piece, size) in self.automaton.iter(text):
            end += 1
            if ends[end] < 0:
                left = ends[end - size]
                if size == end or left >= 0 and (
                        fits(left, piece) if (known := pairs((left, piece))) is None else known):
                    ends[end] = piece
        out, at = [], len(text)
        while at:
            out.append(ends[at])
            at -= len(self.pieces[ends[at]])
        return out[::-1]

    def chunk(self, text: str) -> bytes:
        """Ids of a chunk that is not in ``chunks``, as 32-bit integers. When these are
        half of all that may be kept, they become the older ones, of which only those
        that occur again stay."""
        if len(self.chunks) >= CACHED_CHUNKS // 2:
            self.older_chunks, self.chunks = self.chunks, {}
        ids = self.chunks[text] = self.older_chunks.get(text) or self.encoded_chunk(text)
        return ids

    def encoded_chunk(self, text: str) -> bytes:
        text, out, at = text.replace(" ", SPACE), [], 0
        for gap in self.unknown.finditer(text):
            out += self.known_part(text[at:gap.start()])
            out += [self.bytes[b] for b in gap[0].encode()]
            at = gap.end()
        return np.array(out + self.known_part(text[at:]), "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without begin or end ids. Parts that no
        piece reaches over are encoded by themselves, and frequent ones only once."""
        if not text:
            return np.empty(0, "<i4")
        known, chunk = self.chunks.get, self.chunk
        return np.frombuffer(b"".join([known(c) or chunk(c) for c in CHUNKS.findall(
            " " + text.replace(SPACE, " "))]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if len(ids) and self.texts[ids[0]][:1] == b" " and ids[0] in self.pieces else text


@lru_cache(maxsize=2)
def coder(model_file: str) -> PieceCoder:
    """One coder per worker process and model."""
    return PieceCoder(model_file)


def encoded(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, ids: array of int, decoded) of every row of ``documents`` (doc_id, text).

    A null or empty text has no ids and decodes to the empty text. Repeated rows
    are encoded each. ``tokenizer_dir`` holds the model file on every machine and
    defaults to the environment variable TOKENIZER_DIR there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = coder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
        for batch in small_batches(batches):
            ids = [pieces.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype("i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                 pa.array([pieces.decode(x) for x in ids], pa.string())], ["doc_id", "ids", "decoded"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
