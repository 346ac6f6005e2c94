"""Cost-balanced packing of documents into fixed-length token sequences.

Attention makes a document of n tokens cost about ``n + n^2 / context`` (linear plus quadratic), so
sequences of equal length can differ widely in cost. Each task tokenizes its documents and packs
them block by block: the block's documents go, longest first, each to the cheapest sequence that
still has room for all of it. A document that fits nowhere whole is cut at the end of the roomiest
sequence and its rest is placed in the same way. The block's tokens fill whole sequences; what is
left over fills sequences whose lengths are powers of two, which need no padding either.

Packing needs no shuffle: a block is bounded by its tokens, and a rerun task packs it the same way.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

CONTEXT = 2048
END_ID = 1
BLOCK_TOKENS = 1 << 21
CACHED_PIECES = 400_000
# The split pattern of the word-end vocabulary, and the same pieces within lower-cased Latin-1.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PIECE = re.compile(
    r"'(?:s|t|re|ve|m|ll|d)|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^\t-\r \x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼½¾]+"
)
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


class PieceEncoder:
    """Token ids of texts as little-endian 32-bit numbers, each text closed by ``end_id``.

    A vocabulary whose tokens mark word ends never joins the pieces that ``SPLIT`` makes, and pieces
    repeat: each is encoded once and remembered, in a memory that is emptied when full. Texts with
    characters beyond Latin-1 or control strings, and other vocabularies, are encoded as they stand.
    """

    def __init__(self, tokenizer_json: str, end_id: int = END_ID):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end = np.uint32(end_id).astype("<u4").tobytes()
        self.known: dict[str, bytes] = {}
        self.splits = SPLIT in str(self.tokenizer.pre_tokenizer)
        self.pieces = Tokenizer.from_str(tokenizer_json)  # takes pieces that are split and lower-cased already
        self.pieces.normalizer = normalizers.Sequence([])
        self.pieces.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(1 + max(vocabulary.values()), bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn(self, pieces: list[str]) -> None:
        coded = np.array(self.pieces.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.closes[coded]) + 1)).tolist()
        packed = coded.tobytes()
        self.known.update((p, packed[a:b]) for p, a, b in zip(pieces, [0, *ends[:-1]], ends, strict=True))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: list[str]) -> list[bytes]:
        known = self.known
        if len(known) > CACHED_PIECES:
            known.clear()
        plain = [self.splits and "<|" not in t and _latin(t) for t in texts]
        split = [PIECE.findall(t.lower()) if p else [] for t, p in zip(texts, plain, strict=True)]
        if new := list(set().union(*split).difference(known)):
            self._learn(new)
        return [
            (b"".join(map(known.__getitem__, pieces)) if p else np.array(self._ids(t), "<u4").tobytes()) + self.end
            for t, p, pieces in zip(texts, plain, split, strict=True)
        ]


def _latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def sequence_lengths(tokens: int, context: int = CONTEXT) -> list[int]:
    """Whole sequences for ``tokens`` tokens, then powers of two for what is left over."""
    whole, rest = divmod(tokens, context)
    return [context] * whole + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def assign(lengths: list[int], context: int = CONTEXT) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of a block, by the rule of the module.

    Ties go to the earlier document and the earlier sequence.
    """
    rooms = sequence_lengths(sum(lengths), context)
    free = np.array(rooms, np.int64)
    cost = np.zeros(len(rooms))
    used = [0] * len(rooms)
    waiting = [(-n, doc, 0) for doc, n in enumerate(lengths)]
    heapq.heapify(waiting)
    out = []
    while waiting:
        size, doc, start = heapq.heappop(waiting)
        size = -size
        fits = np.flatnonzero(free >= size)
        to = int(fits[cost[fits].argmin()]) if len(fits) else int(free.argmax())
        piece = min(size, int(free[to]))
        out.append((doc, start, piece, to, used[to]))
        used[to] += piece
        free[to] -= piece
        cost[to] += piece + piece * piece / context
        if piece < size:
            heapq.heappush(waiting, (piece - size, doc, start + piece))
    return out


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    tokenizer_path: str | None = None,
    context: int = CONTEXT,
    end_id: int = END_ID,
) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``context`` tokens.

    ``tokenizer_path`` names a tokenizer file (default: ``word_bpe_49k.json`` in the folder of the
    environment variable TOKENIZER_DIR). Every document ends with ``end_id``; a null or empty text
    is that id alone. Each token lies in exactly one piece, and a sequence has no gaps. Repeated
    rows are packed as often as they occur; an empty table gives no pieces.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
        encoder, ids, coded, size = PieceEncoder(vocabulary.value, end_id), [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                new = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                ids += part.column(0).to_pylist()
                coded += new
                size += sum(map(len, new)) // 4
                if size >= BLOCK_TOKENS:
                    yield ids, coded
                    ids, coded, size = [], [], 0
        if ids:
            yield ids, coded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        for ids, coded in blocks(batches):
            lengths = [len(c) // 4 for c in coded]
            pieces = assign(lengths, context)
            crc = [zlib.crc32(coded[d][4 * s : 4 * (s + n)]) for d, s, n, _, _ in pieces]
            doc, start, length, seq, offset = map(list, zip(*pieces, strict=True))
            columns = [
                [ids[d] for d in doc], start, length, crc, [lengths[d] for d in doc], [next_id + q for q in seq], offset
            ]
            next_id += max(seq) + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = [c.split()[0] for c in PIECES.split(", ")]
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, PIECES)
