"""Token sequences of several lengths, packed without padding.

Documents are routed to the shortest sequence length that holds them.  A
sequence opens with a document of its own length class; the gap is filled with
the longest documents of shorter classes that still fit, and only what remains
is filled with a cut document.  Full sequences are then dealt into step groups
of nearly equal token counts.
"""

from __future__ import annotations

import heapq
import json
import os
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from commentflow.session import read_table, ship_package

TIERS = (256, 512, 1024, 2048)
END_ID = 1
STEP_TOKENS = 16 * 2048
BLOCK_TOKENS = 1 << 20

# How byte-level BPE of this family splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def encoder(path: str, special_names: bool = True) -> Callable[[str], np.ndarray]:
    """Text to token ids for a ``tokenizers`` file.

    The name of a special token in a text gives that token, as the library does
    by default, or is ordinary text if ``special_names`` is false.

    Byte-level BPE files whose ids follow the merge order give the same ids in
    ``tiktoken``, which is several times faster.
    """
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model, before = config["model"], config.get("pre_tokenizer") or {}
    merges = [pair if isinstance(pair, str) else " ".join(pair) for pair in model.get("merges", [])]
    places = [model["vocab"].get(pair.replace(" ", "")) for pair in merges]
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    added = config.get("added_tokens", [])
    plain &= not any(token.get(flag) for token in added for flag in ("single_word", "lstrip", "rstrip", "normalized"))
    if plain and not config.get("normalizer") and places == sorted(set(places) - {None}) and places and places[0] == 256:
        special = {token["content"]: token["id"] for token in added}
        byte_of = _byte_letters()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        coding = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        names = tuple(special) if special_names else ()

        def encode(text: str) -> np.ndarray:
            named = any(name in text for name in names)
            return np.array(coding.encode(text, allowed_special="all") if named else coding.encode_ordinary(text), np.uint32)

        return encode
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special_names
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: bytes
    that print stand for themselves, the others follow from code point 256."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printing}
    letters.update({chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printing)))})
    assert set(letters) == set(ByteLevel.alphabet())
    return letters


class Packer:
    """Packs pieces (document number, start, length) into full sequences.

    ``pack`` returns the sequences that it could fill; what is left waits for
    more documents or for ``flush``.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        # Waiting pieces of each tier as (length, document, start), by length.
        self.waiting: list[list[tuple[int, int, int]]] = [[] for _ in tiers]

    def add(self, document: int, start: int, length: int) -> None:
        if length:
            tier = next(i for i, size in enumerate(self.tiers) if length <= size)
            insort(self.waiting[tier], (length, document, start))

    def pack(self, documents: list[tuple[int, int]]) -> list[list[tuple[int, int, int]]]:
        """Full sequences from waiting pieces and (document, length) pairs."""
        longest, full = self.tiers[-1], []
        for document, length in documents:
            whole = length - length % longest
            full += [[(longest, document, start)] for start in range(0, whole, longest)]
            self.add(document, whole, length - whole)
        left = sum(piece[0] for pieces in self.waiting for piece in pieces)
        for tier in reversed(range(len(self.tiers))):
            while self.waiting[tier] and left >= self.tiers[tier]:
                full.append(self._fill(tier, self.tiers[tier]))
                left -= self.tiers[tier]
        return full

    def flush(self) -> list[list[tuple[int, int, int]]]:
        """The rest: full sequences of ever shorter tiers, then a short one."""
        out = []
        while left := sum(piece[0] for pieces in self.waiting for piece in pieces):
            size = max((size for size in self.tiers if size <= left), default=left)
            out.append(self._fill(len(self.tiers) - 1, size))
        return out

    def _fill(self, tier: int, gap: int) -> list[tuple[int, int, int]]:
        """Exactly ``gap`` tokens, from ``tier`` down; enough must be waiting."""
        sequence = []
        while gap:
            piece = self._longest(tier, gap)
            if piece is None:  # all are longer than the gap: cut the shortest
                length, document, start = next(pieces for pieces in self.waiting if pieces).pop(0)
                self.add(document, start + gap, length - gap)
                piece = (gap, document, start)
            sequence.append(piece)
            gap -= piece[0]
        return sequence

    def _longest(self, tier: int, limit: int) -> tuple[int, int, int] | None:
        for pieces in reversed(self.waiting[: tier + 1]):
            place = bisect_right(pieces, limit, key=lambda piece: piece[0])
            if place:
                return pieces.pop(place - 1)
        return None


def step_groups(lengths: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group for each sequence, longest first into the emptiest group, so
    that groups differ by less than one sequence."""
    groups = [(0, i) for i in range(max(1, round(sum(lengths) / step_tokens)))]
    out = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        held, group = heapq.heappop(groups)
        out[i] = group
        heapq.heappush(groups, (held + lengths[i], group))
    return out


def pack(documents: DataFrame, tokenizer: str | None = None, tiers: tuple[int, ...] = TIERS, end_id: int = END_ID,
         special_names: bool = True) -> DataFrame:
    """Cut all documents into pieces and place them in sequences.

    ``tokenizer`` is a ``tokenizers`` file that every executor can open; by
    default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.  ``end_id``
    ends each document; a null or empty text is that id alone.  If
    ``special_names`` is false, a text can't hold special tokens by their names.

    Returns a row per piece: doc_id, start and length in the document, tokens
    (little-endian 32-bit ids), doc_tokens, sequence_id, offset in it, the
    sequence_length and the step_id.  Every sequence is filled to one of
    ``tiers``, but for one per task.  Each task packs its own documents, so
    nothing is shuffled.  Rows that repeat an id are packed like any others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), special_names)
        packer, base = Packer(tiers), TaskContext.get().partitionId() << 33
        held: dict[int, tuple] = {}  # documents with waiting pieces
        number, sequences, steps, added, size = 0, 0, 0, [], 0

        def emit(packed: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
            nonlocal sequences, steps
            lengths = [sum(piece[0] for piece in sequence) for sequence in packed]
            groups, columns = step_groups(lengths), [[] for _ in schema]
            for sequence, total, group in zip(packed, lengths, groups):
                offset = 0
                for length, document, start in sequence:
                    doc_id, ids = held[document]
                    row = (doc_id, start, length, ids[start : start + length].tobytes(), len(ids), base + sequences, offset, total, base + steps + group)
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += length
                sequences += 1
            steps += max(groups, default=-1) + 1
            waiting = {piece[1] for pieces in packer.waiting for piece in pieces}
            for document in held.keys() - waiting:
                del held[document]
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or _schema(batch.schema.field("doc_id").type)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                held[number] = doc_id, np.append(encode(text.as_py() or ""), np.uint32(end_id))
                added.append((number, len(held[number][1])))
                size += added[-1][1]
                number += 1
                if size >= BLOCK_TOKENS:
                    yield emit(packer.pack(added))
                    added, size = [], 0
        if schema:
            yield emit(packer.pack(added) + packer.flush())

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long, sequence_length long, step_id long",
    )


def _schema(doc_id: pa.DataType) -> pa.Schema:
    whole = ("start", "length", "tokens", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id")
    return pa.schema([("doc_id", doc_id), *[(name, pa.binary() if name == "tokens" else pa.int64()) for name in whole]])


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens.

    Columns: those of ``pack``, with a checksum of the ids (ids_crc32) in place
    of the ids.
    """
    ship_package(spark)
    pieces = pack(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id")
