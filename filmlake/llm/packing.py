"""Packing documents into training sequences of a fixed length.

A document's ids, closed by an end id, are cut only where they exceed a
sequence.  Pieces are dealt into parts of bounded size, and each part is packed
by best-fit decreasing.  Dual feasible functions give a lower bound on the
sequences any packing of the part needs: where the bound is met the part is
proven optimal and done.  Parts with a gap keep their full sequences, exchange
the rest among one another and pack again.

Defined results: a null or empty text is a single piece of one id; repeated rows
are packed as pieces of their own; an empty table gives an empty one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.documents import map_batches, share_package, texts
from filmlake.llm.token_ids import CACHED_PARTS, encoder
from filmlake.session import work_dir

SEQUENCE = 2048
END_ID = 0
PART_PIECES = 50_000
ROUNDS = 3

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = ", sequence_id long, offset long"


def pieces(documents: DataFrame, vocabulary: str, sequence: int = SEQUENCE, cached_parts: int = CACHED_PARTS) -> DataFrame:
    """One row per piece of each document's ids; `cached_parts` as for `token_ids.Encoder`."""
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary, cached_parts).encode
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"].tolist()), strict=True):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at:at + 4 * sequence]
                    rows.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(texts(documents), cut, PIECES)


def fewest_sequences(lengths: np.ndarray, sequence: int = SEQUENCE) -> int:
    """A lower bound on the sequences that hold pieces of these lengths.

    Each dual feasible function maps lengths so that no full sequence maps to
    more than one; the sum of the mapped lengths then bounds the count.
    """
    counts = np.bincount(lengths, minlength=sequence + 1).astype(np.int64)
    size = np.arange(sequence + 1)
    up, weight = np.cumsum(counts), np.cumsum(counts * size)
    cut = np.arange(sequence // 2 + 1)
    large = up[-1] - up[sequence - cut]
    middle = weight[sequence - cut] - np.where(cut > 0, weight[np.maximum(cut - 1, 0)], 0)
    best = int((large + -(-middle // sequence)).max())
    for k in range(1, 25):
        whole = (k + 1) * size % sequence == 0
        mapped = np.where(whole, size * k, (k + 1) * size // sequence * sequence)
        best = max(best, int(-(-(counts * mapped).sum() // (k * sequence))))
    return best


def best_fit(lengths: np.ndarray, sequence: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and each sequence's length."""
    places, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(sequence + 1)]
    rooms = 0  # bit r is set while a sequence with room r is open
    used: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fits := rooms >> length:
            room = length + (fits & -fits).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            at, room = len(used), sequence
            used.append(0)
        places[i], offsets[i] = at, used[at]
        used[at] += length
        if room > length:
            open_by_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return places, offsets, np.array(used, np.int64)


def _part_packer(sequence: int, turn: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def pack_part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        at, offset, used = best_fit(lengths, sequence)
        proven = len(used) == fewest_sequences(lengths, sequence)
        settled = (used[at] == sequence) | last | proven
        number = (turn << 56) + (int(key[0]) << 24) + at
        return rows[["doc_id", "piece", "start", "length", "ids_crc32"]].assign(
            sequence_id=np.where(settled, number, -1), offset=np.where(settled, offset, -1))

    return pack_part


def pack(cut: DataFrame, sequence: int = SEQUENCE, part_pieces: int = PART_PIECES, rounds: int = ROUNDS) -> DataFrame:
    """Give every piece its `sequence_id` and `offset`.

    The pieces of each round are written to the shared work folder, since their
    number decides how many parts the next round has.
    """
    spark = cut.sparkSession
    share_package(spark)
    root = work_dir(spark, "packing")
    cut.write.parquet(f"{root}/pieces")
    waiting = spark.read.parquet(f"{root}/pieces")
    done = None
    for turn in range(rounds):
        parts = -(-waiting.count() // part_pieces)
        if not parts:
            break
        last = turn == rounds - 1 or parts == 1

        part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(parts)).alias("part")
        (waiting.select("doc_id", "piece", "start", "length", "ids_crc32", part).groupBy("part")
         .applyInPandas(_part_packer(sequence, turn, last), PIECES + PLACES).write.parquet(f"{root}/round-{turn}"))
        packed = spark.read.parquet(f"{root}/round-{turn}")
        settled = packed.filter(F.col("sequence_id") >= 0)
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        waiting = packed.filter(F.col("sequence_id") < 0)
    return done if done is not None else waiting.withColumns(
        {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})


def pack_documents(documents: DataFrame, vocabulary: str, cached_parts: int = CACHED_PARTS) -> DataFrame:
    """Encode all documents and pack them into sequences.

    Workers keep the encoder's cache afterwards; a smaller one costs time and
    leaves more memory to jobs that follow in the same session.
    """
    return pack(pieces(documents, vocabulary, cached_parts=cached_parts))
