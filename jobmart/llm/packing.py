"""Best-fit packing of tokenized documents into training sequences.

A sequence has three capacities: tokens, documents and attention cost (the
sum of squared lengths, which is what attention within documents costs).
Pieces are placed longest first into the open sequence that they fit under
every capacity and leave with the smallest weighted residual norm; if none
fits, a new sequence is opened.

Pieces are dealt at random into lots of a bounded size and each lot is packed
on its own, so no task or group grows with the corpus.  What a lot wastes is
its last few sequences, a fraction that depends on the lot size alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.storage import stored
from jobmart.llm.tokens import encoder

LOT_PIECES = 20_000
# Tokens decide where a piece goes; the other capacities break near ties.
WEIGHTS = (1.0, 0.02, 0.02)


@dataclass(frozen=True)
class Capacities:
    """What a sequence holds at most; None leaves a capacity to the others."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.float64
        )


def token_pieces(
    documents: DataFrame,
    vocabulary: str,
    piece_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, piece, start, length, ids): every document's tokens and ``end_id``.

    A document of at most ``piece_tokens`` is one piece.  A longer one is cut
    into pieces of exactly that size, only its first piece may be shorter.
    ``ids`` holds little-endian unsigned 32-bit numbers.  A null text counts
    as empty and is a piece of one end id.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder(vocabulary).ids
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = np.concatenate([ids_of(text or ""), end])
                start, stop = 0, len(ids) % piece_tokens or piece_tokens
                piece = 0
                while start < len(ids):
                    rows.append((doc, piece, start, stop - start, ids[start:stop].tobytes()))
                    piece, start, stop = piece + 1, stop, stop + piece_tokens
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = texts.mapInPandas(encode, f"id {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, capacities: Capacities, weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece.  A piece's demand is its length, one
    document and its squared length."""
    limits = capacities.limits()
    demands = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2]) / limits[:, None]
    if len(lengths) and demands.max() > 1:
        raise ValueError("a piece exceeds the capacities of an empty sequence")
    scale = np.asarray(weights, np.float64)[:, None]
    bins = np.empty(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    room = np.empty((3, len(lengths) + 1))
    names = np.empty(len(lengths) + 1, np.int64)
    filled = np.zeros(len(lengths) + 1, np.int64)
    n_open = n_bins = 0
    slack = 1e-12
    order = np.argsort(-lengths, kind="stable")
    smallest = demands[:, order[-1]] if len(lengths) else None
    for i in order:
        need = demands[:, i]
        left = room[:, :n_open] - need[:, None]
        fits = np.flatnonzero((left >= -slack).all(axis=0))
        if len(fits):
            at = fits[np.argmin(((left[:, fits] * scale) ** 2).sum(axis=0))]
        else:
            at, n_open = n_open, n_open + 1
            room[:, at], names[at] = 1.0, n_bins
            n_bins += 1
        room[:, at] -= need
        bins[i], offsets[i] = names[at], filled[names[at]]
        filled[names[at]] += lengths[i]
        if (room[:, at] < smallest - slack).any():  # nothing left to place fits here
            n_open -= 1
            room[:, at], names[at] = room[:, n_open], names[n_open]
    return bins, offsets


def pack(
    pieces: DataFrame,
    capacities: Capacities = Capacities(),
    length_col: str = "length",
    weights: tuple[float, float, float] = WEIGHTS,
    lot_pieces: int = LOT_PIECES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of every piece.

    All columns of ``pieces`` are kept.  Sequences are gapless from offset 0
    and hold no more than ``capacities``; a piece that is too large for an
    empty sequence is an error.  Lengths must be positive.
    """
    pieces = stored(pieces, "pieces")
    lots = max(1, -(-pieces.count() // lot_pieces))
    columns = pieces.columns

    def pack_lot(lot: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(lot[length_col].to_numpy(np.int64), capacities, weights)
        placed = lot[columns].copy()
        placed["sequence_id"] = bins + (int(lot["_lot"].iloc[0]) << 32)
        placed["offset"] = offsets
        return placed

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_lot", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(lots)))
    return dealt.groupBy("_lot").applyInPandas(pack_lot, f"{schema}, sequence_id long, offset long")
