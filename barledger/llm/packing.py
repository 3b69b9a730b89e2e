"""Pack documents into fixed-capacity sequences, splitting only those that exceed the capacity.

Uses best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024),
planned on the length histogram (Krell et al., "Efficient Sequence Packing", 2021). The plan
describes runs of sequences with the same layout, so its size depends on the capacity and not on
the number of documents.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
)

from barledger.llm.rows import broadcast_if_small, unwrap_row, wrap_row
from barledger.llm.tokens import ID_TYPE
from barledger.scaling.numbering import add_row_numbers

SEQUENCE_COLUMNS = ["sequence_id", "ids", "offsets"]


class SlotRange(NamedTuple):
    """Slot assignments for pieces of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences each receive ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class Run(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def split_into_pieces(
    docs: DataFrame, capacity: int = 2048, *, ids_column: str = "ids"
) -> DataFrame:
    """Split each document's token ids into rows with ``piece``, ``start`` and ``length``.

    A document of up to ``capacity`` ids is one piece. In a longer one, the first piece holds the
    remainder and the rest are full. Null or empty ids produce no rows.
    """
    itemsize = ID_TYPE.itemsize
    num_tokens = (octet_length(ids_column) / itemsize).cast("long")
    non_empty = wrap_row(docs, size=num_tokens).filter("size > 0")
    # Pieces are aligned to the end of the document, so the first start offset is zero or negative.
    starts = (
        f"sequence(pmod(size - 1, {capacity}) + 1 - {capacity}, size - 1, {capacity})"
    )
    pieces = non_empty.selectExpr("row", f"posexplode({starts}) AS (piece, edge)")
    start = greatest("edge", lit(0))
    length = pieces.edge + capacity - start
    ids = substring(col("row")[ids_column], start * itemsize + 1, length * itemsize)
    return unwrap_row(
        pieces, **{ids_column: ids}, piece=pieces.piece, start=start, length=length
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one.

    Each step fills a whole run of sequences, and each length adds at most two runs.
    """
    open_runs: list[Run] = []
    num_sequences = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit_idx = bisect_left(open_runs, (length,))
            if best_fit_idx < len(open_runs):
                run = open_runs.pop(best_fit_idx)
            else:
                run = Run(
                    capacity, num_sequences, -(-remaining // (capacity // length))
                )
                num_sequences += run.sequences
            per_seq = min(run.room // length, remaining)
            filled = min(run.sequences, remaining // per_seq)
            yield SlotRange(
                length,
                rank,
                rank + filled * per_seq,
                run.first,
                per_seq,
                capacity - run.room,
            )
            rank += filled * per_seq
            insort(open_runs, Run(run.room - per_seq * length, run.first, filled))
            if filled < run.sequences:
                insort(
                    open_runs, Run(run.room, run.first + filled, run.sequences - filled)
                )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    *,
    length_column: str = "length",
    order_by: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, leaving no gaps.

    Pieces of equal length are assigned slots in ``order_by`` order, nulls first. Ties and duplicate
    rows get separate slots. Pieces with a null or non-positive length get nulls, and any longer
    than ``capacity`` raise ``ValueError``. Empty input returns an empty result.
    """
    wrapped = wrap_row(
        pieces, length=col(length_column).cast("long"), turn=struct(*order_by)
    )
    ranked = add_row_numbers(wrapped.fillna({"length": 0}), "length", ["turn"])
    ranked = ranked.withColumn("rank", ranked.position - 1)
    by_length = ranked.filter("length > 0").groupBy(least("length", lit(capacity + 1)))
    histogram = dict(by_length.count().collect())
    if capacity + 1 in histogram:
        raise ValueError(f"{histogram[capacity + 1]} pieces are longer than {capacity}")

    schema = pa.schema(dict.fromkeys(SlotRange._fields, pa.int64()))
    plan = pa.Table.from_pylist(
        [s._asdict() for s in plan_best_fit(histogram, capacity)], schema
    )
    slots = pieces.sparkSession.createDataFrame(plan).withColumnRenamed(
        "length", "planned"
    )
    join_condition = expr("length = planned AND rank >= first_rank AND rank < end_rank")
    return unwrap_row(
        ranked.join(broadcast_if_small(slots), join_condition, "left"),
        sequence_id=expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        offset=expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame, *, ids_column: str = "ids") -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and the ``offsets`` of its pieces."""
    piece = struct("offset", col(ids_column).alias("ids"))
    pieces = sort_array(collect_list(piece)).alias("pieces")
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(pieces)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select("sequence_id", ids, "pieces.offset").toDF(*SEQUENCE_COLUMNS)
