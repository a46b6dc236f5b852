"""Pack token pieces into as few training sequences as possible, without splitting any piece."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from pulsemill.llm.batches import sizes_to_offsets
from pulsemill.llm.columns import nest_row, unnest_row
from pulsemill.llm.packing_plan import Configuration, plan_sequences
from pulsemill.skew.ordered import Running, with_preceding_aggregates
from pulsemill.workspace import materialize

# monotonically_increasing_id() stores the partition id above a 33-bit row number. These right
# shifts bucket ids into ranges of 1,024 partitions, then ranges of at most 2**18 rows.
_SLICE_SHIFTS = (43, 18)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Only the ``length`` histogram is collected; :func:`plan_sequences` turns it into slots.
    Pieces are ranked within each length, in slices of bounded size, and the n-th piece of a
    length gets the n-th slot for that length. Pieces of equal length are interchangeable: input
    order determines their slots, but never affects the number of sequences.

    Duplicate rows are packed separately. A null or zero length uses no space and gets null in both
    new columns, which overwrite any existing columns of the same name. Empty input returns no rows.

    Raises:
        ValueError: If a piece is longer than ``capacity``.
    """
    length = when(col("length") > 0, col("length").cast("long")).otherwise(0)
    # Materialize the row ids so they are stable across reads and task retries.
    row_id = monotonically_increasing_id()
    materialized = materialize(
        nest_row(pieces, length.alias("length"), row_id.alias("serial"))
    )
    demand = _collect_length_histogram(materialized, capacity)
    slice_keys = [shiftright("serial", shift) for shift in _SLICE_SHIFTS]
    aggregates = {"before": Running(F.sum, lit(1).cast("long"))}
    ranked = with_preceding_aggregates(
        materialized, ["length"], ["serial"], slice_keys, aggregates
    )
    slot = _assign_slot(
        plan_sequences(demand), demand, col("length"), zeroifnull("before")
    )
    packed_pieces = ranked.withColumns(
        {name: slot[name] for name in ("sequence_id", "offset")}
    )
    return unnest_row(packed_pieces, "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.dropna(subset="sequence_id").groupBy("sequence_id")
    return sequences.agg(sorted_pieces.alias("pieces")).select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _collect_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    demand = np.zeros(capacity + 2, np.int64)
    counts = (
        pieces.filter("length > 0").groupBy(least("length", lit(capacity + 1))).count()
    )
    for length, count in counts.collect():
        demand[length] = count
    if demand[-1]:
        raise ValueError(
            f"{demand[-1]} pieces are longer than a sequence of {capacity} tokens."
        )
    return demand[:-1]


def _assign_slot(
    plan: Mapping[Configuration, int], demand: np.ndarray, length: Column, rank: Column
) -> Column:
    """Return a piece's slot, given its zero-based ``rank`` among pieces of the same ``length``."""
    # A run holds the slots for one length across all sequences of one configuration. The first
    # run is an empty sentinel for zero-length pieces.
    runs, first_sequence = [(0, 0, 0, 1, 0)], 0
    for configuration, count in sorted(plan.items()):
        offset = 0
        for size, copies in configuration:
            runs.append((size, first_sequence, offset, copies, copies * count))
            offset += size * copies
        first_sequence += count
    _, first_sequences, first_offsets, slots_per_sequence, slot_counts = np.array(
        sorted(runs)
    ).T
    run_starts = sizes_to_offsets(slot_counts)[:-1]
    length_starts = sizes_to_offsets(demand)

    def locate_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        sizes = lengths.to_numpy()
        slot = length_starts[sizes] + ranks.to_numpy()
        run = run_starts.searchsorted(slot, "right") - 1
        sequence_index, piece_index = np.divmod(
            slot - run_starts[run], slots_per_sequence[run]
        )
        slot_fields = [
            first_sequences[run] + sequence_index,
            first_offsets[run] + piece_index * sizes,
        ]
        null_mask = pa.array(sizes == 0)
        return pa.StructArray.from_arrays(
            slot_fields, ["sequence_id", "offset"], mask=null_mask
        )

    return arrow_udf(locate_slots, "sequence_id long, offset long")(length, rank)
