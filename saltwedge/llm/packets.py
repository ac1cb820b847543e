"""Shuffle large numbers of small integer records between shards as compressed packets instead of individual rows.

Each record is a column of a matrix. Its destination shard is its first field modulo the number of shards.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from saltwedge.llm.word_arrays import find_run_starts

PACKET_SCHEMA = "shard bigint, records binary, notes binary"
# Maximum destinations per shard in one hop. With more, packets would hold too few records to compress well.
MAX_FAN_OUT = 8192


@dataclass(frozen=True)
class ShardRouter:
    """Multi-hop shuffle router. Shard ids have ``hops`` digits in base ``fan_out``, and each hop resolves one digit."""

    fan_out: int
    hops: int

    @classmethod
    def between(cls, min_shards: int) -> Self:
        """Create a router for at least ``min_shards`` shards, with as few hops as possible."""
        hops = max(1, math.ceil(math.log(min_shards, MAX_FAN_OUT)))
        return cls(math.ceil(min_shards ** (1 / hops)), hops)

    @property
    def shards(self) -> int:
        """The total number of shards."""
        return self.fan_out**self.hops

    def pack(
        self, sender: int, records: Sequence[np.ndarray], hop: int = 0
    ) -> pa.Table:
        """Pack records into one ``PACKET_SCHEMA`` row per next-hop shard. Slowly varying fields compress very well."""
        stride = self.fan_out**hop
        compressor = zstandard.ZstdCompressor(level=1)
        digits = (records[0] // stride % self.fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        starts = find_run_starts(digits[order])
        next_shards = (
            sender
            + (digits[order[starts]].astype(np.int64) - sender // stride % self.fan_out)
            * stride
        )
        groups = (
            np.array([field.take(indices) for field in records])
            for indices in np.split(order, starts)[1:]
        )
        payloads = [_compress(group, compressor) for group in groups]
        return _build_packet_table(next_shards, payloads, [None] * len(payloads))

    def deliver(self, packets: DataFrame, fields: int) -> DataFrame:
        """Forward packets through the remaining hops until every record reaches its destination ``shard``."""

        def run_hop(packets: DataFrame, hop: int) -> DataFrame:
            def forward(key: tuple[pa.Scalar, ...], incoming: pa.Table) -> pa.Table:
                return with_local_state(
                    self.pack(key[0].as_py(), unpack(incoming["records"], fields), hop),
                    incoming,
                )

            return packets.groupBy("shard").applyInArrow(forward, PACKET_SCHEMA)

        for hop in range(1, self.hops):
            packets = run_hop(packets, hop)
        return packets


def local_state_packet(shard: int, records: np.ndarray) -> pa.Table:
    """Build a packet that stores shard-local state in ``notes`` for a later step."""
    return _build_packet_table(
        [shard],
        [None],
        [_compress(records, zstandard.ZstdCompressor()) if records.size else None],
    )


def with_local_state(outgoing: pa.Table, incoming: pa.Table) -> pa.Table:
    """Append the local state packets from ``incoming`` to ``outgoing``."""
    return pa.concat_tables(
        [outgoing, incoming.filter(incoming["notes"].is_valid()).cast(outgoing.schema)]
    )


def unpack(payloads: pa.ChunkedArray, fields: int) -> np.ndarray:
    """Decode a ``records`` or ``notes`` column into a matrix with ``fields`` rows and one column per record."""
    decompressor = zstandard.ZstdDecompressor()
    frames = payloads.drop_null().to_pylist()
    offsets = np.cumsum(
        [0, *(zstandard.frame_content_size(frame) // (8 * fields) for frame in frames)]
    )
    records = np.empty((fields, offsets[-1]), np.int64)
    for frame, (start, end) in zip(frames, pairwise(offsets)):
        planes = np.frombuffer(decompressor.decompress(frame), np.uint8).reshape(
            fields, 8, -1
        )
        deltas = np.stack([planes[:, byte] for byte in range(8)], axis=2).view("<i8")[
            :, :, 0
        ]
        deltas.cumsum(axis=1, out=records[:, start:end])
    return records


def _build_packet_table(
    shards: Sequence[int], records: list[bytes | None], notes: list[bytes | None]
) -> pa.Table:
    return pa.table(
        {
            "shard": shards,
            "records": pa.array(records, pa.binary()),
            "notes": pa.array(notes, pa.binary()),
        }
    )


def _compress(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode and byte-shuffle the records, then compress them, flushing a block after each field."""
    deltas = np.ascontiguousarray(np.diff(records, axis=1, prepend=0), "<i8")
    planes = (
        deltas.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1).copy()
    )
    stream = compressor.compressobj(deltas.nbytes)
    blocks = [
        stream.compress(field.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for field in planes
    ]
    return b"".join([*blocks, stream.flush()])
