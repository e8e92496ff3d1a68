"""Packet encoding of word k-mers at about five bytes each, since a corpus has one k-mer per word.

A packet holds the k-mers from one text block that hash to one bucket: their 32-bit fingerprints and
their delta-encoded word positions within the block. A k-mer's global position in the corpus is
`block * BLOCK_SPAN + position`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftledger.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    from_binary,
    decode_varints,
    to_binary,
    encode_varints,
)

PACKET_SCHEMA = "bucket int, block int, fingerprints binary, gaps binary"
BLOCK_SPAN = 1 << 32


def encode_packets(
    block_id: int, hashes: np.ndarray, positions: np.ndarray, num_buckets: int
) -> pa.Table:
    """Encode k-mers, using each hash's high 32 bits for bucketing and low 32 as the fingerprint."""
    bucket_ids = ((hashes >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    # Stable sorts are fastest here: positions are mostly sorted, and bucket IDs have few bits.
    order = np.argsort(positions, kind="stable")
    order = order[np.argsort(bucket_ids[order], kind="stable")]
    bucket_ids = bucket_ids[order]
    positions = positions[order]
    starts, sizes = find_equal_runs(bucket_ids)
    gaps = np.diff(positions, prepend=0)
    gaps[starts] = positions[starts]
    encoded_gaps, byte_offsets = encode_varints(gaps)
    return pa.table(
        {
            "bucket": bucket_ids[starts].astype(np.int32),
            "block": np.full(len(starts), block_id, np.int32),
            "fingerprints": to_binary(
                hashes.astype("<u4")[order], sizes_to_offsets(sizes)
            ),
            "gaps": to_binary(encoded_gaps, byte_offsets[sizes_to_offsets(sizes)]),
        }
    )


def decode_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode one bucket's fingerprints and global positions, sorted by fingerprint, then position."""
    (batch,) = packets.sort_by("block").combine_chunks().to_batches()
    sizes = pc.binary_length(batch["fingerprints"]).to_numpy() // 4
    cumulative_gaps = sizes_to_offsets(decode_varints(from_binary(batch["gaps"], "u1")))
    block_offsets = batch["block"].to_numpy().astype(np.int64) * BLOCK_SPAN
    global_positions = cumulative_gaps[1:] + np.repeat(
        block_offsets - cumulative_gaps[sizes_to_offsets(sizes)[:-1]], sizes
    )
    fingerprints = from_binary(batch["fingerprints"], "<i4").astype(np.int64)
    sorted_keys = np.sort(fingerprints << 32 | np.arange(len(fingerprints)))
    return (sorted_keys >> 32).astype(np.int32), global_positions[
        sorted_keys & 0xFFFFFFFF
    ]
