"""Compressed bitmaps recording which documents contain a token id pair, and how often.

A *block* has up to ``DOCUMENTS_PER_BLOCK`` documents, each assigned a *slot*. A pair's bitmap is a
bit-sliced index with one bit per slot in each *plane*: plane ``k`` stores bit ``k`` of the pair's
link count in that document (O'Neil and Quass, "Improved query performance with variant indexes",
1997). Only non-zero bytes are stored, each with its offset.

Within a task, each such byte is packed into an integer *cell* with these fields, most significant
first: the two ids, the plane, the byte offset within the plane, and the byte's eight bits.
"""

import numpy as np
import pyarrow as pa

from rollcall.llm.arrays import pack_binary, find_run_offsets, unpack_binary, whole

ID_BITS = 20
_PLANE_BITS = 5
_BYTE_OFFSET_BITS = 10

DOCUMENTS_PER_BLOCK = 8 << _BYTE_OFFSET_BITS

BITMAP_SCHEMA = "struct<places: binary, bits: binary>"

_PLANE_SHIFT = 8 + _BYTE_OFFSET_BITS
_PAIR_SHIFT = _PLANE_SHIFT + _PLANE_BITS


def or_merge_cells(cells: np.ndarray) -> np.ndarray:
    """Sort cells and merge those for the same byte of the same bitmap with a bitwise OR."""
    cells = np.sort(cells)
    return np.bitwise_or.reduceat(cells, find_run_offsets(cells >> 8)[:-1])


def encode_link_cells(pairs: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Encode all links of a set of documents as bit-plane cells, given each link's pair and slot."""
    links = np.sort(pairs * DOCUMENTS_PER_BLOCK + slots)
    offsets = find_run_offsets(links)
    (pairs, slots), counts = np.divmod(
        links[offsets[:-1]], DOCUMENTS_PER_BLOCK
    ), np.diff(offsets)
    cells = pairs << _PAIR_SHIFT | slots >> 3 << 8 | 1 << (slots & 7)
    planes = range(int(counts.max(initial=1)).bit_length())
    cells_by_plane = [
        cells[counts >> plane & 1 == 1] | plane << _PLANE_SHIFT for plane in planes
    ]
    return or_merge_cells(np.concatenate(cells_by_plane))


def _build_bitmaps(cells: np.ndarray) -> pa.Array:
    offsets = find_run_offsets(cells >> _PAIR_SHIFT)
    positions = (cells % (1 << _PAIR_SHIFT) >> 8).astype("<u2")
    bits = cells.astype(np.uint8)
    columns = pack_binary(positions, offsets), pack_binary(bits, offsets)
    return pa.StructArray.from_arrays(columns, ["places", "bits"])


def build_postings(cells: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """Build each pair's ``planes`` and their union, ``documents``, from a block's merged cells."""
    pairs = cells[find_run_offsets(cells >> _PAIR_SHIFT)[:-1]] >> _PAIR_SHIFT
    a_ids, b_ids = np.divmod(pairs, 1 << ID_BITS)
    union_cells = or_merge_cells(cells & ~((1 << _PAIR_SHIFT) - (1 << _PLANE_SHIFT)))
    return {
        "a_id": a_ids.astype(np.int32),
        "b_id": b_ids.astype(np.int32),
        "documents": _build_bitmaps(union_cells),
        "planes": _build_bitmaps(cells),
    }


def sum_link_weights(planes: pa.ChunkedArray, weights: np.ndarray) -> np.ndarray:
    """Sum the pair weights over the links of each slot in a block, using integer arithmetic."""
    positions, offsets = unpack_binary(whole(planes).field("places"), np.dtype("<u2"))
    bits = unpack_binary(whole(planes).field("bits"), np.uint8)[0]
    plane, byte_offset = np.divmod(positions.astype(np.int64), 1 << _BYTE_OFFSET_BITS)
    # Pre-aggregate by byte offset and value so that fewer bytes have to be unpacked.
    totals = np.zeros(256 << _BYTE_OFFSET_BITS, np.int64)
    np.add.at(
        totals, byte_offset << 8 | bits, np.repeat(weights, np.diff(offsets)) << plane
    )
    bit_table = np.arange(256)[:, None] >> np.arange(8) & 1
    return (totals.reshape(-1, 256) @ bit_table).ravel()
