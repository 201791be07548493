"""A static range asymmetric numeral system (rANS) for token IDs.

All blocks of a frame share one frequency table. Each block is coded by LANES
interleaved states of its own, so any block can be decoded alone; its entry in
the frame's index, the final states, the place of its words and a checksum, is
the checkpoint to start from. Here all blocks of a frame go through one loop.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE = 18
LANES = 128
BLOCK = 65536
LOW = np.uint64(1 << 32)
HEAD = struct.Struct("<4sIQI")
MAGIC = b"TOK1"


def _shares(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2 ** SCALE, at least 1 for each ID that occurs."""
    share = np.maximum(1, counts * (1 << SCALE) // max(1, counts.sum())) * (counts > 0)
    spare = (1 << SCALE) - share.sum()
    if spare >= 0:
        share[share.argmax()] += spare
        return share
    order = np.argsort(-share)
    for at in order:  # rare IDs were rounded up at the cost of the frequent ones
        cut = min(share[at] - 1, -spare)
        share[at], spare = share[at] - cut, spare + cut
        if not spare:
            break
    return share


def encode(ids: np.ndarray) -> bytes:
    """A frame with these IDs (0 or more, below some millions, up to 2 ** SCALE different ones)."""
    ids = np.asarray(ids, np.int64)
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    rank = np.zeros(len(counts), np.int32)
    rank[known] = np.arange(len(known))
    symbol = rank[ids]
    if len(known) > 1 << SCALE:
        raise ValueError(f"a frame holds at most {1 << SCALE} different IDs")
    share = _shares(counts[known]) if len(ids) else np.zeros(0, np.int64)
    begin = np.cumsum(share) - share
    blocks = -(-len(ids) // BLOCK)
    steps = -(-min(len(ids), BLOCK) // LANES)
    full = np.zeros(blocks * BLOCK, np.int32)
    full[:len(ids)] = symbol
    # Padding repeats an ID of the table and is cut off by the frame's length.
    symbols = full.reshape(blocks, BLOCK)[:, :steps * LANES].reshape(blocks, steps, LANES)
    state = np.full((blocks, LANES), LOW, np.uint64)
    words, sent = np.zeros((steps, blocks, LANES), np.uint32), np.zeros((steps, blocks, LANES), bool)
    f_of, c_of = share.astype(np.uint64), begin.astype(np.uint64)
    for t in range(steps - 1, -1, -1):
        f, c = f_of[symbols[:, t]], c_of[symbols[:, t]]
        over = (state >> np.uint64(64 - SCALE)) >= f
        words[t], sent[t] = state.astype(np.uint32), over
        state = np.where(over, state >> np.uint64(32), state)
        whole = state // f
        state = (whole << np.uint64(SCALE)) + (state - whole * f) + c
    streams = [words[:, b][sent[:, b]] for b in range(blocks)]
    sizes = np.array([len(s) for s in streams], np.uint32)
    sums = np.array([zlib.crc32(ids[b * BLOCK:(b + 1) * BLOCK].astype("<u4")) for b in range(blocks)], np.uint32)
    table = zlib.compress(np.concatenate([np.diff(known, prepend=0), share]).astype("<u4").tobytes(), 1)
    return b"".join([HEAD.pack(MAGIC, len(known), len(ids), len(table)), table, sizes.astype("<u4").tobytes(),
                     sums.astype("<u4").tobytes(), state.astype("<u8").tobytes(),
                     *(s.astype("<u4").tobytes() for s in streams)])


def decode(frame: bytes, only: int | None = None) -> np.ndarray:
    """The IDs of a frame, or of one of its blocks. Raises ValueError if a checksum fails."""
    magic, n_known, n, table_size = HEAD.unpack_from(frame)
    if magic != MAGIC:
        raise ValueError("not a token frame")
    at = HEAD.size
    table = np.frombuffer(zlib.decompress(frame[at:at + table_size]), "<u4").astype(np.int64)
    known, share = np.cumsum(table[:n_known]), table[n_known:]
    blocks, steps, at = -(-n // BLOCK), -(-min(n, BLOCK) // LANES), at + table_size
    sizes = np.frombuffer(frame, "<u4", blocks, at).astype(np.int64)
    sums = np.frombuffer(frame, "<u4", blocks, at + 4 * blocks)
    state = np.frombuffer(frame, "<u8", blocks * LANES, at + 8 * blocks).reshape(blocks, LANES).astype(np.uint64)
    words = np.frombuffer(frame, "<u4", sizes.sum(), at + 8 * blocks + 8 * blocks * LANES)
    place = np.cumsum(sizes) - sizes
    chosen = range(blocks) if only is None else [only]
    state, place = state[chosen], place[chosen]
    slots = np.repeat(np.arange(n_known), share)
    f_of, c_of = share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64)
    out = np.zeros((len(chosen), steps, LANES), np.int64)
    words = np.append(words, np.uint32(0)).astype(np.uint64)
    for t in range(steps):
        slot = state & np.uint64((1 << SCALE) - 1)
        symbol = slots[slot]
        out[:, t] = symbol
        state = f_of[symbol] * (state >> np.uint64(SCALE)) + slot - c_of[symbol]
        need = state < LOW
        nth = np.cumsum(need, axis=1)
        state = np.where(need, state << np.uint64(32) | words[np.minimum(place[:, None] + nth - 1, len(words) - 1)], state)
        place = place + nth[:, -1]
    ids = []
    for row, b in zip(out, chosen):
        part = known[row.reshape(-1)[:min(BLOCK, n - b * BLOCK)]]
        if zlib.crc32(part.astype("<u4")) != sums[b]:
            raise ValueError(f"block {b} is damaged")
        ids.append(part)
    return np.concatenate(ids) if ids else np.zeros(0, np.int64)
