"""Merging sorted, front-coded runs of strings without comparing known prefixes again.

A sorted run is stored front-coded: each string as the length of the prefix it shares with
the one before, and the rest. Merging keeps those lengths. All contenders of a loser tree
know how much they share with the string that was put out last, and the one that shares
more is the smaller. Only at equal lengths are characters compared, from there on.
"""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix; the first ``known`` bytes are known to be equal."""
    end = min(len(a), len(b))
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared prefix lengths, lengths of the rests (both below 256), and the rests joined."""
    shared, rests, last = bytearray(), [], b""
    for s in strings:
        same = len(s) if s == last else common_prefix(last, s)
        shared.append(same)
        rests.append(s[same:])
        last = s
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def decode_run(shared: bytes, lengths: bytes, rests: bytes) -> Iterator[tuple[bytes, int]]:
    """The strings of a run, each with the length it shares with the one before."""
    last, at = b"", 0
    for same, length in zip(shared, lengths):
        last = last[:same] + rests[at : at + length]
        at += length
        yield last, same


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[bytes, int, int]]:
    """All strings of sorted runs in order, as ``(string, shared, run)``.

    ``shared`` is the length of the prefix shared with the string put out before. Equal
    strings come in any order of their runs.
    """
    width = 1
    while width < len(runs):
        width *= 2
    # A contender is (string, shared with the last one put out, run); None has ended.
    heads = [(*first, i) if (first := next(run, None)) else None for i, run in enumerate(runs)]
    heads = [h and (h[0], 0, h[2]) for h in heads] + [None] * (width - len(heads))
    losers: list = [None] * width

    def play(a: tuple | None, b: tuple | None) -> tuple:
        """The winner and the loser; the loser then shares its length with the winner."""
        if a is None or b is None:
            return (a, b) if b is None else (b, a)
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        x, y, known = a[0], b[0], a[1]
        same = len(x) if x == y else common_prefix(x, y, known)
        if x[same : same + 1] <= y[same : same + 1]:
            return a, (y, same, b[2])
        return b, (x, same, a[2])

    level = heads
    while len(level) > 1:
        played = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[len(played) : 2 * len(played)] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    winner = level[0]
    while winner is not None:
        yield winner
        run = winner[2]
        following = next(runs[run], None)
        winner = (*following, run) if following else None
        node = (run + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
