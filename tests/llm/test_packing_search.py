"""The packing search against the fewest sequences that trying all packings finds."""

import numpy as np

from daybook.llm.packing import least_sequences, pack


def fewest(lengths: list[int], size: int) -> int:
    """By trying every packing."""
    def go(rest: list[int], rooms: tuple[int, ...]) -> int:
        if not rest:
            return len(rooms)
        ways = {tuple(sorted(rooms[:k] + (r - rest[0],) + rooms[k + 1:])) for k, r in enumerate(rooms) if r >= rest[0]}
        ways.add(tuple(sorted(rooms + (size - rest[0],))))
        return min(go(rest[1:], way) for way in ways)

    return go(sorted(lengths, reverse=True), ())


def test_search_finds_the_fewest_sequences():
    rng = np.random.default_rng(1)
    for _ in range(150):
        lengths = rng.integers(1, 20, rng.integers(1, 8))
        places = pack(lengths, 20)
        assert np.bincount(places, weights=lengths).max() <= 20
        assert least_sequences(lengths, 20) <= fewest(lengths.tolist(), 20) == len(set(places))


def test_search_reaches_the_bound_on_many_documents():
    lengths = np.clip(np.random.default_rng(2).lognormal(5.3, 0.8, 5000).astype(int), 1, 1023)
    places = pack(lengths, 1024)
    assert np.bincount(places, weights=lengths).max() <= 1024
    assert len(set(places)) <= least_sequences(lengths, 1024) + 1
