import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexiloom.llm.induced_sort import sort_suffixes
from lexiloom.llm.spill import (
    SpillQueue,
    SpillSpace,
    SpillableArray,
    make_keyed_records,
)
from tests.llm.corpus import generate_random_text

BYTE_RUNS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab", b"aab"]), st.integers(1, 12)
    ),
    max_size=40,
)


@pytest.fixture(scope="module")
def spill_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


def naive_suffix_sort(data, max_lcp):
    suffix_array = sorted(range(len(data)), key=lambda pos: data[pos:], reverse=True)
    prefixes = [data[pos : pos + max_lcp] for pos in suffix_array]
    return [
        (pos, len(os.path.commonprefix(pair)))
        for pos, pair in zip(suffix_array, zip([b"", *prefixes], prefixes))
    ]


@given(
    runs=BYTE_RUNS_STRATEGY,
    cap=st.sampled_from([1, 6, 400]),
    memory=st.sampled_from([0, 1 << 20]),
    block=st.sampled_from([8, 512]),
)
@settings(max_examples=120, deadline=None, derandomize=True)
def test_suffix_array_and_lcp_match_naive_sort(spill_dir, runs, cap, memory, block):
    data = b"".join(pattern * repeats for pattern, repeats in runs)
    with SpillSpace(spill_dir, memory, block) as space:
        blocks = sort_suffixes(
            SpillableArray(space, np.uint8, [np.frombuffer(data, np.uint8)]), cap
        )
        assert [row for block in blocks for row in block.tolist()] == naive_suffix_sort(
            data, cap
        )


def test_sorts_text_exceeding_memory_budget_in_bounded_memory(tmp_path):
    data = (generate_random_text(random.Random(0), 25_000, "abcd") * 2).encode()
    positions = np.zeros(len(data), int)
    lcp = np.zeros(len(data), int)
    offset = 0
    tracemalloc.start()
    with SpillSpace(str(tmp_path), memory_bytes=1 << 16, block_rows=2048) as space:
        for block in sort_suffixes(
            SpillableArray(space, np.uint8, [np.frombuffer(data, np.uint8)]), 50
        ):
            (
                positions[offset : offset + len(block)],
                lcp[offset : offset + len(block)],
            ) = (block["position"], block["common"])
            offset += len(block)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < space.spilled_bytes / 10 and not os.listdir(tmp_path)
    assert sorted(positions) == list(range(len(data)))
    for rank in random.Random(0).sample(range(1, len(data)), 2000):
        larger = data[positions[rank - 1] :]
        smaller = data[positions[rank] :]
        assert larger > smaller and lcp[rank] == len(
            os.path.commonprefix([larger[:50], smaller[:50]])
        )


@pytest.mark.parametrize("memory", [0, 1 << 24])
def test_spill_queue_merges_many_runs_in_key_order(tmp_path, memory):
    keys = np.random.default_rng(0).integers(-500, 500, (200, 150))
    with SpillSpace(str(tmp_path), memory, block_rows=16) as space:
        queue = SpillQueue(space)
        for batch in keys:
            queue.push(make_keyed_records(batch, twice=2 * batch))
        drained = np.concatenate(list(queue.drain()))
        assert space.free_bytes == memory
    assert drained.tolist() == [(key, 2 * key) for key in sorted(keys.flat)]
