import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm.suffix_array import common_prefixes, suffix_array

repetitive = st.lists(st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff", b"abcabc"]), min_size=1, max_size=30)


@settings(max_examples=300, deadline=None)
@given(repetitive.map(b"".join))
def test_suffixes_are_sorted_and_prefixes_counted(data):
    text = np.frombuffer(data, dtype=np.uint8)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    shared = common_prefixes(text, order, 12)
    for before, after in zip(order[:-1], order[1:], strict=True):
        pairs = zip(data[before:], data[after:], strict=False)
        equal = next((i for i, (x, y) in enumerate(pairs) if x != y), min(len(data) - before, len(data) - after))
        assert shared[after] == min(equal, 12)
