"""The table of known sequences in each worker of the compression model."""
import numpy as np

from shopfloor.llm.compression import Slots


def test_slots_find_known_keys_without_copying_them():
    keys, values = np.arange(0, 3000, 3), np.arange(1000) / 7
    slots = Slots(keys, values)
    found, known = slots.get(np.arange(3000))
    assert slots.keys is keys and slots.values is values
    assert known.sum() > 500 and not known[np.arange(3000) % 3 > 0].any()
    assert (found[known] == values[np.flatnonzero(known) // 3]).all()
    assert not Slots(keys[:0], values[:0]).get(keys)[1].any()
