"""Test base encoding and the alignment model's emission probabilities."""

import tracemalloc
from itertools import product

import numpy as np
import pytest

from readloom.functions.arrays import OTHER_BASE, base_codes
from readloom.functions.misalignment import _emission_probabilities


def test_bases_are_encoded_without_allocating_index_array():
    letters = np.tile(np.arange(256, dtype=np.uint8), (4000, 1)).T
    tracemalloc.start()
    codes = base_codes(letters)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 * letters.nbytes
    expected = [
        b"ACGTacgt".index(letter) % 4 if letter in b"ACGTacgt" else OTHER_BASE
        for letter in range(256)
    ]
    assert (codes.T == expected).all()
    assert base_codes(np.array([ord("c"), 256 + ord("c")], np.int32)).tolist() == [
        1,
        OTHER_BASE,
    ]


def test_emissions_depend_on_quality_unless_base_is_unknown():
    cases = list(product(range(OTHER_BASE + 1), range(33, 127), range(OTHER_BASE + 1)))
    read, qual, genome = np.array(cases, np.uint8).T[:, None]
    [[emissions]] = _emission_probabilities(
        read, qual, genome, np.ones(len(cases), int)
    )
    for (base, qual_code, ref_base), likelihood in zip(cases, emissions, strict=True):
        error_prob = min(0.75, 10 ** ((33 - qual_code) / 10))
        expected = (
            0.25
            if OTHER_BASE in (base, ref_base)
            else 1 - error_prob if base == ref_base else error_prob / 3
        )
        assert likelihood == pytest.approx(expected, rel=1e-12, abs=0)
