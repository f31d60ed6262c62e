"""Check that the alignment model stores one probability per base rather than the full band."""

import tracemalloc

import numpy as np

from readloom.functions.misalignment import _match_posteriors


def test_long_read_batch_has_bounded_memory_and_matches_unbatched_results():
    rng = np.random.default_rng(1)
    emission = np.where(rng.random((400, 15, 600)) < 0.25, 1, 1e-10)
    lengths = rng.integers(1, 401, 600)
    columns = np.full((400, 600), 7)
    tracemalloc.start()
    batched = _match_posteriors(emission, lengths, columns)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < emission.nbytes / 4
    assert ((batched >= 0) & (batched < 1 + 1e-12)).all()
    for index, length in enumerate(lengths[:5]):
        unbatched = _match_posteriors(
            emission[:length, :, [index]], lengths[[index]], columns[:length, [index]]
        )
        np.testing.assert_allclose(batched[:length, index], unbatched[:, 0], rtol=1e-11)
