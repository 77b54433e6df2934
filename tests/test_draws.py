import numpy as np
import pytest

from tillsight.models.passes import is_sampled, uniform_draws

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 5_000)


@pytest.mark.parametrize("draw_no", [0, 2**32 - 1])
def test_samples_exactly_the_rows_with_draw_below_fraction(draw_no):
    draws = uniform_draws(KEYS, draw_no)
    for fraction in (
        0.0,
        0.6,
        1.0,
        *draws[:20].tolist(),
        *np.nextafter(draws[:20], 1).tolist(),
    ):
        np.testing.assert_array_equal(
            is_sampled(KEYS, draw_no, fraction), draws < fraction
        )


def test_first_draw_for_key_zero_matches_splitmix64():
    assert (
        uniform_draws(np.zeros(1, np.int64), 0)[0]
        == ((0xE220A8397B1DCDAF >> 12) + 0.5) / 2**52
    )
