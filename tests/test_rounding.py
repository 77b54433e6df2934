import math
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.helpers import frame
from tillsight.functions.rounding import rounded_ratio

SMALL_CASES = [
    (Decimal(cents) / 100, count)
    for cents in range(0, 2_100, 7)
    for count in (1, 2, 3, 8, 40)
]
NEAR_HALF_CASES = [
    (Decimal(5 * 10**14) + Decimal(offset) / 100, 10**17) for offset in (-1, 0, 1)
]
LARGE_CASES = [(Decimal("9" * 24 + ".99"), 2)]


@pytest.mark.parametrize("places", [0, 1, 2, 3])
def test_rounded_ratio_matches_exact_fraction_rounding(spark, places):
    df = frame(
        spark,
        {"total": "decimal(38,2)", "n": "bigint"},
        [*SMALL_CASES, *NEAR_HALF_CASES, *LARGE_CASES, (Decimal(1), 0)],
    )
    ratios = [
        rounded_ratio("total", "n", places, half_even=use_half_even)
        for use_half_even in (False, True)
    ]
    for total, count, half_up, half_even in df.select("*", *ratios).collect():
        if count == 0:
            assert half_up is half_even is None
            continue
        scaled = Fraction(total) * 10**places / count
        assert Fraction(half_up) * 10**places == math.floor(scaled + Fraction(1, 2))
        assert Fraction(half_even) * 10**places == round(scaled)
