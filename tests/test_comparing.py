"""Tests that the shared assert_same_rows helper detects mismatches."""

import pytest

from tests.comparing import assert_same_rows

ROWS = [{"key": "a", "hours": 1.5}, {"key": None, "hours": 2.0}]


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows([ROWS[1], {"key": "a", "hours": 1.5 + 1e-13}], ROWS)


@pytest.mark.parametrize(
    "rows",
    [
        ROWS[:1],
        ROWS + ROWS[1:],
        [ROWS[0], {"key": "", "hours": 2.0}],
        [ROWS[0], {"key": None, "hours": 2.000001}],
        [ROWS[0], {"key": None, "hours": 2}],
        [ROWS[0], {"hours": 2.0, "key": None}],
    ],
)
def test_fails_on_data_or_schema_mismatch(rows):
    with pytest.raises(AssertionError):
        assert_same_rows(rows, ROWS)
