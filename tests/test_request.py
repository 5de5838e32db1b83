"""Tests for up-front validation of run parameters and the date window derived from them."""

from __future__ import annotations

from datetime import date

import pytest

from fleetlake.plans.request import (
    FULL_REFRESH,
    INCREMENTAL,
    RELOAD,
    InvalidRequest,
    RunRequest,
)
from fleetlake.window import ALL_DAYS, DateWindow


def march_date(day: int) -> date:
    return date(2024, 3, day)


@pytest.mark.parametrize(
    ("wrong", "named"),
    [
        ({"mode": "Reload"}, "mode"),
        ({"reload_from": None}, "reload_from"),
        ({"reload_to": "2024-02-30"}, "reload_to"),
        ({"reload_to": "20240305"}, "reload_to"),
        ({"drop_tables": "false"}, "drop_tables"),
        ({"last_step": "marts"}, "step"),
    ],
)
def test_rejects_invalid_parameters(wrong, named):
    valid_params = {
        "mode": RELOAD,
        "run_date": "2024-03-20",
        "reload_from": "2024-03-01",
        "reload_to": "2024-03-02",
    }
    with pytest.raises(InvalidRequest, match=named):
        RunRequest(**valid_params | wrong)


@pytest.mark.parametrize(
    ("asked", "last_loaded", "window"),
    [
        (RunRequest(FULL_REFRESH, march_date(20)), march_date(10), ALL_DAYS),
        (
            RunRequest(RELOAD, march_date(20), "2024-03-01", "2024-03-02"),
            march_date(10),
            DateWindow(march_date(1), march_date(2)),
        ),
        (
            RunRequest(INCREMENTAL, march_date(20)),
            march_date(10),
            DateWindow(march_date(11), march_date(19)),
        ),
        (
            RunRequest(INCREMENTAL, march_date(20)),
            None,
            DateWindow(march_date(19), march_date(19)),
        ),
        (
            RunRequest(INCREMENTAL, march_date(20), drop_tables=True),
            march_date(10),
            DateWindow(march_date(19), march_date(19)),
        ),
    ],
)
def test_window_is_derived_from_run_mode(asked, last_loaded, window):
    assert asked.begin(lambda: last_loaded).window == window


def test_incremental_window_is_empty_when_fact_is_up_to_date():
    window = (
        RunRequest(INCREMENTAL, march_date(20)).begin(lambda: march_date(19)).window
    )
    assert (
        window.is_empty and window.widened(1).is_empty and march_date(19) not in window
    )


def test_widened_window_is_clamped_to_min_and_max_dates():
    assert DateWindow(date.min, date.max).widened(1) == DateWindow(date.min, date.max)
