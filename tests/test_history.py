"""Customer details over successive exports; the customers are made up for the test."""

import pytest

from ledgerlake.plans.history import CustomerHistory
from rawdata import raw_table


def customer(number, city, name="Ann Fox"):
    return (number, name, city, "2024-01-02", None)


def test_departures_returns_and_changes_make_new_rows(spark, scratch_dir):
    history = CustomerHistory(spark, f"{scratch_dir}/history")
    first = [customer("1", "Bern"), customer("1", "Bern "), customer("2", "Rome"), customer("3", None, None), customer(None, "x")]
    exports = {1: first, 2: [customer("1", "Bern"), customer("2", "Oslo")], 5: first, 6: []}
    for number, rows in exports.items():
        raw = raw_table(spark, "customers", rows)
        assert history.load(number, raw)
        before = sorted(history.read().collect(), key=str)
        assert not history.load(number, raw)
        assert sorted(history.read().collect(), key=str) == before
    found = sorted((r.customer_id, r.city, r.from_export, r.to_export, r.is_current) for r in history.read().collect())
    assert found == [
        (1, "Bern", 1, 5, False), (2, "Oslo", 2, 2, False), (2, "Rome", 1, 1, False), (2, "Rome", 5, 5, False),
        (3, "Unknown", 1, 1, False), (3, "Unknown", 5, 5, False),
    ]
    assert sorted(r.city for r in history.at(2).collect()) == ["Bern", "Oslo"]
    with pytest.raises(ValueError, match="older"):
        history.load(4, raw_table(spark, "customers", first))
