"""Recommendations: the rules on small made-up sales, and hits among held-out purchases."""

from collections import defaultdict
from dataclasses import replace

import pytest

from ledgerlake.plans.recommendations import recommend
from test_reports import d, line, star_of


def test_new_titles_only_without_gaps_and_learned_from_what_follows(spark):
    # Made-up buyers: A is always followed by B, though C and D sell better.
    fact = [line(i, i, i, p, 1, d(2025, p, 1), 1) for i in range(1, 41) for p in (1, 2)]
    fact += [line(i, i, i, p, 1, d(2025, p, 1), 1) for i in range(100, 160) for p in (3, 5)]
    fact += [line(1, 1, 500, 1, 1, None, 1), line(1, 1, 500, 1, 1, None, 1), line(1, 1, None, 1, 1, None, 1), line(1, 1, 501, 4, 1, None, 1)]
    products = [(1, "A", "c", 1.0), (1, "A", "c", 2.0), (2, "B", "c", 1.0), (3, "C", "c", 1.0), (4, None, "c", 1.0), (5, "D", "c", 1.0), (6, "never sold", "c", 1.0)]
    found = defaultdict(list)
    for r in sorted(recommend(star_of(spark, fact, products=products)).collect()):
        found[r.customer_id].append((r.rank, r.product))
    assert found[500] == [(1, "B"), (2, "C"), (3, "D")]
    assert found[1] == [(1, "C"), (2, "D")]
    assert found[100] == [(1, "A"), (2, "B")]
    assert set(found) == {*range(1, 41), *range(100, 160), 500}
    assert recommend(star_of(spark, [])).count() == 0
