"""Test org unit scope resolution and hierarchy traversal."""

import pytest

from duebell.operators import orgs
from tests.library import BRANCH, NORTH, SYSTEM, Library
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def org_unit(spark):
    return Library().tables(spark).org_unit


def test_resolve_scope_ignores_case_and_whitespace_and_deduplicates_units(org_unit):
    assert orgs.resolve_scope(org_unit, " nor th, sys,nope,").key == "10,2,3"
    assert (
        orgs.resolve_scope(org_unit, "NORTH,br", include_descendants=False).key
        == "10,2"
    )


@pytest.mark.parametrize("names", ["nope", ",", "north') OR ('a' = 'a"])
def test_resolve_scope_raises_when_no_names_match(org_unit, names):
    with pytest.raises(orgs.EmptyScopeError):
        orgs.resolve_scope(org_unit, names)


def test_large_scope_falls_back_to_join(org_unit, monkeypatch):
    scope = orgs.resolve_scope(org_unit, "north")
    in_list_result = to_sorted_tuples(org_unit.select("id", scope.contains("id")))
    monkeypatch.setattr(orgs, "MAX_LISTED_UNITS", 1)
    assert (
        to_sorted_tuples(org_unit.select("id", scope.contains("id"))) == in_list_result
    )
    assert to_sorted_tuples(
        orgs.filter_by_org_scope(org_unit, "id", scope).select("id")
    ) == [(NORTH,), (SYSTEM,), (BRANCH,)]


def test_descendants_traverses_cyclic_hierarchy_without_depth_limit(spark):
    parent_by_unit = {unit: unit + 1 for unit in range(149)} | {149: 70}
    expected = []
    for unit in parent_by_unit:
        path = [unit]
        while parent_by_unit[path[-1]] not in path:
            path.append(parent_by_unit[path[-1]])
        expected += [(root, unit, distance) for distance, root in enumerate(path)]
    units_df = spark.range(150).selectExpr(
        "id", "if(id = 149, 70, id + 1) AS parent_ou"
    )
    assert to_sorted_tuples(orgs.descendants(units_df)) == sorted(expected)
