"""Traverse the org unit hierarchy and resolve each site's configured library names to a scope."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from duebell.functions.text import fold_case
from duebell.operators.joins import lookup_join
from duebell.session import checkpoint, materialize

PATH_GROWTH = 8
MAX_LISTED_UNITS = 10_000
SCOPE_SETTINGS = ["librarynames", "include_descendants"]


class EmptyScopeError(ValueError):
    """Raised when none of the configured names matches a library."""


@dataclass(frozen=True)
class Scope:
    """A set of libraries: ``units`` holds their ``id`` values, and ``key`` identifies the set in the run history."""

    units: DataFrame
    key: str

    def contains(self, column: str) -> Column:
        """Test whether ``column`` is in scope, using an IN list for predicate pushdown, or a join for large scopes."""
        if self.key.count(",") < MAX_LISTED_UNITS:
            return expr(f"{column} IN ({self.key})")
        return col(column).isin(self.units)


def filter_by_org_scope(rows: DataFrame, column: str, scope: Scope | None) -> DataFrame:
    """Return the rows whose library is in scope, or all rows if ``scope`` is None."""
    return rows if scope is None else rows.where(scope.contains(column))


def with_org_unit(
    rows: DataFrame, column: str, org_unit: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``shortname`` and ``library_name`` of the org unit referenced by ``column``."""
    return rows.join(
        org_unit.selectExpr(f"id AS {column}", "shortname", "name AS library_name"),
        column,
        how,
    )


def ancestor_paths(org_unit: DataFrame) -> DataFrame:
    """Return ``(id, path)``: each unit followed by its ancestors, stopping at a root, a missing parent or a cycle.

    Each pass extends the paths by a factor of ``PATH_GROWTH``, so one pass covers a typical consortium
    and there is no depth limit.
    """
    paths = org_unit.selectExpr("id", "array(id) AS path", "parent_ou AS next_id")
    while True:
        extensions = paths.selectExpr(
            "id AS next_id", "path AS further", "next_id AS after_further"
        )
        for _ in range(PATH_GROWTH - 1):
            paths = paths.join(extensions, "next_id", "left").selectExpr(
                "id",
                "array_union(path, coalesce(further, array())) AS path",
                "after_further AS next_id",
            )
        paths = paths.selectExpr(
            "id", "path", "if(array_contains(path, next_id), NULL, next_id) AS next_id"
        )
        observation = Observation()
        paths = checkpoint(
            paths.observe(observation, count("next_id").alias("unfinished"))
        )
        if not observation.get["unfinished"]:
            return paths.drop("next_id")


def descendants(org_unit: DataFrame) -> DataFrame:
    """Return the closure table ``(root, id, distance)``, pairing each unit with itself and all its descendants."""
    pairs = ancestor_paths(org_unit).selectExpr(
        "id", "posexplode(path) AS (distance, root)"
    )
    return pairs.select("root", "id", "distance")


def library_systems(org_unit: DataFrame, level: int = 2) -> DataFrame:
    """Return ``(org_id, system_id)`` for each system (a unit ``level`` levels below a root) and its descendants."""
    system_paths = ancestor_paths(org_unit).where(f"size(path) > {level}")
    units = system_paths.selectExpr(
        "id AS org_id", f"reverse(path)[{level}] AS system_id", "reverse(path)[0] AS id"
    )
    return materialize(
        units.join(org_unit.where("parent_ou IS NULL"), "id", "left_semi").drop("id"),
        "systems",
    )


def parse_library_names(names: Column | str) -> Column:
    """Parse a comma-separated list into distinct lowercase names, removing all whitespace and empty entries."""
    return array_remove(
        array_distinct(split(fold_case(regexp_replace(names, r"\s+", "")), ",")), ""
    )


def scope_key(ids: Column | str) -> Column:
    """Build a history key from an array of distinct unit ids: sorted as strings and comma-joined, null if empty."""
    id_strings = transform(ids, lambda unit_id: unit_id.cast("string"))
    return when(size(ids) > 0, array_join(sort_array(id_strings), ","))


def named_units(org_unit: DataFrame, names: str) -> DataFrame:
    """Return the ``id`` of each unit whose short name is in the comma-separated ``names``, ignoring case."""
    return org_unit.where(
        array_contains(parse_library_names(lit(names)), fold_case("shortname"))
    ).select("id")


def resolve_scope(
    org_unit: DataFrame, names: str, include_descendants: bool = True
) -> Scope:
    """Resolve comma-separated short names to a scope. Unknown names are ignored, but at least one must match."""
    units = named_units(org_unit, names)
    if include_descendants:
        units = (
            descendants(org_unit)
            .join(units.toDF("root"), "root", "left_semi")
            .select("id")
        )
    key = units.agg(collect_set("id").alias("ids")).select(scope_key("ids")).first()[0]
    if key is None:
        raise EmptyScopeError(f"no library has any of the short names {names!r}")
    return Scope(units, key)


def resolve_scopes(settings: DataFrame, org_unit: DataFrame) -> DataFrame:
    """Resolve every distinct ``(librarynames, include_descendants)`` in ``settings`` at once.

    Adds ``unit_count``, the history key ``org_units`` and the number of ``unknown_names``. The collected id
    arrays are bounded by the size of the hierarchy, regardless of the number of runs or sites.
    """
    names = org_unit.select(
        col("id").alias("root"), fold_case("shortname").alias("entry")
    )
    units_by_entry = (
        descendants(org_unit)
        .join(names, "root")
        .groupBy("entry")
        .agg(collect_set("root").alias("named"), collect_set("id").alias("subtree"))
    )
    distinct_settings = settings.select(*SCOPE_SETTINGS).distinct()
    entries = distinct_settings.withColumn(
        "entry", explode_outer(parse_library_names("librarynames"))
    )
    return (
        lookup_join(entries, units_by_entry, "entry")
        .groupBy(*SCOPE_SETTINGS)
        .agg(
            expr(
                "array_distinct(flatten(collect_list(if(include_descendants, subtree, named)))) AS ids"
            ),
            expr("int(count(entry) - count(named)) AS unknown_names"),
        )
        .select(
            *SCOPE_SETTINGS,
            size("ids").alias("unit_count"),
            scope_key("ids").alias("org_units"),
            "unknown_names",
        )
    )
