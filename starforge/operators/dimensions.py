"""Generic dimension loading: distinct natural keys plus dense surrogates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from starforge.operators.joins import join_on
from starforge.operators.keys import assign_dense_keys, max_key


@dataclass(frozen=True)
class DimensionSpec:
    """How a dimension is keyed.

    ``natural_keys`` identify a member (NULL is a member of its own); ``key`` is
    the surrogate column; ``order_by`` numbers new members (defaults to the
    natural keys, ascending, NULL first, text in code-point order).
    """

    natural_keys: tuple[str, ...]
    key: str
    key_type: str = "bigint"
    order_by: tuple[str | Column, ...] = field(default_factory=tuple)

    def ordering(self) -> Sequence[str | Column]:
        return self.order_by or self.natural_keys


def members(source: DataFrame, natural_keys: Sequence[str]) -> DataFrame:
    """Distinct natural-key tuples of a source."""
    return source.select(*natural_keys).distinct()


def new_members(source_members: DataFrame, existing: DataFrame, natural_keys: Sequence[str]) -> DataFrame:
    """Members whose natural key the existing dimension lacks (NULL-safe anti join)."""
    return join_on(source_members, existing.select(*natural_keys), list(natural_keys), "left_anti")


def load_dimension(source: DataFrame, spec: DimensionSpec, existing: DataFrame | None = None,
                   stamps: Mapping[str, Column] | None = None, attributes: Sequence[str] = ()) -> DataFrame:
    """The dimension's next state: existing members unchanged plus unseen ones.

    New members are numbered ``max(existing key) + 1, + 2, ...`` in the spec's
    order, so a second load with the same source adds nothing and old keys never
    change. Without ``existing`` the keys start at 1. ``attributes`` are carried
    along and must be determined by the natural key.
    """
    found = members(source, [*spec.natural_keys, *attributes])
    if existing is None:
        fresh, base = found, 0
    else:
        fresh, base = new_members(found, existing, spec.natural_keys), max_key(existing, spec.key)
    keyed = assign_dense_keys(fresh, spec.ordering(), spec.key, base=base, key_type=spec.key_type)
    for name, value in (stamps or {}).items():
        keyed = keyed.withColumn(name, value)
    if existing is None:
        return keyed.select(spec.key, *spec.natural_keys, *attributes, *(stamps or {}))
    return existing.unionByName(keyed.select(*[c for c in existing.columns if c in keyed.columns]),
                                allowMissingColumns=True)
