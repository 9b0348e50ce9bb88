"""Aggregate child rows into array columns on their parent, and explode them back into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docviews.operators.sizing import fits_in_tasks

NUM_SALTS = 32

# Maximum number of elements of one array that a single task explodes.
SLICE_SIZE = 50_000


class ChildSpec(NamedTuple):
    """Child rows and the array columns to build from them. See ``collect_children`` for details."""

    rows: DataFrame
    name: str
    element: str
    labels: Mapping[str, str] = {}
    hot: Sequence[int] | None = None

    @property
    def lists(self) -> dict[str, str]:
        """A mapping from each array column's name to its element expression."""
        return {self.name: self.element, **self.labels}

    def collected(self) -> DataFrame:
        """Collect the array columns for each ``id``."""
        return collect_children(
            self.rows, ["id"], self.name, self.element, self.labels, self.hot
        )

    def sets(self) -> list[Column]:
        """Return the aggregate expressions that collect child rows into sorted, deduplicated arrays."""
        return [
            F.expr(f"sort_array(collect_set({sql})) AS {alias}")
            for alias, sql in self.lists.items()
        ]

    def runs(self, key: Sequence[str]) -> DataFrame:
        """Pre-aggregate child rows into partial arrays per key and salt."""
        salt = F.expr(f"pmod(hash({self.element}), {NUM_SALTS})")
        return self.rows.groupBy(*key, salt).agg(*self.sets()).select(*key, *self.lists)

    def parts(self, key: Sequence[str]) -> DataFrame:
        """Pre-aggregate hot keys only. Other keys stay as rows, which are smaller than single-element arrays."""
        is_hot = F.xxhash64(*key).isin(list(self.hot)) if self.hot else F.lit(False)
        preaggregated = self._replace(rows=self.rows.filter(is_hot)).runs(key)
        elements = [f"{sql} AS _{alias}" for alias, sql in self.lists.items()]
        return preaggregated.unionByName(
            self.rows.filter(~is_hot).selectExpr(*key, *elements),
            allowMissingColumns=True,
        )

    def merged(
        self,
        concat_template: str = "concat(flatten(collect_list({0})), collect_set(_{0}))",
    ) -> list[Column]:
        """Return the aggregates that build the final arrays from ``parts``, or from a custom ``concat_template``."""
        labels = [
            F.expr(
                f"sort_array(array_distinct({concat_template.format(alias)})) AS {alias}"
            )
            for alias in self.labels
        ]
        return [
            F.expr(f"sort_array({concat_template.format(self.name)}) AS {self.name}"),
            *labels,
        ]


def collect_children(
    df: DataFrame,
    key: Sequence[str],
    name: str,
    element: str,
    labels: Mapping[str, str] | None = None,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Return one row per key, with its distinct non-null ``element`` values sorted ascending in the array ``name``.

    ``labels`` adds similar arrays for low-cardinality expressions, such as a role.

    Unless the input fits in a single task, elements are salted by their own hash, so a hot key
    is deduplicated and sorted across many tasks and the final step only merges sorted runs. The
    resulting array must fit in one row; for larger ones, see ``batching.page_children``.

    Salting takes two shuffles. Pass the result of ``skew.get_hot_key_hashes`` as ``hot`` to shuffle
    all other keys only once.
    """
    spec = ChildSpec(df, name, element, labels or {}, hot)
    if hot is not None:
        return spec.parts(key).repartition(*key).groupBy(*key).agg(*spec.merged())
    if fits_in_tasks(df):
        return df.groupBy(*key).agg(*spec.sets())
    return spec.runs(key).groupBy(*key).agg(*spec.merged("flatten(collect_list({0}))"))


def nest_children(
    parents: DataFrame, *child_specs: ChildSpec, in_ranges: bool = False
) -> DataFrame:
    """Collect each child spec's arrays by ``id`` and attach them to the parent rows.

    With ``in_ranges``, all inputs are range-partitioned by id in one shuffle, and the result keeps that
    partitioning. Range boundaries are found by sampling, so the last stage of each input runs twice.
    """
    if not in_ranges:
        return attach_children(parents, *[spec.collected() for spec in child_specs])
    inputs = [parents.selectExpr("id", "struct(* EXCEPT (id)) AS _parent")]
    inputs += [spec.parts(["id"]).filter("id IS NOT NULL") for spec in child_specs]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), inputs
    ).repartitionByRange("id")
    array_aggs = [column for spec in child_specs for column in spec.merged()]
    aggregated = combined.groupBy("id").agg(
        F.expr("collect_list(_parent) AS _parents"), *array_aggs
    )
    array_cols = [name for spec in child_specs for name in spec.lists]
    return aggregated.selectExpr("id", "inline(_parents)", *array_cols).select(
        *parents.columns, *array_cols
    )


def attach_children(parents: DataFrame, *children: DataFrame) -> DataFrame:
    """Left join ``collect_children`` results to parents by id. Parents without children get empty arrays.

    Joining aggregated arrays rather than child rows avoids join fan-out across the child tables.
    """
    array_exprs = [
        f"coalesce({name}, array()) AS {name}"
        for child in children
        for name in child.columns
        if name != "id"
    ]
    joined = parents
    for child in children:
        joined = joined.join(child, "id", "left")
    return joined.selectExpr(*parents.columns, *array_exprs)


def explode_list(
    df: DataFrame, array_expr: str, output_col: str, *passthrough_exprs: str
) -> DataFrame:
    """Explode ``array_expr`` into ``output_col``, selecting ``passthrough_exprs`` alongside each element.

    Unless the input fits in a single task, long arrays are sliced and repartitioned so that a hot
    document's elements are processed in parallel. Short arrays are not shuffled.
    """
    arrays = df.selectExpr(*passthrough_exprs, f"{array_expr} AS _values")
    passthrough_cols = arrays.columns[:-1]
    if not fits_in_tasks(df):
        slices = f"transform(sequence(1, size(_values), {SLICE_SIZE}), at -> slice(_values, at, {SLICE_SIZE}))"
        sliced = arrays.filter(f"size(_values) > {SLICE_SIZE}").selectExpr(
            *passthrough_cols, f"posexplode({slices}) AS (_no, _values)"
        )
        arrays = arrays.filter(f"size(_values) <= {SLICE_SIZE}").union(
            sliced.repartition(*passthrough_cols, "_no").drop("_no")
        )
    return arrays.selectExpr(*passthrough_cols, f"explode(_values) AS {output_col}")
