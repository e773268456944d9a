"""Test that the mirrored-row audit compares measures exactly, without sorting or shuffling them."""

from datetime import date

from pyspark.sql.functions import col

from courtform.functions.vectors import alias_vector
from courtform.operators.audits import find_mirror_violations
from courtform.runtime import (
    checkpoint_to_shared_folder,
    session_setting,
    create_small_df,
)
from tests.compare import assert_same_rows

MEASURE_NAMES = ["a", "b", "total", "a_opp", "b_opp", "total_opp"]


def make_games_df(spark, cases):
    """Build one game per case from the visitor's two measures and the matching ``_opp`` values in the host's row."""
    rows = []
    for day, (game_id, (visitor_values, mirrored_values)) in enumerate(
        cases.items(), start=1
    ):
        rows.append(
            (
                game_id,
                "A",
                "B",
                2020,
                date(2020, 1, day),
                True,
                [*visitor_values, 2.0, 0.0, 0.0, 1.0],
            )
        )
        rows.append(
            (
                game_id,
                "B",
                "A",
                2020,
                date(2020, 1, day),
                False,
                [0.0, 0.0, 1.0, *mirrored_values, 2.0],
            )
        )
    schema = "game_id string, team string, team_opp string, season int, date date, won boolean, vector array<double>"
    return (
        create_small_df(spark, rows, schema)
        .select("*", alias_vector(col("vector"), "measures", MEASURE_NAMES))
        .drop("vector")
    )


def test_mirrored_measures_must_match_exactly(spark):
    cases = {
        "zeros": ([0.0, -0.0], [-0.0, 0.0]),
        "gaps": ([None, float("nan")], [None, float("nan")]),
        "moved gap": ([None, 1.0], [1.0, None]),
        "other gap": ([None, 1.0], [float("nan"), 1.0]),
        "last bit": ([0.3, 1.0], [0.1 + 0.2, 1.0]),
    }
    expected = [
        (game_id, "B", "mirror_mismatch")
        for game_id in ("moved gap", "other gap", "last bit")
    ]
    assert_same_rows(find_mirror_violations(make_games_df(spark, cases)), expected)


def test_measures_are_not_sorted_or_shuffled(spark):
    def iter_sort_and_exchange_schemas(node):
        if node.nodeName() in ("Sort", "Exchange"):
            yield node.schema().catalogString()
        for i in range(node.children().size()):
            yield from iter_sort_and_exchange_schemas(node.children().apply(i))

    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        violations_df = find_mirror_violations(
            checkpoint_to_shared_folder(
                make_games_df(spark, {"game": ([1.0, 2.0], [1.0, 2.0])})
            )
        )
        schemas = list(
            iter_sort_and_exchange_schemas(
                violations_df._jdf.queryExecution().executedPlan()
            )
        )
    assert schemas and not any("array<double>" in schema for schema in schemas)
