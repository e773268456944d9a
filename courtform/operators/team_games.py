"""Convert the team-game table between its two formats.

The *wide* format has one column per measure and is used for data exchange. The *packed* format stores all measures in
a single ``measures`` vector and is used by the operators.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from courtform.functions.vectors import alias_vector, get_element_names
from courtform.layout import require_columns, infer_stat_names, team_game_schema

METADATA_COLUMNS = ("game_id", "team", "team_opp", "home", "season", "date", "won")

_NON_MEASURE_COLUMNS = ("row_index", "season")


def pack_measures(
    wide_games: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Pack the measures into one vector. Defaults to all numeric columns except the season and row index."""
    if measures is None:
        numeric_columns = (
            field.name
            for field in wide_games.schema
            if isinstance(field.dataType, NumericType)
        )
        measures = [
            name for name in numeric_columns if name not in _NON_MEASURE_COLUMNS
        ]
    require_columns(wide_games, [*METADATA_COLUMNS, *measures])
    extra_columns = [
        name
        for name in wide_games.columns
        if name not in METADATA_COLUMNS and name not in measures
    ]
    vector = expr(f"array({', '.join(map(quoted, measures))})").cast("array<double>")
    return wide_games.select(
        *METADATA_COLUMNS,
        *map(quoted, extra_columns),
        alias_vector(vector, "measures", measures),
    )


def unpack_measures(games: DataFrame) -> DataFrame:
    """Expand the ``measures`` vector into the columns of the wide format."""
    measures = get_element_names(games, "measures")
    measure_exprs = {
        name: f"measures[{position}]" for position, name in enumerate(measures)
    }
    return games.selectExpr(
        *(
            f"CAST({measure_exprs.get(field.name, field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in team_game_schema(infer_stat_names(measures))
        )
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, as required for stats such as '+/-'."""
    return "`" + name.replace("`", "``") + "`"
