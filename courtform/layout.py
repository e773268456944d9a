"""Names and schemas of the tables shared between jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Page types: a season index links to monthly schedules, and a schedule links to box scores.
INDEX = "index"
SCHEDULE = "standings"
BOX_SCORE = "scores"

# Stats in the basic and advanced box score tables, in page order.
BASIC_STATS = tuple(
    "mp fg fga fg_pct fg3 fg3a fg3_pct ft fta ft_pct orb drb trb ast stl blk tov pf pts pm".split()
)
ADVANCED_STATS = tuple(
    "ts_pct efg_pct fg3ar ftr orb_pct drb_pct trb_pct ast_pct stl_pct blk_pct tov_pct usg_pct ortg drtg".split()
)
STATS = BASIC_STATS + ADVANCED_STATS

# Primary key of a team-game. Rows with the same key are duplicates.
GAME_KEY = ["game_id", "team"]


def side_measure_names(stats: Sequence[str] = STATS) -> list[str]:
    """Return the measure names for one side of a game: team totals, player maximums, points and home flag."""
    return [*stats, *(f"{stat}_max" for stat in stats), "total", "home"]


def measure_names(stats: Sequence[str] = STATS) -> list[str]:
    """Return the measure names of a team-game row: the team's, followed by its opponent's."""
    team_measures = side_measure_names(stats)
    return team_measures + [f"{name}_opp" for name in team_measures]


def infer_stat_names(columns: Sequence[str]) -> list[str]:
    """Infer the stats from column or measure names: those that also appear with a '_max' suffix."""
    return list(dict.fromkeys(name for name in columns if f"{name}_max" in columns))


def team_game_schema(stats: Sequence[str] = STATS) -> StructType:
    """Return the schema of the wide team-game table, with one column per measure."""
    side_fields = [
        (name, DoubleType())
        for name in side_measure_names(stats)
        if name not in ("total", "home")
    ]
    side_fields += [
        ("team", StringType()),
        ("total", IntegerType()),
        ("home", IntegerType()),
    ]
    fields = [
        ("game_id", StringType()),
        *side_fields,
        *((f"{name}_opp", data_type) for name, data_type in side_fields),
        ("season", IntegerType()),
        ("date", DateType()),
        ("won", BooleanType()),
    ]
    return StructType([StructField(name, data_type) for name, data_type in fields])


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` if ``df`` is missing any of the columns in ``names``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"The table lacks required columns: {', '.join(missing)}")
