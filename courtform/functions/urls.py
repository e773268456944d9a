"""Build and classify the site's URLs and file names. All matching is case-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, substring_index

HOST = "https://scores.example"
PAGE_SUFFIX = ".html"


def build_site_url(href: Column, host: str = HOST) -> Column:
    """Concatenate the host and href, without resolving relative URLs."""
    return concat(lit(host), href)


def page_name_from_url(url: Column) -> Column:
    """Return the name a page is stored under: the part of its URL after the last '/', including any query string."""
    return substring_index(url, "/", -1)


def is_game_link(href: Column) -> Column:
    """Check whether an href on a schedule page links to a box score."""
    return href.contains("boxscore") & href.contains(PAGE_SUFFIX)


def is_schedule_file(filename: Column) -> Column:
    """Check whether a file name is accepted as a schedule. Backup copies such as 'a.html.bak' are included."""
    return filename.contains(PAGE_SUFFIX)


def is_box_score_file(filename: Column) -> Column:
    """Check whether a file name is accepted as a box score. Backup copies are excluded."""
    return filename.endswith(PAGE_SUFFIX)


def game_id_from_filename(filename: Column) -> Column:
    """Extract the game id from a box-score file name by removing the suffix."""
    return left(filename, length(filename) - len(PAGE_SUFFIX))


def box_score_filename(game_id: Column) -> Column:
    """Return the box-score file name for a game id."""
    return concat(game_id, lit(PAGE_SUFFIX))
