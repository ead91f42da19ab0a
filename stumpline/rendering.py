"""Plain-text rendering of a match scorecard."""

from collections.abc import Sequence

from pyspark.sql import Row

_BATTING_HEADINGS = {
    "batter": "Batter",
    "status": "",
    "runs": "R",
    "bowl": "B",
    "fours": "4s",
    "sixes": "6s",
    "sr": "SR",
}
_BOWLING_HEADINGS = {
    "bowler": "Bowler",
    "overs": "O",
    "runs": "R",
    "wd": "WD",
    "nb": "NB",
    "w": "W",
}


def _format_card(rows: Sequence[Row], headings: dict[str, str]) -> list[str]:
    table = [list(headings.values())]
    table += [
        ["" if row[key] is None else str(row[key]) for key in headings] for row in rows
    ]
    widths = [max(map(len, column)) for column in zip(*table)]
    return ["  ".join(map(str.ljust, cells, widths)).rstrip() for cells in table]


def _format_labelled_line(label: str, text: str | None) -> list[str]:
    return [label + text] if text else []


def render_scorecard(rows: Sequence[Row]) -> str:
    """Render one match's scorecard rows as plain text, preserving their order."""
    if not rows:
        return "No deliveries are stored for this match."
    lines = [
        *_format_labelled_line("", rows[0].result_by),
        *_format_labelled_line("", rows[0].toss_text),
    ]
    for innings in (row for row in rows if row.team is not None):
        lines += ["", f"{innings.team} {innings.score or ''}"]
        lines += _format_card(innings.batting, _BATTING_HEADINGS)
        lines += _format_labelled_line("Extras: ", innings.extras)
        lines += _format_labelled_line("Did not bat: ", innings.did_not_bat)
        lines += _format_labelled_line("Fall of wickets: ", innings.fall_of_wickets)
        lines += _format_card(innings.bowling, _BOWLING_HEADINGS)
    return "\n".join(lines)
