"""Table schemas for a racing archive. String comparisons are exact and case-sensitive."""

from martkit.sources.spec import Field, TableSpec

RACE_SESSION_TYPE = "R"

# Key columns for a season, an event, a session, an entrant (a driver in a session) and a driver.
SEASON_KEY = ("series_id", "season")
EVENT_KEY = (*SEASON_KEY, "round_number")
SESSION_KEY = (*EVENT_KEY, "session_type")
ENTRANT_KEY = (*SESSION_KEY, "driver")
DRIVER_KEY = ("series_id", "driver")

ENTRANT_FIELDS = (
    Field("series_id", "bigint", "The championship"),
    Field("season", "int", "Its year"),
    Field("round_number", "int", "The event within the season"),
    Field("session_type", "string", "R for the race, S for a sprint, Q for qualifying"),
    Field("driver", "string", "A code that names one person within the series"),
)

RESULTS = TableSpec(
    name="race_results",
    comment="Results as downloaded; rows with the same session and driver are copies",
    fields=(
        *ENTRANT_FIELDS,
        Field("finish_position", "double", "1 for the winner; null or NaN if unknown"),
        Field("points", "double", "Null or NaN if unknown"),
    ),
)

LAPS = TableSpec(
    name="race_laps",
    comment="Laps as downloaded; rows with the same session, driver and lap number are copies",
    fields=(
        *ENTRANT_FIELDS,
        Field("lap_number", "int", "Counts from 1"),
        Field("lap_time_us", "bigint", "The lap's duration in microseconds"),
    ),
)
