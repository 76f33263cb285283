"""Independent DuckDB reference queries for the racing jobs with default parameters."""

_SESSION = "series_id, season, round_number, session_type"
_ENTRANT = f"{_SESSION}, driver"
_LAPS = "(SELECT DISTINCT * FROM race_laps)"
_TIMED_LAPS = f"(FROM {_LAPS} WHERE lap_time_us > 0)"
_RESULTS = "(SELECT DISTINCT * FROM race_results)"

LAP_TIME_SERIES = (
    f"SELECT {_ENTRANT}, lap_number, lap_time_us / 1e6 AS lap_seconds FROM {_LAPS}"
)

SESSION_CLASSIFICATION = f"""
    SELECT {_ENTRANT}, try_cast(trunc(finish_position) AS INT) AS finish_position,
           if(isfinite(points), points, NULL) AS points FROM {_RESULTS}"""

RACE_PERFORMANCE_REPORT = f"""
    FROM ({LAP_TIME_SERIES}) FULL JOIN ({SESSION_CLASSIFICATION}) USING ({_ENTRANT})
    WHERE session_type = 'R'"""

RACE_SESSION_DRIVER_LAPS = f"""
    SELECT series_id, lap_number, lap_seconds, finish_position, points
    FROM ({RACE_PERFORMANCE_REPORT}) WHERE season = 2024 AND round_number = 12 AND driver = 'QIL'"""

LAP_CONSISTENCY = f"""
    SELECT {_ENTRANT}, count(*) AS laps, count(timed) AS timed_laps, min(timed) AS best_seconds,
           avg(timed) AS mean_seconds, stddev_samp(timed) AS stddev_seconds
    FROM (SELECT *, if(lap_time_us > 0, lap_time_us / 1e6, NULL) AS timed FROM {_LAPS})
    GROUP BY ALL"""

LAP_PACE_VS_FIELD = f"""
    SELECT {_ENTRANT}, count(*) AS timed_laps, avg(lap_time_us / field_time) AS pace_ratio,
           count(*) FILTER (lap_time_us = best_time) AS fastest_laps
    FROM {_TIMED_LAPS}
    JOIN (SELECT {_SESSION}, lap_number, median(lap_time_us) AS field_time,
                 min(lap_time_us) AS best_time FROM {_TIMED_LAPS} GROUP BY ALL)
        USING ({_SESSION}, lap_number)
    GROUP BY ALL"""

POSITION_BY_LAP = f"""
    WITH clocked AS (
        SELECT {_ENTRANT}, lap_number,
               if(count(*) FILTER (driven <= lap_number) = lap_number,
                  sum(duration) FILTER (driven <= lap_number), NULL) AS elapsed
        FROM {_LAPS}
        LEFT JOIN (SELECT {_ENTRANT}, lap_number AS driven, lap_time_us AS duration
                   FROM {_TIMED_LAPS} WHERE lap_number >= 1) USING ({_ENTRANT})
        WHERE session_type = 'R' AND lap_number >= 1 GROUP BY {_ENTRANT}, lap_number
    )
    SELECT {_ENTRANT}, lap_number, elapsed / 1e6 AS elapsed_seconds,
           if(elapsed IS NULL, NULL, rank() OVER (field ORDER BY elapsed NULLS LAST))::INT
               AS track_position,
           (elapsed - min(elapsed) OVER field) / 1e6 AS gap_seconds
    FROM clocked WINDOW field AS (PARTITION BY {_SESSION}, lap_number)"""

SEASON_STANDINGS = f"""
    SELECT *, (rank() OVER (PARTITION BY series_id, season ORDER BY points DESC))::INT AS standing
    FROM (SELECT series_id, season, driver,
                 round(sum(if(isfinite(points), points, 0)::DECIMAL(30,9)), 3)::DOUBLE AS points,
                 count(*) FILTER (session_type = 'R') AS races,
                 count(*) FILTER (session_type = 'R' AND finish_position = 1) AS wins,
                 count(*) FILTER (session_type = 'R' AND finish_position BETWEEN 1 AND 3) AS podiums
          FROM {_RESULTS} GROUP BY ALL)"""

LAP_LEADERBOARD = f"""
    SELECT *, (rank() OVER (PARTITION BY {_SESSION} ORDER BY best_seconds))::INT AS place
    FROM (SELECT {_ENTRANT}, count(*) AS timed_laps, min(lap_time_us) / 1e6 AS best_seconds,
                 first(lap_number ORDER BY lap_time_us, lap_number) AS best_lap_number
          FROM {_TIMED_LAPS} GROUP BY ALL)"""
