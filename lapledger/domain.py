"""Domain constants and defaults shared across the library."""

# Default seasons and circuit for jobs.
SEASONS = (2023, 2024, 2025)
LAST_SEASON = max(SEASONS)
DEFAULT_CIRCUIT = "Monza"

RACE = "Race"
QUALIFYING = "Qualifying"

# A run is one car in one session. driver_number identifies a car and can pass to another driver.
RUN_KEY = ("session_key", "driver_number")
LAP_KEY = (*RUN_KEY, "lap_number")
CIRCUIT_YEAR_KEY = ("location", "year")

SECTOR_COLUMNS = ("duration_sector_1", "duration_sector_2", "duration_sector_3")

# Measurement columns reported by a circuit's weather station.
WEATHER_MEASURES = (
    "pressure",
    "track_temperature",
    "rainfall",
    "wind_speed",
    "wind_direction",
    "humidity",
    "air_temperature",
)
