"""Column names, keys and schemas for the two sensor feeds and the daily table."""

from dataclasses import dataclass

MATCH_KEY = ("timestamp", "location", "lat", "lon")
DAY_KEY = ("location", "lat", "lon", "date")
PERIOD_KEY = ("year", "month")
# Partition column for delivered readings, holding the date of ``received_at``.
ARRIVAL_DATE = "arrival_date"


@dataclass(frozen=True)
class Feed:
    """A sensor type and the column names of its measures at each pipeline stage."""

    name: str
    file_token: str
    csv_measures: tuple[str, ...]
    delivered_measures: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def csv_columns(self) -> tuple[str, ...]:
        """The required columns in this feed's raw CSV files."""
        return MATCH_KEY + self.csv_measures

    @property
    def delivered_types(self) -> dict[str, str]:
        """The schema of this feed's delivered readings table."""
        return {
            "sensor_id": "bigint",
            "location": "bigint",
            "lat": "double",
            "lon": "double",
            "timestamp": "timestamp_ntz",
            **dict.fromkeys(self.delivered_measures, "double"),
            "received_at": "timestamp_ntz",
        }


# File name tokens and CSV column names match those in the sensor network's uploads.
POLLUTION = Feed(
    name="pollution",
    file_token="sds011sof",
    csv_measures=("P1", "P2"),
    delivered_measures=("p1", "p2"),
    measures=("pm10", "pm2_5"),
)
WEATHER = Feed(
    name="weather",
    file_token="bme280sof",
    csv_measures=("temperature", "humidity", "pressure"),
    delivered_measures=("temperature", "humidity", "pressure"),
    measures=("temperature", "humidity", "pressure"),
)
FEEDS = (POLLUTION, WEATHER)

MEASURES = POLLUTION.measures + WEATHER.measures
POLLUTION_METRICS = tuple(f"avg_{measure}" for measure in POLLUTION.measures)
WEATHER_METRICS = tuple(f"avg_{measure}" for measure in WEATHER.measures)
METRICS = POLLUTION_METRICS + WEATHER_METRICS

MATCH_KEY_TYPES = {
    "timestamp": "timestamp_ntz",
    "location": "bigint",
    "lat": "double",
    "lon": "double",
}
COMBINED_FEED_TYPES = {
    "feed": "string",
    **MATCH_KEY_TYPES,
    **dict.fromkeys(MEASURES, "double"),
}
PERIOD_TYPES = {"year": "int", "month": "int"}
DAILY_TYPES = {
    "location": "bigint",
    "lat": "double",
    "lon": "double",
    "date": "date",
    **dict.fromkeys(METRICS, "double"),
    **PERIOD_TYPES,
}

# The European daily limit for PM10 in µg/m³, and the number of exceedance days allowed per year.
PM10_DAILY_LIMIT = 50.0
PM10_ALLOWED_EXCEEDANCES = 35

# A sensor with no readings for longer than this is considered out of service.
MAX_GAP_SECONDS = 7_200


def to_ddl(types: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())
