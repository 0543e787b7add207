"""Synthetic sensor network test data with far more data quality issues than a real network.

The data is skewed: one location holds over a third of the rows and one join key has dozens of duplicates. Timestamps
fall on a coarse grid around a year end, a leap day and a DST transition, so ties and borderline gaps are common.
Values are multiples of 0.25, so floating-point sums are exact and equal means compare equal.
"""

import random
from datetime import date, datetime, timedelta

from airshed.schemas import METRICS
from tests.builders import NAN, to_datetime, daily_row, dust, weather

_POSITIONS = {
    1: [(44.3, -0.001), (44.301, -0.001)],
    2: [(44.3, -0.001)],
    3: [(44.31, 0.0), (44.31, -0.0)],
    4: [(44.32, 0.012)],
    5: [(44.29, 0.03)],
    6: [(-33.9, 151.2)],
}
_DAYS = ["2023-12-31T20:00", "2024-01-31T21:00", "2024-02-29T00:00", "2024-03-09T22:00"]

# Synthetic raw uploads, deliberately malformed.
RAW_FILES = {
    "a_sds011sof.csv": (
        ",sensor_id,location,lat,lon,timestamp,P1,P2\n"
        "0,7,1,44.300,0.5,2024-03-10T02:30:00,30,12.5\n"
        "0,7,1,44.300,0.5,2024-03-10T02:30:00,30,12.5\n"
        "\n"
        ",sensor_id,location,lat,lon,timestamp,P1,P2\n"
        "1,7,1,44.3,0.5,2024-02-30T00:00:00,1,1\n"
        "2,7,99999999999999999999,44.3,0.5,2024-03-10T24:00:00,1e3,NaN\n"
        "3,7,1.0, 44.3,.5,2024-03-10 03:00:00,+1,1.\n"
        "4,7,1,44.3\n"
        " \n"
        "5,7,1,44.3,0.5,2024-04-01T00:00:00,60,-1,surplus,fields"
    ),
    "b_sds011sof.csv.bak": (
        '"timestamp",note,location,lat,lon,P2,P1\r\n'
        '"2024-03-10T02:30:00","fan cleaned, µg check",1,"44.30000",0.5,5,15\r\n'
        "\r\n"
        '2024-03-10T05:00:00,,1,44.3,0.5,"5,5",15\r\n'
    ),
    "c_sds011sof.csv": "timestamp;location;lat;lon;P1;P2\n2024-03-10T02:30:00;1;44.3;0.5;9;9\n",
    "d_sds011sof.csv": "timestamp,location,lat,lon,P1,P2",
    "e_sds011sof.csv": "",
    "f_sds011sof.csv": "\ntimestamp,location,lat,lon,P1,P2\n2024-03-10T02:30:00,1,44.3,0.5,9,9\n",
    "a_bme280sof.csv": (
        "location,lat,lon,timestamp,pressure,temperature,humidity\n"
        "1,44.3,0.50,2024-03-10T02:30:00,98000,-2.5,80\n"
        "1,44.3,0.5,2024-04-01T00:00:00,99000,10,60\n"
        "1,44.3,0.5,2024-04-01T00:00:00,99000,nan,60\n"
    ),
    "b_bme280sof.csv": "timestamp,location,lat,lon,Temperature,humidity\n2024-04-01T00:00:00,1,44.3,0.5,3,50\n",
    "G_SDS011SOF.CSV": "timestamp,location,lat,lon,P1,P2\n2024-03-10T02:30:00,1,44.3,0.5,999,999\n",
    "old_sds011sof/a_sds011sof.csv": "timestamp,location,lat,lon,P1,P2\n2024-03-10T02:30:00,1,44.3,0.5,999,999\n",
    "old_sds011sof/b_sds011sof.csv": "",
    "notes.txt": "Gateway serviced.\n",
}


def generate_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    pollution_rows, weather_rows = _generate_readings(rng)
    selections = [
        (
            selection_id,
            rng.choice([2021, 2022, 2030]),
            rng.choice([1, 2, 12]),
            rng.choice(METRICS),
            days,
        )
        for selection_id, days in enumerate(
            [0, 0, 1, 7, 31, 32, 60, 60, 200, 365, 365, 5]
        )
    ]
    return {
        "pollution_readings": pollution_rows,
        "weather_readings": weather_rows,
        "raw_files": [
            (path, datetime(2024, 4, 2) + timedelta(days=index), content)
            for index, (path, content) in enumerate(RAW_FILES.items())
        ],
        "daily_archive": _generate_archive(rng),
        "dashboard_selections": selections,
        "selection_locations": [
            (selection_id, location)
            for selection_id in range(len(selections))
            for location in rng.sample([1, 2, 3, 7, 8, 99], selection_id % 4)
        ],
    }


def _random_quarter_multiple(rng: random.Random, low: int, high: int) -> float:
    return rng.randint(4 * low, 4 * high) / 4


def _inject_missing_value(
    rng: random.Random, row: tuple, column_indices: range
) -> tuple:
    if rng.random() > 0.12:
        return row
    index = rng.choice(column_indices)
    missing_value = rng.choice([None, NAN]) if isinstance(row[index], float) else None
    return (*row[:index], missing_value, *row[index + 1 :])


def _generate_readings(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def random_arrival_time(event_time: datetime) -> datetime:
        return event_time + timedelta(
            seconds=rng.choice(
                [60, 60, 3_600, 86_400, 259_200, 259_201, 3_000_000, -500_000]
            )
        )

    pollution_rows, weather_rows = [], []
    for _ in range(900):
        location = rng.choice([1, 1, 1, 2, 3, 4, 5, 6])
        lat, lon = rng.choice(_POSITIONS[location])
        event_time = to_datetime(rng.choice(_DAYS)) + timedelta(
            minutes=10 * rng.randrange(45)
        )
        p2 = rng.choice(
            [_random_quarter_multiple(rng, 5, 40)] * 12 + [400.0, -1.0, 0.0]
        )
        sensor_id = 10 * location + rng.randrange(2)
        location_fields = {"location": location, "lat": lat, "lon": lon}
        pollution_rows.append(
            dust(
                event_time,
                _random_quarter_multiple(rng, 20, 90),
                p2,
                **location_fields,
                sensor=sensor_id,
                received=random_arrival_time(event_time),
            )
        )
        if location not in (4, 6) and rng.random() < 0.8:
            event_time += timedelta(seconds=rng.choice([0, 0, 0, 0, 1, 300, -300, 301]))
            values = (
                _random_quarter_multiple(rng, -12, 12),
                rng.choice([0.0, 55.5, 100.0]),
                rng.choice([980.0, 98e3, 99e3]),
            )
            weather_rows.append(
                (
                    sensor_id,
                    *weather(
                        event_time,
                        *values,
                        **location_fields,
                        received=random_arrival_time(event_time),
                    )[1:],
                )
            )

    pollution_rows = [
        _inject_missing_value(rng, row, range(7)) for row in pollution_rows
    ]
    weather_rows = [_inject_missing_value(rng, row, range(8)) for row in weather_rows]
    stuck_times = (
        to_datetime("2024-01-01T20:00") + timedelta(seconds=7_200 * step + step // 20)
        for step in range(30)
    )
    pollution_rows += [
        dust(event_time, 1999.9, 999.9, location=7, sensor=70)
        for event_time in stuck_times
    ]
    pollution_rows += 40 * [dust("2024-02-29T23:58", location=8)] + rng.sample(
        pollution_rows, 60
    )
    weather_rows += 30 * [weather("2024-02-29T23:58", location=8)] + rng.sample(
        weather_rows, 60
    )
    return pollution_rows, weather_rows


def _generate_archive(rng: random.Random) -> list[tuple]:
    start_dates = [
        date(2021, 1, 1),
        date(2021, 12, 5),
        date(2022, 6, 10),
        date(2022, 12, 10),
    ]
    rows = []
    for _ in range(1_100):
        location = rng.choice([1, 1, 1, 2, 3, 4, 5, 6])
        lat, lon = rng.choice(_POSITIONS[location])
        pm2_5 = _random_quarter_multiple(rng, 5, 30 + 10 * (location % 3))
        humidity = (
            100.0
            if location == 5
            else 95 - pm2_5 - _random_quarter_multiple(rng, 0, 20)
        )
        metrics = (
            _random_quarter_multiple(rng, 40, 80),
            pm2_5,
            _random_quarter_multiple(rng, -10, 25),
            humidity,
            _random_quarter_multiple(rng, 970, 990),
        )
        row_date = rng.choice(start_dates) + timedelta(days=rng.randrange(55))
        rows.append(
            _inject_missing_value(
                rng,
                daily_row(row_date, *metrics, location=location, lat=lat, lon=lon),
                range(4, 9),
            )
        )
    return [
        *rows,
        *rng.sample(rows, 80),
        *30 * [daily_row("2021-01-05", 50.0, 0.0, location=7)],
        daily_row("2022-01-05", 50.0, 0.0, location=7),
        daily_row("2021-01-05", None, 0.0, location=10),
        daily_row("2021-10-01", None, NAN, NAN, None, None, location=8),
        daily_row("2021-10-01", NAN, None, NAN, None, None, location=8),
        daily_row("2024-01-09", 300.0, 200.0, location=11),
        daily_row("2024-04-09", None, 200.0, location=9, lat=44.01),
    ]
