"""Small edge-case tables: ties, duplicates, nulls, boundary values, the poles and the antimeridian.

All data, including the malformed text, is synthetic. Values are sampled from short lists so that key collisions
and ties are common.
"""

from random import Random

from tests.support.tables import at, attempt, day, parcel, prediction, report, site

_TOWN_COORDINATES = [
    (52.5, 13.4),
    (-16.8, 179.999),
    (-16.8, -179.999),
    (89.996, 40.0),
    (-89.999, -120.0),
    (0.0, 0.0),
]
_OFFSETS = [0.0, 0.0, 0.00313, -0.00571, 0.00893, 0.0471, -0.0833, 0.317]
_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "a\r\nb\rc\n",
    "Łódź 東京 🚚",
]
_STATUSES = ["DELIVERED_TO_SITE"] * 4 + [
    "DELIVERED_TO_CUSTOMER",
    "ATTEMPTED",
    "FAILED_NO_CAPACITY",
    "attempted ",
    "",
]
_RATES = [0.1, 0.2, 0.4, 0.5, 0.8, 0.85, 0.9, 1.0, 1.25, 2.5]
_HISTORY_DAYS = [
    -1,
    0,
    1,
    2,
    3,
    8,
    9,
    10,
    11,
    17,
    18,
    31,
    69,
    70,
    71,
    77,
    78,
    84,
    85,
    86,
    92,
    93,
    94,
    97,
    99,
    100,
]
_RECENT_DAYS = [70, 85, 93, 94, 99, 100, 101, 102, 103]
_NUMBERS = [
    "1",
    "-0",
    "007",
    "12.5",
    "9" * 18,
    "9" * 19,
    "1.",
    ".5",
    "1,5",
    "1e3",
    "NaN",
    " 1",
    "1\n",
    "+1",
    "٣",
    "",
]
_DATES = [
    "2024-02-29",
    "2023-02-29",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "9999-12-31",
    "2024-1-5",
    "2024-13-01",
]
_TIMES = ["00:00", "23:59", "24:00", "12:60", "9:30", "12:00\n", "12:00:00", None]
_LONG_TEXTS = [
    symbol * length
    for symbol in ("x", "🚚")
    for length in (10, 11, 50, 51, 100, 101, 500, 501)
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomRowGenerator(seed)
    return {
        "sites": [generator.site(site_id) for site_id in range(1, 25)],
        "parcels": generator.with_copies(generator.parcel, 200),
        "delivery_attempts": generator.with_copies(generator.attempt, 500),
        "occupancy": generator.with_copies(generator.report, 450),
        "predictions": generator.with_copies(generator.prediction, 300),
        "ingest_log": [generator.log_entry(log_id) for log_id in range(1, 40, 3)],
        "artifact_versions": generator.catalogue(),
        "staged_parcels": [
            generator.staged_parcel(staged_id) for staged_id in range(120)
        ],
        "staged_attempts": [
            generator.staged_attempt(staged_id) for staged_id in range(200)
        ],
        "staged_scores": generator.with_copies(generator.score, 100),
    }


class _RandomRowGenerator(Random):
    def with_copies(self, make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + self.choices(rows, k=count // 10) + [rows[0]] * (count // 3)

    def location(self):
        if self.random() < 0.06:
            return self.choice([(999.0, 999.0), (52.5, 373.4), (90.001, 40.0)])
        lat, lon = self.choice(_TOWN_COORDINATES)
        lat = lat + self.choice(_OFFSETS)
        lon = lon + self.choice(_OFFSETS)
        return max(-90.0, min(90.0, lat)), max(-180.0, min(180.0, lon))

    def site_id(self):
        return self.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 99])

    def tracking_number(self):
        return self.choice([f"T{self.randrange(90)}"] * 8 + ["t1", "T1 ", ""])

    def load_time(self, day_number):
        return self.choice(
            [
                None,
                at(day_number),
                at(day_number),
                at(day_number),
                at(day_number + 1, 6),
                at(day_number + 3),
                at(104),
            ]
        )

    def site(self, site_id):
        return site(
            site_id,
            self.choice([0, -1, 1, 2, 2, 3, 5, 10, 20]),
            *self.location(),
            site_type=self.choice(["SHOP", "LOCKER", "LOCKER", "locker", " SHOP"]),
            is_active=self.random() < 0.8,
            address=self.choice(_TEXTS),
            created_at=self.choice(
                [None, at(-91, 2).replace(minute=30, microsecond=123456)]
            ),
        )

    def parcel(self):
        day_number = self.choice(_HISTORY_DAYS)
        return parcel(
            self.tracking_number(),
            day_number,
            *self.location(),
            destination_address=self.choice(_TEXTS),
            parcel_size=self.choice(["S", "M", "m", ""]),
            weight_kg=self.choice([0.0, -1.0, 0.1 + 0.2, 1e-7, 2500.0]),
            created_at=self.load_time(day_number),
        )

    def attempt(self):
        day_number = self.choice([2, *_RECENT_DAYS])
        return attempt(
            self.tracking_number(),
            day_number,
            self.choice([None, self.site_id(), self.site_id()]),
            attempt_number=self.choice([1, 2, 3, 3, 10]),
            delivery_status=self.choice(_STATUSES),
            attempt_time=self.choice(["00:00", "09:15", "09:15", "17:40", "23:59"]),
            failure_reason=self.choice([None, None, "", "NOT_HOME"]),
            created_at=self.load_time(day_number),
        )

    def report(self):
        day_number = self.choice(_HISTORY_DAYS)
        site_id = self.site_id()
        fill_rate = 0.1 if site_id == 2 else self.choice(_RATES)
        deliveries = self.choice([1, 5, 10, 80, 81])
        return report(
            site_id,
            day_number,
            fill_rate,
            daily_deliveries=deliveries,
            created_at=self.load_time(day_number),
        )

    def prediction(self):
        day_number = self.choice([-1, 70, 85, 86, 93, 94, 100, 101, 103])
        return prediction(
            self.site_id(),
            day_number,
            self.choice([-0.5, *_RATES]),
            self.choice(["1.9", "1.10", "draft", "Draft", "é"]),
            prediction_timestamp=self.choice(
                [
                    None,
                    at(day_number, 6),
                    at(day_number, 6),
                    at(day_number - 1),
                    at(day_number - 9),
                    at(110),
                ]
            ),
            actual_fill_rate=self.choice([None, None, 0.1, 0.9]),
            prediction_error=self.choice([None, 0.0, -0.3, 0.25]),
        )

    def log_entry(self, log_id):
        return dict(
            log_id=log_id,
            batch_date=day(self.choice([85, 93, 97, 98, 99, 100, 101])),
            phase=self.choice(
                ["morning", "morning", "morning", "evening", "evening", "Morning"]
            ),
            records_added=self.randrange(20),
            load_status=self.choice(["SUCCESS", "FAILED"]),
        )

    def catalogue(self):
        artifacts = [
            ("model", "capacity_model"),
            ("model", "m"),
            ("dataset", "d"),
            ("feature_view", "f"),
            ("Model", "m"),
        ]
        keys = [
            (*artifact, version)
            for artifact in artifacts
            for version in ("1.9", "1.09", "1.9.1", "1.10", "2.0\n", "draft")
        ]
        key_columns = ("artifact_kind", "artifact_name", "version_name")
        lineage_refs = [
            None,
            *(
                dict(zip(key_columns, key, strict=True))
                for key in [*keys, ("dataset", "d", None)]
            ),
        ]
        return [
            dict(zip(key_columns, key, strict=True))
            | dict(
                artifact_id=artifact_id,
                created_on=at(self.choice([1, 2, 92, 93, 100])),
                is_default=self.random() < 0.2,
            )
            | dict(
                built_from=self.choice(
                    [
                        None,
                        [],
                        self.choices(lineage_refs, k=2),
                        self.choices(lineage_refs, k=5),
                    ]
                )
            )
            for artifact_id, key in enumerate(self.sample(keys, 24))
        ]

    def spoil(self, row, **edge_cases):
        """Replace each given column's value with one of its edge cases, with a small probability."""
        return row | {
            column: self.choice(values)
            for column, values in edge_cases.items()
            if self.random() < 0.12
        }

    def staged_parcel(self, staged_id):
        batch_day = self.choice([100, 102, 103, 105])
        row = dict(
            tracking_number=f"S{staged_id}",
            destination_lat="52.5",
            destination_lon="13.4",
            parcel_size="S",
        )
        row |= dict(
            staged_id=staged_id,
            batch_date=day(batch_day),
            weight_kg="1",
            created_date=str(day(batch_day)),
        )
        texts = _TEXTS + _LONG_TEXTS
        row = self.spoil(
            row, tracking_number=texts, destination_address=texts, parcel_size=texts
        )
        return self.spoil(
            row,
            destination_lat=_NUMBERS,
            weight_kg=[None, *_NUMBERS],
            created_date=_DATES + _TEXTS,
        )

    def staged_attempt(self, staged_id):
        batch_day = self.choice([100, 102, 103, 104])
        row = attempt(
            f"S{staged_id}",
            site_id=self.site_id(),
            staged_id=staged_id,
            batch_date=day(batch_day),
            attempt_number="1",
        )
        row |= dict(
            attempt_date=str(day(min(104, batch_day + self.choice([0, 0, 0, -1, 1]))))
        )
        texts = _TEXTS + _LONG_TEXTS
        row = self.spoil(
            row,
            attempt_id=texts,
            delivery_status=texts,
            failure_reason=texts,
            driver_id=[None, 2],
        )
        return self.spoil(
            row,
            attempt_date=_DATES,
            attempt_number=_NUMBERS,
            attempt_time=_TIMES,
            site_id=[None],
        )

    def score(self):
        return dict(
            site_id=self.site_id(),
            prediction_date=day(self.choice([101, 102])),
            model_version=self.choice(["draft", "new", ""]),
            output_score=self.choice([None, -0.1, 0.5, 1.7]),
            scored_at=at(self.choice([100, 101])),
        )
