"""Small synthetic versions of all eight tables, covering as many edge cases as the schemas allow.

The data includes hot keys, duplicates, empty strings, unparseable values, control characters,
listings on the poles, the antimeridian and polygon borders, and deliberately corrupted files.
"""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

CITIES = ["Alder"] * 5 + [
    "alder",
    "Alder ",
    "L'Île",
    "",
    None,
    "Zed\ttab",
    "\U0001f33f",
    "ﬁ",
]
NAMES = [
    "Ada",
    "ada",
    "Bo",
    "",
    None,
    'say "hi"',
    "back\\slash",
    "a\r\nb",
    " ",
    "\U0001f33f",
    "ﬁ",
]
ROOM_TYPES = ["Private room"] * 6 + ["Entire home/apt"] * 3
ROOM_TYPES += ["Shared room", "private room", "", None]
PRICES = ["$100.00"] * 4 + [
    "$110.00",
    "$109.99",
    "$90.50",
    "$45",
    "$1,251.00",
    "$200.00",
    "$0.00",
]
BAD_PRICES = ["85", " $70.00", "-$20.00", "$85 nightly", "$", "", None, "$" + "9" * 25]
REVIEW_RATES = [
    "0.7",
    "1.25",
    "3",
    "0.01",
    "-0.5",
    "NaN",
    "1,25",
    "1e3",
    "2.5\n",
    ".5",
    "",
    None,
]
COMMON_AMENITIES = ["TV", '"Cable TV"', "Dog(s)", "Dogs", '" Café "', "Wi-Fi", "!"]
EDGE_CASE_AMENITY_LISTS = ["{}", "", None, ",,", "TV,,", "{TV,,Wi-Fi}", " , "]
WORDS = "quiet|Garden,|Wi-Fi|cozy|loft.|Café|a\nb||!|2BR/1ba|İ|x\0".split("|")
EDGE_CASE_TEXTS = [None, "", " , ", "!!!", '"', "quiet garden wi-fi, ", "\r"]
BAD_DATES = ["2017-02-30", "12/29/2016", "2016-12-29 ", "2016-1-5", "unknown", "", None]
EDGE_CASE_DATES = ["0001-01-01", "1582-10-10", "1969-12-31", "9999-12-31", *BAD_DATES]
BAD_POSITIONS = [
    (None, "1.0"),
    ("91", "0"),
    ("10.0", "180.5"),
    ("N/A", "N/A"),
    ("", ""),
]
BORDER_POSITIONS = [
    (f"{lat:.2f}", f"{lon:.2f}")
    for lat in (10.0, 10.01, 10.02)
    for lon in (20.0, 20.01, 20.02)
]
EDGE_CASE_POSITIONS = [
    ("90", "0"),
    ("-0.0", "0.0"),
    ("0", "0"),
    ("0.29", "-0.29"),
    ("-30", "180"),
]

N_LISTINGS = 330
PEAK_DATE = date(2016, 12, 29)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    ids = [-5, 2**40, 2**62 + 1, *rng.sample(range(1, 2000), N_LISTINGS - 3)]
    tables = {
        "listings": _listings(rng, ids),
        "calendar_days": _generate_calendar(rng, ids),
        "reviews": _generate_reviews(rng, ids),
        "review_files": _generate_review_files(),
        "neighbourhood_map": _generate_neighbourhood_map(rng, ids),
        "boundary_files": _generate_boundary_files(),
        "listing_updates": _generate_updates(rng, ids),
        "alternative_requests": _generate_requests(rng, ids),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        int32_cols = {"price_pct", "max_km", "top_n"}
        schema = [
            field.with_type(pa.int32()) if field.name in int32_cols else field
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(schema)), output_dir / f"{name}.parquet")


def _generate_position(rng: Random) -> tuple[str | None, str | None]:
    def jitter(
        lat: float, lon: float, lat_spread: float, lon_spread: float
    ) -> tuple[str, str]:
        wrapped_lon = (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180
        return f"{lat + rng.uniform(-lat_spread, lat_spread):.8f}", f"{wrapped_lon:.8f}"

    position_weights = {
        ("10.00500000", "20.00500000"): 25,
        jitter(10.012, 20.012, 0.003, 0.003): 20,
        jitter(10.02, 20.02, 0.03, 0.03): 20,
        jitter(-30, 180, 0.002, 0.002): 10,
        jitter(89.998, 0, 0.002, 180): 10,
        rng.choice(BORDER_POSITIONS): 7,
        rng.choice(EDGE_CASE_POSITIONS): 4,
        rng.choice(BAD_POSITIONS): 4,
    }
    return rng.choices(list(position_weights), list(position_weights.values()))[0]


def _text(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_TEXTS)
    rare_words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([0, 2, 5, 150]))]
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 14)) + rare_words)


def _generate_listing_fields(rng: Random) -> dict:
    latitude, longitude = _generate_position(rng)
    amenities = rng.choices(COMMON_AMENITIES, k=rng.randint(1, 6))
    amenities += [f"Extra {rng.randrange(90)}" for _ in range(rng.randint(0, 4))]
    amenities_text = "{" + ",".join(amenities) + "}"
    return {
        "host_id": rng.choice([7, rng.randrange(150), rng.randrange(150)]),
        "host_name": rng.choice(NAMES),
        "name": rng.choice(NAMES),
        "city": rng.choice(CITIES),
        "room_type": rng.choice(ROOM_TYPES),
        "price": rng.choice(PRICES if rng.random() < 0.85 else BAD_PRICES),
        "reviews_per_month": rng.choice(REVIEW_RATES),
        "latitude": latitude,
        "longitude": longitude,
        "amenities": (
            amenities_text
            if rng.random() < 0.8
            else rng.choice(EDGE_CASE_AMENITY_LISTS)
        ),
        "description": _text(rng),
    }


def _listings(rng: Random, ids: list[int]) -> list[dict]:
    size_cols = ("accommodates", "bedrooms", "beds", "bathrooms", "square_feet")
    price_cols = ("weekly_price", "monthly_price", "security_deposit", "cleaning_fee")
    duplicate_fields = _generate_listing_fields(rng) | {
        "room_type": "Private room",
        "price": "$100.00",
        "latitude": "10.00500000",
        "longitude": "20.00500000",
        "amenities": "{TV,Dogs,Dog(s),Wi-Fi}",
    }
    return [
        {"id": listing_id}
        | (duplicate_fields if i % 12 == 0 else _generate_listing_fields(rng))
        | {
            name: rng.choice(["1", "2", "4", "1.5", "-3", "N/A", None])
            for name in size_cols
        }
        | {name: rng.choice(PRICES + BAD_PRICES) for name in price_cols}
        for i, listing_id in enumerate(ids)
    ]


def _sample_listing_id(rng: Random, ids: list[int]) -> int:
    """Sample a listing ID: one hot key a third of the time, and occasionally an unknown ID."""
    candidates = [ids[0], rng.choice(ids), rng.randrange(9000, 9005)]
    return rng.choices(candidates, [33, 64, 3])[0]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_calendar(rng: Random, ids: list[int]) -> list[dict]:
    def make_row(listing_id: int, day_offset: int) -> dict:
        day = (
            str(PEAK_DATE + timedelta(day_offset))
            if rng.random() < 0.95
            else rng.choice(EDGE_CASE_DATES)
        )
        available = rng.choices(
            ["t", "f", rng.choice(["T", "f ", "", None])], [40, 55, 5]
        )[0]
        return {"listing_id": listing_id, "date": day, "available": available}

    rows = [
        make_row(listing_id, offset)
        for listing_id in ids[:-10]
        for offset in range(-12, 22)
    ]
    rows += [
        make_row(_sample_listing_id(rng, ids), rng.randint(-12, 140))
        for _ in range(4000)
    ]
    return _add_duplicates(rng, rows)


def _generate_reviews(rng: Random, ids: list[int]) -> list[dict]:
    def make_row(listing_id: int, reviewer_id: int) -> dict:
        day = str(
            date(2016, 12, 1) - timedelta(rng.choice([0, 1, 366, rng.randrange(700)]))
        )
        return {
            "id": rng.randrange(20_000),
            "listing_id": listing_id,
            "date": day if rng.random() < 0.95 else rng.choice(EDGE_CASE_DATES),
            "reviewer_id": reviewer_id,
            "reviewer_name": rng.choice(NAMES),
            "comments": _text(rng),
        }

    rows = [
        make_row(_sample_listing_id(rng, ids), rng.randrange(300)) for _ in range(1800)
    ]
    for hot_reviewer in range(4):
        rows += [
            make_row(listing, hot_reviewer)
            for listing in rng.sample(ids, 300 - 60 * hot_reviewer)
        ]
    rows += [
        make_row(review["listing_id"], review["reviewer_id"]) for review in rows[:200]
    ]
    return _add_duplicates(rng, rows)


def _generate_review_files() -> list[dict]:
    header = "listing_id\tid\tdate\treviewer_id\treviewer_name\tcomments"
    records = [
        "1\t10\t2017-01-01\t5\tAda\tplain",
        '1\t10\t2017-01-01\t5\tAda\t"tab\there, ""quotes"" and\nLF and\r\nCRLF"',
        '"2"\t011\t2017-01-02\t6\t\t""',
        '2\t12\t2017-01-02\t6\t Bo \tback\\slash and "inner" quotes\\',
        '3\t13\t2017-01-03\t7\t"ends in CR\r"\t"\n\n"',
        f"{2**63 - 1}\t14\t2017-01-03\t7\t\U0001f33f\t{'long ' * 20_000}",
        f"{2**63}\t15\t2017-01-03\t7\tBo\ttoo large",
        "-1\t16\t2017-01-03\t7\tBo\tnegative",
        "4\t١٧\t2017-01-03\t7\tBo\tother digits",
        "4\t18\t2017-02-30\t7\tBo\tno such day",
        "4\t19\t2017-01-03\t7\tshort",
        "4\t20\t2017-01-03\t7\tBo\tlong\t",
        "",
        " ",
        "5\t21\t2017-01-04\t8\tCy\t",
    ]
    contents = {
        "lf.csv": "\n".join([header, *records]) + "\n",
        "_crlf.csv": "\r\n".join(
            [header, *records, "6\t22\t2017-01-04\t8\tCy\tcrlf only", ""]
        ),
        "../mixed ends.csv.gz": f"{header}\r\n{records[0]}\n7\t23\t2017-01-05\t9\tDi\tno line end",
        "Größe: 100% [a]*.csv": f"{header}\n8\t24\t2017-01-05\t9\tDi\todd name\n",
        "header.csv": header,
        "empty.csv": "",
    }
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]


def _generate_neighbourhood_map(rng: Random, ids: list[int]) -> list[dict]:
    names = ["King's Cross"] * 4 + ["West", "west", "East", "", None, "\U0001f33f", "ﬁ"]
    rows = [
        {"id": _sample_listing_id(rng, ids), "neighbourhood": rng.choice(names)}
        for _ in range(450)
    ]
    return _add_duplicates(rng, rows)


def _generate_boundary_files() -> list[dict]:
    def make_box(
        south: float, west: float, north: float, east: float
    ) -> list[list[float]]:
        return [
            [west, south],
            [east, south],
            [east, north],
            [west, north],
            [west, south],
        ]

    def make_feature(
        name: str | None, geometry_type: str | None, coordinates: list | None
    ) -> dict:
        geometry = geometry_type and {"coordinates": coordinates, "type": geometry_type}
        return {
            "type": "Feature",
            "properties": {"neighbourhood": name},
            "geometry": geometry,
        }

    def to_geojson(*features: dict, indent: int | None = None) -> str:
        return json.dumps(
            {"type": "FeatureCollection", "features": features}, indent=indent
        )

    radii = [0.004 + 0.012 * (i % 2) for i in range(200)]
    angle_step = math.tau / len(radii)
    star = [
        [
            20.03 + radius * math.cos(i * angle_step),
            10.03 + radius * math.sin(i * angle_step),
        ]
        for i, radius in enumerate(radii)
    ]
    island = make_box(10.004, 20.004, 10.006, 20.006)
    hole = make_box(10.0105, 20.0105, 10.0125, 20.0125)
    unclosed_3d_ring = [
        [*vertex, 12.5] for vertex in make_box(10.0, 20.0, 10.02, 20.01)[:0:-1]
    ]
    world_feature = make_feature("A Phantom", "Polygon", [make_box(-90, -180, 90, 180)])
    geojson_by_city = {
        "Alder": to_geojson(
            make_feature("Dot", "Point", [20.0, 10.0]),
            make_feature("West", "Polygon", [unclosed_3d_ring]),
            make_feature("Nowhere", None, None),
            make_feature(
                "East", "Polygon", [make_box(10.0, 20.01, 10.02, 20.02), hole]
            ),
            make_feature("King's Cross", "MultiPolygon", [[star], [island]]),
            make_feature(None, "Polygon", [make_box(9.9, 19.9, 10.1, 20.1)]),
        ),
        "L'Île/2": to_geojson(
            make_feature(
                "\U0001f33f", "Polygon", [make_box(-30.001, 179.999, -29.999, 180)]
            ),
            make_feature("ﬁ", "Polygon", [make_box(-30.001, 179.999, -29.9, 180)]),
            make_feature("West", "Polygon", [island]),
            make_feature('Polar "cap"', "Polygon", [make_box(80, -170, 89.999, 20)]),
            make_feature("", "Polygon", [make_box(10.013, 20.013, 10.02, 20.02)]),
            make_feature("Flat", "Polygon", [[[0.001, 0], [0.001, 1], [0.001, 2]]]),
            indent=2,
        ),
        "Cut off": to_geojson(world_feature, world_feature)[:-40],
        "Trailing": to_geojson(world_feature) + " and more",
        "Bare": to_geojson(),
        "Blank": "",
    }
    return [{"city": city, "geojson": text} for city, text in geojson_by_city.items()]


def _generate_updates(rng: Random, ids: list[int]) -> list[dict]:
    def make_row(update_id: int) -> dict:
        removed = rng.random() < 0.2
        fields = _generate_listing_fields(rng)
        return {
            "update_id": update_id,
            "id": _sample_listing_id(rng, ids),
            "scraped_at": datetime(2017, 1, 1, tzinfo=UTC)
            + timedelta(hours=rng.randrange(90)),
            "removed": removed,
        } | (dict.fromkeys(fields) if removed and rng.random() < 0.7 else fields)

    return _add_duplicates(rng, [make_row(update_id) for update_id in range(400)])


def _generate_requests(rng: Random, ids: list[int]) -> list[dict]:
    start_time = datetime(2016, 12, 8, tzinfo=UTC)

    def make_row(request_id: int) -> dict:
        day = str(
            PEAK_DATE + timedelta(rng.choice([0, 0, -5, -6, rng.randint(-14, 24)]))
        )
        return {
            "request_id": request_id,
            "requested_at": start_time + timedelta(hours=rng.randrange(60)),
            "listing_id": _sample_listing_id(rng, ids),
            "date": day if rng.random() < 0.9 else rng.choice(EDGE_CASE_DATES[:-1]),
            "price_pct": rng.choice(
                [10, 10, 10, 0, -10, 99, 100, 150, -150, 2**31 - 1]
            ),
            "max_km": rng.choice([0, 1, 1, 2, 10, -1, 3000, 25_000]),
            "top_n": rng.choice([1, 3, 10, 10, 0, -1, 2**31 - 1]),
        }

    return _add_duplicates(rng, [make_row(request_id) for request_id in range(300)])
