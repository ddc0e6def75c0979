"""Small edge-case test tables. All text, hosts and corrupt bytes are synthetic."""

import datetime
import gzip
import json
import random
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
KELVIN_SIGN = "\N{KELVIN SIGN}"
TREE_EMOJI = "\N{DECIDUOUS TREE}"
LIGATURE = "\N{LATIN SMALL LIGATURE FI}"

_TEXT = pa.string()
_LONG = pa.int64()
_REAL = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_GAZETTEER_COLUMNS = {
    "line_no": _LONG,
    "city": _TEXT,
    "lat": _REAL,
    "lng": _REAL,
    "country": _TEXT,
    "iso2": _TEXT,
    "admin": _TEXT,
    "capital": _TEXT,
    "population": _LONG,
    "population_proper": _LONG,
}
COLUMNS = {
    "wet_records": {
        "record_no": _LONG,
        "file_name": _TEXT,
        "arrived_at": _INSTANT,
        "content": _TEXT,
    },
    "wet_files": {"file_path": _TEXT, "delivered_at": _INSTANT, "payload": pa.binary()},
    "cities": _GAZETTEER_COLUMNS,
    "places": _GAZETTEER_COLUMNS,
    "gazetteer_lines": {"line_no": _LONG, "line_bytes": pa.binary()},
    "edge_rows": {
        "line_no": _LONG,
        "export_date": pa.date32(),
        "src": _TEXT,
        "dst": _TEXT,
        "weight": _LONG,
    },
    "adjacency_lines": {"line_no": _LONG, "line_text": _TEXT},
    "boundary_files": {"file_name": _TEXT, "geojson": _TEXT},
    "search_requests": {
        "request_id": _LONG,
        "requested_at": _INSTANT,
        "start_city": _TEXT,
        "target_city": _TEXT,
    },
    "mention_labels": {
        "label_id": _LONG,
        "record_no": _LONG,
        "city": _TEXT,
        "is_place": pa.bool_(),
        "fold": _TEXT,
    },
}

HUBS = ["abervarn", "brenzamund", "korrithal", "sarnokeld"]
TOWNS = [
    f"{prefix}{suffix}"
    for prefix in ("ash", "elm", "fir", "oak", "yew")
    for suffix in "abcdefgh"
]
PHRASES = [
    "Port Asha",
    "Port Asha Bay",
    "Bay Elma",
    "St. Fira",
    "Oaka-on-Sea",
    "Yewa's Gap",
]
EDGE_CASE_NAMES = [
    "",
    " ",
    "two words",
    "a,b",
    'say "hi"',
    "#first",
    "Asha",
    "asha ",
    "é",
    TREE_EMOJI,
]
EDGE_CASE_NAMES += [LIGATURE, "back\\slash", "tab\tbed", "null", "NaN"]
EDGE_CASE_FILE_NAMES = [
    "_hidden.wet",
    ".dot/a b%20c.wet.gz",
    "bare",
    "bare/below.wet",
    "k=v/x:y*.wet",
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def record(
    uri: str | None,
    body: str,
    date: str | None = "2024-01-02T03:04:05Z",
    kind: str | None = "conversion",
    length_template: str | None = "{}",
) -> str:
    """Build a WET record without its ``WARC/1.0`` marker, omitting headers set to ``None``."""
    headers = {
        "WARC-Type": kind,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "Content-Length": length_template
        and length_template.format(len(body.encode())),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"\r\n{lines}\r\n{body}\r\n\r\n"


def wet(contents: list[str], packed: bool = False) -> bytes:
    """Serialize records as a WET file, with one gzip member per record if ``packed`` is set."""
    records = [f"WARC/1.0{content}".encode() for content in contents]
    return b"".join(map(gzip.compress, records) if packed else records)


def day(offset: float) -> datetime.datetime:
    return START + datetime.timedelta(days=offset)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all tables, with non-contiguous IDs and one hot key per large table."""
    rng = random.Random(seed)
    records = _number_rows(rng, _make_records(rng))
    names = [*HUBS, *TOWNS, "ulmethal", "warc", "x", "route_66"]
    city_names = (
        [name.title() for name in names] + PHRASES + ["ASHB", " Ashc\t", "Ashd", "Ashd"]
    )
    city_names += [None, "", "  ", "Éclair", "Elmaö", "?!"]
    edges = _make_edge_rows(rng)
    endpoints = sorted({name for row in edges for name in row[1:3] if name is not None})
    places = rng.sample(endpoints, len(endpoints) - 12)
    places += [name.upper() for name in endpoints[::7] if name.isascii()]
    search_names = [
        *names,
        "ABERVARN",
        " asha",
        "nowhere",
        None,
        "link00",
        "link29",
        "isle1",
        "isle2",
    ]
    requests = [
        (7 * n, day(n % 9), rng.choice(search_names), rng.choice(search_names))
        for n in range(120)
    ]
    labels = [
        (
            rng.choice([*records, (-1,)])[0],
            rng.choice(names),
            rng.choice([True, False, None]),
            fold,
        )
        for fold in ["train"] * 40 + ["test"] * 20 + ["spare"]
    ]
    return {
        "wet_records": records,
        "wet_files": _make_deliveries(rng),
        "cities": _number_rows(
            rng,
            [
                *(_make_gazetteer_row(rng, name) for name in city_names),
                ("Bay", *[None] * 8),
            ],
        ),
        "places": _number_rows(
            rng,
            [_make_gazetteer_row(rng, name) for name in [*places, None, "Loner", "É"]],
        ),
        "gazetteer_lines": _number_rows(
            rng, [(line,) for line in _make_gazetteer_lines()]
        ),
        "edge_rows": _number_rows(rng, edges),
        "adjacency_lines": _number_rows(
            rng, [(line,) for line in _make_adjacency_lines(rng)]
        ),
        "boundary_files": _make_boundary_files(),
        "search_requests": requests + requests[:9] + requests[:1] * 60,
        "mention_labels": _number_rows(rng, labels + labels[-5:]),
    }


def _number_rows(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    row_ids = sorted(rng.sample(range(-50, 10**15), len(rows)))
    numbered_rows = [(row_id, *row) for row_id, row in zip(row_ids, rows)]
    rng.shuffle(numbered_rows)
    return numbered_rows


def _make_page(rng: random.Random, n_words: int = 25) -> str:
    typical_hosts = [
        "www.a.com.au.example",
        "b.gov.au.example",
        "c.au.example",
        "www.auto.example",
    ]
    edge_case_hosts = [
        "d.com.example",
        "e.xb.example",
        "my-site.au.example",
        "CAPS.au.example",
        "",
        "[::1]:80",
    ]
    edge_case_hosts += ["f.au.example:8080", "me:x@g.au.example", "h.au.example?q=1"]
    scheme = rng.choice(["http"] * 6 + ["https"] * 6 + ["ftp"])
    uri = f"{scheme}://{rng.choice(typical_hosts * 5 + edge_case_hosts)}/{rng.choice(['', 'news', 'a/1', *TOWNS[:3]])}"
    dates = [f"{day(rng.uniform(0, 30)):%Y-%m-%dT%H:%M:%SZ}"] * 14 + [
        None,
        "unknown",
        "",
    ]
    dates += ["2024-02-30T00:00:00Z", "2024-01-07T23:59:59Z", "2024-01-08T00:00:00Z"]
    dates += ["2024-01-05T24:00:00Z", "2024-01-05T23:59:60Z", "2024-01-05T10:00:00Z "]
    vocabulary = [
        "the",
        "of",
        "port",
        "Bay",
        "naïve",
        "東京",
        TREE_EMOJI,
        "asha_1",
        "2elma",
        "firaé",
    ] * 4
    vocabulary += [
        f"{KELVIN_SIGN}orrithal",
        f"oa{KELVIN_SIGN}b",
        "X",
        "Route_66",
        *PHRASES,
    ]
    for name in rng.sample(HUBS + TOWNS, 4):
        vocabulary += [name.title(), name, name.upper()]
    separators = [" "] * 6 + [
        ", ",
        "\n",
        "-",
        "\r\n\r\n",
        "\t",
        "\N{NO-BREAK SPACE}",
        TREE_EMOJI,
    ]
    body = "".join(
        rng.choice(vocabulary) + rng.choice(separators)
        for _ in range(rng.randrange(n_words))
    )
    record_type = rng.choice(["conversion"] * 20 + ["metadata", "", None])
    length_template = rng.choice(
        ["{}"] * 20 + ["00{}", "{}0", "+{}", "9" * 25, "", None]
    )
    return record(uri, body, rng.choice(dates), record_type, length_template)


def _make_records(rng: random.Random) -> list[tuple]:
    base_url = "http://c.au.example"
    contents = [_make_page(rng) for _ in range(150)] + [
        _make_page(rng, 2500) for _ in range(3)
    ]
    contents += [
        "",
        "a fragment naming Asha and Elmb",
        record(None, "crawl notes", kind="warcinfo"),
        record("", "Asha Elmb"),
        record(
            "http://my-site.example/", f"quoting WARC-Target-URI: {base_url}/ Firc Oakd"
        ),
        record(f"{base_url}/cut", "Asha Firb")[:70],
        record(f"{base_url}/unclosed", "Asha Firb").removesuffix("\r\n\r\n"),
        record(f"{base_url}/all", ", ".join(TOWNS)),
        record(f"{base_url}/far", "Oakh to Ulmethal"),
    ]
    contents += (
        rng.sample(contents, 25)
        + [record(f"{base_url}/hot", " ".join(HUBS), None)] * 90
    )
    file_names = [
        f"seg-{n % 3}/part-{n}.warc.wet{'.gz' * (n % 2)}" for n in range(6)
    ] + EDGE_CASE_FILE_NAMES
    rng.shuffle(contents)
    rows = [
        (rng.choice(file_names), day(rng.randrange(160) / 4), content)
        for content in contents
    ]
    return [
        *rows,
        ("seg-9/blank.warc.wet", day(1), ""),
        ("seg-9/blank.wet.gz", day(1), ""),
    ]


def _make_deliveries(rng: random.Random) -> list[tuple]:
    def make_pages(count: int = 6) -> list[str]:
        return [_make_page(rng) for _ in range(count)]

    shared_pages = make_pages()
    page_with_markers = record(
        "http://c.au.example/q", "Asha WARC/1.0\r\nElmb\r\n\r\nWARC/1.0 Firc\r\n\r\n"
    )
    corrupt_gzip = bytearray(wet(make_pages(), packed=True))
    corrupt_gzip[-6] ^= 1
    payloads = {
        "in/plain.warc.wet": wet(shared_pages + [page_with_markers] + make_pages()),
        "in/deep/members.warc.wet.gz": wet(
            make_pages() + shared_pages + shared_pages[:1], packed=True
        ),
        "in/single.warc.wet.gz": gzip.compress(wet([*make_pages(), page_with_markers])),
        "in/markers.warc.wet": wet(
            ["", *make_pages(2), "", "\r\n\r\n", *make_pages(2), "", ""]
        ),
        "in/bytes.warc.wet": wet(make_pages()).replace(
            b"the", b"t\xffh\xe2\x82e\xed\xa0\x80"
        ),
        "in/preamble.warc.wet": b"\xef\xbb\xbf" + wet(make_pages(3)),
        "in/cut.warc.wet": wet(make_pages(3))[:-30],
        "in/torn.warc.wet.gz": wet(make_pages(), packed=True)[:-20],
        "in/flipped.warc.wet.gz": bytes(corrupt_gzip),
        "in/unpacked.warc.wet.gz": wet(make_pages()),
        "in/hollow.warc.wet.gz": gzip.compress(b""),
        "in/error.warc.wet": b"<Error>Asha Elmb</Error>",
        "in/empty.warc.wet": b"",
        "in/missing.warc.wet.gz": None,
    } | {
        name: wet(make_pages(2), packed=name.endswith(".gz"))
        for name in EDGE_CASE_FILE_NAMES
    }
    latest_deliveries = [(path, day(9), payload) for path, payload in payloads.items()]
    earlier_deliveries = [
        (path, day(2), wet(make_pages(), packed=path.endswith(".gz")))
        for path in (
            "in/plain.warc.wet",
            "in/torn.warc.wet.gz",
            "in/missing.warc.wet.gz",
        )
    ]
    return latest_deliveries + earlier_deliveries + latest_deliveries[1:2] * 8


def _make_gazetteer_row(rng: random.Random, name: str | None) -> tuple:
    lat = rng.choice(
        [rng.uniform(-12, 12)] * 12 + [None, 95.0, -90.0, 1e-5, float("nan")]
    )
    lng = rng.choice([rng.uniform(-12, 32)] * 12 + [None, 180.0, -200.0])
    population = rng.choice(
        [rng.randrange(1, 10**5)] * 12 + [None, 0, -3, 499_999, 500_000, 10**7]
    )
    admin = rng.choice(["West", "East", "Isles", "West, far", "(unknown)", "", None])
    return (name, lat, lng, "Testland", "XT", admin, None, population, population)


def _make_gazetteer_lines() -> list[bytes]:
    default_fields = b",-1.5,2.25,Testland,XT,West,,100,90"
    names = [
        b"Asha",
        b"ASHA",
        b" Newtown\t",
        b'"Elma, Upper"',
        b'"The ""Old"" Town"',
        b"",
        b"  ",
    ]
    names += [
        b'""',
        b"Bad\xffByte",
        "ÉCLAIR".encode(),
        b"#hash",
        b"back\\slash",
        b"O'Hara",
    ]
    numeric_cases = [
        b",,,,,,,,",
        b",95,.5,,,,,+7,-7",
        b",1e2,5.,,,,,9223372036854775807,0",
    ]
    numeric_cases += [
        b",NaN,1,,,,,,",
        b", 1,1,,,,,,",
        b",1d,1,,,,,,",
        b",1,1,,,,,1.0,",
        b",1,1,,,,,,12k",
    ]
    numeric_cases += [b",1,1,,,,,9223372036854775808,", b',"1.5",1,,," a, b ",,"7",']
    return [
        *(name + default_fields for name in names),
        *(b"Number%d" % n + fields for n, fields in enumerate(numeric_cases)),
        b"city,lat,lng,country,iso2,admin,capital,population,population_proper",
        b"",
        b" ",
        b"Lonely",
        b"Commas,,",
        b"Late,,x",
        b"Short,1,2",
        b"Long" + default_fields + b"," + b"remark, " * 30_000,
        b"Trailing" + default_fields + b",",
        b"Ashb" + default_fields,
        b"Ashb,,,,,,,,",
    ]


def _make_edge_rows(rng: random.Random) -> list[tuple]:
    pairs = [
        pair for i in range(0, 40, 8) for pair in combinations(TOWNS[i : i + 8], 2)
    ]
    pairs = rng.sample(pairs, 100) + list(combinations(HUBS, 2))
    pairs += [("abervarn", name) for name in TOWNS[::2] + EDGE_CASE_NAMES]
    pairs += [(hub, rng.choice(TOWNS)) for hub in HUBS * 3] + list(
        pairwise(EDGE_CASE_NAMES)
    )
    pairs += pairwise(["yewh", *(f"link{n * 7 % 30:02d}" for n in range(30))])
    pairs += [
        ("isle1", "isle2"),
        ("isle3", "isle4"),
        ("isle4", "isle5"),
        ("isle3", "isle5"),
    ]
    pairs += rng.choices(pairs, k=200) + [("abervarn", "brenzamund")] * 200
    export_dates = [day(7 * week).date() for week in range(4)]
    weights = [2, 2, 3, 4, 9, 20]
    rows = [
        (rng.choice(export_dates), *rng.sample(pair, 2), rng.choice(weights))
        for pair in pairs
    ]
    invalid_edges = [
        (None, "asha", 2),
        ("asha", None, 2),
        ("asha", "asha", 2),
        ("asha", "ghost", None),
    ]
    invalid_edges += [("asha", "ghost", 0), ("abervarn", "brenzamund", -4)]
    rng.shuffle(rows)
    return rows + [(day(70).date(), *row) for row in invalid_edges]


def _make_adjacency_lines(rng: random.Random) -> list[str]:
    lines = [
        " ".join([name, *rng.sample(TOWNS, rng.randrange(4))]) for name in TOWNS[:34]
    ]
    lines += [
        f"{src} {dst}" for src, dst in pairwise(f"link{n:02d}" for n in range(30))
    ]
    return [
        *lines,
        *lines[:3],
        "abervarn\tasha  ashb abervarn asha ",
        " abervarn link00 Asha é",
        "asha gate\x0bleft\x0cright",
        "ashb gate abervarn",
        "gate ulmethal",
        "left ulmethal",
        f"no\N{NO-BREAK SPACE}break {TREE_EMOJI} {LIGATURE}",
        "",
        " \t",
        "hermit",
    ]


def _make_boundary_files() -> list[tuple]:
    def make_box(west: float, south: float, east: float, north: float) -> list:
        return [
            [west, south],
            [east, south],
            [east, north],
            [west, north],
            [west, south],
        ]

    def make_feature(name: str, kind: str | None, coordinates=None, **extra) -> dict:
        geometry = kind and {"coordinates": coordinates, "type": kind}
        return dict(
            type="Feature", properties={"STATE_NAME": name}, geometry=geometry, **extra
        )

    def to_geojson(*features: dict) -> str:
        return json.dumps({"type": "FeatureCollection", "features": features}, indent=1)

    concave_ring = [[8, -9], [25, -10.5], [14, 0.25], [26, 9], [8.5, 10], [8, -9]]
    states_json = to_geojson(
        make_feature("Nowhere", None, id="7"),
        make_feature(
            "West",
            "Polygon",
            [make_box(-10, -10, 10, 10), make_box(-5, -5, 5, 5)],
            id=1,
        ),
        make_feature("Dot", "Point", [1.5, 2.5], id=2.5),
        make_feature("East", "Polygon", [concave_ring]),
        make_feature(
            "Isles",
            "MultiPolygon",
            [[make_box(-3, -3, 3, 3)], [make_box(27, -8, 31, 8)]],
            id=2**40,
        ),
    )
    return [
        ("states.json", states_json),
        (
            "_odd name.json",
            to_geojson(make_feature("Shiré", "Polygon", [make_box(0, 0, 1, 1)], id=0)),
        ),
        ("hollow.json", to_geojson(make_feature("Hollow", "Polygon"))),
        ("cut.json", states_json[:-40]),
        ("none.json", to_geojson()),
        (
            "single.json",
            json.dumps(make_feature("Alone", "Polygon", [make_box(0, 0, 1, 1)])),
        ),
        ("other.json", states_json.replace("FeatureCollection", "Topology")),
        ("blank.json", ""),
    ]
