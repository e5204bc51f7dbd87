"""Small edge-case input tables, each skewed so that one key has about a third of the rows.

All names, addresses, phone numbers, emails and corrupted files are synthetic test data.
"""

import io
import math
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.functions.network import TENSOR_SHAPES
from tests.support import write_table

PRICES = [
    "$12.50",
    "12.5 USD",
    "€10,00",
    "22$75¢",
    "€50¢5",
    "EUR 7",
    "40.$",
    "$.99",
    "$1,234.56",
    "-5.00 $",
    "£10",
    "free",
    "",
    None,
    "uSd 0.00005",
    "1.99995",
    "99999999999999.99995",
    "٣ usd",
    "007\n50",
]
TIMES = [
    "2024-3-4",
    "2024/03/04 10:00",
    "11:00, 03/04/24",
    "4-Mar-2024",
    "04-MARCH-24",
    "2024-sept-04",
    "13/04/24",
    "24-03-04",
    "32-03-04",
    "03/04/76",
    "03/04/77",
    "2024-13-04",
    "02/30/2024",
    "1677-12-31",
    "2261-12-31",
    "4-Marc-2024",
    "3/4/024",
    "12024-03-045",
    "2024-000000003-0004",
    "0/0/0",
    "1-1e1-2024",
    "04.03.2024 10:00",
    "13.03.2024",
    "45.03.0012",
    "Mon Mar  4 10:00:00 2024",
    "March 4, 2024",
    "10:00:00 A.M., 4 March 2024",
    "20240304",
    "x20240304",
    "202403041",
    "20240304 5 may 2024",
    "31 April 2023",
    "at\n4 sept 2024",
    "10:15",
    "pending",
    "",
    None,
    "2024-12-30",
    "2025-01-02",
]


def _random_timestamp(random):
    return datetime(2024, 3, 1) + timedelta(
        days=random.choice([0, 5, 10, 11, 200, 306, 310, 500])
    )


def shop_orders(random):
    rows = [
        (
            7 * n,
            random.choice(["A", "A", "A", "b/c=1", ""]),
            random.choice([1, 1, 1, None, 99, *range(2, 9)]),
            random.choice([10, 10, 10, 10, None, 99, *range(11, 17)]),
            random.choice([1, 1, 2, 3, 0, -2, None, 40]),
            random.choice(PRICES),
            (
                random.choice(TIMES)
                if n % 3
                else f"2024-{random.randint(2, 3)}-{n % 28 + 1}"
            ),
            _random_timestamp(random),
        )
        for n in range(700)
    ]
    rows += [(9000, "only orders", None, None, None, None, None, datetime(2025, 1, 1))]
    rows += [
        (9001, "A", 2, 11, 2**31 - 1, "€99999.9999", "no date", datetime(2025, 1, 1))
    ]
    return rows + rows[:40] + [rows[41]] * 200


def shop_users(random):
    phones = [
        "(555) 010-0001",
        "555.010.0001",
        "+1 555-010-0001",
        "0055",
        "none",
        "-",
        "NULL",
        "",
        None,
    ]
    rows = [
        (
            300_001 * (n - 50),
            random.choice(["A", "A", "A", "b/c=1", ""]),
            random.randint(1, 30),
            random.choice([f"Name {n}", None, "N/A", " ", "nan"]),
            random.choice([f"Road {n}\nTown", None, "", "-"]),
            "000" if n % 2 else random.choice([*phones, str(n), str(n)]),
            random.choice(
                [f"u{n}@example.org", f" U{n - 2}@Example.org ", "nobody", None, "null"]
            ),
            _random_timestamp(random),
        )
        for n in range(260)
    ]
    shuffled_ids = random.sample(range(1000, 1300), 300)
    chained_accounts = [
        (
            row_id,
            "only users",
            n,
            None,
            None,
            str(n // 2),
            f"{(n + 1) // 2}@example.org",
            _random_timestamp(random),
        )
        for n, row_id in enumerate(shuffled_ids)
    ]
    return rows + chained_accounts


def shop_books(random):
    authors = [
        "B Two, A One",
        "A One,B Two",
        "\tA One\xa0, A One",
        "Émile, Zed,",
        "a one",
        "",
        None,
        "𝒜, ｚ",
    ]
    return [
        (
            5 * n,
            random.choice(["A", "A", "b/c=1", "", "only books"]),
            random.randint(10, 20),
            random.choice(["Alpha", "Alpha", None]),
            random.choice(authors),
            random.choice(["Tales", None]),
            random.choice(["P", "P", "P", "NULL", None]),
            random.choice(["2001", "2001", "2001", "", None]),
            _random_timestamp(random),
        )
        for n in range(150)
    ]


def to_parquet_bytes(columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size=7)
    return buffer.getvalue()


def shop_files(random):
    users = (
        "\N{BYTE ORDER MARK}email,id,extra,name,phone,address\r\n\r\n"
        'a@example.org,1,x,,(555) 01,"Road 1,\r\n""Old"" Town"\r\n'
        'N/A,2,x,Ann,555.01,"NULL",surplus\r\n,x7,,Bo "B" Kim,555 01\r\n'
        ",9223372036854775808,,Cy,007, \r\n"
        '""\r\n,3,,Di,,\r\n'
    ).encode()
    books = (
        "# shelf\n- :id: 10\n  :title: 'It''s: long\n    and folded'\n"
        '  :author: "B,\\tA"\n  :year: 0\n'
        "- {'::id': 11, title: 1.50, author: ~, year: '0', publisher: 'NULL', genre: [a], x: 1}\n"
        "- :id: by hand\n  :author: &name Émile\n  :publisher: NULL\n  :year: 2024-01-01\n"
        "- :id: 12\n  :author: *name\n  :title: yes\n  :genre:\n- {}\n"
    ).encode()

    def make_orders(count=30, **overrides):
        columns = {
            "timestamp": pa.array(
                [random.choice(TIMES) for _ in range(count)], pa.large_string()
            ),
            "note": pa.nulls(count),
            "book_id": pa.array(
                [random.choice([10, 10, 11, 12, None]) for _ in range(count)],
                pa.int16(),
            ),
            "user_id": pa.array(
                [random.choice([1, 2, 3, None]) for _ in range(count)], pa.int64()
            ),
            "quantity": pa.array(
                [random.choice([1, 2, None]) for _ in range(count)], pa.int64()
            ),
            "unit_price": pa.array(
                [random.choice(PRICES) for _ in range(count)], pa.string()
            ).dictionary_encode(),
        }
        return to_parquet_bytes(columns | overrides)

    folders = {
        "DATA1": (users, make_orders(), books),
        "DATA02": (users, make_orders(90), books),
        "DATA3": (b"id,name,address,phone,email", make_orders(0), b"[]"),
        "DATA4": (
            b'id,name,address,phone,email\n1,"cut',
            make_orders()[:-9],
            b"- :id: 1\n- 'cut",
        ),
        "DATA5": (
            b"1,Ann,Road,555,a@example.org\n",
            make_orders(quantity=["1"] * 30),
            b":id: 1\n",
        ),
        "DATA6": (b"id,name,address,phone,email\n1,\xff", b"", b"- :id: 1\n- text\n"),
        "DATA7": (users, make_orders(), b""),
    }
    names = ("users.csv", "orders.parquet", "books.yaml")
    files = [
        (f"data/{d}/{name}", data)
        for d, contents in folders.items()
        for name, data in zip(names, contents)
    ]
    unmatched_paths = [
        "data/DATA8/users.csv.bak",
        "data/DATA1/old/users.csv",
        "data/DATAX/users.csv",
        "users.csv",
    ]
    return files + [(path, users) for path in unmatched_paths]


def catalog_dumps(random):
    def make_record(valid_year=True, **overrides):
        fields = {
            "id": random.choice([1, 2**64, *range(2, 30)]),
            "title": random.choice(
                [
                    '"Plain"',
                    r'"Part: :id=>nil, {\"two\"} \\"',
                    '" é\\u00e9 "',
                    "nil",
                    "7",
                ]
            ),
            "author": '"A One"',
            "genre": random.choice(['""', "null", '[1, {:a=>"b"}]']),
            "publisher": "true",
            "year": random.choice(
                [2001, 2002, -9999]
                if valid_year
                else [2001, 10000, "nil", "2001.0", '"2001"', 2**31]
            ),
            "price": random.choice(
                [
                    '"$10.00"',
                    '"€5.5"',
                    '"12.50"',
                    '"$1234567"',
                    '"$5.555"',
                    '"$1\\n"',
                    '""',
                    '"𝒜.1"',
                ]
            ),
        } | overrides
        pairs = [
            f":{key}{random.choice(['=>', ' => '])}{value}"
            for key, value in fields.items()
            if value != "absent"
        ]
        return "{" + ", ".join(random.sample(pairs, len(pairs))) + "}"

    def make_dump(records):
        return "[" + ",\n ".join(records) + "]"

    bodies = [
        make_dump(make_record(id=n) for n in random.sample([2**64, *range(1, 30)], 9))
        for _ in range(10)
    ]
    bodies += [
        make_dump(make_record(valid_year=False) for _ in range(12)) for _ in range(3)
    ]
    bodies += [
        make_dump([make_record(id=1)] * 70),
        make_dump([make_record(id=40, year=1900)]),
        make_dump([make_record(id=40, year=1901)]),
        make_dump(
            [
                make_record(id="nil"),
                make_record(id="nil"),
                make_record(id=10**38),
                make_record(id="1e3"),
                make_record(price="nil"),
                "{}",
            ]
        ),
        make_dump(
            [
                make_record(id=41, genre="absent"),
                make_record(id=42, price=5, nil_count="nil"),
            ]
        ),
        make_dump([make_record(id=43)[:-1] + ", :id=>44}"]),
        make_dump([make_record(id=45, title='"' + 'long \\" ' * 5000 + '"')]),
        bodies[0],
        bodies[1][:-30],
        *(
            " [ ] ",
            "",
            "nil",
            "[nil]",
            "[1]",
            "[[]]",
            make_record(),
            "[] []",
            "[],[]",
            "[{:id=>1},]",
            "[{:id=>01}]",
        ),
        *(
            "[{:id=>'1'}]",
            '[{"id":1}]',
            "[{:id=>NaN}]",
            "[{:id=>nile}]",
            "[{:id=>:name}]",
        ),
    ]
    return [(11 * n, body, _random_timestamp(random)) for n, body in enumerate(bodies)]


def stored_files(random):
    files = {
        f"vault/inbox/{n}": b"copy" if n % 2 else random.randbytes(n)
        for n in range(1100)
    }
    files |= {f"mirror/inbox/{n}": files[f"vault/inbox/{n}"] for n in range(5)}
    files |= {
        "top": b"abc",
        "vault/a/empty": b"",
        "mirror/a/empty": b"",
        "vault/a/_raw": b"\x00\xff",
        "mirror/a/_raw": b"\x00\xfe",
        "vault/a/.hidden": b"x",
        "vault/dots/.keep": b"",
        "vault/.git/head": b"x",
        "vault/a/b/é x+%20.gz": b"\r\n",
        "mirror/a/extra": b"abc",
        "vaulted/x": b"y",
    }
    return [
        (path, content, _random_timestamp(random)) for path, content in files.items()
    ]


def _readings(values):
    return [
        (
            value
            if value is None or isinstance(value, str)
            else repr(value).replace(".", ",")
        )
        for value in values
    ]


def mine_rows(random):
    def make_noisy_series(count, baseline, slope=0.0):
        outlier_factors = (random.choice([1] * 12 + [0, 3, 9]) for _ in range(count))
        return [
            round((baseline + slope * n + random.gauss(0, 4)) * factor, 2)
            for n, factor in enumerate(outlier_factors)
        ]

    edge_cases = [
        "#N/A",
        "NaN",
        "1.234,5",
        " 12,5 ",
        "1,5E+2",
        "1e999",
        "",
        None,
        "+,5",
        "7,",
        "1d",
        "\t1",
        "-0",
    ]
    sheets = {
        1: {
            "North": make_noisy_series(330, 100, 0.2),
            "<South & Co>": [
                None if n % 97 == 50 else v
                for n, v in enumerate(make_noisy_series(330, 50))
            ],
            "Halt": [0 if 100 < n < 160 else 20 + n % 3 for n in range(330)],
            "Dips": [{7: None, 40: 3, 200: 11}.get(n, 80 + n % 5) for n in range(330)],
            "Flat": [0.1] * 330,
            "Blank": [None] * 330,
        },
        2: {
            "North": [10, 11, 9, 10, 12, 10, 11, 50, 10, 9, 11, 1],
            "Flat": [5] * 11 + [6.0005],
        },
        3: {
            "Odd": edge_cases * 2,
            "Negative": make_noisy_series(26, -40),
            "total": [1] * 26,
            None: [5] * 26,
        },
        4: {"One": [3]},
        5: {"Two": [3, 9], "": [1, 1]},
        6: {
            "Zero": [0] * 8 + [1, -1, 0, 0, 0, 0, 0, 0, 2, -2],
            "Line": [2.5 * n for n in range(18)],
        },
        7: {"Steep": [1, 2, 3, 4, *(10.0**n for n in range(2, 14, 2))]},
        8: {
            "Offset": [1e6 + v for v in make_noisy_series(40, 10)],
            "Ties": [9 if n in (3, 30) else n % 2 for n in range(40)],
        },
    }
    dates = [
        "2024-03-04",
        "3/4/2024",
        "2024-03-04 10:15:00",
        "2024-3-4",
        "2/30/2024",
        "2024-03-04 24:00:00",
        "",
        None,
    ]
    rows = []
    for sheet_id, mines in sheets.items():
        for n, readings in enumerate(zip(*map(_readings, mines.values()))):
            date_text = (
                f"{datetime(2024, 1, 1) + timedelta(n):%F}"
                if n % 5
                else random.choice(dates)
            )
            rows.append(
                (
                    10 * n + sheet_id - 200,
                    sheet_id,
                    date_text,
                    list(zip(mines, readings)),
                    _random_timestamp(random),
                )
            )
    rows.append(
        (
            9001,
            3,
            " 2024-03-04",
            [("Odd", "x"), None, ("Odd", "2"), ("Late", "4")],
            _random_timestamp(random),
        )
    )
    rows.append((9002, 9, None, [], _random_timestamp(random)))
    return rows


def sheet_exports(random):
    long_csv = "Date,Pit\n" + "".join(
        f'1/{n % 28 + 1}/2024,"{n % 7 + 90 * (n % 41 == 0)},5"\n' for n in range(130)
    )
    tabs = {
        1: [
            'Date,A,B\n2024-01-01,"10,50",1\n2024-01-02,2,2\n1/3/2024,3,3\n',
            "A,Date,C\n10.5,2024-01-01,\n5,1/2/2024,7",
        ],
        2: [long_csv, long_csv, "<html>Please sign in</html>", ""],
        3: [
            '\r\n"Pit, ""deep""",Date,A,A,Date,,total\r\n\r\n'
            '"1,5",x,2,3,y,4,5,6\r\n,\r\n"a\nb"\r\n \r\n'
        ],
        4: ["Date,A\n2024-01-01,1\n", "Date,A\n"],
        5: ['Date,A\n2024-01-01,"cut', 'Date,A\n"x"y,1', "date,A\n2024-01-01,1"],
        6: ["Date\n2024-01-01\n"],
        7: ["Date,A\nbad,\n", "Date,A\n2024-01-01,\n", "Date,A\n2024-01-02,\n,\n"],
    }
    ids = iter(sorted(random.sample(range(100), 40)))
    return [
        (next(ids), tab_id, body, datetime(2024, 1, 1 + n // 2))
        for tab_id, bodies in tabs.items()
        for n, body in enumerate(bodies)
    ]


def detector_requests(random):
    return [
        (
            n,
            random.choice([1, 1, 1, 2, 3, 6, 7, 8, 77]),
            random.choice([None, None, None, "North", "total", "Nowhere"]),
            random.choice(
                ["iqr", "zscore", "moving_average", "grubbs"] * 4 + ["IQR", None]
            ),
            random.choice(
                [None, None, 0.0, 0.01, 0.1, 0.3, 0.5, 1.0, 10.0, 11.0, math.nan]
            ),
            random.choice([None, 1, 2, 7, 30, 31]),
            random.choice([None, "both", "max", "min", "MAX"]),
        )
        for n in range(300)
    ]


def events(random):
    values = [
        None,
        math.nan,
        math.inf,
        500.0,
        -80.0,
        *(float(n % 9) for n in range(40)),
    ]
    rows = [
        (n // 2, random.choice([1, 1, 2, 3, 4, None]), random.choice(values))
        for n in range(300)
    ]
    return rows + rows[:50] + [(900, 5, 0.1)] * 70 + [(901, 6, 1.0)]


# Active segments for each digit on a seven-segment display, and each segment's pixel region.
_DIGIT_SEGMENTS = (
    "abcdef",
    "bc",
    "abdeg",
    "abcdg",
    "bcfg",
    "acdfg",
    "acdefg",
    "abc",
    "abcdefg",
    "abcdfg",
)
_SEGMENTS = {
    "a": np.s_[4:7, 8:20],
    "b": np.s_[4:15, 17:20],
    "c": np.s_[13:24, 17:20],
    "d": np.s_[21:24, 8:20],
    "e": np.s_[13:24, 8:11],
    "f": np.s_[4:15, 8:11],
    "g": np.s_[13:16, 8:20],
}


def render_digit(digit, random):
    image = np.array([random.randrange(40) for _ in range(784)]).reshape(28, 28)
    for segment in _DIGIT_SEGMENTS[digit]:
        image[_SEGMENTS[segment]] += 200
    return np.roll(image, (random.randint(-1, 1), random.randint(-1, 1)), (0, 1))


def digit_samples(random):
    rows = [
        (
            "test" if n % 7 == 0 else "train",
            render_digit(n % 10, random).ravel().tolist(),
            n % 10,
        )
        for n in range(490)
    ]
    pixels = rows[1][1]
    rows += [rows[1]] * 210 + [
        ("train", pixels[1:], 1),
        ("test", [None, *pixels[1:]], 1),
    ]
    rows += [("train", pixels, 10), ("spare", pixels, 1)]
    return [(3 * n, *row) for n, row in enumerate(rows)]


def digit_scans(random):
    def make_noise_image(height, width, channels):
        return (
            height,
            width,
            channels,
            [random.randrange(256) for _ in range(height * width * channels)],
        )

    images = [
        (
            56,
            84,
            1,
            np.kron(render_digit(n % 10, random), np.ones((2, 3), int))
            .ravel()
            .tolist(),
        )
        for n in range(24)
    ]
    images += [
        images[0],
        make_noise_image(1, 1, 3),
        make_noise_image(16, 45, 3),
        make_noise_image(29, 27, 1),
        (5, 5, 1, [0] * 25),
    ]
    invalid_images = [
        (None, None, None, None),
        (2, 2, 1, [1, 2, 3]),
        (0, 0, 1, []),
        (-1, -1, 1, [1]),
        make_noise_image(2, 2, 4),
        (1, 2, 1, [0, None]),
        (1, 2, 1, [256, 0]),
        (1, 2, 1, [-1, 0]),
        (2**31 - 1, 2**31 - 1, 3, [1]),
    ]
    rows = [
        (random.choice(["digits", "digits", "Digits", ""]), *image)
        for image in images + invalid_images[1:]
    ]
    return [
        (2 * n, *row, _random_timestamp(random))
        for n, row in enumerate([*rows, ("broken", *invalid_images[0])])
    ]


def digit_model(random):
    return [
        (
            name,
            list(shape),
            [
                random.gauss(0, 1.5 / math.sqrt(math.prod(shape[:-1]) + 9))
                for _ in range(math.prod(shape))
            ],
        )
        for name, shape in TENSOR_SHAPES.items()
    ]


BUILDERS = (
    shop_orders,
    shop_users,
    shop_books,
    shop_files,
    catalog_dumps,
    stored_files,
    mine_rows,
    sheet_exports,
    detector_requests,
    events,
    digit_samples,
    digit_scans,
    digit_model,
)


def write_all(folder):
    for builder in BUILDERS:
        random = Random(builder.__name__)
        rows = builder(random)
        write_table(folder, builder.__name__, random.sample(rows, len(rows)))
