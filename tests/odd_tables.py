"""Small synthetic test tables. Much of the data is deliberately malformed.

Each growing table is skewed: one key, file, friend or point accounts for about a third of the rows.
"""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyweave.plans.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float32()),
}
_START_TIME = datetime.datetime(2025, 3, 3)

_TOKENS = (
    "the The THE cat cat, \"cat\" Cat's dog well-known wellknown r2d2x a+b $5 2020 ... I'll go é é Ünï ЖУК 山水画 "
    "\U00010400\U00010400\U00010400 \U0001f33f\U0001f33f ｚｅｄ ٣٤٥ <b>bold</b> --- \\N null"
).split(" ") + ["a\x0bb", "no\xa0break", "wide　gap", "line sep", "next\x85"]


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(field, _ARROW_TYPES[data_type]) for field, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "corpus_lines": _generate_corpus_lines(rng),
        "stop_entries": list(
            enumerate(
                ["the", "the", "The", "i'll", " dog", "go", "unused", "", None, "жук"]
            )
        ),
        "skip_patterns": [
            (3, "[<>]"),
            (1, "</?[a-z]>"),
            (2, "^[ \\t]+"),
            (7, "-{2,}"),
            (9, "a.b$"),
        ],
        "count_lines": _counts(rng),
        "friend_lines": _generate_friend_lines(rng),
        "point_lines": _points(rng),
        "center_lines": [
            (5, "80.5,20\t1,2#"),
            (2, "10,1e1\t"),
            (3, "10,10\t3,4#"),
            (7, "-9000,0\t"),
            (9, "50,90\t"),
        ],
        "kmeans_runs": [
            (1, 2, 2, "10,10, 9E1 ,90"),
            (2, 0, 1, "0,0"),
            (3, 4, 3, "5,5,5,5,-900,-900"),
            (4, -1, 1, "0,0"),
            (5, 1, 0, ""),
            (6, 1, 2, "1,2,3"),
            (7, 1, 1, "1,NaN"),
            (8, None, 1, "1,2"),
            (9, 1, 1, None),
            (10, 1, 1, "1e999,1_0"),
        ],
        "embeddings": _generate_embeddings(rng),
        "student_records": _generate_student_records(rng),
        "cell_mutations": _generate_mutations(rng),
        "cell_gets": [
            (get_id, _key(rng), _random_family(rng), _random_timestamp(rng))
            for get_id in range(120)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return {
        **tables,
        "friend_removals": _generate_friend_removals(rng),
        "cell_scans": _generate_cell_scans(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    # Use 12-hour steps so that ties and timestamps exactly at midnight are common.
    return _START_TIME + datetime.timedelta(hours=12 * rng.randrange(56))


def _random_event_times(rng: random.Random) -> tuple:
    arrived_at = _random_timestamp(rng)
    delay = rng.choice([0, 5, 5, 3600, 3600.000001, 700_000, -60, None])
    return (
        None if delay is None else arrived_at - datetime.timedelta(seconds=delay)
    ), arrived_at


def _make_line_rows(
    rng: random.Random, lines: list[str | None], paths: list[str]
) -> list[tuple]:
    return [
        (7 * i - 100, rng.choice(paths), line, *_random_event_times(rng))
        for i, line in enumerate(lines)
    ]


def _generate_corpus_lines(rng: random.Random) -> list[tuple]:
    def make_line() -> str:
        tokens = rng.choices(
            [*_TOKENS, "hot"],
            [1] * len(_TOKENS) + [len(_TOKENS) / 2],
            k=rng.randrange(1, 12),
        )
        return "".join(
            token + rng.choice([" ", " ", "  ", "\t", "\x0c"]) for token in tokens
        )

    lines = [make_line() for _ in range(200)] + [
        None,
        "",
        " \t",
        "12 ..",
        "x a\x85b",
        "long line " * 3000,
    ]
    paths = (
        ["inbox/big.txt"] * 6
        + [f"{directory}/{i}.txt" for directory in "ab" for i in range(6)]
        + ["loose"]
    )
    rows = _make_line_rows(rng, lines, paths)
    return (
        rows
        + rows[:20]
        + rows[:1] * 40
        + [(10**12, "a/wordless.txt", "1 2", *_random_event_times(rng))]
    )


def _counts(rng: random.Random) -> list[tuple]:
    lines = [f"{rng.choice(_TOKENS)}\t{rng.randrange(50)}" for _ in range(80)]
    lines += [
        "edge\t2147483647",
        "over\t2147483647",
        "over\t1",
        "huge\t9999999999",
        " padded \t007",
        "zero\t0",
    ]
    lines += [
        None,
        "",
        "no tab",
        "\t5",
        "two\ttabs\t5",
        "a\t",
        "a\t-1",
        "a\t1.5",
        "a\t12345678901",
        "a\t5\x85",
        "a\t٣",
    ]
    return [
        row[:3]
        for row in _make_line_rows(rng, lines, ["archive/1", "archive/2", "archive/3"])
    ]


def _generate_friend_lines(rng: random.Random) -> list[tuple]:
    people = [str(i) for i in range(40)] + [
        "07",
        "Ann",
        "ann",
        "é",
        "a]",
        "[b",
        "no\xa0break",
    ]
    lines = []
    for person in people:
        hubs = [
            hub
            for hub, probability in (("7", 0.9), ("23", 0.5), ("3", 0.3))
            if rng.random() < probability
        ]
        for friends in (hubs, rng.choices(people, k=rng.randrange(3))):
            lines.append(f"{person}, {' '.join(friends)}")
    lines += [
        "5, " + " ".join(people),
        " two\twords ,\t7\x0b9  9 ",
        "alone, alone",
        "twin1, p q r",
        "twin2, r q p",
    ]
    lines += [f"chain{i}, chain{i + 1}" for i in range(5)] + [
        "chain0, 1",
        "isle1, isle2",
        "nobody,",
    ]
    lines += [None, "", " \t", "no comma", "a, b, c", " , 7", ","]
    return _make_line_rows(
        rng,
        lines + lines[:15],
        ["campus/1", "campus/2", "mobile/1", "odd [name]*/1", "loose"],
    )


def _generate_friend_removals(rng: random.Random) -> list[tuple]:
    edges = [
        (str(rng.randrange(40)), rng.choice(["7", "7", "3", "07", " 7", "7 3", ""]))
        for _ in range(30)
    ]
    edges += [
        ("23", None),
        ("twin1", None),
        ("23", "7"),
        ("5", "5"),
        ("isle2", "isle1"),
        ("unknown", None),
    ]
    edges += [(None, "7"), (None, None), ("", None), ("7 ", None)]
    return [
        (removal_id, *edge, _random_timestamp(rng))
        for removal_id, edge in enumerate(edges + edges[25:])
    ]


def _generate_cell_scans(rng: random.Random) -> list[tuple]:
    ranges = [
        (_key(rng), _key(rng), rng.choice([None, _random_family(rng)]))
        for _ in range(40)
    ]
    ranges += [("7", "7 ", None)] * 15 + [
        (None, None, None),
        ("", "", "Home"),
        ("é", None, None),
        ("1", "9", ""),
    ]
    return [(scan_id, *bounds) for scan_id, bounds in enumerate(ranges)]


def _points(rng: random.Random) -> list[tuple]:
    centers = [(15, 20), (80, 30), (45, 85)]
    lines = [
        f"{rng.gauss(x, 9):.3f},{rng.gauss(y, 6):.2f}"
        for x, y in rng.choices(centers, k=160)
    ] + ["0,0"] * 80
    lines += [
        " 7 , -.5 ",
        "+3.,1.2E1",
        '1,2,a "note"\twith,commas',
        "1,2,",
        "3,4, ",
        "4000,-3000",
        "-0,101.5",
    ]
    lines += [
        None,
        "",
        "  ",
        "\t",
        "x,y",
        "1;2",
        "1,",
        ",1",
        "NaN,1",
        "1,Infinity",
        "1e999,1",
        "1d,2",
        "0x1,2",
    ]
    lines += ["1,2\x85", "\t1,2", "٣,4", "1.2.3,4", ".,1", "1e,2"]
    return _make_line_rows(rng, lines, ["points/1", "points/2"])


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [[rng.gauss(i % 3, 1) for _ in range(64)] for i in range(30)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        [None] + [1.0] * 63,
        [float("nan")] * 64,
        [float("inf")] * 64,
    ]
    return list(enumerate(invalid_vectors + vectors[:1] + vectors))


def _key(rng: random.Random) -> str | None:
    return (
        "7"
        if rng.random() < 1 / 3
        else rng.choice([*map(str, range(1, 24)), "07", "7 ", "", None])
    )


def _random_family(rng: random.Random) -> str | None:
    return rng.choice(
        ["Courses"] * 4 + ["Description", "Home", "Contact", "Clubs", "courses", None]
    )


def _random_score(rng: random.Random) -> str | None:
    if rng.random() < 0.8:
        return str(rng.randrange(30, 101))
    return rng.choice(
        [None, "", "absent", "-1", "999", "1000", "88.5", " 90", "007", "90\n", "٩٠"]
    )


def _random_province(rng: random.Random) -> str | None:
    return rng.choice(["North", "North", "South", "NORTH", "", None])


def _generate_student_records(rng: random.Random) -> list[tuple]:
    def make_record(record_id: int) -> tuple:
        name = rng.choice(["Ann Example", "", None])
        email = rng.choice([f"s{record_id}@school.example", None])
        return (
            record_id,
            _key(rng),
            name,
            *(_random_score(rng) for _ in range(4)),
            _random_province(rng),
            _random_score(rng),
            email,
        )

    return [make_record(record_id) for record_id in range(-5, 70)] + [
        (100, "blank", *[None] * 8)
    ]


def _generate_mutations(rng: random.Random) -> list[tuple]:
    qualifiers = {
        "Courses": ["Chinese", "Math", "Physics", "English", "math", "Math 2", None],
        "Description": ["Name", "Height", "Note"],
        "Home": ["Province"],
    }

    def make_mutation() -> tuple:
        seq = rng.randrange(-20, 200)
        key = _key(rng)
        family = _random_family(rng)
        if rng.random() < 0.03:
            return (
                seq // 2,
                "delete",
                key,
                rng.choice([None, "Home"]),
                None,
                None,
                *_random_event_times(rng),
            )
        qualifier = rng.choice(qualifiers.get(family, ["Email"]))
        value = _random_province(rng) if family == "Home" else _random_score(rng)
        return (
            seq,
            rng.choice(["put"] * 30 + ["PUT", "increment", None]),
            key,
            family,
            qualifier,
            value,
            *_random_event_times(rng),
        )

    rows = [make_mutation() for _ in range(900)]
    rows += [
        (300, "put", "7", "Courses", f"own{i}", "a;b=c\nd", *_random_event_times(rng))
        for i in range(30)
    ]
    tied_puts = [
        ("put", "tie", "Home", "Province", value)
        for value in ("a", "B", "ｚ", "\U0001f33f")
    ]
    tied_put_and_delete = [
        ("put", "gone", "Home", "Province", "x"),
        ("delete", "gone", None, None, None),
    ]
    return (
        rows
        + rows[:40]
        + [
            (5, *row, *_random_event_times(rng))
            for row in tied_puts + tied_put_and_delete
        ]
    )
