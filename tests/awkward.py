"""Generators for small edge-case input tables. All text, including the corrupted bytes, is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linemill.sources.tables import SCHEMAS
from tests.model import MAX_LONG, MIN_LONG, sorted_lines

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

TEXTS = [
    *(
        "",
        "10",
        "9",
        "B",
        "a",
        "a b",
        "ab",
        "a.b",
        "a\0",
        "\x1f",
        "%_*[x]\\",
        "'\"",
        "${user.name}",
        BOM,
    ),
    *map(
        chr, (0xE9, 0xD7FF, 0xE000, 0xFF0A, 0xFFFD, 0xFFFF, 0x10000, 0x1F9ED, 0x10FFFF)
    ),
    *(
        f"shared beginning {'x' * 300}{suffix}"
        for suffix in ("", "a", chr(0xFF0A), chr(0x1F9ED))
    ),
    *(f"word{index}" for index in range(30)),
]
NUMBERS = [
    MIN_LONG,
    MIN_LONG + 1,
    -3,
    0,
    1,
    2,
    10,
    111_111_111,
    111_111_112,
    999_999_999,
    MAX_LONG - 1,
    MAX_LONG,
]
MALFORMED = [
    None,
    "",
    " \t",
    "\xa0",
    "42",
    "5.",
    ".",
    ". x",
    "1e3. x",
    "\x015. x",
    f"{MAX_LONG + 1}. x",
    f"{BOM}5. x",
]
IDS = [MIN_LONG, -7, 0, 1, 2, 3, 5, 8, 2**40, MAX_LONG]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def generate_edge_case_records(rng: random.Random, count: int) -> list[tuple[int, str]]:
    """Generate skewed records, about a third of which are duplicates of a single hot key."""
    numbers = [*NUMBERS, *(rng.randrange(10**9) for _ in range(count))]
    return [
        (7, "hot") if rng.random() < 1 / 3 else (rng.choice(numbers), rng.choice(TEXTS))
        for _ in range(count)
    ]


def generate_edge_case_lines(rng: random.Random, count: int) -> list[str | None]:
    line_formats = ["{}. {}", "{}. {}", "{}.{} ", "\t{:+05} \0.\xa0{}\x85"]
    return [
        (
            rng.choice(MALFORMED)
            if rng.random() < 0.15
            else rng.choice(line_formats).format(*record)
        )
        for record in generate_edge_case_records(rng, count)
    ]


def _generate_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, 3, 10, tzinfo=UTC) + timedelta(
        hours=12 * rng.randrange(8), microseconds=-rng.randrange(2)
    )


def _generate_line_numbers(rng: random.Random, count: int) -> list[int]:
    """Generate ascending line numbers, either consecutive or with gaps of arbitrary size."""
    spread = rng.choice([count, 100_000, 2**45, 2**62])
    return (
        sorted(rng.sample(range(-spread // 2, spread), count))
        if spread > count
        else list(range(1, count + 1))
    )


def _generate_raw_lines(rng: random.Random) -> list[tuple]:
    files = {
        file_id: generate_edge_case_lines(rng, rng.choice([1, 30, 200]))
        for file_id in IDS
    }
    files[20] = files[21] = generate_edge_case_lines(rng, 40)
    files[22] = sorted_lines(files[20])
    files[23] = [*files[22], files[22][0]]
    files[24] = MALFORMED
    files[25] = [f"{BOM}5. x"] * 250
    files[26] = sorted_lines(generate_edge_case_lines(rng, 150)) + sorted_lines(
        generate_edge_case_lines(rng, 250)
    )
    return [
        (file_id, *line)
        for file_id, lines in files.items()
        for line in zip(_generate_line_numbers(rng, len(lines)), lines)
    ]


def _generate_run_lines(rng: random.Random) -> list[tuple]:
    runs = {
        (merge_id, run_no): generate_edge_case_lines(rng, 25)
        for merge_id in IDS[:3]
        for run_no in IDS[::4]
    }
    runs |= {
        (1, 3 * run): [f"{10 * run + rng.randrange(25)}. k" for _ in range(2)]
        for run in range(-5, 62)
    }
    runs |= {
        (2, run): sorted_lines(generate_edge_case_lines(rng, 20)) for run in range(8)
    }
    runs |= {(3, run): MALFORMED for run in range(9)}
    runs[5, 0] = [BOM] * 150
    return [
        (*run, *line)
        for run, lines in runs.items()
        for line in zip(_generate_line_numbers(rng, len(lines)), lines)
    ]


def _generate_file_blobs(rng: random.Random) -> list[tuple]:
    bom_bytes = BOM.encode()
    contents = [b"", bom_bytes, bom_bytes * 2, bom_bytes + b"\n", b"\r", b"\n\r\n\r\r"]
    contents += [b"1. a\xc0\xafb\n2. \xe2\x82", b"3. \xed\xa0\x80"]
    contents += [
        bom_bytes + b"1. A\r\n" + (bom_bytes + b"2. B\r") * 60,
        b"4. \xf0\x9f\n\xff5. x\n6. \xf4\x90\x80\x80\xf5",
    ]
    for _ in range(8):
        line_endings = rng.choices(["\n", "\r\n", "\r"], k=30)
        contents.append(
            "".join(
                (line or "") + ending
                for line, ending in zip(generate_edge_case_lines(rng, 30), line_endings)
            ).encode()
        )
    return [
        (blob_id, rng.choice([None, _generate_timestamp(rng)]), content)
        for blob_id, content in enumerate(contents, -3)
    ]


def _generate_concat_lists(rng: random.Random) -> list[tuple]:
    lists = {
        list_id: rng.choices(range(-3, 15), k=rng.choice([1, 4, 25])) for list_id in IDS
    }
    lists |= {20: [-3, -2], 21: [7, 99, 8, 98], 22: [5] * 12}
    return [
        (list_id, *entry)
        for list_id, ids in lists.items()
        for entry in zip(_generate_line_numbers(rng, len(ids)), ids)
    ]


def _generate_line_feed(rng: random.Random) -> list[tuple]:
    uploads = {
        MIN_LONG: (range(1, 61), {60}),
        1: (range(1, 1101), {1100}),
        2: (range(1, 131), {70, 130}),
        3: ([*range(1, 61), *range(121, 140)], {139}),
        4: (range(62, 70), set()),
        5: ([1, 2, 3, 9], {3}),
        6: ([1], {1}),
        7: ([1, 2, 4, MAX_LONG - 1, MAX_LONG], set()),
        8: ([*range(1, 60), 61], {61}),
        MAX_LONG: (range(1, 20), set()),
    }
    rows = []
    for upload_id, (line_numbers, end_lines) in uploads.items():
        for line_no, value in zip(
            line_numbers, generate_edge_case_lines(rng, len(line_numbers))
        ):
            received_at = _generate_timestamp(rng)
            delay = timedelta(
                minutes=rng.choice([-1, 10, 3000]), microseconds=rng.randrange(2)
            )
            is_last = line_no in end_lines or rng.choice([False, None])
            rows.append(
                (
                    upload_id,
                    line_no,
                    value,
                    is_last,
                    rng.choice([None, received_at - delay]),
                    received_at,
                )
            )
    return rows + rng.choices(rows, k=100)


def _generate_line_edits(rng: random.Random, raw_lines: list[tuple]) -> list[tuple]:
    line_keys = [row[:2] for row in rng.sample(raw_lines, 40)] + [
        (99, line_no) for line_no in range(10)
    ]
    rows = [
        (
            edit_id,
            *rng.choice(line_keys),
            kind,
            value,
            None if rng.random() < 0.1 else _generate_timestamp(rng),
        )
        for edit_id, value in enumerate(generate_edge_case_lines(rng, 200), -50)
        for kind in rng.choices(["put", "delete", "PUT", None], [6, 3, 1, 1])
    ]
    return rows + rng.choices(rows, k=20)


def _generate_job_settings(rng: random.Random, paths: list[str]) -> list[tuple]:
    def sample_count() -> str | None:
        invalid_counts = [None, "", "0", "-2", "1.5", "1,200", "\x015", str(2**63)]
        return rng.choice(
            invalid_counts if rng.random() < 0.15 else ["1", "3", " +04\t", "2\0"]
        )

    def sample_path(valid_paths: list[str]) -> str | None:
        return rng.choice(
            [None, "", "\xa0 ", "unlisted"] if rng.random() < 0.2 else valid_paths
        )

    choices = rng.choices(["1", "2", " 1", "02", None], [8, 8, 1, 1, 1], k=50)
    rows = [
        (
            job_id,
            choice,
            sample_path(paths),
            sample_path(["out"]),
            sample_count(),
            sample_count(),
            sample_count(),
            sample_count(),
        )
        for job_id, choice in enumerate(choices, -5)
    ]
    sizes = [("2000", "3"), ("2", str(2**31 - 1)), ("2", str(2**31))]
    return rows + [
        (job_id, "1", None, "out", *size, None, None)
        for job_id, size in enumerate(sizes, 100)
    ]


def _generate_lookups(
    rng: random.Random, records: list[tuple[int, str]]
) -> list[tuple]:
    keys = [*rng.sample(records, 60), *generate_edge_case_records(rng, 60)]
    keys += [(MIN_LONG, ""), (0, chr(0xFFFF) * 2), (None, "a"), (1, None)]
    lookups = [
        (kind, *key, *rng.choice(keys))
        for key in keys
        for kind in ("point", "range", "Point", None)
    ]
    lookups += [
        ("prefix", None, text[:length], None, None)
        for text in [*TEXTS, "zzz"]
        for length in (0, 1, 5, 400)
    ]
    return [(lookup_id, *lookup) for lookup_id, lookup in enumerate(lookups)]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    raw_lines = _generate_raw_lines(rng)
    files = [
        (file_id, f"in/[{file_id}] \u00e9.txt", _generate_timestamp(rng))
        for file_id in [*IDS[2:], 20, 24, 26, 77]
    ]
    files += [(IDS[1], "undated", None), (78, "\xa0 ", _generate_timestamp(rng))]
    records = generate_edge_case_records(rng, 700)
    dirty_records = [
        (1, " padded "),
        (2, "two\nlines"),
        (3, "\r"),
        (None, "a"),
        (4, None),
    ]
    weights = [3.0, 1.0, 0.5, 1e-300, None, 0.0, -1.0, float("inf"), float("nan")]
    part_names = ["b", " a ", "", None, "x\ny", *TEXTS[14:23]]
    typed_records = [
        (rng.choice([1, 1, *IDS[::3]]), *record) for record in records + dirty_records
    ]
    tables = {
        "raw_lines": raw_lines,
        "input_files": files,
        "file_blobs": _generate_file_blobs(rng),
        "concat_lists": _generate_concat_lists(rng),
        "run_lines": _generate_run_lines(rng),
        "typed_records": [*typed_records, (9, None, None)],
        "line_feed": _generate_line_feed(rng),
        "line_edits": _generate_line_edits(rng, raw_lines),
        "job_settings": _generate_job_settings(rng, [path for _, path, _ in files]),
        "lookups": _generate_lookups(rng, records),
        "sample_texts": [
            *zip(range(9), TEXTS, weights),
            (20, None, 5.0),
            (21, TEXTS[1], 2.0),
            (22, " a\n", 1.0),
        ],
        "lineitem": [
            (rng.choice(NUMBERS), rng.choice([0, 0, 0, None, *range(16)]))
            for _ in range(300)
        ],
        "part": list(enumerate(part_names)),
    }
    tables["key_ranges"] = [
        (lookup_id, *bounds)
        for lookup_id, kind, *bounds in tables["lookups"]
        if kind == "range"
    ]
    for name, rows in tables.items():
        write_rows(
            folder / f"{name}.parquet", rng.sample(rows, len(rows)), SCHEMAS[name]
        )


def write_rows(path: Path, rows: list[tuple], schema: str) -> None:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )
