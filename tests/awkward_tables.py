"""Multi-file raw tables with dirty data and heavy key skew. All values are synthetic test data."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NAN, RAW_TABLES

FILES_PER_TABLE = 3

NON_NULL_COLUMNS = {
    "sk_id_curr",
    "sk_id_bureau",
    "sk_id_prev",
    "feed_id",
    "target",
    "entry_id",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "XNA",
    "xna",
    "Other",
    "Other_NULL",
    "Unknown",
    "Student",
    "Closed ",
    "it's ${spark.app.name} \\ `q`",
    'a,"b"\r\nc\rd\ne ',
    "#hash",
    "\\",
    "null",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
]
EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_TEXTS,
    pa.float64(): [None, NAN, 0.0, -0.0, -3.5, 0.05, 0.1, 0.2, 1.0, 1.25, 7.5e8],
    pa.int64(): [None, 0, 17, 365243, -40000],
    pa.int32(): [None, 0, 1, 2, 10, -1],
    pa.bool_(): [None, True, False],
    pa.timestamp("us"): [
        None,
        datetime(2025, 3, 1),
        datetime(1999, 12, 31, 23, 59, 59, 999999),
    ],
}
CONSTANT_COLUMNS = {
    "application_train": {
        "own_car_age": NAN,
        "hour_appr_process_start": 9,
        "flag_phone": None,
    },
}
EDGE_CASE_LINES = {
    "empty.csv": ["id,note"],
    "../up.csv": ["id", "1", '""', " 2"],
    "_mixed.csv": [
        "whole,huge,real,flag,text",
        "+1,9223372036854775807,1.,y,1",
        '"-2",9223372036854775808,.5e1,FALSE,"a ""b"", c"',
        "007,,,,\N{GRINNING FACE}",
        '1,2,3,Y,stray"quote',
        '1,2,3,Y,"closed" late',
        '1,2,3,Y,"open',
        "1,2,3,Y,too,many",
        ",,,,",
        "",
    ],
    "SHOUTED.CSV": ["id", "1"],
}


def _inject_edge_cases(name: str, table: pa.Table, rng: random.Random) -> pa.Table:
    columns = table.to_pydict()
    for field in table.schema:
        if field.name not in NON_NULL_COLUMNS:
            choices = EDGE_CASE_VALUES[field.type]
            columns[field.name] = [
                rng.choice(choices) if rng.random() < 0.15 else value
                for value in columns[field.name]
            ]
    columns |= {
        column: [value] * len(table)
        for column, value in CONSTANT_COLUMNS.get(name, {}).items()
    }
    return pa.table(columns, table.schema)


def _with_hot_key(table: pa.Table, hot_key: int) -> pa.Table:
    keys = [
        hot_key if i % 3 == 0 else key
        for i, key in enumerate(table["sk_id_curr"].to_pylist())
    ]
    return pa.table(table.to_pydict() | {"sk_id_curr": keys}, table.schema)


def _with_edge_case_lines(table: pa.Table) -> pa.Table:
    lines = [(name, text) for name, texts in EDGE_CASE_LINES.items() for text in texts]
    extra_rows = [
        {"line_id": 10**12 + i, "file_name": name, "line_text": text}
        for i, (name, text) in enumerate(lines)
    ]
    return pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)])


def write(source: Path, destination: Path) -> None:
    """Write a copy of the raw tables in ``source`` with edge cases injected and rows in random order."""
    rng = random.Random(7)
    hot_key = pq.read_table(source / "application_train.parquet")["sk_id_curr"][
        5
    ].as_py()
    for name in RAW_TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        table = (
            _with_edge_case_lines(table)
            if name == "raw_lines"
            else _inject_edge_cases(name, table, rng)
        )
        if name in ("bureau", "previous_application"):
            table = pa.concat_tables([table, table.slice(0, 40)])
        if name in ("bureau", "previous_application", "application_feed"):
            table = _with_hot_key(table, hot_key)
        shuffled_indices = rng.sample(range(len(table)), len(table))
        folder = destination / f"{name}.parquet"
        folder.mkdir()
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                table.take(shuffled_indices[part::FILES_PER_TABLE]),
                folder / f"part-{part}.parquet",
            )
