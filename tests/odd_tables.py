"""Copy the small tables and inject edge cases. All corruption and added rows are synthetic."""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from catalogrec.schemas import RAW_CATALOG_SCHEMAS, RAW_TABLE_SCHEMAS

EDGE_CASE_NUMBERS = [
    "",
    "007",
    "99999999999",
    "-5",
    "+5",
    "12.0",
    " 12",
    "12\n",
    "१२",
    "10",
    "11",
    "61",
]
EDGE_CASE_DATES = [
    "-1",
    "1577836799999",
    "1577836800000",
    "-62135596800001",
    "9" * 22,
    "2020-01-01",
]
EDGE_CASE_NAMES = ["", " ", "İz ΟΔΟΣ", "Café Night", 'a "b", c\\', "two\nlines"]

EDGE_CASE_LOG_LINES = [
    None,
    b"",
    b"UserLog:",
    b"UserLog:UserLog:",
    b"UserLog: ",
    b"UserLog:UserLog:x",
    b"aUserLog:bUserLog:c",
    b"userlog:u|t|5|1",
    b"UserLog:\x00\t u|t|5|0001 \r\n",
    b"UserLog:u|t|5|1",
    b"UserLog:u|t|4|1",
    b"UserLog:u|t|3|1800001",
    b"UserLog:u|t|3|3600002",
    b"UserLog:u|t|6|1",
    b"UserLog:u|t|5|12345678901234",
    b"UserLog:u|t|5|9999999999999",
    b"UserLog:|t|5|1",
    b"UserLog:u|t|5|1|",
    b"UserLog:\xc2\xa0u\xed\xa0\x80|t\xf0\x9f|5|1",
]

EDGE_CASE_EXPORT_LINES = [
    'new-1,1,2,0,a,"x, ""y""",,1,70,',
    'new-1,+1,-2,,a,b"c,"",1,071,',
    'new-2,1,2,0,a,"open,,1,70,',
    'new-3,1,2,0,a,"x"y,,1,70,',
    "new-4,1,2147483648,0,a,n,,1,70,",
    "new-5, 1,2,0,a,n,,1,70,",
    "new-6,1,2,0,a,n\\,,1,99999999999,",
    "new-7,1,2,0,a,n,,1,70",
    ",1,2,0,a,n,,1,70,",
    ",,,,,,,,,",
    "",
]


def write_edge_case_tables(source_dir, target_dir):
    """Copy the tables, adding edge-case rows, random nulls, duplicate rows and duplicate keys."""
    rng = random.Random(7)
    source_tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet")
        for name in RAW_TABLE_SCHEMAS
    }
    tables = {name: table.to_pylist() for name, table in source_tables.items()}
    for name in RAW_CATALOG_SCHEMAS:
        tables[name] = _inject_nulls_and_duplicates(tables[name], rng)
    _add_edge_case_rows(tables, rng)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, source_tables[name].schema)
        pq.write_table(table, target_dir / f"{name}.parquet")


def _inject_nulls_and_duplicates(rows, rng):
    columns = list(rows[0])
    sample_size = max(2, len(rows) // 20)
    duplicates = rng.choices(rows, k=sample_size)
    rows_with_nulls = [
        row | {rng.choice(columns): None} for row in rng.choices(rows, k=sample_size)
    ]
    near_duplicates = [
        row | {column: rng.choice(rows)[column]}
        for row, column in zip(
            rng.choices(rows, k=sample_size), rng.choices(columns, k=sample_size)
        )
    ]
    return rows + duplicates + rows_with_nulls + near_duplicates


def _add_edge_case_rows(tables, rng):
    def add_variants(name, column, values):
        tables[name] += [rng.choice(tables[name]) | {column: value} for value in values]

    for name in ("tracks", "albums", "artists"):
        add_variants(name, "popularity", EDGE_CASE_NUMBERS)
        add_variants(name, "name", EDGE_CASE_NAMES)
    add_variants("artists", "followers", EDGE_CASE_NUMBERS)
    add_variants("albums", "release_date", EDGE_CASE_DATES)
    add_variants("audio_features", "tempo", [float("nan"), float("inf"), 0.0])
    tables["playlist"] += [
        {
            "user_id": "",
            "artistname": artist["name"],
            "trackname": title,
            "playlistname": None,
        }
        for artist in tables["artists"]
        for title in ("CAFÉ  night ", "i̇z οδος", "\t")
    ]
    tables["app_log"] += [
        {
            "record_offset": offset,
            "received_at": datetime(2021, 6, 1),
            "record_value": line,
        }
        for offset, line in enumerate(EDGE_CASE_LOG_LINES)
    ]
    tables["track_export_lines"] += [
        {"file_name": "tracks_2021-07-12_0001.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(EDGE_CASE_EXPORT_LINES, start=2)
    ]
