"""Survey CSV test data and a reference parser that shares no code with the library's reader."""

import csv
import io
from itertools import product

from asset_triage.sources.survey_csv import HEADERS
from tests.builders import make_df

HEADER = ",".join(HEADERS.values())
NOTES = list(
    product(
        ["", '6"', 'a "b" c', '""', '"\n"', '"x,\n\n,""y"""', '",\r\n""\n"', '"""\n,"'],
        repeat=3,
    )
)

# Synthetic uploads, deliberately messy or malformed, each with its expected status and missing columns.
UPLOADS = [
    (f"{HEADER}\n1,2,3,4,5", "ok", None),
    (
        f'\ufeff\r\n\r\n{HEADER}\r\n1, 2 ,,"",5\r\n\r\n \r\n1,2\r\n1,2,3,4,5,6,7\r\n{HEADER}\r\n',
        "ok",
        None,
    ),
    (
        f'Note,{HEADER},Latitude\n"a,""b""\r\n\r\nc",1,2,"3,5","4""",5,9\n"x\ny","6\n",7,8,9,0,9\n',
        "ok",
        None,
    ),
    (
        '"low_performance","Lux_mean_capped","Lux_mean","Longitude","Latitude"\n5,4,3,2,1\n',
        "ok",
        None,
    ),
    (
        f'{HEADER},Note\n1,2,3,4,5,a 5" pole\n6,7,8,9,0,\n1,1,1,1,1,6"\n2,2,2,2,2,7"\n3,3,3,3,3,8"\n4,4',
        "ok",
        None,
    ),
    (f'Note,{HEADER}\n"{"long, " * 9000}\n{"街" * 9000}",1,2,3,4,5\n', "ok", None),
    (
        f"{HEADER},Note\n"
        + "".join(f'{n},2,3,4,5,"line\nbreak {n}"\n{n},0,0,0,0,\n' for n in range(400)),
        "ok",
        None,
    ),
    (
        f'{HEADER},Note\n1,2,3,4,5,pole 6"\n6,7,8,9,0,"a\nb"\n1,1,1,1,1,"c,\n"\n2,2,2,2,2,\n',
        "ok",
        None,
    ),
    (
        f"Note,{HEADER},More\n"
        + "".join(f"{a},{n},{b},3,4,5,{c}\n" for n, (a, b, c) in enumerate(NOTES)),
        "ok",
        None,
    ),
    (
        f"{HEADER.lower()}\n1,2,3,4,5\n",
        "missing_columns",
        "Latitude,Longitude,Lux_mean,Lux_mean_capped",
    ),
    (f"{HEADER} \n1,2,3,4,5\n", "missing_columns", "low_performance"),
    ("Latitude\r\n\r\n\n", "empty", None),
    ("\n\n", "empty", None),
    ("", "unreadable", None),
]
TEXTS = [text for text, _, _ in UPLOADS]


def reference_parse_csv(file_id, text, detailed=False):
    csv.field_size_limit(2**30)
    records = [
        record
        for record in csv.reader(
            io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        )
        if record
    ]
    if not records or not set(HEADERS.values()) <= set(records[0]):
        return []
    header, parsed_rows = records[0], []
    for record_number, record in enumerate(records[1:], 1):
        value_by_header = dict(reversed(list(zip(header, record, strict=False))))
        fields = [
            value_by_header.get(name) or None
            for name in (*HEADERS.values(), "Timestamp", "Device", "Remarks")
        ]
        shape = (
            "short"
            if len(record) < len(header)
            else "overlong" if len(record) > len(header) else "regular"
        )
        metadata = (record_number, "header" if record == header else shape)
        parsed_rows.append(
            (file_id, *metadata, *fields) if detailed else (file_id, *fields[:5])
        )
    return parsed_rows


def make_files_df(spark, texts):
    rows = [(n, f"relevé {n:02}.csv", text) for n, text in enumerate(texts, 1)]
    return make_df(spark, rows, "file_id bigint, file_name string, csv_text string")


def write_csv_folder(folder, texts):
    folder.mkdir(exist_ok=True)
    for n, text in enumerate(texts, 1):
        (folder / f"relevé {n:02}.csv").write_bytes(text.encode())
    return str(folder)
