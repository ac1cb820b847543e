"""Generate small tables of edge-case rows. All data is synthetic, including the corrupted files.

Values are sampled from short lists so that nulls, ties, duplicates and near-duplicates occur in combination.
"""

import math
from datetime import datetime, timedelta
from random import Random

from saltwedge import schemas
from saltwedge.operators.lab_sheets import INSTRUMENT_HEADERS, NUTRIENTS
from saltwedge.sources.aliases import KNOWN_HEADERS
from saltwedge.sources.analyser import ANALYSER_HEADERS
from tests.support.files import EXTENSIONS, LAYOUTS, export_bytes, workbook_bytes

MISSING_VALUES = [None, math.nan, math.inf, -math.inf, -999999.0]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "BDL",
    "<0.05",
    "4,21",
    "12F",
    "1d",
    "NaN",
    "-999999",
    "-9.99999e5",
    "1e999",
    "٣",
    ".",
]
VALID_NUMBERS = [
    "0",
    "1",
    "12",
    "0.5",
    "2.5",
    " 7 ",
    "\t1e1",
    "+.5",
    "3.",
    "-4.25",
    "007",
    "2015.0",
    "3000000000",
]
SAMPLES = [
    "101",
    "102",
    "103",
    "0101",
    "12-3",
    "1.5-2",
    "12b",
    "101 ",
    "20",
    "Blank",
    "rép",
    "-999999",
    "",
]
CHECKS = [
    ("QC", "Check"),
    ("QC", "Spike"),
    ("QC", "20"),
    ("QC", "10"),
    ("H", None),
    ("H", "Spike"),
    ("20", "20"),
]
EDGE_CASE_LABELS = [
    ("QC", "20.0"),
    ("QC", None),
    ("qc", "H"),
    ("QC", "Rinse"),
    ("Rinse", ""),
    (None, "H"),
    ("\t", "dup"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "2/30/2016 9:15:00 AM",
        "1/2/2016 0:15:00 AM",
        "1/2/2016 13:00:00 PM",
        "2016/1/2 24:00:00",
    ),
    *(
        "2016/01/02 10:00",
        " 2016/1/2 3:04:05",
        "2021/3/14 2:30:00",
        "03/14/2021 02:30:00 AM",
        "1/2/2016 12:00:01 AM",
    ),
]
STATION_IDS = [
    "PIER",
    "A-1",
    "a-1",
    "A-2",
    "007",
    "7",
    "É-1",
    "😀",
    "～",
    "-999999",
    " A-1",
    "",
]
COORDINATES = [
    (30.0, -88.0),
    (30.01, -88.01),
    (0.0, 179.9996),
    (0.0, -179.9996),
    (89.9995, 0.0),
    (-45.0, 180.0),
]


class _RandomDataGenerator(Random):
    def mostly(self, default, alternatives, alternative_rate=0.1):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def row_numbers(self, count):
        """Return ``count`` ascending row numbers with random gaps."""
        return sorted(self.sample(range(1, 2 * count + 2), count))

    def cell(self):
        return self.mostly(self.choice(VALID_NUMBERS), INVALID_NUMBERS, 0.3)

    def position(self):
        latitude, longitude = self.choice(COORDINATES)
        step = self.choice([0, 0.00011, 0.0007, 0.013])
        latitude = latitude + step * self.randint(-3, 3)
        longitude = longitude + step * self.randint(-3, 3)
        return {
            "latitude": self.mostly(latitude, [*MISSING_VALUES, 90.0]),
            "longitude": self.mostly(longitude, MISSING_VALUES),
        }


def generate_edge_case_tables(seed):
    rng = _RandomDataGenerator(seed)
    measurements = _generate_measurements(rng)
    column_types = schemas.STATIONS | schemas.MEASUREMENTS
    tables = {
        "injections": _generate_injections(rng),
        "export_files": _generate_export_files(rng),
        "lab_sheets": [
            {
                "raw_file": f"{dataset}/{i}.csv",
                "dataset": dataset,
                "row_no": row_no,
                "cells": cells,
            }
            for dataset in ("NUT", "PCN", "PP", "STATIONS")
            for i in range(25)
            for row_no, cells in _assign_row_numbers(
                rng, _generate_lab_sheet(rng, dataset)
            )
        ],
        "sample_master": [
            {
                "entry_no": i,
                "sample_id": rng.choice(
                    [*SAMPLES, None, "never run", str(rng.randint(200, 260))]
                ),
            }
            | {
                "tn": rng.choice(VALID_NUMBERS + INVALID_NUMBERS),
                "doc": rng.cell(),
                "notes": rng.cell(),
            }
            for i in range(60)
        ],
        "workbooks": _generate_workbooks(rng),
        "master_workbooks": _generate_master_workbooks(),
        "cruise_sheets": [
            {
                "file_path": f"box{i}/survey {i % 4}.xlsx",
                "sheet_name": name,
                "row_no": row_no,
                "cells": cells,
            }
            for i in range(14)
            for name, rows in _generate_survey_sheets(rng).items()
            for row_no, cells in _assign_row_numbers(rng, rows)
        ],
        "header_aliases": [
            {
                "sheet_role": role,
                "header_text": header,
                "target_name": column,
                "target_type": column_types[column],
            }
            for role, columns in KNOWN_HEADERS.items()
            for column, headers in columns.items()
            for header in headers
        ],
        "stations": [
            {
                "station_id": station,
                **rng.position(),
                "source_file": rng.choice(["survey 0.xlsx", ""]),
            }
            | {
                "station_type": rng.choice(
                    ["Bay", "bay", "", "-999999", None, "unknown"]
                )
            }
            for station in [*STATION_IDS[:-4], *(f"S{i}" for i in range(90))]
        ],
        "measurements": measurements,
        "measurement_loads": _generate_loads(rng, measurements),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _assign_row_numbers(rng, rows):
    return zip(rng.row_numbers(len(rows)), rows)


def _generate_run(rng, num_vials):
    rows, timestamp = [], datetime(
        rng.randint(2015, 2019), 1, rng.randint(1, 2), rng.choice([0, 11, 23])
    )
    month_first, noise_stddev = rng.random() < 0.5, rng.choice([0.01, 0.3, 3])

    def add_injection(sample_type, analyte, label, level, conc):
        nonlocal timestamp
        timestamp += timedelta(minutes=rng.choice([0, 7, 31]))
        timestamp_text = timestamp.strftime(
            "%m/%d/%Y %I:%M:%S %p" if month_first else "%Y/%m/%d %H:%M:%S"
        )
        curve = f"{analyte}.cal"
        origin, cal_curve = (
            (curve, None) if sample_type == "Standard" else ("method.met", curve)
        )
        rows.append(
            {
                "sample_type": rng.mostly(
                    sample_type, [None, "Control", "standard"], 0.03
                ),
                "analyte": rng.mostly(analyte, [None, "TN", ""], 0.03),
                "sample_name": label[0],
                "sample_id": label[1],
                "origin": rng.mostly(origin, [None, curve, ""], 0.02),
                "cal_curve": rng.mostly(cal_curve, [None, curve, ""], 0.03),
                "notes": rng.mostly(None, ["", 'said "no, thanks"', "a\tb", '"']),
                "date_time": rng.mostly(timestamp_text, EDGE_CASE_TIMESTAMPS),
                "spl_no": rng.mostly(level, [None, -999999, 0], 0.04),
                "analysis": rng.mostly(analyte, [None, "TOC"], 0.05),
                "area": rng.mostly(
                    round(4 * conc + 1 + rng.gauss(0, noise_stddev), 3),
                    MISSING_VALUES,
                    0.04,
                ),
                "conc": rng.mostly(conc, MISSING_VALUES, 0.05),
                "excluded": rng.mostly(0, [1, 1, None, 2]),
                "inj_vol": rng.choice(MISSING_VALUES),
            }
        )

    for _ in range(rng.choice([0, 0, 2])):
        add_injection("Unknown", "NPOC", ("Rinse", None), 1, 0.03)
    for analyte in rng.choices(["NPOC", "TN", "IC"], k=rng.randint(1, 3)):
        top_standard_conc = rng.choice([20.0, 20.0, 20.9, 10.0, 0.0, -0.5])
        for num_levels in rng.choice([[], [1], [2], [5], [5], [6], [3, 5], [2, 3, 4]]):
            for level in sorted(rng.choice([1, 2]) * list(range(num_levels))):
                add_injection(
                    "Standard",
                    analyte,
                    ("Std", None),
                    level + 1,
                    top_standard_conc * level / max(num_levels - 1, 1),
                )
        for _ in range(rng.choice([0, num_vials, num_vials])):
            name = rng.mostly(
                rng.choice(SAMPLES), [str(number) for number in range(200, 260)], 0.3
            )
            label = rng.mostly(
                (name, rng.choice([None, ""])),
                [*CHECKS, *CHECKS, *EDGE_CASE_LABELS, ("L", "")],
                0.5,
            )
            for _ in range(rng.randint(1, 3)):
                add_injection(
                    "Unknown",
                    analyte,
                    label,
                    1,
                    rng.mostly(round(rng.uniform(0, 25), 3), [1.5, 20.0]),
                )
    return rows


def _generate_injections(rng):
    path_templates = [
        "TNDOC/TNDOC{0:02d}15.v2.txt",
        "2024/DIC/{0} DIC.txt",
        "x{0}",
        "{0}.d/.txt",
        "again{0}/TNDOC0115.txt",
    ]
    runs = {
        rng.choice(path_templates).format(i): _generate_run(rng, 7) for i in range(45)
    }
    runs["long.txt"] = [row for _ in range(5) for row in _generate_run(rng, 30)]
    runs["one row.txt"] = runs["long.txt"][:1]
    base_run = max(list(runs.values())[:5], key=len)
    runs["copy.txt"] = base_run
    runs["Copy.txt"] = [
        row | {"inj_vol": rng.choice(MISSING_VALUES)} for row in base_run
    ]
    runs["reordered.txt"] = [*base_run[1:], base_run[0]]
    runs["doubled line.txt"] = [*base_run, base_run[-1]]
    runs["name only.txt"], runs["id only.txt"] = [{"sample_name": "a"}], [
        {"sample_id": "a"}
    ]
    return [
        row | {"raw_file": name, "row_no": row_no}
        for name, rows in runs.items()
        for row_no, row in _assign_row_numbers(rng, rows)
    ]


def _generate_lab_sheet(rng, dataset):
    header = {
        "NUT": [
            rng.choice(["Sample", None, "Unnamed: 0"]),
            "",
            *INSTRUMENT_HEADERS,
            *NUTRIENTS,
            "PO4",
            "Comment",
        ],
        "PCN": ["Run", "Sample", "Weight", "Carbon"],
        "PP": rng.sample(["Sample", "Absorbance", "Notes", "Sample"], 4),
        "STATIONS": ["Line", "Line", "Letter", "Number", "Date", "Notes", "Lat"],
    }[dataset]
    header = [
        rng.mostly(column, [f" {column}\t", None, "Other"], 0.03) for column in header
    ]
    fill_rates = [
        rng.mostly(0.95 if column else 0.5, [0, 0.2], 0.08 if column else 0.6)
        for column in [*header, None]
    ]

    def generate_cell(column):
        if column == "SampleType":
            return rng.choice(["S1", "S2", "D", "SD", "U", "d"])
        return (
            rng.mostly(rng.choice(["1.5", " 7", "mg", "%"]), VALID_NUMBERS, 0.3)
            if dataset == "PCN"
            else rng.cell()
        )

    def generate_row():
        cells = [
            generate_cell(column) if rng.random() < rate else None
            for column, rate in zip([*header, None], fill_rates)
        ]
        return rng.mostly(cells, [[], ["footer"], cells[:3]])

    title_rows = (
        [rng.choice([[], ["Field log"], ["a", "b", "c", "d"]])]
        if dataset == "STATIONS"
        else []
    )
    return [
        *title_rows,
        rng.mostly(header, [[], ["1", "2"]], 0.05),
        *(generate_row() for _ in range(rng.choice([0, 3, 9, 25]))),
    ]


def _generate_export_files(rng):
    files = {}
    for i in range(66):
        dataset = rng.choice(
            [
                "TNDOC",
                "TNDOC",
                "TNDOC",
                "DIC",
                "DIC",
                "NUT",
                "PCN",
                "PP",
                "STATIONS",
                "CTD",
            ]
        )
        if dataset in ("TNDOC", "DIC", "CTD"):
            headers = rng.sample([*ANALYSER_HEADERS, "Vial"], rng.mostly(18, [17], 0.3))
            rows = [
                [injection.get(ANALYSER_HEADERS.get(header)) for header in headers]
                for injection in _generate_run(rng, 6)
            ]
            rows = [
                ["" if value is None else str(value) for value in [*row, "9"]]
                for row in rows
            ]
            rows = [
                [*headers, "Conc."],
                *(rng.mostly(row, [row[:5], ["", "end"], []], 0.04) for row in rows),
            ]
        else:
            rows = _generate_lab_sheet(rng, dataset)
        layout = LAYOUTS[i % len(LAYOUTS)]
        name = f"{dataset}/run {i % 9}.{i}.{EXTENSIONS.get(layout, 'txt')}"
        files[name] = export_bytes(rows, layout, rng.choice(["\n", "\r\n"]))
    for name in rng.sample(sorted(files), 8):
        files[name.replace("run", "cut off")] = files[name][
            : rng.randrange(len(files[name]) + 1)
        ]
        files[name.replace("run", "copy")] = files[name]
    table = [["a", "b"], ["😀", "c"]]
    files |= {
        "DIC/empty.txt": b"",
        "DIC/empty.xlsx": b"",
        "DIC/mark only.csv": b"\xef\xbb\xbf",
        "DIC/blank lines.txt": b"\r\n\n",
        "DIC/old.xls": export_bytes(table, "csv"),
        "DIC/text.xlsx": export_bytes(table, "csv"),
        "DIC/binary.txt": b"\x80\x81\x00",
        "DIC/short.txt": "a\tb\n1\t2\n".encode("utf-16"),
        "DIC/whole pair.txt": export_bytes(table, "utf16_be"),
        "DIC/half a pair.txt": export_bytes(table, "utf16_le") + b"\x00\xd8",
        "PP/quotes.csv": b'"",Sample,"Absorbance"\n"a,b",0.5,"1"\n"",""\nsix " inches,"x"y,2\n',
    }
    return [
        {"raw_file": name, "dataset": name.split("/")[0], "file_bytes": content}
        | {"modified_at": datetime(2020, 1, rng.randint(1, 9))}
        for name, content in files.items()
    ]


def _generate_survey_sheets(rng):
    key_column_values = {
        "station_id": [*STATION_IDS, None, "\tPIER\xa0"],
        "layer": ["S", "B", "B ", " ", "", None, "-999999"],
        "sample_date": [
            *["2021-03-14"] * 5,
            " 3/14/2021",
            "03/14/2021",
            "2021-3-14",
            "2021-02-30",
            "TBD",
            None,
        ],
        "time_local": [
            *["02:30"] * 4,
            "2:30:59",
            " 9:05",
            "23:59 CST",
            "24:00",
            "9:60",
            "9:5",
            "noon",
            None,
        ],
    }
    sheets = {}
    for name in rng.sample(
        ["Master", "MASTER data ", "Stations", "Station Master", "Read me"],
        rng.randint(1, 4),
    ):
        aliases = KNOWN_HEADERS["station" if name == "Stations" else "master"]
        columns = [
            *(column for column in key_column_values if column in aliases),
            *rng.choices(sorted(aliases), k=9),
        ]
        columns = rng.sample(columns, len(columns) - 1)
        headers = [
            rng.choice([str.upper, str.title, " {}\t".format])(
                rng.choice(aliases[column])
            )
            for column in columns
        ]
        headers += rng.sample(
            [
                "Wind Speed (m/s)",
                " wind  speed (M/S)",
                "???",
                "Temp (°C)",
                "_a__b_",
                " ",
                None,
            ],
            3,
        )
        rows = [
            [
                (
                    rng.choice(key_column_values[column])
                    if column in key_column_values
                    else rng.cell()
                )
                for column in [*columns, *"more"]
            ]
            for _ in range(rng.choice([0, 4, 20]))
        ]
        header_row = rng.mostly(headers, [[], [" "]], 0.05)
        sheets[name] = [
            header_row,
            *(rng.mostly(row, [[], [""], row[:2]]) for row in rows),
        ]
    return sheets


def _generate_workbooks(rng):
    files = {
        f"box{i}/deep/survey {i % 4}.xlsx": workbook_bytes(_generate_survey_sheets(rng))
        for i in range(12)
    }
    valid_workbook = files["box0/deep/survey 0.xlsx"]
    files |= {
        "a.xlsx.bak": valid_workbook,
        "cut off.xlsx": valid_workbook[:-30],
        "empty.xlsx": b"",
    }
    files["blank.xlsx"] = workbook_bytes({"Master": []})
    modified_at = datetime(2020, 1, 1)
    return [
        {"file_path": name, "modified_at": modified_at, "file_bytes": data}
        for name, data in files.items()
    ]


def _generate_master_workbooks():
    header = ["Notes", "Sample ID", "DOC", "", "TN", "TN", "Site"]
    entries = [
        ["a\nb", name, "BDL", "x", " 1e-1 " if i % 2 else "-999999", "9"]
        for i, name in enumerate(SAMPLES)
    ]
    valid_workbook = workbook_bytes(
        {
            "Read me": [["a"]],
            "TN_DOC": [[], header, *entries, [], entries[0], ["only a note"]],
        }
    )
    files = {
        "_archive/master.xlsx": valid_workbook,
        "rev=2/master.xlsx": valid_workbook,
        "master.xlsx.bak": valid_workbook,
        "cut off.xlsx": valid_workbook[:-30],
        "misnamed.xlsx": workbook_bytes({"tn_doc": [header, *entries]}),
        "padded.xlsx": workbook_bytes(
            {"TN_DOC": [["Sample ID", "TN ", "DOC"], ["101", "1", "2"]]}
        ),
        "blank.xlsx": workbook_bytes({"TN_DOC": []}),
    }
    modified_at = datetime(2020, 1, 1)
    return [
        {"file_path": name, "modified_at": modified_at, "file_bytes": data}
        for name, data in files.items()
    ]


def _generate_measurements(rng):
    rows_by_key = {}
    for _ in range(900):
        station = rng.mostly("PIER", [*STATION_IDS, "S1", "S2", "S3"], 0.6)
        sampled_at = datetime(
            rng.choice([2010, 2011, 2012, 2016, 2020]),
            rng.choice([1, 2, 7, 12]),
            rng.randint(1, 28),
        )
        sampled_at += timedelta(minutes=rng.choice([0, 1, 600]))
        sampled_at = rng.mostly(
            sampled_at,
            [None, datetime(2021, 3, 14, 2, 30), datetime(2020, 2, 29, 0, 0, 0, 250)],
            0.06,
        )
        layer = rng.choice(["S", "B", "s", ""])
        drift = (
            (sampled_at.year - 2010) / 4 * (len(station) % 3 - 1) if sampled_at else 0
        )
        row = {
            name: rng.mostly(rng.randint(0, 12) / 4 + drift, MISSING_VALUES, 0.25)
            for name in schemas.VARIABLES
        }
        row |= {
            "npoc_ppm": rng.mostly(
                row["npoc_ppm"], [round(rng.lognormvariate(2, 2), 2), -0.0], 0.1
            ),
            "tss_mg_l": rng.choice(MISSING_VALUES),
            "unique_id": rng.choice([*SAMPLES, None, str(rng.randint(200, 260))]),
            "cruise_id": rng.choice(["C1", "c1", "", "-999999", None]),
            "sample_year": rng.choice([2010, -999999, None]),
            "node_schism": rng.choice(["12", "", None]),
            "ctd_number": rng.choice(["3", "-999999"]),
            "source_file": rng.choice(["survey 0.xlsx", "survey 1.xlsx"]),
        }
        rows_by_key[station, sampled_at, layer] = (
            row
            | rng.position()
            | {"station_id": station, "sampled_at": sampled_at, "layer": layer}
        )
    base_row = {"layer": "S", "source_file": "", "npoc_ppm": 1.0}
    return [
        *rows_by_key.values(),
        base_row | {"station_id": "undated"},
        base_row | {"station_id": "once", "sampled_at": datetime.min},
    ]


def _generate_loads(rng, measurements):
    existing_rows = [
        row for row in measurements if row.get("sampled_at") is None
    ] + measurements[:12]
    rows = []
    for load_id in [*range(1, 12), 5_000_000_000]:
        for row_no in rng.row_numbers(rng.choice([1, 12, 50])):
            row = dict(rng.mostly(existing_rows[0], existing_rows, 0.7))
            row["station_id"] = rng.mostly(
                row["station_id"], [None, " ", "NEW", row["station_id"] + "\t"], 0.2
            )
            row["layer"] = rng.mostly(row["layer"], [None, " "])
            row["ph"] = rng.mostly(row.get("ph"), [*MISSING_VALUES, 8.0], 0.3)
            row["tss_mg_l"] = rng.choice(MISSING_VALUES)
            row["notes"] = rng.choice([None, "", "-999999"])
            row["source_file"] = rng.mostly(
                row["source_file"], ["corrections.xlsx", ""]
            )
            if row.get("sampled_at"):
                row["sampled_at"] += timedelta(microseconds=rng.choice([0, 999_000]))
            load_fields = {
                "received_at": datetime(2025, 1, rng.randint(1, 28)),
                "turbidity_ntu": rng.random(),
            }
            rows += [
                row | load_fields | {"load_id": load_id, "row_no": row_no}
            ] * rng.mostly(1, [2, 3])
    return rows
