"""A short example analyser run whose expected results can be calculated by hand."""

from saltwedge.sources.analyser import ANALYSER_HEADERS

_LINES = [
    ("Unknown", "Rinse", None, 1, 1.0, 0.1, 0, "8:00"),
    ("Standard", "Std", None, 1, 1.0, 0.0, 0, "8:10"),
    ("Standard", "Std", None, 2, 38.0, 10.0, 0, "8:20"),
    ("Standard", "Std", None, 2, 44.0, 10.0, 0, "8:25"),
    ("Standard", "Std", None, 3, 80.0, 20.0, 0, "8:30"),
    ("Unknown", "QC", "Check", 1, 9.0, 2.0, 0, "8:50"),
    ("Unknown", "QC", "20", 1, 78.0, 19.5, 0, "9:00"),
    ("Unknown", "101", None, 1, 17.0, 4.0, 0, "9:10"),
    ("Unknown", "101", None, 1, 19.0, 4.4, 0, "9:15"),
    ("Unknown", "101", None, 1, 40.0, 9.9, 1, "9:20"),
    ("Unknown", "QC", "Check", 1, 10.0, 2.1, 0, "10:50"),
    ("Unknown", "QC", "20", 1, 84.0, 21.0, 0, "11:00"),
    ("Unknown", "101", None, 1, 20.0, 4.8, 0, "11:10"),
    ("Unknown", "QC", "Spike", 1, 7.0, 1.5, 0, "11:20"),
    ("Unknown", "Rinse", None, 1, 1.0, 0.1, 0, "11:30"),
]

WORKED_RUN = [
    dict(
        zip(
            (
                "sample_type",
                "sample_name",
                "sample_id",
                "spl_no",
                "area",
                "conc",
                "excluded",
            ),
            line,
        )
    )
    | {
        "raw_file": "TNDOC0412.txt",
        "row_no": row_no,
        "analyte": "NPOC",
        "analysis": "NPOC",
    }
    | {"date_time": f"2024/4/12 {line[-1]}:00"}
    | (
        {"origin": "a.cal"}
        if line[0] == "Standard"
        else {"origin": "m.met", "cal_curve": "a.cal"}
    )
    for row_no, line in enumerate(_LINES, 1)
]
# The same run in the analyser's export format.
WORKED_EXPORT = [
    list(ANALYSER_HEADERS),
    *([row.get(name) for name in ANALYSER_HEADERS.values()] for row in WORKED_RUN),
]
