"""Edge-case test data for every input table. All rows are synthetic, and the malformed ones are intentional."""

import json

from tests.samples import (
    HEADER,
    YEAR_START,
    NOTES_HEADER_LINES,
    TITLE_LINES,
    make_file_entry,
    make_forecast,
    lines,
    make_message,
    note,
    station,
    make_monthly_readings,
)

# IDs at or above this value do not collide with those in the generated tables.
BASE_ID = 9_000_000
NULL_MONTHS = [None] * 12

ANNUAL = [
    *[station(BASE_ID + 1, station_name="PONT (x) NORD (y) ", annual_avg=650.0)] * 3,
    station(
        BASE_ID + 1, make_monthly_readings(m7=777.0), "AWT", canton=None, road=None
    ),
    station(BASE_ID + 1, make_monthly_readings(m7=86.45), "ADT HGV", canton="ZH"),
    station(BASE_ID + 1, make_monthly_readings(m3=None), "ADT Tu-Th"),
    station(BASE_ID + 1, metric="ADT Sa"),
    station(
        BASE_ID + 1, make_monthly_readings(m1=0.0, m2=100.0), "ADT Su", canton="vd"
    ),
    station(BASE_ID + 1, metric="adt"),
    station(BASE_ID + 2, NULL_MONTHS, station_name=None, annual_avg=5.0),
    station(BASE_ID + 3, [0.0] * 12, station_name="(ONLY)", annual_avg=0.0),
    station(
        BASE_ID + 4,
        [500.0] * 12,
        station_name="LINE\n(BREAK)\n",
        canton="JU",
        road="H",
        annual_avg=501.0,
    ),
    station(
        BASE_ID + 5, make_monthly_readings(m5=None), station_name="TWIN", road="a 1"
    ),
    station(
        BASE_ID + 6,
        make_monthly_readings(m1=None, m7=None, m8=1200.0),
        station_name="TWIN",
        road="",
    ),
    station(
        BASE_ID + 7,
        make_monthly_readings(m1=None, m2=None, m3=None, m11=None, m12=None),
        canton="VS",
    ),
    station(
        BASE_ID + 8,
        make_monthly_readings(m1=0.0, m2=100.5, m3=200.5, m4=-20.5),
        canton=None,
        annual_avg=1e6,
    ),
    station(
        BASE_ID + 9, make_monthly_readings(NULL_MONTHS, m6=42.0), canton="GE", road=None
    ),
    station(BASE_ID + 10, metric="AWT"),
    station(
        BASE_ID + 11,
        make_monthly_readings(m2=None, m3=None, m12=None),
        canton="ZG",
        annual_avg=1e6,
    ),
    station(-12, [2e6] * 8 + [None] * 4, canton="XX"),
    station(
        BASE_ID + 13,
        make_monthly_readings(m1=None, m2=None, m12=None),
        canton="FR",
        annual_avg=1e6,
    ),
    station(BASE_ID + 13, NULL_MONTHS, "ADT HV"),
    station(BASE_ID + 14, canton="FR", annual_avg=1e6),
]

CLASSES = [
    *[station(BASE_ID + 1, make_monthly_readings(m2=None, m3=301.0))] * 2,
    station(BASE_ID + 1, [10.0] * 12, "ADT HGV"),
    station(BASE_ID + 1, [15.0] * 12, "ADT HV"),
    station(BASE_ID + 2, NULL_MONTHS),
    station(BASE_ID + 3, [0.0] * 12, road="ONLY ZEROS"),
    station(BASE_ID + 3, [1.0] * 12, "ADT HGV"),
    station(BASE_ID + 13, [9.0] * 12, "ADT HV"),
    *(station(BASE_ID + 20 + i, [100.0] * 12, road=f"TIE {i % 2}") for i in range(3)),
    *(station(BASE_ID + 20 + i, [50.0] * 12, "ADT HGV", road=None) for i in range(3)),
]

NOTES = [
    *[note(BASE_ID + 7, "01.11.2024", "31.01.2025", "WINTERsperre")] * 2,
    note(BASE_ID + 7, "01.02.2025", "10.02.2025"),
    note(BASE_ID + 7, "05.02.2025", "06.02.2025", "underEstimated"),
    note(BASE_ID + 7, "12.02.2025", "12.02.2025"),
    note(BASE_ID + 7, "31.12.2025", "31.12.9999"),
    note(BASE_ID + 11, "29.02.2025", "05.03.2025"),
    note(BASE_ID + 11, "1.2.2025", "05.02.2025"),
    note(BASE_ID + 11, "01.02.2025\n", "05.02.2025"),
    note(BASE_ID + 11, "10.03.2025", "01.03.2025"),
    note(BASE_ID + 11, "01.01.0000", "01.03.2025"),
    note(BASE_ID + 11, None, ""),
    note(BASE_ID + 14, "01.06.2025", "30.06.2025", "Value estimated"),
    note(None, "01.01.2025", "31.12.2025", "Winter closing"),
    note(BASE_ID + 99, "01.01.1500", "01.01.1500", ""),
]

MESSY_BULLETIN = [
    *TITLE_LINES,
    'Nr.,Name,,Ct,Road,01,Year 2025,"Remark, long", MAI ,05,\xa0january\t,2026,year',
    ",,,,,ADT,1,2,3,4,5",
    '9000001,"CHÂTEAU ""D\'OEX"", 7",,VD,A 9,ADT,"1,000",x,"  2,500 ",9,+3.5',
    ",,,,, AWT\xa0,-,x,n/a,9,7 100",
    ",,,,,,,,",
    "",
    "9000002,DROPPED LINE,,GE",
    ",,,,,ADT,1e3,x,.5,9,-7",
    "9000003,NO CANTON,,,,ADT,7'100,x,5.,9,NaN,1,2,3,4,5,6,7,8,9,10,11,12,13,14,15,16,17,18,19,20",
    '"", ,, ,"",AWT,1',
    ",,,,,ADT Sa",
    "012a,BAD NUMBER,,ZH,A 1,ADT,oops",
    ",,,,,AWT,1",
    "1234567890123456789,TOO LONG,,ZH,A 1,ADT,1",
    " ,BLANK NUMBER,,ZH,A 1,ADT,1",
    "\t9000004 ,#HASH,,BE,H 1,ADT,1",
    ",,,,,ADT,2",
    "Nr.,Name,,Ct,Road,,Year 2025",
    ",,,,,ADT Su,3",
    "Source: made up",
]

MESSY_NOTES = [
    *NOTES_HEADER_LINES,
    ",,,01.01.2025,02.01.2025,Before any block",
    '9000001,"A, B",,01.01.2025, 15.05.2025 ,Winter closing\xa0',
    ",,,,,Détecteur en panne",
    "9000002,,,01.02.2025,02.02.2025, ",
    ',,,31.02.2025,,"Said ""later""",extra',
    "x7,BAD NUMBER,,,,No data",
    "",
]

_FILE_SPECS = {
    BASE_ID + 1: ("annual", 1, MESSY_BULLETIN),
    BASE_ID + 2: ("annual", 2, [*TITLE_LINES, HEADER]),
    BASE_ID
    + 3: (
        "annual",
        3,
        [
            *TITLE_LINES,
            HEADER,
            "9000001,NEW,,VD,A 9,ADT,3.5,1,,,2600",
            "9000005,ADDED,,VD,A 9,ADT,1",
        ],
    ),
    BASE_ID
    + 4: (
        "annual",
        3,
        [*TITLE_LINES, HEADER, "9000001,SAME INSTANT,,VD,A 9,ADT,3.5,2"],
    ),
    BASE_ID + 5: ("annual", 4, TITLE_LINES[:3]),
    BASE_ID + 6: ("classes", 5, []),
    BASE_ID
    + 7: ("classes", 5, [*TITLE_LINES, "", "9000001,EMPTY HEADER,,VD,A 9,ADT HV,1,2"]),
    BASE_ID
    + 8: (
        "classes",
        6,
        [
            *TITLE_LINES,
            "," * 40 + "12",
            "9000001,WIDE,,VD,A 9,ADT HGV" + "," * 35 + "12",
        ],
    ),
    BASE_ID + 9: ("notes", 1, MESSY_NOTES),
    BASE_ID + 10: ("legend", 1, MESSY_BULLETIN),
    BASE_ID + 11: ("annual", 9, []),
}
_LINES_WITHOUT_HEADER = [
    line for line in lines(BASE_ID + 11, MESSY_BULLETIN) if line["line_no"] != 6
]
_ORPHAN_LINES = lines(BASE_ID + 99, MESSY_BULLETIN)

FEED = [
    *[make_message(BASE_ID + 1, BASE_ID + 1, 100.0, day=0.999, delay=1)] * 2,
    make_message(BASE_ID + 2, BASE_ID + 1, 100.0, day=2),
    make_message(BASE_ID + 3, BASE_ID + 1, 90.0, day=3, delay=1.001),
    make_message(BASE_ID + 4, BASE_ID + 1, None, day=3),
    make_message(BASE_ID + 5, BASE_ID + 1, None, day=4),
    make_message(BASE_ID + 6, BASE_ID + 1, 0.0, day=49, delay=300),
    make_message(BASE_ID + 7, BASE_ID + 1, 5.0, day=94.001, month_num=13),
    make_message(BASE_ID + 8, BASE_ID + 1, 5.0, day=95, month_num=0, metric_type="adt"),
    make_message(BASE_ID + 9, BASE_ID + 10, 5.0, day=7),
    make_message(BASE_ID + 10, BASE_ID + 8, -50.0, day=14, month_num=2),
    make_message(
        BASE_ID + 11, BASE_ID + 5, 55.0, day=1, traffic_year=2025, month_num=5
    ),
    make_message(BASE_ID + 12, BASE_ID + 1, None, day=1, traffic_year=2025),
    make_message(BASE_ID + 13, BASE_ID + 1, 1.0, day=0, delay=9, traffic_year=2025),
    make_message(
        BASE_ID + 14, BASE_ID + 10, 1.0, day=1, traffic_year=2025, metric_type="AWT"
    ),
    make_message(BASE_ID + 15, BASE_ID + 5, 1.0, day=282, month_num=5),
]

FORECASTS = [
    *[make_forecast(1, 100.0, 100.0, "perfect")] * 2,
    make_forecast(2, 200.0, 200.0, "perfect", canton="AG", station_name=None),
    make_forecast(1, 0.0, 5.0, "zeros"),
    make_forecast(2, 0.0, -5.0, "zeros"),
    make_forecast(1, 0.1, 0.2, "Flat", canton=None),
    make_forecast(2, 0.1, 0.0, "Flat", canton=None),
    make_forecast(3, 0.1, 0.2, "Flat", canton=None),
    make_forecast(1, None, 1.0, "unscored"),
    make_forecast(2, 1.0, None, "unscored"),
    make_forecast(1, -100.0, -50.0, "é", target="adt_nov"),
]


def _make_run(id_offset: int, model_type: str, **overrides) -> dict:
    metrics = {"cv_mae": 10.0, "mae": 1.0, "rmse": None, "r2": 0.5}
    metadata = {
        "run_id": BASE_ID + id_offset,
        "session_id": BASE_ID,
        "started_at": YEAR_START,
        "target": "adt_oct",
        "status": "FINISHED",
    }
    return metadata | {"model_type": model_type} | metrics | overrides


_MAX_DEPTH_PARAM = {"name": "max_depth", "value": "None"}
RUNS = [
    _make_run(
        1,
        "Homemade",
        params=[None, {"name": None, "value": "1"}, {"name": "x", "value": None}],
    ),
    _make_run(2, "GradientBoosting", params=[]),
    _make_run(4, "RandomForest", params=[_MAX_DEPTH_PARAM, _MAX_DEPTH_PARAM]),
    _make_run(3, "RandomForest", params=[_MAX_DEPTH_PARAM]),
    _make_run(5, "LinearRegression", status="FAILED", r2=1.0),
    _make_run(6, "LinearRegression", r2=None, mae=None),
    _make_run(7, "LinearRegression", status="finished", r2=1.0),
]

_GATES = {
    "adt_oct": {
        "r2": {"value": 1, "threshold": 0.8, "pass": "True"},
        "mape": {"value": None, "pass": "true"},
        "worst_canton": {},
        "worst_station": {
            "station": 'É "X"',
            "mape": 1e2,
            "value": 3,
            "threshold": 50,
            "pass": "False",
        },
        "R2": {"value": 0.1},
    },
    "other month": {
        "r2": None,
        "mape": 7,
        "worst_canton": {"canton": "TI", "pass": False},
        "target_pass": True,
    },
    "no gates": 5,
}
GATE_REPORT = json.dumps({"gates": _GATES, "overall_pass": False})
_REPORTS = [
    GATE_REPORT,
    json.dumps({"gates": _GATES}, indent=2, sort_keys=True) + "\n",
    GATE_REPORT[:-1],
    GATE_REPORT + "}",
    GATE_REPORT + " trailing",
    GATE_REPORT.replace('"overall_pass"', "'overall_pass'"),
    f"[{GATE_REPORT}]",
    '{"gates": {}}',
    "",
    None,
]

TABLES = {
    "annual_results": ANNUAL,
    "adtwithclasses": CLASSES,
    "station_notes": NOTES,
    "bulletin_files": [
        make_file_entry(file_id, kind, day)
        for file_id, (kind, day, _) in _FILE_SPECS.items()
    ],
    "bulletin_lines": [
        *(
            line
            for file_id, (_, _, raw_lines) in _FILE_SPECS.items()
            for line in reversed(lines(file_id, raw_lines))
        ),
        *_LINES_WITHOUT_HEADER,
        *_ORPHAN_LINES,
    ],
    "monthly_feed": FEED,
    "past_forecasts": FORECASTS,
    "training_runs": RUNS,
    "gate_reports": [
        {"report_id": BASE_ID + i, "report_json": report_json}
        for i, report_json in enumerate(_REPORTS)
    ],
}
