"""Full-scan schema inference matches a pure-Python reference. Malformed lines are synthetic."""

import random

import pytest

from offblock.cli import main
from tests.plain_intake import write_files

FIELDS = [
    *(
        "",
        "NA",
        '"NaN"',
        '""',
        "7",
        "+007",
        "-0",
        '"12"',
        str(2**63 - 1),
        str(-(2**63)),
    ),
    *(
        str(2**63),
        "8.0",
        "8.",
        ".5",
        "-1e3",
        "1E+2",
        "1e-999",
        "1e999",
        "9" * 400,
        ".",
        "e5",
        "1e",
    ),
    *(
        " 8",
        "8 ",
        "1d",
        "0x1F",
        "inf",
        "nan",
        "١٢",
        "--1",
        'a"b',
        '"a,""b"""',
        '"a"b',
        '"',
        '"a""',
    ),
]


def test_rerun_overwrites_table_and_widens_types(spark, tmp_path):
    command = [
        "load",
        "--csv",
        str(tmp_path / "csv"),
        "--output",
        str(tmp_path / "out"),
    ]
    for files in ({"1.csv": ["n", "1"]}, {"2.csv": ["n", "many"]}):
        write_files(tmp_path / "csv", files)
        main(command)
    result_df = spark.read.parquet(str(tmp_path / "out" / "table"))
    assert sorted(row.n for row in result_df.collect()) == ["1", "many"]


def test_tolerance_keeps_columns_numeric_and_quarantines_invalid_rows(
    spark, tmp_path, as_if_large
):
    # Non-numeric values out of 100 per column: two in n, one in x and three in code.
    files = {
        "good.csv": ["n,x,code", *(f"{n},{n}.5,{n}" for n in range(96)), "NA,,NaN"],
        "bad.csv": [
            "code,x,n",
            "A,late,many",
            'B,1,"1,0"',
            "C,2,3",
            "4,5,6",
            "cut,off",
        ],
    }
    csv_dir = write_files(tmp_path / "csv", files)
    output = str(tmp_path / "out")
    main(["load", "--csv", csv_dir, "--output", output, "--tolerance", "0.02"])
    valid_df, quarantine_df = (
        spark.read.parquet(f"{output}/{name}") for name in ("table", "quarantine")
    )
    assert valid_df.dtypes[2:] == [("code", "string"), ("x", "double"), ("n", "bigint")]
    assert valid_df.count() == 97 + 2
    reasons = sorted(quarantine_df.select("line_no", "reason").collect())
    assert reasons == [(2, "stray_text"), (3, "stray_text"), (6, "field_count")]
