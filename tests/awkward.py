"""Build a small copy of the tables with edge cases injected, within their key constraints.

All added rows and strings are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = (
    "",
    " ",
    "it's",
    'a "b", c',
    "back\\slash",
    "Zürich 庭",
    "two\nlines",
    "\tpadded ",
)

# Synthetic, deliberately malformed CSV lines of house sales.
MALFORMED_LINES = (
    None,
    "   ",
    ",,,,,,,,,,,,,,,,",
    '"1 Open Quote, never closed,2,3',
    '"ends in a doubled quote""',
    '#2 Way,"say ""hi"", twice",\\,+2.,.5,1e3,2/29/2020,1E400,-0,0x10,"",1d,A,1f,NaN,7 7,1,extra',
    "3 Short Lane,, padded , 2 ,NA,.,2/29/2021",
    '4 Date Road,,,1,1,"1,000",1/1/0000,$5,Infinity,\t1',
    "5 Date Road,,,1,1,1,13/01/2020,1e,+-1,1 ",
)


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the study tables to ``target_dir``, adding skew, nulls, duplicates and edge cases."""
    rng = random.Random(7)

    def copy_with_edge_cases(
        name: str,
        non_null_cols: Sequence[str],
        skew_cols: Sequence[str] = (),
        string_col: str | None = None,
        unique: bool = True,
        extra: Sequence[dict] = (),
    ) -> None:
        source_table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        rows = source_table.to_pylist()
        template_row = dict(next(row for row in rows if None not in row.values()))
        for row in rng.sample(rows, len(rows) // 3 if skew_cols else 0):
            row.update({column: template_row[column] for column in skew_cols})
        if string_col:
            for row, text in zip(
                rng.sample(rows, 3 * len(EDGE_CASE_STRINGS)), 3 * EDGE_CASE_STRINGS
            ):
                row[string_col] = text
        for column in source_table.column_names:
            for row in rng.sample(
                rows, 0 if column in non_null_cols else len(rows) // 60
            ):
                row[column] = None
        rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)] + list(extra)
        if unique:
            for position, row in enumerate(rows):
                row[source_table.column_names[0]] = position**2 - 50
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{name}.parquet",
        )

    for name in ("areas", "items", "elements", "flags"):
        file_name = f"production_{name}.parquet"
        pq.write_table(
            pq.read_table(Path(source_dir) / file_name), target_dir / file_name
        )
    fact_key = ("area_code", "item_code", "element_code", "year")
    copy_with_edge_cases(
        "production_data", (*fact_key, "loaded_at"), fact_key, "unit", unique=False
    )
    copy_with_edge_cases("houses", ["house_id"], ["zipcode"], "usecode")
    malformed_rows = [
        {"file_name": "damaged.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(MALFORMED_LINES, start=2)
    ]
    copy_with_edge_cases(
        "house_lines", ["line_id", "file_name", "line_no"], extra=malformed_rows
    )
    motor_skew_cols = (
        "pm",
        "ambient",
        "coolant",
        "motor_speed",
        "run_id",
        "measured_at",
    )
    copy_with_edge_cases(
        "motor_readings", ["reading_id"], motor_skew_cols, "stator_yoke"
    )
    copy_with_edge_cases(
        "insurance_members",
        ["member_id"],
        ["age", "bmi", "children", "charges"],
        "region",
    )
    copy_with_edge_cases("forest_cells", ["cell_id"], ["soil_type"], "wilderness_area")
    for name, value_col in (("daily_returns", "log_return"), ("daily_prices", "price")):
        single_row_series = [
            {"scenario": "a", "series_id": 1, "step": 5, value_col: 0.0},
            {"scenario": "A", "series_id": -1, "step": 0, value_col: 1.0},
            {"scenario": "A", "series_id": -2, "step": 3, value_col: None},
            {"scenario": "", "series_id": 1, "step": 2**40, value_col: -30.0},
        ]
        copy_with_edge_cases(
            name,
            ["scenario", "series_id", "step"],
            unique=False,
            extra=single_row_series,
        )
