"""Small edge-case tables for tests. All values, including the corrupted ones, are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom.schema import IMPRESSION_SCHEMA, LEARNER_SCORES
from clickloom.sources.tables import SCHEMAS

JULY_27 = 1_753_574_400
DAY = 86_400

NUMBERS = [-7, -1, 0, 2, 9, 10, 100, 2**40]
TEXTS = [
    "",
    "-1",
    "0",
    " ",
    "a",
    "A",
    "a_b",
    "a_b_c",
    "_",
    "b_",
    "10",
    "2",
    "é",
    "é",
    "it's",
    "back\\slash",
    "￮",
    "𠮷",
    "OPPO vivo",
    "oppo",
    "Lenovo iPad",
]
TAGS = [
    "",
    "x",
    "-1",
    "AG_21",
    "ag_21",
    "a-bc",
    "3004",
    "Égal",
    "標籤",
    "p:17",
    "two words",
    "__",
]
LONG_TAG_LIST = ",".join(f"t{number}" for number in range(2500)) + ",ag_21"
INVALID_SCORES = [None, float("nan"), -1.0, 1.5]


def generate_impression(rng: random.Random, instance_id: int) -> dict:
    row = {}
    for field in IMPRESSION_SCHEMA:
        values = {"string": TEXTS, "boolean": [True, False]}.get(
            field.dataType.typeName(), NUMBERS
        )
        row[field.name] = None if rng.random() < 0.1 else rng.choice(values)
    tags = ",".join(rng.choices(TAGS, k=rng.randrange(6)))
    return row | {
        "instance_id": instance_id,
        "time": JULY_27
        + rng.choice([0, 1, 2, 4, 5, 6]) * DAY
        + rng.randrange(48) * 1800,
        "adid": 7 if rng.random() < 0.33 else rng.choice([None, -1, *range(40)]),
        "creative_width": rng.choice([None, 0, 160, 640]),
        "creative_height": rng.choice([None, 50, 100, 960]),
        "creative_is_js": False,
        "creative_is_voicead": None,
        "user_tags": rng.choices([None, tags, LONG_TAG_LIST], [40, 160, 1])[0],
        "click": rng.choice([0, 0, 0, 0, 0, 1, 1, None, -1, 2]),
    }


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    early_impressions = [
        generate_impression(rng, instance_id) for instance_id in range(300)
    ]
    impressions = [
        generate_impression(rng, instance_id) for instance_id in range(250, 750)
    ]
    impressions += (
        rng.sample(impressions, 20)
        + [generate_impression(rng, 999) | {"click": 1}] * 400
    )
    rng.shuffle(impressions)

    def generate_scores() -> dict:
        choices = [
            *INVALID_SCORES,
            0.0,
            1.0,
            0.1,
            0.1,
            0.5,
            *(rng.random() for _ in range(8)),
        ]
        return {name: rng.choice(choices) for name in LEARNER_SCORES}

    fold_scores = [
        {"instance_id": instance_id, "run_no": run, "fold": fold} | generate_scores()
        for instance_id in range(30)
        for run in (1, 2, 3)
        for fold in range(5)
        if rng.random() < 0.3
    ]
    return {
        "early_impressions": early_impressions,
        "impressions": impressions,
        "score_impressions": [
            generate_impression(rng, instance_id) for instance_id in range(700, 850)
        ],
        "log_lines": _generate_log_lines(rng),
        "past_holdout_scores": [
            {
                "instance_id": instance_id,
                "fold": instance_id % 5,
                "click": rng.choice([0, 0, 1, -1]),
            }
            | generate_scores()
            for instance_id in range(300)
        ],
        "past_fold_scores": fold_scores + fold_scores[:20],
    }


def _generate_log_lines(rng: random.Random) -> list[dict]:
    corrupted_values = [
        "",
        "NaN",
        "+1",
        " 1",
        "1.0",
        "١",
        "9" * 19,
        "9" * 10,
        "yes",
        "TRUE",
        '"',
        "-",
        "1\r",
    ]
    lines = [
        ("only_header.tsv", "instance_id\ttime"),
        ("no_names.tsv", ""),
        ("no_names.tsv", "1"),
    ]
    for file_name, line_ending in (("a.tsv", ""), ("b.tsv", "\r")):
        header = [
            *rng.sample(IMPRESSION_SCHEMA.names[2:], 28),
            "time",
            "instance_id",
            "x",
            "time",
        ]
        lines.append((file_name, "\t".join(header) + line_ending))
        for i in range(120):
            row = generate_impression(rng, i % 100)
            fields = [
                "" if row.get(name) is None else str(row[name]) for name in header
            ]
            if i % 2:
                fields[rng.choice([rng.randrange(len(header)), -3])] = rng.choice(
                    corrupted_values
                )
            variants = [fields, fields[:5], [*fields, ""], [""], header]
            [fields] = rng.choices(variants, [20, 1, 1, 1, 1])
            lines.append((file_name, "\t".join(fields) + line_ending))
    rows = [
        {"line_id": 3 * i - 50, "file_name": file_name, "line_text": text}
        for i, (file_name, text) in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def write_rows(path: Path, rows: list[dict], table_name: str = "impressions") -> None:
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        (
            arrow_table.drop_columns("click")
            if table_name == "score_impressions"
            else arrow_table
        ),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", tables.get(name, []), name)
    return str(output_dir)


def write_tsv_files(
    output_dir: Path, data_dir: str, only: list[str] | None = None
) -> str:
    """Reconstruct the TSV files from the ``log_lines`` table in ``data_dir``."""
    output_dir.mkdir(exist_ok=True)
    lines_pdf = (
        pq.read_table(f"{data_dir}/log_lines.parquet")
        .to_pandas()
        .sort_values("line_id")
    )
    for file_name, file_pdf in lines_pdf.groupby("file_name"):
        if only is None or file_name in only:
            (output_dir / file_name).write_bytes("\n".join(file_pdf.line_text).encode())
    return str(output_dir)
