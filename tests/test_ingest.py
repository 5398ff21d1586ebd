from __future__ import annotations

import gzip

from clickloom.plans.ingest import ingest_files
from tests.support import assert_rows, settings

# Deliberately malformed synthetic lines, mapped to their expected rejection reasons.
BAD_LINES = {
    "4\t40": "wrong_field_count",
    "4\t40\ttrue\tx\t1\textra": "wrong_field_count",
    "instance_id\ttime\tapp_paid\tmake\tclick": "bad_value",
    "+4\t40\ttrue\tx\t1": "bad_value",
    "4 \t40\ttrue\tx\t1": "bad_value",
    "4\t40\tyes\tx\t1": "bad_value",
    "4\t40\ttrue\tx\t2147483648": "bad_value",
    "\t40\tmaybe\tx\t1": "bad_value",
    "4\tNaN\ttrue\tx\t1": "missing_key",
}


def test_parses_each_file_with_its_own_header_and_quarantines_bad_lines(tmp_path, out):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    valid_lines = [
        "instance_id\ttime\tapp_paid\tmake\tclick",
        '1\t10\tTRUE\t "a\rb \t1',
        "",
    ]
    (input_dir / "first.tsv").write_bytes(
        "\n".join([*valid_lines, *BAD_LINES]).encode()
    )
    second_content = (
        b"make\tnote\ttime\tinstance_id\r\nNaN\t?\t20\t-007\r\n\r\n\t\t30\t3\r\n"
    )
    (input_dir / "second.tsv.gz").write_bytes(gzip.compress(second_content))

    for _ in range(2):
        accepted_df, quarantined_df = ingest_files(str(input_dir), out)
        assert_rows(
            accepted_df.select("instance_id", "time", "app_paid", "make", "click"),
            [
                (1, 10, True, ' "a\rb ', 1),
                (-7, 20, None, None, None),
                (3, 30, None, None, None),
            ],
        )
        first_file_df = quarantined_df.filter("endswith(file_name, '/first.tsv')")
        assert_rows(
            first_file_df.select("line_text", "reason"), list(BAD_LINES.items())
        )
        assert quarantined_df.count() == len(BAD_LINES)


def test_header_applies_to_all_input_splits(spark, tmp_path, out):
    file = tmp_path / "large.tsv"
    file.write_text(
        "time\tinstance_id\n" + "".join(f"{2 * n}\t{n}\n" for n in range(3000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        accepted_df, quarantined_df = ingest_files(str(file), out)
    assert len((out / "landing").read("lines").inputFiles()) > 5
    assert_rows(
        accepted_df.select("instance_id", "time"), [(n, 2 * n) for n in range(3000)]
    )
    assert quarantined_df.isEmpty()
