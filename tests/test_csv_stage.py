"""CSV deliveries: header skipped, position binding, quoted commas and line breaks."""

import os
import tempfile

from brewlake.sources.feeds import stage_csv


def test_stage_csv_keeps_multiline_fields_and_empty_strings(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up supplier rows for the test.
    text = ('name,contact_name,phone_number,email,address\n'
            '"Leaf, Ltd",Ann,123,a@x.test,"1 Road\nTown"\n'
            'Bean Co,,456,"",Plain\n')
    with open(os.path.join(folder, "suppliers.csv"), "w") as fh:
        fh.write(text)
    rows = stage_csv(spark, folder, "suppliers", load_batch=3, first_line=10).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [10, 11]
    assert rows[0].name == "Leaf, Ltd" and rows[0].address == "1 Road\nTown" and rows[0].load_batch == 3
    assert rows[1].contact_name is None and rows[1].email == ""


def test_rows_of_several_files_keep_file_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up names; the second file is the larger one, which the reader packs first.
    for name, rows in [("a_first.csv", ["one"]), ("b_second.csv", [f"category {i}" for i in range(500)])]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("name,description\n" + "".join(f"{r},text\n" for r in rows))
    got = stage_csv(spark, folder, "categories", load_batch=1).orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(1, 502))
    assert [r.name for r in got] == ["one"] + [f"category {i}" for i in range(500)]
