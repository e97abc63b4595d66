"""End-to-end tests that run file-based jobs through the CLI and check their output."""

import json
import math

import pytest

from tallyhouse.cli import main
from tallyhouse.sinks.bad_lines import BadLinesError
from tallyhouse.sinks.catalog import new_namespace
from tallyhouse.streaming.confirmations import UnconfirmedSales
from tests.comparison import collect_sorted_rows
from tests.files import read_output_lines, parts, write_file

PLAIN_SALES_LINES = [
    "t,Mug,2,4.5",
    "t,Mug,.5,2",
    "t,Café,1,20",
    "t,Pen,1,3,extra",
    "t,Pen,x,1",
    "t,Pen,x,1",
]
TILL_LOG_LINES = [
    "1\tx\tMug\t90",
    "1\tx\tMug\ty\t95",
    "1\tx\tMug\t4",
    "2\tx\tPen\t99",
    "3\tx\tCap\t89",
    "3\tx\tCap\t5",
    "bad",
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that writes lines to an input file, runs a job on it and returns the output directory."""

    def run_job(job, lines, *options, inputs=(), output="output"):
        main(
            [
                job,
                write_file(tmp_path / "input.txt", *lines),
                *inputs,
                str(tmp_path / output),
                *options,
            ]
        )
        return tmp_path / output

    return run_job


def test_search(run):
    assert read_output_lines(
        run("search", ["a.b", "axb", "A.B", "a.b"], "--term", "a.b")
    ) == ["a.b", "a.b"]


def test_product_revenue_ignores_extra_fields(run):
    output = run("product-revenue", PLAIN_SALES_LINES)
    assert read_output_lines(output / "revenue") == ["Café,20.0", "Mug,10.0", "Pen,3.0"]
    assert read_output_lines(output / "rejected") == ["t,Pen,x,1", "t,Pen,x,1"]


def test_top_products_writes_single_sorted_file_with_exact_ties(run):
    output = run(
        "top-products",
        [*PLAIN_SALES_LINES, "t,b,1,0.1", "t,b,1,0.2", "t,a,1,0.3"],
        "--count",
        "3",
    )
    assert parts(output / "top_products") == [["Café,20.0", "Mug,10.0", "a,0.3"]]
    assert "t,Pen,1,3,extra" in read_output_lines(output / "rejected")


@pytest.mark.parametrize(
    "job", ["product-revenue", "top-products", "revenue-to-table", "seller-tiers"]
)
def test_strict_mode_fails_before_writing_output(run, tmp_path, job):
    with pytest.raises(BadLinesError, match="1 lines cannot be used, such as 'bad'"):
        run(job, ["bad"], "--strict")
    assert not (tmp_path / "output").exists()


def test_revenue_to_table_creates_table_then_appends(spark, run):
    table = f"{new_namespace(spark)}.product_revenue"
    for output in ("first", "second"):
        run(
            "revenue-to-table",
            ["t,Café,1,2"],
            "--table",
            table,
            "--strict",
            output=output,
        )
    assert collect_sorted_rows(spark.table(table)) == [("Cafe", 2.0), ("Cafe", 2.0)]


def test_seller_tiers(run):
    output = run("seller-tiers", TILL_LOG_LINES)
    assert read_output_lines(output / "top") == ["Mug", "Mug", "Pen"]
    assert read_output_lines(output / "poor") == ["Mug"]
    assert read_output_lines(output / "rejected") == ["bad"]


def test_top_sellers_on_offer(run, tmp_path):
    offers_path = write_file(
        tmp_path / "offers.txt", "1\tSpring\t5", "1", "02\tSpring\t5"
    )
    assert read_output_lines(
        run("top-sellers-on-offer", TILL_LOG_LINES, inputs=[offers_path]) / "on_offer"
    ) == ["Mug", "Mug"]


def test_hourly_sales_defaults_missing_timestamps_to_run_time(run):
    lines = ["2024-01-02 10:00:00.000000", "at 2024-01-02 10:29:59.999999", "no time"]
    assert read_output_lines(
        run("hourly-sales", lines, "--run-time", "2024-01-02T10:30")
    ) == [
        "2024-01-02T09:30:00 2024-01-02T10:30:00,2",
        "2024-01-02T10:00:00 2024-01-02T11:00:00,3",
        "2024-01-02T10:30:00 2024-01-02T11:30:00,1",
    ]


def test_grep_and_popular_packages_read_source_directories(spark, tmp_path):
    write_file(
        tmp_path / "src/deep/A.java",
        "import a.b.C;",
        " import x.Y;",
        "import a.D;",
        end="\r\n",
    )
    write_file(tmp_path / "src/notes.txt", "import z.Z;")
    main(["grep", str(tmp_path / "src"), str(tmp_path / "lines")])
    main(
        [
            "popular-packages",
            str(tmp_path / "src"),
            str(tmp_path / "popular"),
            "--count",
            "2",
        ]
    )
    assert read_output_lines(tmp_path / "lines") == ["import a.D;", "import a.b.C;"]
    assert parts(tmp_path / "popular") == [["a,2", "a.D,1"]]


def test_packages_needing_help_limits_input_rows_and_writes_single_file(
    frame, tmp_path
):
    documents = [
        (2, "package a;\nTODO\nFIXME"),
        (1, "import a.B;\nimport a.C;"),
        (3, "import a.D;"),
    ]
    frame("file_id bigint, content string", documents).createOrReplaceTempView("corpus")
    main(["packages-needing-help", "corpus", str(tmp_path / "scores"), "--cap", "2"])
    assert parts(tmp_path / "scores") == [[f"a,{math.log(2) * math.log(2)}"]]


def test_packages_needing_help_runs_custom_query_on_content_only_table(frame, tmp_path):
    documents = [
        "package a;\nTODO\nFIXME",
        "import a.B;\nimport a.C;",
        "import a.D; {x}",
    ]
    frame("content string", documents).createOrReplaceTempView("contents")
    query = "WITH plain AS (SELECT * FROM source_files WHERE content NOT LIKE '%{x}') SELECT content FROM plain"
    main(
        [
            "packages-needing-help",
            "contents",
            str(tmp_path / "scores"),
            "--query",
            query,
        ]
    )
    assert parts(tmp_path / "scores") == [[f"a,{math.log(2) * math.log(2)}"]]


def test_streams_messages_from_json_files_in_micro_batches(spark, tmp_path):
    timestamps = {
        "publish_time": "2024-01-02T03:04:05",
        "received_time": "2024-01-02T03:04:06",
    }
    delivery = {
        "message_id": 1,
        **timestamps,
        "payload": '[{"product_name": "Mug", "units_sold": 2}]',
    }
    for name in ("1.json", "2.json"):
        write_file(tmp_path / "inbox" / name, json.dumps(delivery))
    for _ in range(2):
        main(
            [
                "stream",
                "sales",
                f"{tmp_path}/inbox",
                f"{tmp_path}/job",
                "--file-format",
                "json",
                "--batch-bytes",
                "1",
            ]
        )
    assert collect_sorted_rows(spark.sql("SELECT * FROM product_sales")) == [
        ("Mug", 2),
        ("Mug", 2),
    ]
    assert len(list(tmp_path.glob("job/_checkpoints/product_sales/commits/[0-9]"))) == 2


def test_streams_with_two_inputs(spark, tmp_path):
    till_dir = tmp_path / "till"
    bus_dir = tmp_path / "bus"
    write_file(till_dir / "1.txt", "1\t2024-01-02 03:04:05.000000\tMug\t90")
    bus_dir.mkdir()
    main(
        [
            "stream-on-offer",
            str(till_dir),
            write_file(tmp_path / "offers.txt", "1"),
            f"{tmp_path}/offered",
        ]
    )
    main(["stream-unconfirmed", str(till_dir), str(bus_dir), f"{tmp_path}/open"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/offered/matches")) == [
        ("1", "Mug", 90, 0)
    ]
    assert UnconfirmedSales(spark, f"{tmp_path}/open").result().count() == 1


def test_runs_query_by_name(spark, data_dir, tmp_path):
    main(["query", "top_k_by_value", data_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
