"""Tests for the command-line interface."""

from datetime import UTC, datetime

import pytest

from haberdash import Shop
from haberdash.cli import build_parser, main
from haberdash.jobs import all_jobs
from tests.support.tables import values


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for job_args in [[], *([name] for name in all_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*job_args, "--help"])
        assert "usage" in capsys.readouterr().out


def test_every_job_is_documented(pytestconfig):
    job_docs = (pytestconfig.rootpath / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in job_docs] == []


def test_naive_timestamps_default_to_utc():
    for text in ("2025-01-01", "2025-01-01T01:00+01:00"):
        options = build_parser().parse_args(["monthly_sales", "in", "--as-of", text])
        assert options.as_of == datetime(2025, 1, 1, tzinfo=UTC)


def test_options_are_passed_to_job(spark, messy, tmp_path):
    output_dir = str(tmp_path / "shop")
    result_dir = str(tmp_path / "result")
    change_args = [
        "--price-percent",
        "100",
        "--featured",
        "false",
        "--name-prefix",
        "null",
    ]
    main(
        ["brand_repricing", messy, output_dir, *change_args, "--result-dir", result_dir]
    )
    changed = values(
        spark.read.parquet(result_dir), "previous_price", "price", "featured"
    )
    assert changed and all(
        (new, featured) == (2 * old, False) for old, new, featured in changed
    )
    names = [
        values(Shop.open(spark, path).products, "name") for path in (messy, output_dir)
    ]
    assert names[0] == names[1]


def test_list_options_accept_json_and_summaries_are_printed(messy, tmp_path, capsys):
    source_args = ["--email-sources", '["customer_info.email"]']
    main(["guest_order_linking", messy, str(tmp_path), *source_args])
    assert "guest_order_linking_summary" in capsys.readouterr().out


def test_streaming_job_checkpoints_to_progress_dir(messy, tmp_path):
    stream_args = [
        "--progress-dir",
        str(tmp_path / "progress"),
        "--files-per-batch",
        "1",
    ]
    main(["live_payment_totals", messy, str(tmp_path / "output"), *stream_args])
    assert (tmp_path / "progress" / "deliveries" / "commits" / "0").exists()
