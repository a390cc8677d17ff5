import json
import re
from dataclasses import asdict
from pathlib import Path
from types import SimpleNamespace

import pytest

from costloom import cli
from costloom.plans.workload_run import figures_table
from costloom.queries.index import all_queries
from costloom.session import create_scratch_folder, get_shared_root
from costloom.settings import Settings
from costloom.sources.billing_export import write_billing_export
from costloom.sources.stored import load_table
from tests.builders import (
    HEADER,
    encode_base64,
    entry,
    line,
    make_message,
    part,
    table,
    make_usage_attachment,
)
from tests.support import get_data_folder, collect_sorted_rows

ROOT = Path(__file__).parents[1]


def test_query_uses_run_date_and_settings(spark, tmp_path):
    rows = [
        line(1, "2023-12-31", linked_account="mine"),
        line(2, "2023-12-31"),
        line(4),
    ]
    table(spark, "billing_line", rows).write.parquet(f"{tmp_path}/billing_line.parquet")
    (tmp_path / "settings.toml").write_text('public_accounts = ["mine"]')
    args = f"""query public_cost --input {tmp_path} --as-of 2024-01-05
        --settings {tmp_path}/settings.toml --save {tmp_path}/result"""
    assert cli.main(args.split()) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"), "total") == [
        (1,)
    ]


def test_workload_rerun_replaces_previous_metrics(spark, tmp_path, capsys):
    args = f"workloads --input {get_data_folder('sf0.001')} --output {tmp_path} --as-of 2024-03-10"
    for _ in range(2):
        assert cli.main(args.split()) == 0
    assert "shared_drives" in capsys.readouterr().out
    assert figures_table(spark, str(tmp_path)).read().count() == 29
    assert cli.main(["superseded", "--output", str(tmp_path)]) == 0
    stdout = capsys.readouterr().out
    assert "version=000000001/run_time=" in stdout and "version=000000002" not in stdout


def test_loaded_export_can_be_queried(spark, tmp_path):
    billing_df = table(spark, "billing_line", [line(3), line(4, "2024-01-31")])
    write_billing_export(billing_df, f"{tmp_path}/export")
    for args in (
        f"load-billing --export {tmp_path}/export --output {tmp_path}/lake",
        f"query public_cost --input {tmp_path}/lake --as-of 2024-03-10 --save {tmp_path}/result",
    ):
        assert cli.main(args.split()) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"), "total") == [
        (3,)
    ]


def test_close_and_workbook_commands_process_raw_mail_archive(spark, tmp_path, capsys):
    # The emails are synthetic, and the last line of each file is intentionally malformed.
    data = encode_base64(f"{HEADER}\nActive,Paid,3,0,0,0")
    archive = {
        "mail_message": [
            make_message(
                "b",
                "Main Weekly Report on 1 Mar 2024",
                "2024-03-01",
                make_usage_attachment(5),
            ),
            make_message(
                "a",
                "AP1 Main Weekly Report on 1 Mar 2024",
                "2024-03-01",
                part(attachment_id="x"),
            ),
        ],
        "mail_attachment": [{"message_id": "a", "attachment_id": "x", "data": data}],
    }
    for name, rows in archive.items():
        (tmp_path / "mail" / name).mkdir(parents=True)
        (tmp_path / "mail" / name / "all.json").write_text(
            "\n".join(map(json.dumps, rows * 3)) + "}"
        )
    inputs = {
        "billing_line": [],
        "ledger_entry": [entry("2023-11-01", 4, "s3", entity="P2")],
    }
    for name, rows in inputs.items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    output = f"{tmp_path}/out"
    args = f"close --input {tmp_path} --mail {tmp_path}/mail --output {output} --as-of 2024-03-10"
    assert cli.main(args.split()) == 0
    assert capsys.readouterr().out.count("|a,b ") == 6
    for name, rows in archive.items():
        assert collect_sorted_rows(
            load_table(spark, f"{output}/{name}")
        ) == collect_sorted_rows(table(spark, name, rows))
    assert load_table(spark, f"{output}/unreadable_mail").count() == 2

    assert (
        cli.main(f"workbook --output {output} --first 2023-10 --last 2024-02".split())
        == 0
    )
    cells_df = load_table(spark, f"{output}/workbook").where(
        "cell IN ('B', '81', '86')"
    )
    assert collect_sorted_rows(cells_df, "cell", "slot", "label_text", "amount") == [
        ("81", 1, "11/30/2023", None),
        ("81", 2, "02/29/2024", None),
        ("86", 1, None, 4),
        ("86", 2, None, 0),
        ("B", 1, None, 8),
    ]


def test_example_settings_match_defaults():
    example = Settings.from_toml(ROOT / "examples" / "settings.toml")
    assert json.dumps(asdict(example)) == json.dumps(asdict(Settings()))


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs" / "queries.md").read_text(), re.M
    )
    assert sorted(documented) == sorted(all_queries())


def test_missing_input_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert (
        cli.main(["close", "--input", str(tmp_path), "--output", f"{tmp_path}/out"])
        == 1
    )
    assert "cannot read" in caplog.text


@pytest.mark.parametrize("text", ['public_acounts = ["A"]', 'public_accounts = "AB"'])
def test_settings_reject_unknown_keys_and_wrong_types(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match="public_ac"):
        Settings.from_toml(f"{tmp_path}/settings.toml")


def test_scratch_folders_are_unique_and_on_shared_storage(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and first.startswith(get_shared_root(spark))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
