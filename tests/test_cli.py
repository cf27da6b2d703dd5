from argparse import ArgumentTypeError
from pathlib import Path

import pytest

from tests.support.datasets import deliver
from tests.support.rows import make_arrow_table, at, collect_tuples
from tidewheel import cli, schemas
from tidewheel.functions.avro import AvroField
from tidewheel.jobs import get_entry_points, get_replays
from tidewheel.replay import load, get_table_path
from tidewheel.sinks.kafka import KafkaSink
from tidewheel.sources.files import WRITE_OPTIONS
from tidewheel.sources.kafka import KafkaTopic


def test_parses_kafka_topic_settings(tmp_path):
    # These are dummy credentials.
    (tmp_path / "client").write_text(
        '# note\nsasl.jaas.config = Login user="u" \\\n pass="x=y";\n'
    )
    (tmp_path / "value.avsc").write_text('{"fields": [{"name": "n", "type": "long"}]}')
    settings = [
        "start=%7B%22t%22:%7B%220%22:5%7D%7D&records_per_batch=10",
        "key_column=id&deleted_column=gone&time_column=seen&kafka.security.protocol=SASL_SSL",
        f"client_config={tmp_path}/client&avro.9={tmp_path}/value.avsc",
    ]
    avro_schemas = {9: [AvroField("n", "long")]}
    client_options = {
        "security.protocol": "SASL_SSL",
        "sasl.jaas.config": 'Login user="u"  pass="x=y";',
    }
    assert cli.parse_source(f"kafka://a/t?{'&'.join(settings)}") == KafkaTopic(
        "a",
        "t",
        '{"t":{"0":5}}',
        10,
        "seen",
        "id",
        "raw",
        "gone",
        avro_schemas,
        client_options,
    )
    sink = cli.parse_sink("kafka://a/t?key_format=raw&kafka.acks=all(word)")
    assert sink == KafkaSink("a", "t", ["word"], True, {"acks": "all"})
    with pytest.raises(ArgumentTypeError, match="strat"):
        cli.parse_source("kafka://a/t?strat=latest")


def test_runs_job_with_rule_options_and_exports_output(spark, small_dir, tmp_path):
    transactions_df = load(spark, small_dir, "transactions")
    transactions_df.write.save(f"{tmp_path}/landing", "json", **WRITE_OPTIONS["json"])
    cli.main(f"""run fraud_alerts --transactions json:{tmp_path}/landing
            --customers {get_table_path(small_dir, "customers")}
            --output {tmp_path}/alerts --checkpoint {tmp_path}/restart
            --lateness off --as-of 2025-04-30T12:00
            --high-amount 100 --high-velocity 9999""".split())
    cli.main(["show", f"{tmp_path}/alerts", "--export", f"{tmp_path}/export"])
    alerts_df = spark.read.parquet(f"{tmp_path}/export").filter(
        "fraud_reason = 'HIGH_AMOUNT'"
    )
    expected = {
        (offset, at(0))
        for (offset,) in collect_tuples(
            transactions_df.filter("amount > 100"), "log_offset"
        )
    }
    assert set(collect_tuples(alerts_df, "log_offset", "detected_at")) == expected


def test_reconciles_two_order_tables(spark, tmp_path):
    old_path = deliver(
        tmp_path / "old",
        make_arrow_table(schemas.RAW_ORDERS, [(1, "a", "c", "p"), (2, "b")]),
    )
    new_path = deliver(
        tmp_path / "new", make_arrow_table(schemas.RAW_ORDERS, [(3, "a")])
    )
    cli.main(
        f"run order_reconciliation --old {old_path} --new {new_path} --output {tmp_path}/out".split()
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "difference", "changed_columns"
    ) == [
        ("CHANGED", "customer_id,product_id"),
        ("MISSING", None),
    ]


def test_replay_prints_result(spark, small_dir, capsys):
    cli.main(["replay", "sum_odd_numbers", small_dir])
    assert "odd_sum" in capsys.readouterr().out


def test_reports_missing_output_and_checkpoint_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "word_counts", "--documents", "texts"])
    assert "--output, --checkpoint" in capsys.readouterr().err


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert not [
        name
        for name in get_entry_points() | get_replays()
        if f"`{name}`" not in jobs_doc
    ]
