"""The chain as four separate applications: hand-over through folders, retry, stop on failure."""

from __future__ import annotations

import json

import pytest

from tests.fixtures import bronze
from tillroll.plans import stages
from tillroll.sources import layers
from tillroll.sources.warehouse_store import WarehouseStore

CONF = {
    "spark.master": "local[2]",
    "spark.ui.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.session.timeZone": "UTC",
}


def _config(tmp_path, bronze_path):
    cfg = {
        "bronze": bronze_path,
        "workbook": "",
        "silver": str(tmp_path / "silver"),
        "gold": str(tmp_path / "gold"),
        "warehouse": str(tmp_path / "wh"),
        "batch_id": "b1",
    }
    path = tmp_path / "config.json"
    path.write_text(json.dumps(cfg))
    return str(path), cfg


def test_four_applications_hand_over_through_folders(spark, tmp_path, monkeypatch):
    # As under spark-submit: the caller's gateway must not reach the stages.
    monkeypatch.setenv("PYSPARK_GATEWAY_PORT", "1")
    monkeypatch.setenv("PYSPARK_GATEWAY_SECRET", "made-up")
    bronze_path = str(tmp_path / "bronze")
    layers.write_bronze(bronze(spark), bronze_path)
    path, cfg = _config(tmp_path, bronze_path)
    done = stages.run_stages(path, spark_conf=CONF)
    assert done == [(s, 1) for s in stages.STAGES]
    assert layers.read_gold(spark, cfg["gold"]).count() == 3
    assert WarehouseStore(spark, cfg["warehouse"]).counts() == {"dim_customer": 4, "dim_date": 3, "sales_fact": 3}


def test_failed_stage_is_retried_once_then_stops(spark, tmp_path):
    path, cfg = _config(tmp_path, str(tmp_path / "no-such-bronze"))
    with pytest.raises(RuntimeError, match="bronze_to_silver failed after 2 attempts"):
        stages.run_stages(path, spark_conf=CONF)
    assert not layers.exists(spark, cfg["gold"])


def test_config_needs_the_four_settings(tmp_path):
    path = tmp_path / "config.json"
    path.write_text(json.dumps({"bronze": "x", "silver": "y"}))
    with pytest.raises(KeyError, match="workbook, gold"):
        stages.load_config(str(path))


def test_stages_get_the_callers_settings_but_not_what_names_its_application(spark):
    given = stages.settings_of(spark)
    own = spark.sparkContext.getConf()
    assert given["spark.master"] == own.get("spark.master")
    assert given["spark.driver.host"] == own.get("spark.driver.host")
    assert not {"spark.app.id", "spark.app.name", "spark.driver.port", "spark.executor.id"} & set(given)
    assert given["spark.ui.enabled"] == "false"
