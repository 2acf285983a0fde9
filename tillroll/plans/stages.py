"""The chain as four separate applications that hand data over through folders.

Each stage is an entry point of its own (``python -m tillroll.plans.stages STAGE
--config FILE``) that starts its own Spark application, reads the folder the previous
stage wrote and exits non-zero on failure.  :func:`run_stages` runs them in order,
starts a stage only after the previous one succeeded, and retries a failed stage once.

The configuration is a JSON object (a local file, or a folder written by
:func:`save_config` on any storage Spark reads) with the four path settings

* ``bronze``: the bronze input (Parquet),
* ``workbook``: the spreadsheet export a bronze table was landed from (informational),
* ``silver``: the silver folder,
* ``gold``: the gold folder,

plus ``warehouse`` (the warehouse location) and ``batch_id`` for the load stage.
"""

from __future__ import annotations

import argparse
import json
import os
import shlex
import subprocess
import sys
from collections.abc import Sequence

STAGES = ("bronze_to_silver", "silver_to_gold", "gold_quality_check", "load_warehouse")
SETTINGS = ("bronze", "workbook", "silver", "gold")


def check_config(cfg: dict, where: str = "configuration") -> dict:
    missing = [k for k in SETTINGS if k not in cfg]
    if missing:
        raise KeyError(f"{where} lacks {', '.join(missing)}")
    return cfg


def load_config(path: str, spark=None) -> dict:
    """Read the JSON configuration: a local file, or through ``spark`` from any storage."""
    if spark is None:
        with open(path) as f:
            return check_config(json.load(f), path)
    text = "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    return check_config(json.loads(text), path)


def save_config(spark, cfg: dict, path: str) -> None:
    """Write the configuration as one JSON text file in the folder ``path`` (any storage)."""
    check_config(cfg)
    spark.createDataFrame([(json.dumps(cfg),)], "value string").coalesce(1).write.mode("overwrite").text(path)


#: Settings that belong to one application only: its name, id, ports, log and Java options, and what submitted it.
OWN_SETTINGS = (
    "spark.app.",
    "spark.driver.port",
    "spark.driver.blockManager.port",
    "spark.driver.extraJavaOptions",
    "spark.executor.extraJavaOptions",
    "spark.executor.id",
    "spark.submit.",
    "spark.ui.",
)


def settings_of(spark) -> dict[str, str]:
    """The caller's Spark settings for the stages' own applications.

    Without them a stage may not find what the caller does: the address executors answer to,
    storage that only a setting makes known, or executors of the caller's size.
    """
    given = {k: v for k, v in spark.sparkContext.getConf().getAll() if not k.startswith(OWN_SETTINGS)}
    session = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")}
    return given | session | {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}


def run_stage(stage: str, config_path: str) -> None:
    """Run one stage in its own Spark application."""
    from pyspark.sql import SparkSession

    from tillroll.plans import pipeline

    spark = SparkSession.builder.appName(f"tillroll-{stage}").getOrCreate()
    # Gold has a folder for each day; by default each one is listed by a task of its own.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism)
    try:
        cfg = load_config(config_path, spark)
        if stage == "bronze_to_silver":
            pipeline.bronze_to_silver(spark, cfg["bronze"], cfg["silver"])
        elif stage == "silver_to_gold":
            pipeline.silver_to_gold(spark, cfg["silver"], cfg["gold"])
        elif stage == "gold_quality_check":
            pipeline.gold_quality_check(spark, cfg["gold"])
        elif stage == "load_warehouse":
            from tillroll.sources import layers

            gold = layers.read_gold(spark, cfg["gold"])
            if gold.isEmpty():
                raise pipeline.EmptyGoldError(f"no gold rows under {cfg['gold']}")
            pipeline.load_warehouse(spark, cfg["silver"], gold, cfg["warehouse"], cfg["batch_id"]).collect()
        else:
            raise ValueError(f"unknown stage {stage!r}")
    finally:
        spark.stop()


def run_stages(
    config_path: str,
    stages: Sequence[str] = STAGES,
    retries: int = 1,
    spark_conf: dict[str, str] | None = None,
    python: str = sys.executable,
) -> list[tuple[str, int]]:
    """Run each stage as its own process, in order; return (stage, attempts) per stage.

    A stage is attempted at most ``1 + retries`` times; if it still fails, the run
    stops there and raises, and later stages never start.
    """
    # Under spark-submit these name the caller's JVM, which a stage of its own must not join.
    joined = ("PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET", "PYSPARK_SUBMIT_ARGS")
    env = {k: v for k, v in os.environ.items() if k not in joined}
    package_root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env["PYTHONPATH"] = os.pathsep.join([package_root, env.get("PYTHONPATH", "")]).rstrip(os.pathsep)
    conf_args = []
    for k, v in (spark_conf or {}).items():
        conf_args += ["--conf", f"{k}={v}"]
    done = []
    for stage in stages:
        for attempt in range(1, retries + 2):
            proc = subprocess.run(
                [python, "-m", "tillroll.plans.stages", stage, "--config", config_path, *conf_args],
                env=env,
                capture_output=True,
                text=True,
            )
            if proc.returncode == 0:
                done.append((stage, attempt))
                break
        else:
            raise RuntimeError(f"stage {stage} failed after {retries + 1} attempts:\n{proc.stderr[-4000:]}")
    return done


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("stage", choices=STAGES)
    parser.add_argument("--config", required=True)
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)
    if args.conf:
        settings = " ".join(f"--conf {shlex.quote(kv)}" for kv in args.conf)
        os.environ["PYSPARK_SUBMIT_ARGS"] = f"{settings} pyspark-shell"
    run_stage(args.stage, args.config)
    return 0


if __name__ == "__main__":
    sys.exit(main())
