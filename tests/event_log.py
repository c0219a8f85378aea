"""Helpers for capturing and inspecting the Spark event log for a block of test code."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def logged_events(spark, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated with the block's Spark events when the block exits."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    events = []
    spark_conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    spark_conf.set("spark.eventLog.rolling.enabled", "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        spark_conf,
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield events
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_text().splitlines())


def count_output_rows(events: list[dict], *substrings: str) -> int:
    """Count the output rows of the plan nodes whose description contains all ``substrings``."""
    accumulator_ids, row_counts = set(), Counter()
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes += node["children"]
        if all(
            substring in f"{node['simpleString']} {node['metadata']}"
            for substring in substrings
        ):
            row_metrics = (
                m for m in node["metrics"] if m["name"] == "number of output rows"
            )
            accumulator_ids.update(metric["accumulatorId"] for metric in row_metrics)
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd":
            updates = (
                u
                for u in event["Task Info"]["Accumulables"]
                if u["ID"] in accumulator_ids
            )
            row_counts.update(
                {update["ID"]: int(update["Update"]) for update in updates}
            )
    return row_counts.total()


def count_full_scans(events: list[dict], row_count: int) -> int:
    """Count full scans, inferred from stages that read a multiple of ``row_count`` rows from any table."""
    records_by_stage = Counter()
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            records_by_stage[event["Stage ID"]] += event["Task Metrics"][
                "Input Metrics"
            ]["Records Read"]
    return sum(
        count // row_count
        for count in records_by_stage.values()
        if count % row_count == 0
    )
