"""Jobs whose number of steps must not grow with the messages or the saved batches."""

import datetime as dt
import json
from pathlib import Path

from changefeed.plans import models


def _newest_run(spark, job):
    root = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")) / "runs"
    return max(root.glob(f"{job}-*"), key=lambda p: p.stat().st_mtime)


def _message(offset, minutes, broker_time=None):
    """A message made up for the test, whose event happened so many minutes after noon."""
    time = dt.datetime(2026, 1, 5, 12) + dt.timedelta(minutes=minutes)
    body = {"event_id": f"e{offset}", "op": "c", "order_id": offset, "amount": 1, "status": "PAID", "event_time": time.isoformat()}
    return 0, offset, None, json.dumps(body), "orders_raw", broker_time or time


def test_risk_model_reads_stored_features(spark, sf0001):
    scored = models.cancellation_risk_model(spark, sf0001)
    assert all("/order-features-" in file for file in scored.inputFiles())
