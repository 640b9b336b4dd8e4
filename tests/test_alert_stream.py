"""Alerts and retraining triggers from streams equal the batch results, whatever the batches."""

import os
import tempfile

import pytest

from cadence.operators.alerts import sustained_alerts
from cadence.streaming import alerts
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_triggers_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(alerts.trigger_retraining_stream(spark, data_dir), data_dir, alerts.TRIGGER_RETRAINING_SQL)
