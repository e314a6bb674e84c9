"""Log alerts and persist them to the store for delivery by downstream notifiers."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfgauge.functions.periods import timestamp_literal
from shelfgauge.sources.literals import create_literal_df
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import ALERTS

logger = logging.getLogger(__name__)

_LOG_LEVELS = {
    "INFO": logging.INFO,
    "WARNING": logging.WARNING,
    "CRITICAL": logging.CRITICAL,
}


def raise_alert(
    store: Store, now: datetime, job: str, severity: str, title: str, message: str
) -> None:
    """Log and store one alert. ``severity`` must be INFO, WARNING or CRITICAL."""
    logger.log(_LOG_LEVELS[severity], "%s\n%s", title, message)
    alert = {
        "raised_at": now.isoformat(),
        "job": job,
        "severity": severity,
        "title": title,
        "message": message,
    }
    store.append(ALERTS, create_literal_df(store.spark, ALERTS.columns, [alert]))


def raise_alerts(
    store: Store, now: datetime, job: str, severity: str, alerts: DataFrame
) -> None:
    """Store an alert for each (``title``, ``message``) row, logging only the alert count."""
    common_cols = {
        "raised_at": timestamp_literal(now),
        "job": lit(job),
        "severity": lit(severity),
    }
    if count := store.append(ALERTS, alerts.withColumns(common_cols)).count():
        logger.log(_LOG_LEVELS[severity], "%s raised %d alerts", job, count)
