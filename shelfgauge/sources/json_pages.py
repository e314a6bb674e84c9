"""Decode the JSON pages of the index feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    from_json,
    json_object_keys,
    lit,
    map_contains_key,
    when,
)

from shelfgauge.functions.evaluation import evaluate_once
from shelfgauge.functions.parsing import parse_integer, parse_json_object

DATA_KEY = "StatisticSearch"

# Maps the JSON keys of an index row to column names.
ROW_FIELDS = {
    "STAT_CODE": "stat_code",
    "STAT_NAME": "stat_name",
    "ITEM_CODE1": "item_code1",
    "ITEM_NAME1": "item_name1",
    "ITEM_CODE2": "item_code2",
    "ITEM_NAME2": "item_name2",
    "ITEM_CODE3": "item_code3",
    "ITEM_NAME3": "item_name3",
    "ITEM_CODE4": "item_code4",
    "ITEM_NAME4": "item_name4",
    "UNIT_NAME": "unit_name",
    "WGT": "weight",
    "TIME": "time_period",
    "DATA_VALUE": "data_value",
}

# Maps each status to a regex searched for in the feed's result code. The first match wins.
STATUS_BY_CODE = {
    "AUTH": "100",
    "NO_DATA": "200",
    "RATE_LIMIT": "602",
    "RETRY": "400|500|600",
}

# Page statuses that indicate a failed request.
FAILED_STATUSES = ("MALFORMED", "AUTH", "RATE_LIMIT", "RETRY")


def decode_index_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``status``, result code and message, counts and ``rows``.

    ``rows`` holds the JSON text of each row. ``total_count`` and ``row_count`` are null unless
    the status is OK.
    """
    response = col("reply")
    data = col("data")
    result_code = col("result_code")
    status = when(response.isNull(), "MALFORMED")
    for status_name, pattern in STATUS_BY_CODE.items():
        status = status.when(result_code.rlike(pattern), status_name)
    status = status.when(col("has_data_key"), "OK").otherwise("UNEXPECTED")

    raw_total = data["list_total_count"]
    has_total = raw_total.isNotNull() | array_contains(
        json_object_keys(response[DATA_KEY]), "list_total_count"
    )
    counts = {
        "total_count": when(has_total, parse_integer(raw_total)).otherwise(0),
        "row_count": coalesce(array_size(data["row"]), lit(0)),
    }
    payload = from_json(
        response[DATA_KEY], "list_total_count string, row array<string>"
    )
    result = from_json(response["RESULT"], "CODE string, MESSAGE string")
    return (
        pages.withColumn("reply", evaluate_once(parse_json_object(col("body"))))
        .withColumn("data", evaluate_once(payload))
        .withColumns({"result_code": result["CODE"], "result_msg": result["MESSAGE"]})
        .withColumn("has_data_key", map_contains_key(response, DATA_KEY))
        .withColumns({"status": status, "rows": data["row"]})
        .withColumns(
            {name: when(col("status") == "OK", n) for name, n in counts.items()}
        )
        .drop("body", "reply", "data")
    )
