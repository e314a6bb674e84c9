"""Plain Python reference implementation of the feed rules, using standard library parsers.

Each public method returns the expected rows for the query of the same name.
"""

import json
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import count, groupby
from operator import itemgetter
from pathlib import Path
from unittest.mock import ANY
from xml.etree import ElementTree

import pyarrow.parquet as pq

from shelfgauge.queries.inputs import DEFAULT_AS_OF
from shelfgauge.settings import ACTIVE_MARKER, CPI_SERIES
from shelfgauge.sources.json_pages import ROW_FIELDS
from shelfgauge.sources.xml_pages import LISTING_TAGS

landing_order_key = itemgetter("collected_at", "page_id")
request_key = itemgetter("api_call_id", "item_code", "start_date", "end_date")
version_key = itemgetter("stat_code", "item_code1", "time_period", "api_call_id")


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def to_integer(text, bits=64):
    if text is None or not re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def to_date(text):
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text or "", re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def to_decimal(value):
    if not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", str(value), re.ASCII
    ):
        return None
    number = Decimal(str(value))
    if abs(number) >= Decimal("99999999.995"):
        return None
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def read_xml(body, no_data_status="NO_DATA"):
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        null_fields = dict.fromkeys(
            ["result_code", "result_msg", "total_count", "item_count"]
        )
        return {**null_fields, "status": "MALFORMED", "items": []}
    items = [
        {child.tag: child.text or "" for child in item} for item in root.iter("item")
    ]
    code = root.findtext(".//resultCode", "")
    return {
        "result_code": code,
        "result_msg": root.findtext(".//resultMsg", ""),
        "total_count": to_integer(root.findtext(".//totalCount") or "0"),
        "item_count": len(items),
        "status": (
            "OK"
            if items
            else {"": "END", "00": "END", "21": no_data_status}.get(code, "ERROR")
        ),
        "items": items,
    }


def get_catalog_entries(page):
    return {
        e["ic"]: (e.get("in", ""), e.get("ed", ""))
        for e in page["items"]
        if e.get("ic")
    }


def diff_catalogs(old, new):
    changes = {
        "ADDED": new.keys() - old.keys(),
        "REMOVED": old.keys() - new.keys(),
        "RENAMED": [code for code in old.keys() & new.keys() if old[code] != new[code]],
    }
    return [
        {
            "item_code": code,
            "change": change_type,
            "old_name": old.get(code),
            "new_name": new.get(code),
        }
        for change_type, codes in changes.items()
        for code in codes
    ]


def parse_json_object(text):
    try:
        value = json.loads(text or "", parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def read_json(body):
    response = parse_json_object(body)
    page = {
        "reply": response,
        "rows": [],
        "result_code": None,
        "total_count": None,
        "row_count": None,
    }
    if response is None:
        return {**page, "status": "MALFORMED"}
    data = response.get("StatisticSearch") or {}
    page.update(
        result_code=(response.get("RESULT") or {}).get("CODE"),
        rows=data.get("row") or [],
    )
    status_by_code = {"100": "AUTH", "200": "NO_DATA", "602": "RATE_LIMIT"}
    for code in [*status_by_code, "400", "500", "600"]:
        if code in (page["result_code"] or ""):
            return {**page, "status": status_by_code.get(code, "RETRY")}
    if "StatisticSearch" not in response:
        return {**page, "status": "UNEXPECTED"}
    total = to_integer(str(data.get("list_total_count", 0)))
    return {
        **page,
        "status": "OK",
        "total_count": total,
        "row_count": len(page["rows"]),
    }


class ReferenceFeeds:
    def __init__(self, data_dir):
        self._folder = Path(data_dir)
        self._listing_pages = self._pages("listing_responses", read_xml)
        self._catalog_pages = self._pages(
            "catalog_responses", lambda body: read_xml(body, "ERROR")
        )
        self._index_pages = self._pages("index_responses", read_json)
        self._catalogs = [
            (page, get_catalog_entries(page))
            for page in self._catalog_pages
            if page["items"]
        ]

    def _table(self, table_name):
        return pq.read_table(self._folder / f"{table_name}.parquet").to_pylist()

    def _pages(self, table_name, parse_body):
        unique_pages = {
            page["page_id"]: page for page in self._table(table_name)
        }.values()
        return sorted(
            ({**page, **parse_body(page["body"])} for page in unique_pages),
            key=landing_order_key,
        )

    def _active_names(self):
        return {item["item_code"]: item["item_name"] for item in self.active_items()}

    def xml_envelopes(self):
        feeds = {"listing": self._listing_pages, "catalog": self._catalog_pages}
        return [
            {**page, "feed": feed} for feed, pages in feeds.items() for page in pages
        ]

    def catalog_snapshot(self):
        entries = self._catalogs[-1][1] if self._catalogs else {}
        return [
            {
                "item_code": code,
                "item_name": name,
                "edition": edition,
                "active": ACTIVE_MARKER in edition,
            }
            for code, (name, edition) in entries.items()
        ]

    def active_items(self):
        return [item for item in self.catalog_snapshot() if item["active"]]

    def catalog_history(self):
        rows = []
        for code in {code for _, entries in self._catalogs for code in entries}:
            current_version = {}
            for entry, snapshots in groupby(
                self._catalogs, lambda snapshot, c=code: snapshot[1].get(c)
            ):
                pages = [page for page, _ in snapshots]
                current_version["valid_to"] = pages[0]["collected_at"]
                current_version = {
                    "item_code": code,
                    "first_page_id": pages[0]["page_id"],
                    "valid_from": pages[0]["collected_at"],
                    "valid_to": None,
                    "snapshots": len(pages),
                }
                if entry:
                    current_version.update(item_name=entry[0], edition=entry[1])
                    rows.append(current_version)
        return rows

    def _baseline_names(self):
        baselines = sorted(
            (row["checked_at"], row["baseline_id"], row["baseline_value"])
            for row in self._table("schema_baseline")
            if (row["source"], row["check_type"]) == ("KOSTAT", "item_catalog")
        )
        baseline = parse_json_object(baselines[-1][2]) if baselines else None
        return baseline and {
            code: (entry or {}).get("name") for code, entry in baseline.items()
        }

    def catalog_drift(self):
        baseline = self._baseline_names()
        current = {
            item["item_code"]: item["item_name"] for item in self.catalog_snapshot()
        }
        return (
            diff_catalogs(baseline, current)
            if baseline is not None and self._catalogs
            else []
        )

    def catalog_drift_alerts(self):
        baseline, rows = self._baseline_names(), []
        for page in self._catalog_pages:
            changes, outcome, total = [], "ERROR", None
            if page["items"]:
                current = {
                    code: name for code, (name, _) in get_catalog_entries(page).items()
                }
                changes = [] if baseline is None else diff_catalogs(baseline, current)
                outcome, total, baseline = (
                    "BASELINE" if baseline is None else "UNCHANGED",
                    len(current),
                    current,
                )
            default_row = {
                "item_code": "",
                "change": outcome,
                "old_name": None,
                "new_name": None,
            }
            rows += [
                {**page, **row, "total_items": total}
                for row in changes or [default_row]
            ]
        return [{**row, "message": ANY} for row in rows]

    def collection_failures(self):
        failed_listing_pages = (
            page
            for page in self._listing_pages
            if page["status"] in ("MALFORMED", "ERROR")
        )
        failed_pages = [{**page, "source": "KOSTAT"} for page in failed_listing_pages]
        for *_, page in group_rows(
            self._index_pages, itemgetter("api_call_id", "page_no")
        ).values():
            if page["status"] in ("MALFORMED", "AUTH", "RATE_LIMIT", "RETRY"):
                message = page["reply"] and (
                    page["reply"]["RESULT"].get("MESSAGE") or ""
                )
                null_fields = dict.fromkeys(("item_code", "start_date", "end_date"))
                failed_pages.append(
                    {**page, **null_fields, "source": "ECOS", "result_msg": message}
                )
        rows = []
        for pages in group_rows(failed_pages, request_key).values():
            first_page = min(pages, key=itemgetter("page_no", "page_id"))
            rows.append(
                {
                    **first_page,
                    "failed_pages": len(pages),
                    "reason": first_page["status"],
                }
            )
        return [{**row, "run_error": ANY} for row in rows]

    def load_listings(self):
        active_names = self._active_names()
        price_tags = {"sale_price": "sp", "discount_price": "dp", "benefit_price": "bp"}
        return [
            {
                **page,
                **{
                    col: to_integer(item.get(tag, "").replace(",", ""), 32)
                    for col, tag in price_tags.items()
                },
                "pos": pos,
                "item_name": active_names[page["item_code"]],
                "product_id": item.get("pi") or None,
                "product_name": item.get("pn") or None,
                "price_date": to_date(item["sd"]),
            }
            for page in self._listing_pages
            for pos, item in enumerate(page["items"], start=1)
            if page["item_code"] in active_names and to_date(item.get("sd"))
        ]

    listings_normalized = load_listings

    def listing_rejects(self):
        active_names, rows = self._active_names(), []
        for page in self._listing_pages:
            if page["status"] in ("MALFORMED", "ERROR"):
                rejects = [(0, page["status"], page["result_code"])]
            elif page["items"] and page["item_code"] not in active_names:
                rejects = [(0, "INACTIVE_ITEM", None)]
            else:
                raw_dates = enumerate(
                    (item.get("sd") or None for item in page["items"]), start=1
                )
                rejects = [
                    (pos, "BAD_DATE" if raw_date else "MISSING_DATE", raw_date)
                    for pos, raw_date in raw_dates
                    if not to_date(raw_date)
                ]
            rows += [
                {**page, "pos": pos, "reason": reason, "detail": detail}
                for pos, reason, detail in rejects
            ]
        return rows

    def listing_run_stats(self):
        rows = []
        for run_id, pages in group_rows(
            self._listing_pages, itemgetter("api_call_id")
        ).items():
            record_counts = Counter()
            for page in pages:
                record_counts[request_key(page)] += sum(
                    bool(to_date(i.get("sd"))) for i in page["items"]
                )
            failed_requests = {
                request_key(p) for p in pages if p["status"] in ("MALFORMED", "ERROR")
            }
            successful_counts = [
                n
                for request, n in record_counts.items()
                if request not in failed_requests
            ]
            failed_item_codes = [
                request[1]
                for request in sorted(failed_requests, key=itemgetter(2, 1, 3))[:5]
            ]
            rows.append(
                {
                    "api_call_id": run_id,
                    "items_total": len({page["item_code"] for page in pages}),
                    "with_data": len(successful_counts) - successful_counts.count(0),
                    "without_data": successful_counts.count(0),
                    "total_records": record_counts.total(),
                    "errors": len(failed_requests),
                    "status": "FAILED" if failed_requests else "SUCCESS",
                    "first_failed": (
                        "; ".join(failed_item_codes) if failed_item_codes else None
                    ),
                }
            )
        return rows

    def paging_resume_points(self):
        rows = []
        for pages in group_rows(self._listing_pages, request_key).values():
            latest_pages = {page["page_no"]: page for page in pages}
            items_seen = 0
            for page_no in count(1):
                page = latest_pages.get(page_no)
                items_seen += len(page["items"]) if page else 0
                if (
                    not page
                    or page["item_count"] is None
                    or page["item_count"] < page["page_size"]
                ):
                    break
            complete = bool(page) and page["status"] not in ("MALFORMED", "ERROR")
            progress = {
                "complete": complete,
                "resume_page": None if complete else page_no,
                "items_seen": items_seen,
            }
            rows.append({**pages[0], **progress})
        return rows

    def latest_available_date(self):
        rows = []
        for code, pages in group_rows(
            self._listing_pages, itemgetter("item_code")
        ).items():
            dates = {
                to_date(item.get("sd")) for page in pages for item in page["items"]
            } - {None}
            latest_date = max(
                (d for d in dates if 2 <= (DEFAULT_AS_OF - d).days <= 90), default=None
            )
            lag_days = latest_date and (DEFAULT_AS_OF - latest_date).days
            rows.append(
                {"item_code": code, "latest_date": latest_date, "lag_days": lag_days}
            )
        return rows

    def listing_tag_profile(self):
        rows = []
        for landing_date, pages in group_rows(
            self._listing_pages, lambda p: p["collected_at"].date()
        ).items():
            items = [item for page in pages for item in page["items"]]
            rows += [
                {
                    "landing_date": landing_date,
                    "tag": tag,
                    "expected": tag in LISTING_TAGS,
                    "listings": len(items),
                    "present": tag_count,
                    "empty": sum(item.get(tag) == "" for item in items),
                }
                for tag, tag_count in Counter(
                    tag for item in items for tag in item
                ).items()
            ]
        return rows

    def collection_plan(self):
        start, end = date(2025, 1, 1), date(2026, 2, 28)
        dates = [start + timedelta(n) for n in range((end - start).days + 1)]
        chunks = [dates[n : n + 30] for n in range(0, len(dates), 30)]
        stored_counts = Counter(
            map(itemgetter("item_code", "price_date"), self._table("raw_listings"))
        )
        rows = []
        for item in self.active_items():
            for chunk_no, chunk in enumerate(chunks, start=1):
                row_count = sum(stored_counts[item["item_code"], day] for day in chunk)
                chunk_fields = {
                    "chunk_no": chunk_no,
                    "chunk_start": chunk[0],
                    "chunk_end": chunk[-1],
                }
                rows.append(
                    {
                        **item,
                        **chunk_fields,
                        "stored_rows": row_count,
                        "pending": row_count == 0,
                    }
                )
        return rows

    def build_item_mapping(self):
        mappings_by_key = group_rows(
            self._table("item_mapping"), itemgetter("kostat_code", "ecos_code")
        )
        unique_mappings = (
            min(group, key=itemgetter("mapping_id"))
            for group in mappings_by_key.values()
        )
        rows = [{**mapping, "added": False} for mapping in unique_mappings]
        versions = group_rows(
            self._table("raw_index"), itemgetter("stat_code", "item_code1")
        )
        for code, name in self._active_names().items():
            ecos_names = {
                version["item_name1"] for version in versions[CPI_SERIES, code]
            }
            if ecos_names and (code, code) not in mappings_by_key:
                mapping = {
                    "kostat_code": code,
                    "ecos_code": code,
                    "kostat_name": name,
                    "added": True,
                }
                mapping["ecos_name"] = max(ecos_names - {None}, default=None)
                rows.append({**mapping, "mapping_notes": None, "confidence": "HIGH"})
        return rows

    def json_response_status(self):
        return self._index_pages

    def index_normalized(self):
        return [
            {
                **page,
                **{column: row.get(key) for key, column in ROW_FIELDS.items()},
                "pos": pos,
                "weight": to_decimal(row.get("WGT")),
                "data_value": to_decimal(row.get("DATA_VALUE")),
            }
            for page in self._index_pages
            for pos, row in enumerate(page["rows"], start=1)
            if page["status"] == "OK"
        ]

    def _failed_index_runs(self):
        latest_statuses = {
            (p["api_call_id"], p["page_no"]): p["status"] for p in self._index_pages
        }
        failure_statuses = ("MALFORMED", "AUTH", "RATE_LIMIT", "RETRY")
        return {
            run_id
            for (run_id, _), status in latest_statuses.items()
            if status in failure_statuses
        }

    def _unstored_index_rows(self):
        seen_keys = set(map(version_key, self._table("raw_index")))
        for row in sorted(
            self.index_normalized(), key=itemgetter("page_no", "page_id", "pos")
        ):
            if row["stat_code"] is None or row["time_period"] is None:
                continue
            if row["item_code1"] is None or version_key(row) not in seen_keys:
                seen_keys.add(version_key(row))
                yield row

    def load_index(self):
        failed_runs = self._failed_index_runs()
        return [
            row
            for row in self._unstored_index_rows()
            if row["api_call_id"] not in failed_runs
        ]

    def index_run_stats(self):
        failed_runs = self._failed_index_runs()
        inserted_counts = Counter(row["api_call_id"] for row in self.load_index())
        params_by_run = {
            run["id"]: run["request_params"] for run in self._table("run_log")
        }
        return [
            {
                **dict.fromkeys(["stat_code", "start_period", "end_period"]),
                **(parse_json_object(params_by_run.get(run_id)) or {}),
                "api_call_id": run_id,
                "retries": len(pages) - len({page["page_no"] for page in pages}),
                "unexpected_pages": sum(
                    page["status"] == "UNEXPECTED" for page in pages
                ),
                "rows_fetched": sum(page["row_count"] or 0 for page in pages),
                "rows_inserted": inserted_counts[run_id],
                "status": "FAILED" if run_id in failed_runs else "SUCCESS",
            }
            for run_id, pages in group_rows(
                self._index_pages, itemgetter("api_call_id")
            ).items()
        ]

    def stream_index_ingest(self):
        def recency_key(row):
            tiebreaker = (
                (1, row["page_id"], row["pos"])
                if row.get("pos")
                else (0, row["index_id"])
            )
            return row["collected_at"], row["api_call_id"], tiebreaker

        mart = {}
        for row in sorted(
            [*self._table("raw_index"), *self._unstored_index_rows()], key=recency_key
        ):
            if row["item_code1"] is not None and row["data_value"] is not None:
                mart[row["time_period"], row["item_code1"]] = {
                    "year_month": row["time_period"],
                    "item_code": row["item_code1"],
                    "item_name": row["item_name1"],
                    "index_value": row["data_value"],
                    "weight": (
                        row["weight"] if abs(row["weight"] or 0) < 1_000_000 else None
                    ),
                }
        return list(mart.values())

    def field_drift(self):
        rows = []
        for page in self._index_pages:
            result = {"outcome": "NO_ROWS", "drift": False}
            if page["reply"] is None:
                result = {"outcome": "MALFORMED", "drift": False}
            elif "StatisticSearch" not in page["reply"]:
                result = {"outcome": "NO_DATA_KEY", "drift": True}
            elif page["rows"]:
                actual_fields = page["rows"][0].keys()
                result = {
                    "outcome": "CHECKED",
                    "drift": actual_fields != ROW_FIELDS.keys(),
                    "missing_fields": ",".join(
                        sorted(ROW_FIELDS.keys() - actual_fields)
                    ),
                    "extra_fields": ",".join(sorted(actual_fields - ROW_FIELDS.keys())),
                }
            rows.append(
                {**page, "missing_fields": None, "extra_fields": None, **result}
            )
        return rows

    def check_schema_drift(self):
        changes = self.catalog_drift()
        pages = self.field_drift()

        def format_item_codes(change_type):
            return ",".join(
                sorted(
                    row["item_code"] for row in changes if row["change"] == change_type
                )
            )

        def format_field_names(column):
            return ",".join(
                sorted(
                    {
                        field
                        for p in pages
                        if p[column]
                        for field in p[column].split(",")
                    }
                )
            )

        catalog_result = {
            "source": "KOSTAT",
            "check_type": "item_catalog",
            "drift": bool(changes),
            **{
                change: format_item_codes(change.upper())
                for change in ("added", "removed", "renamed")
            },
            "failed_pages": len(self._catalog_pages) - len(self._catalogs),
        }
        index_result = {
            "source": "ECOS",
            "check_type": "field_presence",
            "drift": any(page["drift"] for page in pages),
            "added": format_field_names("extra_fields"),
            "removed": format_field_names("missing_fields"),
            "renamed": "",
            "failed_pages": sum(page["reply"] is None for page in pages),
        }
        return [
            {**r, "severity": "WARNING" if r["drift"] else "INFO"}
            for r in (catalog_result, index_result)
        ]

    def stream_response_health(self):
        def hour_status_key(page):
            return (
                page["collected_at"].replace(minute=0, second=0, microsecond=0),
                page["status"],
            )

        feeds = ("listing", self._listing_pages, "items"), (
            "index",
            self._index_pages,
            "rows",
        )
        return [
            {
                "feed": feed,
                "hour_start": hour,
                "status": status,
                "pages": len(pages),
                "entries": sum(
                    len(page[entries_key]) for page in pages if status == "OK"
                ),
            }
            for feed, feed_pages, entries_key in feeds
            for (hour, status), pages in group_rows(feed_pages, hour_status_key).items()
        ]
