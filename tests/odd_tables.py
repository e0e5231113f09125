"""Randomly generated system tables that exercise edge cases. All data is synthetic.

Values come from low-cardinality sets, so ties, nulls, duplicates and boundary times are common.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.rows import parse_utc, make_price_row

IDS = ["a", "A", "b", "", "é"]
NAMES = [None, "", " padded ", "alpha", "Beta", "基盤", "￮", "\U0001f600"]
WORKSPACES = [1, 2, 3]
EVENTS = [
    "STARTING",
    "RUNNING",
    "SCALED_UP",
    "SCALED_DOWN",
    "STOPPING",
    "STOPPED",
    "stopped",
    "?",
]

# Dates on or adjacent to a window, month or year boundary.
BOUNDARY_DATES = [date.fromisoformat(day) for day in """
    2024-09-30 2024-10-05 2024-10-06 2024-12-24 2024-12-31 2025-01-01 2025-02-10 2025-02-28
    2025-03-01 2025-04-30 2025-05-01 2025-05-15 2025-05-16 2025-05-29 2025-06-01 2025-06-07
    2025-06-08 2025-06-15 2025-08-02
    """.split()]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every system table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "billing_usage": generator.repeated(
            [generator.usage(index) for index in range(900)]
        ),
        "list_prices": [
            make_price_row("COMPUTE", "0.5", "2024-01-01", "2025-05-16"),
            make_price_row("COMPUTE", "0.7001", "2024-12-31", "2025-03-01"),
            make_price_row("COMPUTE", None, "2025-01-01", "2025-02-10"),
            make_price_row("COMPUTE", "1.25", "2025-06-01"),
            make_price_row("STORAGE", "0.0003"),
            make_price_row("STORAGE", "9", "2025-05-01", "2025-04-01"),
        ],
        "workspaces": [
            {"workspace_id": 1, "workspace_url": "https://ws-001.example.test"},
            {"workspace_id": 2, "workspace_url": "https://ws-002.example.test/"},
            {
                "workspace_id": 4,
                "workspace_name": "unused",
                "create_time": parse_utc("2024-01-01"),
            },
            {"workspace_id": 5, "workspace_name": ""},
        ],
        "clusters": generator.repeated([generator.cluster() for _ in range(150)]),
        "warehouses": generator.change_log("warehouse_id", "warehouse_name"),
        "jobs": generator.change_log("job_id", "name"),
        "pipelines": generator.change_log("pipeline_id", "name"),
        "node_timeline": generator.repeated(generator.samples()),
        "warehouse_events": generator.repeated([generator.event() for _ in range(400)]),
        "job_run_timeline": generator.repeated(
            [generator.run_slice() for _ in range(500)]
        ),
        "query_history": [generator.statement(index) for index in range(700)],
        "lake_listing": generator.listing(),
    }


class _EdgeCaseGenerator(Random):
    def one_of(self, *options):
        return self.choice(options)

    def maybe(self, value, probability=0.8):
        return value if self.random() < probability else None

    def repeated(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def instant(self, dates=BOUNDARY_DATES):
        offset_seconds = self.one_of(
            0, 0, 0, -0.000001, 0.25, -600, 600, 1200.000001, 3600, -5400
        )
        return parse_utc(self.choice(dates).isoformat()) + timedelta(
            seconds=offset_seconds
        )

    def tags(self):
        keys = self.sample(
            ["team", "Team", " TEAM ", "\tteam", "env", "É", ""], self.randrange(4)
        )
        return self.maybe([(key, self.one_of(*NAMES, "ALPHA ", " ")) for key in keys])

    def usage(self, index):
        start = self.instant()
        fields = ("cluster_id", "job_id", "warehouse_id", "pipeline_id", "node_type")
        metadata = {name: self.maybe(self.choice(IDS), 0.4) for name in fields}
        metadata["job_run_id"] = self.maybe(str(self.randrange(60)), 0.5)
        row = {
            "record_id": f"{self.choice(IDS)}{index}",
            "account_id": "account",
            "workspace_id": self.maybe(self.one_of(*WORKSPACES, 5), 0.9),
            "sku_name": self.one_of("COMPUTE", "COMPUTE", "STORAGE", "compute"),
            "cloud": "AWS",
            "usage_start_time": start,
            "usage_end_time": start + timedelta(hours=1),
            "usage_date": self.maybe(start.date(), 0.95),
            "custom_tags": self.tags(),
            "usage_unit": self.one_of("CU", "cu"),
            "usage_quantity": Decimal(
                self.one_of("0", "1", "-1", "0.000001", "987654.654321")
            ),
            "usage_metadata": self.maybe(metadata, 0.9),
            "identity_metadata": self.maybe({"run_as": self.choice(NAMES)}),
            "record_type": self.one_of(
                "ORIGINAL", "ORIGINAL", "RETRACTION", "RESTATEMENT", "x"
            ),
            "ingestion_date": self.maybe(
                start.date() + timedelta(self.one_of(0, 1, -2, 45)), 0.99
            ),
            "billing_origin_product": self.one_of(None, "UNKNOWN", "SQL", "JOBS"),
            "product_features": self.maybe(
                {"is_serverless": self.one_of(None, True, False)}
            ),
            "usage_type": self.choice(NAMES),
        }
        if index % 4 == 0:
            shared_charge_key = {
                "usage_start_time": parse_utc("2025-05-01"),
                "sku_name": "COMPUTE",
            }
            row |= shared_charge_key | {"usage_metadata": self.one_of(None, {})}
        return row

    def version(self, id_column, name_column):
        return {
            id_column: self.choice(IDS[:-1]),
            "workspace_id": self.choice(WORKSPACES),
            name_column: self.choice(NAMES),
            "run_as": self.choice(NAMES),
            "auto_stop_minutes": self.one_of(None, 0, 5, 120),
            "tags": self.tags(),
            "change_time": parse_utc(
                self.one_of("2025-01-01 01:00", "2025-02-28", "2025-03-01")
            ),
            "delete_time": self.maybe(self.instant(), 0.15),
        }

    def change_log(self, id_column, name_column):
        return self.repeated([self.version(id_column, name_column) for _ in range(40)])

    def cluster(self):
        return self.version("cluster_id", "cluster_name") | {
            "owned_by": self.one_of(*NAMES, "(unknown)"),
            "worker_node_type": self.one_of(None, "gp.large", "gp.small", "plain"),
            "worker_count": self.one_of(None, None, 0, 2, 8),
            "max_autoscale_workers": self.one_of(None, 4),
        }

    def samples(self):
        rows = []
        for cluster_id in IDS:
            workspace_id = self.choice(WORKSPACES)
            for day in ("2025-04-10", "2025-05-16", "2025-05-26"):
                for minute in range(-25, 25):
                    for node_index in self.sample(
                        range(3), self.one_of(*[2, 3] * 12, 0)
                    ):
                        start = parse_utc(day) + timedelta(
                            minutes=minute, seconds=30 * (node_index == 2)
                        )
                        rows.append(
                            self.sample_row(workspace_id, cluster_id, node_index, start)
                        )
        return rows

    def sample_row(self, workspace_id, cluster_id, node_index, start):
        busy_cpu_percent = self.one_of(4.0, self.uniform(5, 99))
        return {
            "cluster_id": cluster_id,
            "workspace_id": workspace_id,
            "instance_id": f"machine-{node_index}",
            "start_time": start,
            "end_time": start + timedelta(minutes=1),
            "driver": node_index == 0,
            "node_type": self.one_of(None, "unknown", "gp.large"),
            "cpu_user_percent": self.maybe(
                busy_cpu_percent if self.random() < 0.04 else self.random(), 0.9
            ),
            "cpu_system_percent": self.maybe(1.0, 0.95),
            "mem_used_percent": self.maybe(
                self.one_of(0.0, 40.0, self.uniform(0, 100))
            ),
            "network_sent_bytes": self.maybe(2**40),
            "network_received_bytes": self.maybe(3),
            "disk_free_bytes_per_mount_point": self.maybe(
                [(self.one_of("/scratch", "/"), 7)]
            ),
        }

    def event(self):
        return {
            "warehouse_id": self.choice(IDS),
            "workspace_id": self.choice(WORKSPACES),
            "event_type": self.choice(EVENTS),
            "cluster_count": self.one_of(None, 0, 1, 3),
            "event_time": self.maybe(self.instant(BOUNDARY_DATES[10:15]), 0.95),
        }

    def run_slice(self):
        run_id = self.randrange(60)
        start = self.instant(BOUNDARY_DATES[8:13])
        job_id = self.one_of(
            IDS[run_id % 5], IDS[run_id % 5], IDS[run_id % 5], f"job-{run_id}"
        )
        cluster_id = self.one_of(None, f"{job_id}-own", f"shared-{self.randrange(40)}")
        return {
            "run_id": str(run_id),
            "job_id": job_id,
            "workspace_id": self.choice(WORKSPACES),
            "period_start_time": start,
            "period_end_time": start + timedelta(seconds=self.one_of(0, 0.5, 600, -5)),
            "trigger_type": self.one_of(None, "CRON"),
            "parent_run_id": self.maybe(
                str(self.one_of(*[run_id + 1] * 8, self.randrange(70))), 0.6
            ),
            "compute_ids": self.one_of(
                None, [], [cluster_id], [cluster_id, cluster_id]
            ),
            "result_state": self.one_of(
                None, "SUCCEEDED", "FAILED", "TIMED_OUT", "failed"
            ),
            "termination_code": [None, "UNKNOWN", "NODE_LOST"][start.minute % 3],
        }

    def statement(self, statement_id):
        start = self.instant(BOUNDARY_DATES[11:15])
        sql_tokens = [
            "SELECT",
            "É",
            "'it''s'",
            "'",
            "42",
            "t1",
            ",",
            " , ",
            "?",
            "\n",
            "\t",
            " ",
        ]
        duration = timedelta(seconds=self.one_of(0, -1, 0.5, 600, 4000, 200_000))
        return {
            "statement_id": str(statement_id),
            "workspace_id": self.choice(WORKSPACES),
            "executed_by": self.one_of(None, "(unknown)", "ana", "Ana"),
            "compute": self.maybe({"warehouse_id": self.one_of(None, *IDS[:3])}, 0.95),
            "execution_status": self.one_of(
                "FINISHED", "FINISHED", "finished", "RUNNING"
            ),
            "statement_type": self.one_of(None, "UNKNOWN", "SELECT"),
            "statement_text": self.maybe(
                "".join(self.choices(sql_tokens, k=self.randrange(5)))
            ),
            "error_message": self.choice(NAMES),
            "start_time": self.maybe(start, 0.95),
            "end_time": self.maybe(start + duration, 0.95),
            "total_duration_ms": self.maybe(self.randrange(50)),
            "waiting_at_capacity_duration_ms": self.one_of(None, 0, 5),
            "total_task_duration_ms": self.one_of(None, 0, -3, 10, 2**40),
            "read_bytes": self.maybe(9),
        }

    def listing(self):
        entries = {
            "s3://bucket/elsewhere/manifest.json": "{}",
            "s3://bucket/_SUCCESS": None,
        }
        partition_dirs = [
            "year=2025/month=03",
            "year=2025/month=3",
            "year=2031/month=12",
        ]
        partition_dirs += [
            "year=0999/month=01",
            "year=2025/month=13",
            "Year=2024/month=01",
            "_temporary",
        ]
        for org in range(30):
            root = f"s3://bucket/org={org}/cloud=aws/source=system_tables/"
            entries[f"{root}table=jobs/source=system_tables/_SUCCESS"] = None
            if self.random() < 0.9:
                entries[f"{root}_SUCCESS"] = self.marker()
            for partition_dir in self.sample(partition_dirs, self.randrange(5)):
                month_prefix = f"{root}table=billing_usage/{partition_dir}/"
                files = [
                    month_prefix + name
                    for name in ("", "a.parquet", "b.parquet", "x/c.parquet")
                ]
                entries |= dict.fromkeys(self.sample(files, self.randrange(5)))
                if self.random() < 0.8:
                    entries[f"{month_prefix}manifest.json"] = self.manifest(
                        self.choices(files, k=2)
                    )
        return [
            {
                "path": path,
                "size_bytes": len(path),
                "modified_time": self.instant(),
                "content": content,
            }
            for path, content in entries.items()
        ]

    def manifest(self, paths):
        document = {
            "assemblyId": "version",
            "row_count": 3,
            "billing_period": self.maybe("2025-03"),
            "date_range": self.maybe({"from": "2025-03-01"}),
            "dataFiles": self.one_of(
                [], [{"paths": paths}], [{"paths": paths}, {}], [None]
            ),
        }
        invalid_field = self.one_of(
            {"assemblyId": 7}, {"row_count": "3"}, {"row_count": 3.5}
        )
        invalid_field = self.one_of(
            invalid_field, invalid_field, {"dataFiles": {}}, {"dataFiles": "[]"}
        )
        return self.damaged(document | (invalid_field if self.random() < 0.25 else {}))

    def marker(self):
        timestamp = self.one_of(
            "2025-06-14T00:00:00Z", "2025-06-13T23:59:59Z", "2025-06-15T04:00:00Z"
        )
        timestamp = self.one_of(*[timestamp] * 8, "2025-02-30T00:00:00Z", "2025-06-14")
        exported = self.one_of(
            [], [{"rows": 2**40}, {"rows": None}, {}], [{"rows": 1}], None
        )
        return f"{timestamp}\n{self.damaged({'exported': exported, 'skipped': [{}]})}"

    def damaged(self, document):
        """Serialize the document to JSON, deliberately corrupting it 25% of the time."""
        text = json.dumps(document, indent=self.one_of(None, 2))
        corrupt_variants = [
            None,
            "",
            text[:-1],
            text + " x",
            text + text,
            f"[{text}]",
            f"{text},{text}",
        ]
        return (
            self.one_of(*corrupt_variants, text.replace('"', "'"))
            if self.random() < 0.25
            else text
        )
