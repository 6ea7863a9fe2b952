"""Synthetic input tables for the tests. All IDs, names and amounts are fictitious, and many are deliberately invalid."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crossfoot.sources import tables

TABLES = {
    "ledger": tables.LEDGER,
    "lake": tables.LAKE,
    "reporting": tables.REPORTING,
    "partners": tables.PARTNERS,
    "programs": tables.PROGRAMS,
    "load_log": tables.LOAD_LOG,
    "cases": tables.CASES,
    "downstream": tables.DOWNSTREAM_CASES,
}

# Maps each Spark SQL type to its Arrow type and a parser for test values given as strings.
_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(18,2)": (pa.decimal128(18, 2), Decimal),
}

# Snapshot time of the sample tables, also used as the reference time for synthetic data.
AS_OF = datetime(2024, 1, 30, 18)

ONE_MICROSECOND = timedelta(microseconds=1)


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from records using the named table's schema. Missing fields are null."""
    column_types = dict(
        field.split(" ") for field in tables.SCHEMAS[TABLES[name]].split(", ")
    )
    assert all(record.keys() <= column_types.keys() for record in records)
    arrays = {}
    for column, spark_type in column_types.items():
        arrow_type, parse = _TYPES[spark_type]
        values = (record.get(column) for record in records)
        arrays[column] = pa.array(
            [None if value is None else parse(str(value)) for value in values],
            arrow_type,
        )
    return pa.table(arrays)


def make_df(
    spark: SparkSession, name: str, records: list[dict], **defaults: object
) -> DataFrame:
    """Build a DataFrame from records, using `defaults` for fields that a record does not set."""
    table = make_arrow_table(name, [defaults | record for record in records])
    return spark.createDataFrame(table, tables.SCHEMAS[TABLES[name]])


def write_tables(data_dir: Path, **records: list[dict]) -> str:
    """Write one Parquet file per table to `data_dir`. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        pq.write_table(
            make_arrow_table(name, records.get(name, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def append_table_files(data_dir: Path, **records: list[dict]) -> str:
    """Append one Parquet file to each table directory under `data_dir`."""
    for name, table in TABLES.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary path and rename so that a running stream never reads a partial file.
        pq.write_table(
            make_arrow_table(name, records.get(name, [])), data_dir / "arriving"
        )
        (data_dir / "arriving").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int, size: int = 1500) -> dict[str, list[dict]]:
    """Generate all tables from low-cardinality values to produce key collisions and exact boundary cases."""
    return _EdgeCaseGenerator(seed, size).tables()


def generate_extreme_tables(seed: int, size: int = 500) -> dict[str, list[dict]]:
    """Generate edge-case tables with some values replaced by extreme values of their type."""
    extremes = {
        datetime: [
            datetime(1, 5, 1),
            datetime(1582, 10, 10, 5),
            datetime(9999, 12, 20, 23, 59, 59, 999999),
        ],
        date: [date(1, 5, 1), date(1900, 1, 1), date.max],
        Decimal: ["9999999999999999.99", "-9999999999999999.99", "0.01"],
        str: ["", "\t", "a/b=c%", "null", "\x00", "e\u0301"],
        int: [-5, 10**9],
    }
    rng = random.Random(seed)
    all_tables = generate_edge_case_tables(seed, size)
    for record in chain(*all_tables.values()):
        for field, value in record.items():
            if value is not None and rng.random() < 0.03:
                record[field] = rng.choice(extremes[type(value)])
    return all_tables


class _EdgeCaseGenerator:
    PROGRAMS = ["A", "A", "A", "B", "C", "FLAT", "a", "A ", "", "É", "￮", "\U0001f600"]
    LISTED_PROGRAMS = ["A", "B", "B", "C", "FLAT", "É", "", "IDLE", None]
    COMMON_ENDS = [date(2024, 1, 1), AS_OF.date(), date(2099, 12, 31), None]
    STATUSES = (
        ["SETTLED"] * 4
        + ["PENDING"] * 4
        + ["ERROR", "CANCELLED", "pending", "SETTLED ", "", "  ", "x" * 300]
    )
    CUTOFFS = [
        AS_OF,
        datetime(2024, 1, 30),
        datetime(2024, 1, 29, 18),
        datetime(2024, 1, 23, 18),
        datetime(2024, 1, 16, 18),
        datetime(2024, 1, 1),
        datetime(2024, 2, 1),
        datetime(2023, 12, 30, 18),
        datetime(2023, 11, 5, 1, 30),
        datetime(2023, 10, 30, 18),
        datetime(2023, 10, 1),
        datetime(2023, 5, 31),
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 2, 28),
        datetime(2022, 1, 30, 18),
        datetime(2021, 12, 30, 18),
        datetime(1969, 12, 31, 23, 59, 30),
    ]

    def __init__(self, seed: int, size: int):
        self.random, self.size = random.Random(seed), size
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        ledger = self.spoil(
            [self.claim() for _ in range(self.size)] + self.resubmissions()
        )
        lake = self.spoil(self.passed_on(ledger, "transaction_date", "load_date"))
        generated = {
            "ledger": ledger,
            "lake": lake,
            "reporting": self.spoil(
                self.passed_on(lake, "load_date", "report_date"),
                nulls=0.01,
                copies=0.03,
            ),
            "partners": self.spoil([self.partner() for _ in range(70)]),
            "programs": self.spoil(
                [self.program(code) for code in self.LISTED_PROGRAMS]
            ),
            "load_log": self.spoil([self.load() for _ in range(self.size // 3)]),
            "cases": self.spoil([self.case() for _ in range(self.size // 2)]),
        }
        sampled_cases = enumerate(
            self.random.choices(generated["cases"], k=self.size // 2)
        )
        deliveries = [
            case | {"delivery_id": i, "received_at": self.moment()}
            for i, case in sampled_cases
        ]
        return generated | {"downstream": self.spoil(deliveries, nulls=0.02)}

    def spoil(
        self, records: list[dict], nulls: float = 0.05, copies: float = 0.1
    ) -> list[dict]:
        """Inject nulls and duplicates at the given rates, add an all-null row and shuffle."""
        dirty_records = [
            {k: None if self.random.random() < nulls else v for k, v in row.items()}
            for row in records
        ]
        dirty_records += self.random.choices(
            dirty_records + records, k=int(copies * len(dirty_records))
        ) + [{}]
        self.random.shuffle(dirty_records)
        return dirty_records

    def moment(self) -> datetime:
        if self.random.random() < 0.25:
            return self.pick(self.CUTOFFS) + self.pick([-1, 0, 0, 1]) * ONE_MICROSECOND
        hours = self.random.randrange(-48, self.pick([48, 48, 500, 2400, 19000]))
        return (
            AS_OF
            - timedelta(hours=hours)
            + self.pick(
                [timedelta(0), timedelta(0), ONE_MICROSECOND, timedelta(seconds=59)]
            )
        )

    def day(self) -> date:
        return self.moment().date()

    def partner_id(self) -> str:
        return self.pick(
            ["HOT", f"P{self.random.randrange(45)}", f"P{self.random.randrange(45)}"]
        )

    def amount(self, program_code: str) -> Decimal:
        if program_code == "FLAT":
            return Decimal("0.10")
        if self.random.random() < 0.04:
            return Decimal(self.pick([-4000, 900, 2500, 4000, 12000]))
        cents = self.pick(
            [
                0,
                1000,
                1000,
                -550,
                self.random.randrange(30000),
                self.random.randrange(30000),
            ]
        )
        return Decimal(cents) / 100

    def claim(self) -> dict:
        booked_at = self.moment()
        program_code = self.pick(self.PROGRAMS)
        lag_days = self.pick(
            [-1, 0, 1, 3, 4, 5, 5]
            + [6, 7, 8, 14, 15] * (3 if program_code == "B" else self.pick([0, 1]))
        )
        return {
            "transaction_id": f"T{self.random.randrange(2 * self.size)}",
            "partner_id": self.partner_id(),
            "program_code": program_code,
            "transaction_date": booked_at,
            "settlement_date": booked_at
            + timedelta(days=lag_days)
            + self.pick([-ONE_MICROSECOND, timedelta(0), timedelta(hours=7)]),
            "incentive_amount": self.amount(program_code),
            "status": self.pick(self.STATUSES),
        }

    def resubmissions(self) -> list[dict]:
        resubmitted_claims = []
        for _ in range(self.size // 50):
            claim = self.claim()
            for _ in range(self.random.randrange(2, 7)):
                resubmitted_at = (
                    claim["transaction_date"]
                    + timedelta(hours=24)
                    + self.pick([-1, 0, 0, 1]) * ONE_MICROSECOND
                )
                new_id = f"R{self.random.randrange(self.size // 10)}"
                claim = claim | {
                    "transaction_id": new_id,
                    "transaction_date": resubmitted_at,
                }
                resubmitted_claims.append(claim)
        return resubmitted_claims

    def passed_on(
        self, records: list[dict], source_date_column: str, target_date_column: str
    ) -> list[dict]:
        """Simulate downstream replication in which some rows are dropped, late, modified or given a different ID."""
        replicated = []
        for record in self.random.sample(records, k=int(0.93 * len(records))):
            source_date = date.fromisoformat(
                str(record.get(source_date_column) or AS_OF)[:10]
            )
            row = {
                key: value for key, value in record.items() if not key.endswith("_date")
            }
            row[target_date_column] = source_date + timedelta(
                days=self.pick([0] * 12 + [-1, 1, 3, 4])
            )
            faults = [
                {"transaction_id": f"{row.get('transaction_id')} "},
                {"transaction_id": f"N{self.random.randrange(60)}"},
                {"incentive_amount": self.amount("A")},
                {"status": "REVERSED"},
                {"program_code": target_date_column.upper()},
            ]
            replicated.append(row | self.pick(faults + [{}] * 25))
        return replicated

    def partner(self) -> dict:
        start = self.day() - timedelta(days=self.pick([0, 0, 900]))
        prefix = f"Firm {self.random.randrange(25)}"
        return {
            "partner_id": self.pick(["HOT"] + [f"P{i}" for i in range(36)]),
            "partner_name": self.pick(
                [
                    f"{prefix} Öl",
                    f"{prefix.upper()}, ÖL.",
                    f"{prefix} Ol",
                    " ., ",
                    f'{prefix}\n"x"',
                ]
            ),
            "eligibility_start_date": self.pick([start, start, date(2024, 1, 1), None]),
            "eligibility_end_date": self.pick([self.day(), start, *self.COMMON_ENDS]),
            "partner_tier": self.pick(["Base", "Top", "top"]),
            "region": self.pick(["North", "South", "Île"]),
            "country": self.pick(["X", "X", "X", "Y"]),
            "partner_type": self.pick(["Shop", "Broker"]),
            "active_flag": self.pick([1, 1, 1, 0, 2]),
        }

    def program(self, code: str | None) -> dict:
        return {
            "program_code": code,
            "program_name": f"Plan {code}",
            "program_type": self.pick(["Rebate", "Launch"]),
            "start_date": self.pick([date(2022, 1, 30), date(2024, 1, 1), None]),
            "end_date": self.pick([date(2023, 10, 1), AS_OF.date(), None]),
            "budget_amount": self.pick(
                [
                    *map(
                        Decimal, ["0", "-5", "3.20", "800", "5000", "20000", "1000000"]
                    ),
                    None,
                ]
            ),
        }

    def load(self) -> dict:
        loaded_at = self.moment()
        return {
            "load_id": self.random.randrange(self.size // 4),
            "source_system": self.pick(
                ["INCENTIVES"] * 3 + ["SETTLEMENTS"] * 2 + ["incentives", "BRANCH"]
            ),
            "load_timestamp": loaded_at,
            "expected_load_time": loaded_at
            - timedelta(seconds=self.pick([-61, -1, 0, 2, 60, 3600, 999999])),
            "record_count": self.random.randrange(4),
            "status": self.pick(
                ["SUCCESS"] * 5 + ["FAILED"] * 3 + ["PARTIAL", "success"]
            ),
        }

    def case(self) -> dict:
        return {
            "case_id": f"C{self.random.randrange(self.size // 2)}",
            "customer_id": self.pick(
                [
                    "BIG",
                    f"K{self.random.randrange(30)}",
                    f"K{self.random.randrange(30)}",
                ]
            ),
            "case_type": self.pick(["Outage", "Invoice", "outage", ""]),
            "priority": self.pick(["P1", "P2", "P2", "P3", "P3", "P4", "p1"]),
            "assigned_team": self.pick(
                ["Crane", "Crane", "Wren", "Wren ", "Mésange", "n/a"]
            ),
            "created_date": self.moment(),
            "resolution_hours": self.pick(
                [-3, 0, 1, 4, 5, 24, 25, 72, 73, self.random.randrange(400), 9000]
            ),
            "status": self.pick(["Closed", "Waiting", "Handed Up"]),
        }
