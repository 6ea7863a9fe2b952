"""Test queries on small synthetic inputs, with expected results computed by hand from each query's intent, not its SQL."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from crossfoot.catalog import discover_entrypoints
from tests.checking import rows, side_by_side
from tests.made_up import write_tables

COLUMN_ALIASES = {
    "id": "transaction_id",
    "partner": "partner_id",
    "program": "program_code",
    "booked": "transaction_date",
    "settled": "settlement_date",
    "amount": "incentive_amount",
    "loaded": "load_date",
    "reported": "report_date",
    "from": "eligibility_start_date",
    "until": "eligibility_end_date",
    "active": "active_flag",
    "feed": "source_system",
    "at": "load_timestamp",
    "due": "expected_load_time",
    "team": "assigned_team",
    "hours": "resolution_hours",
}


def parse_rows(text: str) -> list[list[str | None]]:
    """Parse semicolon-delimited rows of whitespace-delimited values. `-` is null and `~` is a space within a value."""
    return [
        [None if cell == "-" else cell.replace("~", " ") for cell in row.split()]
        for row in text.split(";")
    ]


def table(text: str, **defaults: object) -> list[dict]:
    """Parse a header row and data rows into records, applying the `defaults` fields to each."""
    header, *data_rows = parse_rows(text)
    return [
        {
            COLUMN_ALIASES.get(name, name): value
            for name, value in (*defaults.items(), *zip(header, row))
        }
        for row in data_rows
    ]


def written(value: object) -> str | None:
    if isinstance(value, datetime):
        return value.isoformat(timespec="minutes").removesuffix("T00:00")
    if isinstance(value, (float, Decimal)):
        return f"{float(value):g}"
    return (
        value
        if value is None
        else value.isoformat() if isinstance(value, date) else str(value)
    )


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    expected: str
    columns: str = ""
    where: str = "true"


EXAMPLES = {
    "profile_overview": Example(
        {"ledger": [{}, {}, {}], "cases": [{}]},
        "transactions 2024-01-30T18:00 3; cases 2024-01-30T18:00 1",
    ),
    "settlement_gap_summary": Example(
        {
            "ledger": table(
                "settled; 2024-01-07T11:00; 2024-01-07T12:00; 2024-01-11; -",
                booked="2024-01-01T12:00",
            )
        },
        "4 2 50 6.7 7.5",
    ),
    "sla_overview": Example(
        {"cases": table("priority hours; P1 4; P1 5; P2 25; P3 72; P4 999; P1 -")},
        "6 2 33.3",
    ),
    "enrich_dimensions": Example(
        {
            "ledger": table(
                "id partner program; 1 twice A; 2 idle B; 3 - -", booked="2024-01-01"
            ),
            "partners": table(
                "partner region active; twice N 1; twice S 1; idle W 0; - E 1"
            ),
            "programs": table("program budget_amount; A 10; - 99"),
        },
        "1 N 10; 1 S 10; 2 - -; 3 - -",
        "transaction_id region program_budget",
    ),
    "monthly_metrics": Example(
        {
            "ledger": table(
                """booked partner amount status; 2024-01-01 a 10 SETTLED; 2024-01-31 a 5 PENDING; 2024-01-09 - - ERROR;
                2022-01-30T18:00 b - SETTLED; 2022-01-30T17:59 c 7 SETTLED""",
                program="A",
            )
        },
        "A 2024 1 January 3 15 7.5 1 10 5 1; A 2022 1 January 1 - - 1 - 0 0",
    ),
    "budget_utilization": Example(
        {
            "ledger": table(
                "program amount; A 0.5; A 0.5; Z 3; X 4", booked="2023-05-05"
            ),
            "programs": table("program budget_amount; A 800; A 0.5; Z 0"),
        },
        "A 2023 5 1 800 0.13; A 2023 5 1 0.5 200; Z 2023 5 3 0 -; X 2023 5 4 - -",
    ),
    "unrecovered_loads": Example(
        {
            "load_log": table(
                """load_id feed status at; 1 F FAILED 2024-01-30; 1 - SUCCESS 2024-01-30T01:00;
                2 F FAILED 2024-01-30; 2 F~ SUCCESS 2024-01-30T01:00; 3 F ~success 2024-01-30;
                4 F FAILED 2024-01-30; 4 F SUCCESS 2024-01-31;
                5 f FAILED 2024-01-28; 5 F PARTIAL 2024-01-29; 5 - RUNNING -""",
                due="2024-01-30T17:00",
            )
        },
        "F 4 1 2024-01-30 FAILED 2024-01-30T17:00 60; F 5 3 2024-01-29 RUNNING 2024-01-30T17:00 60",
    ),
    "stalled_claims": Example(
        {
            "ledger": table(
                """id status booked settled; open PENDING 2024-01-24 -; young PENDING 2024-01-25 -;
                missed PENDING 2024-01-01 2024-01-29; planned PENDING 2024-01-01 2024-01-31;
                paid PENDING 2024-01-20 2024-01-31; paid SETTLED 2024-01-20 2024-01-22"""
            )
        },
        "open 6 UNSCHEDULED; missed 29 PAST_DUE; paid 10 SUPERSEDED",
        "transaction_id days_pending stall",
    ),
    "label_variants": Example(
        {"ledger": table("status; ERROR; ERROR; error; ERROR~; PENDING; -")},
        "incentive_transactions status error 1 ERROR 2; incentive_transactions status ERROR~ 1 ERROR 2",
    ),
    "lake_amount_faults": Example(
        {
            "ledger": table("id; cut; lost; altered; mended; absent", amount="9.75"),
            "lake": table(
                "id amount; cut 9; lost -; altered 5; altered 11; mended 9; mended 9.75"
            ),
        },
        "cut 9.75 9 9 CENTS_CUT; lost 9.75 - - AMOUNT_LOST; altered 9.75 5 11 ALTERED",
    ),
    "recon_by_partner": Example(
        {
            "lake": table(
                "partner amount loaded; - - 2024-01-01; a 5 2024-01-30; b 1 2024-01-09; c 2 2023-12-31"
            ),
            "reporting": table(
                "partner amount; - -; a 2; a 3; c 2", reported="2024-01-15"
            ),
        },
        """- 1 1 0 - - - MATCHED; a 1 2 -1 5 5 0 VARIANCE;
        b 1 - - 1 - - MISSING_IN_TARGET; c - 1 - - 2 - MISSING_IN_SOURCE""",
    ),
    "recon_variance_streaks": Example(
        {
            "lake": table(
                "loaded amount; 2024-01-01 5; 2024-01-04 5; 2024-01-05 -", program="A"
            ),
            "reporting": table(
                "reported amount; 2024-01-04 3; 2024-01-05 0; 2024-01-06 1", program="A"
            ),
        },
        "A 2024-01-01 2024-01-04 2 1 7 False; A 2024-01-06 2024-01-06 1 -1 -1 True",
    ),
    "recon_full_diff": Example(
        {
            "lake": table(
                "id amount loaded; same 9 2024-01-01; same 1 2024-01-02; nulled 2 2024-01-02; lost 3 -"
            ),
            "reporting": table(
                "id amount status; same 1 -; nulled - X; stray 4 -; - 5 -",
                reported="2024-01-03",
            ),
        },
        """nulled CHANGED incentive_amount,status 2 - 2024-01-02 2024-01-03;
        lost NOT_IN_TARGET - 3 - - -; stray PHANTOM_IN_TARGET - - 4 - 2024-01-03""",
    ),
    "month_end_variance_bridge": Example(
        {
            "lake": table(
                "id amount; - 1; lost 2; late 8; doubled 16; changed 40",
                loaded="2023-12-31",
            ),
            "reporting": table(
                "id amount; stray 4; doubled 16; doubled 16; changed 8",
                reported="2023-12-01",
            )
            + table("id amount reported; late 8 2024-01-01"),
        },
        "2023-12-01 - 67 44 1 2 -4 8 -16 32; 2024-01-01 - 0 8 0 0 0 -8 0 0",
    ),
    "recon_break_aging": Example(
        {
            "lake": table(
                "id loaded; a -; a 2024-01-15; a 2024-01-16; a 2024-01-27; a 2024-02-09",
                amount=5,
            ),
            "reporting": table(
                "id reported amount; a 2024-01-30 5; a 2024-01-26 6; b - -"
            ),
        },
        """- SOURCE 15+ 1 5 2024-01-15; - SOURCE 8-14 1 5 2024-01-16; - SOURCE 0-3 2 10 2024-01-27;
        - TARGET 4-7 1 6 2024-01-26; - TARGET unknown 1 0 -""",
    ),
    "recon_rekey_matches": Example(
        {
            "lake": table(
                "id amount; a 1; b 2; c 2; d 3",
                partner="p",
                program="A",
                loaded="2024-01-10",
            ),
            "reporting": table(
                "id amount reported; A 1 2024-01-13; B 2 2024-01-10; D 3 2024-01-14; E 3 2024-01-09",
                partner="p",
                program="A",
            ),
        },
        "a A 3 True; b B 0 False; c B 0 False",
    ),
    "approx_missing_screen": Example(
        {"lake": table("id; both; a; a; -"), "reporting": table("id; both; both; A")},
        "a NOT_IN_TARGET 2; A PHANTOM_IN_TARGET 1",
    ),
    "transaction_flow_trace": Example(
        {
            "ledger": table("id; a; b; c; d", booked="2024-01-10T23:00"),
            "lake": table("id loaded; a 2024-01-12; a 2024-01-20; b -; e 2024-01-12"),
            "reporting": table("id; a; c; f", reported="2024-01-11"),
        },
        """a 1 2 1 2024-01-10 2 -1 COMPLETE; b 1 1 0 2024-01-10 - - NOT_REPORTED; c 1 0 1 2024-01-10 - - BYPASSED_LAKE;
        d 1 0 0 2024-01-10 - - NOT_LOADED; e 0 1 0 - - - NOT_IN_LEDGER; f 0 0 1 - - - PHANTOM_IN_TARGET""",
    ),
    "load_count_control": Example(
        {
            "load_log": table(
                """load_id at record_count status; 1 2024-01-02 2 SUCCESS; 1 2024-01-02 2 SUCCESS;
                2 2024-01-03 9 FAILED; 3 2024-01-04 5 SUCCESS""",
                feed="INCENTIVES",
            ),
            "lake": table("loaded; 2024-01-01; 2024-01-02; 2024-01-02; 2024-01-03"),
        },
        "2024-01-02 1 2 2 0 MATCHED; 2024-01-03 0 0 1 -1 VARIANCE; 2024-01-04 1 5 0 5 VARIANCE",
    ),
    "transaction_load_wait": Example(
        {
            "ledger": table(
                "id booked; a 2024-01-09T09:58:59; b 2024-01-09T10:00; c 2024-01-09T10:01"
            ),
            "load_log": table(
                "load_id at status; 7 2024-01-09T10:00 SUCCESS; 6 2024-01-09T10:00 SUCCESS; 5 2024-01-10 FAILED",
                feed="INCENTIVES",
            ),
        },
        "a 6 2; b 6 0; c - -",
        "transaction_id load_id wait_minutes",
    ),
    "load_outage_impact": Example(
        {
            "load_log": table(
                "at status; 2024-01-02 FAILED; 2024-01-03 FAILED; 2024-01-05 SUCCESS; 2024-01-05 FAILED",
                feed="INCENTIVES",
            ),
            "ledger": table(
                "booked amount; 2024-01-01 1; 2024-01-02 2; 2024-01-04 4; 2024-01-05 8",
                settled="2024-01-08",
            ),
        },
        "INCENTIVES 2024-01-02 2024-01-05 2 2 6 1; INCENTIVES 2024-01-05 - 1 1 8 0",
    ),
    "feed_reliability": Example(
        {
            "load_log": table(
                """load_id at status; 1 2024-01-06T23:59 FAILED; 1 2024-01-07T00:10 SUCCESS;
                2 2024-01-07T00:30 SUCCESS; 2 2024-01-13 PARTIAL""",
                feed="F",
                due="2024-01-07",
                record_count=3,
            )
        },
        "F 2023-12-31 1 1 1 0 - - -; F 2024-01-07 3 2 0 6 10 30 30",
    ),
    "late_settlement_causes": Example(
        {
            "ledger": table(
                "id partner; a x; b old; c p; d p; e p",
                status="PENDING",
                booked="2024-01-01",
                settled="2024-01-10",
            ),
            "partners": table("partner until; old 2023-12-31; p -"),
            "lake": table("id loaded; d 2024-01-05; e 2024-01-04; e 2024-01-09"),
        },
        "a - UNKNOWN_PARTNER; b - ELIGIBILITY; c - NOT_LOADED; d 2024-01-05 LATE_ARRIVAL; e 2024-01-04 PROCESSING",
        "transaction_id first_load_date cause",
    ),
    "breach_hotspots": Example(
        {
            "ledger": table(
                "program settled; A 2024-01-13; A 2024-01-12; B 2024-01-08; B -",
                booked="2024-01-07",
            )
        },
        "A - - - - 2 1 1.5; A 1 - - - 2 1 1.5",
    ),
    "unsettled_balance_daily": Example(
        {
            "ledger": table(
                """booked settled amount status; 2024-01-23 2024-01-30 1 SETTLED; 2024-01-29 - 2 PENDING;
                2024-01-29 2024-01-29 4 SETTLED; 2024-01-01 - 8 ERROR""",
                program="A",
            )
        },
        "A 2024-01-28 1 1 0 0; A 2024-01-29 2 3 1 1; A 2024-01-30 1 2 0 0",
        where="balance_date >= '2024-01-28'",
    ),
    "ineligible_payouts": Example(
        {
            "ledger": table(
                "partner booked amount; p 2023-06-30 1; p 2023-06-30T09:00 2; p 2023-09-01 4; x 2023-07-01 8",
                program="A",
                status="SETTLED",
            ),
            "partners": table("partner until; p 2023-06-30"),
            "programs": table("program end_date; A 2023-08-01"),
        },
        "p A 2 1 2 6 2023-09-01",
    ),
    "partner_master_audit": Example(
        {
            "partners": table(
                """partner from until active; fine - 2022-12-31 0; fine 2023-01-01 2024-01-30 1; copy - - 1; copy - - 1;
                odd 2023-02-01 2023-01-01 1; touch - 2023-01-01 0; touch 2023-01-01 - 1"""
            ),
            "ledger": table("partner; copy; copy; copy"),
        },
        "copy MULTIPLE_ACTIVE 2 3; odd REVERSED_PERIOD,STALE_FLAG 1 0; touch OVERLAP 2 0",
    ),
    "partner_scorecard": Example(
        {
            "ledger": table(
                """partner program amount status settled; a A 3 PENDING 2024-01-07; a B 2 ERROR 2024-01-02;
                b A 5 SETTLED -; c - - SETTLED -; d A 1 SETTLED -""",
                booked="2024-01-01",
            ),
            "partners": table("partner region active; d S 1; d N 1; d A 0"),
        },
        "a - 2 2 1 5 3 1 3.5 1; b - 1 1 0 5 0 0 - 1; c - 1 0 0 0 0 0 - 3; d N 1 1 0 1 0 0 - 1",
    ),
    "top_partners_by_month": Example(
        {
            "ledger": table(
                "partner; a; b; c; d; e; f; g; h; i; j; k",
                program="A",
                amount=1,
                booked="2023-11-30",
            )
            + table("partner amount; k 3; z 1", program="A", booked="2023-12-01")
        },
        "A 2023-11-01 10 j 1 9.09091 -; A 2023-12-01 1 k 3 75 1; A 2023-12-01 2 z 1 25 -",
        where="partner_id >= 'j'",
    ),
    "partner_activity_trend": Example(
        {
            "ledger": table(
                "partner booked; a 2023-09-05; b 2023-09-05; a 2023-10-05; b 2024-01-05",
                program="A",
            )
        },
        "A 2023-09-01 2 2 0 0 0; A 2023-10-01 1 0 1 0 1; A 2023-11-01 0 0 0 0 1; A 2024-01-01 1 0 0 1 0",
    ),
    "duplicate_partner_clusters": Example(
        {
            "partners": table(
                "partner partner_name country; a Öl,~Inc. X; b ÖLINC X; b New X; c new X; d New Y"
            ),
            "ledger": table("partner amount; a 1; c 2; d 4"),
        },
        "a a 3 3; b a 3 3; c a 3 3",
    ),
    "program_monthly_trend": Example(
        {
            "ledger": table(
                "booked amount; 2023-01-09 1; 2023-12-09 -8; 2024-01-09 2; 2024-01-10 -",
                program="A",
            )
        },
        "A 2023-11-01 0 0 0 0 1 -; A 2023-12-01 1 -8 0 0 -7 -; A 2024-01-01 2 2 -8 1 2 125",
        where="month_start >= '2023-11-01'",
    ),
    "incentive_kpi_cube": Example(
        {
            "ledger": table(
                "partner program amount status settled; a A 1 ERROR 2023-12-04; a - 2 - 2023-12-05; b - 4 - -",
                booked="2023-12-01",
            ),
            "partners": table("partner region active; a N 1"),
        },
        """0000 - - - - 3 7 2 1 1; 0100 - A - - 1 1 1 1 1; 0100 - - - - 2 6 2 0 0;
        1010 2023-Q4 - N - 2 3 1 1 1; 1010 2023-Q4 - - - 1 4 1 0 0""",
        where="grouped_by IN ('0000', '0100', '1010')",
    ),
    "conflicting_transaction_ids": Example(
        {
            "ledger": table(
                "id amount status; copy 1 A; copy 1 A; x 1 A; x 1 A; x 4 -; y - A; y - a; - 1 A; - 2 B"
            )
        },
        "x 3 2 incentive_amount,status 3; y 2 2 status -",
    ),
    "duplicate_payment_clusters": Example(
        {
            "ledger": table(
                """id amount booked; c 1 2024-01-01; b 1 2024-01-02; far 1 2024-01-03T00:01;
                b 2 2023-05-01; a 2 2023-05-01; alone 3 2024-01-01; alone 3 2024-01-01""",
                partner="p",
                program="A",
            )
        },
        "a a 3; b a 3; c a 3",
    ),
    "sla_weekly_trend": Example(
        {
            "cases": table(
                "created_date hours; 2023-12-31 9; 2024-01-06 1; 2024-01-06 -; 2024-01-21 5; 2024-01-28 -",
                team="T",
                priority="P1",
            )
        },
        "T 2023-12-31 3 1 1 9 33.3333; T 2024-01-21 1 1 5 5 50; T 2024-01-28 1 0 - - 50",
    ),
    "repeat_case_episodes": Example(
        {
            "cases": table(
                """case_id created_date team hours; a 2024-01-01 T 5; a 2024-01-01 U 6; b 2024-01-08 - 4;
                c 2024-01-15T00:01 T 9; c 2024-01-16 T 9""",
                customer_id="k",
                case_type="Outage",
                priority="P1",
            )
        },
        "k Outage 2024-01-01 2024-01-08 2 2 1",
    ),
    "volume_drop_alerts": Example(
        {
            "ledger": table("booked; 2024-01-01; 2024-01-23", program="A") * 8
            + table("booked program; 2024-01-29 A")
        },
        "A 2024-01-29 1 1 2 False; A 2024-01-30 0 -1 2 True",
        where="txn_date >= '2024-01-29'",
    ),
    "closed_month_restatements": Example(
        {
            "ledger": table(
                "id booked; a 2023-12-30; a 2024-01-02; b 2023-12-31; open 2024-01-01; lost 2023-12-01"
            ),
            "lake": table(
                """id loaded amount status program; a 2023-12-31 5 PENDING X; a 2024-01-01 7 SETTLED A;
                b 2024-01-01 1 SETTLED A; open 2024-01-02 9 SETTLED A"""
            ),
        },
        "2023-12-01 A 1 5 1 1 2 1 8",
    ),
    "lake_version_history": Example(
        {
            "lake": table(
                "loaded amount; 2023-11-01 1; 2023-11-01 -; 2023-12-01 1; 2024-01-30 2; 2024-01-31 1",
                id="a",
            )
        },
        "a 1 2023-11-01 2024-01-30 - - 1 -; a 2 2024-01-30 2024-01-31 - - 2 -; a 3 2024-01-31 - - - 1 -",
    ),
    "rule_change_impact": Example(
        {
            "ledger": table(
                "settled amount; 2024-02-06 0; 2024-02-07 9",
                booked="2024-01-30",
                program="A",
                status="PENDING",
            )
            + table("program amount; A 0", booked="2024-01-30") * 7,
            "lake": table("id amount; a 1; a 1", loaded="2024-01-30"),
            "reporting": table("id amount status; a 1 X", reported="2024-01-30"),
        },
        """settlement_lag_breaches 2 1 0 1; group_outliers 0 1 1 0; global_outliers 0 1 1 0;
        daily_volume_trend 1 15 15 1; recon_summary 2 1 1 2; recon_breaks 0 2 2 0""",
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        example = EXAMPLES[name]
        result_df = discover_entrypoints()[name](
            spark, write_tables(base_dir / name, **example.tables)
        )
        return rows(result_df.filter(example.where), *example.columns.split())

    with side_by_side(
        request, run_example, test_a_query_gives_what_was_worked_out_by_hand
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_a_query_gives_what_was_worked_out_by_hand(results, name):
    actual = [list(map(written, row)) for row in results[name].result()]
    assert sorted(actual, key=str) == sorted(
        parse_rows(EXAMPLES[name].expected), key=str
    )
