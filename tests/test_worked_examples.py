"""Test jobs against hand-calculated results on small inputs, with a row on either side of each threshold.

All people, firms and references are fictional.
"""

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark import inheritable_thread_target

from riskloom.jobs import JOBS
from tests.support import (
    assert_same_rows,
    client,
    transaction,
    make_transfer,
    write_inputs,
)

UNVERIFIED = "Unverified KYC(0.7)"
FAILURES = "Multiple Failed Transactions(0.6)"

EXAMPLES = {}
_ids = count(1_000)


def example(function):
    """Register a function, named after its job, that returns input tables, expected rows and an optional filter."""
    EXAMPLES[function.__name__] = function
    return function


def day(number):
    return date(2025, 1, 1) + timedelta(number)


def noon(number):
    return datetime(2025, 1, 1, 12) + timedelta(number)


def make_deposits(client_id, day_offset, amount=100, times=1, **fields):
    """Build `times` completed deposits for a client on the given day."""
    overrides = {
        "client_id": client_id,
        "transaction_date": str(day(day_offset)),
        "transaction_amount": str(amount),
        **fields,
    }
    return [transaction(next(_ids)) | overrides for _ in range(times)]


def make_transfer_on_day(sender, receiver, day_offset, amount=20_000, number=None):
    return make_transfer(
        number or next(_ids), sender, receiver, amount, day(day_offset)
    )


def make_document(number, client_id, status, day_offset=None):
    upload_date = "unknown" if day_offset is None else str(day(day_offset))
    return {
        "document_id": number,
        "client_id": client_id,
        "verification_status": status,
        "upload_date": upload_date,
    }


def make_investigation_outcome(client_id, confirmed, day_offset=100):
    return {
        "investigation_id": next(_ids),
        "client_id": client_id,
        "closed_on": day(day_offset),
        "confirmed": confirmed,
    }


@example
def structuring_alerts():
    txns = (
        make_deposits(1, 0, 9_000) * 2
        + make_deposits(1, 3, 10_000)
        + make_deposits(1, 6, 9_500)
        + make_deposits(1, 10, 9_100)
    )
    txns += (
        make_deposits(2, 0, 9_500, 2)
        + make_deposits(2, 0, 8_999.99)
        + make_deposits(2, 0, 10_000.01)
        + make_deposits(2, 0, 9_500, status="Failed")
    )
    return {"kyc_transactions": txns}, [(1, day(6), day(0), 3, 28_500.0)]


@example
def smurfing_fan_in():
    txns = [
        make_transfer_on_day(1, 9, 0, 2_999.99),
        make_transfer_on_day(1, 9, 0, 0.01),
        *(make_transfer_on_day(sender, 9, 6, 10) for sender in (2, 3, 4, 5)),
    ]
    txns += [
        make_transfer_on_day(1, 8, 0, 10),
        make_transfer_on_day(6, 8, 7, 3_000),
        *(make_transfer_on_day(sender, 8, 7, 10) for sender in (2, 3, 4, 5, 8)),
    ]
    emails = " Twin@Mail.example", "twin@mail.example", "none", "none"
    clients = [
        client(client_id, email=email) for client_id, email in enumerate(emails, 1)
    ]
    return {"kyc_transactions": txns, "kyc_clients": clients}, [
        (9, day(6), 5, 6, 3_040.0, 2)
    ]


@example
def circular_flows():
    txns = [
        make_transfer_on_day(1, 2, 0, number=1),
        make_transfer_on_day(2, 3, 0),
        make_transfer_on_day(3, 1, 14),
    ]
    txns += [
        make_transfer_on_day(4, 5, 0),
        make_transfer_on_day(5, 6, 1),
        make_transfer_on_day(6, 4, 15),
        make_transfer_on_day(7, 8, 0),
        make_transfer_on_day(8, 9, 1, 10_000),
        make_transfer_on_day(9, 7, 2),
    ]
    return {"kyc_transactions": txns}, [(1, 1, 2, 3, day(0), 20_000.0, day(14))]


@example
def activity_bursts():
    # Ninety prior transactions give a baseline rate of one per day, so the threshold is five.
    txns = make_deposits(1, 0, times=4) + make_deposits(2, 0, times=3) * 2
    for client_id, times in ((3, 5), (4, 6)):
        txns += [
            row
            for day_offset in range(30)
            for row in make_deposits(client_id, day_offset, times=3)
        ]
        txns += make_deposits(client_id, -1) + make_deposits(client_id, 90, times=times)
    return {"kyc_transactions": txns}, [
        (1, day(0), 4, 0, 0.0, None),
        (4, day(90), 6, 90, 1.0, 61),
    ]


@example
def amount_deviation_alerts():
    # The baseline is eleven amounts with mean 100 and standard deviation 10.
    txns = (
        make_deposits(1, 0, 90, 5)
        + make_deposits(1, 1, 110, 5)
        + make_deposits(1, 89, 100)
        + make_deposits(1, -1, 5_000)
    )
    txns += make_deposits(1, 90, 130) + make_deposits(1, 90, 131, transaction_id=1)
    txns += (
        make_deposits(2, 0, 90, 8)
        + make_deposits(2, 0, 91)
        + make_deposits(2, 1, 9_999)
        + make_deposits(3, 0, 90, 10)
        + make_deposits(3, 1, 9_999)
    )
    return {"kyc_transactions": txns}, [(1, 1, day(90), 131.0, 11, 100.0, 10.0, 3.1)]


@example
def new_destination_alerts():
    txns = make_deposits(1, 0, times=9) + make_deposits(
        1, 1, destination_country="Midland"
    )
    txns += make_deposits(1, 2, 70, 2, destination_country="Highland") + make_deposits(
        1, 3, destination_country="Highland"
    )
    txns += make_deposits(1, 4, destination_country="Atlantis")
    return {"kyc_transactions": txns}, [(1, "Highland", day(2), 10, 140.0, "High")]


@example
def seasonal_spending_profile():
    spending = (1, 0, 50), (1, 365, 50), (1, 31, 300), (2, 30, 400)
    txns = [
        row
        for args in spending
        for row in make_deposits(*args, transaction_type="Withdrawal")
    ] + make_deposits(2, 31, 9_999)
    expected = [
        (1, 1, 100.0, 0.25, 0.625, 0.4),
        (1, 2, 300.0, 0.75, 0.375, 2.0),
        (2, 1, 400.0, 1.0, 0.625, 1.6),
    ]
    return {"kyc_transactions": txns}, expected


@example
def behaviour_shift_after_review():
    txns = (
        make_deposits(1, 10, 1, 6)
        + make_deposits(1, 9)
        + make_deposits(1, 40)
        + make_deposits(1, 70, 1, 2)
        + make_deposits(1, 71)
    )
    txns += (
        make_deposits(2, 41, 1, 5)
        + make_deposits(3, 41, 1, 4)
        + make_deposits(4, 39, 1, 5)
        + make_deposits(4, 41, 1, 2)
    )
    opened_days = {1: 40, 2: 40, 3: 40, 4: 40, 5: 150, 6: 151}
    cases = [
        {"case_id": client_id, "client_id": client_id, "opened_at": noon(day_offset)}
        for client_id, day_offset in opened_days.items()
    ]
    shifts = [(6, 2, "dropped"), (0, 5, "surged"), (0, 4, "steady"), (5, 2, "steady")]
    shifts += [(0, 0, "steady"), (0, 0, "too_early")]
    expected = [
        (n, n, day(opened_days[n]), before, float(before), after, float(after), shift)
        for n, (before, after, shift) in enumerate(shifts, 1)
    ]
    return {"kyc_transactions": txns, "review_cases": cases}, expected


@example
def scheme_monitoring_run():
    txns = (
        make_deposits(1, 0, 9_500, 4)
        + make_deposits(1, 30, 9_500, 3)
        + make_deposits(1, 61, 9_500, 3)
        + [make_transfer_on_day(2, 3, 5), make_transfer_on_day(3, 2, 6)]
    )
    return {"kyc_transactions": txns, "kyc_clients": [client(1, kyc_status=None)]}, [
        (1, day(0), day(30), 3, 2, "burst, structuring", 0.7),
        (1, day(61), day(61), 1, 1, "structuring", 0.7),
        (2, day(5), day(5), 1, 1, "round_trip", None),
    ]


@example
def related_client_groups():
    clients = [
        client(1, email=" BOTH@mail.example "),
        client(3, email="both@mail.example", name="Same Name"),
    ]
    clients += [
        client(2, name="name, same"),
        client(4, name="Same Name", date_of_birth="1980-01-02"),
    ]
    clients += [
        client(client_id, email="none", name="Twin Name", date_of_birth="1980-02-30")
        for client_id in (5, 6)
    ]
    clients += [client(client_id, email=None, name="--") for client_id in (7, 8)]
    return {"kyc_clients": clients}, [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        *((singleton_id, singleton_id, 1) for singleton_id in range(4, 9)),
    ]


@example
def related_party_assessment():
    clients = [
        client(1, email="both@mail.example"),
        client(2, email="BOTH@mail.example", kyc_status="Pending"),
    ]
    clients += [client(3), client(4, name="Same Name"), client(5, name="name, same")]
    failure_counts = {1: 2, 2: 2, 3: 4, 4: 2, 5: 1}
    txns = [
        row
        for client_id, times in failure_counts.items()
        for row in make_deposits(client_id, 0, times=times, status="Failed")
    ]
    txns += [make_transfer_on_day(1, 2, 0, 10.5)] * 2 + [
        make_transfer_on_day(2, 1, 0, 1),
        make_transfer_on_day(1, 3, 0, 99),
        make_transfer_on_day(1, 4, 0, 99),
    ]
    return {"kyc_transactions": txns, "kyc_clients": clients}, [
        (1, 2, 1.3, f"{UNVERIFIED}, {FAILURES}", FAILURES, 0.7, 11.5),
        (3, 1, 0.6, FAILURES, "None", 0.6, 0.0),
        (4, 2, 0.0, "None", "None", 0.0, 0.0),
    ]


@example
def large_transaction_episodes():
    txns = (
        make_deposits(1, 0, 20_000, 5)
        + make_deposits(1, 5, 20_000)
        + make_deposits(1, 7, 10_001)
    )
    txns += (
        make_deposits(2, 0, 20_000, 5)
        + make_deposits(2, 0, 10_000)
        + make_deposits(2, 8, 20_000)
    )
    return {"kyc_transactions": txns}, [(1, day(5), day(7), 7, 7, 130_001.0)]


@example
def unverified_at_transaction_time():
    documents = [
        make_document(1, 1, "Verified", 10),
        make_document(2, 1, "Verified", 20),
        make_document(3, 1, "Failed", 20),
    ]
    documents += [make_document(4, 1, "Verified")]
    txns = [
        row
        for day_offset in (9, 10, 19, 20)
        for row in make_deposits(1, day_offset, transaction_id=day_offset)
    ]
    expected = [
        (9, 1, day(9), 100.0, None, None, day(10)),
        (20, 1, day(20), 100.0, 3, "Failed", None),
    ]
    return {"kyc_transactions": txns, "kyc_documents": documents}, expected


@example
def client_status_history():
    changes = [(1, "update", "Verified"), (2, "update", "Failed"), (2, "update", None)]
    changes += [(3, "delete", None), (4, "insert", None)]
    updates = [
        client(
            1,
            update_id=update_id,
            operation=operation,
            changed_at=noon(day_offset),
            kyc_status=status,
        )
        for update_id, (day_offset, operation, status) in enumerate(changes)
    ]
    return {"kyc_clients": [client(1)], "kyc_client_updates": updates}, [
        (1, 1, "Verified", "Lowland", None, noon(2)),
        (1, 2, None, "Lowland", noon(2), noon(3)),
        (1, 3, None, "Lowland", noon(4), None),
    ]


SANCTIONS = [
    {
        "entry_id": 1,
        "full_name": "Zoë Quill",
        "aliases": ["Inkwell"],
        "listed_on": day(180),
        "date_of_birth": day(0),
    },
    {"entry_id": 2, "full_name": "Zoe Quill", "listed_on": day(181)},
    {
        "entry_id": 3,
        "full_name": "Zoe Quill",
        "listed_on": day(0),
        "delisted_on": day(180),
    },
]


@example
def sanctions_screening():
    clients = [
        client(1, name="QUILL, zoe", date_of_birth=str(day(0))),
        client(2, name="inkwell", date_of_birth=None),
    ]
    clients += [client(3, name="Zoe Zoe Quill"), client(4, name=None)]
    return {"kyc_clients": clients, "sanctions_entries": SANCTIONS}, [
        (1, 1, "name", True),
        (2, 1, "alias", None),
    ]


@example
def payment_reference_screening():
    references = (
        (179, "for ZOE-QUILL, zoe quill"),
        (180, "Zoe Quill"),
        (180, "Quill Zoe, Zoe Quills and Inkwell"),
    )
    txns = [
        transaction(txn_id, posted_at=noon(day_offset), payment_reference=text)
        for txn_id, (day_offset, text) in enumerate(references)
    ]
    return {"kyc_transactions": txns * 2, "sanctions_entries": SANCTIONS}, [
        (0, 3, 1, 2),
        (1, 1, 1, 1),
    ]


@example
def kyc_status_from_documents():
    documents = [
        make_document(1, 1, "Failed", 5),
        make_document(2, 1, "Verified", 4),
        make_document(3, 1, "Verified"),
    ]
    documents += [
        make_document(4, 2, "Pending", 5),
        make_document(5, 2, "Verified", 5),
        make_document(6, 3, "verified", 5),
    ]
    return {
        "kyc_clients": [client(1), client(2), client(3), client(4, kyc_status=None)],
        "kyc_documents": documents,
    }, [
        (1, 1, "Under Review", "Verified", True),
        (2, 5, "Verified", "Verified", False),
        (3, 6, None, "Verified", True),
        (4, None, None, None, False),
    ]


@example
def client_rule_flags():
    txns = make_deposits(
        1, 0, origin_country="Highland", destination_country="Highland"
    )
    txns += (
        make_deposits(
            2,
            -999,
            origin_country=None,
            destination_country="Highland",
            status="Failed",
        )
        * 2
    )
    clients = [
        client(1, country="Highland"),
        client(2, country="highland"),
        client(3, country=None),
    ]
    return {"kyc_transactions": txns, "kyc_clients": clients}, [
        (1, 1, 0, 0),
        (2, 0, 1, 2),
        (3, 0, 0, 0),
    ]


@example
def client_rule_summary_corrected():
    # Day 180 is the extract date.
    lookbacks = (
        (30, {"status": "Failed"}),
        (7, {"transaction_amount": "10001"}),
        (90, {"origin_country": None}),
    )
    txns = [
        row
        for days, overrides in lookbacks
        for age in (-1, 0, days, days + 1)
        for row in make_deposits(1, 180 - age, **overrides)
    ]
    return {"kyc_transactions": txns, "kyc_clients": [client(1)]}, [
        (1, 2, 2, 2, 0.0, "None", 0.6)
    ]


@example
def corridor_exposure():
    txns = make_deposits(1, 0, 5, destination_country="Highland") * 2
    txns += make_deposits(1, 0, 10_000, destination_country=None) + make_deposits(
        2, 0, 10_001, destination_country="Atlantis"
    )
    totals = {
        "Highland": (1, 5.0, 1, 1, 5.0),
        "(unrated)": (2, 20_001.0, 2, 1, 10_001.0),
    }
    totals["(all)"] = 3, 20_006.0, 2, 2, 10_006.0
    return {"kyc_transactions": txns}, [
        (origin, destination, *totals[destination])
        for origin in ("Lowland", "(all)")
        for destination in totals
    ]


@example
def portfolio_risk_summary():
    clients = [
        client(1),
        client(2),
        client(3, kyc_status=None),
        client(4, country=None),
    ]
    txns = make_deposits(1, 0, 999) + make_deposits(2, 0, 10, 4, status="Failed")
    return {"kyc_transactions": txns, "kyc_clients": clients}, [
        ("Lowland", "Individual", 3, 2, 1, 1.3 / 3, 0.6, 0.68, 40.0),
        (None, "Individual", 1, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]


@example
def review_queue():
    clients = [
        client(0),
        *(client(client_id, kyc_status="Pending") for client_id in range(1, 24)),
    ]
    # Day 90 is the first of April.
    cases = [
        {"case_id": client_id, "client_id": client_id, "opened_at": noon(day_offset)}
        for client_id, day_offset in ((1, 90), (2, 89))
    ]
    queue = [(23, 100.0), *((client_id, 0.0) for client_id in range(2, 21))]
    expected = [
        ("Lowland", rank, client_id, 0.7, UNVERIFIED, amount)
        for rank, (client_id, amount) in enumerate(queue, 1)
    ]
    return {
        "kyc_transactions": make_deposits(23, 0),
        "kyc_clients": clients,
        "review_cases": cases,
    }, expected


TWO_RULES = {
    "kyc_clients": [
        client(1, kyc_status=None),
        client(2, kyc_status=None),
        client(3),
        client(4),
    ],
    "kyc_transactions": make_deposits(1, 0, times=4, status="Failed"),
}


@example
def rule_overlap():
    kyc_rule = "Unverified KYC"
    failure_rule = "Multiple Failed Transactions"
    expected = [
        (kyc_rule, kyc_rule, 2, 2, 1, 1.0),
        (kyc_rule, failure_rule, 2, 1, 1, 0.5),
    ]
    expected += [
        (failure_rule, other_rule, 1, 1, 0, 1.0)
        for other_rule in (kyc_rule, failure_rule)
    ]
    return TWO_RULES, [("client", *row) for row in expected], "hits_both > 0"


@example
def rule_backtest():
    outcomes = [
        make_investigation_outcome(*args)
        for args in ((1, True), (1, False), (2, False), (3, True), (4, None), (9, True))
    ]
    expected = [(name, 1, 1, 1, 0, 0.5, 0.5) for name in ("Unverified KYC", "any")]
    expected += [("Multiple Failed Transactions", 1, 0, 1, 1, 1.0, 0.5)]
    return (
        TWO_RULES | {"investigation_outcomes": outcomes},
        expected,
        "precision_rate IS NOT NULL",
    )


@example
def verdict_backtest():
    statuses = {1: "Verified", 2: "Verified", 3: "Verified", 4: "Pending"}
    cases = [
        client(client_id, case_id=client_id, opened_at=noon(50), kyc_status=status)
        for client_id, status in statuses.items()
    ]
    outcomes = [
        make_investigation_outcome(1, True, 50),
        make_investigation_outcome(2, True, 49),
        make_investigation_outcome(2, False, 51),
        make_investigation_outcome(3, None),
    ]
    expected = [("APPROVE", 3, 2, 1, 0.5), ("REJECT", 1, 0, 0, None)]
    return {"review_cases": cases, "investigation_outcomes": outcomes}, expected


@example
def amount_threshold_sweep():
    txns = (
        make_deposits(1, 0, 5_000)
        + make_deposits(1, 0, 6_000) * 2
        + make_deposits(2, 0, 6_000.5)
        + make_deposits(None, 0, 7_000)
    )
    expected = [(5_000, 3, 19_000.5, 2, 1), (6_000, 2, 13_000.5, 1, 0)]
    expected += [(threshold, 0, 0.0, 0, 0) for threshold in range(7_000, 50_001, 1_000)]
    return {
        "kyc_transactions": txns,
        "investigation_outcomes": [
            make_investigation_outcome(1, True),
            make_investigation_outcome(1, True),
        ],
    }, expected


@example
def country_rerating_impact():
    txns = make_deposits(1, 0, times=2, destination_country="Highland") + make_deposits(
        1, 0, destination_country="Midland"
    )
    txns += make_deposits(2, 0, 10_001, 2, destination_country="Midland")
    clients = [
        client(1, country="Midland"),
        client(2, country="Midland", kyc_status="Pending"),
    ]
    expected = [
        ("Midland", 3, 1, 1, 1),
        ("Lowland", 0, 0, 0, 0),
        ("Fogland", 0, 0, 0, 0),
    ]
    return {"kyc_transactions": txns, "kyc_clients": clients}, expected


@example
def tx_feature_drift():
    # Two feature patterns swap proportions (0.25 and 0.05); the other fourteen stay at 0.05.
    txns = (
        make_deposits(1, 0, times=2, posted_at=noon(-1))
        + make_deposits(1, 0, 10_001, 2, posted_at=datetime(2025, 1, 1)) * 2
    )
    return {"kyc_transactions": txns}, [
        (date(2024, 12, 1), 2, 0.0, 0.0),
        (day(0), 2, 1.0, 0.4 * math.log(5)),
    ]


@example
def below_the_line_sample():
    amounts = {
        **dict.fromkeys(range(30), "8999.99"),
        30: "9000",
        31: "much",
        32: "10001",
    }
    txns = [
        transaction(txn_id, transaction_amount=amount)
        for txn_id, amount in amounts.items()
    ]
    sampled_ids = sorted(
        range(30),
        key=lambda number: hashlib.sha256(f"42:{number}".encode()).hexdigest(),
    )[:25]
    expected = [
        (txn_id, 1, 8_999.99, day(59), "low", 30, 1.2) for txn_id in sampled_ids
    ]
    expected += [
        (30, 1, 9_000.0, day(59), "near", 1, 1.0),
        (31, 1, None, day(59), "unreadable", 1, 1.0),
    ]
    return {"kyc_transactions": txns * 2}, expected


@example
def data_quality_report():
    values = (
        ("Lowland", "2024-02-29"),
        (None, " "),
        ("", "2025-02-29"),
        ("lowland", "2025-1-1"),
    )
    clients = [
        client(client_id, country=country, date_of_birth=birth_date)
        for client_id, (country, birth_date) in enumerate(values)
    ]
    expected = [
        ("kyc_clients", "country", 4, 1, 1, 1),
        ("kyc_clients", "date_of_birth", 4, 0, 1, 2),
    ]
    return (
        {"kyc_clients": clients},
        expected,
        "null_count + blank_count + invalid_count > 0",
    )


@example
def key_integrity_report():
    txns = [transaction(1, counterparty_id=8, origin_country="")] * 2 + [
        transaction(2, client_id=None)
    ]
    documents = [
        make_document(1, 1, "Verified"),
        make_document(1, 1, "Verified"),
        make_document(2, 9, "Failed"),
        make_document(3, 9, "Failed"),
    ]
    return {
        "kyc_transactions": txns,
        "kyc_clients": [client(1), client(2)],
        "kyc_documents": documents,
    }, [
        ("kyc_transactions", "transaction_id", "repeated", "1", 2),
        ("kyc_transactions", "counterparty_id", "unknown_client", "8", 2),
        ("kyc_transactions", "origin_country", "unknown_country", "", 2),
        ("kyc_documents", "document_id", "repeated", "1", 2),
        ("kyc_documents", "client_id", "unknown_client", "9", 2),
        ("kyc_documents", "client_id", "several_documents", "9", 2),
        ("kyc_clients", "client_id", "no_document", "2", 1),
    ]


@example
def stream_failed_velocity_alerts():
    timestamps = [
        noon(0),
        noon(1),
        noon(1),
        noon(30),
        noon(31) + timedelta(microseconds=1),
    ]
    txns = [
        transaction(txn_id, status="Failed", posted_at=timestamp)
        for txn_id, timestamp in enumerate(timestamps)
    ]
    return {"kyc_transactions": txns * 2}, [(3, 1, noon(30), 4, noon(0))]


@example
def time_to_verification():
    registration_days = {1: 100, 2: 100, 3: 100, 4: 170, 5: 100, 6: 100, 7: 181}
    clients = [
        client(client_id, registration_date=str(day(day_offset)))
        for client_id, day_offset in registration_days.items()
    ]
    clients += [
        client(8, registration_date="soon"),
        client(9, registration_date=str(day(180)), customer_type=None),
    ]
    documents = [
        make_document(1, 1, "Verified", 90),
        make_document(2, 2, "Verified", 110),
        make_document(3, 2, "Verified", 150),
    ]
    documents += [
        make_document(4, 3, "Failed", 101),
        make_document(5, 3, "Verified", 130),
        make_document(6, 5, "Verified", 181),
    ]
    documents += [make_document(7, 6, "Verified"), make_document(8, 9, "Verified", 180)]
    survival_curve = [
        (0, 6, 1, 0, 5 / 6),
        (10, 5, 1, 1, 4 / 6),
        (30, 3, 1, 0, 4 / 9),
        (80, 2, 0, 2, 4 / 9),
    ]
    expected = [
        *(("Individual", *step) for step in survival_curve),
        ("Unknown", 0, 1, 1, 0, 0.0),
    ]
    return {"kyc_clients": clients, "kyc_documents": documents * 2}, expected


@example
def due_diligence_run():
    sanctions_entry = {
        "entry_id": 50,
        "full_name": "Ada Marlowe",
        "date_of_birth": date(1980, 1, 1),
        "listed_on": day(0),
    }
    clients = [
        client(1, name="Marlowe, Ada"),
        client(2, name="Ada Marlowe", date_of_birth="1990-01-01"),
    ]
    txns = [
        make_transfer_on_day(3, 1, 5, 100.1, 11),
        make_transfer_on_day(1, 3, 6, 0.2, 12),
        make_transfer_on_day(99, 1, 6),
        make_transfer_on_day(7, 2, 6),
        make_transfer_on_day(1, 1, 6),
    ]
    txns += [transaction(13, client_id=4, payment_reference="for Ada Marlowe")]
    bureau_reports = [
        (20, 5, '{"score": 600, "fraud_reports": [{"kind": "card"}]}'),
        (21, 7, "no reply"),
    ]
    bureau_reports = [
        dict(zip(("report_id", "client_id", "payload"), values), fetched_at=noon(1))
        for values in bureau_reports
    ]
    tables = {
        "kyc_clients": clients + [client(client_id) for client_id in range(3, 8)],
        "kyc_documents": [
            make_document(
                30 + client_id, client_id, "Pending" if client_id == 6 else "Verified"
            )
            for client_id in range(8)
        ],
        "kyc_transactions": txns * 2,
        "sanctions_entries": [sanctions_entry],
        "bureau_reports": bureau_reports,
    }
    return tables, [
        (1, True, 1, 0, 0, 0.0, None, None, "Verified", "blocked"),
        (2, False, 1, 0, 0, 0.0, None, None, "Verified", "enhanced"),
        (3, False, 0, 0, 1, 100.3, None, None, "Verified", "enhanced"),
        (4, False, 0, 1, 0, 0.0, None, None, "Verified", "enhanced"),
        (5, False, 0, 0, 0, 0.0, 600, 1, "Verified", "enhanced"),
        (6, False, 0, 0, 0, 0.0, None, None, "Pending", "incomplete"),
        (7, False, 0, 0, 0, 0.0, None, None, "Verified", "standard"),
    ]


def test_due_diligence_run_writes_evidence_and_overwrites_previous_output(
    spark, tmp_path
):
    tables, expected = due_diligence_run()
    for _ in range(2):
        JOBS["due_diligence_run"](
            spark, write_inputs(tmp_path, **tables), tmp_path / "out"
        )
    names = "diligence_levels", "diligence_findings", "quarantine/bureau_reports"
    levels_df, findings_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in names
    )
    assert_same_rows(levels_df.collect(), expected)
    evidence_df = findings_df.selectExpr(
        "client_id",
        "finding",
        "coalesce(transaction_id, entry_id, report_id, document_id)",
    )
    names = [(1, "listing", 50), (1, "name", 50), (2, "name", 50)]
    other_findings = [
        (3, "partner", 11),
        (3, "partner", 12),
        (4, "payment", 13),
        (5, "fraud", 20),
        (6, "document", 36),
    ]
    assert_same_rows(evidence_df.collect(), names + other_findings)
    assert quarantined_df.select("report_id", "payload").collect() == [(21, "no reply")]


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and return futures of (actual, expected) rows, keyed by job name."""
    root = tmp_path_factory.mktemp("examples")

    @inheritable_thread_target(spark)
    def run_example(name, tables, expected, row_filter="true"):
        return (
            JOBS[name](spark, write_inputs(root / name, **tables))
            .where(row_filter)
            .collect(),
            expected,
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_example, name, *EXAMPLES[name]())
            for name in job_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(worked, name):
    assert_same_rows(*worked[name].result())
