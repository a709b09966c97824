"""Generate a small bank dataset full of edge cases. All names, addresses and malformed strings are synthetic.

Values are sampled from short lists, so ties and exact threshold values are common, and one hot client
accounts for a third of the rows of every table.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import RATINGS, make_transfer, write_inputs

HOT_CLIENT = 5_000_000_000
KNOWN_CLIENTS = [HOT_CLIENT, -3, 0, *range(1, 58)]
UNKNOWN_CLIENTS = [900, 901]

COUNTRIES = [
    *["Lowland"] * 12,
    "Midland",
    "Highland",
    "Highland",
    "Peak, The",
    "Fogland",
    "highland",
    "",
    None,
]
AMOUNTS = [
    *(
        "100",
        "100",
        "0.10",
        "1250.55",
        "2999.99",
        "3000",
        "900.09",
        "1000.10",
        "900.08",
        "5000",
        "9000",
    ),
    *(
        "8999.99",
        "9500",
        "10000",
        "10000.01",
        "1e4",
        " 11000 ",
        "9900",
        "9899.99",
        "+1.2E4",
        "10800",
        "50000.01",
    ),
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-250",
    "",
    "NaN",
    "Infinity",
    "1e999",
    "1,200.00",
    "EUR 5",
    "12d",
    "0x1p3",
    ".5",
    "5.",
    None,
]
EDGE_CASE_DATES = [
    "2025-02-30",
    "2025-6-1",
    "20250601",
    "2025-06-01 ",
    "2025-06-01\n",
    "1970-01-01",
    "2099-12-31",
    "",
    None,
]
NAMES = [
    *(
        "Orla Vex Tandry",
        "TANDRY, orla-vex",
        "Orla Vex Tendri",
        "Örla Véx Tandry",
        "Orla Tandry",
        "Bo Ek",
        "Bo Ak",
    ),
    *(
        "Бранко Тавель",
        "бранко тавел",
        'Quill "Q" Marsh\\',
        "Marsh\nQuill Q",
        " Ivo  Pell ",
        "Ivo Ivo Pell",
    ),
    *("---", "", None),
]
TYPES = ["Deposit", "Withdrawal", "Transfer", "Transfer", "Investment"]
STATUSES = [*["Verified"] * 4, "Pending", "Under Review", "verified", "", None]


class _BankDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *choices: object, odd: list | None = None) -> object:
        return self.random.choice(
            odd if odd and self.random.random() < 0.08 else choices
        )

    def client_id(self, nullable: bool = True) -> int | None:
        if self.random.random() < 1 / 3:
            return HOT_CLIENT
        return self.pick(*KNOWN_CLIENTS[:-4], odd=UNKNOWN_CLIENTS + [None] * nullable)

    def day(self) -> date:
        return date(2025, 6, 30) - timedelta(
            self.pick(*range(-2, 36), 89, 90, 91, 92, 180, 181, 200)
        )

    def date_text(self) -> str | None:
        return self.pick(str(self.day()), odd=EDGE_CASE_DATES)

    def instant(self) -> datetime:
        time_of_day = self.pick(
            timedelta(0),
            timedelta(microseconds=1),
            timedelta(hours=12),
            timedelta(1, 0, -1),
        )
        return datetime.combine(self.day(), datetime.min.time()) + time_of_day

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 20) + rows[:1] * 40
        self.random.shuffle(rows)
        return rows

    def record(self, client_id: int) -> dict:
        return {
            "client_id": client_id,
            "name": self.pick(*NAMES),
            "date_of_birth": self.pick(
                "1980-02-29",
                "1990-07-01",
                "2025-07-01",
                "1900-01-01",
                odd=EDGE_CASE_DATES,
            ),
            "age": self.pick(20, 45, None),
            "country": self.pick(*COUNTRIES),
            "email": self.pick(
                *[f"c{client_id}@x.example"] * 9,
                "a@x.example",
                " A@X.example ",
                "none",
                "",
                None,
            ),
            "registration_date": self.pick(
                "2020-01-01", "2024-12-31", "2025-01-01", self.date_text()
            ),
            "kyc_status": self.pick(*STATUSES),
            "customer_type": self.pick("Individual", "Business", odd=["  ", None]),
        }

    def transaction(self, transaction_id: int) -> dict:
        origin = self.pick(*COUNTRIES)
        return {
            "transaction_id": transaction_id,
            "client_id": self.client_id(),
            "transaction_amount": self.pick(*AMOUNTS, odd=EDGE_CASE_AMOUNTS),
            "transaction_date": self.date_text(),
            "transaction_type": self.pick(*TYPES, odd=["deposit", None]),
            "status": self.pick(
                *["Completed"] * 6, "Failed", odd=["Pending", "Completed ", "", None]
            ),
            "origin_country": origin,
            "destination_country": self.pick(origin, origin, self.pick(*COUNTRIES)),
            "counterparty_id": self.client_id(),
            "payment_reference": self.pick(
                None,
                "",
                f"rent {self.pick(*NAMES)} and {self.pick(*NAMES)}",
                self.pick(*NAMES),
            ),
            "posted_at": self.instant(),
        }

    def schemes(self) -> list[dict]:
        """Generate sparse large transfers that form cycles and chains, plus small synchronized transfers."""
        sparse = [
            (
                self.pick(*range(100, 160)),
                self.pick(*range(100, 160)),
                20_000,
                self.day(),
            )
            for _ in range(85)
        ]
        receiver_dates = [
            (receiver, date(2025, 5, day))
            for receiver in (HOT_CLIENT, 1)
            for day in range(1, 5)
        ]
        synchronized = [
            (sender, receiver, 50, day)
            for sender in range(200, 225)
            for receiver, day in self.random.sample(
                receiver_dates, self.pick(2, 3, 3, 4, 6)
            )
        ]
        bridge = [(1, 100, 20_000, date(2025, 1, 1))]
        return [
            make_transfer(10_000 + i, *transfer_args)
            for i, transfer_args in enumerate(sparse + synchronized + bridge)
        ]

    def document(self, document_id: int) -> dict:
        return {
            "document_id": document_id,
            "client_id": self.client_id(),
            "document_type": self.pick("Passport", "ID Card", odd=["passport", None]),
            "verification_status": self.pick(
                "Verified", "Verified", "Pending", "Failed", odd=["Expired", None]
            ),
            "upload_date": self.date_text(),
        }

    def case(self, case_id: int) -> dict:
        return self.record(self.client_id()) | {
            "case_id": case_id,
            "opened_at": self.instant() - timedelta(self.pick(0, 100, 100)),
            "ml_risk_score": self.pick(
                0.0, 0.01, 0.25, 40.0, 97.3, 100.0, 100.0, odd=[math.nan, None]
            ),
            "risk_score_from_business_rules": self.pick(
                0.0, 0.0, 1.74, 2.7, 4.35, 40.0, 100.0, odd=[math.nan, None]
            ),
            "cross_border_to_high_risk": self.pick(0, 1, None),
            "failed_tx_last_30_days": self.pick(3, 4, None),
            "large_tx_last_7_days": self.pick(5, 6, None),
        }

    def line(self, line_id: int, transactions: list[dict]) -> dict:
        existing = self.pick(*transactions[:150])
        source = self.pick(
            existing,
            self.transaction(existing["transaction_id"]),
            self.transaction(20_000 + line_id // 2),
        )
        fields = [
            "" if value is None else str(value) for value in list(source.values())[:8]
        ]
        quote_all = self.pick(False, True)
        csv_line = ",".join(
            f'"{field}"' if quote_all or "," in field else field for field in fields
        )
        malformed = [
            csv_line + ",",
            csv_line + '"',
            '"' + csv_line,
            "-" + csv_line,
            "9" * 20 + csv_line,
            "a,b",
            "\r",
            "",
            None,
        ]
        line_text = self.pick(
            csv_line, csv_line, csv_line + "\r", self.pick(*malformed)
        )
        file_index, line_index = divmod(line_id, 50)
        return {
            "line_id": line_id,
            "file_name": f"branch_{file_index}.csv",
            "line_no": line_index + 1,
            "line_text": line_text,
        }

    def update(self, update_id: int) -> dict:
        client_id = self.client_id(nullable=False)
        operation = self.pick("insert", "update", "update", "delete", odd=["Delete"])
        stable_fields = {
            "kyc_status": self.pick("Verified", "Verified", None),
            "country": "Lowland",
        }
        changed_at = datetime(
            2025,
            7,
            self.pick(1, 2, 9),
            self.pick(0, 1, 23),
            self.pick(0, 10, 20, 30, 59),
        )
        record = (
            {"client_id": client_id}
            if operation == "delete"
            else self.record(client_id) | stable_fields
        )
        return record | {
            "update_id": update_id,
            "operation": operation,
            "changed_at": changed_at,
        }

    def sanctions_entry(self, entry_id: int) -> dict:
        return {
            "entry_id": entry_id,
            "full_name": self.pick(*NAMES[:-1]),
            "aliases": self.pick(None, [], self.random.sample(NAMES, 2)),
            "date_of_birth": self.pick(date(1980, 2, 29), date(1990, 7, 1), None),
            "listed_on": self.pick(
                date(2020, 1, 1), date(2025, 6, 15), date(2025, 6, 30), date(2025, 7, 2)
            ),
            "delisted_on": self.pick(
                None, None, date(2025, 6, 30), date(2025, 7, 1), date(2025, 7, 9)
            ),
        }

    def bureau_report(self, report_id: int) -> dict:
        accounts = [
            {"balance": self.pick(10, -4, None), "days_late": self.pick(89, 90, None)}
            for _ in range(3)
        ]
        response = {
            "score": self.pick(
                0, 700, -1, 700, odd=[None, "700", 700.0, 7.5, True, [700]]
            ),
            "accounts": self.pick(accounts, accounts[:1], [{}], [], None),
            self.pick("fraud_reports", "other"): self.pick(
                [{"kind": "x", "reported_on": "soon"}], [], None
            ),
        }
        payload = json.dumps(response)
        malformed = [
            payload[:-1],
            payload + "x",
            payload + payload,
            f"{payload},{payload}",
            f"[{payload}]",
        ]
        malformed += [payload.replace('"', "'"), "", None]
        return {
            "report_id": report_id,
            "client_id": self.client_id(nullable=False),
            "fetched_at": self.instant(),
            "payload": self.pick(
                payload, payload, f" {payload}\n", self.pick(*malformed)
            ),
        }

    def investigation(self, investigation_id: int) -> dict:
        return {
            "investigation_id": investigation_id,
            "client_id": self.client_id(nullable=False),
            "closed_on": self.day() - timedelta(self.pick(0, 100)),
            "confirmed": self.pick(True, False, False, False, None),
        }


def write_edge_case_inputs(directory: Path, seed: int) -> Path:
    """Write all input tables to the directory and return its path."""
    generator = _BankDataGenerator(seed)
    transactions = [generator.transaction(i) for i in range(-5, 1_500)]
    write_inputs(
        directory,
        country_ratings=[
            *RATINGS,
            {"country": "Nowhere", "risk_level": "Low", "aml_compliance_score": 99},
        ],
        kyc_clients=[generator.record(client_id) for client_id in KNOWN_CLIENTS],
        kyc_transactions=generator.with_repeats(transactions + generator.schemes()),
        kyc_documents=generator.with_repeats(
            [generator.document(i) for i in range(150)]
        ),
        review_cases=[generator.case(i) for i in range(200)],
        transaction_file_lines=[generator.line(i, transactions) for i in range(200)],
        kyc_client_updates=generator.with_repeats(
            [generator.update(i) for i in range(150)]
        ),
        sanctions_entries=[generator.sanctions_entry(i) for i in range(20)],
        bureau_reports=generator.with_repeats(
            [generator.bureau_report(i) for i in range(200)]
        ),
        investigation_outcomes=[generator.investigation(i) for i in range(70)],
    )
    return directory
