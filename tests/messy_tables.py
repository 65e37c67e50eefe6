"""Generate a small, random, fully synthetic test dataset with many edge cases.

Timestamps include ties and values one microsecond from a boundary. The data is skewed, with a
third of the transactions on one card, and files for later days are deliberately corrupted.
With ``broken``, the stored tables also contain orphaned foreign keys and overlong strings, and
the feeds contain invalid records from the first day.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from cardwarden import schema
from cardwarden.plans.dataset import SHEET_ROWS, SOURCE_WATERMARK, TRANSACTION_LINES
from tests.support import (
    HEADER,
    DISTANT_PAST,
    account,
    card,
    client,
    march,
    terminal,
    write_tables,
)

_ONE_MICROSECOND = timedelta(microseconds=1)
_CITIES = [
    "Альфа",
    "Альфа",
    "Альфа",
    "АЛЬФА",
    "Альфа ",
    "Бета",
    "Ёлки",
    "\U0001f3d9",
    "Ａ",
    "",
]
_STORED_DAYS = [date(2021, 2, day) for day in (9, 10, 16, 17, 22, 23, 27, 28, 28)] + [
    march(1)
]
_LAST_DAYS = [
    date(2021, 2, 27),
    date(2021, 2, 28),
    march(1),
    march(2),
    march(31),
    date(2021, 4, 1),
]
_AMOUNTS = ["0", "-5.25", "1", "2", "3", "4", "50.5", "700", "9999999999999999.99"]
_INVALID_FILE_NAMES = [
    "Transactions_02032021.txt",
    "transactions_30022021.txt",
    "terminals_02032021.xlsx",
]
_INVALID_FIELD_VALUES = {
    0: ["", "x" * 12, " "],
    1: [
        "",
        "2021-02-30 10:00:00",
        "2021-03-05",
        "2021-03-05 24:00:00",
        " 2021-03-05 10:00:00",
    ],
    2: ["", "1,005", "1e3", "+5", "5,", "1 000", "1" * 17, "٥"],
    3: ["", "unknown", "  ", "9" * 21],
    4: ["", "PAYMENT_REVERSAL", "PAYMENT" + " " * 9],
    5: ["", "x" * 400, '"SUCCESS'],
    6: ["", "nil", "T1 ", "TOOLONG"],
}


def write_messy_tables(folder: Path, seed: int, broken: bool) -> Path:
    return write_tables(folder, _MessyDataGenerator(seed, broken).tables())


class _MessyDataGenerator(random.Random):
    def __init__(self, seed: int, broken: bool) -> None:
        super().__init__(seed)
        self.broken = broken

    def tables(self) -> dict:
        # The last two keys of each dimension have no child rows and get deleted from the feeds.
        clients = [self.client(index) for index in range(22)]
        accounts = [self.account(index) for index in range(32)]
        cards = [self.card(index) for index in range(42)]
        terminals = [terminal(f"T{index}")[:2] + self.place() for index in range(14)]
        if self.broken:
            clients[3] = (clients[3][0], "я" * 21, *clients[3][2:])
        source_cards = [
            (key + " " * self.randrange(3), *rest)
            for key, *rest in self.source(cards, self.card)
        ]
        source_cards.append(
            card("k1    ", "a2", updated=self.stamp(after_mark=self.broken))
        )
        return {
            schema.CLIENTS: clients,
            schema.ACCOUNTS: accounts,
            schema.CARDS: cards,
            schema.TERMINALS: [
                (*t, DISTANT_PAST, self.choice([None, DISTANT_PAST])) for t in terminals
            ],
            schema.BLACKLIST: [
                (f"P{n}", self.choice(_STORED_DAYS)) for n in range(0, 40, 7)
            ],
            schema.TRANSACTIONS: self.stored_transactions(),
            schema.SOURCE_CLIENTS: self.source(clients, self.client),
            schema.SOURCE_ACCOUNTS: self.source(accounts, self.account),
            schema.SOURCE_CARDS: source_cards,
            TRANSACTION_LINES: self.transaction_lines(),
            SHEET_ROWS: self.terminal_rows(terminals) + self.blacklist_rows(),
        }

    def key(self, prefix: str, count: int) -> str:
        if self.broken and self.random() < 0.06:
            return "lost"
        return f"{prefix}{self.randrange(count)}"

    def client(self, index: int) -> tuple:
        passport = f"P{self.randrange(30)}"
        phone = self.choice([f"+{self.randrange(25)}"] * 5 + [f"P{self.randrange(30)}"])
        return client(
            f"c{index}", passport, self.choice([None] * 5 + _LAST_DAYS), phone
        )

    def account(self, index: int) -> tuple:
        valid_to = self.choice([date(2030, 1, 1)] * 9 + _LAST_DAYS)
        return account(f"a{index}", self.key("c", 20), valid_to)

    def card(self, index: int) -> tuple:
        return card(f"k{index}", self.key("a", 30))

    def place(self) -> tuple[str, str]:
        return self.choice(_CITIES), self.choice(["Street 1", "Street 2"])

    def stamp(self, after_mark: bool) -> datetime:
        if after_mark:
            return SOURCE_WATERMARK + self.choice(
                [_ONE_MICROSECOND, timedelta(days=self.uniform(0, 7))]
            )
        return self.choice(
            [SOURCE_WATERMARK, SOURCE_WATERMARK - _ONE_MICROSECOND, DISTANT_PAST]
        )

    def source(self, stored_rows: list[tuple], make_row) -> list[tuple]:
        rows = []
        for index in [*range(len(stored_rows) - 2), *range(100, 108)]:
            is_changed = index >= 100 or self.random() < 0.4
            values = list((make_row(index) if is_changed else stored_rows[index])[:-2])
            after_mark = self.random() < 0.5
            timestamp = self.stamp(after_mark)
            row = values + self.choice([[DISTANT_PAST, timestamp], [timestamp, None]])
            if (self.broken or not after_mark) and self.random() < 0.3:
                col_index = self.randrange(1, len(row))
                row[col_index] = (
                    self.choice([None, "", "ы" * 70])
                    if type(row[col_index]) is str
                    else None
                )
            rows.append(tuple(row))
        return rows

    def transaction(self, key: str, day: date) -> tuple:
        minute = self.choice([0, 60, 120, 660, 1320, 1380]) + self.randrange(0, 60, 5)
        timestamp = datetime(day.year, day.month, day.day) + timedelta(minutes=minute)
        timestamp += self.choice([0, 0, 0, 1, -1]) * _ONE_MICROSECOND
        card_num = "k0" if self.random() < 1 / 3 else self.key("k", 40)
        oper_type = self.choice(["PAYMENT", "WITHDRAW", "DEPOSIT"])
        result = self.choice(["SUCCESS", "SUCCESS", "REJECT", "REJECT", "success"])
        return (
            key,
            timestamp,
            card_num,
            oper_type,
            Decimal(self.choice(_AMOUNTS)),
            result,
            self.key("T", 12),
        )

    def stored_transactions(self) -> list[tuple]:
        rows = [
            self.transaction(f"{n:04d}", self.choice(_STORED_DAYS)) for n in range(700)
        ]
        for series_id in range(30):
            _, start, card_num, oper_type, _, _, terminal_id = self.transaction(
                "", self.choice(_STORED_DAYS)
            )
            interval = self.choice([0, 1, 299, 300, 400, 401]) * timedelta(seconds=1)
            results = ["REJECT"] * self.randint(2, 4) + ["SUCCESS"]
            for step, result in enumerate(results):
                timestamp = start - timedelta(minutes=2) + step * interval
                amount = Decimal(90 - step - (self.random() < 0.1))
                rows.append(
                    (
                        f"p{series_id}-{step}",
                        timestamp,
                        card_num,
                        oper_type,
                        amount,
                        result,
                        terminal_id,
                    )
                )
        return rows

    def is_dirty(self, day: int) -> bool:
        return self.broken or day in (5, 6, 8)

    def line(self, key: str, day: int) -> str:
        trans_day = march(day) + timedelta(days=self.choice([0] * 6 + [-1, -2, -4, 1]))
        _, timestamp, card_num, oper_type, amount, result, terminal_id = (
            self.transaction(key, trans_day)
        )
        amount = str(amount).replace(".", self.choice(",."))
        fields = [
            key,
            str(timestamp),
            amount,
            card_num + self.choice(["", " "]),
            oper_type,
            result,
            terminal_id,
        ]
        if self.random() < 0.02:
            fields[1] = self.choice(["0001-01-01 00:00:00", "9999-12-31 23:59:59.5"])
        if self.is_dirty(day) and self.random() < 0.4:
            field_index = self.randrange(7)
            fields[field_index] = self.choice(_INVALID_FIELD_VALUES[field_index])
            fields = self.choice([fields] * 6 + [fields[:-1], [*fields, ""]])
        return ";".join(fields)

    def transaction_lines(self) -> list[tuple]:
        files = {}
        for day in range(1, 9):
            lines = [
                self.line(f"{n:04d}", day) for n in self.sample(range(660, 1000), 60)
            ]
            if self.is_dirty(day):
                lines += [*self.sample(lines, 5), self.line(lines[0][:4], day)]
                lines += [HEADER, " ", ";" * 6]
            self.shuffle(lines)
            name = f"transactions_0{day}032021.txt"
            files |= {
                name: lines[:20],
                f"in/Б/{name}": ["", *lines[20:]],
                f"in/night/{name}": [],
            }
        for invalid_name in _INVALID_FILE_NAMES:
            files[f"in/{invalid_name}"] = [self.line("stray", 2)]
        files["transactions_02032021.txt/notes"] = [self.line("stray", 2)]
        return [
            (path, line_no, text)
            for path, lines in files.items()
            for line_no, text in enumerate([HEADER, *lines], start=1)
        ]

    def terminal_rows(self, stored_rows: list[tuple]) -> list[tuple]:
        rows = []
        for day in range(1, 9):
            snapshot = [
                row[:2] + self.place() if self.random() < 0.2 else row
                for row in stored_rows
            ]
            unreferenced = self.sample(
                [*snapshot[12:], ("NEW", "ATM", *self.place())], 2
            )
            cells = [[*row, None, "x"] for row in snapshot[:12] + unreferenced]
            rows += self.sheet(f"terminals_0{day}032021.xlsx", day, cells)
        return rows + self.sheet(
            "old_terminals_02032021.xlsx", 2, [[*stored_rows[0], None, None]]
        )

    def blacklist_rows(self) -> list[tuple]:
        rows = []
        for day in range(1, 9):
            passports = [f"P{number}" for number in self.sample(range(0, 60, 2), 6)]
            entries = [
                ["junk" * 2, *[None] * 3, self.choice(_LAST_DAYS), p] for p in passports
            ]
            rows += self.sheet(f"passport_blacklist_0{day}032021.xlsx", day, entries)
        return rows

    def sheet(self, file_name: str, day: int, rows: list[list]) -> list[tuple]:
        if self.is_dirty(day):
            rows = rows[1:] + [list(row) for row in self.choices(rows, k=2)]
            for row in self.choices(rows, k=4):
                col_index = self.randrange(6)
                row[col_index] = (
                    None if col_index == 4 else self.choice([None, "ю" * 61])
                )
        return [
            (f"in/{self.choice('ab')}/{file_name}", n, *row)
            for n, row in enumerate(rows, start=2)
        ]
