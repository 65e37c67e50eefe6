"""Table schemas: columns, primary keys, length limits and foreign keys.

Parquet does not enforce these constraints, so loaders and audits derive their checks from here.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``limit`` is the maximum length in characters. ``parent`` is the table that a foreign key
    column references.
    """

    name: str
    type: str = "string"
    limit: int | None = None
    required: bool = True
    parent: Table | None = None


AUDIT_FIELDS = (
    Field("create_dt", "timestamp_ntz"),
    Field("update_dt", "timestamp_ntz", required=False),
)


@dataclass(frozen=True)
class Table:
    """A table definition whose first column is the primary key.

    If ``partition`` is set, it names the partition column, and the table has one partition per
    calendar day of the ``dated_by`` column.
    """

    name: str
    fields: tuple[Field, ...]
    partition: str | None = None
    dated_by: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """All column names except the primary key and the audit timestamps."""
        return [field.name for field in self.fields[1:] if field not in AUDIT_FIELDS]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def is_dimension(self) -> bool:
        """Whether this is a dimension (current state only), marked by trailing audit timestamps."""
        return self.fields[-2:] == AUDIT_FIELDS

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def plain_fields(**types: str) -> tuple[Field, ...]:
    """Build nullable, unconstrained fields for the library's derived tables."""
    return tuple(
        Field(name, type_name, required=False) for name, type_name in types.items()
    )


AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

CLIENTS = Table(
    "dim_clients",
    (
        Field("client_id", limit=10),
        Field("last_name", limit=20),
        Field("first_name", limit=20),
        Field("patronymic", limit=20),
        Field("date_of_birth", "date"),
        Field("passport_num", limit=15),
        Field("passport_valid_to", "date", required=False),
        Field("phone", limit=16),
        *AUDIT_FIELDS,
    ),
)
ACCOUNTS = Table(
    "dim_accounts",
    (
        Field("account_num", limit=20),
        Field("valid_to", "date"),
        Field("client", limit=10, parent=CLIENTS),
        *AUDIT_FIELDS,
    ),
)
CARDS = Table(
    "dim_cards",
    (
        Field("card_num", limit=20),
        Field("account_num", limit=20, parent=ACCOUNTS),
        *AUDIT_FIELDS,
    ),
)
TERMINALS = Table(
    "dim_terminals",
    (
        Field("terminal_id", limit=6),
        Field("terminal_type", limit=3),
        Field("terminal_city", limit=25),
        Field("terminal_address", limit=60),
        *AUDIT_FIELDS,
    ),
)
BLACKLIST = Table(
    "fact_passport_blacklist",
    (Field("passport_num", limit=15), Field("entry_dt", "date")),
)
TRANSACTIONS = Table(
    "fact_transactions",
    (
        Field("trans_id", limit=11),
        Field("trans_date", "timestamp_ntz"),
        Field("card_num", limit=20, parent=CARDS),
        Field("oper_type", limit=10),
        Field("amt", AMOUNT_TYPE),
        Field("oper_result", limit=10),
        Field("terminal", limit=6, parent=TERMINALS),
    ),
    partition="trans_day",
    dated_by="trans_date",
)

# In dependency order: parent tables precede the tables that reference them.
BANK_TABLES = (CLIENTS, ACCOUNTS, CARDS, TERMINALS, BLACKLIST, TRANSACTIONS)

FRAUD_REPORT = Table(
    "rep_fraud",
    plain_fields(
        event_dt="timestamp_ntz",
        passport="string",
        fio="string",
        phone="string",
        event_type="string",
        report_dt="date",
    ),
    partition="report_dt",
    dated_by="report_dt",
)

# Source database tables. Their columns map to the corresponding dimension's columns by position.
SOURCE_CLIENTS = Table("src_clients", CLIENTS.fields)
SOURCE_ACCOUNTS = Table(
    "src_accounts",
    (
        Field("account", limit=20),
        Field("valid_to", "date"),
        Field("client", limit=10, parent=SOURCE_CLIENTS),
        *AUDIT_FIELDS,
    ),
)
SOURCE_CARDS = Table(
    "src_cards",
    (
        Field("card_num", limit=20),
        Field("account", limit=20, parent=SOURCE_ACCOUNTS),
        *AUDIT_FIELDS,
    ),
)
SOURCE_TABLES = (SOURCE_CLIENTS, SOURCE_ACCOUNTS, SOURCE_CARDS)
