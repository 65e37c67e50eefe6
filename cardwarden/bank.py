"""The bank's tables as DataFrames, with joins that enrich transactions with owner and city."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.text import full_name
from cardwarden.operators.frequent import find_hot_keys
from cardwarden.operators.joins import lookup_join, salted_lookup_join
from cardwarden.operators.timeline import Timeline
from cardwarden.schema import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
    Table,
)

CLIENT_TIMELINE = Timeline(entity="client_id", time="trans_date", event_id="trans_id")
CARD_TIMELINE = Timeline(entity="card_num", time="trans_date", event_id="trans_id")


class BankTables:
    """A snapshot of the six bank tables, each loaded lazily through ``read`` on first access."""

    def __init__(self, read: Callable[[Table], DataFrame]) -> None:
        self.read = cache(read)
        self._hot_keys: dict[str, list[str | None]] = {}

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> BankTables:
        """Return a copy with the tables in ``overrides`` replaced."""
        return BankTables(
            lambda table: overrides[table] if table in overrides else self.read(table)
        )

    @property
    def transactions(self) -> DataFrame:
        return self.read(TRANSACTIONS)

    def clients(self, with_listing: bool = False) -> DataFrame:
        """Return each client's full name (``fio``), passport, phone and optional ``blacklisted`` flag."""
        clients_df = self.read(CLIENTS).select(
            "client_id",
            full_name().alias("fio"),
            "passport_num",
            "passport_valid_to",
            "phone",
        )
        if not with_listing:
            return clients_df
        blacklist_df = self.read(BLACKLIST).selectExpr(
            "passport_num", "true AS blacklisted"
        )
        flagged_df = lookup_join(clients_df, blacklist_df, "passport_num", "left")
        return flagged_df.withColumn("blacklisted", F.isnotnull("blacklisted"))

    def card_accounts(self) -> DataFrame:
        """Return each card with its account's ``valid_to`` and ``client_id``."""
        accounts_df = self.read(ACCOUNTS).selectExpr(
            "account_num", "valid_to", "client AS client_id"
        )
        return lookup_join(
            self.read(CARDS).select("card_num", "account_num"),
            accounts_df,
            "account_num",
        )

    def card_owners(self, with_listing: bool = False) -> DataFrame:
        """Return cards inner-joined to their account and client."""
        return lookup_join(
            self.card_accounts(), self.clients(with_listing), "client_id"
        )

    def with_owner(self, df: DataFrame, with_listing: bool = False) -> DataFrame:
        """Join the card owner on ``card_num``, dropping unmatched rows.

        The three dimensions are joined to each other first, so ``df`` is shuffled at most once.
        """
        return self.join_by("card_num", df, self.card_owners(with_listing))

    def with_city(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``terminal_city`` by joining on ``terminal``."""
        cities_df = self.read(TERMINALS).selectExpr(
            "terminal_id AS terminal", "terminal_city"
        )
        return self.join_by("terminal", df, cities_df, how)

    def placed_transactions(self, *columns: str) -> DataFrame:
        """Select client, timestamp, city and ``columns`` for transactions with a known client and city."""
        df = self.with_owner(self.with_city(self.transactions))
        return df.select("client_id", "trans_date", "terminal_city", *columns)

    def enriched_transactions(self) -> DataFrame:
        """Return denormalized transactions for analysts, with owner, account, city and blacklist flag."""
        return self.with_owner(
            self.with_city(self.transactions), with_listing=True
        ).select(
            "trans_id",
            "trans_date",
            "amt",
            "oper_type",
            "oper_result",
            "account_num",
            "valid_to",
            "client_id",
            "fio",
            "passport_num",
            "passport_valid_to",
            "terminal_city",
            "blacklisted",
        )

    def join_by(
        self, join_key: str, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join transactions to ``lookup_df`` on 'card_num' or 'terminal', salting hot keys."""

        def get_hot_keys() -> list[str | None]:
            if join_key not in self._hot_keys:
                key_cols = {"card_num", "terminal"}.intersection(
                    self.transactions.columns
                )
                self._hot_keys = find_hot_keys(self.transactions, sorted(key_cols))
            return self._hot_keys[join_key]

        # Rows without a trans_id are already aggregated, so hot keys no longer cause skew.
        if "trans_id" not in df.columns:
            return lookup_join(df, lookup_df, join_key, how)
        return salted_lookup_join(
            df, lookup_df, join_key, get_hot_keys, "trans_id", how
        )
