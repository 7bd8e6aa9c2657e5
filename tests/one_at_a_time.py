"""Sequential pure-Python reference implementation of the auction logic that the Spark jobs must reproduce."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from lotwise.settings import Settings
from lotwise.sources.schemas import AUCTIONS, BIDS


class SequentialAuctionSimulator:
    """Replay a command log on in-memory tables. ``outcomes`` maps each ``seq`` to (outcome, auction id, amount)."""

    def __init__(
        self, tables: Mapping[str, Sequence[dict]], settings: Settings
    ) -> None:
        self.settings = settings
        self.products = {row["product_id"]: row for row in tables["product"]}
        self.customers = {row["customer_id"] for row in tables["customer_account"]}
        self.auctions = [dict(row) for row in tables.get("auctions", [])]
        self.bids = [dict(row) for row in tables.get("bids", [])]
        self.stock = Counter()
        for row in tables["inventory"]:
            self.stock[row["product_id"]] += row["quantity"] * (
                row["location_code"] == 6
            )
        self.outcomes = {}
        handlers = {
            "add": self._add,
            "bid": self._bid,
            "cancel": self._cancel,
            "close": self._close,
        }
        for command in sorted(
            tables["commands"], key=lambda command: (command["ts"], command["seq"])
        ):
            if command["kind"] in handlers and command["seq"] not in self.outcomes:
                result = handlers[command["kind"]](command)
                self.outcomes[command["seq"]] = (
                    (result, None, None)
                    if isinstance(result, str)
                    else ("ACCEPTED", *result)
                )

    def outcome_rows(self) -> list[tuple]:
        return [(seq, *result) for seq, result in self.outcomes.items()]

    def auction_rows(self) -> list[tuple]:
        return [
            tuple(row.get(name) for name in AUCTIONS.names) for row in self.auctions
        ]

    def bid_rows(self) -> list[tuple]:
        return [tuple(row[name] for name in BIDS.names) for row in self.bids]

    def _share(self, product_id: int, ratio: float) -> Decimal:
        unrounded_price = self.products[product_id]["list_price"] * Decimal(str(ratio))
        return unrounded_price.quantize(Decimal("0.0001"), ROUND_HALF_UP)

    def _active(self, product_id: int | None) -> list[dict]:
        active_auctions = [row for row in self.auctions if row["status"] == "Active"]
        return [
            row
            for row in active_auctions
            if product_id is not None and row["product_id"] == product_id
        ]

    def _bids_on(self, auction: dict) -> list[dict]:
        return [row for row in self.bids if row["auction_id"] == auction["auction_id"]]

    def _add(self, command: dict) -> str | tuple:
        product_id = command["product_id"]
        ts = command["ts"]
        expiry = command.get("expire_date")
        product = self.products.get(product_id)
        settings = self.settings
        if (
            not product
            or product.get("sell_end_date")
            or product.get("discontinued_date")
        ):
            return "PRODUCT_UNAVAILABLE"
        if self.stock[product_id] <= 0:
            return "PRODUCT_UNAVAILABLE"
        if self._active(product_id):
            return "ALREADY_LISTED"
        if ts > settings.campaign_end:
            return "CAMPAIGN_OVER"
        if expiry and expiry < max(ts, settings.campaign_start):
            return (
                "EXPIRY_BEFORE_CAMPAIGN"
                if expiry < settings.campaign_start
                else "EXPIRY_IN_PAST"
            )
        start = max(ts, settings.campaign_start)
        expiry = expiry or start + timedelta(days=7)
        opening_price = self._share(product_id, 0.5 if product["make_flag"] else 0.75)
        if command["amount"] is not None:
            opening_price = max(opening_price, command["amount"])
            price_cap = self._share(product_id, settings.max_price_ratio)
            opening_price = (
                opening_price
                if opening_price <= price_cap
                else price_cap - settings.min_increase
            )
        expiry = min(expiry, settings.campaign_end) if settings.clamp_expiry else expiry
        auction_row = (
            command["seq"],
            product_id,
            start,
            expiry,
            None,
            opening_price,
            "Active",
        )
        self.auctions.append(dict(zip(AUCTIONS.names, auction_row)))
        return command["seq"], opening_price

    def _bid(self, command: dict) -> str | tuple:
        product_id = command["product_id"]
        ts = command["ts"]
        explicit_amount = command["amount"]
        settings = self.settings
        if command["customer_id"] not in self.customers:
            return "UNKNOWN_CUSTOMER"
        auction = max(
            self._active(product_id), key=lambda row: row["auction_id"], default=None
        )
        if not auction or ts > min(auction["expire_date"], settings.campaign_end):
            return "AUCTION_UNAVAILABLE"
        if ts < auction["start_date"]:
            return "TOO_EARLY"
        prior_amounts = [row["bid_amount"] for row in self._bids_on(auction)]
        min_bid = (
            max(prior_amounts) + settings.min_increase
            if prior_amounts
            else auction["initial_bid_price"]
        )
        bid_amount = min_bid if explicit_amount is None else explicit_amount
        if bid_amount < min_bid:
            return "BID_TOO_LOW"
        if (
            explicit_amount is not None
            and not prior_amounts
            and not settings.accept_explicit_first_bid
        ):
            return "FIRST_BID_IGNORED"
        if product_id in self.products and bid_amount > self._share(
            product_id, settings.max_price_ratio
        ):
            return "BID_ABOVE_CAP"
        self.bids.append(
            dict(
                zip(
                    BIDS.names,
                    (
                        command["seq"],
                        command["customer_id"],
                        auction["auction_id"],
                        bid_amount,
                        ts,
                    ),
                )
            )
        )
        return auction["auction_id"], bid_amount

    def _cancel(self, command: dict) -> str:
        active_auctions = self._active(command["product_id"])
        for auction in active_auctions:
            auction.update(status="Cancelled", end_date=command["ts"])
        return "ACCEPTED" if active_auctions else "NOT_IN_AUCTION"

    def _close(self, command: dict) -> str:
        for auction in self.auctions:
            if auction["status"] == "Active" and auction["expire_date"] < command["ts"]:
                bid_sort_keys = [
                    (-row["bid_amount"], row["bid_id"])
                    for row in self._bids_on(auction)
                ]
                auction.update(
                    status="Closed",
                    end_date=command["ts"],
                    winner_bid=min(bid_sort_keys)[1] if bid_sort_keys else None,
                )
        return "ACCEPTED"
